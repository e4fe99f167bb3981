"""Product margins, unmapped SKUs, return rates and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import month_of
from tillbook.functions.money import (
    TOTAL_TYPE,
    safe_divide,
    divide_if_positive,
    total,
    amount_totals,
    integer_total,
    integer_totals,
)
from tillbook.functions.text import read_id, read_integer
from tillbook.operators.baskets import find_frequent_pairs
from tillbook.operators.skew import broadcast_if_small
from tillbook.operators.versions import get_latest_by_id
from tillbook.runtime import materialize, run_concurrently
from tillbook.sources.catalog import Source, Sources
from tillbook.staging import sales, storefront

# Minimum support: the number of orders a SKU pair must appear in to be reported.
MIN_SHARED_BASKETS = 5


def product_margin_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Return storefront list revenue, cost of goods sold and margin per month and product.

    Alias SKUs are grouped by product name; unmapped SKUs are grouped under a null product.
    """
    sources = Sources.of(spark, source)
    lines_df = storefront.line_items(
        sources["raw_orders"], sources["sku_costs"], "product_name"
    )
    group_keys = [
        month_of("order_date").alias("month"),
        F.col("product_name").alias("product"),
    ]
    products_df = lines_df.groupBy(group_keys).agg(
        F.count("*").alias("lines"),
        integer_total("quantity").alias("units"),
        total(F.col("quantity") * F.col("unit_price")).alias("list_revenue"),
        integer_total("line_cogs").alias("cogs"),
    )
    month_revenue = F.sum("list_revenue").over(Window.partitionBy("month"))
    return products_df.withColumns(
        {
            "margin": (F.col("list_revenue") - F.col("cogs")).cast(TOTAL_TYPE),
            "revenue_share": safe_divide("list_revenue", month_revenue),
        }
    )


def unmapped_skus(spark: SparkSession, source: Source) -> DataFrame:
    """Return sold SKUs that are missing from the cost table and therefore overstate profit.

    Suggests a known SKU when one matches after ignoring case and leading or trailing spaces.
    """
    sources = Sources.of(spark, source)
    sku_sales = sales.sold_lines(sources).groupBy("platform", "sku")
    sku_sales = sku_sales.agg(
        F.count("*").alias("lines"),
        integer_total("quantity").alias("units"),
        F.min("order_date").alias("first_sold"),
        F.max("order_date").alias("last_sold"),
    )
    normalized_sku = F.lower(F.trim("sku")).alias("spelling")
    known_skus_df = (
        sources["sku_costs"]
        .groupBy(normalized_sku)
        .agg(F.collect_list("sku").alias("alike"))
    )
    return (
        sku_sales.select("*", normalized_sku)
        .join(broadcast_if_small(known_skus_df), "spelling", "left")
        .filter(F.isnull("alike") | ~F.array_contains("alike", F.col("sku")))
        .select(*sku_sales.columns, F.array_min("alike").alias("suggested_sku"))
    )


def product_return_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Join refunds to sold line items and compute the unit return rate per SKU."""
    sources = Sources.of(spark, source)
    orders_df = storefront.get_ever_paid_orders(
        sources["raw_orders"], through="line_items"
    )
    line_items = F.posexplode(storefront.order_elements("id", "sku", "quantity"))
    lines_df = orders_df.select(
        F.col("id").alias("order_id"), line_items.alias("place", "line")
    ).select(
        "order_id",
        "place",
        read_id("line.id").alias("line_id"),
        "line.sku",
        read_integer("line.quantity").alias("units_sold"),
    )
    # If an order has duplicate line IDs, attribute returns to the first occurrence.
    is_first = (
        F.row_number().over(Window.partitionBy("order_id", "line_id").orderBy("place"))
        == 1
    )
    lines_df = lines_df.withColumn("is_first", is_first)

    returns_df = (
        storefront.get_refunded_lines(get_latest_by_id(sources["raw_refunds"]))
        .groupBy("order_id", "line_id")
        .agg(
            integer_total("units_refunded").alias("units_returned"),
            *amount_totals("refund_amount")
        )
    )
    attributed_returns = {
        name: F.when(F.col("is_first"), F.col(name)) for name in returns_df.columns[2:]
    }
    return (
        lines_df.join(returns_df, ["order_id", "line_id"], "left")
        .withColumns(attributed_returns)
        .groupBy("sku")
        .agg(
            *integer_totals("units_sold", "units_returned"),
            *amount_totals("refund_amount")
        )
        .withColumn("return_rate", divide_if_positive("units_returned", "units_sold"))
    )


def products_bought_together(
    spark: SparkSession, source: Source, least: int = MIN_SHARED_BASKETS
) -> DataFrame:
    """Find SKU pairs that are frequently ordered together, as candidates for new kits.

    `lift` is the ratio of a pair's observed frequency to that expected if the SKUs were independent.
    """
    lines_df = storefront.sold_lines(Sources.of(spark, source)["raw_orders"])
    items_df = lines_df.selectExpr("order_id AS basket", "sku AS item").dropna()
    items_df = materialize(items_df.filter(F.col("item") != "").distinct(), "baskets")
    basket_count, pairs_df = run_concurrently(
        spark,
        items_df.select("basket").distinct().count,
        lambda: find_frequent_pairs(items_df, least),
    )
    lift = safe_divide("baskets", "baskets_a") * safe_divide(
        F.lit(basket_count), "baskets_b"
    )
    return pairs_df.withColumnsRenamed(
        {"item_a": "sku_a", "item_b": "sku_b"}
    ).withColumn("lift", lift)
