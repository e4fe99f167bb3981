"""Month-over-month revenue bridge for the storefront."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import month_of
from tillbook.functions.money import TOTAL_TYPE, rounded_quotient, total, integer_total
from tillbook.functions.text import read_decimal
from tillbook.operators.frames import get_value_range
from tillbook.runtime import materialize
from tillbook.sources.catalog import Source, Sources
from tillbook.staging import storefront


def revenue_bridge_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose each month's change in list revenue into volume, price, new and dropped SKUs.

    For a SKU sold in both months, the volume effect is its change in units at the previous month's
    average price, and the price effect is the remainder. The four components reconcile
    `previous_revenue` to `list_revenue` exactly. Line items without a date, quantity or price are
    excluded. The first month of a gap in sales is included, since it accounts for the revenue drop.
    """
    lines_df = storefront.sold_lines(Sources.of(spark, source)["raw_orders"], "price")
    priced_df = lines_df.withColumn("amount", F.col("quantity") * read_decimal("price"))
    sku_sales = priced_df.dropna(subset=["order_date", "amount"]).groupBy(
        "sku", month_of("order_date")
    )
    sku_sales = sku_sales.agg(F.sum("quantity"), total("amount")).toDF(
        "sku", "month", "units", "amount"
    )

    # Copy each SKU's monthly totals into the next month to serve as its prior-period values.
    is_previous = F.col("ahead") == 1
    comparison_df = (
        sku_sales.withColumn("ahead", F.explode(F.lit([0, 1])))
        .groupBy("sku", F.add_months("month", "ahead").alias("month"))
        .agg(
            F.bool_or(~is_previous).alias("has_lines"),
            integer_total(F.when(is_previous, F.col("units"))).alias("old_units"),
            integer_total(F.when(~is_previous, F.col("units"))).alias("new_units"),
            total(F.when(is_previous, F.col("amount"))).alias("old"),
            total(F.when(~is_previous, F.col("amount"))).alias("new"),
        )
    )
    old_units = F.col("old_units")
    new_units = F.col("new_units")
    delta = F.col("new") - F.col("old")
    had_sales = old_units > 0
    has_sales = new_units > 0
    volume_effect = rounded_quotient(F.col("old") * (new_units - old_units), old_units)
    bridge_df = comparison_df.groupBy("month").agg(
        F.bool_or("has_lines").alias("has_lines"),
        total("old").alias("previous_revenue"),
        total(F.when(had_sales & has_sales, volume_effect)).alias("volume_effect"),
        total(
            F.when(had_sales & has_sales, (delta - volume_effect).cast(TOTAL_TYPE))
        ).alias("price_effect"),
        total(F.when(~had_sales, delta)).alias("new_skus"),
        total(F.when(had_sales & ~has_sales, delta)).alias("dropped_skus"),
        total("new").alias("list_revenue"),
    )
    bridge_df = materialize(bridge_df, "bridge")
    _, last_sales_month = get_value_range(bridge_df.filter("has_lines"), "month")
    return bridge_df.filter(F.col("month") <= F.lit(last_sales_month)).drop("has_lines")
