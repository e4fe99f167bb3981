"""Marketplace order totals, settlement reconciliation, payouts and product margins."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.finance.audits import TOLERANCE
from tillbook.functions.money import (
    TOTAL_TYPE,
    safe_divide,
    zero_if_null,
    total,
    amount_totals,
    integer_totals,
)
from tillbook.operators.frames import union_by_name
from tillbook.operators.versions import newest
from tillbook.settings import DEFAULT_SETTINGS, Settings
from tillbook.sources.catalog import Source, Sources
from tillbook.staging import marketplace, sales, storefront


def marketplace_order_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate shipment lines and aggregate them to one row per order.

    `reported_rows` is the row count before deduplication, which the daily P&L reports as orders.
    """
    raw_shipments = Sources.of(spark, source)["raw_market_shipments"]
    dedup_keys = ["amazon_order_id", "item"]
    keyed_shipments = raw_shipments.withColumn(
        "item", F.coalesce("amazon_order_item_id", F.lit(""))
    )
    lines = marketplace.orders(
        newest(keyed_shipments, dedup_keys, reported_rows=F.count("*")), "reported_rows"
    )
    orders = lines.groupBy("order_id").agg(
        F.min("order_date").alias("order_date"),
        *integer_totals("reported_rows"),
        F.count("*").alias("lines"),
        *amount_totals("gross_revenue", "discounts"),
    )
    return orders.withColumn("net_revenue", sales.order_value())


def settlement_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile shipped and settled amounts for each marketplace order and report its fees."""
    sources = Sources.of(spark, source)
    lines = marketplace.orders(
        marketplace.get_latest_shipments(sources["raw_market_shipments"])
    )

    amount = F.col("amount")
    is_sale = marketplace.is_sale()
    is_fee = marketplace.is_item_fee()
    settlements = marketplace.stage_settlements(sources["raw_settlements"]).dropna(
        subset="order_id"
    )
    entries = union_by_name(
        lines.select("order_id", F.col("gross_revenue").alias("shipped")),
        settlements.filter(is_sale | is_fee).select(
            "order_id",
            F.when(is_sale, amount).alias("settled"),
            F.when(is_fee, -amount).alias("fee"),
        ),
    )
    orders = entries.groupBy("order_id").agg(
        F.sum("shipped").cast(TOTAL_TYPE).alias("shipped_amount"),
        F.sum("settled").cast(TOTAL_TYPE).alias("settled_amount"),
        total("fee").alias("fees"),
    )
    shipped_amount = F.col("shipped_amount")
    settled_amount = F.col("settled_amount")
    outcome = (
        F.when(settled_amount.isNull(), "unsettled")
        .when(shipped_amount.isNull(), "unshipped")
        .when(F.abs(shipped_amount - settled_amount) <= TOLERANCE, "matched")
        .otherwise("differs")
    )
    return orders.filter(
        shipped_amount.isNotNull() | settled_amount.isNotNull()
    ).select(
        "order_id", shipped_amount, settled_amount, outcome.alias("outcome"), "fees"
    )


def settlement_payouts(spark: SparkSession, source: Source) -> DataFrame:
    """Break down each settlement payout by category for bank reconciliation.

    Amounts are signed, so the categories sum to `payout`; `other` is the uncategorized remainder.
    """
    settlements = marketplace.stage_settlements(
        Sources.of(spark, source)["raw_settlements"]
    )
    category_conditions = {
        "sales": marketplace.is_sale(),
        "refunds": marketplace.is_refund(),
        "promotions": marketplace.is_promotion(),
        "fees": marketplace.is_fee(),
    }
    payouts = settlements.groupBy("settlement_id").agg(
        F.min("posted_date").alias("first_posted"),
        F.max("posted_date").alias("last_posted"),
        total("amount").alias("payout"),
        *(
            total(F.when(condition, F.col("amount"))).alias(name)
            for name, condition in category_conditions.items()
        ),
    )
    return payouts.withColumn(
        "other",
        (F.col("payout") - sum(map(F.col, category_conditions))).cast(TOTAL_TYPE),
    )


def marketplace_product_margin(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute marketplace margin per SKU after tax, COGS and marketplace fees.

    Fees are settled per order and allocated to its SKUs in proportion to absolute gross revenue.
    Shipment lines are deduplicated. Refunds have no SKU and are not deducted.
    """
    sources = Sources.of(spark, source)
    lines = marketplace.get_sold_lines(
        marketplace.get_latest_shipments(sources["raw_market_shipments"])
    )
    aggregations = [
        *integer_totals("quantity"),
        *amount_totals("gross_revenue", "discounts"),
    ]
    # Pre-aggregate to one row per order and SKU to limit skew in the join and window.
    order_skus = lines.groupBy("order_id", "sku").agg(*aggregations)
    item_fees = marketplace.stage_settlements(sources["raw_settlements"]).filter(
        marketplace.is_item_fee()
    )
    order_fees = item_fees.groupBy("order_id").agg(
        total(-F.col("amount")).alias("fees")
    )
    sku_totals = (
        order_skus.join(order_fees, "order_id", "left")
        .withColumn("fees", zero_if_null("fees") * _order_revenue_share())
        .groupBy("sku")
        .agg(*aggregations, F.sum("fees").alias("fees"))
    )
    revenue_ex_tax = sales.order_value().cast("double") / float(1 + settings.tax_rate)
    return storefront.with_costs(sku_totals, sources["sku_costs"]).select(
        "sku",
        F.col("quantity").alias("units"),
        sales.order_value().alias("net_revenue"),
        F.col("line_cogs").alias("cogs"),
        "fees",
        (revenue_ex_tax - F.col("line_cogs") - F.col("fees")).alias("margin"),
    )


def _order_revenue_share() -> Column:
    """Return each row's share of its order's absolute gross revenue, or equal shares if it is zero."""
    order_window = Window.partitionBy("order_id")
    abs_revenue = F.abs("gross_revenue")
    return F.coalesce(
        safe_divide(abs_revenue, F.sum(abs_revenue).over(order_window)),
        1 / F.count("*").over(order_window),
    )
