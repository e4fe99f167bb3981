"""Order-level and monthly margins after tax, refunds, COGS, fees and ad spend."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import month_of
from tillbook.functions.money import (
    TOTAL_TYPE,
    safe_divide,
    zero_if_null,
    total,
    amount_totals,
    integer_total,
    integer_totals,
    without_tax,
)
from tillbook.functions.text import read_integer
from tillbook.marts import pnl
from tillbook.marts.halo import daily_spend
from tillbook.operators.frames import union_by_name
from tillbook.operators.skew import skew_aware_join
from tillbook.operators.versions import get_latest_by_id
from tillbook.runtime import materialize
from tillbook.settings import DEFAULT_SETTINGS, Settings
from tillbook.sources.catalog import Source, Sources
from tillbook.staging import marketplace, sales, storefront


def order_margin(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the margin of each valid storefront order, using its latest version.

    Deduct the order's refunds (regardless of refund date) and tax, then its COGS and an equal
    share of the ad spend on its order date.
    """
    sources = Sources.of(spark, source)
    orders = storefront.orders(
        get_latest_by_id(sources["raw_orders"], "line_items"), "line_items"
    )
    lines = orders.withColumn("net_revenue", sales.order_value()).select(
        "order_id",
        "order_date",
        "net_revenue",
        F.inline_outer(storefront.order_elements("sku", "quantity")),
    )
    lines = lines.withColumn("quantity", read_integer("quantity"))
    # Rows are still partitioned by order, so this aggregation and the refund join don't reshuffle them.
    orders_with_cogs = (
        storefront.with_costs(lines, sources["sku_costs"])
        .groupBy("order_id", "order_date", "net_revenue")
        .agg(integer_total("line_cogs").alias("cogs"))
    )
    refunds = storefront.get_refund_amounts(get_latest_by_id(sources["raw_refunds"]))
    refunds = refunds.groupBy("order_id").agg(total("refund_amount").alias("refunds"))

    orders_with_refunds = materialize(
        orders_with_cogs.join(refunds, "order_id", "left"), "orders"
    )
    ad_spend_per_order = materialize(
        _compute_ad_spend_per_order(orders_with_refunds, sources), "spend-shares"
    )
    revenue_ex_tax = (F.col("net_revenue") - F.col("refunds")).cast("double") / float(
        1 + settings.tax_rate
    )
    return (
        skew_aware_join(orders_with_refunds, ad_spend_per_order, "order_date", "left")
        .withColumns(
            {"refunds": zero_if_null("refunds"), "ad_spend": zero_if_null("ad_spend")}
        )
        .select("order_id", "order_date", "net_revenue", "refunds", "cogs", "ad_spend")
        .withColumn("margin", revenue_ex_tax - F.col("cogs") - F.col("ad_spend"))
    )


def contribution_margin_monthly(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute monthly contribution margin per platform, including marketplace costs.

    The monthly P&L leaves these costs at 0: shipment COGS, settled refunds and fees, and sponsored ads.
    """
    sources = Sources.of(spark, source)
    reported_pnl = pnl.build_daily_pnl(sources).selectExpr(
        "date", "platform", "orders", "net_revenue", "cogs", "meta_ad_spend AS ad_spend"
    )
    monthly_totals = (
        union_by_name(reported_pnl, _get_marketplace_costs(sources))
        .groupBy(month_of("date").alias("month"), "platform")
        .agg(
            F.count(F.when(F.col("date").isNotNull(), F.col("orders"))).alias(
                "days_with_orders"
            ),
            *amount_totals("net_revenue"),
            *integer_totals("cogs"),
            *amount_totals("fees", "ad_spend"),
        )
    )
    costs = F.col("cogs") + F.col("fees") + F.col("ad_spend")
    margin = without_tax(F.col("net_revenue"), settings.tax_rate) - costs
    months_with_orders = monthly_totals.filter(F.col("days_with_orders") > 0).drop(
        "days_with_orders"
    )
    return months_with_orders.withColumn("margin", margin.cast(TOTAL_TYPE))


def _compute_ad_spend_per_order(orders: DataFrame, sources: Sources) -> DataFrame:
    daily_order_counts = orders.groupBy(F.col("order_date").alias("date")).count()
    return daily_order_counts.join(daily_spend(sources), "date").select(
        F.col("date").alias("order_date"),
        safe_divide("spend", "count").alias("ad_spend"),
    )


def _get_marketplace_costs(sources: Sources) -> DataFrame:
    amount = F.col("amount")
    is_refund = marketplace.is_refund()
    is_fee = marketplace.is_fee()
    refunds_and_fees = marketplace.stage_settlements(sources["raw_settlements"]).filter(
        is_refund | is_fee
    )
    shipped_lines = marketplace.get_sold_lines(sources["raw_market_shipments"])
    lines_with_cogs = storefront.with_costs(shipped_lines, sources["sku_costs"])
    sponsored_metrics = marketplace.stage_sponsored_daily_metrics(
        sources["raw_sponsored_reports"]
    )
    return union_by_name(
        refunds_and_fees.select(
            F.col("posted_date").alias("date"),
            F.when(is_refund, amount).alias("net_revenue"),
            F.when(is_fee, -amount).alias("fees"),
        ),
        lines_with_cogs.selectExpr("order_date AS date", "line_cogs AS cogs"),
        sponsored_metrics.selectExpr("date", "cost AS ad_spend"),
    ).withColumn("platform", F.lit(marketplace.PLATFORM))
