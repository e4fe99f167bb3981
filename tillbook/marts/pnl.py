"""Profit and loss per platform, by day and by month.

Each source is mapped to ledger entries: a date, a platform and the measures it provides. A single
aggregation over all entries produces the daily totals, so the large tables are never joined and
only a few partial sums per task and day are shuffled. The same entries feed the streaming job.
"""

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import month_of
from tillbook.functions.money import (
    ROUNDED_TYPE,
    TOTAL_TYPE,
    included_tax,
    zero_if_null,
    ratio_or_zero,
    without_tax,
)
from tillbook.operators.frames import union_by_name
from tillbook.settings import DEFAULT_SETTINGS
from tillbook.sources.catalog import Sources
from tillbook.staging import marketplace, social, storefront

ALL_PLATFORMS = "all_platforms"

MEASURES = {
    "gross_revenue": TOTAL_TYPE,
    "discounts": TOTAL_TYPE,
    "returns": TOTAL_TYPE,
    "net_revenue": TOTAL_TYPE,
    "revenue_ex_iva": ROUNDED_TYPE,
    "iva_collected": ROUNDED_TYPE,
    "orders": "bigint",
    "cogs": "bigint",
    "meta_ad_spend": TOTAL_TYPE,
}

# Measures taken directly from orders, and measures matched to storefront orders by date.
SALES_MEASURES = ("gross_revenue", "discounts", "orders")
MATCHED_MEASURES = ("returns", "cogs", "meta_ad_spend")

EntryBuilder = Callable[[Sources], DataFrame]


def storefront_sales(sources: Sources) -> DataFrame:
    """Return one ledger entry per valid storefront order."""
    return _to_sales_entries(storefront.orders(sources["raw_orders"]))


def marketplace_sales(sources: Sources) -> DataFrame:
    """Return one ledger entry per shipped marketplace line item."""
    return _to_sales_entries(marketplace.orders(sources["raw_market_shipments"]))


def returns(sources: Sources) -> DataFrame:
    """Return one ledger entry per refunded line item, on the refund date."""
    lines = storefront.get_refunded_lines(sources["raw_refunds"])
    return _with_storefront_platform(
        lines.selectExpr("refund_date AS date", "refund_amount AS returns")
    )


def product_cost(sources: Sources) -> DataFrame:
    """Return one COGS ledger entry per storefront line item sold."""
    sold_lines = storefront.sold_lines(sources["raw_orders"])
    lines = storefront.with_costs(sold_lines, sources["sku_costs"])
    return lines.selectExpr("order_date AS date", "platform", "line_cogs AS cogs")


def ad_spend(sources: Sources) -> DataFrame:
    """Return one ledger entry per row of social ad metrics."""
    spend = social.spend(sources["raw_insights"])
    return _with_storefront_platform(spend.withColumnRenamed("spend", "meta_ad_spend"))


REVENUE_ENTRIES = (storefront_sales, marketplace_sales, returns)
STOREFRONT_ENTRIES = (storefront_sales, product_cost, returns, ad_spend)
ALL_ENTRIES = (*STOREFRONT_ENTRIES, marketplace_sales)


def aggregate_daily_totals(
    sources: Sources, entry_builders: Sequence[EntryBuilder] = ALL_ENTRIES
) -> DataFrame:
    """Sum ledger entries per date and platform. Measures without entries default to 0."""
    ledger = union_by_name(
        *(build_entries(sources) for build_entries in entry_builders)
    )
    sums = {
        name: zero_if_null(F.sum(name)) if name in ledger.columns else F.lit(0)
        for name in SALES_MEASURES + MATCHED_MEASURES
    }
    return ledger.groupBy("date", "platform").agg(
        *(value.cast(MEASURES[name]).alias(name) for name, value in sums.items())
    )


def finalize_daily_pnl(
    totals: DataFrame, tax_rate: Decimal = DEFAULT_SETTINGS.tax_rate
) -> DataFrame:
    """Derive the daily P&L rows from the output of `aggregate_daily_totals`.

    Only days with orders get a row, so refunds and spend on other days are excluded. A null date
    matches nothing, so its row contains only sales measures.
    """
    has_date = F.col("date").isNotNull()
    net_revenue = F.col("gross_revenue") - F.col("discounts") - F.col("returns")
    return (
        totals.filter(F.col("orders") > 0)
        .withColumns(
            {
                name: zero_if_null(F.when(has_date, F.col(name)))
                for name in MATCHED_MEASURES
            }
        )
        .withColumn("net_revenue", net_revenue.cast(TOTAL_TYPE))
        .withColumns(
            {
                "revenue_ex_iva": without_tax(F.col("net_revenue"), tax_rate),
                "iva_collected": included_tax(F.col("net_revenue"), tax_rate),
            }
        )
        .select("date", "platform", *MEASURES)
    )


def build_daily_pnl(
    sources: Sources,
    entry_builders: Sequence[EntryBuilder] = ALL_ENTRIES,
    tax_rate: Decimal = DEFAULT_SETTINGS.tax_rate,
) -> DataFrame:
    """Build the daily P&L. Pass a subset of `entry_builders` if only some measures are needed."""
    return finalize_daily_pnl(aggregate_daily_totals(sources, entry_builders), tax_rate)


def aggregate_monthly_totals(daily_df: DataFrame) -> DataFrame:
    """Roll up daily measures by month and platform, with a monthly total across all platforms."""
    measures = [
        (name, dtype)
        for name, dtype in daily_df.dtypes
        if name not in ("date", "platform")
    ]
    label = F.when(F.grouping("platform") == 1, ALL_PLATFORMS).otherwise(
        F.col("platform")
    )
    return (
        daily_df.withColumn("month", month_of("date"))
        .groupingSets([["month", "platform"], ["month"]], "month", "platform")
        .agg(
            label.alias("label"),
            *(F.sum(name).cast(dtype).alias(name) for name, dtype in measures)
        )
        .drop("platform")
        .withColumnRenamed("label", "platform")
    )


def build_monthly_pnl(daily_df: DataFrame) -> DataFrame:
    """Build the monthly P&L from the daily P&L. Tax columns sum the rounded daily values."""
    return aggregate_monthly_totals(daily_df).withColumn(
        "aov", ratio_or_zero("net_revenue", "orders")
    )


def latest_first(table: DataFrame) -> DataFrame:
    """Sort the daily or monthly P&L by period descending with nulls first, then by platform."""
    return table.orderBy(F.desc_nulls_first(table.columns[0]), "platform")


def _to_sales_entries(orders: DataFrame) -> DataFrame:
    return orders.selectExpr(
        "order_date AS date", "platform", "gross_revenue", "discounts", "1 AS orders"
    )


def _with_storefront_platform(entries: DataFrame) -> DataFrame:
    return entries.withColumn("platform", F.lit(storefront.PLATFORM))
