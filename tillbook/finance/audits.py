"""Audits for missing, duplicate and late-arriving data in the profit and loss (P&L) tables."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import business_date, month_of
from tillbook.functions.money import TOTAL_TYPE, array_total, zero_if_null, total
from tillbook.functions.text import decimal_or_zero, read_decimal, read_integer
from tillbook.marts import pnl
from tillbook.operators.frames import select_without_pushdown, union_by_name
from tillbook.operators.versions import get_latest_by_id
from tillbook.settings import DEFAULT_SETTINGS, Settings
from tillbook.sources.catalog import Source, Sources
from tillbook.sources.schemas import EXTRACTED_AT
from tillbook.staging import sales, social, storefront

# Month-end close is at midnight UTC, this many days after the start of the next month.
DAYS_TO_CLOSE = 3

# Maximum absolute difference at which two amounts are considered equal.
TOLERANCE = Decimal("0.01")

# Inclusive lower bound, in days, of each aging bucket for unpaid orders.
AGING_BUCKETS = (0, 3, 8, 31, 91)


def pnl_leakage_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List the refunds, COGS and ad spend missing from the daily P&L.

    The daily P&L joins these entries to storefront orders by date, which drops entries with a
    null date or a date that has no orders.
    """
    sources = Sources.of(spark, source)
    # Dated line items always match their order's date, so only parse those of undated orders.
    undated_sources = sources.replacing(
        raw_orders=sources["raw_orders"].filter(F.isnull("created_at"))
    )
    refunds = storefront.stage_refunds(sources["raw_refunds"])
    amounts_by_measure = {
        "returns": refunds.select("refund_date", "refund_amount"),
        "cogs": pnl.product_cost(undated_sources).select("date", "cogs"),
        "meta_ad_spend": social.spend(sources["raw_insights"]),
    }
    entries = union_by_name(
        *(
            df.toDF("date", "amount").withColumn("measure", F.lit(measure))
            for measure, df in amounts_by_measure.items()
        )
    )
    order_dates = pnl.storefront_sales(sources).select("date").distinct()
    return (
        entries.groupBy("measure", "date")
        .agg(F.count("*").alias("lost_rows"), total("amount").alias("lost_amount"))
        .join(order_dates.withColumn("has_orders", F.lit(True)), "date", "left")
        .filter(F.isnull("has_orders"))
        .select("measure", "date", "lost_rows", "lost_amount")
    )


def month_close_late_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Report revenue known at month-end close and late-arriving revenue by month and platform."""
    orders = sales.orders(Sources.of(spark, source), EXTRACTED_AT).dropna(
        subset="order_date"
    )
    closed_at = F.date_add(F.add_months("month", 1), DAYS_TO_CLOSE).cast(
        "timestamp_ntz"
    )
    is_late = F.col(EXTRACTED_AT) >= closed_at
    gross_revenue = F.col("gross_revenue")
    return (
        orders.withColumn("month", month_of("order_date"))
        .groupBy("month", "platform")
        .agg(
            F.count_if(~is_late).alias("rows_at_close"),
            total(F.when(~is_late, gross_revenue)).alias("gross_at_close"),
            F.count_if(is_late).alias("late_rows"),
            total(F.when(is_late, gross_revenue)).alias("late_gross"),
            F.max(EXTRACTED_AT).alias("last_extracted_at"),
        )
    )


def pnl_duplicate_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Compare monthly revenue, orders and ad spend before and after deduplication.

    The difference is the impact of duplicate and superseded rows on the reports.
    """
    sources = Sources.of(spark, source)
    deduplicated_sources = sales.deduplicate_sources(sources).replacing(
        raw_orders=get_latest_by_id(
            sources["raw_orders"], through="total_shipping_price_set"
        ),
        raw_refunds=get_latest_by_id(sources["raw_refunds"]),
    )
    clean_column_names = {
        "net_revenue": "clean_net_revenue",
        "orders": "clean_orders",
        "meta_ad_spend": "clean_ad_spend",
    }
    entries = (*pnl.REVENUE_ENTRIES, pnl.ad_spend)
    reported_pnl, clean_pnl = (
        pnl.build_daily_pnl(pnl_sources, entries).select(
            "date", "platform", *clean_column_names
        )
        for pnl_sources in (sources, deduplicated_sources)
    )
    monthly_totals = pnl.aggregate_monthly_totals(
        union_by_name(reported_pnl, clean_pnl.withColumnsRenamed(clean_column_names))
    )
    metric_columns = [name for pair in clean_column_names.items() for name in pair]
    return monthly_totals.select(
        "month",
        "platform",
        *(zero_if_null(name).alias(name) for name in metric_columns)
    )


def order_total_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """List valid storefront orders whose header total does not match their line item total.

    Revenue comes from the header and COGS from the line items, so for these orders the two are
    based on inconsistent data.
    """
    orders = Sources.of(spark, source)["raw_orders"].filter(storefront.is_valid_order())
    header_total = decimal_or_zero("subtotal_price") + decimal_or_zero(
        "total_discounts"
    )
    lines_total = array_total(
        F.col("lines"),
        lambda line: read_integer(line["quantity"]) * read_decimal(line["price"]),
    )
    order_totals = select_without_pushdown(
        orders.withColumn("lines", storefront.order_elements("quantity", "price")),
        F.col("id").alias("order_id"),
        business_date("created_at").alias("order_date"),
        header_total.cast(TOTAL_TYPE).alias("header_total"),
        zero_if_null(F.array_size("lines")).alias("line_count"),
        lines_total.alias("lines_total"),
    )
    difference = (F.col("header_total") - F.col("lines_total")).cast(TOTAL_TYPE)
    return order_totals.withColumn("difference", difference).filter(
        F.abs("difference") > TOLERANCE
    )


def unpaid_order_aging(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize unpaid storefront orders by status and aging bucket as of the run date.

    Their value is not reported until they are paid, when it is booked to the original order date.
    Undated orders have a null bucket; orders dated after the run date fall in the first bucket.
    All syncs up to the run date are included, so an order drops out once it is paid.
    """
    sources = Sources.of(spark, source)
    raw_orders = sales.get_orders_as_of(
        sources, settings.run_date, through="total_shipping_price_set"
    )
    is_open = F.isnull("cancelled_at") & F.col("financial_status").isin(
        *storefront.OPEN_STATES
    )
    age_days = F.datediff(F.lit(settings.run_date), "order_date")
    first_bucket = F.when(age_days.isNotNull(), AGING_BUCKETS[0])
    bucket = F.greatest(
        first_bucket, *(F.when(age_days >= start, start) for start in AGING_BUCKETS[1:])
    )
    return (
        storefront.parse_orders(raw_orders.filter(is_open))
        .groupBy("status", bucket.alias("from_age_days"))
        .agg(
            F.count("*").alias("orders"),
            total(sales.order_value()).alias("order_value"),
        )
    )
