"""Streaming ad totals and alerts that account for the platform restating recent days.

Each micro-batch is upserted into a table with one row per ad and day. The affected months are
re-aggregated per ad, and the output is built from those small monthly summaries, not the daily rows.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import month_of
from tillbook.functions.money import amount_totals, integer_totals
from tillbook.incremental.syncs import merged_ad_days
from tillbook.marts.creatives import active_period, metric_totals, roas
from tillbook.operators.periods import merge_adjacent_spans
from tillbook.sources.catalog import Source, Sources
from tillbook.sources.warehouse import Target, Warehouse
from tillbook.staging import social
from tillbook.streaming.sinks import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    refresh_changed_months,
    run_stream,
)

# Minimum consecutive days of spend without a purchase needed to raise an alert.
MIN_WASTED_DAYS = 5

Transform = Callable[[DataFrame], DataFrame]


def stream_ad_totals(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain `ad_totals`: lifetime metrics and ROAS per ad, counting each day once."""
    sources = Sources.of(spark, source)
    warehouse = Warehouse.of(spark, target)
    return _run_incremental_aggregation(
        sources,
        warehouse,
        pace,
        "ad_totals",
        _aggregate_monthly_totals,
        _aggregate_lifetime_totals,
    )


def stream_wasted_spend_alerts(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain `wasted_spend_alerts`: streaks of five or more days of spend without a purchase.

    Late or restated data may extend, merge, split or retract alerts.
    """
    sources = Sources.of(spark, source)
    warehouse = Warehouse.of(spark, target)
    return _run_incremental_aggregation(
        sources,
        warehouse,
        pace,
        "wasted_spend_alerts",
        _find_wasted_spend_streaks,
        _build_alerts,
    )


def _run_incremental_aggregation(
    sources: Sources,
    warehouse: Warehouse,
    pace: TriggerConfig,
    table_name: str,
    aggregate_monthly: Transform,
    combine_months: Transform,
) -> DataFrame:
    daily_table = merged_ad_days(warehouse[f"{table_name}_days"])
    monthly_table = warehouse[f"{table_name}_months"]

    def process_batch(batch_df: DataFrame, _: int) -> None:
        daily_table.merge(batch_df)
        refresh_changed_months(
            daily_table,
            monthly_table,
            lambda raw_insights: aggregate_monthly(social.stage_insights(raw_insights)),
            "month",
        )
        warehouse[table_name].replace(combine_months(monthly_table.read()))

    metrics = social.with_insight_date(
        sources.stream("raw_insights", pace.files_per_batch)
    )
    return run_stream(metrics, warehouse, table_name, process_batch, pace)


def _aggregate_monthly_totals(days: DataFrame) -> DataFrame:
    period_exprs = active_period("insight_date", "insight_date")
    return (
        days.withColumnRenamed("conversion_value", "revenue")
        .groupBy("ad_id", month_of("insight_date").alias("month"))
        .agg(F.count("*").alias("days"), *metric_totals(), *period_exprs)
    )


def _aggregate_lifetime_totals(months: DataFrame) -> DataFrame:
    ad_totals = months.groupBy("ad_id").agg(
        *integer_totals("days"), *metric_totals(), *active_period()
    )
    return ad_totals.select("*", roas())


def _find_wasted_spend_streaks(days: DataFrame) -> DataFrame:
    """Find each month's wasted-spend streaks that meet the threshold or may cross a month boundary."""
    wasted_days = days.filter(
        (F.col("spend") > 0) & (F.col("conversions") <= 0)
    ).select(
        "ad_id",
        month_of("insight_date").alias("month"),
        F.col("insight_date").alias("first_day"),
        F.col("insight_date").alias("last_day"),
        "spend",
    )
    streaks = merge_adjacent_spans(
        wasted_days, ["ad_id", "month"], *amount_totals("spend")
    )
    month = F.col("month")
    at_month_boundary = (F.col("first_day") == month) | (
        F.col("last_day") == F.last_day(month)
    )
    return streaks.filter(at_month_boundary | (_streak_length() >= MIN_WASTED_DAYS))


def _build_alerts(pieces: DataFrame) -> DataFrame:
    streaks = merge_adjacent_spans(pieces, ["ad_id"], *amount_totals("spend")).filter(
        _streak_length() >= MIN_WASTED_DAYS
    )
    return streaks.select(
        "ad_id", "first_day", "last_day", _streak_length().alias("days"), "spend"
    )


def _streak_length() -> Column:
    return F.datediff("last_day", "first_day") + 1
