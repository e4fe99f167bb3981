"""Measure ingestion latency and detect missing dates in source tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import business_date
from tillbook.functions.money import safe_divide
from tillbook.functions.text import read_date, read_time
from tillbook.operators.frames import union_by_name
from tillbook.sources.catalog import Source, Sources
from tillbook.sources.schemas import EXTRACTED_AT


def delivery_delays(spark: SparkSession, source: Source) -> DataFrame:
    """Count each source's rows by the delay in days between event date and extraction.

    `delivered_share` is the cumulative fraction of rows received within that delay. It indicates
    the lookback window that a nightly backfill needs.
    """
    delay = F.datediff(business_date(EXTRACTED_AT), "date").alias("delay_days")
    by_delay = _extract_delivery_times(Sources.of(spark, source)).groupBy(
        "source", delay
    )
    window = Window.partitionBy("source")
    row_count = F.sum("delivered_rows")
    share = safe_divide(
        row_count.over(window.orderBy("delay_days")), row_count.over(window)
    )
    counts_df = by_delay.agg(F.count("*").alias("delivered_rows")).dropna()
    return counts_df.withColumn("delivered_share", share)


def source_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """List the date ranges with no rows between each source's first and last event date.

    In reports, a missed sync looks like a day with no activity. The row counts for the days before
    and after a gap help distinguish the two.
    """
    daily_df = (
        _extract_delivery_times(Sources.of(spark, source))
        .groupBy("source", "date")
        .count()
        .dropna()
    )
    window = Window.partitionBy("source").orderBy("date")
    next_date = F.lead("date").over(window)
    return daily_df.select(
        "source",
        F.date_add("date", 1).alias("first_day"),
        F.date_sub(next_date, 1).alias("last_day"),
        (F.datediff(next_date, "date") - 1).alias("days"),
        F.col("count").alias("rows_before"),
        F.lead("count").over(window).alias("rows_after"),
    ).filter(F.col("days") > 0)


def _extract_delivery_times(sources: Sources) -> DataFrame:
    """Return the `source`, event `date` and extraction time of every row reported by date."""
    event_dates = {
        "raw_orders": business_date("created_at"),
        "raw_refunds": business_date("created_at"),
        "raw_market_shipments": business_date(read_time("purchase_date")),
        "raw_settlements": business_date(read_time("posted_date")),
        "raw_sponsored_reports": read_date("report_date"),
        "raw_insights": read_date("date_start"),
    }
    return union_by_name(
        *(
            sources[table].select(
                F.lit(table).alias("source"), event_date.alias("date"), EXTRACTED_AT
            )
            for table, event_date in event_dates.items()
        )
    )
