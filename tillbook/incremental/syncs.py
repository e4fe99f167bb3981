"""Upserts connector syncs, keeping the latest row per order, shipment line and ad day."""

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import business_date
from tillbook.functions.text import read_time
from tillbook.incremental.batches import summarize_delivery_days, pending_batches
from tillbook.incremental.merging import MergedTable
from tillbook.runtime import run_concurrently
from tillbook.sources.catalog import Source, Sources
from tillbook.sources.schemas import EXTRACTED_AT
from tillbook.sources.warehouse import StoredTable, Target, Warehouse
from tillbook.staging import marketplace, social, storefront

# A backlog is merged in this many batches, so an interrupted run loses only part of the work.
DEFAULT_BATCH_COUNT = 3


def merged_orders(table: StoredTable) -> MergedTable:
    """Return the merge target for raw orders, keyed by id and partitioned by business date."""
    return MergedTable(table, ["id"], business_date("created_at"))


def merged_shipments(table: StoredTable) -> MergedTable:
    """Return the merge target for raw shipments, keyed by sync key and partitioned by business date."""
    return MergedTable(
        table, ["source_row_id"], business_date(read_time("purchase_date"))
    )


def merged_ad_days(table: StoredTable) -> MergedTable:
    """Return the merge target for raw ad metrics, keyed by ad and date.

    Withdrawn days are kept as tombstones so that older rows cannot restore them.
    """
    return MergedTable(
        table, social.AD_DAY_KEY, F.col("insight_date"), day_is_in_key=True
    )


def orders_sync_merge(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Upsert order syncs into `current_orders` and return the latest version of each order.

    A pending order becomes valid once paid, and a cancelled order becomes invalid. Rows without
    an id are quarantined in `orders_set_aside`.
    """
    sources = Sources.of(spark, source)
    warehouse = Warehouse.of(spark, target)
    merged_table = merged_orders(warehouse["current_orders"])
    quarantine_table = warehouse["orders_set_aside"]
    merge_pending_batches(
        merged_table, quarantine_table, sources["raw_orders"], "raw_orders", 1
    )
    merge_pending_batches(
        merged_table,
        quarantine_table,
        sources["raw_order_updates"],
        "raw_order_updates",
        batches,
    )

    is_valid = F.coalesce(storefront.is_valid_order(), F.lit(False)).alias("is_valid")
    return storefront.parse_orders(
        merged_table.table.read(), "updated_at", is_valid
    ).select(
        "order_id",
        "source_row_id",
        "order_date",
        "status",
        "gross_revenue",
        "discounts",
        "updated_at",
        "is_valid",
    )


def marketplace_sync_merge(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Upsert overlapping marketplace reports into `current_shipments`, one row per shipment line.

    Rows without an order are quarantined in `shipments_set_aside`.
    """
    sources = Sources.of(spark, source)
    warehouse = Warehouse.of(spark, target)
    merged_table = merged_shipments(warehouse["current_shipments"])
    shipments = marketplace.with_sync_key(sources["raw_market_shipments"])
    merge_pending_batches(
        merged_table,
        warehouse["shipments_set_aside"],
        shipments,
        "raw_market_shipments",
        batches,
    )

    return marketplace.get_sold_lines(merged_table.table.read(), EXTRACTED_AT).select(
        "source_row_id",
        "order_id",
        "order_date",
        "sku",
        "quantity",
        "gross_revenue",
        "discounts",
        F.col(EXTRACTED_AT).alias("synced_at"),
    )


def insights_restatement_merge(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Upsert ad metrics into `current_ad_days`, replacing earlier values with restated ones.

    A day restated without a spend value is treated as withdrawn and excluded from the result.
    Rows without an ad id or a parseable date are quarantined in `ad_days_set_aside`.
    """
    sources = Sources.of(spark, source)
    warehouse = Warehouse.of(spark, target)
    merged_table = merged_ad_days(warehouse["current_ad_days"])
    insights = social.with_insight_date(sources["raw_insights"])
    merge_pending_batches(
        merged_table, warehouse["ad_days_set_aside"], insights, "raw_insights", batches
    )

    return social.stage_insights(
        merged_table.table.read(), "campaign_id", EXTRACTED_AT
    ).select(
        *social.AD_DAY_KEY,
        "campaign_id",
        "spend",
        "impressions",
        "clicks",
        "conversions",
        "conversion_value",
        F.col(EXTRACTED_AT).alias("synced_at"),
    )


def merge_pending_batches(
    merged_table: MergedTable,
    quarantine_table: StoredTable,
    df: DataFrame,
    feed: str,
    batches: int,
) -> None:
    """Merge a feed's pending batches, and append rows with null keys to `quarantine_table`.

    Each table commits its checkpoint atomically with its data, so an interrupted run resumes
    where it stopped and a rerun is a no-op.
    """
    landed = summarize_delivery_days(df, feed)

    def merge_keyed_rows() -> None:
        for batch in pending_batches(df, feed, merged_table.table, batches, landed):
            merged_table.merge(batch.rows, **batch.progress)

    def quarantine_null_key_rows() -> None:
        for batch in pending_batches(df, feed, quarantine_table, landed=landed):
            null_key_df = batch.rows.filter(
                reduce(operator.or_, map(F.isnull, merged_table.key))
            )
            new_df = (
                null_key_df.exceptAll(quarantine_table.read())
                if batch.overlaps
                else null_key_df
            )
            quarantine_table.append(new_df, **batch.progress)

    run_concurrently(df.sparkSession, merge_keyed_rows, quarantine_null_key_rows)
