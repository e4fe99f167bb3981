"""SCD Type 2 history of each order's payment status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import day_key, collect_day_keys
from tillbook.incremental.batches import Batch, summarize_delivery_days, pending_batches
from tillbook.operators.frames import build_data_skipping_filter
from tillbook.operators.periods import state_periods
from tillbook.operators.skew import lookup_join
from tillbook.operators.versions import newest
from tillbook.runtime import materialize, temporary_tables
from tillbook.sources.catalog import Source, Sources
from tillbook.sources.schemas import ORDER_SOURCES, columns_through
from tillbook.sources.warehouse import StoredTable, Target, Warehouse


def order_status_history(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Update and return the validity periods of each order's payment status.

    `order_versions` retains the status columns of every version, because a late-arriving version
    can split an existing period. Periods are recomputed only for the orders in each sync.
    """
    sources = Sources.of(spark, source)
    warehouse = Warehouse.of(spark, target)
    versions = warehouse["order_versions"]
    history = warehouse["order_status_history"]
    for feed in ORDER_SOURCES:
        feed_df = sources[feed].select(columns_through(feed, "financial_status"))
        _apply_pending_batches(
            feed_df.dropna(subset=["id", "updated_at"]), feed, versions, history
        )
    return history.read()


def build_state_periods(versions: DataFrame) -> DataFrame:
    """Build status validity periods from raw order versions."""
    states = newest(versions, ["id", "updated_at"]).select(
        F.col("id").alias("order_id"),
        "updated_at",
        F.col("financial_status").alias("status"),
        F.col("cancelled_at").isNotNull().alias("is_cancelled"),
    )
    return state_periods(states, "order_id", "updated_at", ["status", "is_cancelled"])


def _apply_pending_batches(
    df: DataFrame, feed: str, versions: StoredTable, history: StoredTable
) -> None:
    landed = summarize_delivery_days(df, feed)
    for batch in pending_batches(df, feed, versions, landed=landed):
        # Sort so that each file covers a narrow id range and lookups by id can skip most files.
        versions.append(batch.rows.orderBy("id", "updated_at"), **batch.progress)
    for batch in pending_batches(df, feed, history, landed=landed):
        _recompute_history(batch, versions.read(), history)


@temporary_tables()
def _recompute_history(batch: Batch, versions: DataFrame, history: StoredTable) -> None:
    """Recompute history for the batch's orders, rewriting only partitions with stale periods."""
    start_date = F.col("valid_from").cast("date")
    key_columns = ["order_id", "valid_from"]
    partition_key = day_key(start_date)
    if not history.exists():
        history.append(build_state_periods(versions), partition_key, **batch.progress)
        return

    order_ids = materialize(batch.rows.select("id").distinct(), "order-ids")
    skipping_filter = build_data_skipping_filter(order_ids, "id")

    def filter_to_batch_orders(df: DataFrame) -> DataFrame:
        return lookup_join(df.filter(skipping_filter), order_ids, "id", "semi")

    recomputed_df = materialize(
        build_state_periods(filter_to_batch_orders(versions)), "periods"
    )
    stored_df = filter_to_batch_orders(
        history.read().withColumnRenamed("order_id", "id")
    ).toDF(*recomputed_df.columns)
    stored_df = materialize(stored_df, "stored-periods")
    stale_keys = materialize(
        stored_df.subtract(recomputed_df).select(key_columns), "outdated-periods"
    )
    days_to_rewrite = collect_day_keys(stale_keys, start_date)
    unchanged_df = lookup_join(
        history.read(days_to_rewrite), stale_keys, key_columns, "anti"
    )
    history.replace_partitions(
        days_to_rewrite,
        recomputed_df.subtract(stored_df),
        partition_key,
        unchanged_df,
        **batch.progress
    )
