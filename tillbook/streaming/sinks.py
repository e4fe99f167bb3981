"""Helpers for writing streaming queries to warehouse tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.dates import month_key, to_month_keys
from tillbook.incremental.merging import MergedTable
from tillbook.operators.frames import create_small_dataframe
from tillbook.sources.warehouse import StoredTable, Warehouse

# Sentinel batch ID used to create an empty output table when a stream has received no rows yet.
NO_BATCH_ID = -1

ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Batch size and trigger settings for a file stream.

    Attributes:
        files_per_batch: Maximum number of files per source table in each micro-batch.
        every: Poll for new files at this interval, such as `5 minutes`, until the query is
            stopped. If unset, the stream stops after processing all available files.
    """

    files_per_batch: int = 1000
    every: str | None = None


DEFAULT_TRIGGER = TriggerConfig()


def run_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_config: TriggerConfig,
    output_mode: str = "append",
) -> DataFrame:
    """Run `process_batch` on each micro-batch and return its output table when the query terminates.

    Spark may replay the last batch after a restart, so `process_batch` must be idempotent.
    """
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = writer.option(
        "checkpointLocation", warehouse.stream_checkpoint(table_name)
    )
    trigger_kwargs = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    writer.trigger(**trigger_kwargs).start().awaitTermination()
    if not warehouse[table_name].exists():
        process_batch(
            create_small_dataframe(warehouse.spark, [], stream_df.schema), NO_BATCH_ID
        )
    return warehouse[table_name].read()


def refresh_changed_months(
    source_table: MergedTable,
    summary_table: StoredTable,
    summarize: Callable[[DataFrame], DataFrame],
    date_col: str,
) -> None:
    """Recompute a summary's monthly partitions whose source rows have changed since the last write.

    Args:
        date_col: The summary's date column, which must fall in the same month as its source rows.
    """
    changed_months = to_month_keys(
        source_table.days_changed_since(summary_table.note("rows_version", 0))
    )
    updated_summary = summarize(source_table.read_months(changed_months))
    source_version = source_table.table.latest().number
    summary_table.replace_partitions(
        changed_months,
        updated_summary,
        month_key(date_col),
        rows_version=source_version,
    )


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for streams started in this context, unless one is already set."""
    unset_keys = [
        key for key in ROCKSDB_STATE_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, ROCKSDB_STATE_CONFIG[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
