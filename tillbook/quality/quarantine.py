"""Quarantine raw rows that would fail a strict build."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.frames import union_by_name
from tillbook.runtime import map_concurrently
from tillbook.sources.catalog import Source, Sources
from tillbook.sources.warehouse import Target, Warehouse
from tillbook.staging.readability import CHECKS, bad_columns, find_malformed_values

CLEAN, QUARANTINED = "clean", "quarantined"


def raw_value_quarantine(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Split each raw table into clean and quarantined rows, and count invalid rows per column.

    Rows are stored unchanged. Both partitions are written in one pass and published atomically, so
    their union always equals the input. Read them with `load_clean_sources` and
    `read_quarantined_rows`.
    """
    sources = Sources.of(spark, source)
    warehouse = Warehouse.of(spark, target)

    def split_table(table: str) -> DataFrame:
        checked_df = sources[table].withColumn("bad_columns", bad_columns(table))
        status = F.when(F.size("bad_columns") == 0, CLEAN).otherwise(QUARANTINED)
        warehouse[table].replace(checked_df, status)
        return _count_invalid_rows_per_column(table, warehouse[table].read())

    return union_by_name(*map_concurrently(spark, split_table, CHECKS))


def load_clean_sources(spark: SparkSession, source: Source, target: Target) -> Sources:
    """Return sources for a strict build, with each checked table replaced by its clean rows."""
    warehouse = Warehouse.of(spark, target)
    clean_dfs = {
        table: warehouse[table].read([CLEAN]).drop("bad_columns") for table in CHECKS
    }
    return Sources.of(spark, source).replacing(**clean_dfs)


def read_quarantined_rows(spark: SparkSession, target: Target, table: str) -> DataFrame:
    """Read the quarantined rows of a raw table, including their `bad_columns`."""
    return Warehouse.of(spark, target)[table].read([QUARANTINED])


def unreadable_values(spark: SparkSession, source: Source) -> DataFrame:
    """List each distinct malformed value that staging treats as missing, with its row count.

    This exposes connector formatting errors, such as thousands separators, so they can be fixed
    upstream.
    """
    malformed_df = find_malformed_values(Sources.of(spark, source), CHECKS)
    return malformed_df.groupBy("source", "column_name", "value").agg(
        F.count("*").alias("occurrences")
    )


def _count_invalid_rows_per_column(table: str, checked_df: DataFrame) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(table).alias("source"),
            F.lit(name).alias("column_name"),
            F.count("*").alias("checked_rows"),
            F.count_if(F.array_contains("bad_columns", name)).alias("bad_rows"),
        )
        for name in CHECKS[table]
    ]
    return checked_df.agg(F.array(*column_stats).alias("lines")).select(
        F.inline("lines")
    )
