"""Audit raw tables for freshness and duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import integer_total
from tillbook.operators.frames import create_small_dataframe, union_by_name
from tillbook.sources.catalog import Source, Sources
from tillbook.sources.schemas import EXTRACTED_AT, SYNC_KEYS

FINGERPRINT_COLUMNS = ("fingerprint_high", "fingerprint_low")


def source_sync_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report row counts, exact duplicates, null and duplicate keys, and freshness per raw table.

    A key is conflicting when its rows differ in more than their extraction time. Rows with the
    same key are compared by a 128-bit fingerprint to avoid shuffling JSON documents.
    """
    sources = Sources.of(spark, source)
    group_keys = ["source", "keyed", "key_start", "key_end"]
    distinct_df = (
        union_by_name(
            *(_fingerprint_rows(table, sources[table]) for table in SYNC_KEYS)
        )
        .groupBy(*group_keys, *FINGERPRINT_COLUMNS, EXTRACTED_AT)
        .agg(F.count("*").alias("copies"))
    )
    high, low = FINGERPRINT_COLUMNS
    key_stats_df = distinct_df.groupBy(*group_keys).agg(
        F.sum("copies").alias("rows"),
        F.sum(F.col("copies") - 1).alias("repeats"),
        ((F.min(high) < F.max(high)) | (F.min(low) < F.max(low))).alias("conflicting"),
        F.max(EXTRACTED_AT).alias(EXTRACTED_AT),
    )
    all_tables_df = create_small_dataframe(
        spark, [(table,) for table in SYNC_KEYS], "source string"
    )
    has_key = F.col("keyed")
    return (
        union_by_name(key_stats_df, all_tables_df)
        .groupBy("source")
        .agg(
            integer_total("rows").alias("total_rows"),
            integer_total("repeats").alias("exact_repeats"),
            integer_total(F.when(~has_key, F.col("rows"))).alias("null_key_rows"),
            F.count_if(has_key).alias("distinct_keys"),
            F.count_if(has_key & (F.col("rows") > 1)).alias("repeated_keys"),
            F.count_if(has_key & F.col("conflicting")).alias("conflicting_keys"),
            F.max(EXTRACTED_AT).alias("last_extracted_at"),
        )
    )


def _fingerprint_rows(table: str, df: DataFrame) -> DataFrame:
    keys = SYNC_KEYS[table]
    key_start = F.col(keys[0]).cast("string")
    key_end = F.col(keys[1]) if keys[1:] else F.lit("")
    payload = [name for name in df.columns if name not in (*keys, EXTRACTED_AT)]
    # xxhash64 skips nulls, so include a null flag for each column in the hash.
    null_flags = [F.isnull(name) for name in payload]
    return df.select(
        F.lit(table).alias("source"),
        (key_start.isNotNull() & key_end.isNotNull()).alias("keyed"),
        key_start.alias("key_start"),
        key_end.alias("key_end"),
        *(
            F.xxhash64(F.lit(name), *null_flags, *payload).alias(name)
            for name in FINGERPRINT_COLUMNS
        ),
        EXTRACTED_AT,
    )
