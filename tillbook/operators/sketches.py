"""Approximate quantiles and distinct counts using mergeable sketches."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.functions.money import TOTAL_TYPE
from tillbook.operators.frames import union_by_name

# The KLL sketch is exact up to this many values. Beyond that, its rank error is about
# 0.014% of the row count (one standard deviation).
QUANTILE_SKETCH_SIZE = 8192

# Each group's sketches are first merged into this many buckets, regardless of the task count.
MERGE_BUCKETS = 256

# 2^14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

UNITS_PER_PESO = 10_000


def estimate_amount_quantiles(
    df: DataFrame, key: Sequence[str], amount: Column, ranks: Mapping[str, float]
) -> DataFrame:
    """Estimate the named quantiles of an amount per key, with the exact count as `rows`.

    Amounts are sketched as integer ten-thousandths, so every estimate is an actual input value.
    """
    bucketed = df.select(
        *key,
        (F.spark_partition_id() % MERGE_BUCKETS).alias("share"),
        (amount * UNITS_PER_PESO).cast("bigint").alias("units"),
    )
    sketches = (
        bucketed.groupBy(*key, "share")
        .agg(F.kll_sketch_agg_bigint("units", QUANTILE_SKETCH_SIZE).alias("sketch"))
        .groupBy(*key)
        .agg(F.kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"))
    )

    def get_quantile(rank: float) -> Column:
        units = F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank))
        return (units.cast(TOTAL_TYPE) / UNITS_PER_PESO).cast(TOTAL_TYPE)

    return sketches.select(
        *key,
        F.kll_sketch_get_n_bigint("sketch").alias("rows"),
        *(get_quantile(rank).alias(name) for name, rank in ranks.items()),
    )


def distinct_sketch(column: str) -> Column:
    """Aggregate a column's distinct values into a HyperLogLog sketch."""
    return F.hll_sketch_agg(column, DISTINCT_SKETCH_BITS)


def build_trailing_sketches(
    daily_sketches: DataFrame, spans: Sequence[int]
) -> DataFrame:
    """Return two `sketch` rows per `date` and `span` that together cover the trailing window.

    Dates are split into blocks of `span` days, so each window is a suffix of one block plus a
    prefix of the next. Two cumulative merges produce all of these, regardless of window length.

    Args:
        daily_sketches: One `sketch` per `date`.
    """
    span = F.explode(F.lit(list(spans))).alias("span")
    exploded = daily_sketches.select(
        "date", "sketch", span, F.unix_date("date").alias("day")
    )
    block = Window.partitionBy("span", F.floor(F.col("day") / F.col("span")))

    def merge_sketches(window: WindowSpec) -> Column:
        # Merging zero sketches would return an empty sketch at Spark's lower default precision.
        return F.when(
            F.count("sketch").over(window) > 0, F.hll_union_agg("sketch").over(window)
        )

    prefixes = exploded.withColumn("sketch", merge_sketches(block.orderBy("day")))

    # A window may start on a day with no sketch, so add a placeholder row to get that day's suffix.
    placeholders = exploded.select(
        "date", "span", (F.col("day") - F.col("span") + 1).alias("day")
    )
    suffixes = union_by_name(exploded.drop("date"), placeholders)
    suffixes = suffixes.withColumn(
        "sketch", merge_sketches(block.orderBy(F.desc("day")))
    ).dropna(subset="date")
    return union_by_name(prefixes, suffixes).drop("day")
