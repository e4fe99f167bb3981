"""Join strategies for skewed keys.

Spark's adaptive skew handling does not apply when one side of a join is an aggregate on the join
key, which is the usual case here.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.runtime import materialize, get_shuffle_partitions

# Broadcast threshold for manually maintained lookup tables, such as the cost list.
SMALL_TABLE_BYTES = 16 * 2**20

# A key that exceeds the target rows per salt bucket is split into multiple buckets, capped at
# the parallelism of a large cluster.
ROWS_PER_SLICE = 20_000
MAX_SALT_BUCKETS = 10_000

# Salt buckets are hash-partitioned, so several per task are needed to leave few tasks idle.
SALT_BUCKETS_PER_TASK = 4

# Only this many top keys are salted. Any other key has under a ten-thousandth of the rows.
MAX_HOT_KEYS = 10_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is derived from the input file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame is within the session's auto-broadcast join threshold."""
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= conf.autoBroadcastJoinThreshold()


def broadcast_if_small(df: DataFrame, limit: int = SMALL_TABLE_BYTES) -> DataFrame:
    """Add a broadcast hint if the DataFrame fits the limit; a larger one is shuffled as usual."""
    return F.broadcast(df) if estimate_size_bytes(df) <= limit else df


def skew_aware_join(
    many: DataFrame,
    few: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
    counted_in: str | None = None,
) -> DataFrame:
    """Join `many` to `few` (inner, left, semi or anti), handling hot keys in `many`.

    If `few` can be broadcast, `many` is not shuffled and skew is harmless. Otherwise the join
    is salted.
    """
    key = [key] if isinstance(key, str) else list(key)
    if fits_broadcast(few):
        return many.join(few, key, how)
    return salted_join(many, few, key, how, counted_in)


def lookup_join(
    many: DataFrame, few: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a `skew_aware_join` tuned for rows that are expensive to shuffle, such as full texts.

    Avoiding the shuffle justifies a higher broadcast threshold than the session's. `few` should
    be a stored table so that its size is known.
    """
    if estimate_size_bytes(few) <= SMALL_TABLE_BYTES:
        return many.join(
            F.broadcast(few), key if isinstance(key, str) else list(key), how
        )
    return skew_aware_join(many, few, key, how)


def fanout_join(many: DataFrame, few: DataFrame, key: list[str]) -> DataFrame:
    """Inner join deduplicated inputs whose output can be much larger than either side.

    Keys are salted by output row count rather than input row count. The partition count is fixed
    because adaptive query execution sizes tasks by their input.
    """
    num_partitions = get_shuffle_partitions(many.sparkSession)
    left_counts, right_counts = (df.groupBy(*key).count() for df in (many, few))
    key_counts = left_counts.toDF(*key, "_left").join(
        right_counts.toDF(*key, "_right"), key
    )
    output_rows = F.col("_left").cast("double") * F.col("_right")
    num_buckets = F.least(
        F.ceil(output_rows / ROWS_PER_SLICE),
        "_left",
        F.lit(SALT_BUCKETS_PER_TASK * num_partitions),
    )
    inputs = _salt_join_inputs(
        many, few, key, _find_hot_keys(key_counts, key, num_buckets)
    )
    salted, replicated = (
        df.repartition(num_partitions, *key, "_slice") for df in inputs
    )
    return salted.join(replicated, [*key, "_slice"]).drop("_slice")


def salted_join(
    many: DataFrame,
    few: DataFrame,
    key: list[str],
    how: str = "inner",
    counted_in: str | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of `many`.

    The keys of `many` are counted eagerly. Only hot-key rows of `few` are replicated, once per
    salt bucket. The salt is a hash of the row's values, so it is deterministic across task retries.
    Duplicate rows therefore share a bucket: if there can be many, use `collapse_duplicates` first.

    Args:
        counted_in: A column of `few` with each key's row count in `many`, to avoid recounting.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a salted join is inner, left, semi or anti, not {how}")
    key_counts = (
        few if counted_in else many.groupBy(*key).agg(F.count("*").alias("_rows"))
    )
    hot_keys = _find_hot_keys(
        key_counts, key, F.ceil(F.col(counted_in or "_rows") / ROWS_PER_SLICE)
    )
    if hot_keys.isEmpty():
        return many.join(few, key, how)
    salted, replicated = _salt_join_inputs(many, few, key, hot_keys)
    return salted.join(replicated, [*key, "_slice"], how).drop("_slice")


def collapse_duplicates(df: DataFrame, count_col: str) -> DataFrame:
    """Deduplicate rows, storing each row's number of occurrences in `count_col`."""
    return df.groupBy(df.columns).agg(F.count("*").alias(count_col))


def expand_duplicates(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row `count_col` times, distributing large counts across tasks."""
    columns = [name for name in df.columns if name != count_col]
    count = F.col(count_col)
    num_partitions = get_shuffle_partitions(df.sparkSession)
    step = F.least(
        F.ceil(count / (SALT_BUCKETS_PER_TASK * num_partitions)), F.lit(ROWS_PER_SLICE)
    )
    chunk_end = F.least(F.col("_first") + step - 1, count)
    return (
        df.withColumn("_first", F.explode(F.sequence(F.lit(1), count, step)))
        .repartition(num_partitions, *columns, "_first")
        .withColumn("_copy", F.explode(F.sequence("_first", chunk_end)))
        .select(columns)
    )


def _salt_join_inputs(
    many: DataFrame, few: DataFrame, key: list[str], hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Assign each row of `many` a salt (`_slice`) and replicate `few` across each key's salts."""
    num_buckets = F.coalesce("_slices", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        # Struct equality is null-safe for fields, so skewed null keys are salted too.
        joined = df.join(
            F.broadcast(hot_keys), F.struct(*key) == F.col("_hot_key"), "left"
        )
        return joined.select(*df.columns, salt.alias("_slice"))

    salted = add_salt(many, F.pmod(F.xxhash64(*many.columns), num_buckets))
    return salted, add_salt(few, F.explode(F.sequence(F.lit(0), num_buckets - 1)))


def _find_hot_keys(
    key_counts: DataFrame, key: list[str], num_buckets: Column
) -> DataFrame:
    hot_keys = (
        key_counts.select(
            *key, F.least(num_buckets, F.lit(MAX_SALT_BUCKETS)).alias("_slices")
        )
        .filter(F.col("_slices") > 1)
        .orderBy(F.desc("_slices"), *key)
        .limit(MAX_HOT_KEYS)
        .select(F.struct(*key).alias("_hot_key"), "_slices")
    )
    return materialize(hot_keys, "hot-keys")
