"""Global ranking operators that avoid shuffling a table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import TOTAL_TYPE, total
from tillbook.operators.frames import create_small_dataframe
from tillbook.runtime import materialize


def add_running_totals(
    df: DataFrame, order_by: Sequence[Column], amount_col: str
) -> DataFrame:
    """Add `position`, `running_total` and `grand_total` columns over a total ordering.

    Rows are range-partitioned and each partition is ranked independently. Only one count and one
    sum per partition are collected to compute its starting offsets.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to keep them consistent across both reads.
    partitioned = materialize(partitioned, "ranges")

    offset_rows, running_count, running_sum = [], 0, 0
    partition_stats = partitioned.groupBy("_range").agg(F.count("*"), total(amount_col))
    for partition_id, count, subtotal in sorted(partition_stats.collect()):
        offset_rows.append((partition_id, running_count, running_sum))
        running_count = running_count + count
        running_sum = running_sum + subtotal
    offsets = create_small_dataframe(
        df.sparkSession, offset_rows, f"_range int, _rows bigint, _sum {TOTAL_TYPE}"
    )

    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(F.broadcast(offsets), "_range").select(
        *df.columns,
        (F.col("_rows") + F.row_number().over(window)).alias("position"),
        (F.col("_sum") + F.sum(amount_col).over(window))
        .cast(TOTAL_TYPE)
        .alias("running_total"),
        F.lit(running_sum).cast(TOTAL_TYPE).alias("grand_total"),
    )


def flag_top_score(
    df: DataFrame, key: Sequence[str], score: Column, flag_col: str
) -> DataFrame:
    """Flag only the row with the highest non-null score, breaking ties by the smallest key."""
    top_df = df.filter(score.isNotNull()).orderBy(score.desc(), *key).limit(1)
    flagged = df.join(
        F.broadcast(top_df.select(*key, F.lit(True).alias(flag_col))), list(key), "left"
    )
    return flagged.withColumn(flag_col, F.col(flag_col).isNotNull())
