"""Time series operators: validity periods, date spines and lagged values."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.columns import as_column
from tillbook.functions.dates import hour_of


def state_periods(
    df: DataFrame, key: str, time_col: str, state_cols: Sequence[str]
) -> DataFrame:
    """Collapse a key's consecutive same-state versions into `valid_from`/`valid_to` periods.

    Runs are first detected within each hour. Only an hour's first and last run can merge with a
    neighbour, so only those are compared across hours and no task gets every version of a hot key.

    Args:
        df: Version history with at most one row per key and timestamp.
    """
    states = df.select(
        key, F.col(time_col).alias("valid_from"), F.struct(*state_cols).alias("state")
    )
    start = F.col("valid_from")
    hour_window = Window.partitionBy(key, "hour").orderBy(start)
    hourly_runs = (
        states.withColumn("hour", hour_of(start))
        .withColumn("before", F.lag("state").over(hour_window))
        .filter(~F.col("state").eqNullSafe(F.col("before")))
        .withColumn("valid_to", F.lead(start).over(hour_window))
    )

    # An hour's interior runs are already final, so each gets its own partition in the next window.
    has_previous = F.col("before").isNotNull()
    is_interior = has_previous & F.col("valid_to").isNotNull()
    boundary_window = Window.partitionBy(key, "alone").orderBy(start)
    starts_period = has_previous | ~F.col("state").eqNullSafe(
        F.lag("state").over(boundary_window)
    )
    end = F.coalesce("valid_to", F.lead(start).over(boundary_window))
    return (
        hourly_runs.withColumn("alone", F.when(is_interior, start))
        .withColumns({"opens": starts_period, "valid_to": end})
        .withColumn("period", F.count_if("opens").over(boundary_window))
        .groupBy(key, "alone", "period", "state")
        .agg(
            F.min(start).alias("valid_from"),
            F.max_by("valid_to", start).alias("valid_to"),
        )
        .select(key, "valid_from", "valid_to", "state.*")
    )


def merge_adjacent_spans(
    spans: DataFrame, key: Sequence[str], *aggs: Column
) -> DataFrame:
    """Merge each key's contiguous `first_day` to `last_day` spans (gaps and islands).

    A key's spans must not overlap, which bounds their count by the number of calendar days.
    """
    window = Window.partitionBy(*key).orderBy("first_day")
    gap = F.datediff("first_day", F.lag("last_day").over(window))
    return (
        spans.withColumn("after_gap", gap > 1)
        .withColumn("run", F.count_if("after_gap").over(window))
        .groupBy(*key, "run")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            *aggs,
        )
        .drop("run")
    )


def build_date_spine(df: DataFrame) -> DataFrame:
    """Return one row per calendar `date` from the earliest to the latest date in the input."""
    date_range = df.agg(F.sequence(F.min("date"), F.max("date")).alias("dates"))
    return date_range.select(F.explode("dates").alias("date"))


def collect_lagged_values(
    df: DataFrame, value: Column | str, offsets: Iterable[int], *key: str
) -> DataFrame:
    """Build `earlier`, a map from day offset to lagged value, for each key and `date`.

    Each row is exploded and shifted forward by each offset, so a target date needs no input row,
    missing days are never filled from other days, and the series is not shuffled into one task.

    Args:
        df: At most one row per key and `date`.
    """
    exploded = df.select(
        *key,
        "date",
        F.explode(F.lit(list(offsets))).alias("offset"),
        as_column(value).alias("value"),
    )
    lagged_values = F.map_from_entries(F.collect_list(F.struct("offset", "value")))
    target_date = F.date_add("date", "offset").alias("date")
    return exploded.groupBy(*key, target_date).agg(lagged_values.alias("earlier"))
