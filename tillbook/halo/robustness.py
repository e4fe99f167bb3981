"""Robustness checks and confidence intervals for the halo correlations."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.statistics import linear_fit_aggregates, pearson
from tillbook.marts.halo import build_lagged_pairs
from tillbook.operators.skew import broadcast_if_small
from tillbook.runtime import materialize
from tillbook.settings import HALO_LAGS
from tillbook.sources.catalog import Source, Sources

MIN_PAIRS = 30

# A residual sum of squares below this fraction of the raw sum of squares is rounding noise.
PERFECT_FIT_TOLERANCE = 1e-27

BOOTSTRAP_BLOCK_SIZE = 7
RESAMPLES = 4000
CI_QUANTILES = (0.025, 0.975)


def halo_adjusted(
    spark: SparkSession, source: Source, lags: Iterable[int] = HALO_LAGS
) -> DataFrame:
    """Compute halo correlations controlling for linear trend and day-of-week seasonality.

    Demeaning spend, revenue and time by weekday, then regressing out the demeaned time, gives
    the residuals of the joint fit (the Frisch-Waugh-Lovell theorem).
    """
    pairs = build_lagged_pairs(Sources.of(spark, source), lags)
    lag_window = Window.partitionBy("lag_days")
    weekday_window = Window.partitionBy("lag_days", F.weekday("date"))
    variables = {
        "x": F.col("spend").cast("double"),
        "y": F.col("revenue").cast("double"),
        "time": F.datediff("date", F.min("date").over(lag_window)),
    }

    def detrend(name: str) -> Column:
        return F.col(name) - F.col("time") * F.regr_slope(name, "time").over(lag_window)

    def has_residual_variance(residual: str, original: str) -> Column:
        return F.sum(F.col(residual) ** 2) > PERFECT_FIT_TOLERANCE * F.sum(
            F.col(original) ** 2
        )

    pair_count, raw_correlation, _ = linear_fit_aggregates("spend", "revenue")
    _, correlation, slope = linear_fit_aggregates("x", "y")
    return (
        pairs.withColumns(variables)
        .withColumns(
            {name: F.col(name) - F.avg(name).over(weekday_window) for name in variables}
        )
        .withColumns({name: detrend(name) for name in "xy"})
        .groupBy("lag_days")
        .agg(
            pair_count,
            raw_correlation.alias("raw_correlation"),
            correlation.alias("adjusted_correlation"),
            slope.alias("adjusted_impact"),
            (
                has_residual_variance("x", "spend")
                & has_residual_variance("y", "revenue")
            ).alias("unexplained"),
        )
        .filter((F.col("pairs") >= MIN_PAIRS) & F.col("unexplained"))
        .drop("unexplained")
    )


def halo_confidence_intervals(
    spark: SparkSession,
    source: Source,
    lags: Iterable[int] = HALO_LAGS,
    resamples: int = RESAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Compute a 95% confidence interval for each halo correlation by circular block bootstrap.

    Week-long blocks are resampled because daily values are autocorrelated. Every possible block
    is pre-aggregated once, so a resample only adds up its block sums. Sampling uses seeded
    hashes to stay deterministic across task retries.
    """
    lag_window = Window.partitionBy("lag_days")
    pair_count, correlation, _ = linear_fit_aggregates("spend", "revenue", lag_window)
    spend = F.col("spend").cast("double")
    revenue = F.col("revenue").cast("double")
    series = build_lagged_pairs(Sources.of(spark, source), lags).select(
        "lag_days",
        pair_count,
        correlation,
        (F.row_number().over(lag_window.orderBy("date")) - 1).alias("place"),
        (spend - F.median(spend).over(lag_window)).alias("x"),
        (revenue - F.median(revenue).over(lag_window)).alias("y"),
    )
    series = series.filter(
        (F.col("pairs") >= MIN_PAIRS) & F.col("correlation").isNotNull()
    )
    blocks = materialize(_compute_block_sums(series), "blocks")

    sampled_blocks = _sample_blocks(blocks, resamples, seed).join(
        broadcast_if_small(blocks), _BLOCK_KEYS
    )
    resampled = sampled_blocks.groupBy(*_FIT_COLUMNS, "resample").agg(
        _correlation_of_blocks().alias("resampled")
    )
    bounds = F.percentile("resampled", list(CI_QUANTILES))
    return resampled.groupBy(*_FIT_COLUMNS).agg(
        bounds[0].alias("lower"), bounds[1].alias("upper")
    )


_FIT_COLUMNS = ["lag_days", "pairs", "correlation"]
_BLOCK_KEYS = ["lag_days", "start", "length"]


def _compute_block_sums(series: DataFrame) -> DataFrame:
    """Pre-aggregate every candidate block, at both the full and the truncated final length."""
    last_block_length = (F.col("pairs") - 1) % BOOTSTRAP_BLOCK_SIZE + 1
    x, y = F.col("x"), F.col("y")
    sum_terms = {"x": x, "y": y, "xx": x * x, "yy": y * y, "xy": x * y}
    block_lengths = F.array_distinct(
        F.array(F.lit(BOOTSTRAP_BLOCK_SIZE), last_block_length)
    )
    return (
        series.withColumn("length", F.explode(block_lengths))
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.col("length") - 1)))
        .groupBy(
            *_FIT_COLUMNS,
            F.pmod(F.col("place") - F.col("step"), "pairs").alias("start"),
            "length",
        )
        .agg(
            *(F.sum(term).alias(f"sum_{name}") for name, term in sum_terms.items()),
            *(F.min(name).alias(f"least_{name}") for name in "xy"),
            *(F.max(name).alias(f"most_{name}") for name in "xy"),
        )
    )


def _sample_blocks(blocks: DataFrame, resamples: int, seed: int) -> DataFrame:
    """Sample block keys with replacement for each lag and resample."""
    lags = blocks.select("lag_days", "pairs").distinct()
    lag_resamples = lags.withColumn(
        "resample", F.explode(F.sequence(F.lit(1), F.lit(resamples)))
    )
    num_partitions = blocks.sparkSession.sparkContext.defaultParallelism
    block_offset = F.explode(
        F.sequence(F.lit(0), F.col("pairs") - 1, F.lit(BOOTSTRAP_BLOCK_SIZE))
    )
    sample_hash = F.xxhash64(F.lit(seed), "lag_days", "resample", "filled")
    return (
        lag_resamples.repartition(num_partitions, "lag_days", "resample")
        .withColumn("filled", block_offset)
        .select(
            "lag_days",
            "resample",
            F.pmod(sample_hash, "pairs").alias("start"),
            F.least(
                F.col("pairs") - F.col("filled"), F.lit(BOOTSTRAP_BLOCK_SIZE)
            ).alias("length"),
        )
    )


def _correlation_of_blocks() -> Column:
    """Aggregate block sums into a Pearson correlation, or null if either variable is constant."""

    def comoment(left: str, right: str) -> Column:
        product = F.sum(f"sum_{left}") * F.sum(f"sum_{right}")
        return F.sum(f"sum_{left}{right}") - product / F.col("pairs")

    has_variance = (F.min("least_x") < F.max("most_x")) & (
        F.min("least_y") < F.max("most_y")
    )
    return F.when(
        has_variance,
        pearson(comoment("x", "y"), comoment("x", "x"), comoment("y", "y")),
    )
