"""Adstock and media mix models of the lagged revenue response to ad spend."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.money import zero_if_null, total
from tillbook.functions.statistics import round_float_noise, linear_fit_aggregates
from tillbook.marts.halo import daily_revenue, daily_spend, explode_lags
from tillbook.operators.frames import create_small_dataframe, get_value_range
from tillbook.operators.periods import build_date_spine, collect_lagged_values
from tillbook.operators.ranking import flag_top_score
from tillbook.operators.regression import Moments
from tillbook.runtime import materialize
from tillbook.settings import HALO_LAGS
from tillbook.sources.catalog import Source, Sources
from tillbook.staging import marketplace

DECAY_PERCENTS = range(0, 100, 10)
MIX_LAGS = range(8)


def halo_adstock_fit(
    spark: SparkSession, source: Source, lags: Iterable[int] = HALO_LAGS
) -> DataFrame:
    """Estimate the adstock decay rate by regressing revenue on adstock for each rate and lag.

    Adstock is a day's spend plus a fraction of the previous day's adstock. `is_best` flags the
    decay rate and lag with the highest correlation to marketplace revenue.
    """
    sources = Sources.of(spark, source)
    group_keys = ["decay_percent", "lag_days"]
    adstock = compute_adstock(daily_spend(sources), DECAY_PERCENTS)
    pairs = explode_lags(adstock, lags).join(daily_revenue(sources), "sales_date")
    fits = (
        pairs.groupBy(group_keys)
        .agg(*linear_fit_aggregates("carried", "revenue"))
        .dropna(subset="correlation")
    )
    fits = materialize(fits.withColumnRenamed("slope", "dollar_impact"), "decays")
    return flag_top_score(fits, group_keys, round_float_noise("correlation"), "is_best")


def compute_adstock(spend_df: DataFrame, decay_percents: Iterable[int]) -> DataFrame:
    """Compute adstock (`carried`) per `decay_percent` for every `date` in the input's range.

    Adstock is recursive, so a single window function cannot express it. Instead, each step adds
    the decayed value from `offset` days earlier, doubling the number of days covered.
    """
    spend_df = materialize(spend_df, "spend-days")
    start_date, end_date = get_value_range(spend_df, "date")
    series = (
        build_date_spine(spend_df)
        .join(spend_df, "date", "left")
        .withColumn("decay_percent", F.explode(F.lit(list(decay_percents))))
        .select(
            "decay_percent",
            "date",
            zero_if_null("spend").cast("double").alias("carried"),
        )
    )
    date_window = Window.partitionBy("decay_percent").orderBy("date")
    decay = F.col("decay_percent")
    num_steps = (end_date - start_date).days.bit_length() if start_date else 0
    for offset in (2**step for step in range(num_steps)):
        carryover = F.pow(decay / 100, offset) * F.lag("carried", offset, 0.0).over(
            date_window
        )
        series = series.withColumn("carried", F.col("carried") + carryover)
    return series


def daily_sponsored_cost(sources: Sources) -> DataFrame:
    """Return the total marketplace sponsored ad cost per `date` as `sponsored`."""
    metrics_by_date = marketplace.stage_sponsored_daily_metrics(
        sources["raw_sponsored_reports"]
    ).groupBy("date")
    return metrics_by_date.agg(total("cost").alias("sponsored"))


def get_revenue_with_spend_lags(
    sources: Sources,
) -> tuple[DataFrame, dict[str, Column]]:
    """Return daily marketplace `revenue` and named columns for social spend lagged 0 to 7 days."""
    revenue = daily_revenue(sources).withColumnRenamed("sales_date", "date")
    daily_df = revenue.join(
        collect_lagged_values(daily_spend(sources), "spend", MIX_LAGS), "date", "left"
    )
    return daily_df, {
        f"social_lag_{lag}": zero_if_null(F.col("earlier")[lag]) for lag in MIX_LAGS
    }


def media_mix_model(spark: SparkSession, source: Source) -> DataFrame:
    """Regress marketplace revenue on sponsored spend and social spend lagged 0 to 7 days.

    The joint fit separates effects that are confounded in pairwise correlations. Returns no rows
    if the fit is not unique or revenue is constant.
    """
    sources = Sources.of(spark, source)
    daily_df, social_terms = get_revenue_with_spend_lags(sources)
    daily_df = daily_df.join(daily_sponsored_cost(sources), "date", "left")
    terms = {"sponsored": zero_if_null("sponsored"), **social_terms}
    fit = Moments.of(daily_df, terms | {"revenue": F.col("revenue")}).fit(
        "revenue", list(terms)
    )

    coefficients = {"intercept": fit.intercept, **fit.coefficients} if fit else {}
    rows = [
        (term, value, fit.observations, fit.r_squared)
        for term, value in coefficients.items()
    ]
    schema = "term string, coefficient double, observations bigint, r_squared double"
    return create_small_dataframe(spark, rows, schema)
