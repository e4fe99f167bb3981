"""Allocates next week's social ad budget to equalize marginal ROAS across campaigns."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.advertising.campaigns import (
    get_daily_campaign_metrics,
    get_latest_campaigns,
)
from tillbook.functions.dates import month_index, week_of
from tillbook.functions.money import ROUNDED_TYPE, zero_if_null
from tillbook.functions.statistics import clamp
from tillbook.halo.response import get_revenue_with_spend_lags
from tillbook.operators.frames import get_value_range
from tillbook.operators.regression import Moments
from tillbook.runtime import materialize, run_concurrently
from tillbook.settings import DEFAULT_SETTINGS, Settings
from tillbook.sources.catalog import Source, Sources
from tillbook.staging import sales

# A campaign is active if it spent in the last week of data, and is evaluated on the last four weeks.
ACTIVE_WINDOW_DAYS = 7
RECENT_DAYS = 28

# Elasticity: the percent of revenue gained per percent of spend. Below 1, returns diminish.
ELASTICITY_RANGE = (0.2, 0.9)

# Prior weights for shrinking campaign estimates towards the account-level estimates, expressed as
# a sum of squared deviations of log weekly spend and as pesos of recent spend.
PRIOR_LOG_SPREAD = 5.0
PRIOR_SPEND = 2000.0

# Limit extrapolation: response curves are only reliable near the spend they were fitted on.
SPEND_MULTIPLIER_RANGE = (0.5, 1.5)

# Log-spaced search grid of marginal returns, from 0.0001 to 10,000.
MARGINAL_RETURNS = [10 ** (step / 25) for step in range(-100, 101)]


def budget_reallocation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Propose next week's daily budget for each active social campaign, at the same total spend.

    Revenue is modeled as a power function of spend, fitted on each campaign's weekly data. Total
    ROAS is the campaign's recent attributed ROAS plus the marketplace halo ROAS of all social
    spend. Budget is shifted, by at most 50% of a campaign's spend, to equalize marginal returns.
    Resent and restated rows are deduplicated, and data on or after the run date is excluded.
    """
    sources = Sources.of(spark, source)
    daily_df, halo_roas = run_concurrently(
        spark,
        lambda: materialize(get_daily_campaign_metrics(sources), "campaign-days"),
        lambda: _estimate_halo_roas(sources, settings.run_date),
    )
    daily_df = daily_df.filter(F.col("date") < settings.run_date)
    last_date = get_value_range(daily_df, "date")[1] or settings.run_date
    curves_df = fit_response_curves(daily_df, last_date).withColumn(
        "halo_roas", F.lit(halo_roas)
    )

    spend = F.col("recent_daily_spend")
    multiplier = F.col("step")
    weekly_gain = 7 * spend * _total_roas() * (multiplier ** F.col("elasticity") - 1)
    allocation_df = curves_df.withColumn("step", _budget_neutral_multiplier(curves_df))
    return allocation_df.join(
        get_latest_campaigns(sources), "campaign_id", "left"
    ).select(
        "campaign_id",
        "campaign_name",
        F.date_add(F.lit(last_date), 1).alias("week_start"),
        "daily_budget",
        spend.cast(ROUNDED_TYPE),
        (spend * multiplier).cast(ROUNDED_TYPE).alias("proposed_daily_budget"),
        "elasticity",
        "direct_roas",
        "halo_roas",
        weekly_gain.alias("expected_weekly_gain"),
    )


def fit_response_curves(daily_df: DataFrame, last_date: date) -> DataFrame:
    """Estimate `recent_daily_spend`, `direct_roas` and `elasticity` for each active campaign."""
    is_recent = F.col("date") > F.lit(last_date - timedelta(days=RECENT_DAYS))
    spend = F.col("spend").cast("double")
    revenue = F.col("revenue").cast("double")
    weekly_df = daily_df.groupBy("campaign_id", week_of("date")).agg(
        F.log(F.avg(spend)).alias("log_spend"),
        F.log(F.avg(revenue)).alias("log_revenue"),
        F.sum(F.when(is_recent, spend)).alias("spend"),
        F.sum(F.when(is_recent, revenue)).alias("revenue"),
        F.count_if(is_recent & (spend > 0)).alias("active_days"),
        F.max(F.when(spend > 0, F.col("date"))).alias("last_active"),
    )
    campaign_stats_df = weekly_df.groupBy("campaign_id").agg(
        zero_if_null(F.regr_sxy("log_revenue", "log_spend")).alias("together"),
        zero_if_null(F.regr_sxx("log_revenue", "log_spend")).alias("spread"),
        F.sum("revenue").alias("revenue"),
        F.sum("spend").alias("spend"),
        F.sum("active_days").alias("active_days"),
        (F.datediff(F.lit(last_date), F.max("last_active")) < ACTIVE_WINDOW_DAYS).alias(
            "running"
        ),
    )
    campaign_stats_df = materialize(campaign_stats_df, "campaigns")
    pooled_elasticity, pooled_roas = campaign_stats_df.agg(
        F.try_divide(F.sum("together"), F.sum("spread")),
        F.try_divide(F.sum("revenue"), F.sum("spend")),
    ).collect()[0]

    def shrink_to_prior(
        numerator: str, denominator: str, prior: float | None, weight: float
    ) -> Column:
        return (F.col(numerator) + weight * (prior or 0.0)) / (
            F.col(denominator) + weight
        )

    elasticity = shrink_to_prior(
        "together", "spread", pooled_elasticity, PRIOR_LOG_SPREAD
    )
    roas = shrink_to_prior("revenue", "spend", pooled_roas, PRIOR_SPEND)
    return campaign_stats_df.filter(F.col("running") & (F.col("spend") > 0)).select(
        "campaign_id",
        (F.col("spend") / F.col("active_days")).alias("recent_daily_spend"),
        F.greatest(roas, F.lit(0.0)).alias("direct_roas"),
        clamp(elasticity, *ELASTICITY_RANGE).alias("elasticity"),
    )


def _estimate_halo_roas(sources: Sources, run_date: date) -> float:
    """Estimate marketplace revenue per peso of social spend over the next week; 0 if none is found."""
    daily_df, lag_terms = get_revenue_with_spend_lags(
        sales.deduplicate_sources(sources)
    )
    daily_df = daily_df.filter(F.col("date") < run_date)
    variables = lag_terms | {"day": F.unix_date("date"), "revenue": F.col("revenue")}
    moments = Moments.of(daily_df, variables, period=month_index("date"))
    fit = moments.detrended("day").fit("revenue", list(lag_terms))
    return max(fit.effect(list(lag_terms)), 0.0) if fit else 0.0


def _total_roas() -> Column:
    return F.col("direct_roas") + F.col("halo_roas")


def _spend_multiplier_at(marginal_return: Column) -> Column:
    """Return the clamped multiple of recent spend at which a campaign reaches `marginal_return`."""
    elasticity = F.col("elasticity")
    return clamp(
        (_total_roas() * elasticity / marginal_return) ** (1 / (1 - elasticity)),
        *SPEND_MULTIPLIER_RANGE
    )


def _budget_neutral_multiplier(curves_df: DataFrame) -> Column:
    """Solve for the per-campaign spend multipliers that leave total spend unchanged.

    A single aggregation computes the change in total spend at each marginal return in the grid.
    The multipliers are then linearly interpolated between the two points that bracket zero change.
    """
    grid_df = curves_df.withColumn("marginal", F.explode(F.lit(MARGINAL_RETURNS)))
    spend_delta = F.sum(
        F.col("recent_daily_spend") * (_spend_multiplier_at(F.col("marginal")) - 1)
    )
    spend_deltas = sorted(grid_df.groupBy("marginal").agg(spend_delta).collect())
    for (low, delta_at_low), (high, delta_at_high) in zip(
        spend_deltas, spend_deltas[1:]
    ):
        if delta_at_low >= 0 > delta_at_high:
            weight = delta_at_low / (delta_at_low - delta_at_high)
            return (1 - weight) * _spend_multiplier_at(
                F.lit(low)
            ) + weight * _spend_multiplier_at(F.lit(high))
    return F.lit(1.0)
