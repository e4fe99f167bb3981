"""Causal lift of social ads on marketplace revenue, estimated from pauses and sharp spend changes.

Ordinary spend is confounded by demand: budgets grow when business is good, so their correlation
with revenue overstates their effect. Demand does not halve or double overnight, though, so a
sudden deviation from baseline spend approximates a natural experiment.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import month_index
from tillbook.functions.money import zero_if_null
from tillbook.functions.statistics import array_median
from tillbook.halo.response import daily_sponsored_cost
from tillbook.marts.halo import daily_revenue, daily_spend
from tillbook.operators.frames import create_small_dataframe, get_value_range
from tillbook.operators.periods import collect_lagged_values
from tillbook.operators.regression import Moments
from tillbook.runtime import materialize
from tillbook.sources.catalog import Source, Sources
from tillbook.staging import sales

# Baseline spend is the median over this many preceding days.
BASELINE_DAYS = 14

# A day is a shock when its spend is above or below the baseline by more than this factor.
SHOCK_FACTOR = 1.75

# Lags, in days after the spend, over which the revenue effect is measured.
EFFECT_LAGS = range(11)

SHOCK_TYPES = ("pause", "cut", "boost")
ALL_SHOCKS = "all_shocks"

# The placebo test uses future shocks, which cannot affect the current day's revenue.
PLACEBO = "placebo"

# Day-of-week dummy variables, with Sunday as the reference category.
WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday")

NORMAL_97_5 = 1.96

LIFT_SCHEMA = (
    "evidence string, shock_days bigint, lift_per_peso double, standard_error double, "
    "lower double, upper double, caused_revenue double, caused_share double"
)


def halo_causal_lift(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the incremental marketplace revenue per peso of social spend.

    Daily spend is decomposed into shock and ordinary components. Revenue is regressed on the last
    eleven days of both, controlling for sponsored spend, weekday and a per-month intercept and
    trend. Lift is the sum of the shock coefficients only. The result has one row per observed
    shock type and one for all shocks combined. The `placebo` row uses the next eleven days' shocks,
    which can have no causal effect: the further it is from 0, the less reliable the other rows are.

    `caused_revenue` applies the lift to all spend, which assumes no diminishing returns. The 95%
    confidence interval is based on between-month variation and needs at least a year of data.
    Resent and restated rows are deduplicated, keeping the latest version.
    """
    moments = _compute_moments(sales.deduplicate_sources(Sources.of(spark, source)))
    moments = moments.with_sums(
        {
            f"{ALL_SHOCKS}_{lag}": [f"{shock_type}_{lag}" for shock_type in SHOCK_TYPES]
            for lag in EFFECT_LAGS
        }
    )
    rows = [
        *_estimate_lifts(moments, [ALL_SHOCKS]),
        *_estimate_lifts(moments, SHOCK_TYPES),
        *_estimate_lifts(moments, [PLACEBO], *_lag_column_names(ALL_SHOCKS)),
    ]
    return create_small_dataframe(spark, rows, LIFT_SCHEMA)


def detect_spend_shocks(daily_df: DataFrame) -> DataFrame:
    """Return `spend`, its baseline (`usual`) and `shock` for each `date` from first to last spend.

    `shock` is `pause`, `cut`, `boost` or null. Missing dates are treated as zero spend.
    """
    daily_df = materialize(daily_df, "spend-days")
    _, last_date = get_value_range(daily_df, "date")
    lagged_df = collect_lagged_values(
        daily_df, F.col("spend").cast("double"), range(BASELINE_DAYS + 1)
    )
    prior_spend = F.array(
        *(zero_if_null(F.col("earlier")[lag]) for lag in range(1, BASELINE_DAYS + 1))
    )
    spend, baseline = F.col("spend"), F.col("usual")
    shock = (
        F.when(spend <= 0, "pause")
        .when(spend * SHOCK_FACTOR < baseline, "cut")
        .when(spend > baseline * SHOCK_FACTOR, "boost")
    )
    return (
        lagged_df.filter(F.col("date") <= F.lit(last_date))
        .withColumns(
            {
                "spend": zero_if_null(F.col("earlier")[0]),
                "usual": array_median(prior_spend),
            }
        )
        .select("date", spend, baseline, F.when(baseline > 0, shock).alias("shock"))
    )


def _lag_column_names(prefix: str) -> list[str]:
    return [f"{prefix}_{lag}" for lag in EFFECT_LAGS]


def _estimate_lifts(
    moments: Moments, shock_types: Sequence[str], *extra_controls: str
) -> Iterator[tuple]:
    """Regress revenue on the given shock types jointly and yield one row per observed type."""
    controls = [*_lag_column_names("ordinary"), "sponsored", *WEEKDAYS, *extra_controls]
    terms_by_type = {
        shock_type: moments.varying(_lag_column_names(shock_type))
        for shock_type in shock_types
    }
    shock_terms = [
        term for shock_type in shock_types for term in terms_by_type[shock_type]
    ]
    fit = (
        moments.fit("revenue", shock_terms + moments.varying(controls))
        if shock_terms
        else None
    )
    if fit is None:
        return
    for shock_type in filter(terms_by_type.get, shock_types):
        lift, std_error = fit.effect(terms_by_type[shock_type]), fit.standard_error(
            terms_by_type[shock_type]
        )
        ci_bounds = [
            None if std_error is None else lift + sign * NORMAL_97_5 * std_error
            for sign in (-1, 1)
        ]
        caused_revenue = lift * moments.total("spend")
        revenue = moments.total("revenue")
        shock_days = round(moments.total(f"is_{shock_type}"))
        yield shock_type, shock_days, lift, std_error, *ci_bounds, caused_revenue, (
            caused_revenue / revenue if revenue else None
        )


def _compute_moments(sources: Sources) -> Moments:
    shock = F.col("shock")
    spend = F.col("spend")
    baseline = F.col("usual")
    spend_components = F.struct(
        "spend",
        "shock",
        F.when(shock.isNull(), spend).otherwise(baseline).alias("ordinary"),
        *(
            F.when(shock == shock_type, spend - baseline).alias(shock_type)
            for shock_type in SHOCK_TYPES
        ),
        F.when(shock.isNotNull(), spend - baseline).alias("excess"),
    )
    offsets = range(-len(EFFECT_LAGS), len(EFFECT_LAGS))
    daily_df = (
        daily_revenue(sources)
        .withColumnRenamed("sales_date", "date")
        .join(
            collect_lagged_values(
                detect_spend_shocks(daily_spend(sources)), spend_components, offsets
            ),
            "date",
            "left",
        )
        .join(daily_sponsored_cost(sources), "date", "left")
    )
    lagged = F.col("earlier")
    is_shock = lagged[0]["shock"].isNotNull().cast("int")
    variables: dict[str, Column] = {
        "revenue": F.col("revenue"),
        "spend": lagged[0]["spend"],
        "sponsored": F.col("sponsored"),
        "day": F.unix_date("date"),
        **{f"is_{shock_type}": is_shock for shock_type in (ALL_SHOCKS, PLACEBO)},
        **{
            name: (F.weekday("date") == i).cast("int")
            for i, name in enumerate(WEEKDAYS)
        },
        **{
            f"is_{shock_type}": (lagged[0]["shock"] == shock_type).cast("int")
            for shock_type in SHOCK_TYPES
        },
    }
    for component in ("ordinary", *SHOCK_TYPES):
        variables |= {
            f"{component}_{lag}": lagged[lag][component] for lag in EFFECT_LAGS
        }
    variables |= {f"{PLACEBO}_{lag}": lagged[-1 - lag]["excess"] for lag in EFFECT_LAGS}
    zero_filled = {name: zero_if_null(value) for name, value in variables.items()}
    return Moments.of(daily_df, zero_filled, period=month_index("date")).detrended(
        "day"
    )
