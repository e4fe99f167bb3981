"""Lifetime performance per creative and ad."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import (
    zero_if_null,
    ratio_or_zero,
    amount_totals,
    integer_totals,
)
from tillbook.operators.frames import union_by_name
from tillbook.operators.skew import (
    skew_aware_join,
    collapse_duplicates,
    expand_duplicates,
)
from tillbook.sources.catalog import Sources
from tillbook.staging import social

# An ad is active if it ran at most this long before the run date.
ACTIVE_PERIOD = timedelta(days=7)

METRICS = ("spend", "impressions", "clicks", "conversions", "revenue")


def metric_totals() -> list[Column]:
    """Return aggregate expressions that sum the `METRICS`, preserving their column names."""
    return [
        *amount_totals("spend"),
        *integer_totals("impressions", "clicks"),
        *amount_totals("conversions", "revenue"),
    ]


def active_period(
    start_col: str = "first_active", end_col: str = "last_active"
) -> list[Column]:
    """Return the `first_active` (min) and `last_active` (max) aggregates of the date columns."""
    return [F.min(start_col).alias("first_active"), F.max(end_col).alias("last_active")]


def roas() -> Column:
    """Return on ad spend: revenue per peso spent."""
    return ratio_or_zero("revenue", "spend").alias("roas")


def cpa() -> Column:
    """Cost per acquisition: spend per purchase."""
    return ratio_or_zero("spend", "conversions").alias("cpa")


def ctr() -> Column:
    """Click-through rate: clicks as a percentage of impressions."""
    return ratio_or_zero("clicks", "impressions", times=100).alias("ctr")


def scorecard() -> list[Column | str]:
    """Return the metric columns with nulls as 0, followed by ROAS, CPA, CTR and active dates."""
    metrics = [zero_if_null(name).alias(name) for name in METRICS]
    return [*metrics, roas(), cpa(), ctr(), "first_active", "last_active"]


def aggregate_ad_lifetimes(insights: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Aggregate staged insights into `METRICS` and an active period per ad and `group_cols`."""
    return (
        insights.withColumnRenamed("conversion_value", "revenue")
        .groupBy("ad_id", *group_cols)
        .agg(*metric_totals(), *active_period("insight_date", "insight_date"))
    )


def build_creative_performance(sources: Sources, run_date: date) -> DataFrame:
    """Return one row per matching pair of creative and ad rows, plus creatives without ads.

    Metrics are aggregated per ad before any join. Ads can be heavily skewed toward one creative,
    so they are the side spread across partitions, and unused creatives are unioned separately.
    Duplicate rows are collapsed to a count for the joins and expanded again at the end.
    """
    creative_cols = ["creative_id", "creative_name", "thumbnail_url", "creative_type"]
    creatives = social.stage_creatives(sources["raw_creatives"]).dropna(
        subset="creative_id"
    )
    creatives = collapse_duplicates(creatives.select(creative_cols), "creative_rows")
    ads = collapse_duplicates(social.stage_ad_creatives(sources["raw_ads"]), "ad_rows")
    lifetimes = aggregate_ad_lifetimes(social.stage_insights(sources["raw_insights"]))

    used = skew_aware_join(
        skew_aware_join(ads, creatives, "creative_id"), lifetimes, "ad_id", "left"
    )
    unused = skew_aware_join(
        creatives, ads.select("creative_id").distinct(), "creative_id", "anti"
    )
    is_active = F.col("last_active") >= F.lit(run_date - ACTIVE_PERIOD)
    status = F.when(is_active, "active").otherwise("inactive").alias("status")
    row_count = (F.col("creative_rows") * F.coalesce("ad_rows", F.lit(1))).alias(
        "copies"
    )
    return expand_duplicates(
        union_by_name(used, unused).select(
            *creative_cols, *scorecard(), status, row_count
        ),
        "copies",
    )


def biggest_spend_first(table: DataFrame) -> DataFrame:
    """Sort the performance table by spend descending, then by creative id."""
    return table.orderBy(F.desc("spend"), "creative_id")
