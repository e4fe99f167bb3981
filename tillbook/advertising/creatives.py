"""Creative reports: lifetime totals, format rollups, weekly rankings and share of spend."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import week_of
from tillbook.functions.money import (
    TOTAL_TYPE,
    divide_if_positive,
    zero_if_null,
    quotient_sort_key,
    amount_totals,
    integer_total,
)
from tillbook.marts.creatives import (
    active_period,
    aggregate_ad_lifetimes,
    ctr,
    metric_totals,
    roas,
    scorecard,
)
from tillbook.operators.ranking import add_running_totals
from tillbook.operators.skew import skew_aware_join
from tillbook.operators.versions import get_latest_by_id
from tillbook.sources.catalog import Source, Sources
from tillbook.staging import social

# Minimum spend to qualify for the weekly ranking, and the number of creatives reported per week.
MIN_WEEKLY_SPEND = 500
WEEKLY_TOP_N = 10

# Aggregation levels of the format rollup, indexed by Spark's grouping ID.
FORMAT_LEVELS = ["type_and_cta", "type", "cta", "all"]


def get_latest_ads(sources: Sources) -> DataFrame:
    """Return each `ad_id` with the `creative_id` from its latest record."""
    return social.stage_ad_creatives(get_latest_by_id(sources["raw_ads"]))


def build_creative_scorecards(sources: Sources, *attributes: str) -> DataFrame:
    """Return one row per creative with its latest `attributes`, ad count and scorecard metrics.

    Each input is reduced to one row per key before joining, which avoids skew.
    """
    lifetimes = aggregate_ad_lifetimes(social.stage_insights(sources["raw_insights"]))
    creative_metrics = (
        get_latest_ads(sources)
        .join(lifetimes, "ad_id", "left")
        .groupBy("creative_id")
        .agg(F.count("*").alias("ads"), *metric_totals(), *active_period())
    )
    creatives = social.stage_creatives(get_latest_by_id(sources["raw_creatives"]))
    return creatives.join(creative_metrics, "creative_id", "left").select(
        "creative_id", *attributes, zero_if_null("ads").alias("ads"), *scorecard()
    )


def creative_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return each creative's lifetime performance across all its ads, without double counting."""
    return build_creative_scorecards(
        Sources.of(spark, source), "creative_name", "creative_type", "cta_type"
    )


def creative_format_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate creative metrics by format, by call to action, by both and overall."""
    creatives = build_creative_scorecards(
        Sources.of(spark, source), "creative_type", "cta_type"
    )
    level = F.get(F.lit(FORMAT_LEVELS), F.grouping_id().cast("int")).alias("level")
    format_totals = creatives.cube("creative_type", "cta_type").agg(
        level, F.count("*").alias("creatives"), *metric_totals()
    )
    return format_totals.select(
        "level", *format_totals.drop("level").columns, roas(), ctr()
    )


def top_creatives_weekly(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the top ten creatives of each week by exact return on ad spend.

    Each task keeps only its local top ten per week before the shuffle.
    """
    sources = Sources.of(spark, source)
    insights = social.stage_insights(sources["raw_insights"]).dropna(
        subset="insight_date"
    )
    eligible_creatives = (
        aggregate_ad_lifetimes(insights, week_of("insight_date").alias("week"))
        .join(get_latest_ads(sources).dropna(), "ad_id")
        .groupBy("week", "creative_id")
        .agg(*amount_totals("spend", "revenue"))
        .filter(F.col("spend") >= MIN_WEEKLY_SPEND)
    )
    roas_sort_key = quotient_sort_key(F.col("revenue"), F.col("spend"))
    week_window = Window.partitionBy("week")
    rank_window = week_window.orderBy(
        roas_sort_key.desc(), F.desc("spend"), "creative_id"
    )
    return (
        eligible_creatives.withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= WEEKLY_TOP_N)
        .select("week", "position", "creative_id", "spend", "revenue", roas())
    )


def creative_spend_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all creatives by spend, with a cumulative share to show spend concentration."""
    creative_spend = build_creative_scorecards(Sources.of(spark, source)).select(
        "creative_id", "spend"
    )
    return add_running_totals(
        creative_spend, [F.desc("spend"), F.asc("creative_id")], "spend"
    ).select(
        "creative_id",
        "position",
        "spend",
        F.col("running_total").alias("cumulative_spend"),
        divide_if_positive("running_total", "grand_total").alias("cumulative_share"),
    )


def creative_spend_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List the ads whose spend the creative performance table omits or counts more than once.

    Join fan-out is computed by multiplying row counts per key, without joining the duplicate rows.
    """
    sources = Sources.of(spark, source)
    ad_spend = (
        social.spend(sources["raw_insights"], "ad_id")
        .groupBy("ad_id")
        .agg(*amount_totals("spend"))
    )
    ad_counts = social.stage_ad_creatives(sources["raw_ads"]).groupBy(
        "ad_id", "creative_id"
    )
    ad_counts = ad_counts.agg(F.count("*").alias("ad_rows"))
    creative_counts = social.stage_creatives(sources["raw_creatives"]).groupBy(
        "creative_id"
    )
    creative_counts = creative_counts.agg(F.count("*").alias("creative_rows"))
    fanout_by_ad = (
        skew_aware_join(ad_counts, creative_counts, "creative_id", "left")
        .groupBy("ad_id")
        .agg(integer_total(F.col("ad_rows") * F.col("creative_rows")).alias("times"))
    )
    fanout = F.col("times")
    reason = (
        F.when(fanout.isNull(), "no_ad")
        .when(fanout == 0, "no_creative")
        .otherwise("multiplied")
    )
    return (
        ad_spend.join(fanout_by_ad, "ad_id", "left")
        .filter(zero_if_null(fanout) != 1)
        .select(
            "ad_id",
            "spend",
            zero_if_null(fanout).alias("times_counted"),
            reason.alias("reason"),
            (F.col("spend") * (zero_if_null(fanout) - 1))
            .cast(TOTAL_TYPE)
            .alias("misstated"),
        )
    )
