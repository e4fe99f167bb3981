"""Monthly reports for social and sponsored campaigns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import month_of
from tillbook.functions.money import (
    safe_divide,
    ratio_or_zero,
    total,
    amount_totals,
    integer_totals,
)
from tillbook.functions.text import read_date, read_decimal
from tillbook.marts.creatives import ctr, roas
from tillbook.operators.frames import union_by_name
from tillbook.operators.versions import get_latest_by_id
from tillbook.sources.catalog import Source, Sources
from tillbook.staging import marketplace, social


def ad_action_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Sum ad action counts and values by campaign, month and action type for funnel analysis."""
    insights = Sources.of(spark, source)["raw_insights"].filter(social.has_spend())
    insights = insights.withColumn("month", month_of(read_date("date_start")))
    group_keys = ["campaign_id", "month", "action_type"]

    def explode_actions(column: str, measure: str) -> DataFrame:
        exploded = insights.select(
            "campaign_id", "month", F.inline(social.parse_actions(column))
        )
        return exploded.select(*group_keys, read_decimal("value").alias(measure))

    actions = union_by_name(
        explode_actions("actions", "action_count"),
        explode_actions("action_values", "action_value"),
    )
    return actions.groupBy(group_keys).agg(
        *amount_totals("action_count", "action_value")
    )


def get_daily_campaign_metrics(sources: Sources) -> DataFrame:
    """Return the latest restated `spend` and attributed `revenue` by social campaign and `date`."""
    insights = social.stage_insights(
        social.get_latest_insights(sources["raw_insights"]), "campaign_id"
    )
    return (
        insights.dropna(subset="campaign_id")
        .groupBy("campaign_id", F.col("insight_date").alias("date"))
        .agg(*amount_totals("spend"), total("conversion_value").alias("revenue"))
    )


def get_latest_campaigns(sources: Sources) -> DataFrame:
    """Return the latest version of each social campaign, with non-positive budgets set to null."""
    budget = read_decimal("daily_budget")
    return get_latest_by_id(sources["raw_campaigns"]).select(
        F.col("id").alias("campaign_id"),
        F.col("name").alias("campaign_name"),
        "objective",
        F.when(budget > 0, budget).alias("daily_budget"),
    )


def campaign_budget_pacing(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly spend, ROAS and budget pacing for each social campaign.

    `pacing` is 1 when the average spend per active day equals the daily budget.
    """
    sources = Sources.of(spark, source)
    daily_metrics = get_daily_campaign_metrics(sources).join(
        get_latest_campaigns(sources), "campaign_id", "left"
    )
    spend = F.col("spend")
    budget = F.col("daily_budget")
    monthly_metrics = daily_metrics.groupBy(
        "campaign_id",
        month_of("date").alias("month"),
        "campaign_name",
        "objective",
        "daily_budget",
    ).agg(
        *amount_totals("spend", "revenue"),
        F.count_if(spend > 0).alias("active_days"),
        F.when(budget.isNotNull(), F.count_if(spend > budget)).alias(
            "days_over_budget"
        ),
    )
    pacing = safe_divide(spend, budget * F.col("active_days"))
    return monthly_metrics.select("*", pacing.alias("pacing"), roas())


def sponsored_ads_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly cost, sales and ROAS per sponsored campaign from the latest restatements."""
    daily_metrics = marketplace.stage_sponsored_daily_metrics(
        Sources.of(spark, source)["raw_sponsored_reports"]
    )
    monthly_metrics = daily_metrics.groupBy(
        "campaign_id", "ad_product", month_of("date").alias("month")
    ).agg(
        F.count("*").alias("days"),
        *integer_totals("impressions", "clicks"),
        *amount_totals("cost", "attributed_sales"),
    )
    return monthly_metrics.select(
        "*", ratio_or_zero("attributed_sales", "cost").alias("roas"), ctr()
    )
