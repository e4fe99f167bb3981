"""Ad-level reports: lifetime performance, ad fatigue and attribution gaps."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.advertising.creatives import get_latest_ads
from tillbook.functions.money import (
    TOTAL_TYPE,
    safe_divide,
    divide_if_positive,
    ratio_or_zero,
    total,
    amount_totals,
)
from tillbook.marts.creatives import aggregate_ad_lifetimes, scorecard
from tillbook.operators.frames import union_by_name, drop_nulls_without_pushdown
from tillbook.sources.catalog import Source, Sources
from tillbook.staging import sales, social, storefront

# Number of active days in the first and last periods whose CTRs are compared.
COMPARISON_WINDOW_DAYS = 7

# An ad is fatigued when its latest CTR falls below this fraction of its initial CTR.
FATIGUE_THRESHOLD = Decimal("0.7")

# The landing page query parameter that holds the ad ID.
AD_PARAMETER = "utm_content"


def ad_lifetime(spark: SparkSession, source: Source) -> DataFrame:
    """Return the lifetime performance and current creative of each ad that has metrics.

    The creative performance table has no ad ID and excludes deleted ads. This report accounts for
    all spend; metrics without an ad are grouped under a null `ad_id`.
    """
    sources = Sources.of(spark, source)
    lifetimes = aggregate_ad_lifetimes(social.stage_insights(sources["raw_insights"]))
    ads = lifetimes.join(get_latest_ads(sources), "ad_id", "left")
    return ads.select("ad_id", "creative_id", *scorecard())


def ad_fatigue(spark: SparkSession, source: Source) -> DataFrame:
    """Detect ad fatigue by comparing CTR over each ad's first and last seven active days."""
    raw_insights = social.get_latest_insights(
        Sources.of(spark, source)["raw_insights"], through="clicks"
    )
    # Deduplicating restatements leaves one row per ad and date, so window partitions stay small.
    active_insights = social.stage_insights(raw_insights).filter(
        F.col("impressions") > 0
    )
    ad_window = Window.partitionBy("ad_id")
    day_number = F.row_number().over(ad_window.orderBy("insight_date"))
    numbered_days = active_insights.withColumns(
        {"day": day_number, "active_days": F.count("*").over(ad_window)}
    )
    in_first_period = F.col("day") <= COMPARISON_WINDOW_DAYS
    in_last_period = F.col("day") > F.col("active_days") - COMPARISON_WINDOW_DAYS

    def sum_in_period(column: str, in_period: Column) -> Column:
        return F.sum(F.when(in_period, F.col(column))).cast("decimal(12,0)")

    first_ctr = safe_divide(
        100 * sum_in_period("clicks", in_first_period),
        sum_in_period("impressions", in_first_period),
    )
    last_ctr = safe_divide(
        100 * sum_in_period("clicks", in_last_period),
        sum_in_period("impressions", in_last_period),
    )
    # Cross-multiply to compare the two rates without rounding error.
    scaled_last_ctr = sum_in_period("clicks", in_last_period) * sum_in_period(
        "impressions", in_first_period
    )
    scaled_first_ctr = sum_in_period("clicks", in_first_period) * sum_in_period(
        "impressions", in_last_period
    )
    return (
        numbered_days.filter(F.col("active_days") >= 2 * COMPARISON_WINDOW_DAYS)
        .groupBy("ad_id", "active_days")
        .agg(
            first_ctr.alias("first_ctr"),
            last_ctr.alias("last_ctr"),
            (divide_if_positive(last_ctr, first_ctr) - 1).alias("ctr_change"),
            (
                (scaled_first_ctr > 0)
                & (scaled_last_ctr < scaled_first_ctr * FATIGUE_THRESHOLD)
            ).alias("fatigued"),
        )
    )


def ad_attribution_gap(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each ad's platform-reported purchases with its UTM-attributed storefront orders."""
    sources = Sources.of(spark, source)
    tagged_orders = sources["raw_orders"].filter(
        F.col("landing_site").contains(AD_PARAMETER)
    )
    orders = storefront.orders(
        tagged_orders, storefront.landing_parameter(AD_PARAMETER).alias("ad_id")
    )
    insights = social.stage_insights(sources["raw_insights"])
    combined = union_by_name(
        insights.select("ad_id", "spend", "conversions", "conversion_value"),
        orders.select("ad_id", sales.order_value().alias("store_revenue")),
    )
    ad_totals = combined.groupBy("ad_id").agg(
        *amount_totals("spend"),
        total("conversions").alias("claimed_orders"),
        total("conversion_value").alias("claimed_revenue"),
        F.count("store_revenue").alias("store_orders"),
        *amount_totals("store_revenue"),
    )
    return drop_nulls_without_pushdown(ad_totals).withColumns(
        {
            "revenue_gap": (F.col("claimed_revenue") - F.col("store_revenue")).cast(
                TOTAL_TYPE
            ),
            "store_roas": ratio_or_zero("store_revenue", "spend"),
        }
    )
