"""Halo effect: lagged correlation between social ad spend and marketplace revenue.

Both sources are aggregated to one row per day first, and a single join covers all lags.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import ROUNDED_TYPE, total
from tillbook.functions.statistics import (
    STABLE_DECIMAL_PLACES,
    linear_fit_aggregates,
    classify_correlation,
)
from tillbook.operators.frames import drop_nulls_without_pushdown
from tillbook.settings import HALO_LAGS
from tillbook.sources.catalog import Sources
from tillbook.staging import marketplace, social

SOURCE_CHANNEL = "meta_ads"


def daily_spend(sources: Sources, *group_cols: str) -> DataFrame:
    """Sum social ad `spend` per non-null `date`, optionally also grouping by raw columns."""
    spend = social.spend(sources["raw_insights"], *group_cols)
    return drop_nulls_without_pushdown(
        spend.groupBy(*group_cols, "date").agg(total("spend").alias("spend"))
    )


def daily_revenue(sources: Sources, *group_cols: str) -> DataFrame:
    """Sum gross marketplace `revenue` per non-null `sales_date` and any raw `group_cols`."""
    orders = marketplace.orders(sources["raw_market_shipments"], *group_cols)
    orders_by_day = orders.groupBy(*group_cols, F.col("order_date").alias("sales_date"))
    return drop_nulls_without_pushdown(
        orders_by_day.agg(total("gross_revenue").alias("revenue"))
    )


def explode_lags(daily_df: DataFrame, lags: Iterable[int]) -> DataFrame:
    """Explode each row into one per `lag_days`, with `sales_date` set to `date` plus the lag."""
    lagged = daily_df.withColumn("lag_days", F.explode(F.lit(sorted(set(lags)))))
    return lagged.withColumn("sales_date", F.date_add("date", "lag_days"))


def build_lagged_pairs(
    sources: Sources, lags: Iterable[int] = HALO_LAGS, *group_cols: str
) -> DataFrame:
    """Join each day with positive spend to the revenue `lag_days` later, if that day had sales."""
    positive_spend = daily_spend(sources, *group_cols).filter(F.col("spend") > 0)
    return explode_lags(positive_spend, lags).join(daily_revenue(sources), "sales_date")


def compute_correlations(
    sources: Sources, lags: Iterable[int] = HALO_LAGS
) -> DataFrame:
    """Return one row per lag with a defined correlation, strongest first.

    The sort key is the unrounded correlation, which is not in the output, so the small result is
    kept and written as a single sorted partition.
    """
    fits = (
        build_lagged_pairs(sources, lags)
        .groupBy("lag_days")
        .agg(*linear_fit_aggregates("spend", "revenue"))
    )
    return (
        fits.dropna(subset="correlation")
        .coalesce(1)
        .sortWithinPartitions(F.abs("correlation").desc(), "lag_days")
        .select(
            F.lit(SOURCE_CHANNEL).alias("source_channel"),
            F.lit(marketplace.PLATFORM).alias("target_channel"),
            "lag_days",
            _round_two_decimals("correlation").alias("correlation"),
            _round_two_decimals("slope").alias("dollar_impact"),
            classify_correlation("correlation").alias("strength"),
            F.current_timestamp().alias("calculated_at"),
        )
    )


def _round_two_decimals(col_name: str) -> Column:
    """Round to two decimals, removing floating-point noise first so ties round away from zero."""
    return F.round(
        F.col(col_name).cast(f"decimal(38,{STABLE_DECIMAL_PLACES})"), 2
    ).cast(ROUNDED_TYPE)
