"""Revenue trends, anomalies and order value distribution."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import month_index, month_of
from tillbook.functions.money import TOTAL_TYPE, safe_divide, divide_if_positive, total
from tillbook.functions.statistics import array_median
from tillbook.marts import pnl
from tillbook.marts.halo import daily_spend
from tillbook.operators.frames import (
    select_without_pushdown,
    union_by_name,
    get_value_range,
    drop_nulls_without_pushdown,
)
from tillbook.operators.periods import build_date_spine, collect_lagged_values
from tillbook.operators.sketches import estimate_amount_quantiles
from tillbook.runtime import materialize
from tillbook.sources.catalog import Source, Sources
from tillbook.staging import sales

# Each day is compared with the same weekday in prior weeks, at least half of which must have data.
HISTORY_WEEKS = 8
MIN_HISTORY_WEEKS = 4

# A day is anomalous beyond this many median absolute deviations (MAD).
ANOMALY_THRESHOLD = 5

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def pnl_rolling_trends(spark: SparkSession, source: Source) -> DataFrame:
    """Build a gap-free daily series of net revenue and ad spend with 7- and 28-day rolling totals.

    Unlike the daily table, this includes spend on days without orders, so `efficiency_28d` is
    revenue per peso actually spent.
    """
    sources = Sources.of(spark, source)
    revenue_df = _get_daily_revenue(sources).select("date", "net_revenue")
    daily_df = materialize(union_by_name(revenue_df, daily_spend(sources)), "days")

    sales_days_df = daily_df.dropna(subset="net_revenue")
    in_date_range = F.col("date").between(*get_value_range(sales_days_df, "date"))
    series_df = union_by_name(
        daily_df.filter(in_date_range), build_date_spine(sales_days_df)
    )

    def rolling_sum(col_name: str, window_days: int) -> Column:
        return total(F.when(F.col("age") < window_days, F.col(col_name)))

    # Explode each row to the 28 dates whose rolling windows include it.
    return (
        series_df.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(27))))
        .groupBy(F.date_add("date", "age").alias("date"))
        .agg(
            rolling_sum("net_revenue", 1).alias("net_revenue"),
            rolling_sum("spend", 1).alias("ad_spend"),
            rolling_sum("net_revenue", 7).alias("net_7d"),
            rolling_sum("net_revenue", 28).alias("net_28d"),
            rolling_sum("spend", 28).alias("spend_28d"),
        )
        .filter(in_date_range)
        .withColumn("efficiency_28d", divide_if_positive("net_28d", "spend_28d"))
    )


def monthly_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly net revenue with MoM and YoY growth, YTD total and platform share."""
    monthly_df = pnl.aggregate_monthly_totals(
        _get_daily_revenue(Sources.of(spark, source))
    )
    net_revenue = F.col("net_revenue")
    platform_window = Window.partitionBy("platform").orderBy(month_index("month"))
    ytd_window = Window.partitionBy("platform", F.year("month")).orderBy("month")
    overall_revenue = F.max(F.when(F.col("platform") == pnl.ALL_PLATFORMS, net_revenue))

    def growth_rate(lag_months: int) -> Column:
        prior_revenue = F.max(net_revenue).over(
            platform_window.rangeBetween(-lag_months, -lag_months)
        )
        return safe_divide(net_revenue - prior_revenue, F.abs(prior_revenue))

    return monthly_df.withColumns(
        {
            "mom_growth": growth_rate(1),
            "yoy_growth": growth_rate(12),
            "ytd_net_revenue": F.sum(net_revenue).over(ytd_window).cast(TOTAL_TYPE),
            "share": safe_divide(
                net_revenue, overall_revenue.over(Window.partitionBy("month"))
            ),
        }
    )


def daily_revenue_anomalies(spark: SparkSession, source: Source) -> DataFrame:
    """Detect days whose net revenue is an outlier for the platform and weekday.

    The baseline is the median and the spread is the MAD, so one promotion does not mask the next.
    """
    daily_df = _get_daily_revenue(Sources.of(spark, source))
    lagged_df = collect_lagged_values(
        daily_df, "net_revenue", range(0, 7 * HISTORY_WEEKS + 1, 7), "platform"
    )
    history = F.map_values(F.map_filter("earlier", lambda offset, _: offset > 0))
    baseline_df = (
        lagged_df.withColumns({"net_revenue": F.col("earlier")[0], "history": history})
        .filter(F.size("history") >= MIN_HISTORY_WEEKS)
        .withColumn("expected", array_median(F.col("history")))
        .withColumn(
            "gaps",
            F.transform("history", lambda revenue: F.abs(revenue - F.col("expected"))),
        )
    )
    mad = array_median(F.col("gaps")).alias("spread")
    baseline_df = select_without_pushdown(
        baseline_df, "date", "platform", "net_revenue", "expected", mad
    )
    residual = F.col("net_revenue") - F.col("expected")
    spread = F.col("spread")
    return baseline_df.filter(
        (spread > 0) & (F.abs(residual) > ANOMALY_THRESHOLD * spread)
    ).withColumns(
        {
            "expected": F.col("expected").cast("double"),
            "spread": spread.cast("double"),
            "score": safe_divide(residual, spread),
        }
    )


def order_value_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and upper quantiles of order value per month and platform."""
    orders_df = sales.orders(Sources.of(spark, source)).withColumn(
        "month", month_of("order_date")
    )
    quantiles_df = estimate_amount_quantiles(
        orders_df, ["month", "platform"], sales.order_value(), QUANTILES
    )
    return quantiles_df.withColumnRenamed("rows", "orders")


def _get_daily_revenue(sources: Sources) -> DataFrame:
    daily_df = pnl.build_daily_pnl(sources, pnl.REVENUE_ENTRIES)
    return drop_nulls_without_pushdown(
        daily_df.select("date", "platform", "net_revenue")
    )
