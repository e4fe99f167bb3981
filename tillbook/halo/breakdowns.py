"""Halo effect breakdowns by day, lag, campaign, product and rolling window."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.money import zero_if_null, total
from tillbook.functions.statistics import (
    round_float_noise,
    linear_fit_aggregates,
    pearson,
    classify_correlation,
)
from tillbook.marts.halo import daily_spend, explode_lags, build_lagged_pairs
from tillbook.operators.frames import create_small_dataframe
from tillbook.operators.ranking import flag_top_score
from tillbook.operators.skew import skew_aware_join
from tillbook.runtime import materialize, run_concurrently
from tillbook.settings import HALO_LAGS
from tillbook.sources.catalog import Source, Sources
from tillbook.staging import marketplace

MAX_LAG_DAYS = 30

# Minimum number of paired days to report a campaign or product, and a rolling window, respectively.
MIN_PAIRS = 10
MIN_WINDOW_PAIRS = 30

WINDOW_DAYS = 90


def halo_pairs(
    spark: SparkSession, source: Source, lags: Iterable[int] = HALO_LAGS
) -> DataFrame:
    """List the spend-revenue pairs behind each halo correlation with their leave-one-out influence.

    `influence` is the correlation minus the correlation without that pair, which exposes effects
    driven by a few promotion days. It is null if the remaining pairs' correlation is undefined.
    """
    lag_window = Window.partitionBy("lag_days")
    pair_count, correlation, _ = linear_fit_aggregates("spend", "revenue", lag_window)
    x, y = (F.col(name).cast("double") for name in ("spend", "revenue"))
    pairs_df = build_lagged_pairs(Sources.of(spark, source), lags).select(
        "*", pair_count, correlation
    )
    pairs_df = pairs_df.withColumns(
        {"x": x - F.avg(x).over(lag_window), "y": y - F.avg(y).over(lag_window)}
    )

    def loo_sum(product: Column) -> Column:
        weight = F.try_divide("pairs", F.col("pairs") - 1)
        return F.sum(product).over(lag_window) - weight * product

    def loo_sum_of_squares(col_name: str) -> Column:
        square = F.col(col_name) ** 2
        remaining_share = F.try_divide(loo_sum(square), F.sum(square).over(lag_window))
        return F.when(round_float_noise(remaining_share) > 0, loo_sum(square))

    loo_correlation = pearson(
        loo_sum(F.col("x") * F.col("y")),
        loo_sum_of_squares("x"),
        loo_sum_of_squares("y"),
    )
    influence = (F.col("correlation") - loo_correlation).alias("influence")
    return pairs_df.select(
        "lag_days", "date", "spend", "sales_date", "revenue", influence
    )


def halo_lag_scan(
    spark: SparkSession, source: Source, longest: int = MAX_LAG_DAYS
) -> DataFrame:
    """Correlate spend with marketplace revenue at each lag up to `longest` and flag the peak."""
    lags = range(longest + 1)
    pairs_df = build_lagged_pairs(Sources.of(spark, source), lags)
    fits_df = pairs_df.groupBy("lag_days").agg(
        *linear_fit_aggregates("spend", "revenue")
    )
    all_lags_df = create_small_dataframe(
        spark, [(lag,) for lag in lags], "lag_days int"
    )
    scan_df = all_lags_df.join(fits_df, "lag_days", "left").withColumn(
        "pairs", zero_if_null("pairs")
    )
    scan_df = materialize(scan_df.withColumnRenamed("slope", "dollar_impact"), "lags")
    return flag_top_score(
        scan_df, ["lag_days"], F.abs(round_float_noise("correlation")), "is_peak"
    )


def halo_by_campaign(
    spark: SparkSession, source: Source, lags: Iterable[int] = HALO_LAGS
) -> DataFrame:
    """Measure the halo effect of each social campaign on total marketplace revenue."""
    pairs_df = build_lagged_pairs(Sources.of(spark, source), lags, "campaign_id")
    fits_df = pairs_df.groupBy("campaign_id", "lag_days").agg(
        *linear_fit_aggregates("spend", "revenue")
    )
    return _filter_reportable_fits(fits_df, MIN_PAIRS).withColumn(
        "strength", classify_correlation("correlation")
    )


def halo_rolling(
    spark: SparkSession, source: Source, lags: Iterable[int] = HALO_LAGS
) -> DataFrame:
    """Measure the halo effect over a rolling 90-calendar-day window ending on each spend date."""
    pairs_df = build_lagged_pairs(Sources.of(spark, source), lags)
    window = Window.partitionBy("lag_days").orderBy(F.unix_date("date"))
    fit_cols = linear_fit_aggregates(
        "spend", "revenue", window.rangeBetween(1 - WINDOW_DAYS, 0)
    )
    fits_df = pairs_df.select("lag_days", F.col("date").alias("window_end"), *fit_cols)
    return _filter_reportable_fits(fits_df, MIN_WINDOW_PAIRS)


def halo_by_product(
    spark: SparkSession, source: Source, lags: Iterable[int] = HALO_LAGS
) -> DataFrame:
    """Measure which marketplace SKUs respond to social ad spend.

    A SKU's revenue is 0 on days when only other SKUs sold. Those zero rows are never materialized:
    they are accounted for through the spend moments, which all SKUs share.
    """
    sources = Sources.of(spark, source)
    order_lines_df = marketplace.orders(sources["raw_market_shipments"], "sku")
    sku_sales = order_lines_df.groupBy("sku", F.col("order_date").alias("sales_date"))
    sku_sales, spend_df = run_concurrently(
        spark,
        lambda: materialize(
            sku_sales.agg(total("gross_revenue").alias("revenue")), "sku-days"
        ),
        lambda: materialize(
            daily_spend(sources).filter(F.col("spend") > 0), "spend-days"
        ),
    )
    lagged_spend_df = explode_lags(spend_df, lags).join(
        sku_sales.select("sales_date").distinct(), "sales_date"
    )
    lag_window = Window.partitionBy("lag_days")
    x = F.col("spend").cast("double")
    lagged_spend_df = lagged_spend_df.select(
        "lag_days",
        "sales_date",
        (x - F.avg(x).over(lag_window)).alias("excess_spend"),
        F.count("*").over(lag_window).alias("pairs"),
        F.when(
            F.min(x).over(lag_window) < F.max(x).over(lag_window),
            F.var_pop(x).over(lag_window),
        ).alias("x_variance"),
    )

    y = F.col("revenue").cast("double")
    sales_day_share = F.count("*") / F.col("pairs")
    revenue_varies = (F.min("revenue") < F.max("revenue")) | (
        (sales_day_share < 1) & (F.max("revenue") != 0)
    )
    covariance = F.when(
        revenue_varies, F.sum(F.col("excess_spend") * y) / F.col("pairs")
    )
    y_variance = sales_day_share * (
        F.var_pop(y) + (1 - sales_day_share) * F.avg(y) ** 2
    )
    pairs_df = skew_aware_join(
        sku_sales.dropna(subset="sku"),
        materialize(lagged_spend_df, "pairs"),
        "sales_date",
    )
    fits_df = pairs_df.groupBy("sku", "lag_days", "pairs", "x_variance").agg(
        F.count("*").alias("selling_days"),
        pearson(covariance, F.col("x_variance"), y_variance).alias("correlation"),
        F.try_divide(covariance, "x_variance").alias("slope"),
    )
    return _filter_reportable_fits(fits_df, MIN_PAIRS).drop("x_variance")


def _filter_reportable_fits(fits_df: DataFrame, min_pairs: int) -> DataFrame:
    reportable_df = fits_df.filter(
        (F.col("pairs") >= min_pairs) & F.col("correlation").isNotNull()
    )
    return reportable_df.withColumnRenamed("slope", "dollar_impact")
