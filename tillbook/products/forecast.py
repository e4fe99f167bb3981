"""Seasonal forecast of daily storefront unit sales per product."""

import math
from collections.abc import Mapping
from datetime import date
from statistics import median

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import zero_if_null, integer_total
from tillbook.runtime import materialize
from tillbook.sources.catalog import Source, Sources
from tillbook.staging import storefront

CUTOFF_DATE = date(2025, 12, 4)
HORIZON_DAYS = 28

# Days are offsets from the cutoff. Each product's level is estimated from the last twelve weeks,
# and store-wide weekly seasonality from the last year.
LEVEL_DAYS = range(-84, 0)
SEASONALITY_DAYS = range(-364, 0)

# Additive smoothing: units added to each weekday to shrink low-volume factors towards 1.
SEASONALITY_PRIOR_UNITS = 5

# A promotion day exceeds this multiple of typical sales plus this many standard deviations of noise.
PROMOTION_FACTOR = 2
NOISE_STDDEVS = 3


def product_demand_forecast(
    spark: SparkSession,
    source: Source,
    cut_off: date = CUTOFF_DATE,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Return forecast and actual daily units per product for `horizon` days starting at `cut_off`.

    The forecast is the product's mean over recent non-promotion days times the store-wide weekday
    factor. Promotion days are excluded so they do not inflate the following weeks. The mean is used
    because a median would forecast zero for slow-moving products. Only data before the cutoff is
    used for fitting.
    """
    sources = Sources.of(spark, source)
    lines_df = storefront.sold_lines(sources["raw_orders"])
    day = F.col("day")
    daily_sales_df = (
        storefront.with_costs(lines_df, sources["sku_costs"])
        .groupBy("product_name", F.datediff("order_date", F.lit(cut_off)).alias("day"))
        .agg(integer_total("quantity").alias("units"))
        .filter(F.col("product_name").isNotNull() & (day < horizon))
    )
    daily_sales_df = materialize(daily_sales_df, "product-days")
    history_df = daily_sales_df.filter(day < 0)

    units_by_day = dict(
        history_df.filter(day >= SEASONALITY_DAYS[0])
        .groupBy("day")
        .sum("units")
        .collect()
    )
    factors = _compute_weekday_factors(units_by_day)
    baseline_days = _find_non_promotion_days(units_by_day, factors)
    baseline_units = integer_total(F.when(day.isin(baseline_days), F.col("units")))
    level = F.greatest(baseline_units, F.lit(0)) / sum(
        factors[offset % 7] for offset in baseline_days
    )
    return (
        history_df.groupBy("product_name")
        .agg(level.alias("level"))
        .withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))))
        .join(daily_sales_df, ["product_name", "day"], "left")
        .select(
            F.col("product_name").alias("product"),
            F.date_add(F.lit(cut_off), day).alias("date"),
            zero_if_null("units").alias("actual_units"),
            (F.col("level") * F.get(F.lit(factors), day % 7)).alias("forecast_units"),
        )
    )


def _compute_weekday_factors(units_by_day: Mapping[int, int]) -> list[float]:
    """Return seasonal factors relative to an average day, starting with the cutoff's weekday."""
    smoothed_medians = []
    for weekday in range(7):
        weekday_units = [
            units for day, units in units_by_day.items() if day % 7 == weekday
        ]
        smoothed_medians.append(
            max(median(weekday_units or [0]), 0) + SEASONALITY_PRIOR_UNITS
        )
    return [7 * units / sum(smoothed_medians) for units in smoothed_medians]


def _find_non_promotion_days(
    units_by_day: Mapping[int, int], factors: list[float]
) -> list[int]:
    """Return the non-promotion days in `LEVEL_DAYS`, excluding days before the first recorded sale."""
    first_day = min(units_by_day, default=-1)
    adjusted_units = {
        day: units_by_day.get(day, 0) / factors[day % 7]
        for day in LEVEL_DAYS
        if day >= first_day
    }
    # Exclude days without sales, which would understate typical volume on days with sales.
    median_units = median(
        [units for units in adjusted_units.values() if units > 0] or [0]
    )
    threshold = PROMOTION_FACTOR * median_units + NOISE_STDDEVS * math.sqrt(
        median_units + 1
    )
    return [day for day, units in adjusted_units.items() if units <= threshold]
