"""Approximate distinct storefront buyers over any date range, using daily HyperLogLog sketches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import integer_totals
from tillbook.operators.frames import union_by_name
from tillbook.operators.sketches import distinct_sketch, build_trailing_sketches
from tillbook.sources.catalog import Source, Sources
from tillbook.sources.warehouse import Target, Warehouse
from tillbook.staging import storefront

SKETCH_TABLE = "daily_buyer_sketches"
TRAILING_DAYS = (30, 365)


def distinct_buyers(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Estimate distinct buyers per day and over trailing 30-day and 365-day windows.

    The daily sketches are persisted so that `buyers_between` can query other date ranges.
    """
    orders = storefront.orders(Sources.of(spark, source)["raw_orders"], "customer_id")
    orders_by_date = orders.dropna(subset=["order_date", "customer_id"]).groupBy(
        "order_date"
    )
    table = Warehouse.of(spark, target)[SKETCH_TABLE]
    table.replace(
        orders_by_date.agg(F.count("*"), distinct_sketch("customer_id")).toDF(
            "date", "orders", "sketch"
        )
    )

    daily_sketches = table.read()
    all_sketches = union_by_name(
        daily_sketches.withColumn("span", F.lit(1)),
        build_trailing_sketches(daily_sketches, TRAILING_DAYS),
    )
    merged_sketches = {
        f"buyers_{span}d": F.hll_union_agg(
            F.when(F.col("span") == span, F.col("sketch"))
        )
        for span in (1, *TRAILING_DAYS)
    }
    estimates = [
        F.hll_sketch_estimate(sketch).alias(name)
        for name, sketch in merged_sketches.items()
    ]
    return all_sketches.groupBy("date").agg(*integer_totals("orders"), *estimates)


def buyers_between(
    spark: SparkSession, target: Target, start_date: date, end_date: date
) -> DataFrame:
    """Return `orders` and estimated `buyers` for an inclusive date range, reading only sketches."""
    sketches = Warehouse.of(spark, target)[SKETCH_TABLE].read()
    sketches_in_range = sketches.filter(F.col("date").between(start_date, end_date))
    buyers = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches_in_range.agg(*integer_totals("orders"), buyers.alias("buyers"))
