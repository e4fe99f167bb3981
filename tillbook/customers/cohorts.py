"""Customer cohorts by discount code and by month of first order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import month_index, month_of
from tillbook.functions.money import (
    TOTAL_TYPE,
    divide_if_positive,
    ratio_or_zero,
    total,
    amount_totals,
)
from tillbook.sources.catalog import Source, Sources
from tillbook.staging import sales, social, storefront


def discount_code_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate orders, customers, revenue and discounts by discount code.

    An order counts in full under each of its codes, or under a null code if it has none.
    """
    raw_orders = Sources.of(spark, source)["raw_orders"]
    return (
        storefront.orders(raw_orders, "customer_id", "discount_codes")
        .withColumn("code", F.explode_outer(storefront.discount_codes()))
        .groupBy("code")
        .agg(
            F.count("*").alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
            *amount_totals("gross_revenue", "discounts"),
        )
        .withColumn("aov", ratio_or_zero(sales.order_value(), "orders"))
    )


def customer_cohort_payback(spark: SparkSession, source: Source) -> DataFrame:
    """Track each monthly cohort's cumulative revenue against ad spend in its acquisition month."""
    sources = Sources.of(spark, source)
    # Pre-aggregate to one row per customer and month so frequent buyers don't skew the window.
    customer_months = (
        storefront.orders(sources["raw_orders"], "customer_id")
        .dropna(subset=["order_date", "customer_id"])
        .groupBy("customer_id", month_of("order_date").alias("month"))
        .agg(total(sales.order_value()).alias("net_revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = month_index("month") - month_index("cohort_month")
    cohorts = customer_months.groupBy(
        "cohort_month", months_since.alias("months_since")
    ).agg(F.count("*").alias("active_customers"), *amount_totals("net_revenue"))
    spend_by_month = social.spend(sources["raw_insights"]).groupBy(
        month_of("date").alias("cohort_month")
    )

    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_size = F.first("active_customers").over(cohort_window)
    cumulative_revenue = F.sum("net_revenue").over(cohort_window)
    return (
        cohorts.withColumns(
            {
                "cohort_size": cohort_size,
                "cumulative_revenue": cumulative_revenue.cast(TOTAL_TYPE),
            }
        )
        .join(spend_by_month.agg(*amount_totals("spend")), "cohort_month", "left")
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            "net_revenue",
            "cumulative_revenue",
            ratio_or_zero("spend", "cohort_size").alias("acquisition_cost"),
            divide_if_positive("cumulative_revenue", "spend").alias("payback"),
        )
    )
