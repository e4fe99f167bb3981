"""Reports that attribute refunds to their original orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import business_date, month_of
from tillbook.functions.money import safe_divide, total, amount_totals, integer_totals
from tillbook.operators.versions import get_latest_by_id
from tillbook.sources.catalog import Source, Sources
from tillbook.staging import storefront


def refunds_on_excluded_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate monthly refunds by whether the order is counted in revenue, excluded or unknown.

    The daily P&L subtracts every refund, so refunds on excluded orders are deducted twice.
    """
    sources = Sources.of(spark, source)
    amount_aggregations = amount_totals("refund_amount", "refund_tax")
    # Pre-aggregate to one row per order and month so orders with many refunds don't skew the join.
    monthly_refunds = (
        storefront.stage_refunds(sources["raw_refunds"])
        .groupBy("order_id", month_of("refund_date").alias("month"))
        .agg(F.count("*").alias("refunds"), *amount_aggregations)
    )
    is_counted = (F.count_if(storefront.is_valid_order()) > 0).alias("counted")
    orders = (
        sources["raw_orders"].groupBy(F.col("id").alias("order_id")).agg(is_counted)
    )
    order_class = (
        F.when(F.col("counted"), "counted")
        .when(~F.col("counted"), "excluded")
        .otherwise("unknown")
    )
    return (
        monthly_refunds.join(orders, "order_id", "left")
        .groupBy("month", order_class.alias("order_class"))
        .agg(
            *integer_totals("refunds"),
            F.count("order_id").alias("orders"),
            *amount_aggregations,
        )
    )


def refund_rate_by_order_month(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the refund rate and the 7-day, 30-day and total refund amounts by order month."""
    sources = Sources.of(spark, source)
    orders = (
        storefront.get_ever_paid_orders(
            sources["raw_orders"], through="financial_status"
        )
        .dropna(subset="created_at")
        .select(
            F.col("id").alias("order_id"),
            business_date("created_at").alias("order_date"),
        )
    )
    daily_refunds = (
        storefront.get_refund_amounts(get_latest_by_id(sources["raw_refunds"]))
        .groupBy("order_id", "refund_date")
        .agg(total("refund_amount").alias("amount"))
    )
    days_to_refund = F.datediff("refund_date", "order_date")
    amount = F.col("amount")
    refunds_per_order = (
        orders.join(daily_refunds, "order_id", "left")
        .groupBy("order_id", "order_date")
        .agg(
            F.sum(F.when(days_to_refund <= 7, amount)).alias("refunded_7d"),
            F.sum(F.when(days_to_refund <= 30, amount)).alias("refunded_30d"),
            F.sum(amount).alias("refunded_total"),
        )
    )
    return refunds_per_order.groupBy(month_of("order_date").alias("month")).agg(
        F.count("*").alias("orders"),
        F.count("refunded_total").alias("refunded_orders"),
        safe_divide(F.count("refunded_total"), F.count("*")).alias("refund_rate"),
        *amount_totals("refunded_7d", "refunded_30d", "refunded_total"),
    )
