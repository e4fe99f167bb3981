"""Staging for the marketplace's shipment, settlement and sponsored ad reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import business_date
from tillbook.functions.text import (
    decimal_or_zero,
    integer_or_zero,
    read_date,
    read_integer,
    read_time,
)
from tillbook.operators.versions import newest

PLATFORM = "amazon"


def has_order() -> Column:
    """Return whether a raw shipment row has an order ID."""
    return F.col("amazon_order_id").isNotNull()


def sync_key() -> Column:
    """Build the key that identifies a shipment line across reports; null without an order ID."""
    item_id = F.coalesce("amazon_order_item_id", F.lit(""))
    return F.concat(F.lit(f"{PLATFORM}:"), "amazon_order_id", F.lit(":"), item_id)


def with_sync_key(raw_df: DataFrame) -> DataFrame:
    """Add the `source_row_id` key to raw shipment rows."""
    return raw_df.withColumn("source_row_id", sync_key())


def orders(raw_df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Return typed shipment lines plus `extra_columns`. The daily table counts each as an order."""
    return raw_df.filter(has_order()).select(
        F.col("amazon_order_id").alias("order_id"),
        business_date(read_time("purchase_date")).alias("order_date"),
        F.lit("Shipped").alias("status"),
        decimal_or_zero("item_price").alias("gross_revenue"),
        decimal_or_zero("item_promotion_discount").alias("discounts"),
        F.lit(PLATFORM).alias("platform"),
        sync_key().alias("source_row_id"),
        *extra_columns,
    )


def get_sold_lines(raw_df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Return shipment lines with their SKU and quantity."""
    return orders(
        raw_df,
        "sku",
        read_integer("quantity_shipped").alias("quantity"),
        *extra_columns,
    )


def get_latest_shipments(raw_df: DataFrame) -> DataFrame:
    """Deduplicate overlapping reports, keeping the latest raw row for each shipment line."""
    return newest(with_sync_key(raw_df.filter(has_order())), ["source_row_id"])


def stage_settlements(raw_df: DataFrame) -> DataFrame:
    """Parse the settlement report's dates and amounts. Positive amounts are paid to the shop."""
    return raw_df.select(
        "settlement_id",
        "order_id",
        business_date(read_time("posted_date")).alias("posted_date"),
        "transaction_type",
        "amount_type",
        decimal_or_zero("amount").alias("amount"),
    )


def is_sale() -> Column:
    """Return whether a settlement amount is the price of items sold."""
    return (F.col("transaction_type") == "Order") & (
        F.col("amount_type") == "ItemPrice"
    )


def is_refund() -> Column:
    """Return whether a settlement amount is the price of items refunded."""
    return (F.col("transaction_type") == "Refund") & (
        F.col("amount_type") == "ItemPrice"
    )


def is_promotion() -> Column:
    """Return whether a settlement amount is a promotional discount granted by the shop."""
    return F.col("amount_type") == "Promotion"


def is_item_fee() -> Column:
    """Return whether a settlement amount is an item-level fee on an order."""
    return F.col("amount_type") == "ItemFees"


def is_fee() -> Column:
    """Return whether a settlement amount is a fee of any kind."""
    return is_item_fee() | (F.col("amount_type") == "OtherFees")


def stage_sponsored_daily_metrics(raw_df: DataFrame) -> DataFrame:
    """Return the latest typed metrics for each sponsored campaign, ad product and date."""
    key_columns = ["campaign_id", "ad_product", "date"]
    latest_df = newest(raw_df.withColumn("date", read_date("report_date")), key_columns)
    return latest_df.dropna(subset=key_columns).select(
        *key_columns,
        *(integer_or_zero(name).alias(name) for name in ("impressions", "clicks")),
        *(decimal_or_zero(name).alias(name) for name in ("cost", "attributed_sales")),
    )
