"""Combined sales from both platforms, and deduplication of the source feeds."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import business_date
from tillbook.functions.money import TOTAL_TYPE
from tillbook.operators.versions import get_latest_by_id
from tillbook.sources.catalog import Sources
from tillbook.sources.schemas import EXTRACTED_AT
from tillbook.staging import marketplace, social, storefront


def order_value() -> Column:
    """Return the amount the customer paid: gross revenue less discounts."""
    return (F.col("gross_revenue") - F.col("discounts")).cast(TOTAL_TYPE)


def orders(sources: Sources, *extra_columns: str) -> DataFrame:
    """Return the platform, date and amounts of every row the daily table counts as an order."""
    columns = ["platform", "order_date", "gross_revenue", "discounts", *extra_columns]
    storefront_df = storefront.orders(sources["raw_orders"], *extra_columns)
    marketplace_df = marketplace.orders(sources["raw_market_shipments"], *extra_columns)
    return storefront_df.select(columns).union(marketplace_df.select(columns))


def sold_lines(sources: Sources) -> DataFrame:
    """Return the platform, date, SKU and quantity of every line item sold."""
    columns = ["platform", "order_date", "sku", "quantity"]
    storefront_df = storefront.sold_lines(sources["raw_orders"])
    marketplace_df = marketplace.get_sold_lines(sources["raw_market_shipments"])
    return storefront_df.select(columns).union(marketplace_df.select(columns))


def get_orders_as_of(
    sources: Sources, run_date: date, through: str | None = None
) -> DataFrame:
    """Return each order's latest raw row across the initial load and any syncs up to `run_date`."""
    versions_df = sources["raw_orders"]
    if sources.has("raw_order_updates"):
        extracted_by_run_date = business_date(EXTRACTED_AT) <= run_date
        versions_df = versions_df.union(
            sources["raw_order_updates"].filter(extracted_by_run_date)
        )
    return get_latest_by_id(versions_df, through)


def deduplicate_sources(sources: Sources) -> Sources:
    """Return the sources with only the latest row per shipment line and per ad's daily spend."""
    return sources.replacing(
        raw_market_shipments=marketplace.get_latest_shipments(
            sources["raw_market_shipments"]
        ),
        raw_insights=social.get_latest_insights(
            sources["raw_insights"], through="spend"
        ),
    )
