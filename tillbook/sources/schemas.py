"""The declared schema of every source table.

Column order matters: it sets the final tiebreaker when deduplicating versions of a row.
"""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

EXTRACTED_AT = "_airbyte_extracted_at"

_ID = LongType()
_INTEGER = IntegerType()
_TEXT = StringType()
_TIME = TimestampNTZType()


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _raw_schema(**columns: DataType) -> StructType:
    """Build a connector table schema: the given columns, then the extraction timestamp."""
    return _struct(**columns).add(EXTRACTED_AT, _TIME)


def _raw_string_schema(*column_names: str) -> StructType:
    return _raw_schema(**dict.fromkeys(column_names, _TEXT))


_ORDERS = _raw_schema(
    id=_ID,
    order_number=_ID,
    customer_id=_ID,
    created_at=_TIME,
    updated_at=_TIME,
    cancelled_at=_TIME,
    financial_status=_TEXT,
    subtotal_price=_TEXT,
    total_discounts=_TEXT,
    total_shipping_price_set=_TEXT,
    line_items=_TEXT,
    discount_codes=_TEXT,
    landing_site=_TEXT,
)

SCHEMAS = {
    "raw_orders": _ORDERS,
    "raw_order_updates": _ORDERS,
    "raw_refunds": _raw_schema(
        id=_ID, order_id=_ID, created_at=_TIME, note=_TEXT, refund_line_items=_TEXT
    ),
    "raw_market_shipments": _raw_string_schema(
        "amazon_order_id",
        "amazon_order_item_id",
        "purchase_date",
        "sku",
        "quantity_shipped",
        "item_price",
        "item_promotion_discount",
    ),
    "raw_settlements": _raw_string_schema(
        "settlement_id",
        "transaction_type",
        "order_id",
        "posted_date",
        "amount_type",
        "amount",
    ),
    "raw_sponsored_reports": _raw_schema(
        campaign_id=_ID,
        report_date=_TEXT,
        ad_product=_TEXT,
        impressions=_TEXT,
        clicks=_TEXT,
        cost=_TEXT,
        attributed_sales=_TEXT,
    ),
    "raw_insights": _raw_string_schema(
        "ad_id",
        "campaign_id",
        "date_start",
        "spend",
        "impressions",
        "clicks",
        "reach",
        "cpm",
        "cpc",
        "ctr",
        "actions",
        "action_values",
    ),
    "raw_ads": _raw_string_schema(
        "id", "name", "campaign_id", "source_ad_id", "creative"
    ),
    "raw_creatives": _raw_string_schema(
        "id",
        "name",
        "thumbnail_url",
        "object_type",
        "body",
        "title",
        "call_to_action_type",
    ),
    "raw_campaigns": _raw_string_schema("id", "name", "objective", "daily_budget"),
    "sku_costs": _struct(
        sku=_TEXT,
        product_name=_TEXT,
        unit_cost=_INTEGER,
        components=ArrayType(_struct(sku=_TEXT, quantity=_INTEGER)),
    ),
}

# Order versions come from the initial load and from later incremental syncs.
ORDER_SOURCES = ("raw_orders", "raw_order_updates")

# The connector tables that the profit and loss tables are built from.
LEDGER_SOURCES = ("raw_orders", "raw_refunds", "raw_market_shipments", "raw_insights")

# The expected unique key of each connector table that the models read.
SYNC_KEYS = {
    "raw_orders": ("id",),
    "raw_refunds": ("id",),
    "raw_market_shipments": ("amazon_order_id", "amazon_order_item_id"),
    "raw_insights": ("ad_id", "date_start"),
    "raw_ads": ("id",),
    "raw_creatives": ("id",),
}


def columns_through(table: str, last_column: str) -> list[str]:
    """Return the columns through `last_column`, plus the extraction timestamp for deduplication."""
    column_names = SCHEMAS[table].names
    return [*column_names[: column_names.index(last_column) + 1], EXTRACTED_AT]
