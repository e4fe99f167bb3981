"""Factories for raw source rows, with defaults so that tests set only the relevant fields."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillbook.sources.schemas import EXTRACTED_AT, SCHEMAS


def day(day_number: int) -> date:
    """Return the date for a day number, where day 1 is 2024-01-01."""
    return date(2023, 12, 31) + timedelta(days=day_number)


def local_noon_utc(day_number: int) -> datetime:
    """Return the UTC timestamp of noon in the shop's time zone on the given day."""
    return datetime(2023, 12, 31, 18) + timedelta(days=day_number)


def make_order(
    order_id, on=1, subtotal=100, status="paid", lines=(), version=0, **overrides
) -> dict:
    created_at = None if on is None else local_noon_utc(on)
    return {
        "id": order_id,
        "created_at": created_at,
        "updated_at": local_noon_utc(400 + version),
        "financial_status": status,
        "subtotal_price": _str_or_none(subtotal),
        "line_items": json.dumps(list(lines)),
        EXTRACTED_AT: local_noon_utc(401 + version),
    } | overrides


def line(sku, quantity=1, price=10, **fields) -> dict:
    return {"sku": sku, "quantity": quantity, "price": price} | fields


def make_refund(refund_id, order_id, on=1, amount=10, **overrides) -> dict:
    return {
        "id": refund_id,
        "order_id": order_id,
        "created_at": None if on is None else local_noon_utc(on),
        "refund_line_items": json.dumps([{"subtotal": amount, "quantity": 1}]),
        EXTRACTED_AT: local_noon_utc(401),
    } | overrides


def make_shipment(order_id, on=1, price=100, item="1", version=0, **overrides) -> dict:
    return {
        "amazon_order_id": order_id,
        "amazon_order_item_id": item,
        "purchase_date": None if on is None else local_noon_utc(on).isoformat(),
        "item_price": _str_or_none(price),
        EXTRACTED_AT: local_noon_utc(401 + version),
    } | overrides


def make_settlement(order_id, amount, amount_type="ItemPrice") -> dict:
    return {
        "transaction_type": "Order",
        "order_id": order_id,
        "amount_type": amount_type,
        "amount": _str_or_none(amount),
        EXTRACTED_AT: local_noon_utc(401),
    }


def make_insight(
    ad_id, on=1, spend=10, purchases=0, value=0, version=0, **overrides
) -> dict:
    return {
        "ad_id": ad_id,
        "date_start": None if on is None else day(on).isoformat(),
        "spend": _str_or_none(spend),
        "actions": json.dumps([{"action_type": "purchase", "value": str(purchases)}]),
        "action_values": json.dumps([{"action_type": "purchase", "value": str(value)}]),
        EXTRACTED_AT: local_noon_utc(401 + version),
    } | {name: _str_or_none(override) for name, override in overrides.items()}


def make_ad(ad_id, creative_id=None, **overrides) -> dict:
    return (
        make_named_entity(ad_id, creative=json.dumps({"id": creative_id})) | overrides
    )


def make_named_entity(entity_id, **overrides) -> dict:
    """Build a raw creative or campaign row."""
    return {"id": entity_id, EXTRACTED_AT: local_noon_utc(1)} | overrides


def sponsored(on, cost) -> dict:
    return {
        "campaign_id": 1,
        "report_date": day(on).isoformat(),
        "ad_product": "SPONSORED_PRODUCTS",
        "cost": _str_or_none(cost),
        EXTRACTED_AT: local_noon_utc(401),
    }


def make_sku_cost(sku, unit_cost=1, holds=None, product=None) -> dict:
    """Build a SKU cost row. For a kit, `holds` lists its components as (SKU, quantity) pairs."""
    components = (
        None
        if holds is None
        else [
            {"sku": component_sku, "quantity": quantity}
            for component_sku, quantity in holds
        ]
    )
    return {
        "sku": sku,
        "product_name": product or sku,
        "unit_cost": unit_cost,
        "components": components,
    }


def write_file(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table])), path)


def write_tables(source_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write every source table to `source_dir`. Tables with no rows given are written empty."""
    for table in SCHEMAS:
        write_file(source_dir / f"{table}.parquet", table, rows_by_table.pop(table, []))
    assert not rows_by_table, f"not source tables: {list(rows_by_table)}"
    return str(source_dir)


def _str_or_none(value) -> str | None:
    return None if value is None else str(value)
