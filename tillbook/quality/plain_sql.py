"""Data quality checks on raw tables in plain DuckDB SQL."""

from collections.abc import Callable

from tillbook.functions.plain_sql import (
    business_date,
    decimal,
    json_or_null,
    elements,
    json_field,
    integer,
    time,
)
from tillbook.staging.plain_sql import SHIPPING_AMOUNT


def _is_invalid_sql(parse: Callable[[str], str], expr: str) -> str:
    return f"({expr} IS NOT NULL AND {parse(expr)} IS NULL)"


def _is_invalid_object_sql(expr: str) -> str:
    return _is_invalid_sql(lambda value: json_or_null(value, "OBJECT"), expr)


def _is_invalid_array_sql(
    expr: str, predicate: str = "true", **parsers: Callable[[str], str]
) -> str:
    is_invalid = " OR ".join(
        _is_invalid_sql(parse, json_field(name)) for name, parse in parsers.items()
    )
    return f"""{_is_invalid_sql(elements, expr)} OR EXISTS (
        SELECT 1 FROM unnest({elements(expr)}) AS list(element) WHERE {predicate} AND ({is_invalid}))"""


_IS_PURCHASE = f"{json_field('action_type')} = 'purchase'"

_IS_INVALID = {
    "raw_orders": {
        **{
            name: _is_invalid_sql(decimal, name)
            for name in ("subtotal_price", "total_discounts")
        },
        "total_shipping_price_set": (
            f"{_is_invalid_object_sql('total_shipping_price_set')} OR {_is_invalid_sql(decimal, SHIPPING_AMOUNT)}"
        ),
        "line_items": _is_invalid_array_sql(
            "line_items", quantity=integer, price=decimal
        ),
    },
    "raw_refunds": {
        "refund_line_items": _is_invalid_array_sql(
            "refund_line_items", subtotal=decimal, total_tax=decimal, quantity=integer
        ),
    },
    "raw_market_shipments": {
        "purchase_date": _is_invalid_sql(time, "purchase_date"),
        **{
            name: _is_invalid_sql(decimal, name)
            for name in ("item_price", "item_promotion_discount")
        },
    },
    "raw_insights": {
        "date_start": _is_invalid_sql(time, "date_start"),
        **{
            name: _is_invalid_sql(decimal, name)
            for name in ("spend", "cpm", "cpc", "ctr")
        },
        **{
            name: _is_invalid_sql(integer, name)
            for name in ("impressions", "clicks", "reach")
        },
        "actions": _is_invalid_array_sql("actions", _IS_PURCHASE, value=decimal),
        "action_values": _is_invalid_array_sql(
            "action_values", _IS_PURCHASE, value=decimal
        ),
    },
    "raw_ads": {"creative": _is_invalid_object_sql("creative")},
}

_IS_STAGED = {
    "raw_orders": "cancelled_at IS NULL AND financial_status IN ('paid', 'partially_refunded')",
    "raw_market_shipments": "amazon_order_id IS NOT NULL",
    "raw_insights": "spend IS NOT NULL",
}

RAW_VALUE_QUARANTINE = " UNION ALL ".join(
    f"""SELECT '{table}' AS source, '{name}' AS column_name, count(*) AS checked_rows,
        count(*) FILTER (WHERE is_bad) AS bad_rows
    FROM (SELECT {is_invalid} AS is_bad FROM {table})"""
    for table, columns in _IS_INVALID.items()
    for name, is_invalid in columns.items()
)

UNREADABLE_VALUES = " UNION ALL ".join(
    f"""SELECT '{table}' AS source, '{name}' AS column_name, {name} AS value,
        count(*) AS occurrences
    FROM {table} WHERE {_IS_STAGED.get(table, "true")} AND ({is_invalid}) GROUP BY {name}"""
    for table, columns in _IS_INVALID.items()
    for name, is_invalid in columns.items()
)


def _sync_audit_sql(table: str, *key_columns: str) -> str:
    has_key = " AND ".join(f"{name} IS NOT NULL" for name in key_columns)

    def count_keys_sql(relation: str, threshold: int) -> str:
        return f"""(SELECT count(*) FROM (
            SELECT 1 FROM {relation} WHERE {has_key}
            GROUP BY {", ".join(key_columns)} HAVING count(*) > {threshold}))"""

    distinct_payloads = (
        f"(SELECT DISTINCT * EXCLUDE (_airbyte_extracted_at) FROM {table})"
    )
    return f"""
        SELECT '{table}' AS source, count(*) AS total_rows,
            count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS exact_repeats,
            count(*) FILTER (WHERE NOT ({has_key})) AS null_key_rows,
            {count_keys_sql(table, 0)} AS distinct_keys, {count_keys_sql(table, 1)} AS repeated_keys,
            {count_keys_sql(distinct_payloads, 1)} AS conflicting_keys,
            max(_airbyte_extracted_at) AS last_extracted_at
        FROM {table}"""


SOURCE_SYNC_AUDIT = " UNION ALL ".join(
    [
        *(
            _sync_audit_sql(t, "id")
            for t in ("raw_orders", "raw_refunds", "raw_ads", "raw_creatives")
        ),
        _sync_audit_sql(
            "raw_market_shipments", "amazon_order_id", "amazon_order_item_id"
        ),
        _sync_audit_sql("raw_insights", "ad_id", "date_start"),
    ]
)

_DATED_ROWS = " UNION ALL ".join(
    f"SELECT '{table}' AS source, {event_date} AS date, _airbyte_extracted_at FROM {table}"
    for table, event_date in {
        "raw_orders": business_date("created_at"),
        "raw_refunds": business_date("created_at"),
        "raw_market_shipments": business_date(time("purchase_date")),
        "raw_settlements": business_date(time("posted_date")),
        "raw_sponsored_reports": time("report_date") + "::DATE",
        "raw_insights": time("date_start") + "::DATE",
    }.items()
)

DELIVERY_DELAYS = f"""
    SELECT source, delay_days, count(*) AS delivered_rows, delivered_share FROM (
        SELECT source, ({business_date("_airbyte_extracted_at")} - date)::INTEGER AS delay_days,
            cume_dist() OVER (PARTITION BY source ORDER BY delay_days) AS delivered_share
        FROM ({_DATED_ROWS}) WHERE date IS NOT NULL)
    GROUP BY ALL"""

SOURCE_GAPS = f"""
    WITH days AS (
        SELECT source, date, count(*) AS size FROM ({_DATED_ROWS}) WHERE date IS NOT NULL
        GROUP BY ALL)
    SELECT earlier.source, earlier.date + 1 AS first_day, later.date - 1 AS last_day,
        (last_day - first_day + 1)::INTEGER AS days, earlier.size AS rows_before,
        later.size AS rows_after
    FROM days AS earlier
    ASOF JOIN days AS later ON earlier.source = later.source AND earlier.date < later.date
    WHERE first_day <= last_day"""
