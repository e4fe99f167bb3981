"""Spark SQL definitions of the staging views.

The catalog stores views as SQL text that must run in sessions without this library, so these
queries duplicate the staging functions with fewer optimizations. Tests verify that results match.
"""

from tillbook.functions.dates import BUSINESS_DAY_OFFSET
from tillbook.functions.documents import UNQUOTED_DECIMAL_PATTERN, STRICT_JSON_OPTIONS
from tillbook.functions.money import AMOUNT_TYPE, TOTAL_TYPE
from tillbook.functions.text import (
    DECIMAL_PATTERN,
    TIMESTAMP_PATTERN,
    ZERO_OR_UNDERFLOW_PATTERN,
)
from tillbook.sources.catalog import Sources
from tillbook.sources.schemas import EXTRACTED_AT, SCHEMAS
from tillbook.sources.views import quote_literal
from tillbook.staging import marketplace, social, storefront

VALID_ORDER_FILTER = (
    f"cancelled_at IS NULL AND financial_status IN {storefront.PAID_STATES}"
)

JSON_OPTIONS = ", ".join(
    quote_literal(token) for option in STRICT_JSON_OPTIONS.items() for token in option
)

# Prefix of a JSON Unicode escape that can encode a lowercase letter or an underscore.
ESCAPED_LETTER_PATTERN = r"\\u00[5-7]"


def build_view_query(name: str, sources: Sources) -> str:
    """Build a staging view's SQL. Raise `MissingSourceError` if a source is only a DataFrame."""
    query_builders = {
        "stg_orders": _orders,
        "stg_line_items": _line_items,
        "stg_refunds": _refunds,
        "stg_marketplace_orders": _marketplace_orders_query,
        "stg_creatives": _creatives_query,
        "stg_insights": _insights,
    }
    return query_builders[name](sources)


def _orders(sources: Sources) -> str:
    json_column = "total_shipping_price_set"
    price_set = _parse_json(
        json_column, "struct<shop_money: struct<amount: string>>", "amount"
    )
    type_probe = _parse_json(
        _spaced(json_column), "struct<shop_money: string>", "amount"
    )
    shipping = f"if({_is_object(f'{type_probe}.shop_money')}, {price_set}.shop_money.amount, NULL)"
    return f"""
        SELECT id AS order_id, order_number, {_business_date("created_at")} AS order_date,
            financial_status AS status,
            CAST({_decimal_or_zero("subtotal_price")} + discounts + shipping AS {TOTAL_TYPE}) AS gross_revenue,
            discounts, shipping, '{storefront.PLATFORM}' AS platform,
            '{storefront.PLATFORM}:' || CAST(id AS string) AS source_row_id
        FROM (
            SELECT *, {_decimal_or_zero("total_discounts")} AS discounts, {_decimal_or_zero("charged")} AS shipping
            FROM (SELECT *, {shipping} AS charged FROM {_typed_source(sources, "raw_orders")})
            WHERE {VALID_ORDER_FILTER})"""


def _line_items(sources: Sources) -> str:
    return f"""
        SELECT id AS order_id, {_business_date("created_at")} AS order_date,
            title AS product_title, sku, {_parse_integer("quantity")} AS units,
            {_parse_decimal("price")} AS unit_price, coalesce(unit_cost, 0) AS cost_per_unit,
            CAST(units AS bigint) * cost_per_unit AS line_cogs, '{storefront.PLATFORM}' AS platform
        FROM (
            SELECT id, created_at,
                inline({_parse_json_array("line_items", "title", "sku", "quantity", "price")})
            FROM {_typed_source(sources, "raw_orders")} WHERE {VALID_ORDER_FILTER})
        LEFT JOIN {_typed_source(sources, "sku_costs")} USING (sku)"""


def _refunds(sources: Sources) -> str:
    return f"""
        SELECT id AS refund_id, order_id, refund_date, sum({_parse_decimal("subtotal")}) AS refund_amount,
            sum({_parse_decimal("total_tax")}) AS refund_tax,
            sum({_parse_integer("quantity")}) AS units_refunded, '{storefront.PLATFORM}' AS platform
        FROM (
            SELECT id, order_id, {_business_date("created_at")} AS refund_date,
                inline({_parse_json_array("refund_line_items", "subtotal", "total_tax", "quantity")})
            FROM {_typed_source(sources, "raw_refunds")})
        GROUP BY id, order_id, refund_date"""


def _marketplace_orders_query(sources: Sources) -> str:
    return f"""
        SELECT amazon_order_id AS order_id, {_business_date(_parse_timestamp("purchase_date"))} AS order_date,
            'Shipped' AS status, {_decimal_or_zero("item_price")} AS gross_revenue,
            {_decimal_or_zero("item_promotion_discount")} AS discounts, '{marketplace.PLATFORM}' AS platform,
            platform || ':' || order_id || ':' || nvl(amazon_order_item_id, '') AS source_row_id
        FROM {_typed_source(sources, "raw_market_shipments")} WHERE amazon_order_id IS NOT NULL"""


def _creatives_query(sources: Sources) -> str:
    return f"""
        SELECT id, name, thumbnail_url, object_type, body, title, call_to_action_type,
            {EXTRACTED_AT}
        FROM {_typed_source(sources, "raw_creatives")}"""


def _insights(sources: Sources) -> str:
    count_exprs = [
        f"nvl({_parse_integer(name)}, 0) AS {name}"
        for name in ("impressions", "clicks", "reach")
    ]
    rate_exprs = [
        f"{_decimal_or_zero(name)} AS {name}" for name in ("cpm", "cpc", "ctr")
    ]
    return f"""
        SELECT ad_id, CAST({_parse_timestamp("date_start")} AS date) AS insight_date,
            {_decimal_or_zero("spend")} AS spend, {", ".join(count_exprs + rate_exprs)},
            {_sum_purchases("actions")} AS conversions,
            {_sum_purchases("action_values")} AS conversion_value
        FROM {_typed_source(sources, "raw_insights")} WHERE spend IS NOT NULL"""


def _typed_source(sources: Sources, name: str) -> str:
    """Build a subquery that casts a source's available columns to their declared types."""
    relation = sources.relation(name)
    source_columns = sources.spark.sql(f"SELECT * FROM {relation}").columns
    cast_exprs = [
        f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in SCHEMAS[name]
        if field.name in source_columns
    ]
    return f"(SELECT {', '.join(cast_exprs)} FROM {relation})"


def _parse_decimal(text: str) -> str:
    return f"""CASE WHEN {text} RLIKE {quote_literal(ZERO_OR_UNDERFLOW_PATTERN)} THEN CAST(0 AS {AMOUNT_TYPE})
        WHEN {text} RLIKE {quote_literal(DECIMAL_PATTERN)} THEN try_cast({text} AS {AMOUNT_TYPE}) END"""


def _decimal_or_zero(text: str) -> str:
    return f"coalesce({_parse_decimal(text)}, 0)"


def _parse_integer(text: str) -> str:
    return f"try_cast({text} AS int)"


def _parse_timestamp(text: str) -> str:
    return f"try_cast(regexp_extract({text}, {quote_literal(TIMESTAMP_PATTERN)}, 1) AS timestamp_ntz)"


def _business_date(time: str) -> str:
    return f"CAST({time} - INTERVAL {BUSINESS_DAY_OFFSET.seconds} SECONDS AS date)"


def _sum_purchases(column: str) -> str:
    purchase_value = f"if(entry.action_type = '{social.PURCHASE}', {_decimal_or_zero('entry.value')}, 0)"
    return f"""coalesce(aggregate({_parse_json_array(column, "action_type", "value")}, CAST(0 AS {TOTAL_TYPE}),
        (so_far, entry) -> CAST(so_far + {purchase_value} AS {TOTAL_TYPE})), 0)"""


def _parse_json_array(column: str, *fields: str) -> str:
    """Build SQL to parse a JSON array of objects at once, falling back to per-element parsing."""
    element_type = f"struct<{', '.join(f'{name}: string' for name in fields)}>"
    items, type_probes = (
        _parse_json(text, "array<string>", *fields)
        for text in (column, _spaced(column))
    )
    return f"""coalesce({_parse_object_array(column, element_type, *fields)}, zip_with({items}, {type_probes},
        (item, probe) -> if({_is_object("probe")}, from_json(item, '{element_type}'), NULL)))"""


def _parse_object_array(text: str, element_type: str, *numeric_fields: str) -> str:
    """Build SQL to parse an array of objects; null on a parse error or a possibly escaped key."""
    parsed = f"""from_json('{{"document":' || {_quote_fractions(text, *numeric_fields)} || '}}',
        'struct<document: array<{element_type}>, fault: string>',
        map({JSON_OPTIONS}, 'columnNameOfCorruptRecord', 'fault'))"""
    return f"""if({text} NOT RLIKE {quote_literal(ESCAPED_LETTER_PATTERN)} AND {_is_single_json_value(text)},
        get(filter(array({parsed}), parsed -> parsed.fault IS NULL), 0).document, NULL)"""


def _parse_json(text: str, data_type: str, *numeric_fields: str) -> str:
    """Build SQL to parse exactly one JSON value, preserving the precision of `numeric_fields`."""
    return f"""if({_is_single_json_value(text)},
        try_element_at(from_json(
            '[{{"document":' || {_quote_fractions(text, *numeric_fields)} || '}},null]',
            'array<struct<document: {data_type}>>', map({JSON_OPTIONS})), -2).document,
        NULL)"""


def _is_single_json_value(text: str) -> str:
    """Build a check for exactly one JSON value.

    An array whose only `]` is at the end cannot have trailing content, so it skips the second pass.
    """
    closes_only_at_end = (
        f"startswith({text}, '[') AND instr({text}, ']') = length({text})"
    )
    return f"""json_array_length('[' || {text} || ']') = 1
        AND ({closes_only_at_end} OR json_array_length('[' || {text} || ',0]') = 2)"""


def _quote_fractions(text: str, *names: str) -> str:
    decimal_field_pattern = quote_literal(
        rf'"({"|".join(names)})"\s*:\s*({UNQUOTED_DECIMAL_PATTERN})'
    )
    return f"""regexp_replace({text}, {decimal_field_pattern}, '"$1":"$2"')"""


def _spaced(text: str) -> str:
    return f"replace({text}, '{{', '{{ ')"


def _is_object(type_probe: str) -> str:
    return f"startswith({type_probe}, '{{\"')"
