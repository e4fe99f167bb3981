"""Detect malformed raw values, which staging cannot parse and treats as missing."""

import logging
import operator
from collections.abc import Callable, Collection, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.documents import parse_json_object
from tillbook.functions.text import read_decimal, read_integer, read_time
from tillbook.operators.frames import union_by_name
from tillbook.sources.catalog import Sources
from tillbook.staging import marketplace, social, storefront

ColumnParser = Callable[[Column], Column]

log = logging.getLogger(__name__)


class MalformedValuesError(Exception):
    """Raised in strict mode when raw values do not match their expected format."""


def _is_malformed(read: ColumnParser, text: Column) -> Column:
    return text.isNotNull() & read(text).isNull()


def _is_malformed_array(
    text: Column, elements: Column, is_malformed: Callable[[Column], Column]
) -> Column:
    return text.isNotNull() & F.coalesce(F.exists(elements, is_malformed), F.lit(True))


def _has_malformed_lines(
    elements_of: Callable[..., Column], text: Column, **fields: ColumnParser
) -> Column:
    def has_malformed_field(line: Column) -> Column:
        return reduce(
            operator.or_, (_is_malformed(fields[name], line[name]) for name in fields)
        )

    return _is_malformed_array(text, elements_of(*fields), has_malformed_field)


def _has_malformed_purchases(text: Column) -> Column:
    return _is_malformed_array(
        text, social.purchase_values(text), _is_malformed_decimal
    )


def _is_malformed_shipping(text: Column) -> Column:
    # Bind the amount to a lambda variable via a one-element array so it is extracted only once.
    return F.exists(
        F.array(storefront.shipping_text()),
        lambda amount: F.when(amount.isNull(), _is_malformed_object(text)).otherwise(
            _is_malformed_decimal(amount)
        ),
    )


_is_malformed_decimal = partial(_is_malformed, read_decimal)
_is_malformed_integer = partial(_is_malformed, read_integer)
_is_malformed_timestamp = partial(_is_malformed, read_time)
_is_malformed_object = partial(
    _is_malformed, lambda text: parse_json_object(text, "id")
)

# A malformed-value predicate for each raw column the models parse. Predicates never return null.
CHECKS: dict[str, dict[str, Callable[[Column], Column]]] = {
    "raw_orders": {
        "subtotal_price": _is_malformed_decimal,
        "total_discounts": _is_malformed_decimal,
        "total_shipping_price_set": _is_malformed_shipping,
        "line_items": partial(
            _has_malformed_lines,
            storefront.order_elements,
            quantity=read_integer,
            price=read_decimal,
        ),
    },
    "raw_refunds": {
        "refund_line_items": partial(
            _has_malformed_lines,
            storefront.refund_elements,
            subtotal=read_decimal,
            total_tax=read_decimal,
            quantity=read_integer,
        ),
    },
    "raw_market_shipments": {
        "purchase_date": _is_malformed_timestamp,
        "item_price": _is_malformed_decimal,
        "item_promotion_discount": _is_malformed_decimal,
    },
    "raw_insights": {
        "date_start": _is_malformed_timestamp,
        "spend": _is_malformed_decimal,
        **dict.fromkeys(("impressions", "clicks", "reach"), _is_malformed_integer),
        **dict.fromkeys(("cpm", "cpc", "ctr"), _is_malformed_decimal),
        **dict.fromkeys(("actions", "action_values"), _has_malformed_purchases),
    },
    "raw_ads": {"creative": _is_malformed_object},
}

# Row filters that staging applies to these tables before parsing.
STAGING_FILTERS = {
    "raw_orders": storefront.is_valid_order,
    "raw_market_shipments": marketplace.has_order,
    "raw_insights": social.has_spend,
}


def bad_columns(table: str) -> Column:
    """Return the names of a raw row's malformed columns as an array."""
    name_exprs = [
        F.when(is_malformed(F.col(name)), name)
        for name, is_malformed in CHECKS[table].items()
    ]
    return F.array_compact(F.array(*name_exprs))


def find_malformed_values(
    sources: Sources, columns_by_table: Mapping[str, Collection[str]]
) -> DataFrame:
    """Return the `source`, `column_name` and `value` of each value staging would fail to parse."""
    parsed_columns = _get_parsed_columns(columns_by_table)
    return union_by_name(
        *(
            _find_malformed_in_table(sources, table, columns)
            for table, columns in parsed_columns.items()
        )
    )


def report_malformed_values(
    sources: Sources, columns_by_table: Mapping[str, Collection[str]], strict: bool
) -> None:
    """Log how many values staging cannot parse in each given column, or raise if `strict`."""
    if not _get_parsed_columns(columns_by_table):
        return
    column_counts = (
        find_malformed_values(sources, columns_by_table)
        .groupBy("source", "column_name")
        .count()
        .collect()
    )
    summary = ", ".join(
        f"{count} in {table}.{name}" for table, name, count in sorted(column_counts)
    )
    if summary and strict:
        raise MalformedValuesError(f"unreadable values: {summary}")
    if summary:
        log.warning("unreadable values count as missing: %s", summary)


def _get_parsed_columns(
    columns_by_table: Mapping[str, Collection[str]],
) -> dict[str, list[str]]:
    """Filter the given raw columns to those with a malformed-value check, grouped by table."""
    parsed_columns = {
        t: [name for name in CHECKS.get(t, ()) if name in columns_by_table[t]]
        for t in columns_by_table
    }
    return {table: columns for table, columns in parsed_columns.items() if columns}


def _find_malformed_in_table(
    sources: Sources, table: str, columns: Collection[str]
) -> DataFrame:
    df = sources[table]
    if table in STAGING_FILTERS:
        df = df.filter(STAGING_FILTERS[table]())
    violations = [
        F.when(
            CHECKS[table][name](F.col(name)),
            F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value")),
        )
        for name in columns
    ]
    return df.select(
        F.lit(table).alias("source"), F.inline(F.array_compact(F.array(*violations)))
    )
