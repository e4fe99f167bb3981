"""Parsers for the JSON documents nested in raw columns.

Fields are returned as strings and cast later by `tillbook.functions.text`, so one invalid field
does not affect the others. A malformed document, or one of the wrong JSON type, yields null.

Parsing dominates the cost of a build. Nearly all small connector documents are compact JSON with
simple strings, which a regex fast path reads about twice as fast; the rest fall back to the parser.
"""

import operator
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.columns import as_column

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# An unquoted JSON number that has a fraction or an exponent.
UNQUOTED_DECIMAL_PATTERN = r"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d+)?(?:[eE][+-]?\d+)?"

# JSON string content that needs no unescaping, such as a name, code or number.
SIMPLE_TEXT_PATTERN = r"[\w.-]*+"


def is_single_json_value(text: Column | str) -> Column:
    """Check that a string is exactly one JSON value with no trailing content; null if malformed.

    Spark ignores anything after the first value, so the input is wrapped in brackets and must give
    a one-element array. Appending a second element catches input that closes the array early.
    """
    wrapped_length, extended_length = (
        F.json_array_length(F.concat(F.lit("["), text, F.lit(suffix)))
        for suffix in ("]", ",0]")
    )
    return (wrapped_length == 1) & (extended_length == 2)


def parse_json_object(text: Column | str, *path: str) -> Column:
    """Parse a JSON object into a struct containing only the field at `path`."""
    quoted = _quote_decimals(as_column(text), path[-1:])
    return F.when(
        is_single_json_value(text),
        _parse_single_value(quoted, _build_nested_schema(path)),
    )


def extract_json_field(text: Column | str, *path: str) -> Column:
    """Extract the field at `path` from a JSON object as a string."""
    regex_value = F.nullif(
        F.regexp_extract(text, _compact_object_pattern(path), 1), F.lit("")
    )
    parsed = reduce(operator.getitem, path, parse_json_object(text, *path))
    # With duplicate keys the last value should be used, but Spark prefers the one that is an object.
    for parent_path in (path[:depth] for depth in range(1, len(path))):
        parent = reduce(
            operator.getitem,
            parent_path,
            _parse_single_value(_spaced(text), _build_nested_schema(parent_path)),
        )
        parsed = F.when(_is_object(parent), parsed)
    return F.coalesce(regex_value, parsed)


def parse_json_array(
    text: Column | str, fields: Sequence[str], integer_fields: Collection[str] = ()
) -> Column:
    """Parse a JSON array into an array of structs with the given fields.

    Non-object elements keep their position and have null fields. Request only the fields you need,
    as the others are skipped. `integer_fields` are cheaper because they bypass decimal quoting.
    """
    element_schema = f"struct<{', '.join(f'{name}: string' for name in fields)}>"
    text = as_column(text)
    quoted = _quote_decimals(
        text, [name for name in fields if name not in integer_fields]
    )
    parsed = F.coalesce(
        _parse_single_value(quoted, f"array<{element_schema}>"),
        _parse_mixed_array(quoted, element_schema),
    )
    closes_only_at_end = text.startswith("[") & (F.instr(text, "]") == F.length(text))
    return F.when(closes_only_at_end | is_single_json_value(text), parsed)


def extract_tagged_values(
    text: Column | str, tag_field: str, tag_value: str, field: str
) -> Column:
    """Extract `field` as a string from each JSON array element whose `tag_field` is `tag_value`.

    Returns an empty array if no element matches, and null if the input is not a JSON array.
    """
    text = as_column(text)
    element_pattern = rf'\{{"{tag_field}":"{SIMPLE_TEXT_PATTERN}","{field}":"{SIMPLE_TEXT_PATTERN}"\}}'
    use_fast_path = text.rlike(rf"^\[{element_pattern}(?:,{element_pattern})*+\]\z")
    regex_values = F.regexp_extract_all(
        text, F.lit(f'"{tag_value}","{field}":"({SIMPLE_TEXT_PATTERN})'), 1
    )
    parsed = F.filter(
        parse_json_array(text, [tag_field, field]),
        lambda entry: entry[tag_field] == tag_value,
    )[field]
    return F.when(use_fast_path, regex_values).otherwise(parsed)


def may_contain(text: Column | str, value: str) -> Column:
    """Check whether the document may contain the string `value`. If not, parsing can be skipped."""
    text = as_column(text)
    return text.contains(f'"{value}"') | text.contains("\\u")


def _build_nested_schema(path: Sequence[str]) -> str:
    return reduce(
        lambda inner, name: f"struct<{name}: {inner}>", reversed(path), "string"
    )


def _compact_object_pattern(path: Sequence[str]) -> str:
    """Build a regex that matches a whole compact object with `path` once and captures its value."""
    pair = f'"{SIMPLE_TEXT_PATTERN}":"{SIMPLE_TEXT_PATTERN}"'
    pattern = f'"({SIMPLE_TEXT_PATTERN})"'
    for name in reversed(path):
        sibling = rf'"(?!{name}"){SIMPLE_TEXT_PATTERN}":(?:"{SIMPLE_TEXT_PATTERN}"|\{{{pair}(?:,{pair})*+\}})'
        pattern = rf'\{{(?:{sibling},)*+"{name}":{pattern}(?:,{sibling})*+\}}'
    return rf"^{pattern}\z"


def _quote_decimals(text: Column, fields: Sequence[str]) -> Column:
    """Quote decimal values to preserve precision, since Spark parses unquoted ones as doubles.

    Matching one field name at a time lets the regex engine skip ahead, so the overhead is
    negligible for the many documents with no unquoted decimals.
    """
    if not fields:
        return text
    needs_quoting = reduce(
        operator.or_,
        (text.rlike(rf'"{name}"\s*:\s*{UNQUOTED_DECIMAL_PATTERN}') for name in fields),
    )
    quoted = F.regexp_replace(
        text, rf'"({"|".join(fields)})"\s*:\s*({UNQUOTED_DECIMAL_PATTERN})', '"$1":"$2"'
    )
    return F.when(needs_quoting, quoted).otherwise(text)


def _parse_single_value(text: Column, data_type: str) -> Column:
    """Parse a string containing at most one JSON value.

    Spark coerces a top-level object to a one-element array. Wrapping the input in an envelope
    prevents this, and the trailing null sentinel confirms that the whole input was consumed.
    """
    envelope = F.concat(F.lit('[{"_document":'), text, F.lit("},null]"))
    parsed = F.from_json(
        envelope, f"array<struct<_document: {data_type}>>", STRICT_JSON_OPTIONS
    )
    return F.try_element_at(parsed, F.lit(-2))["_document"]


def _parse_mixed_array(text: Column, element_schema: str) -> Column:
    """Parse element by element, as a slow fallback for rare arrays with non-object elements."""
    return F.zip_with(
        _parse_single_value(text, "array<string>"),
        _parse_single_value(_spaced(text), "array<string>"),
        lambda item, spaced_item: F.when(
            _is_object(spaced_item), F.from_json(item, element_schema)
        ),
    )


def _spaced(text: Column | str) -> Column:
    return F.replace(text, F.lit("{"), F.lit("{ "))


def _is_object(spaced_value: Column) -> Column:
    """Check whether a value parsed as a string from a `_spaced` document is a non-empty object.

    Spark re-serializes objects without the added space, while a string containing JSON keeps it.
    """
    return spaced_value.startswith('{"')
