"""Profile the fields in raw JSON columns to detect schema drift, such as renames or type changes."""

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.frames import union_by_name
from tillbook.runtime import configure_workers
from tillbook.sources.catalog import Source, Sources
from tillbook.sources.schemas import EXTRACTED_AT, ORDER_SOURCES

JSON_COLUMNS = {
    **dict.fromkeys(
        ORDER_SOURCES, ("line_items", "total_shipping_price_set", "discount_codes")
    ),
    "raw_refunds": ("refund_line_items",),
    "raw_insights": ("actions", "action_values"),
    "raw_ads": ("creative",),
}

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}

FIELD_KEY = ("source", "column_name", "path", "json_type")
STATS_COLUMNS = ("occurrences", "row_count", "first_seen", "last_seen")
SCHEMA = """source string, column_name string, path string, json_type string,
    occurrences bigint, row_count bigint, first_seen timestamp_ntz, last_seen timestamp_ntz"""

# Match a field's string or numeric value. Neither pattern can match inside a string in valid JSON:
# the string value must start with a character that never follows a closing quote, and a quote
# after a word character is never an opening quote.
ESCAPE_PATTERN = r'\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})'
STRING_VALUE_PATTERN = rf': *"(?:[^"\\\x00-\x20,:\]}}]|{ESCAPE_PATTERN})(?:[^"\\\x00-\x1f]|{ESCAPE_PATTERN})*"'
NUMBER_VALUE_PATTERN = r'\b": *-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?'


def json_field_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """List each path and type in the raw JSON columns, with counts and first and last seen times.

    Paths use `$` for the root, `.name` for a field and `[]` for array elements. A document that is
    not exactly one JSON value is reported as `$` with type `malformed`. No schema is assumed, so
    documents are traversed in Python, once per distinct shape in a batch. Each batch is
    pre-aggregated before the shuffle.
    """
    sources = Sources.of(spark, source)
    document_dfs = [
        sources[table]
        .unpivot(EXTRACTED_AT, list(columns), "column_name", "document")
        .dropna(subset="document")
        .select(F.lit(table).alias("source"), "column_name", "document", EXTRACTED_AT)
        for table, columns in JSON_COLUMNS.items()
    ]
    configure_workers(spark)
    batch_stats_df = union_by_name(*document_dfs).mapInArrow(_profile_batches, SCHEMA)
    agg_exprs = (
        F.sum("occurrences"),
        F.sum("row_count"),
        F.min("first_seen"),
        F.max("last_seen"),
    )
    return (
        batch_stats_df.groupBy(*FIELD_KEY)
        .agg(*agg_exprs)
        .toDF(*FIELD_KEY, *STATS_COLUMNS)
    )


def value_counts(document: str) -> Counter[tuple[str, str]]:
    """Count the values in a JSON document by path and type."""
    try:
        stack = [("$", _DECODER.decode(document))]
    except (ValueError, RecursionError):
        return Counter([("$", "malformed")])
    counts = Counter()
    while stack:
        path, value = stack.pop()
        counts[path, JSON_TYPES[type(value)]] += 1
        if isinstance(value, dict):
            stack += [(f"{path}.{name}", child) for name, child in value.items()]
        elif isinstance(value, list):
            stack += [(f"{path}[]", child) for child in value]
    return counts


def _profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        field_stats = {}
        for table, column, shape, shape_rows, min_ts, max_ts in _iter_distinct_shapes(
            batch
        ):
            for (path, json_type), count in value_counts(shape).items():
                key = table, column, path, json_type
                total, row_count, first, last = field_stats.get(
                    key, (0, 0, min_ts, max_ts)
                )
                first = min(first, min_ts)
                last = max(last, max_ts)
                field_stats[key] = (
                    total + count * shape_rows,
                    row_count + shape_rows,
                    first,
                    last,
                )
        # A JSON escape can encode a lone surrogate, which a UTF-8 string column cannot store.
        records = [
            (table, column, path.encode(errors="replace").decode(), json_type, *stats)
            for (table, column, path, json_type), stats in field_stats.items()
        ]
        if records:
            yield pa.record_batch(
                list(zip(*records, strict=True)), [*FIELD_KEY, *STATS_COLUMNS]
            )


def _iter_distinct_shapes(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Return the row count and min/max extraction time per source, column and shape in a batch."""
    group_keys = ["source", "column_name", "outline"]
    table = pa.table(batch).append_column(
        "outline", _extract_json_shapes(batch["document"])
    )
    aggregations = [([], "count_all"), (EXTRACTED_AT, "min"), (EXTRACTED_AT, "max")]
    shape_stats = table.group_by(group_keys, use_threads=False).aggregate(aggregations)
    columns = [*group_keys, "count_all", f"{EXTRACTED_AT}_min", f"{EXTRACTED_AT}_max"]
    return zip(*(shape_stats[name].to_pylist() for name in columns), strict=True)


def _extract_json_shapes(documents: pa.Array) -> pa.Array:
    """Replace field values with placeholders, preserving names, types and syntax errors."""
    strings_masked = pc.replace_substring_regex(documents, STRING_VALUE_PATTERN, ':"x"')
    # The trailing space prevents a malformed number, such as 1.2.3, from becoming valid.
    return pc.replace_substring_regex(strings_masked, NUMBER_VALUE_PATTERN, '":0 ')


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


_DECODER = json.JSONDecoder(parse_int=float, parse_constant=_reject_json_constant)
