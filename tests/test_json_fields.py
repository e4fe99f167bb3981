"""Test that batched JSON profiling matches traversing each document individually."""

import json
from collections import Counter
from unittest.mock import patch

import pyarrow as pa

from tests.comparing import collect_rows
from tests.rows import make_ad, line, local_noon_utc
from tillbook.quality import json_fields
from tillbook.quality.json_fields import json_field_inventory, value_counts
from tillbook.sources.schemas import EXTRACTED_AT


def test_documents_with_same_shape_are_traversed_once():
    common_fields = {"source": "raw_orders", "column_name": "line_items"}
    rows = [
        common_fields
        | {
            "document": json.dumps([line(f"é/{n}", n, n / 4)]),
            EXTRACTED_AT: local_noon_utc(n),
        }
        for n in range(1, 51)
    ]
    with patch.object(
        json_fields, "value_counts", wraps=value_counts
    ) as value_counts_spy:
        (profile_batch,) = json_fields._profile_batches(
            [pa.RecordBatch.from_pylist(rows)]
        )
    assert value_counts_spy.call_count == 1
    assert [tuple(row.values())[4:] for row in profile_batch.to_pylist()] == [
        (50, 50, local_noon_utc(1), local_noon_utc(50))
    ] * 5


def test_json_shape_preserves_fields_and_syntax_errors():
    # Synthetic keys and values that resemble JSON syntax, then corrupted at every position.
    valid_json = (
        r'{"a:":"b",":12":-1.5e3,"c\":7": "é\\","k1":[{"k2": 10},"d: ",0],"k1":"x:"}'
    )
    documents = [
        valid_json[:position] + inserted_char + valid_json[position + deleted_count :]
        for position in range(len(valid_json) + 1)
        for inserted_char in ("", *'"\\:,{}[] \t\f0.-eé')
        for deleted_count in (0, 1)
    ]
    shapes = json_fields._extract_json_shapes(pa.array(documents)).to_pylist()
    assert value_counts(valid_json) != Counter([("$", "malformed")])
    assert list(map(value_counts, shapes)) == list(map(value_counts, documents))


def test_inventory_counts_and_timestamps_with_duplicate_null_and_empty_documents(
    spark, tables
):
    documents_by_day = {
        3: '{"id":"a"}',
        1: '{"id":"b"}',
        2: '{"id":7}',
        4: "",
        5: None,
        6: '{"id":[1,2]}',
    }
    ads = [
        make_ad(None, creative=document, **{EXTRACTED_AT: local_noon_utc(n)})
        for n, document in documents_by_day.items()
    ]
    inventory_df = json_field_inventory(spark, tables(raw_ads=ads * 2))
    assert collect_rows(inventory_df.drop("source", "column_name")) == [
        ("$", "malformed", 2, 2, local_noon_utc(4), local_noon_utc(4)),
        ("$", "object", 8, 8, local_noon_utc(1), local_noon_utc(6)),
        ("$.id", "array", 2, 2, local_noon_utc(6), local_noon_utc(6)),
        ("$.id", "number", 2, 2, local_noon_utc(2), local_noon_utc(2)),
        ("$.id", "string", 4, 4, local_noon_utc(1), local_noon_utc(3)),
        ("$.id[]", "number", 4, 2, local_noon_utc(6), local_noon_utc(6)),
    ]
    assert json_field_inventory(spark, tables()).isEmpty()
