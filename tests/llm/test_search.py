"""Test top-k inner product search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_matches_sql, sort_rows, collect_rows
from tillbook.llm import plain_sql, reports, search
from tillbook.operators.frames import create_small_dataframe

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


def test_nearest_vectors_report_matches_sql(spark, corpus):
    result_df = reports.nearest_vectors(spark, corpus)
    assert assert_matches_sql(result_df, corpus, plain_sql.NEAREST_VECTORS)


@pytest.mark.parametrize("block_values", [400, 2**19])
def test_matches_brute_force_with_varying_norms_and_duplicate_vectors(
    spark, block_values
):
    rng = np.random.default_rng(1)
    values = rng.normal(size=(2400, 8)) * rng.lognormal(2, 0.3, size=(2400, 1))
    values[::3], values[1::200] = values[0] * 1.5, 0
    rows = list(enumerate(values.astype(int).tolist()))
    vectors_df = create_small_dataframe(spark, rows, VECTOR_SCHEMA).selectExpr(
        "*", "1 AS length", "2 AS block"
    )
    result_df = search.top_inner_products(
        vectors_df.filter("vec_id % 20 = 1"), vectors_df, 4, block_values
    )
    assert collect_rows(result_df) == sort_rows(brute_force_top_k(rows[1::20], rows, 4))


def test_handles_ragged_duplicate_and_invalid_vectors(spark):
    valid_rows = [
        (1, [0.5, -0.001]),
        (2, [-1.0]),
        (3, []),
        (4, [0.25, 0.25, 2.0]),
        (4, [1.0, 0.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [9.0]),
    ]
    embeddings_df = create_small_dataframe(
        spark, valid_rows * 2 + invalid_rows, "vec_id bigint, embedding array<float>"
    )
    vectors_df = search.quantize(embeddings_df)
    quantized_rows = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    expected = sort_rows(brute_force_top_k(quantized_rows, quantized_rows, 5))
    assert collect_rows(search.top_inner_products(vectors_df, vectors_df)) == expected


def test_scores_are_exact_beyond_double_precision_and_saturate_at_int64_max(spark):
    vectors_df = create_small_dataframe(
        spark, [(1, [2**31, 1]), (2, [2**31, 3]), (3, [2**40, 0])], VECTOR_SCHEMA
    )
    result_df = search.top_inner_products(vectors_df.filter("vec_id = 1"), vectors_df)
    assert collect_rows(result_df) == [(1, 1, 3, 2**63 - 1), (1, 2, 2, 2**62 + 3)]


def test_returns_no_rows_without_queries_or_candidates(spark):
    single_df = create_small_dataframe(spark, [(1, [1])], VECTOR_SCHEMA)
    empty_df = create_small_dataframe(spark, [], VECTOR_SCHEMA)
    for queries_df, candidates_df in [
        (single_df, empty_df),
        (empty_df, single_df),
        (empty_df, empty_df),
        (single_df, single_df),
    ]:
        assert search.top_inner_products(queries_df, candidates_df).collect() == []


def test_bounds_prune_most_exact_score_computations(monkeypatch):
    rng = np.random.default_rng(2)
    values = rng.normal(size=(20_000, 16)) * rng.lognormal(5, 0.3, size=(20_000, 1))
    values[:, 4:] /= 8
    vectors = pa.table({"vec_id": range(20_000), "vector": values.astype(int).tolist()})
    original_exact_scores = search._exact_scores
    scored_counts = []
    monkeypatch.setattr(
        search,
        "_exact_scores",
        lambda *args: scored_counts.append(len(args[1]))
        or original_exact_scores(*args),
    )
    search._Scanner(np.eye(16)[:, :4], 5).scan(
        vectors[:50], vectors, np.full(50, search.SCORE_LIMITS.min)
    )
    assert sum(scored_counts) < 0.05 * 50 * 20_000
