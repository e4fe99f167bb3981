"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.comparing import assert_matches_sql, sort_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_words,
    reference_split_words,
    generate_text,
)
from tillbook.llm import near_duplicates, plain_sql, reports, sketch_join
from tillbook.llm.near_duplicates import (
    drop_near_duplicates,
    group_near_duplicates,
    similar_pairs,
)
from tillbook.llm.parity import Similarity, dense_sketch, fold_to_common_width


def shingles(text, width=5):
    words = reference_split_words(text, lower=True)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    }


def find_similar_pairs(shingle_sets, threshold_percent=80):
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= threshold_percent * len(left | right):
            yield i, j, len(left & right), len(left | right)


def expected_duplicate_groups(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    for i, j, *_ in find_similar_pairs(shingle_sets):
        for index in (merged := groups[i] | groups[j]):
            groups[index] = merged
    for (doc_id, text), doc_shingles, group in zip(rows, shingle_sets, groups):
        member_ids = {rows[index][0] for index in group} - {None}
        exact_match_ids = {
            rows[index][0] for index in group if rows[index][1] == text
        } - {None}
        yield doc_id, len(doc_shingles), min(member_ids, default=None), min(
            exact_match_ids, default=None
        )


def generate_near_duplicates(seed):
    """Generate edited variants of texts of many sizes, so many pairs fall near the threshold."""
    rng, texts = Random(seed), []
    for size in (3, 5, 8, 9, 12, 20, 35, 66, 70, 130, 260):
        variants = [generate_words(seed * 1000 + size, size)]
        for edit_seed in range(60 if size == 130 else 14):
            words = list(rng.choice(variants))
            pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            words[pos : pos + rng.randrange(3)] = generate_words(
                edit_seed, rng.randrange(4)
            )
            variants.append(words)
        texts += [" ".join(words) for words in variants]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_report_matches_reference_sql(spark, corpus):
    groups_df = reports.near_duplicate_groups(spark, corpus)
    assert assert_matches_sql(groups_df, corpus, plain_sql.NEAR_DUPLICATE_GROUPS)


@pytest.mark.parametrize("percent", [30, 50, 80, 100])
def test_similar_sets_share_a_required_blocking_key_and_have_close_sketches(percent):
    similarity = Similarity(percent=percent)
    rng = np.random.default_rng(percent)
    for size in [*range(1, 140), 255, 256, 257, 1000] * 3:
        union = rng.integers(0, 2**64, size * 100 // percent, dtype=np.uint64)
        num_left_only = rng.integers(len(union) - size + 1)
        sets = union[: size + num_left_only], np.concatenate(
            [union[:size], union[size + num_left_only :]]
        )
        keys = [
            {k for ks, n in similarity.blocks(s, 1.0) for k in ks[:n].tolist()}
            for s in sets
        ]
        left_sketch, right_sketch = fold_to_common_width(
            [dense_sketch(s) for s in sets]
        )
        assert keys[0] & keys[1]
        assert np.bitwise_count(left_sketch ^ right_sketch).sum() <= len(union) - size


def test_groups_match_reference_for_borderline_and_edge_case_rows(spark):
    rows = [
        *generate_near_duplicates(1),
        *EDGE_CASE_ROWS,
        (9100, generate_text(9007).upper()),
        (9101, " one\n"),
        (9102, ""),
    ]
    assert collect_rows(
        group_near_duplicates(create_documents_df(spark, rows))
    ) == sort_rows(expected_duplicate_groups(rows))


def test_groups_are_unchanged_with_small_chunks_few_partners_and_no_broadcast(
    spark, monkeypatch, no_broadcast, tiny_slices
):
    monkeypatch.setattr(sketch_join, "CHUNK_BYTES", 500)
    monkeypatch.setattr(near_duplicates, "PARTNERS", 2)
    monkeypatch.setattr("tillbook.operators.skew.SMALL_TABLE_BYTES", -1)
    rows = generate_near_duplicates(2)
    assert collect_rows(
        group_near_duplicates(create_documents_df(spark, rows))
    ) == sort_rows(expected_duplicate_groups(rows))


@pytest.mark.parametrize("similarity", [Similarity(), Similarity(width=3, percent=60)])
def test_finds_all_similar_pairs_of_distinct_texts(spark, monkeypatch, similarity):
    monkeypatch.setattr(sketch_join, "CHUNK_BYTES", 1000)
    texts = list(dict.fromkeys(text for _, text in generate_near_duplicates(3)))
    shingle_sets = [shingles(text, similarity.width) for text in texts]
    expected = find_similar_pairs(shingle_sets, similarity.percent)
    pairs_df = similar_pairs(
        create_documents_df(spark, list(enumerate(texts))), similarity
    )
    assert collect_rows(pairs_df) == sort_rows(expected)


def test_shared_boilerplate_creates_no_candidate_groups(spark):
    docs_df = create_documents_df(
        spark,
        [
            (n, f"{generate_text(0, 80)} {generate_text(n + 1, 120)}")
            for n in range(300)
        ],
    )
    texts_df = sketch_join.flag_candidate_texts(sketch_join.sign(docs_df, Similarity()))
    assert sketch_join.circles(
        sketch_join.build_sketch_sets(docs_df, texts_df, Similarity())
    ).isEmpty()


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    duplicate_rows = [
        (9007, generate_text(9007)),
        (9200, generate_text(9008) + " more"),
        (None, generate_text(9011)),
    ]
    expected_rows = [
        *(row for row in EDGE_CASE_ROWS if row not in duplicate_rows),
        duplicate_rows[0],
        (7, generate_text(9011)),
    ]
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, expected_rows + duplicate_rows)
    )
    assert deduplicated_df.columns == create_documents_df(spark, []).columns
    assert collect_rows(deduplicated_df) == collect_rows(
        create_documents_df(spark, expected_rows)
    )


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_hot_key_is_emitted_once_per_partition_without_losing_documents(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    near_duplicate_rows = [(n, f"{generate_text(0, 200)} Page {n}") for n in range(41)]
    docs_df = create_documents_df(spark, near_duplicate_rows).coalesce(1)
    keys = [
        key
        for row in sketch_join.sign(docs_df, Similarity()).collect()
        for key in row["keys"]
    ]
    assert set(Counter(keys).values()) == {1}
    extra_docs_df = create_documents_df(
        spark, [(41, generate_text(0, 200)), (42, generate_text(1, 200))]
    )
    groups_df = group_near_duplicates(docs_df.union(extra_docs_df))
    assert collect_rows(groups_df, "doc_id", "component_id") == [
        (n, 0) for n in range(42)
    ] + [(42, 42)]
