"""Tests for packing against exhaustive search, and for token IDs against the tokenizers library."""

import functools
import zlib
from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import sort_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df
from tillbook.llm import reports
from tillbook.llm.bin_completion import assign_bins, best_fit_decreasing
from tillbook.llm.byte_pairs import TextEncoder
from tillbook.llm.corpus import tokenizer_file
from tillbook.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from tillbook.operators.frames import create_small_dataframe

VOCABULARY = tokenizer_file(reports.BYTE_PAIR_VOCABULARY)

FRAGMENTS = [*" \n\t\r\x1c\x85\xa0 　'.,!é1", "  ", "s", "ll", "the", "<|endoftext|>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=25).map(
    "".join
)


@functools.cache
def encoders(name):
    tokenizer_json = tokenizer_file(name).read_text(encoding="utf-8")
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def serialize_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = [
            *encoders(VOCABULARY.name)[1]
            .encode(text or "", add_special_tokens=False)
            .ids,
            0,
        ]
        ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece_index, start, end - start, serialize_token_ids(
                ids[start:end]
            )


def sequence_lengths(packed_df):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    token_counts = defaultdict(int)
    for sequence_id, offset, length in collect_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    return list(token_counts.values())


def optimal_bin_count(lengths, capacity):
    """Return the minimum bin count using DP over subsets, minimizing (bin count, last bin load)."""
    best = [(1, 0)]
    for subset in range(1, 2 ** len(lengths)):
        prev_states = [
            (*best[subset ^ 1 << i], n)
            for i, n in enumerate(lengths)
            if subset >> i & 1
        ]
        candidates = [
            (b, load + n) if load + n <= capacity else (b + 1, n)
            for b, load, n in prev_states
        ]
        best.append(min(candidates))
    return best[-1][0]


@pytest.mark.parametrize("name", [VOCABULARY.name, "word_bpe_49k.json"])
@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_token_ids_match_reference_tokenizer(name, texts):
    encoder, reference = encoders(name)
    expected = [
        serialize_token_ids(reference.encode(text, add_special_tokens=False).ids)
        for text in texts
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_bin_completion_is_optimal_where_best_fit_is_not():
    rng, num_improved = Random(1), 0
    for _ in range(400):
        capacity = rng.choice([20, 41, 100])
        max_length = rng.choice([capacity // 2, capacity // 2, capacity])
        lengths = [rng.randint(capacity // 8, max_length) for _ in range(10)]
        loads = np.bincount(assign_bins(lengths, capacity, steps=10**6), lengths)
        assert loads.max() <= capacity and len(loads) == optimal_bin_count(
            lengths, capacity
        )
        num_improved += len(loads) < len(best_fit_decreasing(lengths, capacity))
    assert num_improved > 5


def test_zero_search_budget_falls_back_to_best_fit():
    lengths = [51, 27, 26, 23, 23] * 60
    assert (
        max(assign_bins(lengths, 100, steps=0)) + 1
        == len(best_fit_decreasing(lengths, 100))
        == 110
    )
    assert max(assign_bins(lengths, 100, steps=50 * len(lengths))) + 1 == 90


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_every_token_is_packed_into_exactly_one_sequence(spark, rows):
    packed_df = pack_pieces(
        tokenize_into_pieces(create_documents_df(spark, rows), VOCABULARY, 100),
        100,
        pool_pieces=5,
    )
    expected = sort_rows(expected_pieces(rows, 100))
    assert (
        collect_rows(packed_df, "doc_id", "piece", "start", "length", "ids") == expected
    )
    assert all(length <= 100 for length in sequence_lengths(packed_df))

    unpacked = [
        (doc_id, ids[4 * (end - length) : 4 * end])
        for _, doc_ids, lengths, ids in assemble_sequences(packed_df).collect()
        for doc_id, length, end in zip(doc_ids, lengths, np.cumsum(lengths))
    ]
    assert sort_rows(unpacked) == sort_rows((piece[0], piece[-1]) for piece in expected)


def test_corpus_is_packed_into_minimum_number_of_sequences(spark, corpus, corpus_texts):
    plan_df = reports.packing_plan(spark, corpus)
    expected = [
        (*p[:-1], zlib.crc32(p[-1]))
        for p in expected_pieces(corpus_texts.items(), 2048)
    ]
    assert collect_rows(plan_df, *plan_df.columns[:5]) == sort_rows(expected)
    lengths = sequence_lengths(plan_df)
    assert max(lengths) == 2048 and len(lengths) == -(-sum(lengths) // 2048)


def test_packs_duplicate_pieces_with_conflicting_columns_and_rejects_oversized_pieces(
    spark,
):
    schema = "length bigint, number int, pool int, given int, offset int"
    pieces_df = create_small_dataframe(spark, [(5, 1, 2, None, 4)] * 300, schema)
    packed_df = pack_pieces(pieces_df, capacity=10, pool_pieces=100)
    assert collect_rows(packed_df, *pieces_df.columns[:4]) == [(5, 1, 2, None)] * 300
    assert 150 <= len(sequence_lengths(packed_df)) <= 151
    with pytest.raises(ValueError, match="300 pieces have no length from 1 to 4"):
        pack_pieces(pieces_df, capacity=4)
