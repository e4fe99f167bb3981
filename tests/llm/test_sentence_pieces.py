"""Test encoding and decoding of full texts against the sentencepiece library."""

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.comparing import sort_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df
from tillbook.llm import reports, sentence_pieces
from tillbook.llm.corpus import tokenizer_file

MODEL_PATH = tokenizer_file(reports.SENTENCEPIECE_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=str(MODEL_PATH))
VOCABULARY = sentence_pieces.Vocabulary(MODEL_PATH.read_bytes())

FRAGMENTS = [
    " ",
    " " * 17,
    "▁",
    "\n",
    "\r",
    "\t",
    "the",
    "a",
    "==",
    "<s>",
    "<0x41>",
    "é",
    "1",
    ".",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
    "".join
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=400, deadline=None, database=None, derandomize=True
)


def serialize_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@HYPOTHESIS_SETTINGS
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_encode_matches_reference_tokenizer(texts):
    encoded = VOCABULARY.encode(pa.array(texts), begin_and_end=False)
    assert encoded.to_pylist() == [
        serialize_token_ids(REFERENCE_TOKENIZER.encode(text)) for text in texts
    ]


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(3, 300) | st.sampled_from([0, 35, 28705]), max_size=12))
def test_decode_matches_reference_tokenizer(ids):
    ids = [1, *ids, 2]
    assert VOCABULARY.decode(pa.array([serialize_token_ids(ids), None])) == [
        REFERENCE_TOKENIZER.decode(ids),
        "",
    ]


def test_merges_lowest_cost_pair_first_and_leftmost_on_ties():
    assert sentence_pieces.merge_symbols("abc", {"ab": 2, "bc": 1}) == ["a", "bc"]
    assert sentence_pieces.merge_symbols("aaa", {"aa": 1}) == ["aa", "a"]
    assert sentence_pieces.merge_symbols("abcd", {"bc": 1, "cd": 2, "abc": 3}) == [
        "abc",
        "d",
    ]


def test_encode_raises_on_mismatch_with_reference_tokenizer(monkeypatch):
    monkeypatch.setattr(
        sentence_pieces, "merge_symbols", lambda word, costs: list(word)
    )
    with pytest.raises(ValueError, match="encodes this batch differently"):
        VOCABULARY.encode(pa.array(["unprecedented wording"]), begin_and_end=True)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_encode_decode_round_trip(spark, rows):
    decoded_df = sentence_pieces.decode(
        sentence_pieces.encode(create_documents_df(spark, rows), MODEL_PATH), MODEL_PATH
    )
    expected = [
        (
            doc_id,
            serialize_token_ids([1, *REFERENCE_TOKENIZER.encode(text or ""), 2]),
            (text or "").replace("▁", " "),
        )
        for doc_id, text in rows
    ]
    assert collect_rows(decoded_df) == sort_rows(expected)


def test_report_checksums_match_reference_tokenizer(spark, corpus, corpus_texts):
    def compute_checksums(text):
        ids = REFERENCE_TOKENIZER.encode(text, add_bos=True, add_eos=True)
        decoded = REFERENCE_TOKENIZER.decode(ids).encode()
        return (
            len(ids),
            sha256(serialize_token_ids(ids)).hexdigest(),
            sha256(decoded).hexdigest(),
        )

    expected = [
        (doc_id, *compute_checksums(text)) for doc_id, text in corpus_texts.items()
    ]
    assert collect_rows(reports.token_round_trip(spark, corpus)) == sort_rows(expected)
