"""Tests for passage deduplication against a sequential reference implementation."""

import re
from random import Random

import pytest

from tests.comparing import sort_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_words,
    reference_split_words,
    generate_text,
)
from tillbook.llm import reports
from tillbook.llm.passages import (
    SpanRule,
    find_repeated_passages,
    remove_repeated_passages,
)


def words_left(rows, rule):
    seen = set()
    for doc_id, text in sorted(rows):
        parts = re.split(r"(?<=[.!?])\s|(?<=[.!?][\"')\]])\s|\n", text)
        sentences = [part for part in parts if reference_split_words(part)]
        removed = set()
        for start in range(len(sentences)):
            span = []
            for end in range(start, len(sentences)):
                span += reference_split_words(sentences[end], lower=True)
                is_long = (
                    end - start + 1 >= rule.sentences or len(span) >= rule.enough_words
                )
                if is_long and len(span) >= rule.least_words:
                    removed.update(range(start, end + 1) if tuple(span) in seen else ())
                    seen.add(tuple(span))
                    break
        yield doc_id, reference_split_words(
            " ".join(s for n, s in enumerate(sentences) if n not in removed)
        )


def collect_document_words(df):
    return [
        (doc_id, reference_split_words(text))
        for doc_id, text in collect_rows(df, "doc_id", "text")
    ]


def test_sentence_deduplication_matches_reference_on_corpus(spark, corpus_texts):
    rows = list(corpus_texts.items())
    rule = SpanRule(passage_words=None)
    result_df = find_repeated_passages(create_documents_df(spark, rows), rule)
    assert collect_document_words(result_df) == list(words_left(rows, rule))


def test_report_removes_long_duplicates_and_keeps_unique_text(
    spark, corpus, corpus_texts
):
    results_by_id = {
        row.doc_id: row for row in reports.repeated_passages(spark, corpus).collect()
    }
    seen = set()

    def find_repeated_ngrams(words, width):
        for start in range(len(words) - width + 1):
            if (ngram_hash := hash(tuple(words[start : start + width]))) in seen:
                yield range(start, start + width)
            seen.add(ngram_hash)

    for doc_id, text in sorted(corpus_texts.items()):
        words, removed_spans = (
            reference_split_words(text, lower=True),
            results_by_id[doc_id].removed,
        )
        offsets = [word.start() for word in re.finditer(r"\S+", text)]
        removed_indices = {
            n
            for n, offset in enumerate(offsets)
            if any(a <= offset < b for a, b in removed_spans)
        }
        assert removed_indices <= {
            n for span in find_repeated_ngrams(words, 20) for n in span
        }
        assert all(
            len(removed_indices.intersection(span)) >= 20
            for span in find_repeated_ngrams(words, 51)
        )
        assert removed_indices or results_by_id[doc_id].text == text


def test_detects_passages_with_few_or_no_sentence_boundaries(spark):
    rng, rows = Random(2), []
    for n in range(150):
        passage = [
            word + "." * (rng.random() < n / 1000) for word in generate_words(n, 51)
        ]
        for doc_id in (2 * n, 2 * n + 1):
            base_words = generate_text(1000 + doc_id).split()
            pos = rng.randrange(61)
            rows.append(
                (doc_id, " ".join(base_words[:pos] + passage + base_words[pos:]))
            )
    word_counts = [
        len(words)
        for _, words in collect_document_words(
            find_repeated_passages(create_documents_df(spark, rows))
        )
    ]
    assert (
        set(word_counts[::2]) == {111}
        and 60 <= min(word_counts[1::2]) <= max(word_counts[1::2]) <= 64
    )


def test_removed_span_ends_at_passage_boundary(
    spark, monkeypatch, no_broadcast, tiny_slices
):
    monkeypatch.setattr("tillbook.operators.skew.SMALL_TABLE_BYTES", -1)
    passage = f"énd 😀 of one. {generate_text(0, 30)} Start of\tthe next"
    cases = {
        (1, f"The {passage} sentence."): f"The {passage} sentence.",
        **{(n, f"Où {n} {passage} {n} là."): f"Où {n} {n} là." for n in range(2, 40)},
        (
            40,
            f"Just one. {generate_text(0, 30)} Start of something.",
        ): "Just one. Start of something.",
        (41, f"{generate_text(0, 30)} START OF THE day."): "day.",
        (None, f"A {generate_text(0, 30)} START OF THE day."): "A",
    }
    result_df = find_repeated_passages(create_documents_df(spark, [*cases, *cases]))
    expected = [(doc_id, expected_text) for (doc_id, _), expected_text in cases.items()]
    assert collect_rows(result_df, "doc_id", "text") == sort_rows(2 * expected)


def test_repetition_within_a_document_keeps_first_occurrence(spark):
    passage = " ".join(generate_words(1, 70))
    result_df = find_repeated_passages(
        create_documents_df(spark, [(1, " ".join(4 * [passage]))])
    )
    assert result_df.first().text == passage


def test_repetitive_texts_match_reference_without_broadcast(
    spark, monkeypatch, no_broadcast, tiny_slices
):
    monkeypatch.setattr("tillbook.operators.skew.SMALL_TABLE_BYTES", -1)
    sentences = [
        "Yes. ",
        "YES.\n",
        'Né "à b!" ',
        "c d\n\n",
        "E f g h i j? ",
        "k.l 😀 ",
        "M n.  ",
    ]
    rng = Random(1)
    rule = SpanRule(sentences=4, least_words=5, enough_words=12)
    rows = [
        (n, "".join(rng.choices(sentences, k=rng.randrange(12)))) for n in range(200)
    ]
    result_df = find_repeated_passages(create_documents_df(spark, rows), rule)
    assert collect_document_words(result_df) == list(words_left(rows, rule))


def test_keeps_only_first_occurrence_and_preserves_whitespace(spark):
    passage = generate_text(0)
    long_sentence = generate_text(1, 55).replace(".", "") + "."
    prefix = generate_text(2, 10)
    suffix = generate_text(3, 10)
    cases = {
        (1, f"{passage} {long_sentence}"): f"{passage} {long_sentence}",
        (2, f" {prefix} {passage.upper()}\n\n{suffix}\n"): f" {prefix}\n\n{suffix}\n",
        (3, f"{passage} Énd. {long_sentence}"): "Énd.",
        (
            4,
            f"{generate_text(4)} Once more. {generate_text(4)} Bye.",
        ): f"{generate_text(4)} Once more. Bye.",
        (5, f"{prefix} Thank you. Thank you."): f"{prefix} Thank you. Thank you.",
        (None, passage): "",
    }
    docs_df = create_documents_df(spark, list(cases))
    expected = [(doc_id, expected_text) for (doc_id, _), expected_text in cases.items()]
    result_df = find_repeated_passages(docs_df)
    assert collect_rows(result_df, "doc_id", "text") == sort_rows(expected)
    assert result_df.filter("doc_id IS NULL").first().removed == [(0, len(passage))]
    assert collect_rows(remove_repeated_passages(docs_df)) == collect_rows(
        create_documents_df(spark, expected[:-1])
    )


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:3], []], ids=["odd", "blank", "empty"]
)
def test_rows_without_repeated_passages_are_unchanged(spark, rows):
    docs_df = create_documents_df(spark, rows)
    assert collect_rows(remove_repeated_passages(docs_df)) == collect_rows(docs_df)
