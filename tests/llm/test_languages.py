"""Tests for language identification on held-out documents and mixtures of synthetic languages."""

import zlib

import pytest

from tests.comparing import sort_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    create_documents_df,
    generate_text,
)
from tillbook.llm import reports
from tillbook.llm.corpus import read_table
from tillbook.llm.languages import fit_languages, identify_languages
from tillbook.operators.frames import create_small_dataframe

LANGUAGES = {
    "aa": SYLLABLES,
    "bb": "an ch é eau en eux ier le oi on ou que ré tre".split(),
    "cc": "ва да же ко ли ми но по ра ст то".split(),
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(n, 200, syllables))
        for lang, syllables in LANGUAGES.items()
        for n in range(20)
    ]
    edge_cases = [
        (None, generate_text(1)),
        ("aa", None),
        ("digits", "123 456"),
        ("empty", ""),
    ]
    return fit_languages(
        create_small_dataframe(spark, rows + edge_cases, "lang string, text string")
    )


def test_predicts_language_of_held_out_documents(spark, corpus):
    docs_df = read_table(spark, corpus, "documents")
    rows = reports.language_predictions(spark, corpus).join(docs_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows) and len(rows) == docs_df.count()
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 100


def test_detects_languages_and_proportions_in_mixed_documents(spark, model):
    mixtures = [{"aa": 500}, {"bb": 700, "aa": 300}, {"cc": 600, "aa": 300, "bb": 100}]
    doc_segments = [
        {lang: generate_text(99, n, LANGUAGES[lang]) for lang, n in mix.items()}
        for mix in mixtures
    ]
    docs_df = create_documents_df(
        spark,
        [(n, " ".join(segments.values())) for n, segments in enumerate(doc_segments)],
    )
    for segments, (_, primary_lang, _, detected) in zip(
        doc_segments, collect_rows(identify_languages(docs_df, model))
    ):
        proportions = {
            lang: len(text) / sum(map(len, segments.values()))
            for lang, text in segments.items()
        }
        assert [lang for lang, _ in detected] == list(
            segments
        ) and primary_lang == detected[0].lang
        assert dict(detected) == pytest.approx(proportions, abs=0.02)


def test_penalty_prevents_loanword_from_adding_a_language(spark, model):
    docs_df = create_documents_df(
        spark,
        [(1, f"{generate_text(1, 100)}{' ' * 64}eau{' ' * 64}{generate_text(2, 100)}")],
    )
    assert len(identify_languages(docs_df, model).first().languages) == 1
    assert len(identify_languages(docs_df, model, penalty=-2).first().languages) > 1


def test_edge_case_predictions_are_independent_of_partitioning(spark, model):
    assert model.languages == list(LANGUAGES)
    rows = [*EDGE_CASE_ROWS, (1, "12 ... 😀 ²")]
    docs_df = create_documents_df(spark, rows)
    predictions = collect_rows(identify_languages(docs_df, model))
    has_letters = [(doc_id, any(map(str.isalpha, text or ""))) for doc_id, text in rows]
    assert sort_rows((row[0], row[1] in LANGUAGES) for row in predictions) == sort_rows(
        has_letters
    )
    assert all(
        row[1:] == ("und", 0, []) for row in predictions if row[1] not in LANGUAGES
    )
    assert collect_rows(identify_languages(docs_df.coalesce(1), model)) == predictions


def test_handles_empty_input_and_empty_training_set(spark, model):
    empty_df = create_documents_df(spark, [])
    assert identify_languages(empty_df, model).collect() == []
    predictions_df = identify_languages(
        create_documents_df(spark, [(1, "Words")]), fit_languages(empty_df)
    )
    assert collect_rows(predictions_df) == [(1, "und", 0, [])]
