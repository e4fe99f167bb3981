"""Tests for the license scan against a brute-force search and on edited license notices."""

import pytest

from tests.comparing import sort_rows, collect_rows, run_sql
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_text
from tillbook.llm import plain_sql, reports
from tillbook.llm.license_templates import FAMILY_PHRASES, LICENSE_HEADERS, Template
from tillbook.llm.licenses import scan_licenses


def test_summary_matches_reference_sql(spark, corpus):
    summary = reports.license_summary(spark, corpus).collect()
    expected = run_sql(corpus, plain_sql.FAMILY_PHRASE_POSITIONS).fetchall()
    assert sort_rows(row[:6] for row in summary) == sort_rows(expected)
    assert {row.labels for row in summary} >= {
        "",
        "mit",
        "gpl,gpl-3.0",
        "cc-by,cc-by-nc",
    }
    assert all(row.score == bool(row.labels) for row in summary)


def test_finds_every_phrase_occurrence_in_edge_case_rows(spark):
    phrases = [*FAMILY_PHRASES, Template("one", "One"), Template("echo", "la la la la")]
    rows = [
        *EDGE_CASE_ROWS,
        (
            1,
            "CC-BY cc_by, cc\nBY; cc cc by by. ALL rights — reserved; all rights reserved",
        ),
        *[(2, "general public license general public license general public")] * 2,
        (2, "la la la la la la cc"),
        (None, "écc by ccby cc by"),
    ]

    def reference_scan(text):
        words = Template("", text or "").words
        return len(words), [
            (start, start + len(phrase.words), phrase_index, phrase.label, 1.0)
            for start in range(len(words))
            for phrase_index, phrase in enumerate(phrases)
            if words[start : start + len(phrase.words)] == phrase.words
        ]

    result_df = scan_licenses(create_documents_df(spark, rows), phrases)
    assert collect_rows(result_df) == sort_rows(
        (doc_id, *reference_scan(text)) for doc_id, text in rows
    )


def test_edited_notice_matches_once_and_shuffled_notice_does_not_match(spark):
    words = Template("", LICENSE_HEADERS["mit"]).words
    texts = [
        [*words[:8], "happily", "and", *words[8:20], *words[21:]],
        words + words,
        words[:15],
        [word for start in range(27, -1, -3) for word in words[start : start + 3]],
    ]
    rows = [
        (n, f"{generate_text(n, 10)} {' '.join(text)} {generate_text(n)}")
        for n, text in enumerate(texts)
    ]
    results = collect_rows(scan_licenses(create_documents_df(spark, rows)))
    edited, repeated, truncated, shuffled = (matches for _, _, matches in results)
    assert [(m.label, m.start, m.end) for m in edited] == [("mit", 10, 11 + len(words))]
    assert edited[0].score == pytest.approx((len(words) - 1) / (len(words) + 1))
    assert [(m.start, m.score) for m in repeated] == [(10, 1.0), (10 + len(words), 1.0)]
    assert truncated == shuffled == []


def test_accepts_empty_input_and_rejects_empty_template(spark):
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="templates need words"):
        scan_licenses(create_documents_df(spark, []), [Template("none", "...")])
