"""Test text statistics against a Python reference and the boosted trees on held-out rows."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.comparing import sort_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    reference_split_words,
    generate_text,
)
from tillbook.llm import reports
from tillbook.llm.boosting import fit_boosted_trees
from tillbook.llm.corpus import read_table
from tillbook.llm.quality import (
    QualityRules,
    fit_quality_model,
    score_quality,
    filter_by_quality,
)
from tillbook.operators.frames import create_small_dataframe

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def expected_quality_metrics(text):
    words = reference_split_words(text)
    lines = [line for line in (text or "").split("\n") if reference_split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for j in range(5)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference_on_edge_cases_and_repetitive_text(spark, corpus):
    rng, fragments = Random(1), ["a ", "a ", "b ", "A ", "\n", "\r\n", "é#", "\t"]
    random_rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(60)))) for n in range(400)
    ]
    rows = EDGE_CASE_ROWS + random_rows
    scored_df = score_quality(
        create_documents_df(spark, rows), reports.build_quality_rules(spark, corpus)
    )
    assert collect_rows(scored_df, *BASE_COLUMNS) == sort_rows(
        (doc_id, *expected_quality_metrics(text)) for doc_id, text in rows
    )
    assert scored_df.filter("base_failed AND kept").isEmpty()


def test_quality_report_matches_reference_metrics(spark, corpus, corpus_texts):
    expected = [
        (doc_id, *expected_quality_metrics(text))
        for doc_id, text in corpus_texts.items()
    ]
    assert collect_rows(
        reports.quality_verdicts(spark, corpus), *BASE_COLUMNS
    ) == sort_rows(expected)


def test_model_predicts_labels_of_held_out_documents(spark, data_dir):
    docs_df, labels_df = (
        read_table(spark, data_dir / "sf0.1", t) for t in ("documents", "labels")
    )
    rules = QualityRules(
        fit_quality_model(docs_df, labels_df.filter("doc_id % 2 = 0"), 1000)
    )
    held_out_df = score_quality(docs_df, rules).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    confusion_matrix = Counter(
        collect_rows(held_out_df.filter("NOT base_failed"), "quality", "kept")
    )
    assert confusion_matrix[1, True] > 199 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 19 * confusion_matrix[0, True]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_falls_back_to_base_rules_without_both_label_classes(spark, rows):
    docs_df = create_documents_df(
        spark, [*rows, *((n, generate_text(n)) for n in range(len(rows)))]
    )
    edge_case_labels = [(1, 0), (1, 1), (2, None), (None, 1), (3, 7)]
    labels_df = create_small_dataframe(
        spark, edge_case_labels, "doc_id bigint, quality int"
    )
    filtered_df = filter_by_quality(
        docs_df, QualityRules(fit_quality_model(docs_df, labels_df))
    )
    assert collect_rows(filtered_df) == [
        row for row in collect_rows(docs_df) if not expected_quality_metrics(row[1])[-1]
    ]


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(1)
    features = rng.uniform(-3, 3, size=(4000, 3))
    signal = features[:, 0] - features[:, 1] + 2 * np.sin(3 * features).sum(axis=1)
    labels = (signal + rng.normal(size=4000) > 0).astype(int)

    def probability_deltas(model, feature_index):
        grid = np.repeat(features[:50], 100, axis=0)
        grid[:, feature_index] = np.tile(np.linspace(-4, 4, 100), 50)
        return np.diff(model.probabilities(grid).reshape(50, 100))

    constrained, unconstrained = (
        fit_boosted_trees(features, labels, constraints)
        for constraints in ([1, -1, 0], [0, 0, 0])
    )
    assert (
        probability_deltas(constrained, 0).min() >= -1e-12
        and probability_deltas(constrained, 1).max() <= 1e-12
    )
    assert (
        probability_deltas(constrained, 2).min() < -0.01
        and probability_deltas(unconstrained, 0).min() < -0.01
    )
    assert np.mean((unconstrained.probabilities(features) > 0.5) == labels) > 0.88
