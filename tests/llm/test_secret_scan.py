"""Test secret scanning. All credentials are fake and come from a seeded random generator."""

import re
import string
from random import Random

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tests.comparing import sort_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_text
from tillbook.llm.forest import Forest
from tillbook.llm.secret_examples import generate_synthetic_findings
from tillbook.llm.secret_scan import MASK, fit_secret_filter, mask_secrets, scan_secrets
from tillbook.operators.frames import create_small_dataframe

HEX = "0123456789abcdef"
MIXED = string.ascii_letters + string.digits
FINDINGS_SCHEMA = (
    "path string, before string, value string, after string, is_secret boolean"
)


def random_string(seed, alphabet, length):
    return "".join(Random(seed).choices(alphabet, k=length))


@pytest.fixture(scope="module")
def forest(spark):
    return fit_secret_filter(generate_synthetic_findings(spark))


def test_score_expression_matches_mean_vote_of_mllib_trees(spark):
    points = np.random.default_rng(1).normal(size=(120, 3))
    rows = [(point.tolist(), float(point[0] * point[1] > 0)) for point in points]
    train_df = create_small_dataframe(
        spark, rows, "features array<double>, label double"
    ).coalesce(1)
    scores = train_df.select(
        Forest.fit(train_df, 3, 4).score(F.col("features"))
    ).collect()

    classifier = RandomForestClassifier(
        numTrees=3, maxDepth=4, featureSubsetStrategy="0.5", seed=1
    )
    trees = classifier.fit(
        train_df.withColumn("features", array_to_vector("features"))
    ).trees
    votes = [
        np.mean([tree.predict(Vectors.dense(point)) for tree in trees])
        for point in points
    ]
    assert [score for (score,) in scores] == pytest.approx(votes)


def test_distinguishes_unseen_secrets_from_similar_non_secrets(spark, forest):
    def make_labelled_lines(n):
        return {
            f'token = "{random_string(n, HEX, 40)}"': 1,
            f'TOKEN = "{random_string(n, HEX, 40).upper()}"!!': 1,
            f"export SERVICE_SECRET_ACCESS_KEY={random_string(n, MIXED + '+/', 40)}": 1,
            f"log in with ghp_{random_string(n, MIXED, 36)} today": 1,
            f"AKIA{random_string(n, string.ascii_uppercase + '234567', 16)}": 1,
            f"mysql://root:{random_string(n, MIXED, 14)}@db.example.org/shop": 1,
            f"fixed in commit {random_string(n, HEX, 40)}": 0,
            f'"sha256": "{random_string(n, HEX, 64)}"': 0,
            f"order {random_string(n, string.digits, 22)} shipped": 0,
            'api_key = "your_secret_key_goes_here"': 0,
            f"password: {'x' * (8 + n)}": 0,
            "token = getDefaultSessionToken": 0,
            "Donaudampfschifffahrtsgesellschaft": 0,
            "see /usr/local/lib/python3/site-packages": 0,
        }

    cases = [case for n in range(30) for case in make_labelled_lines(n).items()]
    rows = [
        (n, f"{generate_text(n, 8)} {line} {generate_text(n, 8)}")
        for n, (line, _) in enumerate(cases)
    ]
    secret_counts = collect_rows(
        scan_secrets(create_documents_df(spark, rows), forest), "doc_id", "n_secrets"
    )
    misclassified = [
        cases[n][0] for n, n_secrets in secret_counts if n_secrets != cases[n][1]
    ]
    assert len(misclassified) <= 0.02 * len(cases), misclassified


def test_masks_only_secret_tokens_in_sample_corpus(spark, forest, corpus_texts):
    scanned_df = scan_secrets(
        create_documents_df(spark, list(corpus_texts.items())), forest
    )
    token_pattern = re.compile("(?i)[0-9a-f]{40}")
    expected = [
        (doc_id, token_pattern.sub(MASK, text)) for doc_id, text in corpus_texts.items()
    ]
    assert collect_rows(scanned_df, "doc_id", "text") == sort_rows(expected)
    assert sum(MASK in text for _, text in expected) > 5


def test_locates_all_secrets_in_long_text(spark, forest):
    secrets = [random_string(n, MIXED, 32) for n in range(300)]
    text = "".join(
        f'é😀 commit {random_string(v, HEX, 40)} {generate_text(1)} secret: "{v}"\n'
        for v in secrets
    )
    row = scan_secrets(create_documents_df(spark, [(1, text)]), forest).first()
    assert [
        text[finding.start :][: finding.length] for finding in row.secrets
    ] == secrets
    assert (row.n_candidates, row.n_secrets, row.text.count(MASK)) == (600, 300, 300)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_rows_without_secrets_are_unchanged(spark, forest, rows):
    docs_df = create_documents_df(spark, rows)
    assert collect_rows(mask_secrets(docs_df, forest)) == collect_rows(docs_df)
    scanned_df = scan_secrets(docs_df, forest, path=None)
    assert collect_rows(scanned_df, "doc_id", "text", "secrets") == sort_rows(
        (*row, []) for row in rows
    )


def test_filter_learns_path_feature_from_custom_labels(spark):
    labelled_rows = [
        (path, "token=", random_string(n, HEX, 32), None, path == "app")
        for n in range(40)
        for path in ("app", "tests")
    ]
    invalid_rows = [
        ("app", "", None, "", False),
        ("app", "", "", "", False),
        ("", "", "x", "", None),
    ]
    forest = fit_secret_filter(
        create_small_dataframe(spark, labelled_rows + invalid_rows, FINDINGS_SCHEMA)
    )
    text = f"token={random_string(99, HEX, 32)}"
    rows = [(1, text, "app", 38), (2, text, "tests", 38)]
    docs_df = create_small_dataframe(
        spark, rows, "doc_id int, text string, source string, n_chars int"
    )
    assert collect_rows(mask_secrets(docs_df, forest)) == [
        (1, f"token={MASK}", "app", 16),
        rows[1],
    ]
    with pytest.raises(ValueError, match="at least one labelled finding"):
        fit_secret_filter(create_small_dataframe(spark, invalid_rows, FINDINGS_SCHEMA))
