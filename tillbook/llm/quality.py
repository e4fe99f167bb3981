"""Document quality scoring with two heuristic rules and boosted trees over text statistics.

Scoring is map-only, with no shuffle. The model is a few kilobytes and ships in the task closure.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import batch_column, map_batches
from tillbook.llm.boosting import BoostedTrees, fit_boosted_trees
from tillbook.llm.corpus import sanitize_text
from tillbook.llm.text_statistics import STATISTICS, compute_text_statistics

BETTER, FREE, WORSE = 1, 0, -1

# Each feature is (statistic, optional denominator, monotonic constraint on the score).
FEATURES = (
    ("n_words", None, BETTER),
    ("word_chars", "n_words", FREE),
    ("n_symbols", "n_words", WORSE),
    ("n_exclamations", "n_words", WORSE),
    ("n_capitals", "word_chars", WORSE),
    ("n_digits", "word_chars", WORSE),
    ("n_dup_lines", "n_lines", WORSE),
    ("n_repeat_words", "n_words", WORSE),
    ("n_stutters", "n_words", WORSE),
)

COUNTS_SCHEMA = ", ".join(f"{name} bigint" for name in STATISTICS)


@dataclass(frozen=True)
class QualityRules:
    """Criteria a document must meet to pass the quality filter.

    Attributes:
        model: Predicts the probability that a document is high quality.
        least_words: Minimum word count required by the base rules.
        most_repeat_percent: Maximum percentage of words in repeated n-grams allowed by the base
            rules.
        least_score: Minimum model score required to keep a text that passes the base rules.
    """

    model: BoostedTrees
    least_words: int = 10
    most_repeat_percent: int = 20
    least_score: float = 0.5

    def verdicts(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return each text's statistics along with `base_failed`, the model `score` and `kept`."""
        stats = compute_text_statistics(texts)
        words = stats["n_words"]
        repeats = stats["n_repeat_words"]
        failed = (words < self.least_words) | (
            100 * repeats > self.most_repeat_percent * words
        )
        score = self.model.probabilities(_build_feature_matrix(stats))
        passed = ~failed & (score >= self.least_score)
        return stats | {"base_failed": failed, "score": score, "kept": passed}


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> BoostedTrees:
    """Fit boosted trees to the `quality` label of each `doc_id` (1 for good, 0 for bad).

    Labels with a null id or any other value are ignored; conflicts resolve to the lower label.
    Unless both classes are present, the model accepts everything and only the base rules apply.

    Args:
        max_examples: Maximum number of labelled documents to train on, sampled by a hash of the
            id. Only this sample is broadcast and collected.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    train_labels = valid_labels.groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("quality")
    )
    train_labels = train_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    labelled = docs.select("doc_id", sanitize_text()).join(
        F.broadcast(train_labels), "doc_id"
    )

    def compute_stats(batch: pa.RecordBatch) -> dict:
        passthrough = {"doc_id": batch["doc_id"], "quality": batch["quality"]}
        return passthrough | compute_text_statistics(batch["text"])

    examples = map_batches(
        labelled, compute_stats, f"doc_id bigint, quality int, {COUNTS_SCHEMA}"
    )
    # Duplicate ids can fan out in the join, so apply the limit again.
    sample = (
        examples.orderBy(F.xxhash64(*examples.columns)).limit(max_examples).toArrow()
    )
    stats = {name: sample[name].to_numpy() for name in STATISTICS}
    constraints = [constraint for _, _, constraint in FEATURES]
    return fit_boosted_trees(
        _build_feature_matrix(stats), sample["quality"].to_numpy(), constraints
    )


def score_quality(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return `doc_id`, text statistics, `base_failed`, `score` and `kept` for each row.

    Null or empty text has all-zero counts and fails the base rules. Rows are scored independently,
    so duplicates are preserved.
    """
    return map_batches(
        docs.select("doc_id", sanitize_text()),
        lambda batch: {"doc_id": batch["doc_id"]} | rules.verdicts(batch["text"]),
        f"doc_id bigint, {COUNTS_SCHEMA}, base_failed boolean, score double, kept boolean",
    )


def filter_by_quality(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the rows that `score_quality` marks as `kept`, with all columns unchanged."""

    def passes_rules(texts: pa.Array) -> pa.Array:
        return pa.array(rules.verdicts(texts)["kept"])

    return docs.filter(
        batch_column(docs.sparkSession, passes_rules, "boolean", sanitize_text())
    )


def _build_feature_matrix(stats: Mapping[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            stats[name] / (np.maximum(stats[denom], 1) if denom else 1)
            for name, denom, _ in FEATURES
        ]
    )
