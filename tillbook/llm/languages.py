"""Identify the languages in a text and estimate their proportions.

Each language is modelled as a distribution over hashed letter n-grams. A text is split into short
windows, each assumed to come from one language drawn according to per-text mixture weights.
Expectation-maximisation (EM) estimates those weights. Languages are then selected in descending
order of weight, as long as each improves the log-likelihood by more than a penalty.

N-gram counts are pre-aggregated per partition before a single shuffle, and inference is map-only.
The model has a fixed number of hash buckets per language, regardless of corpus size.
"""

import functools
import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import (
    count_per_segment,
    map_batches,
    map_partitions,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from tillbook.llm.corpus import sanitize_text

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 17
NUM_BUCKETS = 2**BUCKET_BITS

# Limits the size of the broadcast model, which takes 0.5 MB per language.
MAX_LANGUAGES = 400

# Smoothing weight of the all-language background distribution, so no n-gram has zero probability.
BACKGROUND_WEIGHT = 0.02

WINDOW_CHARS = 32
EM_STEPS = 10

# 2^32 divided by the golden ratio: an odd multiplier that mixes bits well.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels and a matrix of bucket log-probabilities, one row per language."""

    languages: list[str]
    log_probabilities: np.ndarray


def fit_languages(docs_df: DataFrame) -> LanguageModel:
    """Fit an n-gram model on the `text` of all rows with a non-null `lang`.

    Languages whose texts contain no letters are omitted. Rows are not deduplicated.

    Raises:
        ValueError: If there are more than `MAX_LANGUAGES` languages.
    """
    labelled_df = docs_df.filter(F.col("lang").isNotNull()).select(
        "lang", sanitize_text()
    )
    if labelled_df.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"at most {MAX_LANGUAGES} languages can be learned")
    counts_df = map_partitions(
        labelled_df, _count_ngrams, "lang string, bucket int, count bigint"
    )
    totals = (
        counts_df.groupBy("lang", "bucket").agg(F.sum("count").alias("count")).toArrow()
    )

    languages = sorted(totals["lang"].unique().to_pylist())
    lang_indices = pc.index_in(
        totals["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    frequencies = np.zeros((len(languages), NUM_BUCKETS), np.float32)
    frequencies[lang_indices, totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    frequencies /= frequencies.sum(axis=1, keepdims=True)
    background = (frequencies.sum(axis=0) + 1 / NUM_BUCKETS) / (len(languages) + 1)
    log_probabilities = np.log(
        (1 - BACKGROUND_WEIGHT) * frequencies + BACKGROUND_WEIGHT * background
    )
    log_probabilities[:, 0] = 0
    return LanguageModel(languages, log_probabilities)


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, penalty: float = 12.0
) -> DataFrame:
    """Return each row's `doc_id`, primary language `lang_pred`, `score` and detected `languages`.

    `languages` lists each `lang` with its `share`, in descending order with ties broken by name.
    The score is the primary language's share times the probability that the text is in that
    language rather than an unlisted one. If the text is null or has no letters, or the model has no
    languages, the result is `und` with score 0 and an empty list. Duplicate rows are preserved.

    Args:
        penalty: Log-likelihood gain required to add another language, on top of half the
            logarithm of the number of windows.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)

    def predict_batch(batch: pa.RecordBatch) -> dict:
        mixtures, scores = _predict_language_mixtures(
            batch["text"], broadcast_model.value, penalty
        )
        primary = [
            mixture[0]["lang"] if mixture else UNDETERMINED for mixture in mixtures
        ]
        return {
            "doc_id": batch["doc_id"],
            "lang_pred": primary,
            "score": scores,
            "languages": mixtures,
        }

    mixture_type = "array<struct<lang: string, share: double>>"
    schema = f"doc_id bigint, lang_pred string, score double, languages {mixture_type}"
    return map_batches(docs_df.select("doc_id", sanitize_text()), predict_batch, schema)


@functools.cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and non-letters to 0."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    letters = np.flatnonzero(
        np.char.isalpha(np.arange(len(table), dtype="<u4").view("<U1"))
    )
    table[letters] = [ord(chr(letter).lower()[0]) for letter in letters.tolist()]
    return table


def _encode_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return concatenated letter codes and text offsets. Padding keeps n-grams within one text."""
    padded = [text + " " * MAX_NGRAM_LENGTH for text in texts.to_pylist()]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    return _build_lowercase_table()[codes], lengths_to_offsets(
        np.fromiter(map(len, padded), np.int64)
    )


def _iter_ngram_buckets(letters: np.ndarray) -> Iterator[np.ndarray]:
    """For each n, yield the bucket of the n-gram ending at each position (0 if no letters)."""
    hashes = np.zeros_like(letters)
    for _ in range(MAX_NGRAM_LENGTH):
        hashes = (np.roll(hashes, 1) + letters) * HASH_MULTIPLIER
        yield (hashes >> np.uint32(32 - BUCKET_BITS)).astype(np.intp)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    counts = defaultdict(lambda: np.zeros(NUM_BUCKETS, np.int64))
    for batch in batches:
        for language in batch["lang"].unique():
            letters, _ = _encode_letters(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            for buckets in _iter_ngram_buckets(letters):
                counts[language.as_py()] += np.bincount(buckets, minlength=NUM_BUCKETS)
    for language, totals in counts.items():
        nonzero = np.flatnonzero(totals[1:]) + 1
        yield {
            "lang": [language] * len(nonzero),
            "bucket": nonzero,
            "count": totals[nonzero],
        }


def _predict_language_mixtures(
    texts: pa.Array, model: LanguageModel, penalty: float
) -> tuple[list[list[dict]], np.ndarray]:
    """Return the language mixture and confidence score of each text."""
    mixtures = [[] for _ in range(len(texts))]
    scores = np.zeros(len(texts))
    log_likelihoods, n_windows = _compute_window_log_likelihoods(texts, model)
    if not log_likelihoods.size:
        return mixtures, scores
    scorable_rows = np.flatnonzero(n_windows)
    n_windows = n_windows[scorable_rows]
    # Clip log-likelihoods so every window has a nonzero likelihood under every language.
    weights = _select_languages(
        np.exp(np.maximum(log_likelihoods, -50)), n_windows, penalty
    )

    text_log_likelihoods = np.add.reduceat(
        log_likelihoods, lengths_to_offsets(n_windows)[:-1], axis=1
    )
    margin = (
        np.take_along_axis(text_log_likelihoods, weights.argmax(axis=0)[None], axis=0)
        - text_log_likelihoods
    )
    odds_against = np.where(weights > 0, 0, np.exp(np.minimum(-margin, 50))).sum(axis=0)
    scores[scorable_rows] = np.minimum(weights.max(axis=0), 1) / (1 + odds_against)
    for row, row_weights in zip(scorable_rows, weights.T, strict=True):
        ranking = np.argsort(-row_weights, kind="stable")[
            : np.count_nonzero(row_weights)
        ]
        mixtures[row] = [
            {"lang": model.languages[i], "share": float(row_weights[i])}
            for i in ranking
        ]
    return mixtures, scores


def _compute_window_log_likelihoods(
    texts: pa.Array, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-language log-likelihoods for each window, relative to the window's maximum.

    Windows without letters are dropped. Also returns the number of remaining windows per text.
    """
    letters, offsets = _encode_letters(texts)
    window_offsets = lengths_to_offsets(-(-np.diff(offsets) // WINDOW_CHARS))
    text_ids = offsets_to_segment_ids(window_offsets)
    starts = (
        offsets[text_ids]
        + (np.arange(len(text_ids)) - window_offsets[text_ids]) * WINDOW_CHARS
    )
    log_likelihoods = np.zeros((len(model.languages), len(starts)))
    for buckets in _iter_ngram_buckets(letters):
        for window_sums, log_probabilities in zip(
            log_likelihoods, model.log_probabilities, strict=True
        ):
            window_sums += np.add.reduceat(log_probabilities.take(buckets), starts)
    has_letter = np.maximum.reduceat(letters, starts) > 0
    # Correct for overcounting: n-grams of each length cover the same letters and are correlated.
    log_likelihoods = log_likelihoods.compress(has_letter, axis=1) / MAX_NGRAM_LENGTH
    window_max = log_likelihoods.max(axis=0, initial=-np.inf)
    return log_likelihoods - window_max, count_per_segment(has_letter, window_offsets)


def _select_languages(
    likelihoods: np.ndarray, n_windows: np.ndarray, penalty: float
) -> np.ndarray:
    """Return per-text mixture weights after penalised forward selection (0 if not selected)."""
    ranking = np.argsort(
        -_estimate_mixture_weights(likelihoods, n_windows)[0], axis=0, kind="stable"
    )
    ranked = np.take_along_axis(
        likelihoods, np.repeat(ranking, n_windows, axis=1), axis=0
    )
    best_weights = np.zeros(ranking.shape)
    best_scores = np.full(len(n_windows), -np.inf)
    is_active = np.ones(len(n_windows), bool)
    for n_languages in range(1, len(ranked) + 1):
        active_rows = np.flatnonzero(is_active)
        if not len(active_rows):
            break
        active_likelihoods = ranked[:n_languages].compress(
            np.repeat(is_active, n_windows), axis=1
        )
        weights, scores = _estimate_mixture_weights(
            active_likelihoods, n_windows[active_rows]
        )
        scores -= n_languages * (penalty + np.log(n_windows[active_rows]) / 2)
        is_active[active_rows] = is_better = scores > best_scores[active_rows]
        best_weights[:n_languages, is_active], best_scores[is_active] = (
            weights[:, is_better],
            scores[is_better],
        )
    return np.take_along_axis(best_weights, np.argsort(ranking, axis=0), axis=0)


def _estimate_mixture_weights(
    likelihoods: np.ndarray, n_windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM on all texts at once and return their mixture weights and log-likelihoods."""
    starts = lengths_to_offsets(n_windows)[:-1]
    weights = np.full((len(likelihoods), len(n_windows)), 1 / len(likelihoods))
    for _ in range(EM_STEPS):
        joint = likelihoods * np.repeat(weights, n_windows, axis=1)
        weights = np.add.reduceat(joint / joint.sum(axis=0), starts, axis=1) / n_windows
    marginal = (likelihoods * np.repeat(weights, n_windows, axis=1)).sum(axis=0)
    return weights, np.add.reduceat(np.log(marginal), starts)
