"""Deduplicate passages across a corpus using a sliding window of sentences.

A span starts at every sentence. Its words are hashed, all spans in the corpus are joined on that
hash, and every occurrence except the first is removed. Text with too few sentence boundaries gets
fixed-length fallback spans, so long duplicates are still detected. The `margins` module then
extends each removed range to the actual boundaries of the passage.

The first occurrence is computed by aggregation and joined back with salting, which handles skew
even if a passage appears in a third of all documents. Texts are only shuffled if the ranges to
remove cannot be broadcast.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.batches import (
    batch_column,
    map_batches,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from tillbook.llm.corpus import unwrap_documents, sanitize_text, wrap_documents
from tillbook.llm.margins import DOCUMENT_KEY, find_shared_margins
from tillbook.llm.words import LINE_BREAK, Words, byte_class, hash_windows
from tillbook.operators.frames import select_without_pushdown
from tillbook.operators.skew import skew_aware_join, lookup_join
from tillbook.runtime import release_materialized, materialize, materialize_with_cleanup

ends_sentence = byte_class(b".!?")
is_closing_mark = byte_class(b"\"')]")

# Number of leading words hashed to select a fallback span.
OPENING_WORDS = 2

# Sort key for null ids, so that they are ordered last.
MAX_ID = 2**63 - 1


@dataclass(frozen=True)
class SpanRule:
    """Configuration for splitting text into the sentence spans used for deduplication.

    A sentence ends at a line break or at a word ending in `.`, `!` or `?`, optionally followed by a
    closing quote or bracket. Spans are compared by their words, ignoring whitespace differences and
    ASCII case.

    Attributes:
        sentences: Target number of sentences per span.
        least_words: Minimum words per span. Shorter spans are extended with more sentences, so
            that short common phrases are not flagged as duplicate passages.
        enough_words: Word count at which a span ends early, so that passages of one or two very
            long sentences are also detected.
        passage_words: Duplicate passages of this many words are always detected, even if they
            start and end mid-sentence. A window of this size with no complete span gets a fallback
            span two thirds as long. Matching words adjacent to both a removed range and its first
            occurrence are also removed, if there are at least three or they reach the start or end
            of the text. If None, only whole sentences are removed.
    """

    sentences: int = 3
    least_words: int = 20
    enough_words: int = 25
    passage_words: int | None = 51

    def spans(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return each span's `row` index, `start` and `end` in code points, and 128-bit hash."""
        words = Words.of(pc.ascii_lower(texts))
        first_idx, last_idx = self._sentence_runs(words)
        if self.passage_words:
            first_idx, last_idx = np.hstack(
                [(first_idx, last_idx), self._stand_ins(words, first_idx, last_idx)]
            )
        row_idx = np.searchsorted(words.word_offsets, first_idx, side="right") - 1
        continuation_offsets = np.flatnonzero(words.data & 0xC0 == 0x80)
        text_start, start, end = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            for byte_offsets in (
                words.text_offsets[row_idx],
                words.starts[first_idx],
                words.ends[last_idx],
            )
        )
        high, low = _hash_spans(words, first_idx, last_idx)
        return {
            "row": row_idx,
            "start": start - text_start,
            "end": end - text_start,
            "high": high,
            "low": low,
        }

    def _sentence_runs(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last word index of each sentence span that fits within its text."""
        boundaries = _find_sentence_boundaries(words)
        sentence_offsets = np.searchsorted(boundaries, words.word_offsets)
        first_idx = boundaries[:-1]
        default_stops = np.arange(len(first_idx)) + self.sentences
        stops = np.minimum(
            default_stops, np.searchsorted(boundaries, first_idx + self.enough_words)
        )
        stops = np.maximum(
            stops, np.searchsorted(boundaries, first_idx + self.least_words)
        )
        in_bounds = (
            stops <= sentence_offsets[offsets_to_segment_ids(sentence_offsets) + 1]
        )
        return first_idx[in_bounds], boundaries[stops[in_bounds]] - 1

    def _stand_ins(
        self, words: Words, first_idx: np.ndarray, last_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Select a fallback span, by minimum prefix hash, for each window with no sentence span.

        The selection depends only on the window's words, so identical windows select the same span.
        """
        width = 2 * self.passage_words // 3
        words_left = words.words_left()
        window_starts = np.flatnonzero(words_left >= self.passage_words)
        next_span = np.searchsorted(first_idx, window_starts, side="right")
        span_ends = np.append(last_idx, len(words_left))[next_span]
        selected = uncovered = window_starts[
            span_ends >= window_starts + self.passage_words - 1
        ]
        prefix_hashes = hash_windows(words.hashes(), words_left, OPENING_WORDS)
        for shift in range(1, self.passage_words - width + 1):
            selected = np.where(
                prefix_hashes[uncovered + shift] < prefix_hashes[selected],
                uncovered + shift,
                selected,
            )
        selected = np.unique(selected)
        return selected, selected + width - 1


def find_repeated_passages(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Return each row's `doc_id`, its `removed` ranges and the remaining `text`.

    Each range has a `start` and an exclusive `end`, in code points of the original text. Whitespace
    on one side of the range is also removed. The first occurrence of each span is kept, ordered by
    `doc_id` (nulls last), text hash and position, so duplicates within a text are removed too. Rows
    with the same id and text count as one document and get the same result. Null text stays null.
    """
    return _with_removed_ranges(docs.select("doc_id", "text"), rule).select(
        "doc.doc_id",
        F.coalesce("removed", F.array()).alias("removed"),
        F.coalesce("remainder", "doc.text").alias("text"),
    )


def remove_repeated_passages(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove the passages reported by `find_repeated_passages`, preserving all columns.

    Documents whose entire text is removed are dropped. Those with nothing to remove are unchanged.
    """
    retained = _with_removed_ranges(docs, rule).filter(
        ~F.col("remainder").eqNullSafe("")
    )
    return unwrap_documents(retained, F.col("remainder"))


def _document_key() -> list[Column]:
    order_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(MAX_ID))
    return [order_id.alias("order_id"), F.xxhash64(sanitize_text()).alias("text_hash")]


def _with_removed_ranges(docs: DataFrame, rule: SpanRule) -> DataFrame:
    """Return each `doc` with its `removed` ranges and text `remainder`, both null if unaffected."""

    def clean_batch(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), ranges.to_pylist(), strict=True)
        return pa.array(
            [text and _remove_ranges(text, removed) for text, removed in pairs],
            pa.string(),
        )

    keyed_texts = docs.select(*_document_key(), sanitize_text())
    removals = materialize_with_cleanup(
        lambda: _find_ranges_to_remove(keyed_texts, rule), "cuts"
    )
    joined = lookup_join(
        wrap_documents(docs, *_document_key()), removals, DOCUMENT_KEY, "left"
    )
    affected_text = F.when(F.col("removed").isNotNull(), sanitize_text("doc.text"))
    remainder = batch_column(
        docs.sparkSession, clean_batch, "string", affected_text, F.col("removed")
    )
    return select_without_pushdown(
        joined, "doc", "removed", remainder.alias("remainder")
    )


def _find_ranges_to_remove(texts: DataFrame, rule: SpanRule) -> DataFrame:
    """Return the sorted `removed` ranges for each affected document."""
    ranges = _merge_overlapping_spans(
        _find_duplicate_spans(texts, rule),
        F.min(F.struct("start", "first")).getField("first").alias("opening"),
        F.max(F.struct("end", "first")).getField("first").alias("closing"),
    )
    if rule.passage_words:
        ranges = materialize(ranges, "ranges")
        # A margin longer than `passage_words` would contain a span and be found as its own range.
        margins = find_shared_margins(ranges, texts, rule.passage_words)
        ranges = _merge_overlapping_spans(ranges.select(margins.columns).union(margins))
    removed = F.sort_array(F.collect_list(F.struct("start", "end")))
    return ranges.groupBy(*DOCUMENT_KEY).agg(removed.alias("removed"))


def _find_duplicate_spans(texts: DataFrame, rule: SpanRule) -> DataFrame:
    """Return spans that duplicate an earlier one, with the location of the `first` occurrence."""

    def extract_spans(batch: pa.RecordBatch) -> dict:
        spans = rule.spans(batch["text"])
        return spans | {name: batch[name].take(spans["row"]) for name in DOCUMENT_KEY}

    schema = (
        "high bigint, low bigint, order_id bigint, text_hash bigint, start int, end int"
    )
    spans = materialize(map_batches(texts, extract_spans, schema), "spans")
    # Most spans are unique, and the high 64 bits of the hash are enough to filter them out.
    repeated_hashes = materialize(
        spans.groupBy("high").count().filter("count > 1"), "repeated-halves"
    )
    candidates = materialize(
        skew_aware_join(spans, repeated_hashes, "high", "semi", "count"),
        "repeated-spans",
    )
    release_materialized(spans, repeated_hashes)

    location = F.struct(*DOCUMENT_KEY, "start", "end")
    join_keys = ["high", "low"]
    first_seen = candidates.groupBy(join_keys).agg(
        F.min(location).alias("first"), F.count("*").alias("count")
    )
    joined = skew_aware_join(
        candidates, materialize(first_seen, "firsts"), join_keys, counted_in="count"
    )
    return (
        joined.filter(location != F.col("first"))
        .select(*DOCUMENT_KEY, "start", "end", "first")
        .distinct()
    )


def _merge_overlapping_spans(spans: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge overlapping or adjacent spans into ranges with a `start`, `end` and `aggregates`."""
    window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("is_apart", F.col("start") > prev_max_end)
        .withColumn("range", F.count_if("is_apart").over(window))
        .groupBy(*DOCUMENT_KEY, "range")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), *aggregates)
        .drop("range")
    )


def _find_sentence_boundaries(words: Words) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    last_byte = words.data[words.ends - 1]
    prev_byte = words.data[words.ends - 2]
    is_end = ends_sentence(last_byte) | (
        is_closing_mark(last_byte) & ends_sentence(prev_byte)
    )
    is_start = np.append(True, is_end)
    is_start[
        np.searchsorted(words.starts, np.flatnonzero(words.data == LINE_BREAK))
    ] = True
    return np.flatnonzero(is_start)


def _hash_spans(
    words: Words, first_idx: np.ndarray, last_idx: np.ndarray
) -> np.ndarray:
    """Hash each span with a single space after every word, and return the high and low 64 bits."""
    data = words.data.copy()
    keep_mask = words.in_word.copy()
    data[words.ends], keep_mask[words.ends] = ord(" "), True
    normalized = memoryview(data[keep_mask])
    offsets = lengths_to_offsets(words.ends - words.starts + 1)
    ranges = zip(
        offsets[first_idx].tolist(), offsets[last_idx + 1].tolist(), strict=True
    )
    digests = b"".join(
        [xxhash.xxh3_128_digest(normalized[start:end]) for start, end in ranges]
    )
    return np.frombuffer(digests, np.int64).reshape(-1, 2).T


def _remove_ranges(text: str, ranges: list[dict]) -> str:
    """Remove `ranges` from `text`, keeping the whitespace on the side with more line breaks."""
    ends = [0, *(span["end"] for span in ranges)]
    starts = [*(span["start"] for span in ranges), len(text)]
    parts, separator = [], ""
    for start, stop in zip(ends, starts, strict=True):
        part = text[start:stop]
        if start:
            leading = part[: len(part) - len(part.lstrip())]
            separator = max(separator, leading, key=lambda s: s.count("\n"))
            part = part.lstrip()
        if stripped := part.rstrip():
            parts += [
                separator if parts else "",
                part if stop == len(text) else stripped,
            ]
            separator = part[len(stripped) :]
    return "".join(parts)
