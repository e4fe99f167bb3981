"""Extend duplicate text ranges in both directions while they match their first occurrence.

A copied passage that starts or ends mid-sentence has partial sentences at its boundaries, which
sentence-level matching misses. These margins are found by comparing the context words just outside
the two occurrences. Each boundary is read once, regardless of how many ranges reference it, and
only its context words are joined.
"""

import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import batch_column, map_batches
from tillbook.operators.frames import select_without_pushdown
from tillbook.operators.skew import skew_aware_join, lookup_join
from tillbook.runtime import materialize

DOCUMENT_KEY = ["order_id", "text_hash"]

BOUNDARY_SCHEMA = (
    "struct<order_id: bigint, text_hash: bigint, place: int, is_end: boolean>"
)

WORD_PATTERN = re.compile(r"\S+", re.ASCII)

# Shorter matches are often coincidental, and removing them would damage a non-duplicate sentence.
MIN_WORDS = 3


def find_shared_margins(
    ranges: DataFrame, texts: DataFrame, max_words: int
) -> DataFrame:
    """Return the `start` and `end` of each margin that a range shares with its first occurrence.

    Args:
        ranges: Materialized DataFrame with each range's document key, `start` and `end`. The
            `opening` and `closing` structs hold the same fields for the first occurrences of the
            range's first and last spans.
        texts: The document key and `text` of each document.
        max_words: Maximum number of words in a margin.
    """
    boundary_pairs = F.array(
        _build_boundary_pair("start", "opening"), _build_boundary_pair("end", "closing")
    )
    pairs = ranges.select(F.inline(boundary_pairs)).filter(
        "own.place > 0 AND original.place > 0"
    )
    boundaries = pairs.select(F.explode(F.array("own", "original")).alias("edge"))
    context = materialize(_extract_context_words(boundaries, texts, max_words), "edges")
    for side in ("original", "own"):
        pairs = skew_aware_join(pairs, context.toDF(side, f"{side}_words"), side)

    def get_prefix_lengths(own: pa.Array, original: pa.Array) -> pa.Array:
        return pa.array(
            map(_common_prefix_length, own.to_pylist(), original.to_pylist()),
            pa.int32(),
        )

    word_cols = F.col("own_words"), F.col("original_words")
    margin_length = batch_column(
        ranges.sparkSession, get_prefix_lengths, "int", *word_cols
    ).alias("reach")
    margins = (
        select_without_pushdown(pairs, "own", margin_length)
        .filter("reach > 0")
        .select("own.*", "reach")
    )
    start = F.col("place") - F.when(F.col("is_end"), 0).otherwise(F.col("reach"))
    return margins.select(
        *DOCUMENT_KEY, start.alias("start"), (start + F.col("reach")).alias("end")
    )


def _build_boundary_pair(side: str, original: str) -> Column:
    """Pair a range's `own` start or end boundary with the same boundary of the `original` span."""

    def build_boundary(prefix: str) -> Column:
        fields = [prefix + name for name in (*DOCUMENT_KEY, side)]
        return F.struct(*fields, F.lit(side == "end")).cast(BOUNDARY_SCHEMA)

    return F.struct(
        build_boundary("").alias("own"),
        build_boundary(f"{original}.").alias("original"),
    )


def _extract_context_words(
    boundaries: DataFrame, texts: DataFrame, max_words: int
) -> DataFrame:
    """Return the lowercased context `words` outside each boundary (`edge`) that has any.

    The context before a start boundary is reversed character by character.
    """
    pattern = re.compile(rf"(?:\s*+\S++){{0,{max_words}}}", re.ASCII)

    def extract_context(batch: pa.RecordBatch) -> dict:
        columns = [
            batch[name].to_pylist() for name in (*DOCUMENT_KEY, "starts", "ends")
        ]
        lowered = pc.ascii_lower(batch["text"]).to_pylist()
        context = {}
        for *doc_key, starts, ends, text in zip(*columns, lowered, strict=True):
            reversed_text = text[::-1]
            for pos in starts:
                context[*doc_key, pos, False] = pattern.match(
                    reversed_text, len(text) - pos
                ).group()
            for pos in ends:
                context[*doc_key, pos, True] = pattern.match(text, pos).group()
        return {"edge": list(context), "words": list(context.values())}

    def collect_positions(is_end: bool) -> Column:
        return F.collect_set(F.when(F.col("is_end") == is_end, F.col("place")))

    by_document = boundaries.select("edge.*").groupBy(*DOCUMENT_KEY)
    positions = by_document.agg(
        collect_positions(False).alias("starts"), collect_positions(True).alias("ends")
    )
    joined = lookup_join(texts, materialize(positions, "wanted-edges"), DOCUMENT_KEY)
    return (
        map_batches(joined, extract_context, f"edge {BOUNDARY_SCHEMA}, words string")
        .filter("words != ''")
        .distinct()
    )


def _common_prefix_length(own: str, original: str) -> int:
    """Return the length of the common word prefix, in code points of `own`.

    Return 0 if a mismatch occurs before `MIN_WORDS` words have matched.
    """
    expected_words = iter(WORD_PATTERN.findall(original))
    match_ends = []
    for word in WORD_PATTERN.finditer(own):
        if word.group() != next(expected_words, None):
            return match_ends[-1] if len(match_ends) >= MIN_WORDS else 0
        match_ends.append(word.end())
    return len(own)
