"""Detect license text by n-gram matching and diagonal voting, using only DataFrame functions.

Each word n-gram is hashed and joined to the template n-grams. A hit at text position p and template
position q votes for the diagonal p - q. A verbatim copy puts all its votes on one diagonal, and
each inserted or deleted word shifts later hits to an adjacent one, so nearby diagonals are merged
into a band. A band is a match if enough of its words match in order.

The texts are never shuffled. Only the hits are, plus one sentinel row per document.
"""

import json
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.llm.corpus import sanitize_text
from tillbook.llm.license_templates import TEMPLATES, WORD_PATTERN, Template

# Limits the size of the template broadcast. Large enough for the full text of every common license.
MAX_TEMPLATE_WORDS = 500_000

DOCUMENT_KEY = ("doc_id", "text_hash")
TEMPLATE_SCHEMA = (
    "struct<number: int, label: string, words: int, width: int, least_score: double>"
)


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, ngram_size: int = 3
) -> DataFrame:
    """Return the `doc_id`, `n_words` and license template `matches` for each input row.

    Each match has `start` and `end` word positions (zero-based, end exclusive), the `template`
    index, its `label`, and a `score`: the number of matched words divided by the template length or
    the span length, whichever is greater. Matches are sorted by those fields and may overlap. Null
    or empty text has no words and no matches. Rows with duplicate or null ids are scanned
    independently.

    Args:
        ngram_size: Number of words per n-gram. A shorter template is treated as a single n-gram.

    Raises:
        ValueError: If there are no templates, one is empty, or they are too large to broadcast.
    """
    lengths = [len(template.words) for template in templates]
    if min(lengths, default=0) == 0 or sum(lengths) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"templates need words, and at most {MAX_TEMPLATE_WORDS} in all"
        )
    ngram_sizes = sorted({min(ngram_size, length) for length in lengths})
    template_ngrams = _build_template_ngrams(
        docs.sparkSession, templates, ngram_size, ngram_sizes
    )
    bands = _merge_nearby_diagonals(
        _collect_diagonal_hits(_build_text_ngrams(docs, ngram_sizes), template_ngrams)
    )
    return (
        bands.groupBy(*DOCUMENT_KEY)
        .agg(
            F.max("n_words").alias("n_words"),
            F.sum("copies").alias("copies"),
            F.sort_array(F.collect_list(_verify_match())).alias("matches"),
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select("doc_id", F.col("n_words").cast("bigint"), "matches")
    )


def _hash_ngram(ngram_sizes: Sequence[int], position_col: str) -> Column:
    """Hash `width` elements of `words` from `position_col`, ignoring out-of-range positions."""
    ngram = [F.get("words", F.col(position_col) + i) for i in range(max(ngram_sizes))]
    return F.coalesce(
        *(F.when(F.col("width") == n, F.xxhash64(*ngram[:n])) for n in ngram_sizes)
    )


def _build_template_ngrams(
    spark: SparkSession,
    templates: Sequence[Template],
    ngram_size: int,
    ngram_sizes: Sequence[int],
) -> DataFrame:
    records = [
        {"label": t.label, "least_score": t.least_score, "words": t.words}
        for t in templates
    ]
    schema = "array<struct<label: string, least_score: double, words: array<string>>>"
    exploded = (
        spark.range(1, numPartitions=1)
        .select(F.posexplode(F.from_json(F.lit(json.dumps(records)), schema)))
        .select(
            "pos",
            "col.*",
            F.least(F.size("col.words"), F.lit(ngram_size)).alias("width"),
        )
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("width")))
        )
    )
    template = F.struct("pos", "label", F.size("words"), "width", "least_score").cast(
        TEMPLATE_SCHEMA
    )
    return exploded.select(
        _hash_ngram(ngram_sizes, "offset").alias("template_hash"),
        F.slice("words", F.col("offset") + 1, "width").alias("gram"),
        template.alias("template"),
        "offset",
    )


def _build_text_ngrams(docs: DataFrame, ngram_sizes: Sequence[int]) -> DataFrame:
    """Return one row per position and n-gram size, plus a document sentinel row at position -1."""
    lowered = F.translate(
        sanitize_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    words = F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0)
    return (
        docs.select(
            "doc_id", F.xxhash64("text").alias("text_hash"), words.alias("words")
        )
        .withColumn("width", F.explode(F.lit(list(ngram_sizes))))
        .withColumn("place", F.explode(F.sequence(F.lit(-1), F.size("words") - 1)))
        .filter((F.col("place") >= 0) | (F.col("width") == ngram_sizes[0]))
        .withColumn(
            "hash", F.when(F.col("place") >= 0, _hash_ngram(ngram_sizes, "place"))
        )
    )


def _collect_diagonal_hits(
    text_ngrams: DataFrame, template_ngrams: DataFrame
) -> DataFrame:
    """Group n-gram hits by diagonal. Words are also compared, to rule out hash collisions."""
    same_hash = F.col("hash") == F.col("template_hash")
    same_words = F.slice("words", F.abs("place") + 1, "width") == F.col("gram")
    is_sentinel = F.col("place") < 0
    return (
        text_ngrams.join(F.broadcast(template_ngrams), same_hash & same_words, "left")
        .filter(is_sentinel | F.col("offset").isNotNull())
        .groupBy(
            *DOCUMENT_KEY,
            "template",
            (F.col("place") - F.col("offset")).alias("diagonal"),
        )
        .agg(
            F.collect_set(F.struct("place", "offset")).alias("hits"),
            F.max(F.size("words")).alias("n_words"),
            F.count_if(is_sentinel).alias("copies"),
        )
    )


def _merge_nearby_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge diagonals into bands where their gap is within the template's mismatch tolerance."""
    window = Window.partitionBy(*DOCUMENT_KEY, "template").orderBy("diagonal")
    max_gap = F.col("template.words") * (1 - F.col("template.least_score"))
    starts_new_band = F.col("diagonal") - F.lag("diagonal").over(window) > max_gap
    return (
        diagonals.repartition(*DOCUMENT_KEY)
        .withColumn("is_apart", starts_new_band)
        .withColumn("band", F.count_if("is_apart").over(window))
        .groupBy(*DOCUMENT_KEY, "template", "band")
        .agg(
            F.sort_array(F.flatten(F.collect_list("hits"))).alias("hits"),
            F.max("n_words").alias("n_words"),
            F.sum("copies").alias("copies"),
        )
    )


def _verify_match() -> Column:
    """Build a band's match by chaining the hits that advance in both the text and the template.

    The result is null if the score is below the template's threshold.
    """
    template = F.col("template")

    def make_state(end: Column, template_end: Column, n_matched: Column) -> Column:
        return F.struct(
            end.alias("end"), template_end.alias("reached"), n_matched.alias("agreed")
        )

    def merge_hit(acc: Column, hit: Column) -> Column:
        end = hit.place + template.width
        template_end = hit.offset + template.width
        gain = F.least(end - acc.end, template_end - acc.reached, template.width)
        return F.when(
            gain > 0, make_state(end, template_end, acc.agreed + gain)
        ).otherwise(acc)

    def finalize(acc: Column) -> Column:
        start = F.col("hits")[0].place
        score = acc.agreed / F.greatest(template.words, acc.end - start)
        match = F.struct(
            start.cast("bigint").alias("start"),
            acc.end.cast("bigint").alias("end"),
            template.number.alias("template"),
            template.label.alias("label"),
            score.alias("score"),
        )
        return F.when(score >= template.least_score, match)

    return F.aggregate(
        "hits", make_state(F.lit(0), F.lit(0), F.lit(0)), merge_hit, finalize
    )
