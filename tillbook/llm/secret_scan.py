"""Credential detection and masking using only built-in DataFrame functions.

A high-recall regex extracts candidates. Most are hashes, identifiers, placeholders or long words,
so a random forest classifies each by its length, character transitions, dictionary coverage,
document path and surrounding context. Scanning is row-wise and needs no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.corpus import unwrap_documents, sanitize_text, wrap_documents
from tillbook.llm.forest import Forest
from tillbook.llm.secret_features import CANDIDATE_PATTERN, features
from tillbook.operators.frames import select_without_pushdown
from tillbook.runtime import materialize

MASK = "[REDACTED]"


def fit_secret_filter(
    findings: DataFrame,
    max_examples: int = 100_000,
    num_trees: int = 25,
    max_depth: int = 9,
) -> Forest:
    """Fit a random forest on findings labelled by `is_secret`.

    Each finding has a `value`, the context `before` and `after` it, and a file `path`; nulls are
    treated as empty strings. Findings without a value or a label are ignored.

    Args:
        max_examples: Maximum number of findings to train on, sampled by hash.

    Raises:
        ValueError: If there are no valid findings.
    """
    inputs = [sanitize_text(name) for name in ("value", "before", "after", "path")]
    valid_findings = findings.filter(
        (F.length("value") > 0) & F.col("is_secret").isNotNull()
    )
    sample = valid_findings.orderBy(F.xxhash64(*inputs), "is_secret").limit(
        max_examples
    )
    label = F.col("is_secret").cast("double").alias("label")
    examples = materialize(
        sample.select(features(*inputs).alias("features"), label), "findings"
    )
    if examples.isEmpty():
        raise ValueError("the secret filter needs at least one labelled finding")
    return Forest.fit(examples, num_trees, max_depth)


def scan_secrets(
    docs: DataFrame, forest: Forest, path: str | None = "source", min_score: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `n_candidates`, `n_secrets`, `secrets` and the masked `text` for each row.

    Each secret has a `start` (zero-based, in code points) and `length` in the original text, and a
    `score`, the fraction of trees that voted for it. Null text stays null and has no candidates.
    Rows are scanned independently, so duplicates are preserved.

    Args:
        path: Name of the source path column, if any. Null values are treated as empty strings.
    """
    path_col = _path_or_empty(path).alias("path")
    scanned = _score_candidates(
        docs.select("doc_id", "text", path_col), forest, "path", min_score
    )
    return scanned.select(
        "doc.doc_id",
        F.size("candidates").cast("bigint").alias("n_candidates"),
        F.size(F.array_compact("scores")).cast("bigint").alias("n_secrets"),
        _extract_secrets().alias("secrets"),
        F.coalesce(_masked_text(), "doc.text").alias("text"),
    )


def mask_secrets(
    docs: DataFrame, forest: Forest, path: str | None = "source", min_score: float = 0.5
) -> DataFrame:
    """Mask the secrets that `scan_secrets` detects, preserving all rows and columns."""
    scanned = _score_candidates(docs, forest, path, min_score)
    return unwrap_documents(
        scanned.withColumn("masked", _masked_text()), F.col("masked")
    )


def _path_or_empty(path: str | None) -> Column:
    return sanitize_text(path) if path else F.lit("")


def _score_candidates(
    docs: DataFrame, forest: Forest, path: str | None, min_score: float
) -> DataFrame:
    """Split text into `candidates` and surrounding `gaps`; add `scores`, null below `min_score`."""
    df = wrap_documents(docs, sanitize_text(), _path_or_empty(path).alias("path"))
    candidates = F.regexp_extract_all("text", F.lit(CANDIDATE_PATTERN), 0)
    df = select_without_pushdown(
        df, "doc", "text", "path", candidates.alias("candidates")
    )
    gaps = F.when(
        F.size("candidates") > 0, F.split("text", CANDIDATE_PATTERN)
    ).otherwise(F.array())
    df = select_without_pushdown(df, "doc", "path", "candidates", gaps.alias("gaps"))

    def score(value: Column, index: Column) -> Column:
        # A long name is itself a candidate, so a value's context may extend past the adjacent gap.
        preceding = (
            F.get("gaps", index - 1),
            F.get("candidates", index - 1),
            F.get("gaps", index),
        )
        before = F.concat_ws("", *preceding)
        after = F.get("gaps", index + 1)
        return forest.score(features(value, before, after, F.col("path")))

    scores = F.transform(
        F.transform("candidates", score), lambda s: F.when(s >= min_score, s)
    )
    return select_without_pushdown(
        df, "doc", "candidates", "gaps", scores.alias("scores")
    )


def _masked_text() -> Column:
    """Return the text with its secrets masked, or null if it contains none."""

    def append_candidate(gap: Column, index: Column) -> Column:
        is_secret = F.get("scores", index).isNotNull()
        return F.concat_ws(
            "", gap, F.when(is_secret, MASK).otherwise(F.get("candidates", index))
        )

    masked = F.array_join(F.transform("gaps", append_candidate), "")
    return F.when(F.array_max("scores").isNotNull(), masked)


def _extract_secrets() -> Column:
    def build_span(end: Column, index: Column) -> Column:
        length = F.length(F.get("candidates", index))
        score = F.get("scores", index)
        return F.struct(
            (end - length).alias("start"), length.alias("length"), score.alias("score")
        )

    strides = F.transform(
        "candidates", lambda text, i: F.length(F.get("gaps", i)) + F.length(text)
    )
    spans = F.transform(_prefix_sums(strides, F.size("candidates")), build_span)
    return F.filter(spans, lambda span: span.score.isNotNull())


def _prefix_sums(values: Column, count: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan; appending to an array would be quadratic."""

    def add_shifted(sums: Column, step: Column) -> Column:
        offset = F.pow(F.lit(2), step).cast("int")
        return F.transform(sums, lambda x, i: x + F.zeroifnull(F.get(sums, i - offset)))

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(count + 1).cast("int")), values, add_shifted
    )
