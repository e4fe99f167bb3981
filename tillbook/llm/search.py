"""Exact top-k maximum inner product search (MIPS) over integer vectors.

Candidates are scanned in descending order of L2 norm. By Cauchy-Schwarz, a query can terminate
early once its norm times the next candidate's is below its k-th best score. Until then, both are
projected onto the candidates' top singular vectors: the inner product of the projections plus the
product of the residual norms is an upper bound on the score. Only pairs whose bound meets the
query's threshold are scored exactly, using integer arithmetic.

Spark buckets the candidates by norm (the `shelf` column) and splits buckets and queries into blocks
of bounded size. The highest-norm candidates give each query an initial threshold, which prunes the
buckets that cannot meet it. Each pair of query and candidate blocks is processed as one cogroup,
and the local top-k results are merged at the end.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.batches import batch_column, map_partitions
from tillbook.runtime import materialize, get_shuffle_partitions

# Keep the fewest singular vectors that explain this fraction of the candidates' total squared norm.
EXPLAINED_ENERGY_RATIO = 0.9

# Buckets per doubling of the norm. Norms are below 2^80, so the bucket count stays small.
NORM_BUCKETS_PER_DOUBLING = 4

# Batch size for both queries and candidates within a cogroup.
BATCH_ROWS = 512

# Upper bounds are padded by this fraction of the product of the norms, well above rounding error.
ROUNDING_TOLERANCE = 1e-9

SCORE_LIMITS = np.iinfo(np.int64)


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each `embedding` as floor(scale * x), returning `vec_id` and an integer `vector`.

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    values = F.col("embedding").cast("array<double>")
    is_finite = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    vector = F.transform(values, lambda x: F.floor(scale * x))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int = 5, block_values: int = 2**19
) -> DataFrame:
    """Return the top `k` inner products per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs have a `vec_id` and an integer `vector`. Candidates with the query's own id are
    excluded, ties are broken by ascending id, and a query with fewer than `k` candidates returns
    all of them. Rows with a null id, vector or component are dropped. Identical rows are
    deduplicated, while different vectors that share an id are ranked separately. Shorter vectors
    are zero-padded, and scores are clamped to the int64 range.

    Args:
        block_values: Approximate number of vector components per block, which bounds task memory.
    """
    queries = _prepare_vectors(queries, "queries")
    candidates = _prepare_vectors(candidates, "candidates")
    dimensions = queries.union(candidates).agg(F.max(F.size("vector"))).first()[0] or 1
    rows_per_block = max(block_values // dimensions, 1)
    scanner = _Scanner(_compute_top_singular_vectors(candidates, dimensions), k)

    num_query_blocks = max(-(-queries.count() // rows_per_block), 1)
    norm_buckets = _summarize_norm_buckets(candidates, rows_per_block)
    replicated_queries = (
        _with_thresholds(queries, candidates, scanner)
        .select("*", F.inline(norm_buckets))
        .filter(
            F.col("length") * F.col("longest") * (1 + ROUNDING_TOLERANCE)
            >= F.col("threshold")
        )
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("query_block", _assign_block(F.lit(num_query_blocks)))
    )
    candidate_bucket = F.filter(
        norm_buckets, lambda bucket: bucket.shelf == _norm_bucket()
    )
    replicated_candidates = (
        candidates.select("*", F.inline(candidate_bucket))
        .withColumn("block", _assign_block(F.col("blocks")))
        .withColumn(
            "query_block", F.explode(F.sequence(F.lit(0), F.lit(num_query_blocks - 1)))
        )
    )

    group_keys = ("query_block", "shelf", "block")
    num_partitions = get_shuffle_partitions(queries.sparkSession)
    left, right = (
        df.repartition(num_partitions, *group_keys).groupBy(*group_keys)
        for df in (replicated_queries, replicated_candidates)
    )
    local_top_k = left.cogroup(right).applyInArrow(
        lambda query_table, candidate_table: scanner.short_lists(
            query_table, candidate_table
        ),
        "query_id bigint, query_hash bigint, vec_id bigint, score bigint",
    )
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        F.desc("score"), "vec_id"
    )
    ranked = local_top_k.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _prepare_vectors(vectors: DataFrame, label: str) -> DataFrame:
    rows = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    valid = rows.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    derived_columns = {
        "length": F.sqrt(squared_norm),
        "row_hash": F.xxhash64("vec_id", "vector"),
    }
    return materialize(valid.distinct().withColumns(derived_columns), label)


def _norm_bucket() -> Column:
    return F.ceil(F.log2(F.col("length") + 1) * NORM_BUCKETS_PER_DOUBLING).cast("int")


def _assign_block(num_blocks: Column) -> Column:
    return F.pmod("row_hash", num_blocks).cast("int")


def _summarize_norm_buckets(candidates: DataFrame, rows_per_block: int) -> Column:
    """Return a literal array of each bucket's id, block count and maximum norm."""
    stats = candidates.groupBy(_norm_bucket()).agg(
        F.ceil(F.count("*") / rows_per_block), F.max("length")
    )
    buckets = F.array(*(F.struct(*map(F.lit, row)) for row in stats.collect()))
    return buckets.cast("array<struct<shelf: int, blocks: int, longest: double>>")


def _compute_top_singular_vectors(candidates: DataFrame, dimensions: int) -> np.ndarray:
    """Compute the candidates' top right singular vectors, as columns, from their Gram matrix."""

    def compute_partial_gram(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        gram = np.zeros((dimensions, dimensions))
        for batch in batches:
            values = _to_matrix(batch["vector"], dimensions).astype(float)
            gram += values.T @ values
        yield {"cell": np.flatnonzero(gram), "part": gram[gram != 0]}

    partials = map_partitions(
        candidates.select("vector"), compute_partial_gram, "cell bigint, part double"
    )
    cells = partials.groupBy("cell").agg(F.sum("part").alias("total")).toArrow()
    gram = np.zeros(dimensions * dimensions)
    gram[cells["cell"].to_numpy()] = cells["total"].to_numpy()
    axes, energy, _ = np.linalg.svd(gram.reshape(dimensions, dimensions))
    return axes[
        :, : np.searchsorted(energy.cumsum(), EXPLAINED_ENERGY_RATIO * energy.sum()) + 1
    ]


def _with_thresholds(
    queries: DataFrame, candidates: DataFrame, scanner: "_Scanner"
) -> DataFrame:
    """Add each query's k-th best score among the highest-norm candidates as `threshold`.

    This is a lower bound on the query's final k-th best score.
    """
    top_by_norm = (
        candidates.orderBy(F.desc("length"), "row_hash").limit(BATCH_ROWS).toArrow()
    )

    def compute_thresholds(ids: pa.Array, vectors: pa.Array) -> pa.Array:
        thresholds = np.full(len(ids), SCORE_LIMITS.min)
        scanner.scan(
            pa.table({"vec_id": ids, "vector": vectors}), top_by_norm, thresholds
        )
        return pa.array(thresholds)

    input_columns = F.col("vec_id"), F.col("vector")
    threshold = batch_column(
        queries.sparkSession, compute_thresholds, "bigint", *input_columns
    )
    return materialize(queries.withColumn("threshold", threshold), "thresholds")


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    sizes = pc.list_value_length(vectors).to_numpy()
    values = np.zeros((len(sizes), dimensions), np.int64)
    values[np.arange(dimensions) < sizes[:, None]] = pc.list_flatten(vectors).to_numpy()
    return values


@dataclass(frozen=True)
class _Block:
    """Vectors with their norms, and `bounding` rows whose inner products upper-bound the scores."""

    ids: np.ndarray
    values: np.ndarray
    lengths: np.ndarray
    bounding: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, axes: np.ndarray) -> "_Block":
        values = _to_matrix(table["vector"], len(axes))
        projected = values @ axes
        norms = np.linalg.norm(values.astype(float), axis=1) * (1 + ROUNDING_TOLERANCE)
        residual_norms = np.linalg.norm(values - projected @ axes.T, axis=1)
        bounding = np.column_stack(
            [projected, residual_norms, norms * math.sqrt(ROUNDING_TOLERANCE)]
        )
        return cls(table["vec_id"].to_numpy(), values, norms, bounding)


@dataclass(frozen=True)
class _Scanner:
    """Runs the top-k search for one block of queries against one block of candidates."""

    axes: np.ndarray
    k: int

    def short_lists(self, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        """Return each query's top-k candidates among those that meet its threshold."""
        thresholds = queries["threshold"].to_numpy().copy()
        query_idx, ids, scores = self.scan(queries, candidates, thresholds)
        query_rows = queries.take(query_idx)
        column_names = ["query_id", "query_hash", "vec_id", "score"]
        return pa.table(
            [query_rows["vec_id"], query_rows["row_hash"], ids, scores], column_names
        )

    def scan(
        self, queries: pa.Table, candidates: pa.Table, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return the query row indices, candidate ids and scores of each query's top-k pairs.

        Updates `thresholds` in place as each query's k-th best score increases.
        """
        query_block = _Block.of(queries, self.axes)
        candidate_block = _Block.of(candidates, self.axes)
        norm_order = np.argsort(-candidate_block.lengths)
        results = [np.empty((3, 0), np.int64)]
        for query_idx in _iter_batches(np.arange(len(queries))):
            top_k = results[0]
            for candidate_idx in _iter_batches(norm_order):
                query_idx = query_idx[
                    query_block.lengths[query_idx]
                    * candidate_block.lengths[candidate_idx[0]]
                    >= thresholds[query_idx]
                ]
                if not len(query_idx):
                    break
                upper_bounds = (
                    query_block.bounding[query_idx]
                    @ candidate_block.bounding[candidate_idx].T
                )
                ids_differ = (
                    query_block.ids[query_idx, None]
                    != candidate_block.ids[candidate_idx]
                )
                rows, cols = np.nonzero(
                    ids_differ & (upper_bounds >= thresholds[query_idx, None])
                )
                left, right = query_idx[rows], candidate_idx[cols]
                scores = _exact_scores(
                    query_block.values, left, candidate_block.values, right
                )
                scored_pairs = np.stack([left, candidate_block.ids[right], scores])[
                    :, scores >= thresholds[left]
                ]
                top_k = self._keep_best(np.hstack([top_k, scored_pairs]), thresholds)
            results.append(top_k)
        return np.hstack(results)

    def _keep_best(self, pairs: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        pairs = pairs[:, np.lexsort((pairs[1], ~pairs[2], pairs[0]))]
        query_idx, _, scores = pairs
        rank = np.arange(1, len(query_idx) + 1) - np.searchsorted(query_idx, query_idx)
        thresholds[query_idx[rank == self.k]] = scores[rank == self.k]
        return pairs[:, rank <= self.k]


def _iter_batches(indices: np.ndarray) -> Iterator[np.ndarray]:
    return (
        indices[start : start + BATCH_ROWS]
        for start in range(0, len(indices), BATCH_ROWS)
    )


def _exact_scores(
    queries: np.ndarray, left: np.ndarray, candidates: np.ndarray, right: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(left), np.int64)
    for pair_idx in _iter_batches(np.arange(len(left))):
        operands = queries[left[pair_idx]], candidates[right[pair_idx]]
        int_scores, float_scores = (
            np.einsum("ij,ij->i", *operands, dtype=dtype) for dtype in (np.int64, float)
        )
        limit = np.where(float_scores > 0, SCORE_LIMITS.max, SCORE_LIMITS.min)
        scores[pair_idx] = np.where(
            np.abs(float_scores - int_scores) < 2.0**63, int_scores, limit
        )
    return scores
