"""Stages of the exact Jaccard similarity join on parity sketches, composed by `near_duplicates`.

1. `sign` sketches every row, and `flag_candidate_texts` joins on the fullest blocks. A text with
   no shared block has no match. This prunes most of a corpus without shuffling any text.
2. `build_sketch_sets` stores the shingles of each remaining distinct text, with finer blocks.
3. `circles` joins every set on its rarest blocks, which filters out common boilerplate. Sets that
   share a block form a candidate group, keyed by the most representative set (the leader).
4. `find_candidate_pairs` compares dense sketches within each group, in tiles of bounded size.
5. `verify_pairs` computes the exact shingle intersection of the remaining pairs.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.batches import (
    count_per_segment,
    map_batches,
    map_partitions,
    lengths_to_offsets,
)
from tillbook.llm.corpus import assign_row_ids, text_digest, sanitize_text
from tillbook.llm.parity import Similarity, dense_sketch, fold_to_common_width
from tillbook.operators.skew import skew_aware_join, lookup_join
from tillbook.runtime import materialize, get_shuffle_partitions

# Coarse blocks hold several shingles, so unrelated texts rarely collide. Fine blocks give a text
# more unique keys, so the join can skip the blocks dominated by boilerplate.
SCREEN_GRANULARITY = 1.4
JOIN_GRANULARITY = 2.0

# A tile compares two chunks of a candidate group. Within these bounds, chunks are sized so that a
# single group can keep all tasks busy.
MIN_CHUNK_BYTES = 2**15
CHUNK_BYTES = 2**18

# Per-member overhead in a tile, excluding the sketch.
MEMBER_BYTES = 64


def sign(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute and materialize each row's `doc_id`, `digest`, `n_shingles` and screening `keys`.

    Rows that share a key within a batch are flagged `is_suspect` immediately. The key is emitted
    once and suppressed while consecutive batches contain it, so a task emits a hot key only once.
    """

    def compute_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        shared_keys = np.empty(0, np.int64)
        for batch in batches:
            shingle_sets = list(similarity.shingle_sets(batch["text"]))
            keys_per_doc = [
                _screening_keys(shingles, similarity) for shingles in shingle_sets
            ]
            keys = np.concatenate(keys_per_doc)
            offsets = lengths_to_offsets(np.fromiter(map(len, keys_per_doc), np.int64))
            distinct = np.unique_all(keys)
            already_emitted = np.isin(distinct.values, shared_keys, assume_unique=True)
            is_shared = already_emitted | (distinct.counts > 1)
            shared_keys = distinct.values[is_shared]
            first_indices = np.sort(distinct.indices[~already_emitted])
            yield {
                "doc_id": batch["doc_id"],
                "digest": batch["digest"],
                "n_shingles": list(map(len, shingle_sets)),
                "is_suspect": count_per_segment(
                    is_shared[distinct.inverse_indices], offsets
                )
                > 0,
                "keys": pa.ListArray.from_arrays(
                    np.searchsorted(first_indices, offsets), keys[first_indices]
                ),
            }

    schema = """doc_id bigint, digest binary, n_shingles bigint,
        is_suspect boolean, keys array<bigint>"""
    signatures = map_partitions(
        docs.select("doc_id", text_digest(), sanitize_text()),
        compute_signatures,
        schema,
    )
    return assign_row_ids(signatures, "row", "signed")


def flag_candidate_texts(signatures: DataFrame) -> DataFrame:
    """Return each distinct `digest` with its minimum `doc_id` and candidate flag `is_suspect`."""
    digest_hash = F.xxhash64("digest").alias("holder")
    key_window = Window.partitionBy("key")
    colliding_texts = (
        signatures.select(digest_hash, "keys")
        .select("holder", F.explode("keys").alias("key"))
        .withColumn(
            "shares",
            F.min("holder").over(key_window) < F.max("holder").over(key_window),
        )
        .filter("shares")
        .select("holder", "shares")
        .distinct()
    )
    texts = signatures.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.bool_or("is_suspect").alias("is_suspect")
    )
    flagged = texts.select("*", digest_hash).join(colliding_texts, "holder", "left")
    flagged = flagged.withColumn(
        "is_suspect", F.col("is_suspect") | F.col("shares").isNotNull()
    )
    return materialize(flagged.drop("holder", "shares"), "texts")


def build_sketch_sets(
    docs: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return one `node` id per candidate text, with its shingles, dense sketch and block keys."""

    def sketch_batch(batch: pa.RecordBatch) -> dict:
        shingle_sets = list(similarity.shingle_sets(batch["text"]))
        return {
            "doc_id": batch["doc_id"],
            "digest": batch["digest"],
            "size": list(map(len, shingle_sets)),
            "shingles": [shingles.view(np.int64) for shingles in shingle_sets],
            "sketch": list(map(dense_sketch, shingle_sets)),
            "bands": [
                list(similarity.blocks(shingles, JOIN_GRANULARITY))
                for shingles in shingle_sets
            ],
        }

    candidate_keys = materialize(
        texts.filter("is_suspect").select(row_key()), "suspects"
    )
    hashed_docs = docs.select(
        F.col("doc_id").cast("bigint"), text_digest(), sanitize_text()
    )
    candidate_docs = lookup_join(
        hashed_docs.select("*", row_key()), candidate_keys, "row_key", "semi"
    ).drop("row_key")
    schema = """doc_id bigint, digest binary, size bigint, shingles array<bigint>, sketch binary,
        bands array<struct<keys: array<bigint>, needed: int>>"""
    return assign_row_ids(
        map_batches(candidate_docs.distinct(), sketch_batch, schema), "node", "sets"
    )


def circles(sketch_sets: DataFrame) -> DataFrame:
    """Assign each `node` to candidate groups, returning each group's `leader` and its `commonness`.

    Any two matching sets share a leader. A set's commonness is the mean document frequency of its
    blocks, which among near-duplicates is highest for the one closest to the original.
    """
    bands = sketch_sets.select("node", F.posexplode("bands").alias("band", "blocks"))
    blocks = bands.select(
        "node",
        "band",
        "blocks.keys",
        "blocks.needed",
        F.size("blocks.keys").alias("keys_in_band"),
    )
    blocks = blocks.withColumn("key", F.explode("keys")).drop("keys")
    key_counts = (
        blocks.groupBy("key").agg(F.count("*").alias("holders")).filter("holders > 1")
    )
    shared_blocks = skew_aware_join(blocks, materialize(key_counts, "holders"), "key")

    # Unshared keys are the rarest, so keeping the rarest means pruning the most common shared keys.
    band_window = Window.partitionBy("node", "band")
    frequency_rank = F.row_number().over(band_window.orderBy(F.desc("holders"), "key"))
    probes = shared_blocks.select(
        "key",
        "node",
        (F.sum("holders").over(band_window) / F.col("keys_in_band")).alias(
            "commonness"
        ),
        (frequency_rank > F.col("keys_in_band") - F.col("needed")).alias("is_needed"),
    )
    probes = materialize(probes.filter("is_needed").drop("is_needed"), "probes")
    leaders = (
        probes.groupBy("key")
        .agg(
            F.max(F.struct("commonness", "node")).alias("best"),
            F.count("*").alias("probes"),
        )
        .filter("probes > 1")
        .selectExpr("key", "best.node AS leader", "best.commonness")
    )
    assignments = skew_aware_join(
        probes.select("key", "node"), materialize(leaders, "leaders"), "key"
    )
    members = assignments.groupBy("leader", "node").agg(
        F.max("commonness").alias("commonness")
    )
    return materialize(members, "circles")


def find_candidate_pairs(
    members: DataFrame,
    sketch_sets: DataFrame,
    similarity: Similarity,
    max_neighbors: int | None = None,
) -> DataFrame:
    """Return the (`node`, `other`) pairs in each group with different labels and similar sketches.

    Args:
        members: Rows of `leader` and `node`, with a `label` that only connected nodes share.
        max_neighbors: If set, each node emits at most this many nearest neighbors per tile, and
            `has_more` indicates that its candidates were truncated.
    """
    num_partitions = get_shuffle_partitions(members.sparkSession)
    member_bytes = F.length("sketch") + MEMBER_BYTES
    sized_members = materialize(
        members.join(sketch_sets.select("node", member_bytes.alias("bytes")), "node"),
        "members",
    )
    with_chunk_counts = skew_aware_join(
        sized_members, _chunk_counts(sized_members, num_partitions), "leader"
    )

    # A group's largest label occupies the last chunks, which need no comparison with each other.
    is_main = F.col("label") == F.col("main_label")
    node_hash = F.xxhash64("node")
    minor_chunks = F.col("minor_chunks")
    chunk = F.when(is_main, minor_chunks + F.pmod(node_hash, "main_chunks")).otherwise(
        F.pmod(node_hash, minor_chunks)
    )
    num_tiles = F.when(is_main, minor_chunks).otherwise(
        minor_chunks + F.col("main_chunks")
    )
    tile_keys = {"low": F.least("chunk", "met"), "high": F.greatest("chunk", "met")}
    pairs = (
        with_chunk_counts.join(sketch_sets.select("node", "size", "sketch"), "node")
        .withColumn("chunk", chunk)
        .withColumn("met", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .withColumns(tile_keys)
        .select("leader", *tile_keys, "chunk", "node", "label", "size", "sketch")
        .repartition(num_partitions, "leader", *tile_keys)
        .groupBy("leader", *tile_keys)
        .applyInArrow(
            lambda tile: _compare_tile(tile, similarity, max_neighbors),
            "node bigint, other bigint, has_more boolean",
        )
    )
    distinct_pairs = pairs.groupBy("node", "other").agg(
        F.bool_or("has_more").alias("has_more")
    )
    return materialize(distinct_pairs, "pairs")


def verify_pairs(
    pairs: DataFrame, sketch_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Materialize exact overlaps and return matching pairs with `intersection` and `union` sizes."""

    def get_shingles(side: str) -> DataFrame:
        side_shingles = sketch_sets.select(
            F.col("node").alias(side), F.col("shingles").alias(f"{side}_shingles")
        )
        return lookup_join(side_shingles, pairs.select(side).distinct(), side, "semi")

    with_node_shingles = lookup_join(
        get_shingles("node"), pairs.select("node", "other"), "node"
    )
    with_both_shingles = skew_aware_join(
        with_node_shingles, get_shingles("other"), "other"
    )
    intersection_size = F.size(
        F.array_intersect("node_shingles", "other_shingles")
    ).cast("bigint")
    total_size = F.size("node_shingles") + F.size("other_shingles")
    overlaps = with_both_shingles.select(
        "node",
        "other",
        intersection_size.alias("intersection"),
        total_size.alias("total"),
    )
    return (
        materialize(overlaps, "overlaps")
        .selectExpr("node", "other", "intersection", "total - intersection AS union")
        .filter(100 * F.col("intersection") >= similarity.percent * F.col("union"))
    )


def row_key() -> Column:
    """Build a composite join key from `digest` and `doc_id` that tolerates a null id."""
    return F.concat(
        "digest", F.ifnull(F.hex("doc_id"), F.lit("")).cast("binary")
    ).alias("row_key")


def _screening_keys(shingles: np.ndarray, similarity: Similarity) -> np.ndarray:
    prefix_keys = [
        keys[:needed]
        for keys, needed in similarity.blocks(shingles, SCREEN_GRANULARITY)
    ]
    return np.concatenate([np.empty(0, np.int64), *prefix_keys])


def _chunk_counts(sized_members: DataFrame, num_partitions: int) -> DataFrame:
    """Return each multi-label group's `main_label` and chunk counts for it and the other labels."""
    label_sizes = sized_members.groupBy("leader", "label").agg(
        F.sum("bytes").alias("bytes")
    )
    group_sizes = label_sizes.groupBy("leader").agg(
        F.max(F.struct("bytes", "label")).alias("main"), F.sum("bytes").alias("bytes")
    )
    target_bytes = F.col("bytes") / math.sqrt(num_partitions)
    chunk_bytes = F.least(
        F.greatest(target_bytes, F.lit(MIN_CHUNK_BYTES)), F.lit(CHUNK_BYTES)
    )
    counts = group_sizes.select(
        "leader",
        F.col("main.label").alias("main_label"),
        F.ceil(F.col("main.bytes") / chunk_bytes).alias("main_chunks"),
        F.ceil((F.col("bytes") - F.col("main.bytes")) / chunk_bytes).alias(
            "minor_chunks"
        ),
    )
    return materialize(counts.filter("minor_chunks > 0"), "chunks")


def _compare_tile(
    tile: pa.Table, similarity: Similarity, max_neighbors: int | None
) -> pa.Table:
    tile = tile.sort_by([("chunk", "ascending"), ("node", "ascending")])
    chunks, nodes, labels, sizes = (
        tile[n].to_numpy() for n in ("chunk", "node", "label", "size")
    )
    sketches = fold_to_common_width(tile["sketch"].to_pylist())
    high_chunk_start = np.searchsorted(chunks, tile["high"][0].as_py())
    pair_arrays = [np.empty((3, 0), np.int64)]
    for row in np.flatnonzero(chunks == tile["low"][0].as_py()):
        candidates = slice(max(row + 1, high_chunk_start), None)
        distances = np.bitwise_count(sketches[candidates] ^ sketches[row]).sum(
            axis=1, dtype=np.int64
        )
        distances = np.maximum(distances, np.abs(sizes[candidates] - sizes[row]))
        within_threshold = distances <= similarity.most_differences(
            sizes[row], sizes[candidates]
        )
        matches = np.flatnonzero(within_threshold & (labels[candidates] != labels[row]))
        if len(matches):
            neighbors = nodes[candidates][
                matches[np.argsort(distances[matches], kind="stable")[:max_neighbors]]
            ]
            endpoints = np.minimum(nodes[row], neighbors), np.maximum(
                nodes[row], neighbors
            )
            pair_arrays.append(
                np.stack(
                    [*endpoints, np.full(len(neighbors), len(neighbors) < len(matches))]
                )
            )
    node, other, has_more = np.hstack(pair_arrays)
    return pa.table({"node": node, "other": other, "has_more": has_more.astype(bool)})
