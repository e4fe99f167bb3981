"""Pack tokenized documents into as few training sequences as possible.

Only documents longer than a sequence are split, and each full-length piece becomes its own
sequence. The lengths of the remaining pieces are hash-partitioned into pools of bounded size, and
each pool is packed by bin completion. All pools have the same length distribution, so each packs
about as efficiently as the whole corpus would, except for its last sequence.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import (
    buffers,
    to_binary_array,
    map_batches,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from tillbook.llm.bin_completion import assign_bins
from tillbook.llm.byte_pairs import text_encoder
from tillbook.llm.corpus import assign_row_ids, sanitize_text
from tillbook.llm.word_cache import TOKEN_DTYPE, add_special_tokens
from tillbook.runtime import configure_workers

SEQUENCE_TOKENS = 2048


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | Path,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each row, append `eos_id`, and split into pieces of at most `capacity` tokens.

    Each piece has a `doc_id`, a `piece` index, a `start` token offset within the document, a
    `length`, and token `ids` encoded as little-endian uint32. Only a document's first piece can be
    shorter than `capacity`. Null or empty text yields just the EOS token. Duplicate input rows are
    preserved.
    """
    tokenizer_config = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize_batch(batch: pa.RecordBatch) -> dict:
        encoded = add_special_tokens(
            text_encoder(tokenizer_config).encode(batch["text"]), [], [eos_id]
        )
        data, byte_offsets = buffers(encoded)
        token_counts = np.diff(byte_offsets) // TOKEN_DTYPE.itemsize
        piece_offsets = lengths_to_offsets(-(-token_counts // capacity))
        row_indices = offsets_to_segment_ids(piece_offsets)
        lengths = np.full(len(row_indices), capacity)
        lengths[piece_offsets[:-1]] = (token_counts - 1) % capacity + 1
        token_offsets = lengths_to_offsets(lengths)
        return {
            "doc_id": batch["doc_id"].take(row_indices),
            "piece": np.arange(len(row_indices)) - piece_offsets[row_indices],
            "start": token_offsets[:-1] - token_offsets[piece_offsets[row_indices]],
            "length": lengths,
            "ids": to_binary_array(data.view(TOKEN_DTYPE), token_offsets),
        }

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(docs.select("doc_id", sanitize_text()), tokenize_batch, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pool_pieces: int = 8192,
    steps_per_piece: int = 50,
) -> DataFrame:
    """Add a `sequence_id` and `offset` to each piece, filling sequences contiguously from 0.

    Every row is assigned exactly once, including duplicates. Existing `sequence_id` and `offset`
    columns are overwritten. Sequence ids are unique but otherwise arbitrary.

    Args:
        pool_pieces: Approximate number of pieces per pool, which bounds memory use per task.
        steps_per_piece: Search budget per piece. Once exhausted, the best packing so far is used.

    Raises:
        ValueError: If any `length` is null or not between 1 and `capacity`.
    """
    spark = pieces.sparkSession
    configure_workers(spark)
    inputs = pieces.drop("sequence_id", "offset")
    indexed = assign_row_ids(
        inputs.select(F.struct("*").alias("given"), "length"), "number", "pieces"
    )
    is_short = F.col("length") < capacity
    is_valid = F.coalesce(F.col("length").between(1, capacity), F.lit(False))
    n_short, n_invalid = indexed.agg(
        F.count_if(is_short), F.count_if(~is_valid)
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have no length from 1 to {capacity}")

    full_pieces = indexed.filter(~is_short).selectExpr(
        "given", "number AS sequence_id", "0L AS offset"
    )
    n_pools = max(-(-n_short // pool_pieces), 1)
    assignments = (
        indexed.filter(is_short)
        .select(
            "number",
            "length",
            F.pmod(F.xxhash64("number"), F.lit(n_pools)).alias("pool"),
        )
        .groupBy("pool")
        .applyInArrow(
            lambda pool: _pack_pool(pool, capacity, steps_per_piece),
            "number bigint, sequence_id bigint, offset bigint",
        )
    )
    packed = (
        indexed.filter(is_short).join(assignments, "number").select(full_pieces.columns)
    )
    return full_pieces.union(packed).select("given.*", "sequence_id", "offset")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate token `ids` per `sequence_id`, with piece `doc_ids` and `lengths` in order."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
            token_ids.alias("ids"),
        )
    )


def _pack_pool(pool: pa.Table, capacity: int, steps_per_piece: int) -> pa.Table:
    """Bin-pack one pool. Rows are sorted first so that task retries are deterministic."""
    pool = pool.sort_by("number")
    lengths = pool["length"].to_numpy()
    bins = np.array(
        assign_bins(lengths.tolist(), capacity, steps_per_piece * len(pool))
    )
    order = np.argsort(bins, kind="stable")
    row_ids = pool["number"].to_numpy()[order]
    token_offsets = lengths_to_offsets(lengths[order])
    bin_starts = np.searchsorted(bins[order], bins[order])
    offsets = token_offsets[:-1] - token_offsets[bin_starts]
    return pa.table(
        {"number": row_ids, "sequence_id": row_ids[bin_starts], "offset": offsets}
    )
