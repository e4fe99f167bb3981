"""Compute parity sketches of shingle sets locally within a task.

A sketch is a vector of 2^64 bits in which each shingle flips the bit indexed by its hash. Shingles
common to two sets cancel out, so the Hamming distance between two sketches is at most the size of
the sets' symmetric difference. This bound still holds after XOR-folding a sketch to fewer bits.

Two representations are used. The dense sketch is folded to a few bits per shingle and filters
candidate pairs. For join keys, the sketch is partitioned into blocks, each represented by the XOR
of the indices of its set bits. Sets that differ in d shingles differ in at most d blocks, so they
share at least one of any d + 1 blocks.

Sets must use the same block partitioning to be joined, so they are grouped into size bands bounded
by powers of two. Each pair is found in the band of its smaller set.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.words import Words, combine_hashes, hash_windows

DENSE_BITS_PER_SHINGLE = 4

# Extra blocks per sketch, which reduce collisions between shingles in small sets.
SPARE_BLOCKS = 16


@dataclass(frozen=True)
class Similarity:
    """Match criterion: Jaccard similarity of at least `percent` over `width`-word shingles."""

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word at least, and a percentage from 1 to 100"
            )

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct shingle hashes of each text.

        A text with fewer than `width` words is treated as a single shingle.
        """
        words = Words.of(pc.ascii_lower(texts))
        window_hashes = combine_hashes(
            hash_windows(words.hashes(), words.words_left(), self.width), np.uint64(0)
        )
        for start, stop in pairwise(words.word_offsets.tolist()):
            hashes = np.sort(
                window_hashes[start:stop][: max(stop - start - self.width + 1, 1)]
            )
            yield np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))

    def most_differences(
        self, size: int | np.ndarray, other_size: int | np.ndarray
    ) -> int | np.ndarray:
        """Return the maximum symmetric difference at which sets of these sizes still match."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def blocks(
        self, shingles: np.ndarray, blocks_per_diff: float
    ) -> Iterator[tuple[np.ndarray, int]]:
        """Yield the join keys and the prefix filter length for each size band of a set.

        Two matching sets share a key within their prefixes under any key ordering that is
        consistent across sets. Keys are yielded in one such ordering: descending shingle count.

        Args:
            blocks_per_diff: Number of sketch blocks per differing shingle allowed in the band.
        """
        size = len(shingles)
        max_match_size = size * 100 // self.percent
        for band in range(
            _ceil_log2(-(-size * self.percent // 100)),
            _ceil_log2(size) + 1 if size else 0,
        ):
            max_diff = self.most_differences(2**band, 2**band * 100 // self.percent)
            other_size = max_match_size if band == _ceil_log2(size) else 2**band
            prefix_length = self.most_differences(size, other_size) + 1
            keys = _get_nonempty_blocks(
                shingles, int(blocks_per_diff * max_diff) + SPARE_BLOCKS
            )
            if len(keys) < prefix_length:
                # Sets sharing only empty blocks both have too few keys, and join on this sentinel.
                keys = np.append(keys, np.uint64(0))
            yield (keys + np.uint64(band)).view(np.int64), prefix_length


def dense_sketch(shingles: np.ndarray) -> bytes:
    """Return a set's parity sketch, folded to a power-of-two number of bits."""
    n_bits = max(DENSE_BITS_PER_SHINGLE * 2 ** _ceil_log2(len(shingles)), 64)
    flip_counts = np.bincount(_bucket_indices(shingles, n_bits), minlength=n_bits)
    return np.packbits(flip_counts & 1).tobytes()


def fold_to_common_width(sketches: Sequence[bytes]) -> np.ndarray:
    """XOR-fold dense sketches to the narrowest one's width and return them as rows of uint64."""
    rows = [np.frombuffer(sketch, np.uint64) for sketch in sketches]
    width = min(map(len, rows))
    return np.array([np.bitwise_xor.reduce(row.reshape(-1, width)) for row in rows])


def _ceil_log2(size: int) -> int:
    """Return the smallest b such that `size` <= 2^b."""
    return (size - 1).bit_length()


def _bucket_indices(shingles: np.ndarray, n_buckets: int) -> np.ndarray:
    return (shingles >> np.uint64(24)).astype(np.intp) % n_buckets


def _get_nonempty_blocks(shingles: np.ndarray, n_blocks: int) -> np.ndarray:
    block_indices = _bucket_indices(shingles, n_blocks)
    blocks = np.zeros(n_blocks, np.uint64)
    np.bitwise_xor.at(blocks, block_indices, shingles)
    shingle_counts = np.bincount(block_indices, minlength=n_blocks)
    return blocks[
        np.argsort(-shingle_counts, kind="stable")[: np.count_nonzero(shingle_counts)]
    ]
