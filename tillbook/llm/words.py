"""Vectorized word splitting and hashing over the UTF-8 bytes of a batch of texts."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tillbook.llm.batches import (
    buffers,
    to_binary_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
)

LINE_BREAK = ord("\n")

# 2^64 divided by the golden ratio: an odd multiplier that mixes bits well.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def byte_class(members: bytes) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that tests each byte of an array for membership in `members`."""
    table = bytes(value in members for value in range(256))
    return lambda data: np.frombuffer(data.tobytes().translate(table), bool)


is_space = byte_class(b" \t\n\v\f\r")


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, delimited by ASCII whitespace.

    Attributes:
        data: The concatenated bytes of all texts, each followed by one newline.
        text_offsets: The start offset of each text in `data`, followed by the total length.
        in_word: Mask of the bytes that belong to a word.
        starts: The start offset of each word in `data`.
        ends: The exclusive end offset of each word.
        word_offsets: The index of each text's first word, followed by the total word count.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    word_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, offsets = buffers(texts)
        data = np.insert(data, offsets[1:], LINE_BREAK)
        offsets = offsets + np.arange(len(offsets))
        in_word = ~is_space(data)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts, ends = boundaries[::2], boundaries[1::2]
        return cls(
            data, offsets, in_word, starts, ends, np.searchsorted(starts, offsets)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        words = to_binary_array(
            self.data[self.in_word], lengths_to_offsets(self.ends - self.starts)
        )
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )
        return hashes[encoded.indices.to_numpy()]

    def words_left(self) -> np.ndarray:
        """Return, for each word, the number of words remaining in its text, including itself."""
        return self.word_offsets[1:][
            offsets_to_segment_ids(self.word_offsets)
        ] - np.arange(len(self.starts))


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix one more value into each hash. The result is order-dependent."""
    mixed = hashes * HASH_MULTIPLIER
    return ((mixed ^ (mixed >> np.uint64(29))) + values) * HASH_MULTIPLIER


def hash_windows(hashes: np.ndarray, words_left: np.ndarray, width: int) -> np.ndarray:
    """Hash the n-gram of `width` words starting at each word, truncated at the end of its text."""
    windows = hashes.copy()
    for step in range(1, min(width, len(hashes))):
        extended = combine_hashes(windows[:-step], hashes[step:])
        np.copyto(windows[:-step], extended, where=words_left[:-step] > step)
    return windows
