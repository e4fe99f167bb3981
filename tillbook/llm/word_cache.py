"""Word-level tokenization cache, so that frequent words are encoded only once.

Token ids are serialized as binary values of little-endian unsigned 32-bit integers. Training
loaders memory-map that layout, and Spark transfers it without per-element overhead.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tillbook.llm.batches import buffers, to_binary_array

TOKEN_DTYPE = np.dtype("<u4")

# A worker's cache persists across jobs, so these limits cap it at about 35 MB.
MAX_CACHED_WORDS = 300_000
MAX_CACHED_WORD_BYTES = 24


class WordCache:
    """Encodes texts word by word, caching the token ids of short words until the cache is full."""

    def __init__(self, encode_words: Callable[[list[bytes]], list[bytes]]) -> None:
        self._encode_words = encode_words
        self._known: dict[bytes, bytes] = {}

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
    ) -> pa.Array:
        """Return the token ids of each text.

        Args:
            data: The concatenated bytes of all texts.
            offsets: The text boundaries in `data`.
            is_word_start: Mask of bytes before which a text can be split without changing its ids.
        """
        is_boundary = np.append(is_word_start, True)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        distinct_word_ids = self._look_up(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, id_offsets = buffers(
            pa.array(distinct_word_ids, pa.large_binary()).take(words.indices)
        )
        return to_binary_array(ids, id_offsets[np.searchsorted(word_offsets, offsets)])

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        token_ids = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(token_ids) if ids is None]
        encoded = (
            self._encode_words([words[i] for i in cache_misses]) if cache_misses else []
        )
        for i, ids in zip(cache_misses, encoded, strict=True):
            token_ids[i] = ids
            if (
                len(self._known) < MAX_CACHED_WORDS
                and len(words[i]) <= MAX_CACHED_WORD_BYTES
            ):
                self._known[words[i]] = ids
        return token_ids


def add_special_tokens(
    ids: pa.Array, prefix_ids: list[int], suffix_ids: list[int]
) -> pa.Array:
    """Prepend `prefix_ids` and append `suffix_ids` to each token sequence."""
    prefix, suffix = (
        np.array(special_ids, TOKEN_DTYPE).tobytes()
        for special_ids in (prefix_ids, suffix_ids)
    )
    values = ids.to_numpy(zero_copy_only=False)
    return pa.array([prefix + value + suffix for value in values], pa.large_binary())
