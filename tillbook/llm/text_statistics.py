"""Text quality statistics, vectorized over a batch of texts."""

import string

import numpy as np
import pyarrow as pa

from tillbook.llm.batches import (
    count_per_segment,
    to_binary_array,
    offsets_to_segment_ids,
)
from tillbook.llm.words import (
    LINE_BREAK,
    Words,
    byte_class,
    combine_hashes,
    hash_windows,
)

REPEAT_WINDOW = 5

# Character classes to count, keyed by statistic name.
COUNTED_CHARACTERS = {
    "n_symbols": byte_class(b"#*$%&|<>"),
    "n_capitals": byte_class(string.ascii_uppercase.encode()),
    "n_digits": byte_class(string.digits.encode()),
    "n_exclamations": byte_class(b"!"),
}

STATISTICS = (
    "n_words",
    "word_chars",
    *COUNTED_CHARACTERS,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_stutters",
)


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the `STATISTICS` for each text. Words are delimited by ASCII whitespace.

    `word_chars` counts code points in words, `n_lines` non-blank lines, and `n_dup_lines` non-blank
    lines that duplicate an earlier one. `n_repeat_words` counts words covered by a 5-gram that
    occurs more than once in the text, and `n_stutters` counts words equal to the next word.
    """
    words = Words.of(texts)
    hashes = words.hashes()
    words_left = words.words_left()
    is_char_start = words.in_word & (words.data & 0xC0 != 0x80)
    equals_next_word = (hashes == np.roll(hashes, -1)) & (words_left > 1)
    in_repeated_ngram = _in_repeated_window(
        hashes, words_left, offsets_to_segment_ids(words.word_offsets)
    )
    return {
        "n_words": np.diff(words.word_offsets),
        "word_chars": count_per_segment(is_char_start, words.text_offsets),
        **{
            name: count_per_segment(is_member(words.data), words.text_offsets)
            for name, is_member in COUNTED_CHARACTERS.items()
        },
        **_count_lines(words),
        "n_repeat_words": count_per_segment(in_repeated_ngram, words.word_offsets),
        "n_stutters": count_per_segment(equals_next_word, words.word_offsets),
    }


def _count_lines(words: Words) -> dict[str, np.ndarray]:
    offsets = np.append(0, np.flatnonzero(words.data == LINE_BREAK) + 1)
    has_word = np.diff(np.searchsorted(words.starts, offsets)) > 0
    line_offsets = np.searchsorted(offsets, words.text_offsets)
    line_codes = (
        to_binary_array(words.data, offsets).dictionary_encode().indices.to_numpy()
    )
    _, first_indices = np.unique(
        offsets_to_segment_ids(line_offsets) * len(line_codes) + line_codes,
        return_index=True,
    )
    is_duplicate = has_word.copy()
    is_duplicate[first_indices] = False
    return {
        "n_lines": count_per_segment(has_word, line_offsets),
        "n_dup_lines": count_per_segment(is_duplicate, line_offsets),
    }


def _in_repeated_window(
    hashes: np.ndarray, words_left: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    starts = np.flatnonzero(words_left >= REPEAT_WINDOW)
    ngram_hashes = combine_hashes(
        hash_windows(hashes, words_left, REPEAT_WINDOW), text_ids.astype(np.uint64)
    )
    _, inverse, counts = np.unique(
        ngram_hashes[starts], return_inverse=True, return_counts=True
    )
    covered = np.zeros(len(hashes), bool)
    covered[starts[counts[inverse] > 1, None] + np.arange(REPEAT_WINDOW)] = True
    return covered
