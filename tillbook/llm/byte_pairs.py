"""Batch text tokenization using a `tokenizers` JSON definition."""

import functools
import json
import string

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillbook.llm.batches import buffers, to_binary_array
from tillbook.llm.word_cache import TOKEN_DTYPE, WordCache
from tillbook.llm.words import byte_class, is_space

is_letter = byte_class(string.ascii_letters.encode())
is_punctuation = byte_class(b".,;:!?*#$%&")

# UTF-8 lead bytes of the three-byte and two-byte Unicode whitespace characters.
is_three_byte_space_lead = byte_class(b"\xe1\xe2\xe3")
is_two_byte_space_lead = byte_class(b"\xc2")


class TextEncoder:
    """Encode texts to the same token IDs as `tokenizers`, without adding special tokens.

    Byte-level tokenizers pre-tokenize with a fixed regex. For those, texts are split at boundaries
    that the regex is guaranteed to produce, so each distinct word is tokenized once and cached.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        use_word_cache = _splits_at_words(json.loads(definition))
        self._cache = WordCache(self._encode_parts) if use_word_cache else None

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token IDs of each text, packed as little-endian unsigned 32-bit integers."""
        data, offsets = buffers(texts)
        if self._cache is None:
            return pa.array(
                self._encode_parts(to_binary_array(data, offsets).to_pylist()),
                pa.large_binary(),
            )
        return self._cache.encode(data, offsets, _word_start_mask(data))

    def _encode_parts(self, parts: list[bytes]) -> list[bytes]:
        encoded = []
        # Encode in small batches because `tokenizers` uses several hundred bytes per token.
        for start in range(0, len(parts), 256):
            texts = [part.decode() for part in parts[start : start + 256]]
            tokens = self._tokenizer.encode(
                texts, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(tokens.word_ids, np.arange(len(texts) + 1))
            token_ids = to_binary_array(np.array(tokens.ids, TOKEN_DTYPE), offsets)
            encoded.extend(token_ids.to_numpy(zero_copy_only=False))
        return encoded


@functools.lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """Return an encoder cached per process, so its word cache is reused across tasks."""
    return TextEncoder(definition)


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of word starts: whitespace after non-whitespace, punctuation after a letter."""
    prev_byte = np.roll(data, 1)
    maybe_after_space = (
        (prev_byte <= ord(" "))
        | is_two_byte_space_lead(np.roll(data, 2))
        | is_three_byte_space_lead(np.roll(data, 3))
    )
    return (is_space(data) & ~maybe_after_space) | (
        is_punctuation(data) & is_letter(prev_byte)
    )


def _splits_at_words(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens", [])
    token_bytes = [
        np.frombuffer(token["content"].encode(), np.uint8) for token in added_tokens
    ]
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(token["rstrip"] or token["single_word"] for token in added_tokens)
        and not any(_word_start_mask(content)[1:].any() for content in token_bytes)
    )
