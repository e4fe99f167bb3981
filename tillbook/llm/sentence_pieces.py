"""SentencePiece encoding and decoding for BPE vocabularies.

Each word is split into characters. A priority queue holds every adjacent symbol pair that forms a
piece, ordered by highest score and then leftmost position; pairs are merged until it is empty.
Pieces never cross word boundaries, so each distinct word is encoded independently. Newly encoded
words in each batch are validated against the sentencepiece library.

Encoding and decoding are map-only, with no shuffle. The model file is read once on the driver and
ships in the task closure.
"""

import functools
import heapq
import re
import struct
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tillbook.llm.batches import buffers, to_binary_array, map_batches
from tillbook.llm.corpus import sanitize_text
from tillbook.llm.word_cache import TOKEN_DTYPE, WordCache, add_special_tokens

# The marker that SentencePiece uses to represent a space.
SPACE_MARK = "▁"

# Two spaces, a ligature and a tab, all of which the default normalization rules would change.
NORMALIZATION_PROBE = "A  ﬁ\t"

# No piece contains this character, so it separates a word from the library's dummy prefix space.
SEPARATOR = "\0"

INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode(
    docs: DataFrame, model_file: str | Path, begin_and_end: bool = True
) -> DataFrame:
    """Tokenize each row, returning `doc_id` and token `ids` packed as little-endian uint32.

    Null or empty text yields only the BOS and EOS ids. Duplicate rows are preserved.

    Raises:
        ValueError: If the model normalizes text or lacks byte fallback. Also raised within a task
            if the output differs from the library's, as it will for a non-BPE model.
    """
    model = _load_validated_model(model_file)

    def encode_batch(batch: pa.RecordBatch) -> dict:
        ids = _get_cached_vocabulary(model).encode(batch["text"], begin_and_end)
        return {"doc_id": batch["doc_id"], "ids": ids}

    return map_batches(
        docs.select("doc_id", sanitize_text()),
        encode_batch,
        "doc_id bigint, ids binary",
    )


def decode(encoded: DataFrame, model_file: str | Path) -> DataFrame:
    """Return `doc_id`, `ids` and the decoded `text` for each row.

    Null ids and control tokens produce no text. Each invalid UTF-8 byte is replaced with U+FFFD.
    """
    model = _load_validated_model(model_file)

    def decode_batch(batch: pa.RecordBatch) -> dict:
        text = _get_cached_vocabulary(model).decode(batch["ids"])
        return {"doc_id": batch["doc_id"], "ids": batch["ids"], "text": text}

    schema = "doc_id bigint, ids binary, text string"
    return map_batches(encoded.select("doc_id", "ids"), decode_batch, schema)


def merge_symbols(word: str, costs: dict[str, float]) -> list[str]:
    """Apply BPE merges to `word`, lowest cost first and leftmost on ties; return the symbols."""
    symbols, end = list(word), len(word)
    prev = list(range(-1, end))
    heap = [
        (cost, left, left + 1, left + 2)
        for left in range(end - 1)
        if (cost := costs.get(word[left : left + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, left, right, stop = heapq.heappop(heap)
        # Skip stale entries, where either symbol has been merged since the entry was pushed.
        if not symbols[left] or len(symbols[right]) != stop - right:
            continue
        symbols[left], symbols[right], prev[stop] = word[left:stop], "", left
        if left and (cost := costs.get(word[prev[left] : stop])) is not None:
            heapq.heappush(heap, (cost, prev[left], left, stop))
        if (
            stop < end
            and (cost := costs.get(symbols[left] + symbols[stop])) is not None
        ):
            heapq.heappush(heap, (cost, left, stop, stop + len(symbols[stop])))
    return list(filter(None, symbols))


class Vocabulary:
    """A model's pieces and scores. Pieces are stored with spaces in place of `SPACE_MARK`."""

    def __init__(self, model: bytes) -> None:
        self._library = sp = SentencePieceProcessor(model_proto=model)
        self._ids: dict[str, bytes] = {}
        self._costs: dict[str, float] = {}
        self._byte_ids: dict[int, bytes] = {}
        self._surfaces = pa.array([self._add_piece(id_) for id_ in range(len(sp))])
        expected = f" {NORMALIZATION_PROBE}".replace(" ", SPACE_MARK)
        if sp.normalize(NORMALIZATION_PROBE) != expected or len(self._byte_ids) != 256:
            raise ValueError(
                "the model must add a leading space, keep the rest and hold all bytes"
            )

        # Lookup table of adjacent byte pairs that can occur within one piece or UTF-8 character.
        self._joined = np.zeros((256, 256), bool)
        self._joined[:, 0x80:0xC0] = True
        for pair in set(
            chain.from_iterable(pairwise(piece.encode()) for piece in self._ids)
        ):
            self._joined[pair] = True
        self._cache = WordCache(self._encode_words)

    def encode(self, texts: pa.Array, begin_and_end: bool) -> pa.Array:
        """Encode each text as token ids, splitting words at byte pairs that no piece contains."""
        prefixed = [
            text and " " + text.replace(SPACE_MARK, " ") for text in texts.to_pylist()
        ]
        data, offsets = buffers(pa.array(prefixed, pa.large_string()))
        ids = self._cache.encode(data, offsets, ~self._joined[np.roll(data, 1), data])
        if not begin_and_end:
            return ids
        return add_special_tokens(
            ids, [self._library.bos_id()], [self._library.eos_id()]
        )

    def decode(self, encoded: pa.Array) -> list[str]:
        """Decode each token id sequence, removing the leading space added during encoding."""
        data, offsets = buffers(encoded)
        ids, offsets = data.view(TOKEN_DTYPE), offsets // TOKEN_DTYPE.itemsize
        surfaces, surface_offsets = buffers(self._surfaces.take(ids))
        raw_texts = to_binary_array(surfaces, surface_offsets[offsets]).to_pylist()
        return [
            _decode_utf8(
                raw.removeprefix(b" ")
                if self._opens_with_piece(ids[start:stop])
                else raw
            )
            for raw, (start, stop) in zip(raw_texts, pairwise(offsets), strict=True)
        ]

    def _add_piece(self, id_: int) -> bytes:
        """Register a piece in the lookup tables and return its decoded bytes."""
        sp, packed = self._library, struct.pack("<I", id_)
        piece = sp.id_to_piece(id_).replace(SPACE_MARK, " ")
        if sp.is_control(id_) or sp.is_unknown(id_):
            return sp.decode([id_]).encode()
        if sp.is_byte(id_):
            value = int(piece.strip("<>"), 16)
            self._byte_ids[value] = packed
            return bytes([value])
        self._ids[piece], self._costs[piece] = packed, -sp.get_score(id_)
        return piece.encode()

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        texts = [word.decode() for word in words]
        encoded = [self._encode_word(text) for text in texts]
        expected = self._library.encode(
            [SEPARATOR + text for text in texts], num_threads=1
        )
        actual = self._encode_word(f" {SEPARATOR}").join([b"", *encoded])
        if actual != np.fromiter(chain.from_iterable(expected), TOKEN_DTYPE).tobytes():
            raise ValueError("the sentencepiece library encodes this batch differently")
        return encoded

    def _encode_word(self, word: str) -> bytes:
        symbols = merge_symbols(word, self._costs)
        return b"".join(
            [self._ids.get(symbol) or self._spelled(symbol) for symbol in symbols]
        )

    def _spelled(self, character: str) -> bytes:
        return b"".join(self._byte_ids[value] for value in character.encode())

    def _opens_with_piece(self, ids: np.ndarray) -> bool:
        sp = self._library
        first_id = next((id_ for id_ in map(int, ids) if not sp.is_control(id_)), None)
        return first_id is not None and not (
            sp.is_byte(first_id) or sp.is_unknown(first_id)
        )


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return INVALID_BYTE_PATTERN.sub("�", raw.decode(errors="surrogateescape"))


def _load_validated_model(model_file: str | Path) -> bytes:
    model = Path(model_file).read_bytes()
    _get_cached_vocabulary(model)
    return model


@functools.lru_cache(maxsize=1)
def _get_cached_vocabulary(model: bytes) -> Vocabulary:
    """Return the per-process vocabulary, so that its word cache is reused across tasks."""
    return Vocabulary(model)
