"""Tokenise text on executors using a tokenizer file from the ``tokenizers`` library.

Most words in a corpus are repeats. A byte-level BPE tokenizer never merges across a word boundary, so texts are
split into chunks at those boundaries and only chunks missing from the worker's cache are encoded. This gives the
same ids as encoding whole texts and is several times faster. Other tokenizer types fall back to whole texts.
"""

import json
import os
from collections.abc import Callable
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from orderflow.llm.support.arrays import Ragged, concat_ragged

# Storage format of token ids in binary columns.
TOKEN_ID_DTYPE = np.dtype("<u4")

MEMORY_BYTES = 16 << 20
_MEMORY_CHUNKS = 1_400_000
_SLOT_BITS = 22
_CHUNKS_PER_CALL = 20

_WHITE_SPACE, _PUNCTUATION = b" \t\n\r", b",."


class _ChunkCache:
    """A fixed-size cache from text chunks to token ids. Unused slots point to row 0, an empty sentinel chunk."""

    def __init__(self, id_dtype: np.dtype) -> None:
        self._chunks, self._ids = (
            Ragged(
                np.empty(MEMORY_BYTES, dtype), np.zeros(_MEMORY_CHUNKS + 1, np.int32)
            )
            for dtype in (np.uint8, id_dtype)
        )
        self._row_by_slot = np.zeros(1 << _SLOT_BITS, np.int32)
        self._row_count = 1

    def recall(self, chunks: pa.Array, encode: Callable[[Ragged], Ragged]) -> Ragged:
        """Look up the token ids of distinct chunks, encoding and caching any misses."""
        hashes = np.fromiter(
            map(xxhash.xxh32_intdigest, chunks.to_numpy(zero_copy_only=False)),
            np.int64,
            len(chunks),
        )
        slots = hashes >> (32 - _SLOT_BITS)
        rows = self._row_by_slot[slots]
        is_miss = pc.not_equal(self._chunks.take(rows).pack(), chunks).to_numpy(
            zero_copy_only=False
        )
        new_chunks = Ragged.unpack(chunks.filter(is_miss), np.uint8)
        cached_ids = self._ids.take(rows)
        new_ids = encode(new_chunks)
        self._add(slots[is_miss], new_chunks, new_ids)
        indices = np.where(
            is_miss, len(chunks) + np.cumsum(is_miss) - 1, np.arange(len(chunks))
        )
        return concat_ragged([cached_ids, new_ids]).take(indices)

    def _add(self, slots: np.ndarray, chunks: Ragged, ids: Ragged) -> None:
        """Insert chunks, evicting the newer half of the cache when it is full, since common words appear early."""
        while not self._has_room(chunks):
            if self._row_count == 1:
                return
            self._row_count //= 2
            self._row_by_slot[self._row_by_slot >= self._row_count] = 0
        first_row, self._row_count = self._row_count, self._row_count + len(chunks)
        for stored, added in (self._chunks, chunks), (self._ids, ids):
            start = stored.offsets[first_row]
            stored.values[start : start + len(added.values)] = added.values
            stored.offsets[first_row : self._row_count + 1] = start + added.offsets
        self._row_by_slot[slots] = np.arange(first_row, self._row_count)

    def _has_room(self, chunks: Ragged) -> bool:
        free_bytes = MEMORY_BYTES - self._chunks.offsets[self._row_count]
        return (
            len(chunks.values) <= free_bytes
            and self._row_count + len(chunks) <= _MEMORY_CHUNKS
        )


class CachingEncoder:
    """A tokenizer with a bounded cache of encoded chunks."""

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(definition))
        self._memory = _ChunkCache(
            np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        )

    def encode(self, texts: pa.Array, end_id: int) -> Ragged:
        """Encode each text without adding the tokenizer's special tokens, and append ``end_id``."""
        ids = (
            self._encode_whole(texts)
            if self._token_bytes is None
            else self._encode_by_chunk(texts)
        )
        return Ragged.of_lengths(
            np.insert(ids.values, ids.offsets[1:], end_id), ids.lengths + 1
        )

    def _encode_whole(self, texts: pa.Array) -> Ragged:
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return Ragged.of(
            [np.array(encoding.ids, TOKEN_ID_DTYPE) for (encoding,) in encodings],
            TOKEN_ID_DTYPE,
        )

    def _encode_by_chunk(self, texts: pa.Array) -> Ragged:
        text_bytes = Ragged.unpack(texts, np.uint8)
        is_boundary = _is_word_end(text_bytes.values)
        is_boundary[text_bytes.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = Ragged(text_bytes.values, boundaries).pack().dictionary_encode()
        ids = self._memory.recall(chunks.dictionary, self._encode_together).take(
            chunks.indices.to_numpy()
        )
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(boundaries, text_bytes.offsets)]
        )

    def _encode_together(self, chunks: Ragged) -> Ragged:
        """Batch tokenizer calls by concatenating chunks at word boundaries, then split the ids by byte offset."""
        is_joined = _is_word_end(chunks.values)[chunks.offsets]
        is_joined[::_CHUNKS_PER_CALL] = False
        ids = self._encode_whole(
            Ragged(chunks.values, chunks.offsets[~is_joined]).pack().cast(pa.string())
        ).values
        return Ragged(
            ids,
            np.searchsorted(
                np.cumsum(self._token_bytes[ids]), chunks.offsets, side="right"
            ),
        )


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], CachingEncoder]:
    """Broadcast a tokenizer file and return a function that tasks call to get their worker's encoder."""
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> CachingEncoder:
        # Workers reuse their copy of a broadcast value across tasks, so the encoder's cache persists too.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = CachingEncoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder


def _token_bytes(definition: dict) -> np.ndarray | None:
    """Return the byte length of each token by id, or None if encoding word by word is unsafe for this tokenizer."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    supports_chunking = (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(token["rstrip"] or token["single_word"] for token in added_tokens)
        and not any(
            set(token["content"].encode()) & {*_WHITE_SPACE, *_PUNCTUATION}
            for token in added_tokens
        )
    )
    if not supports_chunking:
        return None
    byte_lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    byte_lengths |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    return np.array(
        [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
    )


def _is_word_end(text_bytes: np.ndarray) -> np.ndarray:
    """Return a mask over UTF-8 byte offsets (end included) marking word ends before whitespace or punctuation."""
    padded = np.concatenate([np.zeros(3, np.uint8), text_bytes, np.zeros(1, np.uint8)])
    third_last = padded[:-3]
    second_last = padded[1:-2]
    last = padded[2:-1]
    next_byte = padded[3:]
    # All non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
    may_be_space = (
        (last <= 0x20)
        | (second_last == 0xC2)
        | ((third_last >= 0xE1) & (third_last <= 0xE3))
    )
    is_letter = (last | 0x20) - ord("a") < 26

    def is_followed_by(delimiters: bytes) -> np.ndarray:
        return reduce(
            np.logical_or, (next_byte == delimiter for delimiter in delimiters)
        )

    return (is_followed_by(_WHITE_SPACE) & ~may_be_space) | (
        is_followed_by(_PUNCTUATION) & is_letter
    )
