"""Boilerplate line removal, using two Bloom filters to prune lines before the shuffle.

Each line hash is added to a "seen once" filter, and to a "seen twice" filter if it was already present. Both filters
are sharded by hash. Only the much sparser "seen twice" filter is collected and broadcast, and only the lines that
match it are shuffled and counted by their text. Bloom filters have no false negatives, so filter size affects cost
but not the result.
"""

from collections.abc import Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.support.arrays import (
    Ragged,
    split_batches_by_text_size,
    is_run_start,
)
from orderflow.llm.support.census import permute_hashes
from orderflow.llm.support.expressions import let
from orderflow.llm.support.rows import (
    join_on_row_key,
    select_keyed_text_bytes,
    materialize_and_free_shuffles,
)
from orderflow.operators.skew import get_full_parallelism, salted_join

# Size of each filter per shard in 64-bit words, enough for about five million distinct lines.
_SHARD_WORDS = 1 << 20
_BITS_PER_KEY = 4

# A filter is repeatedly folded in half while it averages fewer than this many set bits per word.
_SPARSE_BITS = 6

_CANDIDATE_SCHEMA = "doc_id long, row_key string, line int, key binary"


def remove_repeated_lines(
    docs: DataFrame,
    *,
    min_chars: int = 20,
    min_documents: int = 3,
    keep: Literal["first", "last"] = "first",
    max_filter_bytes: int = 128 << 20,
) -> DataFrame:
    """Remove lines that occur in at least ``min_documents`` documents, except from the first or last one by id.

    Text is split on line feeds, and lines are compared after trimming ASCII whitespace and ASCII-lowercasing.
    Normalized lines shorter than ``min_chars`` are never removed. Returns one row per input row with ``doc_id``,
    ``n_lines``, ``n_dropped`` and the remaining ``text``. ``max_filter_bytes`` limits the broadcast size.

    Null or empty text counts as one empty line, and texts are never truncated. Rows with the same id, including
    duplicate rows, count as one document. Rows with a null id don't count toward the threshold but still have their
    repeated lines removed. Empty input returns no rows, and other columns are ignored.
    """
    keep_agg = {"first": F.min, "last": F.max}[keep]
    texts = select_keyed_text_bytes(docs)
    candidates = _find_candidate_duplicates(texts, min_chars, max_filter_bytes)

    doc_counts = candidates.groupBy("key").agg(
        F.count_distinct("doc_id").alias("count"), keep_agg("doc_id").alias("keeper")
    )
    duplicate_keys = doc_counts.filter(F.col("count") >= max(min_documents, 2))
    duplicate_lines = salted_join(
        candidates, duplicate_keys, "key", ["row_key", "line"], "inner"
    )
    lines_to_drop = duplicate_lines.filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    dropped_by_row = materialize_and_free_shuffles(
        lines_to_drop.groupBy("doc_id", "row_key").agg(
            F.collect_set("line").alias("dropped")
        )
    )

    text = F.col("text").cast("string")
    line_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"))) + 1
    retained_indices = F.array_except(F.sequence(F.lit(0), line_count - 1), "dropped")
    cleaned_text = let(
        F.split(text, "\n"),
        lambda lines: F.array_join(
            F.transform(retained_indices, lambda i: lines[i]), "\n"
        ),
    )
    return join_on_row_key(texts, dropped_by_row).select(
        "doc_id",
        line_count.cast("long").alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), text).otherwise(cleaned_text).alias("text"),
    )


def _find_candidate_duplicates(
    texts: DataFrame, min_chars: int, max_filter_bytes: int
) -> DataFrame:
    """Return every line whose key occurs more than once in the corpus, plus some Bloom filter false positives."""
    filters = _build_duplicate_filters(texts, min_chars, max_filter_bytes)
    broadcast_filters = texts.sparkSession.sparkContext.broadcast(
        (filters.values, filters.offsets)
    )

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen_twice = Ragged(*broadcast_filters.value)
        for batch in split_batches_by_text_size(batches):
            lines, hashes = _extract_line_keys(batch, min_chars)
            shards = _get_shard_index(hashes, len(seen_twice))
            words = seen_twice.values[
                seen_twice.offsets[shards] + hashes % seen_twice.lengths[shards]
            ]
            yield lines.filter(_might_contain(words, hashes))

    candidates = materialize_and_free_shuffles(
        texts.mapInArrow(filter_candidates, _CANDIDATE_SCHEMA)
    )
    broadcast_filters.destroy()
    return candidates


def _build_duplicate_filters(
    texts: DataFrame, min_chars: int, max_bytes: int
) -> Ragged:
    """Build each shard's "seen twice" Bloom filter as 64-bit words, using at most ``max_bytes`` in total."""
    shard_count = get_full_parallelism(texts)
    max_words = max(1, max_bytes // 8 // shard_count)

    def partition_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches):
            unique_hashes, counts = np.unique(
                _extract_line_keys(batch, min_chars)[1], return_counts=True
            )
            hashes = np.concatenate([unique_hashes, unique_hashes[counts > 1]])
            hashes = hashes[np.argsort(_get_shard_index(hashes, shard_count))]
            shards = _get_shard_index(hashes, shard_count)
            starts = np.flatnonzero(is_run_start(shards))
            packed = Ragged(hashes, np.append(starts, len(hashes))).pack()
            yield pa.record_batch({"shard": shards[starts], "hashes": packed})

    def build_shard_filter(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        seen_once, seen_twice = np.zeros((2, _SHARD_WORDS), np.int64)
        for batch in batches:
            hashes, counts = np.unique(
                Ragged.unpack(batch["hashes"], np.int64).values, return_counts=True
            )
            _add(
                seen_twice,
                hashes[
                    (counts > 1)
                    | _might_contain(seen_once[hashes % len(seen_once)], hashes)
                ],
            )
            _add(seen_once, hashes)
        yield pa.record_batch(
            {
                "shard": [key[0].as_py()],
                "words": [_fold_filter(seen_twice, max_words).tobytes()],
            }
        )

    sharded_hashes = texts.mapInArrow(partition_hashes, "shard long, hashes binary")
    filters_by_shard = dict(
        sharded_hashes.groupBy("shard")
        .applyInArrow(build_shard_filter, "shard long, words binary")
        .collect()
    )
    return Ragged.of(
        [
            np.frombuffer(filters_by_shard.get(shard, bytes(8)), np.int64)
            for shard in range(shard_count)
        ],
        np.int64,
    )


def _extract_line_keys(
    batch: pa.RecordBatch, min_chars: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return one row per normalized line of at least ``min_chars`` characters, and the hashes of their keys."""
    row_indices, line_numbers, keys = [], [], []
    for row_index, text in enumerate(batch["text"].to_pylist()):
        for line_number, key in enumerate(map(bytes.strip, text.lower().split(b"\n"))):
            if (
                len(key) >= 4 * min_chars
                or len(key.decode(errors="replace")) >= min_chars
            ):
                row_indices.append(row_index)
                line_numbers.append(line_number)
                keys.append(key)
    lines = batch.drop_columns("text").take(pa.array(row_indices, pa.int64()))
    lines = lines.append_column(
        "line", pa.array(line_numbers, pa.int32())
    ).append_column("key", pa.array(keys, pa.binary()))
    return lines, np.fromiter(
        map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys)
    ).view(np.int64)


def _get_shard_index(hashes: np.ndarray, shard_count: int) -> np.ndarray:
    return (hashes >> 32) % shard_count


def _compute_bit_masks(hashes: np.ndarray) -> np.ndarray:
    """Compute each hash's Bloom filter bit mask. All bits fall in one word, so a lookup is one memory access."""
    mixed = permute_hashes(hashes, 0)
    return np.bitwise_or.reduce(
        [1 << (mixed >> (58 - 6 * i) & 63) for i in range(_BITS_PER_KEY)]
    )


def _add(words: np.ndarray, hashes: np.ndarray) -> None:
    np.bitwise_or.at(words, hashes % len(words), _compute_bit_masks(hashes))


def _might_contain(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return whether all of each hash's mask bits are set in its corresponding filter word."""
    return _compute_bit_masks(hashes) & ~words == 0


def _fold_filter(words: np.ndarray, max_words: int) -> np.ndarray:
    """Shrink a Bloom filter by repeatedly OR-ing its halves, which introduces no false negatives."""
    while len(words) > max_words or (
        len(words) > 1 and _mean_set_bits(words) < _SPARSE_BITS
    ):
        words = np.bitwise_or(*np.split(words, 2))
    return words


def _mean_set_bits(words: np.ndarray) -> float:
    return np.bitwise_count(words.view(np.uint64)).mean()
