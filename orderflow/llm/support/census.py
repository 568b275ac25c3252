"""Compute the document frequency and a canonical occurrence of every word n-gram in a corpus.

One row per n-gram would be many times the size of the corpus, so n-grams are shuffled as packed arrays instead:

1. Each document batch emits its distinct fingerprints as postings, partitioned by hash range. This avoids skew:
   even an n-gram that occurs in a third of all documents is emitted only once per batch.
2. Each hash range aggregates its postings and returns counts only for fingerprints found in multiple documents.
3. Each batch maps those counts back to its n-grams. The texts are never shuffled.

Fingerprints are short, so a few in ten thousand collide. A count of 1 guarantees that an n-gram occurs in no other
document, while a higher count only makes it a duplicate candidate.
"""

import math
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.support.arrays import (
    Ragged,
    split_batches_by_text_size,
    is_run_start,
)
from orderflow.llm.support.rows import materialize_and_free_shuffles
from orderflow.operators.skew import get_full_parallelism

# Size of each hash range's fingerprint space, and the target amount of input text per batch and per range.
KEYS_PER_RANGE = 1 << 32
_TEXT_BYTES_PER_BATCH = 3 << 20
_TEXT_BYTES_PER_RANGE = 6 << 20

# Ranges are assigned round-robin to at most this many tasks per shuffle partition. Hash partitioning would cause skew.
_TASKS_PER_PARTITION = 32

# An address is the task's partition id followed by an n-gram counter of this many bits.
_ADDRESS_BITS = 40

# The odd integer nearest to 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_POSTING_SCHEMA = "hash_range int, base long, keys binary, places binary, holders binary, directory binary"
_COUNT_RESULT_SCHEMA = (
    "base long, places binary, holders binary, origins binary, directory binary"
)

NgramHasher = Callable[[list[bytes]], Ragged]


@dataclass(frozen=True)
class NgramCounts:
    """The document frequency (``holders``) and origin of each n-gram in a batch of documents.

    An origin is the address of the n-gram's first occurrence. Equal n-grams found in multiple documents share an
    origin, so the origins of a duplicated passage are consecutive.
    """

    labels: pa.RecordBatch
    holders: Ragged
    origins: Ragged


def hash_windows(words: list[bytes], width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` words."""
    if len(words) < width:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    return np.correlate(hashes, np.full(width, _HASH_MULTIPLIER).cumprod(), "valid")


def permute_hashes(values: np.ndarray, seed: int) -> np.ndarray:
    """Apply a seeded bijection to 64-bit values, giving a different sort order for each seed."""
    mixed = (
        values.view(np.uint64) ^ np.uint64(xxhash.xxh3_64_intdigest(b"", seed))
    ) * _HASH_MULTIPLIER
    return ((mixed ^ (mixed >> np.uint64(32))) * _HASH_MULTIPLIER).view(values.dtype)


def count_ngrams(
    docs: DataFrame,
    hash_ngrams: NgramHasher,
    process_counts: Callable[[NgramCounts], pa.Table],
    schema: str,
) -> DataFrame:
    """Count the n-grams of ``docs`` and materialize the rows that ``process_counts`` returns for each batch.

    ``docs`` must have ``row_key`` and ``text``. ``hash_ngrams`` returns the n-gram hashes of each text in a list.
    All columns except ``text`` are passed through to ``process_counts`` as ``labels``.
    """
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_ranges = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        math.ceil(text_bytes / _TEXT_BYTES_PER_RANGE),
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_address = TaskContext.get().partitionId() << _ADDRESS_BITS
        for batch in split_batches_by_text_size(batches, _TEXT_BYTES_PER_BATCH):
            hashes = hash_ngrams(batch["text"].to_pylist())
            yield _build_postings(
                hashes, batch.drop_columns("text"), base_address, num_ranges
            )
            base_address += len(hashes.values) + 1

    # Sort so that a retried task builds the same batches regardless of input order.
    postings = docs.sortWithinPartitions("row_key").mapInArrow(
        emit_postings, _POSTING_SCHEMA
    )
    num_tasks = min(num_ranges, _TASKS_PER_PARTITION * get_full_parallelism(docs))
    counts = (
        postings.repartitionById(num_tasks, "hash_range")
        .groupBy("hash_range")
        .applyInArrow(_aggregate_postings, _COUNT_RESULT_SCHEMA)
    )
    return materialize_and_free_shuffles(
        counts.groupBy("base").applyInArrow(
            lambda batch: process_counts(_expand_counts(batch)), schema
        )
    )


def _build_postings(
    hashes: Ragged, labels: pa.RecordBatch, base_address: int, num_ranges: int
) -> pa.RecordBatch:
    """Build one row per hash range, plus a final row whose ``directory`` maps the postings back to documents."""
    fingerprints = hashes.values % np.uint64(num_ranges * KEYS_PER_RANGE)
    order = np.argsort(fingerprints, kind="stable")
    is_first = is_run_start(fingerprints[order])
    group_ids = np.cumsum(is_first) - 1
    first_positions = order[is_first]
    doc_counts = np.bincount(
        group_ids[is_first | is_run_start(hashes.row_numbers[order])]
    )
    distances = np.empty(len(order), np.uint32)
    distances[order] = order - first_positions[group_ids]
    directory = zstandard.compress(
        pickle.dumps((pa.concat_batches([labels]), hashes.offsets, distances)), 1
    )

    range_ids, keys = np.divmod(
        fingerprints[first_positions].astype(np.int64), KEYS_PER_RANGE
    )
    starts = np.flatnonzero(is_run_start(range_ids))
    offsets = np.append(starts, [len(keys), len(keys)])
    arrays = {"keys": keys, "places": first_positions, "holders": doc_counts}
    directory_range_id = xxhash.xxh32_intdigest(b"%d" % base_address) % num_ranges
    return pa.record_batch(
        {
            "hash_range": np.append(range_ids[starts], directory_range_id).astype(
                np.int32
            ),
            "base": np.full(len(starts) + 1, base_address),
            **{
                name: Ragged(values.astype(np.uint32), offsets).pack()
                for name, values in arrays.items()
            },
            "directory": pa.array([None] * len(starts) + [directory], pa.binary()),
        }
    )


def _aggregate_postings(postings: pa.Table) -> pa.Table:
    """Aggregate one hash range, returning each row's counts and origins for fingerprints in multiple documents."""
    keys, positions, doc_counts = (
        Ragged.unpack(postings[name], np.uint32)
        for name in ("keys", "places", "holders")
    )
    order = np.argsort(keys.values)
    is_first = is_run_start(keys.values[order])
    starts = np.flatnonzero(is_first)
    group_ids = np.empty(len(order), np.int64)
    group_ids[order] = np.cumsum(is_first) - 1
    totals = np.add.reduceat(doc_counts.values[order], starts, dtype=np.int64).clip(
        max=np.iinfo(np.uint32).max
    )
    addresses = np.repeat(postings["base"].to_numpy(), keys.lengths) + positions.values
    origins = np.minimum.reduceat(addresses[order], starts)

    duplicate_indices = np.flatnonzero(totals[group_ids] > 1)
    offsets = np.searchsorted(duplicate_indices, keys.offsets)
    columns = {
        "base": postings["base"],
        "places": Ragged(positions.values[duplicate_indices], offsets).pack(),
        "holders": Ragged(
            totals[group_ids[duplicate_indices]].astype(np.uint32), offsets
        ).pack(),
        "origins": Ragged(origins[group_ids[duplicate_indices]], offsets).pack(),
        "directory": postings["directory"],
    }
    return pa.table(columns).filter(
        (np.diff(offsets) > 0) | postings["directory"].is_valid().to_numpy()
    )


def _expand_counts(counts: pa.Table) -> NgramCounts:
    """Propagate counts and origins from each n-gram's first occurrence in a batch to its repeats in that batch."""
    labels, offsets, distances = pickle.loads(
        zstandard.decompress(counts["directory"].drop_null()[0].as_py())
    )
    positions = Ragged.unpack(counts["places"], np.uint32).values
    doc_counts = np.ones(len(distances), np.uint32)
    origins = np.full(len(distances), -1)
    doc_counts[positions] = Ragged.unpack(counts["holders"], np.uint32).values
    origins[positions] = Ragged.unpack(counts["origins"], np.int64).values
    first_positions = np.arange(len(distances)) - distances
    return NgramCounts(
        labels,
        Ragged(doc_counts[first_positions], offsets),
        Ragged(origins[first_positions], offsets),
    )
