"""A byte n-gram model that scores the likelihood of each word under each label, such as a language or a domain."""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.support.arrays import (
    BATCH_BYTES,
    Ragged,
    split_batches_by_text_size,
    concat_aranges,
)
from orderflow.llm.support.rows import materialize_and_free_shuffles, sanitize_text

# N-grams are hashed into a fixed number of buckets, so a model takes 256 KB per label regardless of training set size.
MAX_LABELS = 512
_BUCKET_BITS = 16
_MAX_NGRAM_LENGTH = 4
_SMOOTHING = 0.5

# An extra zero-weight bucket collects the n-grams that would start before their word does.
_NUM_BUCKETS = 1 << _BUCKET_BITS
_NULL_BUCKET = _NUM_BUCKETS

# The odd integer nearest to 2^32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B9)


class NgramModel(NamedTuple):
    """Sorted ``labels`` and a matrix of log probabilities with one row per label and one column per bucket."""

    labels: list[str]
    log_probabilities: np.ndarray

    @property
    def batch_bytes(self) -> int:
        """Bytes of text to score per batch, scaled down because memory use grows with the number of labels."""
        return BATCH_BYTES * 8 // max(8, len(self.labels))

    def score_words(self, words: pa.Array) -> np.ndarray:
        """Return each word's log likelihood, one row per label, averaged over the overlapping n-gram lengths."""
        buckets, offsets = _buckets(words)
        scores = np.zeros((len(self.labels), len(words)), np.float32)
        for row, weights in zip(scores, self.log_probabilities):
            row[:] = Ragged(
                sum(weights.take(bucket_ids) for bucket_ids in buckets), offsets
            ).sums()
        return scores / _MAX_NGRAM_LENGTH


def fit_ngram_model(examples: DataFrame, label_col: str) -> NgramModel:
    """Fit a model on the n-gram counts of ``text`` by ``label_col``. Rows with no label or no words are ignored."""
    labelled = examples.select(
        F.col(label_col).cast("string").alias("label"), sanitize_text()
    ).dropna()
    partial_counts = labelled.mapInArrow(
        _count_ngrams_by_label, "label string, bucket int, count long"
    )
    counts = materialize_and_free_shuffles(
        partial_counts.groupBy("label", "bucket").agg(F.sum("count").alias("count"))
    )
    labels = sorted(
        name for (name,) in counts.select("label").distinct().take(MAX_LABELS + 1)
    )
    if len(labels) > MAX_LABELS:
        raise ValueError(f"{label_col} has more than {MAX_LABELS} different values.")

    count_table = counts.toArrow()
    count_matrix = np.zeros((len(labels), _NUM_BUCKETS + 1))
    label_indices = pc.index_in(
        count_table["label"], pa.array(labels, pa.string())
    ).to_numpy()
    count_matrix[label_indices, count_table["bucket"].to_numpy()] = count_table[
        "count"
    ].to_numpy()
    # Use one smoothing floor for all labels. A size-dependent floor would bias unseen text towards the smallest label.
    floor = _SMOOTHING * len(labels) / max(count_matrix.sum(), 1)
    log_probabilities = np.log(
        count_matrix / count_matrix.sum(axis=1, keepdims=True) + floor
    ).astype(np.float32)
    log_probabilities[:, _NULL_BUCKET] = 0
    return NgramModel(labels, log_probabilities)


def split_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Split texts on whitespace, returning the vocabulary and each text as a row of indices into it."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.flatten()).to_numpy() > 0
    words = parts.flatten().filter(is_word).dictionary_encode()
    offsets = np.searchsorted(np.flatnonzero(is_word), parts.offsets.to_numpy())
    return words.dictionary, Ragged(words.indices.to_numpy().astype(np.intp), offsets)


def _buckets(words: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return, for each n, the bucket of the n-gram ending at each byte of the padded words, plus the word offsets."""
    padded = Ragged.unpack(
        pc.binary_join_element_wise(" ", pc.utf8_lower(words), " ", ""), np.uint8
    )
    positions = concat_aranges(padded.lengths)
    ngrams = np.zeros(len(padded.values), np.uint32)
    buckets = []
    for prefix_length in range(_MAX_NGRAM_LENGTH):
        ngrams = np.roll(ngrams, 1) << 8 | padded.values
        hashed = ngrams * _HASH_MULTIPLIER >> (32 - _BUCKET_BITS)
        buckets.append(
            np.where(positions >= prefix_length, hashed, np.intp(_NULL_BUCKET))
        )
    return buckets, padded.offsets


def _count_ngrams_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(_NUM_BUCKETS + 1))
    for batch in split_batches_by_text_size(batches):
        for label in batch["label"].unique():
            words, word_indices = split_words(
                batch["text"].filter(pc.equal(batch["label"], label))
            )
            buckets, offsets = _buckets(words)
            frequencies = np.repeat(
                np.bincount(word_indices.values).astype(float), np.diff(offsets)
            )
            totals[label.as_py()] += sum(
                np.bincount(bucket_ids, frequencies, _NUM_BUCKETS + 1)
                for bucket_ids in buckets
            )
    for label, counts in totals.items():
        nonzero_buckets = np.flatnonzero(counts[:_NULL_BUCKET]).astype(np.int32)
        yield pa.record_batch(
            {
                "label": pa.repeat(label, len(nonzero_buckets)),
                "bucket": nonzero_buckets,
                "count": counts[nonzero_buckets].astype(np.int64),
            }
        )
