"""Pack tokenised documents into fixed-length training sequences, without splitting documents that fit in one.

Spark tokenises the corpus and counts the pieces by length. ``packing_plan`` turns that histogram into patterns, and
the n-th piece of each length is assigned the n-th slot for that length. Full-length pieces are never shuffled.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.packing_plan import PackingPlan, plan_packing
from orderflow.llm.support.arrays import (
    Ragged,
    split_batches_by_text_size,
    concat_aranges,
)
from orderflow.llm.support.rows import (
    doc_id,
    materialize_and_free_shuffles,
    sanitize_text,
)
from orderflow.llm.support.tokens import broadcast_encoder
from orderflow.operators.ordered import OrderedGroups

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENT_SCHEMA = "number long, sequence_id long, offset long"


def pack_documents(
    docs: DataFrame, tokenizer_path: str, *, end_id: int, capacity: int = 1024
) -> DataFrame:
    """Pack each document's token ids, followed by ``end_id``, into sequences of at most ``capacity`` tokens.

    Only longer documents are split, into pieces that are all full-length except possibly the first. Returns one row
    per piece with ``doc_id``, ``piece`` (zero-based), its ``start`` in the document, its ``length``, its ``ids`` as
    little-endian 32-bit integers, its ``sequence_id`` and its ``offset`` in that sequence. Pieces are contiguous
    within a sequence, but sequence ids are not consecutive.

    A null or empty text yields only the end id, and long texts are not truncated. Every row is packed, including
    duplicates and rows with a null id. Pieces of equal length are assigned slots in ``doc_id`` order. Empty input
    returns no rows, and other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive.")
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches):
            yield _split_into_pieces(
                batch["doc_id"], get_encoder().encode(batch["text"], end_id), capacity
            )

    pieces_df = docs.select(doc_id(), sanitize_text()).mapInArrow(
        tokenize_and_split, _PIECE_SCHEMA
    )
    pieces_df = materialize_and_free_shuffles(
        pieces_df.withColumn("number", F.monotonically_increasing_id())
    )
    short_df = pieces_df.filter(F.col("length") < capacity)
    placements_df, sequence_count = _assign_to_sequences(
        short_df.select("number", "doc_id", "length"), capacity
    )
    full_placement_cols = {
        "sequence_id": F.col("number") + sequence_count,
        "offset": F.lit(0).cast("long"),
    }
    full_df = pieces_df.filter(F.col("length") == capacity).withColumns(
        full_placement_cols
    )
    return full_df.unionByName(
        short_df.join(placements_df.hint("shuffle_hash"), "number")
    ).drop("number")


def assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with the concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    sequences_df = pieces_df.groupBy("sequence_id").agg(sorted_pieces)
    return sequences_df.select(
        "sequence_id",
        token_ids.alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: Ragged, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-token_ids.lengths // capacity)
    row_indices = np.repeat(np.arange(len(token_ids)), piece_counts)
    piece_indices = concat_aranges(piece_counts)
    starts = np.maximum(
        token_ids.lengths[row_indices]
        - (piece_counts[row_indices] - piece_indices) * capacity,
        0,
    )
    pieces = Ragged(
        token_ids.values,
        np.append(token_ids.offsets[row_indices] + starts, len(token_ids.values)),
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(row_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": pieces.lengths,
            "ids": pieces.pack(),
        }
    )


def _assign_to_sequences(pieces_df: DataFrame, capacity: int) -> tuple[DataFrame, int]:
    """Return each piece's sequence id and offset, and the total number of sequences."""
    length_groups = OrderedGroups.of(pieces_df, ["length"], ["doc_id", "number"])
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in length_groups.rows.groupBy("length").count().collect():
        histogram[length] = count
    plan = plan_packing(histogram)
    broadcast_index = pieces_df.sparkSession.sparkContext.broadcast(
        (np.cumsum(histogram) - histogram, *_build_slot_index(plan))
    )

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank_offsets, first_ranks, first_sequence_ids, offsets = broadcast_index.value
        for batch in batches:
            ranks = (
                rank_offsets[batch["length"].to_numpy()] + batch["rank"].to_numpy() - 1
            )
            slots = np.searchsorted(first_ranks, ranks, side="right") - 1
            sequence_ids = first_sequence_ids[slots] + ranks - first_ranks[slots]
            yield pa.record_batch(
                {
                    "number": batch["number"],
                    "sequence_id": sequence_ids,
                    "offset": offsets[slots],
                }
            )

    return (
        length_groups.with_row_number("rank").rows.mapInArrow(
            assign_slots, _PLACEMENT_SCHEMA
        ),
        plan.total(),
    )


def _build_slot_index(plan: PackingPlan) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first piece rank, first sequence id and offset of every pattern slot, sorted by piece length."""
    slots = sorted(
        (length, first_sequence_id, offset, count)
        for (pattern, count), first_sequence_id in zip(
            plan.items(), accumulate(plan.values(), initial=0)
        )
        for length, offset in zip(pattern, accumulate(pattern, initial=0))
    )
    _, first_sequence_ids, offsets, counts = np.array(slots, np.int64).reshape(-1, 4).T
    return np.cumsum(counts) - counts, first_sequence_ids, offsets
