"""Exact deduplication using a merge tree over sorted runs of digests.

Each input partition sorts its digests into runs. At each level of a binomial tree of radix ``fan_in``, ``fan_in``
merge groups of partitions (the ``team`` column) exchange their runs and combine into one group. Each member of the
group merges the runs for a narrower digest range, so the load per task is the same at every level and no task
processes the whole corpus.

A merge produces one entry per distinct text, with its count and preferred id. This handles skew: even a text that
makes up a third of the corpus is a single entry per run. Entries are merged only if the text length and an
independent checksum also match.
"""

import math
from collections.abc import Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.support.arrays import Ragged, is_run_start
from orderflow.llm.support.rows import (
    doc_id,
    apply_dedup_decisions,
    row_key,
    materialize_and_free_shuffles,
    split_by_candidate_ids,
    text,
)
from orderflow.operators.skew import salted_join
from orderflow.tasks import iter_chunks

ENTRIES_PER_RUN = 250_000

# The content key (``identity``) is a text's SHA-256, length and xxHash64. Among identical texts, the smallest
# candidate (``claim``) is kept, compared bytewise: null-id flag, then id rank, then row id.
_CONTENT_KEY_BYTES = 48
_CANDIDATE_DTYPE = np.dtype([("lacks_id", "?"), ("rank", ">u8"), ("row", ">i8")])
_ENTRY_DTYPE = np.dtype(
    [
        ("identity", f"S{_CONTENT_KEY_BYTES}"),
        ("claim", _CANDIDATE_DTYPE),
        ("count", "<i8"),
    ]
)

# XORing a signed id with these masks gives an unsigned rank that sorts by ascending or descending id.
_RANK_MASKS = {"smallest": np.uint64(1 << 63), "largest": np.uint64((1 << 63) - 1)}

_SORTED_RUN_SCHEMA = "team long, digest_range long, run binary"
_DUPLICATE_GROUP_SCHEMA = (
    "identity binary, keep_id long, keep_row long, group_size long"
)

KeepPolicy = Literal["smallest", "largest"]


def find_exact_duplicates(
    docs: DataFrame, *, keep: KeepPolicy = "smallest", fan_in: int = 8
) -> DataFrame:
    """Group rows with identical text and mark the row with the smallest or largest id in each group as kept.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row. As a final check, the
    texts in each group are compared byte for byte, so a hash collision fails the job instead of merging them.

    Null text is treated as empty, and texts are compared in full regardless of length. Duplicate rows are all counted,
    and exactly one row per group is kept, even if ids tie. Null ids rank last. Empty input produces no rows, and other
    columns are ignored.
    """
    sha256 = F.lower(F.hex(F.substring("identity", 1, 32))).alias("text_sha256")
    return _mark_duplicates(docs, keep, fan_in).select(
        "doc_id", "keep_id", "group_size", "kept", sha256
    )


def drop_exact_duplicates(
    docs: DataFrame, *, keep: KeepPolicy = "smallest", fan_in: int = 8
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, one per distinct text, with all their columns."""
    return apply_dedup_decisions(
        docs, _mark_duplicates(docs, keep, fan_in).filter("group_size > 1")
    )


def _mark_duplicates(docs: DataFrame, keep: KeepPolicy, fan_in: int) -> DataFrame:
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2.")
    position_cols = F.monotonically_increasing_id().alias(
        "row"
    ), F.spark_partition_id().alias("team")
    hashed_df = materialize_and_free_shuffles(
        docs.select(doc_id(), row_key(), _identity(), *position_cols)
    )
    groups_df = materialize_and_free_shuffles(
        _find_duplicate_groups(hashed_df, _RANK_MASKS[keep], fan_in)
    )
    decisions_df = salted_join(
        hashed_df, groups_df, "identity", ["row"], "left"
    ).select(
        "doc_id",
        "row_key",
        "identity",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("keep_row") == F.col("row"), F.lit(True)).alias("kept"),
    )
    decisions_df = materialize_and_free_shuffles(decisions_df)
    _check_hash_collisions(
        split_by_candidate_ids(
            docs.select(doc_id(), text()), decisions_df.filter("group_size > 1")
        )[0]
    )
    return decisions_df


def _identity() -> Column:
    collision_guards = (
        F.lpad(F.hex(value), 16, "0")
        for value in (F.octet_length(text()), F.xxhash64(text()))
    )
    return F.unhex(F.concat(F.sha2(text(), 256), *collision_guards)).alias("identity")


def _check_hash_collisions(duplicates_df: DataFrame) -> None:
    """Fail if two different texts have the same identity."""
    if (
        not duplicates_df.select("text")
        .distinct()
        .groupBy(_identity())
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        raise RuntimeError("Two different texts have the same digests.")


def _find_duplicate_groups(
    hashed_df: DataFrame, rank_mask: np.uint64, fan_in: int
) -> DataFrame:
    """Return one row for each group of two or more rows with the same content key."""
    max_partition_id, max_partition_rows = (
        hashed_df.groupBy("team").count().agg(F.max("team"), F.max("count")).first()
    )
    num_merge_groups = (max_partition_id or 0) + 1
    num_ranges = fan_in * math.ceil((max_partition_rows or 1) / ENTRIES_PER_RUN)
    runs_df = _build_initial_runs(hashed_df, rank_mask, fan_in, num_ranges)
    while (num_merge_groups := math.ceil(num_merge_groups / fan_in)) > 1:
        num_ranges *= min(num_merge_groups, fan_in)
        runs_df = _merge_level(runs_df, fan_in, num_ranges)

    def merge_final_level(runs_table: pa.Table) -> pa.Table:
        entries = _merge_runs(Ragged.unpack(runs_table["run"], _ENTRY_DTYPE).values)
        return _build_group_table(entries[entries["count"] > 1], rank_mask)

    return runs_df.groupBy("digest_range").applyInArrow(
        merge_final_level, _DUPLICATE_GROUP_SCHEMA
    )


def _build_initial_runs(
    hashed_df: DataFrame, rank_mask: np.uint64, fan_in: int, num_ranges: int
) -> DataFrame:
    def sort_into_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, ENTRIES_PER_RUN):
            entries = np.ones(chunk.num_rows, _ENTRY_DTYPE)
            entries["identity"] = Ragged.unpack(
                chunk["identity"], _ENTRY_DTYPE["identity"]
            ).values
            entries["claim"]["lacks_id"] = chunk["doc_id"].is_null().to_numpy()
            entries["claim"]["rank"] = (
                chunk["doc_id"].fill_null(0).to_numpy().view(np.uint64) ^ rank_mask
            )
            entries["claim"]["row"] = chunk["row"].to_numpy()
            yield from _partition_run(
                _merge_runs(entries), chunk["team"][0].as_py() // fan_in, num_ranges
            ).to_batches()

    return hashed_df.drop("row_key").mapInArrow(sort_into_runs, _SORTED_RUN_SCHEMA)


def _merge_level(runs_df: DataFrame, fan_in: int, next_num_ranges: int) -> DataFrame:
    def merge_range(runs_table: pa.Table) -> pa.Table:
        entries = _merge_runs(Ragged.unpack(runs_table["run"], _ENTRY_DTYPE).values)
        return _partition_run(
            entries, runs_table["team"][0].as_py() // fan_in, next_num_ranges
        )

    return runs_df.groupBy("team", "digest_range").applyInArrow(
        merge_range, _SORTED_RUN_SCHEMA
    )


def _merge_runs(entries: np.ndarray) -> np.ndarray:
    """Merge concatenated runs into one sorted run, keeping the best candidate and total count per content key."""
    # NumPy's stable sort uses Timsort for byte strings, which detects the presorted runs and only merges them.
    entries = np.sort(entries.view(f"S{_ENTRY_DTYPE.itemsize}"), kind="stable").view(
        _ENTRY_DTYPE
    )
    starts = np.flatnonzero(is_run_start(entries["identity"]))
    merged = entries[starts]
    merged["count"] = np.add.reduceat(entries["count"], starts)
    return merged


def _partition_run(run: np.ndarray, merge_group_id: int, num_ranges: int) -> pa.Table:
    """Range-partition a sorted run by digest, with one segment per member of the next merge group."""
    digest_prefixes = run["identity"].astype("S4").view(">u4").astype(np.int64)
    range_ids = digest_prefixes * num_ranges >> 32
    starts = np.flatnonzero(is_run_start(range_ids))
    segments = Ragged(
        run.view(np.uint8), np.append(starts, len(run)) * _ENTRY_DTYPE.itemsize
    ).pack()
    return pa.table(
        {
            "team": np.full(len(starts), merge_group_id),
            "digest_range": range_ids[starts],
            "run": segments,
        }
    )


def _build_group_table(entries: np.ndarray, rank_mask: np.uint64) -> pa.Table:
    candidates = entries["claim"]
    return pa.table(
        {
            "identity": Ragged(entries["identity"], np.arange(len(entries) + 1)).pack(),
            "keep_id": pa.array(
                (candidates["rank"] ^ rank_mask).view(np.int64),
                mask=candidates["lacks_id"].copy(),
            ),
            "keep_row": candidates["row"].astype(np.int64),
            "group_size": entries["count"].copy(),
        }
    )
