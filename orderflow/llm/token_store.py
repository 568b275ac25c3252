"""On-disk storage for a tokenised corpus, as wavelet-matrix shards that can be read, counted and searched in place.

Tasks write the shards, then a Parquet manifest lists them in order. Shards missing from the manifest, such as
orphans from failed tasks, are never read.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.formats.files import create_file, open_file
from orderflow.llm.formats.wavelet import Shard, write_shard
from orderflow.llm.support.arrays import (
    BATCH_BYTES,
    Ragged,
    split_batches_by_text_size,
    split_ranges_by_size,
    concat_ragged,
)
from orderflow.llm.support.rows import doc_id, sanitize_text
from orderflow.llm.support.tokens import broadcast_encoder
from orderflow.operators.ordered import OrderedGroups
from orderflow.operators.skew import get_full_parallelism
from orderflow.storage import Location

_SHARD_METADATA_SCHEMA = (
    "task long, part long, file string, n_documents long, n_tokens long"
)
_TOKENS_PER_BATCH = 1 << 20

ShardReader = Callable[[Shard, int], Iterator[dict]]


@dataclass(frozen=True)
class TokenStore:
    """A reader for the shards in a directory. Positions are zero-based token offsets into the whole corpus."""

    spark: SparkSession
    folder: str

    def manifest(self) -> DataFrame:
        """Return each shard's ``file``, ``start`` position, ``n_documents`` and ``n_tokens``."""
        return self.spark.read.parquet(f"{self.folder}/manifest")

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers)."""

        def read_shard(shard: Shard, shard_start: int) -> Iterator[dict]:
            ids = shard.documents()
            for start, end in split_ranges_by_size(ids.lengths, _TOKENS_PER_BATCH):
                doc_ids = shard.doc_ids[start:end]
                doc_starts = shard_start + ids.offsets[start:end]
                batch = ids.slice(start, end)
                yield {
                    "doc_id": doc_ids,
                    "start": doc_starts,
                    "n_tokens": batch.lengths,
                    "ids": batch.pack(),
                }

        return self._scan(
            self.manifest(),
            read_shard,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return the ``position`` and ``token_id`` of each token in ``[start, end)``, pruning all other shards."""

        def read_shard(shard: Shard, shard_start: int) -> Iterator[dict]:
            local_end = min(end - shard_start, len(shard))
            for batch_start in range(
                max(start - shard_start, 0), local_end, _TOKENS_PER_BATCH
            ):
                positions = np.arange(
                    batch_start, min(batch_start + _TOKENS_PER_BATCH, local_end)
                )
                yield {
                    "position": shard_start + positions,
                    "token_id": shard.access(positions).astype(np.int64),
                }

        shards = self.manifest().filter(
            (F.col("start") < end) & (F.col("start") + F.col("n_tokens") > start)
        )
        return self._scan(shards, read_shard, "position long, token_id long")

    def count(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each ``token_id``, using two rank queries per level in each shard."""
        unique_ids = np.unique(np.array(token_ids, np.int64))

        def read_shard(shard: Shard, _: int) -> Iterator[dict]:
            yield {
                "token_id": unique_ids,
                "occurrences": np.array(
                    [shard.count(token) for token in unique_ids], np.int64
                ),
            }

        counts = self._scan(
            self.manifest(), read_shard, "token_id long, occurrences long"
        )
        return counts.groupBy("token_id").agg(F.sum("occurrences").alias("occurrences"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return every ``position`` of ``token_id``, with the ``doc_id`` and the ``offset`` within that document."""

        def read_shard(shard: Shard, shard_start: int) -> Iterator[dict]:
            positions = shard.locate(token_id)
            doc_indices = (
                np.searchsorted(shard.doc_offsets, positions, side="right") - 1
            )
            offsets = positions - shard.doc_offsets[doc_indices]
            yield {
                "position": shard_start + positions,
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": offsets,
            }

        return self._scan(
            self.manifest(), read_shard, "position long, doc_id long, offset long"
        )

    def _scan(
        self, shards: DataFrame, read_shard: ShardReader, schema: str
    ) -> DataFrame:
        root = Location(self.spark, self.folder).qualified()

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entry in (row for batch in batches for row in batch.to_pylist()):
                with open_file(f"{root}/{entry['file']}") as file:
                    yield from map(
                        pa.record_batch, read_shard(Shard(file), entry["start"])
                    )

        return shards.repartition(get_full_parallelism(shards)).mapInArrow(
            scan_partition, schema
        )


def write_token_store(
    docs: DataFrame,
    store_dir: str,
    tokenizer_path: str,
    *,
    end_id: int,
    shard_tokens: int = 1 << 22,
) -> TokenStore:
    """Write each document's token ids, followed by ``end_id``, to a new store in ``store_dir``, ordered by ``doc_id``.

    A shard is closed once it reaches ``shard_tokens``. Documents are never split across shards, however long.

    Null or empty text is encoded as just ``end_id``. Rows are not deduplicated. Null ids sort last, and ties are
    broken by a hash of the text. Empty input produces a store with no shards, and other columns are ignored.
    """
    location = Location(docs.sparkSession, store_dir)
    if (location / "manifest").exists():
        raise FileExistsError(f"{store_dir} already holds a token store.")
    root = location.qualified()
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        text_batches = split_batches_by_text_size(
            batches, min(BATCH_BYTES, shard_tokens)
        )
        encoded = (
            (batch["doc_id"], get_encoder().encode(batch["text"], end_id))
            for batch in text_batches
        )
        for shard_index, (doc_ids, ids) in enumerate(
            _coalesce_batches(encoded, shard_tokens)
        ):
            shard_path = f"shards/{partition_id:06d}-{shard_index:05d}-{uuid.uuid4().hex[:12]}.wavelet"
            with create_file(f"{root}/{shard_path}") as stream:
                write_shard(stream, doc_ids, ids)
            entry = {
                "task": partition_id,
                "part": shard_index,
                "file": shard_path,
                "n_documents": len(ids),
                "n_tokens": len(ids.values),
            }
            yield pa.RecordBatch.from_pylist([entry])

    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text")
    sorted_docs = (
        docs.select(doc_id(), "text")
        .repartitionByRange(get_full_parallelism(docs), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shard_metadata = (
        sorted_docs.select("doc_id", sanitize_text())
        .mapInArrow(write_partition, _SHARD_METADATA_SCHEMA)
        .withColumn("store", F.lit(0))
    )
    shards = (
        OrderedGroups.of(shard_metadata, ["store"], ["task", "part"])
        .with_running("end", F.sum, F.col("n_tokens"))
        .rows
    )
    start = (F.col("end") - F.col("n_tokens")).alias("start")
    shards.select("file", start, "n_documents", "n_tokens").write.parquet(
        f"{store_dir}/manifest"
    )
    return TokenStore(docs.sparkSession, store_dir)


def _coalesce_batches(
    batches: Iterator[tuple[pa.Array, Ragged]], min_tokens: int
) -> Iterator[tuple[pa.Array, Ragged]]:
    """Merge consecutive document batches until each has at least ``min_tokens``. The last may have fewer."""
    doc_ids, ids = [], []
    for batch_doc_ids, batch_ids in batches:
        doc_ids.append(batch_doc_ids)
        ids.append(batch_ids)
        if sum(len(batch.values) for batch in ids) >= min_tokens:
            shard, doc_ids, ids = (
                (pa.concat_arrays(doc_ids), concat_ragged(ids)),
                [],
                [],
            )
            yield shard
    if ids:
        yield pa.concat_arrays(doc_ids), concat_ragged(ids)
