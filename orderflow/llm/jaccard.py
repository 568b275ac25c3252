"""Exact Jaccard self-join on word shingles, using prefix filtering under multiple global orderings.

Under any global ordering of the shingles, two similar sets must have overlapping prefixes (Chaudhuri et al., ICDE
2006). A pair must pass this filter under every ordering, so each additional ordering prunes more candidates (Rong et
al., "Efficient and Scalable Processing of String Similarity Join", TKDE 2013).

Every ordering starts with the shingles that occur in only one document. Most prefixes contain nothing else, so those
documents are pruned immediately. The first ordering sorts the remaining shingles by ascending document frequency and
determines bucket assignment. The other orderings sort them pseudorandomly.

Documents with the same set size and the same shared shingles have identical matches, regardless of their unique
shingles. They are collapsed into one node, so a large group of duplicates, or of pages that differ only in a serial
number, costs as much to compare as a single document. Node pairs are materialized only as a matrix within a task,
which emits one row per matched node.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.support.arrays import (
    Ragged,
    split_batches_by_text_size,
    is_run_start,
)
from orderflow.llm.support.census import (
    NgramCounts,
    permute_hashes,
    count_ngrams,
    hash_windows,
)
from orderflow.llm.support.rows import (
    apply_dedup_decisions,
    select_keyed_text_bytes,
    materialize_and_free_shuffles,
    split_by_candidate_ids,
)
from orderflow.operators.components import (
    find_local_components,
    find_connected_components,
)
from orderflow.operators.skew import get_full_parallelism, salted_join, skew_join

# Prefix shingles are range-bucketed by first occurrence, so near-duplicates are co-located in one or two buckets
# rather than once per common shingle. Larger sets use wider buckets, growing in steps of a few bits.
_BUCKET_BITS, _BUCKET_STEP_BITS = 12, 3

# Each bucket is split into blocks of roughly this many sets or shingles. A task compares a pair of blocks (a tile).
BLOCK_SETS, _BLOCK_SHINGLES = 512, 500_000

_COLUMNS_AT_ONCE = 4096

_PREFIX_SCHEMA = (
    "doc_id long, row_key string, n_shingles long, prefixes binary, buckets array<long>"
)
_PROFILE_SCHEMA = f"{_PREFIX_SCHEMA}, is_shared binary"
_CANDIDATE_SCHEMA = f"{_PREFIX_SCHEMA}, shared binary"
_EDGE_SCHEMA = "node long, anchor long, links long"

ArrayOrColumn = np.ndarray | Column


def jaccard_join(
    docs: DataFrame, *, shingle_words: int = 5, min_percent: int = 80, orders: int = 3
) -> DataFrame:
    """Match documents whose shingle sets have a Jaccard similarity of at least ``min_percent`` percent.

    Text is split on ASCII whitespace and ASCII-lowercased, and shingles are compared by their 64-bit hashes.
    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its connected
    component) and ``n_links`` (the number of other rows it matches).

    A text shorter than ``shingle_words`` words yields one shingle; null or blank text has no shingles and no matches.
    Texts are never truncated. Rows with the same id are evaluated separately, so duplicate rows match each other.
    Rows with a null id are matched but never supply a component id. Empty input returns no rows, and other columns
    are ignored.
    """
    clusters = _cluster_documents(docs, _Similarity(shingle_words, min_percent, orders))
    return clusters.select(
        "doc_id", "n_shingles", F.col("least.doc_id").alias("component_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 5, min_percent: int = 80, orders: int = 3
) -> DataFrame:
    """Keep the row with the minimum id in each ``jaccard_join`` component, preserving all columns.

    Null ids sort last, and ties are broken by hash. Null and blank texts never match, so they are all retained.
    """
    matched = _cluster_documents(
        docs, _Similarity(shingle_words, min_percent, orders)
    ).filter("n_links > 0")
    return apply_dedup_decisions(
        docs, matched.withColumn("kept", F.col("row_key") == F.col("least.row_key"))
    )


def _cluster_documents(docs: DataFrame, similarity: "_Similarity") -> DataFrame:
    """Return every row with its match count and its component's representative (minimum) row, ``least``."""
    texts = select_keyed_text_bytes(docs)
    sort_key = F.struct(F.col("doc_id").isNull().alias("lacks_id"), "doc_id", "row_key")
    profiles = count_ngrams(
        texts, similarity.shingle_sets, similarity.profile, _PROFILE_SCHEMA
    )
    has_prefix = F.size("buckets") > 0
    candidates = _with_shared_shingles(texts, profiles.filter(has_prefix), similarity)

    node_aggs = [
        F.first(name).alias(name)
        for name in ("n_shingles", "prefixes", "buckets", "shared")
    ]
    nodes = candidates.groupBy("digest").agg(
        F.min(sort_key).alias("least"), F.count("*").alias("copies"), *node_aggs
    )
    nodes = materialize_and_free_shuffles(
        nodes.withColumn("node", F.monotonically_increasing_id())
    )

    size = F.col("n_shingles")
    intra_node_links = F.when(
        similarity.is_link(F.octet_length("shared") / 8, size, size),
        F.col("copies") - 1,
    )
    node_results = nodes.select(
        "node", "digest", "least", intra_node_links.alias("inner_links")
    )
    node_results = node_results.join(
        _find_components(nodes, _link(nodes, similarity)), "node", "left"
    ).select(
        "digest",
        F.coalesce("least_linked", "least").alias("least"),
        (F.zeroifnull("inner_links") + F.zeroifnull("links")).alias("n_links"),
    )
    doc_cols = ["doc_id", "row_key", "n_shingles"]
    candidate_results = salted_join(
        candidates.select(*doc_cols, "digest"),
        node_results.filter("n_links > 0"),
        "digest",
        ["row_key"],
        "left",
    )
    all_rows = candidate_results.unionByName(
        profiles.filter(~has_prefix).select(*doc_cols), allowMissingColumns=True
    )
    return all_rows.select(
        *doc_cols,
        F.coalesce("least", sort_key).alias("least"),
        F.zeroifnull("n_links").alias("n_links"),
    )


def _with_shared_shingles(
    texts: DataFrame, profiles: DataFrame, similarity: "_Similarity"
) -> DataFrame:
    """Return the profiled rows with the full hashes of their ``shared`` shingles and their node key, ``digest``."""
    unique_profiles = profiles.drop("doc_id").dropDuplicates(["row_key"])
    profiled = skew_join(
        split_by_candidate_ids(texts, profiles)[0], unique_profiles, "row_key"
    ).select(*profiles.columns, "text")
    digest = F.unhex(
        F.sha2(F.concat(F.hex("n_shingles").cast("binary"), F.lit(b":"), "shared"), 256)
    )
    return materialize_and_free_shuffles(
        profiled.mapInArrow(similarity.keep_shared, _CANDIDATE_SCHEMA).withColumn(
            "digest", digest
        )
    )


def _link(nodes: DataFrame, similarity: "_Similarity") -> DataFrame:
    """Replicate the nodes that share a bucket to their tiles, and find the matches within each tile."""
    tiled_nodes = (
        nodes.join(materialize_and_free_shuffles(_assign_tiles(nodes)), "node")
        .select("*", F.inline("seats"))
        .drop("seats", "digest", "least")
    )
    tile_cols = ["bucket", "left_block", "right_block"]
    tiles = tiled_nodes.repartition(
        get_full_parallelism(tiled_nodes), *tile_cols
    ).groupBy(*tile_cols)
    return materialize_and_free_shuffles(
        tiles.applyInArrow(lambda tile: similarity.compare(tile), _EDGE_SCHEMA)
    )


def _assign_tiles(nodes: DataFrame) -> DataFrame:
    """Assign each node the tiles that pair its block with every block in its buckets. Most buckets are one tile."""
    members = nodes.select("node", "n_shingles", F.explode("buckets").alias("bucket"))
    blocks_by_shingles = F.least(
        F.sum("n_shingles") / _BLOCK_SHINGLES, F.count("*") / 2
    )
    block_count = F.ceil(F.greatest(F.count("*") / BLOCK_SETS, blocks_by_shingles))
    buckets = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("size"), block_count.alias("blocks"))
        .filter("size > 1")
    )
    block = F.pmod(F.xxhash64("node"), "blocks")
    block_pairs = salted_join(members, buckets, "bucket", ["node"], "inner").select(
        "node",
        "bucket",
        block.alias("block"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"),
    )
    left = F.least("block", "other")
    right = F.greatest("block", "other")
    assignment = F.struct(
        "bucket", "block", left.alias("left_block"), right.alias("right_block")
    )
    return block_pairs.groupBy("node").agg(F.collect_list(assignment).alias("seats"))


def _find_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each matched node with its number of matching rows and the minimum row of its connected component."""
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    members = find_connected_components(links, "node", "anchor", "component").join(
        link_counts, "node"
    )
    members = materialize_and_free_shuffles(
        members.join(nodes.select("node", "least"), "node")
    )
    representatives = members.groupBy("component").agg(
        F.min("least").alias("least_linked")
    )
    return salted_join(members, representatives, "component", ["node"], "inner").select(
        "node", "links", "least_linked"
    )


@dataclass(frozen=True)
class _Similarity:
    """Similarity join parameters and the steps that run on executors."""

    shingle_words: int
    min_percent: int
    orders: int

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.orders < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingle_words and orders must be positive, and min_percent from 1 to 100."
            )

    def is_link(
        self,
        intersection_size: ArrayOrColumn,
        left_size: ArrayOrColumn,
        right_size: ArrayOrColumn,
    ) -> ArrayOrColumn:
        """Return whether sets with the given sizes and intersection size meet the Jaccard threshold."""
        return 100 * intersection_size >= self.min_percent * (
            left_size + right_size - intersection_size
        )

    def shingle_sets(self, texts: list[bytes]) -> Ragged:
        """Return the sorted, distinct shingle hashes of each text."""
        sets = []
        for words in (text.lower().split() for text in texts):
            padding = [b""] * (self.shingle_words - len(words)) if words else []
            hashes = np.sort(hash_windows(words + padding, self.shingle_words))
            sets.append(hashes[is_run_start(hashes)])
        return Ragged.of(sets, np.uint64)

    def profile(self, counts: NgramCounts) -> pa.Table:
        """Compute each set's shared prefix shingles under every ordering, and its bucket assignments."""
        prefixes, buckets, shared_masks = [], [], []
        for doc_freqs, first_positions in zip(counts.holders, counts.origins):
            is_shared = doc_freqs > 1
            shared_masks.append(np.packbits(is_shared))
            min_overlap = -(-self.min_percent * len(doc_freqs) // 100)
            prefix_length = np.count_nonzero(is_shared) - min_overlap + 1
            if prefix_length <= 0:
                prefixes.append(first_positions[:0])
                buckets.append([])
                continue
            shared = first_positions[is_shared]
            frequency_prefix = shared[
                np.lexsort((shared, doc_freqs[is_shared]))[:prefix_length]
            ]
            random_prefixes = [
                np.sort(permute_hashes(shared, seed))[:prefix_length]
                for seed in range(1, self.orders)
            ]
            prefixes.append(np.concatenate([frequency_prefix, *random_prefixes]))
            buckets.append(self._buckets(frequency_prefix, len(doc_freqs)))
        return (
            pa.table(counts.labels)
            .append_column("n_shingles", pa.array(counts.holders.lengths))
            .append_column("prefixes", Ragged.of(prefixes, np.int64).pack())
            .append_column("buckets", pa.array(buckets, pa.list_(pa.int64())))
            .append_column("is_shared", Ragged.of(shared_masks, np.uint8).pack())
        )

    def keep_shared(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Replace each text with its shingles that may occur in other documents. Only these can be in an overlap."""
        for batch in split_batches_by_text_size(batches):
            sets_with_masks = zip(
                self.shingle_sets(batch["text"].to_pylist()),
                Ragged.unpack(batch["is_shared"], np.uint8),
            )
            shared = [
                shingles[np.flatnonzero(np.unpackbits(mask))]
                for shingles, mask in sets_with_masks
            ]
            yield batch.drop_columns(["is_shared", "text"]).append_column(
                "shared", Ragged.of(shared, np.uint64).pack()
            )

    def compare(self, tile: pa.Table) -> pa.Table:
        """Verify a tile's candidate pairs. Return each matched node's match count and local component ``anchor``."""
        nodes, sizes, copies, blocks = (
            tile[name].to_numpy() for name in ("node", "n_shingles", "copies", "block")
        )
        side_masks = [
            blocks == tile[name][0].as_py() for name in ("left_block", "right_block")
        ]
        left, right = self._candidates(tile, sizes, *side_masks)

        candidate_rows, (left_indices, right_indices) = _factorize_arrays(left, right)
        intersection_sizes = _compute_intersection_sizes(
            Ragged.unpack(tile["shared"].take(candidate_rows), np.uint64),
            left_indices,
            right_indices,
        )
        is_link = self.is_link(intersection_sizes, sizes[left], sizes[right])
        left, right = left[is_link], right[is_link]

        link_counts = np.zeros(len(nodes), np.int64)
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        anchors = nodes[find_local_components(left, right, len(nodes))]
        return pa.table(
            {"node": nodes, "anchor": anchors, "links": link_counts}
        ).filter(link_counts > 0)

    def _buckets(self, prefix: np.ndarray, size: int) -> list[int]:
        """Return a set's bucket ids, at the widths for its own size and for any larger set it could match."""
        min_bits, max_bits = (
            _BUCKET_BITS
            + _BUCKET_STEP_BITS
            * math.ceil((set_size >> _BUCKET_BITS).bit_length() / _BUCKET_STEP_BITS)
            for set_size in (size, 100 * size // self.min_percent)
        )
        widths = range(min_bits, max_bits + 1, _BUCKET_STEP_BITS)
        return [
            (range_index << bits) + bits
            for bits in widths
            for range_index in np.unique(prefix >> bits).tolist()
        ]

    def _candidates(
        self,
        tile: pa.Table,
        sizes: np.ndarray,
        is_left: np.ndarray,
        is_right: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs that pass the length filter and all prefix filters, and share no earlier bucket."""
        in_tile = np.outer(is_left, is_right)
        passes_length_filter = 100 * np.minimum.outer(
            sizes, sizes
        ) >= self.min_percent * np.maximum.outer(sizes, sizes)
        pairs = np.array(
            np.nonzero(np.triu((in_tile | in_tile.T) & passes_length_filter, 1))
        )

        concatenated = Ragged.unpack(tile["prefixes"], np.int64)
        prefixes = Ragged.of_lengths(
            concatenated.values,
            np.repeat(concatenated.lengths // self.orders, self.orders),
        )
        for order in range(self.orders):
            pairs = pairs[
                :,
                _compute_intersection_sizes(
                    prefixes.take(np.arange(order, len(prefixes), self.orders)), *pairs
                )
                > 0,
            ]

        bucket_lists = tile["buckets"].combine_chunks()
        buckets = Ragged.of_lengths(
            bucket_lists.flatten().to_numpy(), bucket_lists.value_lengths().to_numpy()
        )
        earlier_indices = np.flatnonzero(buckets.values < tile["bucket"][0].as_py())
        earlier_overlap = _compute_intersection_sizes(
            Ragged(
                buckets.values[earlier_indices],
                np.searchsorted(earlier_indices, buckets.offsets),
            ),
            *pairs,
        )
        return tuple(pairs[:, earlier_overlap == 0])


def _factorize_arrays(*arrays: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the distinct values across arrays of small integers, and each array as indices into those values."""
    is_present = np.bincount(np.concatenate(arrays)) > 0
    codes = np.cumsum(is_present) - 1
    return np.flatnonzero(is_present), [codes[array] for array in arrays]


def _compute_intersection_sizes(
    sets: Ragged, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of each given pair of sets by multiplying incidence matrices."""
    if not len(left):
        return np.zeros(0, np.int64)
    (rows, (row_indices,)), (columns, (column_indices,)) = _factorize_arrays(
        left
    ), _factorize_arrays(right)
    intersection_sizes = np.zeros((len(rows), len(columns)), np.int64)
    for incidence in _iter_incidence_chunks(sets):
        intersection_sizes += (incidence[rows] @ incidence[columns].T).astype(np.int64)
    return intersection_sizes[row_indices, column_indices]


def _iter_incidence_chunks(sets: Ragged) -> Iterator[np.ndarray]:
    """Yield column chunks of the incidence matrix: one row per set, one column per value occurring more than once."""
    order = np.argsort(sets.values)
    is_first = is_run_start(sets.values[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    rows = sets.row_numbers[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1
    for first_column in range(0, columns.max(initial=-1) + 1, _COLUMNS_AT_ONCE):
        start, end = np.searchsorted(
            columns, [first_column, first_column + _COLUMNS_AT_ONCE]
        )
        incidence = np.zeros(
            (len(sets), columns[end - 1] - first_column + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - first_column] = 1
        yield incidence
