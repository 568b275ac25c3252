"""Connected components of records linked by shared keys.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Alternating large-star and
small-star steps flatten paths of any length in O(log^2 n) iterations. Between iterations, each task also flattens
the edges in its own partition, which resolves the many short paths early.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.operators.rows import select_with_computed
from orderflow.operators.skew import skew_join
from orderflow.storage import materialize
from orderflow.tasks import iter_chunks, register_pickle_by_value

register_pickle_by_value(__name__)

_EDGE_SCHEMA = "node bigint, parent bigint"
_EDGES_PER_CHUNK = 2_000_000


def find_connected_components(
    memberships: DataFrame, member: str, key: str, group: str
) -> DataFrame:
    """Assign a component ID to members that are linked by a shared ``key``, directly or transitively.

    Returns ``member`` and ``group``, the smallest member of its component. Isolated members are omitted.
    Each member is linked only to its key's smallest member, so a key with n members needs O(n) edges, not O(n^2).
    """
    nodes = select_with_computed(memberships, key, node=F.col(member))
    key_bounds = nodes.groupBy(key).agg(
        F.min("node").alias("parent"), F.max("node").alias("greatest")
    )
    linked_nodes = skew_join(nodes, key_bounds.filter("parent < greatest"), key)
    edges = _flatten_partitions(
        linked_nodes.filter("node > parent").select("node", "parent")
    )
    while not _is_flat(edges):
        edges = _flatten_partitions(_small_star(_large_star(edges)))
    roots = edges.select("parent").distinct().withColumn("node", F.col("parent"))
    return edges.unionByName(roots).toDF(member, group)


def find_local_components(
    src: np.ndarray, dst: np.ndarray, node_count: int
) -> np.ndarray:
    """Return the smallest connected node for each node from 0 to ``node_count - 1``, given an in-memory edge list."""
    root = np.arange(node_count)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to its smallest neighbor. Every edge points to the smaller node."""
    min_neighbors = (
        edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    joined = skew_join(edges, min_neighbors, "parent", "left")
    return select_with_computed(
        joined, "node", parent=F.coalesce("grandparent", "parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    min_neighbors = edges.groupBy("node").agg(F.min("parent").alias("least"))
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return select_with_computed(
        skew_join(edges, min_neighbors, "node"), node=child, parent=F.col("least")
    )


def _is_flat(edges: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.bool_or("is_child").alias("is_child"), F.count("*").alias("edges")
    )
    return degrees.filter("is_child AND edges > 1").isEmpty()


def _flatten_partitions(edges: DataFrame) -> DataFrame:
    return materialize(edges.distinct().mapInArrow(_flatten_batches, _EDGE_SCHEMA))


def _flatten_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Point each node to the smallest node it is connected to within each bounded-size chunk of edges."""
    for chunk in iter_chunks(batches, _EDGES_PER_CHUNK):
        endpoints = np.concatenate(
            [chunk["node"].to_numpy(), chunk["parent"].to_numpy()]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        root = find_local_components(*np.split(node_indices, 2), len(nodes))
        is_child = nodes != nodes[root]
        yield pa.record_batch(
            {"node": nodes[is_child], "parent": nodes[root][is_child]}
        )
