"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.texts import Columns, map_partitions
from tallyworks.operators.frames import skew_join
from tallyworks.sources.scratch import materialize

# Number of edges a task contracts at once. Later iterations merge components that span chunks.
MAX_LOCAL_EDGES = 1_000_000


def compute_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set linking each node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    leaves = np.flatnonzero(parent != np.arange(len(nodes)))
    return nodes[leaves], nodes[parent[leaves]]


def connected_components(
    edges: DataFrame, links_at_once: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has the long columns ``node`` and ``other``. Each iteration contracts edges within
    tasks, then across tasks with large-star and small-star steps (Kiveris et al., 2014), so even
    long chains converge quickly. The steps use aggregations and skew joins to handle high-degree
    nodes. Each iteration is materialized to shared storage so that it survives executor loss.
    """

    def contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = [np.zeros((2, 0), np.int64)]
        num_edges = 0
        for batch in batches:
            buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
            num_edges += len(batch)
            if num_edges >= links_at_once:
                yield compute_star_edges(*np.hstack(buffer))
                buffer, num_edges = buffer[:1], 0
        yield compute_star_edges(*np.hstack(buffer))

    edges = _orient_edges(edges)
    while True:
        rebalanced = edges.hint("rebalance", "node")
        edges = materialize(
            map_partitions(rebalanced, contract_partition, "node long, other long")
        )
        if _has_converged(edges):
            return edges.groupBy("node").agg(F.min("other").alias("root"))
        edges = _small_star(_large_star(edges))


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each node's ``root`` and ``component_id``, the minimum ``first_id`` in its component."""
    # Use sort-merge joins: both lookups grow with the node count, and broadcasting them would
    # take many times their on-disk size.
    roots = nodes.join(connected_components(edges).hint("merge"), "node", "left")
    nodes_with_root = materialize(roots.withColumn("root", F.coalesce("root", "node")))
    labels = nodes_with_root.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return skew_join(nodes_with_root, labels.hint("merge"), ["root"], "left")


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = ("node", "other")
    non_loops = edges.filter(F.col("node") != F.col("other"))
    return non_loops.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("other")
    )


def _find_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("parent"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's parent, if it has one."""
    joined = skew_join(
        edges,
        _find_parents(edges).withColumnRenamed("node", "other"),
        ["other"],
        "left",
    )
    return joined.select(
        "node", F.coalesce("parent", "other").alias("other")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    node = F.when(F.col("other") == F.col("parent"), F.col("node")).otherwise(
        F.col("other")
    )
    joined = skew_join(edges, _find_parents(edges), ["node"], "left")
    return joined.select(node.alias("node"), F.col("parent").alias("other"))


def _has_converged(edges: DataFrame) -> bool:
    """Check that every node has a single root, treating each smaller endpoint as its own root."""
    assignments = edges.unionByName(edges.select(F.col("other").alias("node"), "other"))
    conflict_flags = assignments.groupBy("node").agg(
        (F.min("other") != F.max("other")).alias("disputed")
    )
    return not conflict_flags.agg(F.count_if("disputed")).first()[0]
