"""Near-duplicate embedding detection using E8 lattice hashing and cosine verification.

Only IDs are shuffled until a cell is known to contain at least two vectors. Each task counts its
edges and contracts them while preserving connectivity, so the pairs in a large cluster are never
materialized as rows. Vectors in oversized cells are grouped into balls to count edges in bulk.
"""

import math
from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.components import label_components, compute_star_edges
from tallyworks.llm.crowds import EDGE_SCHEMA, find_ball_edges, assign_balls
from tallyworks.llm.lattice import LatticeHash
from tallyworks.llm.texts import Columns, map_partitions
from tallyworks.llm.tiles import (
    BLOCK_SIZE,
    BUCKET_KEYS,
    Pairs,
    find_close_pairs,
    compare_in_tiles,
)
from tallyworks.operators.frames import skew_join, repartition_evenly
from tallyworks.sources.scratch import materialize

_VECTORS_AT_ONCE = 2048


def find_near_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    index: LatticeHash = LatticeHash(),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row's ``embedding``.

    Every match has a double-precision cosine similarity of at least ``min_cosine``. The default
    index has over 99.9% recall at that threshold, and higher recall for more similar pairs.
    ``component_id`` is the smallest ID in the connected component, and rows with that ID are kept.
    Tasks compare blocks of about ``block_size`` vectors. A cell is oversized if it is the home
    (primary) cell of more than ``block_size`` vectors.

    Null, zero and empty vectors, and those with null or non-finite elements, match nothing.
    Vectors of different dimensions never match each other. Each row counts as a separate vector,
    so duplicate rows match. Rows with a null ID can match but are never kept.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("A cosine lies between -1 and 1.")
    vectors = embeddings.select(F.col("vec_id").cast("long"), "embedding")
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    is_valid = F.coalesce(
        is_finite & F.exists("embedding", lambda x: x != 0), F.lit(False)
    )

    # Collapse exact duplicates into one node. Materializing keeps the generated node IDs stable.
    grouped = vectors.filter(is_valid).groupBy("embedding")
    deduplicated = grouped.agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    nodes = materialize(
        deduplicated.withColumn("node", F.monotonically_increasing_id())
    )

    edges = materialize(_find_edges(nodes, min_cosine, index, block_size))
    labels = label_components(nodes.select("node", "first_id"), edges)
    partner_counts = edges.groupBy("node").agg(F.sum("partners").alias("partners"))
    n_links = F.coalesce("partners", F.lit(0)) + F.col("copies") - 1
    results = (
        nodes.join(labels, "node")
        .join(partner_counts, "node", "left")
        .select("embedding", n_links.alias("n_links"), "component_id")
    )
    component_id = F.coalesce("component_id", "vec_id")
    return skew_join(vectors, results, ["embedding"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )


def _find_edges(
    nodes: DataFrame, min_cosine: float, index: LatticeHash, block_size: int
) -> DataFrame:
    """Return edges (``node``, ``other``) within components, with partial ``partners`` counts."""
    vectors = nodes.select("node", "copies", "embedding")
    singletons = vectors.withColumns({"body": F.col("node"), "in_ball": F.lit(False)})
    home_probes = _find_probed_cells(singletons, min_cosine, replace(index, probes=1))
    home_cells = materialize(
        home_probes.select(F.col("body").alias("node"), *BUCKET_KEYS)
    )
    cell_counts = materialize(
        home_cells.groupBy(*BUCKET_KEYS).agg(F.count("*").alias("residents"))
    )

    oversized_cells = cell_counts.filter(F.col("residents") > block_size)
    max_distance = math.sqrt(2 - 2 * min_cosine)
    bodies, balls = (
        (singletons, None)
        if oversized_cells.isEmpty()
        else assign_balls(vectors, home_cells, oversized_cells, max_distance)
    )
    probes = _find_probed_cells(bodies, min_cosine, index)
    cell_members = materialize(skew_join(probes, cell_counts, BUCKET_KEYS, "left_semi"))

    singleton_probes = cell_members.filter("NOT in_ball").select(
        F.col("body").alias("node"), *BUCKET_KEYS, "is_home"
    )
    cell_stats = singleton_probes.groupBy(*BUCKET_KEYS).agg(
        F.count("*").alias("size"), F.max("is_home").alias("home")
    )
    candidate_cells = cell_stats.filter("home AND size > 1")
    verify = partial(_verify, min_cosine=min_cosine, index=index)
    edges = compare_in_tiles(
        singleton_probes, candidate_cells, verify, EDGE_SCHEMA, block_size, vectors
    )
    if balls is None:
        return edges

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _verify_guests(tile, min_cosine)

    return edges.unionByName(
        find_ball_edges(
            bodies, balls, cell_members, max_distance, compare_tile, block_size
        )
    )


def _find_probed_cells(
    vectors: DataFrame, min_cosine: float, index: LatticeHash
) -> DataFrame:
    """Return the cells probed by each vector, keyed by its ``body``."""
    probe = partial(_probe_cells, min_cosine=min_cosine, index=index)
    schema = "body long, in_ball boolean, table int, bucket long, is_home boolean"
    return map_partitions(
        repartition_evenly(vectors.select("body", "in_ball", "embedding")),
        probe,
        schema,
    )


def _group_by_dimension(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield rows grouped by embedding dimension, with vectors rescaled for numerical stability.

    Scaling by a power of two leaves the cosine similarity exactly unchanged.
    """
    dimensions = batch["embedding"].value_lengths().to_numpy()
    for dimension in np.unique(dimensions):
        rows = batch.filter(dimensions == dimension)
        vectors = (
            rows["embedding"].flatten().to_numpy().astype(float).reshape(-1, dimension)
        )
        yield rows, np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )


def _probe_cells(
    batches: Iterator[pa.RecordBatch], min_cosine: float, index: LatticeHash
) -> Iterator[Columns]:
    chunk_size = _VECTORS_AT_ONCE
    for chunk in (
        batch[i : i + chunk_size]
        for batch in batches
        for i in range(0, len(batch), chunk_size)
    ):
        for rows, vectors in _group_by_dimension(chunk):
            unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            body_columns = [
                rows[name].to_numpy(zero_copy_only=False)
                for name in ("body", "in_ball")
            ]
            for table in range(index.tables):
                cells = index.cells(unit_vectors, table, min_cosine)
                repeated_columns = [
                    np.repeat(column, cells.shape[1]) for column in body_columns
                ]
                is_home = np.arange(cells.size) % cells.shape[1] == 0
                yield [
                    *repeated_columns,
                    np.full(cells.size, table),
                    cells.ravel(),
                    is_home,
                ]


def _verify(
    batch: pa.RecordBatch, min_cosine: float, index: LatticeHash
) -> Iterator[Columns]:
    for rows, vectors in _group_by_dimension(batch):
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        for pairs in find_close_pairs(
            rows, partial(_meets_cosine_threshold, vectors, norms, min_cosine)
        ):
            yield _pairs_to_edges(
                rows,
                *_deduplicate_pairs(pairs, rows, vectors / norms, min_cosine, index)
            )


def _verify_guests(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return edges between a ball's block and a candidate block, possibly from the same ball."""
    [(rows, vectors)] = _group_by_dimension(
        pa.concat_batches(tile.sort_by("is_host").to_batches())
    )
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    num_candidates = rows["is_host"].false_count
    is_match = _meets_cosine_threshold(
        vectors, norms, min_cosine, slice(num_candidates), slice(num_candidates, None)
    )
    nodes, bodies, balls = (rows[name].to_numpy() for name in ("node", "body", "ball"))
    # Pairs within the same ball appear in both orders, so keep only one.
    is_match &= (bodies != balls)[:num_candidates, None] | (
        nodes[:num_candidates, None] < nodes[num_candidates:]
    )
    first, second = is_match.nonzero()
    return pa.table(
        _pairs_to_edges(rows, first, second + num_candidates),
        ["node", "other", "partners"],
    )


def _pairs_to_edges(
    rows: pa.RecordBatch, first: np.ndarray, second: np.ndarray
) -> Columns:
    """Contract row pairs into ``EDGE_SCHEMA`` columns, with one edge per matched row."""
    nodes = rows["node"].to_numpy()
    copies = rows["copies"].to_numpy()
    partner_counts = np.bincount(
        np.append(first, second), copies[np.append(second, first)]
    )
    root_nodes = nodes.copy()
    leaves, roots = compute_star_edges(first, second)
    root_nodes[leaves] = nodes[roots]
    matched = np.flatnonzero(partner_counts)
    return [
        nodes[matched],
        root_nodes[matched],
        partner_counts[matched].astype(np.int64),
    ]


def _meets_cosine_threshold(
    vectors: np.ndarray, norms: np.ndarray, min_cosine: float, left: slice, right: slice
) -> np.ndarray:
    return (
        vectors[left] @ vectors[right].T / (norms[left] * norms[right].T) >= min_cosine
    )


def _deduplicate_pairs(
    pairs: Pairs,
    rows: pa.RecordBatch,
    unit_vectors: np.ndarray,
    min_cosine: float,
    index: LatticeHash,
) -> Pairs:
    """Keep only pairs whose first collision is in their tile's cell, so each edge counts once.

    Two vectors collide when one probes the other's home cell. Cells are ordered by hash table,
    then by bucket ID. Earlier collisions are recomputed from the vectors, avoiding a shuffle.
    """
    tables, buckets = (rows[name].to_numpy() for name in BUCKET_KEYS)
    is_home = rows["is_home"].to_numpy(zero_copy_only=False)
    first, second = (
        side[is_home[pairs.first] | is_home[pairs.second]] for side in pairs
    )
    unique_pairs = [(first[:0], second[:0])]
    for table in range(index.tables):
        if not len(first):
            break
        is_pending = np.zeros(len(unit_vectors), bool)
        is_pending[first] = is_pending[second] = True
        cells = index.cells(unit_vectors[is_pending], table, min_cosine)
        positions = np.cumsum(is_pending) - 1
        is_tile_table = tables[first] == table
        is_duplicate = np.zeros(len(first), bool)
        for target, query in ((first, second), (second, first)):
            home_cells = cells[positions[target], 0]
            collides = (cells[positions[query]] == home_cells[:, None]).any(axis=1)
            is_duplicate |= collides & (~is_tile_table | (home_cells < buckets[first]))
        unique_pairs.append(
            (
                first[is_tile_table & ~is_duplicate],
                second[is_tile_table & ~is_duplicate],
            )
        )
        first = first[~is_tile_table & ~is_duplicate]
        second = second[~is_tile_table & ~is_duplicate]
    return Pairs(*map(np.concatenate, zip(*unique_pairs)))
