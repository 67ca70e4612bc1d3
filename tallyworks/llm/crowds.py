"""Count edges in dense clusters of near-duplicate vectors without comparing every pair.

Vectors in an oversized cell are grouped into bounding balls: concentric rings around the centroid,
each with the radius of its farthest member. A ``body`` is a ball or a singleton vector outside any
ball, identified by its smallest node ID. By the triangle inequality, all pairs across two bodies
match if the centroid distance plus both radii is within the distance threshold, and none match if
the centroid distance minus both radii exceeds it. Only the remaining, ambiguous bodies need exact
comparison, once per vector pair.

Distances are Euclidean between unit vectors, so cosine ``c`` maps to distance ``sqrt(2 - 2c)``.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.texts import let
from tallyworks.llm.tiles import BUCKET_KEYS
from tallyworks.operators.frames import skew_join, stack
from tallyworks.sources.scratch import materialize

EDGE_SCHEMA = "node long, other long, partners long"

# Rings within the distance threshold. They stop outliers from inflating a tight cluster's radius.
_NUM_RINGS = 8

# Tolerance well above any rounding error. Bodies this close to a bound are compared pairwise.
_MARGIN = 1e-6


def assign_balls(
    nodes: DataFrame,
    home_cells: DataFrame,
    oversized_cells: DataFrame,
    max_distance: float,
) -> tuple[DataFrame, DataFrame]:
    """Return ``nodes`` with ``body`` and ``in_ball`` added, and a table with one row per ball.

    Each vector is assigned to its largest oversized home cell, so a few cells cover an entire
    cluster. Vectors beyond ``max_distance`` from the cell's centroid remain singletons.
    """
    largest_cell = F.max(F.struct("residents", *BUCKET_KEYS)).alias("cell")
    assignments = (
        skew_join(home_cells, oversized_cells, BUCKET_KEYS, "inner")
        .groupBy("node")
        .agg(largest_cell)
    )
    normalized = materialize(
        nodes.join(assignments, "node").select(
            "node", "copies", "cell", _normalize_embedding()
        )
    )

    coordinates = normalized.select("cell", F.posexplode("unit").alias("axis", "value"))
    means = coordinates.groupBy("cell", "axis").agg(
        F.avg("value").cast("float").alias("mean")
    )
    centroid = F.sort_array(F.collect_list(F.struct("axis", "mean")))["mean"]
    centroids = materialize(
        means.groupBy("cell").agg(centroid.cast("array<double>").alias("centre"))
    )

    distance = _euclidean_distance("unit", "centre").alias("away")
    distances = skew_join(normalized, centroids, ["cell"], "inner").select(
        "node", "copies", "cell", distance
    )
    ring = F.floor(F.col("away") * _NUM_RINGS / max(max_distance, _MARGIN))
    ring_members = (
        materialize(distances)
        .withColumn("ring", ring)
        .filter(F.col("ring") < _NUM_RINGS)
    )
    ring_stats = ring_members.groupBy("cell", "ring").agg(
        F.min("node").alias("body"),
        F.max("away").alias("radius"),
        F.count("*").alias("size"),
        F.sum("copies").alias("weight"),
    )
    balls = materialize(ring_stats.join(centroids, "cell"))

    ball_members = skew_join(ring_members, balls, ["cell", "ring"], "inner").select(
        "node", "body"
    )
    membership_columns = {
        "in_ball": F.isnotnull("body"),
        "body": F.coalesce("body", "node"),
    }
    vectors = materialize(
        nodes.join(ball_members, "node", "left").withColumns(membership_columns)
    )
    return vectors, balls.drop("cell", "ring")


def find_ball_edges(
    vectors: DataFrame,
    balls: DataFrame,
    cell_members: DataFrame,
    max_distance: float,
    compare_tile: Callable[[pa.Table], pa.Table],
    block_size: int,
) -> DataFrame:
    """Return the edges with at least one endpoint in a ball, as ``EDGE_SCHEMA`` rows.

    ``cell_members`` lists the cells each ``body`` probes. ``compare_tile`` receives tiles of about
    ``block_size`` vectors from one ``ball``, flagged ``is_host``, plus as many candidate matches.
    """
    singletons = vectors.filter("NOT in_ball").select(
        "body",
        F.lit(0.0).alias("radius"),
        F.lit(1).alias("size"),
        F.col("copies").alias("weight"),
        F.col("embedding").cast("array<double>"),
    )
    ball_lookup = balls.select(F.col("body").alias("ball"), F.struct("*").alias("host"))
    candidates = skew_join(
        _find_candidate_pairs(cell_members),
        stack([balls, singletons]),
        ["body"],
        "inner",
    )
    joined = skew_join(candidates, ball_lookup, ["ball"], "inner")
    pairs = materialize(
        joined.select(
            "body",
            "ball",
            "size",
            "weight",
            F.col("host.size").alias("ball_size"),
            F.col("host.weight").alias("ball_weight"),
            _euclidean_distance(
                F.coalesce("centre", _normalize_embedding()), "host.centre"
            ).alias("gap"),
            (F.col("radius") + F.col("host.radius") + _MARGIN).alias("slack"),
        )
    )
    is_guaranteed = F.col("gap") + F.col("slack") <= max_distance
    ambiguous_pairs = pairs.filter(
        ~is_guaranteed & (F.col("gap") - F.col("slack") <= max_distance)
    )
    tiles = _build_tiles(vectors, ambiguous_pairs, block_size).groupBy(
        "ball", "host_block", "guest_block"
    )
    guaranteed_edges = _aggregate_guaranteed_edges(vectors, pairs.filter(is_guaranteed))
    return guaranteed_edges.unionByName(tiles.applyInArrow(compare_tile, EDGE_SCHEMA))


def _find_candidate_pairs(cell_members: DataFrame) -> DataFrame:
    """Return the (``body``, ``ball``) pairs that share a home cell of either side.

    A pair of two balls is returned only once.
    """
    probes = cell_members.groupBy(*BUCKET_KEYS, "body", "in_ball").agg(
        F.max("is_home").alias("is_home")
    )
    ball_probes = probes.filter("in_ball").select(
        *BUCKET_KEYS,
        F.col("body").alias("ball"),
        F.col("is_home").alias("is_ball_home"),
    )
    return (
        skew_join(probes, ball_probes, BUCKET_KEYS, "inner")
        .filter("(is_home OR is_ball_home) AND (NOT in_ball OR body <= ball)")
        .select("body", "ball")
        .distinct()
    )


def _aggregate_guaranteed_edges(
    vectors: DataFrame, guaranteed_pairs: DataFrame
) -> DataFrame:
    """Build edges for guaranteed matches, counting partners from the matching bodies' weights."""
    is_self_pair = (F.col("body") == F.col("ball")).alias("is_own")
    weights = guaranteed_pairs.select(
        "body", F.col("ball_weight").alias("gain"), is_self_pair
    ).union(
        guaranteed_pairs.filter(~is_self_pair).select("ball", "weight", is_self_pair)
    )
    totals = weights.groupBy("body").agg(
        F.sum("gain").alias("gain"), F.max("is_own").alias("own")
    )
    partner_count = F.col("gain") - F.when(F.col("own"), F.col("copies")).otherwise(0)
    star_edges = skew_join(vectors, totals, ["body"], "inner").select(
        "node", "body", partner_count
    )
    return star_edges.union(guaranteed_pairs.select("body", "ball", F.lit(0))).toDF(
        "node", "other", "partners"
    )


def _build_tiles(
    vectors: DataFrame, ambiguous_pairs: DataFrame, block_size: int
) -> DataFrame:
    """Pair each block of a ball's vectors (host) with each block of its candidates (guest)."""
    block_counts = ambiguous_pairs.groupBy("ball").agg(
        F.ceil(F.max("ball_size") / block_size).alias("host_blocks"),
        F.ceil(F.sum("size") / block_size).alias("guest_blocks"),
    )

    def replicate_blocks(bodies: DataFrame, side: str, other_side: str) -> DataFrame:
        block = F.pmod(F.xxhash64("node"), F.col(f"{side}_blocks"))
        other_block = F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1))
        return skew_join(vectors, bodies, ["body"], "inner").select(
            *vectors.columns,
            "ball",
            F.lit(side == "host").alias("is_host"),
            block.alias(f"{side}_block"),
            other_block.alias(f"{other_side}_block"),
        )

    balls = block_counts.withColumn("body", F.col("ball"))
    candidates = skew_join(
        ambiguous_pairs.select("body", "ball"), block_counts, ["ball"], "inner"
    )
    return replicate_blocks(balls, "host", "guest").unionByName(
        replicate_blocks(candidates, "guest", "host")
    )


def _normalize_embedding() -> Column:
    """L2-normalize ``embedding``, first dividing by its max absolute value to avoid overflow."""

    def divide(vector: Column, scalar: Column) -> Column:
        return let(scalar, lambda divisor: F.transform(vector, lambda x: x / divisor))

    vector = F.col("embedding").cast("array<double>")
    scaled = divide(vector, F.array_max(F.transform(vector, lambda x: F.abs(x))))
    return let(scaled, lambda v: divide(v, _l2_norm(v))).alias("unit")


def _euclidean_distance(first: Column | str, second: Column | str) -> Column:
    return _l2_norm(F.zip_with(first, second, lambda x, y: x - y))


def _l2_norm(vector: Column) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))
