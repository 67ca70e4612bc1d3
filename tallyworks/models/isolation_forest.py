"""Isolation forest (Liu, Ting and Zhou, ICDM 2008), which MLlib does not provide.

Random splits isolate outliers in fewer steps than normal rows. Spark draws a small sample for each
tree from the full table, builds the trees in parallel tasks, and scores rows without a shuffle.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.concurrency import register_pickle_by_value
from tallyworks.models.packed_forest import TREE_SCHEMA, PackedForest, Tree

# Hyperparameters.
NUM_TREES = 350
SAMPLE_ROWS = 256
SEED = 42

# Oversample each tree's rows by this factor, making an undersized sample a seven-sigma event.
_OVERSAMPLING_FACTOR = 1.6

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class IsolationForest:
    """An isolation forest fitted on ``columns``. Leaf values are path lengths."""

    columns: tuple[str, ...]
    sample_rows: int
    trees: PackedForest

    @classmethod
    def fit(
        cls, df: DataFrame, key: str, columns: Sequence[str], seed: int = SEED
    ) -> "IsolationForest":
        """Fit on a materialized DataFrame. Sampling hashes ``key`` and ignores partitioning."""
        row_count = df.count()
        sample_size = min(SAMPLE_ROWS, row_count)

        def fit_tree(group: pa.Table) -> pa.Table:
            tree_id = group["tree"][0].as_py()
            sorted_group = group.sort_by([("draw", "ascending"), ("hash", "ascending")])
            sample = sorted_group["point"].to_numpy()[:sample_size]
            tree = _build_tree(np.stack(sample), np.random.default_rng([seed, tree_id]))
            arrays = {name: [values] for name, values in vars(tree).items()}
            return pa.table({"tree": group["tree"][:1], **arrays})

        num_partitions = min(NUM_TREES, df.sparkSession.sparkContext.defaultParallelism)
        candidates = _oversample_per_tree(
            df.select(key, _build_feature_vector(columns).alias("point")),
            key,
            row_count,
            seed,
        )
        trees = (
            candidates.repartition(num_partitions, "tree")
            .groupBy("tree")
            .applyInArrow(fit_tree, TREE_SCHEMA)
        )
        return cls(tuple(columns), sample_size, PackedForest.from_table(trees))

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add an anomaly score between 0 and 1, where higher is more anomalous."""
        if self.sample_rows < 2:
            return df.withColumn(output_col, F.lit(0.5))
        path_length = self.trees.mean_value(
            df.sparkSession, _build_feature_vector(self.columns)
        )
        return df.withColumn(
            output_col,
            F.pow(2.0, -path_length / _expected_path_length(self.sample_rows)),
        )


def _build_feature_vector(columns: Sequence[str]) -> Column:
    return F.array(*[F.coalesce(column, F.lit(0.0)) for column in columns])


def _oversample_per_tree(
    df: DataFrame, key: str, row_count: int, seed: int
) -> DataFrame:
    """Oversample random rows for each ``tree``, with ``draw`` and ``hash`` as sort keys.

    Rows are hashed into ``row_count`` buckets. Each tree selects buckets using its own random
    start and stride; the stride is coprime with the bucket count, so no bucket repeats. The table
    of draws is bounded regardless of input size, so it is safe to broadcast.
    """
    num_buckets = max(row_count, 1)
    num_draws = min(num_buckets, math.ceil(_OVERSAMPLING_FACTOR * SAMPLE_ROWS))
    start, stride = np.random.default_rng([seed, NUM_TREES]).integers(
        num_buckets, size=(2, NUM_TREES)
    )
    while (not_coprime := np.gcd(stride, num_buckets) > 1).any():
        stride += not_coprime
    sampling_params = pa.table(
        {"tree": np.arange(NUM_TREES, dtype=np.int32), "start": start, "stride": stride}
    )
    draws = (
        df.sparkSession.createDataFrame(sampling_params)
        .withColumn("draw", F.explode(F.sequence(F.lit(0), F.lit(num_draws - 1))))
        .selectExpr("tree", "draw", f"(start + draw * stride) % {num_buckets} AS slot")
    )
    hashed = df.withColumn("hash", F.xxhash64(F.lit(seed), key)).drop(key)
    return hashed.withColumn("slot", F.pmod("hash", F.lit(num_buckets))).join(
        F.broadcast(draws), "slot"
    )


def _expected_path_length(row_count: int) -> float:
    """Return the mean number of random splits needed to isolate one of ``row_count`` rows."""
    if row_count <= 2:
        return float(row_count == 2)
    return 2 * (math.log(row_count - 1) + np.euler_gamma - (row_count - 1) / row_count)


def _build_tree(points: np.ndarray, rng: np.random.Generator) -> Tree:
    height = (len(points) - 1).bit_length()
    tree, stack = Tree(height), [(1, 0, points)]
    while stack:
        node, depth, subset = stack.pop()
        low, high = subset.min(axis=0), subset.max(axis=0)
        splittable_features = np.flatnonzero(low < high)
        if depth == height or not len(splittable_features):
            tree.end(node, depth + _expected_path_length(len(subset)))
            continue
        feature = splittable_features[rng.integers(len(splittable_features))]
        threshold = min(
            rng.uniform(low[feature], high[feature]),
            math.nextafter(high[feature], -math.inf),
        )
        tree.split(node, feature, threshold)
        goes_right = subset[:, feature] > threshold
        stack += [
            (2 * node, depth + 1, subset[~goes_right]),
            (2 * node + 1, depth + 1, subset[goes_right]),
        ]
    return tree
