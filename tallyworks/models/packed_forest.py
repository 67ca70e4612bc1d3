"""Array-backed isolation trees with vectorised evaluation on Arrow batches.

An isolation tree has only a few dozen splits, so evaluating every split on a whole batch as a
small-integer comparison is cheaper than traversing the tree row by row.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.concurrency import register_pickle_by_value

TREE_SCHEMA = (
    "tree int, feature array<int>, threshold array<double>, value array<double>"
)

_NO_SPLIT = -1

register_pickle_by_value(__name__)


class Tree:
    """A tree in full binary heap layout: the root is node 1; node ``i`` has children 2i and 2i + 1.

    Rows above a node's threshold go right. Nodes that do not split have an infinite threshold, so
    rows in a shallow leaf keep going left until the last level, where leaf values are stored.
    """

    def __init__(self, height: int):
        self.feature = np.zeros(1 << height, np.int32)
        self.threshold = np.full(1 << height, np.inf)
        self.value = np.zeros(1 << height)

    def split(self, node: int, feature: int, threshold: float) -> None:
        self.feature[node], self.threshold[node] = feature, threshold

    def end(self, node: int, value: float) -> None:
        num_leaves = len(self.value)
        self.value[
            (node << (num_leaves.bit_length() - node.bit_length())) - num_leaves
        ] = value


@dataclass(frozen=True)
class PackedForest:
    """Trees of equal height, stored as arrays with one row per tree.

    The forest takes 20 bytes per last-level node per tree, regardless of the training data size,
    so it is safe to collect and broadcast.
    """

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    @classmethod
    def from_table(cls, trees: DataFrame) -> "PackedForest":
        """Collect a DataFrame with ``TREE_SCHEMA`` into a packed forest."""
        table = trees.toArrow().sort_by("tree").drop_columns("tree")
        return cls(*(np.array(list(column.to_numpy())) for column in table.columns))

    def mean_value(self, spark: SparkSession, features: Column) -> Column:
        """Return the mean leaf value across all trees for an ``array<double>`` feature column."""
        is_split = np.isfinite(self.threshold)
        bin_edges = {}
        rank = np.full(self.threshold.shape, _NO_SPLIT)
        for feature_idx in np.unique(self.feature[is_split]).tolist():
            mask = is_split & (self.feature == feature_idx)
            bin_edges[feature_idx], rank[mask] = np.unique(
                self.threshold[mask], return_inverse=True
            )
        trees = list(zip(self.feature.tolist(), rank.tolist(), self.value))
        broadcast_model = spark.sparkContext.broadcast((bin_edges, trees))

        @F.arrow_udf("double")
        def mean_leaf_value(batch: pa.Array) -> pa.Array:
            points = batch.flatten().to_numpy().reshape(len(batch), -1)
            return pa.array(_predict_mean(points, *broadcast_model.value))

        return mean_leaf_value(features)


def _predict_mean(
    points: np.ndarray, bin_edges: dict[int, np.ndarray], trees: list[tuple]
) -> np.ndarray:
    binned_features = {}
    for feature_idx, thresholds in bin_edges.items():
        values = points[:, feature_idx]
        bins = np.where(np.isnan(values), 0, thresholds.searchsorted(values))
        binned_features[feature_idx] = bins.astype(np.min_scalar_type(len(thresholds)))
    total = np.zeros(len(points))
    for feature, rank, value in trees:
        leaf_indices = np.arange(len(value), dtype=np.min_scalar_type(len(value) - 1))
        total += value.take(
            _find_leaf_indices(binned_features, feature, rank, 1, leaf_indices)
        )
    return total / len(trees)


def _find_leaf_indices(
    binned_features: dict[int, np.ndarray],
    feature: list,
    rank: list,
    node: int,
    leaf_indices: np.ndarray,
) -> np.ndarray:
    """Return which of ``leaf_indices`` each row reaches in the subtree rooted at ``node``.

    For each feature, ``binned_features`` counts the thresholds below a row's value, and ``rank``
    counts those below a node's threshold. Leaves in the right subtree have higher indices, so an
    element-wise maximum selects the branch.
    """
    if len(leaf_indices) == 1 or rank[node] == _NO_SPLIT:
        return leaf_indices[0]
    mid = len(leaf_indices) // 2
    left = _find_leaf_indices(
        binned_features, feature, rank, 2 * node, leaf_indices[:mid]
    )
    right = _find_leaf_indices(
        binned_features, feature, rank, 2 * node + 1, leaf_indices[mid:]
    )
    goes_right = (binned_features[feature[node]] > rank[node]).view(np.uint8)
    if left.ndim == 0:
        return goes_right * (right - left) + left
    return np.maximum(left, goes_right * right)
