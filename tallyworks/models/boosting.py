"""Gradient-boosted trees with Huber loss (Friedman, Annals of Statistics, 2001), one model per row.

We need a separate model for each of many short series, but MLlib fits one model per cluster job
and has no Huber loss. Instead, Spark distributes the series and each task fits its partition in
NumPy. Fitted models are stored in a struct column and evaluated with native Spark expressions.

Trees use a full binary heap layout: node ``i`` has children ``2i`` and ``2i + 1``. A node that
does not split has an infinite threshold, so its rows go left.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.concurrency import register_pickle_by_value

# Hyperparameters. Training is deterministic, so no seed is needed.
TREES = 250
LEARNING_RATE = 0.03
DEPTH = 3
HUBER_QUANTILE = 0.9

_LEAVES = 1 << DEPTH
_MODEL_TYPE = "struct<start double, feature array<tinyint>, threshold array<double>, step array<double>>"
# Series per vectorised batch: enough to amortise NumPy call overhead, few enough to fit in cache.
_SERIES_AT_ONCE = 32
# Gradients are scaled to at most 1, so any gain below this is floating-point noise.
_NO_GAIN = 1e-20

register_pickle_by_value(__name__)


def fit_per_series(
    series: DataFrame, features: Column, targets: Column, output_col: str
) -> DataFrame:
    """Add a column of models, each fitted on its row's feature matrix and target array."""

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _SERIES_AT_ONCE):
                chunk = batch.slice(offset, _SERIES_AT_ONCE)
                base_score, *tree_arrays = _fit(
                    *_pad_training_data(
                        chunk["_x"].to_pylist(), chunk["_y"].to_pylist()
                    )
                )
                fields = [
                    pa.array(list(array.reshape(len(chunk), -1)))
                    for array in tree_arrays
                ]
                model = pa.StructArray.from_arrays(
                    [pa.array(base_score), *fields],
                    ["start", "feature", "threshold", "step"],
                )
                yield chunk.drop_columns(["_x", "_y"]).append_column(output_col, model)

    output_schema = series.withColumn(output_col, F.lit(None).cast(_MODEL_TYPE)).schema
    return series.withColumns({"_x": features, "_y": targets}).mapInArrow(
        fit_batches, output_schema
    )


def predict(model: Column, features: Column) -> Column:
    """Return the model's prediction for one feature vector."""

    def traverse(x: Column, offset: Column, node: int) -> Column:
        if node >= _LEAVES:
            return model["step"][offset + (node - _LEAVES)]
        goes_right = (
            x[model["feature"][offset + node]] > model["threshold"][offset + node]
        )
        return F.when(goes_right, traverse(x, offset, 2 * node + 1)).otherwise(
            traverse(x, offset, 2 * node)
        )

    def sum_trees(x: Column) -> Column:
        tree_offsets = F.sequence(
            F.lit(0), F.lit((TREES - 1) * _LEAVES), F.lit(_LEAVES)
        )
        return F.aggregate(
            tree_offsets,
            model["start"],
            lambda acc, offset: acc + traverse(x, offset, 1),
        )

    # Bind the features to a lambda variable so they are evaluated once, not at every tree node.
    return F.transform(F.array(features), sum_trees)[0]


def _pad_training_data(
    features: list, targets: list
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return padded features (series, feature, row), targets (series, row) and a validity mask."""
    max_rows = max(map(len, targets))
    x = np.full((len(targets), len(features[0][0]), max_rows), np.inf)
    y = np.zeros((len(targets), max_rows))
    for index, (series_features, series_targets) in enumerate(zip(features, targets)):
        x[index, :, : len(series_targets)] = np.transpose(series_features)
        y[index, : len(series_targets)] = series_targets
    return x, y, np.isfinite(x[:, 0])


def _fit(
    x: np.ndarray, y: np.ndarray, valid_mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Fit all series as one vectorised batch. Padding stays in unused node 0 and has no effect."""
    shape = (len(y), TREES, _LEAVES)
    feature = np.zeros(shape, np.int8)
    threshold = np.full(shape, np.inf)
    step = np.zeros(shape)
    series_idx = np.arange(len(y))[:, None]
    sorted_x = np.sort(x, axis=-1)
    sorted_rows = (
        np.argsort(x, axis=-1, kind="stable") + series_idx[..., None] * y.shape[1]
    )

    # Every tree starts with all rows in the root, so compute that ordering only once.
    root_ordering = _line_up(sorted_x, sorted_rows, valid_mask.astype(np.int8))

    base_score = _masked_quantile(y, valid_mask, 0.5)
    residual = y - base_score
    for tree in range(TREES):
        delta = _masked_quantile(np.abs(residual), valid_mask, HUBER_QUANTILE)
        gradient = (
            np.clip(residual, -delta, delta)
            / np.where(delta > 0, delta, 1)
            * valid_mask
        )
        node = valid_mask.astype(np.int8)
        for level in range(DEPTH):
            level_nodes = np.arange(1 << level, 2 << level)
            ordering = _line_up(sorted_x, sorted_rows, node) if level else root_ordering
            splits = _find_best_splits(*ordering, gradient, node, level_nodes)
            feature[:, tree, level_nodes], threshold[:, tree, level_nodes] = splits
            values = x[
                series_idx, feature[series_idx, tree, node], np.arange(y.shape[1])
            ]
            node += node + (values > threshold[series_idx, tree, node])

        # Huber leaf update: the median residual plus the mean clipped deviation from that median.
        leaf_mask = node[:, None] == np.arange(_LEAVES, 2 * _LEAVES)[:, None]
        median = _masked_quantile(residual[:, None], leaf_mask, 0.5)[..., 0]
        leaf = node % _LEAVES
        _, correction = _node_means(
            np.clip(residual - median[series_idx, leaf], -delta, delta), node
        )
        step[:, tree] = LEARNING_RATE * (median + correction[:, _LEAVES:])
        residual -= step[series_idx, tree, leaf]
    return base_score[:, 0], feature, threshold, step


def _line_up(
    sorted_x: np.ndarray, sorted_rows: np.ndarray, node: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort each feature by (node, value); return row indices, values and a candidate split mask."""
    order = np.argsort(node.take(sorted_rows, mode="clip"), axis=-1, kind="stable")
    order += np.arange(0, order.size, node.shape[1]).reshape(len(node), -1, 1)
    values = sorted_x.take(order, mode="clip")
    can_split = np.empty(values.shape, bool)
    np.less(values.ravel()[:-1], values.ravel()[1:], out=can_split.ravel()[:-1])
    can_split[..., -1] = True
    return sorted_rows.take(order, mode="clip"), values, can_split


def _find_best_splits(
    row_indices: np.ndarray,
    values: np.ndarray,
    can_split: np.ndarray,
    gradient: np.ndarray,
    node: np.ndarray,
    level_nodes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and threshold that minimise squared error, per series and level node.

    Rows are sorted by node and then by feature value, so one cumulative sum evaluates every
    candidate split of every node. Gains are compared in single precision so that ties are broken
    by the smallest left child and then the first feature, rather than by floating-point noise.
    """
    series_idx = np.arange(len(node))[:, None]
    num_rows = node.shape[1]
    counts, means = _node_means(gradient, node)
    sorted_nodes = node.take(row_indices[:, 0])
    right_count = counts.cumsum(-1)[series_idx, sorted_nodes] - np.arange(
        1, num_rows + 1
    )
    weight = (right_count > 0) / np.maximum(
        right_count * (counts[series_idx, sorted_nodes] - right_count), 1
    )
    left_sum = (
        (gradient - means[series_idx, node]).take(row_indices, mode="clip").cumsum(-1)
    )
    squared = np.square(left_sum, out=left_sum)
    gain = np.multiply(squared, weight[:, None], out=squared).astype(np.float32)
    gain *= can_split

    node_gain = gain.max(1)[:, None] * (sorted_nodes[:, None] == level_nodes[:, None])
    split_idx = node_gain.argmax(-1)
    feature = gain[series_idx, :, split_idx].argmax(-1)
    lower = values[series_idx, feature, split_idx]
    upper = values[series_idx, feature, (split_idx + 1) % num_rows]
    midpoint = np.minimum((lower + upper) / 2, np.nextafter(upper, -np.inf))
    return feature, np.where(node_gain.max(-1) > _NO_GAIN, midpoint, np.inf)


def _node_means(values: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the count and mean of the values, grouped by (series, node)."""
    num_nodes = 2 * _LEAVES
    bins = (node + np.arange(len(node))[:, None] * num_nodes).ravel()
    counts = np.bincount(bins, minlength=len(node) * num_nodes).reshape(-1, num_nodes)
    sums = np.bincount(bins, values.ravel(), len(node) * num_nodes).reshape(
        -1, num_nodes
    )
    return counts, sums / np.maximum(counts, 1)


def _masked_quantile(
    values: np.ndarray, chosen: np.ndarray, quantile: float
) -> np.ndarray:
    """Return the interpolated quantile of the ``chosen`` values on the last axis, or 0 if empty."""
    counts = chosen.sum(-1, keepdims=True)
    sorted_values = np.sort(
        np.where(chosen, values, np.where(counts > 0, np.inf, 0.0)), axis=-1
    )
    position = np.maximum(counts - 1, 0) * quantile
    lower = np.take_along_axis(sorted_values, np.floor(position).astype(int), -1)
    upper = np.take_along_axis(sorted_values, np.ceil(position).astype(int), -1)
    return lower + (upper - lower) * (position % 1)
