"""Pairwise comparison within hash buckets, with bounded task size regardless of bucket skew.

The members of a large bucket are hashed into blocks, and each pair of blocks forms a tile that one
task compares in memory. No member is dropped, and member pairs are never shuffled.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.arrays import run_offsets
from tallyworks.llm.texts import Columns, map_partitions
from tallyworks.operators.frames import skew_join

BUCKET_KEYS = ["table", "bucket"]
BLOCK_SIZE = 1024

_TILE_KEYS = [*BUCKET_KEYS, "low_block", "high_block"]

# Approximate number of close pairs to buffer before yielding a batch.
_PAIRS_PER_BATCH = 250_000


class Pairs(NamedTuple):
    """Pairs of row indices within a batch."""

    first: np.ndarray
    second: np.ndarray


def compare_in_tiles(
    members: DataFrame,
    bucket_sizes: DataFrame,
    compare: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    block_size: int = BLOCK_SIZE,
    node_attributes: DataFrame | None = None,
) -> DataFrame:
    """Run ``compare`` on batches of complete tiles.

    ``members`` has ``table``, ``bucket`` and ``node``; ``bucket_sizes`` has the ``size`` of each
    bucket to compare. ``node_attributes`` is joined on ``node``, only to members of those buckets.
    """
    block_counts = bucket_sizes.select(
        *BUCKET_KEYS, F.ceil(F.col("size") / block_size).cast("int").alias("blocks")
    )
    # Spark's size estimates ignore that a node is in many buckets, so it would broadcast them all.
    joined = skew_join(members, block_counts.hint("merge"), BUCKET_KEYS, "inner")
    if node_attributes is not None:
        joined = joined.join(node_attributes, "node")
    block = F.pmod(F.hash("node", "table"), F.col("blocks"))
    replicated = joined.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    tiled = replicated.withColumns(
        {
            "low_block": F.least(block, "partner"),
            "high_block": F.greatest(block, "partner"),
            "is_high": block > F.col("partner"),
        }
    ).drop("blocks", "partner")

    def compare_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _align_batches_to_tiles(batches):
            yield from compare(batch)

    sorted_tiles = tiled.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "is_high"
    )
    return map_partitions(sorted_tiles, compare_partition, schema)


def find_close_pairs(
    batch: pa.RecordBatch, are_close: Callable[[slice, slice], np.ndarray]
) -> Iterator[Pairs]:
    """Yield each tile's distinct row pairs that are set in the pairwise mask from ``are_close``."""
    offsets = _tile_offsets(batch)
    is_high = batch["is_high"].to_numpy(zero_copy_only=False)
    high_starts = offsets[1:] - np.add.reduceat(is_high.astype(np.int64), offsets[:-1])
    diagonal_mask = (batch["low_block"].to_numpy() == batch["high_block"].to_numpy())[
        offsets[:-1]
    ]
    buffer, n_pairs = [], 0
    for start, high_start, stop, is_diagonal in zip(
        offsets[:-1].tolist(),
        high_starts.tolist(),
        offsets[1:].tolist(),
        diagonal_mask.tolist(),
    ):
        right_start = start if is_diagonal else high_start
        first, second = are_close(
            slice(start, high_start), slice(right_start, stop)
        ).nonzero()
        buffer.append((first + start, second + right_start))
        n_pairs += len(first)
        if n_pairs >= _PAIRS_PER_BATCH or stop == len(batch):
            first, second = map(np.concatenate, zip(*buffer))
            yield Pairs(first[first < second], second[first < second])
            buffer, n_pairs = [], 0


def _tile_offsets(batch: pa.RecordBatch) -> np.ndarray:
    return run_offsets(*(batch[name].to_numpy() for name in _TILE_KEYS))


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no tile is split across batches."""
    remainder = None
    for batch in filter(len, batches):
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        last_tile_start = _tile_offsets(batch)[-2]
        if last_tile_start:
            yield batch[:last_tile_start]
        remainder = batch[last_tile_start:]
    if remainder is not None:
        yield remainder
