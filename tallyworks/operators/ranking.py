"""Exact row numbers, prefix sums and percentile ranks for tables too large to sort in one task.

A plain window sends an entire group or table to a single task. These operators range-partition
the data evenly, compute within each partition, and add an offset from the preceding partitions.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.numbers import count_or_zero
from tallyworks.sources.scratch import materialize

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33
# Use several value ranges per shuffle partition so that hash partitioning balances the load.
_RANGES_PER_PARTITION = 4


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive 1-based row numbers. ``order_by`` must uniquely identify each row."""
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_slice", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id() % (1 << _ROW_BITS))
    )
    partition_sizes = _to_dense_list(
        dict(sorted_df.groupBy("_slice").count().collect())
    )
    row_number = _row_offset(partition_sizes, F.col("_slice")) + F.col("_row") + 1
    return sorted_df.select(row_number.alias(output_col), *df.columns)


def with_file_order_row_number(df: DataFrame, output_col: str) -> DataFrame:
    """Add 1-based row numbers to a direct file scan, ordered by file path and position in the file.

    A task numbers the rows of a file split consecutively, so each split needs only an offset.
    The table is read once and never shuffled; one row per split is collected and broadcast.
    """
    position_exprs = {
        "_file": F.col("_metadata.file_path"),
        "_split": F.col("_metadata.file_block_start"),
        "_line": F.monotonically_increasing_id(),
    }
    indexed_df = materialize(df.withColumns(position_exprs))
    splits = sorted(
        indexed_df.groupBy("_file", "_split")
        .agg(F.min("_line"), F.count("*"))
        .collect()
    )
    starts = accumulate((row_count for *_, row_count in splits), initial=1)
    offsets = pa.Table.from_pylist(
        [
            {"_file": file, "_split": split, "_offset": start - first_row_id}
            for (file, split, first_row_id, _), start in zip(splits, starts)
        ],
        pa.schema({"_file": pa.string(), "_split": pa.int64(), "_offset": pa.int64()}),
    )
    offsets_df = F.broadcast(df.sparkSession.createDataFrame(offsets))
    row_number = (F.col("_line") + F.col("_offset")).alias(output_col)
    return indexed_df.join(offsets_df, ["_file", "_split"]).select(
        row_number, *df.columns
    )


def top_rows(
    df: DataFrame, order_by: Sequence[Column | str], n: int, output_col: str
) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1. Each task emits only its local top ``n``."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(row_number.alias(output_col), "*")


def with_prefix_sums(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    value_exprs: Mapping[str, Column],
) -> DataFrame:
    """Add an exclusive prefix sum per group for each integer expression in ``value_exprs``.

    ``group_col`` must be non-null, and ``order_by`` must be unique within a group. Small groups
    need one shuffle. Skewed groups, larger than a quarter of a partition, are range-partitioned;
    there are fewer than four of them per partition, so their keys are safe to collect.
    """
    materialized_df = materialize(df)
    num_ranges = _RANGES_PER_PARTITION * int(
        materialized_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sizes_df = materialized_df.groupBy(group_col).count()
    total_rows = materialized_df.agg(F.count("*")).scalar()
    skewed_keys = [
        key
        for key, _ in sizes_df.filter(
            F.col("count") * num_ranges > total_rows
        ).collect()
    ]
    is_skewed = F.col(group_col).isin(skewed_keys)
    preceding_rows = _before(Window.partitionBy(group_col).orderBy(*order_by))
    prefix_sums = {
        name: count_or_zero(F.sum(expr).over(preceding_rows))
        for name, expr in value_exprs.items()
    }
    small_groups_df = materialized_df.filter(~is_skewed).withColumns(prefix_sums)
    if not skewed_keys:
        return small_groups_df
    return small_groups_df.unionByName(
        _prefix_sums_across_slices(
            materialized_df.filter(is_skewed), group_col, order_by, value_exprs
        )
    )


def with_percentiles(
    df: DataFrame, row_key: str, score_cols: Mapping[str, str]
) -> DataFrame:
    """Add percentile ranks for ``score_cols``, a mapping of output names to input columns.

    The percentile is the 1-based ascending rank, averaged for ties, divided by the number of
    non-null values: 1, 2, 2, 3 and null give 0.25, 0.625, 0.625, 1 and null.
    ``df`` is scanned three times, so it should be materialized.

    A quantile sketch picks range boundaries, which affect load balancing but not the result. Any
    value frequent enough to cause skew is guaranteed to be a boundary, and each boundary gets
    its own range. These tied rows need no sorting and are salted by ``row_key``.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = num_partitions * _RANGES_PER_PARTITION
    quantiles = df.approxQuantile(
        list(score_cols.values()),
        [step / num_ranges for step in range(num_ranges + 1)],
        0.5 / num_ranges,
    )
    bucketed_df = df
    for (name, score_col), boundaries in zip(score_cols.items(), quantiles):
        bucketed_df = _with_range_index(
            bucketed_df, score_col, boundaries, f"_range_{name}"
        )

    range_sizes = _range_sizes(bucketed_df, [f"_range_{name}" for name in score_cols])
    for name, score_col in score_cols.items():
        index = F.col(f"_range_{name}")
        counts = range_sizes[f"_range_{name}"]
        is_between_boundaries = index % 2 == 0
        salt = F.when(is_between_boundaries, 0).otherwise(
            F.pmod(F.hash(row_key), F.lit(num_ranges))
        )
        range_window = Window.partitionBy(index, salt).orderBy(score_col)
        min_plus_max_rank = F.when(
            is_between_boundaries,
            F.rank().over(range_window) + F.count("*").over(range_window),
        ).otherwise(_array_lookup(counts, index) + 1)
        mean_rank = _row_offset(counts, index) + min_plus_max_rank / 2
        bucketed_df = bucketed_df.withColumn(name, mean_rank / max(sum(counts), 1))
    return bucketed_df.select(*df.columns, *score_cols)


def _prefix_sums_across_slices(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    value_exprs: Mapping[str, Column],
) -> DataFrame:
    """Compute exclusive prefix sums for groups that span multiple range partitions.

    Only the first group in a partition can have rows in preceding partitions, so the offset table
    has at most one row per partition and is safe to broadcast.
    """
    partitioned_df = materialize(
        df.repartitionByRange(group_col, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    preceding_partitions = _before(Window.partitionBy(group_col).orderBy("_slice"))
    offsets_df = (
        partitioned_df.groupBy(group_col, "_slice")
        .agg(*[F.sum(expr).alias(name) for name, expr in value_exprs.items()])
        .select(
            group_col,
            "_slice",
            *[
                F.sum(name).over(preceding_partitions).alias(f"_carried_{name}")
                for name in value_exprs
            ],
        )
        .dropna(how="all", subset=[f"_carried_{name}" for name in value_exprs])
    )
    preceding_rows = _before(Window.partitionBy(group_col, "_slice").orderBy(*order_by))
    prefix_sums = [
        (
            count_or_zero(F.sum(expr).over(preceding_rows))
            + count_or_zero(f"_carried_{name}")
        ).alias(name)
        for name, expr in value_exprs.items()
    ]
    return partitioned_df.join(
        F.broadcast(offsets_df), [group_col, "_slice"], "left"
    ).select(*df.columns, *prefix_sums)


def _with_range_index(
    df: DataFrame, score_col: str, boundaries: Sequence[float], output_col: str
) -> DataFrame:
    """Add an ascending range index: odd for boundary values, even for the intervals around them."""
    splits = [-math.inf]
    for boundary in sorted({0.0, *boundaries}):
        next_float = math.nextafter(boundary, math.inf)
        if splits[-1] < boundary and next_float < math.inf:
            splits += [boundary, next_float]
    bucketizer = Bucketizer(
        splits=[*splits, math.inf], inputCol="_value", outputCol=output_col
    )
    # Adding zero normalizes -0.0, which would otherwise fall below the boundary at 0.0.
    value = F.nanvl(F.col(score_col).cast("double"), F.lit(None)) + 0.0
    bucketed_df = bucketizer.transform(df.withColumn("_value", value))
    return bucketed_df.withColumn(output_col, F.col(output_col).cast("int")).drop(
        "_value"
    )


def _range_sizes(df: DataFrame, range_cols: Sequence[str]) -> dict[str, list[int]]:
    """Count the rows per range for all range columns in a single pass."""
    sizes: dict[str, dict[int, int]] = {name: {} for name in range_cols}
    counts_df = (
        df.unpivot([], range_cols, "name", "index")
        .dropna()
        .groupBy("name", "index")
        .count()
    )
    for name, index, row_count in counts_df.collect():
        sizes[name][index] = row_count
    return {name: _to_dense_list(counts) for name, counts in sizes.items()}


def _to_dense_list(sizes: Mapping[int, int]) -> list[int]:
    return [sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)]


def _array_lookup(values: Sequence[int], index: Column) -> Column:
    return F.lit(np.array(values, dtype=np.int64))[index]


def _row_offset(sizes: Sequence[int], index: Column) -> Column:
    return _array_lookup(list(accumulate(sizes, initial=0)), index)


def _before(window):
    return window.rowsBetween(Window.unboundedPreceding, -1)
