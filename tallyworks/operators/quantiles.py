"""Exact quantiles of integer values, such as cents, for groups of any size.

Spark's built-in ``median`` and ``percentile`` hold all of a group's distinct values in one task.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.numbers import column, median_of_sorted
from tallyworks.operators.frames import skew_join
from tallyworks.sources.scratch import materialize

MEDIAN = Decimal("0.5")

# Maximum group size to sort in memory in a single task (2 MB of values).
SMALL_GROUP_ROWS = 250_000

# Log-scale histogram bands per factor of e. A band's width is about 0.1% of its values, and
# the full 64-bit range needs fewer than 100,000 bands.
_BAND_RESOLUTION = 1024


def exact_quantile(
    df: DataFrame,
    keys: Sequence[str],
    value_col: Column | str,
    probability: Decimal = MEDIAN,
) -> DataFrame:
    """Compute the linearly interpolated quantile of each group's non-null values.

    Returns ``keys``, ``row_count`` and ``quantile``. Rows with a null key are dropped.
    ``df`` is scanned twice, and only counts and a small subset of its values are shuffled.
    """
    values_df = df.select(
        *keys, column(value_col).alias("_value"), F.lit(1).alias("_rows")
    )
    return _quantile_from_histogram(values_df.dropna(), keys, probability)


def median_and_mad(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    small_group_rows: int = SMALL_GROUP_ROWS,
) -> DataFrame:
    """Compute each group's exact median and median absolute deviation (MAD).

    Returns ``keys``, ``row_count``, ``median`` and ``mad``. Rows with a null key or value are
    dropped. Small groups, the common case, need one shuffle and are sorted in memory; large
    groups use a distributed histogram search.
    """
    values_df = df.select(*keys, F.col(value_col).alias("_value")).dropna()
    sizes_df = values_df.groupBy(*keys).count()
    large_keys_df = materialize(
        sizes_df.filter(F.col("count") > small_group_rows).select(*keys)
    )
    if large_keys_df.isEmpty():
        return _median_and_mad_small_groups(values_df, keys)
    return _median_and_mad_small_groups(
        skew_join(values_df, large_keys_df, keys, "left_anti"), keys
    ).unionByName(
        _median_and_mad_large_groups(
            skew_join(values_df, large_keys_df, keys, "left_semi"), keys
        )
    )


def _median_and_mad_small_groups(
    values_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    grouped_df = values_df.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        F.sort_array(F.collect_list("_value")).alias("_values"),
    )
    medians_df = grouped_df.withColumn("median", median_of_sorted("_values"))
    abs_deviations = F.transform(
        "_values", lambda value: F.abs(value - F.col("median"))
    )
    return medians_df.withColumn("_distances", F.sort_array(abs_deviations)).select(
        *keys, "row_count", "median", median_of_sorted("_distances").alias("mad")
    )


def _median_and_mad_large_groups(
    values_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    counts_df = materialize(
        _sum_row_counts(values_df.withColumn("_rows", F.lit(1)), *keys, "_value")
    )
    medians_df = materialize(
        _quantile_from_histogram(counts_df, keys, MEDIAN).withColumnRenamed(
            "quantile", "median"
        )
    )
    # A median can end in .5, so double the deviations to keep them integers.
    doubled_deviation = F.abs(2 * F.col("_value") - (2 * F.col("median")).cast("long"))
    deviations_df = skew_join(counts_df, medians_df, keys, "inner").select(
        *keys, doubled_deviation.alias("_value"), "_rows"
    )
    mads_df = _quantile_from_histogram(deviations_df, keys, MEDIAN).select(
        *keys, (F.col("quantile") / 2).alias("mad")
    )
    return medians_df.join(mads_df, list(keys))


def _sum_row_counts(values_df: DataFrame, *group_cols: str) -> DataFrame:
    return values_df.groupBy(*group_cols).agg(F.sum("_rows").alias("_rows"))


def _quantile_from_histogram(
    values_df: DataFrame, keys: Sequence[str], probability: Decimal
) -> DataFrame:
    """Narrow the quantile to one or two histogram bands, then compute it from their values.

    ``_rows`` is the frequency of each ``_value``. Neither window grows with the row count: the
    first covers a group's bands and the second the distinct values of one narrow band.
    """
    banded_df = values_df.withColumn(
        "_band", F.floor(F.asinh("_value") * _BAND_RESOLUTION)
    )
    frequency = F.col("_rows")
    position = F.col("_place")
    band_offset = F.col("_before_band")

    def contains_index(offset: Column, index: Column) -> Column:
        return (offset <= index) & (index < offset + frequency)

    group_window = Window.partitionBy(*keys)
    target_bands_df = materialize(
        _sum_row_counts(banded_df, *keys, "_band")
        .withColumn(
            "_before_band",
            F.sum(frequency).over(group_window.orderBy("_band")) - frequency,
        )
        .withColumn("row_count", F.sum(frequency).over(group_window))
        .withColumn("_place", (F.col("row_count") - 1) * F.lit(probability))
        .filter(
            contains_index(band_offset, F.floor(position))
            | contains_index(band_offset, F.ceil(position))
        )
        .drop("_rows")
    )

    band_window = Window.partitionBy(*keys, "_band").orderBy("_value")
    candidates_df = _sum_row_counts(
        skew_join(banded_df, target_bands_df, [*keys, "_band"], "inner"),
        *target_bands_df.columns,
        "_value",
    ).withColumn(
        "_before", band_offset + F.sum(frequency).over(band_window) - frequency
    )
    low, high = (
        F.max(F.when(contains_index(F.col("_before"), index), F.col("_value")))
        for index in (F.floor(position), F.ceil(position))
    )
    interpolation_weight = F.max(position - F.floor(position)).cast("double")
    return candidates_df.groupBy(*keys, "row_count").agg(
        (low + (high - low) * interpolation_weight).alias("quantile")
    )
