"""Per-group minimum covariance determinant (MCD) estimation using DataFrame operations.

Concentration steps (Rousseeuw and Van Driessen, 1999) refit each group on the rows nearest to its
previous fit. They run from two initial estimates, the classical estimate and the median ball
(Olive, 2004), and the fit with the smaller determinant is selected.

Each step is one aggregation over all rows: tasks sum moments by group and narrow distance bin
(``shell``), and the next fit uses the nearest bins that together contain enough rows. Regardless
of group size, each task shuffles at most a few hundred bins per group. Points are integers, so
the sums do not depend on row order.

For some defects, most texts have a count of exactly zero, which would make a group's covariance
singular. A fixed variance is therefore added to each axis, as in the regularised estimator of
Boudt et al. (2020).
"""

import math
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.operators.frames import skew_join
from tallyworks.sources.scratch import materialize

# Bins per unit of log(1 + squared distance).
_NUM_DISTANCE_BINS = 64

# Convergence tolerance: stop when no log determinant decreases by more than this.
_TOLERANCE = 0.01


def fit_robust_covariance(
    points: DataFrame, dimensions: int, least_spread: float, support: float = 0.5
) -> DataFrame:
    """Estimate ``centre``, ``precision`` and ``log_det`` from each ``group``'s ``point`` arrays.

    Each fit uses just over the ``support`` fraction of a group's rows; rows tied in the last bin
    get a fractional weight. ``least_spread`` is the minimum standard deviation of every axis, so
    a group with one row, or only identical rows, gets that row as its centre.
    """
    if not 0.5 <= support <= 1:
        raise ValueError("The support must lie between a half and all of the rows.")
    points = points.select("group", "point")
    # Consistency factor: variance of a normal sample's central rows relative to the full sample.
    shrinkage = (
        chi_square_cdf(chi_square_quantile(support, dimensions), dimensions + 2)
        / support
    )

    def estimate(moments: DataFrame, scale: float) -> DataFrame:
        return _estimate_from_moments(moments, dimensions, scale, least_spread**2)

    classical = estimate(points.groupBy("group").agg(_aggregate_moments(dimensions)), 1)
    median_ball = estimate(
        _compute_medians(points).groupBy("group").agg(_aggregate_moments(dimensions)), 1
    )
    initial = [
        fits.withColumn("start", F.lit(n))
        for n, fits in enumerate((classical, median_ball))
    ]
    fits = materialize(
        initial[0].unionByName(initial[1]).withColumn("log_det", F.lit(math.inf))
    )

    best_fit = F.min(F.struct("log_det", "centre", "precision"))
    while True:
        new_fits = estimate(
            _run_concentration_step(points, fits, dimensions, support), 1 / shrinkage
        )
        candidates = fits.withColumn("before", F.col("log_det")).unionByName(
            new_fits, True
        )
        gain = F.max("before") - F.min("log_det")
        fits = candidates.groupBy("group", "start").agg(
            best_fit.alias("fit"), gain.alias("gain")
        )
        fits = materialize(fits.select("group", "start", "fit.*", "gain"))
        if not fits.agg(F.count_if(F.col("gain") > _TOLERANCE)).first()[0]:
            return (
                fits.groupBy("group")
                .agg(best_fit.alias("fit"))
                .select("group", "fit.*")
            )


def squared_mahalanobis_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``point`` given ``centre`` and ``precision``."""
    deltas = [f"(point[{axis}] - centre[{axis}])" for axis in range(dimensions)]
    terms = [
        f"{1 + (i != j)} * precision[{i * dimensions + j}] * {deltas[i]} * {deltas[j]}"
        for i, j in _pairs(dimensions)
    ]
    return F.greatest(F.expr(" + ".join(terms)), F.lit(0.0))


def chi_square_cdf(value: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square CDF using the series for the lower incomplete gamma function."""
    half_value = value / 2
    shape = degrees_of_freedom / 2
    powers = (shape + k for k in range(int(value) + 100))
    return sum(
        math.exp(p * math.log(half_value) - half_value - math.lgamma(p + 1))
        for p in powers
    )


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    low, high = 0.0, 100.0 + 10 * degrees_of_freedom
    for _ in range(60):
        middle = (low + high) / 2
        is_below = chi_square_cdf(middle, degrees_of_freedom) < probability
        low, high = (middle, high) if is_below else (low, middle)
    return high


def _pairs(dimensions: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(dimensions), 2))


def _aggregate_moments(dimensions: int) -> Column:
    """Build the ``sums`` array: row count, per-axis sums, then sums of pairwise products."""
    axes = [f"double(point[{axis}])" for axis in range(dimensions)]
    terms = ["1D", *axes, *(f"{axes[i]} * {axes[j]}" for i, j in _pairs(dimensions))]
    return F.array(*[F.expr(f"sum({term})") for term in terms]).alias("sums")


def _compute_medians(points: DataFrame) -> DataFrame:
    """Return each group's lower medians as a ``point``, computed from per-axis histograms."""
    values = points.select("group", F.posexplode("point").alias("axis", "value"))
    window = Window.partitionBy("group", "axis")
    reaches_median = 2 * F.sum("count").over(window.orderBy("value")) >= F.sum(
        "count"
    ).over(window)
    histogram = (
        values.groupBy("group", "axis", "value")
        .count()
        .withColumn("reached", reaches_median)
    )
    medians = (
        histogram.filter("reached")
        .groupBy("group", "axis")
        .agg(F.min("value").alias("value"))
    )
    sorted_by_axis = F.sort_array(F.collect_list(F.struct("axis", "value")))
    return medians.groupBy("group").agg(sorted_by_axis["value"].alias("point"))


def _run_concentration_step(
    points: DataFrame, fits: DataFrame, dimensions: int, support: float
) -> DataFrame:
    """Aggregate the moments (``sums``) of the rows nearest to each fit."""
    distance_bin = F.floor(
        _NUM_DISTANCE_BINS * F.log1p(squared_mahalanobis_distance(dimensions))
    ).alias("shell")
    joined = skew_join(points, fits, ["group"], "inner")
    bins = joined.groupBy("group", "start", distance_bin).agg(
        _aggregate_moments(dimensions)
    )

    fit_window = Window.partitionBy("group", "start")
    bin_size = F.col("sums")[0]
    support_size = F.floor(support * F.sum(bin_size).over(fit_window)) + 1
    n_preceding = F.sum(bin_size).over(fit_window.orderBy("shell")) - bin_size
    weight = F.least((support_size - n_preceding) / bin_size, F.lit(1.0))
    selected_bins = bins.withColumn("share", weight).filter("share > 0")
    # Full bins sum exactly and the one partial bin is added last, so row order has no effect.
    sums = [
        F.expr(
            f"sum(if(share = 1, sums[{k}], 0)) + sum(if(share < 1, share * sums[{k}], 0))"
        )
        for k in range(1 + dimensions + len(_pairs(dimensions)))
    ]
    return selected_bins.groupBy("group", "start").agg(F.array(*sums).alias("sums"))


def _estimate_from_moments(
    moments: DataFrame, dimensions: int, scale: float, ridge: float
) -> DataFrame:
    """Compute the centre, precision matrix and covariance log determinant from ``sums``."""
    means = [f"(sums[{1 + axis}] / sums[0])" for axis in range(dimensions)]
    pair_indices = {
        pair: 1 + dimensions + index for index, pair in enumerate(_pairs(dimensions))
    }
    entries = [
        f"(sums[{pair_indices[min(i, j), max(i, j)]}] / sums[0] - {means[i]} * {means[j]})"
        f" * {scale}D + {ridge * (i == j)}D"
        for i in range(dimensions)
        for j in range(dimensions)
    ]
    centre, covariance = (
        F.expr(f"array({', '.join(terms)})") for terms in (means, entries)
    )
    inverted = moments.withColumns(
        {"centre": centre, "inverse": _invert_matrix(covariance, dimensions)}
    )
    return inverted.select("*", "inverse.*").drop("sums", "inverse")


def _invert_matrix(matrix: Column, size: int) -> Column:
    """Invert a positive definite matrix by Gauss-Jordan elimination.

    Returns a struct of the inverse (``precision``) and the input's log determinant (``log_det``).
    """

    def eliminate(state: Column, k: Column) -> Column:
        entries = state["precision"]
        pivot = entries[k * size + k]

        def update_entry(value: Column, index: Column) -> Column:
            row = (index / size).cast("int")
            column = index % size
            return (
                F.when((row == k) & (column == k), 1 / pivot)
                .when(row == k, value / pivot)
                .when(column == k, -value / pivot)
                .otherwise(
                    value - entries[row * size + k] * entries[k * size + column] / pivot
                )
            )

        log_det = state["log_det"] + F.log(pivot)
        return F.struct(
            F.transform(entries, update_entry).alias("precision"),
            log_det.alias("log_det"),
        )

    initial_state = F.struct(matrix.alias("precision"), F.lit(0.0).alias("log_det"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(size - 1)), initial_state, eliminate)
