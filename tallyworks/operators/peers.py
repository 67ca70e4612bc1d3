"""Compare amounts with their peer groups using the median and median absolute deviation (MAD).

Both statistics are robust to the outliers they are used to detect.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.money import from_cents, to_cents
from tallyworks.operators.frames import skew_join
from tallyworks.operators.quantiles import median_and_mad
from tallyworks.sources.scratch import materialize

# Maps each expense peer type to its grouping column.
EXPENSE_PEERS = {
    "vendor": "vendor",
    "category": "expense_category",
    "department": "department",
}

# The scale factor that makes the MAD comparable to a standard deviation, the epsilon that
# prevents division by zero, and the outlier threshold as a multiple of the median.
MAD_SCALE = 0.6745
DIVISOR_EPSILON = 1e-9
OUTLIER_RATIO = 4

# At this accuracy, the quantile sketch's rank error is at most 0.1% of the row count.
SKETCH_ACCURACY = 1_000

_PEER_GROUP_KEYS = ["peer_type", "peer"]
_GLOBAL_GROUP = "all"


def peer_statistics(
    df: DataFrame, peers: Mapping[str, str] = EXPENSE_PEERS, amount: str = "amount"
) -> DataFrame:
    """Compute ``row_count`` and exact ``median_amount`` and ``mad`` per ``peer_type`` and ``peer``.

    Groups with zero MAD fall back to the global MAD, or to 1 if that is also zero, and are
    flagged with ``mad_replaced``.
    """
    group_exprs = {peer_type: F.col(column) for peer_type, column in peers.items()}
    exploded_df = _explode_peer_groups(
        df, {**group_exprs, _GLOBAL_GROUP: F.lit("")}, amount
    )
    stats_df = materialize(median_and_mad(exploded_df, _PEER_GROUP_KEYS, "cents"))
    is_global = F.col("peer_type") == _GLOBAL_GROUP
    is_zero_mad = F.col("mad") == 0
    global_mad = (
        stats_df.filter(is_global & ~is_zero_mad).select(F.col("mad") / 100).scalar()
    )
    return stats_df.filter(~is_global).select(
        *_PEER_GROUP_KEYS,
        "row_count",
        (F.col("median") / 100).alias("median_amount"),
        F.when(is_zero_mad, F.coalesce(global_mad, F.lit(1.0)))
        .otherwise(F.col("mad") / 100)
        .alias("mad"),
        is_zero_mad.alias("mad_replaced"),
    )


def approx_peer_statistics(
    df: DataFrame, peers: Mapping[str, str] = EXPENSE_PEERS, amount: str = "amount"
) -> DataFrame:
    """Compute ``approx_median`` and ``approx_mad`` per peer group using bounded-size sketches."""
    exploded_df = _explode_peer_groups(
        df, {peer_type: F.col(column) for peer_type, column in peers.items()}, amount
    )
    medians_df = materialize(
        exploded_df.groupBy(*_PEER_GROUP_KEYS).agg(
            F.percentile_approx("cents", 0.5, SKETCH_ACCURACY).alias("median")
        )
    )
    abs_deviation = F.abs(F.col("cents") - F.col("median"))
    return (
        skew_join(exploded_df, medians_df, _PEER_GROUP_KEYS, "inner")
        .groupBy(*_PEER_GROUP_KEYS)
        .agg(
            F.count("*").alias("row_count"),
            from_cents(F.max("median")).alias("approx_median"),
            from_cents(F.percentile_approx(abs_deviation, 0.5, SKETCH_ACCURACY)).alias(
                "approx_mad"
            ),
        )
    )


def compare_with_peers(
    df: DataFrame,
    stats_df: DataFrame,
    peers: Mapping[str, str] = EXPENSE_PEERS,
    amount: str = "amount",
) -> DataFrame:
    """Add ``<type>_median_amount``, ``<type>_robust_z`` and ``<type>_ratio`` for each peer type.

    All three are null when a row has no peer group of that type.
    """
    value = F.col(amount).cast("double")
    for peer_type, column in peers.items():
        median_col = f"{peer_type}_median_amount"
        median = F.col(median_col)
        lookup_df = stats_df.filter(F.col("peer_type") == peer_type).select(
            F.col("peer").alias(column), F.col("median_amount").alias(median_col), "mad"
        )
        comparisons = {
            f"{peer_type}_robust_z": MAD_SCALE
            * (value - median)
            / (F.col("mad") + DIVISOR_EPSILON),
            f"{peer_type}_ratio": value / (median + DIVISOR_EPSILON),
        }
        df = (
            skew_join(df, lookup_df, [column], "left")
            .withColumns(comparisons)
            .drop("mad")
        )
    return df


def payment_outliers(payments: DataFrame) -> DataFrame:
    """Return positive payments of at least ``OUTLIER_RATIO`` times the customer's median."""
    positive_df = payments.filter(F.col("payment_amount") > 0)
    peer_kwargs = {"peers": {"customer": "customer_id"}, "amount": "payment_amount"}
    scored_df = compare_with_peers(
        positive_df, peer_statistics(positive_df, **peer_kwargs), **peer_kwargs
    )
    return scored_df.filter(F.col("customer_ratio") >= OUTLIER_RATIO).select(
        "payment_id",
        "customer_id",
        "payment_date",
        "payment_amount",
        "customer_median_amount",
        "customer_ratio",
        "customer_robust_z",
    )


def _explode_peer_groups(
    df: DataFrame, group_exprs: Mapping[str, Column], amount: str
) -> DataFrame:
    """Unpivot to one ``cents`` row per input row and peer group, so one pass covers all types."""
    columns = [expr.alias(peer_type) for peer_type, expr in group_exprs.items()]
    return df.unpivot(
        to_cents(amount).alias("cents"), columns, *_PEER_GROUP_KEYS
    ).dropna()
