"""Expense anomaly scoring. A high score calls for manual review; it does not imply fraud."""

from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks import schemas
from tallyworks.functions.money import from_cents, to_cents, sum_money
from tallyworks.functions.numbers import holds, ratio_or_zero, round_half_up
from tallyworks.models.isolation_forest import IsolationForest
from tallyworks.operators import peers
from tallyworks.operators.frames import (
    ensure_min_partitions,
    aggregate_to_rows,
    side_by_side,
)
from tallyworks.operators.quantiles import exact_quantile
from tallyworks.operators.ranking import with_percentiles, with_row_number
from tallyworks.sources.scratch import materialize

MEDIAN_COLUMNS = tuple(
    f"{peer_group}_median_amount" for peer_group in peers.EXPENSE_PEERS
)
ROBUST_Z_COLUMNS = tuple(f"{peer_group}_robust_z" for peer_group in peers.EXPENSE_PEERS)
RATIO_COLUMNS = tuple(f"{peer_group}_ratio" for peer_group in peers.EXPENSE_PEERS)
FEATURE_COLUMNS = ("log_amount", *ROBUST_Z_COLUMNS, *RATIO_COLUMNS)
ISOLATION_SCORE_COLUMN = "isolation_anomaly_score"

# The fraction of expenses flagged for review, and the weights of the two signals in the risk score.
REVIEW_FRACTION = 0.01
ISOLATION_WEIGHT = 0.65
PEER_WEIGHT = 0.35

# Review reason templates, and the minimum isolation percentile that triggers ISOLATION_REASON.
RATIO_REASON = "%.1fx {kind} median"
ISOLATION_REASON = "top 1% multivariate anomaly score"
DEFAULT_REASON = "unusual peer-group pattern"
REASON_SEPARATOR = "; "
ISOLATION_REASON_PERCENTILE = 0.99

_SCORE_PLACES = 6
# Round the peer signal so that floating-point noise does not break ties.
_SIGNAL_PLACES = 9
# Relative rank error allowed for approximate cutoffs, as a fraction of all rows.
_CUTOFF_RANK_ERROR = 0.0001


class ReviewResult(NamedTuple):
    """Scored expenses and the review cutoff, which is ``None`` if there are no scores."""

    scored: DataFrame
    cutoff: float | None


def is_scorable() -> Column:
    """Return whether an expense has a positive amount. Refunds and nulls have no peer group."""
    return F.isnotnull("amount") & (F.col("amount") > 0)


def validate_review_fraction(fraction: float) -> None:
    """Raise ``ValueError`` unless the fraction is strictly between 0 and 1."""
    if not 0 < fraction < 1:
        raise ValueError(
            f"The review fraction must lie strictly between 0 and 1; got {fraction}."
        )


def expense_features(
    expenses: DataFrame, statistics: DataFrame | None = None
) -> DataFrame:
    """Add the seven anomaly features, the peer medians and the ``robust_signal``.

    The signal is the highest robust z-score across peer groups, floored at 0. Peer ``statistics``
    are computed from ``expenses`` by default. Unscorable expenses raise an error at execution time.
    """
    error_message = F.concat(
        F.lit("Only positive amounts can be scored; see expense "), "expense_id"
    )
    validated = expenses.withColumn(
        "amount",
        F.when(is_scorable(), F.col("amount")).otherwise(F.raise_error(error_message)),
    )
    if statistics is None:
        statistics = peers.peer_statistics(validated)
    max_z = F.greatest(*ROBUST_Z_COLUMNS)
    signal = F.when(max_z < 0, 0.0).otherwise(max_z)
    return peers.compare_with_peers(validated, statistics).withColumns(
        {
            "log_amount": F.log1p("amount"),
            "robust_signal": round_half_up(signal, _SIGNAL_PLACES),
        }
    )


def add_isolation_score(features: DataFrame) -> DataFrame:
    """Fit an isolation forest on the expense features and add its anomaly score."""
    materialized = materialize(features)
    forest = IsolationForest.fit(materialized, "expense_id", FEATURE_COLUMNS)
    scored = forest.score(ensure_min_partitions(materialized), ISOLATION_SCORE_COLUMN)
    return scored.withColumn(
        ISOLATION_SCORE_COLUMN, round_half_up(ISOLATION_SCORE_COLUMN, _SCORE_PLACES)
    )


def add_vendor_baseline_score(features: DataFrame) -> DataFrame:
    """Add a model-free baseline isolation score: the ratio of the amount to the vendor median."""
    score = round_half_up(F.coalesce("vendor_ratio", F.lit(0.0)), _SCORE_PLACES)
    return features.withColumn(ISOLATION_SCORE_COLUMN, score)


def rank_signals(features: DataFrame) -> DataFrame:
    """Return each expense's ``robust_signal`` and its exact percentile rank."""
    signals = materialize(features.select("expense_id", "robust_signal"))
    return with_percentiles(
        signals, "expense_id", {"robust_signal_percentile": "robust_signal"}
    )


def flag_expenses_for_review(
    features: DataFrame, review_fraction: float = REVIEW_FRACTION
) -> ReviewResult:
    """Combine the isolation score and peer signal into a risk score, and flag the top expenses.

    All ties at the cutoff are flagged, and every expense gets a human-readable reason. Only the
    ids and the two signals are ranked; the other columns of ``features`` are joined back once.
    """
    validate_review_fraction(review_fraction)
    signals = materialize(
        features.select("expense_id", "robust_signal", ISOLATION_SCORE_COLUMN)
    )
    ranked = with_percentiles(
        signals,
        "expense_id",
        {
            "robust_signal_percentile": "robust_signal",
            "isolation_percentile": ISOLATION_SCORE_COLUMN,
        },
    )
    isolation_pct = F.col("isolation_percentile")
    peer_pct = F.col("robust_signal_percentile")
    risk_score = round_half_up(
        ISOLATION_WEIGHT * isolation_pct + PEER_WEIGHT * peer_pct, _SCORE_PLACES
    )
    scored = materialize(
        ranked.drop("robust_signal").withColumn("expense_risk_score", risk_score)
    )

    cutoff = _score_quantile(scored, 1 - Decimal(str(review_fraction)))
    reasons = explain_ratios(
        F.when(isolation_pct >= ISOLATION_REASON_PERCENTILE, ISOLATION_REASON)
    )
    review_columns = {
        "review_flag": holds(F.col("expense_risk_score") >= F.lit(cutoff)),
        "review_reason": F.coalesce(reasons, F.lit(DEFAULT_REASON)),
    }
    joined = features.drop(ISOLATION_SCORE_COLUMN).join(scored, "expense_id")
    return ReviewResult(
        joined.withColumns(review_columns).select(schemas.AUDITED_EXPENSES.names),
        cutoff,
    )


def explain_ratios(*extra_reasons: Column) -> Column:
    """Concatenate outlier ratio descriptions and ``extra_reasons``; return null if none apply."""
    reasons = []
    for peer_group, ratio_col in zip(peers.EXPENSE_PEERS, RATIO_COLUMNS):
        description = F.format_string(RATIO_REASON.format(kind=peer_group), ratio_col)
        reasons.append(F.when(F.col(ratio_col) >= peers.OUTLIER_RATIO, description))
    return F.nullif(F.concat_ws(REASON_SEPARATOR, *reasons, *extra_reasons), F.lit(""))


def find_ratio_alerts(expenses: DataFrame, statistics: DataFrame) -> DataFrame:
    """Return scorable expenses of at least ``peers.OUTLIER_RATIO`` times a peer group median."""
    compared = peers.compare_with_peers(expenses.filter(is_scorable()), statistics)
    return compared.filter(F.greatest(*RATIO_COLUMNS) >= peers.OUTLIER_RATIO).select(
        "expense_id",
        "expense_date",
        "amount",
        *RATIO_COLUMNS,
        explain_ratios().alias("review_reason"),
    )


def build_review_queue(scored: DataFrame) -> DataFrame:
    """Return the flagged expenses, numbered by descending risk score."""
    flagged = scored.filter("review_flag").select(
        *schemas.EXPENSE_DETAILS.names, "expense_risk_score", "review_reason"
    )
    return with_row_number(
        flagged, [F.desc("expense_risk_score"), "expense_id"], "queue_position"
    )


def build_review_summary(review: ReviewResult) -> DataFrame:
    """Return a single-row summary of the review queue's size and value versus all scored spend."""
    is_flagged = F.col("review_flag")
    flagged_amount = F.when(is_flagged, F.col("amount"))
    cutoff = F.lit(review.cutoff).cast("double")
    totals = review.scored.agg(
        F.count("*").alias("expense_rows"),
        F.count_if(is_flagged).alias("review_rows"),
        round_half_up(ratio_or_zero(F.count_if(is_flagged), F.count("*")), 4).alias(
            "review_rate"
        ),
        round_half_up(cutoff, _SCORE_PLACES).alias("risk_score_cutoff"),
        sum_money("amount").alias("total_expense_value"),
        sum_money(flagged_amount).alias("review_queue_value"),
        round_half_up(
            ratio_or_zero(sum_money(flagged_amount), sum_money("amount")), 4
        ).alias("review_value_share"),
        F.max(flagged_amount).alias("max_review_amount"),
    )
    medians = exact_quantile(review.scored, ["review_flag"], to_cents("amount")).agg(
        from_cents(F.max(F.when(is_flagged, F.col("quantile")))).alias(
            "median_review_amount"
        ),
        from_cents(F.max(F.when(~is_flagged, F.col("quantile")))).alias(
            "median_nonreview_amount"
        ),
    )
    *summary_cols, max_amount_col = totals.columns
    return side_by_side(totals, medians).select(
        *summary_cols, *medians.columns, max_amount_col
    )


def approx_review_cutoffs(features: DataFrame, fractions: Sequence[float]) -> DataFrame:
    """Estimate the peer signal cutoff for each review fraction, without ranking the expenses.

    One pass computes approximate quantiles; a second counts exactly how many rows each would flag.
    """
    for fraction in fractions:
        validate_review_fraction(fraction)
    signal = F.col("robust_signal")
    signals = materialize(features.select(signal))
    quantiles = [1 - fraction for fraction in fractions]
    cutoffs = signals.approxQuantile("robust_signal", quantiles, _CUTOFF_RANK_ERROR)

    def build_metrics(fraction: float, cutoff: float | None) -> dict[str, Column]:
        return {
            "review_fraction": F.lit(fraction),
            "scored_expenses": F.count(signal),
            "approx_cutoff": F.lit(cutoff).cast("double"),
            "flagged_expenses": F.count_if(signal >= F.lit(cutoff)),
        }

    return aggregate_to_rows(
        signals, map(build_metrics, fractions, cutoffs or [None] * len(quantiles))
    )


def _score_quantile(scored: DataFrame, quantile: Decimal) -> float | None:
    scale = 10**_SCORE_PLACES
    scaled_score = F.rint(F.col("expense_risk_score") * scale).cast("long")
    row = exact_quantile(scored, [], scaled_score, quantile).first()
    return row.quantile / scale if row else None
