"""Anomaly detection queries that compare expenses and payments with their peer groups.

Queries that accept ``saved_dir`` load precomputed isolation scores from it. Without it, they fall
back to a baseline that needs no training: how far an expense exceeds its vendor's median.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators import anomalies, peers, reports
from tallyworks.operators.anomalies import REVIEW_FRACTION
from tallyworks.operators.measures import Filters, evaluate
from tallyworks.plans.books import Books, LiveStarSchema

# The default fraction of expenses to review, plus two larger fractions for capacity planning.
REVIEW_FRACTIONS = (REVIEW_FRACTION, 0.02, 0.05)


def peer_median_mad(spark: SparkSession, source: str) -> DataFrame:
    """Compute the exact expense median and MAD per vendor, category and department."""
    statistics = peers.peer_statistics(Books(spark, source).scorable_expenses)
    return statistics.withColumnRenamed("row_count", "expense_count")


def approx_peer_medians(spark: SparkSession, source: str) -> DataFrame:
    """Approximate peer medians and MADs using quantile sketches, within a rank error of 0.1%."""
    statistics = peers.approx_peer_statistics(Books(spark, source).scorable_expenses)
    return statistics.withColumnRenamed("row_count", "expense_count")


def anomaly_features(spark: SparkSession, source: str) -> DataFrame:
    """Return features comparing each expense with its vendor, category and department peers."""
    peer_columns = (
        *anomalies.MEDIAN_COLUMNS,
        *anomalies.ROBUST_Z_COLUMNS,
        *anomalies.RATIO_COLUMNS,
    )
    features = Books(spark, source).expense_features
    return features.select("expense_id", "amount", "log_amount", *peer_columns)


def isolation_forest_score(spark: SparkSession, source: str) -> DataFrame:
    """Fit an isolation forest on all expenses and return the anomaly score for each."""
    features = Books(spark, source).expense_features.select(
        "expense_id", *anomalies.FEATURE_COLUMNS
    )
    return anomalies.add_isolation_score(features).select(
        "expense_id", anomalies.ISOLATION_SCORE_COLUMN
    )


def robust_signal_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Return each expense's highest peer-group overspend signal and its exact percentile."""
    return anomalies.rank_signals(Books(spark, source).expense_features)


def approx_review_cutoff(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the overspend signal threshold for each review fraction."""
    return anomalies.approx_review_cutoffs(
        Books(spark, source).expense_features, REVIEW_FRACTIONS
    )


def expense_risk_scoring(
    spark: SparkSession,
    source: str,
    saved_dir: str | None = None,
    review_fraction: float = REVIEW_FRACTION,
) -> DataFrame:
    """Return the blended risk score, review flag and review reason for each expense."""
    scored = Books(spark, source, saved_dir).review(review_fraction).scored
    return scored.select(
        "expense_id",
        "isolation_percentile",
        "robust_signal_percentile",
        "expense_risk_score",
        "review_flag",
        "review_reason",
    )


def review_queue(
    spark: SparkSession,
    source: str,
    saved_dir: str | None = None,
    review_fraction: float = REVIEW_FRACTION,
) -> DataFrame:
    """Return the ranked expenses flagged for review, with their details and review reasons."""
    return anomalies.build_review_queue(
        Books(spark, source, saved_dir).review(review_fraction).scored
    )


def anomaly_summary(
    spark: SparkSession,
    source: str,
    saved_dir: str | None = None,
    review_fraction: float = REVIEW_FRACTION,
) -> DataFrame:
    """Summarize the size and value of the review queue relative to total scored spend."""
    return anomalies.build_review_summary(
        Books(spark, source, saved_dir).review(review_fraction)
    )


def fact_expense(
    spark: SparkSession, source: str, saved_dir: str | None = None
) -> DataFrame:
    """Return all expenses, scorable or not, with risk score, flag, reason and peer ratios."""
    return Books(spark, source, saved_dir).reviewed_expenses


def review_spend_by_group(
    spark: SparkSession,
    source: str,
    saved_dir: str | None = None,
    filters: Filters | None = None,
) -> DataFrame:
    """Return spend and review queue measures overall, by department and by vendor."""
    star = LiveStarSchema(Books(spark, source, saved_dir), with_reviews=True)
    return reports.review_spend_by_group(star, filters)


def review_spend_by_month(
    spark: SparkSession,
    source: str,
    saved_dir: str | None = None,
    filters: Filters | None = None,
) -> DataFrame:
    """Return spend and review queue measures per calendar month."""
    star = LiveStarSchema(Books(spark, source, saved_dir), with_reviews=True)
    return evaluate(star, reports.REVIEW_MEASURES, ["year_month"], filters)


def payment_peer_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Return payments that are unusually large for their customer."""
    return peers.payment_outliers(Books(spark, source).ledger("payments"))
