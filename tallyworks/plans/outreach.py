"""Queries for late-payment model evaluation and collections prioritization.

Every query reads the model predictions in ``saved_dir``. If it is omitted, the query uses the
baseline that a model must outperform: each customer's prior late-payment rate.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators import evaluation, outreach, reports
from tallyworks.operators.measures import Filters, evaluate
from tallyworks.plans.books import Books, LiveStarSchema

# Minimum recall targets: lenient, default and strict.
RECALL_POLICIES = (0.50, outreach.MINIMUM_RECALL, 0.90)


def classification_metrics(
    spark: SparkSession, source: str, saved_dir: str | None = None
) -> DataFrame:
    """Compute ROC AUC, average precision, the confusion matrix, precision, recall and F1."""
    return evaluation.classification_metrics(
        Books(spark, source, saved_dir).predictions
    )


def threshold_table(
    spark: SparkSession, source: str, saved_dir: str | None = None
) -> DataFrame:
    """Compute the flagged invoice count, precision and recall at each decision threshold."""
    return outreach.threshold_table(Books(spark, source, saved_dir).predictions)


def operating_threshold(
    spark: SparkSession, source: str, saved_dir: str | None = None
) -> DataFrame:
    """Select the highest-precision threshold that meets each minimum recall target."""
    return outreach.select_operating_threshold(
        threshold_table(spark, source, saved_dir), RECALL_POLICIES
    )


def risk_concentration(
    spark: SparkSession, source: str, saved_dir: str | None = None
) -> DataFrame:
    """Compute late invoices captured and invoice value for the top portfolio fractions by risk."""
    return outreach.risk_concentration(Books(spark, source, saved_dir).predictions)


def fact_collection_risk(
    spark: SparkSession, source: str, saved_dir: str | None = None
) -> DataFrame:
    """Return each scored invoice with its priority label and portfolio-wide risk percentile."""
    return Books(spark, source, saved_dir).ranked_predictions


def risk_histogram(
    spark: SparkSession,
    source: str,
    saved_dir: str | None = None,
    filters: Filters | None = None,
) -> DataFrame:
    """Return a ten-bin histogram of the predicted probabilities."""
    return reports.risk_histogram(
        LiveStarSchema(Books(spark, source, saved_dir)), filters
    )


def risk_by_segment(
    spark: SparkSession,
    source: str,
    saved_dir: str | None = None,
    filters: Filters | None = None,
) -> DataFrame:
    """Compare predicted and actual late rates overall and by credit rating, industry and size."""
    return reports.risk_by_segment(
        LiveStarSchema(Books(spark, source, saved_dir)), filters
    )


def risk_by_month(
    spark: SparkSession,
    source: str,
    saved_dir: str | None = None,
    filters: Filters | None = None,
) -> DataFrame:
    """Compare predicted and actual late rates by invoice month to monitor score drift."""
    star_schema = LiveStarSchema(Books(spark, source, saved_dir))
    return evaluate(star_schema, reports.RISK_MEASURES, ["year_month"], filters)


def priority_worklist(
    spark: SparkSession,
    source: str,
    saved_dir: str | None = None,
    filters: Filters | None = None,
) -> DataFrame:
    """Return priority invoices ranked by risk, with their customer and outstanding balance."""
    star_schema = LiveStarSchema(Books(spark, source, saved_dir), with_percentiles=True)
    return reports.priority_worklist(star_schema, filters)
