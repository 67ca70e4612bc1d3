"""Late-payment prediction queries: labeling, feature engineering and model scoring."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallyworks.models import late_payment
from tallyworks.models.preprocessing import Encoder, Scaler
from tallyworks.operators import outreach, risk_features
from tallyworks.operators.frames import alias_columns
from tallyworks.operators.risk_features import IDENTIFIER_COLUMNS, LABEL, filter_split
from tallyworks.plans.books import Books
from tallyworks.sources.scratch import materialize


def late_payment_label(
    spark: SparkSession, source: str, as_of: dt.date | None = None
) -> DataFrame:
    """Return the late-payment label for each invoice old enough to have a known outcome."""
    return Books(spark, source, as_of=as_of).labelled.select(
        *IDENTIFIER_COLUMNS, "due_date", LABEL
    )


def prior_payment_history(spark: SparkSession, source: str) -> DataFrame:
    """Return the customer's prior invoice count and late rate for each labeled invoice."""
    labeled_df = Books(spark, source).labelled
    return risk_features.with_payment_history(
        labeled_df.select(*IDENTIFIER_COLUMNS, LABEL)
    )


def point_in_time_payment_history(spark: SparkSession, source: str) -> DataFrame:
    """Return the customer's late-payment history as known on each trusted invoice's date."""
    books = Books(spark, source)
    postings = books.ledgers("payments", "adjustments")
    return risk_features.point_in_time_history(books.trusted, *postings)


def modeling_dataset(
    spark: SparkSession, source: str, as_of: dt.date | None = None
) -> DataFrame:
    """Return the label and the ten features for each labeled invoice."""
    return Books(spark, source, as_of=as_of).modeling_rows


def chronological_split(
    spark: SparkSession,
    source: str,
    train_fraction: float = risk_features.TRAIN_FRACTION,
) -> DataFrame:
    """Split the labeled invoices by date so that the test set follows the training set."""
    labeled_df = materialize(
        Books(spark, source).labelled.select("invoice_id", "invoice_date", LABEL)
    )
    return risk_features.chronological_split(labeled_df, train_fraction)


def impute_and_scale(spark: SparkSession, source: str) -> DataFrame:
    """Impute and standardize the numeric features using training set statistics."""
    split_df = Books(spark, source).split
    scaler = Scaler.fit(filter_split(split_df, "train"))
    return split_df.select("invoice_id", "split", *alias_columns(scaler.columns()))


def impute_and_encode(spark: SparkSession, source: str) -> DataFrame:
    """Impute categorical features and map them to one-hot indices fitted on the training set."""
    split_df = Books(spark, source).split
    encoded_df = Encoder.fit(filter_split(split_df, "train")).with_slots(split_df)
    return encoded_df.select(
        "invoice_id", "split", *encoded_df.columns[len(split_df.columns) :]
    )


def risk_logistic_regression(spark: SparkSession, source: str) -> DataFrame:
    """Score the test invoices with a class-balanced logistic regression."""
    return _score_test_split(Books(spark, source), late_payment.LOGISTIC_REGRESSION)


def risk_random_forest(spark: SparkSession, source: str) -> DataFrame:
    """Score the test invoices with a class-balanced random forest."""
    return _score_test_split(Books(spark, source), late_payment.RANDOM_FOREST)


def risk_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Return each test invoice's probabilities from both models and from the selected model."""
    return late_payment.hold_contest(Books(spark, source).split).predictions


def threshold_error_costs(
    spark: SparkSession,
    source: str,
    saved_dir: str | None = None,
    contact_cost: float = outreach.CONTACT_COST,
    miss_cost_rate: float = outreach.MISS_COST_RATE,
) -> DataFrame:
    """Return the selected model's false-negative and false-positive costs at each threshold.

    Reads predictions from ``saved_dir`` if given; otherwise fits the models first.
    """
    if saved_dir:
        predictions_df = Books(spark, source, saved_dir).predictions
    else:
        predictions_df = risk_predictions(spark, source)
    return outreach.threshold_costs(
        predictions_df, outreach.THRESHOLDS, contact_cost, miss_cost_rate
    )


def _score_test_split(books: Books, model_type: str) -> DataFrame:
    model = late_payment.fit_models(filter_split(books.split, "train"), [model_type])[
        model_type
    ]
    scored_df = model.score(filter_split(books.split, "test"))
    return scored_df.select("invoice_id", LABEL, "risk_probability")
