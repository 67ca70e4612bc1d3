"""Labels, features and the chronological train/test split for the late-payment models."""

import datetime as dt
import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.errors import InsufficientHistoryError
from tallyworks.functions.money import TOLERANCE
from tallyworks.functions.numbers import count_or_zero, holds, ratio_or_zero
from tallyworks.operators.frames import skew_join, stack
from tallyworks.operators.ranking import with_prefix_sums
from tallyworks.operators.receivables import AsOfDate, balance_spans, reporting_cutoff
from tallyworks.operators.reconciliation import is_open

LABEL = "late_30_days"
PROBABILITY = "selected_risk_probability"
GRACE_DAYS = 30
TRAIN_FRACTION = 0.8

# The ten input features of the late-payment models.
NUMERIC_FEATURES = (
    "invoice_amount",
    "payment_terms_days",
    "customer_tenure_days",
    "prior_invoice_count",
    "prior_late_rate",
    "invoice_month",
)
CATEGORICAL_FEATURES = ("credit_rating", "customer_size", "industry", "region")

IDENTIFIER_COLUMNS = ("invoice_id", "customer_id", "invoice_date")

# Per-row increments to a customer's running counts of invoices and late invoices.
_INCREMENT_COLUMNS = ("_invoices", "_late")


def is_mature(cutoff: Column) -> Column:
    """Check whether the grace period after the due date has elapsed as of the cutoff."""
    return F.datediff(cutoff, "due_date") >= GRACE_DAYS


def label_invoices(reconciliation: DataFrame, as_of: AsOfDate = None) -> DataFrame:
    """Label invoices with a known outcome: 1 if not settled within the grace period, else 0.

    Invoices whose grace period has not elapsed are excluded, since they would bias the labels
    toward on-time payment. Invoices with no amount due are also excluded.
    """
    has_known_outcome = is_mature(reporting_cutoff(reconciliation, as_of))
    return reconciliation.filter(
        has_known_outcome & (F.col("net_amount_due") > TOLERANCE)
    ).select(
        *IDENTIFIER_COLUMNS, "due_date", "invoice_amount", _late_label().alias(LABEL)
    )


def with_payment_history(labelled: DataFrame) -> DataFrame:
    """Add the count and late rate of the customer's prior invoices, ordered by date and ID."""
    return _with_history(_with_history_increments(labelled))


def point_in_time_history(
    trusted_invoices: DataFrame, payments: DataFrame, adjustments: DataFrame
) -> DataFrame:
    """Compute the customer's late-payment history as of the day before each invoice date.

    A prior invoice counts once its grace period has elapsed and while it has a net amount due, and
    its label can change with each posting. These deltas are aggregated per customer and day, which
    avoids an invoice self-join and limits each customer to one row per day.
    """
    maturity_date = F.greatest("invoice_date", F.date_add("due_date", GRACE_DAYS))
    invoices_with_due_date = trusted_invoices.filter(F.isnotnull("due_date"))
    spans = balance_spans(
        invoices_with_due_date, payments, adjustments, opening=maturity_date
    )
    boundary_events = F.stack(
        F.lit(2), F.col("since") + 1, F.lit(1), F.col("until") + 2, F.lit(-1)
    )
    deltas = (
        spans.filter(F.col("net_amount_due") > TOLERANCE)
        .select(
            "customer_id",
            _late_label().alias("late"),
            boundary_events.alias("day", "counted"),
        )
        .filter(F.isnotnull("day"))
    )
    invoice_days = trusted_invoices.select(
        *IDENTIFIER_COLUMNS, F.unix_date("invoice_date").alias("day")
    )
    cumulative_window = Window.partitionBy("customer_id").orderBy("day")
    daily_deltas = (
        stack([deltas, invoice_days])
        .groupBy("customer_id", "day")
        .agg(
            F.sum("counted").alias("counted"),
            F.sum(F.col("counted") * F.col("late")).alias("late"),
        )
    )
    cumulative_counts = daily_deltas.select(
        "customer_id",
        "day",
        count_or_zero(F.sum("counted").over(cumulative_window)).alias(
            "prior_invoice_count"
        ),
        count_or_zero(F.sum("late").over(cumulative_window)).alias("prior_late_count"),
    )
    late_rate = ratio_or_zero("prior_late_count", "prior_invoice_count")
    history = skew_join(invoice_days, cumulative_counts, ["customer_id", "day"], "left")
    return history.drop("day").withColumn("prior_late_rate", late_rate)


def modeling_dataset(labelled: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the label and the ten model features for each labelled invoice."""
    history = with_payment_history(
        labelled.select(*IDENTIFIER_COLUMNS, "invoice_amount", LABEL)
    )
    return _with_customer_features(history, customers).select(
        *IDENTIFIER_COLUMNS, LABEL, *NUMERIC_FEATURES, *CATEGORICAL_FEATURES
    )


def history_totals(labelled: DataFrame) -> DataFrame:
    """Return the total and late invoice counts per customer."""
    return labelled.groupBy("customer_id").agg(*_history_aggregates())


def scoring_features(
    invoices: DataFrame,
    labelled: DataFrame,
    customers: DataFrame,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Add the ten model features to ``invoices``, using payment history from ``labelled``.

    The two tables are unioned into one timeline per customer, which avoids joining every invoice
    to every earlier one. History before a customer's first scored invoice is aggregated into a
    single opening row. If ``totals`` from ``history_totals`` is provided, ``labelled`` only needs
    to go back to the earliest invoice being scored.
    """
    increments = _with_history_increments(labelled.select(*IDENTIFIER_COLUMNS, LABEL))
    if totals is not None:
        negated_totals = increments.groupBy("customer_id").agg(
            *[(-F.sum(name)).alias(name) for name in _INCREMENT_COLUMNS]
        )
        increments = stack([increments, negated_totals, totals])
    start_dates = invoices.groupBy("customer_id").agg(
        F.min("invoice_date").alias("_start")
    )
    in_scoring_period = F.col("invoice_date") >= F.col("_start")
    sort_keys = [
        F.when(in_scoring_period, F.col(name)).alias(name)
        for name in ("invoice_date", "invoice_id")
    ]
    history = (
        skew_join(increments, start_dates, ["customer_id"], "inner")
        .groupBy("customer_id", *sort_keys)
        .agg(*[F.sum(name).alias(name) for name in _INCREMENT_COLUMNS])
    )
    timeline = _with_history(
        stack([invoices.withColumn("_scored", F.lit(True)), history])
    )
    return _with_customer_features(
        timeline.filter("_scored").drop("_scored"), customers
    )


def train_cutoff(dataset: DataFrame, train_fraction: float = TRAIN_FRACTION) -> dt.date:
    """Return the last date in the earliest ``train_fraction`` of distinct invoice dates.

    Only distinct dates are collected to the driver: about 365 per year, regardless of row count.
    """
    distinct_dates = dataset.select("invoice_date").distinct()
    dates = sorted(row.invoice_date for row in distinct_dates.collect())
    if len(dates) < 2:
        raise InsufficientHistoryError(
            f"A split by time needs two or more distinct invoice dates; found {len(dates)}."
        )
    num_train_dates = math.floor(len(dates) * Fraction(str(train_fraction)))
    candidates = dates[:-1]
    return candidates[: max(num_train_dates, 1)][-1]


def chronological_split(
    dataset: DataFrame, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Assign rows on or before ``cutoff_date`` to ``train`` and the rest to ``test``."""
    cutoff = F.lit(train_cutoff(dataset, train_fraction))
    split = F.when(F.col("invoice_date") <= cutoff, "train").otherwise("test")
    return dataset.withColumns({"split": split, "cutoff_date": cutoff})


def filter_split(dataset: DataFrame, split_name: str) -> DataFrame:
    """Return the ``train`` or ``test`` rows of a chronological split."""
    return dataset.filter(F.col("split") == split_name)


def history_baseline(dataset: DataFrame) -> DataFrame:
    """Score the test rows using the customer's prior late rate as a model-free baseline.

    All training rows precede the test rows, so they are aggregated to one opening row per customer.
    """
    test_df = filter_split(dataset, "test").select(
        *IDENTIFIER_COLUMNS, LABEL, "invoice_amount"
    )
    train_totals = history_totals(filter_split(dataset, "train"))
    history = _with_history(
        stack([_with_history_increments(test_df), train_totals])
    ).filter(F.isnotnull("invoice_id"))
    return history.select(*test_df.columns, F.col("prior_late_rate").alias(PROBABILITY))


def _late_label() -> Column:
    paid_after_grace = F.datediff("last_payment_date", "due_date") > GRACE_DAYS
    return holds(paid_after_grace | is_open()).cast("int")


def _with_history_increments(labelled: DataFrame) -> DataFrame:
    return labelled.withColumns({"_invoices": F.lit(1), "_late": F.col(LABEL)})


def _history_aggregates() -> list[Column]:
    return [F.count("*").alias("_invoices"), F.sum(LABEL).alias("_late")]


def _with_history(timeline: DataFrame) -> DataFrame:
    """Add history features by summing ``_invoices`` and ``_late`` over each customer's prior rows.

    A row being scored has a null ``_late`` and sorts before the labelled row for the same invoice,
    which prevents label leakage.
    """
    history = with_prefix_sums(
        timeline,
        "customer_id",
        ["invoice_date", "invoice_id", F.asc_nulls_first("_late")],
        {"prior_invoice_count": F.col("_invoices"), "_prior_late": F.col("_late")},
    )
    late_rate = ratio_or_zero("_prior_late", "prior_invoice_count")
    return history.withColumn("prior_late_rate", late_rate).drop(
        "_prior_late", "_invoices", "_late"
    )


def _with_customer_features(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    profiles = customers.select(
        "customer_id", "signup_date", "payment_terms_days", *CATEGORICAL_FEATURES
    )
    tenure = F.datediff("invoice_date", "signup_date")
    derived_features = {
        "customer_tenure_days": F.when(tenure < 0, 0).otherwise(tenure),
        "invoice_month": F.month("invoice_date"),
    }
    joined = skew_join(
        invoices.drop(*profiles.columns[1:]), profiles, ["customer_id"], "left"
    )
    return joined.withColumns(derived_features).drop("signup_date")
