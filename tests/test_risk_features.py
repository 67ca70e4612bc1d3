import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyworks import schemas
from tallyworks.errors import InsufficientHistoryError
from tallyworks.functions.money import money
from tallyworks.operators import risk_features
from tests.support import index_by_key, day, ledger, reconciled

HISTORY_SCHEMA = (
    "invoice_id string, customer_id string, invoice_date date, late_30_days int"
)


def test_label_applies_30_day_grace_period_and_excludes_ineligible_invoices(spark):
    invoices = [
        *({"invoice_id": invoice_id} for invoice_id in ("day 30", "day 31", "unpaid")),
        {"invoice_id": "just mature", "due_date": "2024-05-02"},
        {"invoice_id": "too young", "due_date": "2024-05-03"},
        {"invoice_id": "nothing owed", "invoice_amount": "0.01"},
        {"invoice_id": "no due date", "due_date": None},
    ]
    payments = [
        {"invoice_id": "day 30", "payment_date": "2024-03-10"},
        {"invoice_id": "day 31", "payment_date": "2024-03-11"},
    ]
    balances = reconciled(spark, invoices, payments)
    labelled_df = risk_features.label_invoices(balances, day("2024-06-01"))
    assert index_by_key(labelled_df, "invoice_id", "late_30_days") == {
        "day 30": 0,
        "day 31": 1,
        "unpaid": 1,
        "just mature": 1,
    }


@pytest.fixture
def labelled(spark):
    dates = {"B": "2024-01-01", "a": "2024-01-01", "A": "2024-02-01"}
    labels = {"B": 1, "a": 0, "A": 1}
    return spark.createDataFrame(
        [(i, "C1", day(dates[i]), labels[i]) for i in dates], HISTORY_SCHEMA
    )


def test_payment_history_orders_by_date_then_id_and_excludes_current_invoice(labelled):
    history = risk_features.with_payment_history(labelled)
    assert index_by_key(
        history, "invoice_id", "prior_invoice_count", "prior_late_rate"
    ) == {
        "B": (0, 0.0),
        "a": (1, 1.0),
        "A": (2, 0.5),
    }


def test_scoring_features_use_only_prior_labelled_invoices(spark, labelled):
    invoices = ledger(
        spark,
        "invoices",
        {"invoice_id": "a", "invoice_date": "2024-01-01"},
        {"invoice_id": "new", "invoice_date": "2024-03-01"},
        {"invoice_id": "newer", "invoice_date": "2024-04-01"},
        {"invoice_id": "other", "customer_id": "C2"},
    )
    customers = ledger(spark, "customers", {}, {})
    features = risk_features.scoring_features(invoices, labelled, customers)
    assert index_by_key(
        features, "invoice_id", "prior_invoice_count", "prior_late_rate"
    ) == {
        "a": (1, 1.0),
        "new": (3, 2 / 3),
        "newer": (3, 2 / 3),
        "other": (0, 0.0),
    }


def test_baseline_types_match_predictions_schema(labelled):
    invoices = labelled.withColumn("invoice_amount", money(F.lit(5)))
    baseline = risk_features.history_baseline(
        risk_features.chronological_split(invoices)
    )
    assert index_by_key(baseline, "invoice_id", "selected_risk_probability") == {
        "A": 0.5
    }
    expected_schema = schemas.select_fields(schemas.PREDICTIONS, *baseline.columns)
    assert baseline.schema.simpleString() == expected_schema.simpleString()


def make_invoice_dates_df(spark, num_dates: int):
    start_date = day("2024-01-01")
    dates = [start_date + dt.timedelta(offset) for offset in range(num_dates)] + [
        start_date
    ] * 50
    return spark.createDataFrame([(date,) for date in dates], "invoice_date date")


@pytest.mark.parametrize(("dates", "train_dates"), [(10, 8), (2, 1), (35, 28)])
def test_split_counts_distinct_dates_not_rows(spark, dates, train_dates):
    split_df = risk_features.chronological_split(
        make_invoice_dates_df(spark, dates)
    ).distinct()
    splits = [row.split for row in split_df.orderBy("invoice_date").collect()]
    assert splits == ["train"] * train_dates + ["test"] * (dates - train_dates)


def test_split_requires_two_distinct_dates(spark):
    with pytest.raises(InsufficientHistoryError):
        risk_features.chronological_split(make_invoice_dates_df(spark, 1))
