import random
from decimal import Decimal

import pytest

from tallyworks.errors import IntegrityError
from tallyworks.operators import outreach, reports
from tests.support import index_by_key, day, collect_rows

SCHEMA = """
    invoice_id string, customer_id string, invoice_date date, late_30_days int,
    invoice_amount decimal(18,2), selected_risk_probability double"""


def predictions(spark, labels, probabilities):
    rows = [
        (f"I{i:03}", "C1", day("2024-01-01"), label, Decimal(1000), probability)
        for i, (label, probability) in enumerate(zip(labels, probabilities))
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_operating_threshold_prefers_precision_and_falls_back_to_recall(spark):
    scored_df = predictions(spark, [1, 1, 0, 1, 1], [0.9, 0.6, 0.4, 0.35, 0.1])
    thresholds = outreach.select_operating_threshold(
        outreach.threshold_table(scored_df), [0.25, 0.7, 0.9]
    )
    assert index_by_key(
        thresholds, "minimum_recall_policy", "recommended_threshold", "policy_met"
    ) == {
        0.25: (0.6, True),
        0.7: (0.35, True),
        0.9: (0.2, False),
    }


def test_threshold_costs_trade_off_false_negatives_and_false_positives(spark):
    scored_df = predictions(spark, [1, 0, 1, 0], [0.9, 0.5, 0.4, 0.2])
    costs = outreach.threshold_costs(
        scored_df, [0.2, 0.4, 0.6], contact_cost=8, miss_cost_rate=0.05
    )
    columns = (
        "needless_contact_cost",
        "missed_late_cost",
        "saving_vs_no_screening",
        "is_cheapest",
    )
    assert index_by_key(costs, "threshold", *columns) == {
        0.2: (16, 0, 84, False),
        0.4: (8, 0, 92, True),
        0.6: (0, 50, 50, False),
    }


def test_segments_round_up_and_break_ties_by_invoice_id(spark):
    scored_df = predictions(spark, [0, 1] + [0] * 18 + [1], [0.5] * 21)
    segments = outreach.risk_concentration(scored_df, [0.01, 0.05])
    assert index_by_key(
        segments, "portfolio_fraction", "invoice_count", "late_capture_rate"
    ) == {
        0.01: (1, 0.0),
        0.05: (2, 0.5),
    }


def test_priority_threshold_is_inclusive(spark):
    fact_df = outreach.collection_risk(predictions(spark, [0, 0], [0.349999, 7 / 20]))
    assert index_by_key(fact_df, "collection_priority", "risk_percentile") == {
        "STANDARD": 0.5,
        "PRIORITY_REVIEW": 1.0,
    }


def test_collection_risk_raises_on_missing_required_column(spark):
    with pytest.raises(IntegrityError, match="invoice_date"):
        outreach.collection_risk(predictions(spark, [0], [0.1]).drop("invoice_date"))


def test_histogram_keeps_empty_bins_and_includes_upper_bound_in_last_bin(spark):
    tables = {"fact_collection_risk": predictions(spark, [0] * 4, [0.0, 0.3, 0.7, 1.0])}
    counts = [
        row["invoice_count"] for row in collect_rows(reports.risk_histogram(tables))
    ]
    assert counts == [1, 0, 0, 1, 0, 0, 0, 1, 0, 1]
