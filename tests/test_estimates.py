"""Check that sketch-based queries stay within their stated error bounds of the exact results."""

import numpy as np
import pandas as pd
import pytest

from tallyworks.operators import anomalies
from tallyworks.operators.peers import EXPENSE_PEERS
from tallyworks.plans import anomalies_sql, quality_sql
from tallyworks.plans.anomalies import approx_peer_medians, approx_review_cutoff
from tallyworks.plans.quality import approx_monthly_distinct_counts
from tests.support import index_by_key, expected_rows, collect_rows, sample_dir


@pytest.fixture(params=["larger sample", "awkward"])
def source(request, awkward) -> str:
    return awkward if request.param == "awkward" else sample_dir("sf0.01")


def is_approx_median(estimate, values: pd.Series) -> bool:
    return min((values <= estimate).mean(), (values >= estimate).mean()) >= 0.495


def test_peer_medians_are_within_rank_error_bound(spark, source):
    expenses = pd.DataFrame(expected_rows("FROM expenses WHERE amount > 0", source))
    groups = {
        (peer_type, peer): amounts
        for peer_type, column in EXPENSE_PEERS.items()
        for peer, amounts in expenses.groupby(column)["amount"]
    }
    estimates = collect_rows(approx_peer_medians(spark, source))
    assert len(estimates) == len(groups)
    for row in estimates:
        amounts = groups[row["peer_type"], row["peer"]]
        assert row["expense_count"] == len(amounts)
        assert is_approx_median(row["approx_median"], amounts)
        assert is_approx_median(
            row["approx_mad"], (amounts - row["approx_median"]).abs()
        )


def test_review_cutoffs_are_within_rank_error_bound(spark, source):
    ranked = expected_rows(anomalies_sql.ROBUST_SIGNAL_RANKING, source)
    signals = np.array(
        [row["robust_signal"] for row in ranked if row["robust_signal"] is not None]
    )
    estimates = collect_rows(approx_review_cutoff(spark, source))
    assert [row["review_fraction"] for row in estimates] == [0.01, 0.02, 0.05]
    for fraction, scored_count, cutoff, flagged_count in (
        row.values() for row in estimates
    ):
        assert (scored_count, flagged_count) == (
            len(signals),
            (signals >= cutoff).sum(),
        )
        assert (
            (signals > cutoff).mean() - 0.001
            <= fraction
            <= (signals >= cutoff).mean() + 0.001
        )


def test_cutoff_is_null_when_all_signals_are_null(spark):
    null_signals = spark.createDataFrame([(None,)], "robust_signal double")
    assert tuple(anomalies.approx_review_cutoffs(null_signals, [0.01]).first()) == (
        0.01,
        0,
        None,
        0,
    )


def test_distinct_counts_are_within_five_percent(spark, source):
    exact_rows = expected_rows(quality_sql.MONTHLY_DISTINCT_COUNTS, source)
    exact_by_period = index_by_key(exact_rows, "period", "raw_rows", "ids", "billed")
    estimates = approx_monthly_distinct_counts(spark, source)
    assert index_by_key(estimates, *estimates.columns) == {
        period: (
            row_count,
            *(pytest.approx(count, rel=0.05, abs=2) for count in distinct_counts),
        )
        for period, (row_count, *distinct_counts) in exact_by_period.items()
    }
