import math

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyworks.models import isolation_forest, packed_forest
from tallyworks.models.isolation_forest import IsolationForest
from tallyworks.operators import anomalies, peers
from tests.support import index_by_key, ledger, collect_rows

AXES = ["x", "y", "z"]


@pytest.fixture(scope="module")
def points() -> np.ndarray:
    rng = np.random.default_rng(0)
    return np.column_stack(
        [rng.normal(size=900), rng.lognormal(size=900), rng.integers(0, 2, 900)]
    )


def compute_forest_scores(spark, points: np.ndarray, partitions: int = 1) -> np.ndarray:
    pdf = pd.DataFrame(points, columns=AXES).reset_index(names="id")
    df = spark.createDataFrame(pdf, "id long, x double, y double, z double")
    df = df.repartition(partitions)
    scores = index_by_key(
        IsolationForest.fit(df, "id", AXES).score(df, "score"), "id", "score"
    )
    return np.array([scores[index] for index in pdf["id"]])


def reference_forest_scores(points: np.ndarray, num_trees: int) -> np.ndarray:
    rng = np.random.default_rng(1)

    def average_path_length(n: int) -> float:
        return 2 * sum(1 / k for k in range(1, n)) - 2 * (n - 1) / n

    def compute_path_lengths(
        sample: np.ndarray, queries: np.ndarray, depth: int
    ) -> np.ndarray:
        splittable_features = np.flatnonzero(np.ptp(sample, axis=0))
        if depth == 8 or not len(splittable_features):
            return np.full(len(queries), depth + average_path_length(len(sample)))
        feature = rng.choice(splittable_features)
        threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        lengths = np.empty(len(queries))
        for compare in (np.less_equal, np.greater):
            mask = compare(queries[:, feature], threshold)
            lengths[mask] = compute_path_lengths(
                sample[compare(sample[:, feature], threshold)], queries[mask], depth + 1
            )
        return lengths

    path_lengths = [
        compute_path_lengths(rng.permutation(points)[:256], points, 0)
        for _ in range(num_trees)
    ]
    return 2 ** (-np.mean(path_lengths, axis=0) / average_path_length(256))


def test_forest_matches_reference_implementation(spark, points):
    assert (
        np.abs(
            compute_forest_scores(spark, points) - reference_forest_scores(points, 350)
        ).max()
        < 0.04
    )


def test_forest_is_independent_of_partitioning(spark, points):
    assert (
        compute_forest_scores(spark, points, 1)
        == compute_forest_scores(spark, points, 7)
    ).all()


def test_trees_sample_from_entire_large_table(spark):
    df = spark.range(2_000_000).withColumn("point", F.col("id"))
    samples = isolation_forest._oversample_per_tree(
        df, "id", 2_000_000, seed=1
    ).toPandas()
    assert (
        samples.groupby("tree").size().min() >= 256 and samples["tree"].nunique() == 350
    )
    assert samples["point"].nunique() > 0.95 * len(samples)


@pytest.mark.parametrize("rows", [0, 1, 2, 40])
def test_identical_rows_get_neutral_anomaly_score(spark, rows):
    assert compute_forest_scores(spark, np.ones((rows, 3))) == pytest.approx(
        [0.5] * rows
    )


def test_injected_outliers_rank_first_with_review_reasons(spark):
    rng = np.random.default_rng(2)
    inliers = [
        {"vendor": f"V{i % 12}", "amount": round(rng.lognormal(5, 0.4), 2)}
        for i in range(396)
    ]
    outliers = [
        {"expense_id": f"big {n}", "vendor": "V1", "amount": 4000 * n}
        for n in (1, 2, 3, 4)
    ]
    features = anomalies.expense_features(
        ledger(spark, "expenses", *inliers, *outliers)
    )
    review = anomalies.flag_expenses_for_review(anomalies.add_isolation_score(features))
    queue = collect_rows(
        anomalies.build_review_queue(review.scored).orderBy("queue_position")
    )
    assert [row["expense_id"] for row in queue] == ["big 4", "big 3", "big 2", "big 1"]
    for row in queue:
        reason_types = [
            reason.split(" ", 1)[1] for reason in row["review_reason"].split("; ")
        ]
        assert reason_types == [
            "vendor median",
            "category median",
            "department median",
            "1% multivariate anomaly score",
        ]


def test_equal_amounts_default_mad_to_one_and_tie_at_cutoff(spark):
    expenses = ledger(spark, "expenses", {}, {}, {})
    peer_stats = peers.peer_statistics(expenses)
    assert set(
        index_by_key(peer_stats, "peer_type", "mad", "mad_replaced").values()
    ) == {(1.0, True)}
    features = anomalies.add_vendor_baseline_score(
        anomalies.expense_features(expenses, peer_stats)
    )
    summary = anomalies.build_review_summary(
        anomalies.flag_expenses_for_review(features)
    ).first()
    assert (summary.review_rows, summary.median_nonreview_amount) == (3, None)


def test_empty_expenses_produce_empty_review(spark):
    features = anomalies.add_isolation_score(
        anomalies.expense_features(ledger(spark, "expenses"))
    )
    summary = anomalies.build_review_summary(
        anomalies.flag_expenses_for_review(features)
    ).first()
    assert tuple(summary) == (0, 0, 0.0, None, 0, 0, 0.0, None, None, None)


def test_exactly_four_times_median_does_not_trigger_alert(spark):
    peer_stats = peers.peer_statistics(ledger(spark, "expenses", {"amount": 10}))
    new_expenses = ledger(
        spark,
        "expenses",
        {"amount": 40},
        {"amount": "42.50", "vendor": "new", "department": None},
    )
    alerts = anomalies.find_ratio_alerts(new_expenses, peer_stats)
    assert index_by_key(alerts, "expense_id", "review_reason") == {
        "E2": "4.2x category median"
    }


def test_expense_with_null_peer_keys_is_retained(spark):
    null_peer_keys = dict.fromkeys(peers.EXPENSE_PEERS.values())
    [row] = collect_rows(
        anomalies.expense_features(ledger(spark, "expenses", null_peer_keys))
    )
    assert row["log_amount"] == pytest.approx(math.log(11))
    assert {
        row[name] for name in (*anomalies.FEATURE_COLUMNS[1:], "robust_signal")
    } == {None}


@pytest.mark.parametrize("amount", [0, None])
def test_expense_features_rejects_zero_or_null_amount(spark, amount):
    with pytest.raises(PySparkException, match="Only positive amounts.*E2"):
        anomalies.expense_features(
            ledger(spark, "expenses", {}, {"amount": amount})
        ).collect()


@pytest.mark.parametrize("fraction", [0, 1, -0.1, float("nan")])
def test_review_fraction_must_be_strictly_between_zero_and_one(spark, fraction):
    with pytest.raises(ValueError, match="strictly between"):
        anomalies.flag_expenses_for_review(ledger(spark, "expenses"), fraction)


def test_ties_and_nan_go_left_and_shallow_leaves_keep_their_value(spark):
    tree = packed_forest.Tree(8)
    tree.split(1, 0, 1.0)
    tree.split(3, 0, 2.0)
    for node in (2, 6, 7):
        tree.end(node, node)
    forest = packed_forest.PackedForest(
        *(np.array([field]) for field in vars(tree).values())
    )
    values = [-math.inf, 1.0, math.nan, 1.5, 2.0, math.inf]
    df = spark.createDataFrame([([value],) for value in values], "point array<double>")
    leaves = df.select(forest.mean_value(spark, F.col("point"))).collect()
    assert [leaf for [leaf] in leaves] == [2, 2, 2, 6, 6, 7]


def test_deep_tree_leaf_indices_use_one_byte_per_row():
    feature_bins = {0: np.array([0, 1], np.uint8)}
    split_ranks = [-1, 0, -1, -1]
    leaf_indices = packed_forest._find_leaf_indices(
        feature_bins, [0, 0], split_ranks, 1, np.arange(256, dtype=np.uint8)
    )
    assert (leaf_indices.tolist(), leaf_indices.itemsize) == ([0, 128], 1)
