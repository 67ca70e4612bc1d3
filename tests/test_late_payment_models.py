import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tallyworks.operators.risk_features import (
    CATEGORICAL_FEATURES,
    LABEL,
    NUMERIC_FEATURES,
)
from tallyworks.plans import late_payment_sql
from tallyworks.plans.books import Books
from tallyworks.plans.late_payment import (
    risk_logistic_regression,
    risk_predictions,
    risk_random_forest,
)
from tests.support import index_by_key, expected_rows


@pytest.fixture(scope="module")
def train(spark, sample):
    return Books(spark, sample).split.where("split = 'train'")


@pytest.fixture(scope="module")
def held_out(spark, sample):
    """Return the test split with an unseen region or a null credit rating on some rows."""
    month = F.col("invoice_month")
    return (
        Books(spark, sample)
        .split.where("split = 'test'")
        .withColumns(
            {
                "region": F.when(month == 8, "Unseen").otherwise(F.col("region")),
                "credit_rating": F.when(month != 11, F.col("credit_rating")),
            }
        )
    )


def build_design_matrix(pdf: pd.DataFrame, train_pdf: pd.DataFrame) -> np.ndarray:
    columns = [np.ones(len(pdf))]
    for name in NUMERIC_FEATURES:
        median = train_pdf[name].astype(float).median()
        train_values, values = (
            df[name].astype(float).fillna(median) for df in (train_pdf, pdf)
        )
        columns.append((values - train_values.mean()) / train_values.std(ddof=0))
    for name in CATEGORICAL_FEATURES:
        values = pdf[name].fillna(train_pdf[name].mode().min())
        columns += [
            values == category for category in train_pdf[name].dropna().unique()
        ]
    return np.column_stack(columns)


def reference_logistic_probabilities(
    train_pdf: pd.DataFrame, test_pdf: pd.DataFrame
) -> dict[str, float]:
    """Score test rows with a class-balanced, L2-regularized logistic regression (Newton solver)."""
    x = build_design_matrix(train_pdf, train_pdf)
    y = train_pdf[LABEL].to_numpy()
    sample_weight = len(y) / (2 * np.bincount(y)[y])
    penalty = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    beta = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ beta))
        hessian = (x.T * sample_weight * p * (1 - p)) @ x + penalty
        beta -= np.linalg.solve(
            hessian, x.T @ (sample_weight * (p - y)) + penalty @ beta
        )
    return dict(
        zip(
            test_pdf["invoice_id"],
            1 / (1 + np.exp(-build_design_matrix(test_pdf, train_pdf) @ beta)),
        )
    )


def test_logistic_regression_matches_reference_on_edge_case_ledgers(spark, awkward):
    pdf = Books(spark, awkward).split.toPandas()
    expected = reference_logistic_probabilities(
        pdf[pdf.split == "train"], pdf[pdf.split == "test"]
    )
    scores = index_by_key(
        risk_logistic_regression(spark, awkward), "invoice_id", "risk_probability"
    )
    assert scores == pytest.approx(expected, rel=0.005)


def test_predictions_match_sql_labels_and_standalone_random_forest(spark, awkward):
    predictions = risk_predictions(spark, awkward)
    test_split_sql = (
        f"FROM ({late_payment_sql.CHRONOLOGICAL_SPLIT}) WHERE split = 'test'"
    )
    labels = index_by_key(expected_rows(test_split_sql, awkward), "invoice_id", LABEL)
    assert index_by_key(predictions, "invoice_id", LABEL) == labels
    forest_df = risk_random_forest(spark, awkward)
    assert "Python" not in forest_df._jdf.queryExecution().executedPlan().toString()
    expected = pytest.approx(
        index_by_key(forest_df, "invoice_id", "risk_probability"), abs=5.1e-7
    )
    assert (
        index_by_key(predictions, "invoice_id", "random_forest_risk_probability")
        == expected
    )
