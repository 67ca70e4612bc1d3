import datetime as dt
import math
from decimal import Decimal
from itertools import repeat
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyworks.errors import InsufficientHistoryError
from tallyworks.models import boosting
from tallyworks.operators import forecasting, weekly
from tallyworks.plans import cash_flow
from tests.support import index_by_key, day, ledger, collect_rows

LAST_WEEK = day("2025-12-29")


def make_series_df(spark, **histories):
    rows = [
        (name, LAST_WEEK, [Decimal(f"{amount:.2f}") for amount in amounts])
        for name, amounts in histories.items()
    ]
    return spark.createDataFrame(
        rows, "name string, last_week date, amounts array<decimal(18,2)>"
    )


def generate_noisy_series(num_weeks: int, seed: int) -> np.ndarray:
    return (5000 + np.random.default_rng(seed).normal(0, 400, num_weeks)).round(2)


def payroll(num_weeks: int) -> np.ndarray:
    """Generate spend that doubles every other week, a pattern a moving average cannot capture."""
    return generate_noisy_series(num_weeks, 0) + 5000 * (np.arange(num_weeks) % 2)


def reference_huber_boosting(x: np.ndarray, y: np.ndarray):
    """Return Huber boosting fitted values via exhaustive split search, smallest left child first."""

    def build_tree(rows, residual, delta, depth):
        gradient = np.clip(residual[rows], -delta, delta)
        splits = []
        for feature in range(x.shape[1]) if depth < 3 else ():
            values, counts = np.unique(x[rows, feature], return_counts=True)
            splits += zip(
                counts.cumsum(), repeat(feature), (values[1:] + values[:-1]) / 2
            )
        best_gain, best_split = 0.0, None
        for left_count, feature, threshold in sorted(splits):
            is_left = x[rows, feature] <= threshold
            mean_diff = (gradient[is_left].mean() - gradient[~is_left].mean()) / delta
            gain = mean_diff**2 * left_count * (len(rows) - left_count)
            if gain > best_gain and not math.isclose(gain, best_gain, abs_tol=1e-18):
                best_gain = gain
                best_split = (feature, threshold, is_left)
        if best_split is None:
            median = np.median(residual[rows])
            leaf_value = median + np.clip(residual[rows] - median, -delta, delta).mean()
            return lambda sample: 0.03 * leaf_value
        feature, threshold, is_left = best_split
        left, right = (
            build_tree(rows[mask], residual, delta, depth + 1)
            for mask in (is_left, ~is_left)
        )
        return lambda sample: (
            left(sample) if sample[feature] <= threshold else right(sample)
        )

    fitted = np.full(len(y), np.median(y))
    for _ in range(250):
        tree = build_tree(
            np.arange(len(y)), y - fitted, np.quantile(np.abs(y - fitted), 0.9), 0
        )
        fitted += [tree(sample) for sample in x]
    return fitted


@pytest.mark.parametrize("seed", [4, 5, 7])
def test_booster_matches_brute_force_reference(spark, seed):
    rng = np.random.default_rng(seed)
    x = np.column_stack([rng.normal(size=30), rng.integers(0, 4, 30), np.ones(30)])
    y = 10 * x[:, 0] + 5 * x[:, 1] ** 2 + rng.standard_t(2, 30)
    df = spark.createDataFrame([(x.tolist(), y.tolist())], ["x", "y"])
    fitted = boosting.fit_per_series(df, F.col("x"), F.col("y"), "model")
    predictions = F.transform(
        "x", lambda sample: boosting.predict(F.col("model"), sample)
    )
    assert fitted.select(predictions).first()[0] == pytest.approx(
        reference_huber_boosting(x, y), abs=1e-9
    )


def test_weeks_start_on_monday_and_gaps_are_zero_filled(spark):
    payments = ledger(spark, "payments", {"payment_date": "2024-01-07"})
    expenses = ledger(spark, "expenses", {"expense_date": "2024-01-15"})
    assert index_by_key(
        weekly.weekly_cash_flow(payments, expenses), "week", "net_cash_flow"
    ) == {
        day("2024-01-01"): 100,
        day("2024-01-08"): 0,
        day("2024-01-15"): -10,
    }


def test_history_and_outlook_are_computed_per_entity(spark):
    payments = ledger(spark, "payments", {}).withColumn("entity", F.lit("north"))
    expenses = ledger(spark, "expenses", {}).withColumn("entity", F.lit("south"))
    history = weekly.weekly_cash_flow(payments, expenses, ["entity"])
    forecast = forecasting.baseline_forecast(
        weekly.cash_series(history, ["entity"]), horizon=1
    )
    outlook = forecasting.cash_outlook(forecast, ["entity"])
    assert index_by_key(outlook, "entity", "week", "forecast_net_cash_flow") == {
        "north": (day("2024-02-05"), 100),
        "south": (day("2024-01-15"), -10),
    }


def test_empty_history_returns_empty_forecast(spark):
    history = weekly.weekly_cash_flow(
        ledger(spark, "payments"), ledger(spark, "expenses")
    )
    assert forecasting.baseline_forecast(weekly.cash_series(history)).isEmpty()


def test_baseline_feeds_back_unrounded_values_and_is_non_negative(spark):
    histories = make_series_df(
        spark, rising=[9, 100, 200, 300, 400], short=[10, 20], refund=[-80, 8, 8, 8]
    )
    weeks = (
        forecasting.baseline_forecast(histories, horizon=4).orderBy("week").collect()
    )
    forecasts = {
        r.name: [str(w.forecast_amount) for w in weeks if w.name == r.name]
        for r in weeks
    }
    assert forecasts == {
        "rising": ["250.00", "287.50", "309.38", "311.72"],
        "short": ["15.00", "15.00", "15.00", "16.25"],
        "refund": ["0.00", "6.00", "5.50", "4.88"],
    }


def test_minimum_history_is_35_weeks(spark):
    with pytest.raises(InsufficientHistoryError, match="found 34"):
        forecasting.require_history(
            make_series_df(spark, a=generate_noisy_series(34, 1))
        )
    features = forecasting.time_features(
        make_series_df(spark, a=generate_noisy_series(35, 1))
    )
    assert index_by_key(features.groupBy("split").count(), "split", "count") == {
        "train": 11,
        "test": 16,
    }


def test_model_is_selected_only_where_it_beats_the_baseline(spark):
    forecast, errors = forecasting.forecast(
        make_series_df(spark, payroll=payroll(80), flat=[70.0] * 40)
    )
    assert index_by_key(errors, "name", "selected_method") == {
        "payroll": "gradient_boosting",
        "flat": "rolling_4_baseline",
    }
    amounts = {
        (r.name, r.horizon): float(r.forecast_amount) for r in forecast.collect()
    }
    for step in range(1, 9):
        assert amounts["flat", step] == 70
        assert amounts["payroll", step] == pytest.approx(
            5000 if step % 2 else 10_000, abs=900
        )


def test_champion_metrics_match_backtest_errors(spark, awkward):
    backtest = (
        cash_flow.forecast_backtest(spark, awkward).where("split = 'test'").toPandas()
    )
    for report in collect_rows(cash_flow.forecast_champion(spark, awkward)):
        holdout = backtest[backtest["target"] == report["target"]]
        actual = holdout["actual"].astype(float)
        assert (report["test_start"], report["test_end"]) == (
            min(holdout.week),
            max(holdout.week),
        )
        for method in ("baseline", "model"):
            errors = (actual - holdout[f"{method}_prediction"]).abs()
            relative_errors = errors / actual.abs().clip(lower=1)
            assert report[f"{method}_mae"] == round(errors.mean(), 2)
            assert report[f"{method}_rmse"] == round((errors**2).mean() ** 0.5, 2)
            assert report[f"{method}_mape"] == round(relative_errors.mean(), 4)


def test_holdout_weeks_do_not_leak_into_training(spark):
    changed = np.concatenate([payroll(60)[:-16], np.full(16, 1e6)])
    backtest = forecasting.backtest(
        make_series_df(spark, plain=payroll(60), changed=changed)
    )
    train = collect_rows(backtest.where("split = 'train'"))
    original_predictions, changed_predictions = (
        index_by_key(
            [row for row in train if row["name"] == name], "week", "model_prediction"
        )
        for name in ("plain", "changed")
    )
    assert original_predictions == changed_predictions


def test_forecast_is_independent_of_other_series(spark):
    other_series = {
        f"other {n}": generate_noisy_series(35 + 3 * n, n) * n for n in range(30)
    }

    def forecast_with(**extra_series) -> dict:
        forecast = forecasting.model_forecast(
            make_series_df(spark, own=generate_noisy_series(50, 99), **extra_series)
        )
        return index_by_key(forecast.where("name = 'own'"), "week", "unrounded_amount")

    assert forecast_with() == forecast_with(**other_series)


def test_recursive_forecast_rebuilds_features_from_prior_predictions(spark):
    history = payroll(60)
    forecast = forecasting.model_forecast(make_series_df(spark, a=history))
    amount_by_horizon = index_by_key(forecast, "horizon", "unrounded_amount")
    series = [Decimal(f"{amount:.2f}") for amount in history]
    series += [Decimal(amount_by_horizon[horizon]) for horizon in range(1, 9)]

    def build_features(index: int) -> list[float]:
        angle = (
            2
            * math.pi
            * (LAST_WEEK + dt.timedelta(weeks=index - 59)).isocalendar().week
            / 52
        )
        lags = [float(series[index - lag]) for lag in (1, 2, 4, 8)]
        means = [float(sum(series[index - n : index])) / n for n in (4, 8)]
        return [
            *lags,
            *means,
            round(math.sin(angle), 9),
            round(math.cos(angle), 9),
            float(index),
        ]

    x_train, x_future = (
        [build_features(index) for index in span]
        for span in (range(8, 60), range(60, 68))
    )
    df = spark.createDataFrame(
        [(x_train, list(map(float, series[8:60])), x_future)], ["x", "y", "next"]
    )
    fitted = boosting.fit_per_series(df, F.col("x"), F.col("y"), "model")
    expected = fitted.select(
        F.transform("next", lambda x: boosting.predict(F.col("model"), x))
    )
    assert list(map(float, series[60:])) == pytest.approx(
        expected.first()[0], rel=1e-12
    )


def test_intervals_widen_with_horizon_and_cover_most_holdout_weeks(spark):
    actuals = {f"s{seed}": generate_noisy_series(68, seed) for seed in range(12)}
    histories = make_series_df(
        spark, **{name: amounts[:60] for name, amounts in actuals.items()}
    )
    rows = forecasting.prediction_intervals(histories).orderBy("horizon").collect()
    covered = [
        row.lower_bound <= actuals[row.name][59 + row.horizon] <= row.upper_bound
        for row in rows
    ]
    assert len(covered) == 96 and 0.7 <= np.mean(covered) < 1
    for name in actuals:
        widths = [
            row.upper_bound - row.forecast_amount for row in rows if row.name == name
        ]
        assert widths == sorted(widths) and widths[0] > 0


def test_unknown_method_and_unsupported_coverage_are_rejected(spark):
    with pytest.raises(ValueError, match="Unknown forecast method"):
        forecasting.forecast(make_series_df(spark), "crystal_ball")
    with pytest.raises(ValueError, match="cannot support"):
        forecasting.prediction_intervals(make_series_df(spark), coverage=0.99)


def test_root_node_sort_is_reused_across_trees(monkeypatch):
    sort_spy = Mock(wraps=boosting._line_up)
    monkeypatch.setattr(boosting, "_line_up", sort_spy)
    examples = [[week, week % 3] for week in range(20)]
    _, feature, threshold, _ = boosting._fit(
        *boosting._pad_training_data([examples], [[0] * 10 + [9] * 10])
    )
    assert (feature[0, 0, 1], threshold[0, 0, 1]) == (0, 9.5)
    assert sort_spy.call_count == 1 + boosting.TREES * (boosting.DEPTH - 1)
