"""Weekly forecasting that uses gradient boosting only when it beats a moving-average baseline.

The operators accept any number of series in the format produced by ``weekly``. Each series is
processed independently within a single row, so feature engineering, model fitting and recursive
forecasting need no window functions or shuffles.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.errors import InsufficientHistoryError
from tallyworks.functions.dates import add_weeks
from tallyworks.functions.money import money, sum_money
from tallyworks.functions.numbers import ratio, ratio_or_zero, round_half_up
from tallyworks.models import boosting
from tallyworks.operators.frames import alias_columns, repartition_evenly, stack
from tallyworks.operators.weekly import TARGETS
from tallyworks.sources.scratch import materialize

BASELINE = "rolling_4_baseline"
BOOSTING = "gradient_boosting"
METHODS = (BASELINE, BOOSTING)

# Forecast horizon, holdout length and minimum history required to fit a model, in weeks.
HORIZON = 8
HOLDOUT_WEEKS = 16
MINIMUM_WEEKS = 35

# Lags and rolling windows used as model features, and the baseline's window, in weeks.
LAGS = (1, 2, 4, 8)
ROLLING_WINDOWS = (4, 8)
BASELINE_WEEKS = 4

# Number of origins in a rolling-origin backtest, and target coverage of prediction intervals.
BACKTEST_ORIGINS = 16
INTERVAL_COVERAGE = 0.8

_HISTORY_COLUMNS = ("last_week", "amounts")
_LOOKBACK = max(*LAGS, *ROLLING_WINDOWS)
# Sum absolute errors as decimals so that a mean of exactly half a cent rounds up.
_EXACT_DECIMAL_TYPE = "decimal(36,18)"


class Forecast(NamedTuple):
    """Weekly forecasts for each series, and the holdout errors used to select its method."""

    weeks: DataFrame
    errors: DataFrame


def has_enough_history() -> Column:
    """Return whether a series is long enough to fit and evaluate a model."""
    return F.size("amounts") >= MINIMUM_WEEKS


def require_history(series: DataFrame) -> None:
    """Raise ``InsufficientHistoryError`` if there are no series or any series is too short."""
    min_length = series.agg(F.min(F.size("amounts"))).first()[0] or 0
    if min_length < MINIMUM_WEEKS:
        raise InsufficientHistoryError(
            f"Forecasting needs {MINIMUM_WEEKS} weeks; found {min_length}."
        )


def require_method(method: str | None) -> None:
    """Raise ``ValueError`` unless ``method`` is None or a supported forecast method."""
    if method not in (None, *METHODS):
        raise ValueError(
            f"Unknown forecast method {method!r}; choose from {', '.join(METHODS)}."
        )


def time_features(series: DataFrame) -> DataFrame:
    """Return ``actual``, the nine features and ``split`` for each week with a full lookback."""
    index = F.col("_index")
    return _explode_weeks_from(series, F.lit(_LOOKBACK)).select(
        *_key_columns(series),
        "week",
        "actual",
        *alias_columns(_features_at(index)),
        "split",
    )


def backtest(series: DataFrame) -> DataFrame:
    """Predict one week ahead with the baseline and with a model fitted on pre-holdout data."""
    return _backtest(series, F.lit(_LOOKBACK)).drop(*_HISTORY_COLUMNS)


def error_metrics(actual: Column, prediction: Column) -> dict[str, Column]:
    """Return aggregate expressions for unrounded MAE, RMSE and MAPE."""
    abs_error_decimal = F.abs(actual - prediction.cast(_EXACT_DECIMAL_TYPE))
    abs_error = abs_error_decimal.cast("double")
    return {
        "mae": ratio(F.sum(abs_error_decimal), F.count(abs_error_decimal)),
        "rmse": F.sqrt(F.avg(abs_error * abs_error)),
        "mape": F.avg(ratio(abs_error, F.greatest(F.abs(actual), F.lit(1)))),
    }


def holdout_errors(series: DataFrame) -> DataFrame:
    """Return both methods' unrounded holdout errors and the ``selected_method`` per series.

    The model is selected only if its MAE is lower after rounding to cents.
    """
    return _with_holdout_errors(series).drop(*_HISTORY_COLUMNS)


def build_champion_report(errors: DataFrame) -> DataFrame:
    """Round holdout errors for reporting and add the model's relative MAE change vs. baseline."""
    rounded = errors.withColumns(
        {
            f"{method}_{metric}": round_half_up(f"{method}_{metric}", places)
            for method in ("baseline", "model")
            for metric, places in {"mae": 2, "rmse": 2, "mape": 4}.items()
        }
    )
    mae_change = ratio_or_zero(
        money("model_mae") - money("baseline_mae"), "baseline_mae"
    )
    return rounded.withColumn(
        "model_mae_change_vs_baseline", round_half_up(mae_change, 4)
    )


def baseline_forecast(series: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Forecast recursively with a four-week moving average that includes earlier forecasts.

    Amounts are scaled to cents, where doubles divide by four exactly and preserve half cents.
    """

    def moving_average(history: Column, _step: Column) -> Column:
        recent = _latest(history, BASELINE_WEEKS)
        return F.aggregate(recent, F.lit(0.0), lambda acc, cents: acc + cents) / F.size(
            recent
        )

    return _forecast_recursively(
        series, _key_columns(series), moving_average, horizon, scale=100
    )


def model_forecast(series: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Fit a model on the full history and forecast recursively, using earlier forecasts as lags."""
    num_weeks = F.size("amounts")

    def predict_next(history: Column, step: Column) -> Column:
        return _predict(
            _build_features(history, add_weeks("last_week", step), num_weeks + step - 1)
        )

    return _forecast_recursively(
        _with_model(series, num_weeks), _key_columns(series), predict_next, horizon
    )


def forecast_by_method(series: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Forecast each series in a materialized table using its ``selected_method``."""
    uses_boosting = F.col("selected_method") == BOOSTING
    return stack(
        [
            model_forecast(series.filter(uses_boosting), horizon),
            baseline_forecast(series.filter(~uses_boosting), horizon),
        ]
    )


def forecast(
    series: DataFrame, method: str | None = None, horizon: int = HORIZON
) -> Forecast:
    """Backtest each series, then forecast it with the better method, or ``method`` if given."""
    require_method(method)
    evaluated = _with_holdout_errors(series)
    evaluated = materialize(
        evaluated.withColumn("selected_method", F.lit(method)) if method else evaluated
    )
    return Forecast(
        forecast_by_method(evaluated, horizon), evaluated.drop(*_HISTORY_COLUMNS)
    )


def cash_outlook(forecasts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Pivot weekly forecasts by target, adding net cash flow and any selected methods."""

    def pivot_by_target(column: str, name_template: str) -> dict[str, Column]:
        return {
            name_template.format(target): F.max(
                F.when(F.col("target") == target, F.col(column))
            )
            for target in TARGETS
            if column in forecasts.columns
        }

    amounts = pivot_by_target("forecast_amount", "forecast_{}")
    net_cash_flow = money(
        amounts["forecast_collections"] - amounts["forecast_expenses"]
    )
    methods = pivot_by_target("selected_method", "{}_method")
    return forecasts.groupBy(*keys, "week").agg(
        *alias_columns({**amounts, "forecast_net_cash_flow": net_cash_flow, **methods})
    )


def outlook_summary(outlook: DataFrame) -> DataFrame:
    """Return one row with the horizon, its first and last week, and the three forecast totals."""
    return outlook.agg(
        F.count("*").alias("forecast_horizon_weeks"),
        F.min("week").alias("forecast_start"),
        F.max("week").alias("forecast_end"),
        *[
            sum_money(f"forecast_{target}").alias(f"forecast_total_{target}")
            for target in TARGETS
        ],
        sum_money("forecast_net_cash_flow").alias("forecast_net_cash_flow"),
    )


def rolling_origin_errors(
    series: DataFrame, num_origins: int = BACKTEST_ORIGINS, horizon: int = HORIZON
) -> DataFrame:
    """Return the baseline's error metrics per ``horizon`` from a rolling-origin backtest."""
    forecasts = baseline_forecast(
        _series_at_origins(series, num_origins, horizon), horizon
    )
    errors = error_metrics(_actual_at_horizon(), F.col("unrounded_amount"))
    return forecasts.groupBy(*_key_columns(series), "horizon").agg(
        *alias_columns(errors)
    )


def prediction_intervals(
    series: DataFrame,
    coverage: float = INTERVAL_COVERAGE,
    num_origins: int = BACKTEST_ORIGINS,
    horizon: int = HORIZON,
) -> DataFrame:
    """Forecast each materialized series with prediction intervals at the target ``coverage``.

    The selected method is refitted and backtested at each past origin. A week's half-width is the
    conformal quantile of the absolute errors at that horizon, and is never less than an earlier
    week's. Weeks are not independent of each other, so the coverage is nominal.
    """
    quantile_rank = math.ceil((num_origins + 1) * coverage)
    if not 0 < quantile_rank <= num_origins:
        raise ValueError(
            f"{num_origins} origins cannot support a coverage of {coverage}."
        )
    keys = _key_columns(series)
    with_method = materialize(
        _with_holdout_errors(series).select(*series.columns, "selected_method")
    )
    all_origins = stack(
        [with_method, _series_at_origins(with_method, num_origins, horizon)]
    )

    amount = F.col("forecast_amount")
    is_current_origin = F.isnull("outcomes")
    sorted_errors = F.sort_array(F.collect_list(F.abs(_actual_at_horizon() - amount)))
    forecasts = (
        forecast_by_method(all_origins, horizon)
        .groupBy(*keys, "horizon", "selected_method")
        .agg(
            F.max("week").alias("week"),
            F.max(F.when(is_current_origin, amount)).alias("forecast_amount"),
            F.element_at(sorted_errors, quantile_rank).alias("error"),
        )
    )
    half_width = F.max("error").over(Window.partitionBy(*keys).orderBy("horizon"))
    return forecasts.select(
        *keys,
        "week",
        "horizon",
        "selected_method",
        amount,
        money(F.greatest(amount - half_width, F.lit(0))).alias("lower_bound"),
        money(amount + half_width).alias("upper_bound"),
        F.lit(coverage).alias("coverage"),
    )


def _key_columns(series: DataFrame) -> list[str]:
    return [name for name in series.columns if name not in _HISTORY_COLUMNS]


def _backtest(series: DataFrame, start_index: Column) -> DataFrame:
    fitted = _with_model(series, F.size("amounts") - HOLDOUT_WEEKS)
    features = _features_at(F.col("_index"))
    return _explode_weeks_from(fitted, start_index).select(
        *series.columns,
        "week",
        "split",
        "actual",
        features[f"rolling_{BASELINE_WEEKS}"].alias("baseline_prediction"),
        _predict(features).alias("model_prediction"),
    )


def _with_holdout_errors(series: DataFrame) -> DataFrame:
    """Add holdout errors and the resulting ``selected_method`` to each series."""
    errors = {
        f"{method}_{name}": metric
        for method in ("baseline", "model")
        for name, metric in error_metrics(
            F.col("actual"), F.col(f"{method}_prediction")
        ).items()
    }
    model_beats_baseline = round_half_up("model_mae", 2) < round_half_up(
        "baseline_mae", 2
    )
    return (
        _backtest(series, F.size("amounts") - HOLDOUT_WEEKS)
        .groupBy(*series.columns)
        .agg(
            F.min("week").alias("test_start"),
            F.max("week").alias("test_end"),
            *alias_columns(errors),
        )
        .withColumn(
            "selected_method",
            F.when(model_beats_baseline, BOOSTING).otherwise(BASELINE),
        )
    )


def _latest(amounts: Column | str, num_weeks: int) -> Column:
    return F.slice(
        amounts, F.greatest(F.size(amounts) - num_weeks + 1, F.lit(1)), num_weeks
    )


def _week_at(index: Column) -> Column:
    return add_weeks("last_week", index + 1 - F.size("amounts"))


def _explode_weeks_from(series: DataFrame, start_index: Column) -> DataFrame:
    """Explode each series into one row per week, from the zero-based ``start_index`` onward."""
    index = F.col("_index")
    num_weeks = F.size("amounts")
    return series.withColumn(
        "_index", F.explode(F.sequence(start_index, num_weeks - 1))
    ).withColumns(
        {
            "week": _week_at(index),
            "actual": F.col("amounts")[index],
            "split": F.when(index < num_weeks - HOLDOUT_WEEKS, "train").otherwise(
                "test"
            ),
        }
    )


def _build_features(history: Column, week: Column, trend: Column) -> dict[str, Column]:
    """Build a week's lag, rolling mean, seasonality and trend features, given prior amounts."""
    lags = [F.element_at(history, -lag) for lag in range(1, _LOOKBACK + 1)]
    angle = 2 * math.pi * F.weekofyear(week) / 52
    return {
        **{f"lag_{lag}": lags[lag - 1] for lag in LAGS},
        **{
            f"rolling_{n}": sum(lags[1:n], lags[0]).cast("double") / n
            for n in ROLLING_WINDOWS
        },
        "sin_week": round_half_up(F.sin(angle), 9),
        "cos_week": round_half_up(F.cos(angle), 9),
        "trend": trend,
    }


def _features_at(index: Column) -> dict[str, Column]:
    return _build_features(
        F.slice("amounts", index - _LOOKBACK + 1, _LOOKBACK), _week_at(index), index
    )


def _assemble_vector(features: dict[str, Column]) -> Column:
    return F.array(*[feature.cast("double") for feature in features.values()])


def _predict(features: dict[str, Column]) -> Column:
    return boosting.predict(F.col("_model"), _assemble_vector(features))


def _with_model(series: DataFrame, train_weeks: Column) -> DataFrame:
    """Add a ``_model`` fitted on the first ``train_weeks`` of each series."""
    indices = F.sequence(F.lit(_LOOKBACK), train_weeks - 1)
    feature_vectors = F.transform(
        indices, lambda index: _assemble_vector(_features_at(index))
    )
    targets = F.slice("amounts", _LOOKBACK + 1, train_weeks - _LOOKBACK).cast(
        "array<double>"
    )
    return boosting.fit_per_series(
        repartition_evenly(series), feature_vectors, targets, "_model"
    )


def _forecast_recursively(
    series: DataFrame,
    keys: list[str],
    predict_next: Callable[[Column, Column], Column],
    horizon: int,
    scale: int = 1,
) -> DataFrame:
    """Forecast each series one week at a time, working on amounts multiplied by ``scale``.

    Negative predictions are clipped to 0. Each prediction feeds into the next step unrounded.
    """
    if horizon < 1:
        raise ValueError(f"The horizon must be at least one week; got {horizon}.")

    def append_prediction(history: Column, step: Column) -> Column:
        return F.concat(
            history, F.array(F.greatest(predict_next(history, step), F.lit(0.0)))
        )

    recent = F.transform(
        _latest("amounts", _LOOKBACK), lambda x: (x * scale).cast("double")
    )
    extended = F.aggregate(
        F.sequence(F.lit(1), F.lit(horizon)), recent, append_prediction
    )
    predictions = F.posexplode(F.slice(extended, -horizon, horizon)).alias(
        "_index", "_amount"
    )
    step = F.col("_index") + 1
    amount = F.col("_amount") / scale
    return series.select(*keys, "last_week", predictions).select(
        *keys,
        add_weeks("last_week", step).alias("week"),
        step.alias("horizon"),
        money(amount).alias("forecast_amount"),
        amount.alias("unrounded_amount"),
    )


def _series_at_origins(series: DataFrame, num_origins: int, horizon: int) -> DataFrame:
    """Truncate each series at each backtest origin, with the following actuals as ``outcomes``."""
    weeks_ago = F.sequence(F.lit(horizon), F.lit(horizon + num_origins - 1))
    history_length = F.size("amounts") - F.col("_weeks_ago")
    return series.withColumn("_weeks_ago", F.explode(weeks_ago)).select(
        *_key_columns(series),
        add_weeks("last_week", -F.col("_weeks_ago")).alias("last_week"),
        F.slice("amounts", 1, history_length).alias("amounts"),
        F.slice("amounts", history_length + 1, horizon).alias("outcomes"),
    )


def _actual_at_horizon() -> Column:
    return F.element_at("outcomes", F.col("horizon"))
