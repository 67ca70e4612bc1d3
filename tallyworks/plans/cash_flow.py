"""Weekly cash flow history and forecasting queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators import forecasting, weekly
from tallyworks.operators.forecasting import BASELINE_WEEKS, HORIZON, BACKTEST_ORIGINS
from tallyworks.plans.books import Books


def weekly_cash_flow(spark: SparkSession, source: str) -> DataFrame:
    """Return weekly collections, expenses and net cash flow, with missing weeks zero-filled."""
    return Books(spark, source).weekly_cash


def time_features(spark: SparkSession, source: str) -> DataFrame:
    """Build lag, rolling, seasonal and trend features for both cash series and mark the holdout."""
    return forecasting.time_features(Books(spark, source).cash_series)


def forecast_backtest(spark: SparkSession, source: str) -> DataFrame:
    """Compare one-week-ahead predictions from the boosted model and the baseline."""
    return forecasting.backtest(Books(spark, source).cash_series)


def forecast_champion(spark: SparkSession, source: str) -> DataFrame:
    """Return both methods' holdout errors and the method selected for each target."""
    return forecasting.build_champion_report(
        forecasting.holdout_errors(Books(spark, source).cash_series)
    )


def recursive_baseline_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Forecast cash flow with a recursive four-week moving average."""
    return Books(spark, source).baseline_outlook


def recursive_model_forecast(
    spark: SparkSession, source: str, horizon: int = HORIZON
) -> DataFrame:
    """Forecast both targets with the boosted model, refitted on the full history."""
    forecast_df = forecasting.model_forecast(Books(spark, source).cash_series, horizon)
    return forecast_df.select("target", "week", "horizon", "forecast_amount")


def forecast_summary(
    spark: SparkSession, source: str, horizon: int = HORIZON
) -> DataFrame:
    """Return the cash forecast's date range and totals, using each target's selected method."""
    forecast_df = forecasting.forecast(
        Books(spark, source).cash_series, horizon=horizon
    ).weeks
    return forecasting.outlook_summary(forecasting.cash_outlook(forecast_df))


def forecast_prediction_intervals(
    spark: SparkSession, source: str, coverage: float = forecasting.INTERVAL_COVERAGE
) -> DataFrame:
    """Return the weekly forecast with lower and upper prediction bounds."""
    return forecasting.prediction_intervals(Books(spark, source).cash_series, coverage)


def customer_collections_forecast(
    spark: SparkSession, source: str, horizon: int = HORIZON
) -> DataFrame:
    """Return the baseline collections forecast for each customer with payment history."""
    books = Books(spark, source)
    series = weekly.customer_series(
        books.ledger("payments"), books.trusted, BASELINE_WEEKS
    )
    return forecasting.baseline_forecast(series, horizon).select(
        "customer_id", "week", F.col("forecast_amount").alias("forecast_collections")
    )


def rolling_origin_backtest(spark: SparkSession, source: str) -> DataFrame:
    """Backtest the baseline spend forecast and return its errors by department and horizon."""
    required_weeks = BASELINE_WEEKS + BACKTEST_ORIGINS - 1 + HORIZON
    series = weekly.department_series(
        Books(spark, source).ledger("expenses"), required_weeks
    )
    return forecasting.rolling_origin_errors(series)
