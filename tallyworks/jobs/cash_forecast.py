"""Forecast company cash flow and per-department expenses."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators import forecasting, weekly
from tallyworks.operators.frames import side_by_side
from tallyworks.sources.curated import CuratedLayer
from tallyworks.sources.scratch import materialize, scratch_scope
from tallyworks.sources.store import TableStore

logger = logging.getLogger(__name__)

INPUTS = ("payments_clean", "expenses_clean")
HISTORY_TABLE = "weekly_cash_flow_history"
FORECAST_TABLE = "cash_flow_forecast"
REPORT = "cash_flow_forecast_metrics"
DEPARTMENT_FORECAST_TABLE = "department_expense_forecast"
SKIPPED_DEPARTMENTS_TABLE = "departments_not_forecast"


@scratch_scope()
def forecast_cash_flow(
    spark: SparkSession,
    output_dir: str,
    method: str | None = None,
    horizon: int = forecasting.HORIZON,
) -> DataFrame:
    """Write the weekly history and forecast collections, expenses and net cash flow.

    Unless ``method`` is set, each target uses the method with the lower holdout error.
    """
    forecasting.require_method(method)
    layer = CuratedLayer(spark, output_dir)
    store = TableStore(spark, output_dir)
    layer.require(*INPUTS)
    history = materialize(
        weekly.weekly_cash_flow(layer["payments_clean"], layer["expenses_clean"])
    )
    series = weekly.cash_series(history)
    forecasting.require_history(series)

    forecasts, errors = forecasting.forecast(series, method, horizon)
    saved = store.write_all(
        {
            HISTORY_TABLE: history,
            FORECAST_TABLE: forecasting.cash_outlook(forecasts).orderBy("week"),
        }
    )
    target_metrics = forecasting.build_champion_report(errors).agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("targets")
    )
    store.write_report(
        REPORT,
        side_by_side(
            target_metrics, forecasting.outlook_summary(saved[FORECAST_TABLE])
        ),
    )
    return saved[FORECAST_TABLE]


@scratch_scope()
def forecast_department_expenses(
    spark: SparkSession,
    output_dir: str,
    method: str | None = None,
    horizon: int = forecasting.HORIZON,
) -> DataFrame:
    """Forecast weekly expenses per department, using the best method for each by default.

    Departments with insufficient history are written to a separate table and do not fail the job.
    """
    forecasting.require_method(method)
    layer = CuratedLayer(spark, output_dir)
    store = TableStore(spark, output_dir)
    series = materialize(weekly.department_series(layer["expenses_clean"]))
    has_enough_history = forecasting.has_enough_history()
    skipped = series.filter(~has_enough_history).select(
        "department", F.size("amounts").alias("weeks")
    )
    if skipped_count := store.write(SKIPPED_DEPARTMENTS_TABLE, skipped).count():
        logger.warning(
            "Too new to forecast: %d departments in %s.",
            skipped_count,
            SKIPPED_DEPARTMENTS_TABLE,
        )

    forecasts = forecasting.forecast(
        series.filter(has_enough_history), method, horizon
    ).weeks.select(
        "department",
        "week",
        "selected_method",
        "baseline_mae",
        "model_mae",
        F.col("forecast_amount").alias("forecast_expenses"),
    )
    return store.write(DEPARTMENT_FORECAST_TABLE, forecasts)
