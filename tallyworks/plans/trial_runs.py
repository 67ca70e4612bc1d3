"""Run jobs and their upstream dependencies from the raw ledgers into a scratch directory.

A trial run previews a job's output on new ledgers without overwriting any published data.
"""

import datetime as dt
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyworks.concurrency import run_together
from tallyworks.jobs import (
    analytics,
    cash_forecast,
    collection_strategy,
    csv_exchange,
    curate,
    expense_anomalies,
    late_payment,
    ledgers_to_kpis,
    receivable_movements,
    refresh,
    star_export,
    validate,
    warehouse,
)
from tallyworks.operators import curation
from tallyworks.plans.books import Books
from tallyworks.sources.scratch import create_scratch_dir
from tallyworks.sources.store import TableStore

# The date of the current year-end close, at which the warehouse aging is signed off.
AS_OF_DATE = dt.date(2026, 1, 15)

# Maps each job input table to the function that builds it from the raw ledgers.
_INPUT_BUILDERS: dict[str, Callable[[Books], DataFrame]] = {
    "customers_clean": lambda books: books.ledger("customers"),
    "expenses_clean": lambda books: books.ledger("expenses"),
    "budgets_clean": lambda books: books.ledger("budgets"),
    "payments_clean": lambda books: curation.filter_applied_postings(
        books.ledger("payments"), books.trusted_ids
    ),
    "adjustments_clean": lambda books: curation.filter_applied_postings(
        books.ledger("adjustments"), books.trusted_ids
    ),
    "invoices_clean": lambda books: books.trusted,
    "unapplied_payments": lambda books: curation.unapplied(
        books.ledger("payments"), books.trusted_ids
    ),
    "invoice_reconciliation": lambda books: books.reconciliation,
    "invoice_analytics": lambda books: books.aged,
    "budget_variance": lambda books: books.budget_variance,
}


def validate_ledgers(spark: SparkSession, source: str) -> DataFrame:
    """Run the validation job and return its counts."""
    return validate.validate_ledgers(spark, source, create_scratch_dir(spark))


def curate_ledgers(spark: SparkSession, source: str) -> DataFrame:
    """Run the curation job and return its summary."""
    return curate.curate_ledgers(spark, source, create_scratch_dir(spark))


def build_financial_analytics(
    spark: SparkSession, source: str, as_of: dt.date | None = None
) -> DataFrame:
    """Run the analytics job and return its KPIs."""
    scratch_dir = _prepare_input_dir(spark, source, *analytics.INPUT_TABLES)
    return analytics.build_financial_analytics(spark, scratch_dir, as_of)


def roll_forward_receivables(spark: SparkSession, source: str) -> DataFrame:
    """Return the monthly AR roll-forward per customer, tied out to the reconciliation."""
    input_tables = (
        *receivable_movements.INPUTS,
        receivable_movements.RECONCILIATION_TABLE,
    )
    scratch_dir = _prepare_input_dir(spark, source, *input_tables)
    return receivable_movements.roll_forward_receivables(spark, scratch_dir)


def forecast_open_receivables(
    spark: SparkSession, source: str, as_of: dt.date | None = None
) -> DataFrame:
    """Forecast weekly collections for each open invoice over the next eight weeks."""
    scratch_dir = _prepare_input_dir(spark, source, *receivable_movements.INPUTS)
    return receivable_movements.forecast_open_receivables(spark, scratch_dir, as_of)


def run_ledgers_to_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Run the core pipeline and return control totals for its fifteen output tables."""
    return ledgers_to_kpis.run_ledgers_to_kpis(spark, source, create_scratch_dir(spark))


def export_curated_csv(spark: SparkSession, source: str) -> DataFrame:
    """Export the curated tables to CSV and return the row counts read back from the files."""
    scratch_dir = create_scratch_dir(spark)
    curate.curate_ledgers(spark, source, scratch_dir)
    return csv_exchange.export_saved_csv(spark, scratch_dir, create_scratch_dir(spark))


def train_late_payment_model(spark: SparkSession, source: str) -> DataFrame:
    """Run the training job and return its report for both models."""
    scratch_dir = _prepare_input_dir(spark, source, *late_payment.INPUTS)
    return late_payment.train_late_payment_model(spark, scratch_dir)


def score_open_invoices(spark: SparkSession, source: str) -> DataFrame:
    """Score open invoices with the selected model after saving and reloading it."""
    return late_payment.score_open_invoices(spark, prepare_model_dir(spark, source))


def evaluate_collection_strategy(spark: SparkSession, source: str) -> DataFrame:
    """Return the recommended decision threshold for a newly trained model."""
    scratch_dir = prepare_model_dir(spark, source)
    return collection_strategy.evaluate_collection_strategy(spark, scratch_dir)


def detect_expense_anomalies(spark: SparkSession, source: str) -> DataFrame:
    """Run the anomaly detection job and return the scored expenses."""
    scratch_dir = _prepare_input_dir(spark, source, "expenses_clean")
    return expense_anomalies.detect_expense_anomalies(spark, scratch_dir)


def anomaly_score_audit(spark: SparkSession, source: str) -> DataFrame:
    """Run the anomaly detection job and return each risk score with its saved peer statistics."""
    scratch_dir = _prepare_input_dir(spark, source, "expenses_clean")
    expense_anomalies.detect_expense_anomalies(spark, scratch_dir)
    return expense_anomalies.audit_anomaly_scores(spark, scratch_dir)


def forecast_cash_flow(spark: SparkSession, source: str) -> DataFrame:
    """Run the forecast job and return the cash flow forecast."""
    scratch_dir = _prepare_input_dir(spark, source, *cash_forecast.INPUTS)
    return cash_forecast.forecast_cash_flow(spark, scratch_dir)


def department_expense_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Forecast each department's expenses using its best-performing method."""
    scratch_dir = _prepare_input_dir(spark, source, "expenses_clean")
    return cash_forecast.forecast_department_expenses(spark, scratch_dir)


def export_star_schema(spark: SparkSession, source: str) -> DataFrame:
    """Fit all models, export the star schema and return the export summary."""
    return star_export.export_star_schema(spark, _prepare_all_models_dir(spark, source))


def ranked_risk_exports(spark: SparkSession, source: str) -> DataFrame:
    """Return the saved predictions and the exported risk fact table in file order."""
    scratch_dir = _prepare_all_models_dir(spark, source)
    star_export.export_star_schema(spark, scratch_dir)
    return star_export.list_risk_exports(spark, scratch_dir)


def refresh_all_with_restart(spark: SparkSession, source: str) -> DataFrame:
    """Simulate a restart by stopping a refresh after the analytics job and then resuming it."""
    scratch_dir = create_scratch_dir(spark)
    refresh.refresh(spark, source, scratch_dir, stop_after="build_financial_analytics")
    return refresh.refresh(spark, source, scratch_dir)


def sql_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Run the warehouse reconciliation and return the saved result."""
    return warehouse.reconcile_in_warehouse(spark, source, create_scratch_dir(spark))


def sql_ar_aging(
    spark: SparkSession, source: str, as_of: dt.date = AS_OF_DATE
) -> DataFrame:
    """Compute AR aging for every invoice in the warehouse."""
    scratch_dir = create_scratch_dir(spark)
    warehouse.reconcile_in_warehouse(spark, source, scratch_dir)
    return warehouse.age_in_warehouse(spark, scratch_dir, as_of)


def sql_financial_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Compute revenue, cash, receivables, expense and budget totals in the warehouse."""
    scratch_dir = create_scratch_dir(spark)
    warehouse.reconcile_in_warehouse(spark, source, scratch_dir)
    return warehouse.total_in_warehouse(spark, source, scratch_dir)


def prepare_model_dir(spark: SparkSession, source: str) -> str:
    """Run the training job and return the scratch directory containing its outputs."""
    scratch_dir = _prepare_input_dir(spark, source, *late_payment.INPUTS)
    late_payment.train_late_payment_model(spark, scratch_dir)
    return scratch_dir


def _prepare_all_models_dir(spark: SparkSession, source: str) -> str:
    input_tables = (*late_payment.INPUTS, *cash_forecast.INPUTS, "budget_variance")
    scratch_dir = _prepare_input_dir(spark, source, *input_tables)
    model_jobs = (
        late_payment.train_late_payment_model,
        expense_anomalies.detect_expense_anomalies,
        cash_forecast.forecast_cash_flow,
    )
    run_together(spark, *(partial(job, spark, scratch_dir) for job in model_jobs))
    return scratch_dir


def _prepare_input_dir(spark: SparkSession, source: str, *tables: str) -> str:
    """Write only the given curated or analytics tables to a scratch directory and return it."""
    books = Books(spark, source)
    scratch_dir = create_scratch_dir(spark)
    TableStore(spark, scratch_dir).write_all(
        {name: _INPUT_BUILDERS[name](books) for name in tables}
    )
    return scratch_dir
