"""Core pipeline that runs validation, curation and analytics in one command."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyworks.concurrency import run_together
from tallyworks.jobs.analytics import build_financial_analytics
from tallyworks.jobs.curate import curate_ledgers
from tallyworks.jobs.validate import validate_ledgers
from tallyworks.operators.kpis import control_totals
from tallyworks.sources.store import TableStore

logger = logging.getLogger(__name__)

# The amount column used to reconcile each output table with the source ledgers.
CONTROL_TOTAL_COLUMNS = {
    "customers_clean": None,
    "expenses_clean": "amount",
    "budgets_clean": "budget_amount",
    "invoices_clean": "invoice_amount",
    "duplicate_invoice_rows": "invoice_amount",
    "quarantined_invoices": "invoice_amount",
    "payments_clean": "payment_amount",
    "unapplied_payments": "payment_amount",
    "adjustments_clean": "adjustment_amount",
    "orphan_adjustments": "adjustment_amount",
    "invoice_reconciliation": "outstanding_amount",
    "invoice_analytics": "positive_outstanding_amount",
    "ar_aging_summary": "outstanding_amount",
    "customer_ar_summary": "outstanding_ar",
    "budget_variance": "variance_amount",
}


def run_ledgers_to_kpis(
    spark: SparkSession, raw_dir: str, output_dir: str
) -> DataFrame:
    """Validate, curate and analyse the ledgers, and return control totals for the output tables."""
    findings, _ = run_together(
        spark,
        lambda: validate_ledgers(spark, raw_dir, output_dir).first(),
        lambda: curate_ledgers(spark, raw_dir, output_dir),
    )
    logger.info("Validation findings: %s", findings.asDict())
    build_financial_analytics(spark, output_dir)
    store = TableStore(spark, output_dir)
    return control_totals(
        {name: store.read(name) for name in CONTROL_TOTAL_COLUMNS},
        CONTROL_TOTAL_COLUMNS,
    )
