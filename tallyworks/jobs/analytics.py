"""Build receivables aging, customer exposure, budget variance and KPIs."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators import budgets, kpis, receivables
from tallyworks.sources.curated import CuratedLayer
from tallyworks.sources.store import TableStore

INPUT_TABLES = (
    "invoice_reconciliation",
    "customers_clean",
    "unapplied_payments",
    "expenses_clean",
    "budgets_clean",
)
OUTPUT_TABLES = (
    "customer_ar_summary",
    "ar_aging_summary",
    "invoice_analytics",
    "budget_variance",
)
REPORT = "financial_kpis"


def build_financial_analytics(
    spark: SparkSession, output_dir: str, as_of: dt.date | None = None
) -> DataFrame:
    """Build and write the four analytics tables from the curated layer, and return the KPIs."""
    layer = CuratedLayer(spark, output_dir)
    store = TableStore(spark, output_dir)
    layer.require(*INPUT_TABLES)
    expenses = layer["expenses_clean"]
    aged_invoices, variance = store.write_all(
        {
            "invoice_analytics": receivables.age_invoices(
                layer["invoice_reconciliation"], as_of
            ),
            "budget_variance": budgets.budget_variance(
                expenses, layer["budgets_clean"]
            ),
        }
    ).values()
    store.write_all(
        {
            "ar_aging_summary": receivables.aging_summary(aged_invoices),
            "customer_ar_summary": receivables.customer_summary(
                aged_invoices, layer["customers_clean"]
            ),
        }
    )
    unapplied = layer["unapplied_payments"]
    kpi_df = kpis.financial_kpis(
        aged_invoices, unapplied, expenses, variance, only_unapplied=True
    )
    return store.write_report(REPORT, kpi_df)
