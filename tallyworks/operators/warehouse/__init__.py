"""Plain SQL implementations of reconciliation, aging and the KPIs, for use on named tables.

These queries run on the raw ledgers without quarantine, due-date repair or rounding tolerance, so
their results differ from the curated layer.
"""

import datetime as dt
from importlib import resources

from pyspark.sql import DataFrame


def reconcile(
    invoices: DataFrame, payments: DataFrame, adjustments: DataFrame
) -> DataFrame:
    """Compute the balance and status for each distinct raw invoice ID."""
    return invoices.sparkSession.sql(
        _load_sql("invoice_balances"),
        invoices=invoices,
        payments=payments,
        adjustments=adjustments,
    )


def age(reconciliation: DataFrame, report_date: dt.date | None = None) -> DataFrame:
    """Age all reconciled invoices, including closed ones, as of ``report_date`` (default today)."""
    return reconciliation.sparkSession.sql(
        _load_sql("invoice_ages"),
        args={"report_date": report_date},
        reconciliation=reconciliation,
    )


def financial_totals(
    invoices: DataFrame,
    payments: DataFrame,
    expenses: DataFrame,
    budgets: DataFrame,
    reconciliation: DataFrame,
) -> DataFrame:
    """Return total revenue, cash, open receivables, spend and budget as a single row."""
    return invoices.sparkSession.sql(
        _load_sql("financial_totals"),
        invoices=invoices,
        payments=payments,
        expenses=expenses,
        budgets=budgets,
        reconciliation=reconciliation,
    )


def _load_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
