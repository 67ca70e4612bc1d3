"""Warehouse job variants that run plain SQL on raw ledgers, which may be catalog tables."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators import warehouse
from tallyworks.sources.ledgers import read_ledgers
from tallyworks.sources.store import TableStore

RECONCILIATION_TABLE = "warehouse_reconciliation"
AGING_TABLE = "warehouse_ar_aging"
REPORT = "warehouse_kpis"


def reconcile_in_warehouse(
    spark: SparkSession, raw_dir: str, output_dir: str
) -> DataFrame:
    """Reconcile the raw invoices directly and save the result for the other warehouse jobs."""
    ledgers = read_ledgers(spark, raw_dir, "invoices", "payments", "adjustments")
    return TableStore(spark, output_dir).write(
        RECONCILIATION_TABLE, warehouse.reconcile(**ledgers)
    )


def age_in_warehouse(
    spark: SparkSession, output_dir: str, as_of: dt.date | None = None
) -> DataFrame:
    """Compute AR aging from the saved reconciliation as of the given date (default: today)."""
    store = TableStore(spark, output_dir)
    return store.write(
        AGING_TABLE, warehouse.age(store.read(RECONCILIATION_TABLE), as_of)
    )


def total_in_warehouse(spark: SparkSession, raw_dir: str, output_dir: str) -> DataFrame:
    """Aggregate revenue, cash, spend and budget, plus receivables from the saved reconciliation."""
    store = TableStore(spark, output_dir)
    ledgers = read_ledgers(
        spark, raw_dir, "invoices", "payments", "expenses", "budgets"
    )
    totals = warehouse.financial_totals(
        **ledgers, reconciliation=store.read(RECONCILIATION_TABLE)
    )
    return store.write_report(REPORT, totals)
