"""Build the curated layer from the raw ledgers."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks import schemas
from tallyworks.operators.curated_layer import curate_receivables, curation_summary
from tallyworks.operators.frames import require_unique
from tallyworks.sources.curated import CuratedLayer
from tallyworks.sources.ledgers import read_ledgers
from tallyworks.sources.scratch import scratch_scope
from tallyworks.sources.store import TableStore

TABLES = tuple(schemas.CURATED)
REPORT = "curation_summary"


def curate_ledgers(spark: SparkSession, raw_dir: str, output_dir: str) -> DataFrame:
    """Write the clean, exception and reconciliation tables, and return a curation summary."""
    raw_ledgers = read_ledgers(spark, raw_dir)
    layer = save_curated_layer(spark, output_dir, **raw_ledgers)
    return TableStore(spark, output_dir).write_report(
        REPORT, curation_summary(layer, raw_ledgers["invoices"])
    )


@scratch_scope()
def save_curated_layer(
    spark: SparkSession,
    output_dir: str,
    customers: DataFrame,
    invoices: DataFrame,
    payments: DataFrame,
    adjustments: DataFrame,
    expenses: DataFrame,
    budgets: DataFrame,
) -> dict[str, DataFrame]:
    """Curate the six ledgers, overwrite the curated layer and return its eleven tables."""
    require_unique(customers, ["customer_id"], "The customer master")
    tables = {
        "customers_clean": customers,
        "expenses_clean": expenses,
        "budgets_clean": budgets,
        **curate_receivables(customers, invoices, payments, adjustments),
    }
    return CuratedLayer.replace(spark, output_dir, tables)
