"""Export the star schema for reporting tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.jobs.cash_forecast import FORECAST_TABLE
from tallyworks.jobs.expense_anomalies import SCORES_TABLE, UNSCORED_TABLE
from tallyworks.jobs.late_payment import PREDICTIONS_TABLE
from tallyworks.operators import outreach, star
from tallyworks.operators.frames import stack
from tallyworks.operators.ranking import with_file_order_row_number
from tallyworks.operators.risk_features import IDENTIFIER_COLUMNS, LABEL, PROBABILITY
from tallyworks.sources import files
from tallyworks.sources.curated import CuratedLayer
from tallyworks.sources.store import CsvStore, TableStore

INPUT_TABLES = (
    "customers_clean",
    "invoice_analytics",
    SCORES_TABLE,
    "budget_variance",
    PREDICTIONS_TABLE,
    FORECAST_TABLE,
)
EXPORT_DIR = "star"
REPORT = "star_summary"
RISK_FACT_TABLE = "fact_collection_risk"

# CSV works with any reporting tool. Parquet allows column pruning for measures on large tables.
STORES_BY_FORMAT = {"csv": CsvStore, "parquet": TableStore}


def saved_star(spark: SparkSession, output_dir: str) -> TableStore:
    """Return the store holding the latest export, for evaluating measures and reports."""
    manifest = files.read_json(spark, _manifest_path(output_dir)) or {"format": "csv"}
    return STORES_BY_FORMAT[manifest["format"]](spark, f"{output_dir}/{EXPORT_DIR}")


def export_star_schema(
    spark: SparkSession,
    output_dir: str,
    priority_threshold: float = outreach.PRIORITY_THRESHOLD,
    file_format: str = "csv",
) -> DataFrame:
    """Build the star schema from saved outputs, validate it, and export it.

    If validation fails, the previous export is left unchanged. The risk fact table is sorted by
    descending risk; the other fact tables are left unsorted because they are large.
    """
    if file_format not in STORES_BY_FORMAT:
        raise ValueError(
            f"Unknown format {file_format!r}; choose from {', '.join(STORES_BY_FORMAT)}."
        )
    store = TableStore(spark, output_dir)
    store.require(*INPUT_TABLES, UNSCORED_TABLE)
    tables = star.build_star(
        customers=CuratedLayer(spark, output_dir)["customers_clean"],
        aged=store.read_available("invoice_analytics"),
        expenses=star.expense_fact(
            store.read_available(SCORES_TABLE), store.read(UNSCORED_TABLE)
        ),
        variance=store.read_available("budget_variance"),
        predictions=store.read_available(PREDICTIONS_TABLE),
        outlook=store.read_available(FORECAST_TABLE),
        priority_threshold=priority_threshold,
    )
    star.require_integrity(tables)
    export_store = STORES_BY_FORMAT[file_format](spark, store.path(EXPORT_DIR))
    ranked = tables[RISK_FACT_TABLE].orderBy(outreach.risk_sort_order())
    export_store.write_all(
        {
            **tables,
            RISK_FACT_TABLE: ranked,
            "dim_aging_bucket": star.aging_buckets(spark),
        }
    )
    files.write_json(spark, _manifest_path(output_dir), {"format": file_format})
    return export_store.write_report(REPORT, star.star_summary(tables))


def list_risk_exports(spark: SparkSession, output_dir: str) -> DataFrame:
    """Union the saved predictions and exported risk fact table, each numbered in file order."""
    stores = {
        PREDICTIONS_TABLE: TableStore(spark, output_dir),
        RISK_FACT_TABLE: saved_star(spark, output_dir),
    }
    columns = (
        "stored_position",
        *IDENTIFIER_COLUMNS,
        LABEL,
        "invoice_amount",
        PROBABILITY,
    )
    return stack(
        with_file_order_row_number(store[name], "stored_position").select(
            F.lit(name).alias("table_name"), *columns
        )
        for name, store in stores.items()
    )


def _manifest_path(output_dir: str) -> str:
    return f"{output_dir}/{EXPORT_DIR}/export.json"
