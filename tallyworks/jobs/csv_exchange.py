"""Import and export ledgers and saved tables as CSV with headers."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators.kpis import control_totals
from tallyworks.operators.profiling import profile_ledgers
from tallyworks.sources import files
from tallyworks.sources.curated import CuratedLayer
from tallyworks.sources.ledgers import read_ledgers
from tallyworks.sources.store import CsvStore, TableStore


def load_ledger_csv(
    spark: SparkSession, raw_dir: str, output_dir: str, splittable: bool = False
) -> DataFrame:
    """Load the six CSV ledgers into typed Parquet tables and profile the loaded data.

    Fails on a missing file, a header mismatch or a malformed value. The output directory can be
    used as ``raw_dir`` for any other job. Each file is read by a single task because fields may
    contain line breaks. If none do, set ``splittable`` to read large files in parallel.
    """
    files.require_distinct_paths(spark, raw_dir, output_dir)
    ledgers = read_ledgers(spark, raw_dir, splittable=splittable)
    return profile_ledgers(TableStore(spark, output_dir).write_all(ledgers))


def export_ledger_csv(spark: SparkSession, raw_dir: str, export_dir: str) -> DataFrame:
    """Export the six ledgers as CSV with headers and return their row counts.

    Overwrites any previous export.
    """
    files.require_distinct_paths(spark, raw_dir, export_dir)
    exported = CsvStore(spark, export_dir).write_all(read_ledgers(spark, raw_dir))
    return _row_counts(exported)


def export_saved_csv(
    spark: SparkSession, output_dir: str, export_dir: str
) -> DataFrame:
    """Export all saved tables as CSV with headers and return their row counts."""
    store = TableStore(spark, output_dir)
    layer = CuratedLayer(spark, output_dir)
    exported = CsvStore(spark, export_dir).write_all(
        {name: layer[name] for name in store.names()}
    )
    return _row_counts(exported)


def _row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    return control_totals(tables, dict.fromkeys(tables)).drop("amount_total")
