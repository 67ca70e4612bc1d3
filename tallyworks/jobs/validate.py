"""Count data quality rule violations in the raw ledgers."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators import quality
from tallyworks.sources.ledgers import read_ledgers
from tallyworks.sources.store import TableStore

REPORT = "validation_report"


def validate_ledgers(spark: SparkSession, raw_dir: str, output_dir: str) -> DataFrame:
    """Count violations of the seven data quality rules and save the report.

    A missing ledger fails the job; rule violations are only reported.
    """
    ledgers = read_ledgers(spark, raw_dir)
    report = quality.validation_report(
        ledgers["customers"],
        ledgers["invoices"],
        ledgers["payments"],
        ledgers["expenses"],
    )
    return TableStore(spark, output_dir).write_report(REPORT, report)
