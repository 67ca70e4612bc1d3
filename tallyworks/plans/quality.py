"""Profiling and data quality queries for the raw ledgers."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators import profiling, quality
from tallyworks.sources.ledgers import read_ledger, read_ledgers

_CHECKED_LEDGERS = ("customers", "invoices", "payments", "expenses")


def ledger_profile(spark: SparkSession, source: str) -> DataFrame:
    """Compute row, null and distinct counts and control totals for every raw column."""
    return profiling.profile_ledgers(read_ledgers(spark, source))


def quality_rule_violations(spark: SparkSession, source: str) -> DataFrame:
    """Return every raw record that violates a quality rule, so violation counts are traceable."""
    return quality.rule_violations(**read_ledgers(spark, source, *_CHECKED_LEDGERS))


def key_integrity_audit(spark: SparkSession, source: str) -> DataFrame:
    """Check primary key uniqueness and referential integrity across the ledgers."""
    ledgers = read_ledgers(spark, source)
    return quality.audit_keys(ledgers, quality.LEDGER_KEYS, quality.LEDGER_REFERENCES)


def approx_monthly_distinct_counts(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct invoices and billed customers per month as a cheap volume check."""
    return quality.approx_monthly_volumes(read_ledger(spark, source, "invoices"))
