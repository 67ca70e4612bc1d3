"""Route raw rows to trusted tables and exception tables without dropping any.

A trusted invoice is the first source row for its id, provided its customer exists in the customer
master. All other rows go to exception tables with enough detail for an analyst to trace them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks import schemas
from tallyworks.functions.numbers import holds
from tallyworks.operators.frames import first_per_key, salted_join, skew_join

TRUSTED = "trusted"


def dedup_invoices(invoices: DataFrame) -> DataFrame:
    """Keep the first source row per invoice id and count the others in ``duplicate_count``."""
    return first_per_key(
        invoices, ["invoice_id"], "source_seq", duplicate_count=F.count("*") - 1
    )


def find_duplicate_invoices(
    invoices: DataFrame, first_rows: DataFrame | None = None
) -> DataFrame:
    """Return every source row after the first for each invoice id, unchanged.

    Pass the deduplicated ``first_rows``, if available, to avoid a shuffle.
    """
    if first_rows is None:
        first_rows = invoices.groupBy("invoice_id").agg(
            F.min("source_seq").alias("source_seq"),
            (F.count("*") - 1).alias("duplicate_count"),
        )
    duplicate_ids = first_rows.filter(F.col("duplicate_count") > 0).select(
        "invoice_id", F.col("source_seq").alias("first_seq")
    )
    joined = skew_join(invoices, duplicate_ids, ["invoice_id"], "inner")
    return joined.filter(F.col("source_seq") > F.col("first_seq")).drop("first_seq")


def quarantine_invoices(first_rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Return deduplicated invoices whose customer is null or unknown, with a quarantine reason."""
    return get_quarantined_invoices(classify_invoices(first_rows, customers))


def get_trusted_invoices(first_rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Return deduplicated invoices of known customers, repairing due dates that precede issue.

    Adds ``payment_terms_days``, ``due_date_repaired`` and the original ``source_due_date``.
    """
    terms = customers.select("customer_id", "payment_terms_days")
    return _repair_due_dates(
        skew_join(first_rows, terms, ["customer_id"], "inner"), F.lit(True)
    )


def classify_invoices(first_rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Return trusted and quarantined invoices in one DataFrame, labelled by ``disposition``."""
    terms = customers.select(
        "customer_id", "payment_terms_days", F.lit(TRUSTED).alias("disposition")
    )
    reason = F.when(F.isnull("customer_id"), "missing_customer_id").otherwise(
        "unknown_customer_id"
    )
    classified = skew_join(first_rows, terms, ["customer_id"], "left").withColumn(
        "disposition", F.coalesce("disposition", reason)
    )
    return _repair_due_dates(classified, is_trusted())


def is_trusted() -> Column:
    """Return whether a classified invoice passed validation."""
    return F.col("disposition") == TRUSTED


def get_quarantined_invoices(classified: DataFrame) -> DataFrame:
    """Return invoices that failed validation, with their source values and quarantine reason."""
    reason = F.col("disposition").alias("quarantine_reason")
    return classified.filter(~is_trusted()).select(*schemas.INVOICES.names, reason)


def restore_source_rows(invoices: DataFrame) -> DataFrame:
    """Restore the source schema and original due dates of classified or trusted invoices."""
    return invoices.withColumn("due_date", F.col("source_due_date")).select(
        schemas.INVOICES.names
    )


def trusted_ids(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the ``invoice_id`` of each trusted invoice, computed directly from the raw ledger.

    Customers are joined first, so deduplication aggregates a single flag and avoids a sort.
    """
    classified = classify_invoices(invoices, customers)
    trusted_flags = classified.groupBy("invoice_id").agg(
        F.min_by(is_trusted(), "source_seq").alias("passed")
    )
    return trusted_flags.filter("passed").select("invoice_id")


def latest_trusted_date(first_rows: DataFrame, customers: DataFrame) -> Column:
    """Return the latest trusted invoice date, pre-aggregating per customer before the join."""
    latest_dates = first_rows.groupBy("customer_id").agg(
        F.max("invoice_date").alias("latest")
    )
    return (
        latest_dates.join(customers, "customer_id", "left_semi")
        .agg(F.max("latest"))
        .scalar()
    )


def filter_applied_postings(postings: DataFrame, trusted: DataFrame) -> DataFrame:
    """Return the payments or adjustments that match a trusted invoice."""
    return salted_join(
        postings, trusted.select("invoice_id"), "invoice_id", "left_semi"
    )


def unapplied(postings: DataFrame, trusted: DataFrame) -> DataFrame:
    """Return the payments or adjustments whose invoice is null, unknown or quarantined."""
    return salted_join(
        postings, trusted.select("invoice_id"), "invoice_id", "left_anti"
    )


def mark_applied(
    postings: DataFrame, trusted: DataFrame, counts: DataFrame
) -> DataFrame:
    """Add ``is_applied``, indicating whether each payment or adjustment matches a trusted invoice.

    ``counts`` holds the posting ``count`` per invoice id and is used to salt hot keys.
    """
    applied_flags = trusted.select("invoice_id", F.lit(True).alias("is_applied"))
    return salted_join(postings, applied_flags, "invoice_id", "left", counts).fillna(
        False, "is_applied"
    )


def is_due_before_issue() -> Column:
    """Return whether the due date precedes the invoice date."""
    return F.col("due_date") < F.col("invoice_date")


def _repair_due_dates(invoices: DataFrame, is_eligible: Column) -> DataFrame:
    needs_repair = holds(is_eligible & is_due_before_issue())
    derived_due_date = F.date_add("invoice_date", F.col("payment_terms_days"))
    return invoices.withColumns(
        {
            "due_date": F.when(needs_repair, derived_due_date).otherwise(
                F.col("due_date")
            ),
            "due_date_repaired": needs_repair,
            "source_due_date": F.col("due_date"),
        }
    )
