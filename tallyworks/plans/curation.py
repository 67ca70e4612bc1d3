"""Invoice deduplication, validation, quarantine and reconciliation queries."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks import schemas
from tallyworks.operators import curation, reconciliation
from tallyworks.operators.frames import checked_join
from tallyworks.plans.books import Books
from tallyworks.sources.scratch import materialize


def dedup_invoices(spark: SparkSession, source: str) -> DataFrame:
    """Return the first source row for each invoice ID, with its duplicate count."""
    return curation.dedup_invoices(Books(spark, source).ledger("invoices"))


def duplicate_evidence(spark: SparkSession, source: str) -> DataFrame:
    """Return the invoice rows dropped by deduplication, for auditing."""
    return curation.find_duplicate_invoices(Books(spark, source).ledger("invoices"))


def quarantine_invoices(spark: SparkSession, source: str) -> DataFrame:
    """Return invoices with no match in the customer master, with the quarantine reason."""
    invoices, customers = Books(spark, source).ledgers("invoices", "customers")
    return curation.quarantine_invoices(curation.dedup_invoices(invoices), customers)


def trusted_invoices(spark: SparkSession, source: str) -> DataFrame:
    """Return deduplicated invoices for known customers, with invalid due dates repaired."""
    invoices, customers = Books(spark, source).ledgers("invoices", "customers")
    trusted_df = curation.get_trusted_invoices(
        curation.dedup_invoices(invoices), customers
    )
    return trusted_df.select(schemas.TRUSTED_INVOICES.names)


def due_date_repairs(spark: SparkSession, source: str) -> DataFrame:
    """Return each repaired due date with its source value and the payment terms applied."""
    repaired_invoices = Books(spark, source).trusted.filter("due_date_repaired")
    return repaired_invoices.select(
        "invoice_id",
        "customer_id",
        "invoice_date",
        "source_due_date",
        "payment_terms_days",
        "due_date",
    )


def invoices_with_customers(spark: SparkSession, source: str) -> DataFrame:
    """Left join raw invoices to customers. Fails if the customer master has duplicate IDs."""
    return checked_join(
        *Books(spark, source).ledgers("invoices", "customers"), ["customer_id"]
    )


def unapplied_payments(spark: SparkSession, source: str) -> DataFrame:
    """Return payments with no matching trusted invoice."""
    books = Books(spark, source)
    return curation.unapplied(books.ledger("payments"), books.trusted_ids)


def orphan_adjustments(spark: SparkSession, source: str) -> DataFrame:
    """Return credits, refunds, write-offs and reversals with no matching trusted invoice."""
    books = Books(spark, source)
    return curation.unapplied(books.ledger("adjustments"), books.trusted_ids)


def payment_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return the payment total, count and date range for each trusted invoice with payments."""
    books = Books(spark, source)
    totals = reconciliation.payment_summary(books.ledger("payments"))
    return totals.join(books.trusted_ids, "invoice_id", "left_semi")


def adjustment_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return the signed adjustment total and count for each trusted invoice with adjustments."""
    books = Books(spark, source)
    totals = reconciliation.adjustment_summary(books.ledger("adjustments"))
    return totals.join(books.trusted_ids, "invoice_id", "left_semi")


def invoice_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Return the balance, status and payment timing of each trusted invoice."""
    return Books(spark, source).reconciliation


def unapplied_cash_candidates(spark: SparkSession, source: str) -> DataFrame:
    """Match unapplied payments to candidate open invoices by customer and outstanding amount."""
    books = Books(spark, source)
    balances = materialize(
        books.reconciliation["invoice_id", "customer_id", "outstanding_amount"]
    )
    unapplied_df = curation.unapplied(books.ledger("payments"), balances)
    return reconciliation.unapplied_cash_candidates(unapplied_df, balances)
