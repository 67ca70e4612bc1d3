"""Build the curated layer's tables and a summary that accounts for every raw row."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks import schemas
from tallyworks.concurrency import run_together
from tallyworks.functions.money import sum_money
from tallyworks.operators import curation
from tallyworks.operators.frames import side_by_side, split_by_bloom_filter
from tallyworks.operators.reconciliation import (
    adjustment_summary,
    payment_summary,
    finalise_reconciliation,
)
from tallyworks.sources.scratch import materialize, materialize_all

# Maps each reconciliation status to its count column in the summary.
_STATUS_FIELDS = {
    "PAID": "reconciled_paid",
    "PARTIALLY_PAID": "reconciled_partial",
    "UNPAID": "reconciled_unpaid",
    "OVERPAID": "reconciled_overpaid",
}


def curate_receivables(
    customers: DataFrame,
    invoices: DataFrame,
    payments: DataFrame,
    adjustments: DataFrame,
) -> dict[str, DataFrame]:
    """Return the three trusted tables, four exception tables and reconciliation, keyed by name.

    Exceptions are rare, so their ids are identified first from per-invoice aggregates. A Bloom
    filter selects the rows that might have those ids, and only they are shuffled to be classified.
    """
    duplicate_ids, payment_totals, adjustment_totals = materialize_all(
        invoices.groupBy("invoice_id").count().filter(F.col("count") > 1),
        payment_summary(payments),
        adjustment_summary(adjustments),
    )
    duplicate_candidates, unique_invoices = split_by_bloom_filter(
        invoices, duplicate_ids, "invoice_id"
    )
    deduplicated = curation.dedup_invoices(duplicate_candidates).unionByName(
        unique_invoices.withColumn("duplicate_count", F.lit(0))
    )
    classified = materialize(curation.classify_invoices(deduplicated, customers))
    trusted = classified.filter(curation.is_trusted())
    (applied_payments, unapplied_payments), (
        applied_adjustments,
        orphan_adjustments,
    ) = run_together(
        invoices.sparkSession,
        partial(_split_postings, payments, trusted, payment_totals, "payment_count"),
        partial(
            _split_postings, adjustments, trusted, adjustment_totals, "adjustment_count"
        ),
    )
    joined = trusted.join(payment_totals, "invoice_id", "left").join(
        adjustment_totals, "invoice_id", "left"
    )
    tables = {
        "invoices_clean": trusted,
        "duplicate_invoice_rows": curation.find_duplicate_invoices(
            duplicate_candidates, classified
        ),
        "quarantined_invoices": curation.get_quarantined_invoices(classified),
        "payments_clean": applied_payments,
        "unapplied_payments": unapplied_payments,
        "adjustments_clean": applied_adjustments,
        "orphan_adjustments": orphan_adjustments,
        "invoice_reconciliation": finalise_reconciliation(joined),
    }
    return {name: df.select(schemas.CURATED[name].names) for name, df in tables.items()}


def curation_summary(
    tables: Mapping[str, DataFrame], raw_invoices: DataFrame
) -> DataFrame:
    """Return a single-row summary of curation row counts and reconciliation totals."""

    def count_rows(df: DataFrame, alias: str, *extra_aggs) -> DataFrame:
        return df.agg(F.count("*").alias(alias), *extra_aggs)

    status = F.col("reconciliation_status")
    reconciliation_totals = count_rows(
        tables["invoice_reconciliation"],
        "reconciliation_rows",
        *[
            F.count_if(status == name).alias(field)
            for name, field in _STATUS_FIELDS.items()
        ],
        sum_money("invoice_amount").alias("total_invoice_value"),
        sum_money("paid_amount").alias("total_paid_value"),
        sum_money("outstanding_amount").alias("total_outstanding_value"),
    )
    unique_id_count = F.count_distinct("invoice_id").alias("unique_invoice_ids")
    repaired_count = F.count_if("due_date_repaired").alias("due_dates_repaired")
    unapplied_cash = sum_money("payment_amount").alias("unapplied_cash_value")
    return side_by_side(
        count_rows(raw_invoices, "raw_invoice_rows", unique_id_count),
        count_rows(tables["duplicate_invoice_rows"], "duplicate_rows_removed"),
        count_rows(tables["quarantined_invoices"], "invoices_quarantined"),
        count_rows(tables["invoices_clean"], "trusted_invoice_rows", repaired_count),
        count_rows(tables["unapplied_payments"], "unapplied_payments", unapplied_cash),
        count_rows(tables["orphan_adjustments"], "orphan_adjustments"),
        reconciliation_totals,
    ).select(
        "raw_invoice_rows",
        "unique_invoice_ids",
        "duplicate_rows_removed",
        "invoices_quarantined",
        "due_dates_repaired",
        "unapplied_payments",
        "orphan_adjustments",
        "trusted_invoice_rows",
        *reconciliation_totals.columns,
        "unapplied_cash_value",
    )


def _split_postings(
    postings: DataFrame, trusted: DataFrame, totals: DataFrame, count: str
) -> tuple[DataFrame, DataFrame]:
    """Return (applied, unapplied) postings, salting hot keys by column ``count`` of ``totals``."""
    counts = totals.select("invoice_id", F.col(count).alias("count"))
    unmatched_ids = materialize(
        counts.join(trusted, "invoice_id", "left_anti").select("invoice_id")
    )
    unmatched_candidates, applied = split_by_bloom_filter(
        postings, unmatched_ids, "invoice_id"
    )
    lookups = (
        split_by_bloom_filter(df, unmatched_ids, "invoice_id").candidates
        for df in (trusted, counts)
    )
    flagged = materialize(curation.mark_applied(unmatched_candidates, *lookups))
    is_applied = F.col("is_applied")
    false_positives = flagged.filter(is_applied).drop("is_applied")
    return applied.unionByName(false_positives), flagged.filter(~is_applied)
