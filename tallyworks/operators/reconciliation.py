"""Reconcile invoices with their payments and adjustments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks import schemas
from tallyworks.functions.money import (
    TOLERANCE,
    money,
    money_or_zero,
    to_cents,
    sum_money,
)
from tallyworks.functions.numbers import count_or_zero, holds
from tallyworks.operators import curation
from tallyworks.operators.frames import split_by_bloom_filter, skew_join

# A change in any of these columns marks an invoice as updated.
TRACKED_COLUMNS = (
    "customer_id",
    "due_date",
    "net_amount_due",
    "paid_amount",
    "payment_count",
    "outstanding_amount",
    "reconciliation_status",
)


def is_open() -> Column:
    """Return whether the outstanding amount exceeds ``TOLERANCE``."""
    return F.col("outstanding_amount") > TOLERANCE


def payment_aggregates() -> list[Column]:
    """Return the payment aggregate expressions used to reconcile an invoice."""
    return [
        sum_money("payment_amount").alias("paid_amount"),
        F.count("payment_id").alias("payment_count"),
        F.min("payment_date").alias("first_payment_date"),
        F.max("payment_date").alias("last_payment_date"),
    ]


def adjustment_aggregates() -> list[Column]:
    """Return the adjustment aggregate expressions used to reconcile an invoice."""
    return [
        sum_money("adjustment_amount").alias("adjustment_amount"),
        F.count("adjustment_id").alias("adjustment_count"),
    ]


def payment_summary(payments: DataFrame) -> DataFrame:
    """Return the payment total, count, and first and last dates per invoice ID."""
    return payments.groupBy("invoice_id").agg(*payment_aggregates())


def adjustment_summary(adjustments: DataFrame) -> DataFrame:
    """Return the signed adjustment total and count per invoice ID."""
    return adjustments.groupBy("invoice_id").agg(*adjustment_aggregates())


def reconcile(
    trusted: DataFrame, payments: DataFrame, adjustments: DataFrame
) -> DataFrame:
    """Compute the balance, status and payment timing of each trusted invoice."""
    return finalise_reconciliation(_with_posting_totals(trusted, payments, adjustments))


def reconcile_deduplicated(
    deduplicated_df: DataFrame,
    customers: DataFrame,
    payments: DataFrame,
    adjustments: DataFrame,
) -> DataFrame:
    """Compute the same result as ``reconcile`` from deduplicated but unvalidated invoices.

    Postings are joined before customers, while the invoices are still partitioned by ID from
    deduplication. This avoids a shuffle when the customer table is too large to broadcast.
    """
    invoice_totals_df = _with_posting_totals(deduplicated_df, payments, adjustments)
    return finalise_reconciliation(
        curation.get_trusted_invoices(invoice_totals_df, customers)
    )


def finalise_reconciliation(invoice_totals_df: DataFrame) -> DataFrame:
    """Derive the reconciliation columns from invoices joined with nullable posting totals."""
    paid_amount = money_or_zero("paid_amount")
    adjustment_amount = money_or_zero("adjustment_amount")
    net_due = money(F.col("invoice_amount") + adjustment_amount)
    balances_df = invoice_totals_df.withColumns(
        {
            "paid_amount": paid_amount,
            "payment_count": count_or_zero("payment_count"),
            "adjustment_amount": adjustment_amount,
            "adjustment_count": count_or_zero("adjustment_count"),
            "net_amount_due": net_due,
            "outstanding_amount": money(net_due - paid_amount),
            "days_to_last_payment": F.datediff("last_payment_date", "invoice_date"),
            "paid_late": holds(F.col("last_payment_date") > F.col("due_date")),
        }
    )
    return balances_df.withColumn("reconciliation_status", _status()).select(
        schemas.RECONCILIATION.names
    )


def unapplied_cash_candidates(
    unapplied_payments: DataFrame, reconciliation: DataFrame
) -> DataFrame:
    """Match each unapplied payment to the customer's open invoices that it would settle.

    Invoices are pre-aggregated by customer and amount within tolerance, which avoids a
    many-to-many join when many payments and invoices share an amount, such as a flat fee.
    """
    join_keys = ["customer_id", "_cents"]
    balance_cents = to_cents("outstanding_amount")
    tolerance_cents = int(TOLERANCE * 100)
    matching_cents = F.explode(
        F.sequence(balance_cents - tolerance_cents, balance_cents + tolerance_cents)
    ).alias("_cents")
    candidates_df = (
        reconciliation.filter(is_open())
        .select("customer_id", "invoice_id", matching_cents)
        .groupBy(*join_keys)
        .agg(F.count("*").alias("_matches"), F.min("invoice_id").alias("_match"))
    )
    payments = unapplied_payments.select(
        "payment_id", "customer_id", "payment_date", "payment_amount"
    )
    payment_cents_df = payments.withColumn("_cents", to_cents("payment_amount"))
    return skew_join(payment_cents_df, candidates_df, join_keys, "left").select(
        *payments.columns,
        count_or_zero("_matches").alias("candidate_count"),
        F.when(F.col("_matches") == 1, F.col("_match")).alias("suggested_invoice_id"),
    )


def reconciliation_changes(
    before_df: DataFrame, after_df: DataFrame, affected_df: DataFrame
) -> DataFrame:
    """Diff two reconciliations, returning every invoice with its ``change_type`` and new values.

    Only invoice IDs in ``affected_df`` are compared; all others are assumed unchanged.
    """
    ids_df = affected_df.select("invoice_id")
    before_split, after_split = (
        split_by_bloom_filter(df, ids_df, "invoice_id") for df in (before_df, after_df)
    )
    old_df, new_df = (
        df.select("invoice_id", F.struct(*TRACKED_COLUMNS).alias(name)).join(
            ids_df, "invoice_id"
        )
        for df, name in (
            (before_split.candidates, "old"),
            (after_split.candidates, "new"),
        )
    )
    change_type = (
        F.when(F.isnull("old"), "INSERTED")
        .when(F.isnull("new"), "DELETED")
        .when(F.col("old").eqNullSafe(F.col("new")), "UNCHANGED")
        .otherwise("UPDATED")
    )
    joined_df = old_df.join(new_df, "invoice_id", "full")
    unaffected_df = after_split.rest.unionByName(
        after_split.candidates.join(ids_df, "invoice_id", "left_anti")
    )
    return joined_df.select(
        "invoice_id", change_type.alias("change_type"), "new.*"
    ).union(unaffected_df.select("invoice_id", F.lit("UNCHANGED"), *TRACKED_COLUMNS))


def _with_posting_totals(
    invoices: DataFrame, payments: DataFrame, adjustments: DataFrame
) -> DataFrame:
    """Join payments and adjustments to invoices, pre-aggregating to avoid fan-out and key skew."""
    return invoices.join(payment_summary(payments), "invoice_id", "left").join(
        adjustment_summary(adjustments), "invoice_id", "left"
    )


def _status() -> Column:
    balance = F.col("outstanding_amount")
    return (
        F.when(balance.isNull(), "REVIEW")
        .when(balance < -TOLERANCE, "OVERPAID")
        .when(balance <= TOLERANCE, "PAID")
        .when(F.col("paid_amount") > TOLERANCE, "PARTIALLY_PAID")
        .otherwise("UNPAID")
    )
