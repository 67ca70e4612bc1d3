"""Streaming jobs that incrementally update invoice balances and weekly cash flow."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks import schemas
from tallyworks.concurrency import run_together
from tallyworks.operators import curation, reconciliation, weekly
from tallyworks.operators.frames import split_by_bloom_filter, stack
from tallyworks.schemas import DATE, MONEY
from tallyworks.sources.scratch import materialize
from tallyworks.streaming.runtime import StreamJob
from tallyworks.streaming.tables import AppendTable

WEEKLY_CASH_FLOW_SCHEMA = schemas.table(
    week=DATE, collections=MONEY, expenses=MONEY, net_cash_flow=MONEY
)


def reconcile_postings(job: StreamJob, trusted: DataFrame) -> DataFrame:
    """Apply incoming payments and adjustments and return the balance of every trusted invoice.

    The first micro-batch loads the invoices into the state store alongside their running totals,
    so later batches look up only their own invoice IDs and never scan the invoice table. Postings
    with no matching trusted invoice are written to the two exception tables. A Bloom filter
    limits the shuffle to postings that may be unmatched.
    """
    balances_table = job.keyed_table(
        "invoice_reconciliation", schemas.RECONCILIATION, ["invoice_id"]
    )
    unapplied_payments_table = job.append_table("unapplied_payments", schemas.PAYMENTS)
    orphan_adjustments_table = job.append_table(
        "orphan_adjustments", schemas.ADJUSTMENTS
    )

    def process_batch(
        batch_id: int, payments: DataFrame, adjustments: DataFrame, totals: DataFrame
    ) -> None:
        updated_invoices = totals.filter("is_trusted").select("*", "invoice.*")
        unmatched_ids = materialize(
            totals.filter("NOT is_trusted").select("invoice_id")
        )
        false_positives = split_by_bloom_filter(
            updated_invoices, unmatched_ids, "invoice_id"
        ).candidates

        def append_unmatched(exception_table: AppendTable, postings: DataFrame) -> None:
            candidates = split_by_bloom_filter(
                postings, unmatched_ids, "invoice_id"
            ).candidates
            exception_table.append(
                curation.unapplied(materialize(candidates), false_positives), batch_id
            )

        run_together(
            job.spark,
            partial(
                balances_table.upsert,
                reconciliation.finalise_reconciliation(updated_invoices),
                batch_id,
            ),
            partial(append_unmatched, unapplied_payments_table, payments),
            partial(append_unmatched, orphan_adjustments_table, adjustments),
        )

    invoice_struct = F.struct(
        "customer_id", "invoice_date", "due_date", "invoice_amount"
    ).alias("invoice")
    invoices = job.opening_stream(
        "trusted_invoices", trusted.select("invoice_id", invoice_struct)
    )
    payments = job.ledger("payments")
    adjustments = job.ledger("adjustments")
    totals = (
        stack([invoices, payments, adjustments])
        .groupBy("invoice_id")
        .agg(
            F.first("invoice", ignorenulls=True).alias("invoice"),
            *reconciliation.payment_aggregates(),
            *reconciliation.adjustment_aggregates(),
        )
        .withColumn("is_trusted", F.isnotnull("invoice"))
    )
    job.run(process_batch, payments=payments, adjustments=adjustments, totals=totals)
    return balances_table.read().select(
        "invoice_id",
        "paid_amount",
        "payment_count",
        "last_payment_date",
        "adjustment_amount",
        "adjustment_count",
        "outstanding_amount",
        "reconciliation_status",
        "paid_late",
    )


def track_weekly_cash(job: StreamJob, trusted: DataFrame) -> DataFrame:
    """Aggregate incoming applied payments and expenses by week and return the totals to date.

    The first micro-batch loads trusted invoice IDs into state, so later batches look up only their own IDs.
    """
    cash_flow_table = job.keyed_table(
        "weekly_cash_flow", WEEKLY_CASH_FLOW_SCHEMA, ["week"]
    )

    def process_batch(
        batch_id: int, payments: DataFrame, expenses: DataFrame, named: DataFrame
    ) -> None:
        receipts = weekly.weekly_receipts(payments, named.filter("is_trusted"))
        cash_flow_table.add(
            weekly.with_net_cash_flow(weekly.cash_by_week(receipts, expenses)), batch_id
        )

    trusted_flags = trusted.select("invoice_id", F.lit(True).alias("is_trusted"))
    payments = job.ledger("payments").select(
        "invoice_id", "payment_date", "payment_amount"
    )
    invoice_events = stack(
        [job.opening_stream("trusted_invoices", trusted_flags), payments]
    )
    job.run(
        process_batch,
        payments=payments,
        expenses=job.ledger("expenses").select("expense_date", "amount"),
        named=invoice_events.groupBy("invoice_id").agg(
            F.max("is_trusted").alias("is_trusted")
        ),
    )
    return cash_flow_table.read()
