"""Streaming job that incrementally updates monthly counts of data quality violations.

Five rules are evaluated once, when a row arrives. The other two are stateful: an invoice row
becomes a duplicate when its ID reappears, and an orphan payment is resolved when its invoice
arrives. For these, the state store tracks invoice row and payment counts per invoice ID. Monthly
orphan payment counts are stored in a separate table, which is read only when a batch contains a
late-arriving invoice. Otherwise a batch reads only its own rows, their state and the customers.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks import schemas
from tallyworks.concurrency import run_together
from tallyworks.functions.dates import month_start
from tallyworks.operators import quality
from tallyworks.operators.frames import prune_lookup, skew_join, stack
from tallyworks.schemas import DATE, LONG, STRING
from tallyworks.sources.scratch import materialize_all
from tallyworks.streaming.runtime import StreamJob

VIOLATION_COUNTS_SCHEMA = schemas.table(rule=STRING, month=DATE, violation_count=LONG)
ORPHAN_PAYMENTS_SCHEMA = schemas.table(invoice_id=STRING, month=DATE, payments=LONG)


def monitor_quality(job: StreamJob, customers: DataFrame) -> DataFrame:
    """Count violations per rule and month as rows arrive. Violations never fail the streams."""
    violations_table = job.keyed_table(
        "quality_violations", VIOLATION_COUNTS_SCHEMA, ["rule", "month"]
    )
    early_payments_table = job.append_table("early_payments", ORPHAN_PAYMENTS_SCHEMA)

    def process_batch(
        batch_id: int,
        invoices: DataFrame,
        payments: DataFrame,
        expenses: DataFrame,
        seen: DataFrame,
    ) -> None:
        pre_batch_totals, orphan_counts = materialize_all(
            _get_pre_batch_totals(seen, stack([invoices, payments])),
            _count_orphan_payments(payments, seen),
        )
        billed_customers = prune_lookup(invoices, customers, "customer_id")
        stateless_violations = quality.standalone_violations(
            billed_customers, invoices, payments, expenses
        )
        deltas = [
            _to_violation_counts(stateless_violations, F.col("rule"), "record_date"),
            _find_new_duplicates(invoices, seen, pre_batch_totals),
            _count_orphan_violations(orphan_counts, 1),
        ]
        late_invoices = pre_batch_totals.filter(F.col("rows") == 0)
        if not late_invoices.isEmpty():
            resolved_orphans = early_payments_table.read(batch_id).join(
                late_invoices, "invoice_id", "left_semi"
            )
            deltas.append(_count_orphan_violations(resolved_orphans, -1))
        run_together(
            job.spark,
            partial(violations_table.add, stack(deltas), batch_id),
            partial(
                early_payments_table.append,
                orphan_counts.filter(F.isnotnull("invoice_id")),
                batch_id,
            ),
        )

    invoices = job.ledger("invoices").drop("subtotal_amount", "tax_amount")
    payments = job.ledger("payments").drop("customer_id", "payment_method")
    expenses = job.ledger("expenses").select("expense_id", "expense_date", "amount")
    running_totals = _aggregate_by_invoice(stack([invoices, payments]))
    job.run(
        process_batch,
        invoices=invoices,
        payments=payments,
        expenses=expenses,
        seen=running_totals,
    )
    return violations_table.read().filter(F.col("violation_count") > 0)


def _aggregate_by_invoice(events: DataFrame) -> DataFrame:
    """Count invoice ``rows`` and ``payments`` and sum invoice dates as epoch ``days``, per invoice ID."""
    return events.groupBy("invoice_id").agg(
        F.count("invoice_date").alias("rows"),
        F.sum(F.unix_date("invoice_date")).alias("days"),
        F.count("payment_date").alias("payments"),
    )


def _get_pre_batch_totals(
    running_totals: DataFrame, batch_events: DataFrame
) -> DataFrame:
    """Return the pre-batch totals for previously seen IDs that have an invoice row in this batch."""
    batch_totals = _aggregate_by_invoice(batch_events).toDF(
        "invoice_id", "own_rows", "own_days", "own_payments"
    )
    joined = running_totals.filter("rows > 0 AND rows + payments > 1").join(
        batch_totals, "invoice_id"
    )
    return joined.filter(
        "own_rows > 0 AND rows + payments > own_rows + own_payments"
    ).select(
        "invoice_id",
        (F.col("rows") - F.col("own_rows")).alias("rows"),
        (F.col("days") - F.col("own_days")).alias("days"),
    )


def _find_new_duplicates(
    invoices: DataFrame, running_totals: DataFrame, pre_batch_totals: DataFrame
) -> DataFrame:
    """Return violations for this batch's duplicate invoices and the previously unique rows they duplicate."""
    duplicates = skew_join(
        invoices, running_totals.filter(F.col("rows") > 1), ["invoice_id"], "left_semi"
    )
    # With exactly one previous row, the sum of epoch days is that row's invoice date.
    previously_unique = pre_batch_totals.filter(F.col("rows") == 1).select(
        F.date_from_unix_date("days")
    )
    dates = duplicates.select("invoice_date").union(previously_unique)
    return _to_violation_counts(dates, F.lit(quality.DUPLICATE_INVOICE), "invoice_date")


def _count_orphan_payments(payments: DataFrame, running_totals: DataFrame) -> DataFrame:
    """Count this batch's payments that have no matching invoice yet, per invoice ID and month."""
    counts = payments.groupBy(
        "invoice_id", month_start("payment_date").alias("month")
    ).agg(F.count("*").alias("payments"))
    return counts.join(
        running_totals.filter("rows > 0 AND payments > 0"), "invoice_id", "left_anti"
    )


def _count_orphan_violations(orphan_counts: DataFrame, sign: int) -> DataFrame:
    counts = orphan_counts.select(
        F.lit(quality.UNKNOWN_INVOICE), "month", sign * F.col("payments")
    )
    return counts.toDF(*VIOLATION_COUNTS_SCHEMA.names)


def _to_violation_counts(
    violations: DataFrame, rule: Column, date_col: str
) -> DataFrame:
    return violations.select(rule, month_start(date_col), F.lit(1)).toDF(
        *VIOLATION_COUNTS_SCHEMA.names
    )
