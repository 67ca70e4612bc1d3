"""Accounts receivable balances, customer exposure and aging."""

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks import schemas
from tallyworks.functions.dates import month_from_index, month_index, month_start
from tallyworks.functions.money import TOLERANCE, from_cents, money, to_cents, sum_money
from tallyworks.functions.numbers import count_or_zero, holds, ratio
from tallyworks.operators.frames import stack
from tallyworks.operators.reconciliation import is_open

# Maps each aging bucket to its maximum days past due (inclusive).
BUCKET_LIMITS = {"CURRENT": 0, "1-30": 30, "31-60": 60, "61-90": 90}
OLDEST_BUCKET = "90+"
CLOSED_BUCKET = "CLOSED_OR_CREDIT"
REVIEW_BUCKET = "REVIEW"

OPEN_BUCKETS = [*BUCKET_LIMITS, OLDEST_BUCKET, REVIEW_BUCKET]
ALL_BUCKETS = [*BUCKET_LIMITS, OLDEST_BUCKET, CLOSED_BUCKET, REVIEW_BUCKET]

# A report date, a date expression, or None to use the latest invoice date.
AsOfDate = dt.date | Column | None


def reporting_cutoff(invoices: DataFrame, as_of: AsOfDate = None) -> Column:
    """Return ``as_of``, defaulting to the latest invoice date to keep reruns reproducible."""
    return (
        invoices.agg(F.max("invoice_date")).scalar() if as_of is None else F.lit(as_of)
    )


def bucket_by_age(days_past_due: Column) -> Column:
    """Return an open invoice's aging bucket, or ``REVIEW_BUCKET`` if its age is null."""
    bucket = F.when(days_past_due.isNull(), REVIEW_BUCKET)
    for name, max_days in BUCKET_LIMITS.items():
        bucket = bucket.when(days_past_due <= max_days, name)
    return bucket.otherwise(OLDEST_BUCKET)


def bucket_order(buckets: list[str]) -> Column:
    """Return the 1-based position of a row's ``aging_bucket`` in ``buckets``."""
    return F.array_position(F.lit(buckets), F.col("aging_bucket")).cast("int")


def overdue_balance() -> Column:
    """Return the receivable balance if the invoice is overdue, otherwise null."""
    return F.when(F.col("is_overdue"), F.col("positive_outstanding_amount"))


def overdue_share(overdue_ar: Column, gross_ar: Column) -> Column:
    """Return the ratio of overdue to gross receivables, or 0 unless gross exceeds ``TOLERANCE``."""
    return F.when(gross_ar > TOLERANCE, ratio(overdue_ar, gross_ar)).otherwise(0.0)


def split_balance(reconciliation: DataFrame) -> DataFrame:
    """Split each balance into receivable and credit columns so that they are not netted."""
    balance = F.col("outstanding_amount")
    return reconciliation.withColumns(
        {
            "positive_outstanding_amount": money(
                F.when(balance < 0, 0).otherwise(balance)
            ),
            "credit_balance_amount": money(F.when(balance > 0, 0).otherwise(-balance)),
        }
    )


def age_invoices(reconciliation: DataFrame, as_of: AsOfDate = None) -> DataFrame:
    """Age each invoice as of the reporting cutoff.

    The cutoff affects only the aging: later invoices and postings are still included. For
    point-in-time balances, see ``month_end_history``.
    """
    balances_df = split_balance(reconciliation).withColumn(
        "as_of_date", reporting_cutoff(reconciliation, as_of)
    )
    days_past_due = F.when(is_open(), F.datediff("as_of_date", "due_date"))
    return balances_df.withColumns(
        {
            "days_past_due": days_past_due,
            "aging_bucket": F.when(~is_open(), CLOSED_BUCKET).otherwise(
                bucket_by_age(days_past_due)
            ),
            "is_overdue": holds(days_past_due > 0),
        }
    ).select(schemas.AGED_INVOICES.names)


def aging_summary(aged_invoices: DataFrame) -> DataFrame:
    """Return the open invoice count and balance per aging bucket, least overdue first."""
    return (
        aged_invoices.filter(is_open())
        .groupBy("aging_bucket")
        .agg(
            bucket_order(OPEN_BUCKETS).alias("sort_order"),
            F.count("*").alias("invoice_count"),
            sum_money("outstanding_amount").alias("outstanding_amount"),
        )
        .orderBy("sort_order")
    )


def customer_summary(aged_invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate billing, exposure and payment metrics for each customer with an invoice."""
    exposure_df = aged_invoices.groupBy("customer_id").agg(
        F.count("*").alias("invoice_count"),
        sum_money("invoice_amount").alias("invoice_value"),
        sum_money("net_amount_due").alias("net_amount_due"),
        sum_money("paid_amount").alias("paid_amount"),
        sum_money("positive_outstanding_amount").alias("outstanding_ar"),
        sum_money("credit_balance_amount").alias("credit_balance"),
        sum_money(overdue_balance()).alias("overdue_ar"),
        F.count_if("paid_late").alias("late_paid_invoices"),
        F.avg("days_to_last_payment").alias("avg_days_to_last_payment"),
    )
    return exposure_df.join(
        customers.drop("signup_date"), "customer_id", "left"
    ).withColumn(
        "overdue_share", overdue_share(F.col("overdue_ar"), F.col("outstanding_ar"))
    )


def month_end_history(
    trusted_invoices: DataFrame,
    payments: DataFrame,
    adjustments: DataFrame,
    as_of: AsOfDate = None,
) -> DataFrame:
    """Build a point-in-time aging summary for each month end through the cutoff month.

    A balance is valid from the month of one posting until the month of the next. Invoices with
    the same validity interval and due date are aggregated before exploding into month ends,
    so the cost scales with the number of postings rather than invoices times months.
    """
    intervals_df = (
        balance_spans(trusted_invoices, payments, adjustments, month_index)
        .filter(is_open())
        .groupBy("since", "until", "due_date")
        .agg(
            F.count("*").alias("invoices"), F.sum("outstanding_amount").alias("balance")
        )
        .withColumn("cutoff", reporting_cutoff(trusted_invoices, as_of))
        .withColumn("until", F.least("until", month_index("cutoff")))
        .filter(F.col("since") <= F.col("until"))
    )
    month_ends_df = intervals_df.withColumn(
        "month", F.explode(F.sequence("since", "until"))
    ).withColumn("month_end", F.last_day(month_from_index("month")))
    bucket = bucket_by_age(F.datediff("month_end", "due_date")).alias("aging_bucket")
    return month_ends_df.groupBy("month_end", bucket).agg(
        F.sum("invoices").alias("invoice_count"),
        sum_money("balance").alias("outstanding_amount"),
    )


def monthly_collection_rate(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare all cash received each month with the deduplicated revenue invoiced that month."""
    deduplicated_df = invoices.groupBy("invoice_id").agg(
        *[
            F.min_by(name, "source_seq").alias(name)
            for name in ("invoice_date", "invoice_amount")
        ]
    )
    entries_df = stack(
        [
            deduplicated_df.select(
                month_start("invoice_date").alias("month"), "invoice_amount"
            ),
            payments.select(
                month_start("payment_date").alias("month"), "payment_amount"
            ),
        ]
    )
    monthly_df = entries_df.groupBy("month").agg(
        sum_money("invoice_amount").alias("invoiced_revenue"),
        sum_money("payment_amount").alias("cash_collected"),
    )
    return monthly_df.withColumn(
        "collection_rate", ratio("cash_collected", "invoiced_revenue")
    )


def balance_spans(
    trusted_invoices: DataFrame,
    payments: DataFrame,
    adjustments: DataFrame,
    to_period: Callable[[Column | str], Column] = F.unix_date,
    opening: Column | str = "invoice_date",
) -> DataFrame:
    """Build each invoice's balance history from its ``opening`` date, one row per interval.

    Each row gives the period-end state from ``since`` through ``until``, which is null for the
    current row. ``to_period`` maps dates to period indexes (days by default). Invoices with a null
    amount are dropped. The window processes one row per invoice and period with postings.
    """

    def select_postings(
        df: DataFrame, date_col: Column | str, *extra_cols: str
    ) -> DataFrame:
        return df.select("invoice_id", to_period(date_col).alias("since"), *extra_cols)

    invoice_cols = ("customer_id", "due_date", "invoice_amount")
    # There is nearly one aggregate per posting, and summing in cents uses a quarter of the memory.
    payment_cents, adjustment_cents = (
        count_or_zero(to_cents(name))
        for name in ("payment_amount", "adjustment_amount")
    )
    period_totals_df = (
        stack(
            [
                select_postings(trusted_invoices, opening, *invoice_cols),
                select_postings(
                    payments, "payment_date", "payment_amount", "payment_date"
                ),
                select_postings(adjustments, "adjustment_date", "adjustment_amount"),
            ]
        )
        .groupBy("invoice_id", "since")
        .agg(
            *[F.max(name).alias(name) for name in (*invoice_cols, "payment_date")],
            F.sum(adjustment_cents).alias("adjusted"),
            F.sum(adjustment_cents - payment_cents).alias("moved"),
        )
    )
    invoice_window = Window.partitionBy("invoice_id").orderBy("since")
    running_window = invoice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    invoice_cents = to_cents(F.max("invoice_amount").over(running_window))
    return period_totals_df.select(
        "invoice_id",
        "since",
        (F.lead("since").over(invoice_window) - 1).alias("until"),
        *[F.max(name).over(running_window).alias(name) for name in invoice_cols],
        F.max("payment_date").over(running_window).alias("last_payment_date"),
        from_cents(invoice_cents + F.sum("adjusted").over(running_window)).alias(
            "net_amount_due"
        ),
        from_cents(invoice_cents + F.sum("moved").over(running_window)).alias(
            "outstanding_amount"
        ),
    ).filter(F.isnotnull("invoice_amount"))
