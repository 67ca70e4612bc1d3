"""Forecast collections on open invoices from historical collection rates by balance age.

Balances are observed on the report date and on the same weekday of every earlier week. Each period
in which a balance is unchanged is stored as one row, so the cost scales with the number of postings
rather than invoices times weeks.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.dates import add_weeks, week_start, weeks_between
from tallyworks.functions.numbers import ratio_or_zero
from tallyworks.operators.forecasting import HORIZON
from tallyworks.operators.frames import skew_join, stack
from tallyworks.operators.receivables import balance_spans
from tallyworks.operators.reconciliation import is_open
from tallyworks.operators.weekly import weekly_receipts

# Balances at least this many weeks past due share a single aging bucket.
MAX_AGE_WEEKS = 13


def compute_observed_balances(
    trusted: DataFrame,
    payments: DataFrame,
    adjustments: DataFrame,
    as_of: dt.date | None,
) -> DataFrame:
    """Return each open balance with its ``latest`` and ``earliest`` weekly observation.

    Observations are indexed by the number of weeks before ``as_of``. ``age`` is the number of
    whole weeks the invoice is past due at ``as_of``.
    """
    as_of_day = F.unix_date(F.lit(as_of).cast("date"))

    def weeks_since(day: Column) -> Column:
        return F.floor((as_of_day - day) / 7).cast("int")

    spans = balance_spans(trusted, payments, adjustments).filter(is_open())
    return spans.select(
        "invoice_id",
        "customer_id",
        F.col("outstanding_amount").alias("open_balance"),
        weeks_since(F.unix_date("due_date")).alias("age"),
        F.greatest(weeks_since(F.col("until") + 1) + 1, F.lit(0)).alias("latest"),
        weeks_since(F.col("since")).alias("earliest"),
    ).filter("latest <= earliest")


def collection_rates(
    balances: DataFrame, payments: DataFrame, as_of: dt.date | None
) -> DataFrame:
    """Return the fraction of observed balances paid ``horizon`` weeks later, per ``age_weeks``.

    Only observations whose full horizon ends before the week of ``as_of`` are included. The rate
    is floored at 0 where bounced payments exceed receipts.
    """
    history = balances.withColumn("latest", F.greatest("latest", F.lit(HORIZON + 1)))
    weeks_since_payment = weeks_between(
        "payment_date", week_start(F.lit(as_of).cast("date"))
    )
    receipts = weekly_receipts(payments, history).withColumns(
        {
            "paid_ago": weeks_since_payment,
            "latest": F.greatest("latest", weeks_since_payment + 1),
            "earliest": F.least("earliest", weeks_since_payment + HORIZON),
        }
    )
    balance_totals = _aggregate_by_observation(history, "open_balance").withColumn(
        "horizon", _explode_horizons()
    )
    payment_totals = _aggregate_by_observation(receipts, "payment_amount", "paid_ago")
    combined = stack(
        [
            balance_totals,
            payment_totals.withColumn("horizon", F.col("ago") - F.col("paid_ago")),
        ]
    )
    balance = F.sum("open_balance")
    collected = F.coalesce(F.sum("payment_amount"), F.lit(0))
    return combined.groupBy(_cap_age_weeks(F.col("age") - F.col("ago")), "horizon").agg(
        balance.alias("observed_balance"),
        collected.alias("collected"),
        F.greatest(ratio_or_zero(collected, balance), F.lit(0.0)).alias(
            "collection_rate"
        ),
    )


def build_collection_schedule(
    balances: DataFrame, rates: DataFrame, as_of: dt.date | None
) -> DataFrame:
    """Return expected collections per forecast week for each invoice open at ``as_of``."""
    invoice_weeks = balances.filter("latest = 0").select(
        "invoice_id",
        "customer_id",
        _cap_age_weeks(F.col("age")),
        "open_balance",
        _explode_horizons(),
    )
    # A struct key makes the join null-safe: invoices without a due date have a null age.
    join_key = F.struct("age_weeks", "horizon").alias("key")
    joined = skew_join(
        invoice_weeks.select("*", join_key),
        rates.select(join_key, "collection_rate"),
        ["key"],
        "left",
    )
    rate = F.coalesce("collection_rate", F.lit(0.0))
    return joined.select(
        *invoice_weeks.columns,
        add_weeks(week_start(F.lit(as_of).cast("date")), F.col("horizon")).alias(
            "week"
        ),
        rate.alias("collection_rate"),
        (F.col("open_balance") * rate).alias("expected_collections"),
    )


def aggregate_weekly_totals(schedule: DataFrame) -> DataFrame:
    """Sum expected collections across all open invoices for each forecast week."""
    expected = F.sum("expected_collections").alias("expected_collections")
    return schedule.groupBy("horizon", "week").agg(expected).orderBy("horizon")


def _aggregate_by_observation(
    spans: DataFrame, amount_col: str, *keys: str
) -> DataFrame:
    """Pre-aggregate matching spans before exploding them into one row per observation (``ago``)."""
    grouped = spans.filter("latest <= earliest").groupBy(
        "age", "latest", "earliest", *keys
    )
    totals = grouped.agg(F.sum(amount_col).alias(amount_col))
    return totals.withColumn("ago", F.explode(F.sequence("latest", "earliest")))


def _explode_horizons() -> Column:
    return F.explode(F.sequence(F.lit(1), F.lit(HORIZON))).alias("horizon")


def _cap_age_weeks(age: Column) -> Column:
    return F.when(age > MAX_AGE_WEEKS, MAX_AGE_WEEKS).otherwise(age).alias("age_weeks")
