"""Gap-filled weekly cash time series. Weeks start on Monday, and partial weeks are included.

A *series* is a single row with key columns, ``last_week`` and an array of weekly ``amounts`` ending
at that week. Rows are aggregated by week before being collected into the array, so its size depends
on the date range rather than the number of ledger rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.dates import add_weeks, week_start, weeks_between
from tallyworks.functions.money import money, money_or_zero, sum_money
from tallyworks.operators.frames import alias_columns, stack
from tallyworks.sources.scratch import materialize

TARGETS = ("collections", "expenses")


def weekly_receipts(payments: DataFrame, trusted_invoices: DataFrame) -> DataFrame:
    """Sum payments per trusted invoice and week, setting ``payment_date`` to that week's Monday.

    Aggregating before the join limits skew: each join key has at most one row per week.
    """
    grouped_payments = payments.groupBy(
        "invoice_id", week_start("payment_date").alias("payment_date")
    )
    return grouped_payments.agg(
        sum_money("payment_amount").alias("payment_amount")
    ).join(trusted_invoices, "invoice_id")


def cash_by_week(
    payments: DataFrame, expenses: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Sum ``collections`` and ``expenses`` for each week with at least one payment or expense."""

    def select_entries(
        df: DataFrame, date_col: str, amount_col: str, target_col: str
    ) -> DataFrame:
        return df.select(
            *keys,
            week_start(date_col).alias("week"),
            F.col(amount_col).alias(target_col),
        )

    entries = [
        select_entries(payments, "payment_date", "payment_amount", "collections"),
        select_entries(expenses, "expense_date", "amount", "expenses"),
    ]
    return (
        stack(entries)
        .groupBy(*keys, "week")
        .agg(*[sum_money(name).alias(name) for name in TARGETS])
    )


def with_net_cash_flow(weekly_df: DataFrame) -> DataFrame:
    """Add ``net_cash_flow`` as collections minus expenses."""
    return weekly_df.withColumn(
        "net_cash_flow", money(F.col("collections") - F.col("expenses"))
    )


def weekly_cash_flow(
    payments: DataFrame, expenses: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return weekly collections, expenses and net cash flow, filling missing weeks with zero.

    If ``keys`` are given (e.g. a legal entity column in both ledgers), each group gets its own
    time series.
    """
    series = _to_dense_series(cash_by_week(payments, expenses, keys), keys)
    exploded = series.select(
        *keys,
        add_weeks("last_week", 1 - F.size(TARGETS[0])).alias("first_week"),
        F.posexplode(F.arrays_zip(*TARGETS)).alias("index", "cash"),
    )
    week = add_weeks("first_week", F.col("index")).alias("week")
    return with_net_cash_flow(exploded.select(*keys, week, "cash.*"))


def cash_series(weekly_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Unpivot weekly cash flow into collections and expenses series, keyed by ``target``."""
    unpivoted = weekly_df.unpivot([*keys, "week"], list(TARGETS), "target", "amounts")
    return _to_dense_series(unpivoted, [*keys, "target"])


def department_series(expenses: DataFrame, num_weeks: int | None = None) -> DataFrame:
    """Build a weekly spend series per department, ending at the latest week across all expenses.

    Each series covers ``num_weeks`` if given, and otherwise starts at the department's first week.
    """
    latest_week = expenses.agg(week_start(F.max("expense_date"))).scalar()
    weekly_totals = _sum_by_week(
        expenses.filter(F.isnotnull("department")),
        "department",
        "expense_date",
        "amount",
    )
    return _to_dense_series(weekly_totals, ["department"], latest_week, num_weeks)


def customer_series(
    payments: DataFrame, trusted_invoices: DataFrame, num_weeks: int | None = None
) -> DataFrame:
    """Build a series of trusted invoice receipts per customer, up to the latest week overall."""
    receipts = weekly_receipts(
        payments, trusted_invoices.select("invoice_id", "customer_id")
    )
    weekly_totals = materialize(
        _sum_by_week(receipts, "customer_id", "payment_date", "payment_amount")
    )
    return _to_dense_series(
        weekly_totals,
        ["customer_id"],
        weekly_totals.agg(F.max("week")).scalar(),
        num_weeks,
    )


def _sum_by_week(df: DataFrame, key: str, date_col: str, amount_col: str) -> DataFrame:
    return df.groupBy(key, week_start(date_col).alias("week")).agg(
        sum_money(amount_col).alias("amounts")
    )


def _to_dense_series(
    weekly_totals: DataFrame,
    keys: Sequence[str],
    last_week: Column | None = None,
    num_weeks: int | None = None,
) -> DataFrame:
    """Collect each amount column into one array per key, filling missing weeks with zero."""
    value_columns = [
        name for name in weekly_totals.columns if name not in (*keys, "week")
    ]
    amounts_by_week = {
        name: F.map_from_entries(F.collect_list(F.struct("week", name)))
        for name in value_columns
    }
    series = weekly_totals.groupBy(*keys).agg(
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
        *alias_columns(amounts_by_week),
    )
    if last_week is not None:
        series = series.withColumn("last_week", last_week)
    lookback_weeks = (
        F.lit(num_weeks - 1) if num_weeks else weeks_between("first_week", "last_week")
    )

    def to_dense_array(name: str) -> Column:
        return F.transform(
            F.sequence(-lookback_weeks, F.lit(0)),
            lambda offset: money_or_zero(
                F.try_element_at(name, add_weeks("last_week", offset))
            ),
        ).alias(name)

    return series.select(*keys, "last_week", *map(to_dense_array, value_columns))
