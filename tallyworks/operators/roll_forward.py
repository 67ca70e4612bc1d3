"""Monthly accounts receivable roll-forward per customer."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.errors import IntegrityError
from tallyworks.functions.dates import month_start
from tallyworks.functions.money import money, sum_money
from tallyworks.functions.numbers import holds
from tallyworks.operators.frames import alias_columns, stack

# Adjustment types reported in separate columns.
ADJUSTMENT_TYPES = ("credit", "refund", "write_off", "reversal")

_INCREASE_COLUMNS = (
    "invoiced_amount",
    *(f"{adjustment_type}_amount" for adjustment_type in ADJUSTMENT_TYPES),
    "other_adjustment_amount",
)
_MOVEMENT_COLUMNS = (*_INCREASE_COLUMNS, "paid_amount")


def roll_forward(
    trusted_invoices: DataFrame, payments: DataFrame, adjustments: DataFrame
) -> DataFrame:
    """Compute the opening balance, movements and closing balance per customer-month.

    Movements are billings, adjustments by type and payments. Each posting is attributed to its
    invoice's customer and the month of its posting date. Postings are pre-aggregated per invoice
    and month before the join to invoices to avoid skew from hot keys.
    """

    def select_entries(
        df: DataFrame, key: str, date_col: str, **amounts: Column
    ) -> DataFrame:
        return df.select(
            key, month_start(date_col).alias("month"), *alias_columns(amounts)
        )

    def sum_by_month(df: DataFrame, key: str) -> DataFrame:
        aggregates = [
            sum_money(name).alias(name)
            for name in _MOVEMENT_COLUMNS
            if name in df.columns
        ]
        return df.groupBy(key, "month").agg(*aggregates)

    adjustment_type = F.col("adjustment_type")
    amount = F.col("adjustment_amount")
    amounts_by_type = {
        f"{name}_amount": F.when(adjustment_type == name, amount)
        for name in ADJUSTMENT_TYPES
    }
    amounts_by_type["other_adjustment_amount"] = F.when(
        ~holds(adjustment_type.isin(*ADJUSTMENT_TYPES)), amount
    )
    postings = [
        select_entries(
            payments, "invoice_id", "payment_date", paid_amount=F.col("payment_amount")
        ),
        select_entries(adjustments, "invoice_id", "adjustment_date", **amounts_by_type),
    ]
    customer_lookup = trusted_invoices.select("invoice_id", "customer_id")
    monthly_postings = sum_by_month(stack(postings), "invoice_id").join(
        customer_lookup, "invoice_id"
    )
    invoice_amount = F.col("invoice_amount")
    billings = select_entries(
        trusted_invoices, "customer_id", "invoice_date", invoiced_amount=invoice_amount
    )

    net_movement = sum(map(F.col, _INCREASE_COLUMNS)) - F.col("paid_amount")
    closing_balance = F.sum(net_movement).over(
        Window.partitionBy("customer_id").orderBy("month")
    )
    return sum_by_month(stack([billings, monthly_postings]), "customer_id").select(
        "customer_id",
        "month",
        money(closing_balance - net_movement).alias("opening_balance"),
        *_MOVEMENT_COLUMNS,
        money(closing_balance).alias("closing_balance"),
    )


def require_matching_balances(
    monthly_balances: DataFrame, reconciliation: DataFrame
) -> None:
    """Validate that each customer's latest closing balance matches the reconciliation.

    Raises ``IntegrityError`` with one mismatched customer as an example.
    """
    latest_balances = monthly_balances.groupBy("customer_id").agg(
        F.max_by("closing_balance", "month").alias("rolled")
    )
    balance = (
        sum_money("invoice_amount")
        + sum_money("adjustment_amount")
        - sum_money("paid_amount")
    )
    reconciled_balances = reconciliation.groupBy("customer_id").agg(
        balance.alias("reconciled")
    )
    joined = latest_balances.join(reconciled_balances, "customer_id", "full")
    [mismatch] = (
        joined.filter("NOT rolled <=> reconciled")
        .agg(F.min(F.struct(*joined.columns)))
        .first()
    )
    if mismatch is not None:
        raise IntegrityError(
            f"The roll-forward and the reconciliation differ: {mismatch.asDict()}."
        )
