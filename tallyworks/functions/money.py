"""Monetary amounts as exact decimals in a single currency, compared with a one-cent tolerance."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.numbers import column
from tallyworks.schemas import MONEY

CENT = Decimal("0.01")

# Differences up to this amount are treated as rounding error, not debt, credit or overspend.
TOLERANCE = CENT


def money(value: Column | str) -> Column:
    """Cast to ``MONEY``, rounding half up to the nearest cent. Nulls are preserved."""
    return column(value).cast(MONEY)


def money_or_zero(value: Column | str) -> Column:
    """Cast to ``MONEY``, replacing null with 0."""
    return F.coalesce(money(value), money(F.lit(0)))


def sum_money(value: Column | str) -> Column:
    """Sum monetary amounts, ignoring nulls. Empty or all-null input returns 0."""
    return money_or_zero(F.sum(value))


def to_cents(amount: Column | str) -> Column:
    """Convert a monetary amount to integer cents."""
    return (column(amount) * 100).cast("long")


def from_cents(cents: Column | str) -> Column:
    """Convert cents to a monetary amount, rounding fractional cents half up."""
    return money(column(cents).cast("decimal(18,0)") * CENT)
