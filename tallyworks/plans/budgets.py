"""Budget-versus-actual and budget planning queries."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators import budgets
from tallyworks.plans.books import Books

# The current planning period and the multiplier applied to historical spend.
FIRST_PLANNED_MONTH = dt.date(2024, 1, 1)
LAST_PLANNED_MONTH = dt.date(2025, 12, 1)
PLANNING_FACTOR = 1.05


def monthly_expense(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly spend per department with a budget coverage flag."""
    expenses, approved_budgets = Books(spark, source).ledgers("expenses", "budgets")
    return budgets.flag_budget_coverage(
        budgets.aggregate_monthly_spend(expenses), approved_budgets
    )


def budget_variance(spark: SparkSession, source: str) -> DataFrame:
    """Compare budgeted and actual spend for each department and month."""
    return Books(spark, source).budget_variance


def budget_baseline(
    spark: SparkSession,
    source: str,
    first_month: dt.date = FIRST_PLANNED_MONTH,
    last_month: dt.date = LAST_PLANNED_MONTH,
    planning_factor: float = PLANNING_FACTOR,
) -> DataFrame:
    """Propose a budget for each department and month based on historical spend."""
    ledgers = Books(spark, source).ledgers("expenses", "budgets")
    return budgets.propose_budgets(*ledgers, first_month, last_month, planning_factor)
