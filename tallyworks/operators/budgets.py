"""Budget variance analysis and budget proposals by department."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks import schemas
from tallyworks.functions.dates import (
    month_from_index,
    month_index,
    month_start,
    year_month,
)
from tallyworks.functions.money import TOLERANCE, money, money_or_zero, sum_money
from tallyworks.functions.numbers import count_or_zero, median_of_sorted, ratio
from tallyworks.operators.frames import stack

JOIN_KEYS = ["department", "month"]
OVER_BUDGET = "OVER_BUDGET"
WITHIN_BUDGET = "AT_OR_UNDER_BUDGET"

# The fallback baseline for departments with no spend history, and the minimum proposed budget.
DEFAULT_BASELINE = 50_000
MINIMUM_BUDGET = 1_000


def aggregate_monthly_spend(expenses: DataFrame) -> DataFrame:
    """Return the count and signed sum of expenses per department and calendar month."""
    return (
        expenses.filter(F.isnotnull("department"))
        .groupBy("department", month_start("expense_date").alias("month"))
        .agg(
            F.count("*").alias("expense_count"),
            sum_money("amount").alias("actual_expense"),
        )
    )


def flag_budget_coverage(spend: DataFrame, budgets: DataFrame) -> DataFrame:
    """Add ``has_budget`` to monthly spend. Unbudgeted spend is excluded from the variance."""
    budgeted = budgets.select(*JOIN_KEYS, F.lit(True).alias("has_budget"))
    return spend.join(budgeted, JOIN_KEYS, "left").fillna(False, "has_budget")


def compare_with_budget(
    budgets: DataFrame, spend: DataFrame, how: str = "left"
) -> DataFrame:
    """Join budgets to monthly spend and compute the variance, which is positive for overspend."""
    budget = F.col("budget_amount")
    actual = money_or_zero("actual_expense")
    variance = money(actual - budget)
    return budgets.join(spend, JOIN_KEYS, how).withColumns(
        {
            "expense_count": count_or_zero("expense_count"),
            "actual_expense": actual,
            "variance_amount": variance,
            "variance_pct": F.when(F.abs(budget) > TOLERANCE, ratio(variance, budget)),
            "budget_status": F.when(variance > TOLERANCE, OVER_BUDGET).otherwise(
                WITHIN_BUDGET
            ),
            "budget_key": budget_key(),
        }
    )


def budget_key() -> Column:
    """Build a composite string key from department and month, such as ``Fleet|2024-03``."""
    return F.concat_ws("|", "department", year_month("month"))


def budget_variance(expenses: DataFrame, budgets: DataFrame) -> DataFrame:
    """Return one row per budget with its actual spend, variance and status."""
    compared = compare_with_budget(budgets, aggregate_monthly_spend(expenses))
    return compared.select(schemas.BUDGET_VARIANCE.names)


def propose_budgets(
    expenses: DataFrame,
    budgets: DataFrame,
    first_month: dt.date,
    last_month: dt.date,
    planning_factor: float,
) -> DataFrame:
    """Propose a budget for every known department and month: baseline times planning factor.

    The baseline is that month's spend, falling back to the department's median monthly spend and
    then a default. A department's history fits in one row, so the department-month grid is built
    by exploding that row, which avoids a join.
    """
    if last_month < first_month:
        raise ValueError(f"The planning period ends ({last_month}) before it starts.")
    spend_entry = F.when(F.isnotnull("month"), F.struct("month", "actual_expense"))
    departments = (
        stack([aggregate_monthly_spend(expenses), budgets.select("department")])
        .groupBy("department")
        .agg(F.map_from_entries(F.collect_list(spend_entry)).alias("spend"))
        .withColumn("ordered", F.sort_array(F.map_values("spend")))
        .withColumn("median", median_of_sorted("ordered"))
    )
    months = F.sequence(month_index(F.lit(first_month)), month_index(F.lit(last_month)))
    grid = departments.withColumn("index", F.explode(months)).withColumn(
        "month", month_from_index("index")
    )
    actual = F.try_element_at("spend", F.col("month"))
    baseline = F.coalesce(actual, "median", F.lit(DEFAULT_BASELINE)).cast(
        "decimal(19,3)"
    )
    source = F.when(actual.isNotNull(), "actual").when(
        F.isnotnull("median"), "department_median"
    )
    planned_amount = baseline * Decimal(str(planning_factor))
    return grid.select(
        *JOIN_KEYS,
        baseline.alias("baseline_amount"),
        source.otherwise("default").alias("baseline_source"),
        money(F.greatest(planned_amount, F.lit(MINIMUM_BUDGET))).alias(
            "proposed_budget"
        ),
    )
