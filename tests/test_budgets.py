from decimal import Decimal

import pytest

from tallyworks.operators import budgets
from tests.support import index_by_key, day, ledger, collect_rows


def test_variance_has_one_row_per_budget_and_excludes_unbudgeted_spend(spark):
    budget_amounts = {"zero": 0, "idle": 100, "unset": None, "one cent": "4.99"}
    budgets_df = ledger(
        spark,
        "budgets",
        *({"department": d, "budget_amount": a} for d, a in budget_amounts.items()),
    )
    expense_departments = ("zero", "unset", "one cent", "unbudgeted", None)
    expenses = ledger(
        spark,
        "expenses",
        *({"department": d, "amount": 5} for d in expense_departments),
    )
    variance = budgets.budget_variance(expenses, budgets_df)
    columns = ("variance_amount", "variance_pct", "budget_status")
    assert index_by_key(variance, "budget_key", *columns) == {
        "zero|2024-01": (5, None, "OVER_BUDGET"),
        "idle|2024-01": (-100, -1.0, "AT_OR_UNDER_BUDGET"),
        "unset|2024-01": (None, None, "AT_OR_UNDER_BUDGET"),
        "one cent|2024-01": (
            Decimal("0.01"),
            pytest.approx(0.01 / 4.99),
            "AT_OR_UNDER_BUDGET",
        ),
    }


def test_proposal_falls_back_from_monthly_actual_to_median_to_default(spark):
    expenses = ledger(
        spark,
        "expenses",
        {"expense_date": "2023-06-05", "amount": "9000.01"},
        {"expense_date": "2024-01-05", "amount": -1000},
    )
    budgets_df = ledger(spark, "budgets", {"department": "Idle"})
    proposal = budgets.propose_budgets(
        expenses, budgets_df, day("2024-01-01"), day("2024-02-20"), 1.1
    )
    assert sorted(tuple(row.values()) for row in collect_rows(proposal)) == [
        ("Idle", day("2024-01-01"), 50_000, "default", 55_000),
        ("Idle", day("2024-02-01"), 50_000, "default", 55_000),
        ("Sales", day("2024-01-01"), -1000, "actual", 1000),
        (
            "Sales",
            day("2024-02-01"),
            Decimal("4000.005"),
            "department_median",
            Decimal("4400.01"),
        ),
    ]


def test_proposal_rejects_end_date_before_start_date(spark):
    empty_ledgers = ledger(spark, "expenses"), ledger(spark, "budgets")
    with pytest.raises(ValueError, match="before it starts"):
        budgets.propose_budgets(
            *empty_ledgers, day("2024-02-01"), day("2024-01-01"), 1.0
        )
