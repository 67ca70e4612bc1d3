import datetime as dt
from decimal import Decimal

from tallyworks.operators import budgets, kpis, receivables
from tests.support import index_by_key, day, ledger, reconciled, collect_rows

AS_OF = day("2024-12-31")


def test_aging_bucket_boundaries_are_inclusive(spark):
    buckets = {0: "CURRENT", 1: "1-30", 30: "1-30", 31: "31-60", 60: "31-60"}
    buckets |= {61: "61-90", 90: "61-90", 91: "90+"}
    invoices = [
        {"invoice_id": str(n), "due_date": AS_OF - dt.timedelta(n)} for n in buckets
    ]
    aging_df = receivables.age_invoices(reconciled(spark, invoices), AS_OF)
    assert index_by_key(aging_df, "days_past_due", "aging_bucket", "is_overdue") == {
        days: (bucket, days > 0) for days, bucket in buckets.items()
    }


def test_closed_credit_and_unknown_balances_are_never_overdue(spark):
    invoices = [
        {"invoice_id": "one cent", "invoice_amount": "0.01"},
        {"invoice_id": "credit", "invoice_amount": -5},
        {"invoice_id": "no amount", "invoice_amount": None},
        {"invoice_id": "no due date", "due_date": None},
    ]
    aging_rows = collect_rows(
        receivables.age_invoices(reconciled(spark, invoices), AS_OF)
    )
    columns = ("positive_outstanding_amount", "credit_balance_amount", "aging_bucket")
    assert index_by_key(aging_rows, "invoice_id", *columns) == {
        "one cent": (Decimal("0.01"), 0, "CLOSED_OR_CREDIT"),
        "credit": (0, 5, "CLOSED_OR_CREDIT"),
        "no amount": (None, None, "REVIEW"),
        "no due date": (100, 0, "REVIEW"),
    }
    assert {(row["is_overdue"], row["days_past_due"]) for row in aging_rows} == {
        (False, None)
    }


def test_default_as_of_date_ignores_quarantined_and_duplicate_rows(spark):
    invoices = [
        {"invoice_id": "kept"},
        {"invoice_id": "kept", "invoice_date": "2025-01-01"},
        {"invoice_id": "held", "invoice_date": "2025-06-01", "customer_id": None},
    ]
    aging_df = receivables.age_invoices(reconciled(spark, invoices))
    assert index_by_key(aging_df, "invoice_id", "as_of_date") == {
        "kept": day("2024-01-10")
    }


def test_month_end_history_reopens_invoice_after_payment_reversal(spark):
    invoices = ledger(
        spark,
        "invoices",
        {"invoice_id": "I"},
        {"invoice_id": "last", "invoice_date": "2024-05-02", "invoice_amount": 0},
    )
    payments = ledger(
        spark,
        "payments",
        {"invoice_id": "I", "payment_date": "2023-12-20", "payment_amount": 30},
        {"invoice_id": "I", "payment_date": "2024-02-29", "payment_amount": 70},
        {"invoice_id": "I", "payment_date": "2024-04-01", "payment_amount": -70},
    )
    history = receivables.month_end_history(
        invoices, payments, ledger(spark, "adjustments")
    )
    assert index_by_key(history, "month_end", "aging_bucket", "outstanding_amount") == {
        day("2024-01-31"): ("CURRENT", 70),
        day("2024-04-30"): ("61-90", 70),
        day("2024-05-31"): ("90+", 70),
    }


def test_kpis_are_zero_or_undefined_for_empty_ledgers(spark):
    expenses = ledger(spark, "expenses")
    variance = budgets.budget_variance(expenses, ledger(spark, "budgets"))
    aging_df = receivables.age_invoices(reconciled(spark, []))
    [kpi_row] = collect_rows(
        kpis.financial_kpis(aging_df, ledger(spark, "payments"), expenses, variance)
    )
    assert {name for name, value in kpi_row.items() if value != 0} == {
        "as_of_date",
        "cash_coverage_ratio",
        "avg_days_to_last_payment",
    }


def test_balances_are_summed_as_integer_cents(spark, capsys):
    invoices = ledger(
        spark, "invoices", {"invoice_id": "I", "invoice_amount": "9" * 16 + ".99"}
    )
    payments = ledger(
        spark, "payments", *[{"invoice_id": "I", "payment_amount": "0.01"}] * 3
    )
    adjustments = ledger(
        spark, "adjustments", {"invoice_id": "I", "adjustment_amount": None}
    )
    spans = receivables.balance_spans(invoices, payments, adjustments)
    spans.explain()
    assert "sum(payment_amount" not in capsys.readouterr().out
    balances = [str(row.outstanding_amount) for row in spans.orderBy("since").collect()]
    assert balances == ["9" * 16 + ".99", "9" * 16 + ".96"]
