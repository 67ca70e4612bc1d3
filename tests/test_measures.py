from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyworks import schemas
from tallyworks.errors import IntegrityError
from tallyworks.operators import budgets, receivables, reports, star
from tallyworks.operators.measures import MEASURES, breakdown, evaluate
from tallyworks.sources.scratch import materialize_all
from tests.support import index_by_key, day, ledger, reconciled, collect_rows


@pytest.fixture(scope="module")
def tables(spark):
    """Build a star schema with two or three rows per table."""
    invoices = [
        {"invoice_id": "old", "invoice_date": "2024-12-05", "due_date": "2025-01-04"},
        {"invoice_id": "paid", "invoice_date": "2025-01-10", "due_date": "2025-02-09"},
    ]
    aging_df = receivables.age_invoices(
        reconciled(spark, invoices, [{"invoice_id": "paid"}])
    )
    expenses = ledger(spark, "expenses", *({"expense_date": "2025-01-10"},) * 3)
    flagged_df = expenses.withColumn("review_flag", F.col("expense_id") == "E1")
    variance = budgets.budget_variance(
        expenses, ledger(spark, "budgets", {"month": "2025-01-01"})
    )
    predictions = aging_df.withColumns(
        {
            "late_30_days": F.lit(0),
            "selected_risk_probability": F.when(
                F.col("invoice_id") == "old", 0.75
            ).otherwise(0.25),
        }
    )
    weekly_rows = [
        (day(week), *map(Decimal, (9, 4, 5))) for week in ("2025-01-27", "2025-02-03")
    ]
    forecast = spark.createDataFrame(weekly_rows, schemas.CASH_FORECAST)
    customers = ledger(spark, "customers", {}, {"industry": "Mining"})
    star_tables = star.build_star(
        customers, aging_df, flagged_df, variance, predictions, forecast
    )
    return dict(zip(star_tables, materialize_all(*star_tables.values())))


def test_evaluates_all_measures_across_fact_tables(tables):
    assert collect_rows(evaluate(tables, list(MEASURES))) == [
        {
            "invoice_count": 2,
            "total_invoice_value": 200,
            "total_collections": 100,
            "gross_outstanding_ar": 100,
            "due_date_outstanding_ar": 100,
            "overdue_ar": 100,
            "overdue_ar_pct": 1.0,
            "open_invoice_count": 1,
            "overdue_invoice_count": 1,
            "total_expense": 30,
            "review_queue_count": 1,
            "review_queue_value": 10,
            "review_share_of_spend": 1 / 3,
            "budget_amount": 100,
            "budget_actual": 30,
            "budget_variance": -70,
            "budget_variance_pct": -0.7,
            "over_budget_department_months": 0,
            "scored_invoice_count": 2,
            "late_invoice_count": 0,
            "risk_probability_total": 1.0,
            "priority_invoice_count": 1,
            "priority_invoice_value": 100,
            "average_risk_probability": 0.5,
            "actual_late_rate": 0.0,
            "forecast_collections": 18,
            "forecast_expenses": 8,
            "forecast_net_cash_flow": 10,
        }
    ]


def test_customer_filter_applies_only_to_invoice_and_risk_facts(tables):
    measures = [
        "total_invoice_value",
        "priority_invoice_count",
        "total_expense",
        "budget_amount",
    ]
    row = evaluate(tables, measures, filters={"industry": ["Mining", None]}).first()
    assert tuple(row) == (None, 0, 30, 100)


def test_calendar_filter_uses_date_column_of_each_fact(tables):
    measures = [
        "total_invoice_value",
        "due_date_outstanding_ar",
        "forecast_net_cash_flow",
    ]
    monthly_df = evaluate(
        tables, measures, ["month_name"], {"year": lambda year: year > 2024}
    )
    assert index_by_key(monthly_df, "month_name", *measures) == {
        "January": (100, 100, 5),
        "February": (None, 0, 5),
    }


def test_breakdown_returns_grand_total_when_filter_matches_no_rows(tables):
    measures = ["total_expense", "review_queue_count"]
    breakdown_df = breakdown(tables, measures, {"vendor": "vendor"}, {"year": 1999})
    assert [tuple(row) for row in breakdown_df.collect()] == [("all", None, None, 0)]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ((["profit"],), "Unknown measure"),
        ((["total_expense"], [], {"colour": "red"}), "Unknown attributes: colour"),
        ((["total_expense"], ["industry"]), "cannot be grouped by industry"),
    ],
)
def test_evaluate_rejects_invalid_arguments(tables, arguments, complaint):
    with pytest.raises(ValueError, match=complaint):
        evaluate(tables, *arguments)


def test_aging_report_can_exclude_closed_invoices(tables):
    for include_closed, buckets in {
        True: ["1-30", "CLOSED_OR_CREDIT"],
        False: ["1-30"],
    }.items():
        report_df = reports.receivables_by_bucket(tables, include_closed=include_closed)
        assert [row.aging_bucket for row in report_df.collect()] == buckets


def test_cumulative_net_cash_flow_resets_for_selected_month(tables):
    forecast = reports.cumulative_forecast(tables).filter(F.col("week") == "2025-02-03")
    assert index_by_key(forecast, "selection", "cumulative_net_cash_flow") == {
        "all": 10,
        "2025-02": 5,
    }


def test_calendar_covers_all_facts_in_any_time_zone(spark, tables, configure):
    summary = star.star_summary(tables).first()
    assert (summary.date_start, summary.date_end) == (
        day("2024-02-01"),
        day("2025-02-09"),
    )
    configure({"spark.sql.session.timeZone": "Pacific/Kiritimati"})
    monday = day("2024-12-30")
    expected = (
        monday,
        20241230,
        2024,
        "Q4",
        12,
        "December",
        "2024-12",
        1,
        monday,
        "Monday",
        False,
    )
    assert tuple(star.calendar(spark, monday, monday).first()) == expected


def test_date_span_requires_at_least_one_date(spark):
    with pytest.raises(IntegrityError, match="no date"):
        star.date_span([ledger(spark, "expenses")])


def test_integrity_check_reports_all_primary_and_foreign_key_violations(tables):
    star.require_integrity(tables)
    invalid_tables = {
        **tables,
        "fact_expense": tables["fact_expense"].withColumn("expense_id", F.lit("same")),
        "fact_invoice": tables["fact_invoice"].withColumn(
            "customer_id", F.lit("stranger")
        ),
    }
    with pytest.raises(
        IntegrityError, match="fact_expense.expense_id.*fact_invoice.customer_id"
    ):
        star.require_integrity(invalid_tables)
