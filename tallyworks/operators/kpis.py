"""Financial KPIs and control totals for saved tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.money import TOLERANCE, money, sum_money
from tallyworks.functions.numbers import ratio, ratio_or_zero, round_half_up
from tallyworks.operators.budgets import OVER_BUDGET
from tallyworks.operators.frames import side_by_side, stack
from tallyworks.operators.receivables import overdue_balance, overdue_share
from tallyworks.operators.reconciliation import is_open


def financial_kpis(
    aged_invoices: DataFrame,
    payments: DataFrame,
    expenses: DataFrame,
    budget_variance: DataFrame,
    only_unapplied: bool = False,
) -> DataFrame:
    """Return one row of KPIs for billing, collections, receivables, spend and budget.

    Unapplied cash is total payments minus collections, which avoids a join. Set ``only_unapplied``
    when ``payments`` contains only unapplied payments, as saved by the curation step.

    The budget variance covers budgeted months only, so it need not equal spend minus budget.
    """
    totals = side_by_side(
        aged_invoices.agg(
            F.max("as_of_date").alias("as_of_date"),
            F.count("*").alias("trusted_invoice_count"),
            F.count_if(is_open()).alias("open_invoice_count"),
            F.count_if("is_overdue").alias("overdue_invoice_count"),
            sum_money("invoice_amount").alias("total_invoice_value"),
            sum_money("net_amount_due").alias("net_amount_due"),
            sum_money("paid_amount").alias("total_collections"),
            sum_money("positive_outstanding_amount").alias("gross_outstanding_ar"),
            sum_money(overdue_balance()).alias("overdue_ar"),
            sum_money("credit_balance_amount").alias("customer_credit_balances"),
            F.count_if(F.col("payment_count") > 0).alias("with_payment"),
            F.count_if("paid_late").alias("paid_late"),
            F.avg("days_to_last_payment").alias("mean_days"),
        ),
        payments.agg(sum_money("payment_amount").alias("cash")),
        expenses.agg(sum_money("amount").alias("total_expense")),
        budget_variance.agg(
            sum_money("budget_amount").alias("total_budget"),
            sum_money("variance_amount").alias("total_budget_variance"),
            F.count_if(F.col("budget_status") == OVER_BUDGET).alias("over_budget"),
        ),
    )
    applied_cash = 0 if only_unapplied else F.col("total_collections")
    net_due = F.col("net_amount_due")
    cash_coverage = F.when(
        F.abs(net_due) > TOLERANCE, ratio("total_collections", net_due)
    )
    overdue_ar_share = overdue_share(F.col("overdue_ar"), F.col("gross_outstanding_ar"))
    return totals.select(
        "as_of_date",
        "trusted_invoice_count",
        "open_invoice_count",
        "overdue_invoice_count",
        "total_invoice_value",
        "net_amount_due",
        "total_collections",
        "gross_outstanding_ar",
        "overdue_ar",
        "customer_credit_balances",
        money(F.col("cash") - applied_cash).alias("unapplied_cash"),
        round_half_up(cash_coverage, 4).alias("cash_coverage_ratio"),
        round_half_up(overdue_ar_share, 4).alias("overdue_ar_share"),
        round_half_up(ratio_or_zero("paid_late", "with_payment"), 4).alias(
            "late_payment_rate"
        ),
        round_half_up("mean_days", 2).alias("avg_days_to_last_payment"),
        "total_expense",
        "total_budget",
        "total_budget_variance",
        F.col("over_budget").alias("over_budget_department_months"),
    )


def control_totals(
    tables: Mapping[str, DataFrame], amount_columns: Mapping[str, str | None]
) -> DataFrame:
    """Return the row count and amount total, if any, for each table in ``amount_columns``."""
    return stack(
        tables[name].agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            (sum_money(column) if column else money(F.lit(None))).alias("amount_total"),
        )
        for name, column in amount_columns.items()
    )
