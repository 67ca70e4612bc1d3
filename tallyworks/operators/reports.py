"""Finance dashboard reports. Each function takes a star schema and optional filters."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.dates import MONTH_NAMES, year_month
from tallyworks.functions.money import money, sum_money
from tallyworks.functions.numbers import ratio
from tallyworks.operators import outreach
from tallyworks.operators.budgets import OVER_BUDGET
from tallyworks.operators.frames import aggregate_to_rows, with_global_aggregates
from tallyworks.operators.measures import (
    BUDGETS,
    INVOICES,
    RISK,
    Filters,
    breakdown,
    evaluate,
    evaluate_sets,
    filter_fact_rows,
)
from tallyworks.operators.ranking import top_rows, with_row_number
from tallyworks.operators.receivables import ALL_BUCKETS, CLOSED_BUCKET, bucket_order
from tallyworks.operators.reconciliation import is_open
from tallyworks.operators.risk_features import PROBABILITY
from tallyworks.operators.star import StarSchema
from tallyworks.sources.scratch import materialize

SLICERS = ("year", "industry", "region", "customer_size")

# Measures shown on each dashboard page.
EXECUTIVE_MEASURES = (
    "total_invoice_value",
    "total_collections",
    "gross_outstanding_ar",
    "overdue_ar",
    "overdue_ar_pct",
    "total_expense",
    "budget_variance",
    "forecast_net_cash_flow",
)
RECEIVABLE_MEASURES = (
    *EXECUTIVE_MEASURES[:5],
    "open_invoice_count",
    "overdue_invoice_count",
)
RISK_MEASURES = (
    "priority_invoice_count",
    "priority_invoice_value",
    "average_risk_probability",
    "actual_late_rate",
)
REVIEW_MEASURES = (
    "total_expense",
    "review_queue_count",
    "review_queue_value",
    "review_share_of_spend",
)
BUDGET_MEASURES = (
    "budget_amount",
    "budget_actual",
    "budget_variance",
    "budget_variance_pct",
    "over_budget_department_months",
)
FORECAST_MEASURES = (
    "forecast_collections",
    "forecast_expenses",
    "forecast_net_cash_flow",
)


def executive_overview(star: StarSchema, filters: Filters | None = None) -> DataFrame:
    """Return the eight executive KPIs as a single row."""
    return evaluate(star, EXECUTIVE_MEASURES, filters=filters)


def receivables_by_slicers(
    star: StarSchema, filters: Filters | None = None
) -> DataFrame:
    """Aggregate the invoice measures over every grouping set of the dashboard slicers."""
    grouping_sets = [
        names
        for size in range(len(SLICERS) + 1)
        for names in combinations(SLICERS, size)
    ]
    return evaluate_sets(star, RECEIVABLE_MEASURES, grouping_sets, filters)


def invoiced_vs_collected(
    star: StarSchema, filters: Filters | None = None
) -> DataFrame:
    """Compare invoiced and collected amounts by invoice month, regardless of payment date."""
    measures = ["invoice_count", "total_invoice_value", "total_collections"]
    return evaluate(star, measures, ["year_month"], filters)


def due_date_receivables(star: StarSchema, filters: Filters | None = None) -> DataFrame:
    """Compare outstanding receivables by due month and by invoice month."""
    measures = ["due_date_outstanding_ar", "gross_outstanding_ar"]
    return evaluate(star, measures, ["year_month"], filters)


def receivables_by_bucket(
    star: StarSchema, filters: Filters | None = None, include_closed: bool = True
) -> DataFrame:
    """Return the invoice count and gross receivables per aging bucket, in display order."""
    measures = ["invoice_count", "gross_outstanding_ar"]
    buckets = evaluate(star, measures, ["aging_bucket"], filters)
    if not include_closed:
        buckets = buckets.filter(F.col("aging_bucket") != CLOSED_BUCKET)
    sort_key = bucket_order(ALL_BUCKETS).alias("aging_bucket_sort")
    return buckets.select("aging_bucket", sort_key, *measures).orderBy(
        "aging_bucket_sort"
    )


def status_distribution(star: StarSchema, filters: Filters | None = None) -> DataFrame:
    """Return the count and share of invoices per reconciliation status."""
    status_counts = evaluate(
        star, ["invoice_count"], ["reconciliation_status"], filters
    )
    share = ratio("invoice_count", "invoices").alias("invoice_share")
    return with_global_aggregates(
        status_counts, invoices=F.sum("invoice_count")
    ).select(*status_counts.columns, share)


def overdue_by_segment(star: StarSchema, filters: Filters | None = None) -> DataFrame:
    """Break down overdue receivables by customer, industry and region."""
    dimensions = {"customer": "customer_id", "industry": "industry", "region": "region"}
    overdue_filters = {**(filters or {}), "is_overdue": True}
    measures = ["overdue_invoice_count", "overdue_ar"]
    segments = materialize(breakdown(star, measures, dimensions, overdue_filters))
    is_grand_total = F.col("dimension") == "all"
    total_overdue = segments.filter(is_grand_total).select("overdue_ar").scalar()
    return segments.filter(~is_grand_total).withColumn(
        "share_of_overdue", ratio("overdue_ar", total_overdue)
    )


def top_overdue_customers(
    star: StarSchema, filters: Filters | None = None, limit: int = 20
) -> DataFrame:
    """Return the customers with the largest overdue balances."""
    exposure = (
        filter_fact_rows(star, INVOICES, filters=filters)
        .filter("is_overdue")
        .groupBy("customer_id")
        .agg(
            sum_money("positive_outstanding_amount").alias("overdue_ar"),
            F.count("*").alias("overdue_invoice_count"),
            F.max("days_past_due").alias("max_days_past_due"),
        )
    )
    customers = star["dim_customer"].select(
        "customer_id", "company_name", "credit_rating"
    )
    sort_order = [F.desc("overdue_ar"), "customer_id"]
    return top_rows(
        customers.join(exposure, "customer_id"), sort_order, limit, "exposure_position"
    )


def open_invoice_detail(star: StarSchema, filters: Filters | None = None) -> DataFrame:
    """Return all open invoices with their customer, amounts, aging and status."""
    invoices = filter_fact_rows(star, INVOICES, ["company_name"], filters)
    return invoices.filter(is_open()).select(
        "invoice_id",
        "customer_id",
        "company_name",
        "due_date",
        "invoice_amount",
        "paid_amount",
        "positive_outstanding_amount",
        "days_past_due",
        "aging_bucket",
        "reconciliation_status",
    )


def risk_histogram(
    star: StarSchema, filters: Filters | None = None, num_bins: int = 10
) -> DataFrame:
    """Return the invoice count and value per probability bin. The last bin includes 1.0."""
    probability = F.col(PROBABILITY)

    def build_bin_aggregates(bin_number: int) -> dict:
        start = (bin_number - 1) / num_bins
        end = bin_number / num_bins
        in_bin = (probability >= start) & (
            (probability < end) | F.lit(bin_number == num_bins)
        )
        return {
            "bin": F.lit(bin_number),
            "bin_start": F.lit(start),
            "bin_end": F.lit(end),
            "invoice_count": F.count_if(in_bin),
            "invoice_value": sum_money(F.when(in_bin, F.col("invoice_amount"))),
        }

    return aggregate_to_rows(
        filter_fact_rows(star, RISK, filters=filters),
        map(build_bin_aggregates, range(1, num_bins + 1)),
    )


def risk_by_segment(star: StarSchema, filters: Filters | None = None) -> DataFrame:
    """Return risk measures overall and by credit rating, industry and customer size."""
    dimensions = {name: name for name in ("credit_rating", "industry", "customer_size")}
    segments = breakdown(
        star, ["scored_invoice_count", *RISK_MEASURES], dimensions, filters
    )
    return segments.withColumnRenamed("scored_invoice_count", "invoice_count")


def priority_worklist(star: StarSchema, filters: Filters | None = None) -> DataFrame:
    """Rank all priority invoices by descending risk, with customer and outstanding balance."""
    priority_filters = {**(filters or {}), "collection_priority": outreach.PRIORITY}
    balances = star[INVOICES].select("invoice_id", "outstanding_amount")
    invoices = filter_fact_rows(star, RISK, ["company_name"], priority_filters)
    worklist = invoices.join(balances, "invoice_id", "left").select(
        "invoice_id",
        "customer_id",
        "company_name",
        "invoice_amount",
        "outstanding_amount",
        PROBABILITY,
        "risk_percentile",
    )
    return with_row_number(worklist, outreach.risk_sort_order(), "worklist_position")


def review_spend_by_group(
    star: StarSchema, filters: Filters | None = None
) -> DataFrame:
    """Return spend and review queue measures overall, by department and by vendor."""
    dimensions = {name: name for name in ("department", "vendor")}
    return breakdown(star, REVIEW_MEASURES, dimensions, filters)


def budget_vs_actual(star: StarSchema, filters: Filters | None = None) -> DataFrame:
    """Return budget measures overall, by department and by month."""
    dimensions = {"department": "department", "month": "year_month"}
    return breakdown(star, BUDGET_MEASURES, dimensions, filters)


def budget_variance_matrix(
    star: StarSchema, filters: Filters | None = None
) -> DataFrame:
    """Pivot ``variance_pct`` to one row per department and year, with one column per month."""
    month_columns = [
        F.max(F.when(F.month("month") == number, F.col("variance_pct"))).alias(
            name[:3].lower()
        )
        for number, name in enumerate(MONTH_NAMES, start=1)
    ]
    monthly_budgets = filter_fact_rows(star, BUDGETS, ["year"], filters).filter(
        F.dayofmonth("month") == 1
    )
    return monthly_budgets.groupBy("department", "year").agg(*month_columns)


def over_budget_exceptions(
    star: StarSchema, filters: Filters | None = None
) -> DataFrame:
    """Rank all over-budget department-months by descending variance amount."""
    over_budget = filter_fact_rows(
        star, BUDGETS, filters={**(filters or {}), "budget_status": OVER_BUDGET}
    )
    sort_order = [F.desc("variance_amount"), "month", "department"]
    return with_row_number(
        over_budget.select(
            "department",
            "month",
            "budget_amount",
            "actual_expense",
            "variance_amount",
            "variance_pct",
        ),
        sort_order,
        "exception_position",
    )


def cumulative_forecast(star: StarSchema, filters: Filters | None = None) -> DataFrame:
    """Return the weekly forecast with cumulative net cash flow, overall and within each month."""
    weekly_forecast = evaluate(star, FORECAST_MEASURES, ["week"], filters)
    selections = F.explode(F.array(F.lit("all"), year_month("week"))).alias("selection")
    selection_window = Window.partitionBy("selection")
    running_total = F.sum("forecast_net_cash_flow").over(
        selection_window.orderBy("week")
    )
    totals = {
        name.replace("forecast", "selection"): money(F.sum(name).over(selection_window))
        for name in FORECAST_MEASURES
    }
    return weekly_forecast.select(selections, "*").withColumns(
        {"cumulative_net_cash_flow": money(running_total), **totals}
    )
