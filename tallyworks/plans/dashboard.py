"""Dashboard queries.

Each query reads the star schema exported to ``saved_dir``. If ``saved_dir`` is not set, it builds
the required fact tables from the raw ledgers, using baselines instead of the fitted models.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyworks.jobs.star_export import saved_star
from tallyworks.operators import reports, star
from tallyworks.operators.measures import Filters, evaluate
from tallyworks.plans.books import Books, LiveStarSchema, ReconciledBooks

# Default key-account view: monthly measures from all five fact tables.
KEY_ACCOUNT_MEASURES = (
    "total_invoice_value",
    "overdue_ar",
    "priority_invoice_count",
    "average_risk_probability",
    "total_expense",
    "review_queue_count",
    "budget_amount",
    "budget_actual",
    "forecast_net_cash_flow",
)
KEY_ACCOUNT_FILTERS = {"year": lambda year: year >= 2025, "customer_size": "Enterprise"}


def slice_measures(
    spark: SparkSession,
    source: str,
    saved_dir: str | None = None,
    measures: Sequence[str] | None = None,
    by: Sequence[str] = ("year_month",),
    filters: Filters | None = None,
) -> DataFrame:
    """Evaluate ``measures`` with shared filters, defaulting to the key-account view."""
    if measures is None:
        measures = KEY_ACCOUNT_MEASURES
        filters = {**KEY_ACCOUNT_FILTERS, **(filters or {})}
    live_star = LiveStarSchema(ReconciledBooks(spark, source), with_reviews=True)
    return evaluate(
        saved_star(spark, saved_dir) if saved_dir else live_star, measures, by, filters
    )


def dim_customer(
    spark: SparkSession, source: str, saved_dir: str | None = None
) -> DataFrame:
    """Return the customer dimension."""
    return _load_star(spark, source, saved_dir)["dim_customer"]


def dim_date(
    spark: SparkSession, source: str, saved_dir: str | None = None
) -> DataFrame:
    """Return the date dimension, covering all fact dates and the forecast horizon."""
    return _load_star(spark, source, saved_dir)["dim_date"]


def star_integrity(
    spark: SparkSession, source: str, saved_dir: str | None = None
) -> DataFrame:
    """Check the star schema for key uniqueness and customer referential integrity."""
    return star.star_integrity(_load_star(spark, source, saved_dir))


def executive_overview(
    spark: SparkSession,
    source: str,
    saved_dir: str | None = None,
    filters: Filters | None = None,
) -> DataFrame:
    """Return the eight headline measures in a single row."""
    return reports.executive_overview(_load_star(spark, source, saved_dir), filters)


def receivable_measures_by_slicers(
    spark: SparkSession,
    source: str,
    saved_dir: str | None = None,
    filters: Filters | None = None,
) -> DataFrame:
    """Return the seven invoice measures for every combination of the four slicers."""
    return reports.receivables_by_slicers(_load_star(spark, source, saved_dir), filters)


def receivables_by_month(
    spark: SparkSession,
    source: str,
    saved_dir: str | None = None,
    filters: Filters | None = None,
) -> DataFrame:
    """Return the seven invoice measures by invoice month."""
    tables = _load_star(spark, source, saved_dir)
    return evaluate(tables, reports.RECEIVABLE_MEASURES, ["year_month"], filters)


def monthly_invoiced_vs_collected(
    spark: SparkSession,
    source: str,
    saved_dir: str | None = None,
    filters: Filters | None = None,
) -> DataFrame:
    """Compare each month's invoiced amount with the amount collected on those invoices."""
    return reports.invoiced_vs_collected(_load_star(spark, source, saved_dir), filters)


def due_date_ar(
    spark: SparkSession,
    source: str,
    saved_dir: str | None = None,
    filters: Filters | None = None,
) -> DataFrame:
    """Compare receivables by due month with receivables by invoice month."""
    return reports.due_date_receivables(_load_star(spark, source, saved_dir), filters)


def ar_by_bucket(
    spark: SparkSession,
    source: str,
    saved_dir: str | None = None,
    filters: Filters | None = None,
    include_closed: bool = True,
) -> DataFrame:
    """Return gross receivables per aging bucket, in display order."""
    tables = _load_star(spark, source, saved_dir)
    return reports.receivables_by_bucket(tables, filters, include_closed)


def overdue_ar_by_segment(
    spark: SparkSession,
    source: str,
    saved_dir: str | None = None,
    filters: Filters | None = None,
) -> DataFrame:
    """Return overdue receivables by customer, by industry and by region."""
    return reports.overdue_by_segment(_load_star(spark, source, saved_dir), filters)


def top_overdue_customers(
    spark: SparkSession,
    source: str,
    saved_dir: str | None = None,
    filters: Filters | None = None,
) -> DataFrame:
    """Return the top 20 customers by overdue balance."""
    return reports.top_overdue_customers(_load_star(spark, source, saved_dir), filters)


def status_distribution(
    spark: SparkSession,
    source: str,
    saved_dir: str | None = None,
    filters: Filters | None = None,
) -> DataFrame:
    """Count invoices by status: paid, partially paid, unpaid, overpaid or needing review."""
    return reports.status_distribution(_load_star(spark, source, saved_dir), filters)


def open_invoice_detail(
    spark: SparkSession,
    source: str,
    saved_dir: str | None = None,
    filters: Filters | None = None,
) -> DataFrame:
    """Return each open invoice with its customer, amounts, age and status."""
    return reports.open_invoice_detail(_load_star(spark, source, saved_dir), filters)


def budget_vs_actual(
    spark: SparkSession,
    source: str,
    saved_dir: str | None = None,
    filters: Filters | None = None,
) -> DataFrame:
    """Return the five budget measures overall, by department and by month."""
    return reports.budget_vs_actual(_load_star(spark, source, saved_dir), filters)


def budget_variance_matrix(
    spark: SparkSession,
    source: str,
    saved_dir: str | None = None,
    filters: Filters | None = None,
) -> DataFrame:
    """Return relative budget variance as a department-by-month matrix for a heat map."""
    return reports.budget_variance_matrix(_load_star(spark, source, saved_dir), filters)


def over_budget_exceptions(
    spark: SparkSession,
    source: str,
    saved_dir: str | None = None,
    filters: Filters | None = None,
) -> DataFrame:
    """Return over-budget department-months, largest overspend first."""
    return reports.over_budget_exceptions(_load_star(spark, source, saved_dir), filters)


def cumulative_forecast(
    spark: SparkSession,
    source: str,
    saved_dir: str | None = None,
    filters: Filters | None = None,
) -> DataFrame:
    """Return the forecast with cumulative net cash flow, overall and within each month."""
    return reports.cumulative_forecast(_load_star(spark, source, saved_dir), filters)


def _load_star(
    spark: SparkSession, source: str, saved_dir: str | None, with_reviews: bool = False
) -> star.StarSchema:
    if saved_dir:
        return saved_star(spark, saved_dir)
    return LiveStarSchema(Books(spark, source), with_reviews)
