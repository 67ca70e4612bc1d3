"""Named measures over the star schema, evaluated with arbitrary groupings and filters.

Filters propagate from dimensions to fact tables. Calendar attributes apply to every fact table,
customer attributes apply to the invoice and risk facts, and any other attribute applies to the
fact tables that have a column of that name.

Every measure is a sum or a formula over sums. Each fact table is therefore aggregated separately
at the finest requested grain, and only those small results are combined and rolled up.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks import schemas
from tallyworks.functions.dates import CALENDAR_ATTRIBUTES
from tallyworks.functions.money import TOLERANCE, money
from tallyworks.functions.numbers import count_or_zero, ratio
from tallyworks.operators.budgets import OVER_BUDGET
from tallyworks.operators.frames import skew_join, stack
from tallyworks.operators.outreach import PRIORITY
from tallyworks.operators.star import StarSchema

INVOICES = "fact_invoice"
EXPENSES = "fact_expense"
BUDGETS = "fact_budget"
RISK = "fact_collection_risk"
FORECAST = "fact_cash_forecast"

# The default date key of each fact table, and the fact tables that join the customer dimension.
FACT_DATES = {
    INVOICES: "invoice_date",
    EXPENSES: "expense_date",
    BUDGETS: "month",
    RISK: "invoice_date",
    FORECAST: "week",
}
CUSTOMER_FACTS = (INVOICES, RISK)

# Maps each attribute to a value, a list of values, or a function that builds a predicate.
Filters = Mapping[str, object]


@dataclass(frozen=True)
class Sum:
    """A SQL expression summed over a fact table. ``date`` overrides the default date key."""

    fact: str
    expression: str
    finish: Callable[[Column], Column] = money
    date: str | None = None


@dataclass(frozen=True)
class Formula:
    """A measure derived from other measures."""

    function: Callable[..., Column]
    inputs: tuple[str, ...]


def _sum_where(fact: str, amount_column: str, condition: str) -> Sum:
    return Sum(fact, f"if({condition}, {amount_column}, NULL)")


def _count(fact: str, condition: str = "true") -> Sum:
    return Sum(fact, f"if({condition}, 1, 0)", count_or_zero)


def _ratio_measure(numerator: str, denominator: str) -> Formula:
    return Formula(ratio, (numerator, denominator))


def _difference(actual: Column, budget: Column) -> Column:
    return money(F.coalesce(actual - budget, actual, -budget))


_IS_PRIORITY = f"collection_priority = '{PRIORITY}'"

# With no input rows, amounts are null and counts are 0. Ratios are null on a zero denominator.
MEASURES: dict[str, Sum | Formula] = {
    "invoice_count": _count(INVOICES),
    "total_invoice_value": Sum(INVOICES, "invoice_amount"),
    "total_collections": Sum(INVOICES, "paid_amount"),
    "gross_outstanding_ar": Sum(INVOICES, "positive_outstanding_amount"),
    "due_date_outstanding_ar": Sum(
        INVOICES, "positive_outstanding_amount", date="due_date"
    ),
    "overdue_ar": _sum_where(INVOICES, "positive_outstanding_amount", "is_overdue"),
    "overdue_ar_pct": _ratio_measure("overdue_ar", "gross_outstanding_ar"),
    "open_invoice_count": _count(
        INVOICES, f"positive_outstanding_amount > {TOLERANCE}"
    ),
    "overdue_invoice_count": _count(INVOICES, "is_overdue"),
    "total_expense": Sum(EXPENSES, "amount"),
    "review_queue_count": _count(EXPENSES, "review_flag"),
    "review_queue_value": _sum_where(EXPENSES, "amount", "review_flag"),
    "review_share_of_spend": _ratio_measure("review_queue_value", "total_expense"),
    "budget_amount": Sum(BUDGETS, "budget_amount"),
    "budget_actual": Sum(BUDGETS, "actual_expense"),
    "budget_variance": Formula(_difference, ("budget_actual", "budget_amount")),
    "budget_variance_pct": _ratio_measure("budget_variance", "budget_amount"),
    "over_budget_department_months": _count(
        BUDGETS, f"budget_status = '{OVER_BUDGET}'"
    ),
    "scored_invoice_count": _count(RISK, "selected_risk_probability IS NOT NULL"),
    "late_invoice_count": _count(RISK, "late_30_days = 1"),
    "risk_probability_total": Sum(
        RISK, "selected_risk_probability", lambda total: total
    ),
    "priority_invoice_count": _count(RISK, _IS_PRIORITY),
    "priority_invoice_value": _sum_where(RISK, "invoice_amount", _IS_PRIORITY),
    "average_risk_probability": _ratio_measure(
        "risk_probability_total", "scored_invoice_count"
    ),
    "actual_late_rate": _ratio_measure("late_invoice_count", "scored_invoice_count"),
    "forecast_collections": Sum(FORECAST, "forecast_collections"),
    "forecast_expenses": Sum(FORECAST, "forecast_expenses"),
    "forecast_net_cash_flow": Sum(FORECAST, "forecast_net_cash_flow"),
}


def evaluate(
    star: StarSchema,
    measures: Sequence[str],
    group_by: Sequence[str] = (),
    filters: Filters | None = None,
) -> DataFrame:
    """Evaluate the measures for each ``group_by`` combination found in any of their fact tables."""
    base_measures = _resolve_base_measures(measures)
    partials = _aggregate_facts(star, base_measures, group_by, filters)
    totals = (
        partials[0]
        if len(partials) == 1
        else stack(partials).groupBy(*group_by).agg(*_sum_columns(base_measures))
    )
    return totals.select(*group_by, *[_value(name).alias(name) for name in measures])


def evaluate_sets(
    star: StarSchema,
    measures: Sequence[str],
    grouping_sets: Sequence[Sequence[str]],
    filters: Filters | None = None,
) -> DataFrame:
    """Evaluate the measures for several grouping sets at once.

    ``grouped_by`` lists a row's grouping attributes, comma-separated, or ``all`` for the empty set.
    Attributes outside the grouping set are null.
    """
    attributes = list(dict.fromkeys(name for names in grouping_sets for name in names))
    base_measures = _resolve_base_measures(measures)
    partials = stack(_aggregate_facts(star, base_measures, attributes, filters))
    label = F.concat_ws(
        ",", *[F.when(F.grouping(name) == 0, name) for name in attributes]
    )
    rollups = []
    if attributes:
        grouped = partials.groupingSets(
            [list(names) for names in grouping_sets if names], *attributes
        )
        rollups.append(
            grouped.agg(label.alias("grouped_by"), *_sum_columns(base_measures))
        )
    if not all(grouping_sets):
        rollups.append(
            partials.agg(F.lit("all").alias("grouped_by"), *_sum_columns(base_measures))
        )
    measure_columns = [_value(name).alias(name) for name in measures]
    return stack(rollups).select("grouped_by", *attributes, *measure_columns)


def breakdown(
    star: StarSchema,
    measures: Sequence[str],
    dimensions: Mapping[str, str],
    filters: Filters | None = None,
) -> DataFrame:
    """Evaluate measures overall and per ``member``; ``dimensions`` maps labels to attributes."""
    grouping_sets = [[], *[[attribute] for attribute in dimensions.values()]]
    results = evaluate_sets(star, measures, grouping_sets, filters)
    dimension_by_attribute = {
        attribute: dimension for dimension, attribute in dimensions.items()
    }
    member = F.coalesce(
        *[F.col(attribute).cast("string") for attribute in dimension_by_attribute]
    )
    return results.replace(dimension_by_attribute, subset="grouped_by").select(
        F.col("grouped_by").alias("dimension"), member.alias("member"), *measures
    )


def filter_fact_rows(
    star: StarSchema,
    fact: str,
    attributes: Sequence[str] = (),
    filters: Filters | None = None,
    date_column: str | None = None,
) -> DataFrame:
    """Add ``attributes`` to a fact table and apply the filters that propagate to it.

    Calendar attributes are derived from the date column, so the date dimension is never joined.
    """
    df, filters = star[fact], filters or {}
    missing = [
        name
        for name in dict.fromkeys([*attributes, *filters])
        if name not in df.columns
    ]
    known = {name for schema in schemas.STAR_SCHEMA.values() for name in schema.names}
    if unknown := [name for name in missing if name not in known]:
        raise ValueError(f"Unknown attributes: {', '.join(unknown)}.")

    fact_date = F.col(date_column or FACT_DATES[fact])
    df = df.withColumns(
        {
            name: derive(fact_date)
            for name, derive in CALENDAR_ATTRIBUTES.items()
            if name in missing
        }
    )
    customer_attributes = [name for name in missing if name in schemas.CUSTOMERS.names]
    if customer_attributes and fact in CUSTOMER_FACTS:
        customers = star["dim_customer"].select("customer_id", *customer_attributes)
        df = skew_join(df, customers, ["customer_id"], "inner")

    if unrelated := [name for name in attributes if name not in df.columns]:
        raise ValueError(f"{fact} cannot be grouped by {', '.join(unrelated)}.")
    for name, filter_spec in filters.items():
        if name in df.columns:
            df = df.filter(_filter_condition(F.col(name), filter_spec))
    return df


def _filter_condition(attribute: Column, filter_spec: object) -> Column:
    if callable(filter_spec):
        return filter_spec(attribute)
    values = (
        list(filter_spec)
        if isinstance(filter_spec, (list, tuple, set))
        else [filter_spec]
    )
    return attribute.isin(values) | (attribute.isNull() & F.lit(None in values))


def _resolve_base_measures(measures: Sequence[str]) -> list[str]:
    resolved = []
    for name in measures:
        if name not in MEASURES:
            raise ValueError(
                f"Unknown measure {name!r}; choose from {', '.join(MEASURES)}."
            )
        measure = MEASURES[name]
        resolved += (
            _resolve_base_measures(measure.inputs)
            if isinstance(measure, Formula)
            else [name]
        )
    return list(dict.fromkeys(resolved))


def _aggregate_facts(
    star: StarSchema,
    base_measures: Sequence[str],
    group_by: Sequence[str],
    filters: Filters | None,
) -> list[DataFrame]:
    """Return one aggregated DataFrame per combination of fact table and date key."""

    def get_fact_and_date(name: str) -> tuple[str, str]:
        return (
            MEASURES[name].fact,
            MEASURES[name].date or FACT_DATES[MEASURES[name].fact],
        )

    return [
        filter_fact_rows(star, fact, group_by, filters, date_column)
        .groupBy(*group_by)
        .agg(*[F.sum(F.expr(MEASURES[name].expression)).alias(name) for name in names])
        for (fact, date_column), names in groupby(
            sorted(base_measures, key=get_fact_and_date), get_fact_and_date
        )
    ]


def _sum_columns(base_measures: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in base_measures]


def _value(name: str) -> Column:
    measure = MEASURES[name]
    if isinstance(measure, Formula):
        return measure.function(*map(_value, measure.inputs))
    return measure.finish(F.col(name))
