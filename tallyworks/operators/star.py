"""Star schema for reporting tools: two dimensions, five fact tables and integrity checks."""

import datetime as dt
from collections.abc import Iterable, Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks import schemas
from tallyworks.errors import IntegrityError
from tallyworks.functions.dates import CALENDAR_ATTRIBUTES
from tallyworks.functions.money import sum_money
from tallyworks.operators import budgets, outreach
from tallyworks.operators.frames import alias_columns, side_by_side, stack
from tallyworks.operators.quality import audit_keys
from tallyworks.operators.receivables import ALL_BUCKETS

# Primary keys for the tables that have one, and foreign keys as (fact, column, dimension).
STAR_KEYS = {
    "dim_customer": ["customer_id"],
    "fact_invoice": ["invoice_id"],
    "fact_expense": ["expense_id"],
    "fact_budget": ["budget_key"],
}
STAR_REFERENCES = (
    ("fact_invoice", "customer_id", "dim_customer"),
    ("fact_collection_risk", "customer_id", "dim_customer"),
)

# Date columns, across all tables, that the date dimension must cover.
CALENDAR_DATES = (
    "invoice_date",
    "due_date",
    "first_payment_date",
    "last_payment_date",
    "expense_date",
    "month",
    "week",
)


class StarSchema(Protocol):
    """Interface for looking up star schema tables by name, e.g. a dict, store or live schema."""

    def __getitem__(self, name: str) -> DataFrame: ...


def select_declared_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Select the columns declared in the schema for ``table_name`` that exist in ``df``."""
    return _select_existing_columns(df, schemas.STAR_SCHEMA[table_name].names)


def date_span(tables: Iterable[DataFrame]) -> tuple[dt.date, dt.date]:
    """Return the earliest and latest dates that the date dimension must cover."""
    dates = stack(_select_existing_columns(table, CALENDAR_DATES) for table in tables)
    start_date, end_date = dates.agg(
        F.array_min(F.array(*map(F.min, dates.columns))),
        F.array_max(F.array(*map(F.max, dates.columns))),
    ).first()
    if start_date is None:
        raise IntegrityError("There is no date from which to build a calendar.")
    return start_date, end_date


def calendar(spark: SparkSession, start_date: dt.date, end_date: dt.date) -> DataFrame:
    """Build the date dimension: one row per day from ``start_date`` to ``end_date``, inclusive."""
    day = F.date_add(F.lit(start_date), F.col("id").cast("int"))
    attributes = {
        name: attribute(day) for name, attribute in CALENDAR_ATTRIBUTES.items()
    }
    return spark.range((end_date - start_date).days + 1, numPartitions=1).select(
        alias_columns(attributes)
    )


def aging_buckets(spark: SparkSession) -> DataFrame:
    """Build the lookup table that reporting tools use to sort aging buckets."""
    buckets = spark.tvf.posexplode(F.lit(ALL_BUCKETS)).toDF("index", "aging_bucket")
    return buckets.select(
        "aging_bucket", (F.col("index") + 1).alias("aging_bucket_sort")
    )


def expense_fact(scored: DataFrame, unscored: DataFrame) -> DataFrame:
    """Build the expense fact table. Unscored expenses are included unflagged, with a null score."""
    unflagged = unscored.withColumn("review_flag", F.lit(False))
    return select_declared_columns(stack([scored, unflagged]), "fact_expense")


def build_star(
    customers: DataFrame,
    aged: DataFrame,
    expenses: DataFrame,
    variance: DataFrame,
    predictions: DataFrame,
    outlook: DataFrame,
    priority_threshold: float = outreach.PRIORITY_THRESHOLD,
) -> dict[str, DataFrame]:
    """Build the seven tables, keyed by name. Optional columns missing from an input are omitted."""
    risk = outreach.collection_risk(predictions, priority_threshold)
    date_range = date_span([aged, expenses, variance, predictions, outlook])
    tables = {
        "dim_customer": customers,
        "dim_date": calendar(customers.sparkSession, *date_range),
        "fact_invoice": aged,
        "fact_expense": expenses,
        "fact_budget": variance.withColumn("budget_key", budgets.budget_key()),
        "fact_collection_risk": risk,
        "fact_cash_forecast": outlook,
    }
    return {
        name: select_declared_columns(table, name) for name, table in tables.items()
    }


def star_integrity(star: StarSchema) -> DataFrame:
    """Return one row per primary key and foreign key check, with its violating row count."""
    return audit_keys(star, STAR_KEYS, STAR_REFERENCES)


def require_integrity(star: StarSchema) -> None:
    """Raise ``IntegrityError`` listing all failed primary key and foreign key checks, if any."""
    failed_checks = star_integrity(star).filter(~F.col("passed")).collect()
    if failed_checks:
        messages = (
            f"{row.subject} ({row.check_type}, {row.violating_rows} rows)"
            for row in failed_checks
        )
        raise IntegrityError(
            f"The star schema fails its checks: {'; '.join(sorted(messages))}."
        )


def star_summary(star: Mapping[str, DataFrame]) -> DataFrame:
    """Return table row counts and control totals as a single row."""
    is_priority = F.col("collection_priority") == outreach.PRIORITY
    metrics = {
        "dim_date": {"date_start": F.min("date"), "date_end": F.max("date")},
        "fact_collection_risk": {"priority_collection_rows": F.count_if(is_priority)},
        "fact_expense": {"expense_review_rows": F.count_if("review_flag")},
        "fact_cash_forecast": {
            "forecast_net_cash_flow": sum_money("forecast_net_cash_flow")
        },
    }
    table_summaries = [
        star[name].agg(
            F.count("*").alias(f"{name}_rows"), *alias_columns(metrics.get(name, {}))
        )
        for name in schemas.STAR_SCHEMA
    ]
    return side_by_side(*table_summaries).select(
        *[f"{name}_rows" for name in schemas.STAR_SCHEMA],
        *[field for fields in metrics.values() for field in fields],
    )


def _select_existing_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.select([name for name in columns if name in df.columns])
