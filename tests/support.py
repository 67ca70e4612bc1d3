"""Shared test helpers for comparing rows, querying DuckDB and building small ledgers."""

import datetime as dt
import math
import os
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallyworks import schemas
from tallyworks.operators.curation import dedup_invoices
from tallyworks.operators.reconciliation import reconcile_deduplicated

# Default column values for each ledger, which tests can override. All names are fictitious.
DEFAULTS = {
    "customers": {
        "company_name": "Example Trading",
        "industry": "Retail",
        "region": "North",
        "customer_size": "SMB",
        "signup_date": "2020-01-01",
        "credit_rating": "A",
        "payment_terms_days": 30,
    },
    "invoices": {
        "customer_id": "C1",
        "invoice_date": "2024-01-10",
        "due_date": "2024-02-09",
        "invoice_amount": 100,
    },
    "payments": {
        "customer_id": "C1",
        "payment_date": "2024-02-01",
        "payment_amount": 100,
    },
    "adjustments": {"adjustment_date": "2024-02-01", "adjustment_amount": -10},
    "expenses": {
        "department": "Sales",
        "vendor": "Example Supplies",
        "expense_category": "Office",
        "expense_date": "2024-01-10",
        "amount": 10,
    },
    "budgets": {"department": "Sales", "month": "2024-01-01", "budget_amount": 100},
}


def sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.001``."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def day(iso_date: str) -> dt.date:
    return dt.date.fromisoformat(iso_date)


def make_ledger_table(name: str, rows: list[dict]) -> pa.Table:
    """Build a ledger table from partial rows. The first column defaults to a sequential ID."""
    schema = schemas.LEDGERS[name]
    id_field = schema[0]
    parsers = {
        schemas.DATE: lambda v: day(str(v)),
        schemas.MONEY: lambda v: Decimal(str(v)),
    }

    def build_record(row_number: int, row: dict) -> dict:
        default_id = (
            row_number
            if id_field.dataType == schemas.LONG
            else f"{name[0].upper()}{row_number}"
        )
        values = {id_field.name: default_id, **DEFAULTS[name], **row}
        return {
            column: parsers.get(schema[column].dataType, lambda v: v)(value)
            for column, value in values.items()
            if value is not None
        }

    records = [
        build_record(row_number, row) for row_number, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def ledger(spark: SparkSession, name: str, *rows: dict) -> DataFrame:
    return spark.createDataFrame(
        make_ledger_table(name, list(rows)), schemas.LEDGERS[name]
    )


def reconciled(
    spark: SparkSession, invoices: list[dict], payments=(), adjustments=()
) -> DataFrame:
    """Deduplicate and reconcile invoices for the default customer."""
    return reconcile_deduplicated(
        dedup_invoices(ledger(spark, "invoices", *invoices)),
        ledger(spark, "customers", {}),
        ledger(spark, "payments", *payments),
        ledger(spark, "adjustments", *adjustments),
    )


def write_ledgers(folder: Path, **ledgers: list[dict]) -> str:
    """Write all six ledgers as Parquet, using empty tables for any that are omitted."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in schemas.LEDGERS:
        pq.write_table(
            make_ledger_table(name, ledgers.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def expected_rows(sql: str, source_dir: str) -> list[dict]:
    """Run ``sql`` in DuckDB against the ledgers in ``source_dir`` and return the rows."""
    with duckdb.connect() as connection:
        for name in schemas.LEDGERS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{source_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_rows(table: DataFrame | pa.Table | list[dict]) -> list[dict]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return table.to_pylist() if isinstance(table, pa.Table) else table


def index_by_key(table: DataFrame | list[dict], key: str, *columns: str) -> dict:
    """Map ``key``, which must be unique, to a tuple of ``columns`` (a scalar for one column)."""
    rows = collect_rows(table)
    values = {row[key]: tuple(row[column] for column in columns) for row in rows}
    assert len(values) == len(rows), f"{key} is not unique"
    return (
        {key: value[0] for key, value in values.items()}
        if len(columns) == 1
        else values
    )


def assert_same_rows(actual, expected) -> None:
    """Assert rows match in any order: doubles within a 1e-9 tolerance, other types exactly."""
    actual, expected = collect_rows(actual), collect_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not actual:
        return
    assert sorted(actual[0]) == sorted(
        expected[0]
    ), f"{list(actual[0])} != {list(expected[0])}"
    float_columns = {
        name
        for name in actual[0]
        if any(isinstance(row[name], float) for row in actual)
    }
    sort_columns = sorted(actual[0], key=lambda name: name in float_columns)

    def sort_key(row: dict) -> list:
        return [(row[name] is None, row[name]) for name in sort_columns]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        for name, value in actual_row.items():
            if name in float_columns and None not in (value, expected_row[name]):
                matches = math.isclose(
                    value, expected_row[name], rel_tol=1e-9, abs_tol=1e-9
                )
            else:
                matches = value == expected_row[name]
            assert (
                matches
            ), f"{name}: {value!r} != {expected_row[name]!r} in {actual_row}"
