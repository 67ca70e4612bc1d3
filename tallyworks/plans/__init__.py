"""Standalone queries that read the raw ledgers directly and do not publish any tables.

Each query takes a Spark session and a ledger source. The matching ``*_sql`` module holds the
equivalent DuckDB SQL, which the tests use as a reference implementation.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

SUBJECTS = (
    "quality",
    "curation",
    "receivables",
    "budgets",
    "late_payment",
    "outreach",
    "anomalies",
    "cash_flow",
    "dashboard",
    "trial_runs",
)


def all_queries() -> dict[str, Callable]:
    """Discover the public DataFrame-returning functions in the subject modules, keyed by name."""
    modules = [import_module(f"{__name__}.{subject}") for subject in SUBJECTS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and member.__annotations__["return"] is DataFrame
    }
