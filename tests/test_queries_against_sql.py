"""Compare each query with its reference SQL, if any, on the sample and edge-case ledgers."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tallyworks.plans import all_queries, receivables_sql, trial_runs_sql
from tests.support import assert_same_rows, expected_rows

QUERIES = all_queries()

JOB_STATEMENTS = {
    "validate_ledgers": trial_runs_sql.VALIDATION_REPORT,
    "curate_ledgers": trial_runs_sql.CURATION_SUMMARY,
    "build_financial_analytics": receivables_sql.FINANCIAL_KPIS,
    "run_ledgers_to_kpis": trial_runs_sql.CONTROL_TOTALS,
    "roll_forward_receivables": trial_runs_sql.RECEIVABLES_ROLL_FORWARD,
    "forecast_open_receivables": trial_runs_sql.EXPECTED_COLLECTIONS,
    "export_curated_csv": trial_runs_sql.CURATED_ROW_COUNTS,
    "sql_reconciliation": trial_runs_sql.WAREHOUSE_RECONCILIATION,
    "sql_ar_aging": trial_runs_sql.WAREHOUSE_AGING,
    "sql_financial_kpis": trial_runs_sql.WAREHOUSE_TOTALS,
}
STATEMENTS = JOB_STATEMENTS | {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}


@pytest.fixture(scope="module")
def results(request, spark, sample, awkward):
    """Run the selected queries concurrently, since planning dominates runtime on small inputs."""
    input_dirs = {"sample": sample, "awkward": awkward}

    def run_query(name: str, dataset: str):
        return QUERIES[name](spark, input_dirs[dataset]).toArrow()

    cases = [
        (item.callspec.params["name"], item.callspec.params["ledgers"])
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {case: pool.submit(run_query, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("ledgers", ["sample", "awkward"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(request, results, name, ledgers):
    expected = expected_rows(STATEMENTS[name], request.getfixturevalue(ledgers))
    assert expected, "the ledgers give this query nothing to do"
    assert_same_rows(results[name, ledgers].result(), expected)
