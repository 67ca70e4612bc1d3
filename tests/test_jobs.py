"""End-to-end tests for the batch jobs, using the outputs of one stopped and resumed refresh."""

import csv
import shutil
from pathlib import Path
from statistics import mean
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyworks import schemas
from tallyworks.errors import (
    IntegrityError,
    MissingInputError,
    InsufficientHistoryError,
)
from tallyworks.jobs import (
    analytics,
    cash_forecast,
    collection_strategy,
    curate,
    expense_anomalies,
    late_payment,
    receivable_movements,
    star_export,
    warehouse,
)
from tallyworks.jobs.refresh import STAGES, refresh
from tallyworks.operators import forecasting, star
from tallyworks.plans import (
    anomalies,
    anomalies_sql,
    cash_flow,
    cash_flow_sql,
    dashboard,
    dashboard_sql,
    late_payment_sql,
    outreach,
    outreach_sql,
    receivables_sql,
    trial_runs_sql,
)
from tallyworks.plans.late_payment import threshold_error_costs
from tallyworks.sources.store import TableStore
from tests.support import (
    assert_same_rows,
    index_by_key,
    day,
    expected_rows,
    ledger,
    collect_rows,
    write_ledgers,
)


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


@pytest.fixture(scope="module")
def run(spark, awkward, tmp_path_factory) -> SimpleNamespace:
    output_dir = tmp_path_factory.mktemp("books")
    raw_mtimes = get_file_mtimes(Path(awkward))
    refresh(spark, awkward, str(output_dir), stop_after="build_financial_analytics")
    first_run_mtimes = get_file_mtimes(output_dir)
    stages = collect_rows(refresh(spark, awkward, str(output_dir)))
    return SimpleNamespace(
        folder=output_dir, stages=stages, earlier_files=raw_mtimes | first_run_mtimes
    )


@pytest.fixture
def saved(spark, run) -> TableStore:
    return TableStore(spark, run.folder)


@pytest.fixture
def copy(spark, run, tmp_path) -> TableStore:
    """Return an isolated copy of the saved outputs for tests that modify them."""
    return TableStore(spark, shutil.copytree(run.folder, tmp_path / "books"))


def test_resumed_run_completes_remaining_stages_without_rewriting_files(run, awkward):
    assert [stage["completed_in_run"] for stage in run.stages] == [
        1,
        1,
        1,
        2,
        2,
        2,
        2,
        2,
    ]
    reference_queries = [
        trial_runs_sql.VALIDATION_REPORT,
        receivables_sql.AR_AGING,
        receivables_sql.CUSTOMER_AR_SUMMARY,
        f"FROM ({late_payment_sql.CHRONOLOGICAL_SPLIT}) WHERE split = 'test'",
        outreach_sql.THRESHOLD_TABLE,
        anomalies_sql.ANOMALY_FEATURES,
        cash_flow_sql.WEEKLY_CASH_FLOW,
        dashboard_sql.DIM_DATE,
    ]
    expected_counts = [len(expected_rows(sql, awkward)) for sql in reference_queries]
    assert [stage["output_rows"] for stage in run.stages] == expected_counts
    assert {
        path: path.stat().st_mtime_ns for path in run.earlier_files
    } == run.earlier_files


def test_incomplete_output_reruns_its_stage_and_downstream_stages(spark, awkward, copy):
    Path(copy.path(cash_forecast.FORECAST_TABLE), "_SUCCESS").unlink()
    run_by_stage = index_by_key(
        refresh(spark, awkward, copy.folder), "stage", "completed_in_run"
    )
    assert {stage for stage in run_by_stage if run_by_stage[stage] == 3} == {
        "forecast_cash_flow",
        "export_star_schema",
    }


def test_changed_raw_ledgers_invalidate_completed_stages(spark, tmp_path):
    def count_issues(payments: list[dict]) -> int:
        raw_dir = write_ledgers(tmp_path / "raw", payments=payments)
        refresh(spark, raw_dir, str(tmp_path / "out"), stop_after="validate_ledgers")
        report = TableStore(spark, tmp_path / "out").read_report("validation_report")
        return report["total_detected_issues"]

    assert (count_issues([{}]), count_issues([{}, {}])) == (1, 2)


def test_training_saves_its_dataset_and_selects_by_average_precision(
    spark, awkward, saved
):
    expected = expected_rows(late_payment_sql.MODELING_DATASET, awkward)
    assert_same_rows(saved.read(late_payment.DATASET_TABLE), expected)

    report = saved.read_report(late_payment.REPORT)
    best = max(report["models"], key=lambda model: model["pr_auc"])
    assert report["selected_model"] == best.pop("model")
    assert collect_rows(
        outreach.classification_metrics(spark, awkward, saved.folder)
    ) == [best]
    predictions = collect_rows(saved.read(late_payment.PREDICTIONS_TABLE))
    assert (
        len(predictions) == report["test_rows"] == len(expected) - report["train_rows"]
    )
    assert report["train_date_max"] < report["test_date_min"]
    split_rows = expected_rows(late_payment_sql.CHRONOLOGICAL_SPLIT, awkward)
    for split in ("train", "test"):
        late_rate = mean(
            row["late_30_days"] for row in split_rows if row["split"] == split
        )
        assert report[f"{split}_late_rate"] == pytest.approx(late_rate, abs=5.1e-5)
    for row in predictions:
        assert (
            row["selected_risk_probability"]
            == row[f"{row['selected_model']}_risk_probability"]
        )


def test_recommended_threshold_maximizes_precision_subject_to_minimum_recall(saved):
    report = saved.read_report(collection_strategy.REPORT)
    threshold_rows = collect_rows(saved.read(collection_strategy.THRESHOLDS_TABLE))
    eligible = [row for row in threshold_rows if row["recall"] >= 0.7]
    best = max(
        eligible, key=lambda row: (row["precision"], row["f1"], row["threshold"])
    )
    assert (report["recommended_threshold"], report["true_positives"]) == (
        best["threshold"],
        best["tp"],
    )


def test_error_costs_match_saved_predictions(spark, awkward, saved):
    predictions = saved.read(late_payment.PREDICTIONS_TABLE).toPandas()
    is_late = predictions["late_30_days"] == 1
    costs = threshold_error_costs(
        spark, awkward, saved.folder, contact_cost=2, miss_cost_rate=1
    )
    for threshold, cost in index_by_key(costs, "threshold", "total_error_cost").items():
        is_flagged = predictions["selected_risk_probability"] >= threshold
        missed_value = predictions["invoice_amount"][is_late & ~is_flagged].sum()
        assert cost == 2 * int((is_flagged & ~is_late).sum()) + missed_value


def test_saved_model_scores_unlabeled_open_invoices(spark, awkward, copy):
    scores = late_payment.score_open_invoices(spark, copy.folder)
    expected_sql = trial_runs_sql.OPEN_INVOICE_HISTORY
    prediction_columns = ("risk_probability", "collection_priority")
    assert_same_rows(
        scores.drop(*prediction_columns), expected_rows(expected_sql, awkward)
    )
    for probability, priority in scores.select(*prediction_columns).collect():
        assert 0 <= probability <= 1 and (priority == "PRIORITY_REVIEW") == (
            probability >= 0.35
        )


def test_anomaly_job_preserves_all_expenses_and_queues_highest_scores(
    spark, awkward, saved
):
    scores = saved.read(expense_anomalies.SCORES_TABLE)
    all_expenses = scores.select(schemas.EXPENSES.names).union(
        saved.read(expense_anomalies.UNSCORED_TABLE)
    )
    assert_same_rows(all_expenses, expected_rows("FROM expenses", awkward))
    ranking_sql = (
        f"SELECT * EXCLUDE (robust_signal) FROM ({anomalies_sql.ROBUST_SIGNAL_RANKING})"
    )
    ranks = scores.select("expense_id", "robust_signal_percentile")
    assert_same_rows(ranks, expected_rows(ranking_sql, awkward))

    queue = saved.read(expense_anomalies.REVIEW_QUEUE_TABLE)
    report = saved.read_report(expense_anomalies.REPORT)
    assert_same_rows(queue, anomalies.review_queue(spark, awkward, saved.folder))
    max_unflagged_score = (
        scores.where("NOT review_flag").agg(F.max("expense_risk_score")).first()[0]
    )
    top_scores = [row["expense_risk_score"] for row in report["top_of_queue"]]
    assert (
        len(top_scores) == report["review_rows"]
        and 0.008 < report["review_rate"] < 0.013
    )
    assert (
        top_scores == sorted(top_scores, reverse=True)
        and top_scores[-1] > max_unflagged_score
    )


def test_saved_scores_can_be_traced_to_their_peer_statistics(
    spark, awkward, saved, copy
):
    audit = expense_anomalies.audit_anomaly_scores(spark, saved.folder)
    features = expected_rows(anomalies_sql.ANOMALY_FEATURES, awkward)
    assert_same_rows(audit.select(*features[0]), features)
    for row in audit.dropna(subset="robust_signal_percentile").collect():
        weighted_score = (
            0.65 * row.isolation_percentile + 0.35 * row.robust_signal_percentile
        )
        assert row.expense_risk_score == pytest.approx(weighted_score, abs=5.1e-7)

    copy.write(expense_anomalies.SCORES_TABLE, audit.drop("vendor_robust_z"))
    with pytest.raises(IntegrityError, match="vendor_robust_z"):
        expense_anomalies.audit_anomaly_scores(spark, copy.folder)


def test_queries_on_raw_ledgers_match_saved_job_outputs(spark, awkward, saved):
    isolation_scores = anomalies.isolation_forest_score(spark, awkward)
    assert_same_rows(
        isolation_scores,
        saved.read(expense_anomalies.SCORES_TABLE)[isolation_scores.columns],
    )
    totals = forecasting.outlook_summary(saved.read(cash_forecast.FORECAST_TABLE))
    assert_same_rows(cash_flow.forecast_summary(spark, awkward), totals)
    checks = dashboard.star_integrity(spark, awkward, saved.folder)
    assert_same_rows(dashboard.star_integrity(spark, awkward), checks.where("passed"))


def test_forecast_job_uses_the_method_with_the_lower_error(awkward, saved):
    history = expected_rows(cash_flow_sql.WEEKLY_CASH_FLOW, awkward)
    assert_same_rows(saved.read(cash_forecast.HISTORY_TABLE), history)
    outlook = collect_rows(saved[cash_forecast.FORECAST_TABLE])
    report = saved.read_report(cash_forecast.REPORT)
    for target in report["targets"]:
        beats_baseline = target["model_mae"] < target["baseline_mae"]
        method = "gradient_boosting" if beats_baseline else "rolling_4_baseline"
        assert [week[f"{target['target']}_method"] for week in outlook] == [method] * 8
    net_cash_flow = sum(
        week["forecast_collections"] - week["forecast_expenses"] for week in outlook
    )
    assert report["forecast_net_cash_flow"] == float(net_cash_flow)


def test_forecast_job_accepts_baseline_method_override(spark, awkward, copy):
    outlook = cash_forecast.forecast_cash_flow(
        spark, copy.folder, method="rolling_4_baseline"
    )
    expected = expected_rows(cash_flow_sql.RECURSIVE_BASELINE_FORECAST, awkward)
    assert_same_rows(outlook.select(schemas.CASH_FORECAST.names), expected)


def test_departments_are_forecast_independently_and_short_histories_are_skipped(
    spark, awkward, copy
):
    outlook = cash_forecast.forecast_department_expenses(spark, copy.folder)
    skipped = copy.read(cash_forecast.SKIPPED_DEPARTMENTS_TABLE)
    assert index_by_key(skipped, "department", "weeks") == {"New": 1}
    week_counts = (
        outlook.dropna().where("forecast_expenses >= 0").groupBy("department").count()
    )
    departments = ("Sales", "sales", "Plant", "Café", "Closed")
    assert index_by_key(week_counts, "department", "count") == dict.fromkeys(
        departments, 8
    )

    spend = expected_rows(
        """
        SELECT department, date_trunc('week', expense_date)::DATE AS week, sum(amount) AS amount
        FROM expenses GROUP BY ALL""",
        awkward,
    )
    last_week = max(row["week"] for row in spend)
    for name in departments:
        spend_by_lag = {
            (last_week - r["week"]).days // 7: r["amount"]
            for r in spend
            if r["department"] == name
        }
        history = [
            float(spend_by_lag.get(lag) or 0)
            for lag in range(max(spend_by_lag), -1, -1)
        ]
        expected_mae = mean(
            abs(history[i] - mean(history[i - 4 : i])) for i in range(-16, 0)
        )
        for week in (
            outlook.where(F.col("department") == name).orderBy("week").collect()
        ):
            history.append(max(mean(history[-4:]), 0))
            expect_baseline = round(week.baseline_mae, 2) <= round(week.model_mae, 2)
            assert week.baseline_mae == pytest.approx(expected_mae)
            assert (week.selected_method == "rolling_4_baseline") == expect_baseline
            if expect_baseline:
                assert float(week.forecast_expenses) == pytest.approx(
                    history[-1], abs=0.0051
                )


def test_model_forecast_and_intervals_match_saved_outlook(spark, awkward, saved):
    outlook = {
        row["week"]: row for row in collect_rows(saved[cash_forecast.FORECAST_TABLE])
    }
    history = collect_rows(saved.read(cash_forecast.HISTORY_TABLE))
    model_forecast = collect_rows(cash_flow.recursive_model_forecast(spark, awkward))
    intervals = collect_rows(cash_flow.forecast_prediction_intervals(spark, awkward))
    for rows in (model_forecast, intervals):
        keys = sorted((row["target"], row["horizon"], row["week"]) for row in rows)
        assert [key[1:] for key in keys] == list(
            enumerate(sorted(outlook), start=1)
        ) * 2
    for row in model_forecast:
        target, amount, saved_row = (
            row["target"],
            row["forecast_amount"],
            outlook[row["week"]],
        )
        low, high = (agg_fn(week[target] for week in history) for agg_fn in (min, max))
        assert max(low - (high - low) / 2, 0) <= amount <= high + (high - low) / 2
        if saved_row[f"{target}_method"] == "gradient_boosting":
            assert amount == saved_row[f"forecast_{target}"]
    for row in intervals:
        assert (
            row["forecast_amount"] == outlook[row["week"]][f"forecast_{row['target']}"]
        )
        assert 0 <= row["lower_bound"] <= row["forecast_amount"] < row["upper_bound"]


def test_exported_star_schema_and_dashboard_match_reference_queries(
    spark, awkward, saved
):
    tables = star_export.saved_star(spark, saved.folder)
    invoices_sql = f"""
        SELECT * EXCLUDE (as_of_date) REPLACE (nullif(invoice_id, '') AS invoice_id)
        FROM ({receivables_sql.AR_AGING})"""
    assert_same_rows(tables["fact_invoice"], expected_rows(invoices_sql, awkward))
    assert_same_rows(tables["dim_date"], expected_rows(dashboard_sql.DIM_DATE, awkward))
    buckets = ["CURRENT", "1-30", "31-60", "61-90", "90+", "CLOSED_OR_CREDIT", "REVIEW"]
    sort_order = index_by_key(
        tables.read("dim_aging_bucket"), "aging_bucket", "aging_bucket_sort"
    )
    assert sort_order == {
        bucket: str(position) for position, bucket in enumerate(buckets, start=1)
    }

    [summary] = collect_rows(star.star_summary(tables))
    report = tables.read_report(star_export.REPORT)
    assert all(
        report[name] == count
        for name, count in summary.items()
        if name.endswith("_rows")
    )

    [expected] = expected_rows(dashboard_sql.EXECUTIVE_OVERVIEW, awkward)
    expected["forecast_net_cash_flow"] = summary["forecast_net_cash_flow"]
    assert_same_rows(
        dashboard.executive_overview(spark, awkward, saved.folder), [expected]
    )


def test_risk_tables_are_sorted_by_descending_risk_across_part_files(
    spark, copy, like_a_cluster
):
    star_export.export_star_schema(spark, copy.folder)
    export = star_export.saved_star(spark, copy.folder)
    part_files = sorted(
        Path(export.path(f"{star_export.RISK_FACT_TABLE}.csv")).glob("part-*")
    )
    csv_rows = [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    predictions = collect_rows(copy.read(late_payment.PREDICTIONS_TABLE))
    ranked = sorted(
        (-row["selected_risk_probability"], row["invoice_id"]) for row in predictions
    )
    assert len(part_files) > 1 and [row["invoice_id"] for row in csv_rows] == [
        id_ for _, id_ in ranked
    ]

    export_rows = star_export.list_risk_exports(spark, copy.folder).fillna("").collect()
    for table in (late_payment.PREDICTIONS_TABLE, star_export.RISK_FACT_TABLE):
        actual = sorted(row[1:3] for row in export_rows if row.table_name == table)
        assert actual == [
            (position, id_) for position, (_, id_) in enumerate(ranked, start=1)
        ]


@pytest.mark.parametrize("file_format", star_export.STORES_BY_FORMAT)
def test_export_tolerates_missing_optional_columns(spark, saved, copy, file_format):
    copy.write("invoice_analytics", saved.read("invoice_analytics").drop("paid_late"))
    star_export.export_star_schema(spark, copy.folder, file_format=file_format)
    columns = star_export.saved_star(spark, copy.folder)["fact_invoice"].columns
    assert set(schemas.STAR_SCHEMA["fact_invoice"].names) - set(columns) == {
        "paid_late"
    }


def test_failed_integrity_check_preserves_previous_export(spark, saved, copy):
    variance = saved.read("budget_variance")
    copy.write("budget_variance", variance.union(variance))
    mtimes_before = get_file_mtimes(Path(copy.path(star_export.EXPORT_DIR)))
    with pytest.raises(IntegrityError, match="budget_key"):
        star_export.export_star_schema(spark, copy.folder)
    assert get_file_mtimes(Path(copy.path(star_export.EXPORT_DIR))) == mtimes_before


def test_roll_forward_must_match_saved_reconciliation(spark, saved, copy):
    receivable_movements.roll_forward_receivables(spark, copy.folder)
    mtimes_before = get_file_mtimes(
        Path(copy.path(receivable_movements.ROLL_FORWARD_TABLE))
    )
    balances = saved.read("invoice_reconciliation")
    copy.write("invoice_reconciliation", balances.where("customer_id != 'C2'"))
    with pytest.raises(IntegrityError, match="C2"):
        receivable_movements.roll_forward_receivables(spark, copy.folder)
    assert (
        get_file_mtimes(Path(copy.path(receivable_movements.ROLL_FORWARD_TABLE)))
        == mtimes_before
    )


def test_open_receivables_can_be_forecast_from_an_earlier_date(spark, awkward, copy):
    schedule = receivable_movements.forecast_open_receivables(
        spark, copy.folder, day("2025-02-02")
    )
    expected = expected_rows(
        trial_runs_sql.expected_collections("DATE '2025-02-02'"), awkward
    )
    assert_same_rows(schedule, expected)
    weekly_totals = index_by_key(
        copy.read(receivable_movements.WEEKLY_TOTALS_TABLE),
        "week",
        "expected_collections",
    )
    assert (min(weekly_totals), len(weekly_totals)) == (day("2025-02-03"), 8)
    expected_total = sum(row["expected_collections"] for row in expected)
    assert sum(weekly_totals.values()) == pytest.approx(expected_total)


def test_analytics_job_accepts_as_of_date_and_overwrites_outputs(spark, saved, copy):
    metrics = analytics.build_financial_analytics(
        spark, copy.folder, day("2030-01-01")
    ).first()
    assert metrics.as_of_date == day("2030-01-01")
    assert set(index_by_key(copy.read("ar_aging_summary"), "aging_bucket")) == {
        "90+",
        "REVIEW",
    }
    assert (
        copy.read("invoice_analytics").count()
        == saved.read("invoice_analytics").count()
    )


@pytest.mark.parametrize(
    ("job", "missing"),
    [
        (analytics.build_financial_analytics, "invoice_reconciliation"),
        (late_payment.train_late_payment_model, "invoice_analytics, customers_clean"),
        (late_payment.score_open_invoices, "No saved late-payment model"),
        (collection_strategy.evaluate_collection_strategy, "late_payment_predictions"),
        (expense_anomalies.detect_expense_anomalies, "expenses_clean"),
        (cash_forecast.forecast_cash_flow, "payments_clean, expenses_clean"),
        (star_export.export_star_schema, "cash_flow_forecast"),
        (expense_anomalies.audit_anomaly_scores, "expense_anomaly_scores"),
        (receivable_movements.roll_forward_receivables, "invoice_reconciliation"),
        (
            receivable_movements.forecast_open_receivables,
            "invoices_clean, payments_clean",
        ),
        (warehouse.age_in_warehouse, "warehouse_reconciliation"),
    ],
)
def test_job_error_identifies_missing_input(spark, tmp_path, job, missing):
    with pytest.raises(MissingInputError, match=missing):
        job(spark, str(tmp_path))


def test_refresh_runs_single_stage_and_rejects_unknown_stage(spark, awkward, tmp_path):
    with pytest.raises(MissingInputError, match="expenses_clean"):
        refresh(spark, awkward, str(tmp_path), only="detect_expense_anomalies")
    with pytest.raises(ValueError, match="Unknown stage"):
        refresh(spark, awkward, str(tmp_path), only="polish")


def test_curation_rejects_duplicate_customer_ids(spark, tmp_path):
    raw_dir = write_ledgers(tmp_path / "raw", customers=[{"customer_id": "C1"}] * 2)
    with pytest.raises(IntegrityError, match="C1"):
        curate.curate_ledgers(spark, raw_dir, str(tmp_path / "out"))


def test_forecast_job_rejects_insufficient_history(spark, tmp_path):
    tables = {
        f"{name}_clean": ledger(spark, name, {}) for name in ("payments", "expenses")
    }
    TableStore(spark, tmp_path).write_all(tables)
    with pytest.raises(InsufficientHistoryError, match="found 4"):
        cash_forecast.forecast_cash_flow(spark, str(tmp_path))


def test_resumed_run_starts_all_ready_stages_concurrently(spark, tmp_path, monkeypatch):
    finished = list(STAGES)[:3]
    batches = []
    module = refresh.__module__
    monkeypatch.setattr(
        f"{module}._Progress.is_finished", lambda _, name: name in finished
    )
    monkeypatch.setattr(f"{module}._Progress.status", lambda *_: spark.range(1))
    monkeypatch.setattr(
        f"{module}.run_together", lambda _, *tasks: batches.append(tasks)
    )
    refresh(spark, str(tmp_path), str(tmp_path))
    assert [[task.args[0] for task in batch] for batch in batches] == [
        ["train_late_payment_model", "detect_expense_anomalies", "forecast_cash_flow"],
        ["evaluate_collection_strategy", "export_star_schema"],
    ]
