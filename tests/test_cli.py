import json
import shutil

import pytest

from tallyworks import cli
from tallyworks.plans import all_queries
from tallyworks.sources import files, scratch
from tests.support import index_by_key, write_ledgers


@pytest.fixture
def raw(spark, tmp_path) -> str:
    return write_ledgers(
        tmp_path / "raw",
        customers=[{}, {"region": "South"}],
        invoices=[{"invoice_id": "a"}, {"invoice_id": "b", "customer_id": "C2"}],
        expenses=[{"amount": -1}],
        budgets=[{}],
    )


def test_every_job_and_query_prints_help(capsys):
    parser = cli.build_parser()
    for command in [[name] for name in cli.JOBS] + [
        ["query", name] for name in all_queries()
    ]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*command, "--help"])
        assert "--show" in capsys.readouterr().out


def test_job_saves_and_prints_report(raw, tmp_path, capsys):
    assert cli.main(["validate", "--raw-dir", raw, "--output-dir", str(tmp_path)]) == 0
    report = json.loads((tmp_path / "validation_report.json").read_text())
    assert report["nonpositive_expenses"] == 1
    assert "total_detected_issues" in capsys.readouterr().out


def test_query_applies_measures_and_filters_and_saves_result(spark, raw, tmp_path):
    output_path = str(tmp_path / "result")
    options = [
        "--measures",
        "total_invoice_value",
        "--by",
        "region",
        "--save-to",
        output_path,
    ]
    filters = ["--filters", "year=2024,region=South|West"]
    assert (
        cli.main(["query", "slice_measures", "--source", raw, *options, *filters]) == 0
    )
    assert index_by_key(
        spark.read.parquet(output_path), "region", "total_invoice_value"
    ) == {"South": 100}


def test_command_cleans_up_scratch_tables(spark, raw):
    tables_before = files.list_names(spark, scratch.get_scratch_root(spark))
    assert cli.main(["query", "unapplied_cash_candidates", "--source", raw]) == 0
    assert files.list_names(spark, scratch.get_scratch_root(spark)) == tables_before


def test_stream_reads_static_tables_from_curated_layer(raw, tmp_path, capsys):
    output_args = ["--output-dir", str(tmp_path / "books")]
    (tmp_path / "expenses").mkdir()
    shutil.copy(f"{raw}/expenses.parquet", tmp_path / "expenses")
    assert cli.main(["curate", "--raw-dir", raw, *output_args]) == 0
    stream_args = ["--stream", "budget_monitor", "--landing-dir", str(tmp_path)]
    assert cli.main(["stream", *stream_args, *output_args]) == 0
    assert "-101.00" in capsys.readouterr().out


def test_missing_input_prints_error_and_exits_nonzero(spark, tmp_path, capsys):
    assert (
        cli.main(["analytics", "--output-dir", str(tmp_path), "--as-of", "2025-01-31"])
        == 1
    )
    assert "Missing saved tables" in capsys.readouterr().err
