import itertools
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyworks import schemas
from tallyworks.errors import IntegrityError, MissingInputError
from tallyworks.jobs import csv_exchange
from tallyworks.operators.curation import dedup_invoices
from tallyworks.plans import all_queries
from tallyworks.sources import csv_files, scratch
from tallyworks.sources.ledgers import read_ledger, read_ledgers
from tallyworks.sources.store import CsvStore, TableStore
from tests.support import (
    assert_same_rows,
    index_by_key,
    day,
    ledger,
    make_ledger_table,
    collect_rows,
    write_ledgers,
)

BUDGET_HEADER = "department,month,budget_amount\n"


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    # Synthetic adversarial input: every string of one to three of these characters.
    chars = [
        "a",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\t",
        "#",
        "\0",
        "\ufeff",
        "\U0001f600",
    ]
    texts = [
        "".join(combo)
        for size in (1, 2, 3)
        for combo in itertools.product(chars, repeat=size)
    ]
    texts += ["null", "NULL", "\\N", "x" * 100_000]
    df = ledger(
        spark, "adjustments", *({"adjustment_id": t, "reason": t} for t in texts)
    )
    assert_same_rows(CsvStore(spark, tmp_path).write("adjustments", df), df)


def test_empty_string_loads_as_null(spark, tmp_path):
    df = ledger(spark, "adjustments", {"reason": ""}, {"reason": None})
    loaded_df = CsvStore(spark, tmp_path).write("adjustments", df)
    assert index_by_key(loaded_df, "adjustment_id", "reason") == {
        "A1": None,
        "A2": None,
    }


def test_ledgers_round_trip_through_csv(spark, awkward, tmp_path):
    csv_dir = str(tmp_path / "csv")
    output_dir = str(tmp_path / "typed")
    csv_exchange.export_ledger_csv(spark, awkward, csv_dir)
    csv_exchange.load_ledger_csv(spark, csv_dir, output_dir)
    for name, source_df in read_ledgers(spark, awkward).items():
        assert_same_rows(
            read_ledger(spark, output_dir, name), source_df.replace("", None)
        )


def test_load_rejects_same_source_and_destination(spark, awkward):
    with pytest.raises(ValueError, match="must differ"):
        csv_exchange.load_ledger_csv(spark, awkward, f"file://{awkward}/")


@pytest.mark.parametrize(
    "line",
    [
        "Sales,2024-13-01,5",
        "Sales,01/02/2024,5",
        "Sales,2024-01-01,1.005",
        'Sales,2024-01-01,"1,50"',
        "Sales,2024-01-01,plenty",
        "Sales,2024-01-01,5,extra",
    ],
)
def test_read_fails_on_malformed_record(spark, tmp_path, line):
    (tmp_path / "budgets.csv").write_text(f"{BUDGET_HEADER}{line}\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE|not an amount in cents"):
        read_ledger(spark, tmp_path, "budgets").collect()


def test_read_fails_on_header_mismatch(spark, tmp_path):
    (tmp_path / "budgets.csv").write_text("month,department,budget_amount\n")
    with pytest.raises(ValueError, match="has the header"):
        read_ledger(spark, tmp_path, "budgets")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_missing_source_seq_is_derived_from_csv_line_order(spark, tmp_path, line_end):
    header = ",".join(schemas.INVOICES.names[1:])
    lines = [header, *(f"I,C1,2024-01-0{n},,1.0,0.0,{n}.5" for n in (3, 1, 2)), ""]
    (tmp_path / "invoices.csv").write_bytes(line_end.join(lines).encode())
    assert index_by_key(
        read_ledger(spark, tmp_path, "invoices"), "source_seq", "invoice_amount"
    ) == {
        1: 3.5,
        2: 1.5,
        3: 2.5,
    }


def test_splittable_csv_is_read_in_parallel_and_preserves_row_order(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "4k",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    csv_dir = tmp_path / "invoices.csv"
    schema = schemas.INVOICES[1:]
    csv_dir.mkdir()
    for name, amounts in (("b.csv", range(1501, 1601)), ("a.csv", range(1, 1501))):
        lines = (f'I{n % 7},"C, 1",2024-01-01,,,,{n}' for n in amounts)
        (csv_dir / name).write_text("\n".join([",".join(schema.names), *lines]))

    single_file_df = csv_files.read_csv(
        spark, f"{csv_dir}/a.csv", schema, splittable=True
    )
    assert single_file_df.select(F.spark_partition_id()).distinct().count() > 8
    [invoices] = read_ledgers(spark, tmp_path, "invoices", splittable=True).values()
    assert index_by_key(invoices, "source_seq", "invoice_amount") == {
        n: n for n in range(1, 1601)
    }
    deduped_amounts = index_by_key(
        dedup_invoices(invoices), "invoice_id", "invoice_amount"
    )
    assert deduped_amounts == {f"I{n % 7}": n for n in range(1, 8)}


def test_splittable_read_fails_on_multiline_record(spark, tmp_path):
    (tmp_path / "budgets.csv").write_text(
        f'{BUDGET_HEADER}"Sales\nNorth",2024-01-01,5\n'
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_ledgers(spark, tmp_path, "budgets", splittable=True)["budgets"].collect()


@pytest.mark.parametrize(
    "name", ["curate_ledgers", "financial_kpis", "sql_reconciliation"]
)
def test_parquet_ledger_requires_all_schema_columns(spark, tmp_path, name):
    write_ledgers(tmp_path)
    incomplete_table = make_ledger_table("invoices", []).drop_columns("source_seq")
    pq.write_table(incomplete_table, tmp_path / "invoices.parquet")
    with pytest.raises(IntegrityError, match="invoices.parquet lacks .* source_seq"):
        all_queries()[name](spark, str(tmp_path))


def test_reads_ledgers_from_catalog(spark):
    df = ledger(spark, "budgets", {})
    df.createOrReplaceGlobalTempView("budgets")
    assert_same_rows(read_ledger(spark, "catalog:global_temp", "budgets"), df)
    with pytest.raises(MissingInputError, match="expenses"):
        read_ledger(spark, "catalog:global_temp", "expenses")


def test_error_lists_all_missing_ledgers(spark, tmp_path):
    (tmp_path / "budgets.csv").write_text(BUDGET_HEADER)
    with pytest.raises(MissingInputError, match="customers, invoices, .*expenses.$"):
        read_ledgers(spark, tmp_path)


def test_table_without_success_marker_is_treated_as_missing(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.write("budgets_clean", ledger(spark, "budgets", {}))
    (tmp_path / "budgets_clean" / "_SUCCESS").unlink()
    with pytest.raises(MissingInputError, match="budgets_clean"):
        store.read("budgets_clean")


def test_json_report_requires_single_row_and_preserves_nulls_and_precision(
    spark, tmp_path
):
    store = TableStore(spark, tmp_path)
    report = ledger(
        spark, "budgets", {"department": None, "budget_amount": "9999999999999999.99"}
    )
    assert collect_rows(store.write_report("report", report)) == collect_rows(report)
    saved_report = store.read_report("report")
    assert (saved_report["department"], day(saved_report["month"])) == (
        None,
        day("2024-01-01"),
    )
    with pytest.raises(ValueError, match="exactly one row"):
        store.write_report("report", report.union(report))


def test_scratch_tables_use_shared_root_and_are_deleted_on_scope_exit(spark):
    scratch_root = Path(urlparse(scratch.get_scratch_root(spark)).path)
    with scratch.scratch_scope():
        data_file = Path(
            urlparse(scratch.materialize(spark.range(3)).inputFiles()[0]).path
        )
        assert data_file.is_relative_to(scratch_root) and data_file.exists()
    assert scratch_root.exists() and not data_file.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]", "local[2]"])
def test_local_scratch_root_requires_local_master_and_explicit_path(
    master, tmp_path, monkeypatch
):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf={})
    monkeypatch.setattr(scratch, "_local_folder", tmp_path)
    if master == "local[2]":
        assert scratch.get_scratch_root(session) == f"file://{tmp_path}"
        scratch.set_local_scratch_root(None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(session)
