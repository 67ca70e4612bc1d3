"""Check that the curated layer matches a full rebuild after any merge or quarantine release."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from tallyworks import schemas
from tallyworks.concurrency import run_together
from tallyworks.errors import IntegrityError, MissingInputError
from tallyworks.jobs import increments
from tallyworks.jobs.curate import save_curated_layer
from tallyworks.jobs.refresh import refresh
from tallyworks.operators import frames
from tallyworks.sources import files
from tallyworks.sources.curated import CuratedLayer
from tallyworks.sources.ledgers import read_ledgers
from tests.support import assert_same_rows, index_by_key, write_ledgers

TRANSACTION_LEDGERS = ("invoices", "payments", "adjustments")


@pytest.fixture(scope="module")
def raw(spark, awkward):
    return read_ledgers(spark, awkward)


@pytest.fixture(scope="module")
def fresh(spark, raw, tmp_path_factory):
    return save_curated_layer(spark, str(tmp_path_factory.mktemp("fresh")), **raw)


def assert_same_layer(spark, layer_dir, expected) -> None:
    layer = CuratedLayer(spark, layer_dir)
    checks = (
        partial(assert_same_rows, layer[name], expected[name])
        for name in schemas.CURATED
    )
    run_together(spark, *checks)


def stop(*_arguments):
    raise InterruptedError


def test_merges_match_full_rebuild_when_interrupted_or_replayed(
    spark, raw, fresh, tmp_path, monkeypatch
):
    layer_dir = str(tmp_path / "layer")
    compacted_dir = str(tmp_path / "compacted")
    batches = zip(
        *(raw[name].randomSplit([1.0] * 3, seed=1) for name in TRANSACTION_LEDGERS)
    )
    base, first, second = (dict(zip(TRANSACTION_LEDGERS, batch)) for batch in batches)
    save_curated_layer(spark, layer_dir, **{**raw, **base})
    increments.merge_rows(spark, layer_dir, **first)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_json", stop)
        increments.merge_rows(spark, layer_dir, **second)
    assert len(CuratedLayer(spark, layer_dir).labels) == 1

    increments.merge_rows(spark, layer_dir, **second)
    replayed = {name: df.repartition(3) for name, df in first.items()}
    increments.merge_rows(spark, layer_dir, **replayed)
    assert len(CuratedLayer(spark, layer_dir).labels) == 2
    increments.compact_curated_layer(spark, layer_dir, compacted_dir)
    assert_same_layer(spark, compacted_dir, fresh)


def test_merge_reports_change_types_and_full_rebuild_discards_increments(
    spark, tmp_path
):
    invoice_ids = ("kept", "paid", "displaced")
    base_dir = write_ledgers(
        tmp_path / "old",
        customers=[{}],
        invoices=[{"invoice_id": id_} for id_ in invoice_ids],
        payments=[{"invoice_id": "prepaid"}],
    )
    increment_dir = write_ledgers(
        tmp_path / "new",
        invoices=[
            {"source_seq": 0, "invoice_id": "displaced", "customer_id": None},
            {"source_seq": 9, "invoice_id": "prepaid"},
        ],
        payments=[{"invoice_id": "paid"}],
    )
    layer_dir = str(tmp_path / "layer")
    save_curated_layer(spark, layer_dir, **read_ledgers(spark, base_dir))
    changes = increments.merge_increment(spark, increment_dir, layer_dir)
    assert index_by_key(
        changes, "invoice_id", "change_type", "reconciliation_status"
    ) == {
        "kept": ("UNCHANGED", "UNPAID"),
        "paid": ("UPDATED", "PAID"),
        "displaced": ("DELETED", None),
        "prepaid": ("INSERTED", "PAID"),
    }

    save_curated_layer(spark, layer_dir, **read_ledgers(spark, base_dir))
    assert set(
        index_by_key(CuratedLayer(spark, layer_dir)["invoices_clean"], "invoice_id")
    ) == set(invoice_ids)


def test_merge_is_idempotent_across_compactions(spark, tmp_path):
    base_dir = write_ledgers(
        tmp_path / "old", customers=[{}], invoices=[{"invoice_id": "a"}]
    )
    increment_dir = write_ledgers(tmp_path / "new", payments=[{"invoice_id": "a"}])
    first, second, third = (
        str(tmp_path / name) for name in ("first", "second", "third")
    )
    save_curated_layer(spark, first, **read_ledgers(spark, base_dir))
    increments.merge_increment(spark, increment_dir, first)
    increments.compact_curated_layer(spark, first, second)
    increments.compact_curated_layer(spark, second, third)

    changes = increments.merge_increment(spark, increment_dir, third)
    actual = index_by_key(
        changes, "invoice_id", "change_type", "paid_amount", "payment_count"
    )
    assert (
        actual == {"a": ("UNCHANGED", 100, 1)} and not CuratedLayer(spark, third).labels
    )


def test_invoices_without_source_seq_are_appended_without_data_loss(spark, tmp_path):
    amounts = {"x": 10, "y": 20, "z": 30}
    invoices = [
        {"invoice_id": id_, "invoice_amount": amount} for id_, amount in amounts.items()
    ]
    base_dir = write_ledgers(tmp_path / "old", customers=[{}], invoices=invoices)
    layer_dir = str(tmp_path / "layer")
    refresh(spark, base_dir, layer_dir, stop_after="curate_ledgers")
    lines = [
        f"{id_},C1,2024-01-10,,,,{amount}" for id_, amount in zip("zyw", (999, 888, 40))
    ]
    for name in TRANSACTION_LEDGERS:
        header = ",".join(schemas.LEDGERS[name].names).removeprefix("source_seq,")
        (tmp_path / f"{name}.csv").write_text(
            "\n".join([header, *lines * (name == "invoices")])
        )

    for _ in range(2):
        increments.merge_increment(spark, str(tmp_path), layer_dir)
    layer = CuratedLayer(spark, layer_dir)
    clean_invoices = layer["invoices_clean"]
    duplicates = layer["duplicate_invoice_rows"]
    assert index_by_key(clean_invoices, "invoice_id", "invoice_amount") == {
        **amounts,
        "w": 40,
    }
    assert index_by_key(duplicates, "source_seq", "invoice_amount") == {4: 999, 5: 888}
    stages = refresh(spark, base_dir, layer_dir, stop_after="curate_ledgers")
    assert index_by_key(stages, "stage", "completed_in_run", "output_rows")[
        "curate_ledgers"
    ] == (1, 4)

    conflict_dir = write_ledgers(
        tmp_path / "clash", invoices=[{"invoice_id": "x", "invoice_amount": 7}]
    )
    with pytest.raises(IntegrityError, match="source_seq"):
        increments.merge_increment(spark, conflict_dir, layer_dir)


def test_customer_upsert_matches_full_rebuild(spark, raw, fresh, tmp_path):
    layer_dir = str(tmp_path)
    is_late_arriving = F.col("customer_id").isin("C1", "C2")
    stale_customers = (
        raw["customers"]
        .filter(~is_late_arriving)
        .withColumn("payment_terms_days", F.lit(7))
    )
    save_curated_layer(spark, layer_dir, **{**raw, "customers": stale_customers})

    released = increments.admit_customers(spark, layer_dir, raw["customers"]).drop(
        "due_date_repaired"
    )
    assert_same_rows(
        released,
        fresh["invoice_reconciliation"].filter(is_late_arriving)[released.columns],
    )
    assert increments.admit_customers(spark, layer_dir, raw["customers"]).isEmpty()
    assert len(CuratedLayer(spark, layer_dir).labels) == 1
    assert_same_layer(spark, layer_dir, fresh)


def test_layer_is_unreadable_after_interrupted_overwrite(spark, fresh, tmp_path):
    failing_tables = {
        "budgets_clean": fresh["budgets_clean"].filter(F.raise_error("stop").isNull())
    }
    with pytest.raises(Exception, match="stop"):
        CuratedLayer.replace(spark, str(tmp_path), failing_tables)
    with pytest.raises(MissingInputError, match="half-written"):
        CuratedLayer(spark, str(tmp_path))


@pytest.mark.parametrize(("words", "most"), [(1, 2000), (1 << 19, 25)])
def test_bloom_filter_split_preserves_all_rows_regardless_of_saturation(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(frames, "_SIEVE_WORDS", words)
    df = spark.range(2000).selectExpr("id", "string(nullif(id, 0)) AS key")
    splits = frames.split_by_bloom_filter(df, df.filter("id % 100 = 0"), "key")
    candidate_ids, unmatched_ids = (
        [row.id for row in split.collect()] for split in splits
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(2000))
    assert set(range(0, 2000, 100)) <= set(candidate_ids) and len(candidate_ids) < most


def test_unchanged_rows_are_read_without_a_shuffle(spark, like_a_cluster, tmp_path):
    ids = spark.range(400, numPartitions=1).selectExpr("string(id) AS invoice_id")
    CuratedLayer.replace(
        spark, str(tmp_path), {"notes": ids.withColumn("note", F.lit("old"))}
    )
    layer = CuratedLayer(spark, str(tmp_path))
    updated_ids = ids.filter("invoice_id = '7'")
    layer.revise(
        {"notes": updated_ids.withColumn("note", F.lit("new"))}, updated_ids, "one note"
    )
    partition_counts = layer["notes"].groupBy("note", F.spark_partition_id()).count()
    assert index_by_key(partition_counts, "note", "count") == {"old": 399, "new": 1}
