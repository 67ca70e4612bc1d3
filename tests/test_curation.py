from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyworks.errors import IntegrityError
from tallyworks.operators import curation, frames, quality, reconciliation, warehouse
from tallyworks.operators.curated_layer import curate_receivables
from tallyworks.operators.frames import checked_join
from tests.support import index_by_key, day, ledger, reconciled, collect_rows


def test_dedup_keeps_lowest_source_seq_regardless_of_row_order(spark):
    duplicates = [
        {"source_seq": seq, "invoice_id": "I", "invoice_amount": seq}
        for seq in (7, 2, 9)
    ]
    invoices = ledger(spark, "invoices", *duplicates)
    deduplicated = curation.dedup_invoices(invoices)
    assert index_by_key(
        deduplicated, "invoice_id", "invoice_amount", "duplicate_count"
    ) == {"I": (2, 2)}
    assert set(
        index_by_key(curation.find_duplicate_invoices(invoices), "source_seq")
    ) == {7, 9}


def test_invoice_stays_quarantined_despite_valid_later_duplicate(spark):
    invoices = ledger(
        spark,
        "invoices",
        {"invoice_id": "null", "customer_id": None},
        {"invoice_id": "null"},
        {"invoice_id": "empty", "customer_id": ""},
        {"invoice_id": "case", "customer_id": "c1"},
        {"invoice_id": "fine"},
    )
    quarantined = curation.quarantine_invoices(
        curation.dedup_invoices(invoices), ledger(spark, "customers", {})
    )
    assert index_by_key(quarantined, "invoice_id", "quarantine_reason") == {
        "null": "missing_customer_id",
        "empty": "unknown_customer_id",
        "case": "unknown_customer_id",
    }


def test_only_due_dates_before_invoice_date_are_repaired(spark):
    invoices = ledger(
        spark,
        "invoices",
        {"invoice_id": "before", "due_date": "1970-01-01"},
        {"invoice_id": "same day", "due_date": "2024-01-10"},
        {"invoice_id": "null", "due_date": None},
        {"invoice_id": "no terms", "due_date": "2024-01-09", "customer_id": "C2"},
    )
    customers = ledger(spark, "customers", {}, {"payment_terms_days": None})
    trusted = curation.get_trusted_invoices(invoices, customers)
    assert index_by_key(trusted, "invoice_id", "due_date", "due_date_repaired") == {
        "before": (day("2024-02-09"), True),
        "same day": (day("2024-01-10"), False),
        "null": (None, False),
        "no terms": (None, True),
    }


def test_payment_on_quarantined_invoice_is_unapplied_but_not_orphaned(spark):
    customers = ledger(spark, "customers", {})
    invoices = ledger(spark, "invoices", {"invoice_id": "I", "customer_id": "stranger"})
    payments = ledger(spark, "payments", {"invoice_id": "I"})
    assert (
        curation.unapplied(payments, curation.trusted_ids(invoices, customers)).count()
        == 1
    )
    report = quality.validation_report(
        customers, invoices, payments, ledger(spark, "expenses")
    )
    assert {
        rule: count for rule, count in collect_rows(report)[0].items() if count
    } == {
        "orphan_invoice_customer_refs": 1,
        "total_detected_issues": 1,
    }


def test_multiple_payments_do_not_fan_out_adjustments(spark):
    balances = reconciled(
        spark,
        invoices=[{"invoice_id": "I"}],
        payments=[
            {"invoice_id": "I", "payment_amount": amount} for amount in (30, 20, None)
        ],
        adjustments=[
            {"invoice_id": "I", "adjustment_amount": amount} for amount in (-10, 5)
        ],
    )
    columns = (
        "net_amount_due",
        "outstanding_amount",
        "payment_count",
        "adjustment_count",
    )
    assert index_by_key(balances, "invoice_id", *columns) == {"I": (95, 45, 3, 2)}


def test_reconciliation_status_has_one_cent_tolerance(spark):
    statuses = {
        "0.01": "UNPAID",
        "0.02": "PARTIALLY_PAID",
        "99.98": "PARTIALLY_PAID",
        "99.99": "PAID",
        "100.01": "PAID",
        "100.02": "OVERPAID",
    }
    balances = reconciled(
        spark,
        invoices=[
            *({"invoice_id": paid} for paid in statuses),
            {"invoice_id": "no amount", "invoice_amount": None},
        ],
        payments=[{"invoice_id": paid, "payment_amount": paid} for paid in statuses],
    )
    actual = index_by_key(balances, "invoice_id", "reconciliation_status")
    assert actual == {**statuses, "no amount": "REVIEW"}


def test_warehouse_variant_has_no_tolerance_and_ages_as_of_today_by_default(spark):
    invoices = ledger(
        spark,
        "invoices",
        {"invoice_id": "zero", "invoice_amount": 0},
        {"invoice_id": "cent short", "due_date": None},
        {"invoice_id": "far off", "due_date": "2999-01-01"},
    )
    payments = ledger(
        spark, "payments", {"invoice_id": "cent short", "payment_amount": "99.99"}
    )
    balances = warehouse.reconcile(invoices, payments, ledger(spark, "adjustments"))
    assert index_by_key(balances, "invoice_id", "reconciliation_status") == {
        "zero": "UNPAID",
        "cent short": "PARTIALLY_PAID",
        "far off": "UNPAID",
    }
    assert index_by_key(warehouse.age(balances), "invoice_id", "aging_bucket") == {
        "zero": "CLOSED",
        "cent short": "90+ DAYS",
        "far off": "CURRENT",
    }


def test_invoice_is_suggested_only_when_payment_has_a_unique_match(spark):
    amounts = {"a": "50.00", "b": "50.02", "c": "80.00"}
    balances = reconciled(
        spark,
        invoices=[
            {"invoice_id": id_, "invoice_amount": a} for id_, a in amounts.items()
        ],
    )
    paid_amounts = ("50.01", "80.01", "80.02", None)
    unapplied = ledger(
        spark, "payments", *({"payment_amount": amount} for amount in paid_amounts)
    )
    candidates = reconciliation.unapplied_cash_candidates(unapplied, balances)
    assert index_by_key(
        candidates, "payment_amount", "candidate_count", "suggested_invoice_id"
    ) == {
        Decimal("50.01"): (2, None),
        Decimal("80.01"): (1, "c"),
        Decimal("80.02"): (0, None),
        None: (0, None),
    }


def test_checked_join_rejects_duplicate_join_keys(spark):
    invoices = ledger(spark, "invoices", {"invoice_id": "a"}, {"invoice_id": "b"})
    unique, duplicated = (
        ledger(spark, "customers", *[{"customer_id": "C1"}] * n) for n in (1, 2)
    )
    assert checked_join(invoices, unique, ["customer_id"]).count() == 2
    with pytest.raises(IntegrityError, match="right side.*C1"):
        checked_join(invoices, duplicated, ["customer_id"])
    with pytest.raises(IntegrityError, match="left side"):
        checked_join(invoices, unique, ["customer_id"], one_to_one=True)


def curate_with_orphan_payments(spark, orphan_ids: list) -> dict:
    valid_rows = [{"invoice_id": f"I{number}"} for number in range(200)]
    payments = ledger(
        spark, "payments", *valid_rows, *({"invoice_id": id_} for id_ in orphan_ids)
    )
    return curate_receivables(
        ledger(spark, "customers", {}),
        ledger(spark, "invoices", *valid_rows, *valid_rows[:30]),
        payments.coalesce(1),
        ledger(spark, "adjustments"),
    )


def test_applied_payments_are_not_shuffled(spark, like_a_cluster):
    applied = curate_with_orphan_payments(spark, [None, "X"])["payments_clean"]
    partition_counts = applied.groupBy(F.spark_partition_id()).count()
    assert [row["count"] for row in partition_counts.collect()] == [200]


def test_saturated_bloom_filter_does_not_reject_valid_rows(spark, monkeypatch):
    monkeypatch.setattr(frames, "_SIEVE_WORDS", 1)
    tables = curate_with_orphan_payments(
        spark, [None, *(f"X{number}" for number in range(39))]
    )
    names = ("payments_clean", "unapplied_payments", "duplicate_invoice_rows")
    assert [tables[name].count() for name in names] == [200, 40, 30]


def test_dedup_shuffles_only_duplicated_invoices(spark, monkeypatch):
    dedup_inputs, dedup = [], curation.dedup_invoices
    monkeypatch.setattr(
        curation, "dedup_invoices", lambda df: dedup_inputs.append(df) or dedup(df)
    )
    assert curate_with_orphan_payments(spark, [])["invoices_clean"].count() == 200
    assert [df.count() for df in dedup_inputs] == [60]
