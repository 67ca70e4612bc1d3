"""Update the curated layer incrementally, without rereading historical raw ledgers.

Curation never drops rows, so any invoice's source rows can be reconstructed from the saved tables.
The merge and release jobs reconstruct them for the affected invoices, add the new data and
re-curate only that subset. The result is equivalent to a full refresh.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks import schemas
from tallyworks.operators import curation
from tallyworks.operators.curated_layer import curate_receivables
from tallyworks.operators.frames import (
    require_unique,
    split_by_bloom_filter,
    skew_join,
    stack,
)
from tallyworks.operators.reconciliation import reconciliation_changes
from tallyworks.sources import files
from tallyworks.sources.curated import CuratedLayer
from tallyworks.sources.ledgers import is_numbered_by_line, read_ledger, read_ledgers
from tallyworks.sources.scratch import materialize, materialize_all, scratch_scope

# The curated tables that together hold all rows of each ledger.
_TABLES_BY_LEDGER = {
    "invoices": ("invoices_clean", "quarantined_invoices", "duplicate_invoice_rows"),
    "payments": ("payments_clean", "unapplied_payments"),
    "adjustments": ("adjustments_clean", "orphan_adjustments"),
}


def merge_increment(
    spark: SparkSession, increment_dir: str, output_dir: str
) -> DataFrame:
    """Merge an incremental batch of invoices, payments and adjustments, and report the changes."""
    return merge_rows(
        spark, output_dir, **read_ledgers(spark, increment_dir, *_TABLES_BY_LEDGER)
    )


def release_quarantine(
    spark: SparkSession, increment_dir: str, output_dir: str
) -> DataFrame:
    """Upsert new or changed customers and return the invoices released from quarantine."""
    return admit_customers(
        spark, output_dir, read_ledger(spark, increment_dir, "customers")
    )


def compact_curated_layer(
    spark: SparkSession, output_dir: str, export_dir: str
) -> None:
    """Write the curated layer to another directory as plain tables with all revisions applied.

    The copy records which batches it includes, so merging any of them again is a no-op.
    """
    files.require_distinct_paths(spark, output_dir, export_dir)
    layer = CuratedLayer(spark, output_dir)
    tables = {name: layer[name] for name in schemas.CURATED}
    CuratedLayer.replace(spark, export_dir, tables, [*layer.absorbed, *layer.labels])


@scratch_scope()
def merge_rows(
    spark: SparkSession,
    output_dir: str,
    invoices: DataFrame,
    payments: DataFrame,
    adjustments: DataFrame,
) -> DataFrame:
    """Merge new ledger rows into the curated layer and return each invoice's ``change_type``.

    The merge is idempotent because batches are identified by a content fingerprint. Replaying a
    batch returns the original change report, or a report with no changes after compaction.
    Invoices loaded without ``source_seq`` are sequenced after all existing invoices. Otherwise, a
    duplicate (``invoice_id``, ``source_seq``) pair fails the merge.
    """
    layer = CuratedLayer(spark, output_dir)
    batch = {"invoices": invoices, "payments": payments, "adjustments": adjustments}
    fingerprint = _compute_batch_fingerprint(batch)
    if fingerprint in layer.absorbed:
        balances = layer["invoice_reconciliation"]
        return reconciliation_changes(balances, balances, balances.limit(0))
    if fingerprint not in layer.labels:
        if is_numbered_by_line(invoices):
            batch["invoices"] = _offset_source_seq(layer, invoices)
        # Payments and adjustments with no matching invoice (e.g. a placeholder id) are append-only.
        referenced_ids = stack([payments, adjustments]).select("invoice_id").distinct()
        candidates = split_by_bloom_filter(
            _read_deduplicated_invoices(layer), referenced_ids, "invoice_id"
        ).candidates
        affected_ids = referenced_ids.join(candidates, "invoice_id", "left_semi")
        affected_ids = affected_ids.union(invoices.select("invoice_id")).distinct()
        _recompute_affected_invoices(
            layer, layer["customers_clean"], affected_ids, batch, fingerprint
        )

    revision_index = layer.labels.index(fingerprint)
    before, after = (
        CuratedLayer(spark, output_dir, count)
        for count in (revision_index, revision_index + 1)
    )
    return reconciliation_changes(
        before["invoice_reconciliation"],
        after["invoice_reconciliation"],
        after.last_touched,
    )


@scratch_scope()
def admit_customers(
    spark: SparkSession, output_dir: str, customers: DataFrame
) -> DataFrame:
    """Upsert into the customer master and return the invoices released from quarantine.

    Pending payments and adjustments are applied to the released invoices. If an existing
    customer's payment terms change, due dates imputed from those terms are recomputed.
    """
    require_unique(customers, ["customer_id"], "The batch of new customers")
    before = CuratedLayer(spark, output_dir)
    layer = CuratedLayer(spark, output_dir)
    customer_master = layer["customers_clean"]
    updates = materialize(
        customers.select(customer_master.columns).subtract(customer_master)
    )
    if not updates.isEmpty():
        customer_ids = updates.select("customer_id")
        affected_invoices = skew_join(
            _read_deduplicated_invoices(layer),
            customer_ids,
            ["customer_id"],
            "left_semi",
        )
        customer_master = customer_master.join(
            customer_ids, "customer_id", "left_anti"
        ).unionByName(updates)
        _recompute_affected_invoices(
            layer,
            customer_master,
            affected_invoices.select("invoice_id"),
            {"customers": updates},
            "customers",
        )

    quarantined_ids = before["quarantined_invoices"].select("invoice_id")
    released = layer["invoices_clean"].join(quarantined_ids, "invoice_id", "left_semi")
    return (
        layer["invoice_reconciliation"]
        .join(released.select("invoice_id", "due_date_repaired"), "invoice_id")
        .select(
            "invoice_id",
            "customer_id",
            "due_date",
            "due_date_repaired",
            "payment_count",
            "paid_amount",
            "adjustment_count",
            "adjustment_amount",
            "outstanding_amount",
            "reconciliation_status",
        )
    )


def _read_deduplicated_invoices(layer: CuratedLayer) -> DataFrame:
    invoices = stack([layer["invoices_clean"], layer["quarantined_invoices"]])
    return invoices.select("invoice_id", "customer_id")


def _offset_source_seq(layer: CuratedLayer, invoices: DataFrame) -> DataFrame:
    existing_seqs = stack(
        layer[name].select("source_seq") for name in _TABLES_BY_LEDGER["invoices"]
    )
    max_seq = existing_seqs.agg(F.max("source_seq")).first()[0] or 0
    return invoices.withColumn("source_seq", F.col("source_seq") + max_seq)


def _recompute_affected_invoices(
    layer: CuratedLayer,
    customer_master: DataFrame,
    affected_ids: DataFrame,
    batch: dict[str, DataFrame],
    revision_label: str,
) -> None:
    affected_ids = materialize(affected_ids)

    def rebuild_source_rows(ledger: str) -> DataFrame:
        ledger_tables = (
            (
                curation.restore_source_rows(layer[name])
                if name == "invoices_clean"
                else layer[name]
            )
            for name in _TABLES_BY_LEDGER[ledger]
        )
        existing_df = stack(ledger_tables).select(schemas.LEDGERS[ledger].names)
        candidates = split_by_bloom_filter(
            existing_df, affected_ids, "invoice_id"
        ).candidates
        affected_df = skew_join(candidates, affected_ids, ["invoice_id"], "left_semi")
        return (
            affected_df.unionByName(batch[ledger]) if ledger in batch else affected_df
        )

    invoices, *postings = materialize_all(*map(rebuild_source_rows, _TABLES_BY_LEDGER))
    require_unique(invoices, ["invoice_id", "source_seq"], "The invoice ledger")
    tables = curate_receivables(customer_master, invoices, *postings)
    if "customers" in batch:
        tables["customers_clean"] = batch["customers"]
    layer.revise(tables, affected_ids, revision_label)


def _compute_batch_fingerprint(ledgers: dict[str, DataFrame]) -> str:
    """Return a content fingerprint that is independent of row order and file layout."""
    hashes = stack(
        df.select(
            F.xxhash64(F.to_json(F.struct(*schemas.LEDGERS[name].names))).alias("hash")
        )
        for name, df in ledgers.items()
    )
    row_count, checksum = hashes.agg(
        F.count("*"), F.sum(F.col("hash").cast("decimal(28,0)"))
    ).first()
    return f"increment of {row_count} rows with checksum {checksum}"
