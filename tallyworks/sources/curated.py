"""Merge-on-read curated layer: a snapshot from the last curation, plus incremental revisions.

A revision contains complete rows for only the affected invoices and customers, which supersede
earlier rows at read time. Merging a period therefore writes only the changed data, not the full
history. A revision is committed only once its marker is written, so updates are atomic across
tables.
"""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.errors import MissingInputError
from tallyworks.functions.numbers import holds
from tallyworks.operators.frames import split_by_bloom_filter, skew_join, stack
from tallyworks.sources import files
from tallyworks.sources.store import TableStore

_MANIFEST = "curated_layer"
_REVISION_MARKER = "revision"
_TOUCHED_INVOICES_TABLE = "touched_invoices"


class CuratedLayer:
    """The curated layer as of when it was opened, optionally limited to the first N revisions."""

    def __init__(
        self, spark: SparkSession, folder: str, max_revisions: int | None = None
    ):
        self._base = TableStore(spark, folder)
        manifest = self._base.read_report(_MANIFEST) or {"edition": "imported"}
        if not manifest["edition"]:
            raise MissingInputError(
                f"The curated layer in {folder} is half-written; curate again."
            )
        self._edition = manifest["edition"]
        self.absorbed: list[str] = manifest.get("absorbed", [])
        self._revisions: list[tuple[TableStore, dict]] = []
        while len(self._revisions) != max_revisions:
            store = self._next_revision()
            if not (marker := store.read_report(_REVISION_MARKER)):
                break
            self._revisions.append((store, marker))

    @staticmethod
    def replace(
        spark: SparkSession,
        folder: str,
        tables: Mapping[str, DataFrame],
        compacted_labels: Sequence[str] = (),
    ) -> dict[str, DataFrame]:
        """Write full tables as a new snapshot (edition), superseding all earlier revisions.

        ``compacted_labels`` identifies the revisions already merged into ``tables``.
        """
        store = TableStore(spark, folder)
        manifest_path = store.path(f"{_MANIFEST}.json")
        files.write_json(spark, manifest_path, {"edition": None})
        saved_tables = store.write_all(tables)
        files.write_json(
            spark,
            manifest_path,
            {"edition": uuid.uuid4().hex, "absorbed": list(compacted_labels)},
        )
        return saved_tables

    @property
    def labels(self) -> list[str]:
        """The revision labels, oldest first."""
        return [marker["label"] for _, marker in self._revisions]

    @property
    def last_touched(self) -> DataFrame:
        """The invoice IDs affected by the latest revision."""
        return self._revisions[-1][0].read(_TOUCHED_INVOICES_TABLE)

    @property
    def version(self) -> str:
        """A version identifier that changes with every snapshot and revision."""
        return f"{self._edition}.{len(self._revisions)}"

    def require(self, *names: str) -> None:
        """Fail naming every one of these tables that is absent or half-written."""
        self._base.require(*names)

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table with all revisions applied."""
        revisions = [
            store for store, marker in self._revisions if name in marker["tables"]
        ]
        if not revisions:
            return self._base.read(name)
        is_customer_table = name == "customers_clean"
        key, keys_table = (
            ("customer_id", name)
            if is_customer_table
            else ("invoice_id", _TOUCHED_INVOICES_TABLE)
        )
        changed_keys = stack(
            store.read(keys_table).select(key, F.lit(revision_id).alias("_latest"))
            for revision_id, store in enumerate(revisions, start=1)
        )
        candidates, unchanged_rows = split_by_bloom_filter(
            self._base.read(name), changed_keys, key
        )
        versioned_rows = stack(
            df.withColumn("_revision", F.lit(revision_id))
            for revision_id, df in enumerate(
                [candidates, *(store.read(name) for store in revisions)]
            )
        )
        latest_revisions = changed_keys.groupBy(key).agg(
            F.max("_latest").alias("_latest")
        )
        is_stale = holds(F.col("_revision") < F.col("_latest"))
        current_rows = skew_join(
            versioned_rows, latest_revisions, [key], "left"
        ).filter(~is_stale)
        return stack([unchanged_rows, current_rows.drop("_revision", "_latest")])

    def revise(
        self, tables: Mapping[str, DataFrame], affected_ids: DataFrame, label: str
    ) -> None:
        """Commit a revision: replace rows for invoices in ``affected_ids`` and add the rest."""
        store = self._next_revision()
        marker = {"label": label, "tables": list(tables)}
        store.write_all({**tables, _TOUCHED_INVOICES_TABLE: affected_ids})
        files.write_json(store.spark, store.path(f"{_REVISION_MARKER}.json"), marker)
        self._revisions.append((store, marker))

    def _next_revision(self) -> TableStore:
        revision_dir = (
            f"curated_revisions/{self._edition}/{len(self._revisions) + 1:06}"
        )
        return TableStore(self._base.spark, self._base.path(revision_dir))
