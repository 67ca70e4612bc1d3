"""Resumable eight-stage pipeline from raw ledgers to the star schema.

Each stage is checkpointed as complete once all its outputs are saved. The checkpoint records the
input versions the stage read, so a completed stage is rerun only when its inputs have changed.
"""

import logging
import uuid
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks import schemas
from tallyworks.concurrency import run_together
from tallyworks.jobs import (
    analytics,
    cash_forecast,
    collection_strategy,
    curate,
    expense_anomalies,
    late_payment,
    star_export,
    validate,
)
from tallyworks.operators.frames import stack
from tallyworks.sources import files
from tallyworks.sources.curated import CuratedLayer
from tallyworks.sources.ledgers import get_ledger_fingerprints
from tallyworks.sources.store import TableStore

logger = logging.getLogger(__name__)


class Stage(NamedTuple):
    """A pipeline job with its upstream dependencies and outputs (primary table first)."""

    job: Callable[..., DataFrame]
    after: tuple[Callable, ...]
    report: str
    tables: tuple[str, ...] = ()
    store: Callable[[SparkSession, str], TableStore] = TableStore

    @property
    def needs(self) -> set[str]:
        return {job.__name__ for job in self.after}


STAGES = {
    stage.job.__name__: stage
    for stage in (
        Stage(validate.validate_ledgers, (), validate.REPORT),
        Stage(
            curate.curate_ledgers,
            (),
            curate.REPORT,
            ("invoice_reconciliation", *curate.TABLES),
        ),
        Stage(
            analytics.build_financial_analytics,
            (curate.curate_ledgers,),
            analytics.REPORT,
            analytics.OUTPUT_TABLES,
        ),
        Stage(
            late_payment.train_late_payment_model,
            (analytics.build_financial_analytics,),
            late_payment.REPORT,
            (
                late_payment.PREDICTIONS_TABLE,
                late_payment.DATASET_TABLE,
                late_payment.MODEL_PATH,
            ),
        ),
        Stage(
            collection_strategy.evaluate_collection_strategy,
            (late_payment.train_late_payment_model,),
            collection_strategy.REPORT,
            collection_strategy.TABLES,
        ),
        Stage(
            expense_anomalies.detect_expense_anomalies,
            (curate.curate_ledgers,),
            expense_anomalies.REPORT,
            (
                expense_anomalies.SCORES_TABLE,
                expense_anomalies.UNSCORED_TABLE,
                expense_anomalies.REVIEW_QUEUE_TABLE,
            ),
        ),
        Stage(
            cash_forecast.forecast_cash_flow,
            (curate.curate_ledgers,),
            cash_forecast.REPORT,
            (cash_forecast.HISTORY_TABLE, cash_forecast.FORECAST_TABLE),
        ),
        Stage(
            star_export.export_star_schema,
            (
                late_payment.train_late_payment_model,
                expense_anomalies.detect_expense_anomalies,
                cash_forecast.forecast_cash_flow,
            ),
            star_export.REPORT,
            ("dim_date", *schemas.STAR_SCHEMA),
            star_export.saved_star,
        ),
    )
}


def refresh(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str,
    only: str | None = None,
    stop_after: str | None = None,
) -> DataFrame:
    """Run incomplete stages and return each stage's status, including the run that completed it.

    Independent stages run concurrently. ``only`` runs a single stage even if it is already
    complete, and ``stop_after`` skips all stages after the given one.
    """
    if unknown := {only, stop_after} - {None, *STAGES}:
        raise ValueError(
            f"Unknown stage {unknown.pop()!r}; choose from {', '.join(STAGES)}."
        )
    names = list(STAGES)
    selected = [only] if only else names[: names.index(stop_after or names[-1]) + 1]
    progress = _Progress(spark, raw_dir, output_dir)
    pending = list(selected)
    while pending:
        ready = [
            name for name in pending if not STAGES[name].needs.intersection(pending)
        ]
        # Remove completed stages first so their dependents can start with the other ready stages.
        completed = [name for name in ready if not only and progress.is_finished(name)]
        if not completed:
            run_together(spark, *(partial(progress.run, name) for name in ready))
            completed = ready
        pending = [name for name in pending if name not in completed]
    return stack(map(progress.status, selected))


class _Progress:
    """Tracks the stage checkpoints stored under ``receipts/`` in an output directory."""

    def __init__(self, spark: SparkSession, raw_dir: str, output_dir: str):
        self.spark = spark
        self.raw_dir = raw_dir
        self.output_dir = output_dir
        self.receipts = {
            name: files.read_json(spark, self._path(name)) or {} for name in STAGES
        }
        self.run_number = 1 + max(
            checkpoint.get("run", 0) for checkpoint in self.receipts.values()
        )

    def is_finished(self, name: str) -> bool:
        stage = STAGES[name]
        checkpoint = self.receipts[name]
        store = stage.store(self.spark, self.output_dir)
        return (
            "version" in checkpoint
            and checkpoint["inputs"] == self._input_versions(stage)
            and store.read_report(stage.report) is not None
            and all(map(store.has, stage.tables))
        )

    def run(self, name: str) -> None:
        logger.info("Running %s.", name)
        stage = STAGES[name]
        input_versions = self._input_versions(stage)
        self._record(name)
        job_dirs = [self.output_dir] if stage.after else [self.raw_dir, self.output_dir]
        stage.job(self.spark, *job_dirs)
        self._record(name, version=uuid.uuid4().hex, inputs=input_versions)

    def status(self, name: str) -> DataFrame:
        stage = STAGES[name]
        store = stage.store(self.spark, self.output_dir)
        if stage.job is curate.curate_ledgers:
            output = CuratedLayer(self.spark, self.output_dir)[stage.tables[0]]
        elif stage.tables:
            output = store.read(stage.tables[0])
        else:
            output = self.spark.read.json(
                store.path(f"{stage.report}.json"), multiLine=True
            )
        return output.agg(
            F.lit(name).alias("stage"),
            F.lit(list(STAGES).index(name) + 1).alias("stage_order"),
            F.lit(self.receipts[name]["run"]).alias("completed_in_run"),
            F.count("*").alias("output_rows"),
        )

    def _input_versions(self, stage: Stage) -> dict:
        if not stage.after:
            return get_ledger_fingerprints(self.spark, self.raw_dir)
        versions = {name: self.receipts[name].get("version") for name in stage.needs}
        return {
            **versions,
            "curated_layer": CuratedLayer(self.spark, self.output_dir).version,
        }

    def _record(self, name: str, **metadata: object) -> None:
        self.receipts[name] = {"run": self.run_number, **metadata}
        files.write_json(self.spark, self._path(name), self.receipts[name])

    def _path(self, name: str) -> str:
        return f"{self.output_dir}/receipts/{name}.json"
