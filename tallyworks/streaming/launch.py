"""Launcher for streaming jobs, with static inputs loaded from batch job outputs."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.jobs import late_payment
from tallyworks.models.late_payment import RiskModel
from tallyworks.sources.curated import CuratedLayer
from tallyworks.sources.store import TableStore
from tallyworks.streaming import expenses, invoices, payments, quality
from tallyworks.streaming.runtime import StreamJob

# Maps each stream to its entry point and the batch outputs it uses as static inputs.
STREAMS = {
    "invoice_intake": (invoices.take_in_invoices, ["customers_clean"]),
    "invoice_risk": (
        invoices.score_invoices,
        ["customers_clean", late_payment.DATASET_TABLE, late_payment.MODEL_PATH],
    ),
    "payment_reconciliation": (payments.reconcile_postings, ["invoices_clean"]),
    "weekly_cash_flow": (payments.track_weekly_cash, ["invoices_clean"]),
    "budget_monitor": (expenses.monitor_budgets, ["budgets_clean"]),
    "expense_screening": (expenses.screen_expenses, ["expenses_clean"]),
    "quality_monitor": (quality.monitor_quality, ["customers_clean"]),
}


def run_stream(
    spark: SparkSession,
    stream: str,
    landing_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Run a streaming job on files in ``landing_dir``, writing its tables under ``streams/``."""
    if stream not in STREAMS:
        raise ValueError(
            f"Unknown stream {stream!r}; choose from {', '.join(STREAMS)}."
        )
    entry_point, input_names = STREAMS[stream]
    layer = CuratedLayer(spark, output_dir)
    store = TableStore(spark, output_dir)
    store.require(*input_names)
    static_inputs = [
        (
            RiskModel.load(spark, store.path(name))
            if name == late_payment.MODEL_PATH
            else layer[name]
        )
        for name in input_names
    ]
    job = StreamJob(
        spark, landing_dir, store.path(f"streams/{stream}"), files_per_batch, interval
    )
    return entry_point(job, *static_inputs)
