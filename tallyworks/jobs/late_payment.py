"""Train the late-payment model and score open invoices."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.concurrency import run_together
from tallyworks.models.late_payment import FOREST_ROWS, RiskModel, hold_contest
from tallyworks.operators import evaluation, outreach, risk_features
from tallyworks.operators.frames import side_by_side
from tallyworks.operators.reconciliation import is_open
from tallyworks.sources.curated import CuratedLayer
from tallyworks.sources.scratch import scratch_scope
from tallyworks.sources.store import TableStore

INPUTS = ("invoice_analytics", "customers_clean")
DATASET_TABLE = "late_payment_modeling_dataset"
PREDICTIONS_TABLE = "late_payment_predictions"
MODEL_PATH = "models/late_payment"
REPORT = "late_payment_metrics"
OPEN_INVOICE_SCORES_TABLE = "open_invoice_risk"

TARGET_DEFINITION = f"The invoice was not settled within {risk_features.GRACE_DAYS} days of its due date."


@scratch_scope()
def train_late_payment_model(
    spark: SparkSession,
    output_dir: str,
    as_of: dt.date | None = None,
    partitions: int | None = None,
    forest_rows: int = FOREST_ROWS,
) -> DataFrame:
    """Train both classifiers, save the best model and its predictions, and return metrics for each.

    Labels are computed at ``as_of``, which defaults to the cutoff date of the saved invoice
    analytics. The regression is fitted on the full training set in ``partitions`` tasks, and the
    forest on a sample of about ``forest_rows`` rows. The full test set is scored and written in
    descending order of risk.
    """
    store = TableStore(spark, output_dir)
    aged_invoices, customers, cutoff = _read_inputs(store)
    labelled = risk_features.label_invoices(aged_invoices, as_of or cutoff)
    dataset = store.write(
        DATASET_TABLE, risk_features.modeling_dataset(labelled, customers)
    )
    split = risk_features.chronological_split(dataset)
    best_model, predictions, metrics = hold_contest(split, partitions, forest_rows)
    run_together(
        spark,
        partial(
            store.write,
            PREDICTIONS_TABLE,
            predictions.orderBy(outreach.risk_sort_order()),
        ),
        partial(best_model.save, spark, store.path(MODEL_PATH)),
    )

    split_summary = evaluation.split_summary(split)
    selection_summary = metrics.agg(
        F.lit(as_of or cutoff).alias("as_of_date"),
        F.lit(TARGET_DEFINITION).alias("target_definition"),
        F.lit(evaluation.SELECTION_METRIC).alias("selection_metric"),
        F.lit(best_model.kind).alias("selected_model"),
        F.sort_array(F.collect_list(F.struct("*"))).alias("models"),
    )
    report = store.write_report(REPORT, side_by_side(selection_summary, split_summary))
    return report.select("*", F.inline("models")).select(
        "model",
        (F.col("model") == best_model.kind).alias("selected"),
        "as_of_date",
        *split_summary.columns,
        *metrics.drop("model").columns,
    )


@scratch_scope()
def score_open_invoices(
    spark: SparkSession,
    output_dir: str,
    priority_threshold: float = outreach.PRIORITY_THRESHOLD,
) -> DataFrame:
    """Use the saved model to score open invoices that are too recent to be labelled."""
    store = TableStore(spark, output_dir)
    model = RiskModel.load(spark, store.path(MODEL_PATH))
    aged_invoices, customers, cutoff = _read_inputs(store)
    unlabelled = aged_invoices.filter(
        is_open() & ~risk_features.is_mature(F.lit(cutoff))
    ).select(
        *risk_features.IDENTIFIER_COLUMNS,
        "invoice_amount",
        "due_date",
        "outstanding_amount",
    )
    history = risk_features.label_invoices(aged_invoices, cutoff)
    scored = model.score(risk_features.scoring_features(unlabelled, history, customers))
    scores = outreach.prioritise(scored, priority_threshold).select(
        "invoice_id",
        "customer_id",
        "due_date",
        "outstanding_amount",
        "prior_invoice_count",
        "prior_late_rate",
        "risk_probability",
        "collection_priority",
    )
    return store.write(OPEN_INVOICE_SCORES_TABLE, scores)


def _read_inputs(store: TableStore) -> tuple[DataFrame, DataFrame, dt.date | None]:
    store.require(*INPUTS)
    aged_invoices = store.read("invoice_analytics")
    first_row = aged_invoices.select("as_of_date").first()
    customers = CuratedLayer(store.spark, store.folder)["customers_clean"]
    return aged_invoices, customers, first_row and first_row.as_of_date
