"""Score expenses for anomalies and build the review queue."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks import schemas
from tallyworks.concurrency import run_together
from tallyworks.operators import anomalies
from tallyworks.operators.frames import require_columns, side_by_side
from tallyworks.sources.curated import CuratedLayer
from tallyworks.sources.scratch import materialize, scratch_scope
from tallyworks.sources.store import TableStore

SCORES_TABLE = "expense_anomaly_scores"
UNSCORED_TABLE = "unscored_expenses"
REVIEW_QUEUE_TABLE = "expense_anomaly_review_queue"
REPORT = "expense_anomaly_metrics"

MAX_REPORTED_EXPENSES = 10


@scratch_scope()
def detect_expense_anomalies(
    spark: SparkSession,
    output_dir: str,
    review_fraction: float = anomalies.REVIEW_FRACTION,
) -> DataFrame:
    """Score the curated expenses and write the scores, review queue and summary report.

    Expenses without a positive amount are not scored and are written to an exception table.
    """
    anomalies.validate_review_fraction(review_fraction)
    store = TableStore(spark, output_dir)
    expenses = CuratedLayer(spark, output_dir)["expenses_clean"]
    features = anomalies.expense_features(expenses.filter(anomalies.is_scorable()))
    review = anomalies.flag_expenses_for_review(
        anomalies.add_isolation_score(features), review_fraction
    )
    review = review._replace(scored=store.write(SCORES_TABLE, review.scored))

    def write_review_queue() -> DataFrame:
        return store.write(
            REVIEW_QUEUE_TABLE,
            anomalies.build_review_queue(review.scored).orderBy("queue_position"),
        )

    _, review_queue, summary = run_together(
        spark,
        partial(store.write, UNSCORED_TABLE, expenses.filter(~anomalies.is_scorable())),
        write_review_queue,
        partial(materialize, anomalies.build_review_summary(review)),
    )
    top_expenses = review_queue.filter(
        F.col("queue_position") <= MAX_REPORTED_EXPENSES
    ).agg(F.sort_array(F.collect_list(F.struct("*"))).alias("top_of_queue"))
    store.write_report(REPORT, side_by_side(summary, top_expenses))
    return review.scored.select(schemas.SCORED_EXPENSES.names)


def audit_anomaly_scores(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each saved risk score with its peer medians, robust z-scores and percentiles.

    Nothing is recomputed. Fails if the scores table is missing or lacks these columns.
    """
    scores = TableStore(spark, output_dir).read_available(SCORES_TABLE)
    score_schema = schemas.SCORED_EXPENSES[len(schemas.EXPENSE_DETAILS) :]
    columns = [
        "expense_id",
        "amount",
        *schemas.PEER_STATISTICS.names,
        *score_schema.names,
    ]
    require_columns(scores, columns, SCORES_TABLE)
    return scores.select(columns)
