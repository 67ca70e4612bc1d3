"""Select a screening threshold from the saved late-payment predictions."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.jobs.late_payment import PREDICTIONS_TABLE
from tallyworks.operators import outreach
from tallyworks.sources.scratch import scratch_scope
from tallyworks.sources.store import TableStore

THRESHOLDS_TABLE = "late_payment_threshold_analysis"
CONCENTRATION_TABLE = "late_payment_risk_concentration"
ERROR_COSTS_TABLE = "late_payment_error_costs"
TABLES = (THRESHOLDS_TABLE, CONCENTRATION_TABLE, ERROR_COSTS_TABLE)
REPORT = "collection_strategy"


@scratch_scope()
def evaluate_collection_strategy(
    spark: SparkSession,
    output_dir: str,
    minimum_recall: float = outreach.MINIMUM_RECALL,
    contact_cost: float = outreach.CONTACT_COST,
    miss_cost_rate: float = outreach.MISS_COST_RATE,
) -> DataFrame:
    """Write the threshold, risk concentration and cost tables, and recommend a threshold."""
    store = TableStore(spark, output_dir)
    predictions = store.read(PREDICTIONS_TABLE)
    costs = outreach.threshold_costs(
        predictions, contact_cost=contact_cost, miss_cost_rate=miss_cost_rate
    )
    saved = store.write_all(
        {
            THRESHOLDS_TABLE: outreach.threshold_table(predictions),
            CONCENTRATION_TABLE: outreach.risk_concentration(predictions),
            ERROR_COSTS_TABLE: costs,
        }
    )
    recommendation = outreach.select_operating_threshold(
        saved[THRESHOLDS_TABLE], [minimum_recall]
    )
    policy_col, threshold_col, _policy_met_col, *metric_cols = recommendation.columns
    return store.write_report(REPORT, recommendation).select(
        threshold_col, policy_col, *metric_cols
    )
