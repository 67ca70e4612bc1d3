"""Prioritise invoices for collections outreach based on late-payment probabilities."""

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.money import money, sum_money
from tallyworks.functions.numbers import count_or_zero, ratio_or_zero, round_half_up
from tallyworks.operators.evaluation import confusion_rates
from tallyworks.operators.frames import (
    alias_columns,
    require_columns,
    aggregate_to_rows,
    with_global_aggregates,
)
from tallyworks.operators.ranking import with_percentiles, with_row_number
from tallyworks.operators.risk_features import IDENTIFIER_COLUMNS, LABEL, PROBABILITY

# Candidate screening thresholds, the minimum recall on late invoices,
# and the highest-risk portfolio fractions to report on.
THRESHOLDS = tuple(percent / 100 for percent in range(20, 81, 5))
MINIMUM_RECALL = 0.70
PORTFOLIO_FRACTIONS = (0.05, 0.10, 0.20)

PRIORITY_THRESHOLD = 0.35
PRIORITY = "PRIORITY_REVIEW"
STANDARD = "STANDARD"

# Planning assumptions: the cost per contact, and the financing and write-off cost of a missed
# late invoice as a fraction of its value.
CONTACT_COST = 25.0
MISS_COST_RATE = 0.03


def risk_sort_order() -> list[Column]:
    """Return the worklist sort order: highest risk first, with ties broken by invoice ID."""
    return [F.desc(PROBABILITY), F.asc("invoice_id")]


def collection_priority(
    probability_column: str, threshold: float = PRIORITY_THRESHOLD
) -> Column:
    """Return ``PRIORITY`` for probabilities at or above the threshold, otherwise ``STANDARD``."""
    return F.when(F.col(probability_column) >= threshold, PRIORITY).otherwise(STANDARD)


def prioritise(scored: DataFrame, threshold: float = PRIORITY_THRESHOLD) -> DataFrame:
    """Round ``risk_probability`` for reporting and derive the priority from the rounded value."""
    rounded = scored.withColumn(
        "risk_probability", round_half_up("risk_probability", 6)
    )
    return rounded.withColumn(
        "collection_priority", collection_priority("risk_probability", threshold)
    )


def with_priority(
    predictions: DataFrame, threshold: float = PRIORITY_THRESHOLD
) -> DataFrame:
    """Add the priority threshold and the resulting priority label to predictions."""
    require_columns(
        predictions, [*IDENTIFIER_COLUMNS, PROBABILITY], "The predictions table"
    )
    return predictions.withColumns(
        {
            "priority_threshold": F.lit(threshold),
            "collection_priority": collection_priority(PROBABILITY, threshold),
        }
    )


def collection_risk(
    predictions: DataFrame, threshold: float = PRIORITY_THRESHOLD
) -> DataFrame:
    """Add a priority label and a portfolio-wide risk percentile to materialized predictions."""
    labelled = with_priority(predictions, threshold)
    ranked = with_percentiles(labelled, "invoice_id", {"risk_percentile": PROBABILITY})
    return ranked.withColumn("risk_percentile", round_half_up("risk_percentile", 6))


def threshold_table(
    predictions: DataFrame, thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Return workload and classification metrics when flagging at or above each threshold."""
    return _confusion_by_threshold(predictions, thresholds).select(
        "threshold",
        "flagged_invoices",
        *alias_columns(confusion_rates()),
        "tp",
        "fp",
        "fn",
        "tn",
    )


def select_operating_threshold(
    threshold_metrics: DataFrame, minimum_recalls: Sequence[float] = (MINIMUM_RECALL,)
) -> DataFrame:
    """Select the highest-precision threshold that meets each minimum recall.

    If none does, ``policy_met`` is false and the lowest threshold with the highest recall is used.
    """
    row = F.struct(
        F.col("threshold").alias("recommended_threshold"),
        *[
            round_half_up(rate, 4).alias(f"{rate}_at_threshold")
            for rate in confusion_rates()
        ],
        "flagged_invoices",
        F.col("tp").alias("true_positives"),
        F.col("fp").alias("false_positives"),
        F.col("fn").alias("false_negatives"),
    )
    max_recall_row = F.max_by(row, F.struct("recall", -F.col("threshold")))

    def select_for_recall(minimum_recall: float) -> dict[str, Column]:
        sort_key = F.when(
            F.col("recall") >= minimum_recall, F.struct("precision", "f1", "threshold")
        )
        return {
            "minimum_recall_policy": F.lit(float(minimum_recall)),
            "policy_met": F.max("recall") >= minimum_recall,
            "chosen": F.coalesce(F.max_by(row, sort_key), max_recall_row),
        }

    selected = aggregate_to_rows(
        threshold_metrics, map(select_for_recall, minimum_recalls)
    )
    threshold, *metrics = (
        f"chosen.{name}" for name in selected.schema["chosen"].dataType.names
    )
    return selected.select("minimum_recall_policy", threshold, "policy_met", *metrics)


def threshold_costs(
    predictions: DataFrame,
    thresholds: Sequence[float] = THRESHOLDS,
    contact_cost: float = CONTACT_COST,
    miss_cost_rate: float = MISS_COST_RATE,
) -> DataFrame:
    """Compute misclassification costs at each threshold and flag the cheapest threshold.

    A false positive has a fixed contact cost; a false negative costs a share of the invoice value.
    ``saving_vs_no_screening`` compares the total with the cost of missing every late invoice.
    """
    unit_cost = Decimal(str(contact_cost))
    rate = Decimal(str(miss_cost_rate))
    fp_cost = money(F.col("fp") * unit_cost)
    fn_cost = money(F.col("missed_value") * rate)
    error_cost = money(fp_cost + fn_cost)
    return with_global_aggregates(
        _confusion_by_threshold(predictions, thresholds), lowest=F.min(error_cost)
    ).select(
        "threshold",
        "flagged_invoices",
        F.col("fp").alias("needless_contacts"),
        F.col("fn").alias("missed_late_invoices"),
        F.col("missed_value").alias("missed_late_value"),
        fp_cost.alias("needless_contact_cost"),
        fn_cost.alias("missed_late_cost"),
        error_cost.alias("total_error_cost"),
        money(money(F.col("late_value") * rate) - error_cost).alias(
            "saving_vs_no_screening"
        ),
        (error_cost == F.col("lowest")).alias("is_cheapest"),
    )


def risk_concentration(
    predictions: DataFrame, fractions: Sequence[float] = PORTFOLIO_FRACTIONS
) -> DataFrame:
    """Compute late-invoice capture, lift and value for each highest-risk portfolio fraction."""
    projected = predictions.select("invoice_id", LABEL, "invoice_amount", PROBABILITY)
    ranked = with_row_number(projected, risk_sort_order(), "position")
    num_invoices = ranked.count()

    def build_segment_metrics(fraction: float) -> dict[str, Column]:
        in_segment = F.col("position") <= max(
            math.ceil(num_invoices * Decimal(str(fraction))), 1
        )
        late_count = F.count_if(in_segment & (F.col(LABEL) == 1))
        late_rate = ratio_or_zero(late_count, F.count_if(in_segment))
        segment_value = sum_money(F.when(in_segment, F.col("invoice_amount")))
        return {
            "portfolio_fraction": F.lit(float(fraction)),
            "invoice_count": F.count_if(in_segment),
            "late_invoices_captured": late_count,
            "late_capture_rate": ratio_or_zero(late_count, F.sum(LABEL)),
            "segment_late_rate": late_rate,
            "lift_vs_average": ratio_or_zero(late_rate, F.avg(LABEL)),
            "invoice_value_reviewed": segment_value,
            "portfolio_value_share": ratio_or_zero(
                segment_value, F.sum("invoice_amount")
            ),
        }

    return aggregate_to_rows(ranked, map(build_segment_metrics, fractions))


def _confusion_by_threshold(
    predictions: DataFrame, thresholds: Sequence[float]
) -> DataFrame:
    """Compute the confusion matrix per threshold, exploding only pre-aggregated invoice counts."""
    sorted_thresholds = sorted(map(float, thresholds))
    num_reached = sum(
        (F.col(PROBABILITY) >= threshold).cast("int") for threshold in sorted_thresholds
    )
    counts = predictions.groupBy(num_reached.alias("reached"), LABEL).agg(
        F.count("*").alias("invoices"), F.sum("invoice_amount").alias("value")
    )
    is_flagged = F.col("index") < F.col("reached")
    is_late = F.col(LABEL) == 1

    def count_invoices(condition: Column) -> Column:
        return count_or_zero(F.sum(F.when(condition, F.col("invoices"))))

    return (
        counts.select(
            "*", F.posexplode(F.lit(sorted_thresholds)).alias("index", "threshold")
        )
        .groupBy("threshold")
        .agg(
            count_invoices(is_flagged).alias("flagged_invoices"),
            count_invoices(is_flagged & is_late).alias("tp"),
            count_invoices(is_flagged & ~is_late).alias("fp"),
            count_invoices(~is_flagged & is_late).alias("fn"),
            count_invoices(~is_flagged & ~is_late).alias("tn"),
            sum_money(F.when(is_late, F.col("value"))).alias("late_value"),
            sum_money(F.when(is_late & ~is_flagged, F.col("value"))).alias(
                "missed_value"
            ),
        )
    )
