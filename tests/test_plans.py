"""Tests for physical plan properties that affect query scalability."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.curation import mark_applied
from tallyworks.operators.frames import salted_join, skew_join
from tallyworks.plans import all_queries

QUERIES = all_queries()


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "ar_aging",
        "month_end_ar_history",
        "unapplied_cash_candidates",
        "budget_baseline",
        "modeling_dataset",
        "robust_signal_ranking",
        "customer_collections_forecast",
        "executive_overview",
    ],
)
def test_no_cross_join_global_window_or_python_udf(
    spark, sample, like_a_cluster, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, sample))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )
    assert not re.search(r"windowspecdefinition\((\S+ (ASC|DESC)|specified)", plan)


def test_reconciliation_shuffles_by_invoice_only_once(
    spark, sample, like_a_cluster, plan_of
):
    plan = plan_of(QUERIES["invoice_reconciliation"](spark, sample))
    assert plan.count("Exchange hashpartitioning(invoice_id") == 3
    assert plan.count("Exchange hashpartitioning(customer_id") == 2
    assert "Broadcast" not in plan


def test_scans_prune_unused_ledgers_and_columns(spark, sample, plan_of):
    plan = plan_of(QUERIES["monthly_invoiced_vs_collected"](spark, sample), "formatted")
    read_columns = set(
        re.findall(r"(\w+):", " ".join(re.findall("ReadSchema: (.*)", plan)))
    )
    assert not read_columns & {
        "adjustment_amount",
        "reason",
        "tax_amount",
        "company_name",
        "payment_date",
    }


def test_skew_join_splits_skewed_partition_despite_join_key_aggregations(
    spark, configure, plan_of
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    skewed_df = spark.range(60_000, numPartitions=8).select(
        key, F.rand(1).alias("amount")
    )
    joined_df = skew_join(skewed_df, skewed_df.groupBy("key").count(), ["key"], "left")
    totals = joined_df.groupBy("key").agg(F.sum("amount"), F.max("count"))
    assert len(totals.collect()) == 40_001
    assert "skew=true" in plan_of(totals)


@pytest.mark.parametrize(
    ("how", "kept"), [("left", 9000), ("semi", 4500), ("anti", 4500)]
)
def test_salting_balances_hot_and_null_keys_without_aqe(
    spark, like_a_cluster, configure, how, kept
):
    configure({"spark.sql.adaptive.enabled": "false"})
    key = F.expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END").alias("key")
    skewed_df = spark.range(9000).select(key, "id")
    even_keys = spark.range(0, 9000, 2).toDF("key")
    joined_df = salted_join(skewed_df, even_keys, "key", how)
    row_counts = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(row_counts) == joined_df.distinct().count() == kept
    assert max(row_counts) < kept / 4


def test_mark_applied_avoids_skew_on_placeholder_id_with_equal_amounts(
    spark, like_a_cluster, configure
):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "400"}
    )
    ids_df = spark.range(120_000, numPartitions=2)
    payments = ids_df.selectExpr(
        "string(id) AS payment_id",
        "if(id % 100 = 0, 'ON-ACCOUNT', string(id)) AS invoice_id",
        "DATE '2024-01-01' AS payment_date",
        "25.00 AS payment_amount",
    )
    valid_invoices = ids_df.selectExpr("string(id) AS invoice_id")
    tracker = spark.sparkContext.statusTracker()
    jobs_before = set(tracker.getJobIdsForGroup())
    flagged_df = mark_applied(
        payments, valid_invoices, payments.groupBy("invoice_id").count()
    )
    assert set(tracker.getJobIdsForGroup()) <= jobs_before

    partition_stats = flagged_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.count_if("is_applied")
    )
    _, row_counts, applied_counts = zip(*partition_stats.collect())
    assert (sum(row_counts), sum(applied_counts)) == (120_000, 118_800)
    assert max(row_counts) < 1.6 * 120_000 / 400


@pytest.mark.parametrize("name", ["financial_kpis", "executive_overview"])
def test_kpi_queries_scan_invoices_once(
    spark, sample, like_a_cluster, configure, plan_of, name
):
    """Payments are scanned once per aggregation grain: per invoice, and overall or per week."""
    configure({"spark.sql.adaptive.enabled": "false"})
    plan = plan_of(QUERIES[name](spark, sample), "formatted")
    scan_counts = Counter(re.findall(r"Location: .*/(\w+)\.parquet", plan))
    assert (scan_counts["invoices"], scan_counts["payments"]) == (1, 2)


def test_measures_across_facts_share_one_reconciliation(spark, awkward, plan_of):
    measures = ["overdue_ar", "priority_invoice_count", "forecast_net_cash_flow"]
    result_df = QUERIES["slice_measures"](spark, awkward, measures=measures)
    assert "source_seq" not in plan_of(result_df, "formatted")
