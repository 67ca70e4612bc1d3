"""Compare distributed order statistics with brute-force results on skewed data with many ties."""

import random
import statistics
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyworks.functions.numbers import round_half_up
from tallyworks.operators.quantiles import exact_quantile, median_and_mad
from tallyworks.operators.ranking import (
    with_prefix_sums,
    with_percentiles,
    with_row_number,
    with_file_order_row_number,
)
from tests.support import index_by_key, collect_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture(scope="module")
def records() -> list[tuple]:
    rng = random.Random(3)

    def generate_value() -> int | None:
        wide = rng.randrange(-(10**12), 10**12)
        narrow = 10**9 + rng.randrange(50)
        return rng.choice([7, 7, 0, None, wide, narrow, rng.randrange(-40, 40)])

    groups = ["hot"] * 12 + ["warm"] * 4 + list("abcdefgh")
    rows = [(id_, rng.choice(groups), generate_value()) for id_ in range(1500)]
    return rows + [
        (-1, "single", 5),
        (-2, "pair", 1),
        (-3, "pair", 10**12),
        (-4, "void", None),
    ]


@pytest.fixture
def frame(spark, records):
    return spark.createDataFrame(records, "id long, grp string, value long")


def group_values(records) -> dict[str, list[int]]:
    groups = defaultdict(list)
    for _, group, value in records:
        if value is not None:
            groups[group].append(value)
    return groups


def test_row_numbers_are_consecutive_in_sort_order(frame, records):
    numbered_df = with_row_number(frame.dropna(), [F.desc("value"), "id"], "position")
    sorted_keys = sorted(
        (-value, id_) for id_, _, value in records if value is not None
    )
    assert index_by_key(numbered_df, "id", "position") == {
        id_: position for position, (_, id_) in enumerate(sorted_keys, start=1)
    }


def test_prefix_sums_accumulate_across_partitions_of_skewed_group(frame, records):
    totals = with_prefix_sums(
        frame, "grp", ["id"], {"n": F.lit(1), "sum": F.col("value")}
    )
    counts, sums, expected = Counter(), Counter(), {}
    for id_, group, value in sorted(records):
        expected[id_] = counts[group], sums[group]
        counts[group] += 1
        sums[group] += value or 0
    assert index_by_key(totals, "id", "n", "sum") == expected


def test_percentiles_use_average_rank_for_ties(frame, records):
    ranked_rows = collect_rows(
        with_percentiles(frame, "id", {"by_value": "value", "by_id": "id"})
    )
    pdf = pd.DataFrame(records, columns=["id", "grp", "value"]).set_index(
        "id", drop=False
    )
    for name in ("value", "id"):
        expected = pdf[name].rank(pct=True).replace({np.nan: None}).to_dict()
        assert index_by_key(ranked_rows, "id", f"by_{name}") == pytest.approx(
            expected, abs=1e-15
        )


@pytest.mark.parametrize(
    ("values", "percentiles"),
    [
        ([1.0, 2.0, 2.0, 3.0, None], [0.25, 0.625, 0.625, 1.0, None]),
        ([-0.0, 0.0, float("nan")], [0.75, 0.75, None]),
        ([None], [None]),
        ([], []),
    ],
)
def test_percentiles_handle_edge_cases(spark, values, percentiles):
    df = spark.createDataFrame(list(enumerate(values)), "id long, score double")
    ranked_df = with_percentiles(df, "id", {"percentile": "score"})
    assert index_by_key(ranked_df, "id", "percentile") == dict(enumerate(percentiles))


@pytest.mark.parametrize("level", ["0", "0.5", "0.99", "1"])
def test_quantiles_are_exact_and_interpolated(frame, records, level):
    result_df = exact_quantile(frame, ["grp"], "value", Decimal(level))
    expected = {
        g: np.quantile(v, float(level)) for g, v in group_values(records).items()
    }
    assert index_by_key(result_df, "grp", "quantile") == pytest.approx(
        expected, rel=1e-12
    )


@pytest.mark.parametrize("small_group_rows", [0, 100, 10_000])
def test_median_and_mad_are_independent_of_small_group_threshold(
    frame, records, small_group_rows
):
    def compute_stats(values: list[int]) -> tuple:
        median = statistics.median(values)
        return (
            len(values),
            median,
            statistics.median(abs(value - median) for value in values),
        )

    result_df = median_and_mad(frame, ["grp"], "value", small_group_rows)
    expected = {
        group: compute_stats(values) for group, values in group_values(records).items()
    }
    assert index_by_key(result_df, "grp", "row_count", "median", "mad") == expected


def test_round_half_up_rounds_ties_away_from_zero(spark):
    cases = {0.125: 0.13, 1.005: 1.01, -2.675: -2.68, 0.124999: 0.12, 0.285: 0.29}
    df = spark.createDataFrame([(value,) for value in cases], "value double")
    assert (
        index_by_key(df.withColumn("r", round_half_up("value", 2)), "value", "r")
        == cases
    )


def test_file_order_row_numbers_span_splits_without_global_sort(
    spark, configure, tmp_path, monkeypatch
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    for name, lines in {
        "a": range(1, 20),
        "b": range(20, 900),
        "c": range(900, 1000),
    }.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(map(str, lines)))
    df = spark.read.csv(str(tmp_path), "line long")
    monkeypatch.setattr(type(df), "repartitionByRange", None)
    row_numbers = index_by_key(
        with_file_order_row_number(df, "position"), "line", "position"
    )
    assert row_numbers == {line: line for line in range(1, 1000)}
    assert with_file_order_row_number(df.where("line < 0"), "position").isEmpty()


def test_prefix_sums_skip_range_partitioning_for_unskewed_groups(spark, monkeypatch):
    df = spark.range(1000).withColumn("grp", F.col("id") % 100)
    monkeypatch.setattr(type(df), "repartitionByRange", None)
    totals = with_prefix_sums(df, "grp", ["id"], {"n": F.lit(1)})
    assert index_by_key(totals, "id", "n") == {id_: id_ // 100 for id_ in range(1000)}
