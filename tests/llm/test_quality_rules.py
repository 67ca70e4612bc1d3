import random
import unicodedata
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tallyworks.llm import queries, queries_sql
from tallyworks.llm.quality_rules import drop_outliers, evaluate_documents
from tallyworks.llm.robust_covariance import (
    chi_square_cdf,
    chi_square_quantile,
    fit_robust_covariance,
)
from tallyworks.llm.text_statistics import compute_text_statistics
from tallyworks.llm.texts import text
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_execution,
    documents,
    generate_text,
    run_duckdb_query,
    corrupt_text,
    with_conflicting_columns,
    split_words,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"


def brute_force(value: str | None) -> dict[str, int]:
    words = split_words(value)
    lines = [line for line in (value or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    categories = [unicodedata.category(character) for character in "".join(words)]
    return {
        "n_words": len(words),
        "word_chars": len(categories),
        "n_symbols": sum(character in "#*$%&|<>" for character in value or ""),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_non_letters": sum(category[0] not in "LM" for category in categories),
        "n_capitals": categories.count("Lu"),
    }


def test_statistics_match_brute_force(spark):
    rng = random.Random(1)
    long_text = generate_text(rng, 100_000)
    texts = [*EDGE_CASE_TEXTS, "a\n\n \n \na\na \na\r\n#*$%&|<>", "x " * 8, "x " * 9]
    texts.append(f"{long_text} {long_text[:999]}")
    texts += [
        "".join(rng.choices(["a ", "b ", "a\n"], k=rng.randrange(60)))
        for _ in range(200)
    ]
    result = documents(spark, texts).select(compute_text_statistics(text()))
    assert [row[0].asDict() for row in result.collect()] == list(
        map(brute_force, texts)
    )


def test_chi_square_matches_reference_values():
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.449, abs=1e-3)
    assert chi_square_quantile(0.5, 1) == pytest.approx(0.455, abs=1e-3)
    assert chi_square_cdf(7.815, 3) == pytest.approx(0.95, abs=1e-4)


def test_fit_selects_minimum_covariance_determinant_subset(spark, like_a_cluster):
    rng = np.random.default_rng(2)
    mixing_matrix = np.array([[100, 90, 0], [0, 30, 20], [0, 0, 50]])
    groups = {
        name: np.vstack(
            [
                rng.normal(size=(7, 3)) @ mixing_matrix,
                rng.normal(outlier_mean, 900, (6, 3)),
            ]
        ).astype(int)
        for name, outlier_mean in (("a", 5000), ("b", -4000))
    }
    rows = [
        (name, point.tolist()) for name, points in groups.items() for point in points
    ]
    rows += [("equal", [1, 2, 3])] * 3
    points_df = spark.createDataFrame(rows, "group string, point array<int>")
    fits = {
        row.group: row
        for row in fit_robust_covariance(points_df, 3, least_spread=2).collect()
    }

    consistency_factor = 2 * chi_square_cdf(chi_square_quantile(0.5, 3), 5)

    def compute_covariance(subset: np.ndarray) -> np.ndarray:
        return np.cov(subset.T, bias=True) / consistency_factor + 4 * np.eye(3)

    for name, points in groups.items():
        subsets = map(np.array, combinations(points, 7))
        best_subset = min(
            subsets, key=lambda subset: np.linalg.det(compute_covariance(subset))
        )
        assert fits[name].centre == pytest.approx(best_subset.mean(axis=0))
        assert fits[name].precision == pytest.approx(
            np.linalg.inv(compute_covariance(best_subset)).ravel()
        )
        assert fits[name].log_det == pytest.approx(
            np.linalg.slogdet(compute_covariance(best_subset))[1]
        )
    assert fits["equal"].centre == pytest.approx([1, 2, 3])


def test_outliers_are_detected_per_language_and_source(spark, like_a_cluster):
    rng = random.Random(3)

    def make_texts(count: int) -> list[str]:
        return [generate_text(rng, rng.randrange(20, 400)) for _ in range(count)]

    good_docs = [
        (t, "en", "news")
        for t in [
            *make_texts(150),
            generate_text(rng, 50_000),
            f"{make_texts(1)[0]} #1 at 5%",
        ]
    ]
    good_docs += [(corrupt_text(rng, t, 0), "en", "tables") for t in make_texts(30)]
    good_docs += [(t, None, None) for t in make_texts(10)] + [
        (corrupt_text(rng, make_texts(1)[0], 1), "de", "alone")
    ]
    bad_docs = [
        (corrupt_text(rng, t, kind), "en", "news")
        for kind, t in enumerate(make_texts(100))
    ]
    bad_docs += [(t, "en", "tables") for t in make_texts(3)] + [
        (corrupt_text(rng, make_texts(1)[0], 2), None, None)
    ]
    bad_docs += [(t, "en", "news") for t in EDGE_CASE_TEXTS] + [
        ("too short", "fr", "alone")
    ]
    rows = [
        (index % 200 or None, *row) for index, row in enumerate(good_docs + bad_docs)
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows + rows[:3] + rows[-3:], DOCUMENTS_SCHEMA)
    )

    filtered_df = drop_outliers(docs)
    assert filtered_df.columns == docs.columns
    assert Counter(row[:4] for row in filtered_df.collect()) == Counter(
        rows[: len(good_docs)] + rows[:3]
    )


def test_evaluation_handles_empty_and_all_null_input(spark):
    assert evaluate_documents(spark.createDataFrame([], DOCUMENTS_SCHEMA)).count() == 0
    [row] = evaluate_documents(
        spark.createDataFrame([(None,) * 4], DOCUMENTS_SCHEMA)
    ).collect()
    assert (row.n_words, row.base_failed, row.distance, row.kept) == (
        0,
        True,
        None,
        False,
    )


def test_sample_corpus_retains_high_quality_documents(spark, sample):
    evaluated_df = queries.apply_quality_rules(spark, sample)
    assert_no_python_execution(evaluated_df)
    docs = queries.read_table(spark, sample, "documents")
    assert_no_python_execution(docs.select(compute_text_statistics(text())))
    result = sorted(evaluated_df.collect())
    assert [row[:7] for row in result] == run_duckdb_query(
        queries_sql.TEXT_COUNTS, sample
    )
    labels = dict(
        queries.read_table(spark, sample, "labels")
        .select("doc_id", "quality")
        .collect()
    )
    kept_flags = [
        row.kept
        for row in result
        if labels.get(row.doc_id) == 1 and not row.base_failed
    ]
    assert sum(kept_flags) >= 0.98 * len(kept_flags)
