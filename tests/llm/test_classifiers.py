import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyworks.llm import queries
from tallyworks.llm.arrays import Ragged
from tallyworks.llm.quality_classifier import (
    QualityModel,
    drop_low_quality,
    fit_linear_svm,
    log_count_ratios,
    score_quality,
)
from tallyworks.llm.toxicity import SentenceBags, ToxicityModel, score_toxicity
from tallyworks.llm.training import sample_labelled_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    compute_roc_auc,
    documents,
    generate_text,
    corrupt_text,
    with_conflicting_columns,
)
from tests.support import sample_dir

# Synthetic toxic words, used only in tests.
TOXIC_WORDS = ("grumblewort", "snivelpuss", "dunderclod")


def make_labeled_examples(texts: list[str], labels: list[bool]) -> pa.Table:
    return pa.table(
        {"text": pa.array(texts, pa.string()), "label": pa.array(labels, pa.bool_())}
    )


@pytest.fixture(scope="module")
def quality() -> QualityModel:
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randrange(10, 300)) for _ in range(240)]
    texts[:40] = [corrupt_text(rng, text, mode) for mode, text in enumerate(texts[:40])]
    return QualityModel.fit(make_labeled_examples(texts, [False] * 40 + [True] * 200))


@pytest.fixture(scope="module")
def toxicity() -> ToxicityModel:
    rng = random.Random(2)
    word_lists = [
        generate_text(rng, rng.randrange(30, 200)).split(" ") for _ in range(400)
    ]
    for words in word_lists[:60]:
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
    return ToxicityModel.fit(
        make_labeled_examples(
            list(map(" ".join, word_lists)), [True] * 60 + [False] * 340
        )
    )


def test_log_count_ratios_match_hand_computed_values():
    ngrams = Ragged.of_lists([[0, 1], [0], [1, 2], [1]], np.int32)
    ratios = log_count_ratios(
        ngrams, np.array([True, True, False, False]), 1.0, min_count=2
    )
    assert ratios[:3] == pytest.approx(
        [np.log(3 / 5 / (1 / 4)), np.log(2 / 5 / (3 / 4)), 0]
    )


def test_coordinate_descent_converges_to_hinge_loss_optimum():
    rng = np.random.default_rng(3)
    features = rng.normal(size=(60, 4))
    labels = features @ [1, -2, 0.5, 0] + rng.normal(size=60) > 0.5
    signed_features = (
        np.column_stack([features, np.ones(60)]) * np.where(labels, 1, -1)[:, None]
    )
    gram_matrix = signed_features @ signed_features.T
    duals = np.zeros(60)
    for _ in range(30_000):
        duals = np.clip(
            duals + (1 - gram_matrix @ duals) / np.trace(gram_matrix), 0, 0.5
        )

    weights, bias = fit_linear_svm(
        Ragged.of_lists([range(4)] * 60, np.int32), features.ravel(), labels, 0.5
    )
    assert [*weights[:4], bias] == pytest.approx(duals @ signed_features, abs=0.03)


def test_drop_low_quality_keeps_only_clean_text_on_unseen_data(spark, quality):
    rng = random.Random(4)
    clean_texts = [
        generate_text(rng, num_words, vocabulary=10**5)
        for num_words in (8, 25, 200, 3000, 100_000)
    ]
    corrupted_texts = [
        corrupt_text(rng, text, mode) for text in clean_texts[1:4] for mode in range(4)
    ]
    docs = with_conflicting_columns(documents(spark, clean_texts + corrupted_texts))
    assert drop_low_quality(docs, quality).collect() == docs.take(len(clean_texts))


def test_noisy_or_gradient_matches_finite_differences():
    sentence_counts = [2, 3, 0, 1]
    labels = [True, False, True, True]
    sentence_features = [(0, 0), (0, 1), (2, 1), (2, 1), (5, 0)]

    def log_likelihood(parameters: np.ndarray) -> float:
        logits = np.full(sum(sentence_counts), parameters[-2])
        for sentence, feature in sentence_features:
            logits[sentence] += parameters[feature]
        bags = np.split(logits, np.cumsum(sentence_counts)[:-1])
        clean_probs = np.array(
            [np.prod(1 / (1 + np.exp([*bag, parameters[-1]]))) for bag in bags]
        )
        return np.log(np.where(labels, 1 - clean_probs, clean_probs)).sum()

    params = np.array([0.7, 1.9, -2.0, -1.0])
    numerical_grad = [
        (log_likelihood(params + d) - log_likelihood(params - d)) / 2e-6
        for d in 1e-6 * np.eye(4)
    ]
    bags = SentenceBags(
        np.array(sentence_counts), *np.array(sentence_features).T, np.array(labels)
    )
    assert bags.gradient(params) == pytest.approx(numerical_grad, abs=1e-6)


def test_locates_single_toxic_sentence_at_end_of_long_text(spark, toxicity):
    clean_text = "Éé. " + generate_text(random.Random(5), 5000)
    texts = [clean_text, f"{clean_text} Ka lo, SNIVELPUSS mi! Ne su."]
    clean_row, toxic_row = score_toxicity(documents(spark, texts), toxicity).collect()
    assert clean_row.score < 0.3 and clean_row.offending == [] and toxic_row.score > 0.9
    [(start, sentence, score)] = toxic_row.offending
    assert (start, sentence) == (len(clean_text.encode()) + 1, "Ka lo, SNIVELPUSS mi")
    assert 1 - toxic_row.score == pytest.approx(
        (1 - clean_row.score) * (1 - score), rel=0.01
    )


@pytest.mark.parametrize(
    "kind, score", [("quality", score_quality), ("toxicity", score_toxicity)]
)
def test_edge_case_scores_depend_only_on_text(request, spark, kind, score):
    model = request.getfixturevalue(kind)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((None, text) for text in reversed(EDGE_CASE_TEXTS)),
    ]
    result = score(with_conflicting_columns(documents(spark, rows)), model).collect()
    scores = [row.score for row in result]
    assert [row.doc_id for row in result] == [doc_id for doc_id, _ in rows]
    assert scores == scores[::-1] and scores[0] == scores[1]
    assert 0 <= min(scores) <= max(scores) <= 1
    assert score(documents(spark, []), model).count() == 0


def test_fit_handles_empty_and_single_class_training_data():
    texts = pa.array(["ka lo mi", ""])

    def fit_and_score(labels: list[bool]) -> tuple:
        examples = make_labeled_examples(
            ["ka lo mi", "ka lo", "ka", ""][: len(labels)], labels
        )
        return (
            QualityModel.fit(examples).score(texts),
            ToxicityModel.fit(examples).score(texts)[0],
        )

    assert np.array(fit_and_score([])).tolist() == [[0.5, 0.5], [0, 0]]
    assert (
        np.max(fit_and_score([False] * 4)) < 0.3
        and np.min(fit_and_score([True] * 4)) > 0.7
    )


def test_sampling_respects_limits_and_handles_conflicting_or_null_labels(spark):
    doc_rows = [
        (0, "b"),
        (0, "a"),
        (1, None),
        (2, "c"),
        (3, "d"),
        (None, "e"),
        (5, "long" * 50),
    ]
    label_rows = [
        (0, 1),
        (0, 0),
        (1, 0),
        (1, 0),
        (1, 1),
        (2, None),
        (None, 1),
        (4, 1),
        (5, 1),
    ]
    docs = documents(spark, doc_rows)
    labels = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    sample = sample_labelled_documents(
        with_conflicting_columns(docs), labels, "toxic", max_bytes=100
    )
    assert sample.to_pydict() == {
        "doc_id": [0, 1],
        "label": [True, False],
        "text": ["a", ""],
    }
    assert len(sample_labelled_documents(docs, labels, "toxic", max_rows=2)) == 2
    assert len(sample_labelled_documents(docs.limit(0), labels, "toxic")) == 0


@pytest.mark.parametrize(
    "query, label, threshold, least_area",
    [
        (queries.rate_quality, "quality", 0.5, 0.99),
        (queries.rate_toxicity, "toxic", 0.7, 0.9),
    ],
)
def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, tmp_path, query, label, threshold, least_area
):
    corpus_dir = sample_dir("sf0.01")
    labels = queries.read_table(spark, corpus_dir, "labels")
    true_labels = dict(labels.select("doc_id", label).collect())
    result = query(spark, corpus_dir).collect()
    for row in result:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert row.predicted == (row.score >= threshold)
    held_out_rows = [
        row for row in result if row.held_out and row.doc_id in true_labels
    ]
    assert (
        compute_roc_auc([(row.score, true_labels[row.doc_id]) for row in held_out_rows])
        > least_area
    )
    assert sum(
        row.predicted == true_labels[row.doc_id] for row in held_out_rows
    ) > 0.93 * len(held_out_rows)

    is_held_out = (
        F.col("doc_id").isin([row.doc_id for row in held_out_rows]).cast("int")
    )
    flipped_labels = labels.withColumn(label, F.col(label).bitwiseXOR(is_held_out))
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{corpus_dir}/documents.parquet")
    assert query(spark, str(tmp_path)).collect() == result
