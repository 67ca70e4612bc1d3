"""Document quality classification with a naive Bayes SVM (NBSVM; Wang and Manning, 2012).

Binary hashed n-gram features are scaled by their log-count ratio between the two classes, and a
linear SVM is fitted on them by dual coordinate descent (Hsieh et al., 2008). Features include word
and word-shape n-grams; shapes let the model generalise to out-of-vocabulary words.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.arrays import (
    Ragged,
    Words,
    distinct,
    hash_strings,
    hash_pairs,
    run_offsets,
    sigmoid,
)
from tallyworks.llm.texts import (
    Columns,
    split_batches,
    select_id_and_text,
    map_batches,
    text,
)

_FEATURE_BITS = 20
_NUM_FEATURES = 1 << _FEATURE_BITS

# Maximum n-gram sizes for words and word shapes.
_WORD_NGRAM_SIZE = 2
_SHAPE_NGRAM_SIZE = 4

_MAX_EPOCHS = 100
_TOLERANCE = 0.01


@dataclass(frozen=True)
class QualityModel:
    """A log-count ratio and a weight per hashed n-gram. Uses 8 MB regardless of training set size."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        sample: pa.Table,
        cost: float = 1.0,
        smoothing: float = 1.0,
        min_count: int = 3,
    ) -> "QualityModel":
        """Fit on the ``text`` and ``label`` columns returned by ``sample_labelled_documents``.

        ``cost`` is the inverse regularisation strength (C). N-grams that appear in fewer than
        ``min_count`` texts are ignored. With an empty sample, every score is 0.5.
        """
        ngrams = _extract_sample_ngrams(sample)
        labels = sample["label"].to_numpy()
        ratios = log_count_ratios(ngrams, labels, smoothing, min_count)
        weights, bias = fit_linear_svm(
            ngrams, _scale_features(ngrams, ratios), labels, cost
        )
        return cls(ratios, weights.astype(np.float32), bias)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Score texts from 0 to 1, with the decision boundary at 0.5. Empty texts use only the bias."""
        ngrams = extract_ngrams(texts)
        terms = _scale_features(ngrams, self.ratios) * self.weights[ngrams.values]
        return sigmoid(2 * (Ragged(terms, ngrams.offsets).sums() + self.bias))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each row, without a shuffle. Null text counts as empty."""

    def score_batch(batch: pa.RecordBatch) -> Columns:
        return [batch["doc_id"], model.score(batch["text"])]

    return map_batches(
        select_id_and_text(docs), score_batch, "doc_id long, score double"
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows that score at least ``threshold``, preserving all columns. Does not shuffle."""

    def filter_batch(batch: pa.RecordBatch) -> Columns:
        return [batch["row"].filter(model.score(batch["text"]) >= threshold)]

    rows = docs.select(F.struct("*").alias("row"), text())
    return map_batches(rows, filter_batch, rows.select("row").schema).select("row.*")


def extract_ngrams(texts: pa.Array) -> Ragged:
    """Return the distinct hashed n-grams of each text."""
    words = Words(texts)
    uniques, inverse_idx = distinct(words.strings())
    doc_idx = np.repeat(np.arange(len(texts), dtype=np.uint64), words.counts)
    word_hashes = hash_strings(pc.utf8_lower(uniques))[inverse_idx]
    is_repeat = np.ones(len(words) + 1, bool)
    is_repeat[run_offsets(doc_idx, word_hashes)] = False
    shape_hashes = hash_pairs(_hash_word_shapes(uniques)[inverse_idx], is_repeat[:-1])

    keys = []
    for tokens, max_size in (
        (word_hashes, _WORD_NGRAM_SIZE),
        (shape_hashes, _SHAPE_NGRAM_SIZE),
    ):
        ngrams = tokens
        for shift in range(max_size):
            ngrams = hash_pairs(ngrams[:-1], tokens[shift:]) if shift else ngrams
            in_same_doc = doc_idx[shift:] == doc_idx[: len(ngrams)]
            keys.append(
                (doc_idx[shift:] << _FEATURE_BITS | ngrams >> 64 - _FEATURE_BITS)[
                    in_same_doc
                ]
            )
    keys = np.sort(np.concatenate(keys)).view(np.int64)
    keys = keys[run_offsets(keys)[:-1]]
    offsets = keys.searchsorted(np.arange(len(texts) + 1) << _FEATURE_BITS)
    return Ragged((keys & _NUM_FEATURES - 1).astype(np.int32), offsets)


def log_count_ratios(
    ngrams: Ragged, labels: np.ndarray, smoothing: float, min_count: int
) -> np.ndarray:
    """Return each feature's log ratio of smoothed frequencies, positive class over negative."""
    is_positive = np.repeat(labels, ngrams.lengths)
    counts = np.zeros((2, _NUM_FEATURES), np.int64)
    for class_counts, in_class in zip(counts, (is_positive, ~is_positive)):
        for chunk in np.array_split(
            ngrams.values[in_class], len(in_class) // _NUM_FEATURES + 1
        ):
            class_counts += np.bincount(chunk, minlength=_NUM_FEATURES)
    is_frequent = counts.sum(axis=0) >= min_count
    smoothed = counts[:, is_frequent] + smoothing
    frequencies = smoothed / smoothed.sum(axis=1, keepdims=True)
    ratios = np.zeros(_NUM_FEATURES, np.float32)
    ratios[is_frequent] = np.log(frequencies[0] / frequencies[1])
    return ratios


def fit_linear_svm(
    features: Ragged, values: np.ndarray, labels: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit weights and bias to minimise half their squared L2 norm plus ``cost`` times hinge loss.

    Each step solves for one example's dual variable exactly and updates the weights to match.
    """
    weights = np.zeros(_NUM_FEATURES)
    bias = 0.0
    duals = np.zeros(len(features))
    signs = np.where(labels, 1.0, -1.0)
    offsets = features.offsets.tolist()
    hessian_diag = Ragged(values * values, features.offsets).sums() + 1
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_update = 0.0
        for row in rng.permutation(len(features)).tolist():
            row_slice = slice(offsets[row], offsets[row + 1])
            feature_idx = features.values[row_slice]
            gradient = (
                signs[row]
                * ((weights.take(feature_idx) * values[row_slice]).sum() + bias)
                - 1
            )
            step = (
                min(max(duals[row] - gradient / hessian_diag[row], 0.0), cost)
                - duals[row]
            )
            if step:
                duals[row] += step
                weights[feature_idx] += step * signs[row] * values[row_slice]
                bias += step * signs[row]
                max_update = max(max_update, abs(step) * hessian_diag[row])
        if max_update < _TOLERANCE:
            break
    return weights, float(bias)


def _extract_sample_ngrams(sample: pa.Table) -> Ragged:
    batches = [batch["text"] for batch in split_batches(sample.to_batches())]
    return Ragged.stack(
        [extract_ngrams(texts) for texts in batches or [pa.array([], pa.string())]]
    )


def _scale_features(ngrams: Ragged, ratios: np.ndarray) -> np.ndarray:
    """Scale binary features by their log-count ratios and L2-normalise each text's vector."""
    values = ratios[ngrams.values]
    norms = np.sqrt(Ragged(values * values, ngrams.offsets).sums()).astype(np.float32)
    values /= np.repeat(np.where(norms > 0, norms, 1), ngrams.lengths)
    return values


def _hash_word_shapes(words: pa.Array) -> np.ndarray:
    """Hash each word's case, character class, trailing punctuation and whether it is short."""
    stripped = pc.ascii_rtrim(words, string.punctuation)
    data = Ragged.of_binary(words)
    stripped_lengths = pc.binary_length(stripped).to_numpy()
    punct_counts = np.minimum(data.lengths - stripped_lengths, 3)
    last_punct = np.where(punct_counts > 0, data.values[data.offsets[1:] - 1], 0)
    shape = hash_pairs(last_punct.astype(np.uint64), punct_counts)
    is_short = pc.less(pc.utf8_length(stripped), 4)
    predicates = (
        pc.utf8_is_lower,
        pc.utf8_is_upper,
        pc.utf8_is_alpha,
        pc.utf8_is_digit,
    )
    for flag in (is_short, *(predicate(stripped) for predicate in predicates)):
        shape = shape << 1 | flag.to_numpy(zero_copy_only=False)
    return shape
