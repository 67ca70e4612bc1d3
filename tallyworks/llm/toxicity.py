"""Sentence-level toxicity scoring, trained on document labels by multiple-instance learning.

A logistic model scores each sentence from its words and their stems. Scores are combined with a
leaky noisy-OR: a document is clean only if every sentence is clean and a small leak term, which
models toxicity not explained by any known word, is inactive. The sentence model is trained by
maximising the likelihood of the document labels. Weights are non-negative, so polite text around
an insult cannot mask it.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyworks.llm.arrays import (
    Ragged,
    Words,
    match_ascii_chars,
    distinct,
    hash_strings,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    sigmoid,
    build_struct_lists,
)
from tallyworks.llm.texts import Columns, split_batches, select_id_and_text, map_batches

# Prefix lengths used as stems, so that inflected forms of a word share features.
_STEM_LENGTHS = (4, 6)

# Non-ASCII punctuation to trim from both ends of a word.
_UNICODE_PUNCTUATION = "«»„“”‘’¡¿…"

_NUM_ITERATIONS = 300
_LEARNING_RATE = 0.3

_SCORE_SCHEMA = (
    "doc_id long, score double, "
    "offending array<struct<start: long, sentence: string, score: double>>"
)


class Sentences:
    """The sentences of a batch of texts, split at a newline or at . ! ? followed by whitespace."""

    def __init__(self, texts: pa.Array):
        self.words = words = Words(texts, separators=string.punctuation)
        data = words.text.values
        is_end = (data == 0x0A) | match_ascii_chars(data, ".!?") & np.roll(
            match_ascii_chars(data, string.whitespace), -1
        )
        self.word_offsets = run_offsets(
            np.flatnonzero(is_end).searchsorted(words.starts)
        )
        self.offsets = self.word_offsets.searchsorted(words.offsets)

        unique_words, self.places = distinct(words.strings())
        normalised = pc.utf8_lower(pc.utf8_trim(unique_words, _UNICODE_PUNCTUATION))
        stems = (
            hash_strings(pc.utf8_slice_codeunits(normalised, 0, length), length)
            for length in _STEM_LENGTHS
        )
        self.features = np.stack([hash_strings(normalised), *stems])

    def __len__(self) -> int:
        return len(self.word_offsets) - 1

    def occurrences(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and ``vocabulary`` index of each known feature occurrence."""
        vocab_indices = (
            pc.index_in(self.features.ravel(), pa.array(vocabulary))
            .fill_null(-1)
            .to_numpy()
        )
        vocab_indices = vocab_indices.reshape(self.features.shape).T[self.places]
        word_indices, feature_types = np.nonzero(vocab_indices >= 0)
        return (
            self.word_offsets.searchsorted(word_indices, "right") - 1,
            vocab_indices[word_indices, feature_types],
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-OR model: hashed features with non-zero weights, a sentence bias and a leak logit."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float

    @classmethod
    def fit(
        cls, sample: pa.Table, l1_penalty: float = 0.3, min_z_score: float = 3.0
    ) -> "ToxicityModel":
        """Fit on the ``text`` and ``label`` columns returned by ``sample_labelled_documents``.

        A feature is selected if it occurs in more toxic texts than expected by chance, by
        ``min_z_score`` standard deviations. Each unit of weight then costs ``l1_penalty`` in
        log-likelihood. Without toxic examples, every score is near zero.
        """
        batches = list(split_batches(sample.to_batches()))
        if not batches:
            return cls(np.zeros(0, np.uint64), np.zeros(0), -np.inf, -np.inf)
        toxic = sample["label"].to_numpy()
        vocabulary = _select_candidate_features(batches, min_z_score)
        counts, sentences, features = [], [], []
        for batch in batches:
            batch_sentences = Sentences(batch["text"])
            sentence_indices, vocab_indices = batch_sentences.occurrences(vocabulary)
            sentences.append(sentence_indices + sum(map(np.sum, counts)))
            features.append(vocab_indices)
            counts.append(np.diff(batch_sentences.offsets))
        bags = SentenceBags(*map(np.concatenate, (counts, sentences, features)), toxic)
        *weights, bias, leak = _fit_weights(bags, len(vocabulary), l1_penalty)
        nonzero_indices = np.flatnonzero(weights)
        return cls(
            vocabulary[nonzero_indices], np.array(weights)[nonzero_indices], bias, leak
        )

    def logits(self, sentences: Sentences) -> np.ndarray:
        sentence_indices, vocab_indices = sentences.occurrences(self.vocabulary)
        return self.bias + np.bincount(
            sentence_indices, self.weights[vocab_indices], len(sentences)
        )

    def score(self, texts: pa.Array, sentence_threshold: float = 0.5) -> Columns:
        """Return each text's score and its list of offending sentences."""
        sentences = Sentences(texts)
        logits = self.logits(sentences)
        words = sentences.words
        hazards = Ragged(np.logaddexp(0, logits), sentences.offsets).sums()
        scores = sigmoid(logits)
        offending = np.flatnonzero(scores >= sentence_threshold)
        first_words = sentences.word_offsets[offending]
        byte_starts = words.starts[first_words]
        byte_lengths = (
            words.ends[sentences.word_offsets[offending + 1] - 1] - byte_starts
        )
        offending_lists = build_struct_lists(
            offending.searchsorted(sentences.offsets),
            start=byte_starts - words.text.offsets[words.text_of(first_words)],
            sentence=Ragged(
                words.text.values[concat_ranges(byte_starts, byte_lengths)],
                lengths_to_offsets(byte_lengths),
            ).to_strings(),
            score=scores[offending],
        )
        return [-np.expm1(-hazards - np.logaddexp(0, self.leak)), offending_lists]


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score`` and the ``offending`` sentences of each row, without a shuffle.

    Sentences scoring at least ``sentence_threshold`` are reported with their score and starting
    byte offset. A null text, or one without words, scores the model's leak probability.
    """

    def score_batch(batch: pa.RecordBatch) -> Columns:
        return [batch["doc_id"], *model.score(batch["text"], sentence_threshold)]

    return map_batches(select_id_and_text(docs), score_batch, _SCORE_SCHEMA)


class SentenceBags:
    """Labelled documents as bags of sentences. Sentences without a feature are only counted."""

    def __init__(
        self,
        counts: np.ndarray,
        sentences: np.ndarray,
        features: np.ndarray,
        toxic: np.ndarray,
    ):
        """Build from per-document sentence counts and each occurrence's sentence and feature."""
        sentences_with_features, self.sentences = np.unique(
            sentences, return_inverse=True
        )
        self.owners = (
            lengths_to_offsets(counts).searchsorted(sentences_with_features, "right")
            - 1
        )
        self.bare = counts - np.bincount(self.owners, minlength=len(counts))
        self.features = features
        self.toxic = toxic
        self.mean_count = max(counts.mean(), 1)

    def gradient(self, parameters: np.ndarray) -> np.ndarray:
        """Return the log-likelihood gradient with respect to the weights, bias and leak."""
        weights, (bias, leak) = parameters[:-2], parameters[-2:]
        logits = bias + np.bincount(
            self.sentences, weights[self.features], len(self.owners)
        )
        hazards = np.logaddexp(0, leak) + self.bare * np.logaddexp(0, bias)
        hazards += np.bincount(self.owners, np.logaddexp(0, logits), len(hazards))
        grad_hazards = np.where(
            self.toxic, np.exp(-hazards) / -np.expm1(-hazards), -1.0
        )
        grad_logits = grad_hazards[self.owners] * sigmoid(logits)
        grad_bias = grad_logits.sum() + (grad_hazards * self.bare).sum() * sigmoid(bias)
        grad_weights = np.bincount(
            self.features, grad_logits[self.sentences], len(weights)
        )
        return np.append(grad_weights, [grad_bias, grad_hazards.sum() * sigmoid(leak)])


def _fit_weights(bags: SentenceBags, n_features: int, l1_penalty: float) -> np.ndarray:
    """Maximise the L1-penalised log-likelihood with projected Adam.

    A weight near zero has almost no gradient, so the penalty is ramped up gradually.
    """
    parameters = np.append(np.zeros(n_features), [-3 - np.log(bags.mean_count), -3])
    first_moment, second_moment = np.zeros((2, len(parameters)))
    for step in range(1, _NUM_ITERATIONS + 1):
        gradient = bags.gradient(parameters)
        gradient[:-2] -= l1_penalty * min(3 * step / _NUM_ITERATIONS, 1)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        parameters += _LEARNING_RATE * (1 - step / (_NUM_ITERATIONS + 1)) * direction
        parameters[:-2] = np.maximum(parameters[:-2], 0)
    return parameters


def _select_candidate_features(
    batches: list[pa.RecordBatch], min_z_score: float
) -> np.ndarray:
    """Select features that occur in multiple toxic texts, and in more than expected by chance."""
    partial_counts = []
    for batch in batches:
        sentences = Sentences(batch["text"])
        text_indices = np.repeat(np.arange(len(batch)), sentences.words.counts)
        toxic = batch["label"].take(text_indices)
        for features in sentences.features[:, sentences.places]:
            occurrences = pa.table(
                {"text": text_indices, "feature": features, "toxic": toxic}
            )
            deduplicated = occurrences.group_by(
                occurrences.column_names, use_threads=False
            ).aggregate([])
            aggregations = [("toxic", "sum"), ("toxic", "count")]
            partial_counts.append(
                deduplicated.group_by("feature", use_threads=False).aggregate(
                    aggregations
                )
            )
    aggregations = [("toxic_sum", "sum"), ("toxic_count", "sum")]
    totals = (
        pa.concat_tables(partial_counts)
        .group_by("feature", use_threads=False)
        .aggregate(aggregations)
    )
    features, toxic_freq, doc_freq = (column.to_numpy() for column in totals.columns)
    base_rate = toxic_freq.sum() / max(doc_freq.sum(), 1)
    excess = (
        toxic_freq
        - doc_freq * base_rate
        - min_z_score * np.sqrt(doc_freq * base_rate * (1 - base_rate))
    )
    return np.sort(features[(toxic_freq > 1) & (excess > 0)])
