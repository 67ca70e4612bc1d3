"""Queries that run each operator with production settings on the full tables of a corpus.

A corpus folder contains ``documents``, ``labels``, ``embeddings`` and ``pages`` as
``<name>.parquet``. Text and token id outputs are reduced to digests, which are sufficient to
compare two runs.
"""

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm import (
    embedding_dedup,
    licenses,
    packing,
    quality_rules,
    sentence_piece,
    simhash,
    substring_dedup,
    url_filter,
)
from tallyworks.llm.arrays import TOKEN_DTYPE
from tallyworks.llm.quality_classifier import QualityModel, score_quality
from tallyworks.llm.texts import split_words
from tallyworks.llm.toxicity import ToxicityModel, score_toxicity
from tallyworks.llm.training import is_held_out, sample_labelled_documents
from tallyworks.llm.word_bpe import load_tokenizer

PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"

# Minimum scores for classifying a document as high quality or toxic, respectively.
QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.7

URL_RULES = {
    "net/": url_filter.BLOCK,
    "example.net/en/": url_filter.ALLOW,
    "example.com/de/": url_filter.BLOCK,
    "org/fr/": url_filter.ALLOW,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_training_sample(spark: SparkSession, folder: str, label: str) -> pa.Table:
    """Load the training sample for ``label``, excluding held-out documents."""
    labels = read_table(spark, folder, "labels").filter(~is_held_out())
    return sample_labelled_documents(
        read_table(spark, folder, "documents"), labels, label
    )


def build_packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into 2,048-token sequences and return each piece with its ids and checksum."""
    tokenizer = load_tokenizer(get_tokenizer_path(PACKING_VOCABULARY, tokenizer_dir))
    pieces = packing.explode_pieces(
        packing.pack_sequences(docs, tokenizer, END_OF_DOCUMENT_ID)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def pack_documents(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed sequences."""
    return build_packed_pieces(
        read_table(spark, folder, "documents"), tokenizer_dir
    ).drop("ids")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word passages seen in an earlier document and count removed words per document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    normalised_text = F.concat_ws(" ", split_words(F.col("text")))
    return substring_dedup.remove_duplicate_spans(docs).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Find standard licences, headers and notices that match all or part of each document."""
    docs = read_table(spark, folder, "documents")
    return licenses.scan_licenses(docs, licenses.load_known_licenses(spark))


def rate_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences."""
    model = ToxicityModel.fit(load_training_sample(spark, folder, "toxic"))
    scores = score_toxicity(read_table(spark, folder, "documents"), model)
    return scores.select(*_prediction(TOXICITY_THRESHOLD), "offending")


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts and whether it passes the fixed rules and outlier check."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = quality_rules.evaluate_documents(read_table(spark, folder, "documents"))
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def group_by_embedding(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's edges at cosine similarity >= 0.95 and its connected component."""
    return embedding_dedup.find_near_duplicates(read_table(spark, folder, "embeddings"))


def rate_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is high quality."""
    model = QualityModel.fit(load_training_sample(spark, folder, "quality"))
    scores = score_quality(read_table(spark, folder, "documents"), model)
    return scores.select(_prediction(QUALITY_THRESHOLD))


def group_by_simhash(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint documents over 4-word shingles and cluster them at Hamming distance <= 4."""
    components = simhash.near_duplicates(read_table(spark, folder, "documents"))
    hex_fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return components.select(
        "doc_id", hex_fingerprint.alias("fingerprint"), "component_id"
    )


def round_trip_sentencepiece(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with SentencePiece, returning token counts and digests."""
    model = sentence_piece.SentencePieceModel(
        get_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir)
    )
    encoded = sentence_piece.encode(read_table(spark, folder, "documents"), model)
    return sentence_piece.decode(encoded, model).select(
        "doc_id",
        (F.length("ids") / TOKEN_DTYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to its host's labelled pages."""
    pages, docs, labels = (
        read_table(spark, folder, t) for t in ("pages", "documents", "labels")
    )
    page_labels = url_filter.label_pages(pages, docs, labels)
    return url_filter.classify_urls(
        pages, url_filter.build_rule_table(spark, URL_RULES), page_labels
    )


def _prediction(threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
