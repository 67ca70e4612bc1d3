"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the corpus directory.
All stages except the last preserve the ``documents`` schema. Usage:

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS OUTPUT
"""

import argparse
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm import quality_rules, queries, simhash, substring_dedup
from tallyworks.llm.quality_classifier import QualityModel, drop_low_quality
from tallyworks.session import get_session
from tallyworks.sources.scratch import (
    set_local_scratch_root,
    create_scratch_dir,
    scratch_scope,
)

# Local runs fall back to the temp directory. Cluster runs require a checkpoint directory.
set_local_scratch_root(tempfile.gettempdir())


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the corpus's labelled sample and drop low-scoring documents."""
    model = QualityModel.fit(queries.load_training_sample(spark, sf_dir, "quality"))
    return drop_low_quality(docs, model, queries.QUALITY_THRESHOLD)


def keep_typical_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop short, empty and repetitive documents, and outliers within each language and source."""
    return quality_rules.drop_outliers(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by SimHash (Hamming distance <= 4) and keep the lowest id per cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages found in an earlier document. Documents left empty are kept."""
    deduplicated = substring_dedup.deduplicate_text(docs, window=50)
    return deduplicated.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    return queries.build_packed_pieces(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("quality_rules", keep_typical_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back, so
    losing an executor only recomputes part of one stage. A stage's intermediate tables are
    deleted when it finishes.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_dir(spark)
    for name, stage in STAGES:
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces, as Parquet")
    args = parser.parse_args()
    with scratch_scope():
        run(get_session("corpus_pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
