import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyworks.llm import queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corrupt_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import sample_dir


def run_stages(spark, docs, corpus_dir: str, output_dir) -> dict[str, list]:
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, corpus_dir).write.parquet(f"{output_dir}/{name}")
        input_docs = docs
        docs = spark.read.parquet(f"{output_dir}/{name}")
        assert name == "packing" or docs.dtypes == input_docs.dtypes
        results[name] = docs.collect()
    return results


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    corpus_dir = sample_dir("sf0.01")
    rng = random.Random(1)
    corpus_df = queries.read_table(spark, corpus_dir, "documents")
    labels = queries.read_table(spark, corpus_dir, "labels").filter("quality = 1")
    good_docs = (
        corpus_df.filter("lang = 'en'")
        .join(labels, "doc_id")
        .orderBy("doc_id")
        .limit(40)
        .collect()
    )
    words = [word for doc in good_docs for word in doc.text.split()]
    clean_texts = [" ".join(rng.sample(words, 600)) for _ in range(30)]
    passage = " ".join(clean_texts[1].split()[100:160])
    # The injected defects are synthetic.
    defective_texts = {
        100: corrupt_text(rng, clean_texts[2], 1),
        101: " ".join(words[:12]),
        102: clean_texts[0],
        103: clean_texts[0].replace(" ", "\n", 3) + " ",
        104: f"{clean_texts.pop()} {passage}",
    }
    rows = [
        *enumerate(clean_texts),
        (3, clean_texts[3]),
        *defective_texts.items(),
        *enumerate(EDGE_CASE_TEXTS, start=200),
    ]
    rows = [
        (doc_id, text, "en", None, text and len(text) or 0) for doc_id, text in rows
    ]
    docs = with_conflicting_columns(spark.createDataFrame(rows, corpus_df.schema))

    *filter_outputs, chunks = run_stages(spark, docs, corpus_dir, tmp_path).values()
    retained_ids = [
        sorted(row.doc_id for row in output if row.doc_id < 200)
        for output in filter_outputs
    ]
    unique_ids = list(range(29))
    ids_with_duplicate = sorted([*range(29), 3])
    assert retained_ids == [
        [*ids_with_duplicate, 101, 102, 103, 104],
        [*ids_with_duplicate, 102, 103, 104],
        *[[*unique_ids, 104]] * 2,
    ]

    texts = {row.doc_id: row.text for row in filter_outputs[-1]}
    assert [texts[doc_id] for doc_id in unique_ids] == clean_texts
    assert split_words(texts[104]) == split_words(defective_texts[104])[:600]
    assert all(row.n_chars == len(row.text) for row in filter_outputs[-1])
    packed_token_counts = Counter()
    for chunk in chunks:
        packed_token_counts[chunk.doc_id] += chunk.length
    assert packed_token_counts == {chunk.doc_id: chunk.doc_tokens for chunk in chunks}
    assert set(packed_token_counts) == set(texts)


def test_empty_table_passes_through_all_stages(spark, sample, tmp_path):
    docs = queries.read_table(spark, sample, "documents").limit(0)
    assert not any(run_stages(spark, docs, sample, tmp_path).values())


def test_run_packs_most_of_the_sample_corpus(spark, sample):
    chunks = corpus_pipeline.run(spark, sample)
    metrics = F.count_distinct("doc_id"), F.sum("length") / F.count_distinct(
        "sequence_id"
    )
    doc_count, mean_sequence_length = chunks.agg(*metrics).first()
    assert 130 < doc_count < 170 and mean_sequence_length == pytest.approx(
        2048, rel=0.04
    )
