import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyworks.llm import queries, queries_sql
from tallyworks.llm.arrays import hash_pairs
from tallyworks.llm.recompression import find_anchors, compute_interior_symbols
from tallyworks.llm.substring_dedup import (
    extract_anchored_spans,
    extract_candidate_windows,
    remove_duplicate_spans,
    deduplicate_text,
)
from tallyworks.llm.texts import coalesce_batches, text_hash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
    run_duckdb_query,
    with_conflicting_columns,
    split_words,
)

SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}


def brute_force_dedup(rows: list[tuple], window: int) -> list[tuple]:
    """Return (doc_id, word count, removed count, remaining text) per row by indexing every window."""
    tokenized = [(doc_id, tuple(split_words(text))) for doc_id, text in rows]
    min_doc_ids: dict[tuple, int] = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for start in range(len(words) - window + 1):
            min_doc_ids.setdefault(words[start : start + window], doc_id)
    results = []
    for doc_id, words in tokenized:
        removed_positions = set()
        for start in range(len(words) - window + 1):
            if (
                doc_id is not None
                and min_doc_ids[words[start : start + window]] < doc_id
            ):
                removed_positions.update(range(start, start + window))
        remaining_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results.append((doc_id, len(words), len(removed_positions), remaining_text))
    return results


def assert_matches_brute_force(
    spark, rows: list[tuple], window: int, partitions: int = 4
) -> None:
    result = remove_duplicate_spans(
        documents(spark, rows, partitions), window
    ).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_removed, " ".join(split_words(r.text)))
        for r in result
    ]
    assert Counter(actual) == Counter(brute_force_dedup(rows, window))
    assert all(
        sum(span.length for span in row.removed) == row.n_removed for row in result
    )


small_vocab_documents = st.lists(st.integers(0, 3), max_size=30)


@given(
    st.lists(st.integers(0, 3), min_size=24, max_size=24),
    small_vocab_documents,
    small_vocab_documents,
)
@settings(deadline=None, max_examples=300)
def test_window_anchor_is_independent_of_context(window, prefix, suffix):
    def get_anchor(start: int, words: list[int]) -> tuple | None:
        symbols = compute_interior_symbols(
            hash_pairs(np.array(words, np.uint64), 1), max_context=12
        )
        index = find_anchors(symbols, len(words), 24)[start]
        if index < 0:
            return None
        assert start <= symbols.low[index] and symbols.high[index] <= start + 24
        return (
            symbols.name[index],
            symbols.low[index] - start,
            symbols.high[index] - start,
        )

    assert get_anchor(len(prefix), prefix + window + suffix) == get_anchor(0, window)


@pytest.mark.parametrize(
    "window, vocabulary", [(50, 5000), (50, 2), (13, 3), (2, 40), (1, 900)]
)
def test_random_shared_passages_match_brute_force(spark, window, vocabulary):
    rng = random.Random(window + vocabulary)

    def generate_words(count: int) -> list[str]:
        return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]

    sources = [
        generate_words(400),
        generate_words(90),
        ["x"] * 200,
        ["p", "q"] * 100,
        generate_words(7) * 30,
    ]
    texts = []
    for _ in range(150):
        words = []
        for source in rng.choices(sources, k=rng.randrange(4)):
            start = rng.randrange(len(source))
            words += (
                generate_words(rng.randrange(30))
                + source[start : start + rng.randrange(40, 130)]
            )
        texts.append(" ".join(words))
    rows = list(enumerate(texts + texts[:20]))
    rng.shuffle(rows)
    assert_matches_brute_force(spark, rows, window, partitions=8)


def test_removes_only_spans_of_at_least_fifty_words(spark):
    words = [f"w{i}" for i in range(50)]
    passage = " ".join(words)
    short_passage = " ".join(words[:49])
    texts = [
        passage,
        f"a\n{short_passage}  b",
        f"Head:\n{passage.replace(' ', chr(9))}\n tail\n",
        passage,
    ]
    result = {
        row.doc_id: row.text
        for row in remove_duplicate_spans(documents(spark, texts)).collect()
    }
    assert result == {0: passage, 1: texts[1], 2: "Head:\ntail\n", 3: ""}


def test_edge_case_rows_match_brute_force(spark):
    rng = random.Random(4)
    text_a = generate_text(rng, 120)
    text_b = generate_text(rng, 120)
    long_text = generate_text(rng, 200_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, text_a),
        (20, text_a),
        (20, text_a),
        (20, f"{text_b} {text_a}"),
        (21, f"{text_b} {text_b}"),
        (21, f"{text_b} {text_b}"),
        (21, "another text under the same id"),
        (-5, f"{long_text[:900]} {long_text[:900]}"),
        (2**62, long_text),
        (2**62 + 1, long_text[300_000:]),
    ]
    assert_matches_brute_force(spark, rows, 50)


@pytest.mark.parametrize("batching", [{}, SMALL_ARROW_BATCH_CONF])
def test_deduplicates_high_frequency_passage(
    spark, like_a_cluster, configure, batching
):
    configure(batching)
    rng = random.Random(5)
    passage = generate_text(rng, 70)
    texts = [
        f"{generate_text(rng, n % 40)} {passage} {generate_text(rng, n % 7)}"
        for n in range(600)
    ]
    assert_matches_brute_force(
        spark, list(enumerate(texts + [passage] * 300))[::-1], 50, 8
    )


def test_each_task_emits_one_row_per_hot_key_across_batches(spark, configure):
    configure(SMALL_ARROW_BATCH_CONF)
    rng, num_tasks = random.Random(6), 2
    passage = generate_text(rng, 90)
    # Descending IDs give each batch a lower minimum doc_id than the previous batch.
    rows = [
        (400 - n, f"{passage} {generate_text(rng, n % 30)}") for n in range(400)
    ] + [(0, passage)] * 50
    docs = documents(spark, rows, num_tasks).select("*", text_hash())
    representative_anchors = (
        extract_anchored_spans(docs, 50).filter("delegate").select("anchor")
    )
    assert max(Counter(representative_anchors.collect()).values()) <= num_tasks

    candidates_df = docs.withColumn(
        "doubts", F.expr("array(named_struct('first', 0, 'count', 41))")
    )
    digest_counts = Counter(
        extract_candidate_windows(candidates_df, 50)
        .filter("NOT beaten")
        .select("digest")
        .collect()
    )
    assert len(digest_counts) == 41 and max(digest_counts.values()) <= num_tasks


@given(st.lists(st.integers(0, 9)))
def test_coalesce_batches_preserves_rows_and_bounds_batch_size(sizes):
    batches = [pa.record_batch({"n": np.arange(size)}) for size in sizes]
    coalesced = list(coalesce_batches(batches, 10))
    expected = [n for size in sizes for n in range(size)]
    assert [n for batch in coalesced for n in batch["n"].to_pylist()] == expected
    assert all(0 < len(batch) < 20 for batch in coalesced) and all(
        len(batch) >= 10 for batch in coalesced[:-1]
    )


def test_other_columns_and_null_texts_pass_through(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS))
    assert sorted(deduplicate_text(docs).collect()) == sorted(docs.collect())
    assert deduplicate_text(docs.limit(0)).count() == 0


def test_sample_corpus_is_shuffled_once(spark, sample, like_a_cluster):
    rows = (
        queries.read_table(spark, sample, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*r[:3], hashlib.sha256(r[3].encode()).hexdigest())
        for r in brute_force_dedup(rows, 50)
    ]
    result = queries.remove_repeated_passages(spark, sample)
    assert sorted(map(tuple, result.collect())) == expected
    assert run_duckdb_query(queries_sql.WORDS_AFTER_PASSAGE_REMOVAL, sample) == expected
    assert any(row[2] for row in expected)
    assert "ReusedExchange" in get_physical_plan(result)
