import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tallyworks.llm import queries, simhash
from tallyworks.llm.components import connected_components
from tallyworks.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    reference_connected_components,
    with_conflicting_columns,
    split_words,
)


def fingerprint(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def group_by_hamming_distance(fingerprints: list[int], max_distance: int) -> list[int]:
    pairs = combinations(range(len(fingerprints)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]
    return reference_connected_components(len(fingerprints), edges)


@pytest.mark.parametrize("distance", range(5))
def test_at_least_one_mask_excludes_all_differing_bits(distance):
    bits = np.uint64(1) << np.array(list(combinations(range(64), distance)), np.uint64)
    differences = np.bitwise_or.reduce(bits, axis=1)
    covered = False
    for mask in simhash.build_covering_masks(distance):
        covered = covered | ((differences & np.uint64(mask % 2**64)) == 0)
    assert covered.all()


def test_oversized_buckets_preserve_connected_components(spark, like_a_cluster):
    rng = random.Random(6)
    fingerprints = {rng.getrandbits(64) for _ in range(10)}
    while len(fingerprints) < 500:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(40, 64), rng.choice([2, 4, 4, 5, 5]))
        )
        fingerprints.add(rng.choice(sorted(fingerprints)) ^ flip_mask)
    signed_values = sorted(value - (value >> 63 << 64) for value in fingerprints)
    nodes = spark.createDataFrame([(value,) for value in signed_values], "node long")
    roots = dict(
        connected_components(
            simhash.find_fingerprint_edges(nodes, 4, block_size=2)
        ).collect()
    )
    expected = [
        signed_values[group] for group in group_by_hamming_distance(signed_values, 4)
    ]
    assert [roots.get(value, value) for value in signed_values] == expected
    assert 10 < len(set(expected)) < 400


def test_bucket_members_are_never_broadcast(spark, capsys):
    nodes = materialize(spark.range(100).toDF("node"))
    simhash.find_fingerprint_edges(nodes, 4, block_size=2).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_edge_cases_and_near_duplicates_match_brute_force(spark):
    rng = random.Random(7)
    base_words = generate_text(rng, 400).split()
    variants = [
        " ".join(base_words[:i] + ["edit"] + base_words[i + 1 :])
        for i in range(0, 400, 7)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "one two three four five",
        generate_text(rng, 30_000),
        *variants,
        *variants[:5],
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, "ONE"), (None, "without any id")]
    result = simhash.near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    ).collect()

    fingerprints = [fingerprint(text) for _, text in rows]
    component_ids = [
        rows[group][0] for group in group_by_hamming_distance(fingerprints, 4)
    ]
    actual = Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result
    )
    assert actual == Counter(
        zip((doc_id for doc_id, _ in rows), fingerprints, component_ids)
    )


def test_dedup_keeps_one_row_per_component(spark):
    rows = [
        (3, "a b"),
        (1, "A  b"),
        (1, "A  b"),
        (1, "other"),
        (5, None),
        (6, ""),
        (None, "c"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (None, "c"), (None, "a b")])
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(1, "A  b"), (1, "other"), (5, None), (None, "c")]
    assert Counter(
        map(tuple, deduplicated_df.select("doc_id", "text").collect())
    ) == Counter(expected)


def test_empty_table(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).count() == 0


def test_sample_corpus_matches_brute_force(spark, sample):
    docs = sorted(queries.read_table(spark, sample, "documents").collect())
    fingerprints = [fingerprint(doc.text) for doc in docs]
    expected = [
        (doc.doc_id, f"{value:016x}", docs[group].doc_id)
        for doc, value, group in zip(
            docs, fingerprints, group_by_hamming_distance(fingerprints, 4)
        )
    ]
    assert (
        sorted(map(tuple, queries.group_by_simhash(spark, sample).collect()))
        == expected
    )


@pytest.mark.parametrize(
    "operator", [simhash.near_duplicates, simhash.drop_near_duplicates]
)
def test_component_labels_and_representatives_are_never_broadcast(
    spark, capsys, operator
):
    operator(documents(spark, [(1, "a b"), (2, "A b"), (3, "c")])).explain()
    assert "Broadcast" not in capsys.readouterr().out
