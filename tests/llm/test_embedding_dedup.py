from collections import Counter

import numpy as np
import pytest

from tallyworks.llm import embedding_dedup, queries
from tallyworks.llm.embedding_dedup import find_near_duplicates
from tallyworks.llm.lattice import NEIGHBOR_OFFSETS, LatticeHash, nearest_e8_points
from tests.llm.support import reference_connected_components, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def sample_vectors_at_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    """For each unit vector, sample a random unit vector with exactly the given cosine similarity."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def sample_cluster(
    rng: np.random.Generator, center: np.ndarray, num_vectors: int, cosine: float
) -> np.ndarray:
    return sample_vectors_at_cosine(rng, np.tile(center, (num_vectors, 1)), cosine)


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    adjacency = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    ) & ~np.eye(len(vectors), dtype=bool)
    roots = reference_connected_components(len(vectors), zip(*adjacency.nonzero()))
    return [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in enumerate(roots)
    ]


def test_decoding_finds_nearest_lattice_point():
    points = np.random.default_rng(1).normal(0, 3, (2000, 8))
    nearest = nearest_e8_points(points)
    assert len(NEIGHBOR_OFFSETS) == 241 and set(
        (NEIGHBOR_OFFSETS[1:] ** 2).sum(axis=1)
    ) == {2}
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        np.ptp(nearest % 1, axis=1) == 0
    ).all()
    distances = (((points - nearest)[:, None] - NEIGHBOR_OFFSETS) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == 0).all()


@pytest.mark.parametrize("dimensions", [3, 64, 768])
def test_recall_at_similarity_threshold(dimensions):
    rng = np.random.default_rng(2)
    index = LatticeHash()
    has_collision = False
    vectors = normalize_vectors(rng.normal(size=(1500, dimensions)))
    neighbors = sample_vectors_at_cosine(rng, vectors, 0.95)
    for table_id in range(index.tables):
        a, b = (index.cells(batch, table_id, 0.95) for batch in (vectors, neighbors))
        has_collision = (
            has_collision | (a[:, :1] == b).any(axis=1) | (b[:, :1] == a).any(axis=1)
        )
    assert has_collision.mean() > 0.995


def test_primary_cell_is_independent_of_probe_count():
    vectors = normalize_vectors(np.random.default_rng(6).normal(size=(500, 64)))
    single_probe, multi_probe = (
        LatticeHash(probes=probes).cells(vectors, 5, 0.95) for probes in (1, 8)
    )
    assert (single_probe == multi_probe[:, :1]).all()


def test_neighbor_counts_and_components_match_brute_force(spark, like_a_cluster):
    rng = np.random.default_rng(3)
    base_vectors = normalize_vectors(rng.normal(size=(200, 64)))
    chain = [base_vectors[:1]]
    while len(chain) < 12:
        chain.append(sample_vectors_at_cosine(rng, chain[-1], 0.97))
    cluster = sample_vectors_at_cosine(
        rng, np.repeat(base_vectors[1:2], 150, axis=0), 0.99
    )
    above_threshold = sample_vectors_at_cosine(rng, base_vectors[2:22], 0.950001)
    below_threshold = sample_vectors_at_cosine(rng, base_vectors[22:42], 0.9499)
    vectors = np.vstack(
        [
            base_vectors,
            *chain,
            cluster,
            cluster[:40],
            above_threshold,
            below_threshold,
            7 * base_vectors[50:60],
        ]
    )
    rng.shuffle(vectors)
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA)
    result = find_near_duplicates(df, block_size=32).collect()
    assert sorted(map(tuple, result)) == brute_force_dedup(vectors)


def test_clusters_near_threshold_match_brute_force(spark):
    rng = np.random.default_rng(4)
    dense_center, diffuse_center = normalize_vectors(rng.normal(size=(2, 16)))
    vectors = np.vstack(
        [
            sample_cluster(rng, dense_center, 120, 0.9999),
            *(
                sample_cluster(
                    rng, sample_cluster(rng, dense_center, 1, cosine), 60, 0.9999
                )
                for cosine in (0.98, 0.95, 0.9)
            ),
            *(
                sample_cluster(rng, dense_center, 4, cosine)
                for cosine in (0.99, 0.97, 0.951, 0.949, 0.92)
            ),
            sample_cluster(rng, diffuse_center, 150, 0.976),
        ]
    )
    vectors = rng.permutation(np.vstack([vectors, vectors[::7]]))
    scaled = vectors * rng.choice([2.0**-700, 1, 2.0**700], (len(vectors), 1))
    df = spark.createDataFrame(list(enumerate(scaled.tolist())), EMBEDDINGS_SCHEMA)
    # Thousands of pairs lie at the threshold, so more hash tables are needed to expect full recall.
    result = find_near_duplicates(
        df, index=LatticeHash(tables=30), block_size=32
    ).collect()
    assert sorted(map(tuple, result)) == brute_force_dedup(vectors)


def test_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    def fail_if_called(*_, **__):
        raise AssertionError("Vectors were compared.")

    monkeypatch.setattr(embedding_dedup, "_verify", fail_if_called)
    monkeypatch.setattr(embedding_dedup, "_verify_guests", fail_if_called)
    rng = np.random.default_rng(5)
    cluster = sample_cluster(
        rng, normalize_vectors(rng.normal(size=(1, 64))), 3000, 0.995
    )
    result = find_near_duplicates(
        spark.createDataFrame(list(enumerate(cluster.tolist())), EMBEDDINGS_SCHEMA)
    )
    assert sorted(map(tuple, result.collect())) == [
        (vec_id, 2999, 0, vec_id == 0) for vec_id in range(3000)
    ]


def test_handles_edge_case_vectors_and_ids(spark):
    nan, infinity = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, -infinity],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [3e200, 4e200]),
        (21, [3e-200, 4e-200]),
        (21, [3e-200, 4e-200]),
        (None, [3.0, 4.0]),
        (22, [3.0, 4.0, 0.0]),
        (20, [-3.0, -4.0]),
        (None, [5.0]),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))] + [
        (20, 3, 20, True),
        (21, 3, 20, False),
        (21, 3, 20, False),
        (None, 3, 20, False),
        (22, 0, 22, True),
        (20, 0, 20, True),
        (None, 0, None, False),
    ]
    df = with_conflicting_columns(spark.createDataFrame(rows, EMBEDDINGS_SCHEMA))
    assert Counter(map(tuple, find_near_duplicates(df).collect())) == Counter(expected)
    assert find_near_duplicates(df.limit(0)).count() == 0


def test_sample_embeddings_match_brute_force(spark, sample):
    rows = sorted(queries.read_table(spark, sample, "embeddings").collect())
    expected = brute_force_dedup(np.array([row.embedding for row in rows]))
    assert (
        sorted(map(tuple, queries.group_by_embedding(spark, sample).collect()))
        == expected
    )
