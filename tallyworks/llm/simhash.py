"""Near-duplicate document detection using SimHash and covering locality-sensitive hashing (LSH)."""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.arrays import Phrases, Words, lengths_to_offsets, concat_ranges
from tallyworks.llm.components import label_components, compute_star_edges
from tallyworks.llm.texts import (
    ROW_KEY_COLUMNS,
    Columns,
    doc_id,
    map_batches,
    text,
    text_hash,
    with_row_key,
)
from tallyworks.llm.tiles import (
    BLOCK_SIZE,
    BUCKET_KEYS,
    find_close_pairs,
    compare_in_tiles,
)
from tallyworks.operators.frames import first_per_key, skew_join, repartition_evenly
from tallyworks.sources.scratch import materialize

_BITS = 64
_SHINGLE_SEED = 42

# The number of LSH tables doubles with each additional bit of Hamming distance.
_MAX_DISTANCE = 10


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the output of ``compute_fingerprints`` with ``root`` and ``component_id`` added.

    Fingerprints within Hamming distance ``max_distance`` are connected, with no false negatives.
    ``root`` is the smallest fingerprint in the connected component. ``component_id`` is its
    smallest id, and is null only if all its ids are null. Texts that are null or have no words get
    fingerprint zero and are matched like any other. Sharing an id does not connect two rows.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    # Exact duplicates share a fingerprint, so they collapse into a single node.
    by_node = fingerprints.withColumnRenamed("fingerprint", "node")
    nodes = materialize(by_node.groupBy("node").agg(F.min("doc_id").alias("first_id")))
    labels = label_components(
        nodes, find_fingerprint_edges(nodes, max_distance, block_size)
    )
    labelled = skew_join(
        by_node, labels.drop("first_id").hint("merge"), ["node"], "left"
    )
    return labelled.withColumnRenamed("node", "fingerprint")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate ``docs``, keeping only the full row with the smallest id in each component.

    Ties, including components whose ids are all null, are broken by text hash and then by the
    remaining columns.
    """
    components = near_duplicates(docs, shingle_words, max_distance)
    candidates = components.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    key_counts = candidates.groupBy(
        "root", F.struct(*ROW_KEY_COLUMNS).alias("key")
    ).count()
    # Use a sort-merge join: most documents are retained, so their keys are too large to broadcast.
    retained_keys = materialize(first_per_key(key_counts, ["root"], "key")).hint(
        "merge"
    )

    keyed_docs = with_row_key(docs)
    unique = skew_join(
        keyed_docs, retained_keys.filter("count = 1"), ["key"], "left_semi"
    )
    duplicates = skew_join(
        keyed_docs, retained_keys.filter("count > 1"), ["key"], "left_semi"
    )
    return unique.unionByName(
        first_per_key(duplicates, ["key"], F.to_json("row"))
    ).select("row.*")


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the SimHash ``fingerprint`` (a signed long) per row.

    ASCII letters are lower-cased. Shingles are consecutive words joined by a space, duplicates
    included; a text with fewer than ``shingle_words`` words is one shingle. A fingerprint bit is
    set if it is set in more than half of the shingles' XXH64 hashes.
    """
    if shingle_words < 1:
        raise ValueError("A shingle must hold at least one word.")

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        return [
            batch["doc_id"],
            batch["text_hash"],
            _simhash(batch["text"], shingle_words),
        ]

    hashed_docs = docs.select(doc_id(), text_hash(), text())
    return map_batches(
        hashed_docs, fingerprint_batch, "doc_id long, text_hash long, fingerprint long"
    )


def build_covering_masks(max_distance: int) -> list[int]:
    """Build bit masks so that any ``max_distance`` positions are unset in some mask (Pagh, 2016).

    Each position is assigned a vector of ``max_distance + 1`` bits. Each non-zero vector ``v``
    defines a mask of the positions whose vector has an odd dot product with ``v``. Since
    ``max_distance`` vectors cannot span the space, some ``v`` is orthogonal to the vectors of all
    positions at which two near-duplicate fingerprints differ.
    """
    if not 0 <= max_distance <= _MAX_DISTANCE:
        raise ValueError(f"The distance must lie between 0 and {_MAX_DISTANCE}.")
    vectors = np.arange(1, 2 << max_distance)
    # Use all vectors equally often so that each mask covers about half of the positions.
    position_vectors = np.resize(np.random.default_rng(0).permutation(vectors), _BITS)
    parity = np.bitwise_count(vectors[:, None] & position_vectors) % 2
    return np.packbits(parity, axis=1, bitorder="little").view("<i8").ravel().tolist()


def find_fingerprint_edges(
    nodes: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Return edges between the distinct fingerprints in ``node``.

    The edges give the same connected components as the full set of pairs within ``max_distance``.
    """
    keys = F.array(
        *[F.col("node").bitwiseAND(mask) for mask in build_covering_masks(max_distance)]
    )
    members = repartition_evenly(nodes.select("node")).select(
        "node", F.posexplode(keys).alias(*BUCKET_KEYS)
    )
    bucket_sizes = (
        members.groupBy(*BUCKET_KEYS).agg(F.count("*").alias("size")).filter("size > 1")
    )
    compare = partial(_find_spanning_edges, max_distance=max_distance)
    return compare_in_tiles(
        members, bucket_sizes, compare, "node long, other long", block_size
    )


def _find_spanning_edges(batch: pa.RecordBatch, max_distance: int) -> Iterator[Columns]:
    nodes = batch["node"].to_numpy()
    bits = nodes.view(np.uint64)

    def is_within_distance(left: slice, right: slice) -> np.ndarray:
        return np.bitwise_count(bits[left, None] ^ bits[right]) <= max_distance

    for left_indices, right_indices in find_close_pairs(batch, is_within_distance):
        yield compute_star_edges(nodes[left_indices], nodes[right_indices])


def _simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(words.offsets[:-1], n_shingles)
    shingles = Phrases(words).between(starts, starts + np.repeat(widths, n_shingles))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SHINGLE_SEED))
    hash_bytes = np.fromiter(hashes, "<u8", len(starts)).view(np.uint8).reshape(-1, 8)

    non_empty = np.flatnonzero(n_shingles)
    bit_counts = np.zeros((len(n_shingles), _BITS), np.int32)
    for byte in range(8):
        bits = np.unpackbits(hash_bytes[None, :, byte], axis=0, bitorder="little")
        sums = np.add.reduceat(
            bits, lengths_to_offsets(n_shingles)[non_empty], axis=1, dtype=np.int32
        )
        bit_counts[non_empty, 8 * byte : 8 * byte + 8] = sums.T
    return (
        np.packbits(bit_counts > n_shingles[:, None] // 2, axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )
