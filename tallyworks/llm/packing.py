"""Pack tokenised documents into training sequences using Karmarkar-Karp differencing.

Balancing more than a few hundred sequences at once does not reduce padding, so each task tokenises
and packs its own partition in blocks. This avoids shuffling tokens and rules out key skew.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.arrays import (
    TOKEN_DTYPE,
    Ragged,
    lengths_to_offsets,
    build_struct_lists,
)
from tallyworks.llm.differencing import Segment, fit
from tallyworks.llm.texts import Columns, split_batches, doc_id, map_partitions, text
from tallyworks.llm.word_bpe import TextTokenizer

_SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, ids binary, "
    "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)

# Number of low bits in a sequence id used for the counter; the high bits hold the partition id.
_NUMBER_BITS = 33


def pack_sequences(
    docs: DataFrame,
    tokenizer: TextTokenizer,
    end_id: int,
    capacity: int = 2048,
    pad_id: int = 0,
    max_overhead: float = 0.01,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return one row per packed sequence: ``sequence_id``, ``n_tokens``, ``ids`` and ``pieces``.

    Each document is encoded as its token ids plus ``end_id``, so null or empty text yields only
    ``end_id``. Every row is packed, including duplicates, and each token is in exactly one piece.
    Long documents fill complete sequences first. Remainders and shorter documents are not split
    as long as the fraction of extra sequences needed stays within ``max_overhead``.
    Ties in length are assigned in input order.

    ``ids`` are little-endian unsigned 32-bit integers, padded to ``capacity`` unless their count
    is a power of two. Sequence ids are unique but not consecutive. Documents are balanced in
    blocks of about ``block_bytes`` of text, so the output depends on input partitioning and order.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sequence_count = 0
        for block in split_batches(batches, size=block_bytes):
            encoded = tokenizer.encode(block["text"])
            terminated = np.insert(encoded.values, encoded.offsets[1:], end_id)
            ids = Ragged(terminated, lengths_to_offsets(encoded.lengths + 1))
            sequences = plan_sequences(ids.lengths.tolist(), capacity, max_overhead)
            first_id = (block["partition"][0].as_py() << _NUMBER_BITS) + sequence_count
            sequence_count += len(sequences)
            columns = _build_sequences(
                sequences, ids, block["doc_id"], capacity, pad_id
            )
            yield [first_id + np.arange(len(sequences)), *columns]

    rows = docs.select(doc_id(), text(), F.spark_partition_id().alias("partition"))
    return map_partitions(rows, pack_partition, _SEQUENCE_SCHEMA)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its position and slice of ``ids``."""
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces"))
    byte_offset, byte_length = (
        F.col(name).cast("int") * TOKEN_DTYPE.itemsize for name in ("offset", "length")
    )
    return pieces.withColumn("ids", F.substring("ids", byte_offset + 1, byte_length))


def plan_sequences(
    lengths: list[int], capacity: int, max_overhead: float
) -> list[list[Segment]]:
    """Return the document segments assigned to each sequence, given the document lengths."""
    full_sequences = [
        [Segment(row, start, capacity)]
        for row, length in enumerate(lengths)
        for start in range(0, length - capacity + 1, capacity)
    ]
    remainders = [
        Segment(row, length - length % capacity, length % capacity)
        for row, length in enumerate(lengths)
        if length % capacity
    ]
    return full_sequences + [
        [
            Segment(remainders[item].item, remainders[item].start + start, length)
            for item, start, length in segments
        ]
        for segments in fit(
            [remainder.length for remainder in remainders], capacity, max_overhead
        )
    ]


def _build_sequences(
    sequences: list[list[Segment]],
    ids: Ragged,
    doc_ids: pa.Array,
    capacity: int,
    pad_id: int,
) -> Columns:
    """Build the token count, padded ids and pieces columns for the planned sequences."""
    segment_counts = np.array([len(segments) for segments in sequences])
    rows, starts, lengths = np.array(
        [segment for segments in sequences for segment in segments]
    ).T
    bounds = lengths_to_offsets(segment_counts)
    token_offsets = lengths_to_offsets(lengths)
    token_counts = np.diff(token_offsets[bounds])
    offsets = token_offsets[:-1] - np.repeat(token_offsets[bounds[:-1]], segment_counts)

    padded_offsets = lengths_to_offsets(
        np.where(np.bitwise_count(token_counts) == 1, token_counts, capacity)
    )
    padded = np.full(padded_offsets[-1], pad_id, TOKEN_DTYPE)
    targets = np.repeat(padded_offsets[:-1], segment_counts) + offsets
    for target, source, length in zip(targets, ids.offsets[rows] + starts, lengths):
        padded[target : target + length] = ids.values[source : source + length]

    pieces = build_struct_lists(
        bounds,
        doc_id=doc_ids.take(rows),
        start=starts,
        length=lengths,
        doc_tokens=ids.lengths[rows],
        offset=offsets,
    )
    return [token_counts, Ragged(padded, padded_offsets).to_binary(), pieces]
