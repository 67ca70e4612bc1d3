"""Substring deduplication: remove passages found in an earlier document, using recompression.

1. Recompression assigns each window an anchor that identical windows share. Consecutive windows
   with the same anchor form a span, so only about one row per dozen words is shuffled.
2. Spans are grouped by anchor. A span that matches one in an earlier document is a duplicate in
   its entirety. If all spans of an anchor are identical, the earliest needs no further checks.
3. Where spans share an anchor but differ, as at the boundaries of a duplicated passage, their
   windows are compared individually.

Spans and windows are compared by 128-bit digests of their bytes. Each task first deduplicates
locally, in chunks of ``_CHUNK_ROWS``, and only the earliest document in a chunk is compared across
chunks. A passage present in every document therefore adds one row per 250,000 to its group, so
neither duplicate documents nor repetitive texts create a hot key.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.llm.arrays import (
    Phrases,
    Ragged,
    Words,
    distinct,
    hash_strings,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    build_struct_lists,
)
from tallyworks.llm.recompression import find_anchors, compute_interior_symbols
from tallyworks.llm.texts import (
    ROW_KEY_COLUMNS,
    Columns,
    split_batches,
    doc_id,
    coalesce_batches,
    map_batches,
    map_partitions,
    quoted_col,
    text,
    text_hash,
)
from tallyworks.operators.frames import skew_join
from tallyworks.sources.scratch import materialize

_SPAN_SCHEMA = (
    "doc_id long, text_hash long, firsts array<int>, count int, digest binary"
)
_CLEANED_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "removed array<struct<start: long, length: long>>"
)

# Number of spans or windows a task compares at once (under 20 MB).
_CHUNK_ROWS = 250_000


def remove_duplicate_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every word covered by a word window that also occurs in a document with a smaller id.

    Returns, for every row, ``doc_id``, the remaining ``text``, ``n_words`` of the input,
    ``n_removed``, the ``removed`` spans in words, and the row's other columns in the struct
    ``others``. Windows are matched against the original input. A passage is removed with its
    trailing whitespace; all other whitespace is preserved, so a text without duplicates is
    unchanged, and a null text stays null.

    Duplicates within a document, or among rows with the same id, are kept. Rows with a null id
    are excluded from matching: nothing is removed from them, and they cause no removals.
    """
    if window < 1:
        raise ValueError("A window must hold at least one word.")
    passthrough = docs.drop("doc_id", "text")
    keyed_docs = docs.select(
        doc_id(),
        text_hash(),
        text(),
        F.isnull("text").alias("is_null"),
        F.struct(
            *[quoted_col(name) for name in passthrough.columns] or [F.lit(0)]
        ).alias("others"),
    )
    classified = materialize(
        _classify_spans(extract_anchored_spans(keyed_docs, window))
    )

    # Both joins read the same columns of the documents, so Spark shuffles them only once.
    candidates = classified.filter(F.size("doubts") > 0).select(
        *ROW_KEY_COLUMNS, "doubts"
    )
    windows = extract_candidate_windows(
        skew_join(keyed_docs, candidates, ROW_KEY_COLUMNS, "left"), window
    )
    confirmed = classified.select(*ROW_KEY_COLUMNS, F.inline("repeats"))
    duplicates = (
        confirmed.unionByName(_find_duplicate_windows(windows))
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(F.collect_set(F.struct("first", "count")).alias("repeats"))
    )
    output_schema = StructType(
        [*StructType.fromDDL(_CLEANED_SCHEMA), keyed_docs.schema["others"]]
    )
    return map_batches(
        skew_join(keyed_docs, duplicates, ROW_KEY_COLUMNS, "left"),
        partial(_remove_spans, window=window),
        output_schema,
    )


def deduplicate_text(docs: DataFrame, window: int = 50) -> DataFrame:
    """Apply ``remove_duplicate_spans`` to the text and return the original set of columns."""
    cleaned = remove_duplicate_spans(docs, window)
    core_columns = ("doc_id", "text")
    return cleaned.select(
        [
            name if name in core_columns else cleaned["others"][name].alias(name)
            for name in docs.columns
        ]
    )


def extract_anchored_spans(docs: DataFrame, window: int) -> DataFrame:
    """Extract each text's distinct spans: ``count`` windows starting at each word in ``firsts``.

    Within its chunk, a span is flagged ``beaten`` if an earlier document also contains it, and
    ``contested`` if a different span has the same ``anchor``. Only representatives, flagged
    ``delegate``, need to be compared across chunks.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        spans = (_find_spans(batch, window) for batch in split_batches(batches))
        return (
            _flag_representatives(_flag_local_duplicates(chunk))
            for chunk in coalesce_batches(spans, _CHUNK_ROWS)
        )

    schema = f"{_SPAN_SCHEMA}, anchor long, beaten boolean, contested boolean, delegate boolean"
    return map_partitions(
        docs.select(*ROW_KEY_COLUMNS, "text"), process_partition, schema
    )


def extract_candidate_windows(docs: DataFrame, window: int) -> DataFrame:
    """Expand each text's ``doubts`` into distinct windows; ``beaten`` flags in-chunk duplicates."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        windows = (_find_windows(batch, window) for batch in split_batches(batches))
        return (
            _flag_local_duplicates(chunk).columns
            for chunk in coalesce_batches(windows, _CHUNK_ROWS)
        )

    return map_partitions(docs, process_partition, f"{_SPAN_SCHEMA}, beaten boolean")


def _classify_spans(spans: DataFrame) -> DataFrame:
    """Collect each document's duplicate spans (``repeats``) and candidate spans (``doubts``)."""
    # Salt rows already resolved within their chunk to keep them out of the shared anchor group.
    salted = spans.withColumn(
        "apart", F.when(~F.col("delegate"), F.hash(*ROW_KEY_COLUMNS))
    )
    by_anchor = Window.partitionBy("anchor", "apart")
    by_digest = Window.partitionBy("anchor", "apart", "digest")
    digests_differ = F.min("digest").over(by_anchor) != F.max("digest").over(by_anchor)
    flagged = salted.repartition("anchor", "apart").select(
        *ROW_KEY_COLUMNS,
        "firsts",
        "count",
        (F.col("beaten") | (F.col("doc_id") > F.min("doc_id").over(by_digest))).alias(
            "repeated"
        ),
        (F.max("contested").over(by_anchor) | digests_differ).alias("contested"),
    )
    return (
        flagged.filter("repeated OR contested")
        .withColumn("first", F.explode("firsts"))
        .withColumn("stretch", F.struct("first", "count"))
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(
            F.collect_set(F.when(F.col("repeated"), F.col("stretch"))).alias("repeats"),
            F.collect_set(F.when(~F.col("repeated"), F.col("stretch"))).alias("doubts"),
        )
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    by_digest = Window.partitionBy("digest", F.when(F.col("beaten"), F.col("doc_id")))
    is_duplicate = F.col("beaten") | (F.col("doc_id") > F.min("doc_id").over(by_digest))
    duplicates = windows.withColumn("later", is_duplicate).filter("later")
    return duplicates.select(
        *ROW_KEY_COLUMNS, F.explode("firsts").alias("first"), "count"
    )


def _find_spans(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    batch = _deduplicate_rows(batch)
    words = Words(batch["text"])
    phrases = Phrases(words)
    symbols = compute_interior_symbols(
        hash_strings(words.strings()), max_context=window // 2
    )

    window_starts = concat_ranges(
        words.offsets[:-1], np.maximum(words.counts - window + 1, 0)
    )
    window_symbols = find_anchors(symbols, len(words), window)[window_starts]
    # A window without an interior symbol, such as one inside a long run, is its own anchor.
    span_offsets = run_offsets(
        np.where(window_symbols < 0, ~window_starts, window_symbols)
    )
    starts = window_starts[span_offsets[:-1]]
    counts = np.diff(span_offsets)
    span_symbols = window_symbols[span_offsets[:-1]]
    seeds = np.zeros(len(starts), np.uint64)
    context_starts = starts.copy()
    context_stops = starts + window
    has_symbol = span_symbols >= 0
    seeds[has_symbol], _, context_starts[has_symbol], context_stops[has_symbol] = (
        symbols.take(span_symbols[has_symbol])
    )
    # Identical windows also share the symbol's context, so hashing it makes false matches far rarer.
    hashes = map(
        xxhash.xxh3_64_intdigest,
        phrases.between(context_starts, context_stops),
        seeds.tolist(),
    )
    anchors = np.fromiter(hashes, np.uint64, len(starts)).view(np.int64)
    return _build_span_batch(
        batch, words, phrases, starts, counts, window, anchor=anchors
    )


def _find_windows(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    batch = _deduplicate_rows(batch.filter(pc.is_valid(batch["doubts"])))
    words = Words(batch["text"])
    starts = concat_ranges(*_flatten_spans(batch["doubts"], words))
    return _build_span_batch(
        batch, words, Phrases(words), starts, np.ones_like(starts), window
    )


def _deduplicate_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Drop rows with a null id and deduplicate the rest by row key."""
    batch = batch.filter(pc.is_valid(batch["doc_id"]))
    keys = np.column_stack([batch[name].to_numpy() for name in ROW_KEY_COLUMNS])
    return batch.take(np.unique(keys, axis=0, return_index=True)[1])


def _build_span_batch(
    batch: pa.RecordBatch,
    words: Words,
    phrases: Phrases,
    starts: np.ndarray,
    counts: np.ndarray,
    window: int,
    **extra_columns: np.ndarray,
) -> pa.RecordBatch:
    """Build one row per text and span digest, including any ``extra_columns``."""
    span_bytes = phrases.between(starts, starts + counts + window - 1)
    digests, digest_ids = distinct(
        pa.array(list(map(xxhash.xxh3_128_digest, span_bytes)), pa.binary())
    )
    text_indices = words.text_of(starts)
    order = np.argsort(digest_ids, kind="stable")
    group_offsets = run_offsets(digest_ids[order], text_indices[order])
    start_lists = Ragged(
        (starts - words.offsets[text_indices])[order], group_offsets
    ).to_lists()

    rows = order[group_offsets[:-1]]
    columns = {name: batch[name].take(text_indices[rows]) for name in ROW_KEY_COLUMNS}
    columns |= {
        "firsts": start_lists,
        "count": counts[rows],
        "digest": digests.take(digest_ids[rows]),
    }
    return pa.record_batch(
        columns | {name: values[rows] for name, values in extra_columns.items()}
    )


def _flag_local_duplicates(chunk: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate rows and flag those whose digest occurs in an earlier document of the chunk."""
    doc_ids, text_hashes = (chunk[name].to_numpy() for name in ROW_KEY_COLUMNS)
    digest_ids = distinct(chunk["digest"])[1]
    order = np.lexsort((text_hashes, doc_ids, digest_ids))
    rows = order[
        run_offsets(digest_ids[order], doc_ids[order], text_hashes[order])[:-1]
    ]
    group_offsets = run_offsets(digest_ids[rows])
    min_doc_ids = np.repeat(doc_ids[rows[group_offsets[:-1]]], np.diff(group_offsets))
    return chunk.take(rows).append_column(
        "beaten", pa.array(doc_ids[rows] > min_doc_ids)
    )


def _flag_representatives(chunk: pa.RecordBatch) -> Columns:
    anchors, is_duplicate = (
        chunk[name].to_numpy(zero_copy_only=False) for name in ("anchor", "beaten")
    )
    _, first_rows, groups = np.unique(anchors, return_index=True, return_inverse=True)
    digest_differs = pc.not_equal(
        chunk["digest"], chunk["digest"].take(first_rows[groups])
    )
    has_conflict = (
        np.bincount(groups, digest_differs.to_numpy(zero_copy_only=False))[groups] > 0
    )
    # If an anchor's spans already differ locally, one row is enough to signal that to other chunks.
    is_representative = np.where(
        has_conflict, first_rows[groups] == np.arange(len(chunk)), ~is_duplicate
    )
    return [*chunk.columns, has_conflict, is_representative]


def _flatten_spans(span_lists: pa.Array, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Flatten per-text span lists into batch-relative word offsets and window counts."""
    text_indices = np.repeat(
        np.arange(len(span_lists)), span_lists.value_lengths().fill_null(0).to_numpy()
    )
    starts, counts = (column.to_numpy() for column in span_lists.flatten().flatten())
    return words.offsets[text_indices] + starts, counts


def _remove_spans(batch: pa.RecordBatch, window: int) -> Columns:
    words = Words(batch["text"])
    span_starts, counts = _flatten_spans(batch["repeats"], words)
    order = np.argsort(span_starts)
    span_starts, max_stops = span_starts[order], np.maximum.accumulate(
        (span_starts + counts + window - 1)[order]
    )
    text_indices = words.text_of(span_starts)
    merge_offsets = run_offsets(
        text_indices, np.cumsum(span_starts > np.append(0, max_stops)[:-1])
    )
    text_indices = text_indices[merge_offsets[:-1]]
    starts = span_starts[merge_offsets[:-1]]
    stops = max_stops[merge_offsets[1:] - 1]

    # A span ends where the next word starts, or else at the newline appended to its text.
    newline_positions = words.text.offsets[1:] - 1
    byte_starts = words.starts[starts]
    byte_lengths = (
        np.minimum(
            np.append(words.starts, newline_positions[-1:])[stops],
            newline_positions[text_indices],
        )
        - byte_starts
    )
    remaining_bytes = np.delete(
        words.text.values,
        np.append(concat_ranges(byte_starts, byte_lengths), newline_positions),
    )
    span_offsets = np.searchsorted(text_indices, np.arange(len(batch) + 1))
    cleaned_lengths = (
        words.text.lengths - 1 - np.diff(lengths_to_offsets(byte_lengths)[span_offsets])
    )
    cleaned_texts = Ragged(
        remaining_bytes, lengths_to_offsets(cleaned_lengths)
    ).to_strings()
    return [
        batch["doc_id"],
        pc.if_else(batch["is_null"], None, cleaned_texts),
        words.counts,
        np.diff(lengths_to_offsets(stops - starts)[span_offsets]),
        build_struct_lists(
            span_offsets,
            start=starts - words.offsets[text_indices],
            length=stops - starts,
        ),
        batch["others"],
    ]
