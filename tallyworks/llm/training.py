"""Size-bounded sampling of labelled documents for classifier training."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.texts import doc_id, select_id_and_text
from tallyworks.sources.scratch import materialize, scratch_scope

MAX_ROWS = 10_000
MAX_BYTES = 64 << 20


def is_held_out() -> Column:
    """Return whether a row is in the third of ids held out for evaluation.

    Rows with a null id are never held out.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int = MAX_ROWS,
    max_bytes: int = MAX_BYTES,
) -> pa.Table:
    """Sample full texts with a boolean ``label``, up to ``max_rows`` and ``max_bytes`` in total.

    Documents are sampled in order of their id hash, so the result is deterministic. Null labels
    and null ids are excluded. Multiple labels for an id are resolved by majority vote, with ties
    counting as 1. If an id has several texts, the first in byte order is used.
    """
    ids = docs.select(doc_id())
    sort_key = F.xxhash64("doc_id")
    majority_labels = labels.groupBy(doc_id()).agg(
        (F.avg(F.col(label_col).cast("int")) >= 0.5).alias("label")
    )
    sampled_labels = (
        majority_labels.dropna()
        .join(ids.distinct(), "doc_id")
        .orderBy(sort_key)
        .limit(max_rows)
    )
    texts = select_id_and_text(docs).join(F.broadcast(sampled_labels), "doc_id")
    with scratch_scope():
        sample = materialize(
            texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
        )
        remaining_bytes, skipped_ids = max_bytes, []
        for _, sample_id, n_bytes in sorted(
            sample.select(sort_key, "doc_id", F.octet_length("text")).collect()
        ):
            if n_bytes <= remaining_bytes:
                remaining_bytes -= n_bytes
            else:
                skipped_ids.append(sample_id)
        return (
            sample.filter(~F.col("doc_id").isin(skipped_ids))
            .toArrow()
            .sort_by("doc_id")
        )
