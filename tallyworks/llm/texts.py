"""Column helpers for document tables, and utilities for processing text in bounded batches."""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.llm.arrays import lengths_to_offsets, run_offsets

# Word separators, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

# Bytes of text a task converts to arrays at once. A longer document gets its own batch.
BATCH_BYTES = 1 << 20

# Composite row key: the text hash distinguishes rows that share an id.
ROW_KEY_COLUMNS = ["doc_id", "text_hash"]

Columns = Sequence[np.ndarray | pa.Array]


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the text column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def text_hash() -> Column:
    return F.xxhash64("text").alias("text_hash")


def quoted_col(name: str) -> Column:
    """Reference a column by name, even if the name contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def with_row_key(docs: DataFrame) -> DataFrame:
    """Pair each full ``row`` with its ``key``, which is a struct so that null ids match in joins."""
    return docs.select(
        F.struct(doc_id(), text_hash()).alias("key"), F.struct("*").alias("row")
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(doc_id(), text())


def split_words(value: Column) -> Column:
    return F.array_remove(F.split(value, f"[{WHITESPACE_CHARS}]+"), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda uses it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence[str]], *column_names: str
) -> DataFrame:
    """Build a small string DataFrame from one plan literal, so no Python worker is needed."""
    rows_literal = F.from_json(F.lit(json.dumps(list(rows))), "array<array<string>>")
    exploded = spark.range(1, numPartitions=1).select(
        F.explode(rows_literal).alias("cells")
    )
    return exploded.select(
        [F.col("cells")[index].alias(name) for index, name in enumerate(column_names)]
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into even slices of up to roughly ``size`` bytes of ``column``."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + 1
        )
        n_slices = -(-offsets[-1] // size)
        boundaries = run_offsets(offsets[:-1] * n_slices // max(offsets[-1], 1))
        yield from (
            batch[start:stop] for start, stop in zip(boundaries[:-1], boundaries[1:])
        )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach ``min_rows``. The last may be smaller."""
    buffer, n_rows = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= min_rows:
            chunk = pa.concat_batches(buffer)
            buffer = []
            n_rows = 0
            yield chunk
    if buffer:
        yield pa.concat_batches(buffer)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain columns, casting them to ``schema``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema.toNullable())

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), names=arrow_schema.names).cast(
                arrow_schema
            )

    return df.mapInArrow(process_partition, schema.toNullable())


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: StructType | str,
    column: str = "text",
    size: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches of ``df`` containing about ``size`` bytes of ``column``."""
    return map_partitions(
        df, lambda batches: map(func, split_batches(batches, column, size)), schema
    )
