"""DataFrame reshaping and join helpers that are robust to key skew."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.errors import IntegrityError

_ROUTE = "_route"
_SALT = "_salt"

# A key is hot if its row count exceeds the average partition size divided by this number.
_PARTS_PER_PARTITION = 8

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
_SIEVE_WORDS = 1 << 19


class BloomSplit(NamedTuple):
    """Rows split by a Bloom filter into possible matches and definite non-matches."""

    candidates: DataFrame
    rest: DataFrame


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimiser knows to be empty."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(null_columns).limit(0)


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def side_by_side(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row summaries into one row."""
    unioned = stack(summaries)
    return unioned.agg(
        *[F.first(name, ignorenulls=True).alias(name) for name in unioned.columns]
    )


def aggregate_to_rows(
    df: DataFrame, row_aggregates: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Return one row per mapping of aggregates, computed in a single pass over ``df``."""
    row_structs = F.array(*[F.struct(*alias_columns(row)) for row in row_aggregates])
    return df.agg(row_structs.alias("_rows")).select(F.inline("_rows"))


def with_global_aggregates(summary: DataFrame, **aggregates: Column) -> DataFrame:
    """Add global aggregates to every row of ``summary``, which should have only a few rows."""
    aggregated = summary.agg(
        F.collect_list(F.struct("*")).alias("_rows"), *alias_columns(aggregates)
    )
    return aggregated.select(F.inline(F.sort_array("_rows")), *aggregates)


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition rows evenly across the cluster before expensive per-row work.

    Spark sizes tasks by bytes, and would otherwise run a few megabytes of such rows on one core.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a materialized table to the core count if it has fewer input files than cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if len(df.inputFiles()) >= num_cores else df.repartition(num_cores)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, **aggregates: Column
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order_by`` plus per-key ``aggregates``.

    Partial aggregation means that a heavily duplicated key sends only one row per task
    into the shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        F.min_by(F.struct(*value_columns), order_by).alias("_first"),
        *alias_columns(aggregates),
    )
    columns = [name if name in keys else f"_first.{name}" for name in df.columns]
    return deduplicated.select(*columns, *aggregates)


def skew_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a lookup table with one row per key.

    Spark broadcasts the lookup if it is small enough. Otherwise adaptive query execution (AQE)
    splits a skewed partition across tasks, unless an adjacent aggregation or join shares the
    partitioning. Joining on the keys and their hash gives this join its own partitioning, so
    AQE is always free to split it.
    """
    key_hash = F.hash(*keys)
    joined = df.withColumn(_ROUTE, key_hash).join(
        lookup.withColumn(_ROUTE, key_hash), [*keys, _ROUTE], how
    )
    lookup_columns = [
        name for name in joined.columns if name not in (*df.columns, _ROUTE)
    ]
    return joined.select(*df.columns, *lookup_columns)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Run ``skew_join`` with salted keys to balance tasks without relying on AQE.

    Hot keys are detected from the exact ``count`` of rows per key; pass precomputed ``key_counts``
    to skip an aggregation. Rows with a hot or null key are salted by a hash of the whole row, and
    only the lookup rows of hot keys are replicated. There are at most eight hot keys per
    partition, so the list of them is safe to broadcast.
    """
    key_counts = df.groupBy(key).count() if key_counts is None else key_counts
    num_buckets = _PARTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key_share = F.col("count") / key_counts.agg(F.sum("count")).scalar()
    salts_per_key = key_counts.select(
        key, F.least(F.ceil(key_share * num_buckets), "count").alias(_SALT)
    )
    hot_keys = F.broadcast(salts_per_key.filter(F.col(_SALT) > 1))

    num_salts = F.coalesce(_SALT, F.lit(1))
    salt = F.pmod(
        F.hash(*df.columns), F.when(F.isnull(key), num_buckets).otherwise(num_salts)
    )
    salted = df.join(hot_keys, key, "left").select(*df.columns, salt.alias(_SALT))
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    replicated_lookup = lookup.join(hot_keys, key, "left").withColumn(_SALT, all_salts)
    return skew_join(salted, replicated_lookup, [key, _SALT], how).drop(_SALT)


def split_by_bloom_filter(df: DataFrame, keys_df: DataFrame, key: str) -> BloomSplit:
    """Split a large table without shuffling it, so only the candidates need joining to ``keys_df``.

    Each key sets one bit in a bounded-size Bloom filter, which is safe to broadcast. The
    candidates are all rows with a matching key, including null, plus any false positives. Each
    output reads both ``df`` and ``keys_df``, so both should be materialized.
    """
    key_hash = F.xxhash64(key)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_SIEVE_WORDS)).alias("_word")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_filter = keys_df.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_bits"))
    joined = df.select("*", word_index).join(F.broadcast(bloom_filter), "_word", "left")
    is_set = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    return BloomSplit(
        *(
            joined.filter(condition).drop("_word", "_bits")
            for condition in (is_set, ~is_set)
        )
    )


def prune_lookup(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Filter a large lookup table to the keys present in ``df``.

    When ``df`` is small, Spark broadcasts its keys, so the lookup is scanned but not shuffled.
    """
    return lookup.join(df.select(key).distinct(), key, "left_semi")


def require_unique(df: DataFrame, keys: Sequence[str], table_name: str) -> None:
    """Raise ``IntegrityError`` with an example key if ``df`` has duplicate keys."""
    duplicates = df.groupBy(*keys).count().filter(F.col("count") > 1)
    example = duplicates.agg(F.min(F.struct(*keys))).first()[0]
    if example is not None:
        raise IntegrityError(
            f"{table_name} repeats a key that must be unique: {example.asDict()}."
        )


def require_columns(df: DataFrame, names: Iterable[str], table_name: str) -> None:
    """Raise ``IntegrityError`` listing any required columns missing from ``df``."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise IntegrityError(
            f"{table_name} lacks required columns: {', '.join(missing)}."
        )


def checked_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], one_to_one: bool = False
) -> DataFrame:
    """Left join after validating key uniqueness, to prevent row fan-out.

    The join keys must be unique in ``lookup``, and also in ``df`` if ``one_to_one`` is set.
    """
    require_unique(lookup, keys, "The right side of the join")
    if one_to_one:
        require_unique(df, keys, "The left side of the join")
    return skew_join(df, lookup, keys, "left")
