"""Column profiling for verifying load completeness."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tallyworks.functions.money import money
from tallyworks.functions.numbers import count_or_zero
from tallyworks.operators.frames import stack
from tallyworks.schemas import DATE, MONEY, STRING

_PROFILE_KEYS = ["ledger", "column_name"]


def profile_ledgers(ledgers: Mapping[str, DataFrame]) -> DataFrame:
    """Compute counts and control totals for every column of every ledger.

    Columns of the same data type are unpivoted and aggregated together. All metrics are derived
    from the resulting value counts.
    """
    dfs_by_type = defaultdict(list)
    for ledger, df in ledgers.items():
        for data_type in dict.fromkeys(field.dataType for field in df.schema):
            column_names = [
                field.name for field in df.schema if field.dataType == data_type
            ]
            values_df = df.unpivot([], column_names, "column_name", "value")
            dfs_by_type[data_type].append(values_df.withColumn("ledger", F.lit(ledger)))
    profiles_df = stack(
        _profile_values(stack(dfs), data_type) for data_type, dfs in dfs_by_type.items()
    )

    # Left join from the full column list so that empty ledgers still get a row per column.
    qualified_names = [
        f"{ledger}.{name}" for ledger, df in ledgers.items() for name in df.columns
    ]
    columns_df = profiles_df.sparkSession.tvf.explode(F.lit(qualified_names)).select(
        F.substring_index("col", ".", 1).alias("ledger"),
        F.substring_index("col", ".", -1).alias("column_name"),
    )
    counts = {
        name: count_or_zero(name)
        for name in ("row_count", "null_count", "distinct_count")
    }
    return columns_df.join(profiles_df, _PROFILE_KEYS, "left").withColumns(counts)


def _profile_values(values_df: DataFrame, data_type: DataType) -> DataFrame:
    def value_if_type(expected_type: DataType) -> Column:
        return (
            F.col("value")
            if data_type == expected_type
            else F.lit(None).cast(expected_type)
        )

    frequency = F.col("count")
    value_counts_df = values_df.groupBy(*_PROFILE_KEYS, "value").count()
    return value_counts_df.groupBy(*_PROFILE_KEYS).agg(
        F.sum(frequency).alias("row_count"),
        F.sum(F.when(F.isnull("value"), frequency)).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.sum(F.length(value_if_type(STRING)) * frequency).alias("text_length"),
        money(F.sum(value_if_type(MONEY) * frequency)).alias("amount_total"),
        F.min(value_if_type(DATE)).alias("first_date"),
        F.max(value_if_type(DATE)).alias("last_date"),
    )
