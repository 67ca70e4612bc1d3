"""UTF-8 CSV I/O with headers that round-trips blanks, quotes, line breaks and exact amounts."""

import csv
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallyworks.schemas import MONEY, STRING

# RFC 4180 quoting, ISO dates, and null as an empty field.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_STRICT_READ_OPTIONS = {
    **_CSV_OPTIONS,
    # Without this option, the parser drops a NUL character next to a quote.
    "charToEscapeQuoteEscaping": '"',
    "mode": "FAILFAST",
    "enforceSchema": False,
    "enableDateTimeParsingFallback": False,
}

# Quoted line breaks make a file unsplittable, so files are kept small enough for one task each.
ROWS_PER_FILE = 1_000_000

_BYTE_ORDER_MARK = "\ufeff"


class Header(NamedTuple):
    """A CSV file's column names and whether it uses CRLF line endings."""

    columns: list[str]
    crlf: bool


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV files with headers, overwriting any previous export."""
    df.write.mode("overwrite").options(
        **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


def read_header(spark: SparkSession, path: str) -> Header:
    """Parse the header row of a CSV file at ``path``."""
    first_row = spark.read.text(path, lineSep="\n").first()
    line = first_row.value.removeprefix(_BYTE_ORDER_MARK) if first_row else ""
    return Header(next(csv.reader([line])), line.endswith("\r"))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    crlf: bool = False,
    splittable: bool = False,
) -> DataFrame:
    """Read a CSV file or directory, failing on a header mismatch or malformed value.

    If ``splittable``, each line is one record, so a large file can be split across tasks.
    """
    money_cols = [field.name for field in schema if field.dataType == MONEY]
    raw_schema = StructType(
        [StructField(f.name, STRING) if f.name in money_cols else f for f in schema]
    )
    reader = spark.read.schema(raw_schema).options(
        **_STRICT_READ_OPTIONS, multiLine=not splittable
    )
    raw_df = reader.csv(path, lineSep=None if crlf else "\n")
    return raw_df.withColumns({name: _parse_money_strict(name) for name in money_cols})


def _parse_money_strict(name: str) -> Column:
    """Parse a money column exactly. Spark's CSV parser would round 1.005 and read 1,50 as 150."""
    text = F.col(name)
    amount = text.try_cast(MONEY)
    is_valid = text.isNull() | (amount == text.try_cast("decimal(38,20)"))
    error_message = F.concat(
        F.lit(f"{name} holds a value that is not an amount in cents: "), text
    )
    return F.when(is_valid, amount).otherwise(F.raise_error(error_message))
