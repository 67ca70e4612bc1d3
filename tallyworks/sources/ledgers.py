"""Readers that load the six raw ledgers with their declared schemas.

A source is either a directory containing each ledger as ``<name>.parquet``, ``<name>.csv`` or a
Parquet directory ``<name>``, or ``catalog:<schema>`` for tables in the Spark catalog.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tallyworks import schemas
from tallyworks.errors import MissingInputError
from tallyworks.operators.frames import require_columns
from tallyworks.operators.ranking import with_file_order_row_number
from tallyworks.sources import csv_files, files
from tallyworks.sources.files import CATALOG_PREFIX

_SUFFIXES = (".parquet", ".csv", "")
_LINE_NUMBERED_METADATA = {"numbered_by_line": True}


def read_ledgers(
    spark: SparkSession, source: str, *names: str, splittable: bool = False
) -> dict[str, DataFrame]:
    """Read the named ledgers (all six by default), raising if a ledger or column is missing.

    Set ``splittable`` only if no CSV field contains a line break; it splits files across tasks.
    CSV invoices without ``source_seq`` are numbered from 1 by file name and line.
    """
    paths = {
        name: _find_ledger_path(spark, str(source), name)
        for name in names or schemas.LEDGERS
    }
    missing = [name for name, path in paths.items() if path is None]
    if missing:
        raise MissingInputError(
            f"Missing raw ledgers in {source}: {', '.join(missing)}."
        )
    return {
        name: _read_ledger_path(spark, path, name, splittable)
        for name, path in paths.items()
    }


def read_ledger(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read one ledger."""
    return read_ledgers(spark, source, name)[name]


def is_numbered_by_line(invoices: DataFrame) -> bool:
    """Return whether ``source_seq`` was generated on read, so it only orders rows within a load."""
    return invoices.schema["source_seq"].metadata == _LINE_NUMBERED_METADATA


def get_ledger_fingerprints(spark: SparkSession, source: str) -> dict[str, object]:
    """Return a fingerprint of each existing ledger's files for change detection."""
    paths = {
        name: _find_ledger_path(spark, str(source), name) for name in schemas.LEDGERS
    }
    return {
        name: _get_ledger_fingerprint(spark, path, name)
        for name, path in paths.items()
        if path
    }


def stream_ledger(
    spark: SparkSession, landing_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return a streaming DataFrame over the Parquet files in ``<landing_dir>/<name>``."""
    reader = spark.readStream.schema(schemas.LEDGERS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{landing_dir}/{name}")


def _find_ledger_path(spark: SparkSession, source: str, name: str) -> str | None:
    if source.startswith(CATALOG_PREFIX):
        table_ref = f"{source}.{name}"
        return (
            table_ref
            if spark.catalog.tableExists(table_ref.removeprefix(CATALOG_PREFIX))
            else None
        )
    candidates = (f"{source}/{name}{suffix}" for suffix in _SUFFIXES)
    return next((path for path in candidates if files.exists(spark, path)), None)


def _get_ledger_fingerprint(spark: SparkSession, path: str, name: str) -> object:
    if not path.startswith(CATALOG_PREFIX):
        return files.get_fingerprint(spark, path)
    file_names = "\n".join(sorted(_read_ledger_path(spark, path, name).inputFiles()))
    return hashlib.sha256(file_names.encode()).hexdigest()


def _read_ledger_path(
    spark: SparkSession, path: str, name: str, splittable: bool = False
) -> DataFrame:
    schema = schemas.LEDGERS[name]
    if path.startswith(CATALOG_PREFIX):
        return (
            spark.table(path.removeprefix(CATALOG_PREFIX))
            .select(schema.names)
            .to(schema)
        )
    if not path.endswith(".csv"):
        # Spark would read a missing column as null, silently corrupting the financial results.
        require_columns(spark.read.parquet(path), schema.names, path)
        return spark.read.schema(schema).parquet(path)

    header, crlf = csv_files.read_header(spark, path)
    if header == schema.names:
        return csv_files.read_csv(spark, path, schema, crlf, splittable)
    if ["source_seq", *header] == schema.names:
        df = csv_files.read_csv(
            spark, path, schemas.select_fields(schema, *header), crlf, splittable
        )
        return with_file_order_row_number(df, "source_seq").withMetadata(
            "source_seq", _LINE_NUMBERED_METADATA
        )
    raise ValueError(f"{path} has the header {header}; expected {schema.names}.")
