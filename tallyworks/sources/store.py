"""Directory-backed storage for the tables and JSON reports passed between jobs."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks import schemas
from tallyworks.concurrency import run_together
from tallyworks.errors import MissingInputError
from tallyworks.sources import csv_files, files


class TableStore:
    """Stores Parquet tables, one per subdirectory. Writes overwrite the existing table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the table exists and was fully written."""
        return files.is_complete(self.spark, self.path(name))

    def names(self) -> list[str]:
        """List the fully written Parquet tables, raising if there are none."""
        entries = files.list_names(self.spark, self.folder)
        names = [name for name in entries if "." not in name and self.has(name)]
        if not names:
            raise MissingInputError(f"There are no saved tables in {self.folder}.")
        return names

    def require(self, *names: str) -> None:
        """Fail naming every one of these tables that is absent or half-written."""
        missing = [name for name in names if not self.has(name)]
        if missing:
            raise MissingInputError(
                f"Missing saved tables in {self.folder}: {', '.join(missing)}. "
                "Run the job that writes them first."
            )

    def read(self, name: str) -> DataFrame:
        """Read a table, with its declared schema if it has one."""
        self.require(name)
        return self._load(
            name, schemas.SAVED_TABLES.get(name) or self._stored_schema(name)
        )

    def read_available(self, name: str) -> DataFrame:
        """Read only the declared columns that are present in the table's files."""
        self.require(name)
        schema = schemas.SAVED_TABLES[name]
        stored_cols = self._stored_schema(name).names
        return self._load(
            name, StructType([field for field in schema if field.name in stored_cols])
        )

    __getitem__ = read_available

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and read it back, so that downstream steps do not recompute it."""
        self._save(name, df)
        return self._load(name, df.schema)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently."""
        writes = (partial(self.write, name, df) for name, df in tables.items())
        return dict(zip(tables, run_together(self.spark, *writes)))

    def write_report(self, name: str, report: DataFrame) -> DataFrame:
        """Write a single-row report to ``<name>.json`` as a JSON object and read it back."""
        json_options = {"ignoreNullFields": "false", "pretty": "true"}
        rows = report.select(F.to_json(F.struct("*"), json_options)).take(2)
        if len(rows) != 1:
            raise ValueError(f"The report {name} must have exactly one row.")
        path = self.path(f"{name}.json")
        files.write_text(self.spark, path, rows[0][0] + "\n")
        return self.spark.read.json(
            path, report.schema, multiLine=True, mode="FAILFAST"
        )

    def read_report(self, name: str) -> dict | None:
        """A saved report, or ``None`` if it is absent or half-written."""
        return files.read_json(self.spark, self.path(f"{name}.json"))

    def _save(self, name: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.path(name))

    def _load(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    def _stored_schema(self, name: str) -> StructType:
        return self.spark.read.parquet(self.path(name)).schema


class CsvStore(TableStore):
    """Stores CSV tables with headers in ``<name>.csv`` subdirectories, for use with other tools."""

    def has(self, name: str) -> bool:
        return super().has(f"{name}.csv")

    def _save(self, name: str, df: DataFrame) -> None:
        csv_files.write_csv(df, self.path(f"{name}.csv"))

    def _load(self, name: str, schema: StructType) -> DataFrame:
        return csv_files.read_csv(self.spark, self.path(f"{name}.csv"), schema)

    def _stored_schema(self, name: str) -> StructType:
        header = csv_files.read_header(self.spark, self.path(f"{name}.csv"))
        return schemas.table(**dict.fromkeys(header.columns, schemas.STRING))
