"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

import json

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Spark writes this marker last, so a directory without it is incomplete.
SUCCESS_FILE = "_SUCCESS"

# A source with this prefix refers to a catalog schema instead of a directory.
CATALOG_PREFIX = "catalog:"

_TRUNCATION_ERRORS = ("org.apache.hadoop.fs.ChecksumException", "java.io.EOFException")


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether Spark finished writing ``folder``."""
    return exists(spark, f"{folder}/{SUCCESS_FILE}")


def require_distinct_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise if ``source`` and ``target`` resolve to one path, to avoid overwriting the input."""
    if not exists(spark, target) or str(source).startswith(CATALOG_PREFIX):
        return
    qualified_paths = {
        fs.makeQualified(hadoop_path).toString()
        for fs, hadoop_path in (
            resolve_hadoop_path(spark, source),
            resolve_hadoop_path(spark, target),
        )
    }
    if len(qualified_paths) == 1:
        raise ValueError(
            f"The output folder must differ from the input folder {source}."
        )


def get_fingerprint(spark: SparkSession, path: str) -> list[int]:
    """Return the size, file count and modification time of ``path`` for change detection."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    modified_at = fs.getFileStatus(hadoop_path).getModificationTime()
    return [summary.getLength(), summary.getFileCount(), modified_at]


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of entries directly in ``folder``, or ``[]`` if it is missing."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small JSON document."""
    write_text(spark, path, json.dumps(content, indent=2) + "\n")


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a small JSON document, or return ``None`` if it is missing, truncated or corrupt."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except ValueError:
        return None
    except Py4JJavaError as error:
        if error.java_exception.getClass().getName() in _TRUNCATION_ERRORS:
            return None
        raise
    finally:
        stream.close()
