"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A result that several passes read is written there as Parquet. That cuts its lineage, outlives
any executor, lets each pass read only its own columns, and tells the planner its true size.

Such tables last until the application ends. A long session should therefore do each piece of
work, down to saving its result, inside a ``scratch_scope``.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyworks.concurrency import run_together
from tallyworks.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list | None] = ContextVar("made_in_scope", default=None)
_local_folder: Path | None = None


def set_local_scratch_root(folder: str | None) -> None:
    """Set the scratch root for local-mode sessions that have no checkpoint directory."""
    global _local_folder
    _local_folder = folder and Path(folder).resolve()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the local root only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if _local_folder and sc.master.partition("[")[0] == "local":
        return f"file://{_local_folder}"
    raise RuntimeError(
        f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
    )


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty scratch directory that is deleted when its scope or the application exits."""
    scratch_dir = f"{get_scratch_root(spark)}/tallyworks-{uuid.uuid4().hex}"
    fs, hadoop_path = files.resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    scoped_dirs = _scoped_folders.get()
    if scoped_dirs is None:
        fs.deleteOnExit(hadoop_path)
    else:
        scoped_dirs.append((fs, hadoop_path))
    return scratch_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in this scope on exit. Also usable as a decorator."""
    scoped_dirs: list = []
    token = _scoped_folders.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for fs, hadoop_path in scoped_dirs:
            fs.delete(hadoop_path, True)


def materialize(frame: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``frame`` to a scratch table and read it back, in the ``reader`` session if given."""
    spark = reader or frame.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames to scratch tables concurrently."""
    writes = (partial(materialize, df) for df in dfs)
    return run_together(dfs[0].sparkSession, *writes)
