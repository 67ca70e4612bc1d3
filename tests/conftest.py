from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tallyworks.session import SPARK_CONF
from tallyworks.sources.scratch import CHECKPOINT_SETTING
from tests.awkward_ledgers import generate_edge_case_ledgers
from tests.support import sample_dir, write_ledgers

TEST_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.ui.showConsoleProgress": "false",
    # Query planning and compilation dominate on tiny tables; these settings reduce that overhead.
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    ),
    "spark.buffer.pageSize": "1m",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    builder = SparkSession.builder.master("local[*]").config(
        map={**SPARK_CONF, **TEST_SPARK_CONF}
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to the smallest sample dataset."""
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write small ledgers with nulls, duplicates, ties and skewed keys, and return their path."""
    return write_ledgers(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_ledgers()
    )


@pytest.fixture
def configure(spark) -> Iterator:
    """Yield a function that overrides Spark configuration for the duration of one test."""
    original_conf = spark.conf.getAll
    overridden_keys = []

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            overridden_keys.append(key)
            spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        if key in original_conf:
            spark.conf.set(key, original_conf[key])
        else:
            spark.conf.unset(key)


@pytest.fixture
def like_a_cluster(configure) -> None:
    """Disable AQE partition coalescing and auto-broadcast joins so small tables behave like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
