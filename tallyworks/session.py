"""SparkSession setup for the CLI and streaming jobs."""

from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Beyond 2,000 partitions Spark reports average block sizes, which would hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A job runs dozens of queries, so cut per-query overhead: a stack trace per column, a full
    # plan description per stage for the disabled Spark UI, and recompiling generated code.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
}

# Use RocksDB because streams keep one state entry per invoice, too much for the JVM heap.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def get_session(app_name: str = "tallyworks") -> SparkSession:
    """Return the active session, or create one. Master and resources come from spark-submit."""
    active = SparkSession.getActiveSession()
    return (
        active
        or SparkSession.builder.appName(app_name).config(map=SPARK_CONF).getOrCreate()
    )


def create_stream_session(spark: SparkSession) -> SparkSession:
    """Create a session with the config of ``spark``, using streaming defaults for unset keys."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {**STREAM_DEFAULTS, **spark.conf.getAll}.items():
        # Application-level configs cannot be set per session, and already apply.
        with suppress(AnalysisException):
            if inherited_conf.get(key) != value:
                session.conf.set(key, value)
    return session
