"""Helpers for creating a Spark session and reading or temporarily overriding its configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These settings do not affect results. Microsecond timestamps give Parquet files the column
# statistics needed for data skipping on time filters; the legacy INT96 default has none.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

_STARTUP_SETTINGS = {
    # Capturing the Python call site of every column expression doubles query construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each stream runs in its own session, so isolation would start new Python workers and recompile all code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Loops and batches repeat their plans, and the default cache cannot hold one iteration's generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying library defaults for keys not set by `settings` or the cluster."""
    builder = SparkSession.builder.appName("tillwatch").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    defaults = dict(SESSION_DEFAULTS)
    if is_local_mode(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in get_unset_defaults(spark, defaults).items():
        spark.conf.set(key, value)
    return spark


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of `defaults` whose keys are not explicitly set on the session."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def temporary_settings(
    spark: SparkSession, overrides: Mapping[str, str]
) -> Iterator[None]:
    """Apply `overrides` within the block and restore the previous session configuration on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks can access the driver's local directories."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, preferring the AQE initial count if set."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_driver_heap_bytes(spark: SparkSession) -> int:
    """Return the driver JVM's maximum heap size in bytes. In local mode, tasks share this heap."""
    return spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
