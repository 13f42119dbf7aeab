"""Spark settings that make small corpora span batch and partition boundaries, as large ones do."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tillwatch.session import temporary_settings


@pytest.fixture
def in_small_batches(spark: SparkSession) -> Iterator[None]:
    """Use multiple shuffle partitions and small Arrow batches, and disable automatic broadcast joins."""
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "5",
    }
    with temporary_settings(spark, settings):
        yield
