"""Tests that a replayed batch can be read in parallel regardless of how many tasks wrote it."""

from pyspark.sql import functions as F

from tests.support import collect_column
from tillwatch.session import temporary_settings
from tillwatch.streaming.replay import StreamReplay


def test_single_partition_batch_is_read_by_multiple_tasks(spark, lake):
    source_df = spark.range(300_000, numPartitions=1).select(
        F.sha2(F.col("id").cast("string"), 256).alias("body")
    )
    with temporary_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "4m"}
    ), StreamReplay(source_df, F.lit(0)) as replay:
        partition_ids_df = replay.play_into(
            replay.stream().select(F.spark_partition_id().alias("task")), lake.bronze
        )
    partition_sizes = collect_column(partition_ids_df.groupBy("task").count(), "count")
    assert sum(partition_sizes) == 300_000
    assert max(partition_sizes) < 150_000
