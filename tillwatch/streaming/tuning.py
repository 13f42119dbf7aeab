"""Startup settings for streaming queries. A checkpoint's state store provider and partition count cannot change."""

import math

from pyspark.sql import SparkSession

from tillwatch.session import get_driver_heap_bytes, is_local_mode, get_unset_defaults
from tillwatch.sources import files
from tillwatch.sources.tables import Checkpoint

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Merge session windows within each partition before the shuffle to reduce skew from high-volume users.
_LOCAL_SESSION_MERGE_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}

# Unbounded state, such as every ID ever seen, outgrows the heap, so store it in RocksDB on executor disks.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A plain rename is atomic on a mounted file system. The default manager spawns subprocesses for each rename.
_FILESYSTEM_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
}

_HEAP_PER_INPUT_BYTE = 10
_INPUT_BYTES_PER_PARTITION = 32 * 2**20


def get_stream_settings(spark: SparkSession, checkpoint: Checkpoint) -> dict[str, str]:
    """Return Spark settings tuned for the checkpoint's file system and the input size, if known.

    Explicit session settings take precedence, except that small inputs get fewer shuffle partitions:
    stateful queries cannot coalesce partitions as batch queries do, and commit each one in every micro-batch.
    """
    input_bytes = checkpoint.input_bytes
    defaults = dict(_LOCAL_SESSION_MERGE_SETTINGS)
    if (
        input_bytes is None
        or not is_local_mode(spark)
        or input_bytes * _HEAP_PER_INPUT_BYTE > get_driver_heap_bytes(spark)
    ):
        defaults |= _ROCKSDB_STATE_SETTINGS
    if files.get_filesystem_scheme(spark, checkpoint.path) == "file":
        defaults |= _FILESYSTEM_CHECKPOINT_SETTINGS
    settings = get_unset_defaults(spark, defaults)
    if input_bytes is not None:
        target_partitions = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(input_bytes / _INPUT_BYTES_PER_PARTITION),
        )
        settings[_SHUFFLE_PARTITIONS_KEY] = str(
            min(target_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)))
        )
    return settings
