"""Start and await streaming queries, with exactly-once writes to tables."""

import time
from collections.abc import Callable, Collection, Mapping
from datetime import timedelta
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillwatch.functions.times import format_interval
from tillwatch.session import temporary_settings
from tillwatch.sources.tables import MAX_ROWS_PER_FILE, Checkpoint, Table, read_table
from tillwatch.streaming.tuning import get_stream_settings

Trigger = Mapping[str, object]

# Process all currently available data, then stop.
AVAILABLE_NOW_TRIGGER: Trigger = MappingProxyType({"availableNow": True})

_POLL_INTERVAL_SECONDS = 0.2


def processing_time_trigger(interval: timedelta) -> Trigger:
    """Return a trigger that keeps the query running and starts at most one micro-batch per `interval`."""
    return {"processingTime": format_interval(interval)}


def append_stream(
    stream_df: DataFrame, table: Table, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Append a stream to a table. On restart, the query resumes from the table's checkpoint."""
    writer = stream_df.writeStream.format(table.format).options(
        path=table.path, maxRecordsPerFile=MAX_ROWS_PER_FILE
    )
    if table.partition_by is not None:
        writer = writer.partitionBy(table.partition_by)
    return _start(
        stream_df.sparkSession, writer.outputMode("append"), table.checkpoint, trigger
    )


def publish_messages(
    messages: DataFrame,
    format: str,
    options: Mapping[str, str],
    checkpoint: Checkpoint,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Write a stream's `body` column to a Spark sink: a broker connector, or `text` for one message per line."""
    body = F.col("body")
    payload = {
        "text": body.cast("string").alias("value"),
        "kafka": body.alias("value"),
    }.get(format, body)
    writer = messages.select(payload).writeStream.format(format).options(**options)
    return _start(messages.sparkSession, writer, checkpoint, trigger)


def for_each_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint: Checkpoint,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    mode: str = "append",
) -> StreamingQuery:
    """Call `batch_handler` with each micro-batch and its ID. The last batch may be reprocessed after a failure."""
    return _start(
        stream_df.sparkSession,
        stream_df.writeStream.foreachBatch(batch_handler).outputMode(mode),
        checkpoint,
        trigger,
    )


def await_and_stop(
    query: StreamingQuery, timeout: timedelta | None = None
) -> StreamingQuery:
    """Wait until the query terminates or `timeout` elapses, then stop it. Raise if the query failed."""
    try:
        query.awaitTermination(None if timeout is None else timeout.total_seconds())
    finally:
        query.stop()
    return query


def monitor_streams(queries: Collection[StreamingQuery], deadline: float) -> bool:
    """Poll queries until `time.monotonic()` reaches `deadline`. Return False if any stops; raise if any fails."""
    while time.monotonic() < deadline:
        if any(query.awaitTermination(_POLL_INTERVAL_SECONDS) for query in queries):
            return False
    return True


def append_backlog(stream_df: DataFrame, table: Table) -> DataFrame:
    """Append the stream's entire backlog to the table and return the table's updated contents."""
    await_and_stop(append_stream(stream_df, table))
    return read_table(stream_df.sparkSession, table.holding(stream_df))


def _start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: Checkpoint | None,
    trigger: Trigger,
) -> StreamingQuery:
    if checkpoint is None:
        raise ValueError("a stream needs a checkpoint folder of its own")
    with temporary_settings(spark, get_stream_settings(spark, checkpoint)):
        return (
            writer.option("checkpointLocation", checkpoint.path)
            .trigger(**trigger)
            .start()
        )
