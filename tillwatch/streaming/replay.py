"""Replay stored rows as a stream in configurable batches to simulate a live run."""

from datetime import timedelta
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.times import floor_timestamp
from tillwatch.sources import files
from tillwatch.sources.scratch import create_scratch_directory
from tillwatch.sources.tables import Table, read_table, read_table_stream
from tillwatch.streaming.sinks import append_stream, processing_time_trigger

# Trigger for queries that read a replay: process each batch as soon as it is available.
IMMEDIATE_TRIGGER = processing_time_trigger(timedelta(0))

_COPY_OPTIONS = {
    # The staged copy is read only once, so dictionary encoding is not worth the cost.
    "parquet.enable.dictionary": "false",
    # Time-ordered input yields few files per batch, and files can only be split across tasks by row group.
    "parquet.block.size": str(2 * 2**20),
}


class StreamReplay:
    """Stage `rows` once and replay them as a stream, one batch at a time in ascending `batch_id` order.

    Each batch is a directory with any number of files, so batch size is unlimited. Exiting the
    context manager cleans up the staged copy.
    """

    def __init__(self, rows: DataFrame, batch_id: Column) -> None:
        self._spark = rows.sparkSession
        self._folder = create_scratch_directory(self._spark, "replay")
        self._waiting = f"{self._folder.path}/waiting"
        self._inbox = Table(f"{self._folder.path}/inbox", schema=rows.schema)
        writer = rows.withColumn("delivery", batch_id.cast("long")).write.partitionBy(
            "delivery"
        )
        writer.options(**_COPY_OPTIONS).parquet(self._waiting)
        files.create_directory(self._spark, self._inbox.path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.discard()

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over both published and future batches."""
        return read_table_stream(self._spark, self._inbox)

    def waiting(self) -> list[int]:
        """Return the IDs of pending non-empty batches in ascending order."""
        batch_ids = [
            name.partition("delivery=")[2]
            for name in files.list_directory(self._spark, self._waiting)
        ]
        return sorted(int(batch_id) for batch_id in batch_ids if batch_id)

    def deliver(self, batch_id: int) -> None:
        """Publish all rows of a batch to the stream at once. Do nothing if the batch is empty."""
        batch_dir = f"{self._waiting}/delivery={batch_id}"
        if files.exists(self._spark, batch_dir):
            files.publish_folder(
                self._spark, batch_dir, f"{self._inbox.path}/{batch_id}"
            )

    def play(self, *queries: StreamingQuery) -> None:
        """Replay all pending batches through the running queries, then stop the queries.

        Every query finishes a batch before the next is published. Pass upstream queries first.
        """
        try:
            for batch_id in self.waiting():
                self.deliver(batch_id)
                for query in queries:
                    query.processAllAvailable()
        finally:
            for query in queries:
                query.stop()

    def play_into(self, rows: DataFrame, table: Table) -> DataFrame:
        """Run the replay, append its derived stream `rows` to `table`, and return the table's contents."""
        self.play(append_stream(rows, table, IMMEDIATE_TRIGGER))
        return read_table(self._spark, table.holding(rows))


def bucket_by_interval(time_col: str, interval: timedelta) -> Column:
    """Assign one batch ID per epoch-aligned interval of `time_col`."""
    return F.unix_micros(floor_timestamp(time_col, interval))


def bucket_by_equal_width(rows: DataFrame, time_col: str, num_buckets: int) -> Column:
    """Split the range of `time_col` into equal-width buckets numbered from 0.

    A row on a boundary is assigned to the later bucket.
    """
    micros = F.unix_micros(time_col)
    start, end = (
        bound or 0 for bound in rows.agg(F.min(micros), F.max(micros)).first()
    )
    boundary_flags = [
        ((micros - start) * num_buckets >= (end - start) * i).cast("int")
        for i in range(1, num_buckets)
    ]
    return sum(boundary_flags, F.lit(0))
