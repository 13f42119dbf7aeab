"""Exactly-once micro-batch writes, and state persisted from one batch to the next."""

from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.times import to_micros
from tillwatch.sources import files
from tillwatch.sources.literals import create_empty_df
from tillwatch.sources.tables import (
    Table,
    overwrite_table,
    read_partitions,
    read_table,
    store,
)

_BATCH_ID_COLUMN = "batchId"
_COMPLETION_MARKER = "_complete.json"
# One slot is being written, one is read by the running batch, and one lets a slow reader finish.
_NUM_STATE_SLOTS = 3


def append_batch_once(rows: DataFrame, table: Table, batch_id: int) -> DataFrame:
    """Write a batch to its own partition of a plain-file table, unless it is empty, and return the stored rows.

    A partition is complete when its file count matches its completion marker, and is then never rewritten,
    so a replayed batch produces no duplicates in the table or downstream. An interrupted move, which can
    happen on an object store, is resumed; if files are missing, the batch is rewritten.
    """
    if not table.is_plain_files:
        raise ValueError(
            f"batches cannot be kept as folders in a table of format {table.format}"
        )
    spark = rows.sparkSession
    batch_table = Table(
        f"{table.path}/{_BATCH_ID_COLUMN}={batch_id}", table.format, rows.schema
    )
    staging_table = replace(batch_table, path=f"{table.path}/_staged")
    if not files.exists(spark, batch_table.path):
        if store(rows, staging_table).isEmpty():
            return create_empty_df(spark, rows.schema)
        _mark_complete(spark, staging_table)
        files.publish_folder(spark, staging_table.path, batch_table.path)
        return read_table(spark, batch_table)

    files.resume_publish(spark, staging_table.path, batch_table.path)
    if files.read_metadata(
        spark, f"{batch_table.path}/{_COMPLETION_MARKER}"
    ) == _get_directory_stats(spark, batch_table):
        # Force evaluation, since streaming state only advances when the batch is computed.
        rows.write.format("noop").mode("overwrite").save()
    else:
        overwrite_table(rows, batch_table)
        _mark_complete(spark, batch_table)
    return read_table(spark, batch_table)


def list_batch_ids(spark: SparkSession, table: Table) -> list[int]:
    """Return the sorted IDs of the batches written by `append_batch_once`."""
    names = files.list_directory(spark, table.path)
    return sorted(
        int(name.partition("=")[2])
        for name in names
        if name.startswith(f"{_BATCH_ID_COLUMN}=")
    )


def read_batches(
    spark: SparkSession, table: Table, first: int = 0, last: float = float("inf")
) -> DataFrame:
    """Read batches `first` to `last` inclusive, without listing the files of other batches."""
    batch_ids = [
        batch_id
        for batch_id in list_batch_ids(spark, table)
        if first <= batch_id <= last
    ]
    return read_partitions(
        spark, replace(table, partition_by=_BATCH_ID_COLUMN), batch_ids
    )


@dataclass(frozen=True)
class BatchStateStore:
    """Persists state between micro-batches: the maximum event time so far and an optional small table.

    Batches rotate through a few directory slots under the table's path, so old state does not accumulate and
    a batch replayed after a failure sees the same state as its first attempt. Every batch must call `leave`.
    """

    table: Table

    def leave(
        self,
        spark: SparkSession,
        batch_id: int,
        max_event_time: int | None = None,
        rows: DataFrame | None = None,
    ) -> None:
        """Save a batch's maximum event time in microseconds, if any, and the state rows for the next batch."""
        if self._note(spark, batch_id).get("batch") == batch_id:
            return
        if rows is not None:
            overwrite_table(rows, self._rows_of(batch_id))
        event_times = {
            max_event_time,
            self._note(spark, batch_id - 1).get("newest"),
        } - {None}
        metadata = {"batch": batch_id, "newest": max(event_times, default=None)}
        files.write_metadata(spark, f"{self._rows_of(batch_id).path}.json", metadata)

    def rows(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Return the state rows saved by a batch, or an empty DataFrame if `batch_id` is negative."""
        return (
            read_table(spark, self._rows_of(batch_id))
            if batch_id >= 0
            else create_empty_df(spark, self.table.schema)
        )

    def newest(self, spark: SparkSession, batch_id: int) -> int | None:
        """Return the maximum event time up to and including a batch, in microseconds."""
        return self._note(spark, batch_id).get("newest")

    def last_batch(self, spark: SparkSession) -> int:
        """Return the ID of the latest completed batch, or -1 if there is none."""
        return max(
            self._note(spark, slot).get("batch", -1) for slot in range(_NUM_STATE_SLOTS)
        )

    def _rows_of(self, batch_id: int) -> Table:
        return replace(
            self.table, path=f"{self.table.path}/{batch_id % _NUM_STATE_SLOTS}"
        )

    def _note(self, spark: SparkSession, batch_id: int) -> dict:
        return files.read_metadata(spark, f"{self._rows_of(batch_id).path}.json") or {}


def is_at_or_before_watermark(
    time_col: Column | str, max_event_time: int | None, delay: timedelta
) -> Column:
    """Check whether `time_col` is at or before the watermark, truncating `max_event_time` to milliseconds like Spark."""
    return (
        F.lit(False)
        if max_event_time is None
        else F.unix_micros(time_col)
        <= max_event_time - max_event_time % 1000 - to_micros(delay)
    )


def get_max_time_micros(rows: DataFrame, time_col: str = "eventTime") -> int | None:
    """Return the maximum value of `time_col` in epoch microseconds."""
    return rows.agg(F.unix_micros(F.max(time_col))).first()[0]


def _get_directory_stats(spark: SparkSession, batch_table: Table) -> dict:
    return {
        "files": sum(
            not name.startswith(("_", "."))
            for name in files.list_directory(spark, batch_table.path)
        )
    }


def _mark_complete(spark: SparkSession, batch_table: Table) -> None:
    files.write_metadata(
        spark,
        f"{batch_table.path}/{_COMPLETION_MARKER}",
        _get_directory_stats(spark, batch_table),
    )
