"""Record per-batch health metrics for streaming queries."""

from collections import deque
from collections.abc import Iterable, Mapping
from itertools import batched
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import QueryProgressEvent, StreamingQueryProgress

from tillwatch.functions.times import add_duration
from tillwatch.operators.clean import WATERMARK_OFFSET
from tillwatch.sources.lake import Lake
from tillwatch.sources.tables import append_table, read_table_or_empty

_REPORTS_PER_WRITE = 1_000

# The fields of Spark's progress report that are recorded.
_PROGRESS_SCHEMA = """
    runId string, batchId bigint, timestamp timestamp_ltz,
    durationMs struct<triggerExecution: bigint>,
    eventTime struct<watermark: timestamp_ltz>,
    observedMetrics struct<input: struct<rows: bigint>>,
    sources array<struct<numInputRows: bigint, inputRowsPerSecond: double, processedRowsPerSecond: double>>,
    stateOperators array<struct<
        operatorName: string, numRowsTotal: bigint, memoryUsedBytes: bigint, numRowsDroppedByWatermark: bigint>>
"""


def observe_input_rows(df: DataFrame) -> DataFrame:
    """Observe the input row count for a stream that reads its source twice, which Spark would double-count."""
    return df.observe("input", F.count("*").alias("rows"))


class HealthLog(StreamingQueryListener):
    """Logs batch metrics to a lake's health table. Inside a `with` block it listens for every progress report.

    There is one row per stream and batch, with its input, duration, state size and watermark (the
    one in effect during the batch, null until one is set). `lateRowsDropped` counts the late rows
    dropped by deduplication, including duplicates. Windows are partially aggregated in each task before
    the watermark is applied, so `lateUpdatesDropped` counts partial aggregates.

    Buffered reports are flushed on exit, so a failed run keeps the metrics of the batches before the failure.
    """

    def __init__(self, spark: SparkSession, lake: Lake) -> None:
        self._session = spark
        self._table = lake.table("gold", "stream_health")
        self._received: deque[StreamingQueryProgress] = deque()
        self._watched: dict[StreamingQuery, str] = {}
        self._last_recorded: dict[str, int] = {}

    def __enter__(self) -> Self:
        self._session.streams.addListener(self)
        return self

    def __exit__(self, *_: object) -> None:
        self._session.streams.removeListener(self)
        self._store()

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        """Buffer a batch's progress report until the next call to `record`."""
        self._received.append(event.progress)

    def onQueryStarted(self, event: object) -> None:
        """Ignore the event; only batch progress is recorded."""

    def onQueryTerminated(self, event: object) -> None:
        """Ignore the event; only batch progress is recorded."""

    def watch(self, name: str, query: StreamingQuery) -> None:
        """Register a query so that its batch metrics are recorded under `name`."""
        self._watched[query] = name

    def record(self, queries: Mapping[str, StreamingQuery]) -> DataFrame:
        """Register `queries`, write metrics for the batches run since the last call, and return the whole table."""
        for name, query in queries.items():
            self.watch(name, query)
        self._store()
        return read_table_or_empty(
            self._session, self._table.holding(_parse_batch_metrics(self._session, []))
        )

    def _store(self) -> None:
        # Listener events arrive asynchronously, so read the latest reports directly from the queries.
        reports = [
            progress for query in self._watched for progress in query.recentProgress
        ]
        reports += [self._received.popleft() for _ in range(len(self._received))]
        names_by_run_id = {query.runId: name for query, name in self._watched.items()}
        new_reports = []
        for report in sorted(reports, key=lambda report: report.batchId):
            run_id = str(report.runId)
            if (
                run_id in names_by_run_id
                and "addBatch" in report.durationMs
                and report.batchId > self._last_recorded.get(run_id, -1)
            ):
                self._last_recorded[run_id] = report.batchId
                new_reports.append(
                    f'{{"stream": "{names_by_run_id[run_id]}", "report": {report.json}}}'
                )
        for chunk in batched(new_reports, _REPORTS_PER_WRITE):
            append_table(_parse_batch_metrics(self._session, chunk), self._table)


def _parse_batch_metrics(spark: SparkSession, reports: Iterable[str]) -> DataFrame:
    parsed = F.from_json(
        F.lit(f"[{','.join(reports)}]"),
        f"array<struct<stream: string, report: struct<{_PROGRESS_SCHEMA}>>>",
    )
    watermark = F.col("eventTime.watermark")
    rows_read = _sum_array("sources.numInputRows")
    input_rows = F.coalesce("observedMetrics.input.rows", rows_read)
    rates = [
        (
            _sum_array(f"sources.{name}", "double")
            * input_rows
            / F.greatest(rows_read, F.lit(1))
        ).alias(name)
        for name in ("inputRowsPerSecond", "processedRowsPerSecond")
    ]
    dedup_operators = F.filter(
        "stateOperators", lambda operator: operator["operatorName"].startswith("dedupe")
    )
    late_rows = _sum_array(dedup_operators["numRowsDroppedByWatermark"])
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(parsed))
        .select("stream", "report.*")
        .select(
            F.col("stream").alias("streamName"),
            "runId",
            "batchId",
            F.col("timestamp").alias("batchTime"),
            input_rows.alias("inputRows"),
            *rates,
            F.col("durationMs.triggerExecution").alias("durationMillis"),
            F.when(
                F.unix_micros(watermark) > 0, add_duration(watermark, -WATERMARK_OFFSET)
            ).alias("watermark"),
            _sum_array("stateOperators.numRowsTotal").alias("stateRows"),
            _sum_array("stateOperators.memoryUsedBytes").alias("stateBytes"),
            late_rows.alias("lateRowsDropped"),
            (_sum_array("stateOperators.numRowsDroppedByWatermark") - late_rows).alias(
                "lateUpdatesDropped"
            ),
        )
    )


def _sum_array(array_col: Column | str, data_type: str = "bigint") -> Column:
    return F.aggregate(
        F.array_compact(array_col), F.lit(0).cast(data_type), lambda acc, x: acc + x
    )
