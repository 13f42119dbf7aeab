"""Orchestrate the medallion pipeline: messages to Bronze, Silver and alerts, followed by the reports."""

import math
import time
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import timedelta
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch.operators.ingest import to_bronze
from tillwatch.plans.repairs import read_current_alerts, read_repaired_span
from tillwatch.plans.reporting import (
    extend_reports,
    get_last_reported_window,
    publish_reports,
)
from tillwatch.schemas import ARRIVAL_ORDER_COLUMNS
from tillwatch.settings import (
    WATERMARK_DELAY,
    DEFAULT_RULES,
    DEFAULT_VALIDATION,
    Rules,
    Validation,
)
from tillwatch.sources.lake import Lake
from tillwatch.sources.tables import read_table_stream
from tillwatch.streaming.health import HealthLog
from tillwatch.streaming.layers import (
    start_alerts,
    start_bronze,
    start_silver,
    start_silver_by_arrival,
)
from tillwatch.streaming.sinks import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    processing_time_trigger,
    await_and_stop,
    monitor_streams,
)

BATCH_INTERVAL = timedelta(seconds=10)
REPORT_INTERVAL = timedelta(minutes=5)


class Copies(Enum):
    """Strategy for deduplicating payments in Silver. Must not change during the lifetime of a lake."""

    FIRST_ARRIVAL = "first-arrival"
    """Keep the record that reached the broker first, and retain its id indefinitely."""

    ANY = "any"
    """Keep an arbitrary record from the first batch containing the id, and retain the id indefinitely."""

    BOUNDED = "bounded"
    """Keep an arbitrary record, and evict its id once the watermark has passed to bound the state size."""


@dataclass(frozen=True)
class Layers:
    """The Bronze, Silver and alert streams. They are decoupled by tables, so each can stop and resume independently.

    Unless `copies` sets a mode, Silver keeps a payment's first arrival where supported, else an arbitrary duplicate.
    """

    lake: Lake
    validation: Validation = DEFAULT_VALIDATION
    rules: Rules = DEFAULT_RULES
    delay: timedelta = WATERMARK_DELAY
    copies: Copies | None = None

    def catch_up(
        self, messages: DataFrame, health_log: HealthLog | None = None
    ) -> dict[str, StreamingQuery]:
        """Process the available backlog through each layer in order, and return the terminated queries by name."""
        queries = {}
        for name, start_query in self._starters(
            messages, AVAILABLE_NOW_TRIGGER
        ).items():
            queries[name] = start_query()
            if health_log is not None:
                health_log.watch(name, queries[name])
            await_and_stop(queries[name])
        return queries

    @contextmanager
    def following(
        self, messages: DataFrame, trigger: Trigger
    ) -> Iterator[dict[str, StreamingQuery]]:
        """Start all three streaming queries, yield them by name, and stop them on exit."""
        with ExitStack() as stack:
            queries = {}
            for name, start_query in self._starters(messages, trigger).items():
                queries[name] = start_query()
                stack.callback(queries[name].stop)
            yield queries

    def copies_for(self, messages: DataFrame) -> Copies:
        """Resolve the Silver deduplication mode for this source."""
        can_keep_first = self.lake.silver.is_plain_files and set(
            ARRIVAL_ORDER_COLUMNS
        ) <= set(messages.columns)
        if self.copies is Copies.FIRST_ARRIVAL and not can_keep_first:
            raise ValueError(
                f"keeping first arrivals needs tables of plain files and the columns {ARRIVAL_ORDER_COLUMNS}"
            )
        return self.copies or (Copies.FIRST_ARRIVAL if can_keep_first else Copies.ANY)

    def _starters(
        self, messages: DataFrame, trigger: Trigger
    ) -> dict[str, Callable[[], StreamingQuery]]:
        spark, lake = messages.sparkSession, self.lake
        dedup_mode = self.copies_for(messages)
        arrival_columns = (
            ARRIVAL_ORDER_COLUMNS if dedup_mode is Copies.FIRST_ARRIVAL else ()
        )

        def start_silver_query() -> StreamingQuery:
            bronze = read_table_stream(
                spark, lake.bronze.holding(to_bronze(messages, arrival_columns))
            )
            if arrival_columns:
                return start_silver_by_arrival(
                    bronze, lake, self.validation, self.delay, trigger
                )
            return start_silver(
                bronze,
                lake,
                self.validation,
                self.delay,
                dedup_mode is Copies.BOUNDED,
                trigger,
            )

        def start_alerts_query() -> StreamingQuery:
            return start_alerts(
                read_table_stream(spark, lake.silver),
                lake,
                self.rules,
                self.delay,
                trigger,
            )

        return {
            "bronze": lambda: start_bronze(messages, lake, arrival_columns, trigger),
            "silver": start_silver_query,
            "alerts": start_alerts_query,
        }


def run_pipeline(
    messages: DataFrame, streams: Layers, health_log: HealthLog | None = None
) -> dict[str, StreamingQuery]:
    """Process the backlog through all layers, then refresh the dashboard and the daily statistics."""
    queries = streams.catch_up(messages, health_log)
    refresh_reports(messages.sparkSession, streams.lake)
    return queries


def run_pipeline_continuously(
    messages: DataFrame,
    streams: Layers,
    batch_interval: timedelta = BATCH_INTERVAL,
    report_interval: timedelta = REPORT_INTERVAL,
    duration: timedelta | None = None,
) -> None:
    """Process the backlog, then run the streams for `duration` (indefinitely if None), raising if any fails.

    Reports are updated and stream health is recorded every `report_interval`.
    """
    spark, lake = messages.sparkSession, streams.lake
    with HealthLog(spark, lake) as health_log:
        run_pipeline(messages, streams, health_log)
        with streams.following(
            messages, processing_time_trigger(batch_interval)
        ) as queries:
            health_log.record(queries)
            deadline = (
                math.inf
                if duration is None
                else time.monotonic() + duration.total_seconds()
            )
            is_running = True
            while is_running and time.monotonic() < deadline:
                next_report_time = min(
                    deadline, time.monotonic() + report_interval.total_seconds()
                )
                is_running = monitor_streams(queries.values(), next_report_time)
                update_reports(spark, lake)
                health_log.record(queries)


def refresh_reports(spark: SparkSession, lake: Lake) -> None:
    """Rebuild the dashboard datasets and daily statistics from the lake's alerts, including repairs."""
    publish_reports(read_current_alerts(spark, lake), lake)


def update_reports(spark: SparkSession, lake: Lake) -> None:
    """Update the reports incrementally, or rebuild them if they are empty or not yet past the last repaired span."""
    last_reported = get_last_reported_window(spark, lake)
    repaired_span = read_repaired_span(spark, lake)
    if last_reported is None or (
        repaired_span is not None and last_reported < repaired_span.end
    ):
        refresh_reports(spark, lake)
    else:
        extend_reports(read_current_alerts(spark, lake), lake, last_reported)
