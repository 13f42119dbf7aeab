"""Repair jobs, and views of the current payments and alerts that combine streaming output with all repairs."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date, timedelta
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.times import timestamp_literal, to_micros
from tillwatch.operators.clean import WATERMARK_OFFSET
from tillwatch.operators.corrections import find_dropped_payments, find_overlapping_ids
from tillwatch.operators.detect import (
    detect_anomalies,
    flag_anomalies,
    compute_user_window_profile,
)
from tillwatch.operators.reports import with_event_date
from tillwatch.plans import maintenance
from tillwatch.settings import (
    WATERMARK_DELAY,
    DEFAULT_RULES,
    DEFAULT_VALIDATION,
    Rules,
    Validation,
)
from tillwatch.sources import files
from tillwatch.sources.lake import Lake
from tillwatch.sources.scratch import cached, materialize, release, releasing
from tillwatch.sources.tables import (
    append_table,
    read_table,
    read_table_or_empty,
    upsert,
)
from tillwatch.streaming.batches import get_max_time_micros


@dataclass(frozen=True)
class RepairedSpan:
    """The time range covered by the last repair, as window boundaries in microseconds, and the rules it applied.

    At repair time, windows before `settled` had closed and windows from `end` onward had no payments yet.
    """

    settled: int
    end: int
    rules: Rules


class SilverSnapshot:
    """A snapshot of the Silver stream's `rows`, plus the few `superseded` ids that are also in the recovered table.

    Recovery only adds ids missing from the snapshot, so consecutive repair jobs can share one instead of each
    scanning Silver for overlapping ids and the latest event time. Exiting the `with` block releases it.
    """

    def __init__(self, spark: SparkSession, lake: Lake) -> None:
        self.rows = read_table_or_empty(spark, lake.silver)
        overlapping_ids = find_overlapping_ids(
            self.rows, read_table_or_empty(spark, lake.recovered)
        )
        self.superseded = (
            materialize(overlapping_ids)
            if files.exists(spark, lake.recovered.path)
            else overlapping_ids
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        release(self.superseded)

    @cached_property
    def newest(self) -> Row:
        """The maximum event time in microseconds over all rows (`streamed`) and non-superseded rows (`current`)."""
        flagged = self.rows.join(
            self.superseded.withColumn("isSuperseded", F.lit(True)),
            "transactionId",
            "left",
        )
        event_micros = F.unix_micros("eventTime")
        current_micros = F.when(F.isnull("isSuperseded"), event_micros)
        return flagged.agg(
            F.max(event_micros).alias("streamed"),
            F.max(current_micros).alias("current"),
        ).first()


def read_current_payments(
    spark: SparkSession, lake: Lake, silver: SilverSnapshot | None = None
) -> DataFrame:
    """Union Silver with the recovered payments. A recovered row takes precedence over a later streamed duplicate.

    A `silver` snapshot holds the ids of these rare duplicates in a scratch table. Without one, every read
    joins Silver to all recovered payments, which shuffles Silver once they are too large to broadcast.
    """
    streamed = (
        read_table_or_empty(spark, lake.silver) if silver is None else silver.rows
    )
    if not files.exists(spark, lake.recovered.path):
        return streamed
    recovered = read_table(spark, lake.recovered)
    superseded = recovered if silver is None else silver.superseded
    return streamed.join(superseded, "transactionId", "left_anti").unionByName(
        recovered
    )


def read_current_alerts(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return repaired alerts for the last repaired span and streamed alerts after it, without duplicates.

    The few windows that were open during the repair are recomputed from the current payments, because
    they may have received more payments since and the stream does not see their recovered ones.
    """
    streamed = read_table_or_empty(spark, lake.alerts)
    span = read_repaired_span(spark, lake)
    if span is None:
        return streamed
    closed_before = timestamp_literal(span.settled)
    span_end = timestamp_literal(span.end)
    window_start = F.col("windowStart")
    event_time = F.col("eventTime")
    repaired = (
        read_table_or_empty(spark, lake.alerts_by_date)
        .filter(window_start < closed_before)
        .drop("eventDate")
    )
    recomputed = detect_anomalies(
        read_current_payments(spark, lake).filter(
            (event_time >= closed_before) & (event_time < span_end)
        ),
        span.rules,
    )
    return repaired.unionByName(recomputed).unionByName(
        streamed.filter(window_start >= span_end)
    )


def read_repaired_span(spark: SparkSession, lake: Lake) -> RepairedSpan | None:
    """Return the span covered by the last repair, or None if no repair has been recorded."""
    metadata = files.read_latest_metadata(spark, lake.repair_log)
    if metadata is None:
        return None
    return RepairedSpan(
        metadata["settled"],
        metadata["end"],
        Rules(timedelta(microseconds=metadata["window"]), **metadata["limits"]),
    )


@dataclass(frozen=True)
class RepairJobs:
    """Maintenance jobs for a lake whose streams use a watermark of `delay`. Jobs can be rerun in any order.

    Each job uses the given `silver` snapshot, or takes its own if needed.
    """

    lake: Lake
    validation: Validation = DEFAULT_VALIDATION
    rules: Rules = DEFAULT_RULES
    delay: timedelta = WATERMARK_DELAY

    def recover(
        self, spark: SparkSession, silver: SilverSnapshot | None = None
    ) -> DataFrame:
        """Recover Bronze payments missing from Silver, correct the affected alerts, and return the alert changes.

        Alerts are written first so that a retry after a partial failure finds the same missing payments.
        """
        with releasing() as retain:
            bronze, silver = read_table(
                spark, self.lake.bronze
            ), silver or SilverSnapshot(spark, self.lake)
            closed_before = self._settled(silver)
            payments = read_current_payments(spark, self.lake, silver)
            self._catch_up(payments, read_repaired_span(spark, self.lake))
            missing_payments = materialize(
                find_dropped_payments(bronze, payments, self.validation)
            )
            changes = maintenance.correct_alerts_for_missing(
                missing_payments, payments, self.lake, self.rules
            )
            self._record(
                closed_before,
                silver,
                read_table_or_empty(spark, self.lake.recovered).unionByName(
                    missing_payments
                ),
            )
            if not missing_payments.isEmpty():
                append_table(missing_payments, self.lake.recovered)
            return retain(changes)

    def backfill(
        self, spark: SparkSession, silver: SilverSnapshot | None = None
    ) -> None:
        """Recompute all alerts from the current payments, including open windows, e.g. after a rule change."""
        with releasing():
            silver = silver or SilverSnapshot(spark, self.lake)
            closed_before = self._settled(silver)
            payments = read_current_payments(spark, self.lake, silver)
            maintenance.backfill_alerts(payments, self.lake.alerts_by_date, self.rules)
            self._record(
                closed_before, silver, read_table_or_empty(spark, self.lake.recovered)
            )

    def compact(
        self,
        spark: SparkSession,
        dates: Sequence[date] | None = None,
        silver: SilverSnapshot | None = None,
    ) -> DataFrame:
        """Compact the current payments by date, optionally only for `dates`, and return per-partition statistics."""
        with releasing() as retain:
            # Taking a snapshot scans the ids of all dates, which is not worth it when compacting only a few.
            if silver is None and dates is None:
                silver = SilverSnapshot(spark, self.lake)
            payments = read_current_payments(spark, self.lake, silver)
            return retain(maintenance.compact_by_date(payments, self.lake, dates))

    def _catch_up(self, payments: DataFrame, span: RepairedSpan | None) -> None:
        """Sync the date-partitioned alerts with `payments`, skipping windows already finalized under the same rules."""
        if span is None or span.rules != self.rules:
            maintenance.backfill_alerts(payments, self.lake.alerts_by_date, self.rules)
            return
        recent_profiles = compute_user_window_profile(
            payments.filter(F.col("eventTime") >= timestamp_literal(span.settled)),
            self.rules.window,
        )
        may_have_alerted = F.col("isAnomaly") | (
            F.col("txCount") >= self.rules.sigma_min_payments
        )
        with cached(
            with_event_date(
                flag_anomalies(recent_profiles, self.rules).filter(may_have_alerted)
            )
        ) as windows:
            upsert(
                windows,
                self.lake.alerts_by_date,
                ["windowStart", "userId"],
                keep=F.col("isAnomaly"),
            )

    def _settled(self, silver: SilverSnapshot) -> int:
        """Return the start of the earliest window still open to the Silver stream, in microseconds."""
        max_event_micros = silver.newest.streamed
        return (
            -to_micros(WATERMARK_OFFSET)
            if max_event_micros is None
            else self._border(max_event_micros, -self.delay)
        )

    def _record(
        self, closed_before: int, silver: SilverSnapshot, recovered: DataFrame
    ) -> None:
        if max_event_times := {
            silver.newest.current,
            get_max_time_micros(recovered),
        } - {None}:
            rule_params = asdict(self.rules)
            span_end = self._border(max(max_event_times), self.rules.window)
            span_metadata = {
                "settled": closed_before,
                "end": span_end,
                "window": to_micros(rule_params.pop("window")),
            }
            files.publish_metadata(
                recovered.sparkSession,
                self.lake.repair_log,
                {**span_metadata, "limits": rule_params},
            )

    def _border(self, event_micros: int, offset: timedelta) -> int:
        """Return the start of the window containing `event_micros` plus `offset`, in microseconds."""
        shifted_micros = event_micros + to_micros(offset)
        return shifted_micros - shifted_micros % to_micros(self.rules.window)
