"""Streaming job that applies a per-user cooldown to alert notifications."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch.operators.cooldown import (
    NOTIFICATION_SCHEMA,
    COOLDOWN,
    DECISION_SCHEMA,
    apply_cooldown,
    get_active_cooldowns,
)
from tillwatch.sources.lake import Lake
from tillwatch.sources.tables import Table, read_table_or_empty
from tillwatch.streaming.batches import BatchStateStore, append_batch_once
from tillwatch.streaming.sinks import AVAILABLE_NOW_TRIGGER, Trigger, for_each_batch


@dataclass(frozen=True)
class NotificationSink:
    """Maintains the table that marks each alert as notified or suppressed.

    Active cooldowns are carried between batches in a small state table, so the
    state holds only recently notified users and survives a restart.
    """

    lake: Lake
    pause: timedelta = COOLDOWN

    def start(
        self, alerts_df: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        """Append one decision per alert. Batches must arrive in window order, as they do from the alert stream."""
        projected_df = alerts_df.select(*NOTIFICATION_SCHEMA.names, "maxAmount")
        return for_each_batch(
            projected_df, self._apply, self._verdicts.checkpoint, trigger
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all notification decisions so far."""
        return read_table_or_empty(spark, self._verdicts)

    @property
    def _verdicts(self) -> Table:
        return self.lake.table("gold", "notifications", DECISION_SCHEMA)

    @property
    def _pauses(self) -> BatchStateStore:
        return BatchStateStore(
            self.lake.table("gold", "notification_pauses", NOTIFICATION_SCHEMA)
        )

    def _apply(self, alerts_df: DataFrame, batch_id: int) -> None:
        cooldowns_df = self._pauses.rows(alerts_df.sparkSession, batch_id - 1)
        decisions_df = append_batch_once(
            apply_cooldown(alerts_df, cooldowns_df, self.pause),
            self._verdicts,
            batch_id,
        )
        notified_df = cooldowns_df.unionByName(
            decisions_df.filter("notified").select(NOTIFICATION_SCHEMA.names)
        )
        self._pauses.leave(
            alerts_df.sparkSession,
            batch_id,
            rows=get_active_cooldowns(notified_df, self.pause),
        )
