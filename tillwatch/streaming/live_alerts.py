"""Alerts that are emitted immediately, then updated or retracted while their window is still open."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.rules import amount_aggregates
from tillwatch.operators.clean import with_watermark
from tillwatch.operators.detect import (
    aggregate_windows,
    flag_anomalies,
    filter_anomalies,
)
from tillwatch.operators.joins import join_on_keys
from tillwatch.schemas import ALERT_SCHEMA
from tillwatch.settings import WATERMARK_DELAY, DEFAULT_RULES, Rules
from tillwatch.sources.lake import Lake
from tillwatch.sources.scratch import cached
from tillwatch.sources.tables import Table
from tillwatch.streaming.batches import (
    BatchStateStore,
    append_batch_once,
    is_at_or_before_watermark,
    get_max_time_micros,
    read_batches,
)
from tillwatch.streaming.sinks import AVAILABLE_NOW_TRIGGER, Trigger, for_each_batch


@dataclass(frozen=True)
class LiveAlertSink:
    """Maintains a lake's live alert table.

    Finalized alerts are append-only. Each batch rewrites only the alerts of
    open windows, so its cost does not grow with the table's history.
    """

    lake: Lake
    rules: Rules = DEFAULT_RULES
    delay: timedelta = WATERMARK_DELAY

    def start(
        self, silver_df: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        """Upsert alerts for the windows that each batch updates, and delete those that are no longer anomalous."""
        agg_exprs = [*amount_aggregates(), F.max("eventTime").alias("newestTime")]
        stats_df = aggregate_windows(
            with_watermark(silver_df, self.delay),
            self.rules.window,
            ["userId"],
            *agg_exprs
        )
        windows_df = flag_anomalies(stats_df, self.rules)
        return for_each_batch(
            windows_df, self._apply, self._settled.checkpoint, trigger, mode="update"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current alerts. `isFinal` means that the window has closed, so the alert will not change."""
        last_batch_id = self._open.last_batch(spark)
        alerts_df = read_batches(spark, self._settled, last=last_batch_id).union(
            self._open.rows(spark, last_batch_id)
        )
        return alerts_df.withColumn(
            "isFinal",
            is_at_or_before_watermark(
                "windowEnd", self._open.newest(spark, last_batch_id), self.delay
            ),
        )

    @property
    def _settled(self) -> Table:
        return self.lake.table("gold", "live_alerts", ALERT_SCHEMA)

    @property
    def _open(self) -> BatchStateStore:
        return BatchStateStore(
            self.lake.table("gold", "live_alerts_open", ALERT_SCHEMA)
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        # Spark filters the next batch's late rows using the watermark from before this batch.
        is_finalized = is_at_or_before_watermark(
            "windowEnd", self._open.newest(spark, batch_id - 1), self.delay
        )
        with cached(batch_df) as windows_df:
            # Only sigma-rule alerts can be retracted, and a window below `sigma_min_payments` never had one.
            changes_df = windows_df.filter(
                F.col("isAnomaly") | (F.col("txCount") >= self.rules.sigma_min_payments)
            )
            previous_df = self._open.rows(spark, batch_id - 1)
            unchanged_df = join_on_keys(
                previous_df, changes_df, ["windowStart", "userId"], "left_anti"
            )
            alerts_df = unchanged_df.union(
                filter_anomalies(changes_df).select(ALERT_SCHEMA.names)
            )
            append_batch_once(alerts_df.filter(is_finalized), self._settled, batch_id)
            self._open.leave(
                spark,
                batch_id,
                get_max_time_micros(windows_df, "newestTime"),
                alerts_df.filter(~is_finalized),
            )
