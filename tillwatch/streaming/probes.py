"""Streaming detection of a small test payment (probe) followed by a large payment."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.times import add_duration
from tillwatch.operators.probes import (
    CANDIDATE_SCHEMA,
    MATCH_SCHEMA,
    DEFAULT_PATTERN,
    ProbePattern,
    match_probe_pattern,
)
from tillwatch.settings import WATERMARK_DELAY
from tillwatch.sources.lake import Lake
from tillwatch.sources.scratch import cached, materialize, releasing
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
class ProbeMatchSink:
    """Streaming sink that matches probes with large payments and writes the pairs to a lake table.

    State between batches holds only the probes and large payments that an on-time payment could still match.
    Every payment counts towards the watermark, so expired state is evicted even if no new candidates arrive.
    """

    lake: Lake
    pattern: ProbePattern = DEFAULT_PATTERN
    delay: timedelta = WATERMARK_DELAY

    def start(
        self, silver_df: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        """Start a query that appends each match once, as soon as both payments arrive. Late payments are dropped."""
        return for_each_batch(
            silver_df.select(CANDIDATE_SCHEMA.names),
            self._apply,
            self._matches.checkpoint,
            trigger,
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all matches written so far."""
        return read_batches(spark, self._matches)

    def remembered(self, spark: SparkSession) -> DataFrame:
        """Return the candidate payments held in state for future matches."""
        return self._waiting.rows(spark, self._waiting.last_batch(spark))

    @property
    def _matches(self) -> Table:
        return self.lake.table("gold", "probe_matches", MATCH_SCHEMA)

    @property
    def _waiting(self) -> BatchStateStore:
        return BatchStateStore(
            self.lake.table("gold", "probe_candidates", CANDIDATE_SCHEMA)
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        pattern = self.pattern
        previous_max_micros = self._waiting.newest(spark, batch_id - 1)
        with cached(batch_df) as payments, releasing():
            batch_max_micros = get_max_time_micros(payments)
            new_candidates = payments.filter(
                pattern.is_candidate
                & ~is_at_or_before_watermark(
                    "eventTime", previous_max_micros, self.delay
                )
            )
            stored_candidates = self._waiting.rows(spark, batch_id - 1).withColumn(
                "isNew", F.lit(False)
            )
            candidates = materialize(
                stored_candidates.union(new_candidates.withColumn("isNew", F.lit(True)))
            )
            append_batch_once(
                match_probe_pattern(candidates, pattern, F.col("isNew")),
                self._matches,
                batch_id,
            )

            expiry_time = F.when(
                pattern.is_probe, add_duration("eventTime", pattern.within)
            ).otherwise(F.col("eventTime"))
            is_expired = is_at_or_before_watermark(
                expiry_time, previous_max_micros, self.delay
            ) | is_at_or_before_watermark(expiry_time, batch_max_micros, self.delay)
            self._waiting.leave(
                spark,
                batch_id,
                batch_max_micros,
                candidates.filter(~is_expired).drop("isNew"),
            )
