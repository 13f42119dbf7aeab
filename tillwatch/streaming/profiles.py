"""Incrementally update user spending profiles from the Silver stream."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from tillwatch.operators.profiles import (
    SMOOTHING_FACTOR,
    SUMMARY_SCHEMA,
    build_profiles,
    merge_summaries,
    summarise_payments,
)
from tillwatch.schemas import record
from tillwatch.sources.editions import ManifestTransaction
from tillwatch.sources.lake import Lake
from tillwatch.sources.scratch import releasing
from tillwatch.sources.tables import Table, read_table_or_empty
from tillwatch.streaming.batches import append_batch_once, read_batches
from tillwatch.streaming.sinks import AVAILABLE_NOW_TRIGGER, Trigger, for_each_batch


@dataclass(frozen=True)
class UserProfileSink:
    """Streaming sink that upserts user profiles into a merge-on-read lake table.

    Each batch appends one summary per user, exactly once, without reading stored data. Every
    `compact_every` batches, the pending summaries are compacted into a base table with one row per user,
    provided they have at least as many rows as the base. This keeps the cost of compaction bounded by
    that of the preceding batches.
    """

    lake: Lake
    smoothing: float = SMOOTHING_FACTOR
    compact_every: int = 100

    def start(
        self, silver_df: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        """Start a query that updates the profiles from each batch. Batches must arrive in event-time order."""
        payments = silver_df.select(
            "transactionId", "userId", "deviceId", "eventTime", "amount"
        )
        return for_each_batch(payments, self._apply, self._changes.checkpoint, trigger)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current profile for each user."""
        base_df, changes_df = self._base_and_changes(spark)
        return build_profiles(
            merge_summaries(base_df.union(changes_df), self.smoothing), self.smoothing
        )

    @property
    def _changes(self) -> Table:
        return self.lake.table("gold", "user_profiles", SUMMARY_SCHEMA)

    @property
    def _base(self) -> Table:
        table = self.lake.table(
            "gold", "user_profiles_base", record(SUMMARY_SCHEMA, lastBatch=LongType())
        )
        return replace(table, manifest=f"{table.path}/_manifest")

    def _base_and_changes(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        base_df = read_table_or_empty(spark, self._base)
        (last_compacted_batch_id,) = base_df.select("lastBatch").first() or [-1]
        return base_df.drop("lastBatch"), read_batches(
            spark, self._changes, first=last_compacted_batch_id + 1
        )

    def _apply(self, payments: DataFrame, batch_id: int) -> None:
        spark = payments.sparkSession
        with releasing():
            append_batch_once(
                summarise_payments(payments, self.smoothing), self._changes, batch_id
            )
        if (batch_id + 1) % self.compact_every == 0:
            base_df, changes_df = self._base_and_changes(spark)
            if changes_df.count() >= base_df.count():
                merged_df = merge_summaries(base_df.union(changes_df), self.smoothing)
                with ManifestTransaction(spark, self._base.manifest) as transaction:
                    transaction.replace(
                        merged_df.withColumn("lastBatch", F.lit(batch_id).cast("long")),
                        self._base,
                    )
