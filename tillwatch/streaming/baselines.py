"""Score each payment on arrival against its user's stored spending limit, without waiting for a window."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, StringType, TimestampType

from tillwatch.functions.times import utc_date
from tillwatch.operators.clean import validate
from tillwatch.operators.joins import join_on_keys
from tillwatch.operators.outliers import filter_above_spending_limit, spending_limits
from tillwatch.schemas import record
from tillwatch.settings import DEFAULT_VALIDATION, Validation
from tillwatch.sources.lake import Lake
from tillwatch.sources.scratch import cached, materialize, releasing
from tillwatch.sources.tables import (
    Table,
    append_table,
    overwrite_table,
    read_partitions,
    read_table,
    read_table_or_empty,
)
from tillwatch.streaming.sinks import AVAILABLE_NOW_TRIGGER, Trigger, for_each_batch

_SCORING_INPUT_SCHEMA = record(
    transactionId=StringType(),
    userId=StringType(),
    eventTime=TimestampType(),
    amount=DoubleType(),
)


@dataclass(frozen=True)
class BaselineScorer:
    """Maintains a lake's spending limits and its table of payments that exceeded them."""

    lake: Lake
    validation: Validation = DEFAULT_VALIDATION

    def learn(self, silver_df: DataFrame) -> None:
        """Recompute and overwrite the spending limits. The stream must be stopped while this runs."""
        overwrite_table(spending_limits(silver_df), self._limits)

    def start(
        self, bronze_df: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        """Append each distinct valid payment above its limit exactly once, even if it is late or redelivered."""
        min_limit = (
            read_table(bronze_df.sparkSession, self._limits)
            .agg(F.min("limitAmount"))
            .first()[0]
        )
        candidates_df = validate(bronze_df, self.validation).filter(
            F.col("amount") > F.lit(min_limit)
        )
        return for_each_batch(
            candidates_df.select(_SCORING_INPUT_SCHEMA.names),
            self._apply,
            self._flagged.checkpoint,
            trigger,
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the payments flagged so far, each with its limit and baseline type (per-user or global)."""
        return read_table_or_empty(spark, self._flagged).drop("eventDate")

    @property
    def _limits(self) -> Table:
        return self.lake.table(
            "gold",
            "spending_limits",
            record(userId=StringType(), limitAmount=DoubleType()),
        )

    @property
    def _flagged(self) -> Table:
        schema = record(
            _SCORING_INPUT_SCHEMA,
            limitAmount=DoubleType(),
            baseline=StringType(),
            eventDate=DateType(),
        )
        return self.lake.table("gold", "flagged_payments", schema, "eventDate")

    def _apply(self, candidates_df: DataFrame, _: int) -> None:
        """Append flagged payments, deduplicating against only the batch's date partitions. Replays are idempotent."""
        spark = candidates_df.sparkSession
        with cached(candidates_df.distinct()) as payments_df, releasing():
            over_limit_df = filter_above_spending_limit(
                payments_df, read_table(spark, self._limits)
            )
            flagged_df = materialize(
                over_limit_df.withColumn("eventDate", utc_date("eventTime"))
            )
            dates = [
                day
                for (day,) in flagged_df.select(F.col("eventDate").cast("string"))
                .distinct()
                .collect()
            ]
            existing_df = read_partitions(spark, self._flagged, dates)
            append_table(
                join_on_keys(
                    flagged_df, existing_df, _SCORING_INPUT_SCHEMA.names, "left_anti"
                ),
                self._flagged,
            )
