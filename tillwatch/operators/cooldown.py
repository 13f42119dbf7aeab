"""Alert throttling: notify at most once per user per cooldown period and suppress the alerts in between."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, TimestampType

from tillwatch.functions.times import to_micros, micros_between
from tillwatch.operators.skew import sort_prefix
from tillwatch.schemas import record

COOLDOWN = timedelta(minutes=30)

_CHUNK_SIZE = 256

NOTIFICATION_SCHEMA = record(userId=StringType(), windowStart=TimestampType())
DECISION_SCHEMA = record(
    NOTIFICATION_SCHEMA,
    maxAmount=DoubleType(),
    notified=BooleanType(),
    notifiedStart=TimestampType(),
)


def apply_cooldown(
    alerts: DataFrame, prior_notifications: DataFrame, cooldown: timedelta = COOLDOWN
) -> DataFrame:
    """Mark each alert as `notified` or suppressed, and record which notification covers it.

    `prior_notifications` holds notifications from before these alerts whose cooldown may still be active.
    Suppressed alerts do not extend a cooldown. A user has at most one alert per window, so even the
    busiest has no more than 288 per day, regardless of payment volume.
    """
    window_start = F.col("windowStart")
    kind = F.col("kind")
    new_alerts = alerts.select(
        *NOTIFICATION_SCHEMA.names, "maxAmount", F.lit("alert").alias("kind")
    )
    entries = new_alerts.unionByName(
        prior_notifications.withColumn("kind", F.lit("earlier")),
        allowMissingColumns=True,
    )

    def to_marker(timestamp: Column) -> Column:
        return F.struct(
            timestamp.alias("windowStart"),
            F.lit(None).alias("maxAmount"),
            F.lit("mark").alias("kind"),
        )

    last_notified_start = F.max(F.when(kind == "mark", window_start)).over(
        Window.partitionBy("prefix", "userId").orderBy(window_start)
    )
    return (
        entries.repartition("userId")
        .groupBy(sort_prefix(["userId"]).alias("prefix"), "userId")
        .agg(F.collect_list(F.struct(window_start, "maxAmount", kind)).alias("entries"))
        .withColumn("starts", F.sort_array("entries.windowStart"))
        .withColumn(
            "marks",
            F.transform(_throttle_timestamps(F.col("starts"), cooldown), to_marker),
        )
        .select("prefix", "userId", F.inline(F.concat("entries", "marks")))
        .withColumn("notifiedStart", last_notified_start)
        .filter(kind == "alert")
        .withColumn("notified", window_start == F.col("notifiedStart"))
        .select(DECISION_SCHEMA.names)
    )


def get_active_cooldowns(
    notifications: DataFrame, cooldown: timedelta = COOLDOWN
) -> DataFrame:
    """Return the notifications whose cooldown is still active as of the latest notification."""
    latest_start = notifications.agg(F.max("windowStart")).scalar()
    return notifications.filter(
        micros_between("windowStart", latest_start) < to_micros(cooldown)
    )


def _throttle_timestamps(sorted_timestamps: Column, cooldown: timedelta) -> Column:
    """Select the first timestamp and each one that is at least `cooldown` after the last one selected.

    Appending to an array copies it, so timestamps are processed in chunks, each seeded with
    the last timestamp selected so far.
    """

    def append_if_due(selected: Column, timestamp: Column) -> Column:
        in_cooldown = micros_between(
            F.try_element_at(selected, F.lit(-1)), timestamp
        ) < to_micros(cooldown)
        return F.when(in_cooldown, selected).otherwise(
            F.array_append(selected, timestamp)
        )

    def append_chunk(chunks: Column, offset: Column) -> Column:
        last_selected = F.slice(F.element_at(chunks, -1), -1, 1)
        return F.array_append(
            chunks,
            F.aggregate(
                F.slice(sorted_timestamps, offset, _CHUNK_SIZE),
                last_selected,
                append_if_due,
            ),
        )

    offsets = F.sequence(F.lit(1), F.size(sorted_timestamps), F.lit(_CHUNK_SIZE))
    initial_chunks = F.array(F.array()).cast("array<array<timestamp_ltz>>")
    return F.array_distinct(
        F.flatten(F.aggregate(offsets, initial_chunks, append_chunk))
    )
