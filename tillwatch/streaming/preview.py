"""Preview the raw payloads of a message stream."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.ingest import decode_body
from tillwatch.schemas import ARRIVAL_ORDER_COLUMNS
from tillwatch.sources.literals import create_empty_df
from tillwatch.sources.scratch import materialize, release, create_scratch_directory
from tillwatch.sources.tables import Checkpoint
from tillwatch.streaming.sinks import (
    AVAILABLE_NOW_TRIGGER,
    processing_time_trigger,
    await_and_stop,
    for_each_batch,
)


def preview_stream(
    messages: DataFrame,
    view_name: str,
    size: int = 100,
    duration: timedelta | None = None,
) -> DataFrame:
    """Store the latest `size` payloads as unparsed text in the temporary view `view_name` and return them.

    The query processes the source's backlog, or runs for `duration` if given. It is then stopped, and
    any query failure is raised. If the source has no broker offsets, the result is an arbitrary
    subset of the payloads from the latest micro-batches.
    """
    spark = messages.sparkSession
    order_columns = [
        column for column in ARRIVAL_ORDER_COLUMNS if column in messages.columns
    ]
    payloads = decode_body(messages, keep=order_columns)
    preview_df = create_empty_df(spark, payloads.schema)
    preview_df.createOrReplaceTempView(view_name)

    def refresh_view(batch_df: DataFrame, _: int) -> None:
        nonlocal preview_df
        candidates = preview_df.withColumn("isFresh", F.lit(False)).unionByName(
            batch_df.withColumn("isFresh", F.lit(True))
        )
        latest_df = (
            candidates.orderBy([*order_columns, "isFresh"], ascending=False)
            .limit(size)
            .drop("isFresh")
        )
        previous_df, preview_df = preview_df, materialize(latest_df)
        preview_df.createOrReplaceTempView(view_name)
        release(previous_df)

    trigger = (
        AVAILABLE_NOW_TRIGGER
        if duration is None
        else processing_time_trigger(timedelta(seconds=1))
    )
    checkpoint_dir = create_scratch_directory(spark, "preview")
    try:
        await_and_stop(
            for_each_batch(
                payloads, refresh_view, Checkpoint(checkpoint_dir.path), trigger
            ),
            duration,
        )
    finally:
        checkpoint_dir.discard()
    return preview_df
