"""Stream raw payment messages from a broker or a directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.schemas import ENVELOPE_SCHEMA
from tillwatch.sources.tables import Table, read_table_stream

# Maps envelope columns to their names in Spark's broker connectors and text source.
_COLUMN_ALIASES = {
    "enqueuedTime": "timestamp",
    "partitionId": "partition",
    "sequenceNumber": "offset",
    "body": "value",
}

# File formats used to archive messages together with their broker position.
_ARCHIVE_FORMATS = ("parquet", "orc")


def read_message_stream(
    spark: SparkSession, format: str, options: Mapping[str, str]
) -> DataFrame:
    """Read a stream of message bodies, with their broker positions if the source provides them.

    `format` and `options` configure the Spark source: a broker connector with its address,
    credentials and start position, `text` for one message per line, or an archive format.
    """
    if format in _ARCHIVE_FORMATS:
        reader_options = {
            name: value for name, value in options.items() if name != "path"
        }
        return read_table_stream(
            spark, Table(options["path"], format, ENVELOPE_SCHEMA), **reader_options
        )
    return to_envelope(spark.readStream.format(format).options(**options).load())


def to_envelope(source_df: DataFrame) -> DataFrame:
    """Rename and cast source columns to match the envelope schema, dropping all other columns."""
    envelope_columns = {}
    for field in ENVELOPE_SCHEMA:
        for name in (_COLUMN_ALIASES[field.name], field.name):
            if name in source_df.columns:
                envelope_columns[field.name] = (
                    F.col(name).cast(field.dataType).alias(field.name)
                )
    if "body" not in envelope_columns:
        raise ValueError(
            f"the source has no column 'body' or 'value', only {source_df.columns}"
        )
    return source_df.select(*envelope_columns.values())
