"""Reader for an archive directory with one Parquet export (a file or a directory) per pipeline stage."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillwatch.schemas import ALERT_SCHEMA, ENVELOPE_SCHEMA, PAYMENT_SCHEMA
from tillwatch.sources import files
from tillwatch.sources.lake import Lake
from tillwatch.sources.messages import read_message_stream
from tillwatch.sources.scratch import create_scratch_directory
from tillwatch.sources.tables import Table, read_table, read_table_stream

EXPORT_SCHEMAS = {
    "hub_messages": ENVELOPE_SCHEMA,
    "bronze_transactions": PAYMENT_SCHEMA,
    "silver_transactions": PAYMENT_SCHEMA,
    "alert_history": ALERT_SCHEMA,
}


@dataclass(frozen=True)
class ArchiveReader:
    """Read-only access to the exports in `folder`, as batch DataFrames or as streams over a fixed backlog."""

    spark: SparkSession
    folder: str

    def messages(self) -> DataFrame:
        """Read raw messages with their broker positions."""
        return read_table(self.spark, self._export("hub_messages"))

    def message_stream(self) -> DataFrame:
        """Read raw messages with their broker positions as a stream."""
        export = self._export("hub_messages")
        return read_message_stream(self.spark, export.format, {"path": export.path})

    def bronze(self) -> DataFrame:
        """Read parsed, unvalidated messages from Bronze."""
        return read_table(self.spark, self._export("bronze_transactions"))

    def bronze_stream(self) -> DataFrame:
        """Read parsed, unvalidated messages from Bronze as a stream."""
        return read_table_stream(self.spark, self._export("bronze_transactions"))

    def silver(self) -> DataFrame:
        """Read validated payments from Silver."""
        return read_table(self.spark, self._export("silver_transactions"))

    def silver_stream(self) -> DataFrame:
        """Read validated payments from Silver as a stream."""
        return read_table_stream(self.spark, self._export("silver_transactions"))

    def alerts(self) -> DataFrame:
        """Read historical alerts."""
        return read_table(self.spark, self._export("alert_history"))

    def temporary_lake(self) -> Lake:
        """Create an empty lake on shared storage, sized for these exports and deleted on application exit."""
        input_bytes = sum(
            files.get_total_bytes(self.spark, self._export(name).path)
            for name in EXPORT_SCHEMAS
        )
        return Lake(
            create_scratch_directory(self.spark, "lake").path, input_bytes=input_bytes
        )

    def _export(self, name: str) -> Table:
        return Table(
            f"{str(self.folder).rstrip('/')}/{name}.parquet",
            "parquet",
            EXPORT_SCHEMAS[name],
        )
