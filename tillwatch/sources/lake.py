"""The layout of the Bronze, Silver and Gold tables under one storage root."""

from dataclasses import dataclass, replace

from pyspark.sql.types import DateType, StructType

from tillwatch.schemas import (
    ALERT_SCHEMA,
    DAILY_STATS_SCHEMA,
    PAYMENT_SCHEMA,
    WINDOW_STATS_SCHEMA,
    record,
)
from tillwatch.sources.tables import Checkpoint, Table


@dataclass(frozen=True)
class Lake:
    """A data lake with tables at `root/<layer>/<name>` and checkpoints at `root/<layer>/checkpoints/<name>`.

    Set `input_bytes` for a one-off load of known size, so that the streams can be sized accordingly.
    """

    root: str
    format: str = "parquet"
    input_bytes: int | None = None

    def table(
        self,
        layer: str,
        name: str,
        schema: StructType | None = None,
        partition_by: str | None = None,
    ) -> Table:
        """Return the table definition for the given layer and name."""
        layer_path = f"{self.root.rstrip('/')}/{layer}"
        checkpoint = Checkpoint(f"{layer_path}/checkpoints/{name}", self.input_bytes)
        return Table(
            f"{layer_path}/{name}", self.format, schema, partition_by, checkpoint
        )

    @property
    def bronze(self) -> Table:
        """All messages, parsed but not validated."""
        return self.table("bronze", "transactions", PAYMENT_SCHEMA)

    @property
    def silver(self) -> Table:
        """Validated, deduplicated payments."""
        return self.table("silver", "transactions_clean", PAYMENT_SCHEMA)

    @property
    def recovered(self) -> Table:
        """Valid payments that arrived too late for the Silver stream and were backfilled."""
        return self.table("silver", "transactions_recovered", PAYMENT_SCHEMA)

    @property
    def silver_by_date(self) -> Table:
        """Silver and recovered payments, compacted and partitioned by UTC date."""
        return self.table(
            "silver",
            "transactions_by_date",
            record(PAYMENT_SCHEMA, eventDate=DateType()),
            "eventDate",
        )

    @property
    def alerts(self) -> Table:
        """One row per anomalous user window."""
        return self.table("gold", "anomaly_alerts", ALERT_SCHEMA)

    @property
    def alerts_by_date(self) -> Table:
        """Alerts partitioned by UTC date, so that individual dates can be repaired."""
        return self.table(
            "gold",
            "anomaly_alerts_by_date",
            record(ALERT_SCHEMA, eventDate=DateType()),
            "eventDate",
        )

    @property
    def repair_log(self) -> str:
        """Path of the log that tracks the point up to which `alerts_by_date` supersedes the streaming alerts."""
        return self.table("gold", "repair_log").path

    @property
    def aggregates(self) -> Table:
        """Mean amount and payment count of every user window."""
        return self.table("gold", "aggregates", WINDOW_STATS_SCHEMA)

    @property
    def report_manifest(self) -> str:
        """Path of the manifest that tracks the current version of the daily statistics and dashboard datasets."""
        return self.table("gold", "report_manifest").path

    @property
    def daily_stats(self) -> Table:
        """Alert statistics per date."""
        return replace(
            self.table("gold", "daily_stats", DAILY_STATS_SCHEMA),
            manifest=self.report_manifest,
        )

    @property
    def daily_stats_by_date(self) -> Table:
        """Alert statistics partitioned by date, so that individual dates can be refreshed."""
        return self.table(
            "gold", "daily_stats_by_date", DAILY_STATS_SCHEMA, "eventDate"
        )

    def dashboard(self, dataset: str) -> Table:
        """Return the table definition for a dashboard dataset."""
        return replace(
            self.table("gold", f"dashboard/{dataset}"), manifest=self.report_manifest
        )
