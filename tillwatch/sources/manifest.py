"""Track which directories make up the current version of each table in a group.

A table has one or more parts, and each part rotates through three directory slots. A new version is
written to slots that no recent reader uses, and takes effect when the manifest points to them. Nothing
is renamed or deleted, so this also works on object stores, and old versions do not accumulate.
"""

from pyspark.sql import SparkSession

from tillwatch.sources import files

_NUM_VERSION_SLOTS = 3


class Manifest:
    """A snapshot of the manifest at `path`, plus pending changes. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path
        self._turns: dict[str, list[int]] = (
            files.read_latest_metadata(spark, path) or {"turns": {}}
        )["turns"]

    def folders(self, table_path: str) -> list[str]:
        """Return the directory of each part of a table, or an empty list if it was never published."""
        return [
            f"{table_path}/part{part}-{slot}"
            for part, slot in enumerate(self._turns_of(table_path))
        ]

    def renew(self, table_path: str, part: int) -> str:
        """Rotate `part` to its next slot, drop any later parts, and return the directory to write to."""
        slots = self._turns_of(table_path)
        slots[part:] = [
            (slots[part] + 1) % _NUM_VERSION_SLOTS if part < len(slots) else 0
        ]
        return self.folders(table_path)[-1]

    def publish(self) -> None:
        """Atomically make all pending changes visible to readers."""
        files.publish_metadata(self._spark, self._path, {"turns": self._turns})

    def _turns_of(self, table_path: str) -> list[int]:
        return self._turns.setdefault(table_path.rpartition("/")[2], [])
