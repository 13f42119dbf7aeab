"""Atomic multi-table commits: readers see either all old table versions or all new ones."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources import files
from tillwatch.sources.manifest import Manifest
from tillwatch.sources.tables import Table, read_directories, store

# Appends are compacted into a table's last part until it reaches this size, keeping parts few and cheap to rewrite.
_TARGET_PART_BYTES = 128 * 2**20


class ManifestTransaction:
    """A transaction over tables that share a manifest, committed if the `with` block exits without an error.

    Each table may be written once per transaction. Tables that are not written remain unchanged.
    """

    def __init__(self, spark: SparkSession, manifest_path: str) -> None:
        self._spark = spark
        self._manifest = Manifest(spark, manifest_path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        if exc_type is None:
            self._manifest.publish()

    def read(self, table: Table) -> DataFrame:
        """Read this transaction's snapshot of the table, ignoring concurrent commits."""
        return read_directories(self._spark, table, self._manifest.folders(table.path))

    def replace(self, df: DataFrame, table: Table) -> DataFrame:
        """Overwrite the table with `df` and read it back. `df` may be derived from the table's current version."""
        return store(df, Table(self._manifest.renew(table.path, 0), table.format))

    def extend(self, df: DataFrame, table: Table) -> None:
        """Append `df` to the table without rewriting the output of the last `replace` or any full part."""
        part_dirs = self._manifest.folders(table.path)
        if (
            len(part_dirs) > 1
            and files.get_total_bytes(self._spark, part_dirs[-1]) < _TARGET_PART_BYTES
        ):
            df = read_directories(
                self._spark, table.holding(df), [part_dirs.pop()]
            ).union(df)
        store(df, Table(self._manifest.renew(table.path, len(part_dirs)), table.format))
