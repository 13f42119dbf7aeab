"""Batch reads, streaming reads and batch writes for path-based tables."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.session import get_unset_defaults, temporary_settings
from tillwatch.sources import files
from tillwatch.sources.literals import create_empty_df
from tillwatch.sources.manifest import Manifest
from tillwatch.sources.scratch import materialize
from tillwatch.sources.sizes import get_largest_source_bytes

MAX_ROWS_PER_FILE = 5_000_000

# Minimum and maximum shuffle bytes per task when writing a partitioned table.
_TASK_BYTES = (32 * 2**20, 2**30)

# Formats stored as plain directories of files. Any other format manages its own schema and transaction log.
FILE_FORMATS = ("parquet", "orc", "json", "text")


@dataclass(frozen=True)
class Checkpoint:
    """The location of a stream's offsets and state, and its total input size if known."""

    path: str
    input_bytes: int | None = None


@dataclass(frozen=True)
class Table:
    """A table definition, including the checkpoint of the stream that writes it, if any.

    Declaring `schema` skips schema inference and allows reading an empty table. A table with a `manifest`
    is read from the directories that the manifest lists, and is written through a `ManifestTransaction`.
    """

    path: str
    format: str = "parquet"
    schema: StructType | None = None
    partition_by: str | None = None
    checkpoint: Checkpoint | None = None
    manifest: str | None = None

    def holding(self, df: DataFrame) -> "Table":
        """Return a copy of this table definition with the schema of `df`."""
        return replace(self, schema=df.schema)

    @property
    def is_plain_files(self) -> bool:
        """Whether the table is a directory of data files without a transaction log."""
        return self.format in FILE_FORMATS


def read_table(spark: SparkSession, table: Table) -> DataFrame:
    """Read a snapshot of the table. Rows appended afterwards are not included."""
    paths = (
        Manifest(spark, table.manifest).folders(table.path)
        if table.manifest
        else [table.path]
    )
    return read_directories(spark, table, paths)


def read_table_or_empty(spark: SparkSession, table: Table) -> DataFrame:
    """Read the table, or return an empty DataFrame with its declared schema if it was never written."""
    exists = (
        Manifest(spark, table.manifest).folders(table.path)
        if table.manifest
        else files.exists(spark, table.path)
    )
    return read_table(spark, table) if exists else create_empty_df(spark, table.schema)


def read_partitions(
    spark: SparkSession, table: Table, values: Iterable[object]
) -> DataFrame:
    """Read the partitions with the given values (numbers or ISO dates), without listing files in the others."""
    values = list(map(str, values))
    if not table.is_plain_files:
        return read_table_or_empty(spark, table).filter(
            F.col(table.partition_by).cast("string").isin(values)
        )
    paths = [f"{table.path}/{table.partition_by}={value}" for value in values]
    paths = [path for path in paths if files.exists(spark, path)]
    return (
        read_directories(spark, table, paths, basePath=table.path)
        if paths
        else create_empty_df(spark, table.schema)
    )


def read_directories(
    spark: SparkSession, table: Table, paths: list[str], **options: str
) -> DataFrame:
    """Read the given directories using the table's format and schema."""
    if not paths:
        raise FileNotFoundError(f"nothing has been published at {table.path}")
    sources = [paths] if table.is_plain_files else paths
    df = reduce(
        DataFrame.union,
        (_build_reader(spark, table).load(source, **options) for source in sources),
    )
    return df if table.schema is None else df.select(table.schema.names)


def read_table_stream(spark: SparkSession, table: Table, **options: str) -> DataFrame:
    """Stream the table's existing rows and all subsequent appends.

    `options` are passed to the source, e.g. `maxBytesPerTrigger` to limit the micro-batch size.
    """
    reader = spark.readStream.format(table.format).options(**options)
    if not table.is_plain_files:
        return reader.load(table.path)
    reader = reader.schema(table.schema or read_table(spark, table).schema)
    if files.is_file(spark, table.path):
        return reader.load(files.escape_glob(table.path))
    return reader.option("recursiveFileLookup", table.partition_by is None).load(
        table.path
    )


def snapshot_file_list(snapshot_df: DataFrame) -> DataFrame:
    """Return the data file paths of a table snapshot, materialized so that the list survives their deletion."""
    return materialize(
        snapshot_df.select(F.col("_metadata.file_path").alias("_file")).distinct()
    )


def flag_added_rows(known_files_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Add an `isAdded` column marking rows written after the same table's `snapshot_file_list` was taken."""
    with_source_df = current_df.select(
        "*", F.col("_metadata.file_path").alias("_source")
    )
    joined_df = with_source_df.join(
        known_files_df, F.col("_source") == F.col("_file"), "left"
    )
    return joined_df.select(*current_df.columns, F.isnull("_file").alias("isAdded"))


def overwrite_table(df: DataFrame, table: Table) -> None:
    """Overwrite the whole table with `df`, which must not read from that table."""
    _write(df, table, "overwrite", partitionOverwriteMode="static")


def store(df: DataFrame, table: Table) -> DataFrame:
    """Overwrite the whole table with `df` and read it back."""
    overwrite_table(df, table)
    return read_table(df.sparkSession, table.holding(df))


def append_table(df: DataFrame, table: Table) -> None:
    """Append `df` to the table."""
    if files.exists(df.sparkSession, f"{table.path}/_spark_metadata"):
        raise ValueError(
            f"{table.path} is written by a stream, whose readers would not see rows added in batch; "
            "compact it into a table of its own first"
        )
    _write(df, table, "append")


def replace_partitions(df: DataFrame, table: Table) -> None:
    """Overwrite the partitions present in `df`, leaving the files of all other partitions untouched."""
    if table.partition_by is None:
        raise ValueError(f"{table.path} is not partitioned")
    _write(df, table, "overwrite", partitionOverwriteMode="dynamic")


def upsert(
    changes_df: DataFrame, table: Table, keys: Sequence[str], keep: Column | None = None
) -> None:
    """Insert or update one row per key, or delete the key where `keep` evaluates to false or null.

    The operation is idempotent, and only affected partitions are read and rewritten.
    `changes_df` is evaluated several times, so it should be materialized or cached.
    """
    should_keep = F.lit(True) if keep is None else keep.eqNullSafe(True)
    partition_col = F.col(table.partition_by).cast("string")
    partition_has_upserts = dict(
        changes_df.groupBy(partition_col).agg(F.max(should_keep)).collect()
    )
    if not partition_has_upserts:
        return

    target_df = read_table_or_empty(changes_df.sparkSession, table).filter(
        partition_col.isin(list(partition_has_upserts))
    )
    unchanged_df = target_df.join(
        changes_df,
        [target_df[key].eqNullSafe(changes_df[key]) for key in keys],
        "left_anti",
    )
    delete_only_partitions = _get_nonempty_partitions(
        target_df,
        partition_col,
        {
            value
            for value, has_upserts in partition_has_upserts.items()
            if not has_upserts
        },
    )
    emptied_partitions = delete_only_partitions - _get_nonempty_partitions(
        unchanged_df, partition_col, delete_only_partitions
    )

    replace_partitions(
        unchanged_df.unionByName(
            changes_df.filter(should_keep).select(target_df.columns)
        ),
        table,
    )
    for value in emptied_partitions:
        _clear_partition(changes_df.sparkSession, table, value)


def _clear_partition(spark: SparkSession, table: Table, value: str) -> None:
    """Empty a partition with a static overwrite, since dynamic overwrite skips partitions with no output rows."""
    target_df = (
        _build_reader(spark, table)
        .option("partitionOverwriteMode", "static")
        .load(table.path)
    )
    empty_df = create_empty_df(spark, target_df.drop(table.partition_by).schema)
    statement = f"INSERT OVERWRITE {{target}} PARTITION (`{table.partition_by}` = :value) SELECT * FROM {{nothing}}"
    spark.sql(statement, {"value": value}, target=target_df, nothing=empty_df)


def _get_nonempty_partitions(
    df: DataFrame, partition_col: Column, candidates: set[str]
) -> set[str]:
    if not candidates:
        return set()
    return {
        value
        for (value,) in df.filter(partition_col.isin(candidates))
        .select(partition_col)
        .distinct()
        .collect()
    }


def _build_reader(spark: SparkSession, table: Table) -> DataFrameReader:
    reader = spark.read.format(table.format)
    return (
        reader.schema(table.schema)
        if table.schema is not None and table.is_plain_files
        else reader
    )


def _write(df: DataFrame, table: Table, mode: str, **options: str) -> None:
    """Write `df`, rebalancing partitioned output to avoid small files and split skewed partitions across tasks."""
    if table.manifest is not None:
        raise ValueError(f"{table.path} can only be written through an Edition")
    options["maxRecordsPerFile"] = str(MAX_ROWS_PER_FILE)
    if table.partition_by is None:
        df.write.save(table.path, table.format, mode, **options)
        return
    rebalanced_df = df.hint("rebalance", table.partition_by)
    with temporary_settings(
        df.sparkSession,
        get_unset_defaults(df.sparkSession, _get_rebalance_settings(df)),
    ):
        rebalanced_df.write.save(
            table.path, table.format, mode, table.partition_by, **options
        )


def _get_rebalance_settings(df: DataFrame) -> dict[str, str]:
    """Return AQE settings that maximize output file size while still using every core."""
    min_bytes, max_bytes = _TASK_BYTES
    bytes_per_core = (
        get_largest_source_bytes(df) // df.sparkSession.sparkContext.defaultParallelism
    )
    return {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(
            min(max(bytes_per_core, min_bytes), max_bytes)
        ),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
