"""Scratch space on shared storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillwatch.session import is_local_mode, temporary_settings
from tillwatch.sources.files import TempDirectory

# Upstream shuffle files are no longer needed once a result is materialized.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scratch_tables: WeakKeyDictionary[DataFrame, TempDirectory] = WeakKeyDictionary()
_scoped_scratch_tables: ContextVar[list[DataFrame]] = ContextVar("made_in_block")


def get_checkpoint_directory(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(
        TempDirectory(
            spark, f"file:{tempfile.gettempdir()}/tillwatch-{uuid.uuid4().hex}"
        ).path
    )
    return sc.getCheckpointDir()


def create_scratch_directory(spark: SparkSession, purpose: str) -> TempDirectory:
    """Create an empty directory on shared storage that is deleted by the time the application exits."""
    return TempDirectory(
        spark,
        f"{get_checkpoint_directory(spark).rstrip('/')}/tillwatch-{purpose}-{uuid.uuid4().hex}",
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch table and read it back.

    This truncates the lineage, survives executor loss, and gives the optimizer the actual size
    of the result when it decides whether to broadcast it.
    """
    spark = df.sparkSession
    scratch_dir = create_scratch_directory(spark, "step")
    with temporary_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(f"{scratch_dir.path}/rows")
    materialized_df = spark.read.schema(df.schema).parquet(f"{scratch_dir.path}/rows")
    _scratch_tables[materialized_df] = scratch_dir
    _scoped_scratch_tables.get([]).append(materialized_df)
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the scratch tables backing results of `materialize`. Other DataFrames are ignored."""
    for df in dfs:
        if scratch_dir := _scratch_tables.pop(df, None):
            scratch_dir.discard()


@contextmanager
def releasing() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, release every DataFrame materialized inside the block, including by nested calls.

    Yields a variant of `materialize` whose results belong to the enclosing scope and outlive the block.
    """
    outer_scope = _scoped_scratch_tables.get([])
    current_scope = []

    def materialize_in_outer_scope(df: DataFrame) -> DataFrame:
        materialize(df)
        outer_scope.append(current_scope.pop())
        return outer_scope[-1]

    token = _scoped_scratch_tables.set(current_scope)
    try:
        yield materialize_in_outer_scope
    finally:
        _scoped_scratch_tables.reset(token)
        release(*current_scope)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for the duration of the block. Partitions on a lost executor are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
