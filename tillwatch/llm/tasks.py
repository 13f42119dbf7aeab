"""Helpers for running Arrow code in Spark tasks, on chunks that fit in worker memory."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.llm.arrays import change_mask, list_lengths
from tillwatch.llm.documents import columns_except
from tillwatch.session import get_unset_defaults
from tillwatch.sources import files
from tillwatch.sources.scratch import create_scratch_directory

Columns = Mapping[str, pa.Array | np.ndarray | list]

CHUNK_BYTES = 2 << 20
# Fixed overhead added to each row's estimated size, which also bounds the row count of a chunk.
_ROW_BYTES = 256
# Use less than Spark's 64 MB default, since the JVM and the worker hold several copies of each batch.
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * CHUNK_BYTES)}


def split_batch(
    batch: pa.RecordBatch, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split `batch` at row boundaries into evenly sized slices of about `chunk_bytes` bytes."""
    row_sizes = np.full(batch.num_rows, _ROW_BYTES)
    for column in batch.columns:
        if pa.types.is_list(column.type):
            row_sizes += list_lengths(column)
        elif column.type in (pa.string(), pa.large_string()):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    byte_offsets = np.cumsum(row_sizes) - row_sizes
    total_bytes = max(row_sizes.sum(), 1)
    chunk_starts = np.flatnonzero(
        change_mask(byte_offsets * round(total_bytes / chunk_bytes) // total_bytes)
    )
    for start, end in pairwise([*chunk_starts, batch.num_rows]):
        yield batch.slice(start, end - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per run of equal values in the integer column `key`. The caller must bound the run size."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        for start, end in pairwise([*np.flatnonzero(change_mask(keys)), len(keys)]):
            if buffer and buffer[0][key][0].as_py() != keys[start]:
                yield pa.concat_batches(buffer)
                buffer = []
            buffer.append(batch.slice(start, end - start))
    if buffer:
        yield pa.concat_batches(buffer)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches. It must yield named columns matching `schema`."""
    _configure_executors(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to each chunk of about `chunk_bytes` bytes and return the resulting rows."""
    return map_partitions(
        df,
        lambda batches: (func(c) for b in batches for c in split_batch(b, chunk_bytes)),
        schema,
    )


def with_computed_columns(
    df: DataFrame,
    func: Callable[..., Columns],
    inputs: Sequence[Column],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns that `func` computes from Arrow arrays of `inputs`, overwriting any of the same name.

    Only `inputs` are serialized to Python, so the other columns may be of any type.
    """
    _configure_executors(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def compute(*arrays: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(arrays), names=[str(index) for index in range(len(arrays))]
        )
        results = [
            _to_record_batch(func(*chunk.columns), arrow_schema)
            for chunk in split_batch(batch, chunk_bytes)
        ]
        return pa.concat_batches(results).to_struct_array()

    # Unpack the struct with a generator so that a downstream filter on its fields cannot re-evaluate the UDF.
    return df.select(
        *columns_except(df, spark_schema.names), F.inline(F.array(compute(*inputs)))
    )


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name]).cast(field.type) for field in schema],
        schema=schema,
    )


def _configure_executors(spark: SparkSession) -> None:
    """Ship the package and, if unset, set the Arrow batch size session-wide, since it is read at execution time."""
    _distribute_package(spark.sparkContext)
    for key, value in get_unset_defaults(spark, _ARROW_BATCH_CONF).items():
        spark.conf.set(key, value)


@cache
def _distribute_package(sc: SparkContext) -> None:
    """Make this package importable on the executors, whether or not it is installed there."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    spark = SparkSession.active()
    path = f"{create_scratch_directory(spark, 'code').path}/{package_dir.name}.zip"
    files.write_file(spark, path, buffer.getvalue())
    sc.addPyFile(path)
