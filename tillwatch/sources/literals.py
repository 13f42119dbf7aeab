"""Small DataFrames built from literals. They are part of the query plan, so they need no Python worker."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return (
        spark.range(0)
        .select(
            [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )


def create_single_column_df(
    spark: SparkSession, column_name: str, values: Iterable[object]
) -> DataFrame:
    """Create a single-column DataFrame with one row per value."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(column_name)
    )
