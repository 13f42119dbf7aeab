"""Exact deduplication using most-significant-digit (MSD) radix partitioning. Texts are compared by bytes, not by hash.

All documents start in one bucket. Each level splits every bucket on the next few bytes of text
(the radix digit). A document is resolved once it is the only one in its bucket or its text is
exhausted. Unresolved documents carry only their remaining suffix to the next level. The digit width
grows at each level, so the number of levels is logarithmic in the length of the longest common prefix.
"""

from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.documents import columns_except, text_or_empty
from tillwatch.operators.joins import lookup_join
from tillwatch.sources.scratch import materialize, release

_DIGIT_GROWTH = 32
_WIDEST_DIGIT = 1 << 20
_RESULT_COLUMNS = ("keep_id", "group_size", "kept")


def mark_exact_duplicates(
    documents: DataFrame, fold_case: bool = False, first_digit_bytes: int = 128
) -> DataFrame:
    """Flag exact duplicates, returning every row with `text` dropped and `keep_id`, `group_size` and `kept` added.

    In each group of identical texts, the row with the largest `doc_id` is kept: `keep_id` is its id and
    `group_size` is the group's row count. `fold_case` ignores ASCII case; no other normalisation is applied.

    Null text is treated as empty, and null ids rank lowest. Repeated rows are each counted, and all
    rows with the largest id are marked `kept`. Empty input produces an empty result. Output columns
    replace input columns of the same name.
    """
    pending_df = documents.select(
        F.struct(*columns_except(documents, ("text", *_RESULT_COLUMNS))).alias("row"),
        F.col("doc_id").cast("long"),
        F.lit(0).cast("long").alias("bucket"),
        text_or_empty().cast("binary").alias("rest"),
    )
    resolved_dfs, digit_bytes = [], first_digit_bytes
    while not resolved_dfs or not pending_df.isEmpty():
        level_df = _split_buckets(pending_df, digit_bytes, fold_case)
        resolved_dfs.append(level_df.filter(F.isnull("rest")))
        pending_df = level_df.filter(F.isnotnull("rest")).drop("keep_id", "group_size")
        digit_bytes = min(digit_bytes * _DIGIT_GROWTH, _WIDEST_DIGIT)
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return reduce(DataFrame.union, resolved_dfs).select(
        "row.*", "keep_id", "group_size", is_kept
    )


def ascii_lower(column: Column) -> Column:
    """Lowercase the ASCII letters in a binary column, leaving other bytes unchanged."""

    @F.arrow_udf("binary")
    def lower(values: pa.Array) -> pa.Array:
        return pc.ascii_lower(values.cast(pa.binary()).view(pa.string())).view(
            pa.binary()
        )

    return lower(column)


def _split_buckets(df: DataFrame, digit_bytes: int, fold_case: bool) -> DataFrame:
    """Run one radix pass, assigning rows to child buckets and setting `rest` to null for resolved rows.

    Bucket counts use map-side aggregation before the shuffle, and skewed buckets are salted in the join.
    """
    digit = F.substring("rest", 1, digit_bytes)
    keyed_df = df.withColumn("digit", ascii_lower(digit) if fold_case else digit)
    shared_buckets_df = materialize(
        keyed_df.groupBy("bucket", "digit")
        .agg(F.count("*").alias("size"), F.max("doc_id").alias("largest_id"))
        .filter(F.col("size") > 1)
        .withColumn("child", F.monotonically_increasing_id())
    )
    is_unresolved = F.isnotnull("child") & (F.length("digit") == digit_bytes)
    level_df = materialize(
        lookup_join(
            keyed_df, shared_buckets_df, ["bucket", "digit"], ["doc_id"], "left"
        ).select(
            "row",
            "doc_id",
            F.col("child").alias("bucket"),
            F.when(is_unresolved, F.substr("rest", F.lit(digit_bytes + 1))).alias(
                "rest"
            ),
            F.coalesce("largest_id", "doc_id").alias("keep_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
        )
    )
    release(shared_buckets_df)
    return level_df
