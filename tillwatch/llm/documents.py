"""Helpers for document tables. Operators require only an integer `doc_id` column and a `text` column.

Both columns are nullable, and ids need not be unique. Null text is treated as empty. Null ids are
treated as a single id that sorts first. Rows with the same id are distinguished by a text hash,
`variant`, so that results computed separately can be joined back to exactly the right rows.

Most operators scan their input more than once, and task retries require deterministic input.
Pass a stored table, or call `materialize` on the input first.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_ID_SENTINEL = -(2**63)
DOCUMENT_KEY = ["id", "variant"]


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string and replace nulls with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def document_key_columns() -> list[Column]:
    """Return the non-null document key columns, `id` and `variant`."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL)).alias("id"),
        F.xxhash64(text_or_empty()).alias("variant"),
    ]


def to_doc_id(column: Column) -> Column:
    """Convert an `id` back to a `doc_id`, mapping the sentinel to null."""
    return F.when(column != NULL_ID_SENTINEL, column)


def select_keyed_text(documents: DataFrame) -> DataFrame:
    """Select `id`, `variant` and `text` for every row."""
    return documents.select(*document_key_columns(), text_or_empty().alias("text"))


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return all columns except those in `names`, matched case-insensitively."""
    excluded = {name.lower() for name in names}
    return [
        F.col(f"`{name.replace('`', '``')}`")
        for name in df.columns
        if name.lower() not in excluded
    ]


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column of `df`."""
    return "result".ljust(max(map(len, df.columns)) + 1, "_")


def apply_results(
    documents: DataFrame,
    results: DataFrame,
    transform: Callable[[DataFrame, Column], DataFrame],
) -> DataFrame:
    """Left join `results` to `documents`, then call `transform` with the joined rows and the result struct column.

    The struct is null for unmatched documents. `results` must have at most one row per `id` and `variant`.
    """
    result_name = unused_column_name(documents)
    result_col = F.col(result_name)
    join_conditions = [
        column == result_col[key]
        for key, column in zip(DOCUMENT_KEY, document_key_columns(), strict=True)
    ]
    return transform(
        documents.join(
            results.select(F.struct("*").alias(result_name)), join_conditions, "left"
        ),
        result_col,
    ).drop(result_name)
