"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but
the last preserve the input columns and keep `n_chars`, if present, in sync with the text.

The first stage drops rows with null or empty text. Documents emptied by a later stage are dropped too.
The third stage keeps one copy of each duplicate row. Null ids sort first, extra columns pass through
regardless of their names, and empty input produces empty output.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.documents import columns_except
from tillwatch.llm.line_dedup import drop_repeated_lines
from tillwatch.llm.near_dedup import drop_near_duplicates
from tillwatch.llm.packing import build_sequences
from tillwatch.llm.quality import fit_references, evaluate_quality
from tillwatch.llm.queries import SEQUENCE_TOKENS, pack_documents, read_documents
from tillwatch.llm.substring_dedup import remove_repeated_passages
from tillwatch.session import build_session
from tillwatch.sources.scratch import release, releasing


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    lang = F.col("others")["lang"] if "lang" in docs.columns else F.lit(None)
    evaluated_df = evaluate_quality(
        _nest_columns(docs).withColumn("lang", lang), fit_references(docs)
    )
    return _unnest_columns(evaluated_df.filter("kept"), docs, {"text": F.col("text")})


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents, keeping them only in the last document."""
    return _apply_text_operator(docs, drop_repeated_lines, "n_dropped")


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (5-word shingles, at least 80% similarity)."""
    return drop_near_duplicates(docs)


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 13 or more words that also appear in an earlier document."""
    return _apply_text_operator(docs, remove_repeated_passages, "n_removed")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks of token ids and assign each a position in a 2,048-token sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("substring_dedup", dedup_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        with releasing() as materialize:
            previous_docs, docs = docs, materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


def main() -> None:
    """Write the padded training sequences of a folder's documents."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the sequences, as Parquet")
    args = parser.parse_args()
    build_sequences(run(build_session(), args.data_dir), SEQUENCE_TOKENS).write.parquet(
        args.output
    )


def _apply_text_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], removed_count_col: str
) -> DataFrame:
    """Apply an operator that removes text and reports the count per document in `removed_count_col`."""
    changed = F.col(removed_count_col) > 0
    cleaned_df = operator(_nest_columns(docs)).filter(
        ~changed | F.col("text").rlike(r"\S")
    )
    n_chars = F.when(changed, F.length("text")).otherwise(F.col("others")["n_chars"])
    return _unnest_columns(
        cleaned_df,
        docs,
        {"text": F.when(F.col("has_text"), F.col("text")), "n_chars": n_chars},
    )


def _nest_columns(docs: DataFrame) -> DataFrame:
    """Nest pass-through columns in a struct so operator outputs with the same name cannot overwrite them."""
    passthrough = F.struct(*columns_except(docs, ["text"]))
    return docs.select(
        "doc_id",
        "text",
        F.isnotnull("text").alias("has_text"),
        passthrough.alias("others"),
    )


def _unnest_columns(
    nested_df: DataFrame, docs: DataFrame, overrides: dict[str, Column]
) -> DataFrame:
    return nested_df.select(
        [
            overrides.get(name, F.col("others")[name]).alias(name)
            for name in docs.columns
        ]
    )


if __name__ == "__main__":
    main()
