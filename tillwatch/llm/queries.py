"""The corpus operators with their production settings, over a folder with `documents.parquet` and `pages.parquet`.

Each takes `(spark, data_dir)` and reports on every row, with digests in place of bulky texts and
ids. Where plain SQL can say what a query returns, a constant beside it does, in DuckDB's dialect.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm import bpe
from tillwatch.llm.documents import text_or_empty
from tillwatch.llm.exact_dedup import ascii_lower, mark_exact_duplicates
from tillwatch.llm.html.extraction import extract_main_text
from tillwatch.llm.language_id import fit_language_model, identify_languages
from tillwatch.llm.licenses import scan_licenses
from tillwatch.llm.line_dedup import drop_repeated_lines
from tillwatch.llm.near_dedup import SimilaritySettings, mark_near_duplicates
from tillwatch.llm.packing import assign_sequences, tokenize_into_pieces
from tillwatch.llm.quality import evaluate_quality
from tillwatch.llm.substring_dedup import remove_repeated_passages
from tillwatch.llm.tokens import resolve_tokenizer_path

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 1

_PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)
_LOWER_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 3-word shingles and an 85% similarity threshold."""
    return mark_near_duplicates(
        read_documents(spark, data_dir),
        SimilaritySettings(shingle_words=3, min_percent=85, band_bins=7),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token training sequences and return each piece's position."""
    packed_df = assign_sequences(
        _pieces(read_documents(spark, data_dir)), SEQUENCE_TOKENS, condense=F.crc32
    )
    return packed_df.withColumnRenamed("ids", "ids_crc32").select(*_PIECE_COLUMNS)


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages_df = spark.read.parquet(f"{data_dir}/pages.parquet")
    return extract_main_text(pages_df).select("page_id", "url", "text", "n_chars")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect license notices in documents."""
    return scan_licenses(read_documents(spark, data_dir))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and `kept` flag."""
    return evaluate_quality(
        read_documents(spark, data_dir).select("doc_id", "text", "lang")
    ).drop("text", "lang")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents and summarize each document's remaining text."""
    deduped_df = drop_repeated_lines(
        read_documents(spark, data_dir), min_length=40, min_documents=5
    )
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256")
    )


LINE_DEDUP_SQL = rf"""
WITH lines AS (
    SELECT doc_id, unnest(lines) AS text, generate_subscripts(lines, 1) AS position
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents)
), keyed AS (
    SELECT *, regexp_replace({_LOWER_SQL}, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS key FROM lines
), judged AS (
    SELECT *, length(key) >= 40 AND count(DISTINCT doc_id) OVER same >= 5 AND doc_id < max(doc_id) OVER same AS goes
    FROM keyed WINDOW same AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
    sha256(coalesce(string_agg(text, chr(10) ORDER BY position) FILTER (NOT goes), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training to measure accuracy."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    documents = read_documents(spark, data_dir).withColumn("held_out", is_held_out)
    predictions_df = identify_languages(
        documents, fit_language_model(documents.filter(~F.col("held_out")))
    )
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded text."""
    return bpe.round_trip(
        read_documents(spark, data_dir), resolve_tokenizer_path("byte_bpe_50k.json")
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("token_ids").cast("array<string>"), ",")).alias(
            "ids_sha256"
        ),
        _sha256("decoded").alias("decoded_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows that occur in an earlier document and summarize each document's remaining text."""
    deduped_df = remove_repeated_passages(read_documents(spark, data_dir), window=13)
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text).alias("kept_sha256")
    )


SUBSTRING_DEDUP_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position, len(words) AS n_words
    FROM (SELECT doc_id, regexp_extract_all(text, '[^ \t-\r]+') AS words FROM documents)
), windows AS (
    SELECT *, array_to_string(list(word) OVER ahead, ' ') AS phrase
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), repeats AS (
    SELECT *, position + 12 <= n_words AND min(doc_id) OVER (PARTITION BY phrase) < doc_id AS repeated FROM windows
), judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY position ROWS 12 PRECEDING) AS goes FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and flag the document to keep in each group."""
    digest = _sha256(ascii_lower(text_or_empty().cast("binary"))).alias("text_sha256")
    grouped_df = mark_exact_duplicates(
        read_documents(spark, data_dir).select("doc_id", "text", digest), fold_case=True
    )
    return grouped_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


EXACT_DEDUP_SQL = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept, sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWER_SQL} AS lowered FROM documents) WINDOW same AS (PARTITION BY lowered)
"""


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `documents.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def pack_documents(documents: DataFrame) -> DataFrame:
    """Tokenize and pack `documents`, returning each piece with its sequence position and token id checksum."""
    packed_df = assign_sequences(_pieces(documents), SEQUENCE_TOKENS)
    return packed_df.withColumn("ids_crc32", F.crc32("ids")).select(
        *_PIECE_COLUMNS, "ids"
    )


def _pieces(documents: DataFrame) -> DataFrame:
    return tokenize_into_pieces(
        documents,
        resolve_tokenizer_path("word_bpe_49k.json"),
        END_OF_DOCUMENT_ID,
        SEQUENCE_TOKENS,
    )


def _sha256(column: Column | str) -> Column:
    return F.sha2(column, 256)
