"""Helpers for building small test corpora. All generated text is synthetic."""

import random
import re
import string
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_STOP_WORDS = "the of and to a in is that it was".split()
_SYLLABLES = "ba ren ti mor sel un da ki lo fen gra pu ves ach ol wi".split()

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = "id variant row piece size node rest bucket others result result_ kept n_words n_dropped a.b".split()


def generate_prose(seed: int, n_words: int = 120, words_per_line: int = 15) -> str:
    """Generate sentences of synthetic words, one sentence per line."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.35
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line]).capitalize() + "."
        for start in range(0, n_words, words_per_line)
    )


def replace_random_words(text: str, n_replacements: int, seed: int) -> str:
    """Replace `n_replacements` randomly chosen words in `text` with new ones."""
    rng = random.Random(seed)
    words = split_words(text)
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"new{rng.getrandbits(40)}"
    return " ".join(words)


def make_edge_case_documents() -> list[Document]:
    """Return rows covering null, empty, blank and very long text, unusual whitespace, null ids, and duplicate ids and rows."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "one"),
        (9005, "ONE"),
        (9006, "Émile Ünal İstanbul 東京 🙂 \x00 a\x1cb c"),
        (9007, "émile ünal İstanbul 東京 🙂 \x00 A\x1cB C"),
        (9008, "x" * 200_000),
        (9009, generate_prose(-1, 60_000)),
        (9010, generate_prose(-1, 60_000) + " tail"),
        (9011, "again " * 500),
        (9012, generate_prose(9012)),
        (9012, generate_prose(9012)),
        (9013, generate_prose(9013)),
        (9013, generate_prose(9014)),
        (None, generate_prose(9014)),
        (None, None),
        (-5, generate_prose(9013).replace(" ", "\t ").replace("\n", "\r\n")),
        (2**62, generate_prose(9012)),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[Document], n_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from `rows`, with extra columns that exercise column name collisions."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    extra_columns = [F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return (
        spark.createDataFrame(table)
        .repartition(n_partitions)
        .select("*", *extra_columns)
    )


def read_sample_documents(data_dir: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/documents.parquet").to_pylist()


def count_tuples(df: DataFrame, *columns: str) -> Counter[tuple]:
    """Count the occurrences of each combination of values in `columns`."""
    return Counter(map(tuple, df.select(*columns).collect()))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def id_order(doc_id: int | None) -> float:
    """Return a sort key that orders null ids first."""
    return float("-inf") if doc_id is None else doc_id
