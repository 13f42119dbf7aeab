"""Pack documents into training sequences by solving a cutting-stock problem.

Documents longer than a sequence are split into pieces. A linear program over the histogram of piece
sizes decides how many sequences use each pattern of sizes, and the n-th piece of a size is assigned
to the n-th slot for that size. Only the histogram is collected to the driver, and its size does not
depend on the data.

Some sizes cannot fill a sequence in any combination, such as many copies of a text just over half
the sequence length. The least-filled patterns are then compacted: concatenated without padding and
split at sequence boundaries.
"""

import os
from collections import Counter
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillwatch.llm.arrays import (
    list_lengths,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from tillwatch.llm.cutting_stock import plan_bins
from tillwatch.llm.documents import columns_except, text_or_empty
from tillwatch.llm.tasks import Columns, map_chunks
from tillwatch.llm.text import Words, unflatten_bytes
from tillwatch.llm.tokens import WordCache
from tillwatch.session import get_shuffle_parallelism
from tillwatch.sources.scratch import materialize

_TOKEN_DTYPE = np.dtype("<u4")
# Bounds the histogram and the broadcast table of rank offsets, which have one row per size and salt bucket.
_MAX_SALT_BUCKETS = 1024
# A tokenizer is treated as whitespace-insensitive if it encodes this text the same whole and word by word.
_PROBE_TEXT = "It's  a\ttest,\n\n of 12 3 words. "


class _PatternRun(NamedTuple):
    """A `pattern` of sizes repeated `copies` times, with start positions `stride` apart."""

    pattern: tuple[int, ...]
    copies: int
    stride: int


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str | Path, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split the result every `capacity` tokens.

    Returns one row per piece: `doc_id`, `start`, `length`, `doc_tokens`, and `ids` as little-endian uint32 bytes.
    A null or empty text yields only `end_id`. Every row is treated as a document, even if its id is
    null or duplicated. Other columns are ignored.
    """
    tokenizer_json = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_chunk(chunk: pa.RecordBatch) -> Columns:
        encoded = _get_encoder(tokenizer_json.value).encode(chunk["text"])
        lengths = list_lengths(encoded)
        ids = np.insert(
            encoded.flatten().to_numpy().astype(_TOKEN_DTYPE),
            np.cumsum(lengths),
            end_id,
        )
        piece_counts = lengths // capacity + 1
        doc_idx = parent_indices(piece_counts)
        start = capacity * concat_ranges(np.zeros_like(piece_counts), piece_counts)
        offsets = np.append(lengths_to_offsets(lengths + 1)[doc_idx] + start, len(ids))
        return {
            "doc_id": chunk["doc_id"].take(doc_idx),
            "start": start,
            "length": np.diff(offsets),
            "doc_tokens": lengths[doc_idx] + 1,
            "ids": unflatten_bytes(ids, offsets * _TOKEN_DTYPE.itemsize),
        }

    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    return map_chunks(
        texts,
        tokenize_chunk,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def assign_sequences(
    pieces: DataFrame,
    capacity: int = 2048,
    max_sizes: int = 512,
    max_padding: float = 0.005,
    condense: Callable[[Column], Column] = lambda ids: ids,
) -> DataFrame:
    """Assign each piece from `tokenize_into_pieces` a `sequence_id` and an `offset` within that sequence.

    Both start at 0, and the pieces of a sequence are contiguous.

    Lengths are rounded up to at most `max_sizes` size classes, trading a little padding for a faster
    linear program. Pieces are kept whole as long as the sequence count exceeds the minimum for those
    sizes by no more than the fraction `max_padding`. Otherwise, just enough pieces are split again,
    each into two rows with their own `start`, `length` and `ids`.

    `condense` transforms the output `ids`, for example into a checksum. For size classes that are
    never split, it is applied before the shuffle.

    Other columns pass through unless an output column replaces them. Pieces of the same size are ranked
    by hash, duplicate pieces each get their own slot, and empty input produces an empty result.
    """
    spark = pieces.sparkSession
    tokens_per_unit = -(-capacity // max_sizes)
    capacity_units = capacity // tokens_per_unit
    length = F.col("length")
    size = F.when(
        length.between(1, capacity),
        F.least(F.ceil(length / tokens_per_unit), F.lit(capacity_units)),
    )
    # Plan on narrow columns only, so that the token ids are shuffled at most once.
    staged_pieces = materialize(
        pieces.select(
            F.struct(*columns_except(pieces, ("sequence_id", "offset"))).alias("piece"),
            F.monotonically_increasing_id().alias("number"),
            F.xxhash64("doc_id", "start").alias("draw"),
            size.otherwise(
                F.raise_error(f"pieces must hold 1 to {capacity} tokens")
            ).alias("size"),
            length,
        )
    )
    ranked, demand = _rank_within_sizes(staged_pieces.drop("piece"), capacity_units)
    runs = _compact_plan(plan_bins(demand), capacity_units, max_padding)
    placements = F.broadcast(spark.createDataFrame(_build_placement_table(runs)))
    rank_in_run = "(rank - first_rank)"
    parts = (
        ranked.join(placements, "size")
        .filter(F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
        .withColumn(
            "place",
            F.expr(
                f"first_place + ({rank_in_run} div per_copy) * stride + ({rank_in_run} % per_copy) * size"
            ),
        )
        .select(
            "number",
            "place",
            F.inline(_split_at_sequence_boundary(capacity_units, tokens_per_unit)),
        )
        .withColumn(
            "offset",
            F.sum(length).over(Window.partitionBy("sequence_id").orderBy("place"))
            - length,
        )
    )
    may_be_split = F.col("size").isin(
        sorted(
            {
                size
                for run in runs
                if run.stride < capacity_units
                for size in run.pattern
            }
        )
    )
    return _join_piece_data(parts, staged_pieces, may_be_split, condense)


def build_sequences(
    assigned_pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate assigned pieces into one row per sequence: `sequence_id`, ordered `piece_lengths` and `ids`.

    Sequences are padded to `capacity` with `pad_id`, unless their length is a power of two.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    grouped = assigned_pieces.groupBy("sequence_id").agg(
        pieces, F.sum("length").alias("tokens")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded = F.rpad(
        ids,
        capacity * _TOKEN_DTYPE.itemsize,
        F.lit(pad_id.to_bytes(_TOKEN_DTYPE.itemsize, "little")),
    )
    ids = F.when(F.bit_count("tokens") == 1, ids).otherwise(padded)
    return grouped.select(
        "sequence_id", F.col("pieces.length").alias("piece_lengths"), ids.alias("ids")
    )


def _rank_within_sizes(
    pieces: DataFrame, max_size: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the pieces with a zero-based `rank` within their size class, and the piece count per size.

    The window is salted by `lane` to avoid skew, so that no single task sorts all pieces of a common size.
    """
    spark = pieces.sparkSession
    counts = np.zeros(
        (max_size + 1, min(get_shuffle_parallelism(spark), _MAX_SALT_BUCKETS)), np.int64
    )
    salted = pieces.withColumn("lane", F.pmod("draw", F.lit(counts.shape[1])))
    size, salt, count = (
        column.to_numpy()
        for column in salted.groupBy("size", "lane").count().toArrow().columns
    )
    counts[size, salt] = count
    rank_offsets = pa.table(
        {
            "size": size,
            "lane": salt,
            "before": counts.cumsum(axis=1)[size, salt] - count,
        }
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("size", "lane").orderBy("draw", "number")
    )
    with_offsets = salted.join(
        F.broadcast(spark.createDataFrame(rank_offsets)), ["size", "lane"]
    )
    return with_offsets.withColumn(
        "rank", F.col("before") + rank_in_bucket - 1
    ), counts.sum(axis=1)


def _compact_plan(
    plan: Counter[tuple[int, ...]], capacity_units: int, max_padding: float
) -> list[_PatternRun]:
    """Convert a plan to runs, compacting as few copies as needed to meet `max_padding` and placing those last."""
    used_units = sum(sum(pattern) * copies for pattern, copies in plan.items())
    max_sequences = -(-used_units // capacity_units) + int(
        max_padding * used_units / capacity_units
    )
    excess_units = (plan.total() - max_sequences) * capacity_units
    aligned_runs, compacted_runs = [], []
    for pattern in sorted(plan, key=lambda pattern: (sum(pattern), pattern)):
        free_units = capacity_units - sum(pattern)
        copies = (
            min(plan[pattern], -(-excess_units // free_units))
            if excess_units > 0
            else 0
        )
        excess_units -= copies * free_units
        aligned_runs.append(
            _PatternRun(pattern, plan[pattern] - copies, capacity_units)
        )
        compacted_runs.append(_PatternRun(pattern, copies, sum(pattern)))
    return [run for run in aligned_runs[::-1] + compacted_runs if run.copies]


def _build_placement_table(runs: list[_PatternRun]) -> pa.Table:
    """Map each size in each run to its range of ranks and their positions in the concatenated sequences."""
    rows, next_rank, run_start = [], Counter(), 0
    for pattern, copies, stride in runs:
        position = run_start
        for size, per_copy in Counter(pattern).items():
            rows.append(
                (
                    size,
                    next_rank[size],
                    next_rank[size] + copies * per_copy - 1,
                    per_copy,
                    position,
                    stride,
                )
            )
            next_rank[size] += copies * per_copy
            position += size * per_copy
        run_start += copies * stride
    column_names = [
        "size",
        "first_rank",
        "last_rank",
        "per_copy",
        "first_place",
        "stride",
    ]
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(column_names)).T), column_names
    )


def _split_at_sequence_boundary(capacity_units: int, tokens_per_unit: int) -> Column:
    """Return one part per piece, or two if it crosses a sequence boundary; `skipped` is the offset in the piece."""
    sequence_id = F.expr(f"place div {capacity_units}")
    remaining_units = capacity_units - F.col("place") % capacity_units
    length = F.col("length")

    def build_part(sequence_id: Column, token_offset: Column, length: Column) -> Column:
        return F.struct(
            sequence_id.alias("sequence_id"),
            token_offset.alias("skipped"),
            length.alias("length"),
        )

    head_length = remaining_units * tokens_per_unit
    zero = F.lit(0).cast("long")
    split_parts = F.array(
        build_part(sequence_id, zero, head_length),
        build_part(sequence_id + 1, head_length, length - head_length),
    )
    return F.when(F.col("size") > remaining_units, split_parts).otherwise(
        F.array(build_part(sequence_id, zero, length))
    )


def _join_piece_data(
    parts: DataFrame,
    staged_pieces: DataFrame,
    may_be_split: Column,
    condense: Callable[[Column], Column],
) -> DataFrame:
    """Join each part to its source piece and slice `ids` to the part's token range."""
    ids = F.col("piece.ids")
    length = F.col("length")
    token_offset = F.col("skipped")
    pieces = staged_pieces.select(
        "number",
        F.col("piece")
        .withField("ids", F.when(~may_be_split, condense(ids)))
        .alias("piece"),
        F.when(may_be_split, ids).alias("uncut"),
    )
    part_ids = F.substr(
        "uncut",
        token_offset * _TOKEN_DTYPE.itemsize + 1,
        length * _TOKEN_DTYPE.itemsize,
    )
    part = (
        F.col("piece")
        .withField("start", F.col("piece.start") + token_offset)
        .withField("length", length)
        .withField("ids", F.coalesce(ids, condense(part_ids)))
    )
    return (
        pieces.join(parts, "number")
        .withColumn("piece", part)
        .select("piece.*", "sequence_id", "offset")
    )


class _Encoder:
    """Wrapper for any `tokenizers` model. Encodes per word if it is whitespace-insensitive, otherwise per text."""

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        text_ids, *word_ids = self._encode([_PROBE_TEXT, *_PROBE_TEXT.split()])
        self._by_word = text_ids == sum(word_ids, [])
        self._cache = WordCache(self._encode)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._by_word:
            return self._cache.ids(texts, np.ones(len(texts), np.int64))
        words = Words(texts)
        return self._cache.ids(words.values, words.counts)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


@lru_cache(maxsize=1)
def _get_encoder(tokenizer_json: str) -> _Encoder:
    return _Encoder(tokenizer_json)
