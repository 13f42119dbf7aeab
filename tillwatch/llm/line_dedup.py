"""Deduplicate boilerplate lines by sorting line hashes and encoding the results as compressed bitmaps.

Only 128-bit hashes are sorted, never text. They are range-partitioned by hash, document and
position to avoid skew: a line found in a third of all documents spreads over a third of the partitions.
Each task makes one pass over its partition. Within a run of equal hashes, the line is kept in the
first document and dropped from the rest. A partition's first and last runs may continue in adjacent
partitions, so only the leading documents of those two runs are deferred to a second pass.
"""

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.arrays import (
    change_mask,
    list_lengths,
    lengths_to_offsets,
    parent_indices,
    segment_sums,
)
from tillwatch.llm.documents import (
    DOCUMENT_KEY,
    apply_results,
    select_keyed_text,
    text_or_empty,
)
from tillwatch.llm.tasks import (
    Columns,
    map_chunks,
    map_partitions,
    with_computed_columns,
)
from tillwatch.llm.text import as_bytes, join_parts
from tillwatch.sources.scratch import materialize, release

_OCCURRENCE_SCHEMA = "high long, low long, id long, variant long, position int"


def build_keep_bitmaps(
    documents: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Return `id`, `variant` and `keep_bitmap` for each document that has lines to drop.

    Texts are split on line feeds. The deduplication key is the line with surrounding whitespace
    trimmed and ASCII letters lowercased. If a key has at least `min_length` code points and appears in
    at least `min_documents` documents, only the document with the largest `doc_id` keeps it, including
    any repeats there. Rows that share an id count as one document, and null ids sort lowest.

    Each bitmap is DEFLATE-compressed and has one bit per line, set if the line is kept.
    Lines beyond the end of the bitmap are kept.
    """
    line_hashes_df = materialize(
        map_chunks(
            select_keyed_text(documents),
            partial(_hash_lines, min_length),
            _OCCURRENCE_SCHEMA,
        )
    )
    sort_keys = [
        F.col("high"),
        F.col("low"),
        F.desc("id"),
        F.col("variant"),
        F.col("position"),
    ]
    sorted_df = line_hashes_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    candidates_df = materialize(
        map_partitions(
            sorted_df,
            partial(_find_duplicate_candidates, min_documents),
            f"{_OCCURRENCE_SCHEMA}, certain boolean",
        )
    )

    hash_window = Window.partitionBy("high", "low")
    boundary_duplicates_df = (
        candidates_df.filter(~F.col("certain"))
        .withColumn("rank", F.dense_rank().over(hash_window.orderBy(F.desc("id"))))
        .withColumn("documents", F.max("rank").over(hash_window))
        .filter((F.col("rank") > 1) & (F.col("documents") >= min_documents))
    )
    duplicates_df = candidates_df.filter("certain").union(
        boundary_duplicates_df.select(candidates_df.columns)
    )
    drop_positions_df = duplicates_df.groupBy(DOCUMENT_KEY).agg(
        F.collect_set("position").alias("dropped")
    )
    bitmaps_df = materialize(
        with_computed_columns(
            drop_positions_df, _encode_bitmaps, [F.col("dropped")], "keep_bitmap binary"
        ).drop("dropped")
    )
    release(line_hashes_df, candidates_df)
    return bitmaps_df


def apply_bitmaps(documents: DataFrame, bitmaps_df: DataFrame) -> DataFrame:
    """Filter the lines of each row's `text` by its bitmap, adding `n_lines` (before filtering) and `n_dropped`.

    A null or empty text counts as one empty line and is returned as an empty string. Output columns
    overwrite input columns of the same name.
    """

    def rewrite_text(df: DataFrame, result: Column) -> DataFrame:
        schema = "text string, n_lines long, n_dropped long"
        return with_computed_columns(
            df, _filter_lines, [text_or_empty(), result["keep_bitmap"]], schema
        )

    return apply_results(documents, bitmaps_df, rewrite_text)


def drop_repeated_lines(
    documents: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Remove boilerplate lines by running `build_keep_bitmaps` followed by `apply_bitmaps`.

    Duplicate rows get identical results, and empty input produces empty output.
    """
    return apply_bitmaps(
        documents, build_keep_bitmaps(documents, min_length, min_documents)
    )


def _hash_lines(min_length: int, chunk: pa.RecordBatch) -> Columns:
    lines = pc.split_pattern(pc.ascii_lower(chunk["text"]), "\n")
    keys = pc.ascii_trim_whitespace(lines.flatten())
    line_counts = list_lengths(lines)
    eligible_idx = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
    hash_halves = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, as_bytes(keys.take(eligible_idx)))),
        np.int64,
    )
    row_idx = parent_indices(line_counts)[eligible_idx]
    document_keys = {name: chunk[name].take(row_idx) for name in DOCUMENT_KEY}
    return {
        "high": hash_halves[::2],
        "low": hash_halves[1::2],
        **document_keys,
        "position": eligible_idx - lengths_to_offsets(line_counts)[row_idx],
    }


def _find_duplicate_candidates(
    min_documents: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield a sorted partition's confirmed duplicates (`certain`) and boundary rows needing a cross-partition check."""

    def with_certain_flag(rows: pa.RecordBatch, is_certain: np.ndarray) -> Columns:
        return {
            **{name: rows[name] for name in rows.column_names},
            "certain": is_certain,
        }

    pending_rows = first_hash = None
    for batch in batches:
        rows = (
            batch if pending_rows is None else pa.concat_batches([pending_rows, batch])
        )
        rows = rows.filter(change_mask(*(column.to_numpy() for column in rows.columns)))
        high = rows["high"].to_numpy()
        low = rows["low"].to_numpy()
        first_hash = first_hash or (high[0], low[0])

        is_new_hash = change_mask(high, low)
        is_new_document = change_mask(high, low, rows["id"].to_numpy())
        run_idx = np.cumsum(is_new_hash) - 1
        document_seq = np.cumsum(is_new_document)
        rank = document_seq - document_seq[is_new_hash][run_idx]
        is_frequent = np.bincount(run_idx[is_new_document])[run_idx] >= min_documents

        is_pending = (rank < min_documents) & (run_idx == run_idx[-1])
        is_boundary = (
            (rank < min_documents) & (high == first_hash[0]) & (low == first_hash[1])
        )
        should_emit = ~is_pending & (is_boundary | (is_frequent & (rank > 0)))
        pending_rows = rows.filter(is_pending)
        yield with_certain_flag(rows.filter(should_emit), ~is_boundary[should_emit])
    if pending_rows is not None:
        yield with_certain_flag(pending_rows, np.zeros(pending_rows.num_rows, bool))


def _encode_bitmaps(dropped: pa.Array) -> Columns:
    bitmaps = []
    for positions in dropped.to_numpy(zero_copy_only=False):
        keep_mask = np.ones((positions.max() // 8 + 1) * 8, bool)
        keep_mask[positions] = False
        bitmaps.append(zlib.compress(np.packbits(keep_mask), wbits=-zlib.MAX_WBITS))
    return {"keep_bitmap": bitmaps}


def _filter_lines(texts: pa.Array, bitmaps: pa.Array) -> Columns:
    lines = pc.split_pattern(texts, "\n")
    line_counts = list_lengths(lines)
    offsets = lengths_to_offsets(line_counts)
    keep_mask = np.ones(offsets[-1], bool)
    for start, count, bitmap in zip(
        offsets, line_counts, as_bytes(bitmaps), strict=False
    ):
        if bitmap is not None:
            bits = np.unpackbits(
                np.frombuffer(zlib.decompress(bitmap, -zlib.MAX_WBITS), np.uint8)
            )[:count]
            keep_mask[start : start + len(bits)] = bits
    kept_counts = segment_sums(keep_mask, offsets)
    return {
        "text": join_parts(lines.flatten().filter(keep_mask), kept_counts, "\n"),
        "n_lines": line_counts,
        "n_dropped": line_counts - kept_counts,
    }
