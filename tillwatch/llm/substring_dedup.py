"""Cross-document substring deduplication using sharded Aho-Corasick automata.

The set of repeated passages grows with the corpus, so it does not fit in a single automaton, and
sending every document to every shard would be quadratic. Each part of a document is therefore
routed only to the shard that can match it:

1. Prefilter all documents, with no false negatives. A window's anchor is its shorter word n-gram
   with the minimum hash (its minimizer). If no other document has the anchor, the window cannot repeat.
2. Hash the candidate windows to find which ones repeat and where they first occur. The first
   occurrence determines the shard.
3. In each shard, build a word-level automaton from the first occurrences and scan the text of later
   documents with it. Matches are exact, so a hash collision cannot cause a removal.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, compress, count, groupby, repeat
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.arrays import (
    change_mask,
    coverage_mask,
    list_lengths,
    to_list_array,
    mix64,
    parent_indices,
)
from tillwatch.llm.documents import (
    DOCUMENT_KEY,
    apply_results,
    select_keyed_text,
    text_or_empty,
)
from tillwatch.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    map_chunks,
    map_partitions,
    with_computed_columns,
)
from tillwatch.llm.text import Words, as_bytes, rolling_hashes
from tillwatch.session import get_shuffle_parallelism
from tillwatch.sources.scratch import materialize, release

# A shard holds the first occurrences from one text segment, so this also bounds the automaton size.
_WINDOWS_PER_SEGMENT = 4096
_SPANS_PER_BATCH = 10_000
_ORIGIN_COLUMNS = [*DOCUMENT_KEY, "start"]
_LOW_32_MASK = np.uint64(2**32 - 1)
_WORD_AND_SPACE = re.compile(rb"\S+\s*")


class PhraseAutomaton:
    """Matches word windows from the given passages in other texts. Each distinct word is encoded as one symbol."""

    _UNKNOWN_WORD = "\x01"

    def __init__(self, passages: Iterable[bytes], window: int) -> None:
        self._symbols = defaultdict(map(chr, count(2)).__next__)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for passage in passages:
            encoded = "".join(map(self._symbols.__getitem__, passage.split()))
            for start in range(len(encoded) - window + 1):
                self._automaton.add_word(encoded[start : start + window])
        self._automaton.make_automaton()

    def spans(self, text: bytes) -> list[list[int]]:
        """Return the half-open word spans of matching windows, merging overlapping or adjacent spans."""
        spans: list[list[int]] = []
        encoded = "".join(
            map(self._symbols.get, text.split(), repeat(self._UNKNOWN_WORD))
        )
        for last_idx, length in self._automaton.iter(encoded):
            if spans and last_idx - length < spans[-1][1]:
                spans[-1][1] = last_idx + 1
            else:
                spans.append([last_idx + 1 - length, last_idx + 1])
        return spans


def find_repeated_spans(documents: DataFrame, window: int = 13) -> DataFrame:
    """Return the `id`, `variant`, `start` and `end` (exclusive) of word spans also found under a smaller `doc_id`.

    The spans may overlap, and together cover exactly the `window`-word windows that also occur in a
    document with a smaller id. Words are split on whitespace and compared without normalization.
    Repeats within a document, or between rows with the same id, are ignored. Null ids sort first.
    """
    segments_df = _find_candidate_segments(select_keyed_text(documents), window)
    runs_df = _find_repeated_runs(segments_df, window)
    schema = "shard long, id long, variant long, start int, text string"
    passages_df = map_chunks(
        segments_df.join(runs_df, "stretch"), partial(_extract_passages, window), schema
    )
    sharded_df = passages_df.repartition(
        get_shuffle_parallelism(documents.sparkSession), "shard"
    ).sortWithinPartitions("shard", "id")
    spans_df = materialize(
        map_partitions(
            sharded_df,
            partial(_scan_passages, window),
            "id long, variant long, start int, end int",
        )
    )
    release(segments_df, runs_df)
    return spans_df


def remove_repeated_passages(documents: DataFrame, window: int = 13) -> DataFrame:
    """Remove spans found by `find_repeated_spans` from `text`, adding `n_words` (before removal) and `n_removed`.

    All rows are returned, and texts with no matches are unchanged. Otherwise, each remaining word keeps
    its trailing whitespace to preserve line breaks. Null text becomes empty, and text shorter than a
    window is never modified. Duplicate rows get identical results, and empty input gives empty output.
    Output columns overwrite input columns of the same name.
    """
    spans_df = find_repeated_spans(documents, window)
    doc_spans_df = spans_df.groupBy(DOCUMENT_KEY).agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )

    def rewrite_text(df: DataFrame, result: Column) -> DataFrame:
        return with_computed_columns(
            df,
            _remove_spans,
            [text_or_empty(), result["spans"]],
            "text string, n_words long, n_removed long",
        )

    return apply_results(documents, doc_spans_df, rewrite_text)


def _find_candidate_segments(texts_df: DataFrame, window: int) -> DataFrame:
    """Materialize a text segment, keyed by `stretch`, for each run of windows whose anchors occur in another document."""
    texts_df = texts_df.withColumn("document", F.xxhash64(*DOCUMENT_KEY))
    schema = "key long, document long, position int, windows int"
    anchors_df = map_chunks(
        texts_df.select("document", "text"),
        partial(_extract_anchors, window),
        schema,
        2 * CHUNK_BYTES,
    )
    window_spec = Window.partitionBy("key")
    positions_df = materialize(
        anchors_df.withColumn(
            "shared",
            F.min("document").over(window_spec) < F.max("document").over(window_spec),
        )
        .filter("shared")
        .repartition("document")
        .groupBy("document")
        .agg(
            F.sort_array(F.collect_set(F.struct("position", "windows"))).alias("places")
        )
    )
    schema = "id long, variant long, start int, text string"
    extracted_df = map_chunks(
        texts_df.join(positions_df, "document"),
        partial(_extract_segments, window),
        schema,
    )
    segments_df = materialize(
        extracted_df.distinct().withColumn("stretch", F.monotonically_increasing_id())
    )
    release(positions_df)
    return segments_df


def _find_repeated_runs(segments_df: DataFrame, window: int) -> DataFrame:
    """Materialize each segment's `runs` of repeated windows, tagged with the `shard` of their first occurrence."""
    schema = "key long, id long, stretch long, offset short"
    hashes_df = map_chunks(
        segments_df.select("id", "stretch", "text"),
        partial(_hash_windows, window),
        schema,
    )
    window_spec = Window.partitionBy("key").orderBy("id", "stretch")
    window_spec = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_repeated = F.first("id").over(window_spec) < F.last("id").over(window_spec)
    positions_df = (
        hashes_df.withColumns(
            {"shard": F.first("stretch").over(window_spec), "recurs": is_repeated}
        )
        .filter("recurs")
        .repartition("stretch")
        .groupBy("stretch")
        .agg(F.collect_list(F.struct("offset", "shard")).alias("places"))
    )
    schema = (
        "stretch long, runs array<struct<offset: short, windows: short, shard: long>>"
    )
    return materialize(
        map_chunks(positions_df, _merge_into_runs, schema, CHUNK_BYTES // 4)
    )


def _assign_shuffle_keys(
    hashes: np.ndarray, documents: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and keys of a chunk's occurrences to shuffle, avoiding skew from frequent hashes.

    For each hash, only the chunk's first document is compared across chunks. The others are grouped
    with that document under a salted key, since any earlier document is enough to prove a repeat.
    """
    order = np.argsort(hashes)
    is_group_start = change_mask(hashes[order])
    group_ids = np.empty(len(order), np.int64)
    group_ids[order] = np.cumsum(is_group_start) - 1
    min_doc, max_doc = (
        ufunc.reduceat(documents[order], np.flatnonzero(is_group_start))[group_ids]
        for ufunc in (np.minimum, np.maximum)
    )
    global_idx = np.flatnonzero(documents == min_doc)
    local_idx = np.flatnonzero(min_doc < max_doc)
    keys = np.concatenate(
        [
            hashes[global_idx],
            mix64(hashes[local_idx] + min_doc[local_idx].view(np.uint64)),
        ]
    )
    return np.concatenate([global_idx, local_idx]), keys.view(np.int64)


def _extract_anchors(window: int, chunk: pa.RecordBatch) -> Columns:
    documents, unique_idx = np.unique(chunk["document"], return_index=True)
    words = Words(chunk["text"].take(unique_idx))
    ngram_size = max(window // 2, 1)
    hashes = rolling_hashes(words.hashes, ngram_size)
    sort_keys = hashes & ~_LOW_32_MASK | np.arange(len(words), dtype=np.uint64)
    minimizers = sort_keys.copy()
    for step in range(1, window - ngram_size + 1):
        np.minimum(minimizers[:-step], sort_keys[step:], out=minimizers[:-step])

    row_idx, starts = words.window_starts(window)
    anchor_idx = (minimizers[starts] & _LOW_32_MASK).astype(np.int64)
    run_starts = np.flatnonzero(change_mask(anchor_idx))
    shuffle_idx, keys = _assign_shuffle_keys(
        hashes[anchor_idx[run_starts]], documents[row_idx[run_starts]]
    )
    n_windows = np.diff(run_starts, append=len(anchor_idx))[shuffle_idx]
    run_starts = run_starts[shuffle_idx]
    positions = starts[run_starts] - words.offsets[row_idx[run_starts]]
    return {
        "key": keys,
        "document": documents[row_idx[run_starts]],
        "position": positions,
        "windows": n_windows,
    }


def _extract_segments(window: int, chunk: pa.RecordBatch) -> Columns:
    words = Words(chunk["text"])
    positions, n_windows = _fields(chunk["places"])
    range_starts = (
        words.offsets[parent_indices(list_lengths(chunk["places"]))] + positions
    )
    is_candidate = coverage_mask(
        np.minimum(range_starts, len(words)),
        np.minimum(range_starts + n_windows, len(words)),
        len(words),
    )
    row_idx, starts = words.window_starts(window)
    row_idx, starts = row_idx[is_candidate[starts]], starts[is_candidate[starts]]
    run_starts, run_lengths = _find_consecutive_runs(
        starts, row_idx, (starts - words.offsets[row_idx]) // _WINDOWS_PER_SEGMENT
    )
    return {
        **{name: chunk[name].take(row_idx[run_starts]) for name in DOCUMENT_KEY},
        "start": starts[run_starts] - words.offsets[row_idx[run_starts]],
        "text": words.phrases(starts[run_starts], run_lengths + window - 1),
    }


def _hash_windows(window: int, chunk: pa.RecordBatch) -> Columns:
    words = Words(chunk["text"])
    row_idx, starts = words.window_starts(window)
    shuffle_idx, keys = _assign_shuffle_keys(
        rolling_hashes(words.hashes, window)[starts], chunk["id"].to_numpy()[row_idx]
    )
    id_columns = {
        name: chunk[name].take(row_idx[shuffle_idx]) for name in ("id", "stretch")
    }
    return {
        "key": keys,
        **id_columns,
        "offset": starts[shuffle_idx] - words.offsets[row_idx[shuffle_idx]],
    }


def _merge_into_runs(chunk: pa.RecordBatch) -> Columns:
    row_idx = parent_indices(list_lengths(chunk["places"]))
    offsets, shards = _fields(chunk["places"])
    order = np.lexsort((offsets, shards, row_idx))
    run_starts, run_lengths = _find_consecutive_runs(
        offsets[order], shards[order], row_idx[order]
    )
    first_idx = order[run_starts]
    runs = pa.StructArray.from_arrays(
        [offsets[first_idx], run_lengths, shards[first_idx]],
        ["offset", "windows", "shard"],
    )
    return {
        "stretch": chunk["stretch"],
        "runs": to_list_array(runs, np.bincount(row_idx[first_idx])),
    }


def _extract_passages(window: int, chunk: pa.RecordBatch) -> Columns:
    words = Words(chunk["text"])
    row_idx = parent_indices(list_lengths(chunk["runs"]))
    offsets, n_windows, shards = _fields(chunk["runs"])
    return {
        "shard": shards,
        **{name: chunk[name].take(row_idx) for name in DOCUMENT_KEY},
        "start": chunk["start"].to_numpy()[row_idx] + offsets,
        "text": words.phrases(words.offsets[row_idx] + offsets, n_windows + window - 1),
    }


def _fields(structs: pa.ListArray) -> list[np.ndarray]:
    """Flatten lists of structs into one int64 array per field."""
    return [field.to_numpy().astype(np.int64) for field in structs.flatten().flatten()]


def _find_consecutive_runs(
    positions: np.ndarray, *group_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive positions within a group."""
    run_starts = np.flatnonzero(
        change_mask(positions - np.arange(len(positions)), *group_keys)
    )
    return run_starts, np.diff(run_starts, append=len(positions))


def _scan_passages(window: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Scan a partition's passages with each shard's automaton. The input must be sorted by shard and id."""

    def iter_passages() -> Iterator[tuple[int, int, int, int, bytes]]:
        for batch in batches:
            int_columns = (
                batch[name].to_numpy().tolist() for name in ("shard", *_ORIGIN_COLUMNS)
            )
            yield from zip(*int_columns, as_bytes(batch["text"]), strict=True)

    def iter_matches() -> Iterator[tuple[int, int, int, int]]:
        for _, shard_rows in groupby(iter_passages(), itemgetter(0)):
            documents = (rows for _, rows in groupby(shard_rows, itemgetter(1)))
            automaton = PhraseAutomaton((text for *_, text in next(documents)), window)
            for document in documents:
                for _, doc_id, variant, offset, text in document:
                    yield from (
                        (doc_id, variant, offset + start, offset + end)
                        for start, end in automaton.spans(text)
                    )

    for spans in batched(iter_matches(), _SPANS_PER_BATCH):
        yield dict(zip((*_ORIGIN_COLUMNS, "end"), np.array(spans).T, strict=True))


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Columns:
    rewritten = as_bytes(texts)
    n_removed = np.zeros(len(texts), np.int64)
    for row_idx in np.flatnonzero(list_lengths(spans)):
        words = _WORD_AND_SPACE.findall(rewritten[row_idx])
        drop_mask = coverage_mask(*_fields(spans.slice(row_idx, 1)), len(words))
        rewritten[row_idx], n_removed[row_idx] = (
            b"".join(compress(words, (~drop_mask).tolist())),
            drop_mask.sum(),
        )
    text = pa.array(rewritten, pa.binary()).view(pa.string())
    return {"text": text, "n_words": Words(texts).counts, "n_removed": n_removed}
