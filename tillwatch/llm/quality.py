"""Text quality filtering based on divergence from per-language reference distributions.

Each reference profile has two histograms: character classes and most common words. The first
detects symbol-heavy, all-caps and numeric text. The second detects menus, tag clouds and keyword
lists, which lack the stop words found in prose. The metric is the base-2 Jensen-Shannon
distance, which ranges from 0 to 1.
"""

import sys
import unicodedata
from dataclasses import dataclass, replace
from functools import cache, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillwatch.llm.arrays import (
    change_mask,
    coverage_mask,
    list_lengths,
    parent_indices,
    segment_sums,
)
from tillwatch.llm.documents import text_or_empty
from tillwatch.llm.tasks import CHUNK_BYTES, Columns, map_chunks, with_computed_columns
from tillwatch.llm.text import (
    Words,
    as_strings,
    flatten_bytes,
    lower_case,
    rolling_hashes,
)
from tillwatch.sources.scratch import materialize, release

# Character classes by Unicode category prefix: uppercase, other letters and marks, numbers,
# spaces, and punctuation and symbols. Sentence punctuation and a catch-all add two more classes.
_CATEGORY_CLASSES = (("Lu", "Lt"), ("L", "M"), ("N",), ("Z",), ("P", "S"))
_SPACE, _SENTENCE_MARK, _OTHER = 3, 5, 6
_NUM_CHAR_CLASSES = 7
_SENTENCE_PUNCTUATION = ".,;:'’-。、，،।"
_SYMBOLS = b"#*$%&|<>"
_WORD_STRIP_CHARS = ".,;:!?\"'()[]«»“”„¿¡"

# A common word has a relative frequency of at least 1/N, which bounds a language to N common words.
_COMMON_WORD_INVERSE_FREQUENCY = 500
# Below this combined share, a language's common words are topic-specific and valid texts may lack them.
_MIN_COMMON_SHARE = 0.05
# ISO 639 codes for "multiple languages" and "undetermined".
_POOLED, _UNKNOWN = "mul", "und"

_RESULT_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,
    kept boolean, reference_lang string, char_distance double, word_distance double"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document.

    The base rules reject a document with fewer than `min_words` words, or with more than
    `max_repeat_percent` of its words in `repeat_window`-word windows that repeat within it.

    The distance thresholds apply only to texts with at least `min_chars_to_compare` characters or
    `min_words_to_compare` words, respectively. Each is relaxed by `noise_allowance` times the
    divergence expected from sampling noise at that text length.

    A text lacks a reference's common words if their share is below `min_common_ratio` times the
    expected share. Such a text is closer to languages with a lower common-word share, so its word
    threshold is capped at `max_bare_ratio` times the distance of a text with no common words.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_char_distance: float = 0.3
    max_word_distance: float = 0.36
    min_chars_to_compare: int = 100
    min_words_to_compare: int = 40
    noise_allowance: float = 1.0
    min_common_ratio: float = 0.5
    max_bare_ratio: float = 0.9


@dataclass(frozen=True)
class ReferenceProfile:
    """A language's distributions over character classes and common `words`, with a final bin for other words.

    For a pooled profile, `least_share` is the minimum combined share of `words` across the pooled languages.
    """

    lang: str
    char_shares: np.ndarray
    words: list[str]
    word_shares: np.ndarray
    least_share: float = 1.0

    @property
    def expected_share(self) -> float:
        """The expected share of `words` in prose covered by this profile, or 0 if too low to be reliable."""
        share = min(1 - self.word_shares[-1], self.least_share)
        return share if share >= _MIN_COMMON_SHARE else 0.0

    @property
    def bare_distance(self) -> float:
        """The word distance of a text that contains none of `words`."""
        return np.sqrt(
            js_divergence(np.array([[0] * len(self.words) + [1]]), self.word_shares)[0]
        )


def fit_references(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    common_words: int = 24,
    max_languages: int = 256,
) -> list[ReferenceProfile]:
    """Fit a reference profile per `lang` from exact counts over all documents that pass the base rules.

    Documents without a `lang` are grouped under `und`. The top `max_languages` by word count each get a
    profile. The rest are pooled into `mul`, which bounds the model size without discarding any text.
    """
    labelled_df = documents.select(
        _lang_column(documents).alias("lang"), text_or_empty().alias("text")
    )
    schema = "lang string, word string, slot int, count long"
    counts_df = map_chunks(
        labelled_df, partial(_count_features, rules), schema, 2 * CHUNK_BYTES
    )
    totals_df = materialize(
        counts_df.groupBy("lang", "word", "slot").agg(F.sum("count").alias("count"))
    )
    pooled_df = _pool_small_languages(totals_df, max_languages)
    sizes_df = pooled_df.filter(F.col("slot") == _NUM_CHAR_CLASSES).select(
        "lang", F.col("count").alias("size")
    )
    features_df = pooled_df.join(F.broadcast(sizes_df), "lang").filter(
        F.isnull("word")
        | (F.col("count") * _COMMON_WORD_INVERSE_FREQUENCY >= F.col("size"))
    )
    rows = sorted(features_df.collect(), key=itemgetter("lang"))
    references = {
        lang: _build_reference(lang, list(group), common_words)
        for lang, group in groupby(rows, itemgetter("lang"))
    }
    if _POOLED in references:
        small_langs_df = totals_df.filter(
            ~F.col("lang").isin([lang for lang in references if lang != _POOLED])
        )
        references[_POOLED] = replace(
            references[_POOLED],
            least_share=_min_word_share(small_langs_df, references[_POOLED].words),
        )
    release(totals_df)
    return list(references.values())


def evaluate_quality(
    documents: DataFrame,
    references: list[ReferenceProfile] | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add quality metrics, distances to the nearest reference, and a `kept` flag to every row.

    By default, `references` are fitted on `documents`. Each text is compared with the reference for its
    `lang` and any whose common words it has enough of, so prose with a wrong or missing `lang` still
    matches its language. Mixed references (`und`, `mul`) and other languages with almost no common
    words apply only if the text's `lang` has no reference. If no reference is eligible, all are used.

    The metrics are `n_words`, `word_chars` (code points in words), `n_symbols` (characters in
    `#*$%&|<>`), `n_dup_lines` (non-blank lines that duplicate an earlier line) and `n_repeat_words`.
    `base_failed` flags rows that fail the base rules.

    Null or empty text has no words and fails the base rules. With no references, distances are null
    and only the base rules apply. Rows are evaluated independently, so duplicate rows get identical
    results. Ties between references resolve to the first. Output columns overwrite input columns
    of the same name.
    """
    references = fit_references(documents, rules) if references is None else references
    return with_computed_columns(
        documents,
        partial(_evaluate_chunk, references, rules),
        [text_or_empty(), _lang_column(documents)],
        _RESULT_SCHEMA,
    )


def js_divergence(counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Compute the Jensen-Shannon divergence, in bits, of each row of `counts` from the distribution `shares`."""

    def entropy(distribution: np.ndarray) -> np.ndarray:
        return -(
            distribution * np.log2(np.where(distribution > 0, distribution, 1))
        ).sum(axis=-1)

    observed = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.clip(
        entropy((observed + shares) / 2) - (entropy(observed) + entropy(shares)) / 2,
        0,
        1,
    )


def _lang_column(documents: DataFrame) -> Column:
    lang = F.col("lang").cast("string") if "lang" in documents.columns else F.lit(None)
    return F.coalesce(lang, F.lit(_UNKNOWN))


def _pool_small_languages(totals_df: DataFrame, max_languages: int) -> DataFrame:
    """Keep the counts of the top `max_languages` languages and aggregate the rest under `mul`."""
    sizes_df = totals_df.filter(
        (F.col("slot") == _NUM_CHAR_CLASSES) & (F.col("lang") != _POOLED)
    )
    top_langs = sizes_df.orderBy(F.desc("count"), "lang").limit(max_languages).collect()
    is_top_lang = F.col("lang").isin([row["lang"] for row in top_langs])
    pooled_df = (
        totals_df.filter(~is_top_lang)
        .groupBy("word", "slot")
        .agg(F.sum("count").alias("count"))
    )
    return totals_df.filter(is_top_lang).unionByName(
        pooled_df.withColumn("lang", F.lit(_POOLED))
    )


def _min_word_share(totals_df: DataFrame, words: list[str]) -> float:
    """Return the minimum combined share of `words` across the languages in `totals_df`."""
    n_common = F.sum(F.when(F.col("word").isin(words), F.col("count")).otherwise(0))
    n_words = F.sum(F.when(F.col("slot") == _NUM_CHAR_CLASSES, F.col("count")))
    return (
        totals_df.groupBy("lang")
        .agg((n_common / n_words).alias("share"))
        .agg(F.min("share"))
        .first()[0]
    )


def _build_reference(lang: str, rows: list[Row], common_words: int) -> ReferenceProfile:
    slot_counts = {row["slot"]: row["count"] for row in rows if row["word"] is None}
    class_counts = np.array([slot_counts[slot] for slot in range(_NUM_CHAR_CLASSES)])
    n_words = slot_counts[_NUM_CHAR_CLASSES]
    top_words = sorted(
        (-row["count"], row["word"]) for row in rows if row["word"] is not None
    )[:common_words]
    word_counts = [-neg_count for neg_count, _ in top_words]
    word_shares = np.array([*word_counts, n_words - sum(word_counts)]) / n_words
    return ReferenceProfile(
        lang,
        class_counts / class_counts.sum(),
        [word for _, word in top_words],
        word_shares,
    )


def _count_features(rules: QualityRules, chunk: pa.RecordBatch) -> Columns:
    """Count features per language: one row per word, plus slots for the character classes and total word count."""
    words = Words(chunk["text"])
    passed = ~_fails_base_rules(
        words, _count_repeated_words(words, rules.repeat_window), rules
    )
    encoded_langs = chunk["lang"].dictionary_encode()
    lang_codes = encoded_langs.indices.to_numpy().astype(np.int64)

    slot_counts = np.zeros(
        (len(encoded_langs.dictionary), _NUM_CHAR_CLASSES + 1), np.int64
    )
    np.add.at(
        slot_counts,
        lang_codes[passed],
        np.column_stack([_count_char_classes(chunk["text"]), words.counts])[passed],
    )
    present_langs = np.flatnonzero(slot_counts[:, -1])

    vocab, codes = _normalize_words(words)
    row_idx = parent_indices(words.counts)
    pair_keys, counts = np.unique(
        (lang_codes[row_idx] * len(vocab) + codes)[passed[row_idx]], return_counts=True
    )
    word_langs, vocab_idx = np.divmod(pair_keys, max(len(vocab), 1))
    slots = pa.array(np.tile(np.arange(_NUM_CHAR_CLASSES + 1), len(present_langs)))
    return {
        "lang": encoded_langs.dictionary.take(
            np.concatenate(
                [word_langs, np.repeat(present_langs, _NUM_CHAR_CLASSES + 1)]
            )
        ),
        "word": pa.concat_arrays(
            [vocab.take(vocab_idx), pa.nulls(len(slots), vocab.type)]
        ),
        "slot": pa.concat_arrays([pa.nulls(len(vocab_idx), slots.type), slots]),
        "count": np.concatenate([counts, slot_counts[present_langs].ravel()]),
    }


def _evaluate_chunk(
    references: list[ReferenceProfile],
    rules: QualityRules,
    texts: pa.Array,
    langs: pa.Array,
) -> Columns:
    words = Words(texts)
    n_repeated = _count_repeated_words(words, rules.repeat_window)
    base_failed = _fails_base_rules(words, n_repeated, rules)
    data, offsets = flatten_bytes(texts)
    metrics = {
        "n_words": words.counts,
        "word_chars": segment_sums(
            pc.utf8_length(words.values).to_numpy(), words.offsets
        ),
        "n_symbols": segment_sums(
            np.isin(np.arange(256), list(_SYMBOLS))[data], offsets
        ),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": n_repeated,
        "base_failed": base_failed,
    }
    if not references:
        null_columns = dict.fromkeys(
            ("reference_lang", "char_distance", "word_distance"), pa.nulls(len(texts))
        )
        return {**metrics, **null_columns, "kept": ~base_failed}

    class_counts = _count_char_classes(texts)
    char_jsd = np.array(
        [js_divergence(class_counts, reference.char_shares) for reference in references]
    )
    word_jsd, n_common = _compare_words(words, references)
    n_expected = np.outer(
        [reference.expected_share for reference in references], words.counts
    )
    lacks_common = n_common < rules.min_common_ratio * n_expected
    nearest = np.where(
        _comparable_mask(references, langs, lacks_common), char_jsd + word_jsd, np.inf
    ).argmin(axis=0)
    char_jsd, word_jsd, lacks_common = (
        values[nearest, np.arange(len(texts))]
        for values in (char_jsd, word_jsd, lacks_common)
    )

    def exceeds_threshold(
        divergence: np.ndarray, threshold: np.ndarray | float, n_bins: np.ndarray | int
    ) -> np.ndarray:
        # Characters within a word are correlated, so use the word count as the sample size for both histograms.
        sampling_noise = (n_bins - 1) / (8 * np.log(2) * np.maximum(words.counts, 1))
        return divergence > threshold**2 + rules.noise_allowance * sampling_noise

    n_chars = class_counts.sum(axis=1)
    n_word_bins = np.array([len(reference.word_shares) for reference in references])[
        nearest
    ]
    no_common_distance = np.array(
        [reference.bare_distance for reference in references]
    )[nearest]
    word_threshold = np.minimum(
        rules.max_word_distance,
        np.where(lacks_common, rules.max_bare_ratio * no_common_distance, np.inf),
    )
    is_char_outlier = (n_chars >= rules.min_chars_to_compare) & exceeds_threshold(
        char_jsd, rules.max_char_distance, _NUM_CHAR_CLASSES
    )
    is_word_outlier = (words.counts >= rules.min_words_to_compare) & exceeds_threshold(
        word_jsd, word_threshold, n_word_bins
    )
    return {
        **metrics,
        "kept": ~(base_failed | is_char_outlier | is_word_outlier),
        "reference_lang": pa.array([reference.lang for reference in references]).take(
            nearest
        ),
        "char_distance": np.sqrt(char_jsd),
        "word_distance": np.sqrt(word_jsd),
    }


def _comparable_mask(
    references: list[ReferenceProfile], langs: pa.Array, lacks_common: np.ndarray
) -> np.ndarray:
    """Return a (reference, text) mask of the references eligible for comparison with each text."""
    reference_langs = [reference.lang for reference in references]
    is_monolingual = ~np.isin(reference_langs, [_POOLED, _UNKNOWN])[:, None]
    is_informative = is_monolingual & np.array(
        [[reference.expected_share > 0] for reference in references]
    )
    reference_idx = (
        pc.index_in(langs, pa.array(reference_langs, langs.type))
        .fill_null(-1)
        .to_numpy()
    )
    matches_lang = is_monolingual & (
        np.arange(len(references))[:, None] == reference_idx
    )
    is_comparable = matches_lang | (
        ~lacks_common & (is_informative | ~matches_lang.any(axis=0))
    )
    return is_comparable | ~is_comparable.any(axis=0)


def _fails_base_rules(
    words: Words, n_repeated: np.ndarray, rules: QualityRules
) -> np.ndarray:
    return (words.counts < rules.min_words) | (
        100 * n_repeated > rules.max_repeat_percent * words.counts
    )


def _count_repeated_words(words: Words, window_size: int) -> np.ndarray:
    row_idx, starts = words.window_starts(window_size)
    keys = rolling_hashes(words.hashes, window_size)[starts] + row_idx.astype(np.uint64)
    sorted_keys = np.sort(keys)
    repeat_starts = starts[
        pc.is_in(keys, pa.array(sorted_keys[~change_mask(sorted_keys)])).to_numpy(
            zero_copy_only=False
        )
    ]
    return segment_sums(
        coverage_mask(repeat_starts, repeat_starts + window_size, len(words)),
        words.offsets,
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    row_idx = parent_indices(list_lengths(line_lists))
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    keys = np.sort(
        (row_idx * len(lines) + lines.dictionary_encode().indices.to_numpy())[has_word]
    )
    return np.bincount(keys[~change_mask(keys)] // len(lines), minlength=len(texts))


def _normalize_words(words: Words) -> tuple[pa.Array, np.ndarray]:
    """Lowercase words and strip surrounding punctuation. Return the vocabulary and each word's index into it."""
    vocab, codes = words.vocabulary
    normalized = pc.utf8_trim(lower_case(vocab), _WORD_STRIP_CHARS).dictionary_encode()
    return normalized.dictionary, normalized.indices.to_numpy()[codes]


def _compare_words(
    words: Words, references: list[ReferenceProfile]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word divergence and common-word count for each (reference, text) pair."""
    reference_vocab = pa.array(
        sorted({word for reference in references for word in reference.words}),
        pa.string(),
    )
    vocab, codes = _normalize_words(words)
    word_idx = pc.index_in(vocab, reference_vocab).fill_null(-1).to_numpy()[codes]
    row_idx = parent_indices(words.counts)[word_idx >= 0]
    word_idx = word_idx[word_idx >= 0]
    counts = np.zeros((len(words.counts), len(reference_vocab)), np.int32)
    np.add.at(
        counts.reshape(-1), row_idx * len(reference_vocab) + word_idx, np.int32(1)
    )
    divergences, n_common = [], []
    for reference in references:
        common_counts = counts[
            :,
            pc.index_in(
                pa.array(reference.words, pa.string()), reference_vocab
            ).to_numpy(),
        ]
        n_common.append(common_counts.sum(axis=1))
        histogram = np.column_stack([common_counts, words.counts - n_common[-1]])
        divergences.append(js_divergence(histogram, reference.word_shares))
    return np.array(divergences), np.array(n_common)


def _count_char_classes(texts: pa.Array) -> np.ndarray:
    class_table = _char_class_table()
    code_points = (
        np.frombuffer(text.encode("utf-32-le"), np.uint32) for text in as_strings(texts)
    )
    return np.array(
        [
            np.bincount(class_table.take(points), minlength=_NUM_CHAR_CLASSES)
            for points in code_points
        ]
    )


@cache
def _char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class."""

    @cache
    def get_char_class(category: str) -> int:
        return next(
            (
                index
                for index, prefixes in enumerate(_CATEGORY_CLASSES)
                if category.startswith(prefixes)
            ),
            _OTHER,
        )

    class_table = np.fromiter(
        map(
            get_char_class,
            map(unicodedata.category, map(chr, range(sys.maxunicode + 1))),
        ),
        np.uint8,
    )
    class_table[9:14] = _SPACE
    class_table[list(map(ord, _SENTENCE_PUNCTUATION))] = _SENTENCE_MARK
    return class_table
