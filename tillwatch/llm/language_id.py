"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a codeword. Each bit splits the languages into two classes and is predicted
by a binary naive Bayes classifier over hashed byte n-grams. Loss-weighted decoding
(Escalera, Pujol and Radeva, 2010) selects the codeword nearest to the predicted bits, weighting each
classifier by its training accuracy on that language. Codewords differ in many bits, so decoding
tolerates a few bit errors.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.arrays import (
    change_mask,
    to_list_array,
    parent_indices,
    concat_ranges,
    segment_sums,
)
from tillwatch.llm.documents import text_or_empty
from tillwatch.llm.tasks import CHUNK_BYTES, Columns, map_chunks, with_computed_columns
from tillwatch.llm.text import Words, flatten_bytes, lower_case
from tillwatch.sources.scratch import materialize, release

UNDETERMINED = "und"
# Limits the size of the broadcast model.
MAX_LANGUAGES = 500

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SMOOTHING = 0.01
_MAX_MARGIN = 4.0
_MAX_EXHAUSTIVE_LANGUAGES = 6
_SPACE = ord(" ")
_LETTERS_ONLY = np.array(
    [byte if byte > 0x7F or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)
_RESULT_SCHEMA = "lang_pred string, score double, ambiguous boolean"


@dataclass(frozen=True)
class LanguageModel:
    """Fitted language identification model.

    `codewords` (+1 or -1) and `trust` (per-bit reliability) have one row per language.
    `weights` has one row of n-gram weights per bit.
    """

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


def fit_language_model(
    documents: DataFrame, per_language: int = 2_000
) -> LanguageModel | None:
    """Fit a model on `text` and `lang`, sampling up to `per_language` distinct texts per language by hash.

    Rows with a null `lang` or no letters are ignored. Returns None if no rows remain.
    Raises ValueError if there are more than `MAX_LANGUAGES` distinct labels.
    """
    labelled_df = documents.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    )
    sample_df = materialize(
        _sample_per_language(
            labelled_df.filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")),
            per_language,
        )
    )
    languages = sorted(
        lang
        for (lang,) in sample_df.select("lang")
        .distinct()
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    model = None
    if languages:
        code_matrix = codewords(len(languages))
        weights = _fit_bit_weights(sample_df, languages, code_matrix)
        model = LanguageModel(
            languages,
            code_matrix,
            weights,
            _compute_bit_reliability(sample_df, languages, code_matrix, weights),
        )
    release(sample_df)
    return model


def identify_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add the predicted language `lang_pred`, a `score` from 0 to 1 and an `ambiguous` flag to each row.

    Predictions use the full `text` and no other column. The score is the inverse distance to the
    nearest codeword, normalized over all codewords. A prediction is ambiguous if the second-nearest
    codeword is less than twice as far away. Ties are broken alphabetically by language.

    If the text is null or has no letters, or `model` is None, the result is `und` with score 0 and
    is flagged as ambiguous. Duplicate rows get identical results. Output columns overwrite input
    columns of the same name.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    return with_computed_columns(
        documents,
        lambda texts: _predict(broadcast_model.value, texts),
        [text_or_empty()],
        _RESULT_SCHEMA,
        2 * CHUNK_BYTES,
    )


def codewords(num_languages: int) -> np.ndarray:
    """Build the code matrix: exhaustive for a few languages, otherwise the best-separated random candidate."""
    if num_languages == 1:
        return np.ones((1, 1))
    if num_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        return np.array(
            [(1, *rest) for rest in product((1, -1), repeat=num_languages - 1)][1:]
        ).T
    rng = np.random.default_rng(0)
    balanced_splits = np.tile(
        (-1) ** np.arange(num_languages)[:, None],
        math.ceil(10 * math.log2(num_languages)),
    )
    candidates = (rng.permuted(balanced_splits, axis=0) for _ in range(100))
    return min(
        candidates,
        key=lambda code_matrix: (code_matrix @ code_matrix.T)[
            np.triu_indices(num_languages, 1)
        ].max(),
    )


def decode(
    margins: np.ndarray, code_matrix: np.ndarray, reliability: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's nearest codeword index under weighted exponential loss, its score and an ambiguity flag."""
    distances = (
        np.exp(-margins) @ (reliability * (code_matrix > 0)).T
        + np.exp(margins) @ (reliability * (code_matrix < 0)).T
    )
    min_distance = distances.min(axis=1, keepdims=True)
    nearest_idx = np.isclose(distances, min_distance, rtol=1e-9, atol=0).argmax(axis=1)
    return (
        nearest_idx,
        1 / (min_distance / distances).sum(axis=1),
        (distances < 2 * min_distance).sum(axis=1) > 1,
    )


def _sample_per_language(labelled_df: DataFrame, per_language: int) -> DataFrame:
    """Sample the distinct texts with the smallest hashes in each language.

    A per-language hash threshold filters out nearly all other rows before the shuffle.
    """
    hashed_df = labelled_df.withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5)
    distinct_counts = (
        hashed_df.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    thresholds = [
        F.lit(value)
        for lang, count in distinct_counts
        for value in (lang, (1.2 * per_language + 30) / count)
    ]
    candidates_df = (
        hashed_df.filter(F.col("draw") <= F.create_map(*thresholds)[F.col("lang")])
        if thresholds
        else hashed_df
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sample_df = (
        candidates_df.distinct()
        .withColumn("rank", rank)
        .filter(F.col("rank") <= per_language)
    )
    return sample_df.repartition("draw").select("lang", "text")


def _fit_bit_weights(
    sample_df: DataFrame, languages: list[str], code_matrix: np.ndarray
) -> np.ndarray:
    """Compute the log ratio of each n-gram's mean frequency in each bit's positive and negative classes."""
    counts_df = map_chunks(
        sample_df,
        _count_ngrams,
        "lang string, feature int, count long",
        2 * CHUNK_BYTES,
    )
    totals = (
        counts_df.groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    frequencies = np.zeros((len(languages), 2**_FEATURE_BITS), np.float32)
    frequencies[pc.index_in(totals["lang"], pa.array(languages)), totals["feature"]] = (
        totals["count"]
    )
    frequencies /= frequencies.sum(axis=1, keepdims=True)
    smoothing = _SMOOTHING * frequencies.mean(axis=0) + np.finfo(np.float32).tiny
    positive_freq, negative_freq = (
        mask @ frequencies / np.maximum(mask.sum(axis=1, keepdims=True), 1)
        for mask in (code_matrix.T > 0, code_matrix.T < 0)
    )
    return np.log((positive_freq + smoothing) / (negative_freq + smoothing)).astype(
        np.float32
    )


def _compute_bit_reliability(
    sample_df: DataFrame,
    languages: list[str],
    code_matrix: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Compute each bit's training accuracy on each language, normalized to sum to 1 per language."""
    bits_df = with_computed_columns(
        sample_df, partial(_predict_bits, weights), [F.col("text")], "bits array<int>"
    )
    smoothed_mean = (F.sum("is_set") + 1) / (F.count("*") + 2)
    rates_df = (
        bits_df.select("lang", F.posexplode("bits").alias("bit", "is_set"))
        .groupBy("lang", "bit")
        .agg(smoothed_mean)
    )
    positive_rate = np.zeros(code_matrix.shape)
    for lang, bit, rate in rates_df.collect():
        positive_rate[languages.index(lang), bit] = rate
    accuracy = np.where(code_matrix > 0, positive_rate, 1 - positive_rate)
    return accuracy / accuracy.sum(axis=1, keepdims=True)


def _hash_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the byte n-grams of space-padded words and return the feature matrix and word offsets.

    The matrix has one row per n-gram length and one column per start byte. N-grams start on character
    boundaries and never span words. Feature 0 is a sentinel for no n-gram and has zero weight.
    """
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise("", lower_case(words).cast(pa.string()), "", " ")
    )
    letters = np.append(
        _LETTERS_ONLY[data], np.full(_MAX_NGRAM_LENGTH, _SPACE, np.uint8)
    )
    is_letter = letters != _SPACE
    is_char_start = data >> 6 != 0b10
    features = np.empty((_MAX_NGRAM_LENGTH, len(data)), np.int32)
    packed = np.zeros(len(data), np.uint32)
    for end_offset in range(_MAX_NGRAM_LENGTH):
        packed = packed << np.uint32(8) | letters[end_offset : end_offset + len(data)]
        is_valid = is_char_start & (
            is_letter[: len(data)] | is_letter[min(end_offset, 1) :][: len(data)]
        )
        for inner_offset in range(1, end_offset):
            is_valid &= is_letter[inner_offset : inner_offset + len(data)]
        features[end_offset] = (
            np.maximum(packed * _HASH_MULTIPLIER >> np.uint32(32 - _FEATURE_BITS), 1)
            * is_valid
        )
    return features, offsets


def _count_ngrams(chunk: pa.RecordBatch) -> Columns:
    """Count n-grams per language, deduplicating words within each text so repetitive texts do not dominate."""
    words = Words(chunk["text"])
    labels = chunk["lang"].dictionary_encode()
    vocabulary, word_ids = words.vocabulary
    features, offsets = _hash_ngrams(vocabulary)
    row_word_keys = np.sort(parent_indices(words.counts) * len(vocabulary) + word_ids)
    row_idx, word_idx = np.divmod(
        row_word_keys[change_mask(row_word_keys)], len(vocabulary)
    )
    lengths = np.diff(offsets)[word_idx]
    byte_idx = concat_ranges(offsets[word_idx], lengths)
    lang_ids = np.repeat(labels.indices.to_numpy()[row_idx], lengths)
    keys, counts = np.unique(
        lang_ids << _FEATURE_BITS | features[:, byte_idx], return_counts=True
    )
    lang_ids, feature_ids = np.divmod(keys, 2**_FEATURE_BITS)
    is_valid = feature_ids > 0
    return {
        "lang": labels.dictionary.take(lang_ids[is_valid]),
        "feature": feature_ids[is_valid],
        "count": counts[is_valid],
    }


def _compute_margins(weights: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Compute log odds per text and bit, scaled down to account for overlapping and out-of-vocabulary n-grams."""
    words = Words(texts)
    vocabulary, word_ids = words.vocabulary
    features, offsets = _hash_ngrams(vocabulary)
    lookup_tables = [*weights, weights.any(axis=0), np.arange(weights.shape[1]) > 0]
    word_totals = np.zeros((len(lookup_tables), len(vocabulary)))
    for feature_row in features:
        feature_ids = feature_row.astype(np.intp)
        word_totals += [
            segment_sums(table.take(feature_ids), offsets, np.float32)
            for table in lookup_tables
        ]
    *log_odds, known_counts, ngram_counts = (
        segment_sums(row[word_ids], words.offsets, np.float64) for row in word_totals
    )
    return (
        _MAX_MARGIN
        * np.tanh(
            np.array(log_odds)
            * known_counts
            / np.maximum(ngram_counts, 1) ** 1.5
            / _MAX_MARGIN
        ).T
    )


def _predict_bits(weights: np.ndarray, texts: pa.Array) -> Columns:
    bits = (_compute_margins(weights, texts) > 0).astype(np.int32)
    return {"bits": to_list_array(bits.ravel(), np.full(len(texts), len(weights)))}


def _predict(model: LanguageModel | None, texts: pa.Array) -> Columns:
    if model is None:
        return {
            "lang_pred": [UNDETERMINED] * len(texts),
            "score": [0.0] * len(texts),
            "ambiguous": [True] * len(texts),
        }
    nearest_idx, score, is_ambiguous = decode(
        _compute_margins(model.weights, texts), model.codewords, model.trust
    )
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    labels = pa.array([*model.languages, UNDETERMINED]).take(
        np.where(has_letter, nearest_idx, len(model.languages))
    )
    return {
        "lang_pred": labels,
        "score": score * has_letter,
        "ambiguous": is_ambiguous | ~has_letter,
    }
