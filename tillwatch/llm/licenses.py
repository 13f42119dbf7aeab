"""Detect license notices in documents using only Spark SQL functions.

Each text is split into overlapping sliding windows, which are joined to similar template windows
on their MinHash LSH bands. The passage around each hit is then verified against the full template
by exact shingle containment. The corpus is scanned once, and only candidate passages are shuffled.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.llm.documents import DOCUMENT_KEY, to_doc_id, select_keyed_text
from tillwatch.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate

# Limits the broadcast template index to a few million bands.
MAX_TEMPLATE_CHARS = 500_000
# Sentinel offset beyond the end of any passage.
_UNREACHABLE = 2**30


@dataclass(frozen=True)
class ScanSettings:
    """Shingling and MinHash LSH settings for a license scan.

    A window starts every `stride` words and holds `window_shingles` shingles of `shingle_words` words each.
    `min_containment` is the minimum fraction of a template's distinct shingles required for a match.
    Each band has `band_rows` MinHash values, and the band count is derived from `miss_probability`.
    """

    shingle_words: int = 3
    window_shingles: int = 4
    stride: int = 3
    band_rows: int = 1
    miss_probability: float = 1e-4
    min_containment: float = 0.8

    def __post_init__(self) -> None:
        if not 1 <= self.stride < self.window_shingles:
            raise ValueError(
                "windows must overlap: stride must be at least 1 and less than window_shingles"
            )

    @property
    def bands(self) -> int:
        """Band count that caps the false negative rate at `miss_probability` for similarity 1 / `window_shingles`.

        Because windows overlap, at least one reaches that Jaccard similarity whenever a text contains
        two consecutive shingles of a template, or the only shingle of a single-shingle template.
        """
        return math.ceil(
            math.log(self.miss_probability, 1 - self.window_shingles**-self.band_rows)
        )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Return one row per document and detected license, with `doc_id`, `license`, `family` and `containment`.

    Text is tokenized into lowercase alphanumeric words, so case, punctuation, line breaks and comment
    markers are ignored. Matching shingles must fall within a passage three times the template's length.
    A match's span is the shortest word range covering all of them. A match is dropped only if it
    overlaps one in the same family with higher containment, so separate notices and ties are all
    reported. A license that matches more than once is reported with its maximum containment.

    Texts without a notice, including null or empty texts, produce no rows. Null ids are preserved.
    Duplicate rows are reported once; rows that share only an id are treated as separate documents.
    Other columns are ignored. A template must contain at least one full shingle to be detected.
    """
    templates_df = _create_templates_df(documents.sparkSession, templates).withColumn(
        "words", _words("text")
    )
    template_length = F.size("words").alias("span")
    band_index_df = (
        _with_bands(templates_df.select("template", "words"), settings, 1)
        .select("band", "template", template_length)
        .distinct()
    )

    tokenized_df = select_keyed_text(documents).select(
        *DOCUMENT_KEY, _words("text").alias("words")
    )
    hits_df = _with_bands(tokenized_df, settings, settings.stride).join(
        F.broadcast(band_index_df), "band"
    )
    # Align passages to multiples of the template length so hits on one notice are deduplicated before the shuffle.
    passage_start = F.greatest(
        F.col("position") - F.col("position") % F.col("span") - F.col("span"), F.lit(0)
    )
    passage_words = F.slice(
        "words", passage_start + 1, 3 * F.col("span") + settings.window_shingles
    )
    passage = F.array_join(passage_words, " ").alias("passage")
    candidates_df = hits_df.select(
        *DOCUMENT_KEY, "template", passage_start.alias("first_word"), passage
    ).distinct()

    shingles = _build_shingles("words", settings)
    template_shingles_df = templates_df.select(
        "template", "license", "family", F.array_distinct(shingles).alias("expected")
    )
    matches_df = (
        candidates_df.withColumn("words", F.split("passage", " "))
        .join(F.broadcast(template_shingles_df), "template")
        .withColumn(
            "containment",
            F.size(F.array_intersect("expected", shingles)) / F.size("expected"),
        )
        .filter(F.col("containment") >= settings.min_containment)
    )
    best_matches_df = _keep_best_matches(
        _with_match_spans(matches_df, template_shingles_df, settings)
    )
    licenses_df = best_matches_df.groupBy(*DOCUMENT_KEY, "license", "family").agg(
        F.max("containment").alias("containment")
    )
    return licenses_df.select(
        to_doc_id(F.col("id")).alias("doc_id"), "license", "family", "containment"
    )


def _with_match_spans(
    matches_df: DataFrame, template_shingles_df: DataFrame, settings: ScanSettings
) -> DataFrame:
    """Return one row per shortest span (`start` and `length`, in words) covering a passage's matched shingles."""
    passage_keys = [*DOCUMENT_KEY, "template", "first_word"]
    columns = [*passage_keys, "license", "family", "containment"]
    shingle_lookup_df = template_shingles_df.select(
        "template", F.explode("expected").alias("shingle")
    )
    # Explode the expression directly: with a column, Spark would infer a filter that computes shingles for every hit.
    indexed_shingles = F.posexplode(_build_shingles("words", settings)).alias(
        "offset", "shingle"
    )
    # Repartition by document once so the subsequent windows and aggregations need no further shuffle.
    shingles_df = matches_df.repartition(*DOCUMENT_KEY).select(
        *columns, indexed_shingles
    )
    occurrence_window = Window.partitionBy(*passage_keys, "shingle").orderBy("offset")
    matched_shingles_df = shingles_df.join(
        F.broadcast(shingle_lookup_df), ["template", "shingle"]
    ).withColumns(
        {
            "previous": F.lag("offset").over(occurrence_window),
            "next": F.lead("offset", default=_UNREACHABLE).over(occurrence_window),
        }
    )

    # A span must extend to each shingle's first occurrence, and to the next occurrence of any seen before its start.
    passage_window = Window.partitionBy(*passage_keys)
    preceding_window = passage_window.orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    end = F.greatest(
        F.max(F.when(F.isnull("previous"), F.col("offset"))).over(passage_window),
        F.max("next").over(preceding_window),
    )
    spans_df = matched_shingles_df.withColumn(
        "length", end - F.col("offset") + settings.shingle_words
    )
    shortest_spans_df = spans_df.withColumn(
        "least", F.min("length").over(passage_window)
    ).filter(F.col("length") == F.col("least"))
    start = (F.col("first_word") + F.col("offset")).alias("start")
    return shortest_spans_df.select(
        *DOCUMENT_KEY, "license", "family", "containment", start, "length"
    ).distinct()


def _keep_best_matches(matches_df: DataFrame) -> DataFrame:
    """Drop matches that overlap a higher-containment match in the same license family."""
    word_positions_df = matches_df.withColumn(
        "word", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1))
    )
    max_containment_df = word_positions_df.withColumn(
        "best",
        F.max("containment").over(Window.partitionBy(*DOCUMENT_KEY, "family", "word")),
    )
    return (
        max_containment_df.groupBy(matches_df.columns)
        .agg(F.max("best").alias("best"))
        .filter(F.col("containment") == F.col("best"))
    )


def _create_templates_df(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    if not 0 < sum(len(template.text) for template in templates) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"one scan takes 1 to {MAX_TEMPLATE_CHARS} characters of templates"
        )
    rows = F.from_json(F.lit(json.dumps(templates)), "array<array<string>>")
    indexed_df = spark.range(1, numPartitions=1).select(
        F.posexplode(rows).alias("template", "fields")
    )
    fields = [
        F.col("fields")[index].alias(name)
        for index, name in enumerate(LicenseTemplate._fields)
    ]
    return indexed_df.select("template", *fields)


def _words(text_col: str) -> Column:
    return F.regexp_extract_all(F.lower(text_col), F.lit(r"[\p{L}\p{N}]+"), 0)


def _build_shingles(words_col: str, settings: ScanSettings) -> Column:
    starts = F.sequence(
        F.lit(1), F.greatest(F.size(words_col) - settings.shingle_words + 1, F.lit(1))
    )
    return F.transform(
        starts,
        lambda start: F.array_join(
            F.slice(words_col, start, settings.shingle_words), " "
        ),
    )


def _with_bands(df: DataFrame, settings: ScanSettings, stride: int) -> DataFrame:
    """Explode `words` into one row per window `position` and LSH `band`.

    Uses generators and scalar columns because, unlike higher-order array functions, they compile
    into a single loop with no copying.
    """
    max_window_start = (
        F.size("words") - settings.shingle_words - settings.window_shingles + stride
    )
    position = F.explode(
        F.sequence(F.lit(0), F.greatest(max_window_start, F.lit(0)), F.lit(stride))
    )
    window_length = settings.window_shingles + settings.shingle_words - 1
    word_hashes = {
        f"word{offset}": F.xxhash64(F.get("words", F.col("position") + offset))
        for offset in range(window_length)
    }

    def hash_shingle(offset: int) -> Column:
        return F.xxhash64(*list(word_hashes)[offset : offset + settings.shingle_words])

    # Pad a window that runs past the end of the text with its first shingle, leaving its shingle set unchanged.
    max_offset = F.size("words") - settings.shingle_words - F.col("position")
    offsets = range(settings.window_shingles)
    shingle_hashes = {
        f"shingle{offset}": F.when(
            max_offset >= offset, hash_shingle(offset)
        ).otherwise(hash_shingle(0))
        for offset in offsets
    }
    seed = F.explode(
        F.array(*(F.xxhash64(F.lit(band)) for band in range(settings.bands)))
    )
    minhashes = [
        F.least(
            *(
                F.xxhash64(F.col(name).bitwiseXOR(F.col("seed")).bitwiseXOR(band_row))
                for name in shingle_hashes
            )
        )
        for band_row in range(settings.band_rows)
    ]
    windows_df = (
        df.withColumn("position", position)
        .withColumns(word_hashes)
        .withColumns(shingle_hashes)
    )
    return windows_df.withColumn("seed", seed).select(
        *df.columns, "position", F.xxhash64(*minhashes).alias("band")
    )
