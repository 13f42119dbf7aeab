import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import filter_quality
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    generate_prose,
    read_sample_documents,
    count_tuples,
    split_words,
)
from tillwatch.llm import queries
from tillwatch.llm.quality import fit_references, js_divergence, evaluate_quality

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_base_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def generate_language_text(lang, stopword_share, seed, length=600):
    """Generate synthetic text in which eight stopwords make up `stopword_share`; a share of 0 gives a keyword list."""
    rng = random.Random(seed)
    return " ".join(
        lang
        + "".join(rng.choices("aeioulmn", k=1 if rng.random() < stopword_share else 6))
        for _ in range(length)
    )


def get_rejected_indices(spark, rows, **fit_kwargs):
    """Return the indices of the `(lang, text)` pairs that fail the quality rules."""
    documents_df = spark.createDataFrame(
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        "doc_id long, lang string, text string",
    )
    evaluated_df = evaluate_quality(
        documents_df, fit_references(documents_df, **fit_kwargs)
    )
    return sorted(row["doc_id"] for row in evaluated_df.filter("not kept").collect())


def test_sample_documents_match_expected_metrics_and_labels(spark, sample_dir):
    results_by_id = {
        row["doc_id"]: row for row in queries.quality_rules(spark, sample_dir).collect()
    }
    for document in read_sample_documents(sample_dir):
        assert results_by_id[document["doc_id"]][
            : len(BASE_COLUMNS)
        ] == compute_base_metrics(document["doc_id"], document["text"])
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    labeled_results = [
        (label["quality"], results_by_id[label["doc_id"]]) for label in labels
    ]
    assert (
        np.mean(
            [
                row["kept"]
                for is_good, row in labeled_results
                if is_good and not row["base_failed"]
            ]
        )
        > 0.99
    )
    assert (
        np.mean([row["kept"] for is_good, row in labeled_results if not is_good]) < 0.1
    )


def test_base_rules_handle_edge_cases_and_threshold_boundaries(spark):
    repeated = generate_prose(5, 15)
    rows = make_edge_case_documents() + [
        (1, generate_prose(1, 19)),
        (2, generate_prose(2, 20)),
        (5, "a\n\n \n \na\na\r\n#<>"),
    ]
    rows += [
        (3, f"{repeated}\n{generate_prose(3, 70)}\n{repeated}"),
        (4, f"{repeated}\n{generate_prose(4, 69)}\n{repeated}"),
    ]
    result_df = evaluate_quality(create_documents_df(spark, rows))
    assert count_tuples(result_df, *BASE_COLUMNS) == Counter(
        compute_base_metrics(*row) for row in rows
    )
    assert {(1, False), (2, True), (3, True), (4, False)} <= set(
        count_tuples(result_df, "doc_id", "kept")
    )


def test_rejects_corrupted_text_and_keeps_prose_regardless_of_lang(spark):
    # Deliberately corrupted versions of synthetic prose.
    words = split_words(generate_prose(0, 300))
    rng = random.Random(0)
    corrupted_texts = [
        " ".join(f"{word}$$$" for word in words),
        " ".join(words).upper(),
        " ".join(word for word in words if len(word) > 4),
        " ".join(str(rng.getrandbits(20)) for _ in words),
    ]
    rows = [
        (doc_id, generate_prose(doc_id, 20 + 5 * doc_id)) for doc_id in range(1, 80)
    ] + list(enumerate(corrupted_texts, 100))
    lang = F.when(F.col("doc_id") % 2 == 0, "en")
    retained_df = evaluate_quality(
        create_documents_df(spark, rows).withColumn("lang", lang)
    ).filter("kept")
    assert sorted(doc_id for (doc_id,) in count_tuples(retained_df, "doc_id")) == list(
        range(1, 80)
    )


def test_rejects_navigation_menus_when_some_langs_are_missing(spark, data_root):
    folder = str(data_root / "odd")
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{folder}/labels.parquet").to_pylist()
    }
    low_quality_rows = [
        row for row in read_sample_documents(folder) if labels.get(row["doc_id"]) == 0
    ]
    menu_ids = {
        row["doc_id"] for row in low_quality_rows if " | " in (row["text"] or "")
    }
    result = queries.quality_rules(spark, folder).collect()
    high_quality_ids = {
        row["doc_id"]
        for row in result
        if labels.get(row["doc_id"]) == 1 and not row["base_failed"]
    }
    retained_ids = {row["doc_id"] for row in result if row["kept"]}
    assert len(menu_ids) > 10 and not menu_ids & retained_ids
    assert len(high_quality_ids) > 300 and high_quality_ids <= retained_ids
    filtered_df = filter_quality(spark, queries.read_documents(spark, folder), folder)
    assert {row["doc_id"] for row in filtered_df.collect()} == retained_ids


@pytest.mark.parametrize(
    "lang, share", [(None, 0.15), ("mul", 0.15), ("fi", 0.15), ("zh", 0)]
)
def test_rejects_keyword_list_even_if_another_language_has_few_stopwords(
    spark, lang, share
):
    rows = [("en", generate_language_text("en", 0, 0, 200))] + [
        ("en", generate_language_text("en", 0.3, seed)) for seed in range(10)
    ]
    assert get_rejected_indices(
        spark,
        rows
        + [(lang, generate_language_text("xx", share, seed)) for seed in range(10)],
    ) == [0]


@pytest.mark.parametrize("lang", ["fi", None, "mul"])
def test_word_distance_threshold_scales_with_stopword_share(spark, lang):
    rows = [(lang, generate_language_text("fi", 0, 0))] + [
        (lang, generate_language_text("fi", 0.15, seed)) for seed in range(10)
    ]
    assert get_rejected_indices(spark, rows) == [0]


def test_keeps_prose_with_few_stopwords_when_lang_is_mislabeled(spark):
    rows = [
        (lang, generate_language_text(lang, share, seed))
        for lang, share in [("en", 0.3), ("fi", 0.15)]
        for seed in range(20)
    ]
    assert (
        get_rejected_indices(
            spark, rows + [("en", generate_language_text("fi", 0.15, 99))]
        )
        == []
    )


def test_pooled_language_does_not_require_stopwords_of_other_languages(spark):
    rows = [
        (lang, generate_language_text(lang, 0.2, seed))
        for lang in ("aa", "bb", "cc", "dd")
        for seed in range(10)
    ]
    assert (
        get_rejected_indices(
            spark,
            rows + [("ee", generate_language_text("ee", 0.2, 0, 2_000))],
            max_languages=1,
        )
        == []
    )


def test_keeps_short_text_with_one_long_number(spark):
    references = fit_references(
        create_documents_df(
            spark, [(doc_id, generate_prose(doc_id)) for doc_id in range(30)]
        )
    )
    short_text_df = create_documents_df(
        spark, [(1, f"{generate_prose(1, 20)} {'1234567890' * 4}")]
    )
    assert count_tuples(evaluate_quality(short_text_df, references), "kept") == Counter(
        [(True,)]
    )


def test_references_are_fitted_on_all_documents_passing_base_rules(spark):
    rows = [(doc_id, generate_prose(doc_id)) for doc_id in range(30)] + [
        (99, "the " * 1_000)
    ]
    (reference,) = fit_references(create_documents_df(spark, rows), common_words=3)
    counts = Counter(
        word.lower().strip(".") for _, text in rows[:-1] for word in split_words(text)
    )
    assert sorted(map(counts.get, reference.words)) == sorted(counts.values())[-3:]
    assert reference.word_shares[:-1] == pytest.approx(
        [counts[word] / counts.total() for word in reference.words]
    )


def test_languages_beyond_max_languages_share_a_pooled_reference(spark):
    documents_df = create_documents_df(
        spark, [(doc_id, generate_prose(doc_id)) for doc_id in range(30)]
    )
    lang = (
        F.when(F.col("doc_id") < 10, "en")
        .when(F.col("doc_id") < 25, "mul")
        .otherwise(F.hex("doc_id"))
    )
    english, pooled = fit_references(
        documents_df.withColumn("lang", lang), max_languages=1
    )
    (expected,) = fit_references(documents_df.filter("doc_id >= 10"))
    assert (english.lang, pooled.lang, pooled.words) == ("en", "mul", expected.words)
    assert [*pooled.char_shares, *pooled.word_shares] == [
        *expected.char_shares,
        *expected.word_shares,
    ]


def test_language_without_common_words_is_scored_by_character_distribution(spark):
    rows = [
        (doc_id, " ".join(f"word{doc_id}x{position}" for position in range(600)))
        for doc_id in range(2)
    ]
    assert count_tuples(
        evaluate_quality(create_documents_df(spark, rows)), "kept", "word_distance"
    ) == {(True, 0.0): 2}


def test_falls_back_to_base_rules_without_references(spark):
    result_df = evaluate_quality(
        create_documents_df(spark, [(1, generate_prose(1)), (2, "short")]), []
    )
    assert count_tuples(result_df, "doc_id", "kept", "word_distance") == Counter(
        [(1, True, None), (2, False, None)]
    )


def test_js_divergence_ranges_from_zero_to_one_bit():
    assert js_divergence(
        np.array([[4, 0], [0, 4], [2, 2]]), np.array([1.0, 0.0])
    ) == pytest.approx([0, 1, 0.311278])


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(create_documents_df(spark, [])).collect() == []
