import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    generate_prose,
    read_sample_documents,
    count_tuples,
)
from tillwatch.llm import queries
from tillwatch.llm.language_id import (
    codewords,
    decode,
    fit_language_model,
    identify_languages,
)


def generate_language_text(language, seed):
    """Generate synthetic text from language-specific syllables sampled from a shared alphabet."""
    language_rng = random.Random(language)
    text_rng = random.Random(seed)
    alphabet = "абвгдежзиклмнопрсту" if language % 3 == 0 else "abdefghiklmnoprstuü"
    syllables = ["".join(language_rng.choices(alphabet, k=2)) for _ in range(25)]
    return " ".join(
        "".join(text_rng.choices(syllables, k=text_rng.randint(1, 3)))
        for _ in range(25)
    )


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    result = {
        row["doc_id"]: row for row in queries.language_id(spark, sample_dir).collect()
    }
    documents = read_sample_documents(sample_dir)
    assert len(result) == len(documents) and all(
        0 <= row["score"] <= 1 for row in result.values()
    )
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in result.items()
    )
    held_out = [row for row in documents if result[row["doc_id"]]["held_out"]]
    assert (
        np.mean([result[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out])
        >= 0.98
    )


def test_learns_twelve_languages_from_bounded_sample(spark):
    documents = create_documents_df(
        spark,
        [
            (doc_id, generate_language_text(doc_id % 12, doc_id))
            for doc_id in range(720)
        ],
    )
    labeled_df = documents.withColumn(
        "lang", F.concat(F.lit("l"), F.col("doc_id") % 12)
    )
    model = fit_language_model(labeled_df.filter("doc_id < 480"), per_language=20)
    predictions = identify_languages(documents.filter("doc_id >= 480"), model).collect()
    assert [row["lang_pred"] for row in predictions] == [
        f"l{row['doc_id'] % 12}" for row in predictions
    ]
    assert np.mean([row["ambiguous"] for row in predictions]) < 0.05


def test_edge_case_documents(spark):
    rows = make_edge_case_documents() + [
        (1, generate_language_text(3, 1)),
        (2, "12 + 3 = 15 🙂"),
        (3, "ελληνικά"),
    ]
    lang = F.when(F.col("doc_id") == 1, "ru").when(F.col("doc_id") != 3, "en")
    documents = create_documents_df(spark, rows).withColumns(
        {"lang": lang, "score": F.lit("old")}
    )
    result = count_tuples(
        identify_languages(documents, fit_language_model(documents)),
        "doc_id",
        "lang_pred",
        "ambiguous",
    )
    assert (
        result.total() == len(rows)
        and result[9012, "en", False] == 2
        and result[1, "ru", False] == 1
    )
    assert {doc_id for doc_id, lang_pred, _ in result if lang_pred == "und"} == {
        2,
        9001,
        9002,
        9003,
        None,
    }
    assert all(ambiguous for doc_id, _, ambiguous in result if doc_id == 3)


@pytest.mark.parametrize(
    ("lang", "expected"), [("en", ("en", 1.0)), (None, ("und", 0.0))]
)
def test_single_language_or_unlabeled_training_data(spark, lang, expected):
    documents = create_documents_df(spark, [(1, generate_prose(1))]).withColumn(
        "lang", F.lit(lang)
    )
    predictions = identify_languages(documents, fit_language_model(documents))
    assert count_tuples(predictions, "lang_pred", "score") == Counter([expected])


@pytest.mark.parametrize(("languages", "wrong_bits"), [(4, 1), (6, 7), (40, 7)])
def test_decode_corrects_bit_errors(languages, wrong_bits):
    codebook = codewords(languages)
    margins = codebook * np.where(np.arange(codebook.shape[1]) < wrong_bits, -2.0, 2.0)
    assert decode(margins, codebook, np.full(codebook.shape, 1 / codebook.shape[1]))[
        0
    ].tolist() == list(range(languages))


def test_tie_is_ambiguous_and_resolves_to_first_language():
    codebook = codewords(4)
    predictions, _, ambiguous = decode(
        codebook[1:2] + codebook[2:3], codebook, np.full(codebook.shape, 1 / 7)
    )
    assert (predictions[0], ambiguous[0]) == (1, True)


def test_empty_input(spark):
    documents = create_documents_df(spark, []).withColumn("lang", F.lit("en"))
    assert identify_languages(documents, fit_language_model(documents)).collect() == []
