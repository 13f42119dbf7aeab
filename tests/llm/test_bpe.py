import hashlib
import string
import sys
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    read_sample_documents,
    count_tuples,
)
from tillwatch.llm import bpe, queries
from tillwatch.llm.tokens import resolve_tokenizer_path

WHITESPACE_CHARS = [char for char in map(chr, range(sys.maxunicode)) if char.isspace()]
FRAGMENTS = [
    *WHITESPACE_CHARS,
    " ",
    "  ",
    "\n\n",
    *"'s 'll ' a the ing 0 == é à <|endoftext|> <|".split(),
]


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(str(path))


@pytest.fixture(scope="module")
def encoder(path):
    return bpe.Encoder(bpe.read_tokenizer_spec(path))


@pytest.fixture(scope="module")
def decoder(path):
    return bpe.Decoder(bpe.read_tokenizer_spec(path))


def encode_with_reference(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=5)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encode_matches_reference_on_arbitrary_text(library, encoder, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        encode_with_reference(library, text) for text in texts
    ]


@pytest.mark.parametrize("unit", ["a", "ab", "=", "-", " ", "\n", "0", "ÃÂ", "🙂"])
def test_encode_matches_reference_on_tied_merges(library, encoder, unit):
    texts = [unit * n_repeats for n_repeats in [*range(1, 140), 20_001]]
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        encode_with_reference(library, text) for text in texts
    ]


def test_encodes_punctuation_next_to_letters_contractions_and_special_tokens(
    library, encoder
):
    contexts = [
        "",
        " ",
        "a",
        " The",
        "Z",
        "it'",
        "s",
        "ll",
        "é",
        "7",
        "@",
        "[",
        "..",
        "<|endoftext",
        ">",
        "<|endoftext|>",
    ]
    texts = list(map("".join, product(contexts, string.punctuation, contexts)))
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        encode_with_reference(library, text) for text in texts
    ]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 300) | st.integers(50_250, 50_260) | st.integers(0, 60_000))
)
def test_decode_matches_reference_on_arbitrary_ids(library, decoder, ids):
    assert decoder.decode(pa.array([ids], pa.list_(pa.int32()))) == [
        library.decode(ids, skip_special_tokens=False)
    ]


def test_edge_case_documents_round_trip(spark, path, library):
    rows = make_edge_case_documents()
    result = bpe.decode(
        bpe.encode(create_documents_df(spark, rows), path), path
    ).collect()
    expected = Counter(
        (doc_id, tuple(encode_with_reference(library, text)), text or "")
        for doc_id, text in rows
    )
    assert (
        Counter(
            (row["doc_id"], tuple(row["token_ids"]), row["decoded"]) for row in result
        )
        == expected
    )


def test_decode_skips_null_and_invalid_ids(spark, path):
    encoded_df = spark.sql(
        "SELECT * FROM VALUES (NULL, 'old'), (array(64, NULL, -1, 65), 'old') AS t(token_ids, decoded)"
    )
    assert count_tuples(bpe.decode(encoded_df, path), "decoded") == Counter(
        [("",), ("ab",)]
    )


def test_sample_document_digests_match_reference(spark, sample_dir, library):
    def build_expected_row(document):
        ids = encode_with_reference(library, document["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), document["text"])
        )
        return document["doc_id"], len(ids), *digests

    result = queries.bpe_round_trip(spark, sample_dir)
    assert count_tuples(result, "*") == Counter(
        map(build_expected_row, read_sample_documents(sample_dir))
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.read_tokenizer_spec(resolve_tokenizer_path("word_bpe_49k.json"))


def test_empty_input(spark, path):
    assert (
        bpe.decode(bpe.encode(create_documents_df(spark, []), path), path).collect()
        == []
    )
