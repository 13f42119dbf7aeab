import zlib
from collections import Counter
from itertools import accumulate
from operator import itemgetter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    read_sample_documents,
    count_tuples,
)
from tests.support import group_rows, collect_rows
from tillwatch.llm import queries
from tillwatch.llm.cutting_stock import plan_bins, solve_relaxation
from tillwatch.llm.packing import (
    assign_sequences,
    build_sequences,
    tokenize_into_pieces,
)
from tillwatch.llm.tokens import resolve_tokenizer_path


def expected_pieces(rows, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), capacity):
            piece = ids[start : start + capacity]
            yield doc_id, start, len(piece), len(ids), piece.tobytes()


def check_sequence_lengths(pieces, capacity):
    """Assert that sequences are consecutively numbered, gap-free and within capacity, and return their lengths."""
    sequences = group_rows(
        sorted(pieces, key=itemgetter("offset")), itemgetter("sequence_id")
    )
    assert sorted(sequences) == list(range(len(sequences)))
    lengths = []
    for sequence_pieces in sequences.values():
        *offsets, length = accumulate(
            (piece["length"] for piece in sequence_pieces), initial=0
        )
        assert [
            piece["offset"] for piece in sequence_pieces
        ] == offsets and length <= capacity
        lengths.append(length)
    return lengths


def make_demand_histogram(capacity, counts):
    demand = np.zeros(capacity + 1, np.int64)
    demand[list(counts)] = list(counts.values())
    return demand


def test_column_generation_beats_largest_first():
    # Largest-first packing pairs the 4s and needs 1,167 bins; one 4 with two 3s fills a bin exactly.
    assert plan_bins(make_demand_histogram(10, {4: 1_000, 3: 2_000})) == {
        (4, 3, 3): 1_000
    }


def test_lp_relaxation_reaches_known_optimum():
    # Textbook cutting stock example from Chvátal (1983).
    demand = make_demand_histogram(100, {45: 97, 36: 610, 31: 395, 14: 211})
    assert solve_relaxation(demand, 0, 100)[1].sum() == pytest.approx(452.25)
    assert plan_bins(demand).total() == 453


def test_early_stopping_warns_and_still_packs_all_items():
    with pytest.warns(UserWarning, match="lower bound"):
        assert (
            plan_bins(
                make_demand_histogram(10, {4: 1_000, 3: 2_000}), max_pricings=0
            ).total()
            == 1_167
        )


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**10)))
def test_every_item_is_packed_exactly_once(counts):
    packed_counts = Counter()
    for pattern, bin_count in plan_bins(make_demand_histogram(40, counts)).items():
        assert sum(pattern) <= 40
        for size in pattern:
            packed_counts[size] += bin_count
    assert packed_counts == counts


def test_sample_documents_pack_without_extra_splits_and_with_little_padding(
    spark, sample_dir
):
    pieces = collect_rows(queries.sequence_packing(spark, sample_dir))
    rows = [(row["doc_id"], row["text"]) for row in read_sample_documents(sample_dir)]
    expected = Counter(
        (*fields, zlib.crc32(ids))
        for *fields, ids in expected_pieces(rows, "word_bpe_49k.json", 2048)
    )
    assert (
        Counter(
            map(
                itemgetter("doc_id", "start", "length", "doc_tokens", "ids_crc32"),
                pieces,
            )
        )
        == expected
    )
    assert np.mean(check_sequence_lengths(pieces, 2048)) > 0.99 * 2048


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packs_edge_case_documents(spark, name):
    rows = make_edge_case_documents() + [
        (word_count, "a " * word_count) for word_count in (98, 99, 100, 199)
    ]
    pieces_df = tokenize_into_pieces(
        create_documents_df(spark, rows),
        resolve_tokenizer_path(name),
        end_id=1,
        capacity=100,
    )
    assigned_df = assign_sequences(pieces_df, capacity=100, max_sizes=16)
    pieces = collect_rows(assigned_df)
    assert Counter(map(itemgetter(*assigned_df.columns[:5]), pieces)) == Counter(
        expected_pieces(rows, name, 100)
    )
    check_sequence_lengths(pieces, 100)


@pytest.mark.parametrize(
    ("lengths", "capacity"),
    [
        ([1_100] * 300, 2048),
        (range(550, 900), 2048),
        ([1_030] * 200 + [1, 2, 3, 700, 2_046, 2_047] * 10, 2047),
    ],
    ids=["copies", "narrow range", "mixed"],
)
def test_pieces_that_cannot_fill_a_sequence_are_split_once(spark, lengths, capacity):
    ids = {
        doc_id: np.arange(doc_id, doc_id + length, dtype="<u4").tobytes()
        for doc_id, length in enumerate(lengths)
    }
    rows = [
        (doc_id, 0, length, ids[doc_id], "mine")
        for doc_id, length in enumerate(lengths)
    ]
    unsplit_df = spark.createDataFrame(
        rows, "doc_id long, start long, length long, ids binary, place string"
    )
    pieces = collect_rows(assign_sequences(unsplit_df, capacity))
    assert (
        len(check_sequence_lengths(pieces, capacity))
        <= 1.01 * sum(lengths) / capacity + 1
    )
    pieces_by_doc = group_rows(
        sorted(pieces, key=itemgetter("start")), itemgetter("doc_id")
    )
    assert {
        doc_id: b"".join(piece["ids"] for piece in group)
        for doc_id, group in pieces_by_doc.items()
    } == ids
    assert all(
        [piece["start"] for piece in group] in ([0], [0, group[0]["length"]])
        for group in pieces_by_doc.values()
    )
    assert all(
        0 < 4 * piece["length"] == len(piece["ids"]) and piece["place"] == "mine"
        for piece in pieces
    )


def test_checksums_are_computed_after_splitting(spark):
    lengths = [1_100] * 20 + [2_048, 1_024, 1_024]
    ids = [
        np.arange(doc_id, doc_id + length, dtype="<u4")
        for doc_id, length in enumerate(lengths)
    ]
    rows = [
        (doc_id, 0, len(token_ids), token_ids.tobytes())
        for doc_id, token_ids in enumerate(ids)
    ]
    unsplit_df = spark.createDataFrame(
        rows, "doc_id long, start long, length long, ids binary"
    )
    pieces = count_tuples(
        assign_sequences(unsplit_df, condense=F.crc32),
        "doc_id",
        "start",
        "length",
        "ids",
    )
    assert len(pieces) > len(rows)
    assert all(
        checksum == zlib.crc32(ids[doc_id][start:][:length])
        for doc_id, start, length, checksum in pieces
    )


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    def serialize_ids(*values):
        return np.array(values, "<u4").tobytes()

    pieces = [
        (0, 1, 2, serialize_ids(6, 7)),
        (0, 0, 1, serialize_ids(5)),
        (1, 0, 2, serialize_ids(8, 9)),
    ]
    assigned_df = spark.createDataFrame(
        pieces, "sequence_id long, offset long, length long, ids binary"
    )
    sequences_df = build_sequences(assigned_df, capacity=5, pad_id=3)
    assert count_tuples(sequences_df, "sequence_id", "ids") == Counter(
        [(0, serialize_ids(5, 6, 7, 3, 3)), (1, serialize_ids(8, 9))]
    )


def test_empty_input_returns_no_rows(spark):
    assert queries.pack_documents(create_documents_df(spark, [])).collect() == []
