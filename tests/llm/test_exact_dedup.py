from collections import Counter

import pytest

from tests.llm.corpus import (
    ascii_lower,
    create_documents_df,
    id_order,
    make_edge_case_documents,
    generate_prose,
    count_tuples,
)
from tillwatch.llm.exact_dedup import mark_exact_duplicates

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def brute_force(rows, normalize):
    expected = Counter()
    for doc_id, text in rows:
        group = [
            other_id
            for other_id, other_text in rows
            if normalize(other_text) == normalize(text)
        ]
        keep_id = max(group, key=id_order)
        expected[doc_id, keep_id, len(group), doc_id == keep_id] += 1
    return expected


def test_groups_edge_case_documents_with_ascii_only_case_folding(spark):
    rows = make_edge_case_documents()
    assert count_tuples(
        mark_exact_duplicates(create_documents_df(spark, rows), fold_case=True),
        *RESULT_COLUMNS
    ) == brute_force(rows, ascii_lower)


def test_texts_ending_or_differing_at_radix_digit_boundary(spark):
    texts = [
        ("é" * 40)[:length] + suffix
        for length in (0, 1, 2, 32, 33, 34)
        for suffix in ("", "a", "A", "\x00", "è")
    ]
    rows = list(enumerate(texts + texts[::2]))
    result = mark_exact_duplicates(
        create_documents_df(spark, rows), first_digit_bytes=2
    )
    assert count_tuples(result, *RESULT_COLUMNS) == brute_force(rows, str)


@pytest.mark.usefixtures("as_if_large")
def test_salting_preserves_skewed_duplicate_group(spark):
    rows = [
        (doc_id, generate_prose(doc_id if doc_id % 3 else 0, 30))
        for doc_id in range(300)
    ]
    assert count_tuples(
        mark_exact_duplicates(create_documents_df(spark, rows)), *RESULT_COLUMNS
    ) == brute_force(rows, str)


def test_preserves_extra_columns_and_overwrites_output_columns(spark):
    (row,) = mark_exact_duplicates(create_documents_df(spark, [(1, "a")])).collect()
    assert (row["rest"], row["a.b"], row["kept"]) == ("rest", "a.b", True)


def test_empty_input(spark):
    assert mark_exact_duplicates(create_documents_df(spark, [])).collect() == []
