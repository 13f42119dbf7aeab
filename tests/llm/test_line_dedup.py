import random
import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    ascii_lower,
    create_documents_df,
    id_order,
    make_edge_case_documents,
    generate_prose,
    count_tuples,
)
from tillwatch.llm.line_dedup import drop_repeated_lines, build_keep_bitmaps

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")
NOTICE = "This line is exactly forty points long é"


def brute_force(rows, min_length=40, min_documents=5):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id, line):
        ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < min_length
            or len(ids) < min_documents
            or doc_id == max(ids, key=id_order)
        )

    expected = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(doc_id, line)]
        expected[
            doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)
        ] += 1
    return expected


def test_line_length_and_document_count_thresholds(spark):
    infrequent_line = generate_prose(0, 15)
    rows = [
        (doc_id, f"{NOTICE[1:]}\n\t{NOTICE[:9].upper()}{NOTICE[9:]} \r\n{NOTICE}\n")
        for doc_id in range(5)
    ]
    rows += [
        (doc_id, f"{infrequent_line}\n{infrequent_line}")
        for doc_id in (10, 11, 12, 13, 13)
    ]
    result = count_tuples(
        drop_repeated_lines(create_documents_df(spark, rows)), *RESULT_COLUMNS
    )
    assert result == brute_force(rows)
    assert {doc_id for doc_id, *_, n_dropped in result if n_dropped} == {0, 1, 2, 3}


@pytest.mark.usefixtures("in_small_batches")
@pytest.mark.parametrize("documents", [7, 150])
def test_deduplicates_across_batches_and_partitions(spark, documents):
    rng = random.Random(documents)
    lines = [generate_prose(seed, 15) for seed in range(documents // 2)]
    rows = [
        (doc_id, "\n".join([NOTICE, *rng.choices(lines, k=rng.randint(0, 5))]))
        for doc_id in range(documents)
    ]
    assert count_tuples(
        drop_repeated_lines(create_documents_df(spark, rows)), *RESULT_COLUMNS
    ) == brute_force(rows)


def test_edge_case_documents(spark):
    rows = make_edge_case_documents()
    assert count_tuples(
        drop_repeated_lines(create_documents_df(spark, rows), 3, 2), *RESULT_COLUMNS
    ) == brute_force(rows, 3, 2)


def test_bitmaps_are_compressed_and_built_only_for_documents_with_dropped_lines(spark):
    rows = [(doc_id, "short\n" * 8_000 + NOTICE) for doc_id in range(2)]
    (row,) = build_keep_bitmaps(
        create_documents_df(spark, rows), min_documents=2
    ).collect()
    assert row["id"] == 0 and len(row["keep_bitmap"]) < 30
    assert (
        zlib.decompress(row["keep_bitmap"], -zlib.MAX_WBITS)
        == b"\xff" * 1_000 + b"\x7f"
    )


def test_empty_input(spark):
    assert drop_repeated_lines(create_documents_df(spark, [])).collect() == []
