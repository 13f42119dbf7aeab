from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    create_documents_df,
    replace_random_words,
    make_edge_case_documents,
    generate_prose,
    count_tuples,
    split_words,
)
from tests.support import list_scratch_dirs
from tillwatch.sources.scratch import materialize

FOOTER = generate_prose(100, 15)
PASSAGE = " ".join(split_words(generate_prose(101, 60)))
CLEAN_TEXTS = {doc_id: generate_prose(doc_id) for doc_id in range(30)}
# Synthetic defects: null, too-short and all-caps text, a shared footer, exact and near duplicates, a shared passage.
DIRTY_TEXTS = {
    40: None,
    41: "Too short.",
    42: generate_prose(42).upper(),
    **{doc_id: f"{generate_prose(doc_id)}\n{FOOTER}" for doc_id in range(50, 55)},
    60: CLEAN_TEXTS[1],
    61: replace_random_words(CLEAN_TEXTS[2], 1, 0),
    70: f"{generate_prose(70)} {PASSAGE}",
    71: f"{PASSAGE} {generate_prose(71)}",
}
STAGES = dict(corpus_pipeline.STAGES)


def table(spark, rows):
    metadata_columns = {
        "lang": F.lit("en"),
        "source": F.lit(None).cast("string"),
        "n_chars": F.length("text").cast("long"),
    }
    return create_documents_df(spark, rows).withColumns(metadata_columns)


def test_each_stage_removes_defects_and_preserves_clean_documents(spark):
    documents_df, expected = (
        table(spark, (CLEAN_TEXTS | DIRTY_TEXTS).items()),
        CLEAN_TEXTS | DIRTY_TEXTS,
    )
    changes_by_stage = {
        "quality_rules": dict.fromkeys([40, 41, 42]),
        "line_dedup": {doc_id: generate_prose(doc_id) for doc_id in range(50, 54)},
        "near_dedup": dict.fromkeys([60, 61]),
        "substring_dedup": {71: generate_prose(71)},
    }
    for name, changes in changes_by_stage.items():
        input_df = documents_df
        documents_df = materialize(STAGES[name](spark, documents_df, ""))
        expected = {
            doc_id: text for doc_id, text in (expected | changes).items() if text
        }
        assert documents_df.dtypes == input_df.dtypes
        expected_rows = (
            (doc_id, text, *CONFLICTING_COLUMN_NAMES, "en", None, len(text))
            for doc_id, text in expected.items()
        )
        assert count_tuples(documents_df, "*") == Counter(expected_rows)


def test_full_pipeline_packs_retained_documents(spark, tmp_path):
    table(spark, (CLEAN_TEXTS | DIRTY_TEXTS).items()).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    dirs_before = list_scratch_dirs(spark)
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert sum("step" in name for name in list_scratch_dirs(spark) - dirs_before) == 1
    assert all(len(row["ids"]) == 4 * row["length"] for row in packed_df.collect())
    assert {doc_id for (doc_id,) in count_tuples(packed_df, "doc_id")} == {
        *CLEAN_TEXTS,
        *range(50, 55),
        70,
        71,
    }


@pytest.mark.parametrize(
    ("name", "gone"),
    [
        ("quality_rules", [*range(9001, 9009), 9011, None]),
        ("line_dedup", []),
        ("near_dedup", [9005, 9010, 9012, 9013, 9013, 2**62]),
        ("substring_dedup", [9013, 9013, 2**62]),
        ("packing", []),
    ],
)
def test_each_stage_handles_edge_case_documents(spark, name, gone):
    retained_ids = Counter(
        row["doc_id"]
        for row in STAGES[name](
            spark, table(spark, make_edge_case_documents()), ""
        ).collect()
    )
    assert Counter(
        doc_id for doc_id, _ in make_edge_case_documents()
    ) - retained_ids == Counter(gone)


@pytest.mark.parametrize("name", STAGES)
def test_each_stage_handles_empty_input(spark, name):
    assert (
        STAGES[name](spark, table(spark, []).select("doc_id", "text"), "").collect()
        == []
    )
