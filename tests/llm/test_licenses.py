import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    generate_prose,
    read_sample_documents,
    count_tuples,
)
from tests.support import get_physical_plan
from tillwatch.llm import queries
from tillwatch.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate
from tillwatch.llm.licenses import ScanSettings, scan_licenses


def normalize_text(text):
    return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "


def get_template_texts(license_name):
    return [
        template.text
        for template in DEFAULT_TEMPLATES
        if template.license == license_name
    ]


def test_sample_documents_match_substring_search(spark, sample_dir):
    texts = {
        row["doc_id"]: normalize_text(row["text"])
        for row in read_sample_documents(sample_dir)
    }
    notices = [
        (template.license, normalize_text(template.text))
        for template in DEFAULT_TEMPLATES
    ]
    expected = Counter(
        {
            (doc_id, name)
            for doc_id, text in texts.items()
            for name, notice in notices
            if notice in text
        }
    )
    assert len({name for _, name in expected}) > 3
    assert (
        count_tuples(queries.license_scan(spark, sample_dir), "doc_id", "license")
        == expected
    )


def test_detects_every_template_at_every_offset_without_matching_related_licenses(
    spark,
):
    cases = [
        (template, n_before, n_after)
        for template in DEFAULT_TEMPLATES
        for n_before in range(4)
        for n_after in (0, 9)
    ]
    rows = [
        (
            doc_id,
            f"{generate_prose(doc_id, n_before)}\n * {template.text.upper().replace(' ', '\n * ')} {generate_prose(doc_id, n_after)}",
        )
        for doc_id, (template, n_before, n_after) in enumerate(cases)
    ]
    expected = Counter(
        (doc_id, template.license, 1.0) for doc_id, (template, *_) in enumerate(cases)
    )
    assert (
        count_tuples(
            scan_licenses(create_documents_df(spark, rows)),
            "doc_id",
            "license",
            "containment",
        )
        == expected
    )


@pytest.mark.parametrize(
    "settings", [ScanSettings(), ScanSettings(window_shingles=3, stride=2, band_rows=2)]
)
def test_containment_is_exact_and_local(spark, settings):
    words = [f"term{index}" for index in range(32)]

    def replace_words_at(*indices):
        return " ".join(
            "other" if index in indices else word for index, word in enumerate(words)
        )

    split_notice = (
        f"{' '.join(words[:17])} {generate_prose(1, 500)} {' '.join(words[15:])}"
    )
    rows = [
        (1, replace_words_at(10)),
        (2, replace_words_at(10, 20)),
        (3, replace_words_at(0, 10, 20)),
        (4, split_notice),
    ]
    matches_df = scan_licenses(
        create_documents_df(spark, rows),
        [LicenseTemplate("Own", "Own", " ".join(words))],
        settings,
    )
    assert count_tuples(matches_df, "doc_id", "containment") == Counter(
        [(1, 0.9), (2, 0.8)]
    )


def test_reports_separate_notices_from_same_license_family(spark):
    # The word substitution in the header is synthetic test data.
    short_notice = get_template_texts("LGPL-3.0")[0]
    header = get_template_texts("GPL-2.0")[1].replace("redistribute", "share")
    pairs = [(short_notice, header), (header, short_notice)]
    texts = [
        f"{first} {generate_prose(gap, gap)} {second}"
        for first, second in pairs
        for gap in (0, 1, 7, 30, 500)
    ]
    notices = [("LGPL-3.0", 1.0), ("GPL-2.0", 35 / 38)]
    matches_df = scan_licenses(create_documents_df(spark, enumerate(texts)))
    expected = Counter(
        (doc_id, *notice) for doc_id in range(len(texts)) for notice in notices
    )
    assert count_tuples(matches_df, "doc_id", "license", "containment") == expected


def test_reports_repeated_notice_once_without_related_licenses(spark):
    cases = [
        (text, n_before, gap)
        for text in get_template_texts("LGPL-2.1")
        for n_before in range(8)
        for gap in (0, 1, 3, 200)
    ]
    texts = [
        f"{generate_prose(1, n_before)} {text} {generate_prose(2, gap)} {text}"
        for text, n_before, gap in cases
    ]
    matches_df = scan_licenses(create_documents_df(spark, enumerate(texts)))
    assert count_tuples(matches_df, "doc_id", "license") == Counter(
        (doc_id, "LGPL-2.1") for doc_id in range(len(texts))
    )


def test_edge_case_documents_and_ties(spark):
    notice = "Under the MIT License."
    dual_license = "CC BY 4.0 or CC BY-SA 4.0"
    rows = make_edge_case_documents() + [
        (None, notice),
        (1, notice),
        (1, notice),
        (2, f"{generate_prose(1, 50_000)} {dual_license}"),
    ]
    expected = Counter(
        [(None, "MIT"), (1, "MIT"), (2, "CC-BY-4.0"), (2, "CC-BY-SA-4.0")]
    )
    assert (
        count_tuples(
            scan_licenses(create_documents_df(spark, rows)), "doc_id", "license"
        )
        == expected
    )


def test_plan_has_single_scan_and_no_python_udfs(spark, sample_dir):
    plan = get_physical_plan(queries.license_scan(spark, sample_dir))
    assert plan.count("documents.parquet") == 1
    assert not re.search("Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", plan)


def test_empty_input(spark):
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
