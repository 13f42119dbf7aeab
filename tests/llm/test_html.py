import html
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import create_documents_df, count_tuples
from tillwatch.llm import queries
from tillwatch.llm.html.boosting import fit_trees, predict_log_odds
from tillwatch.llm.html.dom import parse
from tillwatch.llm.html.extraction import (
    decode,
    extract_main_text,
    fit_extractor,
    main_texts,
)
from tillwatch.llm.html.features import Forest
from tillwatch.llm.html.layouts import composed_page

# The article, reader comments and all other page text below are synthetic.
TITLE = "Harbour bridge reopens after repairs"
PARAGRAPHS = [
    "The harbour bridge reopened on Monday, three weeks later than planned, after crews replaced its worn bearings.",
    "Traffic was light.",
    "Engineers said that the deck, which dates from the fifties, should now last another forty years. "
    "The footpath stays closed until spring, when new railings arrive, and a ferry will run in the meantime.",
    "Shopkeepers on both banks welcomed the news, although some asked the council to extend free parking.",
]
ARTICLE = " ".join([TITLE, *PARAGRAPHS])
BODY = f"<h1>{TITLE}</h1>" + "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
LINKS = "".join(
    f"<li><a href='/{name}'>{name}</a></li>"
    for name in ("Home", "Local news", "Sport", "Contact us")
)
COMMENT_TEXT = "I cross it every day, and frankly the detour was not as bad as people say. Well done to the crews, I think."
COMMENTS = f"<div class='comment'><b>sam</b><p>{COMMENT_TEXT}</p></div>" * 6
COOKIE_NOTICE = "We use cookies to measure visits, and to show you offers. By reading on, you agree to that."
COPYRIGHT_NOTICE = "&copy; 2020 Example Gazette. All rights reserved."
LAYOUTS = {
    "semantic": f"<header><h1><a href=/>Gazette</a></h1><nav><ul>{LINKS}</ul></nav></header><main><article>{BODY}"
    f"</article><section id=comments><h2>Comments</h2>{COMMENTS}</section></main><aside><p>{COOKIE_NOTICE}</p></aside>"
    f"<footer><p>{COPYRIGHT_NOTICE}</p></footer>",
    "named": f"<div class=cookieBanner><p>{COOKIE_NOTICE}</p></div><div id=menu><ul>{LINKS}</ul></div><div class='has-sidebar'>"
    f"<div class=post-body>{BODY}</div><div class=sidebar><h3>About</h3><p>{COMMENT_TEXT}</p></div></div>"
    f"<div id=footer>{COPYRIGHT_NOTICE}</div>",
    "unnamed": f"<div class=a1><ul>{LINKS}</ul></div><div class=b2><div class=c3>{BODY}</div>"
    f"<div class=d4><h3>Most read</h3><ul>{LINKS}</ul></div></div><div class=e5><p>{COPYRIGHT_NOTICE}</p></div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}<tr><td colspan=2>{COPYRIGHT_NOTICE}</table>",
    "interrupted": f"<article>{BODY.replace('<p>Traffic', f'<div class=ad-slot>{COOKIE_NOTICE}</div><p>Traffic')}"
    f"<form><p>Get our newsletter.</p><input></form><div class=comments>{COMMENTS}</div></article>",
    "in a form": f"<form id=aspnetForm><div><ul>{LINKS}</ul></div><div id=content>{BODY}</div>"
    f"<div>{COPYRIGHT_NOTICE}</div></form>",
    "bare": BODY,
}


@pytest.fixture(scope="module")
def model():
    return fit_extractor(map(composed_page, range(1_200)))


def extract_texts(model, *pages):
    return main_texts(model, pa.array(pages, pa.string()))["text"].to_pylist()


def parse_text_blocks(page):
    return [node.text for node in parse(page) if node.text]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a <b>b</b>c<br>d<p>e\n\t f", ["a bc d", "e f"]),
        ("<div>a<p>b</p>c</div></span></div>d", ["a", "b", "c", "d"]),
        (
            "<p>&lt;i&gt; &amp;amp; &#233;&#x41; 1 < 2 &unknown;",
            ["<i> &amp; éA 1 < 2 &unknown;"],
        ),
        (
            "<title>t</title><SCRIPT>x='</p><p>no'</SCRIPT><style>p{}</style><!-- <p>no --><p>yes",
            ["yes"],
        ),
        (
            "<p title='a>b' class=\"c>d\">x<span hidden>no</span><button>no</button>",
            ["x"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><div style='display: none'><p>no</div>",
            ["a", "b", "c"],
        ),
        (f"<p>&#{'9' * 5_000};&amp;", ["\ufffd&"]),
        ("<p>cut off <a href='", ["cut off"]),
        ("<div>" * 5_000 + "deep", ["deep"]),
        ("<p>a<span hidden>no<span>no<span>no</span></span>no</span>", ["a"]),
        (
            "<p>a<span class=ad><span>Ad:</span> buy now</span>b",
            ["a", "Ad: buy now", "b"],
        ),
        (
            "<p><span hidden><span/>no</span>a</p><p><span hidden><span>no</p><p>b",
            ["a", "b"],
        ),
    ],
    ids=range(12),
)
def test_parses_text_blocks(page, blocks):
    assert parse_text_blocks(page) == blocks


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(model, layout):
    assert extract_texts(model, f"<html><body>{LAYOUTS[layout]}</body></html>") == [
        ARTICLE
    ]


def test_precision_and_recall_on_held_out_layouts(model):
    pages = list(map(composed_page, range(10_000, 10_300)))
    n_extracted = n_expected = n_correct = 0
    for (page, main_blocks), text in zip(
        pages, extract_texts(model, *(page for page, _ in pages)), strict=True
    ):
        actual = Counter(text.split())
        expected = Counter(
            " ".join(filter(main_blocks.__contains__, parse_text_blocks(page))).split()
        )
        n_extracted = n_extracted + actual.total()
        n_expected = n_expected + expected.total()
        n_correct = n_correct + (actual & expected).total()
    assert n_correct / n_extracted > 0.98 and n_correct / n_expected > 0.98


def test_decode_finds_optimal_consistent_labeling():
    forest = Forest([parse("<div><div><p>a<p>b</div><p>c</div><ul><li>d<li>e</ul>")])
    labelings = np.array(list(product([False, True], repeat=len(forest.nodes))))
    consistent = labelings[(labelings <= labelings[:, forest.parent]).all(axis=1)]
    for log_odds in np.random.default_rng(0).normal(size=(50, len(forest.nodes))):
        assert (
            decode(forest, log_odds).tolist()
            == consistent[(consistent @ log_odds).argmax()].tolist()
        )


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).normal(size=(4, 6_000)).astype(np.float32)
    labels = (features[0] > 0.5) ^ (features[1] > -0.3)
    trees = fit_trees(features[:, :4_000].copy(), labels[:4_000])
    assert (
        np.mean((predict_log_odds(trees, features[:, 4_000:]) > 0) == labels[4_000:])
        > 0.95
    )


def test_extracts_article_from_sample_pages(spark, sample_dir):
    def build_expected_row(page):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        return page["page_id"], page["url"], text, len(text)

    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    assert count_tuples(queries.html_extraction(spark, sample_dir), "*") == Counter(
        map(build_expected_row, pages)
    )


def test_edge_case_pages(spark, model):
    extra_paragraphs = [PARAGRAPHS[0]] * 20_000
    long_page = f"<nav><ul>{LINKS}</ul></nav><article>{BODY}<p>{'<p>'.join(extra_paragraphs)} 🙂</article>"
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav><ul>{LINKS}</ul></nav>"),
        (None, BODY),
        (None, BODY),
        (5, long_page),
    ]
    texts = ["", "", "", ARTICLE, ARTICLE, " ".join([ARTICLE, *extra_paragraphs, "🙂"])]
    pages = create_documents_df(spark, rows).selectExpr("*", "text AS html")
    expected = Counter(
        (page_id, text, len(text))
        for (page_id, _), text in zip(rows, texts, strict=True)
    )
    assert (
        count_tuples(extract_main_text(pages, model), "doc_id", "text", "n_chars")
        == expected
    )


def test_empty_input(spark):
    assert (
        extract_main_text(
            create_documents_df(spark, []).withColumnRenamed("text", "html")
        ).collect()
        == []
    )
