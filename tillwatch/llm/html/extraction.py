"""Extract the main text from web pages.

Boosted trees predict the log odds that each DOM node's subtree contains article content. Decoding then
selects the most likely set of nodes in which every selected node's parent is also selected. This can
retain a short line in a high-confidence article and drop a long paragraph in a high-confidence comment thread.
"""

from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import segment_sums
from tillwatch.llm.documents import text_or_empty
from tillwatch.llm.html.boosting import Tree, fit_trees, predict_log_odds
from tillwatch.llm.html.dom import BOILERPLATE_HINTS, HINTS, KINDS, parse
from tillwatch.llm.html.features import Forest, node_features
from tillwatch.llm.html.layouts import composed_page
from tillwatch.llm.tasks import Columns, with_computed_columns
from tillwatch.llm.text import as_strings, join_parts

LabelledPage = tuple[str, set[str]]


def build_training_pages(
    pages: DataFrame,
    sample_size: int = 100,
    max_page_bytes: int = 200_000,
    num_synthetic_pages: int = 1_200,
) -> list[LabelledPage]:
    """Build (HTML, main block texts) pairs from synthetic pages and sampled pages that can be labelled from their markup.

    Samples up to `sample_size` pages of at most `max_page_bytes` each, selected by a hash of their HTML.
    """
    sample_key = F.pmod(F.xxhash64("html"), F.lit(max(pages.count(), 1)))
    eligible_df = pages.select(text_or_empty("html").alias("html")).filter(
        F.octet_length("html") <= max_page_bytes
    )
    sample_df = (
        eligible_df.filter(sample_key < 2 * sample_size)
        .distinct()
        .orderBy(sample_key, "html")
        .limit(sample_size)
    )
    labelled_pages = [
        (html, blocks)
        for (html,) in sample_df.collect()
        if (blocks := _extract_article_blocks(html))
    ]
    return [*map(composed_page, range(num_synthetic_pages)), *labelled_pages]


def fit_extractor(labelled_pages: Iterable[LabelledPage]) -> list[Tree]:
    """Train the node classifier on (HTML, main block texts) pairs."""
    parsed_pages = [(parse(html), blocks) for html, blocks in labelled_pages]
    forest = Forest([nodes for nodes, _ in parsed_pages])
    is_main = np.array(
        [node.text in blocks for nodes, blocks in parsed_pages for node in nodes]
    )
    return fit_trees(node_features(forest), forest.below(is_main) > 0)


def extract_main_text(pages: DataFrame, model: list[Tree] | None = None) -> DataFrame:
    """Add the main `text` extracted from each row's `html`, and its length in code points, `n_chars`.

    The text is the article's blocks in document order, joined by single spaces, with character references
    decoded and whitespace collapsed. By default, `model` is fitted on `build_training_pages(pages)`.

    Null or empty pages and pages without an article produce empty text. Malformed markup is parsed on a
    best-effort basis, and pages are never truncated. Pages are processed independently, so duplicate rows
    get identical results. Subtrees with zero total log odds are dropped. Output columns replace input
    columns of the same name.
    """
    model = model or fit_extractor(build_training_pages(pages))
    return with_computed_columns(
        pages,
        partial(main_texts, model),
        [text_or_empty("html")],
        "text string, n_chars long",
    )


def main_texts(model: list[Tree], pages: pa.Array) -> Columns:
    """Compute the `text` and `n_chars` columns for a batch of HTML pages."""
    forest = Forest([parse(html) for html in as_strings(pages)])
    keep_mask = decode(forest, predict_log_odds(model, node_features(forest))) & (
        pc.binary_length(forest.texts).to_numpy() > 0
    )
    text = join_parts(
        forest.texts.filter(keep_mask), segment_sums(keep_mask, forest.offsets), " "
    )
    return {"text": text, "n_chars": pc.utf8_length(text)}


def decode(forest: Forest, log_odds: np.ndarray) -> np.ndarray:
    """Return the node mask that maximises total log odds, subject to every selected node's parent being selected."""
    subtree_scores = log_odds.astype(float)
    for level in reversed(forest.levels):
        np.add.at(
            subtree_scores, forest.parent[level], np.maximum(subtree_scores[level], 0)
        )
    keep_mask = subtree_scores > 0
    for level in forest.levels:
        keep_mask[level] &= keep_mask[forest.parent[level]]
    return keep_mask


def _extract_article_blocks(html: str) -> set[str]:
    """Return the article's non-boilerplate block texts; empty unless the page has exactly one `article` and it contains an `h1`."""
    forest = Forest([parse(html)])
    is_article = np.array([node.tag == "article" for node in forest.nodes])
    if (
        is_article.sum() != 1
        or not forest.below(forest.kind == KINDS["headline"])[is_article].all()
    ):
        return set()
    is_main = is_article[
        forest.nearest(
            is_article | (forest.hints & (BOILERPLATE_HINTS - HINTS["header"]) > 0)
        )
    ]
    return set(forest.texts.filter(is_main).to_pylist()) - {""}
