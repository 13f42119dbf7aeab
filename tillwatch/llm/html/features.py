"""Language-independent DOM node features, vectorised over batches of pages."""

from collections.abc import Iterator, Sequence
from itertools import chain
from operator import attrgetter

import numpy as np
import pyarrow as pa

from tillwatch.llm.arrays import (
    change_mask,
    lengths_to_offsets,
    parent_indices,
    segment_sums,
)
from tillwatch.llm.html.dom import BOILERPLATE_HINTS, HINTS, KINDS, MAIN_HINTS, Node
from tillwatch.llm.text import flatten_bytes

# Sentinel distance used when there is no matching ancestor.
_MAX_DISTANCE = 99


class Forest:
    """Columnar representation of the nodes of multiple pages, in document order. Each root is its own parent."""

    def __init__(self, pages: Sequence[list[Node]]) -> None:
        self.nodes = list(chain.from_iterable(pages))
        node_counts = np.array([len(page) for page in pages])
        self.offsets = lengths_to_offsets(node_counts)
        self.page = parent_indices(node_counts)
        self.index, self.root = np.arange(len(self.nodes)), self.offsets[self.page]
        self.parent, self.end = self.root + self.column(
            "parent"
        ), self.root + self.column("end")
        self.depth, self.kind, self.hints = map(self.column, ("depth", "kind", "hints"))
        self.texts = pa.array([node.text for node in self.nodes], pa.string())
        self.levels = np.split(
            np.argsort(self.depth, kind="stable"), np.cumsum(np.bincount(self.depth))
        )[1:-1]

    def column(self, name: str) -> np.ndarray:
        """Return the named integer field of every node as an array."""
        return np.fromiter(map(attrgetter(name), self.nodes), np.int64, len(self.nodes))

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's subtree."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return the index of each node's nearest ancestor-or-self in `mask`, falling back to the root."""
        ancestor_idx = self.index.copy()
        for level in self.levels:
            ancestor_idx[level] = np.where(
                mask[level], level, ancestor_idx[self.parent[level]]
            )
        return ancestor_idx

    def best(self, scores: np.ndarray) -> np.ndarray:
        """For each node, return the index of its page's highest-scoring node, breaking ties by document order."""
        return np.lexsort((-scores, self.page))[self.root]

    def holds(self, target_idx: np.ndarray) -> np.ndarray:
        """Return whether each node's subtree contains the corresponding node in `target_idx`."""
        return (self.index <= target_idx) & (target_idx < self.end)


def node_features(forest: Forest) -> np.ndarray:
    """Build the feature matrix, with shape (num_features, num_nodes)."""
    text_bytes, offsets = flatten_bytes(forest.texts)
    node_length = np.diff(offsets)
    link_chars = forest.column("link_chars")
    punctuation_counts = segment_sums(
        np.isin(np.arange(256), list(b".,;!?"))[text_bytes], offsets
    )
    subtree_length = forest.below(node_length)
    block_counts = forest.below(node_length > 0)
    link_density = _safe_ratio(forest.below(link_chars), subtree_length)
    page_share = _safe_ratio(subtree_length, subtree_length[forest.root])
    control_counts = forest.below(forest.column("controls"))
    density_features = [
        subtree_length,
        block_counts,
        _safe_ratio(subtree_length, forest.end - forest.index),
        _safe_ratio(forest.below(punctuation_counts), subtree_length),
        _safe_ratio(
            forest.below(node_length * (forest.kind == KINDS["paragraph"])),
            subtree_length,
        ),
    ]
    structure_features = [
        forest.kind,
        link_density,
        page_share,
        control_counts,
        _safe_ratio(subtree_length, block_counts),
        _count_similar_siblings(forest),
    ]
    self_and_ancestors = (forest.index, forest.parent, forest.parent[forest.parent])
    context_features = [
        feature[node_idx]
        for node_idx in self_and_ancestors
        for feature in structure_features
    ]
    text_offsets = lengths_to_offsets(node_length)[:-1]
    position_features = [
        forest.depth,
        _safe_ratio(
            text_offsets - text_offsets[forest.root], subtree_length[forest.root]
        ),
    ]
    feature_groups = (
        _sibling_features(forest, subtree_length, link_density),
        _hint_features(forest, page_share),
        _landmark_features(forest, node_length - link_chars),
    )
    return np.array(
        [
            *density_features,
            *context_features,
            *position_features,
            *chain(*feature_groups),
        ],
        np.float32,
    )


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _count_similar_siblings(forest: Forest) -> np.ndarray:
    """Count siblings with the same tag and class, a pattern typical of menus and comment threads."""
    signature_ids = (
        pa.array([node.signature for node in forest.nodes])
        .dictionary_encode()
        .indices.to_numpy()
    )
    _, group_ids, group_sizes = np.unique(
        forest.parent * len(signature_ids) + signature_ids,
        return_inverse=True,
        return_counts=True,
    )
    return group_sizes[group_ids]


def _sibling_features(
    forest: Forest, subtree_length: np.ndarray, link_density: np.ndarray
) -> Iterator[np.ndarray]:
    order = np.argsort(forest.parent, kind="stable")
    is_first_sibling = change_mask(forest.parent[order], forest.depth[order])
    yield np.bincount(forest.parent)[forest.parent]
    yield _safe_ratio(subtree_length, subtree_length[forest.parent])
    for shift, is_boundary in (
        (1, is_first_sibling),
        (-1, np.roll(is_first_sibling, -1)),
    ):
        for values in (subtree_length, link_density, forest.kind):
            sibling_values = np.empty(len(order))
            sibling_values[order] = np.where(
                is_boundary, -1, np.roll(values[order], shift)
            )
            yield sibling_values


def _hint_features(forest: Forest, page_share: np.ndarray) -> Iterator[np.ndarray]:
    def distance_to_hint(mask: int) -> np.ndarray:
        ancestor_idx = forest.nearest(forest.hints & mask > 0)
        return np.where(
            forest.hints[ancestor_idx] & mask,
            forest.depth - forest.depth[ancestor_idx],
            _MAX_DISTANCE,
        )

    yield from map(distance_to_hint, [*HINTS.values(), BOILERPLATE_HINTS])
    yield distance_to_hint(BOILERPLATE_HINTS) - distance_to_hint(MAIN_HINTS)
    yield forest.below(forest.hints & HINTS["article"] > 0)
    # A wrapper with a misleading hint, such as `has-sidebar`, can be identified by its share of the page's text.
    boilerplate_idx = forest.nearest(forest.hints & BOILERPLATE_HINTS > 0)
    yield page_share[boilerplate_idx]
    yield forest.below(forest.kind == KINDS["headline"])[boilerplate_idx]


def _landmark_features(
    forest: Forest, non_link_length: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each node's position relative to the headline and to the element whose direct children have the most non-link text."""
    is_headline = forest.kind == KINDS["headline"]
    boilerplate_idx = forest.nearest(
        (forest.hints & BOILERPLATE_HINTS > 0) & (forest.below(is_headline) == 0)
    )
    non_link_length = np.where(
        boilerplate_idx == forest.root, non_link_length, non_link_length // 20
    )
    child_text_length = np.bincount(
        forest.parent, non_link_length, len(non_link_length)
    )
    container_idx = forest.best(child_text_length)
    headline_idx = forest.best(
        np.where(is_headline, forest.below(non_link_length) + 1, 0)
    )
    yield boilerplate_idx != forest.root
    yield _safe_ratio(
        forest.below(non_link_length), forest.below(non_link_length)[forest.root]
    )
    yield from (
        _safe_ratio(child_text_length[node_idx], child_text_length[container_idx])
        for node_idx in (forest.index, forest.parent)
    )
    for landmark_idx in (container_idx, headline_idx):
        common_ancestor_idx = forest.nearest(forest.holds(landmark_idx))
        yield forest.depth - forest.depth[common_ancestor_idx]
        yield forest.depth[landmark_idx] - forest.depth[common_ancestor_idx]
        yield np.sign(forest.index - landmark_idx)
        yield forest.kind[common_ancestor_idx]
    yield is_headline[headline_idx]
