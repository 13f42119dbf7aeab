"""Near-duplicate detection using one-permutation MinHash, LSH banding and star-shaped candidate edges.

1. Each shingle is hashed once and assigned to one signature bin, which keeps its minimum hash
   (Li, Owen and Zhang, 2012). Empty bins are filled by optimal densification (Shrivastava, 2017).
2. Documents with identical shingle sets are collapsed into one node, so they add no further work.
3. Nodes that match on every bin of a band share a bucket. Each is compared with the bucket's centre
   only, using exact Jaccard similarity: n - 1 edges for n nodes. The centre is the member with the
   most bucket collisions.
4. A star misses links between its leaves. If a bucket still spans several components, each node
   outside the largest one becomes the centre of an additional star. These stars are evaluated in
   tiles of bounded size, which return a spanning forest instead of all matching pairs.
5. Templated documents produce large buckets of unconnected nodes. In those buckets, the shingles unique
   to a node give an upper bound on its similarity, which prunes most additional stars before comparison.

Every pair in a bucket is therefore compared, already connected or provably below the threshold; no cap is applied.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.arrays import (
    change_mask,
    list_lengths,
    to_list_array,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
)
from tillwatch.llm.documents import (
    DOCUMENT_KEY,
    to_doc_id,
    select_keyed_text,
    document_key_columns,
    unused_column_name,
)
from tillwatch.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    map_chunks,
    map_partitions,
    rebatch_by_key,
)
from tillwatch.llm.text import Words, rolling_hashes
from tillwatch.operators.components import connected_components
from tillwatch.operators.joins import lookup_join
from tillwatch.session import get_shuffle_parallelism
from tillwatch.sources.scratch import materialize, release, releasing

_EMPTY_BIN = np.iinfo(np.uint64).max
# Minimum weight of a node, in shingles. Bounds the number of very small nodes per block.
_LEAST_WEIGHT = 100
# Target weight of a leaf block as a multiple of the centres replicated to it, capped at the full block size.
_TIPS_PER_CENTRE = 4
_MAX_BLOCK_CUTS = 32
_LINK = "node long, neighbour long"


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and LSH tuning parameters.

    Two documents are linked if their sets of `shingle_words`-word shingles have a Jaccard similarity
    of at least `min_percent`. The number of bands, each of `band_bins` bins, is chosen so that a pair
    exactly at the threshold is missed with a probability of about `miss_probability`.

    A tile compares two blocks of up to about `block_shingles` shingles each. Buckets with more than
    `crowded_nodes` nodes are first pruned by a similarity upper bound, which is cheaper than comparing
    them directly. These two settings affect performance only.
    """

    shingle_words: int = 5
    min_percent: int = 80
    band_bins: int = 6
    miss_probability: float = 1e-5
    block_shingles: int = 500_000
    crowded_nodes: int = 32

    @property
    def bands(self) -> int:
        """The number of LSH bands needed to meet `miss_probability`."""
        band_miss_prob = 1 - (self.min_percent / 100) ** self.band_bins
        return (
            math.ceil(math.log(self.miss_probability, band_miss_prob))
            if band_miss_prob
            else 1
        )

    def links[Counts: (np.ndarray, Column)](
        self, overlap: Counts, total_size: Counts
    ) -> Counts:
        """Return whether two sets meet the Jaccard threshold, given their intersection size and summed sizes."""
        return 100 * overlap >= self.min_percent * (total_size - overlap)


def mark_near_duplicates(
    documents: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Label each row with its connected component of near duplicates.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the component) and `kept`
    (whether the row has that id).

    Text is split on whitespace and ASCII letters are lowercased. A text shorter than a shingle yields
    one shingle; a null or blank text yields none and is never linked. Null ids sort first.
    Duplicate rows get the same result, and rows that share only their id are separate documents.
    Other columns are ignored, and empty input produces an empty result.
    """
    return _assign_components(documents, settings).select(
        to_doc_id(F.col("id")).alias("doc_id"),
        "n_shingles",
        to_doc_id(F.col("first.id")).alias("component_id"),
        (F.col("id") == F.col("first.id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep exactly one row with the smallest id per `mark_near_duplicates` component, preserving all columns."""
    is_canonical = F.struct(*DOCUMENT_KEY) == F.col("first")
    canonical_keys = (
        _assign_components(documents, settings)
        .filter(is_canonical)
        .select(DOCUMENT_KEY)
    )
    prefix = unused_column_name(documents)
    join_keys = {
        f"{prefix}{name}": column
        for name, column in zip(DOCUMENT_KEY, document_key_columns(), strict=True)
    }
    canonical_rows = documents.withColumns(join_keys).join(
        canonical_keys.toDF(*join_keys), list(join_keys), "semi"
    )
    return canonical_rows.dropDuplicates(list(join_keys)).drop(*join_keys)


def compute_shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes in one flat array, and the count per text."""
    words = Words(pc.ascii_lower(texts))
    # Zero-pad between texts so that a short text's only shingle does not depend on the next text.
    starts = words.offsets[:-1] + size * np.arange(len(texts))
    padded = np.zeros(len(words) + size * len(texts), np.uint64)
    padded[concat_ranges(starts, words.counts)] = words.hashes
    counts = np.maximum(words.counts - size + 1, np.minimum(words.counts, 1))
    shingles = rolling_hashes(padded, size)[concat_ranges(starts, counts)]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_distinct = change_mask(shingles, parent_indices(counts))
    return shingles[is_distinct], segment_sums(is_distinct, offsets)


def compute_minhash_signatures(
    shingles: np.ndarray, sizes: np.ndarray, num_bins: int
) -> np.ndarray:
    """Return a MinHash signature of `num_bins` values for each shingle set.

    An empty bin probes other bins in an order determined only by its index, and copies the first
    non-empty one. All sets use the same probe order, so two sets match on any bin with a
    probability equal to their Jaccard similarity.
    """
    minima = np.full(len(sizes) * num_bins, _EMPTY_BIN, np.uint64)
    slot = parent_indices(sizes) * num_bins + (
        ((shingles >> np.uint64(32)) * np.uint64(num_bins)) >> np.uint64(32)
    ).astype(np.int64)
    is_bin_min = change_mask(slot)
    minima[slot[is_bin_min]] = shingles[is_bin_min] >> np.uint64(1)

    dense = minima.copy()
    row, bin_idx = np.divmod(
        np.flatnonzero((minima == _EMPTY_BIN) & np.repeat(sizes > 0, num_bins)),
        num_bins,
    )
    attempts = count(1)
    while len(row):
        probe = (
            mix64(
                np.arange(num_bins, dtype=np.uint64)
                + np.uint64(next(attempts) * num_bins)
            )
            % np.uint64(num_bins)
        ).astype(int)
        dense[row * num_bins + bin_idx] = probed_values = minima[
            row * num_bins + probe[bin_idx]
        ]
        row = row[probed_values == _EMPTY_BIN]
        bin_idx = bin_idx[probed_values == _EMPTY_BIN]
    return dense.reshape(len(sizes), num_bins)


def _assign_components(documents: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Return each row's document key, `n_shingles`, and the smallest document key in its component (`first`)."""
    texts = select_keyed_text(documents)
    schema = (
        "id long, variant long, n_shingles long, digest binary, buckets array<long>"
    )
    fingerprints = materialize(
        map_chunks(texts, partial(_fingerprint_chunk, settings), schema)
    )
    nodes = materialize(
        fingerprints.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(
            F.min(F.struct(*DOCUMENT_KEY)).alias("first"),
            *(F.first(c).alias(c) for c in ("n_shingles", "buckets")),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    members = _find_bucket_members(nodes)
    member_texts = texts.join(
        nodes.join(members, "node", "semi").select("node", "first.*"), DOCUMENT_KEY
    )
    shingle_sets = map_chunks(
        member_texts.dropDuplicates(DOCUMENT_KEY),
        partial(_shingle_chunk, settings),
        "node long, shingles array<long>",
    )
    shingle_sets = materialize(shingle_sets)

    edges = _build_star_edges(members)
    star_components = connected_components(
        _verify_star_edges(edges, shingle_sets, settings)
    )
    candidates = _filter_candidates(
        _join_components(members, star_components), shingle_sets, settings
    )
    component_merges = connected_components(
        _find_cross_component_links(candidates, shingle_sets, settings)
    )
    merged = lookup_join(
        _join_components(nodes.select("digest", "first", "node"), star_components),
        component_merges.toDF("component", "merged"),
        ["component"],
        ["node"],
        "left",
    )
    labelled = materialize(
        merged.select(
            "digest", "first", F.coalesce("merged", "component").alias("component")
        )
    )
    canonical_keys = labelled.groupBy("component").agg(F.min("first").alias("first"))
    canonical_by_digest = lookup_join(
        labelled.drop("first"), canonical_keys, ["component"], ["digest"]
    )
    rows = lookup_join(
        fingerprints.drop("buckets"),
        canonical_by_digest,
        ["digest"],
        DOCUMENT_KEY,
        "left",
    )
    result = materialize(
        rows.select(
            *DOCUMENT_KEY,
            "n_shingles",
            F.coalesce("first", F.struct(*DOCUMENT_KEY)).alias("first"),
        )
    )
    release(
        fingerprints,
        nodes,
        members,
        shingle_sets,
        edges,
        star_components,
        candidates,
        component_merges,
        labelled,
    )
    return result


def _find_bucket_members(nodes: DataFrame) -> DataFrame:
    """Materialize the `node` and `n_shingles` of every member of each `bucket` with `size` greater than one."""
    memberships = nodes.select(
        F.explode("buckets").alias("bucket"), "node", "n_shingles"
    )
    with releasing() as keep:
        bucket_sizes = materialize(
            memberships.groupBy("bucket")
            .agg(F.count("*").alias("size"))
            .filter("size > 1")
        )
        return keep(lookup_join(memberships, bucket_sizes, ["bucket"], ["node"]))


def _join_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _build_star_edges(members: DataFrame) -> DataFrame:
    """Materialize candidate edges from each `node` to the `centre` of each of its buckets.

    The centre is the member with the most bucket collisions across all bands. Among edited copies this
    is the original, or the copy closest to it, which links more of them than an arbitrary member would.
    """
    with_collisions = members.withColumn(
        "meetings", F.sum(F.col("size") - 1).over(Window.partitionBy("node"))
    )
    centres = with_collisions.groupBy("bucket").agg(
        F.max(F.struct("meetings", "node"))["node"].alias("centre")
    )
    with releasing() as keep:
        edges = lookup_join(members, materialize(centres), ["bucket"], ["node"])
        return keep(
            edges.filter(F.col("node") != F.col("centre"))
            .select("node", "centre")
            .distinct()
        )


def _verify_star_edges(
    edges: DataFrame, shingle_sets: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return the candidate edges whose exact Jaccard similarity meets the threshold."""
    pairs = lookup_join(
        edges, shingle_sets.toDF("centre", "centre_shingles"), ["centre"], ["node"]
    ).join(shingle_sets, "node")
    return map_chunks(pairs, partial(_verify_pairs, settings), _LINK)


def _filter_candidates(
    members: DataFrame, shingle_sets: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Materialize the members of multi-component buckets that could still meet the similarity threshold.

    Shingles exclusive to a node count towards every union but no intersection. A node with too many
    of them cannot match even the bucket's smallest set and is pruned. `is_close` marks nodes that could
    match a node with as many exclusive shingles; in any link, this holds for the endpoint with fewer.
    """
    with releasing() as keep:
        # Star edges already cover two-node buckets. Buckets with identical members are processed once.
        members = materialize(members.filter("size > 2"))
        unresolved_buckets = materialize(
            members.groupBy("bucket", "size")
            .agg(
                (F.min("component") < F.max("component")).alias("is_divided"),
                F.min("n_shingles").alias("smallest"),
                F.bit_xor(F.xxhash64("node")).alias("nodes"),
            )
            .filter("is_divided")
            .groupBy("nodes", "size", "smallest")
            .agg(F.min("bucket").alias("bucket"))
            .select("bucket", "smallest")
        )
        members = lookup_join(members, unresolved_buckets, ["bucket"], ["node"])
        is_large_bucket = F.col("size") > settings.crowded_nodes
        n_shingles = F.col("n_shingles")
        with_counts = members.join(
            _count_exclusive_shingles(
                shingle_sets.join(members.filter(is_large_bucket), "node", "semi")
            ),
            "node",
            "left",
        )
        max_overlap = n_shingles - F.coalesce(
            F.when(is_large_bucket, F.col("private")), F.lit(0)
        )
        may_link = settings.links(
            max_overlap, n_shingles + F.greatest(max_overlap, "smallest")
        )
        is_close = settings.links(max_overlap, 2 * n_shingles).alias("is_close")
        return keep(
            with_counts.filter(may_link).select(
                "bucket", "node", "n_shingles", "component", is_close
            )
        )


def _count_exclusive_shingles(shingle_sets: DataFrame) -> DataFrame:
    """Count the shingles of each `node` that occur in no other input set (`private`), omitting nodes with none."""
    chunk_counts = map_chunks(
        shingle_sets,
        _count_shingle_frequencies,
        "shingle long, node long, holders long",
        CHUNK_BYTES // 8,
    )
    total_counts = chunk_counts.groupBy("shingle").agg(
        F.min("node").alias("node"), F.sum("holders").alias("holders")
    )
    return (
        total_counts.filter("holders = 1")
        .groupBy("node")
        .agg(F.count("*").alias("private"))
    )


def _find_cross_component_links(
    members: DataFrame, shingle_sets: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return enough edges to connect all components that have a matching pair of nodes in the same bucket."""
    tiled = _deal_into_tiles(members, settings).join(shingle_sets, "node")
    tiled = tiled.repartition(
        get_shuffle_parallelism(shingle_sets.sparkSession), "tile"
    ).sortWithinPartitions("tile")
    return map_partitions(tiled, partial(_link_tiles, settings), _LINK)


def _deal_into_tiles(members: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Assign bucket members to comparison tiles, returning `node`, `component`, `tile` and `is_centre`.

    Every missing link has an endpoint outside the largest component and an `is_close` endpoint, so
    each bucket uses whichever of those two groups has the lower weight as its centres. A small set of
    centres is cheap to replicate, so its leaves are split into smaller blocks for more parallelism.
    """
    weight = F.greatest("n_shingles", F.lit(_LEAST_WEIGHT))
    component_weights = members.groupBy("bucket", "component").agg(
        F.sum(weight).alias("weight"),
        F.sum(weight * F.col("is_close").cast("int")).alias("close"),
    )
    non_largest_weight = F.sum("weight") - F.max("weight")
    close_weight = F.sum("close")
    max_block_weight = F.lit(settings.block_shingles)
    centre_weight = F.least(non_largest_weight, close_weight)
    leaf_block_weight = F.least(
        F.greatest(
            _TIPS_PER_CENTRE * centre_weight, max_block_weight / _MAX_BLOCK_CUTS
        ),
        max_block_weight,
    )
    layouts = component_weights.groupBy("bucket").agg(
        F.max(F.struct("weight", "component"))["component"].alias("largest"),
        (close_weight < non_largest_weight).alias("around_close"),
        F.ceil(centre_weight / max_block_weight).alias("centre_blocks"),
        F.ceil(F.sum("weight") / leaf_block_weight).alias("blocks"),
    )

    def build_tiles(
        own_blocks_col: str, other_blocks_col: str, as_centre: bool
    ) -> Column:
        block = F.pmod(F.xxhash64("node"), F.col(own_blocks_col))

        def build_tile(other_block: Column) -> Column:
            block_pair = (block, other_block) if as_centre else (other_block, block)
            return F.struct(
                F.xxhash64("bucket", *block_pair).alias("tile"),
                F.lit(as_centre).alias("is_centre"),
            )

        return F.transform(
            F.sequence(F.lit(0).cast("long"), F.col(other_blocks_col) - 1), build_tile
        )

    leaf_tiles = build_tiles("blocks", "centre_blocks", False)
    centre_tiles = build_tiles("centre_blocks", "blocks", True)
    is_centre = F.when(F.col("around_close"), F.col("is_close")).otherwise(
        F.col("component") != F.col("largest")
    )
    assignments = F.when(is_centre, F.concat(leaf_tiles, centre_tiles)).otherwise(
        leaf_tiles
    )
    with_layouts = lookup_join(
        members, layouts.filter("centre_blocks > 0"), ["bucket"], ["node"]
    )
    return with_layouts.select("node", "component", F.inline(assignments))


def _fingerprint_chunk(settings: SimilaritySettings, chunk: pa.RecordBatch) -> Columns:
    shingles, sizes = compute_shingle_sets(chunk["text"], settings.shingle_words)
    signatures = compute_minhash_signatures(
        shingles, sizes, settings.bands * settings.band_bins
    )
    buckets = np.arange(settings.bands, dtype=np.uint64)
    for band_column in np.split(signatures, settings.band_bins, axis=1):
        buckets = mix64(buckets + band_column)
    return {
        **{name: chunk[name] for name in DOCUMENT_KEY},
        "n_shingles": sizes,
        "digest": [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(lengths_to_offsets(sizes))
        ],
        "buckets": to_list_array(
            buckets.ravel().view(np.int64), np.full(len(sizes), settings.bands)
        ),
    }


def _shingle_chunk(settings: SimilaritySettings, chunk: pa.RecordBatch) -> Columns:
    shingles, sizes = compute_shingle_sets(chunk["text"], settings.shingle_words)
    return {
        "node": chunk["node"],
        "shingles": to_list_array(shingles.view(np.int64), sizes),
    }


def _count_shingle_frequencies(chunk: pa.RecordBatch) -> Columns:
    """Pre-aggregate shingle counts so that a widely shared shingle is emitted only once per chunk."""
    shingles, first_idx, frequencies = np.unique(
        chunk["shingles"].flatten(), return_index=True, return_counts=True
    )
    node = chunk["node"].take(
        parent_indices(list_lengths(chunk["shingles"]))[first_idx]
    )
    return {"shingle": shingles, "node": node, "holders": frequencies}


def _verify_pairs(settings: SimilaritySettings, pairs: pa.RecordBatch) -> Columns:
    sides = pairs["shingles"], pairs["centre_shingles"]
    set_pairs = zip(
        *(side.to_numpy(zero_copy_only=False) for side in sides), strict=True
    )
    overlap = np.array(
        [
            len(np.intersect1d(left, right, assume_unique=True))
            for left, right in set_pairs
        ]
    )
    is_match = settings.links(overlap, sum(map(list_lengths, sides)))
    return {
        "node": pairs["node"].filter(is_match),
        "neighbour": pairs["centre"].filter(is_match),
    }


def _link_tiles(
    settings: SimilaritySettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for tile in rebatch_by_key(batches, "tile"):
        old_components = tile["component"].to_numpy()
        new_components = _merge_in_tile(settings, tile)
        changed = old_components != new_components
        if changed.any():
            yield {
                "node": old_components[changed],
                "neighbour": new_components[changed],
            }


def _merge_in_tile(settings: SimilaritySettings, tile: pa.RecordBatch) -> np.ndarray:
    """Compare every centre with every leaf in a tile and return each row's merged component.

    The inverted index stores only how each leaf differs from the majority: the rare shingles it contains
    and the common ones it lacks. Intersection sizes are exact, but shared boilerplate needs no postings.
    """
    component = tile["component"].to_numpy().copy()
    sizes = list_lengths(tile["shingles"])
    is_centre = tile["is_centre"].to_numpy(zero_copy_only=False)
    codes = tile["shingles"].flatten().dictionary_encode().indices.to_numpy()
    offsets = lengths_to_offsets(sizes)
    leaves = np.flatnonzero(~is_centre)

    leaf_codes = codes[concat_ranges(offsets[leaves], sizes[leaves])]
    leaf_idx = parent_indices(sizes[leaves])
    is_common = 2 * np.bincount(leaf_codes, minlength=codes.max() + 1) > len(leaves)
    common_codes = np.flatnonzero(is_common)
    is_rare = ~is_common[leaf_codes]
    is_missing = np.ones((len(common_codes), len(leaves)), bool)
    is_missing[
        np.searchsorted(common_codes, leaf_codes[~is_rare]), leaf_idx[~is_rare]
    ] = False
    missing_code_idx, missing_leaf_idx = np.nonzero(is_missing)
    index_keys = np.concatenate([leaf_codes[is_rare], common_codes[missing_code_idx]])
    postings = np.concatenate([leaf_idx[is_rare], len(leaves) + missing_leaf_idx])[
        np.argsort(index_keys)
    ]
    lengths = np.bincount(index_keys, minlength=len(is_common))
    starts = lengths_to_offsets(lengths)

    for centre in np.flatnonzero(is_centre):
        in_other_component = component[leaves] != component[centre]
        if in_other_component.any():
            centre_codes = codes[offsets[centre] : offsets[centre + 1]]
            hits = np.bincount(
                postings[concat_ranges(starts[centre_codes], lengths[centre_codes])],
                minlength=2 * len(leaves),
            )
            overlap = (
                is_common[centre_codes].sum()
                + hits[: len(leaves)]
                - hits[len(leaves) :]
            )
            matches = leaves[
                in_other_component
                & settings.links(overlap, sizes[leaves] + sizes[centre])
            ]
            if len(matches):
                component[np.isin(component, component[matches])] = component[centre]
    return component
