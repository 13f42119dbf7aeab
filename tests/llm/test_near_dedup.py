import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    ascii_lower,
    create_documents_df,
    replace_random_words,
    id_order,
    make_edge_case_documents,
    generate_prose,
    read_sample_documents,
    count_tuples,
    split_words,
)
from tillwatch.llm import near_dedup, queries
from tillwatch.llm.near_dedup import (
    SimilaritySettings,
    drop_near_duplicates,
    mark_near_duplicates,
    compute_shingle_sets,
    compute_minhash_signatures,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def get_shingles(text, shingle_size):
    words = split_words(ascii_lower(text))
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force(rows, shingle_size, threshold_pct):
    shingle_sets = [
        set(map(hash, get_shingles(text, shingle_size))) for _, text in rows
    ]
    components = [{index} for index in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        smaller, larger = sorted((shingle_sets[left], shingle_sets[right]), key=len)
        if smaller and 100 * len(smaller) >= threshold_pct * len(larger):
            intersection_size = len(smaller & larger)
            if 100 * intersection_size >= threshold_pct * (
                len(smaller) + len(larger) - intersection_size
            ):
                for member in (merged := components[left] | components[right]):
                    components[member] = merged
    component_ids = [
        min((rows[member][0] for member in component), key=id_order)
        for component in components
    ]
    labeled_rows = zip(rows, shingle_sets, component_ids, strict=True)
    return Counter(
        (doc_id, len(shingles), component_id, doc_id == component_id)
        for (doc_id, _), shingles, component_id in labeled_rows
    )


@pytest.fixture
def tile_rows(monkeypatch):
    """Record the number of rows assigned to tiles in each run."""
    counts = []
    assign_tiles = near_dedup._deal_into_tiles

    def assign_and_count(members, similarity):
        tiled_df = assign_tiles(members, similarity)
        counts.append(tiled_df.count())
        return tiled_df

    monkeypatch.setattr(near_dedup, "_deal_into_tiles", assign_and_count)
    return counts


def test_sample_documents_match_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_documents(sample_dir)]
    expected = brute_force(rows, 3, 85)
    assert not all(kept for *_, kept in expected)
    assert (
        count_tuples(queries.near_dedup(spark, sample_dir), *RESULT_COLUMNS) == expected
    )


@pytest.mark.usefixtures("in_small_batches")
def test_no_false_negatives_among_many_near_threshold_duplicates(spark):
    base_text = generate_prose(1, 200)
    rng = random.Random(1)
    variants = [
        replace_random_words(base_text, rng.randint(3, 5), seed) for seed in range(120)
    ]
    texts = variants + [
        replace_random_words(text, 4, 1_000 + seed)
        for seed, text in enumerate(variants[:60])
    ]
    rows = list(enumerate(texts))
    expected = brute_force(rows, 5, 80)
    assert 60 < sum(kept for *_, kept in expected) < len(rows)
    result = mark_near_duplicates(
        create_documents_df(spark, rows),
        SimilaritySettings(band_bins=2, block_shingles=6_000),
    )
    assert count_tuples(result, *RESULT_COLUMNS) == expected


def test_skips_tiling_for_templated_documents_and_edits_of_one_original(
    spark, tile_rows
):
    templated_texts = [
        f"{generate_prose(1_001, 200)} {generate_prose(seed, 30)}"
        for seed in range(200)
    ]
    edits = [
        replace_random_words(generate_prose(1_002, 200), 4, seed) for seed in range(200)
    ]
    rows = list(
        enumerate(
            [*templated_texts, *edits[:77], generate_prose(1_002, 200), *edits[77:]]
        )
    )
    expected = brute_force(rows, 5, 80)
    assert sum(kept for *_, kept in expected) == len(templated_texts) + 1
    assert (
        count_tuples(
            mark_near_duplicates(
                create_documents_df(spark, rows), SimilaritySettings(crowded_nodes=2)
            ),
            *RESULT_COLUMNS,
        )
        == expected
    )
    assert tile_rows == [0]


@pytest.mark.parametrize("crowded_nodes", [2, 20])
def test_pruning_bounds_preserve_matches_among_variable_length_excerpts(
    spark, crowded_nodes
):
    words = split_words(generate_prose(4, 120))
    rng = random.Random(crowded_nodes)
    excerpts = [
        " ".join(words[rng.randrange(25) : 120 - rng.randrange(25)]) for _ in range(150)
    ]
    rows = [
        (seed, replace_random_words(text, rng.randint(1, 3), seed))
        for seed, text in enumerate(excerpts)
    ]
    expected = brute_force(rows, 5, 80)
    assert 20 < sum(kept for *_, kept in expected) < len(rows) - 10
    result = mark_near_duplicates(
        create_documents_df(spark, rows),
        SimilaritySettings(crowded_nodes=crowded_nodes, block_shingles=3_000),
    )
    assert count_tuples(result, *RESULT_COLUMNS) == expected


def test_edge_case_documents_transitive_matches_and_exact_threshold(spark):
    chain = [generate_prose(2, 400)]
    for seed in range(6):
        chain.append(replace_random_words(chain[-1], 7, seed))
    words = split_words(generate_prose(3, 104))
    rows = (
        make_edge_case_documents()
        + list(enumerate(chain))
        + [(20, " ".join(words)), (21, " ".join(words[:84]))]
    )
    rows.append((22, " ".join(words[21:])))
    result = count_tuples(
        mark_near_duplicates(create_documents_df(spark, rows)), *RESULT_COLUMNS
    )
    assert result == brute_force(rows, 5, 80)
    assert {(21, 80, 20, False), (22, 79, 22, True)} <= set(result)


def test_keeps_exactly_one_complete_row_per_cluster(spark):
    rows = [
        (1, generate_prose(1)),
        (1, generate_prose(1)),
        (1, replace_random_words(generate_prose(1), 1, 0)),
        (2, generate_prose(1)),
        (3, generate_prose(3)),
        (4, None),
    ]
    documents = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert count_tuples(deduplicated_df, "doc_id", "node") == Counter(
        [(1, "node"), (3, "node"), (4, "node")]
    )


@pytest.mark.parametrize("length", [6, 40, 2_000])
def test_minhash_estimates_jaccard_similarity_regardless_of_empty_bins(length):
    word_lists = [
        [f"w{pair}_{index}" for index in range(length)] for pair in range(200)
    ]
    texts = [
        " ".join(part) for words in word_lists for part in (words, words[: length // 2])
    ]
    signatures = compute_minhash_signatures(
        *compute_shingle_sets(pa.array(texts), 1), 128
    )
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(0.5, abs=0.02)


def test_empty_input(spark):
    assert mark_near_duplicates(create_documents_df(spark, [])).collect() == []
