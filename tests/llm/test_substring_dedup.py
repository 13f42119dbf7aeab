import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    create_documents_df,
    id_order,
    make_edge_case_documents,
    generate_prose,
    count_tuples,
    split_words,
)
from tillwatch.llm.substring_dedup import PhraseAutomaton, remove_repeated_passages


def brute_force(rows, window):
    def enumerate_ngrams(words):
        return enumerate(
            zip(*(words[offset:] for offset in range(window)), strict=False)
        )

    first_doc_by_ngram = {}
    for doc_id, text in sorted(rows, key=lambda row: id_order(row[0])):
        for _, ngram in enumerate_ngrams(split_words(text)):
            first_doc_by_ngram.setdefault(ngram, doc_id)
    expected = Counter()
    for doc_id, text in rows:
        words = split_words(text)
        removed_indices = {
            start + offset
            for start, ngram in enumerate_ngrams(words)
            if first_doc_by_ngram[ngram] != doc_id
            for offset in range(window)
        }
        expected[
            doc_id,
            len(words),
            len(removed_indices),
            tuple(word for i, word in enumerate(words) if i not in removed_indices),
        ] += 1
    return expected


def run_substring_dedup(spark, rows, window):
    result = remove_repeated_passages(
        create_documents_df(spark, rows), window
    ).collect()
    return Counter(
        (
            row["doc_id"],
            row["n_words"],
            row["n_removed"],
            tuple(split_words(row["text"])),
        )
        for row in result
    )


def test_matches_brute_force_on_edge_case_documents(spark):
    assert run_substring_dedup(spark, make_edge_case_documents(), 13) == brute_force(
        make_edge_case_documents(), 13
    )


@pytest.mark.usefixtures("in_small_batches")
def test_matches_brute_force_on_shared_excerpts_in_varying_contexts(spark):
    rng = random.Random(0)
    passage = split_words(generate_prose(0, 60))

    def sample_excerpt():
        start = rng.randrange(40)
        return " ".join(passage[start : start + rng.choice([12, 13, 14, 40])])

    rows = [
        (
            doc_id,
            f"{generate_prose(doc_id, rng.randrange(20))} {sample_excerpt()} {generate_prose(-doc_id, 3)} {sample_excerpt()}",
        )
        for doc_id in rng.sample(range(1, 1_000), 150)
    ]
    assert run_substring_dedup(spark, rows, 13) == brute_force(rows, 13)


@pytest.mark.parametrize("window", [1, 13])
def test_matches_brute_force_on_random_text_with_two_word_vocabulary(spark, window):
    rng = random.Random(window)
    rows = [
        (doc_id, " ".join(rng.choices(["a", "A"], k=rng.randrange(120))))
        for doc_id in range(60)
    ]
    assert run_substring_dedup(spark, rows, window) == brute_force(rows, window)


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, " b c  d\n"), (2, "a\nb c d\ne\tf\n")]
    result_df = remove_repeated_passages(create_documents_df(spark, rows), 3)
    assert count_tuples(result_df, "text", "variant") == Counter(
        [(" b c  d\n", "variant"), ("a\ne\tf\n", "variant")]
    )


def test_automaton_matches_whole_words_only():
    automaton = PhraseAutomaton([b"a b c", b"x y"], 2)
    assert automaton.spans(b"aa b c x y q a b") == [[1, 5], [6, 8]]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []
