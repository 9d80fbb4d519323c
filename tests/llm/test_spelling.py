import random
from itertools import permutations

import pytest

from relval.execution import materialize_with_metrics
from relval.llm import spelling
from relval.llm.spelling import (
    Partitioning,
    count_words,
    group_variants,
    find_single_edit_pairs,
)
from tests.builders import frame
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, with_colliding_columns
from tests.support import collect_sorted_rows


def make_word_counts(spark, counts):
    return frame(spark, "word string, n bigint", counts).repartition(3)


def generate_dense_vocabulary() -> dict[str, int]:
    """Generate word counts over a small alphabet so most words have anagrams, doubled letters and close variants."""
    rng = random.Random(1)
    words = (
        "".join(rng.choices("abcéÉ𝔵", [5, 4, 3, 2, 1, 1], k=rng.randint(1, 6)))
        for _ in range(900)
    )
    return {word: rng.choice([1, 2, 5, 10, 25, 125, 625]) for word in words}


def test_grouping_requires_dominance_breaks_ties_by_code_point_and_resolves_roots(
    spark,
):
    counts = {
        "colour": 625,
        "color": 125,
        "colr": 25,
        "clr": 5,
        "cl": 1,
        "cólr": 25,
        "colours": 126,
        "louorc": 1,
    }
    assert collect_sorted_rows(
        group_variants(make_word_counts(spark, counts.items()))
    ) == [
        ("cl", "clr", "colour", 1, 1, 5),
        ("clr", "colr", "colour", 5, 3, 25),
        ("color", "colour", "colour", 125, 2, 625),
        ("colour", None, "colour", 625, 2, None),
        ("colours", None, "colours", 126, 1, None),
        ("colr", "color", "colour", 25, 3, 125),
        ("cólr", None, "cólr", 25, 2, None),
        ("louorc", None, "louorc", 1, 0, None),
    ]


@pytest.mark.parametrize(
    "partitioning", [Partitioning(), Partitioning(2, 3), Partitioning(3, 1)]
)
def test_every_partitioning_finds_each_single_edit_pair_once(spark, partitioning):
    counts = generate_dense_vocabulary()
    actual = collect_sorted_rows(
        find_single_edit_pairs(
            materialize_with_metrics(make_word_counts(spark, counts.items())),
            partitioning,
        ),
        "word",
        "other",
    )
    expected = [
        (a, b)
        for a in counts
        for b in counts
        if a < b and brute_force.is_one_edit_apart(a, b)
    ]
    assert sorted(tuple(sorted(pair)) for pair in actual) == sorted(expected)


def test_groups_match_brute_force_with_salted_buckets_and_shuffle_joins(
    spark, monkeypatch, nothing_broadcastable
):
    monkeypatch.setattr(spelling, "BUCKET_SIZE", 2)
    counts = generate_dense_vocabulary()
    assert collect_sorted_rows(
        group_variants(make_word_counts(spark, counts.items()))
    ) == brute_force.find_spelling_groups(counts)


def test_large_anagram_groups_yield_only_single_edit_pairs(spark):
    words = [
        ("prefixes" + "".join(permutation), 1)
        for letters in ("abcdefg", "abcdefh")
        for permutation in permutations(letters)
    ]
    assert (
        find_single_edit_pairs(
            materialize_with_metrics(make_word_counts(spark, words))
        ).count()
        == 5040
    )


def test_count_words_matches_whole_words_and_lowercases_only_ascii(spark):
    documents = make_documents(
        spark,
        [(1, "Écoles ÉCOLES écoles, SHORT re-writtenāwritten 2×3×4 ×÷×÷×÷"), (2, None)],
    )
    assert collect_sorted_rows(count_words(documents, min_count=1)) == [
        ("written", 2),
        ("Écoles", 2),
        ("×÷×÷×÷", 1),
        ("écoles", 1),
    ]


def test_handles_edge_case_rows_and_colliding_columns(spark):
    rows = [*EDGE_CASE_ROWS, (11, "x" * 49_999)]
    documents = with_colliding_columns(make_documents(spark, rows), "word", "n")
    counts = with_colliding_columns(
        count_words(documents, min_count=1), "form", "root", "other"
    )
    edge_case_counts = make_word_counts(
        spark, [(None, 5), ("", 5), ("nothing", None), ("x" * 50_000, 4)]
    )
    expected = brute_force.word_counts(text for _, text in rows)
    expected["x" * 50_000] += 4
    groups = group_variants(
        counts.unionByName(edge_case_counts, allowMissingColumns=True)
    )
    assert collect_sorted_rows(groups) == brute_force.find_spelling_groups(expected)


def test_empty_input_returns_no_rows(spark):
    groups = group_variants(count_words(make_documents(spark, [])))
    assert groups.collect() == [] and groups.columns == [
        "word",
        "form",
        "root",
        "n",
        "n_near",
        "form_n",
    ]


def test_rejects_invalid_settings(spark):
    with pytest.raises(ValueError, match="no part"):
        Partitioning(1, 2)
    with pytest.raises(ValueError, match="twice as common"):
        group_variants(make_word_counts(spark, []), dominance=1)
