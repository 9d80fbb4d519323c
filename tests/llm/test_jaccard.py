import random
from collections import Counter

import pytest

from relval.llm import jaccard
from relval.llm.jaccard import JaccardJoin
from tests.llm.brute_force import (
    find_duplicate_groups,
    build_shingle_set,
    find_similar_pairs,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    make_documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import collect_sorted_rows


def generate_near_duplicates(count: int, seed: int) -> list[tuple]:
    """Generate texts by randomly editing earlier ones, so similarities fall on both sides of any threshold."""
    rng = random.Random(seed)
    texts = [generate_text(size, size).split() for size in (3, 12, 40, 60, 150)]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 2)):
            pos = rng.randint(0, len(words))
            words[pos : pos + rng.randint(0, 2)] = rng.choices(
                ["the", "of", generate_text(1, len(texts))], k=rng.randint(0, 2)
            )
        texts.append(words)
    return [
        (doc_id, " ".join(words))
        for doc_id, words in enumerate(rng.sample(texts, count))
    ]


@pytest.mark.parametrize(("width", "threshold"), [(4, "0.85"), (1, "0.6")])
def test_groups_and_pairs_match_brute_force(spark, width, threshold, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_ENTRIES", 16)
    rows = generate_near_duplicates(400, width)
    join = JaccardJoin(make_documents(spark, rows), width, float(threshold))
    groups = collect_sorted_rows(
        join.groups(), "doc_id", "n_shingles", "component_id", "class_id"
    )
    assert [group[:3] for group in groups] == find_duplicate_groups(
        rows, width, threshold
    )

    shingle_sets = [build_shingle_set(text, width) for _, text in rows]
    class_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    assert [group[3] for group in groups] == class_ids
    expected = [
        (*pair, score)
        for pair, score in find_similar_pairs(shingle_sets, threshold).items()
        if set(pair) <= set(class_ids)
    ]
    assert collect_sorted_rows(join.pairs()) == expected


def test_similarity_threshold_is_inclusive(spark):
    a_words, b_words = ([f"{prefix}{i}" for i in range(20)] for prefix in "ab")
    rows = list(
        enumerate(
            " ".join(words) for words in (a_words, a_words[:17], b_words, b_words[:16])
        )
    )
    groups = JaccardJoin(make_documents(spark, rows), 1, 0.85).groups()
    assert collect_sorted_rows(groups, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_near_duplicate_cluster_is_not_expanded_into_all_pairs(spark):
    words = generate_text(200, 0).split()
    rows = [
        (
            doc_id,
            " ".join([*words[: doc_id % 200], str(doc_id), *words[doc_id % 200 :]]),
        )
        for doc_id in range(1500)
    ]
    join = JaccardJoin(make_documents(spark, rows))
    assert join._candidates(across_anchors_only=True).count() < 10 * len(rows)
    assert collect_sorted_rows(join.deduplicated(), "doc_id") == [(0,)]


def test_templated_texts_produce_few_false_positive_candidates(spark):
    rng, rows = random.Random(0), []
    for size, n_edits, n_copies in ((300, 4, 150), (3000, 35, 60)):
        for _ in range(n_copies):
            words = generate_text(size, size).split()
            for pos in rng.sample(range(size), n_edits):
                words[pos] = f"edit{len(rows)}x{pos}"
            rows.append((len(rows), " ".join(words)))
    join = JaccardJoin(make_documents(spark, rows), 4, 0.85)
    similar_pairs = find_similar_pairs(
        [build_shingle_set(text, 4) for _, text in rows], "0.85"
    )
    assert (
        100
        < len(similar_pairs)
        <= join._candidates(across_anchors_only=False).count()
        < 2 * len(similar_pairs)
    )
    assert collect_sorted_rows(
        join.groups(), "doc_id", "n_shingles", "component_id"
    ) == find_duplicate_groups(rows, 4, "0.85")


def test_groups_and_deduplicates_edge_case_rows(spark, nothing_broadcastable):
    join = JaccardJoin(
        with_colliding_columns(make_documents(spark, EDGE_CASE_ROWS), "component_id")
    )
    rows = join.groups().collect()
    assert_colliding_columns_preserved(rows)
    actual = Counter((row.doc_id, row.n_shingles, row.component_id) for row in rows)
    assert actual == Counter(find_duplicate_groups(EDGE_CASE_ROWS, 5, "0.8"))
    dropped = Counter(EDGE_CASE_ROWS) - Counter(
        collect_sorted_rows(join.deduplicated(), "doc_id", "text")
    )
    assert dropped == Counter((doc_id, generate_text(40, 5)) for doc_id in (5, 6, None))
