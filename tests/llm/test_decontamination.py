import random

import pytest

from relval.llm.decontamination import drop_contaminated, find_contamination
from tests.builders import frame
from tests.llm.brute_force import make_contamination_finder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    make_documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import collect_sorted_rows


def make_benchmark(spark, items):
    return frame(spark, "item_id long, text string", items)


def assert_all_contamination_found(rows, items, window=10):
    find_matches = make_contamination_finder(items, window)
    for row in rows:
        n_words, positions, matched_ids = find_matches(row.text)
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(positions),
            sorted(matched_ids),
        )
        assert [
            position for span in row.hit_spans for position in range(*span)
        ] == sorted(positions)


def test_detects_all_full_windows_and_ignores_shorter_overlaps(spark):
    item = generate_text(60, 1).split()
    rows = [
        (
            100 * size + start,
            f"{generate_text(start % 7, start, 'es')} {', '.join(item[start : start + size]).upper()} fin",
        )
        for size in (9, 10)
        for start in range(51)
    ]
    clean_df = drop_contaminated(
        make_documents(spark, rows), make_benchmark(spark, [(1, " ".join(item))])
    )
    assert collect_sorted_rows(clean_df, "doc_id", "text") == rows[:51]


@pytest.mark.parametrize(("window", "gram"), [(10, 5), (6, 6), (7, 2)])
def test_handles_hash_ties_in_two_word_vocabulary(
    spark, window, gram, nothing_broadcastable
):
    rng = random.Random(window)
    rows, items = (
        [
            (row_id, " ".join(rng.choices("ab", k=rng.randint(7, 40))))
            for row_id in range(count)
        ]
        for count in (60, 6)
    )
    result_df = find_contamination(
        make_documents(spark, rows), make_benchmark(spark, items), window, gram
    )
    assert_all_contamination_found(result_df.collect(), items, window)


def test_handles_edge_case_documents_and_benchmark_items(spark):
    items = [
        (1, None),
        (2, "?!"),
        (3, "WORD"),
        (4, "école"),
        (5, "Don't"),
        (None, generate_text(30, 7)),
        (9, "12 " * 12),
    ]
    items += [
        (10, generate_text(7, 5)),
        (10, generate_text(7, 5)),
        (11, generate_text(500, 8)),
    ]
    documents = with_colliding_columns(make_documents(spark, EDGE_CASE_ROWS), "n_hit")
    rows = find_contamination(
        documents, make_benchmark(spark, items).selectExpr("*", "0 AS words")
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert_colliding_columns_preserved(rows)
    assert_all_contamination_found(rows, items)


def test_empty_benchmark_keeps_all_documents(spark):
    assert drop_contaminated(
        make_documents(spark, EDGE_CASE_ROWS), make_benchmark(spark, [])
    ).count() == len(EDGE_CASE_ROWS)


def test_detects_contamination_at_end_of_million_word_document(spark):
    documents = make_documents(
        spark, [(1, f"{generate_text(1000, 1, 'es')} " * 1000 + generate_text(12, 2))]
    )
    result_df = find_contamination(
        documents, make_benchmark(spark, [(7, generate_text(12, 2))])
    )
    assert collect_sorted_rows(result_df, "item_ids", "hit_spans") == [
        ([7], [(10**6, 10**6 + 12)])
    ]
