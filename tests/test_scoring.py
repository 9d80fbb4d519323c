import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from relval.operators.ordering import with_position, with_previous
from relval.operators.scoring import compute_trailing_scores, yearly_scores
from tests.builders import frame
from tests.support import collect_sorted_rows


def compute_scores(spark, lsr_values: list, num_buckets: int):
    """Compute yearly scores for pairs with the given LSR values, using the negated LSR as ED."""
    rows = [
        (date(2021, 1, 1), 2021, "A", f"B{i:03d}", lsr, 0)
        for i, lsr in enumerate(lsr_values)
    ]
    schema = "startofmonth date, universeyear bigint, stock1 string, stock2 string, lsr double, issameindustry bigint"
    monthly = frame(spark, schema, rows).withColumn("ed", -F.col("lsr"))
    return (
        yearly_scores(monthly, monthly, monthly, num_buckets)
        .orderBy("stock2")
        .collect()
    )


@pytest.mark.parametrize(
    ("values", "buckets", "labels"),
    [
        ([1, 2, 3, 4, 5], 2, [1, 1, 2, 2, 2]),
        ([1, 2, 3, 4, 5], 3, [1, 2, 2, 3, 3]),
        ([-0.0, 0.0, 3, 4, 5], 100, [2, 2, 3, 4, 5]),
        ([1, 2, 2, 2, None], 2, [1, 2, 2, 2, None]),
        ([None, None], 100, [None, None]),
    ],
)
def test_bucket_labels_count_distinct_boundaries_at_or_below_value(
    spark, values, buckets, labels
):
    expected = [(label and f"bin_{label}",) * 2 for label in labels]
    assert [
        (row.lsr_bucket, row.ed_bucket)
        for row in compute_scores(spark, values, buckets)
    ] == expected


def test_ranks_break_ties_by_ticker_with_nulls_last(spark, many_partitions):
    scores = compute_scores(spark, [None, 1, 2, 1, None, 2], 100)
    expected = [(rank, rank, 2 * rank) for rank in (5, 3, 1, 4, 6, 2)]
    assert [(row.lsr_rank, row.ed_rank, row.combo_score) for row in scores] == expected


@pytest.fixture(scope="module")
def skewed_groups() -> dict[str, list[tuple]]:
    """Return sorted (value, id) rows by group, heavily skewed towards one group and one value."""
    rng = random.Random(1)
    group_sizes = {"a": 1, "hot": 700, "small": 5, "z": 90}
    values = [0] * 100 + list(range(50))
    return {
        name: sorted((rng.choice(values), n) for n in range(size))
        for name, size in group_sizes.items()
    }


@pytest.fixture
def skewed_rows(spark, skewed_groups, many_partitions):
    rows = [
        (name, *row) for name, group_rows in skewed_groups.items() for row in group_rows
    ]
    return frame(spark, "name string, value int, id int", rows).repartition(5)


def test_group_positions_are_consecutive_across_range_partitions(
    skewed_rows, skewed_groups
):
    assert collect_sorted_rows(
        with_position(skewed_rows, ["value", "id"], ["name"])
    ) == [
        (name, *row, position, len(rows))
        for name, rows in skewed_groups.items()
        for position, row in enumerate(rows, 1)
    ]


def test_lag_crosses_range_partitions_but_not_groups(skewed_rows, skewed_groups):
    lagged_df = with_previous(skewed_rows, ["value", "id"], ["name"], ["id"])
    assert collect_sorted_rows(lagged_df, "name", "value", "id", "previous.id") == [
        (name, *row, prev_row[1])
        for name, rows in skewed_groups.items()
        for row, prev_row in zip(rows, [(0, None), *rows])
    ]


def test_trailing_ranks_are_combined_without_shuffle_on_pair_key(
    spark, plan_of, many_partitions
):
    features_by_ticker = {
        "B": (1.0, 0.0),
        "C": (None, 2.0),
        "D": (3.0, None),
        "E": (1.0, 0.0),
    }
    rows = [
        (date(2021, 1, 1), "A", ticker, *features)
        for ticker, features in features_by_ticker.items()
    ]
    monthly = frame(
        spark,
        "startofmonth date, stock1 string, stock2 string, lsr double, ed double",
        rows,
    )
    scores = compute_trailing_scores(monthly)
    assert not [
        line
        for line in plan_of(scores).splitlines()
        if "Exchange hash" in line and "stock1" in line
    ]
    expected = [("B", 2, 1, 3), ("C", 4, 3, 7), ("D", 1, 4, 5), ("E", 3, 2, 5)]
    assert (
        collect_sorted_rows(scores, "stock2", "lsr_rank", "ed_rank", "combo_score")
        == expected
    )
