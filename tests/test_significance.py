import math
import random
import re
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from relval.operators import ordering, significance
from tests import brute_force
from tests.builders import frame
from tests.support import collect_sorted_rows


def make_p_values(spark, p_values):
    rows = [(f"{i:04d}", "Z", p_value) for i, p_value in enumerate(p_values)]
    return frame(
        spark, "stock1 string, stock2 string, p_value double", rows
    ).repartition(4)


def test_normal_survival_function_is_accurate_down_to_underflow(spark):
    points = [*np.linspace(-9, 9, 721), 2.999999, 20.0, 37.0, 1e6, -1e6, 1e200]
    rows = (
        frame(spark, "x double", zip(points))
        .select("x", significance.normal_survival_function(F.col("x")))
        .collect()
    )
    assert [tail_prob for _, tail_prob in rows] == pytest.approx(
        [math.erfc(x / 2**0.5) / 2 for x, _ in rows], rel=1e-12, abs=0
    )


def test_lsr_tests_count_zeros_and_exclude_short_or_constant_series(spark):
    lsr_by_ticker = {
        "few": [1.0, 2.0, None],
        "flat": [0.1] * 5,
        "kept": [0.0, 0.0, 3.0, None],
    }
    daily = frame(
        spark,
        "stock1 string, stock2 string, lsr double",
        [
            (ticker, "Z", lsr)
            for ticker in lsr_by_ticker
            for lsr in lsr_by_ticker[ticker]
        ],
    )
    expected = ("kept", "Z", 3, pytest.approx(1), pytest.approx(0.15865525))
    assert collect_sorted_rows(significance.run_lsr_tests(daily, min_terms=3)) == [
        expected
    ]


def test_q_values_match_hand_calculated_values(spark):
    adjusted = collect_sorted_rows(
        significance.with_q_values(
            make_p_values(spark, [0.001, 0.03, 0.03, 0.036, 0.5])
        )
    )
    assert [row[3] for row in adjusted] == pytest.approx(
        [0.005, 0.045, 0.045, 0.045, 0.5]
    )
    assert [row[4] for row in adjusted] == [True] * 4 + [False]


def test_ties_and_running_minima_propagate_across_partitions_and_blocks(
    spark, many_partitions, monkeypatch, plan_of
):
    monkeypatch.setattr(ordering, "ROWS_PER_BLOCK", 37)
    rng = random.Random(0)
    p_values = [
        rng.choice([0.2, rng.random() ** 4, round(rng.random(), 1)]) for _ in range(900)
    ]
    adjusted = significance.with_q_values(make_p_values(spark, p_values))
    plan_lines = plan_of(adjusted).splitlines()
    # Only per-range counts and per-block minima are shuffled to a single partition.
    single_partition_inputs = [
        child for line, child in pairwise(plan_lines) if "SinglePartition" in line
    ]
    assert all(
        re.search(r"HashAggregate\(keys=\[_(range|block)", node)
        for node in single_partition_inputs
    )
    q_values = [row[3] for row in collect_sorted_rows(adjusted)]
    assert q_values == pytest.approx(
        brute_force.compute_q_values(np.array(p_values)), abs=1e-15
    )
    assert len(set(zip(p_values, q_values))) == len(set(p_values))


def test_empty_input_returns_no_rows(spark):
    assert significance.with_q_values(make_p_values(spark, [])).isEmpty()
