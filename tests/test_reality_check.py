from datetime import date, timedelta

import numpy as np
import pytest

from relval.operators import reality_check
from tests.builders import frame
from tests.support import collect_sorted_rows

MONDAY = date(2021, 1, 4)
FIRST_WEEK = 2662
NUM_DRAWS = 199
DAILY_LSR_SCHEMA = "stock1 string, stock2 string, date date, lsr double"


def checked(spark, weekly_sums: np.ndarray) -> list[tuple]:
    """Return the raw p-value, adjusted p-value and significance flag per row of weekly sums. NaN marks a missing week."""
    rows = [
        (
            f"{pair:04d}",
            "Z",
            MONDAY + timedelta(weeks=week),
            None if np.isnan(value) else value,
        )
        for (pair, week), value in np.ndenumerate(weekly_sums)
    ]
    profiles = reality_check.build_weekly_profiles(
        frame(spark, DAILY_LSR_SCHEMA, rows).repartition(4), min_terms=1
    )
    return [
        row[4:]
        for row in collect_sorted_rows(
            reality_check.compute_step_down_p_values(profiles, NUM_DRAWS)
        )
    ]


def test_weekly_profiles_sum_monday_to_sunday_and_exclude_short_or_all_zero_series(
    spark,
):
    lsr_by_ticker = {
        "kept": {-1: -3.0, 0: 1.0, 6: 3.0, 7: None},
        "few": {0: 1.0, 1: 2.0},
        "flat": dict.fromkeys(range(9), 0.0),
    }
    rows = [
        (ticker, "Z", MONDAY + timedelta(offset), lsr)
        for ticker in lsr_by_ticker
        for offset, lsr in lsr_by_ticker[ticker].items()
    ]
    assert collect_sorted_rows(
        reality_check.build_weekly_profiles(
            frame(spark, DAILY_LSR_SCHEMA, rows), min_terms=3
        )
    ) == [("kept", "Z", 3, 0.2, [FIRST_WEEK - 1, FIRST_WEEK], [-0.6, 0.8])]


def test_blockwise_p_values_match_numpy_reference(spark, many_partitions, monkeypatch):
    monkeypatch.setattr(reality_check, "VALUES_PER_BLOCK", 7 * NUM_DRAWS)
    rng = np.random.default_rng(0)
    # Integer draws produce ties, and a third of the pairs are duplicates of the first.
    weekly_sums = rng.integers(-5, 6, (120, 12)) + rng.integers(0, 5, (120, 1)) + 0.5
    weekly_sums[rng.random(weekly_sums.shape) < 0.2] = np.nan
    weekly_sums[80:] = weekly_sums[0]
    normalized = np.nan_to_num(weekly_sums) / np.sqrt(
        np.nansum(weekly_sums**2, axis=1, keepdims=True)
    )
    observed = normalized.sum(axis=1)
    resampled = normalized @ reality_check.generate_week_signs(
        range(FIRST_WEEK, FIRST_WEEK + 12), NUM_DRAWS
    )

    def compute_p_value(null_samples: np.ndarray, statistic: float) -> float:
        return (1 + (null_samples >= statistic - 1e-9).sum()) / (NUM_DRAWS + 1)

    step_p_values = np.array(
        [
            compute_p_value(
                resampled[observed <= statistic + 1e-12].max(axis=0), statistic
            )
            for statistic in observed
        ]
    )
    adjusted = [step_p_values[observed >= statistic].max() for statistic in observed]
    assert checked(spark, weekly_sums) == [
        (compute_p_value(*pair_stats), p, p <= 0.05)
        for *pair_stats, p in zip(resampled, observed, adjusted)
    ]


def test_consistent_returns_are_significant_but_noise_and_single_outlier_are_not(spark):
    weekly_sums = np.random.default_rng(1).normal(size=(200, 50))
    weekly_sums[0] += 1.5
    weekly_sums[1, 0] = 1000
    results = checked(spark, weekly_sums)
    assert [significant for _, _, significant in results] == [True] + [False] * 199
    assert sum(raw_p_value <= 0.05 for raw_p_value, _, _ in results) > 3


def test_duplicate_pairs_do_not_inflate_adjusted_p_values(spark):
    results = checked(
        spark, np.tile(np.random.default_rng(2).normal(0.3, size=40), (30, 1))
    )
    assert len(set(results)) == 1 and results[0][0] == results[0][1]


def test_empty_input_returns_no_rows_and_zero_draws_raises(spark):
    assert checked(spark, np.zeros((0, 0))) == []
    with pytest.raises(ValueError, match="number of draws"):
        reality_check.compute_step_down_p_values(
            frame(spark, DAILY_LSR_SCHEMA, []), draws=0
        )
