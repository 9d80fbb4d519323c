"""Compare monthly features computed from packed daily arrays and from exploded rows. All prices are synthetic."""

import math
import random
import tracemalloc
from datetime import date, timedelta

import pyarrow as pa
import pytest

from relval.execution import union_all
from relval.functions import packed_days
from relval.operators import features, spreads
from relval.operators.universe import get_paired_members
from relval.plans import screen
from tests.builders import THREE_STOCK_CLOSES, make_market, make_pairs, make_prices
from tests.support import assert_same_rows, collect_sorted_rows

YEARS = [2020, 2021]


def compute_monthly_feature_variants(
    spark, closes: dict, window: int = spreads.WINDOW_ROWS
):
    pairs = union_all(make_pairs(spark, closes, year) for year in YEARS)
    series = spreads.build_price_series(
        make_prices(spark, closes), get_paired_members(pairs), YEARS
    )
    pair_day_variants = (
        spreads.build_pair_days(pairs, series, packed=packed)
        for packed in (True, False)
    )
    return [
        features.monthly_features(spreads.compute_rolling_spreads(df, YEARS, window))
        for df in pair_day_variants
    ]


@pytest.mark.parametrize("window", [2, 20, 500])
def test_packed_features_match_exploded_features(spark, window):
    rng = random.Random(window)
    days = [date(2020, 10, 20) + timedelta(offset) for offset in range(170)]
    closes = {
        ticker: {
            day: rng.choice([rng.uniform(5, 50)] * 12 + [None, math.nan, 0.0])
            for day in rng.sample(days, count)
        }
        for ticker, count in zip("ABCD", (170, 150, 60, 8))
    }
    closes["TWIN"] = {day: close and 3 * close for day, close in closes["A"].items()}
    closes |= {
        "FLAT": dict.fromkeys(days, 7.0),
        "EARLY": dict.fromkeys(days[:5], 2.0),
        "LATE": {days[-1]: 2.0},
    }
    assert_same_rows(*compute_monthly_feature_variants(spark, closes, window))


def test_pair_without_overlapping_dates_has_no_monthly_features(spark):
    packed, _ = compute_monthly_feature_variants(
        spark, {"A": {date(2021, 1, 4): 1.0}, "B": {date(2021, 1, 5): 1.0}}
    )
    assert collect_sorted_rows(packed) == []


def test_screen_aggregates_months_in_one_pass_without_explode(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr(screen, "materialize", lambda df: df)
    monthly = screen.Screen(make_market(spark, THREE_STOCK_CLOSES), [2021]).monthly
    post_join_plan = plan_of(monthly).partition("Join")[0]
    assert (
        "Generate explode" not in post_join_plan
        and post_join_plan.count("ArrowEvalPython") == 1
    )
    assert collect_sorted_rows(monthly)[0] == (
        date(2021, 1, 1),
        "AAA",
        "BBB",
        3,
        pytest.approx(1.705338),
        10,
    )


def test_working_memory_does_not_grow_with_batch_size(monkeypatch):
    monkeypatch.setattr(packed_days.F, "arrow_udf", lambda func, return_type: func)
    days = [date(2021, 1, 1) + timedelta(offset) for offset in range(100)]

    def profile_aggregation(num_pairs: int) -> tuple[list, int]:
        closes = pa.array(
            [
                [1.0 + day % (2 + pair % 3) for day in range(100)]
                for pair in range(num_pairs)
            ]
        )
        years, dates, constant_closes = (
            pa.array([value] * num_pairs) for value in (2021, days, [1.0] * 100)
        )
        tracemalloc.start()
        aligned = packed_days.align_leg_prices(
            years, dates, closes, dates, constant_closes
        )
        monthly = packed_days.aggregate_by_month(
            packed_days.add_rolling_zscores(aligned, 20, spreads.MIN_DEVIATION)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        return monthly.to_pylist(), peak_bytes

    (small_result, _), (large_result, peak_bytes) = profile_aggregation(
        3
    ), profile_aggregation(15_000)
    assert large_result == small_result * 5000
    # The packed arrays alone use up to 28 bytes per pair-day.
    assert peak_bytes < 40 * 15_000 * len(days)


def test_months_are_exploded_after_cross_year_shuffle(spark, plan_of):
    packed, exploded = compute_monthly_feature_variants(spark, THREE_STOCK_CLOSES)
    post_explode_plan, explode_node, _ = plan_of(packed).partition("Generate")
    assert explode_node and "Exchange" not in post_explode_plan
    assert_same_rows(packed, exploded)
