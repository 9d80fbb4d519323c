"""Compare live signals with hand-calculated values and with spreads recomputed as of each cutoff."""

import math
import random
from datetime import date, timedelta
from statistics import mean, stdev

import pytest
from pyspark.sql import functions as F

from relval.operators import features, replay, spreads
from relval.operators.prices import get_current_prices
from relval.operators.universe import get_paired_members
from relval.sources.schemas import SOURCE_SCHEMAS
from tests.builders import frame, make_pairs
from tests.odd_market import make_timestamp
from tests.support import assert_same_rows, collect_sorted_rows, run_concurrently

DAYS = [date(2020, 12, 28) + timedelta(offset) for offset in range(12)]
WINDOW = 4


def make_price_versions(spark, versions):
    rows = [
        (ticker, day, None, None, None, close, None, None, make_timestamp(day, hours))
        for ticker, day, hours, close in versions
    ]
    return frame(spark, SOURCE_SCHEMAS["daily_prices"], rows).repartition(3)


def compute_signals(
    spark, versions, operator=replay.live_signals, window=WINDOW, **options
):
    pairs = make_pairs(spark, {version[0] for version in versions})
    series = replay.build_vintage_series(
        make_price_versions(spark, versions), get_paired_members(pairs), 2021, **options
    )
    return operator(pairs, series, 2021, window)


def returns_of(spark, versions, window=WINDOW):
    return replay.compute_live_returns(
        compute_signals(spark, versions, replay.replayed_days, window)
    )


def generate_irregular_versions() -> list[tuple]:
    """Generate bar versions that arrive early, exactly at the cutoff, days or years late, repeatedly, or never."""
    rng = random.Random(3)
    versions = [
        (
            ticker,
            day,
            hours,
            rng.choice([rng.uniform(5, 50)] * 9 + [None, math.nan, 0.0]),
        )
        for ticker in "ABCD"
        for day in DAYS
        for hours in rng.sample(
            [-30, 15, 20, 22, 35.999, 36, 59, 60, 100, 150, 20_000],
            rng.choice([0, 1, 2, 3, 5]),
        )
    ]
    return versions + rng.sample(versions, 20)


def make_versions_from_spreads(log_versions: list[tuple]) -> list[tuple]:
    """Build price versions for A from the given log closes, and for B with an on-time close of 1 every day."""
    return [
        ("A", day, hours, math.exp(log_close)) for day, hours, log_close in log_versions
    ] + [("B", day, 22, 1.0) for day in DAYS]


def last_zscore(*window: float) -> float:
    return (window[-1] - mean(window)) / stdev(window)


def test_window_uses_versions_available_at_cutoff(spark):
    day1, day2, day3, day4 = DAYS[4:8]
    log_versions = [
        (day1, 22, 1),
        (day1, 70, 2),
        (day2, 36, 5),
        (day3, 22, 3),
        (day4, 22, 4),
        (day4, 40, 9),
    ]
    versions = make_versions_from_spreads(log_versions)

    def approx_zscore(*window: float):
        return pytest.approx(last_zscore(*window))

    assert collect_sorted_rows(
        compute_signals(spark, versions).drop("stock1", "stock2")
    ) == [
        (day1, True, pytest.approx(1), None, None),
        (day2, False, None, None, approx_zscore(2, 5)),
        (day3, True, pytest.approx(3), approx_zscore(2, 5, 3), approx_zscore(2, 5, 3)),
        (
            day4,
            True,
            pytest.approx(4),
            approx_zscore(2, 5, 3, 4),
            approx_zscore(2, 5, 3, 9),
        ),
    ]
    assert (
        collect_sorted_rows(
            compute_signals(spark, versions, cutoff_hours=13), "on_time"
        )
        == [(True,)] * 4
    )


def test_signals_match_point_in_time_recomputation(spark):
    price_versions = make_price_versions(spark, generate_irregular_versions())
    pairs = make_pairs(spark, "ABCD")

    def recompute_as_of(day: date) -> list[tuple]:
        prices_at_cutoff = get_current_prices(
            price_versions.filter(F.col("received_at") < make_timestamp(day, 36))
        )
        spreads_df = spreads.spreads(pairs, prices_at_cutoff, [2021], WINDOW).filter(
            F.col("date") == day
        )
        return collect_sorted_rows(
            spreads_df, "date", "stock1", "stock2", "spreadclose", "zscore"
        )

    signals = compute_signals(spark, generate_irregular_versions())
    on_time_rows = collect_sorted_rows(
        signals.filter("on_time").drop("on_time", "zscore")
    )
    assert on_time_rows == [
        pytest.approx(row)
        for rows in run_concurrently(recompute_as_of, DAYS[4:])
        for row in rows
    ]
    assert 10 < len(on_time_rows) < signals.count()
    final_spreads = spreads.spreads(
        pairs, get_current_prices(price_versions), [2021], WINDOW
    )
    assert_same_rows(
        *(
            df.select("date", "stock1", "stock2", "zscore")
            for df in (signals, final_spreads)
        )
    )


def test_signals_match_with_and_without_broadcast(spark, request):
    expected = compute_signals(spark, generate_irregular_versions()).toArrow()
    request.getfixturevalue("nothing_broadcastable")
    assert_same_rows(compute_signals(spark, generate_irregular_versions()), expected)


def test_versions_are_deduplicated_to_latest_per_cutoff(spark):
    price_versions = make_price_versions(
        spark, [("A", DAYS[5], 14 + tick / 100, 1.0 + tick) for tick in range(3000)]
    )
    assert collect_sorted_rows(
        replay.build_bar_vintages(price_versions, DAYS[-1]), "known_on", "log"
    ) == [
        (DAYS[5], pytest.approx(math.log(2200))),
        (DAYS[6], pytest.approx(math.log(3000))),
    ]


def test_pair_days_are_neither_shuffled_nor_sorted(spark, plan_of):
    post_explode_plan, explode_node, _ = plan_of(
        compute_signals(spark, generate_irregular_versions())
    ).partition("Generate posexplode")
    assert explode_node and not any(
        node in post_explode_plan
        for node in ("Exchange", "Sort", "lambdafunction", "Python")
    )


def test_live_position_uses_uncorrected_close_and_is_held_while_next_bar_is_late(spark):
    revised_day, late_day, last_day = DAYS[7:10]
    flat_history = [(day, 22, 0) for day in DAYS[:7]]
    versions = make_versions_from_spreads(
        [
            *flat_history,
            (revised_day, 22, 1),
            (revised_day, 500, -1),
            (late_day, 40, 2),
            (last_day, 22, 0),
        ]
    )
    corrected_lsr = -last_zscore(*[0] * 7, -1) * 3 - last_zscore(*[0] * 6, -1, 2) * -2
    live_lsr = -last_zscore(*[0] * 7, 1) * (3 - 2)
    # The incorrect close triggers an alert in the wrong direction, and the late close triggers none.
    expected_sums = map(
        pytest.approx, (corrected_lsr, live_lsr, corrected_lsr - live_lsr)
    )
    assert collect_sorted_rows(returns_of(spark, versions, window=8)) == [
        ("A", "B", 6, 1, 2, 1, 2, *expected_sums)
    ]


def test_on_time_unrevised_bars_have_no_lookahead_bias(spark):
    rng = random.Random(5)
    versions = [
        (ticker, day, 22, rng.uniform(5, 50)) for ticker in "ABC" for day in DAYS
    ]
    ranked = replay.with_live_ranks(
        returns_of(spark, [*versions, ("NEW", DAYS[-1], 22, 1.0)])
    )
    spreads_df = spreads.spreads(
        make_pairs(spark, "ABC"),
        get_current_prices(make_price_versions(spark, versions)),
        [2021],
        WINDOW,
    )
    lsr_totals = collect_sorted_rows(
        features.daily_lsr(spreads_df).groupBy("stock1", "stock2").agg(F.sum("lsr"))
    )
    lsr_totals.sort(key=lambda row: -row[2])
    expected = [
        *((a, b, pytest.approx(total)) for a, b, total in lsr_totals),
        *((leg, "NEW", None) for leg in "ABC"),
    ]
    assert collect_sorted_rows(
        ranked,
        "lsr_rank",
        "live_lsr_rank",
        "stock1",
        "stock2",
        "lsr_sum",
        "revised_days",
        "hindsight",
    ) == [(rank, rank, *row, 0, 0) for rank, row in enumerate(expected, 1)]


def test_live_returns_are_aggregated_without_shuffle_after_explode(
    spark, request, plan_of
):
    broadcast_returns = returns_of(spark, generate_irregular_versions())
    plans = [plan_of(broadcast_returns)]
    expected = broadcast_returns.toArrow()
    request.getfixturevalue("nothing_broadcastable")
    tiled_returns = returns_of(spark, generate_irregular_versions())
    for plan in (*plans, plan_of(tiled_returns)):
        post_explode_plan, explode_node, _ = plan.partition("Generate posexplode")
        assert explode_node and "Exchange" not in post_explode_plan
    assert_same_rows(tiled_returns, expected)
