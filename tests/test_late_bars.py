"""Tests for attributing incorrect live signals to late or revised bars, and for the book traded on live signals."""

import math
import random
from collections import Counter
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from relval.operators import book, late_bars, replay, signals, spreads
from relval.operators.prices import get_current_prices
from relval.operators.universe import get_paired_members
from tests.builders import make_pairs
from tests.odd_market import make_timestamp
from tests.support import assert_same_rows, collect_sorted_rows
from tests.test_replay import (
    DAYS,
    WINDOW,
    make_price_versions,
    last_zscore,
    compute_signals,
    generate_irregular_versions,
    make_versions_from_spreads,
)


def compute_fault_intervals(spark, versions):
    return late_bars.find_faulty_intervals(
        replay.build_bar_vintages(
            make_price_versions(spark, versions), date(2021, 12, 31)
        )
    )


def impact_of(spark, versions, window=WINDOW):
    replayed_days = compute_signals(spark, versions, replay.replayed_days, window)
    return late_bars.compute_bar_impact(
        replayed_days, compute_fault_intervals(spark, versions), 2021, window
    )


def count_affected_windows(versions: list[tuple]) -> Counter:
    """Count the windows in which a bar differed from its final version, keyed by (ticker, bar date, was missing)."""

    def get_close_as_of(ticker: str, bar_date: date, cutoff) -> float | None:
        received = [
            (hours, close)
            for *key, hours, close in versions
            if key == [ticker, bar_date] and make_timestamp(bar_date, hours) < cutoff
        ]
        if not received:
            return None
        close = max(received, key=lambda version: version[0])[1]
        return close if close and close > 0 else -1.0

    window_counts = Counter()
    final_cutoff = make_timestamp(DAYS[-1], 10**6)
    for pair in combinations(sorted({version[0] for version in versions}), 2):
        common_dates = [
            day
            for day in DAYS
            if all(get_close_as_of(ticker, day, final_cutoff) for ticker in pair)
        ]
        windows = (
            (day, common_dates[: i + 1][-WINDOW:])
            for i, day in enumerate(common_dates)
            if day.year == 2021
        )
        for day, ticker, bar_date in (
            (day, ticker, bar_date)
            for day, bar_dates in windows
            for ticker in pair
            for bar_date in bar_dates
        ):
            if (
                known_close := get_close_as_of(
                    ticker, bar_date, make_timestamp(day, 36)
                )
            ) != get_close_as_of(ticker, bar_date, final_cutoff):
                window_counts[ticker, bar_date, known_close is None] += 1
    return window_counts


def test_bar_is_faulty_until_received_and_while_close_differs_from_final(spark):
    revised_date, resent_date = DAYS[4:6]
    closes = [
        (revised_date, 40, 2.0),
        (revised_date, 70, 3.0),
        (revised_date, 130, 2.0),
        (resent_date, 22, 5.0),
        (resent_date, 90, 5.0),
    ]
    [row] = compute_fault_intervals(
        spark, [("A", *version) for version in closes]
    ).frame.collect()
    assert sorted(map(tuple, row.spells)) == [
        ("A", revised_date, revised_date, DAYS[5], True),
        ("A", revised_date, DAYS[6], DAYS[8], False),
    ]


def test_incorrect_signal_attribution_is_split_across_faulty_bars_in_window(spark):
    revised_date, late_date, last_date = DAYS[7:10]
    flat_spreads = [(day, 22, 0) for day in DAYS[:7]]
    versions = make_versions_from_spreads(
        [
            *flat_spreads,
            (revised_date, 22, 1),
            (revised_date, 500, -1),
            (late_date, 40, 2),
            (last_date, 22, 0),
        ]
    )
    # The incorrect close alone flips that day's alert, and shares attribution with the late bar for missing the next one.
    assert collect_sorted_rows(impact_of(spark, versions, window=8)) == [
        ("A", revised_date, last_date, 0, 3, 1, 2, 1.5),
        ("A", late_date, late_date, 1, 0, 0, 1, 0.5),
    ]


@pytest.mark.parametrize("broadcasts", [True, False])
def test_bar_impact_counts_all_affected_windows_and_attributes_all_incorrect_signals(
    spark, request, monkeypatch, plan_of, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("nothing_broadcastable")
    monkeypatch.setattr(signals, "ENTRY_ZSCORE", 0.5)
    impact = impact_of(spark, generate_irregular_versions())
    # Affected signals are pre-aggregated by bar before the only downstream shuffle.
    assert plan_of(impact).partition("Generate explode")[0].count("Exchange") == 1
    impact_rows = impact.collect()
    actual_counts = Counter()
    for row in impact_rows:
        actual_counts[row.ticker, row.date, True] = row.missing_signals
        actual_counts[row.ticker, row.date, False] = row.misstated_signals
    assert actual_counts == count_affected_windows(generate_irregular_versions())
    is_incorrect = signals.divergence_side("zscore") != signals.divergence_side(
        "known_zscore"
    )
    incorrect_count = (
        compute_signals(spark, generate_irregular_versions())
        .filter(is_incorrect)
        .count()
    )
    assert incorrect_count > 5 and sum(
        row.blame for row in impact_rows
    ) == pytest.approx(incorrect_count)


def live_positions_of(spark, versions):
    book_sizes = F.create_map(F.lit(date(2021, 1, 1)), F.lit(2))
    books = make_pairs(spark, {version[0] for version in versions}).withColumn(
        "book_sizes", book_sizes
    )
    vintages = replay.build_vintage_series(
        make_price_versions(spark, versions), get_paired_members(books), 2021
    )
    return books, book.compute_live_positions(books, vintages, 2021, WINDOW)


def test_live_book_trades_on_incorrect_close_and_holds_position_while_signal_is_late(
    spark,
):
    first_date, revised_date, late_date = DAYS[4:7]
    versions = make_versions_from_spreads(
        [
            (first_date, 22, 0),
            (revised_date, 22, 1),
            (revised_date, 99, -1),
            (late_date, 40, 5),
        ]
    )
    _, positions = live_positions_of(spark, versions)
    position_size = last_zscore(0, 1) / 2
    legs = (("A", pytest.approx(-position_size)), ("B", pytest.approx(position_size)))
    assert collect_sorted_rows(positions) == [
        (day, ticker, 1, size)
        for day in (revised_date, late_date)
        for ticker, size in legs
    ]


def test_pair_selected_in_december_is_not_traded_after_leg_leaves_universe(spark):
    versions = [
        (ticker, day, 22, 9.0 + day.day * ord(ticker) % 7)
        for ticker in "ABC"
        for day in DAYS
    ]
    books, _ = live_positions_of(spark, versions)
    members = get_paired_members(
        make_pairs(spark, "ABC", 2020).union(make_pairs(spark, "AB"))
    )
    vintages = replay.build_vintage_series(
        make_price_versions(spark, versions), members, 2021
    )
    assert set(
        collect_sorted_rows(
            book.compute_live_positions(books, vintages, 2021, WINDOW), "ticker"
        )
    ) == {("A",), ("B",)}


def test_on_time_unrevised_bars_cause_no_signal_or_position_errors(spark):
    rng = random.Random(5)
    versions = [
        (ticker, day, 22, rng.uniform(5, 50)) for ticker in "ABC" for day in DAYS
    ]
    assert impact_of(spark, versions).isEmpty()
    books, positions = live_positions_of(spark, versions)
    series = spreads.build_price_series(
        get_current_prices(make_price_versions(spark, versions)),
        get_paired_members(books),
        [2021],
    )
    assert_same_rows(
        positions, book.compute_net_positions(books, series, [2021], WINDOW)
    )


def test_live_book_replays_only_held_months_and_carried_forward_signal(
    spark, monkeypatch
):
    days = [
        date(2021, 1, 26),
        date(2021, 1, 27),
        date(2021, 1, 28),
        date(2021, 1, 29),
        date(2021, 2, 1),
    ]
    versions = [
        ("A", day, 22 if day < days[3] else 999, math.exp(i**2))
        for i, day in enumerate(days)
    ]
    versions += [("B", day, 22, 1.0) for day in days]
    books = make_pairs(spark, "AB").withColumn(
        "book_sizes", F.create_map(F.lit(days[4]), F.lit(1))
    )
    vintages = replay.build_vintage_series(
        make_price_versions(spark, versions), get_paired_members(books), 2021
    )
    replayed_dfs = []
    original_acted_zscore = replay.acted_zscore
    monkeypatch.setattr(
        replay,
        "acted_zscore",
        lambda df: replayed_dfs.append(df) or original_acted_zscore(df),
    )
    positions = book.compute_live_positions(books, vintages, 2021, WINDOW)
    assert collect_sorted_rows(positions.filter("ticker = 'B'")) == [
        (days[4], "B", 1, pytest.approx(last_zscore(0, 1, 4)))
    ]
    assert collect_sorted_rows(replayed_dfs[0], "date") == [(days[2],), (days[4],)]
