import math
import re
from datetime import date
from statistics import mean

import pytest
from pyspark.sql import functions as F
from relval.operators import features
from relval.operators.spreads import MAX_LOOKUPS, spreads
from relval.plans.screen import Screen
from tests.builders import (
    THREE_STOCK_CLOSES,
    make_daily_series,
    make_pairs,
    make_prices,
)
from tests.support import assert_same_rows, collect_sorted_rows


def compute_spreads(spark, closes: dict, **options):
    return spreads(
        make_pairs(spark, closes), make_prices(spark, closes), [2021], **options
    )


def approx_rows(*rows):
    return [pytest.approx(row, abs=1e-6) for row in rows]


@pytest.fixture(scope="module")
def three_stocks(spark):
    return compute_spreads(spark, THREE_STOCK_CLOSES).checkpoint()


def test_spreads_use_december_warmup_and_only_common_dates(three_stocks):
    assert three_stocks.count() == 13
    pair_df = (
        three_stocks.filter("stock2 = 'BBB'")
        .orderBy("date")
        .drop("date", "stock1", "stock2", "close1", "close2")
    )
    assert [tuple(row) for row in pair_df.collect()] == approx_rows(
        (1, 0.000000, 0.231049, 0.400189, -0.577350),
        (4, 1.386294, 0.519860, 0.663638, 1.305582),
        (2, 0.693147, 0.554518, 0.579929, 0.239046),
        (1, 0.000000, 0.462098, 0.565952, -0.816497),
        (2, 0.693147, 0.495105, 0.523970, 0.377964),
    )


def test_daily_lsr_spans_month_boundaries(three_stocks):
    daily_rows = (
        features.daily_lsr(three_stocks)
        .filter("stock2 = 'BBB'")
        .orderBy("date")
        .collect()
    )
    assert [row.lsr for row in daily_rows] == approx_rows(
        None, 0.800377, 0.904961, 0.165694, 0.565952
    )
    monthly_lsr = [
        row[-1] for row in collect_sorted_rows(features.lsr_feature(three_stocks, 2021))
    ]
    assert monthly_lsr == approx_rows(
        1.705338, 0.800377, 0.400189, 0.731646, 3.454102, 2.194729
    )


def test_ed_rebases_both_legs_every_month(three_stocks):
    assert [
        row[-1] for row in collect_sorted_rows(features.ed_feature(three_stocks, 2021))
    ] == [10, 2.25, 0.25, 1, 2.25, 0.25]


def test_rolling_window_defaults_to_twenty_rows(spark):
    spreads_df = compute_spreads(
        spark,
        {
            "A": make_daily_series(map(math.exp, range(1, 26))),
            "B": make_daily_series([1] * 25),
        },
    )
    assert collect_sorted_rows(
        spreads_df.filter("day(date) >= 20"), "sd20", "zscore"
    ) == approx_rows(*[(5.916080, 1.605793)] * 6)


def test_proportional_prices_yield_null_zscore_and_lsr(spark):
    closes = [10.1, 13.7, 9.3, 11.9, 17.3]
    spreads_df = compute_spreads(
        spark,
        {
            "A": make_daily_series(closes),
            "B": make_daily_series(3 * close for close in closes),
        },
    )
    assert set(collect_sorted_rows(spreads_df, "sd20", "zscore")) == {
        (None, None),
        (0.0, None),
    }
    assert collect_sorted_rows(
        features.monthly_features(spreads_df), "bars", "lsr", "ed"
    ) == approx_rows((5, None, 0))


def test_invalid_close_counts_toward_window_size(spark):
    spreads_df = compute_spreads(
        spark,
        {
            "A": make_daily_series([0, math.e, math.nan, -1, 1]),
            "B": make_daily_series([1] * 5),
        },
        window=2,
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(spreads_df, "date", "spreadclose", "sma20")
    ] == approx_rows((None, None), (1, 1), (None, 1), (None, None), (0, 0))
    assert collect_sorted_rows(features.monthly_features(spreads_df), "bars", "ed") == [
        (5, None)
    ]


def test_ed_rebases_when_first_bar_is_at_month_end(spark):
    days = [date(2021, 2, 1), date(2021, 2, 28), date(2021, 3, 31)]
    spreads_df = compute_spreads(
        spark, {"A": dict(zip(days, [1, 2, 8])), "B": dict.fromkeys(days, 1)}
    )
    assert [
        row[-1] for row in collect_sorted_rows(features.ed_feature(spreads_df, 2021))
    ] == [1, 0]


def test_features_are_invariant_to_swapping_and_rescaling_legs(spark, three_stocks):
    swapped_closes = {
        "AAA": THREE_STOCK_CLOSES["CCC"],
        "CCC": {day: 7.3 * close for day, close in THREE_STOCK_CLOSES["AAA"].items()},
    }
    original_df = three_stocks.filter(
        (F.col("stock1") == "AAA") & (F.col("stock2") == "CCC")
    )
    assert_same_rows(
        features.monthly_features(compute_spreads(spark, swapped_closes)),
        features.monthly_features(original_df),
    )


def test_short_windows_avoid_window_operator_and_match_sliding_window(
    spark, plan_of, monkeypatch
):
    closes = {
        "A": make_daily_series(
            None if day % 7 == 3 else 2 + math.sin(day) for day in range(40)
        ),
        "B": make_daily_series([3] * 40),
    }
    lookup_spreads_df = compute_spreads(
        spark, closes | {"C": make_daily_series([1], start=date(2021, 6, 1))}
    )
    assert "Window" not in plan_of(lookup_spreads_df)
    monkeypatch.setattr("relval.operators.spreads.MAX_LOOKUPS", 0)
    assert_same_rows(lookup_spreads_df, compute_spreads(spark, closes), 1e-12)


def test_max_lookup_window_codegen_stays_under_jit_limit(spark, plan_of):
    closes = {
        "A": make_daily_series(2 + math.sin(day) for day in range(40)),
        "B": make_daily_series([3] * 40),
    }
    spreads_df = compute_spreads(spark, closes, window=MAX_LOOKUPS)
    latest_row = max(spreads_df.collect(), key=lambda row: row.date)
    assert latest_row.sma20 == pytest.approx(
        mean(math.log(close / 3) for close in [*closes["A"].values()][-MAX_LOOKUPS:])
    )
    # The JVM does not JIT-compile methods over 8,000 bytes. Leave headroom for code added by downstream operators.
    assert (
        max(
            map(
                int,
                re.findall(r"maxMethodCodeSize:(\d+)", plan_of(spreads_df, "codegen")),
            )
        )
        < 6000
    )
