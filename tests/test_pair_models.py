"""Tests for per-pair and per-stock models on synthetic rows with hand-calculated expected values."""

import math

import pytest

from relval.operators import costs, exposures, pair_models
from relval.sources.schemas import SOURCE_SCHEMAS
from tests.builders import make_daily_series, frame, make_pairs
from tests.support import collect_sorted_rows


def log_closes(spark, log_prices1, log_prices2):
    rows = [
        (day, "A", "B", *log_prices)
        for day, log_prices in make_daily_series(zip(log_prices1, log_prices2)).items()
    ]
    return frame(
        spark, "date date, stock1 string, stock2 string, log1 double, log2 double", rows
    )


def test_cointegration_with_known_residuals(spark):
    # Residuals 1, -1, -1, 1 have first differences -2, 0, 2, giving a slope of -4/3 with a standard error of 2/3.
    [row] = pair_models.compute_cointegration(
        log_closes(spark, [4, 4, 6, 10], [0, 1, 2, 3]), 4
    ).collect()
    assert (row.intercept, row.hedge_ratio, row.gamma, row.t_stat) == pytest.approx(
        (3, 2, -4 / 3, -2)
    )


def test_half_life_of_exponentially_decaying_spread(spark):
    [row] = pair_models.estimate_half_lives(
        log_closes(spark, [65, 17, 5, 2], [1, 1, 1, 1]), 3
    ).collect()
    assert (row.observations, row.phi, row.half_life) == pytest.approx((3, 0.25, 0.5))


def test_dynamic_hedge_ratio_is_exponentially_weighted(spark):
    # On the third day, the points (0, 0), (1, 1) and (2, 0) have relative weights 1, 2 and 4.
    ratios = pair_models.dynamic_hedge_ratios(
        log_closes(spark, [0, 1, 0], [0, 1, 2]), decay=0.5, min_rows=2
    )
    day2_fit, day3_fit = (
        ratios.orderBy("date").select("intercept", "hedge_ratio").collect()
    )
    assert (*day2_fit, *day3_fit) == pytest.approx((0, 1, 8 / 13, -3 / 13))


def test_costs_equal_turnover_times_sum_of_half_spreads(spark):
    true_half_spreads = {"A": 0.01, "B": 0.02}
    bars = [
        (ticker, day, math.exp(side * half_spread), 2.0, 0.5)
        for ticker, half_spread in true_half_spreads.items()
        for day, side in make_daily_series([1, -1, 1]).items()
    ]
    prices = frame(
        spark, "ticker string, date date, close double, high double, low double", bars
    )
    half_spreads = costs.estimate_half_spreads(prices)
    assert dict(collect_sorted_rows(half_spreads)) == pytest.approx(true_half_spreads)

    observations = make_daily_series([(None, None), (1.0, 0.5), (-2.0, 0.25)])
    rows = [
        (day, "A", stock2, *values)
        for stock2 in "BC"
        for day, values in observations.items()
    ]
    holdings = frame(
        spark,
        "date date, stock1 string, stock2 string, holding double, lsr double",
        rows,
    )
    known_cost_row, unknown_cost_row = collect_sorted_rows(
        costs.compute_lsr_after_costs(holdings, half_spreads)
    )
    assert known_cost_row[2:] == pytest.approx((0.75, 4, 0.12, 0.63))
    assert unknown_cost_row[2:] == (0.75, 4, None, None)


def test_betas_are_regression_slopes_on_cap_weighted_market(spark):
    # With a 3:1 market cap ratio, the weighted average return equals the market return. The first day has no weights yet.
    stock_params = {"A": (300.0, 0.001, 0.5), "B": (100.0, -0.003, 2.5)}
    market_returns = make_daily_series([0.05, 0.01, -0.02, 0.03])
    returns = [
        (ticker, day, alpha + beta * ret)
        for ticker, (_, alpha, beta) in stock_params.items()
        for day, ret in market_returns.items()
    ]
    market_caps = [
        (ticker, day, cap)
        for ticker, (cap, *_) in stock_params.items()
        for day in market_returns
    ]
    betas = exposures.estimate_market_betas(
        frame(spark, SOURCE_SCHEMAS["stock_returns"], returns),
        frame(spark, SOURCE_SCHEMAS["daily_snapshot"], market_caps),
        3,
    )
    for ticker, *actual in collect_sorted_rows(
        betas, "ticker", "observations", "alpha", "beta", "r_squared"
    ):
        assert actual == pytest.approx([3, *stock_params[ticker][1:], 1])
    exposure = exposures.compute_pair_market_exposure(make_pairs(spark, "ABC"), betas)
    assert [row[-1] for row in collect_sorted_rows(exposure)] == [
        pytest.approx(-2),
        None,
        None,
    ]
