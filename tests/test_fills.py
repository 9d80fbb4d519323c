import math

import pytest

from relval.operators import book, fills
from relval.operators.fills import Fund
from tests.builders import frame
from tests.support import assert_same_rows, collect_sorted_rows
from tests.test_book import POSITIONS_SCHEMA, day

BARS_SCHEMA = (
    "ticker string, date date, close double, unadjusted_close double, volume double"
)
# At an unadjusted close of 10, this fund can trade one position unit per 100 shares of volume.
FUND = Fund(capital=100, participation=0.1)


def make_fill_inputs(spark, targets: dict, bars: dict, trading_days) -> tuple:
    """Build positions, calendar and prices for one ticker from daily target positions and (close, volume) bars."""
    positions = frame(
        spark, POSITIONS_SCHEMA, [(day(n), "A", 1, size) for n, size in targets.items()]
    )
    prices = frame(
        spark,
        BARS_SCHEMA,
        [("A", day(n), close, 10.0, volume) for n, (close, volume) in bars.items()],
    )
    return (
        positions,
        frame(spark, "date date", [(day(n),) for n in trading_days]),
        prices,
    )


def test_fills_are_capped_by_volume_and_positions_drift_until_closed(spark):
    bars = {
        1: (10, 100),
        2: (20, 50),
        3: (10, None),
        5: (None, 100),
        6: (40, 900),
        8: (20, 100),
        9: (20, 100),
    }
    market_days = fills.build_market_days(
        *make_fill_inputs(spark, {1: 3.0, 2: 3.0}, bars, [1, 2, 3, 4, 5, 8, 9])
    )
    fills_df = fills.fill_orders(market_days, [FUND, FUND])
    # Nothing trades on the 3rd or 4th. The 6th is not in the trading calendar, so its volume is ignored.
    assert collect_sorted_rows(fills_df.drop(*fills.FUND_KEY, "ticker")) == [
        (day(1), 3, 1, 1, 0, 0),
        (day(2), 3, 0.5, 2.5, 1, 3),
        (day(3), 0, 0, 1.25, -1.25, -1.5),
        (day(4), 0, 0, 1.25, 0, 0),
        (day(5), 0, -1, 0.25, 0, 0),
        (day(8), 0, -0.5, 0, 0.25, 0),
    ]
    assert collect_sorted_rows(fills.capacity(fills_df)) == [
        (2021, 100, 0.1, 6, 5, 3, 5.25, 0, 1.5, 1.5)
    ]


def test_fills_match_ledger_when_volume_is_not_a_constraint(
    spark, nothing_broadcastable, plan_of
):
    bars = {n: (10 + math.sin(n), 1e9) for n in range(1, 12)}
    inputs = make_fill_inputs(spark, {2: 1.0, 3: -2.0, 4: 0.0, 8: 0.5}, bars, bars)
    fills_df = fills.fill_orders(fills.build_market_days(*inputs), [FUND])
    assert plan_of(fills_df).partition("Union")[0].count("Exchange") == 1
    ledger = book.build_ledger(*inputs).selectExpr(
        "date", "ticker", "net_position AS position", "profit"
    )
    assert_same_rows(fills_df.select(*ledger.columns), ledger)


def test_empty_positions_produce_no_fills(spark):
    assert fills.capacity(
        fills.fill_orders(
            fills.build_market_days(*make_fill_inputs(spark, {}, {}, [])), [FUND]
        )
    ).isEmpty()


@pytest.mark.parametrize("values", [(0, 0.1), (100, 0), (100, 1.5), (100, math.nan)])
def test_invalid_fund_parameters_raise(values):
    with pytest.raises(ValueError, match="A fund needs"):
        Fund(*values)
