import math
import re
from dataclasses import replace
from datetime import date

import pytest

from relval.operators import book
from relval.plans.screen import Screen
from tests.builders import (
    THREE_STOCK_CLOSES,
    frame,
    make_market,
    make_pairs,
    make_prices,
)
from tests.support import collect_sorted_rows

POSITIONS_SCHEMA = "date date, ticker string, pairs bigint, net_position double"
# Z-score of the larger value in a two-value sample.
HIGH = math.sqrt(0.5)


def day(day_of_month: int) -> date:
    return date(2021, 3, day_of_month)


def test_monthly_book_holds_previous_month_top_pairs_and_nets_legs(spark):
    december = date(2020, 12, 1)
    january = date(2021, 1, 1)
    february = date(2021, 2, 1)
    scores = [
        (december, *pair, score) for pair, score in (("AB", 4), ("AC", 4), ("BC", 4))
    ]
    scores += [(january, *pair, score) for pair, score in (("AB", 9), ("BC", 2))]
    schema = "startofmonth date, stock1 string, stock2 string, combo_score bigint"
    books = book.build_monthly_books(frame(spark, schema, scores), parts=2)
    assert collect_sorted_rows(books) == [
        (2021, "A", "B", {january: 2}),
        (2021, "A", "C", {january: 2}),
        (2021, "B", "C", {february: 1}),
    ]

    days = [
        date(2020, 12, 31),
        date(2021, 1, 28),
        date(2021, 1, 29),
        february,
        date(2021, 2, 2),
    ]
    closes = {"A": [10, 20, 10, 10, 10], "B": [10, 10, 10, 20], "C": [10, 10, None, 10]}
    series = Screen(
        make_market(
            spark,
            {ticker: dict(zip(days, values)) for ticker, values in closes.items()},
        ),
        [2021],
    ).series
    assert collect_sorted_rows(book.trading_dates(series)) == [
        (trading_date,) for trading_date in days[1:4]
    ]
    # When C has no close, only half of the book is invested. The lower value in the three-row window has z-score -sqrt(1/3).
    assert collect_sorted_rows(
        book.compute_net_positions(books, series, [2021], window=3)
    ) == [
        (days[1], "A", 2, pytest.approx(-HIGH)),
        (days[1], "B", 1, pytest.approx(HIGH / 2)),
        (days[1], "C", 1, pytest.approx(HIGH / 2)),
        (days[2], "A", 1, pytest.approx(3**-0.5 / 2)),
        (days[2], "B", 1, pytest.approx(-(3**-0.5) / 2)),
        (february, "B", 1, pytest.approx(-HIGH)),
        (february, "C", 1, pytest.approx(HIGH)),
    ]


def test_ledger_closes_positions_and_forward_fills_missing_closes(spark):
    position_rows = [
        (day(1), "A", 1, 2.0),
        (day(2), "A", 2, 3.0),
        (day(8), "A", 1, 1.0),
        (day(1), "B", 1, -2.0),
    ]
    calendar = frame(spark, "date date", [(day(n),) for n in (1, 2, 5, 6, 8)])
    closes = {
        "A": {day(1): 10, day(2): 11, day(4): 22, day(5): None, day(8): 1},
        "B": {day(1): 5, day(5): 50},
    }
    assert collect_sorted_rows(
        book.build_ledger(
            frame(spark, POSITIONS_SCHEMA, position_rows),
            calendar,
            make_prices(spark, closes),
        )
    ) == [
        (day(1), "A", 1, 2, 2, 0),
        (day(1), "B", 1, -2, -2, 0),
        (day(2), "A", 2, 3, 1, pytest.approx(0.2)),
        (day(2), "B", 0, 0, 2, 0),
        (day(5), "A", 0, 0, -3, pytest.approx(3)),
        (day(8), "A", 1, 1, 1, 0),
    ]


def test_performance_charges_monthly_half_spread_and_measures_drawdown_from_peak(spark):
    april = date(2021, 4, 1)
    ledger_rows = [(day(1), "A", 1, 2.0, 2.0, 0.0), (day(1), "B", 1, -2.0, -2.0, 0.0)]
    ledger_rows += [
        (day(2), "A", 1, 1.0, -1.0, 1.5),
        (day(2), "B", 0, 0.0, 2.0, -0.5),
        (april, "A", 0, 0.0, -1.0, -0.25),
    ]
    # In March, A's log close is 0.1 above and then 0.1 below its mid-range. B, and A in April, have fewer than two valid bars.
    bars = [
        ("A", bar_date, 2.0, 0.5, math.exp(log_close))
        for bar_date, log_close in ((day(1), 0.1), (day(2), -0.1), (april, 0.5))
    ]
    bars += [("B", day(1), 2.0, 0.5, 1.5), ("B", day(2), 0.5, 2.0, 1.5)]
    result = book.compute_book_performance(
        frame(spark, f"{POSITIONS_SCHEMA}, trade double, profit double", ledger_rows),
        frame(
            spark,
            "ticker string, date date, high double, low double, close double",
            bars,
        ),
    )
    assert collect_sorted_rows(result) == [
        (day(1), 2, 4, 4, 2, 0, *map(pytest.approx, (0.2, -0.2, -0.2, 0.2))),
        (day(2), 1, 1, 3, 2, 1, *map(pytest.approx, (0.1, 0.9, 0.7, 0))),
        (april, 0, 0, 1, 1, -0.25, *map(pytest.approx, (0, -0.25, 0.45, 0.25))),
    ]


@pytest.mark.parametrize("broadcasts", [True, False])
def test_historical_risk_uses_worst_recent_scenarios_and_breaks_ties_by_latest_date(
    spark, request, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("nothing_broadcastable")
    daily_positions = (("A", 1.0), ("B", -2.0), ("NEW", 1.0))
    positions = frame(
        spark,
        POSITIONS_SCHEMA,
        [(day(n), ticker, 1, size) for n in (3, 7) for ticker, size in daily_positions],
    )
    returns = [
        ("A", 1, -9.0),
        ("A", 2, -1.0),
        ("A", 3, -0.5),
        ("A", 3, -0.5),
        ("A", 4, None),
        ("A", 9, -9.0),
    ]
    returns += [("B", 2, 0.25), ("B", 4, 0.25), ("b", 5, 9.0)]
    returns = frame(
        spark,
        "ticker string, date date, daily_returns double",
        [(t, day(n), r) for t, n, r in returns],
    )
    # The book loses 1.5, 0.5, 0.5 and 0 on days 2 to 5. Of the two tied losses, B's is the more recent.
    assert collect_sorted_rows(
        book.compute_historical_risk(positions, returns, scenarios=4, tail=2)
    ) == [
        (day(7), "A", 1, 2, 0.5, 0.5, 1),
        (day(7), "B", -2, 2, 0.5, 0.5, 1),
        (day(7), "NEW", 1, 0, 0, 0.5, 1),
    ]


def test_net_position_partition_count_depends_only_on_held_pairs(spark, plan_of):
    series = replace(
        Screen(make_market(spark, THREE_STOCK_CLOSES), [2021]).series, rows=10_000
    )
    books = make_pairs(spark, THREE_STOCK_CLOSES).selectExpr(
        "*", "map(DATE '2021-01-01', 3) AS book_sizes"
    )
    plan = plan_of(book.compute_net_positions(books, series, [2021], window=3))
    assert re.findall(r"hashpartitioning\(stock1#\d+, stock2#\d+, (\d+)", plan) == [
        str(spark.sparkContext.defaultParallelism)
    ]


def test_monthly_books_sort_only_candidate_pairs(spark, monkeypatch):
    scores = [(date(2021, 1, 1), "A", f"B{i:03d}", i // 3 * 500) for i in range(191)]
    sorted_row_counts = []
    original_with_position = book.with_position

    def spy_with_position(df, *args):
        sorted_row_counts.append(df.count())
        return original_with_position(df, *args)

    monkeypatch.setattr(book, "with_position", spy_with_position)
    schema = "startofmonth date, stock1 string, stock2 string, combo_score bigint"
    books = book.build_monthly_books(frame(spark, schema, scores))
    assert collect_sorted_rows(books, "stock2") == [(f"B{i:03d}",) for i in range(20)]
    assert sorted_row_counts == [21]
