from datetime import date
from itertools import combinations

from relval.execution import materialize_with_metrics
from relval.operators.tiles import generate_tiled_pairs
from relval.operators.universe import liquid_universe, pairs_universe
from tests.builders import frame
from tests.support import collect_sorted_rows

FIRST, SECOND = date(2021, 1, 4), date(2021, 1, 5)


def test_liquid_universe_uses_exclusive_thresholds_and_first_date_market_cap(spark):
    stocks = [
        ("liquid", FIRST, 1001.0, 5.01, 300_001.0),
        ("small", FIRST, 1000.0, 9.0, 1e6),
        ("cheap", FIRST, 2000.0, 5.0, 1e6),
        ("thin", FIRST, 2000.0, 9.0, 300_000.0),
        ("no volume", FIRST, 2000.0, 9.0, None),
        ("endless", FIRST, float("inf"), 9.0, 1e6),
        ("late", SECOND, 2000.0, 9.0, 1e6),
    ]
    stocks_df = frame(
        spark,
        "ticker string, date date, marketcap double, unadjusted_close double, volume double",
        stocks,
    )
    liquid_df = liquid_universe(
        stocks_df.drop("marketcap"), stocks_df.union(stocks_df), [2021]
    )
    assert collect_sorted_rows(liquid_df) == [(2021, "liquid", 1001.0, 5.01, 300_001.0)]


def test_pairs_universe_treats_null_flags_as_false_and_excludes_unknown_tickers(spark):
    records = [
        ("A", None, "Banks", None),
        ("B", None, "Banks", False),
        ("C", "Money", "banks", True),
    ]
    tickers_df = frame(
        spark,
        "ticker string, sector string, industry string, isdelisted boolean",
        records,
    )
    liquid_df = frame(
        spark,
        "universeyear bigint, ticker string",
        [(2021, ticker) for ticker in "ABCD"] + [(2020, "A")],
    )
    assert collect_sorted_rows(pairs_universe(liquid_df, tickers_df)) == [
        (2021, "A", "B", 0, 1, 0),
        (2021, "A", "C", 0, 0, 1),
        (2021, "B", "C", 0, 0, 1),
    ]


def test_tiling_generates_each_pair_once_per_group_in_byte_order(spark):
    groups = {
        "large": [f"T{i}" for i in range(30)] + ["t1", "T1 ", "Ａ", "\U0001d400"],
        "lone": ["X"],
    }
    rows = [(name, ticker) for name, tickers in groups.items() for ticker in tickers]
    members_df = frame(spark, "name string, ticker string", rows)
    pairs_df = generate_tiled_pairs(
        materialize_with_metrics(members_df), ["name"], block_size=4
    )
    assert collect_sorted_rows(pairs_df) == [
        ("large", *pair)
        for pair in combinations(sorted(groups["large"], key=str.encode), 2)
    ]
