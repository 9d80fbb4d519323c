"""Tests for reconciling sources that span many Spark tasks. All tickers, prices and returns are synthetic."""

from relval.operators.quality import reconcile_returns
from relval.sources.schemas import SOURCE_SCHEMAS
from tests.builders import frame, make_prices
from tests.support import collect_sorted_rows
from tests.test_latest import DAYS, TICKERS


def test_reported_returns_are_deduplicated_without_map_side_aggregation(
    spark, plan_of, small_tasks
):
    prices = make_prices(
        spark, {ticker: dict(zip(DAYS, [1.0, 2.0])) for ticker in TICKERS}
    )
    reported = [(ticker, DAYS[1], 1.0) for ticker in TICKERS[2:]] + [
        ("T1", DAYS[1], 0.5),
        ("T1", DAYS[2], 0.25),
    ]
    issues = reconcile_returns(
        prices, frame(spark, SOURCE_SCHEMAS["stock_returns"], reported * 2)
    )
    _, exchange_node, map_side_plan = (
        plan_of(issues).split("Scan")[1].rpartition("Exchange")
    )
    assert exchange_node and "Aggregate" not in map_side_plan
    assert collect_sorted_rows(issues) == [
        ("T0", DAYS[1], 1.0, None, "no_reported_return"),
        ("T1", DAYS[1], 1.0, 0.5, "differs"),
        ("T1", DAYS[2], None, 0.25, "no_price_return"),
    ]
