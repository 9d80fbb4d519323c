"""Tests for deduplicating bars to their latest version across many partitions. All tickers and prices are synthetic."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from relval.operators.latest import get_latest_by_key
from relval.operators.prices import BAR_KEY, get_current_prices
from relval.sources.schemas import SOURCE_SCHEMAS
from tests.builders import frame
from tests.odd_market import make_timestamp
from tests.support import assert_same_rows

DAYS = [date(2021, 3, 1) + timedelta(offset) for offset in range(3)]
TICKERS = [f"T{i}" for i in range(100)]


def make_price_versions(spark, versions):
    rows = [
        (
            ticker,
            day,
            None,
            None,
            None,
            hour % 3 or None,
            None,
            9.0,
            make_timestamp(day, hour),
        )
        for ticker, day, hour in versions
    ]
    return frame(spark, SOURCE_SCHEMAS["daily_prices"], rows)


def test_deduplication_uses_bounded_partitions_without_map_side_aggregation(
    spark, plan_of, small_tasks
):
    versions_df = make_price_versions(
        spark,
        [
            (ticker, day, hours)
            for ticker in TICKERS
            for day in DAYS
            for hours in (1, 2)
        ],
    )
    bars = get_current_prices(versions_df)
    assert (
        plan_of(bars).count("Exchange") == 1
        and "Aggregate" not in plan_of(bars).partition("Exchange")[2]
    )
    assert bars.rdd.getNumPartitions() >= 600 / small_tasks
    assert_same_rows(bars, versions_df.filter("close = 2"))


def test_skewed_keys_are_aggregated_before_shuffle_without_dropping_other_bars(
    spark, plan_of, small_tasks
):
    versions = [(ticker, day, 1) for ticker in TICKERS for day in DAYS] * 2
    versions += [
        (ticker, DAYS[0], hours) for ticker in ("FLOOD", None) for hours in range(100)
    ]
    versions_df = make_price_versions(spark, versions)
    bars = get_current_prices(versions_df)
    assert "partial_max_by" in plan_of(bars).partition("Union")[2]
    assert_same_rows(bars, get_latest_by_key(versions_df, BAR_KEY, "received_at"))
    assert (
        bars.filter(F.col("received_at") == make_timestamp(DAYS[0], 99))
        .filter("close IS NULL")
        .count()
        == 2
    )
