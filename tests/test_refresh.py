"""Tests for refreshing a three-year store. All tickers, prices, file lines and changes are synthetic."""

import shutil
from datetime import date, timedelta
from pathlib import Path

import pytest
from relval.operators import lineage
from relval.sources.schemas import RUN_ENTRY_SCHEMA
from relval.sources.store import FEATURE_TABLES
from relval.sources.table import Table
from tests.builders import frame
from tests.odd_market import make_timestamp, to_arrow_table, write_tables

YEARS = (2019, 2020, 2021)
# With one bar every Monday, the rolling window spans twenty weeks.
DAYS = sorted(
    {date(2018, 12, 3) + timedelta(weeks=n) for n in range(161)}
    | {date(year, 12, 31) for year in YEARS}
)
JANUARY = date(2020, 1, 6)
OCTOBER = date(2020, 10, 5)
DECEMBER = date(2020, 12, 7)
SPREAD_CHANGE_TABLES = {"spreads", "lsr_feature", "ed_feature", "yearly_scores"}
PAIR_REMOVAL_TABLES = {"pairs_universe", "lsr_feature", "ed_feature", "yearly_scores"}
FLAG_CHANGE_TABLES = {"pairs_universe", "yearly_scores"}
LSR_CHANGE_TABLES = {"lsr_feature", "yearly_scores"}
ALL_FEATURE_TABLES = {table.name for table in FEATURE_TABLES}


def make_bar(ticker: str, day: date, **overrides: float) -> dict:
    """Build a price bar. THIN just misses the volume threshold in 2020; CHEAP is always just above the minimum price."""
    close = 10 + (day.toordinal() ** 2 * sum(ticker.encode())) % 101 / 10
    price = 5.01 if ticker == "CHEAP" else 50.0
    volume = 3e5 if (ticker, day.year) == ("THIN", 2020) else 1e6
    defaults = {
        "open": None,
        "high": None,
        "low": None,
        "close": close,
        "unadjusted_close": price,
        "volume": volume,
    }
    return {"ticker": ticker, "date": day} | defaults | overrides


def make_ticker_change(op: str, *tickers: str, industry: str | None = None) -> dict:
    """Build change records for the given tickers. An upsert always sets a new name."""
    record = ("Renamed", None, None, None, industry) if op == "upsert" else ()
    return {
        "changes": [
            (n, make_timestamp(date(2022, 2, 1)), op, ticker, *record)
            for n, ticker in enumerate(tickers)
        ]
    }


# Each case holds an incoming bar or ticker change and the tables it must rewrite, by year.
UPDATE_CASES = {
    "a bar sent again": (make_bar("A", JANUARY), {}),
    "a small stock": (make_bar("SMALL", DECEMBER, close=1.0, volume=9e9), {}),
    "a volume within the floors": (
        make_bar("A", JANUARY, volume=2e6),
        {2020: {"liquid_universe"}},
    ),
    "a close early in the year": (
        make_bar("A", JANUARY, close=1.0),
        {2020: SPREAD_CHANGE_TABLES},
    ),
    "a close in the year's last window": (
        make_bar("A", OCTOBER, close=1.0),
        {2020: SPREAD_CHANGE_TABLES, 2021: LSR_CHANGE_TABLES},
    ),
    "a close in the next lead-in": (
        make_bar("A", DECEMBER, close=1.0),
        {2020: SPREAD_CHANGE_TABLES, 2021: SPREAD_CHANGE_TABLES},
    ),
    "a stock turning liquid": (
        make_bar("THIN", JANUARY, volume=4e5),
        {2020: ALL_FEATURE_TABLES, 2021: LSR_CHANGE_TABLES},
    ),
    "a stock turning illiquid": (
        make_bar("CHEAP", DAYS[-1], unadjusted_close=1.0),
        {2021: ALL_FEATURE_TABLES},
    ),
    "a record with a new name": (make_ticker_change("upsert", "A"), {}),
    "a record of a small stock deleted": (make_ticker_change("delete", "SMALL"), {}),
    "a record deleted that two years pair": (
        make_ticker_change("delete", "THIN"),
        {2019: PAIR_REMOVAL_TABLES, 2021: PAIR_REMOVAL_TABLES},
    ),
}


def write_sources(folder: Path, *updates: dict) -> str:
    market_caps = {"A": 5e3, "B": 5e3, "THIN": 5e3, "CHEAP": 5e3, "SMALL": 5.0}
    bars = [update for update in updates if "changes" not in update]
    lines = [
        ",".join("" if value is None else str(value) for value in bar.values())
        for bar in bars
    ]
    rows_by_source = {
        "daily_prices": [
            (*make_bar(ticker, day).values(), make_timestamp(day, 22))
            for ticker in market_caps
            for day in DAYS
        ],
        "daily_snapshot": [
            (ticker, day, cap) for ticker, cap in market_caps.items() for day in DAYS
        ],
        "tickers": [(ticker, "SEP") for ticker in market_caps],
        "ticker_changes": [
            row for update in updates for row in update.get("changes", [])
        ],
        "price_file_lines": [
            (n, "new.csv", make_timestamp(date(2022, 2, 1)), line)
            for n, line in enumerate([*lines, "A,broken"])
        ],
    }
    return write_tables(
        {
            source: to_arrow_table(source, rows)
            for source, rows in rows_by_source.items()
        },
        folder,
    )


def test_stage_run_during_merge_is_stale_from_merge_start(spark):
    def make_run_entries(process_name: str, year: int | None, *hours_and_counts):
        rows = [
            (
                process_name,
                make_timestamp(JANUARY, hours),
                None,
                process_name,
                year,
                count,
            )
            for hours, count in hours_and_counts
        ]
        return frame(spark, RUN_ENTRY_SCHEMA, rows)

    merges = make_run_entries("merge_prices", None, (1, None), (3, 5))
    stages = make_run_entries("refresh_spreads", 2020, (2, 7)).unionByName(
        make_run_entries("refresh_spreads", 2021, (4, 7))
    )
    stage_times = (
        lineage.get_stage_times(lineage.get_stage_runs(stages), merges)
        .orderBy("year_processed")
        .toArrow()
    )
    assert stage_times["missed_from"].to_pylist() == [
        make_timestamp(JANUARY, 1),
        make_timestamp(JANUARY, 4),
    ]
