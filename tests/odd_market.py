"""A small market dataset covering edge cases. All tickers, prices and log entries are synthetic."""

import math
import random
from datetime import UTC, date, datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from relval.sources.schemas import SOURCE_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}
# Case, whitespace and punctuation are significant. The last two tickers sort in opposite orders in UTF-8 and UTF-16.
TICKER_CLASSIFICATIONS = {
    "AB": ("Money", "Banks"),
    "AB ": ("Money", "Banks"),
    "ab": ("Fuel", "Banks"),
    "A.B`": ("Money", ""),
    "FLAT": ("Money", "Banks"),
    "GAPS": ("Money", ""),
    "NONE": (None, None),
    "Ａ": ("Money", "Banks"),
    "\U0001d400": ("Money", None),
}
INVALID_NUMBERS = (None, math.nan, math.inf, -math.inf, 0.0, -1.0)
DAYS = [
    day
    for day in (date(2018, 12, 3) + timedelta(n) for n in range(1140))
    if day.weekday() < 5
]


def to_arrow_table(source: str, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(
        (name, ARROW_TYPES[dtype])
        for name, dtype in map(str.split, SOURCE_SCHEMAS[source].split(","))
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(tables: dict[str, pa.Table], output_dir: Path) -> str:
    for source, table in tables.items():
        pq.write_table(table, output_dir / f"{source}.parquet")
    return str(output_dir)


def make_timestamp(day: date, hours: float = 0) -> datetime:
    return datetime(day.year, day.month, day.day, tzinfo=UTC) + timedelta(hours=hours)


@cache
def odd_tables() -> dict[str, pa.Table]:
    """Generate all source tables with shuffled rows, duplicates, corrections, gaps and invalid numbers."""
    rng = random.Random(7)
    rows_by_source = (
        _generate_daily_rows(rng)
        | _generate_master_rows(rng)
        | {"load_history": _generate_audit_rows(rng)}
    )
    for rows in rows_by_source.values():
        rows += rng.sample(rows, 1 + len(rows) // 20)
        rng.shuffle(rows)
    rows_by_source["price_file_lines"] = _generate_file_lines(rng)
    rows_by_source["watched_pairs"] = _generate_watchlist_rows(rng)
    return {
        source: to_arrow_table(source, rows) for source, rows in rows_by_source.items()
    }


def _generate_daily_rows(rng: random.Random) -> dict[str, list[tuple]]:
    def maybe_corrupt(value: float) -> float | None:
        return rng.choice(INVALID_NUMBERS) if rng.random() < 0.02 else value

    prices, snapshot, returns = [], [], []
    market_returns = [rng.gauss(0, 0.015) for _ in DAYS]
    for ticker in [*TICKER_CLASSIFICATIONS, "SMALL", "UNLISTED"]:
        close = 100.0
        for day, market_return in zip(DAYS, market_returns):
            daily_return = (
                0.0 if ticker == "FLAT" else market_return + rng.gauss(0, 0.01)
            )
            close *= 1 + daily_return
            market_cap = 10.0 if ticker == "SMALL" else 500 * close
            snapshot.append(
                (
                    ticker,
                    day,
                    market_cap if day.day < 4 else maybe_corrupt(market_cap),
                    maybe_corrupt(2.0),
                    maybe_corrupt(close),
                    maybe_corrupt(3.0),
                )
            )
            if rng.random() < 0.02 or (ticker == "GAPS" and day.month in (5, 6, 12)):
                continue
            reported_return = (
                daily_return
                if ticker == "FLAT" or rng.random() < 0.98
                else rng.choice(INVALID_NUMBERS[:4])
            )
            returns.append((ticker, day, reported_return))
            for delay_hours in [
                22,
                *rng.sample(range(46, 9000), rng.choice([0] * 20 + [1, 3])),
            ]:
                values = (
                    close,
                    close,
                    close,
                    close * (1 + delay_hours / 1e6),
                    close * (1 + day.year % 2),
                    1e6,
                )
                prices.append(
                    (
                        ticker,
                        day,
                        *map(maybe_corrupt, values),
                        make_timestamp(day, delay_hours),
                    )
                )
    return {
        "daily_prices": prices,
        "daily_snapshot": snapshot,
        "stock_returns": returns,
    }


def _generate_master_rows(rng: random.Random) -> dict[str, list[tuple]]:
    def make_attributes(sector: str | None, industry: str | None) -> tuple:
        return (
            "Name",
            "Stock",
            rng.choice([None, False, False, True]),
            sector,
            industry,
            "USD",
            None,
        )

    changes = []
    for change_id in range(300):
        changed_at = make_timestamp(
            date(2020 + rng.randrange(2), rng.randint(1, 12), 1), rng.choice([0, -1, 1])
        )
        op = rng.choice(["upsert", "upsert", "upsert", "Delete", "delete"])
        values = (
            (None,) * 7
            if op == "delete"
            else make_attributes(*rng.choice([("Money", "Banks"), (None, None)]))
        )
        changes.append(
            (
                change_id,
                changed_at,
                op,
                rng.choice([*TICKER_CLASSIFICATIONS, "AB", "AB", "NEW"]),
                *values,
            )
        )
    sectors = TICKER_CLASSIFICATIONS | {"ab": (" FUEL", "banks "), "NEW": ("", "")}
    return {
        "tickers": [
            (ticker, code, *make_attributes(*classification))
            for ticker, classification in TICKER_CLASSIFICATIONS.items()
            for code in ("SEP", "sep")
        ],
        "sectors": [
            (ticker, *classification) for ticker, classification in sectors.items()
        ],
        "ticker_changes": changes,
    }


def _generate_audit_rows(rng: random.Random) -> list[tuple]:
    stages = [
        "features",
        "liquid_universe",
        "pairs_universe",
        "spreads",
        "lsr_feature",
        "ed_feature",
        "yearly_scores",
    ]
    entries = []
    for load_id in range(40):
        year = rng.choice([None, 2019, 2020, 2021, 2021, 10**10 + load_id])
        for step, stage in enumerate(stages):
            started_at = make_timestamp(
                date(2021, 9, 1), load_id / 8 + rng.choice([step] * 9 + [0]) / 100
            )
            run_fields = (f"run-{load_id}-0" if step else None, f"load_{stage}", year)
            row_count = rng.choice([2**40] * 9 + [0]) * (1 if step else 6)
            for logged_at, logged_count in (
                (started_at, None),
                (started_at + timedelta(seconds=1.5), row_count),
            ):
                if rng.random() < 0.93:
                    entries.append(
                        (f"run-{load_id}-{step}", logged_at, *run_fields, logged_count)
                    )
    return entries


def _generate_file_lines(rng: random.Random) -> list[tuple]:
    # Synthetic values used to deliberately corrupt fields.
    corrupt_values = [
        "",
        " ",
        "NaN",
        "1e999",
        "-1",
        "1d",
        "0x10",
        "1\n",
        "\t1",
        "+.5e1",
        "5.",
        "1,2",
        "2021-02-29",
        "ticker",
    ]
    lines = []
    for line_id in range(600):
        ticker = rng.choice(list(TICKER_CLASSIFICATIONS))
        day = DAYS[-1] + timedelta(rng.randint(-9, 9))
        fields = [ticker, str(day), "2", "3", "1", "2", "2", "9\r"]
        if rng.random() < 0.5:
            fields[rng.randrange(8)] = rng.choice(corrupt_values)
        text = rng.choice([",".join(fields)] * 20 + [None, " \r", ","])
        lines.append(
            (
                line_id,
                f"file {line_id % 7}.csv",
                make_timestamp(DAYS[-1], 22 - 24 * (line_id % 7)),
                text,
            )
        )
    return lines


def _generate_watchlist_rows(rng: random.Random) -> list[tuple]:
    """Generate price rows for the watched pairs.

    Includes a pair that stops mean-reverting in March 2021 (listed in both ticker orders),
    a pair with constant prices, and pairs with only one date.
    """
    rows = [
        ("ONE", "DAY", date(2021, 6, 1), 1.0, 2.0),
        ("TOO", "OLD", date(2020, 6, 1), 1.0, 2.0),
    ]
    spread = 0.0
    for day in DAYS:
        spread = spread * (0.6 if day < date(2021, 3, 1) else 1) + rng.gauss(0, 0.01)
        close = rng.choice(INVALID_NUMBERS) if rng.random() < 0.02 else math.exp(spread)
        rows += [
            ("X", "Y", day, close, 1.0),
            ("Y", "X", day, 1.0, close),
            ("ICE", "Y", day, 2.0, 1.0),
        ]
    return rng.sample(rows, len(rows)) + rng.sample(rows, 50)
