"""Order fill simulation for a book under capital and daily liquidity constraints.

An order is filled up to a fraction of the day's traded value. The remainder carries over while the position drifts
with the price, so each day depends on the previous one. Tickers are independent, and the calendar bounds
the number of rows per ticker. Amounts are in units of the fund's capital, like the book's positions.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relval.execution import materialize, materialize_with_metrics, union_all
from relval.functions.dates import year_of
from relval.functions.values import positive_or_null
from relval.operators.book import filter_to_held_tickers

CAPITAL_LEVELS = (10**6, 10**7, 10**8, 10**9)
FUND_KEY = ("capital", "participation")
# An order within this tolerance of the fill limit is fully filled, so rounding leaves no residual position.
POSITION_TOLERANCE = 1e-12
FILL_SCHEMA = (
    "capital bigint, participation double, date date, ticker string, target double, fill double, position double,"
    " profit double, target_profit double"
)


@dataclass(frozen=True)
class Fund:
    """A fund's capital per unit of position and its maximum participation rate in a ticker's daily volume."""

    capital: int = 10**8
    participation: float = 0.05

    def __post_init__(self):
        if not (self.capital >= 1 and 0 < self.participation <= 1):
            raise ValueError(
                f"A fund needs a positive capital and a participation above 0 and up to 1, unlike {self}"
            )


DEFAULT_FUND = Fund()


def build_market_days(
    positions: DataFrame, calendar: DataFrame, prices: DataFrame
) -> DataFrame:
    """Build a row per ticker and calendar date from its first position onward, since unwinding can take indefinitely long.

    ``target`` is the net position, or null if there is none. ``growth`` is the ratio of the price to the previous date's,
    using forward-filled closes. ``traded_value`` is 0 unless both volume and unadjusted close are positive.
    """
    materialized_positions = materialize(positions)
    trading_dates = materialize_with_metrics(calendar, last=F.max("date"))
    date_range = F.sequence(
        F.min("date"), F.lit(trading_dates.metrics["last"]).cast("date")
    )
    date_spine = (
        materialized_positions.groupBy("ticker")
        .agg(F.explode(date_range).alias("date"))
        .join(trading_dates.hinted(), "date", "left_semi")
    )
    traded_value = (
        positive_or_null("volume") * positive_or_null("unadjusted_close")
    ).alias("traded_value")
    sources = (
        date_spine.withColumn("is_trading", F.lit(True)),
        materialized_positions.selectExpr("ticker", "date", "net_position AS target"),
        filter_to_held_tickers(prices, materialized_positions).select(
            "ticker", "date", "close", traded_value
        ),
    )
    history_window = Window.partitionBy("ticker").orderBy("date")
    return (
        union_all(sources)
        .repartition("ticker")
        .groupBy("ticker", "date")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("is_trading", "target", "close", "traded_value")
            )
        )
        .withColumn("price", F.last("close", ignorenulls=True).over(history_window))
        .where("is_trading")
        .withColumn("growth", F.col("price") / F.lag("price").over(history_window))
        .fillna({"growth": 1.0, "traded_value": 0.0})
        .select("ticker", "date", "target", "growth", "traded_value")
    )


def _simulate_ticker_fills(ticker_days: pd.DataFrame, fund: Fund) -> Iterator[tuple]:
    """Yield the ``fill_orders`` rows for one ticker. ``ticker_days`` must be sorted by date."""
    position = 0.0
    previous_target = 0.0
    had_target = False
    for day in ticker_days.itertuples():
        has_target = not math.isnan(day.target)
        if not (has_target or had_target or position):
            continue
        target = day.target if has_target else 0.0
        drifted_position = position * day.growth
        max_fill = fund.participation * day.traded_value / fund.capital
        new_position = (
            target
            if abs(target - drifted_position) <= max_fill + POSITION_TOLERANCE
            else drifted_position + math.copysign(max_fill, target - drifted_position)
        )
        profits = position * (day.growth - 1), previous_target * (day.growth - 1)
        yield day.date, day.ticker, target, new_position - drifted_position, new_position, *profits
        position = new_position
        previous_target = target
        had_target = has_target


def fill_orders(market_days: DataFrame, funds: Sequence[Fund]) -> DataFrame:
    """Simulate each fund's ``fill`` and resulting ``position`` for each ``target`` from ``build_market_days``.

    A ticker has a row while it has a target, on the following date, and until its position is closed. ``profit``
    is the P&L on the previous date's position, and ``target_profit`` is the P&L had that date's target been reached.
    """
    funds_by_key = {astuple(fund): fund for fund in funds}

    def simulate_funds(ticker_days: pd.DataFrame) -> pd.DataFrame:
        sorted_days = ticker_days.sort_values("date")
        return pd.DataFrame(
            [
                key + row
                for key, fund in funds_by_key.items()
                for row in _simulate_ticker_fills(sorted_days, fund)
            ]
        )

    return market_days.groupBy("ticker").applyInPandas(simulate_funds, FILL_SCHEMA)


def capacity(fills: DataFrame) -> DataFrame:
    """Aggregate fills per fund and year: off-target (``limited``) ticker-days, total unfilled amount and profit shortfall."""
    return (
        fills.groupBy(year_of("date").alias("year"), *FUND_KEY)
        .agg(
            F.count("*").alias("ticker_days"),
            F.expr("count_if(position != target) AS limited"),
            F.expr("sum(abs(fill)) AS turnover"),
            F.expr("sum(abs(target - position)) AS unfilled"),
            F.sum("profit").alias("profit"),
            F.sum("target_profit").alias("target_profit"),
        )
        .withColumn("shortfall", F.col("target_profit") - F.col("profit"))
    )
