"""Build small test inputs from Python values. All tickers and prices are synthetic."""

from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from relval.execution import MaterializedFrame, materialize_with_metrics
from relval.operators.returns import build_standardized_series
from relval.sources.market import Market
from relval.sources.schemas import SOURCE_SCHEMAS
from tests.odd_market import make_timestamp

DATES = [
    date(2020, 12, 30),
    date(2020, 12, 31),
    *(date(2021, 1, day) for day in (4, 5, 6)),
]
DATES += [date(2021, 2, 1), date(2021, 2, 2)]
# Three stocks whose expected spreads, features and scores are calculated by hand in the tests.
THREE_STOCK_CLOSES = {
    "AAA": dict(zip(DATES, [10, 20, 10, 40, 20, 10, 20])),
    "BBB": dict.fromkeys(DATES, 10),
    "CCC": dict(zip(DATES[:3] + DATES[4:], [20, 10, 20, 10, 40, 20])),
}


def frame(spark: SparkSession, schema_ddl: str, rows) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def make_daily_series(values, start: date = date(2021, 1, 1)) -> dict[date, float]:
    return {start + timedelta(offset): value for offset, value in enumerate(values)}


def make_prices(spark: SparkSession, closes: dict[str, dict]) -> DataFrame:
    """Build liquid price bars from closing prices keyed by ticker and date."""
    rows = [
        (ticker, day, None, None, None, close, 50.0, 1e6, make_timestamp(day, 22))
        for ticker, closes_by_date in closes.items()
        for day, close in closes_by_date.items()
    ]
    return frame(spark, SOURCE_SCHEMAS["daily_prices"], rows)


def make_pairs(spark: SparkSession, tickers, year: int = 2021) -> DataFrame:
    rows = [(year, *pair) for pair in combinations(sorted(tickers), 2)]
    return frame(spark, "universeyear bigint, stock1 string, stock2 string", rows)


def make_market(spark: SparkSession, closes: dict[str, dict]) -> Market:
    """Build a market in which every given ticker is liquid and classified as a bank."""
    dates = sorted(
        {day for closes_by_date in closes.values() for day in closes_by_date}
    )
    snapshot_rows = [(ticker, day, 5000.0) for ticker in closes for day in dates]
    ticker_rows = [
        (ticker, "SEP", ticker, "Stock", False, "Money", "Banks") for ticker in closes
    ]
    return Market.from_frames(
        daily_prices=make_prices(spark, closes),
        daily_snapshot=frame(spark, SOURCE_SCHEMAS["daily_snapshot"], snapshot_rows),
        tickers=frame(spark, SOURCE_SCHEMAS["tickers"], ticker_rows),
    )


def write_market(market: Market, output_dir) -> str:
    """Write the tables of a ``make_market`` result to Parquet for use as a source directory."""
    for source in ("daily_prices", "daily_snapshot", "tickers"):
        market.raw(source).write.parquet(f"{output_dir}/{source}.parquet")
    return str(output_dir)


def make_returns(spark: SparkSession, wide_df: pd.DataFrame) -> DataFrame:
    """Unpivot returns with one column per ticker and one row per day to long format, converting NaN to null."""
    rows = [
        (ticker, day, None if np.isnan(value) else value)
        for ticker in wide_df
        for day, value in make_daily_series(wide_df[ticker]).items()
    ]
    return frame(spark, SOURCE_SCHEMAS["stock_returns"], rows)


def make_standardized_series(
    spark: SparkSession, wide_df: pd.DataFrame
) -> MaterializedFrame:
    return build_standardized_series(
        make_returns(spark, wide_df).selectExpr("*", "2022L AS fit"), ["fit"]
    )


def make_vectors(spark: SparkSession, df: pd.DataFrame) -> MaterializedFrame:
    """Build materialized vectors from a pandas DataFrame with one row per ticker."""
    return materialize_with_metrics(
        frame(
            spark, "ticker string, vector array<double>", zip(df.index, df.to_numpy())
        ).repartition(3)
    )


def generate_factor_returns(
    num_tickers: int, num_days: int, groups: int, strength: float = 1.0, seed: int = 0
) -> pd.DataFrame:
    """Generate returns from a factor model in which ticker ``n`` loads on factor ``n % groups``."""
    rng = np.random.default_rng(seed)
    factor_returns = rng.normal(size=(num_days, groups))[
        :, np.arange(num_tickers) % groups
    ] * rng.uniform(0.5, 1.5, num_tickers)
    values = (
        strength * factor_returns + rng.normal(size=(num_days, num_tickers))
    ) / 100
    return pd.DataFrame(values, columns=[f"T{i:04d}" for i in range(num_tickers)])
