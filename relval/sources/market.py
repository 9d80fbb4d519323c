"""Access layer for external data: every job reads its sources through a ``Market``."""

from collections.abc import Callable
from datetime import date, datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relval.functions.values import finite_or_null
from relval.operators.prices import get_current_prices
from relval.operators.universe import start_of_year
from relval.sources.schemas import conform_to_schema, require_columns

# The ticker master covers several data sets; this code identifies the rows for stock prices.
STOCK_PRICE_DATA_SET = "SEP"


def source_path(source_dir: str, source: str) -> str:
    return f"{source_dir}/{source}.parquet"


class Market:
    """The source tables, validated against their declared schemas, and the views derived from them."""

    def __init__(self, read_source: Callable[[str], DataFrame]):
        self._read = cache(read_source)
        self._prices = cache(lambda: get_current_prices(self.raw("daily_prices")))

    @classmethod
    def from_folder(cls, spark: SparkSession, source_dir: str) -> "Market":
        """Read sources from ``<source_dir>/<name>.parquet``, each a single file or a directory."""

        def read_source(source: str) -> DataFrame:
            path = source_path(source_dir, source)
            schema = require_columns(source, spark.read.parquet(path))
            return spark.read.schema(schema).parquet(path).select(*schema.names)

        return cls(read_source)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> "Market":
        """Read sources from the tables or views of a catalog database."""
        return cls(
            lambda source: conform_to_schema(
                source, spark.table(f"{database}.{source}")
            )
        )

    @classmethod
    def from_frames(cls, **source_dfs: DataFrame) -> "Market":
        """Read sources from DataFrames keyed by source name."""
        return cls(lambda source: conform_to_schema(source, source_dfs[source]))

    def raw(self, source: str) -> DataFrame:
        """Return a raw source, including duplicates, superseded versions and invalid values."""
        return self._read(source)

    def with_deliveries(self, deliveries_df: DataFrame) -> "Market":
        """Return a copy of this market with its raw price deliveries replaced."""
        return Market(
            lambda source: (
                deliveries_df if source == "daily_prices" else self.raw(source)
            )
        )

    def with_master(self, tickers_df: DataFrame) -> "Market":
        """Return a copy of this market with ``tickers_df`` (one row per ticker) as its ticker master."""
        master_df = tickers_df.withColumn("source_table", F.lit(STOCK_PRICE_DATA_SET))
        return Market(
            lambda source: master_df if source == "tickers" else self.raw(source)
        )

    def received_before(self, cutoff: datetime) -> "Market":
        """Return a copy of this market with only the price deliveries received before ``cutoff``."""
        return self.with_deliveries(
            self.raw("daily_prices").filter(F.col("received_at") < cutoff)
        )

    def prices(self) -> DataFrame:
        """Return the current price bar for each ticker and date."""
        return self._prices()

    def snapshot(self) -> DataFrame:
        """Return daily market cap and valuation. May contain duplicates, which operators drop after filtering."""
        return self.raw("daily_snapshot")

    def returns(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """Read daily returns in [``start``, ``end``], with non-finite values set to null. May contain duplicates."""
        returns_df = self.raw("stock_returns")
        if start:
            returns_df = returns_df.filter(F.col("date") >= start)
        if end:
            returns_df = returns_df.filter(F.col("date") <= end)
        return returns_df.withColumn("daily_returns", finite_or_null("daily_returns"))

    def tickers(self) -> DataFrame:
        """Return the ticker master: one record per ticker in the stock price data set."""
        tickers_df = self.raw("tickers").filter(
            F.col("source_table") == STOCK_PRICE_DATA_SET
        )
        return tickers_df.drop("source_table").distinct()

    def sectors(self) -> DataFrame:
        """Return the sector classification supplied with the returns data, one row per ticker."""
        return self.raw("sectors").distinct()

    def register_views(self) -> dict[str, DataFrame]:
        """Register the yearly load's inputs as temporary views, and return them keyed by view name."""
        views = {
            "v_load_dailyprices": self.prices(),
            "v_load_dailysnapshot": self.snapshot().distinct(),
            "v_start_of_year": start_of_year(self.snapshot()),
            "v_load_tickers": self.tickers(),
        }
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return views
