"""Incrementally update the dependence graph's covariance matrix from a stream of returns."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relval.execution import materialize_with_metrics
from relval.functions.pairs import PAIR
from relval.functions.values import finite_or_null
from relval.operators import covariance, returns
from relval.plans.defaults import GRAPH_YEAR
from relval.plans.settings import DEFAULT_GRAPH_SETTINGS, GraphSettings
from relval.sources.layout import TableSpec
from relval.sources.schemas import SOURCE_SCHEMAS
from relval.sources.store import Store
from relval.streaming.job import DEFAULT_NUM_BATCHES, StreamJob

# Rows with the same key are exact duplicates, so any of them can be treated as the latest.
RETURNS = TableSpec(
    "returns", SOURCE_SCHEMAS["stock_returns"], key=("ticker", "date"), newest_by="date"
)
SERIES = TableSpec(
    "standardized_series",
    "ticker string, days array<int>, values array<double>",
    key=("ticker",),
)
COVARIANCE = TableSpec("return_covariance", covariance.COVARIANCE_SCHEMA, key=PAIR)


class CovarianceStream(StreamJob):
    """Upserts the covariance of every pair that includes a ticker in the micro-batch.

    A new return changes its ticker's standard deviation, and therefore all of its covariance entries.
    Recomputing them with matrix products is cheaper than reading and updating running sums per pair.
    Other tickers' series are stored as standardized arrays, and pairs among them are not recomputed.
    """

    def __init__(
        self, store: Store, start: date, min_history: int = returns.MIN_HISTORY
    ):
        super().__init__(store, "return_covariance")
        self.start_date = start
        self.min_history = min_history
        self.returns = self.working_table(RETURNS)
        self.series = self.working_table(SERIES)
        self.covariance = store.table(COVARIANCE).create()

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(F.col("date") >= self.start_date).withColumn(
            "daily_returns", finite_or_null("daily_returns")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if not self.returns.upsert(batch.distinct()):
            return
        batch_tickers = materialize_with_metrics(
            batch.select("ticker").distinct(),
            first=F.min("ticker"),
            last=F.max("ticker"),
        )
        in_range_df = self.returns.read().filter(
            F.col("ticker").between(
                batch_tickers.metrics["first"], batch_tickers.metrics["last"]
            )
        )
        history_df = in_range_df.join(batch_tickers.hinted(), "ticker", "left_semi")
        updated_series = returns.build_standardized_series(
            returns.filter_min_history(history_df, self.min_history)
        )
        if not updated_series.rows:
            return
        unchanged_series = materialize_with_metrics(
            self.series.read().join(batch_tickers.hinted(), "ticker", "left_anti")
        )
        self.series.upsert(updated_series.frame)
        self.covariance.upsert(
            covariance.compute_incremental_covariance(updated_series, unchanged_series)
        )

    def result(self) -> DataFrame:
        return self.covariance.read()


def stream_return_covariance(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    year: int = GRAPH_YEAR,
    batches: int = DEFAULT_NUM_BATCHES,
    settings: GraphSettings = DEFAULT_GRAPH_SETTINGS,
) -> DataFrame:
    """Update pairwise covariance from streaming returns, including each ticker once it has enough history."""
    job = CovarianceStream(
        Store(spark, store_dir),
        date(year - settings.lookback_years, 1, 1),
        settings.min_history,
    )
    return job.catch_up(job.read(source_dir, "stock_returns", batches))
