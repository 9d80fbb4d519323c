"""Jobs that compute return covariances and the sparse dependence graph.

Jobs that take a ``year`` use the returns from three years before that year onward, unless
``settings`` overrides the lookback.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from relval.execution import materialize
from relval.functions.dates import in_years, year_of
from relval.operators import covariance, graphs, lasso, precision, returns
from relval.plans.defaults import GRAPH_YEAR
from relval.plans.graph import DependenceGraph
from relval.plans.settings import DEFAULT_GRAPH_SETTINGS, GraphSettings
from relval.sources.market import Market
from relval.sources.store import Store

# Minimum number of finite returns for a ticker to be included in a single-year fit.
MIN_RETURNS_PER_YEAR = 200
TICKER_ORDER_VIEW = "returns_matrix_tickers"


def _get_or_create_store(spark: SparkSession, store_dir: str | None) -> Store:
    return Store(spark, store_dir) if store_dir else Store(spark).create()


def standardized_returns(
    spark: SparkSession,
    source_dir: str,
    year: int = GRAPH_YEAR,
    settings: GraphSettings = DEFAULT_GRAPH_SETTINGS,
) -> DataFrame:
    """Return the returns and their z-scores for tickers with sufficient history."""
    graph = DependenceGraph.of(spark, source_dir, year, settings=settings)
    return returns.standardize_returns(graph.history.drop("fit"))


def pairwise_sectors(
    spark: SparkSession,
    source_dir: str,
    year: int = GRAPH_YEAR,
    settings: GraphSettings = DEFAULT_GRAPH_SETTINGS,
) -> DataFrame:
    """Return both legs' sector and industry for every pair of classified tickers with sufficient history."""
    graph = DependenceGraph.of(spark, source_dir, year, settings=settings)
    tickers = returns.get_tickers_with_min_history(
        graph.market.returns(*graph.periods[year]), settings.min_history
    )
    return covariance.build_pairwise_sectors(graph.market.sectors(), tickers)


def returns_matrix(
    spark: SparkSession,
    source_dir: str,
    year: int = GRAPH_YEAR,
    settings: GraphSettings = DEFAULT_GRAPH_SETTINGS,
) -> DataFrame:
    """Build a date-by-ticker returns matrix with the ticker order stored as column metadata.

    The order is the ``tickers`` entry in the metadata of ``ticker_returns``. It has the length of one matrix row
    and is persisted with the Parquet schema. It is also available as the temp view ``returns_matrix_tickers``.
    """
    history = materialize(
        DependenceGraph.of(spark, source_dir, year, settings=settings).history
    )
    ticker_order = returns.build_ticker_order(history)
    ticker_order.select("position", "ticker").createOrReplaceTempView(TICKER_ORDER_VIEW)
    tickers = ticker_order.toArrow().sort_by("position")["ticker"].to_pylist()
    return returns.returns_matrix(history, ticker_order).withMetadata(
        "ticker_returns", {"tickers": tickers}
    )


def pairwise_covariance(
    spark: SparkSession,
    source_dir: str,
    year: int = GRAPH_YEAR,
    settings: GraphSettings = DEFAULT_GRAPH_SETTINGS,
) -> DataFrame:
    """Compute the covariance of standardized returns for every ticker pair over their overlapping dates."""
    return DependenceGraph.of(spark, source_dir, year, settings=settings).covariance


def covariance_matrix(
    spark: SparkSession,
    source_dir: str,
    year: int = GRAPH_YEAR,
    settings: GraphSettings = DEFAULT_GRAPH_SETTINGS,
) -> DataFrame:
    """Build the symmetric covariance matrix, one row per ticker, with missing entries set to 0."""
    graph = DependenceGraph.of(spark, source_dir, year, settings=settings)
    return covariance.build_covariance_matrix(
        graph.covariance, returns.build_ticker_order(graph.tickers)
    )


def forbidden_edges(
    spark: SparkSession,
    source_dir: str,
    year: int = GRAPH_YEAR,
    settings: GraphSettings = DEFAULT_GRAPH_SETTINGS,
) -> DataFrame:
    """Return the pairs that cannot be edges in the dependence graph, with the exclusion reason."""
    graph = DependenceGraph.of(spark, source_dir, year, settings=settings)
    return covariance.find_forbidden_edges(graph.covariance, graph.market.sectors())


def neighborhood_lasso(
    spark: SparkSession,
    source_dir: str,
    year: int = GRAPH_YEAR,
    settings: GraphSettings = DEFAULT_GRAPH_SETTINGS,
) -> DataFrame:
    """Return the non-zero coefficients of each ticker's lasso regression on the other tickers."""
    fit = DependenceGraph.of(spark, source_dir, year, settings=settings).fit
    return fit.coefficients.select("response", "predictor", "coefficient")


def lasso_feature(
    spark: SparkSession,
    source_dir: str,
    year: int = GRAPH_YEAR,
    settings: GraphSettings = DEFAULT_GRAPH_SETTINGS,
) -> DataFrame:
    """Return every pair of tickers with sufficient history, flagged by whether the dependence graph approves it."""
    graph = DependenceGraph.of(spark, source_dir, year, settings=settings)
    return lasso.lasso_feature(graph.approved, graph.series.frame)


def lasso_summary(
    spark: SparkSession,
    source_dir: str,
    year: int = GRAPH_YEAR,
    settings: GraphSettings = DEFAULT_GRAPH_SETTINGS,
) -> DataFrame:
    """Count the tickers in the dependence graph and their approved and rejected pairs."""
    graph = DependenceGraph.of(spark, source_dir, year, settings=settings)
    return lasso.summarize_approvals(
        lasso.get_approved_pairs(graph.fit), graph.series.frame
    )


def calculate_lasso(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    year: int = GRAPH_YEAR,
    end_date: date | None = None,
    settings: GraphSettings = DEFAULT_GRAPH_SETTINGS,
) -> DataFrame:
    """Fit the dependence graph and store the year's approved pairs. If ``store_dir`` is given, the store must exist."""
    graph = DependenceGraph.of(
        spark, source_dir, year, end_date=end_date, settings=settings
    )
    return graph.save(_get_or_create_store(spark, store_dir))


def backfill_lasso(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    first_year: int = GRAPH_YEAR - 1,
    last_year: int = GRAPH_YEAR,
    settings: GraphSettings = DEFAULT_GRAPH_SETTINGS,
) -> DataFrame:
    """Backfill the approved pairs for a range of years, fitting each year only on returns from earlier years."""
    market = Market.from_folder(spark, source_dir)
    years = range(first_year, last_year + 1)
    graph = DependenceGraph(market, years, point_in_time=True, settings=settings)
    return graph.save(_get_or_create_store(spark, store_dir))


def lasso_penalty_path(
    spark: SparkSession,
    source_dir: str,
    year: int = GRAPH_YEAR,
    percents: Sequence[int] = (10, 20, 30, 40, 50),
    settings: GraphSettings = DEFAULT_GRAPH_SETTINGS,
) -> DataFrame:
    """Return the approved pairs at several penalties to show their sensitivity to the penalty."""
    graph = DependenceGraph.of(spark, source_dir, year, settings=settings)
    fit = lasso.fit_neighborhood_lasso(
        graph.series, graph.market.sectors(), [percent / 100 for percent in percents]
    )
    return fit.edges().selectExpr(
        "bigint(round(100 * penalty)) AS rho_percent", "stock1", "stock2", "coefficient"
    )


def lasso_edge_stability(
    spark: SparkSession,
    source_dir: str,
    year: int = GRAPH_YEAR,
    settings: GraphSettings = DEFAULT_GRAPH_SETTINGS,
) -> DataFrame:
    """Compute how often each pair is approved when the graph is fitted separately on each lookback year."""
    graph = DependenceGraph.of(spark, source_dir, year, settings=settings)
    lookback_returns = graph.history.filter(
        in_years("date", range(year - settings.lookback_years, year))
    )
    returns_by_year = lookback_returns.withColumn("fit", year_of("date"))
    series = returns.build_standardized_series(
        returns.filter_min_returns(returns_by_year, MIN_RETURNS_PER_YEAR, ["fit"]),
        ["fit"],
    )
    fit = lasso.fit_neighborhood_lasso(
        series, graph.market.sectors(), [settings.penalty]
    )
    return lasso.compute_edge_stability(fit, series.frame)


def lasso_clusters(
    spark: SparkSession,
    source_dir: str,
    year: int = GRAPH_YEAR,
    settings: GraphSettings = DEFAULT_GRAPH_SETTINGS,
) -> DataFrame:
    """Cluster stocks into connected components of approved pairs. Pair trades within a cluster share risk."""
    graph = DependenceGraph.of(spark, source_dir, year, settings=settings)
    return graphs.assign_clusters(graph.tickers, materialize(graph.fit.edges()))


def partial_correlations(
    spark: SparkSession,
    source_dir: str,
    year: int = GRAPH_YEAR,
    settings: GraphSettings = DEFAULT_GRAPH_SETTINGS,
) -> DataFrame:
    """Estimate sparse partial correlations within each industry using the exact graphical lasso."""
    graph = DependenceGraph.of(spark, source_dir, year, settings=settings)
    vectors = returns.to_unit_vectors(graph.series.frame)
    return precision.estimate_partial_correlations(
        vectors, graph.market.sectors(), settings.penalty
    )
