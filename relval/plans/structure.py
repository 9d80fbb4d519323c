"""Market structure jobs: common factors, clustering and similarity search."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from relval.execution import materialize_with_metrics
from relval.functions.dates import in_years
from relval.operators import exposures, graphs, grouping, neighbours, returns
from relval.plans.defaults import GRAPH_YEAR, SCREEN_YEAR
from relval.plans.dependence import MIN_RETURNS_PER_YEAR
from relval.plans.graph import DependenceGraph
from relval.plans.settings import DEFAULT_GRAPH_SETTINGS, GraphSettings
from relval.sources.market import Market


def industry_residual_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each stock's daily return relative to a basket of the other stocks in its industry."""
    market = Market.from_folder(spark, source_dir)
    return exposures.compute_industry_residual_returns(
        market.returns(), market.sectors()
    )


def market_betas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each stock's yearly market beta, used to assess a pair's net market exposure."""
    market = Market.from_folder(spark, source_dir)
    return exposures.estimate_market_betas(market.returns(), market.snapshot())


def return_factors(
    spark: SparkSession,
    source_dir: str,
    year: int = GRAPH_YEAR,
    count: int = exposures.NUM_FACTORS,
    settings: GraphSettings = DEFAULT_GRAPH_SETTINGS,
) -> DataFrame:
    """Compute the leading common return factors and each stock's factor loadings."""
    return exposures.compute_return_factors(
        DependenceGraph.of(spark, source_dir, year, settings=settings).vectors, count
    )


def return_clusters(
    spark: SparkSession,
    source_dir: str,
    year: int = GRAPH_YEAR,
    settings: GraphSettings = DEFAULT_GRAPH_SETTINGS,
) -> DataFrame:
    """Cluster stocks by return similarity, as an alternative to the source industry classification."""
    return grouping.cluster_returns(
        DependenceGraph.of(spark, source_dir, year, settings=settings).vectors
    )


def infer_industry(
    spark: SparkSession,
    source_dir: str,
    year: int = GRAPH_YEAR,
    settings: GraphSettings = DEFAULT_GRAPH_SETTINGS,
) -> DataFrame:
    """Infer each stock's sector and industry from its returns, to label unclassified and misclassified stocks."""
    graph = DependenceGraph.of(spark, source_dir, year, settings=settings)
    return grouping.infer_industry(graph.series.frame, graph.market.sectors())


def covariance_spanning_tree(
    spark: SparkSession,
    source_dir: str,
    year: int = GRAPH_YEAR,
    settings: GraphSettings = DEFAULT_GRAPH_SETTINGS,
) -> DataFrame:
    """Find the covariance matrix's maximum spanning forest, which shows market structure without sector labels."""
    graph = DependenceGraph.of(spark, source_dir, year, settings=settings)
    return graphs.find_maximum_spanning_forest(graph.covariance, "covariance")


def approx_nearest_paths(
    spark: SparkSession,
    source_dir: str,
    year: int = SCREEN_YEAR,
    count: int = neighbours.NUM_PARTNERS,
) -> DataFrame:
    """Find the approximate nearest neighbours of each stock's monthly price paths, with no liquidity filter."""
    prices_df = (
        Market.from_folder(spark, source_dir).prices().filter(in_years("date", [year]))
    )
    return neighbours.find_nearest_paths(
        neighbours.build_monthly_paths(prices_df), count
    )


def approx_correlated_pairs(
    spark: SparkSession,
    source_dir: str,
    year: int = SCREEN_YEAR,
    threshold: float = neighbours.MIN_CORRELATION,
) -> DataFrame:
    """Find the year's highly correlated pairs with no liquidity or industry filter. The search may miss a few."""
    returns_df = (
        Market.from_folder(spark, source_dir)
        .returns(date(year, 1, 1), date(year, 12, 31))
        .dropna()
    )
    series = returns.build_standardized_series(
        returns.filter_min_history(returns_df, MIN_RETURNS_PER_YEAR)
    )
    return neighbours.find_correlated_pairs(
        materialize_with_metrics(returns.to_unit_vectors(series.frame)), threshold
    )
