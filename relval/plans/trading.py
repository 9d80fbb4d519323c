"""Trading jobs: pair selection, signals and per-pair models."""

from pyspark.sql import DataFrame, SparkSession

from relval.functions.dates import in_years
from relval.operators import (
    costs,
    exposures,
    features,
    pair_models,
    regimes,
    selection,
    signals,
    spreads,
)
from relval.plans.defaults import SCREEN_YEAR
from relval.plans.graph import DependenceGraph
from relval.plans.screen import Screen
from relval.plans.settings import (
    DEFAULT_GRAPH_SETTINGS,
    DEFAULT_SCREEN_SETTINGS,
    GraphSettings,
    ScreenSettings,
)
from relval.sources.market import Market


def top_pairs_per_industry(
    spark: SparkSession,
    source_dir: str,
    year: int = SCREEN_YEAR,
    count: int = selection.PAIRS_PER_INDUSTRY,
    settings: ScreenSettings = DEFAULT_SCREEN_SETTINGS,
) -> DataFrame:
    """Select each industry's top-scoring pairs whose legs are both still listed."""
    screen = Screen.of(spark, source_dir, year, settings=settings)
    return selection.select_top_pairs_per_industry(screen.scores, screen.members, count)


def best_partners(
    spark: SparkSession,
    source_dir: str,
    year: int = SCREEN_YEAR,
    count: int = selection.PARTNERS_PER_STOCK,
    settings: ScreenSettings = DEFAULT_SCREEN_SETTINGS,
) -> DataFrame:
    """Select each liquid stock's top-scoring partners and flag mutual matches."""
    return selection.select_best_partners(
        Screen.of(spark, source_dir, year, settings=settings).scores, count
    )


def disjoint_pairs(
    spark: SparkSession,
    source_dir: str,
    year: int = SCREEN_YEAR,
    settings: ScreenSettings = DEFAULT_SCREEN_SETTINGS,
) -> DataFrame:
    """Select a portfolio of top-scoring pairs in which each stock appears at most once."""
    return selection.select_disjoint_pairs(
        Screen.of(spark, source_dir, year, settings=settings).scores
    )


def lasso_approved_scores(
    spark: SparkSession,
    source_dir: str,
    year: int = SCREEN_YEAR,
    settings: ScreenSettings = DEFAULT_SCREEN_SETTINGS,
    graph_settings: GraphSettings = DEFAULT_GRAPH_SETTINGS,
) -> DataFrame:
    """Rank the year's scored pairs that are approved by the next year's dependence graph, best first."""
    screen = Screen.of(spark, source_dir, year, settings=settings)
    return selection.rank_approved_pairs(
        screen.scores,
        DependenceGraph(screen.market, [year + 1], graph_settings).approved,
    )


def lsr_after_costs(
    spark: SparkSession,
    source_dir: str,
    year: int = SCREEN_YEAR,
    settings: ScreenSettings = DEFAULT_SCREEN_SETTINGS,
) -> DataFrame:
    """Compute each pair's yearly LSR net of estimated bid-ask costs, to find pairs profitable only before costs."""
    screen = Screen.of(spark, source_dir, year, settings=settings)
    bars_df = (
        screen.market.prices()
        .filter(in_years("date", [year]))
        .join(screen.members.hinted(), "ticker", "left_semi")
    )
    return costs.compute_lsr_after_costs(
        features.daily_lsr(screen.spreads), costs.estimate_half_spreads(bars_df)
    )


def pair_market_exposure(
    spark: SparkSession,
    source_dir: str,
    year: int = SCREEN_YEAR,
    settings: ScreenSettings = DEFAULT_SCREEN_SETTINGS,
) -> DataFrame:
    """Compute each pair's net market exposure at a 1:1 hedge ratio."""
    screen = Screen.of(spark, source_dir, year, settings=settings)
    returns_df = screen.market.returns().filter(in_years("date", [year]))
    snapshot_df = screen.market.snapshot().filter(
        in_years("date", [year], lead_in_months=1)
    )
    return exposures.compute_pair_market_exposure(
        screen.pairs, exposures.estimate_market_betas(returns_df, snapshot_df)
    )


def latest_pair_signals(
    spark: SparkSession,
    source_dir: str,
    year: int = SCREEN_YEAR,
    settings: ScreenSettings = DEFAULT_SCREEN_SETTINGS,
) -> DataFrame:
    """Return each pair's latest spread of the year and how extreme it is relative to the pair's history."""
    return signals.latest_pair_signals(
        Screen.of(spark, source_dir, year, settings=settings).spreads
    )


def stock_signals(
    spark: SparkSession,
    source_dir: str,
    year: int = SCREEN_YEAR,
    settings: ScreenSettings = DEFAULT_SCREEN_SETTINGS,
) -> DataFrame:
    """Compute a daily relative value signal for each stock against its industry peers."""
    screen = Screen.of(spark, source_dir, year, settings=settings)
    pair_days_df = spreads.build_pair_days(screen.industry_pairs, screen.series)
    return signals.stock_signals(
        spreads.compute_rolling_spreads(pair_days_df, [year], settings.window)
    )


def divergence_episodes(
    spark: SparkSession,
    source_dir: str,
    year: int = SCREEN_YEAR,
    settings: ScreenSettings = DEFAULT_SCREEN_SETTINGS,
) -> DataFrame:
    """Find episodes where a spread diverged beyond two standard deviations, and how long it took to revert."""
    return signals.find_divergence_episodes(
        Screen.of(spark, source_dir, year, settings=settings).spreads
    )


def pair_cointegration(
    spark: SparkSession,
    source_dir: str,
    year: int = SCREEN_YEAR,
    settings: ScreenSettings = DEFAULT_SCREEN_SETTINGS,
) -> DataFrame:
    """Estimate each pair's hedge ratio and test its log prices for cointegration."""
    return pair_models.compute_cointegration(
        Screen.of(spark, source_dir, year, settings=settings).log_closes
    )


def spread_half_life(
    spark: SparkSession,
    source_dir: str,
    year: int = SCREEN_YEAR,
    settings: ScreenSettings = DEFAULT_SCREEN_SETTINGS,
) -> DataFrame:
    """Estimate the mean-reversion half-life of each pair's spread, in trading days."""
    return pair_models.estimate_half_lives(
        Screen.of(spark, source_dir, year, settings=settings).log_closes
    )


def dynamic_hedge_ratios(
    spark: SparkSession,
    source_dir: str,
    year: int = SCREEN_YEAR,
    settings: ScreenSettings = DEFAULT_SCREEN_SETTINGS,
) -> DataFrame:
    """Estimate each pair's daily hedge ratio, down-weighting older observations."""
    return pair_models.dynamic_hedge_ratios(
        Screen.of(spark, source_dir, year, settings=settings).log_closes
    )


def rolling_pair_correlation(
    spark: SparkSession,
    source_dir: str,
    year: int = SCREEN_YEAR,
    days: int = pair_models.CORRELATION_DAYS,
    settings: ScreenSettings = DEFAULT_SCREEN_SETTINGS,
) -> DataFrame:
    """Compute each pair's rolling return correlation, to detect when the relationship breaks down."""
    screen = Screen.of(spark, source_dir, year, settings=settings)
    return pair_models.compute_rolling_correlation(
        screen.pairs, screen.members, screen.market.returns(), year, days
    )


def spread_regimes(
    spark: SparkSession,
    source_dir: str,
    year: int = SCREEN_YEAR,
    settings: ScreenSettings = DEFAULT_SCREEN_SETTINGS,
) -> DataFrame:
    """Classify each pair's spread daily as mean-reverting or drifting, using a filter with a one-year warm-up."""
    screen = Screen.of(spark, source_dir, year, settings=settings)
    return regimes.detect_spread_regimes(
        screen.pairs, screen.members, screen.market.prices(), year
    )


def watched_pair_regimes(
    spark: SparkSession, source_dir: str, year: int = SCREEN_YEAR
) -> DataFrame:
    """Classify each watchlist pair daily as mean-reverting or drifting, to detect when a pair breaks down."""
    return regimes.detect_regimes_from_closes(
        Market.from_folder(spark, source_dir).raw("watched_pairs"), year
    )
