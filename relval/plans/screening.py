"""Reports on the liquid universe and on pair features and scores. None of them requires a store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from relval.functions.pairs import TILE
from relval.operators import classification, features, scoring, universe
from relval.plans.defaults import FIRST_YEAR, SCREEN_YEAR
from relval.plans.screen import Screen
from relval.plans.settings import DEFAULT_SCREEN_SETTINGS, ScreenSettings
from relval.sources.market import Market


def start_of_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the first trading date of each year, the liquidity screen's as-of date for market caps."""
    return universe.start_of_year(Market.from_folder(spark, source_dir).snapshot())


def liquidity_funnel(
    spark: SparkSession,
    source_dir: str,
    settings: ScreenSettings = DEFAULT_SCREEN_SETTINGS,
) -> DataFrame:
    """Count the tickers filtered out by each liquidity threshold per year."""
    market = Market.from_folder(spark, source_dir)
    return universe.compute_liquidity_funnel(
        market.prices(), market.snapshot(), settings.floors
    )


def approx_market_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate ticker counts and price and volume percentiles by sector and month, to tune liquidity thresholds."""
    market = Market.from_folder(spark, source_dir)
    return universe.build_market_profile(market.prices(), market.tickers())


def universe_turnover(
    spark: SparkSession,
    source_dir: str,
    settings: ScreenSettings = DEFAULT_SCREEN_SETTINGS,
) -> DataFrame:
    """Report the tickers that enter, stay in and leave the liquid universe from year to year."""
    market = Market.from_folder(spark, source_dir)
    liquid_df = universe.liquid_universe(
        market.prices(), market.snapshot(), floors=settings.floors
    )
    return universe.compute_universe_turnover(liquid_df, market.snapshot())


def point_in_time_universe(
    spark: SparkSession,
    source_dir: str,
    settings: ScreenSettings = DEFAULT_SCREEN_SETTINGS,
) -> DataFrame:
    """Build each month's liquid universe from earlier dates only, to avoid look-ahead bias."""
    market = Market.from_folder(spark, source_dir)
    return universe.build_point_in_time_universe(
        market.prices(), market.snapshot(), settings.floors
    )


def point_in_time_pairs(
    spark: SparkSession,
    source_dir: str,
    year: int = SCREEN_YEAR,
    settings: ScreenSettings = DEFAULT_SCREEN_SETTINGS,
) -> DataFrame:
    """Return the year's pairs with point-in-time classification flags for each month."""
    screen = Screen.of(spark, source_dir, year, settings=settings)
    return classification.build_point_in_time_pairs(
        screen.liquid, screen.market.raw("ticker_changes"), year
    )


def daily_lsr(
    spark: SparkSession,
    source_dir: str,
    year: int = SCREEN_YEAR,
    settings: ScreenSettings = DEFAULT_SCREEN_SETTINGS,
) -> DataFrame:
    """Compute each pair's daily position, spread return and cumulative LSR, which underlie the monthly feature."""
    return features.daily_lsr(
        Screen.of(spark, source_dir, year, settings=settings).spreads
    ).drop(TILE)


def monthly_features(
    spark: SparkSession,
    source_dir: str,
    year: int = SCREEN_YEAR,
    settings: ScreenSettings = DEFAULT_SCREEN_SETTINGS,
) -> DataFrame:
    """Compute each pair's monthly LSR and ED directly from prices, without storing spreads."""
    return features.monthly_features(
        Screen.of(spark, source_dir, year, settings=settings).spreads
    )


def pair_valuation_gaps(
    spark: SparkSession,
    source_dir: str,
    year: int = SCREEN_YEAR,
    settings: ScreenSettings = DEFAULT_SCREEN_SETTINGS,
) -> DataFrame:
    """Compute the monthly gaps in size and price multiples between each pair's legs."""
    screen = Screen.of(spark, source_dir, year, settings=settings)
    return features.compute_valuation_gaps(
        screen.pairs, screen.members, screen.market.snapshot(), year
    )


def zscore_window_sweep(
    spark: SparkSession,
    source_dir: str,
    year: int = SCREEN_YEAR,
    windows: Sequence[int] = (5, 10, 20, 40),
    settings: ScreenSettings = DEFAULT_SCREEN_SETTINGS,
) -> DataFrame:
    """Compute each pair's yearly LSR for several z-score window lengths, as a sensitivity analysis."""
    return features.compute_lsr_by_window(
        Screen.of(spark, source_dir, year, settings=settings).days, windows
    )


def yearly_scores(
    spark: SparkSession,
    source_dir: str,
    year: int = SCREEN_YEAR,
    settings: ScreenSettings = DEFAULT_SCREEN_SETTINGS,
) -> DataFrame:
    """Compute the same yearly pair scores as a load, in a single pass and without storing any stage."""
    return Screen.of(spark, source_dir, year, settings=settings).scores


def trailing_scores(
    spark: SparkSession,
    source_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = SCREEN_YEAR,
    settings: ScreenSettings = DEFAULT_SCREEN_SETTINGS,
) -> DataFrame:
    """Rank all pairs each month over a trailing twelve-month window."""
    screen = Screen.of(spark, source_dir, first_year, last_year, settings=settings)
    return scoring.compute_trailing_scores(screen.monthly_once)


def approx_score_buckets(
    spark: SparkSession,
    source_dir: str,
    year: int = SCREEN_YEAR,
    settings: ScreenSettings = DEFAULT_SCREEN_SETTINGS,
) -> DataFrame:
    """Assign each pair's monthly LSR and ED percentile buckets using quantile sketches instead of exact ranks."""
    return scoring.assign_approximate_buckets(
        Screen.of(spark, source_dir, year, settings=settings).monthly, settings.buckets
    )
