"""Jobs that evaluate the pair screen: tests of its features and scores, and forecasts built on them."""

from pyspark.sql import DataFrame, SparkSession

from relval.operators import (
    evaluation,
    features,
    forecasts,
    reality_check,
    significance,
)
from relval.plans.defaults import FIRST_YEAR, SCREEN_YEAR
from relval.plans.screen import Screen
from relval.plans.settings import DEFAULT_SCREEN_SETTINGS, ScreenSettings


def score_rollup(
    spark: SparkSession,
    source_dir: str,
    year: int = SCREEN_YEAR,
    settings: ScreenSettings = DEFAULT_SCREEN_SETTINGS,
) -> DataFrame:
    """Aggregate pair scores by same-sector, same-industry and delisted status, including all subtotals."""
    screen = Screen.of(spark, source_dir, year, settings=settings)
    return evaluation.compute_score_rollup(screen.scores, screen.pairs)


def feature_rank_correlation(
    spark: SparkSession,
    source_dir: str,
    year: int = SCREEN_YEAR,
    settings: ScreenSettings = DEFAULT_SCREEN_SETTINGS,
) -> DataFrame:
    """Compute the rank correlation between each month's features and the next month's LSR."""
    return evaluation.compute_feature_rank_correlation(
        Screen.of(spark, source_dir, year, settings=settings).monthly
    )


def pair_false_discoveries(
    spark: SparkSession,
    source_dir: str,
    year: int = SCREEN_YEAR,
    min_terms: int = significance.MIN_TERMS,
    rate: float = significance.FALSE_DISCOVERY_RATE,
    settings: ScreenSettings = DEFAULT_SCREEN_SETTINGS,
) -> DataFrame:
    """Test each pair's daily LSR for significance, controlling the false discovery rate across screened pairs."""
    daily_lsr_df = features.daily_lsr(
        Screen.of(spark, source_dir, year, settings=settings).spreads
    )
    return significance.with_q_values(
        significance.run_lsr_tests(daily_lsr_df, min_terms), rate
    )


def pair_reality_check(
    spark: SparkSession,
    source_dir: str,
    year: int = SCREEN_YEAR,
    min_terms: int = significance.MIN_TERMS,
    draws: int = reality_check.NUM_DRAWS,
    level: float = reality_check.SIGNIFICANCE_LEVEL,
    settings: ScreenSettings = DEFAULT_SCREEN_SETTINGS,
) -> DataFrame:
    """Run a step-down max-statistic test on each pair's LSR, accounting for shared legs and fat tails."""
    daily_lsr_df = features.daily_lsr(
        Screen.of(spark, source_dir, year, settings=settings).spreads
    )
    return reality_check.compute_step_down_p_values(
        reality_check.build_weekly_profiles(daily_lsr_df, min_terms), draws, level
    )


def score_persistence(
    spark: SparkSession,
    source_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = SCREEN_YEAR,
    settings: ScreenSettings = DEFAULT_SCREEN_SETTINGS,
) -> DataFrame:
    """Compute year-over-year transitions between score deciles and the pairs' subsequent returns."""
    screen = Screen.of(spark, source_dir, first_year, last_year, settings=settings)
    return evaluation.compute_score_persistence(screen.scores, last_year)


def selected_pairs_performance(
    spark: SparkSession,
    source_dir: str,
    year: int = SCREEN_YEAR,
    settings: ScreenSettings = DEFAULT_SCREEN_SETTINGS,
) -> DataFrame:
    """Compare the daily performance of the previous year's top-decile pairs with that of all pairs."""
    screen = Screen.of(spark, source_dir, year, settings=settings)
    previous_screen = Screen(screen.market, [year - 1], settings)
    return evaluation.evaluate_selected_pairs(
        previous_screen.scores, features.daily_lsr(screen.spreads)
    )


def next_month_lsr_model(
    spark: SparkSession,
    source_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = SCREEN_YEAR,
    settings: ScreenSettings = DEFAULT_SCREEN_SETTINGS,
) -> DataFrame:
    """Forecast monthly LSR for the final year using a model trained on the preceding years."""
    screen = Screen.of(spark, source_dir, first_year, last_year, settings=settings)
    return forecasts.forecast_next_month_lsr(
        screen.monthly_once, screen.pairs, last_year
    )


def top_pair_classifier(
    spark: SparkSession,
    source_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = SCREEN_YEAR,
    settings: ScreenSettings = DEFAULT_SCREEN_SETTINGS,
) -> DataFrame:
    """Predict the probability of ranking in the final year's top quintile for each pair from the year before."""
    screen = Screen.of(spark, source_dir, first_year, last_year, settings=settings)
    return forecasts.predict_top_pair_probabilities(
        screen.scores, screen.pairs, last_year - 1
    )
