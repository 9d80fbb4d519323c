"""Backtest jobs for the screen: point-in-time signals, book positions, trading costs and risk."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from relval.execution import materialize, union_all
from relval.functions.dates import in_years
from relval.operators import book, fills, late_bars, replay, scoring
from relval.plans.defaults import FIRST_YEAR, SCREEN_YEAR
from relval.plans.screen import Screen
from relval.plans.settings import DEFAULT_SCREEN_SETTINGS, ScreenSettings


def replay_live_signals(
    spark: SparkSession,
    source_dir: str,
    year: int = SCREEN_YEAR,
    cutoff_hours: int = replay.CUTOFF_HOURS,
    settings: ScreenSettings = DEFAULT_SCREEN_SETTINGS,
) -> DataFrame:
    """Return each pair's signal as of the next morning alongside the signal from corrected history.

    A date's signal uses data received strictly before ``cutoff_hours`` into the next day, in UTC.
    The pairs come from the year's screen, which uses all prices regardless of arrival time.
    """
    screen = Screen.of(spark, source_dir, year, settings=settings)
    series = replay.build_vintage_series(
        screen.market.raw("daily_prices"), screen.members, year, cutoff_hours
    )
    return replay.live_signals(screen.pairs, series, year, settings.window)


def hindsight_bias(
    spark: SparkSession,
    source_dir: str,
    year: int = SCREEN_YEAR,
    cutoff_hours: int = replay.CUTOFF_HOURS,
    settings: ScreenSettings = DEFAULT_SCREEN_SETTINGS,
) -> DataFrame:
    """Measure how much each pair's yearly LSR and rank depend on prices that arrived after the trading cutoff.

    Backtests the signals from ``replay_live_signals`` and counts those that were late or subsequently revised.
    """
    screen = Screen.of(spark, source_dir, year, settings=settings)
    series = replay.build_vintage_series(
        screen.market.raw("daily_prices"), screen.members, year, cutoff_hours
    )
    replayed_days = replay.replayed_days(screen.pairs, series, year, settings.window)
    return replay.with_live_ranks(replay.compute_live_returns(replayed_days))


def late_bar_impact(
    spark: SparkSession,
    source_dir: str,
    year: int = SCREEN_YEAR,
    cutoff_hours: int = replay.CUTOFF_HOURS,
    settings: ScreenSettings = DEFAULT_SCREEN_SETTINGS,
) -> DataFrame:
    """Attribute false and missed live alerts to the late and corrected bars that caused them."""
    screen = Screen.of(spark, source_dir, year, settings=settings)
    replay_args = (
        screen.market.raw("daily_prices"),
        screen.members,
        year,
        cutoff_hours,
    )
    replayed_days = replay.replayed_days(
        screen.pairs, replay.build_vintage_series(*replay_args), year, settings.window
    )
    return late_bars.compute_bar_impact(
        replayed_days,
        late_bars.find_faulty_intervals(replay.build_member_vintages(*replay_args)),
        year,
        settings.window,
    )


def _build_books(screen: Screen, parts: int) -> DataFrame:
    return book.build_monthly_books(
        scoring.compute_trailing_scores(screen.monthly_once), parts
    )


def _compute_positions(screen: Screen, parts: int) -> DataFrame:
    return book.compute_net_positions(
        _build_books(screen, parts), screen.series, screen.years, screen.settings.window
    )


def _build_ledger(screen: Screen, parts: int) -> DataFrame:
    return book.build_ledger(
        _compute_positions(screen, parts),
        book.trading_dates(screen.series),
        screen.market.prices(),
    )


def pair_book_backtest(
    spark: SparkSession,
    source_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = SCREEN_YEAR,
    parts: int = book.BOOK_QUANTILES,
    settings: ScreenSettings = DEFAULT_SCREEN_SETTINGS,
) -> DataFrame:
    """Compute each stock's daily position, trade and P&L for a book of top-decile pairs, reselected monthly."""
    return _build_ledger(
        Screen.of(spark, source_dir, first_year, last_year, settings), parts
    )


def live_book_backtest(
    spark: SparkSession,
    source_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = SCREEN_YEAR,
    parts: int = book.BOOK_QUANTILES,
    cutoff_hours: int = replay.CUTOFF_HOURS,
    settings: ScreenSettings = DEFAULT_SCREEN_SETTINGS,
) -> DataFrame:
    """Compute the book's daily positions, trades and P&L using only the signals available the next morning.

    The schema and monthly pair selection match ``pair_book_backtest``, and P&L also uses corrected closes.
    The two results therefore differ only by the effect of late and corrected bars on the signals.
    """
    screen = Screen.of(spark, source_dir, first_year, last_year, settings)
    books = materialize(_build_books(screen, parts))
    raw_prices = screen.market.raw("daily_prices")

    def compute_year_positions(year: int) -> DataFrame:
        vintages = replay.build_vintage_series(
            raw_prices, screen.members, year, cutoff_hours
        )
        return book.compute_live_positions(books, vintages, year, settings.window)

    positions = union_all(map(compute_year_positions, screen.years))
    return book.build_ledger(
        positions, book.trading_dates(screen.series), screen.market.prices()
    )


def pair_book_performance(
    spark: SparkSession,
    source_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = SCREEN_YEAR,
    parts: int = book.BOOK_QUANTILES,
    settings: ScreenSettings = DEFAULT_SCREEN_SETTINGS,
) -> DataFrame:
    """Compute the book's daily turnover, P&L before and after bid-ask costs, and drawdown."""
    screen = Screen.of(spark, source_dir, first_year, last_year, settings)
    return book.compute_book_performance(
        _build_ledger(screen, parts),
        screen.market.prices().filter(in_years("date", screen.years)),
    )


def pair_book_risk(
    spark: SparkSession,
    source_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = SCREEN_YEAR,
    parts: int = book.BOOK_QUANTILES,
    scenarios: int = book.NUM_SCENARIOS,
    tail: int = book.TAIL_SCENARIOS,
    settings: ScreenSettings = DEFAULT_SCREEN_SETTINGS,
) -> DataFrame:
    """Compute the book's daily historical value at risk and expected shortfall, with each stock's contribution."""
    screen = Screen.of(spark, source_dir, first_year, last_year, settings)
    return book.compute_historical_risk(
        _compute_positions(screen, parts), screen.market.returns(), scenarios, tail
    )


def _build_market_days(screen: Screen, parts: int) -> DataFrame:
    return fills.build_market_days(
        _compute_positions(screen, parts),
        book.trading_dates(screen.series),
        screen.market.prices(),
    )


def pair_book_fills(
    spark: SparkSession,
    source_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = SCREEN_YEAR,
    parts: int = book.BOOK_QUANTILES,
    fund: fills.Fund = fills.DEFAULT_FUND,
    settings: ScreenSettings = DEFAULT_SCREEN_SETTINGS,
) -> DataFrame:
    """Simulate a fund's filled positions in the book under a daily volume participation limit."""
    market_days = _build_market_days(
        Screen.of(spark, source_dir, first_year, last_year, settings), parts
    )
    return fills.fill_orders(market_days, [fund]).drop(*fills.FUND_KEY)


def pair_book_capacity(
    spark: SparkSession,
    source_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = SCREEN_YEAR,
    parts: int = book.BOOK_QUANTILES,
    capitals: Sequence[int] = fills.CAPITAL_LEVELS,
    participation: float = fills.DEFAULT_FUND.participation,
    settings: ScreenSettings = DEFAULT_SCREEN_SETTINGS,
) -> DataFrame:
    """Estimate the book's capacity from the orders filled and P&L captured each year at several fund sizes."""
    funds = [fills.Fund(capital, participation) for capital in capitals]
    market_days = _build_market_days(
        Screen.of(spark, source_dir, first_year, last_year, settings), parts
    )
    return fills.capacity(fills.fill_orders(market_days, funds))
