"""Daily net positions, trades, profit, costs and risk of the top-ranked pairs, traded as a single book.

A calendar has one row per date regardless of market size, so it is sorted in a single task and broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relval.execution import (
    MaterializedFrame,
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
    estimate_task_count,
)
from relval.functions.dates import truncate_to_month, year_of
from relval.functions.pairs import PAIR, explode_legs
from relval.operators import replay, spreads
from relval.operators.costs import estimate_half_spreads
from relval.operators.ordering import with_position
from relval.operators.scoring import SCORE_SORT_KEYS

# Number of quantiles in the ranking; the book holds the top one.
BOOK_QUANTILES = 10
# One year of trading days, and the worst 5% of them.
NUM_SCENARIOS = 250
TAIL_SCENARIOS = 13
POSITIONS_PER_TASK = 100_000
# Width of the score histogram bands used to prefilter candidates for the top quantile.
SCORE_BAND_WIDTH = 1024
# For a ``build_monthly_books`` pair on a given date: the number of pairs in the book, or null if it is not held.
BOOK_SIZE_EXPR = "book_sizes[trunc(date, 'month')]"


def _prefilter_book_candidates(scores: DataFrame, parts: int) -> DataFrame:
    """Keep each month's scores up to and including the band that contains the book's cutoff, and add the book ``size``."""
    banded_scores = scores.select(
        "startofmonth",
        *SCORE_SORT_KEYS,
        F.floor(F.col("combo_score") / SCORE_BAND_WIDTH).alias("band"),
    )
    month_window = Window.partitionBy("startofmonth")
    monthly_cutoffs = (
        banded_scores.groupBy("startofmonth", "band")
        .count()
        .withColumns(
            {
                "total": F.sum("count").over(month_window),
                "so_far": F.sum("count").over(month_window.orderBy("band")),
            }
        )
        .withColumn("size", F.expr(f"(total + {parts - 1}) div {parts}"))
        .filter("so_far - count < size")
        .groupBy("startofmonth", "size")
        .agg(F.max("band").alias("last_band"))
    )
    candidates = banded_scores.join(
        F.broadcast(monthly_cutoffs), "startofmonth"
    ).filter("band IS NULL OR band <= last_band")
    return candidates.drop("band", "last_band")


def build_monthly_books(scores: DataFrame, parts: int = BOOK_QUANTILES) -> DataFrame:
    """Return the pairs held in each ``universeyear``. Each month's book is the previous month's top quantile.

    ``book_sizes`` maps each month in which a pair is held to the number of pairs in that month's book.
    """
    return (
        with_position(
            _prefilter_book_candidates(scores, parts), SCORE_SORT_KEYS, ["startofmonth"]
        )
        .filter("position <= size")
        .selectExpr(*PAIR, "add_months(startofmonth, 1) AS month", "size")
        .groupBy(year_of("month").alias("universeyear"), *PAIR)
        .agg(
            F.expr("map_from_entries(collect_list(struct(month, size))) AS book_sizes")
        )
    )


def compute_net_positions(
    books: DataFrame, series: MaterializedFrame, years: Sequence[int], window: int
) -> DataFrame:
    """Compute the number of ``pairs`` and the ``net_position`` per held ticker and date. Positions sum to 0 per date.

    On each day with a z-score, a pair takes a position opposite to it, weighted by its share of the book.
    Only held pairs are expanded to daily rows, and their legs are netted map-side before the shuffle.
    """
    held_pairs = materialize_with_metrics(books)
    pair_days = spreads.build_pair_days(
        held_pairs.frame,
        series,
        f"{BOOK_SIZE_EXPR} AS book_size",
        pair_count=held_pairs.rows,
    )
    return _aggregate_net_positions(
        spreads.compute_rolling_spreads(pair_days, years, window)
    )


def compute_live_positions(
    books: DataFrame, vintages: MaterializedFrame, year: int, window: int
) -> DataFrame:
    """Compute one year's positions as in ``compute_net_positions``, using only point-in-time signals.

    ``vintages`` comes from ``build_vintage_series``. While a pair's signal is late, its latest on-time
    signal of the year is carried forward.
    """
    held_pairs = materialize_with_metrics(books.filter(F.col("universeyear") == year))
    book_size = F.expr(BOOK_SIZE_EXPR)
    pair_days = replay.replayed_days(
        held_pairs.frame,
        vintages,
        year,
        window,
        book_size.isNotNull(),
        held_pairs.rows,
        book_size=book_size,
    )
    return _aggregate_net_positions(
        pair_days.withColumn("zscore", replay.acted_zscore(pair_days))
    )


def _aggregate_net_positions(days: DataFrame) -> DataFrame:
    return (
        days.filter("book_size IS NOT NULL AND zscore IS NOT NULL")
        .select("date", explode_legs(), F.expr("-zscore / book_size AS holding"))
        .groupBy("date", "ticker")
        .agg(
            F.count("*").alias("pairs"),
            F.expr("sum(leg_sign * holding) AS net_position"),
        )
    )


def trading_dates(series: MaterializedFrame) -> DataFrame:
    """Return the dates that have a spread: those on which at least two tickers in that year's universe have a bar."""
    bars = series.frame.select("universeyear", F.explode("dates").alias("date"))
    return (
        spreads.without_lead_in(bars)
        .groupBy("date")
        .count()
        .filter("count > 1")
        .select("date")
    )


def filter_to_held_tickers(rows: DataFrame, positions: DataFrame) -> DataFrame:
    return rows.join(
        broadcast_if_small(positions.select("ticker").distinct()), "ticker", "left_semi"
    )


def build_ledger(
    positions: DataFrame, calendar: DataFrame, prices: DataFrame
) -> DataFrame:
    """Add the daily ``trade`` and ``profit`` to ``positions``, plus a closing row on the date after each position ends.

    Profit is the previous date's position times the return since then. Prices on both dates are
    forward-filled from the latest close, so a position earns nothing while its ticker has no close.
    """
    held_positions = materialize(positions)
    next_dates = calendar.select(
        "date", F.lead("date").over(Window.orderBy("date")).alias("next_date")
    ).dropna()
    previous_positions = held_positions.join(
        F.broadcast(next_dates), "date"
    ).selectExpr("next_date AS date", "ticker", "net_position AS was")
    closes = filter_to_held_tickers(prices, held_positions).select(
        "ticker", "date", "close"
    )
    ticker_window = Window.partitionBy("ticker").orderBy("date")
    return (
        held_positions.unionByName(previous_positions, allowMissingColumns=True)
        .unionByName(closes, allowMissingColumns=True)
        .repartition("ticker")
        .groupBy("ticker", "date")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("pairs", "net_position", "was", "close")
            )
        )
        .withColumn("price", F.last("close", ignorenulls=True).over(ticker_window))
        .filter("pairs IS NOT NULL OR was IS NOT NULL")
        .withColumn(
            "profit",
            F.col("was") * (F.col("price") / F.lag("price").over(ticker_window) - 1),
        )
        .fillna(0, ["pairs", "net_position", "was", "profit"])
        .selectExpr(
            "date",
            "ticker",
            "pairs",
            "net_position",
            "net_position - was AS trade",
            "profit",
        )
    )


def compute_book_performance(entries: DataFrame, prices: DataFrame) -> DataFrame:
    """Aggregate ``build_ledger`` entries into daily book performance, gross and net of transaction ``cost``.

    Costs apply only to each ticker's net trade, at its half spread for that month; ``uncosted`` is the
    turnover with no spread estimate. ``drawdown`` is the decline of cumulative net profit from its
    running peak, which starts at 0.
    """
    entries = materialize(entries.withColumn("month", truncate_to_month("date")))
    bars = filter_to_held_tickers(prices, entries).withColumn(
        "month", truncate_to_month("date")
    )
    cumulative_window = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    peak = F.greatest(F.max("running_net_profit").over(cumulative_window), F.lit(0.0))
    return (
        entries.join(
            broadcast_if_small(estimate_half_spreads(bars, ["month"])),
            ["ticker", "month"],
            "left",
        )
        .groupBy("date")
        .agg(
            F.expr("count_if(pairs > 0) AS tickers"),
            F.expr("sum(abs(net_position)) AS gross_position"),
            F.expr("sum(abs(trade)) AS turnover"),
            F.expr("sum(if(half_spread IS NULL, abs(trade), 0D)) AS uncosted"),
            F.sum("profit").alias("profit"),
            F.expr("sum(abs(trade) * coalesce(half_spread, 0D)) AS cost"),
        )
        .withColumn("net_profit", F.col("profit") - F.col("cost"))
        .withColumn("running_net_profit", F.sum("net_profit").over(cumulative_window))
        .withColumn("drawdown", peak - F.col("running_net_profit"))
    )


def _index_scenarios(positions: DataFrame, returns: DataFrame) -> DataFrame:
    """Map each date in either input to its latest ``scenario`` index, the running count of dates with returns."""
    dates = returns.selectExpr("date", "1 AS counts").unionByName(
        positions.selectExpr("date", "0 AS counts")
    )
    running_count = F.sum(F.max("counts")).over(Window.orderBy("date"))
    return F.broadcast(
        materialize(
            dates.groupBy("date").agg(running_count.cast("int").alias("scenario"))
        )
    )


def _collect_scenario_returns(
    returns: DataFrame, scenario_index: DataFrame
) -> DataFrame:
    """Collect each ticker's ``returns`` into an array with one element per scenario up to its last, null for gaps."""
    null_padding = "array_repeat(double(NULL), day.scenario - coalesce(get(days, i - 1).scenario, 0) - 1)"
    padded_returns = f"flatten(transform(days, (day, i) -> array_append({null_padding}, day.daily_returns)))"
    return (
        returns.filter("daily_returns IS NOT NULL")
        .join(scenario_index, "date")
        .groupBy("ticker")
        .agg(F.expr("sort_array(collect_set(struct(scenario, daily_returns))) AS days"))
        .selectExpr("ticker", f"{padded_returns} AS returns")
    )


def compute_historical_risk(
    positions: DataFrame,
    returns: DataFrame,
    scenarios: int = NUM_SCENARIOS,
    tail: int = TAIL_SCENARIOS,
) -> DataFrame:
    """Compute each date's book risk by historical simulation over the latest ``scenarios`` dates of ``returns``.

    Dates with insufficient history are omitted. Among the ``tail`` worst scenarios (later dates first on
    ties), ``value_at_risk`` is the smallest loss and ``expected_shortfall`` is the mean loss, which equals
    the sum of ``contribution`` across tickers. Missing returns count as 0, and ``covered`` is a ticker's
    number of non-missing returns. Each date's scenarios are aggregated within a single task.
    """
    if not 0 < tail <= scenarios:
        raise ValueError(f"A tail of {tail} does not fit into {scenarios} scenarios")
    held_positions = materialize_with_metrics(
        positions.select("date", "ticker", "net_position")
    )
    scenario_index = _index_scenarios(held_positions.frame, returns)
    exposures = (
        held_positions.frame.join(scenario_index, "date")
        .filter(F.col("scenario") >= scenarios)
        .withColumn("first", F.col("scenario") - scenarios + 1)
        .repartition(
            estimate_task_count(
                positions.sparkSession, held_positions.rows, POSITIONS_PER_TASK
            ),
            "date",
        )
        .join(
            broadcast_if_small(
                _collect_scenario_returns(
                    filter_to_held_tickers(returns, held_positions.frame),
                    scenario_index,
                )
            ),
            "ticker",
            "left",
        )
    )
    loss_expr = "-net_position * coalesce(get(returns, number - 1), 0)"
    loss_rank_window = Window.partitionBy("date").orderBy(
        F.desc("loss"), F.desc("number")
    )
    tail_risk = (
        exposures.withColumn("number", F.expr("explode(sequence(first, scenario))"))
        .groupBy("date", "number")
        .agg(F.expr(f"sum({loss_expr}) AS loss"))
        .withColumn("place", F.row_number().over(loss_rank_window))
        .filter(F.col("place") <= tail)
        .groupBy("date")
        .agg(
            F.collect_list("number").alias("tail"),
            F.min("loss").alias("value_at_risk"),
            F.avg("loss").alias("expected_shortfall"),
        )
    )
    return exposures.join(F.broadcast(materialize(tail_risk)), "date").selectExpr(
        *held_positions.frame.columns,
        f"if(returns IS NULL, 0L, size(array_compact(slice(returns, first, {scenarios})))) AS covered",
        f"aggregate(tail, 0D, (total, number) -> total + {loss_expr}) / {tail} AS contribution",
        "value_at_risk",
        "expected_shortfall",
    )
