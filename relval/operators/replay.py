"""Reconstruct each pair's point-in-time signal from the history of price deliveries.

A row's window is bitemporal: it holds the most recent bars up to the row's date, each in the version that
had arrived by the row's cutoff, so a sliding window can't be used. Instead, each ticker's versions are packed
into one row, and every pair-day selects its own window from the two legs' rows. As in ``spreads``, only the
narrow list of pairs is shuffled; their daily rows are aggregated in the partition that generates them.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relval.execution import MaterializedFrame, materialize, materialize_with_metrics
from relval.functions.dates import MICROS_PER_HOUR, in_years, utc_date
from relval.functions.pairs import PAIR, TILE, pair_history_window, pair_key
from relval.functions.values import count_below, positive_or_null
from relval.operators.ordering import with_position
from relval.operators.signals import divergence_side
from relval.operators.spreads import LEAD_IN_MONTHS, WINDOW_ROWS, zero_small_deviation
from relval.operators.tiles import attach_legs

# A date's signal is evaluated this many hours after the date ends in UTC.
CUTOFF_HOURS = 12
# A signal counts as revised if corrections changed it by more than this many standard deviations.
MIN_REVISION = 0.01
# Sums are rounded to this many decimals before ranking, so that ties don't depend on summation order.
RANK_DECIMALS = 9


def build_bar_vintages(
    deliveries: DataFrame, last_day: date, cutoff_hours: int = CUTOFF_HOURS
) -> DataFrame:
    """Return each bar's ``log`` close as of every cutoff at which a new version was available.

    ``known_on`` is the date the cutoff belongs to; deliveries after the cutoff of ``last_day`` are assigned to the
    next day. Only the latest version between two cutoffs is kept, so bursts of versions are reduced before the shuffle.
    """
    shifted_received_at = F.timestamp_micros(
        F.unix_micros("received_at") - cutoff_hours * MICROS_PER_HOUR
    )
    known_on = F.least(
        F.greatest("date", utc_date(shifted_received_at)),
        F.date_add(F.lit(last_day), 1),
    )
    return deliveries.groupBy("ticker", "date", known_on.alias("known_on")).agg(
        F.ln(F.max_by(positive_or_null("close"), "received_at")).alias("log")
    )


def build_member_vintages(
    deliveries: DataFrame,
    members: MaterializedFrame,
    year: int,
    cutoff_hours: int = CUTOFF_HOURS,
) -> DataFrame:
    """Run ``build_bar_vintages`` for the year's members, covering that year and its lead-in period."""
    period_deliveries = deliveries.filter(in_years("date", [year], LEAD_IN_MONTHS))
    year_members = members.hinted().filter(F.col("universeyear") == year)
    return build_bar_vintages(
        period_deliveries.join(year_members, "ticker", "left_semi"),
        date(year, 12, 31),
        cutoff_hours,
    )


def build_vintage_series(
    deliveries: DataFrame,
    members: MaterializedFrame,
    year: int,
    cutoff_hours: int = CUTOFF_HOURS,
) -> MaterializedFrame:
    """Pack the output of ``build_member_vintages`` into one row per member.

    ``slots`` maps a day offset from the first of the ``dates`` to a bar index. For each bar, ``logs`` holds the
    final value, ``settled`` the date it became known, and ``versions`` all values if there are several.
    ``pending`` lists the earlier bars not yet delivered at the bar's cutoff, and is null if the bar itself is late.
    """
    packed = (
        build_member_vintages(deliveries, members, year, cutoff_hours)
        .groupBy("ticker", "date")
        .agg(
            F.expr("sort_array(collect_list(struct(known_on, log))) AS versions"),
            F.min("known_on").alias("arrived"),
        )
        .groupBy("ticker")
        .agg(
            F.expr("sort_array(collect_list(struct(date, arrived, versions))) AS bars"),
            F.expr(
                "collect_list(if(arrived > date, struct(date, arrived), NULL)) AS late"
            ),
        )
    )
    pending_dates = (
        "filter(late, other -> other.date < bar.date AND other.arrived > bar.date).date"
    )
    days_since_previous = "coalesce(datediff(bar.date, get(bars, i - 1).date), 1)"
    return materialize_with_metrics(
        packed.selectExpr(
            "ticker",
            "bars.date AS dates",
            f"flatten(transform(bars, (bar, i) -> array_repeat(i, {days_since_previous}))) AS slots",
            "transform(bars, bar -> element_at(bar.versions, -1).log) AS logs",
            "transform(bars, bar -> element_at(bar.versions, -1).known_on) AS settled",
            "transform(bars, bar -> if(size(bar.versions) > 1, bar.versions, NULL)) AS versions",
            f"transform(bars, bar -> if(bar.arrived > bar.date, NULL, {pending_dates})) AS pending",
        )
    )


def _get_bar_value(values: str, leg: int, day: str) -> Column:
    return F.expr(
        f"get({values}{leg}, get(slots{leg}, datediff({day}, dates{leg}[0])))"
    )


def _both_legs_on_time(day: str) -> Column:
    return (
        _get_bar_value("pending", 1, day).isNotNull()
        & _get_bar_value("pending", 2, day).isNotNull()
    )


def _log_close_as_of_cutoff(leg: int) -> Column:
    """Return a leg's log close for ``known_day`` as of the cutoff of ``date``."""
    versions = _get_bar_value("versions", leg, "known_day")
    superseded = F.get(
        versions,
        count_below(versions["known_on"], F.date_add("date", 1)).cast("int") - 1,
    )["log"]
    is_final = _get_bar_value("settled", leg, "known_day") <= F.col("date")
    return F.when(is_final, _get_bar_value("logs", leg, "known_day")).when(
        ~is_final, superseded
    )


def replayed_days(
    pairs: DataFrame,
    series: MaterializedFrame,
    year: int,
    window: int = WINDOW_ROWS,
    traded: Column | None = None,
    pair_count: int | None = None,
    **others: Column,
) -> DataFrame:
    """Return the rows of ``live_signals`` with their corrected ``spreadclose``, still partitioned by ``pair_key``.

    ``others`` are extra columns computed from ``date`` and the columns of ``pairs``. ``traded`` is an optional predicate
    on the same inputs. It limits the replay to matching days and days whose signal carries forward because the next
    one is late. Tasks are sized for ``pair_count`` pairs, which defaults to all pairs that the series can form.
    """
    legs = attach_legs(pairs, series, series.frame.columns[1:], pair_count=pair_count)
    should_replay = in_years("date", [year])
    if traded is not None:
        should_replay &= traded | (
            _both_legs_on_time("date") & ~_both_legs_on_time("get(shared, row + 1)")
        )
    # Each pending bar removes at most one date from the window, so extending the lookback by their count is enough.
    lookback = f"least({window} + size(pending), row + 1)"
    recent_dates = f"slice(shared, row + 2 - {lookback}, {lookback})"
    window_rows = (
        legs.withColumn("shared", F.array_intersect("dates1", "dates2"))
        .selectExpr("*", "posexplode_outer(shared) AS (row, date)")
        .filter(should_replay)
        .withColumns(others)
        .withColumn(
            "pending",
            F.concat(*(_get_bar_value("pending", leg, "date") for leg in (1, 2))),
        )
        .withColumn(
            "delivered",
            F.expr(
                f"if(size(pending) = 0, {recent_dates}, array_except({recent_dates}, pending))"
            ),
        )
        .withColumn("back", F.expr(f"explode(sequence({window - 1}, 0, -1))"))
        .withColumn("final_day", F.expr("get(shared, row - back)"))
        .withColumn("known_day", F.expr("get(delivered, size(delivered) - 1 - back)"))
        .withColumn(
            "final",
            _get_bar_value("logs", 1, "final_day")
            - _get_bar_value("logs", 2, "final_day"),
        )
        .withColumn("known", _log_close_as_of_cutoff(1) - _log_close_as_of_cutoff(2))
    )
    agg_templates = (
        "max(if(back = 0, {0}, NULL)) AS {0}_last",
        "avg({0}) AS {0}_mean",
        "stddev_samp({0}) AS {0}_sd",
    )
    window_stats = window_rows.groupBy(*pair_key(window_rows), "date", *others).agg(
        F.expr("bool_and(pending IS NOT NULL) AS on_time"),
        *(
            F.expr(template.format(prefix))
            for prefix in ("known", "final")
            for template in agg_templates
        ),
    )

    def compute_zscore(prefix: str) -> Column:
        return F.try_divide(
            F.col(f"{prefix}_last") - F.col(f"{prefix}_mean"),
            zero_small_deviation(f"{prefix}_sd"),
        )

    known_columns = F.col("known_last").alias("known_spreadclose"), compute_zscore(
        "known"
    ).alias("known_zscore")
    final_columns = F.col("final_last").alias("spreadclose"), compute_zscore(
        "final"
    ).alias("zscore")
    return window_stats.select(
        "date",
        *pair_key(window_stats),
        "on_time",
        *known_columns,
        *final_columns,
        *others,
    )


def live_signals(
    pairs: DataFrame, series: MaterializedFrame, year: int, window: int = WINDOW_ROWS
) -> DataFrame:
    """Return each pair's ``zscore`` for the dates in ``year``, with its spread and z-score as of each date's cutoff.

    A row is ``on_time`` if both legs' bars arrived by the cutoff; otherwise its known values are null. Earlier dates
    with an undelivered leg are excluded from the point-in-time window. Later deliveries never change a known value.
    """
    days = replayed_days(pairs, series, year, window)
    return days.select(
        "date", *PAIR, "on_time", "known_spreadclose", "known_zscore", "zscore"
    )


def acted_zscore(days: DataFrame, rows_back: int = 0) -> Column:
    """Return the z-score used for trading on each row of ``replayed_days``: the latest on-time ``known_zscore``."""
    expanding_window = pair_history_window(days).rowsBetween(
        Window.unboundedPreceding, -rows_back
    )
    return F.last(
        F.when(F.col("on_time"), F.struct("known_zscore")), ignorenulls=True
    ).over(expanding_window)["known_zscore"]


def compute_live_returns(days: DataFrame) -> DataFrame:
    """Compute each pair's corrected ``lsr_sum`` and point-in-time ``live_lsr_sum`` over its ``replayed_days``.

    Both use the corrected spread return, so they differ only in the position held; ``hindsight`` is the
    difference. When a signal is late, the position from the last on-time signal is carried forward. An alert
    is a z-score beyond the entry threshold. It is false if the corrected history has no alert on that side,
    and missed if it appears only in the corrected history.
    """
    pair_window = pair_history_window(days)
    positions = days.withColumns(
        {
            "spread_return": F.coalesce(
                F.col("spreadclose") - F.lag("spreadclose").over(pair_window),
                F.lit(0.0),
            ),
            "holding": -F.lag("zscore").over(pair_window),
            "live_holding": -acted_zscore(days, rows_back=1),
            "side": divergence_side("zscore"),
            "live_side": divergence_side("known_zscore"),
        }
    )
    is_revised = f"coalesce(abs(zscore - known_zscore) > {MIN_REVISION}D, NOT zscore <=> known_zscore)"
    totals = positions.groupBy(*pair_key(days)).agg(
        F.count("*").alias("days"),
        F.expr("count_if(NOT on_time) AS late_days"),
        F.expr(f"count_if(on_time AND {is_revised}) AS revised_days"),
        F.expr("count_if(live_side NOT IN (0, side)) AS false_alerts"),
        F.expr("count_if(side NOT IN (0, live_side)) AS missed_alerts"),
        F.expr("sum(holding * spread_return) AS lsr_sum"),
        F.expr("sum(live_holding * spread_return) AS live_lsr_sum"),
    )
    return totals.drop(TILE).withColumn(
        "hindsight", F.expr("coalesce(lsr_sum, 0D) - coalesce(live_lsr_sum, 0D)")
    )


def with_live_ranks(returns: DataFrame) -> DataFrame:
    """Add each pair's rank by each sum from ``compute_live_returns``: descending, nulls last, ties broken by pair."""
    for metric in ("lsr", "live_lsr"):
        rounded = materialize(
            returns.withColumn("rounded", F.round(f"{metric}_sum", RANK_DECIMALS))
        )
        ranked = with_position(rounded, [F.desc_nulls_last("rounded"), *PAIR], by=[])
        returns = ranked.select(
            *returns.columns, F.col("position").alias(f"{metric}_rank")
        )
    return returns
