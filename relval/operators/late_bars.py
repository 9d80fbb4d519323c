"""Attribute live signal errors to late or corrected bars, so that they can be reported to the vendor.

A bar is *faulty* at a cutoff if it has not arrived yet or its close differs from the final value.
A live signal can only differ from the corrected one if its window contains a faulty bar. Such bars are rare,
so each is mapped forward to the signals it affected instead of scanning every signal's window.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relval.execution import MaterializedFrame, materialize_with_metrics
from relval.functions.dates import in_years
from relval.functions.pairs import TILE, pair_key
from relval.operators.signals import divergence_side
from relval.operators.spreads import WINDOW_ROWS
from relval.operators.tiles import attach_legs


def find_faulty_intervals(vintages: DataFrame) -> MaterializedFrame:
    """Return each ticker's bar ``dates`` and faulty intervals (``spells``) from ``build_bar_vintages`` output.

    An interval covers the cutoffs from ``since`` (inclusive) to ``until`` (exclusive), when its ``bar`` was either
    ``missing`` or had a close that was later corrected. A bar may be correct between two of its intervals.
    """
    version_window = Window.partitionBy("ticker", "date").orderBy("known_on")
    final_log_close = F.last("log").over(
        version_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    missing_interval = (
        "struct(ticker, date AS bar, date AS since, known_on AS until, true AS missing)"
    )
    misstated_interval = "struct(ticker, date AS bar, known_on AS since, replaced_on AS until, false AS missing)"
    return materialize_with_metrics(
        vintages.repartition("ticker")
        .withColumn("is_first", F.row_number().over(version_window) == 1)
        .withColumns(
            {
                "replaced_on": F.lead("known_on").over(version_window),
                "final": final_log_close,
            }
        )
        .groupBy("ticker")
        .agg(
            F.sort_array(F.collect_set("date")).alias("dates"),
            F.concat(
                F.expr(
                    f"collect_list(if(is_first AND known_on > date, {missing_interval}, NULL))"
                ),
                F.expr(f"collect_list(if(log <=> final, NULL, {misstated_interval}))"),
            ).alias("spells"),
        )
    )


def find_alert_errors(replay_df: DataFrame) -> DataFrame:
    """Collect the dates of ``false_alerts`` and ``missed_alerts`` for each pair in ``replayed_days`` output.

    An alert on the wrong side counts as both false and missed.
    """
    return (
        replay_df.withColumns(
            {
                "side": divergence_side("zscore"),
                "live_side": divergence_side("known_zscore"),
            }
        )
        .groupBy(*pair_key(replay_df))
        .agg(
            F.expr(
                "collect_list(if(live_side NOT IN (0, side), date, NULL)) AS false_alerts"
            ),
            F.expr(
                "collect_list(if(side NOT IN (0, live_side), date, NULL)) AS missed_alerts"
            ),
        )
        .drop(TILE)
    )


def find_affected_signals(
    pairs: DataFrame, intervals: MaterializedFrame, year: int, window: int = WINDOW_ROWS
) -> DataFrame:
    """Explode ``pairs`` to one row per signal ``day`` in ``year`` and ``bar`` that was faulty in its window that day.

    Windows are based on the corrected history, so a bar on a date missing from the other leg affects no signals.
    """
    legs = attach_legs(pairs, intervals, ["dates", "spells"])
    return (
        legs.withColumn("shared", F.array_intersect("dates1", "dates2"))
        .selectExpr("*", "inline_outer(concat(spells1, spells2))")
        .withColumn("row", F.array_position("shared", F.col("bar")).cast("int"))
        .withColumn(
            "day",
            F.expr(f"explode_outer(if(row > 0, slice(shared, row, {window}), NULL))"),
        )
        .filter(in_years("day", [year]) & F.expr("since <= day AND day < until"))
        .drop(
            "dates1", "dates2", "spells1", "spells2", "shared", "row", "since", "until"
        )
    )


def compute_bar_impact(
    replay_df: DataFrame,
    intervals: MaterializedFrame,
    year: int,
    window: int = WINDOW_ROWS,
) -> DataFrame:
    """Count the signals in ``replayed_days`` output that each faulty bar affected, up to its ``last_signal``.

    ``missing_signals`` were computed without the bar and ``misstated_signals`` with an incorrect close.
    ``false_alerts`` and ``missed_alerts`` count those with an alert error. Each such signal is attributed equally
    to the faulty bars in its window, so ``blame`` sums to the number of signals with an alert error.
    """
    affected_signals = find_affected_signals(
        find_alert_errors(replay_df), intervals, year, window
    )
    error_flags = (
        f"array_contains({error_type}_alerts, day) AS is_{error_type}"
        for error_type in ("false", "missed")
    )
    return (
        affected_signals.selectExpr(
            *pair_key(affected_signals),
            "day",
            "ticker",
            "bar AS date",
            "missing",
            *error_flags,
        )
        .withColumn(
            "culprits",
            F.count("*").over(Window.partitionBy(*pair_key(affected_signals), "day")),
        )
        .groupBy("ticker", "date")
        .agg(
            F.max("day").alias("last_signal"),
            F.expr("count_if(missing) AS missing_signals"),
            F.expr("count_if(NOT missing) AS misstated_signals"),
            F.expr("count_if(is_false) AS false_alerts"),
            F.expr("count_if(is_missed) AS missed_alerts"),
            F.expr("sum(if(is_false OR is_missed, 1 / culprits, 0D)) AS blame"),
        )
    )
