"""Monthly pair features.

LSR is the return on a position equal to the spread's negated lagged z-score. It is high if the spread mean-reverts.
ED is the sum of squared differences between the legs, each rebased to its first close of the month. It is low if
they move together. ED is not normalised by the number of days, so it favours short-lived pairs.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from relval.execution import MaterializedFrame, broadcast_if_small
from relval.functions.dates import in_years, truncate_to_month
from relval.functions.month_sums import DAY_COLUMNS, MONTH_SCHEMA, sum_months
from relval.functions.packed_days import DAYS, aggregate_by_month
from relval.functions.pairs import (
    PAIR,
    TILE,
    WHOLE_PAIRS,
    pair_history_window,
    pair_key,
    spread_return,
    squared_gap,
)
from relval.functions.values import positive_or_null
from relval.operators.latest import get_latest_by_key
from relval.operators.spreads import (
    WINDOW_ROWS,
    compute_spreads_near_new_bars,
    without_lead_in,
    zscore,
)

PAIR_MONTH_KEY = ("startofmonth", *PAIR)
# A pair's first LSR term of a year uses a row from the last this many days of the prior year, if one exists.
LOOKBACK_DAYS = 1
MAX_ROWS_PER_MONTH = 31
# Columns that an LSR term needs from the previous row.
_LAG_COLUMNS = ("date", "zscore", "ratiospread")


def _with_holding(
    rows: DataFrame,
    history_window: WindowSpec,
    lookback_days: int,
    **window_columns: Column,
) -> DataFrame:
    """Add lagged columns and the resulting ``holding``, which is null if the previous row predates the year's lookback."""
    lag_columns = {
        f"previous_{name}": F.lag(name).over(history_window) for name in _LAG_COLUMNS
    }
    holding_expr = f"if(year(previous_date + {lookback_days}) >= year(date), -previous_zscore, NULL)"
    return rows.withColumns(lag_columns | window_columns).withColumn(
        "holding", F.expr(holding_expr)
    )


def _with_lsr_terms(
    spreads: DataFrame, lookback_days: int, **window_columns: Column
) -> DataFrame:
    """Add the ``holding`` set on the previous row, the ``spread_return`` since then, and their product ``lsr``.

    Any extra ``window_columns`` over the pair's history are computed in the same pass.
    """
    return (
        _with_holding(
            spreads, pair_history_window(spreads), lookback_days, **window_columns
        )
        .withColumn(
            "spread_return", spread_return("ratiospread", "previous_ratiospread")
        )
        .withColumn("lsr", F.col("holding") * F.col("spread_return"))
    )


def daily_lsr(spreads: DataFrame) -> DataFrame:
    """Compute each pair's daily holding, spread return, their product ``lsr``, and its running sum."""
    running_lsr = F.sum("lsr").over(
        pair_history_window(spreads).rowsBetween(Window.unboundedPreceding, 0)
    )
    terms = _with_lsr_terms(spreads, LOOKBACK_DAYS)
    return terms.select(
        "date",
        *pair_key(spreads),
        "holding",
        "spread_return",
        "lsr",
        running_lsr.alias("running_lsr"),
    )


def monthly_features(
    spreads: DataFrame, *others: Column, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Compute the ``bars`` count, ``lsr``, ``ed`` and any extra aggregates in ``others`` per pair and month.

    LSR is null for a month with no terms. ED is null if a close is missing on the month's first row.
    Packed spreads do not support ``others``. If ``others`` is empty, ``WHOLE_PAIRS`` input is aggregated within
    each partition without a window, and the result also includes ``first_ratio`` and ``opens_year``.
    """
    if DAYS in spreads.columns and not others:
        return _aggregate_packed_days(spreads, lookback_days)
    if WHOLE_PAIRS in spreads.columns and not others:
        return spreads.select(*DAY_COLUMNS).mapInArrow(sum_months, MONTH_SCHEMA)
    # `opens_month` increases across months and decreases within a month, so its running maximum identifies
    # the month's first row. A separate window partitioned by month would require another sort.
    days = spreads.withColumn("startofmonth", truncate_to_month("date")).withColumn(
        "opens_month",
        F.expr("2 * unix_date(startofmonth) - datediff(date, startofmonth)"),
    )
    running_window = pair_history_window(spreads).rowsBetween(
        Window.unboundedPreceding, 0
    )
    first_closes = {
        f"first{leg}": F.max_by(f"close{leg}", "opens_month").over(running_window)
        for leg in (1, 2)
    }
    return (
        _with_lsr_terms(days, lookback_days, **first_closes)
        .groupBy("startofmonth", *pair_key(spreads))
        .agg(
            F.count("*").alias("bars"),
            F.sum("lsr").alias("lsr"),
            F.sum(squared_gap("close1", "first1", "close2", "first2")).alias("ed"),
            *others,
        )
        .drop(TILE)
    )


def _aggregate_packed_days(spreads: DataFrame, lookback_days: int) -> DataFrame:
    """Aggregate packed days within each row, shuffling only one row per pair and year for the year-boundary terms."""
    pair_years = spreads.withColumn("summed", aggregate_by_month(DAYS)).select(
        *PAIR, "summed.*"
    )
    return (
        _with_holding(pair_years, pair_history_window(pair_years), lookback_days)
        .withColumn(
            "opening",
            F.col("holding") * spread_return("first_ratio", "previous_ratiospread"),
        )
        .selectExpr(*PAIR, "opening", "posexplode_outer(months) AS (place, month)")
        .filter("place IS NOT NULL")
        .selectExpr(*PAIR, "month.*", "if(place = 0, opening, NULL) AS first_term")
        .selectExpr(
            *PAIR_MONTH_KEY,
            "bars",
            "coalesce(first_term + lsr, first_term, lsr) + 0D AS lsr",
            "ed",
        )
    )


def compute_features_for_year(
    spreads: DataFrame, year: int, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Compute ``monthly_features`` for one year, reading only the required date range of ``spreads``."""
    year_start = date(year, 1, 1)
    spreads_in_range = spreads.filter(
        F.col("date").between(year_start - timedelta(lookback_days), date(year, 12, 31))
    )
    return monthly_features(spreads_in_range, lookback_days=lookback_days).filter(
        F.col("startofmonth") >= year_start
    )


def compute_features_with_history(
    prior_spreads: DataFrame, spreads: DataFrame, year: int
) -> DataFrame:
    """Compute the same result as ``compute_features_for_year`` from the year's ``spreads`` and separate ``prior_spreads``.

    A union of the two would shuffle every pair-day. Prior rows only affect a pair's first LSR term,
    so that term is added after aggregation.
    """
    year_start = date(year, 1, 1)
    lookback_spreads = prior_spreads.filter(
        F.col("date").between(
            year_start - timedelta(LOOKBACK_DAYS), year_start - timedelta(1)
        )
    )
    latest_prior_spreads = get_latest_by_key(
        lookback_spreads.select(*PAIR, "date", "zscore", "ratiospread"), PAIR, "date"
    )
    first_ratio = F.expr(
        "max(if(previous_date IS NULL, ratiospread, NULL)) AS first_ratio"
    )
    opens_year = F.expr("bool_or(previous_date IS NULL) AS opens_year")
    first_row_aggs = () if WHOLE_PAIRS in spreads.columns else (first_ratio, opens_year)
    first_term = F.when(
        F.col("opens_year"),
        -F.col("zscore") * spread_return("first_ratio", "ratiospread"),
    )
    return (
        monthly_features(spreads, *first_row_aggs)
        .join(broadcast_if_small(latest_prior_spreads), list(PAIR), "left")
        .select(
            *PAIR_MONTH_KEY,
            "bars",
            F.coalesce(first_term + F.col("lsr"), first_term, "lsr").alias("lsr"),
            "ed",
        )
    )


def lsr_feature(
    spreads: DataFrame, year: int, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return only the monthly LSR feature for ``year``."""
    return compute_features_for_year(spreads, year, lookback_days).select(
        *PAIR_MONTH_KEY, "lsr"
    )


def ed_feature(spreads: DataFrame, year: int) -> DataFrame:
    """Return only the monthly ED feature for ``year``."""
    return compute_features_for_year(spreads, year, lookback_days=0).select(
        *PAIR_MONTH_KEY, "ed"
    )


def compute_incremental_monthly_features(
    pairs: DataFrame, series: MaterializedFrame, year: int, window: int = WINDOW_ROWS
) -> DataFrame:
    """Compute ``monthly_features`` for a standalone year, limited to the months that new bars in ``series`` can affect."""
    nearby_spreads = compute_spreads_near_new_bars(
        pairs, series, year, window, margin=MAX_ROWS_PER_MONTH
    )
    # A bar affects the z-scores of `window` rows, and the last of those affects the next row's LSR term.
    is_changed = F.bool_or(F.col("rows_since_new") <= window).alias("changed")
    return (
        monthly_features(nearby_spreads, is_changed).filter("changed").drop("changed")
    )


def compute_lsr_by_window(days: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Count and sum the LSR terms per pair and z-score window, given one year of ``build_pair_days`` output."""
    rolling_stats = {
        f"{name}_{window_rows}": agg_func("spreadclose").over(
            pair_history_window(days).rowsBetween(1 - window_rows, 0)
        )
        for window_rows in windows
        for name, agg_func in (("sma", F.avg), ("sd", F.stddev_samp))
    }
    agg_exprs = (
        f"struct({n}L AS window_rows, count(lsr_{n}) AS terms, sum(lsr_{n}) AS lsr_sum)"
        for n in windows
    )
    return (
        days.withColumns(
            {"spreadclose": F.expr("log1 - log2"), "ratio": F.expr("close1 / close2")}
        )
        .withColumns(
            rolling_stats
            | {"next": F.lead(F.struct("ratio")).over(pair_history_window(days))}
        )
        .transform(without_lead_in)
        .withColumn(
            "next_return",
            F.when(F.isnotnull("next"), spread_return("next.ratio", "ratio")),
        )
        .withColumns(
            {
                f"lsr_{n}": -zscore(f"sma_{n}", f"sd_{n}") * F.col("next_return")
                for n in windows
            }
        )
        .groupBy(*pair_key(days))
        .agg(F.expr(f"array({', '.join(agg_exprs)}) AS totals"))
        .select(*PAIR, F.inline_outer("totals"))
        .select("window_rows", *PAIR, "terms", "lsr_sum")
    )


def compute_valuation_gaps(
    pairs: DataFrame, members: MaterializedFrame, snapshot: DataFrame, year: int
) -> DataFrame:
    """Compute log ratios of the legs' market caps and price multiples from each leg's latest snapshot per month."""
    gap_columns = {
        "size_gap": "marketcap",
        "pb_gap": "pb",
        "pe_gap": "pe",
        "ps_gap": "ps",
    }
    member_snapshots = snapshot.filter(in_years("date", [year])).join(
        members.hinted(), "ticker", "left_semi"
    )
    month_end_snapshots = broadcast_if_small(
        get_latest_by_key(
            member_snapshots.withColumn("startofmonth", truncate_to_month("date")),
            ["ticker", "startofmonth"],
            "date",
        )
    )

    def select_leg_valuations(leg: int) -> DataFrame:
        value_columns = (
            positive_or_null(name).alias(f"{name}{leg}")
            for name in gap_columns.values()
        )
        return month_end_snapshots.select(
            "startofmonth", F.col("ticker").alias(f"stock{leg}"), *value_columns
        )

    return (
        pairs.join(select_leg_valuations(1), "stock1")
        .join(select_leg_valuations(2), ["stock2", "startofmonth"])
        .select(
            *PAIR_MONTH_KEY,
            *(
                F.expr(f"ln({name}1 / {name}2) AS {gap}")
                for gap, name in gap_columns.items()
            ),
        )
    )
