"""Daily spreads of pairs and their rolling z-scores.

Pair-days are the largest dataset, so they are never shuffled here. Each ticker's closes for a year
are packed into one row (``build_price_series``). The narrow pairs table is partitioned across the cluster
and joined to those rows before each pair is exploded into daily rows (``build_pair_days``). These stay
in the pair's partition, so downstream windows and aggregations by ``pair_key`` need no shuffle either.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relval.execution import MaterializedFrame, materialize_with_metrics
from relval.functions.dates import in_years
from relval.functions.packed_days import DAYS, add_rolling_zscores, align_leg_prices
from relval.functions.pairs import TILE, pair_history_window, pair_key
from relval.functions.values import positive_or_null
from relval.operators.tiles import attach_legs
from relval.operators.universe import MEMBER_KEY, get_paired_members

# Z-score window size in rows, and months of prior data used to warm up each year's first windows.
WINDOW_ROWS = 20
LEAD_IN_MONTHS = 1
# Smaller standard deviations are floating-point noise from exactly proportional prices and are treated as 0.
MIN_DEVIATION = 1e-12
# Larger windows use Spark window functions, as unrolled lookups generate too much code for the JVM to compile well.
MAX_LOOKUPS = 24


def build_price_series(
    prices: DataFrame,
    members: MaterializedFrame,
    years: Sequence[int],
    lead_in_months: int = LEAD_IN_MONTHS,
    is_new: Column | None = None,
) -> MaterializedFrame:
    """Build one row per member and year in ``years``, holding its bars for that year and the lead-in period.

    ``dates`` lists the dates with a bar, and ``new_dates`` those whose bar matches ``is_new``. ``closes`` and
    their ``logs`` are indexed by calendar days since the first date. The ``unusable_bars`` metric
    counts the bars without a positive close.
    """
    packed = (
        prices.filter(in_years("date", years, lead_in_months))
        .join(members.hinted().select("ticker"), "ticker", "left_semi")
        .join(members.hinted().select(*MEMBER_KEY), "ticker")
        .filter(
            f"universeyear BETWEEN year(date) AND year(add_months(date, {lead_in_months}))"
        )
        .groupBy(*MEMBER_KEY)
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("date", positive_or_null("close").alias("close"))
                )
            ).alias("bars"),
            F.collect_list(
                F.when(F.lit(False) if is_new is None else is_new, F.col("date"))
            ).alias("new_dates"),
            F.count_if(positive_or_null("close").isNull()).alias("unusable"),
        )
    )
    closes_sql = """flatten(transform(
        bars, (bar, i) -> array_repeat(bar.close, coalesce(datediff(bar.date, get(bars, i - 1).date), 1))))"""
    series = packed.selectExpr(
        *MEMBER_KEY,
        "bars.date AS dates",
        "new_dates",
        "unusable",
        f"{closes_sql} AS closes",
    )
    return materialize_with_metrics(
        series.withColumn("logs", F.expr("transform(closes, close -> ln(close))")),
        unusable_bars=F.expr("coalesce(sum(unusable), 0)"),
    )


def _align_pair_series(
    pairs: DataFrame,
    series: MaterializedFrame,
    pair_count: int | None = None,
    in_order: bool = False,
) -> DataFrame:
    """Return one row per pair and year with both legs' series and the ``shared`` dates on which both have a bar."""
    legs = attach_legs(
        pairs,
        series,
        ["dates", "new_dates", "closes", "logs"],
        ["universeyear"],
        pair_count,
        in_order,
    )
    return legs.withColumn("shared", F.array_intersect("dates1", "dates2"))


def _explode_shared_dates(aligned: DataFrame, *extra_exprs: str) -> DataFrame:
    """Explode each aligned pair into one row per ``shared`` date, with both legs' values."""

    def leg_value_sql(name: str, leg: int, date_col: str) -> str:
        return f"{name}s{leg}[datediff({date_col}, dates{leg}[0])]"

    # Log spreads are finite, so NaN is a safe sentinel for missing values. Nullable arithmetic is much slower.
    log_spread_sql = f"coalesce({leg_value_sql('log', 1, 'day')} - {leg_value_sql('log', 2, 'day')}, double('NaN'))"
    padded_spreads_sql = f"concat(array_repeat(double('NaN'), {MAX_LOOKUPS}), transform(shared, day -> {log_spread_sql}))"
    days = (
        aligned.withColumn("log_spreads", F.expr(padded_spreads_sql))
        .withColumn("place", F.expr("explode_outer(sequence(0, size(shared) - 1))"))
        .withColumn("date", F.expr("get(shared, place)"))
        .filter("date IS NOT NULL")
    )
    leg_exprs = (
        f"{leg_value_sql(name, leg, 'date')} AS {name}{leg}"
        for name in ("close", "log")
        for leg in (1, 2)
    )
    return days.selectExpr(
        "universeyear",
        "date",
        *pair_key(days),
        *leg_exprs,
        "log_spreads",
        "place",
        *extra_exprs,
    )


def build_pair_days(
    pairs: DataFrame,
    series: MaterializedFrame,
    *extra_exprs: str,
    packed: bool = False,
    pair_count: int | None = None,
    in_order: bool = False,
) -> DataFrame:
    """Return each pair's closes and log closes for every date on which both legs have a bar, including the lead-in.

    Each row also has its index among those dates (``place``) and the full ``log_spreads`` array, left-padded with
    ``MAX_LOOKUPS`` NaNs; drop both before writing. ``extra_exprs`` are additional SQL expressions over ``date`` and
    the columns of ``pairs``. Partitions are sized for ``pair_count`` pairs, by default all that the series can form.

    Set ``packed`` to keep one row per pair and year when the result only passes through ``compute_rolling_spreads``
    into monthly feature aggregation. With ``in_order``, a year's rows are ordered by pair and date within each
    partition, although only the pairs are explicitly sorted.
    """
    aligned = _align_pair_series(pairs, series, pair_count, in_order)
    if packed:
        days = align_leg_prices(
            "universeyear", "dates1", "closes1", "dates2", "closes2"
        )
        return aligned.withColumn(DAYS, days).selectExpr(
            "universeyear", *pair_key(aligned), DAYS, *extra_exprs
        )
    return _explode_shared_dates(aligned, *extra_exprs)


def without_lead_in(days: DataFrame) -> DataFrame:
    return days.filter("year(date) = universeyear").drop("universeyear")


def compute_rolling_spreads(
    days: DataFrame, years: Sequence[int], window: int = WINDOW_ROWS
) -> DataFrame:
    """Compute the price ratio, log spread, and rolling mean, standard deviation and z-score for ``years``.

    ``days`` is the output of ``build_pair_days``. Lead-in rows only warm up the windows. A day without a valid
    close still occupies a row in the window. Packed input stays packed, with its closes and z-scores.
    """
    if DAYS in days.columns:
        return days.withColumn(
            DAYS, add_rolling_zscores(DAYS, window, MIN_DEVIATION)
        ).drop("universeyear")
    return without_lead_in(_compute_rolling_stats(days, years, window))


def _compute_rolling_stats(
    days: DataFrame, years: Sequence[int], window: int
) -> DataFrame:
    daily_spreads = days.selectExpr(
        "* EXCEPT (log1, log2)",
        "close1 / close2 AS ratiospread",
        "log1 - log2 AS spreadclose",
    )
    if window <= MAX_LOOKUPS:
        stats = _with_moments_from_arrays(daily_spreads, window)
    else:
        # For a single year, sort by pair and date only so that downstream windows can reuse the sort order.
        pair_window = Window.partitionBy(
            *pair_key(days), *(["universeyear"] if len(years) > 1 else [])
        ).orderBy("date")
        rolling_window = pair_window.rowsBetween(1 - window, 0)
        stats = daily_spreads.drop("log_spreads").withColumns(
            {
                "sma20": F.avg("spreadclose").over(rolling_window),
                "sd20": F.stddev_samp("spreadclose").over(rolling_window),
            }
        )
    return stats.drop("place").withColumns(
        {"sd20": zero_small_deviation("sd20"), "zscore": zscore("sma20", "sd20")}
    )


def _with_moments_from_arrays(days: DataFrame, window: int) -> DataFrame:
    """Add ``sma20`` and ``sd20`` over the last ``window`` log spreads, using code-generated arithmetic and no sort."""
    lag_exprs = {
        f"back{lag}": f"recent[{window - 1 - lag}]" for lag in reversed(range(window))
    }

    def sum_over_lags(template: str) -> str:
        return " + ".join(template.format(name) for name in lag_exprs)

    variance_sql = f"if(usable > 1, ({sum_over_lags('nanvl(({0} - mean) * ({0} - mean), 0D)')}) / (usable - 1), NULL)"
    return (
        # Constant indices into a slice generate much less code than indices computed per row.
        days.withColumn(
            "recent",
            F.expr(f"slice(log_spreads, place + {MAX_LOOKUPS + 2 - window}, {window})"),
        )
        .selectExpr("*", *(f"{expr} AS {name}" for name, expr in lag_exprs.items()))
        .withColumn("usable", F.expr(sum_over_lags("double(NOT isnan({0}))")))
        .withColumn(
            "mean",
            F.expr(
                f"coalesce(try_divide({sum_over_lags('nanvl({0}, 0D)')}, usable), 0D)"
            ),
        )
        # The generator prevents Spark from inlining these expressions into downstream filters.
        .selectExpr(
            "*",
            f"inline_outer(array(struct(if(usable > 0, mean, NULL) AS sma20, sqrt({variance_sql}) AS sd20)))",
        )
        .select(*days.drop("log_spreads").columns, "sma20", "sd20")
    )


def zero_small_deviation(stddev_col: str) -> Column:
    return F.expr(f"if({stddev_col} < {MIN_DEVIATION}, 0D, {stddev_col})")


def zscore(mean_col: str, stddev_col: str) -> Column:
    """Return the z-score of ``spreadclose``, or null if the standard deviation is null or below ``MIN_DEVIATION``."""
    return F.try_divide(
        F.col("spreadclose") - F.col(mean_col), zero_small_deviation(stddev_col)
    )


def spreads(
    pairs: DataFrame,
    prices: DataFrame,
    years: Sequence[int],
    window: int = WINDOW_ROWS,
    lead_in_months: int = LEAD_IN_MONTHS,
) -> DataFrame:
    """Compute each pair's spread for every date in its ``universeyear`` on which both legs have a bar."""
    series = build_price_series(
        prices, get_paired_members(pairs), years, lead_in_months
    )
    return compute_rolling_spreads(build_pair_days(pairs, series), years, window).drop(
        TILE
    )


def compute_spreads_near_new_bars(
    pairs: DataFrame,
    series: MaterializedFrame,
    year: int,
    window: int = WINDOW_ROWS,
    margin: int = 0,
    pair_count: int | None = None,
) -> DataFrame:
    """Compute a year's spreads around each pair's new bars, with ``rows_since_new`` counted from the last new bar.

    Only that date range is exploded. It extends ``window - 1 + margin`` rows before the first new bar and
    after the last. Rows before the first new bar serve as warm-up and may have truncated windows.
    """
    padding_rows = window - 1 + margin
    affected_ranges = (
        _align_pair_series(pairs, series, pair_count)
        .filter("size(new_dates1) + size(new_dates2) > 0")
        .withColumn(
            "new", F.expr("array_intersect(shared, concat(new_dates1, new_dates2))")
        )
        .withColumn(
            "start",
            F.expr(
                f"greatest(array_position(shared, array_min(new)) - {padding_rows}, 1)"
            ),
        )
        .withColumn(
            "stop", F.expr(f"array_position(shared, array_max(new)) + {padding_rows}")
        )
        .withColumn(
            "shared", F.expr("slice(shared, int(start), int(stop - start + 1))")
        )
    )
    days = _compute_rolling_stats(
        _explode_shared_dates(
            affected_ranges, "place AS row", "array_contains(new, date) AS is_new"
        ),
        [year],
        window,
    )
    expanding_window = pair_history_window(days).rowsBetween(
        Window.unboundedPreceding, 0
    )
    rows_since_new = F.col("row") - F.max(F.when(F.col("is_new"), F.col("row"))).over(
        expanding_window
    )
    return without_lead_in(
        days.withColumn("rows_since_new", rows_since_new).drop("row", "is_new")
    )


def compute_incremental_spreads(
    pairs: DataFrame,
    series: MaterializedFrame,
    year: int,
    window: int = WINDOW_ROWS,
    pair_count: int | None = None,
) -> DataFrame:
    """Compute the spread rows whose window contains a new bar, with partitions sized for ``pair_count`` pairs."""
    candidates = compute_spreads_near_new_bars(
        pairs, series, year, window, pair_count=pair_count
    )
    return candidates.filter(F.col("rows_since_new") < window).drop("rows_since_new")
