"""Data quality checks for the market data that the loads depend on."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from relval.execution import broadcast_if_small, materialize, scratch_table, union_all
from relval.functions.dates import year_of
from relval.functions.values import (
    finite_or_null,
    flag,
    positive_or_null,
    has_multiple_values,
)
from relval.operators.latest import get_latest_by_high_cardinality_key
from relval.operators.ordering import with_previous
from relval.operators.prices import BAR_KEY

MIN_STALE_BARS = 5
RETURN_TOLERANCE = 0.001
# Relative changes in the adjustment factor: below MIN_ADJUSTMENT is rounding noise, above MIN_SPLIT is a split.
MIN_ADJUSTMENT = 0.002
MIN_SPLIT = 0.2


def _ticker_history_window() -> WindowSpec:
    return Window.partitionBy("ticker").orderBy("date")


def build_source_quality_report(
    deliveries: DataFrame, snapshot: DataFrame, returns: DataFrame, tickers: DataFrame
) -> DataFrame:
    """Count duplicate, superseded, unknown-ticker, null and invalid rows for each raw source and year."""
    ticker_counts = union_all(
        [
            _compute_ticker_quality(
                "daily_prices",
                deliveries,
                ["received_at"],
                "close",
                positive_or_null("close").isNotNull(),
            ),
            _compute_ticker_quality(
                "daily_snapshot",
                snapshot,
                [],
                "marketcap",
                positive_or_null("marketcap").isNotNull(),
            ),
            _compute_ticker_quality(
                "stock_returns",
                returns,
                [],
                "daily_returns",
                finite_or_null("daily_returns") >= -1,
            ),
        ]
    )
    return (
        ticker_counts.join(
            tickers.select("ticker", F.lit(True).alias("known")), "ticker", "left"
        )
        .groupBy("source", "year")
        .agg(
            F.expr("sum(delivered) AS total_rows"),
            F.expr("sum(delivered - versions) AS repeated_rows"),
            F.expr("sum(versions - dates) AS superseded_rows"),
            F.expr("sum(if(known, 0, delivered)) AS unknown_ticker_rows"),
            F.expr("sum(delivered - filled) AS null_rows"),
            F.expr("sum(filled - valid) AS invalid_rows"),
        )
    )


def _compute_ticker_quality(
    source: str,
    df: DataFrame,
    version_columns: Sequence[str],
    value_column: str,
    is_valid: Column,
) -> DataFrame:
    """Count rows by ticker and month. Distinct dates are counted with a bitmask to allow partial aggregation."""
    counts = {
        "delivered": F.lit(1),
        "filled": flag(F.col(value_column).isNotNull()),
        "valid": flag(is_valid),
    }
    sums = [F.sum(name).alias(name) for name in counts]
    df = df.withColumns(counts)
    if version_columns:
        df = df.groupBy(*BAR_KEY, *version_columns).agg(*sums)
    date_count = F.expr("bigint(bit_count(bit_or(shiftleft(1L, day(date)))))")
    return (
        df.groupBy(
            "ticker", year_of("date").alias("year"), F.month("date").alias("month")
        )
        .agg(
            *sums,
            date_count.alias("dates"),
            (F.count("*") if version_columns else date_count).alias("versions"),
        )
        .withColumn("source", F.lit(source))
    )


def find_price_gaps(deliveries: DataFrame) -> DataFrame:
    """Find runs of missing trading dates within each ticker's history. A trading date is any date with a bar."""
    # Reduce each ticker-month to a bitmask of days before the shuffle.
    monthly_masks = deliveries.groupBy(
        "ticker", F.trunc("date", "month").alias("month")
    ).agg(F.expr("bit_or(shiftleft(1L, day(date) - 1)) AS days"))
    monthly_masks = materialize(monthly_masks)

    def explode_dates(masks: DataFrame) -> DataFrame:
        days = masks.withColumn("day", F.expr("explode(sequence(0, 30))")).filter(
            "getbit(days, day) = 1"
        )
        return days.withColumn("date", F.date_add("month", "day"))

    # One row per trading date, so it can be numbered in one task and broadcast.
    calendar = explode_dates(
        monthly_masks.groupBy("month").agg(F.bit_or("days").alias("days"))
    ).select(
        "date", F.row_number().over(Window.orderBy("date")).cast("long").alias("number")
    )
    ticker_window = _ticker_history_window()
    return (
        explode_dates(monthly_masks.repartition("ticker"))
        .join(F.broadcast(calendar), "date")
        .select(
            "ticker",
            F.lag("date").over(ticker_window).alias("last_seen"),
            F.col("date").alias("next_seen"),
            (F.col("number") - F.lag("number").over(ticker_window) - 1).alias(
                "missing_days"
            ),
        )
        .filter("missing_days > 0")
    )


def find_stale_price_runs(
    prices: DataFrame, min_bars: int = MIN_STALE_BARS
) -> DataFrame:
    """Find runs of at least ``min_bars`` consecutive bars with exactly the same close."""
    ticker_window = _ticker_history_window()
    is_run_start = 1 - flag(F.col("close") == F.lag("close").over(ticker_window))
    return (
        prices.withColumn(
            "run",
            F.sum(is_run_start).over(
                ticker_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .filter("close IS NOT NULL")
        .groupBy("ticker", "run")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.max("close").alias("close"),
            F.count("*").alias("bars"),
            F.count_if(F.col("volume") == 0).alias("zero_volume_bars"),
        )
        .filter(F.col("bars") >= min_bars)
        .drop("run")
    )


def summarize_price_revisions(deliveries: DataFrame) -> DataFrame:
    """Summarize the number and size of close revisions for each bar with multiple versions."""
    bars = deliveries.groupBy(*BAR_KEY).agg(
        has_multiple_values("received_at").alias("revised")
    )
    # Few bars are ever revised, but a single bar may have any number of versions.
    revised = deliveries.join(
        broadcast_if_small(bars.filter("revised")), list(BAR_KEY), "left_semi"
    )
    versions = scratch_table(
        revised.select(
            *BAR_KEY, "received_at", positive_or_null("close").alias("close")
        )
    )
    return (
        with_previous(versions.distinct(), ["received_at"], BAR_KEY, ["close"])
        .groupBy(*BAR_KEY)
        .agg(
            F.count("*").alias("versions"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
            F.min_by("close", "received_at").alias("first_close"),
            F.max_by("close", "received_at").alias("last_close"),
            F.expr(
                "count_if(previous IS NOT NULL AND NOT close <=> previous.close) AS close_changes"
            ),
            F.expr("max(abs(close - previous.close)) AS largest_step"),
        )
    )


def reconcile_returns(
    prices: DataFrame, returns: DataFrame, tolerance: float = RETURN_TOLERANCE
) -> DataFrame:
    """Find the days on which the price-implied and reported returns differ, or one of them is missing."""
    previous_close = F.lag("close").over(_ticker_history_window())
    implied = prices.select(
        *BAR_KEY, (F.col("close") / previous_close - 1).alias("price_return")
    )
    reported = returns.select(*BAR_KEY, F.col("daily_returns").alias("reported_return"))
    issue = (
        F.when(F.isnull("reported_return"), "no_reported_return")
        .when(F.isnull("price_return"), "no_price_return")
        .when(
            F.abs(F.col("price_return") - F.col("reported_return")) > tolerance,
            "differs",
        )
    )
    # Match the two sources in a single aggregation. Task size is bounded for both, regardless of rows per file.
    return (
        union_all(
            [
                implied.dropna(),
                get_latest_by_high_cardinality_key(
                    reported.dropna(), BAR_KEY, "reported_return"
                ),
            ]
        )
        .groupBy(*BAR_KEY)
        .agg(
            F.max("price_return").alias("price_return"),
            F.max("reported_return").alias("reported_return"),
        )
        .withColumn("issue", issue)
        .filter("issue IS NOT NULL")
    )


def detect_adjustment_events(prices: DataFrame) -> DataFrame:
    """Infer splits and dividends from jumps in the ratio of the adjusted to the unadjusted close."""
    ticker_window = _ticker_history_window()
    jump = F.col("jump")
    event_type = (
        F.when(jump > 1 + MIN_SPLIT, "split")
        .when(jump > 1, "dividend")
        .when(jump < 1 - MIN_SPLIT, "reverse_split")
        .otherwise("other")
    )
    return (
        prices.filter("close > 0 AND unadjusted_close > 0")
        .withColumn("factor", F.col("close") / F.col("unadjusted_close"))
        .select(
            *BAR_KEY,
            F.lag("date").over(ticker_window).alias("previous_date"),
            "factor",
            F.try_divide("factor", F.lag("factor").over(ticker_window)).alias("jump"),
        )
        .filter(~jump.between(1 - MIN_ADJUSTMENT, 1 + MIN_ADJUSTMENT))
        .withColumn("kind", event_type)
    )
