"""Filter, standardise and reshape daily returns for matrix operations.

Inputs have ``ticker``, ``date`` and ``daily_returns`` columns. Non-finite returns are represented as null.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relval.execution import (
    MaterializedFrame,
    broadcast_if_small,
    materialize_with_metrics,
)
from relval.functions.matrices import to_dense_matrix
from relval.operators.ordering import with_position

# Minimum number of distinct dates for a ticker to be included in the dependence graph.
MIN_HISTORY = 500


def get_tickers_with_min_history(
    returns: DataFrame, min_dates: int = MIN_HISTORY
) -> DataFrame:
    """Return the tickers with at least ``min_dates`` distinct dates, including dates with null returns.

    Dates are counted using 64-day bitmaps, which deduplicates them without shuffling full rows.
    """
    return (
        returns.groupBy("ticker", F.expr("shiftright(unix_date(date), 6)"))
        .agg(F.expr("bit_or(shiftleft(1L, unix_date(date) & 63)) AS days"))
        .groupBy("ticker")
        .agg(F.sum(F.bit_count("days")).alias("dates"))
        .where(F.col("dates") >= min_dates)
        .select("ticker")
    )


def filter_min_history(returns: DataFrame, min_dates: int = MIN_HISTORY) -> DataFrame:
    """Return deduplicated rows for the tickers selected by ``get_tickers_with_min_history``."""
    return returns.join(
        broadcast_if_small(get_tickers_with_min_history(returns, min_dates)),
        "ticker",
        "left_semi",
    ).distinct()


def filter_min_returns(
    returns: DataFrame, min_returns: int, period_cols: Sequence[str]
) -> DataFrame:
    """Keep the rows of each ticker and period that has at least ``min_returns`` non-null returns."""
    with_counts = returns.withColumn(
        "returns",
        F.count("daily_returns").over(Window.partitionBy(*period_cols, "ticker")),
    )
    return with_counts.where(F.col("returns") >= min_returns).drop("returns")


def standardize_returns(
    returns: DataFrame, period_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the z-score ``z`` using each ticker's mean and sample standard deviation; null for constant returns.

    ``returns`` must be deduplicated. Each period identified by ``period_cols`` is standardised separately.
    """
    ticker_window = Window.partitionBy(*period_cols, "ticker")
    value = F.col("daily_returns")
    z = F.try_divide(
        value - F.avg(value).over(ticker_window),
        F.stddev_samp(value).over(ticker_window),
    )
    return returns.withColumn(
        "z",
        F.when(F.min(value).over(ticker_window) < F.max(value).over(ticker_window), z),
    )


def pack_series(
    df: DataFrame, value_col: str, period_cols: Sequence[str] = ()
) -> DataFrame:
    """Collect each ticker's non-null ``values`` and their epoch ``days`` into arrays sorted by date."""
    entry = F.when(
        F.col(value_col).isNotNull(),
        F.struct(F.unix_date("date").alias("day"), F.col(value_col).alias("value")),
    )
    return (
        df.groupBy(*period_cols, "ticker")
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .selectExpr(
            *period_cols, "ticker", "entries.day AS days", "entries.value AS values"
        )
    )


def build_standardized_series(
    returns: DataFrame, period_cols: Sequence[str] = ()
) -> MaterializedFrame:
    """Pack each ticker's z-scores into arrays. A ticker with no z-scores keeps a row with empty arrays."""
    return materialize_with_metrics(
        pack_series(standardize_returns(returns, period_cols), "z", period_cols)
    )


def to_unit_vectors(series: DataFrame) -> DataFrame:
    """Convert each non-empty series to a unit ``vector`` over the union of all days, filling missing days with 0."""
    days = series.select(F.explode("days").alias("day")).distinct()
    calendar = np.sort([row.day for row in days.collect()])

    def to_vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values, _ = to_dense_matrix(batch, calendar)
            yield batch[["ticker"]].assign(
                vector=list(values / np.linalg.norm(values, axis=1, keepdims=True))
            )

    return series.where("size(days) > 0").mapInPandas(
        to_vectors, "ticker string, vector array<double>"
    )


def build_ticker_order(df: DataFrame) -> DataFrame:
    """Return each ticker's 1-based matrix ``position`` in binary sort order, and the ticker count as ``group_size``."""
    return with_position(df.select("ticker").distinct(), ["ticker"], [])


def returns_matrix(returns: DataFrame, ticker_order: DataFrame) -> DataFrame:
    """Build one row per date with an array of returns in ``ticker_order``, using null for missing returns."""
    padded_returns_sql = """concat(
        flatten(transform(cells, (cell, i) -> concat(
            array_repeat(double(NULL), int(cell.position - coalesce(get(cells, i - 1).position, 0) - 1)),
            array(cell.daily_returns)))),
        array_repeat(double(NULL), int(width - element_at(cells, -1).position)))"""
    return (
        returns.join(broadcast_if_small(ticker_order), "ticker")
        .groupBy("date")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "daily_returns"))).alias(
                "cells"
            ),
            F.max("group_size").alias("width"),
            F.count("daily_returns").alias("observed"),
        )
        .select("date", F.expr(padded_returns_sql).alias("ticker_returns"), "observed")
    )


def unpivot_matrix(
    matrix: DataFrame,
    ticker_order: DataFrame,
    array_col: str,
    ticker_col: str,
    value_col: str,
) -> DataFrame:
    """Explode ``array_col`` into one row per element, including nulls, with its ticker in ``ticker_col``."""
    id_cols = [column for column in matrix.columns if column != array_col]
    tickers = broadcast_if_small(
        ticker_order.select(
            (F.col("position") - 1).alias("_index"), F.col("ticker").alias(ticker_col)
        )
    )
    cells = matrix.select(*id_cols, F.posexplode(array_col).alias("_index", value_col))
    return cells.join(tickers, "_index").select(*id_cols, ticker_col, value_col)
