"""Column expressions for stock pairs. ``stock1`` precedes ``stock2`` in byte order."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from relval.functions.values import flag

PAIR = ("stock1", "stock2")
# If this column is present, the DataFrame is partitioned by it and each pair belongs to exactly one tile.
TILE = "tile"
# If this column is present, the data covers one year and each partition holds all rows for a bounded number of pairs.
WHOLE_PAIRS = "whole_pairs"
FLAGS = ("issamesector", "issameindustry", "isdelisted")


def pair_key(df: DataFrame) -> tuple[str, ...]:
    """Return a pair's key columns, including the tile if present so that grouping ``df`` avoids a shuffle."""
    return (*PAIR, TILE) if TILE in df.columns else PAIR


def pair_history_window(df: DataFrame) -> WindowSpec:
    """Return a per-pair window ordered by date. Each pair has one row per day, which bounds the partition size."""
    return Window.partitionBy(*pair_key(df)).orderBy("date")


def pair_flags() -> list[Column]:
    """Derive the ``FLAGS`` columns from each leg's sector, industry and isdelisted. Nulls never match."""
    return [
        flag(F.col("sector1") == F.col("sector2")).alias("issamesector"),
        flag(F.col("industry1") == F.col("industry2")).alias("issameindustry"),
        flag(F.col("isdelisted1") | F.col("isdelisted2")).alias("isdelisted"),
    ]


def explode_legs() -> Column:
    """Explode a pair into one row per leg, with ``ticker``, ``partner`` and ``leg_sign`` (1 or -1)."""
    return F.expr(
        "inline(array(struct(stock1 AS ticker, stock2 AS partner, 1 AS leg_sign),"
        " struct(stock2 AS ticker, stock1 AS partner, -1 AS leg_sign)))"
    )


def spread_return(ratio: Column | str, previous_ratio: Column | str) -> Column:
    """Compute the log return of the price ratio since the previous row, or 0 if either ratio is null."""
    return F.coalesce(F.ln(ratio) - F.ln(previous_ratio), F.lit(0.0))


def squared_gap(
    close1: Column | str,
    first_close1: Column | str,
    close2: Column | str,
    first_close2: Column | str,
) -> Column:
    """Compute the daily ED term: the squared difference between the legs, each rebased to its first close."""
    diff = F.try_divide(close1, first_close1) - F.try_divide(close2, first_close2)
    return diff * diff
