"""Covariance of standardised returns, and forbidden edges of the dependence graph."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relval.execution import (
    MaterializedFrame,
    broadcast_if_small,
    materialize_with_metrics,
)
from relval.functions.matrices import (
    distinct_days,
    to_dense_matrix,
    sort_legs,
    shared_covariance,
)
from relval.functions.pairs import PAIR, explode_legs
from relval.operators.classification import filter_classified
from relval.operators.tiles import map_tiles, map_tiles_between, generate_tiled_pairs

BLOCK_SIZE = 256
COVARIANCE_SCHEMA = (
    "stock1 string, stock2 string, shared_dates bigint, covariance double"
)


def pairwise_covariance(
    series: MaterializedFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Compute the sample covariance of every pair of series, including self-pairs, over their shared dates.

    The result is null with fewer than two shared dates. If the series have gaps, it is not a correlation and
    may exceed 1. Each tile takes four matrix products, whereas a self-join on date would emit a row per pair and day.
    """
    num_blocks = max(1, math.ceil(series.rows / block_size))
    blocked_series = series.frame.withColumn("blocks", F.lit(num_blocks))
    return map_tiles(
        blocked_series, _tile_covariance, COVARIANCE_SCHEMA, tiles=num_blocks**2 // 2
    )


def compute_incremental_covariance(
    changed: MaterializedFrame,
    unchanged: MaterializedFrame,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Compute ``pairwise_covariance`` over both sets of series, only for pairs with at least one changed leg."""
    cross_covariance = map_tiles_between(
        changed, unchanged, _tile_covariance, COVARIANCE_SCHEMA, block_size
    )
    return pairwise_covariance(changed, block_size).union(cross_covariance)


def _tile_covariance(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    calendar = distinct_days(left, right)
    covariance, shared_counts = shared_covariance(
        *to_dense_matrix(left, calendar), *to_dense_matrix(right, calendar)
    )
    row_idx, col_idx = (
        np.triu_indices(len(left))
        if left is right
        else np.indices(shared_counts.shape).reshape(2, -1)
    )
    return pd.DataFrame(
        {
            **sort_legs(
                left["ticker"].to_numpy()[row_idx], right["ticker"].to_numpy()[col_idx]
            ),
            "shared_dates": shared_counts[row_idx, col_idx].astype(np.int64),
            "covariance": np.where(shared_counts >= 2, covariance, np.nan)[
                row_idx, col_idx
            ],
        }
    )


def symmetrize(pairs: DataFrame) -> DataFrame:
    """Mirror pair rows into both triangles of a symmetric matrix, keyed by ``ticker`` and ``partner``."""
    mirrored = pairs.select("*", explode_legs())
    return mirrored.where("leg_sign = 1 OR ticker != partner").drop(*PAIR, "leg_sign")


def build_covariance_matrix(
    covariance: DataFrame, ticker_order: DataFrame
) -> DataFrame:
    """Build the full matrix with one row per ticker, filling null entries with 0 and counting them in ``repaired``."""
    cell = F.struct("partner", F.coalesce("covariance", F.lit(0.0)).alias("value"))
    return (
        symmetrize(covariance)
        .groupBy("ticker")
        .agg(
            F.sort_array(F.collect_list(cell)).alias("cells"),
            F.count_if(F.isnull("covariance")).alias("repaired"),
        )
        .join(ticker_order, "ticker")
        .selectExpr(
            "ticker", "position AS row_index", "cells.value AS entries", "repaired"
        )
    )


def build_pairwise_sectors(sectors: DataFrame, tickers: DataFrame) -> DataFrame:
    """Return the sector and industry of both legs for every pair of classified ``tickers``."""
    classified_tickers = materialize_with_metrics(
        filter_classified(sectors).join(tickers, "ticker", "left_semi")
    )
    return generate_tiled_pairs(classified_tickers).select(
        *PAIR, "sector1", "industry1", "sector2", "industry2"
    )


def find_forbidden_edges(covariance: DataFrame, sectors: DataFrame) -> DataFrame:
    """Find pairs with mismatched classifications or null covariance. Unclassified tickers never count as a mismatch."""
    classifications = broadcast_if_small(filter_classified(sectors))
    edges = covariance.where("stock1 != stock2")
    for leg in (1, 2):
        edges = edges.join(
            classifications.toDF(f"stock{leg}", f"sector{leg}", f"industry{leg}"),
            f"stock{leg}",
            "left",
        )
    return edges.selectExpr(
        *PAIR,
        "coalesce(sector1 != sector2 OR industry1 != industry2, false) AS cross_group",
        "covariance IS NULL AS missing_covariance",
    ).where("cross_group OR missing_covariance")
