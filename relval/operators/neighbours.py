"""Approximate similarity search across the whole market, where comparing all pairs of stocks is too expensive."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relval.execution import (
    MaterializedFrame,
    materialize,
    materialize_with_metrics,
    estimate_task_count,
)
from relval.functions.dates import truncate_to_month
from relval.functions.matrices import sort_legs, argsmallest_per_row, squared_distances
from relval.functions.pairs import PAIR
from relval.functions.values import hash_fraction
from relval.operators.tiles import (
    attach_legs,
    compute_block_counts,
    ticker_block_id,
    explode_block_ids,
    map_tiles,
)

NUM_PARTNERS = 5
# With this many cells probed, about 99% of the results are true nearest neighbours.
PROBED_CELLS = 8
MIN_CELLS = 32
MAX_CELLS = 4096
PATH_BLOCK_SIZE = 2048
PATHS_PER_TASK = 50_000

MIN_CORRELATION = 0.6
# The LSH false-negative rate for pairs exactly at the threshold, and the target number of tickers per bucket.
MISS_RATE = 0.02
BUCKET_SIZE = 256
MIN_BUCKETS = 16
CODE_BLOCK_SIZE = 2048
# Quantising two unit vectors to int8 changes their cosine similarity by far less than this margin.
CODE_MARGIN = 0.03


def build_monthly_paths(prices: DataFrame) -> DataFrame:
    """Normalise each month's closes by the first, for tickers with a close on every trading date of that month."""
    monthly_closes = materialize(
        prices.groupBy(truncate_to_month("date").alias("startofmonth"), "ticker").agg(
            F.expr(
                "sort_array(collect_list(struct(date, close)) FILTER (WHERE close IS NOT NULL)).close AS closes"
            ),
            F.expr("bit_or(shiftleft(1L, day(date))) AS days"),
        )
    )
    trading_date_counts = monthly_closes.groupBy("startofmonth").agg(
        F.bit_count(F.bit_or("days")).alias("trading_dates")
    )
    return (
        monthly_closes.join(F.broadcast(trading_date_counts), "startofmonth")
        .where("size(closes) = trading_dates")
        .selectExpr(
            "startofmonth",
            "ticker",
            "transform(closes, close -> close / closes[0]) AS path",
        )
    )


def find_nearest_paths(
    paths: DataFrame,
    num_neighbours: int = NUM_PARTNERS,
    num_probes: int = PROBED_CELLS,
    block_size: int = PATH_BLOCK_SIZE,
) -> DataFrame:
    """Find each path's approximate nearest neighbours within its month, with the exact squared distance ``ed``.

    About 2 * sqrt(n) of a month's n paths are sampled as pivots. Each path is indexed in the cell of its
    nearest pivot and queries the ``num_probes`` nearest cells. Large cells are split into tiles.
    """
    # Cap the identical paths (such as flat ones) in the index: a query needs at most `num_neighbours` besides itself.
    duplicate_rank = F.row_number().over(
        Window.partitionBy("startofmonth", "path").orderBy("ticker")
    )
    indexed_tickers = (
        paths.withColumn("twin", duplicate_rank)
        .where(F.col("twin") <= num_neighbours + 1)
        .drop("path")
    )
    ranked_paths = materialize_with_metrics(
        paths.join(indexed_tickers, ["startofmonth", "ticker"], "left")
    )
    paths_with_cells = materialize(
        _with_cells(ranked_paths.frame, max(num_probes, num_neighbours + 1))
    )

    cell_key = ["startofmonth", "cell"]
    tile_key = [*cell_key, "seeker_block", "resident_block"]
    queries = paths_with_cells.select(
        "startofmonth",
        "ticker",
        "path",
        "twin",
        F.posexplode("cells").alias("probe", "cell"),
    )
    is_indexed = (F.col("probe") == 0) & F.col("twin").isNotNull()
    block_counts = queries.groupBy(*cell_key).agg(
        F.ceil(F.count("*") / block_size).alias("seeker_blocks"),
        F.ceil(F.count_if(is_indexed) / block_size).alias("resident_blocks"),
    )
    # Safe to broadcast: one row per cell, and at most about `MAX_CELLS` cells per month.
    queries = queries.join(F.broadcast(block_counts), cell_key)

    def replicate_to_tiles(df: DataFrame, role: str, other_role: str) -> DataFrame:
        own_block = ticker_block_id(F.col(f"{role}_blocks")).alias(f"{role}_block")
        other_blocks = explode_block_ids(F.col(f"{other_role}_blocks")).alias(
            f"{other_role}_block"
        )
        return df.select(
            *cell_key,
            own_block,
            other_blocks,
            "ticker",
            "path",
            F.lit(role).alias("role"),
        )

    candidates = (
        replicate_to_tiles(queries, "seeker", "resident")
        .unionByName(
            replicate_to_tiles(queries.where(is_indexed), "resident", "seeker")
        )
        .repartition(
            estimate_task_count(paths.sparkSession, ranked_paths.rows, PATHS_PER_TASK),
            *tile_key,
        )
        .groupBy(*tile_key)
        .applyInPandas(
            lambda pdf: _search_tile(pdf, num_neighbours),
            "startofmonth date, ticker string, partner string, ed double",
        )
    )
    distance_rank = F.row_number().over(
        Window.partitionBy("startofmonth", "ticker").orderBy("ed", "partner")
    )
    return (
        candidates.withColumn("place", distance_rank)
        .where(F.col("place") <= num_neighbours)
        .selectExpr("startofmonth", "ticker", "bigint(place) AS place", "partner", "ed")
    )


def _with_cells(paths: DataFrame, num_probes: int) -> DataFrame:
    """Add the ``cells`` of each path's nearest pivots. Each pivot is assigned to its own cell, so none is empty.

    Only the pivots are collected and broadcast: at most about ``MAX_CELLS`` short paths per month.
    """
    distinct_paths = paths.where("twin = 1")
    sample_fractions = distinct_paths.groupBy("startofmonth").agg(
        F.expr(
            f"least(greatest(2 * sqrt(count(1)), {MIN_CELLS}), {MAX_CELLS}) / count(1) AS share"
        )
    )
    sampled_paths = distinct_paths.join(
        F.broadcast(sample_fractions), "startofmonth"
    ).where(hash_fraction("ticker") < F.col("share"))
    pivots_pdf = (
        sampled_paths.select("startofmonth", "ticker", "path")
        .toArrow()
        .to_pandas()
        .sort_values("ticker")
    )
    pivots = paths.sparkSession.sparkContext.broadcast(
        {
            month: (pd.Index(pdf["ticker"]), np.stack(pdf["path"]))
            for month, pdf in pivots_pdf.groupby("startofmonth")
        }
    )

    def assign_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (month, _), pdf in batch.groupby(
                ["startofmonth", batch.index // PATH_BLOCK_SIZE]
            ):
                pivot_tickers, pivot_paths = pivots.value[month]
                distances = squared_distances(
                    np.stack(pdf["path"]) - 1, pivot_paths - 1
                )
                own_cell = pivot_tickers.get_indexer(pdf["ticker"])
                distances[own_cell >= 0, own_cell[own_cell >= 0]] = -1
                yield pdf.assign(cells=list(argsmallest_per_row(distances, num_probes)))

    return paths.mapInPandas(
        assign_cells, f"{paths.schema.toNullable().toDDL()}, cells array<bigint>"
    )


def _search_tile(pdf: pd.DataFrame, num_neighbours: int) -> pd.DataFrame:
    pdf = pdf.sort_values("ticker")
    tickers = pdf["ticker"].to_numpy()
    paths = np.stack(pdf["path"])
    is_query = pdf["role"].to_numpy() == "seeker"
    query_rows = np.flatnonzero(is_query)
    candidate_rows = np.flatnonzero(~is_query)
    if not len(query_rows) or not len(candidate_rows):
        return pd.DataFrame()
    nearest = argsmallest_per_row(
        squared_distances(paths[query_rows] - 1, paths[candidate_rows] - 1),
        num_neighbours + 1,
    )
    query_idx = np.repeat(query_rows, nearest.shape[1])
    neighbour_idx = candidate_rows[nearest.ravel()]
    not_self_match = tickers[query_idx] != tickers[neighbour_idx]
    query_idx = query_idx[not_self_match]
    neighbour_idx = neighbour_idx[not_self_match]
    return pd.DataFrame(
        {
            "startofmonth": pdf["startofmonth"].iloc[0],
            "ticker": tickers[query_idx],
            "partner": tickers[neighbour_idx],
            "ed": ((paths[query_idx] - paths[neighbour_idx]) ** 2).sum(axis=1),
        }
    )


def find_correlated_pairs(
    vectors: MaterializedFrame,
    threshold: float = MIN_CORRELATION,
    miss_rate: float = MISS_RATE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Find nearly all unit vector pairs with cosine similarity >= ``threshold``, with their exact ``correlation``.

    Uses random-hyperplane locality-sensitive hashing (LSH; Charikar, 2002), with enough hash tables to miss
    at most ``miss_rate`` of the pairs exactly at the threshold, and fewer above it. Vectors in a bucket
    are compared as int8-quantised codes, and the few resulting candidates are verified at full precision.
    """
    num_bits = int(math.log2(max(vectors.rows / bucket_size, MIN_BUCKETS)))
    collision_prob = (1 - math.acos(threshold) / math.pi) ** num_bits
    num_tables = (
        math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
        if collision_prob < 1
        else 1
    )

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.stack(batch["vector"])
            hyperplanes = np.random.default_rng(0).standard_normal(
                (values.shape[1], num_tables * num_bits)
            )
            buckets = (values @ hyperplanes > 0).reshape(
                len(batch), num_tables, num_bits
            ) @ (1 << np.arange(num_bits))
            codes = np.rint(
                127 * values / np.abs(values).max(axis=1, keepdims=True)
            ).astype(np.int8)
            yield batch[["ticker"]].assign(
                code=[code.tobytes() for code in codes], buckets=list(buckets)
            )

    def find_candidate_pairs(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        is_candidate = (
            _decode_unit_vectors(left) @ _decode_unit_vectors(right).T
            >= threshold - CODE_MARGIN
        )
        rows, columns = np.nonzero(
            np.triu(is_candidate, 1) if left is right else is_candidate
        )
        return pd.DataFrame(
            sort_legs(
                left["ticker"].to_numpy()[rows], right["ticker"].to_numpy()[columns]
            )
        )

    bucket_key = ["hash_table", "bucket"]
    encoded = materialize(
        vectors.frame.mapInPandas(
            encode, "ticker string, code binary, buckets array<bigint>"
        )
    )
    hashed = encoded.select(
        "ticker", "code", F.posexplode("buckets").alias(*bucket_key)
    )
    with_block_counts = hashed.join(
        compute_block_counts(hashed, bucket_key, CODE_BLOCK_SIZE), bucket_key
    )
    bucket_pairs = map_tiles(
        with_block_counts,
        find_candidate_pairs,
        "stock1 string, stock2 string",
        tiles=num_tables * 2**num_bits,
        by=bucket_key,
    )
    candidates = materialize_with_metrics(bucket_pairs.distinct())
    with_vectors = attach_legs(
        candidates.frame, vectors, ["vector"], pair_count=candidates.rows
    )
    correlations = materialize(
        with_vectors.select(*PAIR, _dot("vector1", "vector2").alias("correlation"))
    )
    return correlations.where(F.col("correlation") >= threshold)


def _decode_unit_vectors(pdf: pd.DataFrame) -> np.ndarray:
    values = (
        np.frombuffer(b"".join(pdf["code"]), np.int8)
        .reshape(len(pdf), -1)
        .astype(np.float32)
    )
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _dot(left_col: str, right_col: str) -> Column:
    return F.expr(
        f"aggregate(zip_with({left_col}, {right_col}, (a, b) -> a * b), 0D, (total, term) -> total + term)"
    )
