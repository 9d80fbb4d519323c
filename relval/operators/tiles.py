"""Tiled pairwise operations with bounded tile size.

Tickers are hashed into blocks, and each pair of blocks forms a tile. A tile is the unit of work, so
a task compares at most two blocks at a time, regardless of the size of the universe or industry.
"""

import math
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from relval.execution import MaterializedFrame, estimate_task_count
from relval.functions.pairs import PAIR, TILE

PAIRING_BLOCK_SIZE = 256
TILES_PER_TASK = 32
# Small enough to sort in memory with a year of daily rows per pair.
PAIRS_PER_TASK = 10_000


def ticker_block_id(num_blocks: Column | int, ticker_col: str = "ticker") -> Column:
    """Hash the ticker to a zero-based block ID."""
    return F.pmod(F.xxhash64(ticker_col), F.lit(num_blocks)).cast("int")


def explode_block_ids(num_blocks: Column | int) -> Column:
    """Return a generator expression that replicates each row once per block ID."""
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks).cast("int") - 1))


def compute_block_counts(
    df: DataFrame, by: Sequence[str], block_size: int
) -> DataFrame:
    """Compute the number of ``blocks`` per group, targeting ``block_size`` rows per block."""
    return df.groupBy(*by).agg(
        F.ceil(F.count("*") / block_size).cast("int").alias("blocks")
    )


def generate_tiled_pairs(
    members: MaterializedFrame,
    by: Sequence[str] = (),
    block_size: int = PAIRING_BLOCK_SIZE,
) -> DataFrame:
    """Generate all unordered ticker pairs within each group, for outputs that require every pair.

    ``members`` has one row per group and ``ticker``. The result has the ``by`` columns, ``stock1`` and
    ``stock2`` with ``stock1 < stock2``, and every other column once per leg, suffixed with 1 and 2.
    """
    df = members.frame
    attribute_cols = [name for name in df.columns if name not in (*by, "ticker")]
    tile_keys = [*by, "block1", "block2"]
    num_blocks = F.col("blocks")
    num_tasks = estimate_task_count(
        df.sparkSession, (members.rows / block_size) ** 2, TILES_PER_TASK
    )
    if by and members.rows > block_size:
        with_block_counts = df.join(compute_block_counts(df, by, block_size), list(by))
    else:
        with_block_counts = df.withColumn(
            "blocks", F.lit(max(1, math.ceil(members.rows / block_size)))
        )

    def replicate_leg(leg: int, other_leg: int) -> DataFrame:
        return with_block_counts.select(
            *by,
            ticker_block_id(num_blocks).alias(f"block{leg}"),
            explode_block_ids(num_blocks).alias(f"block{other_leg}"),
            F.col("ticker").alias(f"stock{leg}"),
            *(F.col(name).alias(f"{name}{leg}") for name in attribute_cols),
        ).repartition(num_tasks, *tile_keys)

    joined = replicate_leg(1, 2).join(
        replicate_leg(2, 1).hint("shuffle_hash"), tile_keys
    )
    return joined.where(F.col("stock1") < F.col("stock2")).drop("block1", "block2")


def estimate_pair_tasks(legs: MaterializedFrame, pair_count: int | None = None) -> int:
    """Estimate the task count for ``pair_count`` pairs, defaulting to all possible pairs of ``legs``.

    The result is the core count times a power of two, so similarly sized universes get the same bucketing.
    """
    spark = legs.frame.sparkSession
    min_tasks = estimate_task_count(
        spark, legs.rows**2 / 2 if pair_count is None else pair_count, PAIRS_PER_TASK
    )
    num_cores = spark.sparkContext.defaultParallelism
    return estimate_task_count(
        spark, num_cores * 2 ** math.ceil(math.log2(min_tasks / num_cores)), 1
    )


def attach_legs(
    pairs: DataFrame,
    legs: MaterializedFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    pair_count: int | None = None,
    in_order: bool = False,
) -> DataFrame:
    """Join both legs' ``columns`` onto each pair, suffixed with 1 and 2, and partition the result by the pair key.

    Pairs are shuffled before the joins widen them. Legs that are too large to broadcast are replicated once
    per ``tile`` that references them. Otherwise the pairs are hash-partitioned into ``estimate_pair_tasks``
    partitions. If ``in_order`` is set, pairs are sorted in ascending order within each partition.
    """
    num_tasks = estimate_pair_tasks(legs, pair_count)

    def select_leg(leg: int) -> DataFrame:
        return legs.hinted().selectExpr(
            *by,
            f"ticker AS stock{leg}",
            *(f"{name} AS {name}{leg}" for name in columns),
        )

    if legs.broadcastable:
        partitioned = pairs.repartition(num_tasks, *PAIR)
        if in_order:
            # Sort while the rows are narrow. The no-op generator stops Spark from eliminating a sort right before a join.
            partitioned = (
                partitioned.sortWithinPartitions(*PAIR)
                .withColumn("once", F.expr("stack(1, true)"))
                .drop("once")
            )
        return partitioned.join(select_leg(1), [*by, "stock1"]).join(
            select_leg(2), [*by, "stock2"]
        )

    num_blocks = math.ceil(math.sqrt(num_tasks))
    pairs = pairs.withColumn(
        TILE,
        ticker_block_id(num_blocks, "stock1") * num_blocks
        + ticker_block_id(num_blocks, "stock2"),
    )
    joined = pairs.repartitionById(num_blocks**2, TILE)
    for leg in (1, 2):
        join_keys = [*by, f"stock{leg}"]
        tile_legs = (
            pairs.select(TILE, *join_keys)
            .distinct()
            .join(select_leg(leg), join_keys)
            .withColumn("leg", F.struct(*join_keys))
            .drop(*join_keys)
        )
        # Match the leg with a range predicate, since an equality would make Spark reshuffle both sides on all join keys.
        joined = joined.join(
            tile_legs.repartitionById(num_blocks**2, TILE).hint("shuffle_hash"), TILE
        )
        joined = joined.where(
            F.struct(*join_keys).between(F.col("leg"), F.col("leg"))
        ).drop("leg")
    return joined.sortWithinPartitions(*PAIR) if in_order else joined


def map_tiles(
    df: DataFrame,
    compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: str,
    tiles: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Apply ``compare`` once to each unordered pair of blocks in a group, including each block with itself.

    ``df`` must have a ``ticker`` column and its group's block count in ``blocks``; ``tiles`` is the estimated
    tile count. For diagonal tiles, both arguments of ``compare`` are the same object.
    """
    tile_keys = [*by, "block1", "block2"]
    replicated = df.select(
        "*",
        ticker_block_id(F.col("blocks")).alias("block"),
        explode_block_ids(F.col("blocks")).alias("other"),
    ).withColumns(
        {"block1": F.least("block", "other"), "block2": F.greatest("block", "other")}
    )

    def compare_tile(key: tuple, tile_pdf: pd.DataFrame) -> pd.DataFrame:
        block1, block2 = key[-2:]
        left_pdf = tile_pdf[tile_pdf["block"] == block1]
        right_pdf = (
            left_pdf if block1 == block2 else tile_pdf[tile_pdf["block"] == block2]
        )
        return (
            pd.DataFrame()
            if left_pdf.empty or right_pdf.empty
            else compare(left_pdf, right_pdf)
        )

    num_tasks = estimate_task_count(df.sparkSession, tiles, TILES_PER_TASK)
    return (
        replicated.repartition(num_tasks, *tile_keys)
        .groupBy(*tile_keys)
        .applyInPandas(compare_tile, schema)
    )


def map_tiles_between(
    left: MaterializedFrame,
    right: MaterializedFrame,
    compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: str,
    block_size: int,
) -> DataFrame:
    """Apply ``compare`` once to each combination of a ``left`` block and a ``right`` block."""
    num_left_blocks, num_right_blocks = (
        max(1, math.ceil(side.rows / block_size)) for side in (left, right)
    )
    num_tasks = estimate_task_count(
        left.frame.sparkSession, num_left_blocks * num_right_blocks, TILES_PER_TASK
    )

    def group_by_tile(df: DataFrame, block1: Column, block2: Column) -> GroupedData:
        replicated = df.select("*", block1.alias("block1"), block2.alias("block2"))
        return replicated.repartition(num_tasks, "block1", "block2").groupBy(
            "block1", "block2"
        )

    def compare_tile(left_pdf: pd.DataFrame, right_pdf: pd.DataFrame) -> pd.DataFrame:
        return (
            pd.DataFrame()
            if left_pdf.empty or right_pdf.empty
            else compare(left_pdf, right_pdf)
        )

    tiles = group_by_tile(
        left.frame,
        ticker_block_id(num_left_blocks),
        explode_block_ids(num_right_blocks),
    )
    tiles = tiles.cogroup(
        group_by_tile(
            right.frame,
            explode_block_ids(num_left_blocks),
            ticker_block_id(num_right_blocks),
        )
    )
    return tiles.applyInPandas(compare_tile, schema)
