"""Approximate nearest neighbour search using multiple shifted Hilbert curves.

Vectors are sorted along each curve by range partitioning and split into equal-sized blocks. Each query
is compared with the vectors in a window around its position on each curve, and the top candidates from
all windows are merged by exact distance. The required window size depends on the data, so it is
calibrated to the target recall against brute-force results for a bounded number of probe queries.
A held-out probe set of the same size then estimates the actual recall.
"""

import logging
import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relval.execution import (
    materialize_with_metrics,
    scratch_table,
    estimate_task_count,
    union_all,
)
from relval.llm.frames import with_python_columns
from relval.llm.hilbert import Curve
from relval.operators.ordering import with_position

logger = logging.getLogger(__name__)

# Each search step compares a batch of queries (a "pack") with a block of about BLOCK_NUMBERS vector components.
PACK_QUERIES = 256
BLOCK_NUMBERS = 2**18
BLOCKS_PER_TASK = 32
_MATCH_SCHEMA = "query long, entry long, score double"


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)


def _select_valid_vectors(
    embeddings: DataFrame, is_query: Column, id_column: str, vector_column: str
) -> DataFrame:
    """Return one valid ``vector`` per ``id``. Single precision is preserved until distances are computed."""
    is_float32 = embeddings.select(vector_column).dtypes[0][1] == "array<float>"
    df = embeddings.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column)
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
    )
    is_finite = F.expr("forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))")
    df = df.filter(is_finite & F.expr("id IS NOT NULL AND exists(vector, x -> x != 0)"))
    return scratch_table(
        df.groupBy("id").agg(
            F.min("vector").alias("vector"), F.max("is_query").alias("is_query")
        )
    )


def _top_n_per_group(rows: DataFrame, count: int, by: str, *order_by: str) -> DataFrame:
    """Return the top ``count`` rows per group with their ``rank``. Spark pushes this limit below the shuffle."""
    ranked = rows.withColumn(
        "rank", F.row_number().over(Window.partitionBy(by).orderBy(*order_by))
    )
    return ranked.filter(F.col("rank") <= count)


def _nearest_in_block(
    query_batch: pa.StructArray, block: pa.StructArray, count: int, window: float
) -> Iterator[tuple]:
    """For each query in the batch, yield the ``count`` nearest entries of the block within its window."""
    queries = _to_matrix(query_batch.field("vector"))
    vectors = _to_matrix(block.field("vector"))
    entry_ids = block.field("entry").to_numpy()
    positions = block.field("position").to_numpy()
    squared_norms = (vectors**2).sum(axis=1)
    estimates = squared_norms - 2 * queries @ vectors.T
    query_rows = zip(
        query_batch.field("entry").to_pylist(),
        query_batch.field("position").to_pylist(),
        queries,
        estimates,
    )
    for query_id, position, vector, estimate in query_rows:
        candidates = np.flatnonzero(np.abs(positions - position) <= window)
        if len(candidates) > count:
            # The matrix product loses precision, so use it only to prefilter, with a tolerance for rounding error.
            threshold = np.partition(estimate[candidates], count - 1)[
                count - 1
            ] + 1e-10 * (squared_norms.max() + vector @ vector)
            candidates = candidates[~(estimate[candidates] > threshold)]
        distances = np.sqrt(((vectors[candidates] - vector) ** 2).sum(axis=1))
        nearest = np.lexsort((entry_ids[candidates], distances))[:count]
        yield np.full(len(nearest), query_id), entry_ids[
            candidates[nearest]
        ], distances[nearest]


def _nearest_entries(
    query_block_pairs: DataFrame, count: int, window: float
) -> DataFrame:
    """Return the ``count`` nearest entries for each ``query`` across all of its (``pack``, ``block``) pairs."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_batch, block in zip(batch["pack"], batch["block"]):
                columns = zip(
                    *_nearest_in_block(query_batch.values, block.values, count, window)
                )
                yield pa.record_batch(
                    [np.concatenate(parts) for parts in columns],
                    ["query", "entry", "score"],
                )

    matches = query_block_pairs.select("pack", "block").mapInArrow(
        search_batches, _MATCH_SCHEMA
    )
    deduplicated = matches.groupBy("query", "entry").agg(F.min("score").alias("score"))
    return _top_n_per_group(deduplicated, count, "query", "score", "entry")


def _collect_entries(name: str) -> Column:
    return F.collect_list(F.struct("entry", "position", "vector")).alias(name)


class CurveIndex:
    """An index of ``entries`` (entry, vector, is_query) sorted along each curve. Requires at least one entry.

    The curves are fitted on a sample of ``sample_rows`` entries. All other steps use every entry.
    """

    def __init__(
        self,
        entries: DataFrame,
        size: int,
        curves: int,
        dimensions: int,
        sample_rows: int,
    ):
        sample = (
            entries.orderBy(F.xxhash64("entry"))
            .limit(sample_rows)
            .toArrow()["vector"]
            .combine_chunks()
        )
        fitted_curves = [
            Curve.fit(_to_matrix(sample), dimensions, seed) for seed in range(curves)
        ]

        def compute_keys(batches: Iterator[pa.Array]) -> Iterator[list]:
            return (
                [
                    list(
                        zip(
                            *(
                                curve.keys(_to_matrix(vectors))
                                for curve in fitted_curves
                            )
                        )
                    )
                ]
                for vectors in batches
            )

        keyed = scratch_table(
            with_python_columns(
                entries, F.col("vector"), compute_keys, "keys array<binary>"
            )
        )
        keyed = keyed.select(
            *entries.columns, F.posexplode("keys").alias("curve", "key")
        )
        self.placed = with_position(keyed, ["key", "entry"], ["curve"]).drop(
            "key", "group_size"
        )
        self.size = size
        self.block_rows = min(math.ceil(BLOCK_NUMBERS / len(sample[0])), 2**13)
        self.tasks = estimate_task_count(
            entries.sparkSession, curves * size / self.block_rows, BLOCKS_PER_TASK
        )

    def _block_of(self, position: Column) -> Column:
        return F.floor(
            F.least(F.greatest(position, F.lit(1)), F.lit(self.size)) / self.block_rows
        )

    def _blocks(self) -> DataFrame:
        with_block_ids = self.placed.withColumn(
            "number", self._block_of(F.col("position"))
        )
        return (
            with_block_ids.repartition(self.tasks, "curve", "number")
            .groupBy("curve", "number")
            .agg(_collect_entries("block"))
        )

    def gaps(self, k: int, probes: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum window, over all curves, that reaches each of a probe's ``k`` true neighbours.

        The first array is for the calibration probes and the second for the held-out probes. A window's
        recall is the fraction of gaps it covers. The probe sets are disjoint, both prefer query entries,
        and the held-out set is drawn first.
        """
        sample_order = [F.desc("is_query"), F.xxhash64("entry")]
        probe_entries = (
            self.placed.filter("curve = 0").orderBy(*sample_order).limit(2 * probes)
        )
        held_out_ids = (
            probe_entries.select("entry")
            .toArrow()["entry"]
            .to_numpy()[: min(probes, self.size // 2)]
        )
        probe_batch = F.broadcast(
            probe_entries.groupBy("curve").agg(_collect_entries("pack"))
        )
        query_block_pairs = (
            self._blocks().filter("curve = 0").join(probe_batch, "curve")
        )
        ground_truth = _nearest_entries(query_block_pairs, k + 1, math.inf).filter(
            "query != entry"
        )
        endpoints = ground_truth.selectExpr(
            "query", "entry AS neighbour", "explode(array(query, entry)) AS entry"
        )
        gaps_per_curve = (
            self.placed.join(F.broadcast(endpoints), "entry")
            .groupBy("query", "neighbour", "curve")
            .agg((F.max("position") - F.min("position")).alias("gap"))
        )
        min_gaps = (
            gaps_per_curve.groupBy("query", "neighbour")
            .agg(F.min("gap").alias("gap"))
            .toArrow()
        )
        gaps = min_gaps["gap"].to_numpy()
        is_held_out = np.isin(min_gaps["query"].to_numpy(), held_out_ids)
        return gaps[~is_held_out], gaps[is_held_out]

    def search(self, count: int, window: int) -> DataFrame:
        """Return each query's ``count`` nearest entries within ``window`` positions on any curve, including itself."""
        position = F.col("position")
        queries = self.placed.filter("is_query").withColumn(
            "home", self._block_of(position)
        )
        shard = F.floor(
            (
                F.row_number().over(
                    Window.partitionBy("curve", "home").orderBy(position)
                )
                - 1
            )
            / PACK_QUERIES
        )
        block_ids = F.sequence(
            self._block_of(F.min(position) - window),
            self._block_of(F.max(position) + window),
        )
        query_batches = (
            queries.withColumn("shard", shard)
            .groupBy("curve", "home", "shard")
            .agg(_collect_entries("pack"), block_ids.alias("numbers"))
            .select("curve", "pack", F.explode("numbers").alias("number"))
        )
        return _nearest_entries(
            self._blocks().join(query_batches.hint("merge"), ["curve", "number"]),
            count,
            window,
        )


def _search_neighbours(
    rows: DataFrame,
    build_index: Callable[[DataFrame, int], CurveIndex],
    k: int,
    recall: float,
    probes: int,
) -> DataFrame:
    """Compute ``nearest_neighbours`` for valid vectors of the same length."""
    distinct_vectors = rows.groupBy("vector").agg(
        F.min("id").alias("entry"), F.max("is_query").alias("is_query")
    )
    entries = materialize_with_metrics(distinct_vectors, scratch_table)
    matches = rows.sparkSession.createDataFrame([], _MATCH_SCHEMA)
    window = k
    probe_recall = 1.0
    if entries.rows:
        index = build_index(entries.frame, entries.rows)
        gaps, held_out_gaps = index.gaps(k, probes)
        if len(gaps):
            window = max(k, int(np.quantile(gaps, recall, method="inverted_cdf")))
            probe_recall = float(np.mean(held_out_gaps <= window))
        logger.info(
            "Windows of ±%d among %d vectors have a recall of %.3f",
            window,
            entries.rows,
            probe_recall,
        )
        matches = index.search(k + 1, window).drop("rank")

    id_to_entry = scratch_table(
        rows.join(entries.frame.drop("is_query"), "vector").drop("vector")
    )
    # Only an entry's k smallest ids can rank in the top k. Keep one extra, as one may be the query itself.
    neighbours = matches.join(
        _top_n_per_group(id_to_entry, k + 1, "entry", "id").selectExpr(
            "entry", "id AS vec_id"
        ),
        "entry",
    )
    top_matches = scratch_table(
        _top_n_per_group(neighbours, k + 1, "query", "score", "vec_id").select(
            "query", "vec_id", "score"
        )
    )
    queries = id_to_entry.filter("is_query").selectExpr(
        "entry AS query", "id AS query_id"
    )
    ranked = _top_n_per_group(
        queries.join(top_matches, "query").filter("vec_id != query_id"),
        k,
        "query_id",
        "score",
        "vec_id",
    )
    calibration = {
        "window": F.lit(window).cast("long"),
        "probe_recall": F.lit(probe_recall),
    }
    return ranked.select("query_id", "rank", "vec_id", "score").withColumns(calibration)


def nearest_neighbours(
    embeddings: DataFrame,
    is_query: Column,
    k: int = 10,
    recall: float = 0.97,
    curves: int = 8,
    dimensions: int = 16,
    probes: int = 256,
    sample_rows: int = 2048,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each ``is_query`` row, or all other rows if there are fewer.

    The result has ``query_id``, a 1-based ``rank``, the neighbour's ``vec_id`` and the exact Euclidean
    distance as ``score``; ties go to the smaller id. ``window`` is the number of positions searched on each
    side, the smallest that achieves the target ``recall`` on ``probes`` rows. ``probe_recall`` is its recall
    against brute force on the same number of held-out rows.
    Unstructured vectors need windows that cover much of the table, giving no speedup over brute force.

    Rows with a null id are excluded, as are vectors that are null, all zero, or have a null or non-finite
    component. Vectors of different lengths are not comparable, so each length is searched separately.
    Ids are deduplicated by keeping the lexicographically smallest vector. Identical vectors share a single
    index entry. Other columns are ignored, and empty input gives empty output.
    """
    valid_df = _select_valid_vectors(embeddings, is_query, id_column, vector_column)
    lengths = sorted(
        length
        for (length,) in valid_df.filter("is_query")
        .select(F.size("vector"))
        .distinct()
        .collect()
    )
    build_index = partial(
        CurveIndex, curves=curves, dimensions=dimensions, sample_rows=sample_rows
    )
    vectors_by_length = (
        valid_df.filter(F.size("vector") == length) for length in lengths or [0]
    )
    return union_all(
        _search_neighbours(vectors, build_index, k, recall, probes)
        for vectors in vectors_by_length
    )
