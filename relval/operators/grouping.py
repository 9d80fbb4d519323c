"""Clustering and industry classification of stocks based on their returns."""

import logging
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relval.execution import MaterializedFrame, materialize_with_metrics
from relval.functions.matrices import (
    distinct_days,
    to_dense_matrix,
    shared_covariance,
    squared_distances,
)
from relval.operators.classification import CLASSIFICATION_COLUMNS, filter_classified
from relval.operators.covariance import BLOCK_SIZE
from relval.operators.sums import sum_matrices
from relval.operators.tiles import map_tiles_between

# Initial centres come from the best of several fits to vectors pre-aggregated into this many cells per cluster.
CELLS_PER_CLUSTER = 8
NUM_RESTARTS = 8
MAX_ITERATIONS = 300
# Squared distances within this tolerance are treated as equal.
TIE_TOLERANCE = 1e-8

NUM_NEIGHBOURS = 5
# A neighbour's vote weight decays by a factor of e each time its covariance drops by this amount.
VOTE_SCALE = 0.05
# Small-sample covariances may be spurious, so they are shrunk. One based on this many shared dates is halved.
SHRINKAGE_DATES = 20

log = logging.getLogger(__name__)


def cluster_returns(
    vectors: MaterializedFrame, num_clusters: int | None = None
) -> DataFrame:
    """Run k-means on unit vectors. By default, k is the square root of the vector count, rounded up.

    The vectors are first pre-aggregated into small cells. Centres are initialised from the best of several fits
    to those cells, then refined on the full data until assignments converge. Unlike MLlib's k-means, this returns
    exactly k non-empty clusters and does not depend on input partitioning. The amount of data collected
    and broadcast is a fixed multiple of the k centres.
    """
    spark = vectors.frame.sparkSession
    vectors_df = vectors.frame
    if not vectors.rows:
        return spark.createDataFrame(
            [], "ticker string, cluster_id string, distance double"
        )
    k = min(num_clusters or math.ceil(math.sqrt(vectors.rows)), vectors.rows)
    model = _Centres(_initialize_centroids(vectors_df, k), {})
    for _ in range(MAX_ITERATIONS):
        totals = sum_matrices(vectors_df, model.totals)
        sizes, sums = totals[:, 0], totals[:, 1:]
        if not sizes.all():
            model = model.refilled(vectors_df, np.flatnonzero(sizes == 0))
            continue
        means = sums / sizes[:, None]
        if np.abs(means - model.centres).max() < 1e-12:
            break
        model = _Centres(means, model.anchors)
    else:
        log.warning("The clusters were still moving after %d passes", MAX_ITERATIONS)
    assignments = model.assign(vectors_df)
    cluster_ids = assignments.groupBy("cluster").agg(
        F.min("ticker").alias("cluster_id")
    )
    return assignments.join(F.broadcast(cluster_ids), "cluster").select(
        "ticker", "cluster_id", "distance"
    )


class _Centres:
    """Cluster centres. ``anchors`` maps a ticker to its tie-break cluster, to keep that cluster non-empty."""

    def __init__(self, centres: np.ndarray, anchors: dict[str, int]):
        self.centres = centres
        self.anchors = anchors

    def nearest(self, batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        points = np.stack(batch["vector"])
        anchor_mask = batch["ticker"].map(self.anchors).to_numpy(float)[
            :, None
        ] == np.arange(len(self.centres))
        distances = (
            squared_distances(points, self.centres) - 2 * TIE_TOLERANCE * anchor_mask
        )
        return points, (
            distances <= distances.min(axis=1, keepdims=True) + TIE_TOLERANCE
        ).argmax(axis=1)

    def totals(self, batch: pd.DataFrame) -> np.ndarray:
        """Return one row per cluster with the count of its vectors in the batch, followed by their sum."""
        points, labels = self.nearest(batch)
        return (labels == np.arange(len(self.centres))[:, None]) @ np.c_[
            np.ones(len(batch)), points
        ]

    def assign(self, vectors: DataFrame) -> DataFrame:
        def assign_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                points, labels = self.nearest(batch)
                yield batch.assign(
                    cluster=labels,
                    distance=((points - self.centres[labels]) ** 2).sum(axis=1),
                )

        return vectors.mapInPandas(
            assign_batches,
            "ticker string, vector array<double>, cluster bigint, distance double",
        )

    def refilled(self, vectors: DataFrame, empty_clusters: np.ndarray) -> "_Centres":
        """Return a copy with each empty cluster reseeded at one of the tickers farthest from their centres."""
        anchors = {
            ticker: cluster
            for ticker, cluster in self.anchors.items()
            if cluster not in empty_clusters
        }
        candidates = self.assign(vectors).where(~F.col("ticker").isin(list(anchors)))
        centres = self.centres.copy()
        for cluster, row in zip(
            empty_clusters,
            candidates.orderBy(F.round("distance", 9).desc(), "ticker").take(
                len(empty_clusters)
            ),
        ):
            centres[cluster], anchors[row.ticker] = row.vector, cluster
        return _Centres(centres, anchors)


def _initialize_centroids(vectors: DataFrame, k: int) -> np.ndarray:
    """Return the centres of the best restart on the weighted cell means. Its cost differs from the full-data cost by a constant."""
    sampled_vectors = (
        vectors.orderBy(F.xxhash64("ticker"))
        .limit(CELLS_PER_CLUSTER * k)
        .toArrow()["vector"]
    )
    totals = sum_matrices(
        vectors, _Centres(np.stack(sampled_vectors.to_numpy()), {}).totals
    )
    broadcast_cells = vectors.sparkSession.sparkContext.broadcast(
        totals[totals[:, 0] > 0]
    )

    def run_restarts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = broadcast_cells.value[:, 0]
        means = broadcast_cells.value[:, 1:] / broadcast_cells.value[:, :1]
        for seed in pd.concat(batches)["id"]:
            centres, labels = _fit_weighted_kmeans(
                means, weights, k, np.random.default_rng(seed)
            )
            cost = weights @ ((means - centres[labels]) ** 2).sum(axis=1)
            yield pd.DataFrame(
                {"cost": [round(cost, 9)], "seed": seed, "centres": [centres.ravel()]}
            )

    seeds = vectors.sparkSession.range(NUM_RESTARTS, numPartitions=NUM_RESTARTS)
    fits = seeds.mapInPandas(
        run_restarts, "cost double, seed bigint, centres array<double>"
    )
    return np.array(fits.orderBy("cost", "seed").first().centres).reshape(k, -1)


def _fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weighted k-means using k-means++ seeding and Hartigan's method, which does not stall in high dimensions."""
    centres = points[[rng.integers(len(points))]]
    sampling_weights = np.full(len(points), np.inf)
    while len(centres) < k:
        sampling_weights = np.minimum(
            sampling_weights,
            weights * squared_distances(points, centres[-1:])[:, 0] + TIE_TOLERANCE,
        )
        centres = np.vstack(
            [
                centres,
                points[
                    rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
                ],
            ]
        )
    labels = squared_distances(points, centres).argmin(axis=1)
    sizes = np.bincount(labels, weights, minlength=k)
    for cluster in np.flatnonzero(sizes):
        centres[cluster] = np.average(
            points[labels == cluster], axis=0, weights=weights[labels == cluster]
        )
    for _ in range(MAX_ITERATIONS):
        previous_labels = labels.copy()
        for i, (point, weight, old_label) in enumerate(
            zip(points, weights, previous_labels)
        ):
            distances = ((centres - point) ** 2).sum(axis=1)
            costs = distances * sizes / (sizes + weight)
            costs[old_label] = (
                distances[old_label]
                * sizes[old_label]
                / max(sizes[old_label] - weight, 1)
                - TIE_TOLERANCE
            )
            labels[i] = new_label = costs.argmin()
            if new_label != old_label:
                sizes[[old_label, new_label]] += (-weight, weight)
                centres[old_label] -= (
                    weight * (point - centres[old_label]) / sizes[old_label]
                )
                centres[new_label] += (
                    weight * (point - centres[new_label]) / sizes[new_label]
                )
        if (labels == previous_labels).all():
            break
    return centres, labels


def _find_nearest_in_tile(
    voters: int, seeking: pd.DataFrame, labelled: pd.DataFrame
) -> pd.DataFrame:
    """Find the ``voters`` nearest labelled neighbours in a tile for each ``seeking`` ticker, breaking ties by byte order."""
    labelled, calendar = labelled.sort_values("ticker"), distinct_days(
        seeking, labelled
    )
    query_tickers = seeking["ticker"].to_numpy()
    candidate_tickers = labelled["ticker"].to_numpy()
    covariance, overlap_counts = shared_covariance(
        *to_dense_matrix(seeking, calendar), *to_dense_matrix(labelled, calendar)
    )
    similarity = np.where(
        overlap_counts >= 2,
        covariance * overlap_counts / (overlap_counts + SHRINKAGE_DATES),
        -1.0,
    )
    similarity[query_tickers[:, None] == candidate_tickers] = np.nan
    columns = np.argsort(-similarity, axis=1, kind="stable")[:, :voters]
    rows = np.repeat(np.arange(len(query_tickers)), columns.shape[1])
    columns = columns.ravel()
    neighbours = {
        "ticker": query_tickers[rows],
        "partner": candidate_tickers[columns],
        "closeness": similarity[rows, columns],
    }
    return pd.DataFrame(neighbours).dropna()


def infer_industry(
    series: DataFrame,
    sectors: DataFrame,
    voters: int = NUM_NEIGHBOURS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Predict the sector and industry of each non-empty series by a covariance-weighted k-nearest-neighbours vote.

    A ticker is excluded from its own neighbours, so ``agrees`` measures held-out accuracy and flags misclassified stocks.
    Each tile emits only the top ``voters`` neighbours per ticker.
    """
    non_empty_series = materialize_with_metrics(series.where("size(days) > 0"))
    labelled = materialize_with_metrics(
        non_empty_series.frame.join(filter_classified(sectors), "ticker")
    )
    tickers = non_empty_series.frame.select("ticker")
    labels = labelled.hinted().select("ticker", *CLASSIFICATION_COLUMNS)
    neighbour_rank = F.row_number().over(
        Window.partitionBy("ticker").orderBy(F.desc("closeness"), "partner")
    )
    schema = "ticker string, partner string, closeness double"
    predictions = (
        map_tiles_between(
            non_empty_series,
            labelled,
            partial(_find_nearest_in_tile, voters),
            schema,
            block_size,
        )
        .withColumn("place", neighbour_rank)
        .where(F.col("place") <= voters)
        .join(labels.withColumnRenamed("ticker", "partner"), "partner")
        .groupBy("ticker", *CLASSIFICATION_COLUMNS)
        .agg(
            F.round(F.ln(F.sum(F.exp(F.col("closeness") / VOTE_SCALE))), 9).alias(
                "votes"
            )
        )
        .groupBy("ticker")
        .agg(F.max(F.struct("votes", *CLASSIFICATION_COLUMNS)).alias("winner"))
    )
    return (
        tickers.join(predictions, "ticker", "left")
        .join(labels, "ticker", "left")
        .selectExpr(
            "ticker",
            "winner.sector AS predicted_sector",
            "winner.industry AS predicted_industry",
            "if(sector IS NULL, NULL, sector <=> winner.sector AND industry <=> winner.industry) AS agrees",
        )
    )
