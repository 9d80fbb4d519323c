"""Stock return exposures to industry, market and latent factors."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relval.execution import (
    MaterializedFrame,
    broadcast_if_small,
    scratch_table,
    union_all,
)
from relval.functions.dates import year_of
from relval.functions.pairs import PAIR
from relval.functions.values import positive_or_null, has_multiple_values
from relval.operators.classification import CLASSIFICATION_COLUMNS, filter_classified
from relval.operators.sums import sum_matrices

MIN_BETA_OBSERVATIONS = 60
# Each return is weighted by the latest market cap that is between 1 and this many days old.
MAX_WEIGHT_AGE_DAYS = 7
NUM_FACTORS = 5
# Eigenvalues below this fraction of the largest are treated as 0.
RANK_TOLERANCE = 1e-8


def compute_industry_residual_returns(
    returns: DataFrame, sectors: DataFrame
) -> DataFrame:
    """Compute each classified stock's daily return minus the equal-weighted mean of its industry peers."""
    group_keys = [*CLASSIFICATION_COLUMNS, "date"]
    classified_returns = scratch_table(returns.dropna().distinct()).join(
        broadcast_if_small(filter_classified(sectors)), "ticker"
    )
    totals = classified_returns.groupBy(*group_keys).agg(
        (F.count("*") - 1).alias("peers"), F.sum("daily_returns").alias("total")
    )
    return (
        classified_returns.join(broadcast_if_small(totals), group_keys)
        .withColumn("peer_return", F.expr("try_divide(total - daily_returns, peers)"))
        .selectExpr(
            "ticker",
            "date",
            "peers",
            "peer_return",
            "daily_returns - peer_return AS residual",
        )
    )


def estimate_market_betas(
    returns: DataFrame,
    snapshot: DataFrame,
    min_observations: int = MIN_BETA_OBSERVATIONS,
) -> DataFrame:
    """Fit an OLS regression on the cap-weighted market return for each ticker and year."""
    market_caps = snapshot.select(
        "ticker", "date", positive_or_null("marketcap").alias("marketcap")
    )
    ticker_days = (
        union_all([returns.dropna(), market_caps.dropna()])
        .groupBy("ticker", "date")
        .agg(F.max("daily_returns").alias("own"), F.max("marketcap").alias("marketcap"))
    )
    preceding_window = (
        Window.partitionBy("ticker")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cap_date = F.max(F.when(F.col("marketcap").isNotNull(), F.col("date"))).over(
        preceding_window
    )
    weight = F.when(
        F.datediff("date", cap_date) <= MAX_WEIGHT_AGE_DAYS,
        F.last("marketcap", True).over(preceding_window),
    )
    weighted_returns = scratch_table(
        ticker_days.select("ticker", "date", "own", weight.alias("weight")).where(
            "own IS NOT NULL"
        )
    )
    # Clamp the weighted mean to [min, max] so that identical returns average without rounding error.
    market_returns = (
        weighted_returns.where("weight IS NOT NULL")
        .groupBy("date")
        .agg(
            F.expr(
                "least(greatest(sum(weight * own) / sum(weight), min(own)), max(own)) AS market"
            )
        )
    )
    return (
        weighted_returns.join(F.broadcast(market_returns), "date")
        .groupBy(year_of("date").alias("year"), "ticker")
        .agg(
            F.count("*").alias("observations"),
            F.when(
                has_multiple_values("market"), F.regr_intercept("own", "market")
            ).alias("alpha"),
            F.when(has_multiple_values("market"), F.regr_slope("own", "market")).alias(
                "beta"
            ),
            F.when(
                has_multiple_values("market") & has_multiple_values("own"),
                F.regr_r2("own", "market"),
            ).alias("r_squared"),
        )
        .where(F.col("observations") >= min_observations)
    )


def compute_pair_market_exposure(pairs: DataFrame, betas: DataFrame) -> DataFrame:
    """Compute the net beta of a dollar-neutral long ``stock1``, short ``stock2`` position; null if a beta is missing."""
    betas = broadcast_if_small(betas.select("year", "ticker", "beta"))
    for leg in (1, 2):
        join_keys = ["universeyear", f"stock{leg}"]
        pairs = pairs.join(betas.toDF(*join_keys, f"beta{leg}"), join_keys, "left")
    return pairs.selectExpr(*PAIR, "beta1", "beta2", "beta1 - beta2 AS net_beta")


def compute_return_factors(
    vectors: MaterializedFrame, num_factors: int = NUM_FACTORS
) -> DataFrame:
    """Compute the leading eigenvalues of the ticker correlation matrix and each ticker's PCA loadings.

    With the unit vectors as the rows of X, the correlation matrix is XX'. It has the same nonzero eigenvalues
    as the Gram matrix X'X, which is dates by dates for any number of tickers. Only X'X is aggregated and decomposed.
    """
    spark = vectors.frame.sparkSession
    schema = "component bigint, ticker string, eigenvalue double, loading double"
    num_factors = min(num_factors, vectors.rows)
    if not num_factors:
        return spark.createDataFrame([], schema)

    def compute_gram_and_sum(batch: pd.DataFrame) -> np.ndarray:
        values = np.stack(batch["vector"])
        return np.vstack([values.T @ values, values.sum(axis=0)])

    totals = sum_matrices(vectors.frame, compute_gram_and_sum)
    all_eigenvalues, eigenvectors = np.linalg.eigh(totals[:-1])
    top_indices = np.flatnonzero(
        all_eigenvalues > RANK_TOLERANCE * all_eigenvalues[-1]
    )[::-1][:num_factors]
    projection = eigenvectors[:, top_indices] / np.sqrt(all_eigenvalues[top_indices])
    projection *= np.where(totals[-1] @ projection < 0, -1, 1)
    num_null_factors = num_factors - len(top_indices)
    eigenvalues = np.r_[all_eigenvalues[top_indices], np.zeros(num_null_factors)]
    null_loadings = (
        _compute_null_space_loadings(vectors.frame, projection, num_factors)
        if num_null_factors
        else {}
    )

    def compute_loadings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            padding = np.array(
                [
                    null_loadings.get(ticker, np.zeros(num_null_factors))
                    for ticker in batch["ticker"]
                ]
            )
            yield pd.DataFrame(
                {
                    "component": np.tile(np.arange(1, num_factors + 1), len(batch)),
                    "ticker": np.repeat(batch["ticker"].to_numpy(), num_factors),
                    "eigenvalue": np.tile(eigenvalues, len(batch)),
                    "loading": np.hstack(
                        [np.stack(batch["vector"]) @ projection, padding]
                    ).ravel(),
                }
            )

    return vectors.frame.mapInPandas(compute_loadings, schema)


def _compute_null_space_loadings(
    vectors: DataFrame, projection: np.ndarray, num_factors: int
) -> dict[str, np.ndarray]:
    """Compute orthogonal loadings for components beyond the matrix rank, using the first ``num_factors`` tickers."""
    first_rows = vectors.orderBy("ticker").take(num_factors)
    basis = np.linalg.svd(np.array([row.vector for row in first_rows]) @ projection)[0][
        :, projection.shape[1] :
    ]
    return dict(
        zip(
            (row.ticker for row in first_rows),
            basis * np.where(basis.sum(axis=0) < 0, -1, 1),
        )
    )
