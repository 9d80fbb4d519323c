"""Dense matrix operations on the return series within a single task."""

from collections.abc import Iterator

import numpy as np
import pandas as pd

# Tolerance for rounding error in the covariance when a series is constant over the overlapping days.
ROUNDING_TOLERANCE = 1e-14


def distinct_days(*series: pd.DataFrame) -> np.ndarray:
    """Return the sorted, distinct days on which any series has a value."""
    return np.unique(
        np.concatenate([days for frame in series for days in frame["days"]])
    )


def align_pair_series(
    pairs: pd.DataFrame,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Align each pair's two series, yielding the common days and each leg's values on those days."""
    for days1, values1, days2, values2 in zip(
        pairs["days1"], pairs["values1"], pairs["days2"], pairs["values2"]
    ):
        common_days, indices1, indices2 = np.intersect1d(
            days1, days2, assume_unique=True, return_indices=True
        )
        yield common_days, values1[indices1], values2[indices2]


def to_dense_matrix(
    series: pd.DataFrame, calendar: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a series-by-day matrix of ``values``, with 0 for missing days, and a 0/1 mask of the observed days."""
    values, mask = np.zeros((2, len(series), len(calendar)))
    rows = np.repeat(np.arange(len(series)), [len(days) for days in series["days"]])
    columns = np.searchsorted(calendar, np.concatenate(series["days"].tolist()))
    values[rows, columns] = np.concatenate(series["values"].tolist())
    mask[rows, columns] = 1.0
    return values, mask


def shared_covariance(
    left: np.ndarray, left_mask: np.ndarray, right: np.ndarray, right_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairwise sample covariances of left and right rows over overlapping days, and the overlap counts.

    Rows must be standardised. The covariance is 0 when fewer than two days overlap.
    """
    overlap_counts = left_mask @ right_mask.T
    mean_correction = (
        (left @ right_mask.T) * (left_mask @ right.T) / np.maximum(overlap_counts, 1)
    )
    covariance = (left @ right.T - mean_correction) / np.maximum(overlap_counts - 1, 1)
    return (
        np.where(
            (overlap_counts >= 2) & (np.abs(covariance) > ROUNDING_TOLERANCE),
            covariance,
            0.0,
        ),
        overlap_counts,
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute squared Euclidean distances between rows with one matrix product. Accurate enough for ranking."""
    return np.maximum(
        (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1),
        0.0,
    )


def argsmallest_per_row(matrix: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` smallest entries, in ascending order of value."""
    k = min(k, matrix.shape[1])
    columns = np.argpartition(matrix, k - 1, axis=1)[:, :k]
    return np.take_along_axis(
        columns, np.argsort(np.take_along_axis(matrix, columns, axis=1), axis=1), axis=1
    )


def sort_legs(tickers1: np.ndarray, tickers2: np.ndarray) -> dict[str, np.ndarray]:
    """Order two ticker arrays element-wise as ``stock1`` and ``stock2``. Code point order matches UTF-8 byte order."""
    in_order = tickers1 <= tickers2
    return {
        "stock1": np.where(in_order, tickers1, tickers2),
        "stock2": np.where(in_order, tickers2, tickers1),
    }
