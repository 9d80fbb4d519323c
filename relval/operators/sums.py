"""Distributed summation of fixed-shape matrices over all rows of a DataFrame."""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

NUM_BANDS = 16


def sum_matrices(
    df: DataFrame, batch_to_matrix: Callable[[pd.DataFrame], np.ndarray]
) -> np.ndarray:
    """Sum the fixed-shape matrices that ``batch_to_matrix`` returns for each batch of a non-empty DataFrame.

    Each partition's partial sum is split into chunks (bands) that are reduced on the executors. The driver
    collects a single matrix, and no task holds more than one batch of bands, regardless of the partition count.
    """

    def sum_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(map(batch_to_matrix, batches))
        if np.ndim(total):
            bands = [
                band.tobytes()
                for band in np.array_split(total.astype(float).ravel(), NUM_BANDS)
            ]
            yield pd.DataFrame(
                {"band": range(NUM_BANDS), "width": total.shape[1], "cells": bands}
            )

    def sum_band(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            total += sum(map(np.frombuffer, batch["cells"]))
        yield batch.head(1).assign(cells=[total.tobytes()])

    schema = "band bigint, width bigint, cells binary"
    bands = sorted(
        df.mapInPandas(sum_partition, schema)
        .groupBy("band")
        .applyInPandas(sum_band, schema)
        .collect()
    )
    return np.concatenate([np.frombuffer(band.cells) for band in bands]).reshape(
        -1, bands[0].width
    )
