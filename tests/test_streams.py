"""Test streaming jobs on out-of-order, dirty data across micro-batches, interruptions, restarts and new input files."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from relval.cli import discover_jobs
from relval.operators import covariance
from relval.sources.store import Store
from relval.sources.table import Table
from relval.streaming.returns import CovarianceStream
from tests.builders import (
    generate_factor_returns,
    make_prices,
    make_returns,
    make_standardized_series,
)
from tests.odd_market import make_timestamp
from tests.support import assert_same_rows

NUM_LATE_ARRIVALS = 30


def test_single_ticker_batch_recomputes_only_affected_pairs(
    spark, tmp_path, monkeypatch
):
    wide_returns = generate_factor_returns(12, 30, groups=2)
    late_predicate = "ticker = 'T0003' AND date = DATE '2021-01-09'"
    job = CovarianceStream(
        Store(spark, str(tmp_path)), date(2021, 1, 1), min_history=20
    )
    job.apply(make_returns(spark, wide_returns).filter(f"NOT ({late_predicate})"), 0)
    pair_count = spark.sparkContext.accumulator(0)
    tile_covariance = covariance._tile_covariance

    def counting_tile_covariance(left, right):
        pair_count.add(len(left) * len(right))
        return tile_covariance(left, right)

    monkeypatch.setattr(covariance, "_tile_covariance", counting_tile_covariance)
    job.apply(make_returns(spark, wide_returns).filter(late_predicate), 1)
    assert pair_count.value == 12
    assert_same_rows(
        job.result(),
        covariance.pairwise_covariance(make_standardized_series(spark, wide_returns)),
    )


def make_price_correction(spark, day: date, close: float):
    return make_prices(spark, {"A": {day: close}}).withColumn(
        "received_at", F.lit(make_timestamp(date(2022, 1, 1)))
    )
