import numpy as np
import pandas as pd
import pytest

from relval.operators import covariance, returns
from tests.brute_force import standardize
from tests.builders import (
    generate_factor_returns,
    make_returns,
    make_standardized_series,
)
from tests.support import assert_same_rows, collect_sorted_rows


def test_min_history_counts_distinct_dates_including_null_returns(spark):
    returns_df = make_returns(
        spark,
        pd.DataFrame({"short": np.ones(500), "exact": np.ones(500), "nulls": np.nan}),
    )
    returns_df = returns_df.where("ticker != 'short' OR date > DATE '2021-01-01'")
    filtered_df = returns.filter_min_history(returns_df.union(returns_df))
    assert collect_sorted_rows(filtered_df.groupBy("ticker").count()) == [
        ("exact", 500),
        ("nulls", 500),
    ]


def test_missing_returns_can_make_covariance_exceed_one_or_be_null(spark):
    nan = np.nan
    wide_returns = pd.DataFrame(
        {
            "X": [-2, 2, 0, 0],
            "Y": [-1, 1, nan, nan],
            "Z": [nan, 1, 2, nan],
            "flat": [0.1] * 4,
        }
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            covariance.pairwise_covariance(
                make_standardized_series(spark, wide_returns)
            )
        )
    }
    assert len(actual) == 10
    assert actual["X", "Y"] == (2, pytest.approx(3**0.5))
    assert actual["Y", "Z"] == (1, None)
    assert actual["X", "flat"] == actual["flat", "flat"] == (0, None)


def test_tiled_covariance_matches_full_symmetric_matrix(spark):
    wide_returns = generate_factor_returns(23, 40, groups=3).mask(
        np.random.default_rng(0).random((40, 23)) < 0.7
    )
    series = make_standardized_series(spark, wide_returns)
    entries = covariance.pairwise_covariance(series, block_size=4)
    rows = (
        covariance.build_covariance_matrix(
            entries, returns.build_ticker_order(series.frame)
        )
        .orderBy("row_index")
        .collect()
    )
    matrix = np.array([row.entries for row in rows])
    expected = standardize(wide_returns).cov(min_periods=2)
    assert (matrix == matrix.T).all()
    np.testing.assert_allclose(matrix, expected.fillna(0), atol=1e-12)
    assert [(row.ticker, row.repaired) for row in rows] == list(
        expected.isna().sum().items()
    )


def test_returns_matrix_unpivots_to_original_rows(spark):
    returns_df = make_returns(spark, generate_factor_returns(7, 12, groups=1)).where(
        "daily_returns > 0"
    )
    ticker_order = returns.build_ticker_order(returns_df)
    matrix = returns.returns_matrix(returns_df, ticker_order)
    assert collect_sorted_rows(
        matrix.selectExpr("size(ticker_returns)").distinct()
    ) == [(7,)]
    unpivoted_df = returns.unpivot_matrix(
        matrix, ticker_order, "ticker_returns", "ticker", "daily_returns"
    )
    assert_same_rows(
        unpivoted_df.dropna().select(*returns_df.columns), returns_df, tolerance=0
    )
