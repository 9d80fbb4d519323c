from datetime import date

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from relval.functions import regression
from relval.functions.regression import solve_lasso
from relval.operators import lasso, precision
from relval.plans.dependence import calculate_lasso, neighborhood_lasso
from relval.sources.schemas import SOURCE_SCHEMAS
from relval.sources.store import LASSO_FEATURE, Store
from relval.sources.table import MissingTableError
from tests import brute_force
from tests.builders import (
    generate_factor_returns,
    frame,
    make_returns,
    make_standardized_series,
    make_vectors,
)
from tests.support import collect_sorted_rows


def assert_optimal(
    coefficients: np.ndarray, gram: np.ndarray, target: np.ndarray, penalty: float
) -> None:
    gradient = target - gram @ coefficients
    active = coefficients != 0
    np.testing.assert_allclose(
        gradient[active], penalty * np.sign(coefficients[active]), atol=1e-8
    )
    assert (np.abs(gradient) <= penalty + 1e-8).all()


@pytest.mark.parametrize(
    ("between", "target", "expected"),
    [
        (0.8, [0.8, 0.64], [0.5, 0]),
        (0.64, [0.8, 0.8], [0.304878, 0.304878]),
        (0.9, [0.35, 0.3], [0.05, 0]),
        (-0.29, [0.9, 0.14], [0.604433, 0.015286]),
    ],
    ids=["indirect link", "two equal links", "barely linked", "link below the penalty"],
)
def test_two_predictor_lasso_returns_expected_coefficients(between, target, expected):
    coefficients = solve_lasso(
        np.array([[1, between], [between, 1]]), np.array(target), 0.3
    )
    assert coefficients == pytest.approx(expected, abs=1e-6)
    assert np.count_nonzero(coefficients) == np.count_nonzero(expected)


@settings(deadline=None, derandomize=True)
@given(
    st.integers(0, 10**6),
    st.integers(3, 30),
    st.sampled_from([0, 1e-6, 1e-3, 1]),
    st.floats(0.05, 0.6),
)
def test_solution_is_optimal_with_collinear_predictors(
    seed, num_tickers, noise_scale, penalty
):
    wide_returns = generate_factor_returns(
        num_tickers, 60, groups=2, strength=2, seed=seed
    )
    wide_returns["twin"] = (
        wide_returns["T0002"] + noise_scale * wide_returns["T0001"].to_numpy()[::-1]
    )
    matrix = wide_returns.corr().to_numpy()
    problem = matrix[1:, 1:], matrix[0, 1:], penalty
    assert_optimal(solve_lasso(*problem), *problem)


@settings(deadline=None, derandomize=True)
@given(st.integers(0, 10**6), st.integers(2, 12))
def test_kkt_conditions_hold_for_indefinite_matrices(seed, num_predictors):
    rng = np.random.default_rng(seed)
    upper = np.triu(rng.uniform(-1.3, 1.3, (num_predictors, num_predictors)), 1)
    problem = (
        upper + upper.T + np.eye(num_predictors),
        rng.uniform(-1, 1, num_predictors),
        0.3,
    )
    assert_optimal(solve_lasso(*problem), *problem)


@settings(deadline=None, derandomize=True, max_examples=300)
@given(st.integers(0, 10**6), st.integers(2, 10), st.integers(1, 3))
def test_solves_indefinite_problem_with_duplicate_predictors(
    seed, num_predictors, num_duplicates
):
    rng = np.random.default_rng(seed)
    upper = np.triu(rng.uniform(-1.3, 1.3, (num_predictors, num_predictors)), 1)
    indices = np.r_[
        np.arange(num_predictors), rng.integers(num_predictors, size=num_duplicates)
    ]
    problem = (
        (upper + upper.T + np.eye(num_predictors))[np.ix_(indices, indices)],
        rng.uniform(-1, 1, num_predictors)[indices],
        0.3,
    )
    assert_optimal(solve_lasso(*problem), *problem)


def test_solves_indefinite_problem_with_hundreds_of_predictors():
    wide_returns = generate_factor_returns(701, 400, groups=3, strength=1.5).mask(
        np.random.default_rng(0).random((400, 701)) < 0.1
    )
    matrix = brute_force.standardize(wide_returns).cov().to_numpy()
    matrix[:3, :3] = [[1, 1.2, -1.2], [1.2, 1, 1.2], [-1.2, 1.2, 1]]
    problem = matrix[1:, 1:], matrix[0, 1:], 0.3
    assert_optimal(solve_lasso(*problem), *problem)


@pytest.mark.parametrize("twins", [0, 2])
@pytest.mark.parametrize("response", ["T0000", "T0020", "T0021"])
def test_solves_high_dimensional_problem_without_full_size_path_solve(
    monkeypatch, response, twins
):
    original_follow_path = regression._follow_path

    def follow_path_with_size_check(gram, *args):
        assert len(gram) < 100
        return original_follow_path(gram, *args)

    monkeypatch.setattr(regression, "_follow_path", follow_path_with_size_check)
    missing_mask = np.random.default_rng(0).random((100, 140)) < np.where(
        np.arange(140) < 10, 0.75, 0.05
    )
    wide_returns = generate_factor_returns(140, 100, groups=3, strength=1.5).mask(
        missing_mask
    )
    wide_returns = wide_returns.assign(
        **{f"twin{n}": wide_returns.iloc[:, 30 + n] for n in range(twins)}
    )
    matrix = brute_force.standardize(wide_returns).cov().fillna(0)
    predictors = wide_returns.columns.drop(response)
    problem = (
        matrix.loc[predictors, predictors].to_numpy(),
        matrix.loc[predictors, response].to_numpy(),
        0.1,
    )
    assert_optimal(solve_lasso(*problem), *problem)


def test_identical_predictors_with_opposite_targets_have_no_solution():
    assert solve_lasso(np.ones((2, 2)), np.array([1.0, -1.0]), 0.3) is None


def test_duplicate_predictor_does_not_drop_response_rows(spark, tmp_path):
    base_returns = np.random.default_rng(0).normal(size=(3, 100)) / 100
    wide_returns = pd.DataFrame(np.nan, range(600), ["A", "B", "Z"])
    wide_returns.iloc[:100, [0, 1]], wide_returns.iloc[100:200, [0, 2]] = (
        base_returns[[0, 0]].T,
        base_returns[[1, 1]].T * 1.2,
    )
    wide_returns.iloc[200:300, [1, 2]] = base_returns[[2, 2]].T * [1, -1]
    wide_returns["A2"] = wide_returns["A"]
    make_returns(spark, wide_returns).write.parquet(f"{tmp_path}/stock_returns.parquet")
    sectors = frame(
        spark,
        SOURCE_SCHEMAS["sectors"],
        [(ticker, "Money", "Banks") for ticker in wide_returns],
    )
    sectors.write.parquet(f"{tmp_path}/sectors.parquet")
    actual = neighborhood_lasso(spark, str(tmp_path)).toPandas()
    matrix = brute_force.standardize(wide_returns).cov()
    for response in wide_returns:
        predictors = wide_returns.columns.drop(response)
        coefficients = actual[actual["response"] == response].set_index("predictor")[
            "coefficient"
        ]
        problem = (
            matrix.loc[predictors, predictors].to_numpy(),
            matrix.loc[predictors, response].to_numpy(),
            0.3,
        )
        assert_optimal(
            coefficients.reindex(predictors, fill_value=0).to_numpy(), *problem
        )


@pytest.fixture(scope="module")
def gappy_market(spark):
    """Build 40 stocks driven by two cross-industry factors; some are unclassified or have little overlapping history."""
    wide_returns = generate_factor_returns(40, 300, groups=2, strength=1.5).mask(
        np.random.default_rng(1).random((300, 40)) < 0.05
    )
    wide_returns.iloc[150:, 0], wide_returns.iloc[:150, 6], wide_returns.iloc[:, 3] = (
        np.nan,
        np.nan,
        0.0,
    )
    labels = {
        ticker: ("Money", "Banks" if n % 3 else "Insurers")
        for n, ticker in enumerate(wide_returns.columns[:36])
    }
    sector_rows = [(ticker, *label) for ticker, label in labels.items()] + [
        ("T0036", "Money", None)
    ]
    return (
        wide_returns,
        labels,
        make_standardized_series(spark, wide_returns),
        frame(spark, SOURCE_SCHEMAS["sectors"], sector_rows),
    )


def test_small_blocks_and_working_sets_match_dense_solution(
    gappy_market, nothing_broadcastable
):
    wide_returns, labels, series, sectors = gappy_market
    fit = lasso.fit_neighborhood_lasso(
        series, sectors, [0.2, 0.4], block_size=7, step=5
    )
    actual = fit.coefficients.toPandas()
    matrix = brute_force.standardize(wide_returns).cov(min_periods=2)
    for penalty in (0.2, 0.4):
        dense_fit = brute_force.fit_dense_lasso(wide_returns, labels, penalty)
        for response in wide_returns:
            candidates = matrix[response].drop(response).dropna().index
            predictors = [
                ticker
                for ticker in candidates
                if len({labels.get(ticker), labels.get(response)} - {None}) < 2
            ]
            rows = actual[
                (actual["penalty"] == penalty) & (actual["response"] == response)
            ].set_index("predictor")
            assert set(rows.index) <= set(predictors)
            coefficients = (
                rows["coefficient"].reindex(predictors, fill_value=0).to_numpy()
            )
            gram = matrix.loc[predictors, predictors].fillna(0).to_numpy()
            assert_optimal(
                coefficients, gram, matrix.loc[predictors, response].to_numpy(), penalty
            )
            # The solution is only guaranteed to be unique if the Gram matrix is positive definite.
            if (np.linalg.eigvalsh(gram) > 0).all():
                assert coefficients == pytest.approx(
                    [dense_fit.get((response, ticker), 0) for ticker in predictors],
                    abs=1e-7,
                )


def test_working_set_expands_when_subproblem_has_no_solution(gappy_market, monkeypatch):
    monkeypatch.setattr(
        lasso,
        "solve_lasso",
        lambda *problem: solve_lasso(*problem) if len(problem[1]) > 12 else None,
    )
    *_, series, sectors = gappy_market
    assert lasso.fit_neighborhood_lasso(series, sectors, step=12).unsolved.isEmpty()


def test_unconverged_regressions_are_logged_and_return_no_rows(
    gappy_market, caplog, monkeypatch
):
    monkeypatch.setattr(lasso, "solve_lasso", lambda *problem: None)
    *_, series, sectors = gappy_market
    fit = lasso.fit_neighborhood_lasso(series, sectors)
    assert "39 regressions did not converge" in caplog.text
    assert fit.coefficients.isEmpty()


def test_calculate_lasso_requires_table_and_overwrites_only_target_year(
    spark, odd_market_dir, tmp_path
):
    with pytest.raises(MissingTableError, match="lasso_feature"):
        calculate_lasso(spark, odd_market_dir, str(tmp_path))
    table = Store(spark, str(tmp_path)).create().table(LASSO_FEATURE)
    table.overwrite(
        frame(
            spark,
            LASSO_FEATURE.columns,
            [("X", "Y", True, 2021), ("X", "Y", True, 2022)],
        )
    )
    calculate_lasso(spark, odd_market_dir, str(tmp_path), end_date=date(2021, 12, 31))
    wide_returns = brute_force.load_wide_returns(odd_market_dir, 2019, 2021)
    fit = brute_force.fit_dense_lasso(
        wide_returns, brute_force.load_ticker_labels(odd_market_dir)
    )
    expected = [
        ("X", "Y", True, 2021),
        *((*pair, True, 2022) for pair in brute_force.coefficients_to_edges(fit)),
    ]
    assert collect_sorted_rows(table.read()) == sorted(expected)


def test_blockwise_partial_correlations_match_dense_solution(spark, monkeypatch):
    monkeypatch.setattr(precision, "MAX_BLOCK_ROWS", 4)
    vectors = brute_force.to_unit_vectors(
        generate_factor_returns(11, 200, groups=2, strength=2)
    )
    sectors = frame(
        spark,
        SOURCE_SCHEMAS["sectors"],
        [(ticker, "Money", "Banks") for ticker in vectors.index],
    )
    result = collect_sorted_rows(
        precision.estimate_partial_correlations(
            make_vectors(spark, vectors).frame, sectors
        )
    )
    expected = brute_force.fit_dense_graphical_lasso((vectors @ vectors.T).to_numpy())
    np.testing.assert_allclose(
        [row[-1] for row in result], expected[np.triu_indices(11, 1)], atol=1e-5
    )


def test_large_single_factor_industry_converges_quickly_when_another_finishes_early(
    spark, caplog
):
    vectors = brute_force.to_unit_vectors(generate_factor_returns(304, 750, groups=1))
    labels = [
        (ticker, "Money", "Banks" if ticker < "T0300" else "Funds")
        for ticker in vectors.index
    ]
    sectors = frame(spark, SOURCE_SCHEMAS["sectors"], labels)
    with caplog.at_level("INFO", precision.__name__):
        result = precision.estimate_partial_correlations(
            make_vectors(spark, vectors).frame, sectors
        ).toPandas()
    [(iterations,)] = [
        record.args for record in caplog.records if record.name == precision.__name__
    ]
    assert iterations <= 16
    for industry, members in (("Banks", vectors[:300]), ("Funds", vectors[300:])):
        actual = result[result["industry"] == industry].sort_values(
            ["stock1", "stock2"]
        )["partial_correlation"]
        expected = brute_force.fit_graphical_lasso_admm(
            (members @ members.T).to_numpy()
        )
        np.testing.assert_allclose(
            actual, expected[np.triu_indices(len(members), 1)], atol=1e-5
        )
