"""Brute-force checks for results that can't be expressed in SQL. Each takes a result and its source directory."""

import math
from functools import cache
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest

from relval.definitions import build_query, expand_dependencies
from relval.plans.profiles import SAMPLE_PROFILES, Profile
from tests.support import run_sql

PAIR_COLUMNS = ["stock1", "stock2"]
SCORE_SORT_COLUMNS = ["combo_score", *PAIR_COLUMNS]

profile = Profile("default")


def use_profile(profile: Profile):
    """A context in which results are checked against other settings than the standard ones."""
    return patch(f"{__name__}.profile", profile)


def build_constants_query() -> str:
    return "SELECT " + ", ".join(
        f'{value} AS "{name}"' for name, value in profile.settings().items()
    )


@cache
def _query_to_pandas(source_dir: str, statement: str) -> pd.DataFrame:
    return run_sql(source_dir, statement).to_pandas()


def run_reference_query(source_dir: str, name: str) -> pd.DataFrame:
    return _query_to_pandas(
        source_dir, build_query(name, constants=build_constants_query())
    )


def to_sorted_tuples(df: pd.DataFrame, *columns: str) -> list[tuple]:
    return sorted(df[list(columns)].itertuples(index=False, name=None))


def load_wide_returns(
    source_dir: str, first_year: int = 0, last_year: int = 9999, min_rows: int = 0
) -> pd.DataFrame:
    """Load date-by-ticker returns for tickers with enough rows in the year range. Defaults follow the active profile."""
    first_year, min_rows = (
        first_year or 2022 - profile.graph.lookback_years,
        min_rows or profile.graph.min_history,
    )
    returns_df = run_reference_query(source_dir, "clean_returns")
    returns_df = returns_df[
        [first_year <= day.year <= last_year for day in returns_df["date"]]
    ]
    returns_df = returns_df[
        returns_df.groupby("ticker")["date"].transform("size") >= min_rows
    ]
    return returns_df.pivot(index="date", columns="ticker", values="daily_returns")


def standardize(wide_df: pd.DataFrame) -> pd.DataFrame:
    return (wide_df - wide_df.mean()) / wide_df.std().where(wide_df.nunique() > 1)


def to_unit_vectors(wide_df: pd.DataFrame) -> pd.DataFrame:
    """Return a ticker-by-date matrix of z-scores, with missing values set to 0 and rows scaled to unit length."""
    zscores = standardize(wide_df).dropna(axis=1, how="all").fillna(0.0)
    return (zscores / np.sqrt((zscores**2).sum())).T


def load_ticker_labels(source_dir: str) -> dict[str, tuple]:
    return {
        ticker: tuple(label)
        for ticker, *label in run_reference_query(
            source_dir, "classified_tickers"
        ).to_numpy()
    }


def fit_dense_lasso(
    wide_df: pd.DataFrame, labels: dict, penalty: float | None = None
) -> dict[tuple, float]:
    """Return lasso coefficients keyed by (response, predictor), using coordinate descent on the full matrix."""
    penalty = penalty or profile.graph.penalty
    tickers = list(wide_df.columns)
    covariance = standardize(wide_df).cov(min_periods=2).to_numpy()
    allowed = np.array(
        [
            [
                a not in labels or b not in labels or labels[a] == labels[b]
                for a in tickers
            ]
            for b in tickers
        ]
    )
    allowed = (
        allowed.reshape(covariance.shape).astype(bool)
        & ~np.isnan(covariance)
        & ~np.eye(len(tickers), dtype=bool)
    )
    covariance, weights = np.nan_to_num(covariance), np.zeros_like(covariance)
    for _ in range(100_000):
        prev_weights = weights.copy()
        for k in np.flatnonzero(covariance.diagonal()):
            residual_cov = (
                covariance[k] - covariance[k] @ weights + covariance[k, k] * weights[k]
            )
            weights[k] = (
                allowed[k]
                * np.sign(residual_cov)
                * np.maximum(np.abs(residual_cov) - penalty, 0)
                / covariance[k, k]
            )
        if np.abs(weights - prev_weights).max(initial=0) < 1e-13:
            break
    return {
        (tickers[j], tickers[k]): weights[k, j] for k, j in zip(*np.nonzero(weights))
    }


def coefficients_to_edges(coefficients: dict) -> dict[tuple, float]:
    return {
        (stock1, stock2): value
        for (stock2, stock1), value in coefficients.items()
        if stock1 < stock2
    }


def approved(source_dir: str) -> list[tuple]:
    return sorted(
        coefficients_to_edges(
            fit_dense_lasso(
                load_wide_returns(source_dir), load_ticker_labels(source_dir)
            )
        )
    )


def components_of(nodes, edges) -> dict[str, set]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def kruskal(edges: list[tuple]) -> list[tuple]:
    """Return the maximum spanning forest of (stock1, stock2, weight) edges as sorted pairs."""
    components, forest_edges = {}, []
    for src, dst, _ in sorted(edges, key=lambda edge: (-edge[2], edge)):
        if dst not in components.setdefault(src, {src}):
            merged = components[src] | components.get(dst, {dst})
            components.update(dict.fromkeys(merged, merged))
            forest_edges.append((src, dst))
    return sorted(forest_edges)


def select_disjoint_pairs(ranked_pairs) -> list[tuple]:
    selected_pairs = []
    for pair in ranked_pairs:
        if not any(set(pair) & set(selected) for selected in selected_pairs):
            selected_pairs.append(tuple(pair))
    return selected_pairs


def fit_dense_graphical_lasso(
    correlation: np.ndarray, penalty: float = 0.3
) -> np.ndarray:
    """Estimate partial correlations using projected gradient ascent on the dual problem."""
    dual = penalty * np.eye(len(correlation))
    for _ in range(100_000):
        precision = np.linalg.inv(correlation + dual)
        prev_dual = dual
        dual = np.clip(dual + penalty**2 * precision, -penalty, penalty)
        if np.abs(dual - prev_dual).max() < 1e-10:
            break
    return -precision / np.sqrt(np.outer(precision.diagonal(), precision.diagonal()))


def fit_graphical_lasso_admm(
    correlation: np.ndarray, penalty: float = 0.3, step: float = 5.0
) -> np.ndarray:
    """Estimate partial correlations for larger matrices using ADMM (Boyd et al., 2011)."""
    precision = dual = np.zeros_like(correlation)
    for _ in range(10_000):
        eigvals, eigvecs = np.linalg.eigh(step * (precision - dual) - correlation)
        unthresholded = (
            eigvecs
            * (eigvals + np.sqrt(eigvals**2 + 4 * step))
            / (2 * step)
            @ eigvecs.T
            + dual
        )
        residual = np.abs(unthresholded - precision - dual).max()
        dual = np.clip(unthresholded, -penalty / step, penalty / step)
        precision = unthresholded - dual
        if residual < 1e-8:
            break
    return -precision / np.sqrt(np.outer(precision.diagonal(), precision.diagonal()))


def compute_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def check_neighborhood_lasso(result, source_dir):
    actual = {
        (response, predictor): value for response, predictor, value in result.to_numpy()
    }
    assert actual == pytest.approx(
        fit_dense_lasso(load_wide_returns(source_dir), load_ticker_labels(source_dir)),
        abs=1e-6,
    )


def check_calculate_lasso(result, source_dir):
    assert to_sorted_tuples(result, *result.columns) == [
        (*pair, True, 2022) for pair in approved(source_dir)
    ]


def check_lasso_feature(result, source_dir):
    approved_pairs = set(approved(source_dir))
    pairs = combinations(load_wide_returns(source_dir).columns, 2)
    assert to_sorted_tuples(result, *result.columns) == [
        (*pair, pair in approved_pairs, 2022) for pair in pairs
    ]


def check_lasso_summary(result, source_dir):
    num_tickers = load_wide_returns(source_dir).shape[1]
    num_approved = len(approved(source_dir))
    assert to_sorted_tuples(result, *result.columns) == [
        (2022, num_tickers, num_approved, math.comb(num_tickers, 2) - num_approved)
    ]


def check_backfill_lasso(result, source_dir):
    labels = load_ticker_labels(source_dir)
    lookback = profile.graph.lookback_years
    fits = {
        year: fit_dense_lasso(
            load_wide_returns(source_dir, year - lookback, year - 1), labels
        )
        for year in (2021, 2022)
    }
    expected = sorted(
        (*pair, True, year)
        for year, fit in fits.items()
        for pair in coefficients_to_edges(fit)
    )
    assert to_sorted_tuples(result, *result.columns) == expected


def check_lasso_penalty_path(result, source_dir):
    expected = {
        (percent, *pair): value
        for percent in (10, 20, 30, 40, 50)
        for pair, value in coefficients_to_edges(
            fit_dense_lasso(
                load_wide_returns(source_dir),
                load_ticker_labels(source_dir),
                percent / 100,
            )
        ).items()
    }
    assert {tuple(row[:3]): row[3] for row in result.to_numpy()} == pytest.approx(
        expected, abs=1e-6
    )


def check_lasso_edge_stability(result, source_dir):
    wide_df = load_wide_returns(source_dir)
    returns_by_year = {}
    years_by_edge = {}
    for year in range(2022 - profile.graph.lookback_years, 2022):
        returns_by_year[year] = wide_df[
            [day.year == year for day in wide_df.index]
        ].dropna(axis=1, thresh=200)
        for pair in coefficients_to_edges(
            fit_dense_lasso(returns_by_year[year], load_ticker_labels(source_dir))
        ):
            years_by_edge.setdefault(pair, []).append(year)
    assert to_sorted_tuples(result, *result.columns) == sorted(
        (
            *pair,
            sum(set(pair) <= set(df) for df in returns_by_year.values()),
            len(years),
            max(years),
        )
        for pair, years in years_by_edge.items()
    )


def check_lasso_clusters(result, source_dir):
    edges = approved(source_dir)
    assert to_sorted_tuples(result, *result.columns) == [
        (ticker, min(component), len(component), sum(ticker in edge for edge in edges))
        for ticker, component in components_of(
            load_wide_returns(source_dir).columns, edges
        ).items()
    ]


def check_lasso_approved_scores(result, source_dir):
    scores = run_reference_query(source_dir, "yearly_scores").merge(
        pd.DataFrame(approved(source_dir), columns=PAIR_COLUMNS)
    )
    expected = scores.sort_values(SCORE_SORT_COLUMNS, ignore_index=True).assign(
        place=lambda df: df.index + 1
    )
    pd.testing.assert_frame_equal(
        result.sort_values("place", ignore_index=True), expected[result.columns]
    )


def check_partial_correlations(result, source_dir):
    vectors = to_unit_vectors(load_wide_returns(source_dir))
    labels = load_ticker_labels(source_dir)
    expected = {}
    for label in set(labels.values()):
        group = vectors[[labels.get(ticker) == label for ticker in vectors.index]]
        if len(group) > 1:
            partial_corr = fit_dense_graphical_lasso(
                (group @ group.T).to_numpy(), profile.graph.penalty
            )
            for i, j in combinations(range(len(group)), 2):
                expected[group.index[i], group.index[j], *label] = partial_corr[i, j]
    assert {tuple(row[:4]): row[4] for row in result.to_numpy()} == pytest.approx(
        expected, abs=1e-5
    )


def check_covariance_spanning_tree(result, source_dir):
    edges = (
        run_reference_query(source_dir, "pairwise_covariance")
        .dropna()
        .query("stock1 != stock2")
    )
    assert to_sorted_tuples(result, *PAIR_COLUMNS) == kruskal(
        to_sorted_tuples(edges, *PAIR_COLUMNS, "covariance")
    )
    joined_df = result.merge(edges, on=PAIR_COLUMNS)
    np.testing.assert_allclose(
        joined_df["covariance_x"], joined_df["covariance_y"], atol=1e-12
    )


def check_disjoint_pairs(result, source_dir):
    scores = (
        run_reference_query(source_dir, "yearly_scores")
        .dropna(subset=["lsr_sum", "ed_sum"])
        .sort_values(SCORE_SORT_COLUMNS)
    )
    selected_df = pd.DataFrame(
        select_disjoint_pairs(scores[PAIR_COLUMNS].to_numpy()), columns=PAIR_COLUMNS
    ).assign(place=lambda df: df.index + 1)
    assert to_sorted_tuples(result, *result.columns) == to_sorted_tuples(
        selected_df.merge(scores), *result.columns
    )


def check_divergence_episodes(result, source_dir):
    expected = []
    for pair, pair_df in (
        run_reference_query(source_dir, "spreads")
        .dropna(subset="zscore")
        .sort_values("date")
        .groupby(PAIR_COLUMNS)
    ):
        episode = None
        for day, zscore, spread in zip(
            pair_df["date"], pair_df["zscore"], pair_df["spreadclose"]
        ):
            if episode:
                side = episode["side"]
                episode.update(
                    bars=episode["bars"] + 1,
                    peak_zscore=max(episode["peak_zscore"], side * zscore),
                )
                if side * zscore <= 1e-9:
                    episode.update(
                        end_date=day, reversion=side * (episode["opening"] - spread)
                    )
                    episode = None
            elif abs(zscore) > 2:
                episode = dict(
                    zip(PAIR_COLUMNS, pair),
                    start_date=day,
                    end_date=None,
                    side=int(np.sign(zscore)),
                    bars=1,
                )
                episode.update(
                    peak_zscore=abs(zscore), reversion=np.nan, opening=spread
                )
                expected.append(episode)
    actual = result.sort_values([*PAIR_COLUMNS, "start_date"], ignore_index=True)
    pd.testing.assert_frame_equal(
        actual, pd.DataFrame(expected)[result.columns], rtol=1e-9, atol=1e-12
    )


def check_approx_score_buckets(result, source_dir):
    key_cols = ["startofmonth", *PAIR_COLUMNS]
    num_buckets = profile.screen.buckets
    pd.testing.assert_frame_equal(
        *(
            df.set_index(key_cols).sort_index()[["lsr", "ed"]]
            for df in (result, run_reference_query(source_dir, "monthly_features"))
        )
    )
    for _, month_df in result.groupby("startofmonth"):
        for score, bucket in (
            (month_df["lsr"], month_df["lsr_percentile"]),
            (-month_df["ed"], month_df["ed_percentile"]),
        ):
            assert (score.isna() == bucket.isna()).all()
            score, bucket = score.dropna(), bucket.dropna()
            lower_rank = score.rank(method="min") - 1
            upper_rank = score.rank(method="max")
            assert bucket.between(
                num_buckets * lower_rank // len(score),
                num_buckets * upper_rank // len(score) + 2,
            ).all()
            assert (
                bucket.between(1, num_buckets).all()
                and bucket[score.sort_values().index].is_monotonic_increasing
            )


def check_approx_market_profile(result, source_dir):
    statement = """-- uses: current_prices, ticker_master
        SELECT coalesce(sector, '(none)') AS sector, date_trunc('month', date)::DATE AS startofmonth,
               ticker, unadjusted_close AS price, volume
        FROM current_prices LEFT JOIN ticker_master USING (ticker) WHERE unadjusted_close > 0 AND volume > 0"""
    groups = (
        run_sql(source_dir, expand_dependencies(statement))
        .to_pandas()
        .groupby(["sector", "startofmonth"])
    )
    assert len(result) == groups.ngroups
    for row in result.to_dict("records"):
        bars = groups.get_group((row["sector"], row["startofmonth"]))
        assert row["bars"] == len(bars)
        assert row["ticker_count"] == pytest.approx(
            bars["ticker"].nunique(), rel=0.05, abs=2
        )
        for column, percentile in (("price", 50), ("volume", 50), ("volume", 90)):
            estimate = row[f"{column}_p{percentile}"]
            cdf_lower = (bars[column] < estimate).mean()
            cdf_upper = (bars[column] <= estimate).mean()
            assert (
                cdf_lower < cdf_upper
                and cdf_lower <= (percentile + 1) / 100
                and cdf_upper >= (percentile - 1) / 100
            )


def assert_nearest_paths(result: pd.DataFrame, paths: pd.DataFrame) -> None:
    """Check one month's approximate nearest neighbors in ``result`` against ``paths``, which has one row per ticker."""
    num_neighbors, hits = min(5, len(paths) - 1), 0
    assert len(result) == num_neighbors * len(paths)
    for ticker, neighbors in result.sort_values(["ed", "partner"]).groupby("ticker"):
        distances = ((paths - paths.loc[ticker]) ** 2).sum(axis=1).drop(ticker)
        assert (
            neighbors["place"].tolist() == list(range(1, num_neighbors + 1))
            and neighbors["partner"].is_unique
        )
        np.testing.assert_allclose(
            neighbors["ed"], distances[neighbors["partner"]], rtol=1e-9, atol=1e-12
        )
        hits += (
            neighbors["ed"] <= 1.1 * distances.nsmallest(num_neighbors).max() + 1e-12
        ).sum()
    assert hits >= 0.9 * len(result)


def assert_correlated_pairs(result: pd.DataFrame, vectors: pd.DataFrame) -> None:
    tickers = vectors.index
    cosines = vectors.to_numpy() @ vectors.to_numpy().T
    expected = {
        (tickers[i], tickers[j]): cosines[i, j]
        for i, j in np.argwhere(np.triu(cosines >= 0.6, 1))
    }
    assert (
        len(result) >= int(0.9 * len(expected))
        and not result.duplicated(PAIR_COLUMNS).any()
    )
    np.testing.assert_allclose(
        result["correlation"],
        [expected[tuple(pair)] for pair in result[PAIR_COLUMNS].to_numpy()],
    )


def check_approx_correlated_pairs(result, source_dir):
    assert_correlated_pairs(
        result,
        to_unit_vectors(
            load_wide_returns(source_dir, 2021, 2021, 1).dropna(axis=1, thresh=200)
        ),
    )


def assert_factors(result: pd.DataFrame, vectors: pd.DataFrame) -> None:
    correlation = (vectors @ vectors.T).to_numpy()
    loadings = result.pivot(index="ticker", columns="component", values="loading")
    eigenvalues = result.groupby("component")["eigenvalue"].first().to_numpy()
    assert (
        list(loadings.index) == list(vectors.index) and (loadings.sum() >= -1e-12).all()
    )
    np.testing.assert_allclose(
        eigenvalues, np.linalg.eigvalsh(correlation)[::-1][:5], atol=1e-8
    )
    np.testing.assert_allclose(
        loadings.T @ loadings, np.eye(len(eigenvalues)), atol=1e-8
    )
    np.testing.assert_allclose(
        correlation @ loadings.to_numpy(), loadings * eigenvalues, atol=1e-8
    )


def check_return_factors(result, source_dir):
    assert_factors(result, to_unit_vectors(load_wide_returns(source_dir)))


def assert_clusters(result: pd.DataFrame, vectors: pd.DataFrame) -> None:
    def compute_centroid_distances(labels) -> np.ndarray:
        return np.array(
            [
                ((values - centroid) ** 2).sum(axis=1)
                for centroid in vectors.groupby(labels).mean().to_numpy()
            ]
        )

    def compute_converged_cost(labels: np.ndarray) -> float:
        while not np.array_equal(
            labels, labels := compute_centroid_distances(labels).argmin(axis=0)
        ):
            pass
        return compute_centroid_distances(labels).min(axis=0).sum()

    result, values, num_clusters = (
        result.set_index("ticker").sort_index(),
        vectors.to_numpy(),
        math.ceil(len(vectors) ** 0.5),
    )
    assert (
        list(result.index) == list(vectors.index)
        and result["cluster_id"].nunique() == num_clusters
    )
    assert all(
        cluster_id == members.index.min()
        for cluster_id, members in result.groupby("cluster_id")
    )
    assigned_centroids = vectors.groupby(result["cluster_id"]).transform("mean")
    np.testing.assert_allclose(
        result["distance"], ((vectors - assigned_centroids) ** 2).sum(axis=1), atol=1e-9
    )
    np.testing.assert_allclose(
        result["distance"],
        compute_centroid_distances(result["cluster_id"]).min(axis=0),
        atol=1e-6,
    )
    initializations = (
        vectors.sample(num_clusters, random_state=seed).to_numpy() for seed in range(10)
    )
    lowest_cost = min(
        compute_converged_cost((centroids @ values.T).argmax(axis=0))
        for centroids in initializations
    )
    assert result["distance"].sum() <= 1.1 * lowest_cost + 1e-9


def check_return_clusters(result, source_dir):
    assert_clusters(result, to_unit_vectors(load_wide_returns(source_dir)))


def check_infer_industry(result, source_dir):
    zscores = standardize(load_wide_returns(source_dir)).dropna(axis=1, how="all")
    labels = {
        ticker: label
        for ticker, label in load_ticker_labels(source_dir).items()
        if ticker in zscores
    }
    assert sorted(result["ticker"]) == list(zscores.columns)
    for ticker, *predicted, agrees in result.to_numpy():
        assert tuple(predicted) in {
            label for other, label in labels.items() if other != ticker
        }
        assert agrees == (
            tuple(predicted) == labels[ticker] if ticker in labels else None
        )
    covariance = zscores[list(labels)].cov()
    neighbor_matches = [
        labels[covariance[ticker].drop(ticker).idxmax()] == label
        for ticker, label in labels.items()
    ]
    assert (
        len(labels) < 30
        or result["agrees"].dropna().mean() >= np.mean(neighbor_matches) - 0.05
    )


def check_next_month_lsr_model(result, source_dir):
    statement = """-- uses: loads = three_years_in_order, lsr_feature
        SELECT startofmonth, stock1, stock2, lsr AS actual_lsr, avg(lsr) OVER (
            PARTITION BY stock1, stock2 ORDER BY startofmonth
            RANGE BETWEEN INTERVAL 12 MONTH PRECEDING AND INTERVAL 1 MONTH PRECEDING) AS baseline
        FROM lsr_feature QUALIFY year(startofmonth) = 2021 AND lsr IS NOT NULL AND baseline IS NOT NULL"""
    expected = _query_to_pandas(
        source_dir, expand_dependencies(statement, constants=build_constants_query())
    )
    key_cols = ["startofmonth", *PAIR_COLUMNS]
    pd.testing.assert_frame_equal(
        *(
            df[expected.columns].set_index(key_cols).sort_index()
            for df in (result, expected)
        )
    )
    assert np.isfinite(result["predicted_lsr"]).all()
    if len(result) >= 5000:
        forecasts = result[["predicted_lsr", "baseline"]]
        actual = result["actual_lsr"]
        mse = (forecasts.sub(actual, axis=0) ** 2).mean()
        correlations = forecasts.corrwith(actual)
        assert mse["predicted_lsr"] < mse["baseline"]
        assert correlations["predicted_lsr"] >= correlations["baseline"] - 0.02


def check_top_pair_classifier(result, source_dir):
    scores = run_reference_query(source_dir, "backfilled_scores")
    next_year_df = scores[scores["year"] == 2021].sort_values(SCORE_SORT_COLUMNS)
    top_pairs = set(
        to_sorted_tuples(
            next_year_df.head(math.ceil(len(next_year_df) / 5)), *PAIR_COLUMNS
        )
    )
    features_df = scores[scores["year"] == 2020]
    assert to_sorted_tuples(result, *PAIR_COLUMNS, "is_top") == [
        (*pair, pair in top_pairs)
        for pair in to_sorted_tuples(features_df, *PAIR_COLUMNS)
    ]
    assert result["probability"].between(0, 1).all()
    if len(result) >= 500:
        joined_df = result.merge(features_df)
        baseline_auc = compute_auc(-joined_df["combo_score"], joined_df["is_top"])
        assert (
            compute_auc(joined_df["probability"], joined_df["is_top"])
            >= baseline_auc - 0.03
        )
        assert joined_df["probability"].mean() == pytest.approx(
            joined_df["is_top"].mean(), abs=0.1
        )


def assert_regimes(result: pd.DataFrame, valid_spreads_df: pd.DataFrame) -> None:
    assert to_sorted_tuples(result, "date", *PAIR_COLUMNS) == to_sorted_tuples(
        valid_spreads_df, "date", *PAIR_COLUMNS
    )
    assert result["reverting_probability"].between(0, 1).all()
    probability = result["reverting_probability"]
    is_reverting = result["regime"] == "reverting"
    assert (
        is_reverting[probability >= 0.75].all()
        and not is_reverting[probability <= 0.25].any()
    )
    sorted_df = result.assign(reverting=is_reverting.astype(int)).sort_values("date")
    regime_changed = sorted_df.groupby(PAIR_COLUMNS)["reverting"].diff().abs() == 1
    assert (
        not sorted_df["reverting_probability"][regime_changed]
        .between(0.25, 0.75, inclusive="neither")
        .any()
    )
    assert probability.max() - probability.min() > 0.5 and regime_changed.mean() < 0.01


def compute_q_values(p_values: np.ndarray) -> list[float]:
    ratios = np.array([len(p_values) * p / (p_values <= p).sum() for p in p_values])
    return [ratios[p_values >= p].min() for p in p_values]


def check_pair_false_discoveries(result, source_dir):
    lsr_stats = (
        run_reference_query(source_dir, "daily_lsr")
        .groupby(PAIR_COLUMNS)["lsr"]
        .agg(["count", "mean", "std"])
    )
    t_tests = (
        lsr_stats.query("count >= 60 and std >= 1e-12")
        .rename(columns={"count": "terms"})
        .reset_index()
    )
    t_tests["t_stat"] = t_tests["mean"] * np.sqrt(t_tests["terms"]) / t_tests["std"]
    t_tests["p_value"] = [math.erfc(t / math.sqrt(2)) / 2 for t in t_tests["t_stat"]]
    t_tests["q_value"] = compute_q_values(t_tests["p_value"].to_numpy())
    expected = t_tests.assign(significant=t_tests["q_value"] <= 0.05).drop(
        columns=["mean", "std"]
    )
    pd.testing.assert_frame_equal(
        result.sort_values(PAIR_COLUMNS, ignore_index=True),
        expected,
        rtol=1e-9,
        atol=1e-12,
    )


def check_load_with_settings(result, source_dir):
    assert set(result["profile"]) == set(SAMPLE_PROFILES)
    for name, actual in result.groupby("profile"):
        with use_profile(Profile.of(name, SAMPLE_PROFILES[name])):
            scores, approved_pairs = run_reference_query(
                source_dir, "yearly_scores"
            ).set_index(PAIR_COLUMNS), approved(source_dir)
        assert to_sorted_tuples(actual, *PAIR_COLUMNS, "islassoapproved") == sorted(
            (*p, p in approved_pairs) for p in {*scores.index, *approved_pairs}
        )
        actual_scores = (
            actual.drop(columns=["profile", "islassoapproved"])
            .set_index(PAIR_COLUMNS)
            .dropna(how="all")
        )
        pd.testing.assert_frame_equal(
            actual_scores.sort_index(),
            scores[actual_scores.columns].sort_index(),
            check_dtype=False,
        )


def check_spread_regimes(result, source_dir):
    assert_regimes(
        result, run_reference_query(source_dir, "spreads").dropna(subset="spreadclose")
    )


def check_watched_pair_regimes(result, source_dir):
    statement = """
        SELECT *, spread - avg(spread) OVER (history ROWS 19 PRECEDING) AS gap,
               lead(spread) OVER history - spread AS move
        FROM (SELECT DISTINCT date, stock1, stock2, ln(close1 / close2) AS spread FROM watched_pairs
              WHERE least(close1, close2) > 0 AND isfinite(close1 * close2))
        WINDOW history AS (PARTITION BY stock1, stock2 ORDER BY date) QUALIFY year(date) = 2021"""
    spreads_df = _query_to_pandas(source_dir, statement)
    assert_regimes(result, spreads_df)
    # The regime labels have no look-ahead, but should still predict when the spread is about to mean-revert.
    gap_move_corr = {
        regime: df["gap"].corr(df["move"])
        for regime, df in result.merge(spreads_df).groupby("regime")
    }
    assert gap_move_corr["reverting"] < gap_move_corr["drifting"] - 0.1
