"""Tests for similarity searches and learned models on synthetic data with known ground truth."""

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from relval.functions.dates import month_start
from relval.operators import exposures, forecasts, grouping, neighbours, regimes
from relval.plans.trading import spread_regimes
from relval.sources.schemas import SOURCE_SCHEMAS
from tests import brute_force
from tests.brute_force import to_unit_vectors
from tests.builders import (
    make_daily_series,
    generate_factor_returns,
    frame,
    make_market,
    make_standardized_series,
    make_vectors,
    write_market,
)
from tests.support import assert_same_rows, collect_sorted_rows


def test_finds_nearest_paths_with_many_duplicates(spark):
    steps = (
        np.random.default_rng(0).normal(0, 0.02, (900, 20))
        * (np.arange(900) % 3 > 0)[:, None]
    )
    paths = pd.DataFrame(1 + steps.cumsum(axis=1), index=[f"T{i}" for i in range(900)])
    paths_by_month = {
        date(2021, 1, 1): paths,
        date(2021, 2, 1): paths.iloc[:3, :5],
        date(2021, 3, 1): paths.iloc[:1],
    }
    rows = [
        (month, *row)
        for month, month_paths in paths_by_month.items()
        for row in zip(month_paths.index, month_paths.to_numpy())
    ]
    paths_df = frame(
        spark, "startofmonth date, ticker string, path array<double>", rows
    )
    actual = neighbours.find_nearest_paths(paths_df, block_size=40).toPandas()
    for month, month_paths in paths_by_month.items():
        brute_force.assert_nearest_paths(
            actual[actual["startofmonth"] == month], month_paths
        )


def test_hash_bucketing_finds_correlated_pairs_with_high_recall(spark):
    vectors = to_unit_vectors(
        generate_factor_returns(400, 250, groups=40, strength=1.3)
    )
    actual = neighbours.find_correlated_pairs(
        make_vectors(spark, vectors), bucket_size=25
    ).toPandas()
    assert len(actual) > 500
    brute_force.assert_correlated_pairs(actual, vectors)


def test_factors_are_orthonormal_for_rank_deficient_matrix(spark):
    base_returns = generate_factor_returns(2, 30, groups=1)
    vectors = to_unit_vectors(
        pd.DataFrame(
            {
                f"copy{n}": (-1) ** (n // 2) * base_returns.iloc[:, n % 2]
                for n in range(7)
            }
        )
    )
    brute_force.assert_factors(
        exposures.compute_return_factors(make_vectors(spark, vectors)).toPandas(),
        vectors,
    )


def test_clusters_initialized_from_cells_converge_on_full_dataset(spark):
    vectors = to_unit_vectors(generate_factor_returns(225, 80, groups=15, strength=1.5))
    clusters = grouping.cluster_returns(make_vectors(spark, vectors))
    brute_force.assert_clusters(clusters.toPandas(), vectors)


def test_clusters_are_non_empty_with_duplicate_vectors(spark):
    vectors = pd.DataFrame([[1.0, 0.0]] * 6 + [[0.0, 1.0]], index=list("ABCDEFG"))
    brute_force.assert_clusters(
        grouping.cluster_returns(make_vectors(spark, vectors)).toPandas(), vectors
    )


def test_infers_industry_for_misclassified_and_unclassified_stocks(spark):
    returns = generate_factor_returns(24, 300, groups=3, strength=2)
    true_industries = {ticker: f"industry {i % 3}" for i, ticker in enumerate(returns)}
    reported = true_industries | {"T0000": "industry 1", "T0001": None}
    sectors = frame(
        spark,
        SOURCE_SCHEMAS["sectors"],
        [(ticker, "Money", industry) for ticker, industry in reported.items()],
    )
    inferred = grouping.infer_industry(
        make_standardized_series(spark, returns).frame, sectors, block_size=7
    )
    assert collect_sorted_rows(inferred) == [
        (ticker, "Money", industry, reported[ticker] and reported[ticker] == industry)
        for ticker, industry in true_industries.items()
    ]


def test_detects_regime_change_without_lookahead():
    shocks = np.random.default_rng(0).normal(0, 0.01, (500, 200))
    spreads = np.zeros_like(shocks)
    for day in range(1, 500):
        spreads[day] = (0.6 if day < 380 else 1.0) * spreads[day - 1] + shocks[day]
    spreads[[10, 300]] = np.nan
    probabilities, reversion_speeds = regimes.estimate_reverting_probabilities(
        spreads, np.full(200, 250)
    )
    assert (probabilities[250:380] > 0.5).mean() > 0.9
    assert (probabilities[410:] < 0.5).mean() > 0.8
    assert 0.3 < reversion_speeds.mean() < 0.5
    np.testing.assert_allclose(
        regimes.estimate_reverting_probabilities(spreads[:400], np.full(200, 250))[0],
        probabilities[:400],
    )


def test_regime_detection_accuracy_stability_and_delay(spark, tmp_path):
    persistence = {"fast": 0.8, "medium": 0.9, "slow": 0.95, "walk": 1.0, "broken": 0.8}
    rng = np.random.default_rng(0)
    break_day = date(2021, 4, 1)
    closes = {"ANCHOR": make_daily_series([50.0] * 731, date(2020, 1, 1))}
    for scenario, phi in persistence.items():
        spreads = [np.zeros(12)]
        for day in closes["ANCHOR"]:
            effective_phi = 1.0 if scenario == "broken" and day >= break_day else phi
            spreads.append(effective_phi * spreads[-1] + rng.normal(0, 0.01, 12))
        for i, spread in enumerate(np.array(spreads[1:]).T):
            closes[f"{scenario} {i}"] = dict(zip(closes["ANCHOR"], 50 * np.exp(spread)))
    source_dir = write_market(make_market(spark, closes), tmp_path)
    actual = spread_regimes(spark, source_dir).where("stock1 = 'ANCHOR'").toPandas()
    is_reverting = (
        actual.pivot(index="date", columns="stock2", values="regime") == "reverting"
    )

    for scenario, min_accuracy in (
        ("fast", 0.97),
        ("medium", 0.95),
        ("slow", 0.85),
        ("walk", 0.85),
    ):
        labels = is_reverting.filter(like=scenario)
        assert (labels == (scenario != "walk")).mean(axis=None) >= min_accuracy
        assert labels.astype(int).diff().abs().sum().mean() <= 1
    broken_labels = is_reverting.filter(like="broken")
    assert broken_labels.loc[:break_day].mean(axis=None) >= 0.97
    assert np.median(broken_labels.loc[break_day:].cumprod().sum()) <= 50


def test_forecasts_beat_baseline_without_target_leakage(spark):
    rng = np.random.default_rng(0)
    rows = [
        (month_start(2019, month), "A", f"B{pair}", mean_lsr + rng.normal(0, 2), 0.1)
        for pair, mean_lsr in enumerate(rng.normal(size=150))
        for month in range(36)
    ]
    monthly = frame(
        spark,
        "startofmonth date, stock1 string, stock2 string, lsr double, ed double",
        rows,
    )
    pairs = monthly.selectExpr(
        "bigint(year(startofmonth)) AS universeyear",
        "stock1",
        "stock2",
        "1 AS issamesector",
        "0 AS issameindustry",
    ).distinct()
    forecast = forecasts.forecast_next_month_lsr(monthly, pairs, 2021)
    assert (
        forecast.selectExpr(
            "avg(pow(predicted_lsr - actual_lsr, 2) - pow(baseline - actual_lsr, 2))"
        ).first()[0]
        < 0
    )

    june = date(2021, 6, 1)
    perturbed = monthly.withColumn(
        "lsr", F.when(F.col("startofmonth") >= june, 99.0).otherwise(F.col("lsr"))
    )
    perturbed_forecast = forecasts.forecast_next_month_lsr(
        perturbed.repartition(3), pairs, 2021
    )
    through_june = (
        df.where(F.col("startofmonth") <= june).drop("actual_lsr")
        for df in (forecast, perturbed_forecast)
    )
    assert_same_rows(*through_june, tolerance=0)
