"""Per-pair time-series models. Each processes one pair at a time, so group size is bounded by the number of dates."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relval.execution import MaterializedFrame, materialize_with_metrics
from relval.functions.dates import month_start
from relval.functions.matrices import align_pair_series
from relval.functions.pairs import PAIR, pair_history_window, pair_key
from relval.functions.values import has_multiple_values
from relval.operators.returns import pack_series
from relval.operators.tiles import attach_legs

MIN_OBSERVATIONS = 60
# Variance below this is floating-point noise, so no model can be fitted.
MIN_VARIANCE = 1e-12
# Spreads with an AR(1) coefficient at or above this are treated as not mean-reverting.
MAX_PHI = 0.999

# Per-row exponential decay factor for the weights of the dynamic hedge ratio.
HEDGE_DECAY = 0.97
MIN_HEDGE_ROWS = 20
MIN_HEDGE_VARIANCE = 1e-10

CORRELATION_DAYS = 60


def _to_regression_points(log_closes: DataFrame) -> DataFrame:
    """Select the days with both log closes, with the first leg as response ``y`` and the second as predictor ``x``."""
    return log_closes.selectExpr(
        "date", *pair_key(log_closes), "log1 AS y", "log2 AS x"
    ).dropna()


def compute_cointegration(
    log_closes: DataFrame, min_observations: int = MIN_OBSERVATIONS
) -> DataFrame:
    """Run the Engle-Granger test: fit each pair's hedge ratio and compute the residuals' Dickey-Fuller statistic."""
    full_window = pair_history_window(log_closes).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ols_params = {
        "intercept": F.regr_intercept("y", "x").over(full_window),
        "hedge_ratio": F.regr_slope("y", "x").over(full_window),
    }
    pair_stats = (
        _to_regression_points(log_closes)
        .withColumns(ols_params)
        .withColumn("residual", F.expr("y - intercept - hedge_ratio * x"))
        .withColumn("level", F.lag("residual").over(pair_history_window(log_closes)))
        .withColumn("change", F.col("residual") - F.col("level"))
        .groupBy(*pair_key(log_closes))
        .agg(
            F.count("*").alias("observations"),
            *(
                F.when(
                    has_multiple_values("x") & has_multiple_values("y"), F.max(name)
                ).alias(name)
                for name in ols_params
            ),
            F.expr("avg(residual * residual) AS variance"),
            F.expr("sum(level * level) AS levels"),
            F.expr("sum(level * change) AS products"),
            F.expr("sum(change * change) AS changes"),
        )
        .where(F.col("observations") >= min_observations)
        .withColumn("slope", F.try_divide("products", "levels"))
        .withColumn("unexplained", F.expr("changes - slope * products"))
        .withColumn(
            "standard_error",
            F.expr("sqrt(try_divide(unexplained, (observations - 2) * levels))"),
        )
    )
    is_testable = f"hedge_ratio IS NOT NULL AND least(variance, unexplained / (observations - 1)) >= {MIN_VARIANCE}"
    return pair_stats.selectExpr(
        *PAIR,
        "observations",
        *ols_params,
        f"if({is_testable}, slope, NULL) AS gamma",
        f"if({is_testable}, try_divide(slope, standard_error), NULL) AS t_stat",
    )


def estimate_half_lives(
    log_closes: DataFrame, min_observations: int = MIN_OBSERVATIONS
) -> DataFrame:
    """Estimate each spread's AR(1) coefficient ``phi`` and its mean-reversion half-life in rows."""
    return (
        log_closes.selectExpr(
            "date", *pair_key(log_closes), "log1 - log2 AS spreadclose"
        )
        .withColumn(
            "earlier", F.lag("spreadclose").over(pair_history_window(log_closes))
        )
        .where("spreadclose IS NOT NULL AND earlier IS NOT NULL")
        .groupBy(*pair_key(log_closes))
        .agg(
            F.count("*").alias("observations"),
            F.when(
                F.var_samp("earlier") >= MIN_VARIANCE,
                F.regr_slope("spreadclose", "earlier"),
            ).alias("phi"),
        )
        .where(F.col("observations") >= min_observations)
        .withColumn(
            "half_life",
            F.expr(f"if(phi > 0 AND phi < {MAX_PHI}D, ln(0.5D) / ln(phi), NULL)"),
        )
    )


def dynamic_hedge_ratios(
    log_closes: DataFrame, decay: float = HEDGE_DECAY, min_rows: int = MIN_HEDGE_ROWS
) -> DataFrame:
    """Estimate daily hedge ratios from log closes by exponentially weighted least squares with factor ``decay``.

    Weights that grow by 1 / decay per row give the same relative weighting, so running sums suffice for a
    year of rows. Subtracting the pair's first observation keeps those sums numerically stable.
    """
    running_window = pair_history_window(log_closes).rowsBetween(
        Window.unboundedPreceding, 0
    )
    moments = {
        "mean_x": "dx",
        "mean_y": "dy",
        "mean_xx": "dx * dx",
        "mean_xy": "dx * dy",
    }
    return (
        _to_regression_points(log_closes)
        .select(
            "*",
            F.row_number().over(pair_history_window(log_closes)).alias("row"),
            *(F.first(name).over(running_window).alias(f"{name}0") for name in "xy"),
        )
        .selectExpr(
            "*", "x - x0 AS dx", "y - y0 AS dy", f"pow({decay}D, -row) AS weight"
        )
        .withColumns(
            {
                name: F.sum(F.expr(f"weight * {term}")).over(running_window)
                / F.sum("weight").over(running_window)
                for name, term in moments.items()
            }
        )
        .where(F.col("row") >= min_rows)
        .selectExpr(
            "*",
            "mean_xx - mean_x * mean_x AS variance",
            "mean_xy - mean_x * mean_y AS covariance",
        )
        .withColumn(
            "slope",
            F.expr(
                f"if(variance >= {MIN_HEDGE_VARIANCE}, covariance / variance, NULL)"
            ),
        )
        .selectExpr(
            "date",
            *PAIR,
            "y0 + mean_y - slope * (x0 + mean_x) AS intercept",
            "slope AS hedge_ratio",
        )
    )


def compute_rolling_correlation(
    pairs: DataFrame,
    tickers: MaterializedFrame,
    returns: DataFrame,
    year: int,
    window_size: int = CORRELATION_DAYS,
) -> DataFrame:
    """Compute the legs' return correlation over the last ``window_size`` shared dates, for each one in ``year``.

    A SQL sliding window would explode and sort every pair's full history, and re-aggregate each window frame.
    """
    valid_returns = returns.where(F.col("date") < month_start(year + 1)).dropna()
    series = materialize_with_metrics(
        pack_series(
            valid_returns.join(tickers.hinted(), "ticker", "left_semi").distinct(),
            "daily_returns",
        )
    )
    first_day = np.datetime64(month_start(year)).astype(int)

    def correlate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            end_days, correlations = zip(
                *(
                    _compute_trailing_correlation(*pair, first_day, window_size)
                    for pair in align_pair_series(batch)
                )
            )
            yield batch[list(PAIR)].assign(
                day=list(end_days), correlation=list(correlations)
            )

    return (
        attach_legs(pairs.select(*PAIR), series, ["days", "values"])
        .mapInPandas(
            correlate,
            "stock1 string, stock2 string, day array<int>, correlation array<double>",
        )
        .select(*PAIR, F.inline(F.arrays_zip("day", "correlation")))
        .selectExpr(
            "date_from_unix_date(day) AS date",
            *PAIR,
            "nanvl(correlation, NULL) AS correlation",
        )
    )


def _compute_trailing_correlation(
    shared_days: np.ndarray,
    values1: np.ndarray,
    values2: np.ndarray,
    first_day: int,
    window_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the end day and correlation of each full window that ends on or after ``first_day``."""
    start = max(np.searchsorted(shared_days, first_day) - window_size + 1, 0)
    if len(shared_days) - start < window_size:
        return shared_days[:0], np.empty(0)
    # Subtract each window's last value so that a constant window is exactly zero and yields NaN (0 / 0).
    x, y = (
        sliding_window_view(leg[start:], window_size)
        - leg[start + window_size - 1 :, None]
        for leg in (values1, values2)
    )
    sum_x, sum_y = x.sum(axis=1), y.sum(axis=1)
    xy, xx, yy = (
        np.einsum("ij,ij->i", *factors) for factors in ((x, y), (x, x), (y, y))
    )
    with np.errstate(invalid="ignore", divide="ignore"):
        correlation = (window_size * xy - sum_x * sum_y) / np.sqrt(
            (window_size * xx - sum_x**2) * (window_size * yy - sum_y**2)
        )
    return shared_days[start + window_size - 1 :], np.clip(correlation, -1.0, 1.0)
