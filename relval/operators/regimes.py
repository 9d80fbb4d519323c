"""Classify spreads as mean-reverting or drifting with a Markov-switching model (Hamilton, 1989).

A reverting spread closes a fraction of its gap to a fixed level every day; a drifting spread is a
random walk. A filter compares drifting with reversion at several speeds, and estimates the level for
each speed online (Blom and Bar-Shalom, 1988). It warms up on the preceding year. Daily probabilities
have no look-ahead, so they can signal when to stop trading the pair.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relval.execution import MaterializedFrame, materialize_with_metrics
from relval.functions.dates import in_years, month_start
from relval.functions.matrices import align_pair_series
from relval.functions.pairs import PAIR
from relval.functions.values import positive_or_null
from relval.operators.returns import pack_series
from relval.operators.tiles import attach_legs

TRAINING_MONTHS = 12
PAIRS_PER_BATCH = 1000
VOLATILITY_DECAY = 0.97

# Candidate fractions of the gap that a reverting spread closes per day. Slower speeds are indistinguishable from drift.
REVERSION_SPEEDS = np.array([0.03, 0.06, 0.1, 0.2, 0.4, 0.8])
# Daily probability of a regime switch.
SWITCH_PROBABILITY = 0.0005
# Limits how far a single outlier day can move the log odds.
MAX_LOG_LIKELIHOOD_RATIO = 3.0
# Hysteresis threshold: a label changes only once the other regime is this likely, which prevents flapping.
REGIME_SWITCH_THRESHOLD = 0.75


def detect_spread_regimes(
    pairs: DataFrame, members: MaterializedFrame, prices: DataFrame, year: int
) -> DataFrame:
    """Return each pair's ``regime`` and ``reverting_probability`` for the days in ``year`` with both closes."""
    bars = prices.where(in_years("date", [year], TRAINING_MONTHS)).join(
        members.hinted(), "ticker", "left_semi"
    )
    series = materialize_with_metrics(
        pack_series(bars.withColumn("log", F.ln("close")), "log")
    )
    return _detect_regimes(
        attach_legs(pairs.select(*PAIR), series, ["days", "values"]), year
    )


def detect_regimes_from_closes(closes: DataFrame, year: int) -> DataFrame:
    """Like ``detect_spread_regimes``, for rows that already hold both legs' ``closes``. Duplicate rows are ignored."""
    log_closes = (
        F.ln(positive_or_null(f"close{leg}")).alias(f"log{leg}") for leg in (1, 2)
    )
    leg_columns = (
        "bars.day AS days1",
        "bars.log1 AS values1",
        "bars.day AS days2",
        "bars.log2 AS values2",
    )
    packed = (
        closes.where(in_years("date", [year], TRAINING_MONTHS))
        .select(*PAIR, F.unix_date("date").alias("day"), *log_closes)
        .dropna()
        .groupBy(*PAIR)
        .agg(F.expr("sort_array(collect_set(struct(day, log1, log2))) AS bars"))
    )
    return _detect_regimes(packed.selectExpr(*PAIR, *leg_columns), year)


def _detect_regimes(legs: DataFrame, year: int) -> DataFrame:
    """Detect each pair's regimes from its legs' ``days`` and log closes (``values``)."""
    first_day = np.datetime64(month_start(year)).astype(int)

    def label_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, chunk in batch.groupby(batch.index // PAIRS_PER_BATCH):
                days, logs1, logs2 = zip(*align_pair_series(chunk))
                spreads = np.full((1 + max(map(len, days)), len(chunk)), np.nan)
                for column, (leg1, leg2) in enumerate(zip(logs1, logs2)):
                    spreads[: len(leg1), column] = leg1 - leg2
                start_indices = np.array(
                    [np.searchsorted(common_days, first_day) for common_days in days]
                )
                probabilities, speeds = estimate_reverting_probabilities(
                    spreads, start_indices
                )
                year_slices = [
                    slice(start, len(common_days))
                    for common_days, start in zip(days, start_indices)
                ]
                pair_series = {
                    "day": days,
                    "chance": probabilities.T,
                    "reverting": _label_with_hysteresis(probabilities).T,
                }
                yield chunk[list(PAIR)].assign(
                    **{
                        name: [
                            row[year_slice]
                            for row, year_slice in zip(rows, year_slices)
                        ]
                        for name, rows in pair_series.items()
                    },
                    reversion_speed=speeds,
                )

    schema = """stock1 string, stock2 string, day array<int>, chance array<double>, reverting array<boolean>,
        reversion_speed double"""
    return (
        legs.mapInPandas(label_batches, schema)
        .select(
            *PAIR,
            "reversion_speed",
            F.inline(F.arrays_zip("day", "chance", "reverting")),
        )
        .selectExpr(
            "date_from_unix_date(day) AS date",
            *PAIR,
            "if(reverting, 'reverting', 'drifting') AS regime",
            "chance AS reverting_probability",
            "reversion_speed",
        )
    )


def estimate_reverting_probabilities(
    spreads: np.ndarray, training_rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return filtered reversion probabilities for a days-by-pairs matrix (NaN if missing), and each pair's speed.

    The speed is the pair's expected reversion speed, conditional on reverting, after its first ``training_rows``.
    """
    speed = REVERSION_SPEEDS[:, None]
    num_pairs = spreads.shape[1]
    # State per speed and pair: the probability of reverting at that speed, and the reversion level's mean and variance.
    posterior, level, level_var = np.zeros((3, len(REVERSION_SPEEDS), num_pairs))
    probabilities = np.zeros_like(spreads)
    learned_speeds = np.full(num_pairs, REVERSION_SPEEDS.mean())
    has_moved = np.zeros(num_pairs, bool)
    for day, (previous, change, variance) in enumerate(_moves(spreads)):
        is_observed = ~np.isnan(change)
        noise_var = variance * (1 - speed / 2)
        drift_prob = 1 - posterior.sum(axis=0)
        # A new reverting regime starts with its level near the current spread. The initial prior is 50/50.
        stay_prob = posterior * (1 - SWITCH_PROBABILITY)
        prior = stay_prob + np.where(
            has_moved, SWITCH_PROBABILITY * drift_prob, 0.5
        ) / len(REVERSION_SPEEDS)
        stay_weight = stay_prob / prior
        prior_level = stay_weight * level + (1 - stay_weight) * previous
        switch_var = (
            noise_var / (speed * (2 - speed)) + stay_weight * (level - previous) ** 2
        )
        prior_level_var = stay_weight * level_var + (1 - stay_weight) * switch_var

        innovation = change - speed * (prior_level - previous)
        innovation_var = noise_var + speed**2 * prior_level_var
        log_likelihood_ratio = (
            change**2 / variance
            - innovation**2 / innovation_var
            + np.log(variance / innovation_var)
        ) / 2
        weight = prior * np.exp(
            log_likelihood_ratio.clip(
                -MAX_LOG_LIKELIHOOD_RATIO, MAX_LOG_LIKELIHOOD_RATIO
            )
        )
        posterior = np.where(
            is_observed,
            weight / (weight.sum(axis=0) + 1 - prior.sum(axis=0)),
            posterior,
        )
        level = np.where(
            is_observed,
            prior_level + speed * prior_level_var * innovation / innovation_var,
            level,
        )
        level_var = np.where(
            is_observed, prior_level_var * noise_var / innovation_var, level_var
        )

        probabilities[day], has_moved = posterior.sum(axis=0), has_moved | is_observed
        np.divide(
            REVERSION_SPEEDS @ posterior,
            probabilities[day],
            out=learned_speeds,
            where=is_observed & (day < training_rows),
        )
    return probabilities, learned_speeds


def _moves(spreads: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each day, yield the previous spreads, the daily changes, and the changes' exponentially weighted variance.

    A spread that has been constant so far carries no information, so its change is reported as NaN.
    """
    previous, (sum_squares, sum_weights) = np.full(spreads.shape[1], np.nan), np.zeros(
        (2, spreads.shape[1])
    )
    for current in spreads:
        change = current - previous
        sum_squares = VOLATILITY_DECAY * sum_squares + np.nan_to_num(change) ** 2
        sum_weights = VOLATILITY_DECAY * sum_weights + ~np.isnan(change)
        variance = np.where(
            sum_squares > 1e-18, sum_squares / np.maximum(sum_weights, 1), np.nan
        )
        yield previous, np.where(np.isnan(variance), np.nan, change), variance
        previous = current


def _label_with_hysteresis(probabilities: np.ndarray) -> np.ndarray:
    """Flag the days on which each pair is reverting. Pairs start as drifting and switch at ``REGIME_SWITCH_THRESHOLD``."""
    labels = np.empty(probabilities.shape, bool)
    is_reverting = False
    for day, prob in enumerate(probabilities):
        labels[day] = is_reverting = (prob >= REGIME_SWITCH_THRESHOLD) | (
            is_reverting & (prob > 1 - REGIME_SWITCH_THRESHOLD)
        )
    return labels
