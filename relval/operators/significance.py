"""Significance tests for pair returns, corrected for multiple testing (Benjamini and Hochberg, 1995)."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relval.execution import materialize
from relval.functions.pairs import PAIR, pair_key
from relval.operators.ordering import with_position, with_running_min
from relval.operators.spreads import MIN_DEVIATION

MIN_TERMS = 60
FALSE_DISCOVERY_RATE = 0.05
# The normal tail probability uses a power series for |x| below this cutoff, and a continued fraction otherwise.
SERIES_CUTOFF = 3
EXPANSION_TERMS = 60


def normal_survival_function(value: Column) -> Column:
    """Return P(Z > value) for a standard normal Z, accurate to twelve digits even in the far tail."""
    x = F.abs(value)
    term_indices = F.sequence(F.lit(EXPANSION_TERMS), F.lit(1))
    density = F.exp(-x * x / 2) / math.sqrt(2 * math.pi)
    power_series = F.aggregate(
        term_indices, F.lit(1.0), lambda acc, k: 1 + acc * x * x / (2 * k + 1)
    )
    continued_fraction = F.aggregate(term_indices, x, lambda acc, k: x + k / acc)
    tail_prob = F.when(x < SERIES_CUTOFF, 0.5 - density * x * power_series).otherwise(
        density / continued_fraction
    )
    return F.when(value < 0, 1 - tail_prob).otherwise(tail_prob)


def run_lsr_tests(daily_lsr: DataFrame, min_terms: int = MIN_TERMS) -> DataFrame:
    """Run a one-sided test for positive mean daily LSR per pair, skipping constant series or those with too few terms."""
    return (
        daily_lsr.groupBy(*pair_key(daily_lsr))
        .agg(
            F.count("lsr").alias("terms"),
            F.avg("lsr").alias("mean"),
            F.stddev_samp("lsr").alias("deviation"),
        )
        .filter((F.col("terms") >= min_terms) & (F.col("deviation") >= MIN_DEVIATION))
        .selectExpr(*PAIR, "terms", "mean * sqrt(terms) / deviation AS t_stat")
        .withColumn("p_value", normal_survival_function(F.col("t_stat")))
    )


def with_q_values(
    test_results: DataFrame, max_fdr: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Add the Benjamini-Hochberg ``q_value`` for each ``p_value``, flagged ``significant`` if at most ``max_fdr``.

    The q-value is the running minimum of p * n / rank in descending p-value order, for n tests and ascending rank.
    Tied p-values share a q-value because the first one visited has the smallest ratio.
    """
    ranked = with_position(materialize(test_results), [F.desc("p_value"), *PAIR], by=[])
    ratio = F.expr("p_value * (group_size / (group_size - position + 1))")
    adjusted = with_running_min(ranked.withColumn("ratio", ratio), "ratio", "q_value")
    return adjusted.select(
        *test_results.columns,
        "q_value",
        (F.col("q_value") <= max_fdr).alias("significant")
    )
