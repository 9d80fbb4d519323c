"""Multiple-testing correction across all screened pairs, using a step-down test (Westfall and Young, 1993).

Under the null hypothesis of no profit, each weekly return is equally likely to have either sign. A *draw* flips
the signs of a random half of the weeks, the same for all pairs, which preserves the dependence between pairs that
share a leg. Each pair is compared with each draw's maximum statistic over itself and all lower-ranked pairs.

Ranked pairs are split into blocks. The first pass emits only each block's maximum per draw, and the second seeds
each block with the maximum over lower-ranked blocks. This avoids shuffling the pairs-by-draws matrix.
"""

from hashlib import md5

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relval.execution import materialize, materialize_with_metrics, estimate_task_count
from relval.functions.pairs import PAIR, pair_key
from relval.operators.ordering import with_position, with_running_min
from relval.operators.significance import MIN_TERMS
from relval.operators.spreads import MIN_DEVIATION

NUM_DRAWS = 999
# Family-wise error rate: the accepted probability of at least one false positive.
SIGNIFICANCE_LEVEL = 0.05
# Maximum number of statistics in a block (one per pair and draw).
VALUES_PER_BLOCK = 2**22
# A resampled statistic within rounding error of the observed one counts as a tie.
TIE_TOLERANCE = 1e-9
# Weeks start on Monday and are numbered from the week containing 1 January 1970.
WEEK_INDEX_EXPR = "int(floor((unix_date(date) + 3) / 7))"


def build_weekly_profiles(
    daily_lsr: DataFrame, min_terms: int = MIN_TERMS
) -> DataFrame:
    """Return each pair's ``weeks``, their L2-normalized LSR ``sums``, and the total of those sums as ``statistic``.

    Pairs with too few ``terms`` or with all-zero sums are dropped.
    """
    key = pair_key(daily_lsr)
    return (
        daily_lsr.where("lsr IS NOT NULL")
        .groupBy(*key, F.expr(f"{WEEK_INDEX_EXPR} AS week"))
        .agg(F.count("*").alias("terms"), F.sum("lsr").alias("lsr"))
        .groupBy(*key)
        .agg(
            F.sum("terms").alias("terms"),
            F.expr("sort_array(collect_list(struct(week, lsr))) AS weekly"),
            F.expr("sqrt(sum(lsr * lsr)) AS length"),
            F.sum("lsr").alias("total"),
        )
        .where((F.col("terms") >= min_terms) & (F.col("length") >= MIN_DEVIATION))
        .selectExpr(
            *(*PAIR, "terms", "total / length AS statistic", "weekly.week AS weeks"),
            "transform(weekly.lsr, value -> value / length) AS sums",
        )
    )


def generate_week_signs(weeks: range, draws: int) -> np.ndarray:
    """Return a weeks-by-draws matrix of signs (1 or -1).

    Each sign is a hash of its draw and week, so it doesn't depend on which other weeks are included.
    """
    flips = [
        md5(f"{draw}:{week}".encode()).digest()[0] >> 7
        for week in weeks
        for draw in range(draws)
    ]
    return 1 - 2 * np.array(flips, np.int8).reshape(len(weeks), draws)


def compute_step_down_p_values(
    profiles: DataFrame, draws: int = NUM_DRAWS, alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Compute the raw ``p_value`` and adjusted ``screen_p_value`` of each pair from ``build_weekly_profiles``.

    Both count the observed signs as an extra draw. The adjusted p-value never decreases as the statistic
    decreases, and tied statistics share it. A pair is ``significant`` if it is at most ``alpha``.
    """
    if not 0 < draws <= VALUES_PER_BLOCK:
        raise ValueError(
            f"The number of draws must be from 1 to {VALUES_PER_BLOCK}, not {draws}"
        )
    tested = materialize_with_metrics(
        profiles, first=F.min(F.array_min("weeks")), last=F.max(F.array_max("weeks"))
    )
    weeks = (
        range(tested.metrics["first"], tested.metrics["last"] + 1)
        if tested.rows
        else range(0)
    )
    signs = generate_week_signs(weeks, draws)

    def resample_statistics(block: pd.DataFrame) -> np.ndarray:
        """Return the pairs-by-draws matrix of statistics after applying each draw's sign flips."""
        sums = np.zeros((len(block), len(weeks)))
        row_indices = np.repeat(np.arange(len(block)), block["weeks"].map(len))
        sums[row_indices, np.concatenate(block["weeks"].values) - weeks.start] = (
            np.concatenate(block["sums"].values)
        )
        return sums @ signs

    def compute_block_maxima(block: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            {
                "block": block["block"].iloc[0],
                "draw": range(draws),
                "best": resample_statistics(block).max(axis=0),
            }
        )

    def count_exceedances(
        block: pd.DataFrame, lower_maxima: pd.DataFrame
    ) -> pd.DataFrame:
        block = block.sort_values("position", ascending=False)
        resampled = resample_statistics(block)
        threshold = block[["statistic"]].to_numpy() - TIE_TOLERANCE
        running_max = np.fmax(
            np.maximum.accumulate(resampled),
            lower_maxima.sort_values("draw")["below"].to_numpy(float),
        )
        with_counts = block.assign(
            own=(resampled >= threshold).sum(axis=1),
            rivals=(running_max >= threshold).sum(axis=1),
        )
        return with_counts[[*PAIR, "terms", "statistic", "position", "own", "rivals"]]

    block_size = VALUES_PER_BLOCK // draws
    num_tasks = estimate_task_count(profiles.sparkSession, tested.rows, block_size)
    ranked = with_position(tested.frame, [F.desc("statistic"), *PAIR], by=[])
    blocks = ranked.withColumn(
        "block", F.expr(f"(position - 1) div {block_size}")
    ).repartition(num_tasks, "block")
    lower_blocks_window = (
        Window.partitionBy("draw")
        .orderBy(F.desc("block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_maxima = blocks.groupBy("block").applyInPandas(
        compute_block_maxima, "block bigint, draw int, best double"
    )
    lower_maxima = materialize(
        block_maxima.withColumn("below", F.max("best").over(lower_blocks_window))
    ).repartition(num_tasks, "block")
    schema = "stock1 string, stock2 string, terms bigint, statistic double, position bigint, own bigint, rivals bigint"
    cogrouped = blocks.groupBy("block").cogroup(lower_maxima.groupBy("block"))
    counts = materialize(cogrouped.applyInPandas(count_exceedances, schema))
    # Enforce monotonicity: no pair may have a lower adjusted p-value than a higher-ranked pair.
    adjusted = with_running_min(
        counts.withColumn("beaten", draws - F.col("rivals")), "beaten", "least_beaten"
    )
    return adjusted.selectExpr(
        *(*PAIR, "terms", "statistic", f"(1 + own) / {draws + 1} AS p_value"),
        f"({draws + 1} - least_beaten) / {draws + 1} AS screen_p_value",
    ).withColumn("significant", F.col("screen_p_value") <= alpha)
