"""Evaluate how well features and scores predict future pair performance."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relval.execution import broadcast_if_small, materialize
from relval.functions.pairs import FLAGS, PAIR
from relval.operators.features import PAIR_MONTH_KEY
from relval.operators.ordering import with_position
from relval.operators.scoring import FEATURES, rank_by_score, is_in_top_quantile

DECILES = 10
# Values that are equal after rounding to this many decimals are ties in the rank correlation.
RANK_DECIMALS = 9
NOT_GROUPED = -1


def compute_score_persistence(scores: DataFrame, last_year: int) -> DataFrame:
    """Count year-over-year score decile transitions (0 means not scored) and compute their mean next-year LSR."""
    pair_window = Window.partitionBy(*PAIR).orderBy("year")
    is_scored_next_year = F.lead("year").over(pair_window) == F.col("year") + 1
    return (
        rank_by_score(
            materialize(scores.select("year", *PAIR, "combo_score", "lsr_sum"))
        )
        .withColumn(
            "decile", F.expr(f"1 + ({DECILES} * (position - 1)) div group_size")
        )
        .select(
            "year",
            "decile",
            F.when(is_scored_next_year, F.lead("decile").over(pair_window))
            .otherwise(0)
            .alias("next_decile"),
            F.when(is_scored_next_year, F.lead("lsr_sum").over(pair_window)).alias(
                "next_lsr"
            ),
        )
        .filter(F.col("year") < last_year)
        .groupBy("year", "decile", "next_decile")
        .agg(F.count("*").alias("pairs"), F.avg("next_lsr").alias("mean_next_lsr"))
    )


def compute_feature_rank_correlation(monthly_features: DataFrame) -> DataFrame:
    """Compute the Spearman correlation across pairs between each month's features and the next month's LSR."""
    pair_window = Window.partitionBy(*PAIR).orderBy("startofmonth")
    has_next_month = F.lead("startofmonth").over(pair_window) == F.add_months(
        "startofmonth", 1
    )
    next_lsr = F.when(has_next_month, F.lead("lsr").over(pair_window))
    observations = (
        materialize(
            monthly_features.select(
                *PAIR_MONTH_KEY, *FEATURES, next_lsr.alias("outcome")
            )
        )
        .unpivot([*PAIR_MONTH_KEY, "outcome"], list(FEATURES), "feature", "signal")
        .dropna()
        .unpivot([*PAIR_MONTH_KEY, "feature"], ["signal", "outcome"], "side", "value")
        .withColumn("value", F.round("value", RANK_DECIMALS))
    )
    group_keys = ["feature", "startofmonth", "side"]
    ranked = with_position(observations, ["value", *PAIR], group_keys)
    ties = ranked.groupBy(*group_keys, "value").agg(
        F.avg("position").alias("shared_rank"), F.count("*").alias("tied")
    )
    # Centre the ranks on their mean so that summing their products gives the unnormalised covariance.
    centred_rank = F.coalesce("shared_rank", "position") - (F.col("group_size") + 1) / 2
    return (
        ranked.join(
            broadcast_if_small(ties.filter("tied > 1")), [*group_keys, "value"], "left"
        )
        .groupBy("feature", *PAIR_MONTH_KEY)
        .agg(
            *(
                F.max(F.when(F.col("side") == side, centred_rank)).alias(side)
                for side in ("signal", "outcome")
            )
        )
        .groupBy("feature", "startofmonth")
        .agg(
            F.count("*").alias("pairs"),
            F.expr(
                "try_divide(sum(signal * outcome), sqrt(sum(signal * signal) * sum(outcome * outcome)))"
            ).alias("rank_correlation"),
        )
    )


def compute_score_rollup(scores: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute means and exact medians of one year's scores for every grouping set of the three flags.

    Medians come from a distributed sort because the built-in median holds an entire group in a single task.
    """
    flagged_scores = materialize(
        scores.select(*PAIR, "lsr_sum", "ed_sum", "combo_score").join(pairs, list(PAIR))
    )
    expanded_scores = flagged_scores.withColumn(
        "subset", F.expr(f"explode(sequence(0, {2 ** len(FLAGS) - 1}))")
    ).withColumns(
        {
            flag: F.expr(f"if(getbit(subset, {bit}) = 1, {flag}, {NOT_GROUPED})")
            for bit, flag in enumerate(FLAGS)
        }
    )
    feature_values = expanded_scores.unpivot(
        [*FLAGS, *PAIR], ["lsr_sum", "ed_sum"], "feature", "value"
    ).dropna()
    medians = (
        with_position(feature_values, ["value", *PAIR], [*FLAGS, "feature"])
        .filter("abs(2 * position - group_size - 1) <= 1")
        .groupBy(*FLAGS)
        .agg(
            *(
                F.expr(f"avg(if(feature = '{name}_sum', value, NULL)) AS median_{name}")
                for name in FEATURES
            )
        )
    )
    return (
        expanded_scores.groupBy(*FLAGS)
        .agg(
            F.count("*").alias("pairs"),
            F.avg("lsr_sum").alias("mean_lsr"),
            F.avg("combo_score").alias("mean_combo"),
        )
        .join(medians, list(FLAGS), "left")
        .select(*FLAGS, "pairs", "mean_lsr", "median_lsr", "median_ed", "mean_combo")
    )


def evaluate_selected_pairs(
    scores: DataFrame, daily_features: DataFrame, num_quantiles: int = DECILES
) -> DataFrame:
    """Compare the mean daily LSR of one year's top quantile of pairs (out of ``num_quantiles``) with that of all pairs.

    ``daily_features`` holds the daily LSR of a later year, so the comparison is out of sample.
    """
    ranked = rank_by_score(materialize(scores.select("year", *PAIR, "combo_score")))
    selected_pairs = broadcast_if_small(
        ranked.filter(is_in_top_quantile(num_quantiles)).select(
            *PAIR, F.lit(True).alias("selected")
        )
    )
    daily_summary = (
        daily_features.join(selected_pairs, list(PAIR), "left")
        .groupBy("date")
        .agg(
            F.expr("count(if(selected, lsr, NULL)) AS active_pairs"),
            F.expr("coalesce(avg(if(selected, lsr, NULL)), 0D) AS selected_lsr"),
            F.expr("coalesce(avg(lsr), 0D) AS all_lsr"),
        )
    )
    ytd_window = Window.partitionBy(F.year("date")).orderBy("date")
    cumulative = daily_summary.withColumn(
        "cumulative_lsr", F.sum("selected_lsr").over(ytd_window)
    )
    peak = F.greatest(F.max("cumulative_lsr").over(ytd_window), F.lit(0.0))
    return cumulative.withColumn("drawdown", peak - F.col("cumulative_lsr"))
