"""Select shortlists of pairs from one year's scores. A lower combined score is better."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relval.execution import MaterializedFrame, materialize
from relval.functions.pairs import PAIR, explode_legs
from relval.operators.graphs import find_greedy_matching
from relval.operators.ordering import with_position
from relval.operators.scoring import SCORE_SORT_KEYS

PAIRS_PER_INDUSTRY = 10
PARTNERS_PER_STOCK = 5


def _filter_fully_scored(scores: DataFrame) -> DataFrame:
    return scores.filter("lsr_sum IS NOT NULL AND ed_sum IS NOT NULL")


def _top_n_per_group(
    df: DataFrame, group_col: str, sort_keys: Sequence[str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, ranked as ``place``. Spark applies the limit per task before the shuffle."""
    ranked = df.withColumn(
        "place", F.row_number().over(Window.partitionBy(group_col).orderBy(*sort_keys))
    )
    return ranked.filter(F.col("place") <= n).withColumn(
        "place", F.col("place").cast("long")
    )


def _with_score_rank(pairs: DataFrame) -> DataFrame:
    return with_position(pairs, SCORE_SORT_KEYS, []).withColumnRenamed(
        "position", "place"
    )


def select_top_pairs_per_industry(
    scores: DataFrame, members: MaterializedFrame, n: int = PAIRS_PER_INDUSTRY
) -> DataFrame:
    """Select the top ``n`` pairs per industry where both legs are listed ``members`` in that industry."""
    listed_members = (
        members.hinted().filter("isdelisted IS NOT TRUE").select("ticker", "industry")
    )
    candidates = (
        _filter_fully_scored(scores)
        .filter("issameindustry = 1")
        .join(listed_members.toDF("stock1", "industry"), "stock1")
        .join(listed_members.toDF("stock2", "industry2"), "stock2", "left_semi")
    )
    top_pairs = _top_n_per_group(candidates, "industry", SCORE_SORT_KEYS, n)
    return top_pairs.select(
        "industry", "place", *PAIR, "lsr_sum", "ed_sum", "combo_score"
    )


def select_best_partners(scores: DataFrame, n: int = PARTNERS_PER_STOCK) -> DataFrame:
    """Select the top ``n`` partners for each stock and flag mutual selections."""
    top_partners = _top_n_per_group(
        _filter_fully_scored(scores).select("*", explode_legs()),
        "ticker",
        ["combo_score", "partner"],
        n,
    )
    is_mutual = F.count("*").over(Window.partitionBy(*PAIR)) == 2
    return top_partners.select(
        "ticker",
        "place",
        "partner",
        "combo_score",
        "issameindustry",
        is_mutual.alias("mutual"),
    )


def rank_approved_pairs(
    scores: DataFrame, approved_pairs: MaterializedFrame
) -> DataFrame:
    """Rank the scored pairs approved by the dependence graph, best score first."""
    candidates = materialize(
        scores.join(approved_pairs.hinted(), list(PAIR), "left_semi")
    )
    return _with_score_rank(candidates).select(
        *PAIR, "place", "lsr_sum", "ed_sum", "combo_score", "issameindustry"
    )


def select_disjoint_pairs(scores: DataFrame) -> DataFrame:
    """Greedily select pairs, best score first, so that each stock appears at most once."""
    disjoint_pairs = find_greedy_matching(
        _filter_fully_scored(scores).select(*PAIR, "combo_score", "issameindustry"),
        SCORE_SORT_KEYS,
    )
    return _with_score_rank(disjoint_pairs).select(
        *PAIR, "place", "combo_score", "issameindustry"
    )
