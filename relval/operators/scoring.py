"""Ranks, percentile buckets and combined scores of pairs.

Higher LSR and lower ED are better. Both are ranked by ``merit`` (LSR, or negated ED), so a lower rank
and a higher bucket are better for either, and one distributed sort ranks both features for a year.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from relval.execution import materialize, scratch_table
from relval.functions.dates import year_of
from relval.functions.pairs import PAIR
from relval.functions.values import count_below
from relval.operators.features import PAIR_MONTH_KEY
from relval.operators.ordering import with_position

FEATURES = ("lsr", "ed")
# Number of percentile buckets and the prefix of their labels.
NUM_BUCKETS = 100
BUCKET_PREFIX = "bin_"
SCORE_SORT_KEYS = ("combo_score", *PAIR)


def _rank_totals(totals: DataFrame, period_col: str) -> DataFrame:
    """Rank pairs by ``total`` within each period and ``feature``, with nulls last and ties broken by ticker."""
    merit = F.when(F.col("feature") == "ed", -F.col("total")).otherwise(F.col("total"))
    sort_keys = [F.desc_nulls_last("merit"), *PAIR]
    return with_position(
        totals.withColumn("merit", merit),
        sort_keys,
        [period_col, "feature"],
        counted="merit",
    )


def _with_quantile_bucket(
    ranked: DataFrame, group_cols: Sequence[str], num_buckets: int
) -> DataFrame:
    """Add the exact quantile ``bucket`` of each ranked row's ``merit``.

    For a group's n non-null values in ascending order, cut point k is at position ceil(k * n / num_buckets).
    A value's bucket is one plus the number of distinct cut points at or below it, so ties share a bucket.
    """
    cut_points = (
        ranked.filter("position <= group_size")
        .withColumn("place", F.expr("group_size - position + 1"))
        .withColumn(
            "cuts_before",
            F.expr(f"({num_buckets} * (place - 1)) div nullif(group_size, 0)"),
        )
        .filter(
            f"cuts_before < {num_buckets - 1} AND (cuts_before + 1) * group_size <= {num_buckets} * place"
        )
        .groupBy(*group_cols)
        # Adding zero normalises -0.0 to 0.0; collect_set would otherwise treat them as distinct.
        .agg(F.collect_set(F.col("merit") + 0.0).alias("cuts"))
    )
    cuts_at_or_below = count_below("cuts", "merit") + F.array_contains(
        "cuts", F.col("merit")
    ).cast("int")
    bucket = F.when(
        F.col("merit").isNotNull(), 1 + F.coalesce(cuts_at_or_below, F.lit(0))
    )
    # Safe to broadcast: there are few groups, each with fewer than `num_buckets` cut points.
    return ranked.join(F.broadcast(cut_points), list(group_cols), "left").select(
        *ranked.columns, bucket.alias("bucket")
    )


def _pivot_by_feature(**source_by_suffix: str) -> list[Column]:
    """Build aggregate expressions that pivot a pair's two ranked rows into ``<feature>_<suffix>`` columns."""
    return [
        F.expr(f"max(if(feature = '{feature}', {source}, NULL)) AS {feature}_{suffix}")
        for feature in FEATURES
        for suffix, source in source_by_suffix.items()
    ]


def yearly_scores(
    lsr: DataFrame, ed: DataFrame, pairs: DataFrame, num_buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Compute each pair's yearly sum, rank and bucket per feature, and sum the two ranks into ``combo_score``.

    If ``lsr`` and ``ed`` are the same DataFrame, it is scanned only once.
    """
    year = year_of("startofmonth").alias("year")

    def to_long_format(monthly: DataFrame, feature: str) -> DataFrame:
        return monthly.select(
            year, F.lit(feature).alias("feature"), *PAIR, F.col(feature).alias("value")
        )

    if lsr is ed:
        sums = lsr.groupBy(year, *PAIR).agg(
            *(F.sum(feature).alias(feature) for feature in FEATURES)
        )
        totals = materialize(sums).unpivot(
            ["year", *PAIR], list(FEATURES), "feature", "total"
        )
    else:
        values = to_long_format(lsr, "lsr").unionByName(to_long_format(ed, "ed"))
        totals = values.groupBy("year", "feature", *PAIR).agg(
            F.sum("value").alias("total")
        )
    ranked = _with_quantile_bucket(
        _rank_totals(totals, "year"), ["year", "feature"], num_buckets
    )
    return (
        ranked.groupBy("year", *PAIR)
        .agg(*_pivot_by_feature(sum="total", rank="position", bucket="bucket"))
        .withColumns(
            {
                f"{name}_bucket": F.concat(F.lit(BUCKET_PREFIX), f"{name}_bucket")
                for name in FEATURES
            }
        )
        .withColumn("combo_score", F.col("lsr_rank") + F.col("ed_rank"))
        .filter(F.col("combo_score").isNotNull())
        .join(
            pairs.select(F.col("universeyear").alias("year"), *PAIR, "issameindustry"),
            ["year", *PAIR],
        )
    )


def trailing_months_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Return a per-pair window from ``start_offset`` to ``end_offset`` calendar months relative to the current row."""
    month_number = F.year("startofmonth") * 12 + F.month("startofmonth")
    return (
        Window.partitionBy(*PAIR)
        .orderBy(month_number)
        .rangeBetween(start_offset, end_offset)
    )


def compute_trailing_scores(monthly: DataFrame, months: int = 12) -> DataFrame:
    """Rank pairs each month by their feature sums over the trailing ``months`` calendar months, including that one."""
    trailing_window = trailing_months_window(1 - months, 0)
    sums = monthly.select(
        *PAIR_MONTH_KEY,
        F.count("*").over(trailing_window).alias("months"),
        *(
            F.sum(feature).over(trailing_window).alias(f"{feature}_sum")
            for feature in FEATURES
        ),
    )
    # Carry the first rank through the second sort to avoid a shuffle to join the two ranks.
    ranked = scratch_table(sums)
    for rank_col, merit in {
        "lsr_rank": F.col("lsr_sum"),
        "ed_rank": -F.col("ed_sum"),
    }.items():
        ranked = with_position(
            ranked,
            [merit.desc_nulls_last(), *PAIR],
            ["startofmonth"],
            keep=scratch_table,
        )
        ranked = ranked.withColumnRenamed("position", rank_col).drop("group_size")
    return ranked.selectExpr(
        *PAIR_MONTH_KEY,
        "months",
        "lsr_sum",
        "lsr_rank",
        "ed_sum",
        "ed_rank",
        "lsr_rank + ed_rank AS combo_score",
    )


def assign_approximate_buckets(
    monthly: DataFrame, num_buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Assign monthly percentile buckets for both features without sorting, accurate to within one bucket."""
    merit_by_feature = {"lsr": "lsr", "ed": "-ed"}
    quantiles_sql = ", ".join(f"{cut / num_buckets}D" for cut in range(1, num_buckets))
    cut_point_aggs = (
        F.expr(
            f"percentile_approx({merit}, array({quantiles_sql}), {20 * num_buckets}) AS {feature}_cuts"
        )
        for feature, merit in merit_by_feature.items()
    )
    monthly_cut_points = F.broadcast(
        monthly.groupBy("startofmonth").agg(*cut_point_aggs)
    )
    percentiles = (
        (1 + count_below(f"{feature}_cuts", F.expr(merit))).alias(
            f"{feature}_percentile"
        )
        for feature, merit in merit_by_feature.items()
    )
    return monthly.join(monthly_cut_points, "startofmonth").select(
        *PAIR_MONTH_KEY, *FEATURES, *percentiles
    )


def rank_by_score(scores: DataFrame) -> DataFrame:
    """Add each pair's ``position`` among its year's ``group_size`` pairs, lowest combined score first."""
    return with_position(scores, SCORE_SORT_KEYS, ["year"])


def is_in_top_quantile(num_quantiles: int) -> Column:
    """Check whether a ``rank_by_score`` row is in the top ceil(n / num_quantiles) of its year's n pairs."""
    return (F.col("position") - 1) * num_quantiles < F.col("group_size")
