"""Transaction costs of trading a pair. Bid-ask bounce looks like mean reversion but can't be captured as profit."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relval.execution import broadcast_if_small
from relval.functions.pairs import PAIR, pair_history_window, pair_key


def estimate_half_spreads(
    prices: DataFrame, period_columns: Sequence[str] = ()
) -> DataFrame:
    """Estimate each ticker's ``half_spread``, the fraction of a trade's value lost to the bid-ask spread.

    The estimator uses each close's deviation from the mid-ranges of the current and next bar (Abdi and
    Ranaldo, 2017), separately for each period in ``period_columns``. Tickers with fewer than two valid
    bars are omitted.
    """
    next_mid = F.lead("mid").over(
        Window.partitionBy("ticker", *period_columns).orderBy("date")
    )
    return (
        prices.filter("close > 0 AND low > 0 AND high >= low")
        .selectExpr(
            "ticker",
            *period_columns,
            "date",
            "ln(close) AS last",
            "(ln(high) + ln(low)) / 2 AS mid"
        )
        .withColumn("next_mid", next_mid)
        .filter("next_mid IS NOT NULL")
        .groupBy("ticker", *period_columns)
        .agg(
            F.expr(
                "sqrt(greatest(avg((last - mid) * (last - next_mid)), 0D)) AS half_spread"
            )
        )
    )


def compute_lsr_after_costs(
    daily_features: DataFrame, half_spreads: DataFrame
) -> DataFrame:
    """Compute each pair's summed daily LSR, the ``turnover`` of its holding, and its LSR net of transaction costs.

    Every change in the holding trades both legs. ``cost`` is null if either leg's half spread is unknown.
    """
    holding = F.coalesce("holding", F.lit(0.0))
    pair_totals = (
        daily_features.withColumn(
            "traded",
            F.abs(
                holding
                - F.lag(holding, default=0.0).over(pair_history_window(daily_features))
            ),
        )
        .groupBy(*pair_key(daily_features))
        .agg(F.sum("lsr").alias("lsr_sum"), F.sum("traded").alias("turnover"))
    )
    half_spreads = broadcast_if_small(half_spreads)
    return (
        pair_totals.join(half_spreads.toDF("stock1", "half_spread1"), "stock1", "left")
        .join(half_spreads.toDF("stock2", "half_spread2"), "stock2", "left")
        .withColumn("cost", F.expr("turnover * (half_spread1 + half_spread2)"))
        .selectExpr(*PAIR, "lsr_sum", "turnover", "cost", "lsr_sum - cost AS net_lsr")
    )
