"""Trading signals derived from the daily z-scores of pairs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relval.execution import MaterializedFrame, materialize_with_metrics
from relval.functions.pairs import PAIR, explode_legs, pair_history_window, pair_key
from relval.operators.spreads import WINDOW_ROWS, compute_spreads_near_new_bars

# A spread has diverged when it is more than this many standard deviations from its mean.
ENTRY_ZSCORE = 2.0
# Z-scores within this tolerance are treated as equal.
ZSCORE_TOLERANCE = 1e-9


def divergence_side(zscore: str) -> Column:
    """Return 1 if the spread has diverged upwards, -1 if downwards, and 0 otherwise."""
    return F.expr(
        f"CASE WHEN {zscore} > {ENTRY_ZSCORE}D THEN 1L WHEN {zscore} < -{ENTRY_ZSCORE}D THEN -1L ELSE 0L END"
    )


def latest_pair_signals(spreads: DataFrame) -> DataFrame:
    """Return each pair's latest z-score, its age in days, and the number of days with a larger absolute z-score."""
    scored_date = F.when(F.col("zscore").isNotNull(), F.col("date"))
    latest = materialize_with_metrics(
        spreads.withColumn(
            "latest",
            F.max_by("zscore", scored_date).over(
                Window.partitionBy(*pair_key(spreads))
            ),
        )
        .groupBy(*pair_key(spreads))
        .agg(
            F.max(scored_date).alias("date"),
            F.max_by("ratiospread", scored_date).alias("ratiospread"),
            F.max("latest").alias("zscore"),
            F.count("zscore").alias("observed_days"),
            F.count_if(F.abs("zscore") - F.abs("latest") > ZSCORE_TOLERANCE).alias(
                "wider_days"
            ),
            F.max("date").alias("last_date"),
        ),
        today=F.max("last_date"),
    )
    days_old = (
        F.datediff(F.lit(latest.metrics["today"]), "date")
        .cast("long")
        .alias("days_old")
    )
    return latest.frame.filter("observed_days > 0").select(
        *PAIR, "date", "ratiospread", "zscore", days_old, "observed_days", "wider_days"
    )


def stock_signals(spreads: DataFrame) -> DataFrame:
    """Aggregate pair z-scores by stock and date to measure how overvalued or undervalued it is against its peers."""
    return (
        spreads.filter("zscore IS NOT NULL")
        .select("date", "zscore", explode_legs())
        .withColumn("reading", F.col("leg_sign") * F.col("zscore"))
        .groupBy("ticker", "date")
        .agg(
            F.count("*").alias("peers"),
            F.avg("reading").alias("mean_zscore"),
            F.count_if(F.col("reading") > ENTRY_ZSCORE).alias("dear_against"),
            F.count_if(F.col("reading") < -ENTRY_ZSCORE).alias("cheap_against"),
        )
    )


def find_divergence_episodes(spreads: DataFrame) -> DataFrame:
    """Find each episode from the day a spread diverges to the day it reverts to or crosses its mean."""
    pair_window = pair_history_window(spreads)
    side = F.expr(f"if(abs(zscore) > {ZSCORE_TOLERANCE}, signum(zscore), 0D)")
    # An episode can only open or peak on a diverged day, and only close when the z-score's sign changes.
    events = (
        spreads.filter("zscore IS NOT NULL")
        .select(
            "*",
            F.row_number().over(pair_window).alias("row"),
            (side != F.lag(side).over(pair_window)).alias("changes_side"),
            F.lead("date").over(pair_window).isNull().alias("is_last"),
        )
        .filter(f"abs(zscore) > {ENTRY_ZSCORE}D OR changes_side OR is_last")
        .groupBy(*pair_key(spreads))
        .agg(
            F.sort_array(
                F.collect_list(F.struct("row", "date", "zscore", "spreadclose"))
            ).alias("days")
        )
    )
    # Collect alternating episode start and end indices; an even count means no episode is open.
    boundaries_sql = f"""aggregate(sequence(0, size(days) - 1), CAST(array() AS array<int>), (turns, day) -> if(
        if(size(turns) % 2 = 0,
           abs(days[day].zscore) > {ENTRY_ZSCORE}D,
           signum(days[element_at(turns, -1)].zscore) * days[day].zscore <= {ZSCORE_TOLERANCE}),
        concat(turns, array(day)), turns))"""
    return (
        events.withColumn("turns", F.expr(boundaries_sql))
        .select("*", F.posexplode_outer("turns").alias("turn", "opens"))
        .filter("turn % 2 = 0")
        .selectExpr(
            "*",
            "get(turns, turn + 1) AS closes",
            "bigint(signum(days[opens].zscore)) AS side",
        )
        .withColumn("last", F.expr("coalesce(closes, size(days) - 1)"))
        .withColumn("path", F.expr("slice(days, opens + 1, last - opens + 1).zscore"))
        .selectExpr(
            *PAIR,
            "days[opens].date AS start_date",
            "get(days, closes).date AS end_date",
            "side",
            "days[last].row - days[opens].row + 1L AS bars",
            "if(side = 1, array_max(path), -array_min(path)) AS peak_zscore",
            "side * (days[opens].spreadclose - get(days, closes).spreadclose) AS reversion",
        )
    )


def with_alerts(spreads: DataFrame) -> DataFrame:
    """Add the divergence ``side`` and ``is_alert``, true when the side is non-zero and differs from the prior row's."""
    return (
        spreads.withColumn("side", divergence_side("zscore"))
        .withColumn(
            "previous_side", F.lag("side", default=0).over(pair_history_window(spreads))
        )
        .withColumn("is_alert", F.expr("side NOT IN (0, previous_side)"))
    )


def compute_incremental_alerts(
    pairs: DataFrame, series: MaterializedFrame, year: int, window: int = WINDOW_ROWS
) -> DataFrame:
    """Recompute ``is_alert`` for the pair-days where new bars in ``series`` could raise or clear an alert."""
    days = with_alerts(
        compute_spreads_near_new_bars(pairs, series, year, window, margin=1)
    )
    return days.filter(F.col("rows_since_new") <= window).select(
        "date", *PAIR, "side", "zscore", "is_alert"
    )
