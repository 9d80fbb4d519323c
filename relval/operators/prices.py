"""Deduplicate price deliveries into current bars and detect changes to upsert."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relval.execution import MaterializedFrame, broadcast_if_small
from relval.functions.values import finite_or_null, positive_or_null
from relval.operators.latest import get_latest_by_high_cardinality_key
from relval.sources.schemas import BAR_VALUE_COLUMNS

BAR_KEY = ("ticker", "date")


def get_current_prices(deliveries: DataFrame) -> DataFrame:
    """Return the latest version of each bar, with non-finite values and non-positive closes set to null."""
    cleaned_columns = {
        name: positive_or_null(name) if name == "close" else finite_or_null(name)
        for name in BAR_VALUE_COLUMNS
    }
    # Aggregate last so that Spark can push a downstream semi-join on ticker below the shuffle.
    return get_latest_by_high_cardinality_key(
        deliveries.withColumns(cleaned_columns), BAR_KEY, "received_at"
    )


def detect_bar_changes(stored: DataFrame, incoming: MaterializedFrame) -> DataFrame:
    """Return the incoming bars that are new (``action`` 'inserted') or newer than the stored version ('updated')."""
    # One row per ticker stays broadcastable for much larger inputs. Beyond that, the join reuses the stored partitioning.
    incoming_dates = broadcast_if_small(
        incoming.frame.groupBy(F.col("ticker").alias("sender")).agg(
            F.collect_list("date").alias("dates")
        )
    )
    matched_bars = stored.join(
        incoming_dates,
        F.expr("ticker = sender AND array_contains(dates, date)"),
        "left_semi",
    )
    is_new = F.col("stored_at").isNull()
    return (
        incoming.frame.join(
            matched_bars.selectExpr(*BAR_KEY, "received_at AS stored_at"),
            list(BAR_KEY),
            "left",
        )
        .filter(is_new | (F.col("received_at") > F.col("stored_at")))
        .select(
            *incoming.frame.columns,
            F.when(is_new, "inserted").otherwise("updated").alias("action"),
        )
    )


def with_merge_actions(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Add each stored bar's ``action`` from ``detect_bar_changes``, defaulting to 'kept'.

    Bars that are already hash-partitioned by ticker are not shuffled.
    """
    dates_by_action = (
        F.expr(f"collect_list(if(action = '{name}', date, NULL)) AS {name}")
        for name in ("inserted", "updated")
    )
    action = """CASE WHEN array_contains(inserted, date) THEN 'inserted'
        WHEN array_contains(updated, date) THEN 'updated' ELSE 'kept' END"""
    joined = stored.join(
        broadcast_if_small(changes.groupBy("ticker").agg(*dates_by_action)),
        "ticker",
        "left",
    )
    return joined.selectExpr(*stored.columns, f"{action} AS action")
