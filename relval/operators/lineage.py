"""Detect stale stages from a store's audit log and stored prices.

Stage runs are named ``<verb>_<table>``. A *load* reads prices from the sources, a *refresh* reads the
stored prices, and a *confirm* records that a refresh would be a no-op.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relval.execution import materialize_with_metrics
from relval.operators.prices import BAR_KEY
from relval.operators.runs import STAGE_NAMES, FULL_LOAD

LOAD = "load"
REFRESH = "refresh"
CONFIRM = "confirm"
# An upsert of the spreads that depend on a subset of source bars. Other spreads may still be stale.
SPREAD_MERGE = "merge_spreads"


def get_stage_runs(runs: DataFrame) -> DataFrame:
    """Return full loads and stage runs, with names normalised to ``load_<table>`` and the original ``verb``.

    A merge that may have changed spreads invalidates downstream stages, just as reloading the spreads does.
    """
    verb_pattern = f"^({LOAD}|{REFRESH}|{CONFIRM}|merge)_"
    return (
        runs.filter(f"process_name != '{SPREAD_MERGE}' OR NOT records_processed <=> 0")
        .withColumn("verb", F.regexp_extract("process_name", verb_pattern, 1))
        .withColumn(
            "process_name", F.regexp_replace("process_name", verb_pattern, f"{LOAD}_")
        )
        .filter(F.col("process_name").isin(FULL_LOAD, *STAGE_NAMES))
    )


def get_stage_times(stage_runs: DataFrame, merge_entries: DataFrame) -> DataFrame:
    """Return the latest ``read_at`` and ``wrote_at`` times per year and stage in ``get_stage_runs`` output.

    ``from_store`` is true if the stage read the stored prices. ``missed_from`` is the watermark from which prices
    are unprocessed: the stage's start time, or the start time of a price merge that was in progress then.
    """
    read_timestamp = F.expr(
        "if(records_processed IS NOT NULL AND verb != 'merge', run_timestamp, NULL)"
    )
    stage_times = stage_runs.groupBy("year_processed", "process_name").agg(
        F.max(read_timestamp).alias("read_at"),
        F.max(F.when(F.col("verb") != CONFIRM, F.col("run_timestamp"))).alias(
            "wrote_at"
        ),
        (F.max_by("verb", read_timestamp) != LOAD).alias("from_store"),
    )
    merges = merge_entries.selectExpr(
        "run_timestamp AS read_at",
        "struct(if(records_processed IS NULL, run_timestamp, NULL) AS open_since) AS merge",
    )
    # An unpartitioned window is safe here: there are only a few rows per year and two per merge.
    last_merge = F.last("merge", ignorenulls=True).over(Window.orderBy("read_at"))
    return (
        stage_times.unionByName(merges, allowMissingColumns=True)
        .select(
            *stage_times.columns,
            F.coalesce(last_merge["open_since"], "read_at").alias("missed_from"),
        )
        .filter("process_name IS NOT NULL")
    )


class PriceReadState(NamedTuple):
    """A stage's price source and watermark, as returned by ``get_stage_times``."""

    from_store: bool
    missed_from: datetime

    def missed(self) -> Column:
        """Return a predicate for stored bar versions the stage has not read. Sources never include price file data."""
        if self.from_store:
            return F.col("stored_at") >= self.missed_from
        return F.col("from_file") | (F.col("received_at") >= self.missed_from)


def find_changed_bars(
    versions: DataFrame, is_unprocessed: Column, *value_cols: str
) -> DataFrame:
    """Return keys of bars with an unprocessed version that is their first or changes any of ``value_cols``."""
    keys = materialize_with_metrics(
        versions.filter(is_unprocessed).select(*BAR_KEY).distinct()
    )
    if not keys.rows:
        return keys.frame
    version_window = Window.partitionBy(*BAR_KEY).orderBy("received_at", "stored_at")
    return (
        versions.join(keys.hinted(), list(BAR_KEY), "left_semi")
        .withColumn(
            "repeats",
            F.struct(*value_cols).eqNullSafe(
                F.lag(F.struct(*value_cols)).over(version_window)
            ),
        )
        .filter(is_unprocessed & ~F.col("repeats"))
        .select(*BAR_KEY)
        .distinct()
    )
