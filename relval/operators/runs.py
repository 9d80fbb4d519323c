"""Reports built from the audit log of load attempts and completions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relval.execution import broadcast_if_small, materialize
from relval.functions.dates import seconds_between, year_of
from relval.operators.latest import get_latest_by_key
from relval.operators.ordering import with_previous

FULL_LOAD = "load_features"
# External logs use this alternative process name on the completion entry of a full load.
FULL_LOAD_FINISHED = "load_iterative"
# Process names logged for the stages of a full load, in execution order.
STAGE_NAMES = (
    "load_liquid_universe",
    "load_pairs_universe",
    "load_spreads",
    "load_lsr_feature",
    "load_ed_feature",
    "load_yearly_scores",
)
MAX_DRIFT_PERCENT = 10


def get_latest_run_states(audit_log: DataFrame) -> DataFrame:
    """Return the latest audit log entry for each run."""
    return get_latest_by_key(audit_log, ["process_uuid"], "run_timestamp")


def build_run_audit_rollup(audit_log: DataFrame) -> DataFrame:
    """Reconcile each full load's record count against the total of its stages."""
    run_states = materialize(get_latest_run_states(audit_log))
    stage_totals = run_states.groupBy(
        F.col("parent_process_uuid").alias("process_uuid")
    ).agg(
        F.count("*").alias("stages"),
        F.count("records_processed").alias("finished_stages"),
        F.try_sum("records_processed").alias("stage_records"),
    )
    is_complete = (F.col("stages") == len(STAGE_NAMES)) & (
        F.col("finished_stages") == len(STAGE_NAMES)
    )
    status = (
        F.when(F.isnull("records_processed"), "unfinished")
        .when(
            is_complete & (F.col("stage_records") == F.col("records_processed")), "ok"
        )
        .otherwise("inconsistent")
    )
    return (
        run_states.filter(F.col("process_name").isin(FULL_LOAD, FULL_LOAD_FINISHED))
        .select("process_uuid", "year_processed", "records_processed")
        .join(stage_totals, "process_uuid", "left")
        .fillna(0, ["stages", "finished_stages"])
        .withColumn("status", status)
    )


def find_restart_points(audit_log: DataFrame) -> DataFrame:
    """Find each logged year's first stage that is missing, unfinished or older than its upstream stage."""
    stage_number = F.array_position(F.lit(list(STAGE_NAMES)), F.col("process_name"))
    entry = F.struct("run_timestamp", "process_uuid", "records_processed")
    latest_entries = (
        audit_log.filter("year_processed IS NOT NULL")
        .groupBy("year_processed")
        .agg(
            F.array(
                *(
                    F.max(F.when(stage_number == n + 1, entry))
                    for n in range(len(STAGE_NAMES))
                )
            ).alias("entries")
        )
        .select("year_processed", F.posexplode("entries").alias("stage", "last"))
    )
    upstream_time = F.lag("last.run_timestamp").over(
        Window.partitionBy("year_processed").orderBy("stage")
    )
    reason = (
        F.when(F.isnull("last"), "missing")
        .when(F.isnull("last.records_processed"), "unfinished")
        .when(F.col("last.run_timestamp") < upstream_time, "outdated")
    )
    stage_to_rerun = F.when(F.col("reason").isNotNull(), F.col("stage"))
    return (
        latest_entries.withColumn("reason", reason)
        .groupBy("year_processed")
        .agg(
            F.get(F.lit(list(STAGE_NAMES)), F.min(stage_to_rerun)).alias(
                "restart_stage"
            ),
            F.min_by("reason", stage_to_rerun).alias("reason"),
        )
    )


def find_years_to_reload(audit_log: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Extend ``find_restart_points`` with each year's count of bars that changed after its spreads were loaded."""
    load_times = (
        audit_log.filter(
            "process_name = 'load_spreads' AND records_processed IS NOT NULL"
        )
        .groupBy("year_processed")
        .agg(F.max("run_timestamp").alias("loaded_at"))
    )
    late_bar_counts = (
        deliveries.withColumn("year_processed", year_of("date"))
        .join(broadcast_if_small(load_times), "year_processed", "left")
        .filter("loaded_at IS NULL OR received_at > loaded_at")
        .groupBy("year_processed")
        .agg(F.count_distinct("ticker", "date").alias("late_bars"))
    )
    return (
        find_restart_points(audit_log)
        .join(late_bar_counts, "year_processed", "left")
        .fillna(0, ["late_bars"])
    )


def detect_stage_count_drift(
    audit_log: DataFrame, max_percent: int = MAX_DRIFT_PERCENT
) -> DataFrame:
    """Compare each finished run's record count with the previous one for its stage and year, and flag drift."""
    partition_cols = ["process_name", "year_processed"]
    finished_runs = (
        get_latest_run_states(audit_log).drop("parent_process_uuid").dropna()
    )
    abs_change_sql = "abs(CAST(records_processed AS decimal(20)) - previous_records)"
    return (
        with_previous(
            finished_runs,
            ["run_timestamp", "process_uuid"],
            partition_cols,
            ["records_processed"],
        )
        .selectExpr(
            "process_uuid",
            *partition_cols,
            "records_processed",
            "previous.records_processed AS previous_records",
        )
        .withColumn(
            "drifted",
            F.expr(
                f"(100 * {abs_change_sql} > {max_percent}BD * previous_records) IS TRUE"
            ),
        )
    )


def compute_run_timings(audit_log: DataFrame) -> DataFrame:
    """Compute each run's first start, last finish, record count and duration. Supports batch and streaming input."""
    return (
        audit_log.selectExpr(
            "*", "if(records_processed IS NULL, NULL, run_timestamp) AS finish"
        )
        .groupBy("process_uuid")
        .agg(
            F.expr(
                "min(if(records_processed IS NULL, run_timestamp, NULL)) AS started_at"
            ),
            F.max("finish").alias("finished_at"),
            F.max_by("records_processed", "finish").alias("records_processed"),
            F.max("run_timestamp").alias("last_heard_at"),
        )
        .withColumn("seconds", seconds_between("started_at", "finished_at"))
    )


def summarize_load_attempts(runs: DataFrame, stored_rows: DataFrame) -> DataFrame:
    """Return each full load's runs with the load's ``attempt`` number within its year and their current row counts.

    ``runs`` has one row per run with its start timestamp; ``stored_rows`` has the ``process_uuid`` of each stored row.
    """
    full_loads = runs.filter(F.col("process_name") == FULL_LOAD)
    attempt_number = F.row_number().over(
        Window.partitionBy("year_processed").orderBy("run_timestamp", "process_uuid")
    )
    attempts = full_loads.select(
        F.col("process_uuid").alias("load_id"),
        attempt_number.cast("long").alias("attempt"),
    )
    return (
        runs.withColumn("load_id", F.coalesce("parent_process_uuid", "process_uuid"))
        .join(attempts, "load_id")
        .join(
            stored_rows.groupBy("process_uuid").agg(F.count("*").alias("stored_rows")),
            "process_uuid",
            "left",
        )
        .fillna(0, ["stored_rows"])
        .select(
            "year_processed",
            "attempt",
            "process_name",
            "records_processed",
            "stored_rows",
        )
    )
