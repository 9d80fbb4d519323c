"""Streaming jobs that monitor the price feed and the audit log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relval.execution import materialize_with_metrics
from relval.functions.dates import MICROS_PER_SECOND, utc_date, truncate_to_utc_hour
from relval.operators.prices import BAR_KEY
from relval.operators.runs import compute_run_timings
from relval.sources.layout import TableSpec
from relval.sources.store import Store
from relval.streaming.job import DEFAULT_NUM_BATCHES, StreamJob

# A version is late if it arrives at or after 00:00 UTC this many days after its bar date.
LATE_AFTER_DAYS = 2
RUN_TIMEOUT_SECONDS = 1800

SEEN_VERSIONS = TableSpec(
    "seen_versions",
    "received_on date, hour_start timestamp, ticker string, date date, received_at timestamp, is_late boolean",
    key=("received_on", "hour_start", "ticker", "date", "received_at"),
    year="year(received_on)",
    newest_by="received_at",
)
FEED_HOURS = TableSpec(
    "feed_hours",
    "hour_start timestamp, versions bigint, ticker_count bigint, late_versions bigint,"
    " busiest_ticker string, busiest_versions bigint",
    key=("hour_start",),
)
RUN_STATUS = TableSpec(
    "run_status",
    "process_uuid string, started_at timestamp, finished_at timestamp, records_processed bigint, seconds double,"
    " status string, last_heard_at timestamp",
    key=("process_uuid",),
)


class FeedMonitor(StreamJob):
    """Recomputes feed metrics for each hour in a micro-batch from all version keys stored for that hour."""

    def __init__(self, store: Store):
        super().__init__(store, "feed_monitor")
        self.seen = self.working_table(SEEN_VERSIONS)
        self.hours = store.table(FEED_HOURS).create()

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            utc_date("received_at").alias("received_on"),
            truncate_to_utc_hour("received_at").alias("hour_start"),
            *BAR_KEY,
            "received_at",
        ).withColumn("is_late", F.datediff("received_on", "date") >= LATE_AFTER_DAYS)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        hours_df = batch.select("received_on", "hour_start").distinct()
        batch_hours = materialize_with_metrics(
            hours_df, first=F.min("received_on"), last=F.max("received_on")
        )
        if not batch_hours.rows:
            return
        self.seen.upsert(batch.distinct())
        min_date = batch_hours.metrics["first"]
        max_date = batch_hours.metrics["last"]
        self.hours.upsert(
            self.seen.read(range(min_date.year, max_date.year + 1))
            .filter(F.col("received_on").between(min_date, max_date))
            .join(batch_hours.hinted(), "hour_start", "left_semi")
            .groupBy("hour_start", "ticker")
            .agg(F.count("*").alias("sent"), F.count_if("is_late").alias("late"))
            .groupBy("hour_start")
            .agg(
                F.sum("sent").alias("versions"),
                F.count("*").alias("ticker_count"),
                F.sum("late").alias("late_versions"),
                F.expr("min_by(ticker, struct(-sent, ticker)) AS busiest_ticker"),
                F.max("sent").alias("busiest_versions"),
            )
        )

    def result(self) -> DataFrame:
        return self.hours.read()


class RunMonitor(StreamJob):
    """Matches run start and finish events in streaming state. Timeouts use the latest event time, not the wall clock."""

    output_mode = "update"

    def __init__(self, store: Store, timeout_seconds: int = RUN_TIMEOUT_SECONDS):
        super().__init__(store, "run_monitor")
        self.timeout_seconds = timeout_seconds
        self.runs = store.table(RUN_STATUS).create()

    def prepare(self, stream: DataFrame) -> DataFrame:
        return compute_run_timings(stream)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        max_event_time = F.max(F.unix_micros("last_heard_at"))
        updates = materialize_with_metrics(batch, now=max_event_time)
        stored_df = self.runs.read()
        if not updates.rows:
            return
        latest_micros = stored_df.agg(
            F.greatest(max_event_time, F.lit(updates.metrics["now"]))
        ).first()[0]
        is_overdue = (
            F.unix_micros("started_at")
            < latest_micros - self.timeout_seconds * MICROS_PER_SECOND
        )
        unchanged_df = stored_df.join(updates.hinted(), "process_uuid", "left_anti")
        timed_out_df = unchanged_df.filter((F.col("status") == "running") & is_overdue)
        status = (
            F.when(F.col("finished_at").isNotNull(), "finished")
            .when(is_overdue, "timed_out")
            .otherwise("running")
        )
        self.runs.upsert(
            updates.frame.unionByName(timed_out_df.drop("status")).withColumn(
                "status", status
            )
        )

    def result(self) -> DataFrame:
        return self.runs.read().drop("last_heard_at")


def stream_feed_monitor(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Compute hourly price feed metrics: record volume, late arrivals and the busiest ticker."""
    job = FeedMonitor(Store(spark, store_dir))
    return job.catch_up(job.read(source_dir, "daily_prices", batches))


def stream_run_monitor(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream the audit log, matching start and finish events and flagging runs that time out."""
    job = RunMonitor(Store(spark, store_dir))
    return job.catch_up(job.read(source_dir, "load_history", batches))
