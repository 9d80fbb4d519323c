"""SparkSession configuration tuned for these jobs. The jobs also run with any other session."""

from pyspark.sql import SparkSession

# One concurrent writer per month of a year lets a task skip sorting its rows by partition before writing.
FILE_WRITER_CONFIG = {"spark.sql.maxConcurrentOutputFileWriters": "13"}
# Lets a join on pair and date reuse the bucketing by pair, instead of shuffling both sides on all three join keys.
BUCKETED_JOIN_CONFIG = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
# Keeps one scan task per bucket, even when Spark finds no join or aggregation that benefits from bucketing.
BUCKETED_SCAN_CONFIG = {"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"}
# Limits Arrow batches by row count only. Checking the byte size after each narrow row costs more than filling the batch.
ARROW_BATCH_CONFIG = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}

SPARK_CONFIG = {
    **FILE_WRITER_CONFIG,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Loops and micro-batches rerun the same plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config_overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("relval").config(
        map=SPARK_CONFIG | (config_overrides or {})
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
