"""Shared infrastructure for streaming jobs: working directories, file sources and query startup."""

import math
import uuid
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from relval.execution import unless_set
from relval.sources.files import StorageFolder
from relval.sources.journal import Journal
from relval.sources.layout import TableSpec
from relval.sources.market import source_path
from relval.sources.schemas import SOURCE_SCHEMAS, require_columns
from relval.sources.store import STREAMS_FOLDER, Store
from relval.sources.table import Table

# Target number of micro-batches per source. More are used if needed to stay within the size limit below.
DEFAULT_NUM_BATCHES = 3
MAX_BATCH_BYTES_PER_CORE = 128 * 2**20

# State never expires, so keep it on disk in RocksDB rather than on the executor heap.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Base class for jobs that apply each micro-batch to stored tables.

    Spark replays the uncommitted batch after a restart, so ``apply`` must be idempotent: it first
    upserts the batch's rows, and then recomputes all affected results from the stored data.
    """

    output_mode = "append"

    def __init__(self, store: Store, name: str):
        self.store = store
        self.name = name
        self.home = f"{store.root}/{STREAMS_FOLDER}/{name}"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before its micro-batches reach ``apply``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch of prepared rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored output that the job maintains."""

    def run_id(self, batch_id: int) -> str:
        """Return the ID that tags a micro-batch's rows in the feature tables, in place of a load's run ID."""
        return f"stream:{self.name}:{batch_id}"

    def working_table(self, layout: TableSpec) -> Table | Journal:
        """Get or create a table that is private to this job."""
        return Store(self.store.spark, self.home).table(layout).create()

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query from the job's checkpoint. Trigger every ``interval`` if given, else run until caught up."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.home}/checkpoint")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .foreachBatch(self.apply)
        )
        # A streaming query captures the session config when it starts.
        with unless_set(stream_df.sparkSession, STATE_STORE_CONFIG):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all currently available data and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def read(
        self, source_dir: str, source: str, num_batches: int = DEFAULT_NUM_BATCHES
    ) -> DataFrame:
        """Read a source table as a file stream, in roughly ``num_batches`` or more size-limited micro-batches.

        A directory is monitored in place, so later runs pick up new files. Spark can't stream part of a
        file, so each version of a single-file source is first split into files in the job's landing directory.
        """
        spark = self.store.spark
        path = source_path(source_dir, source)
        reader = spark.readStream.schema(SOURCE_SCHEMAS[source])
        if spark.read.schema(SOURCE_SCHEMAS[source]).parquet(path).inputFiles():
            require_columns(source, spark.read.parquet(path))
        if not StorageFolder(spark, path).is_folder("."):
            path = self._land(path, source, num_batches)
            reader = reader.option("recursiveFileLookup", "true")
        num_files, total_bytes = StorageFolder(spark, path).usage(".")
        # Micro-batches consist of whole files, so add one average file size of headroom.
        target_batch_bytes = (
            math.ceil(total_bytes / num_batches + total_bytes / max(num_files, 1)) + 1
        )
        max_batch_bytes = (
            MAX_BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )
        return reader.option(
            "maxBytesPerTrigger", min(target_batch_bytes, max_batch_bytes)
        ).parquet(path)

    def _land(self, file_path: str, source: str, num_batches: int) -> str:
        """Stage the file's current version if it isn't staged yet, and return the source's landing directory.

        Rows also present in an earlier version are delivered again; every job treats them as duplicates.
        """
        spark = self.store.spark
        job_dir = StorageFolder(self.store.spark, self.home)
        source_file = StorageFolder(spark, file_path)
        version_prefix = f"landing/{source}/{source_file.modified_at('.')}-{source_file.usage('.')[1]}"
        if not job_dir.glob(f"{version_prefix}-*/_LANDED"):
            df = spark.read.parquet(file_path)
            attempt_id = uuid.uuid4().hex
            num_files = num_batches * spark.sparkContext.defaultParallelism
            df.write.option(
                "maxRecordsPerFile", math.ceil(df.count() / num_files)
            ).parquet(f"{job_dir.path}/_{attempt_id}")
            job_dir.rename(f"_{attempt_id}", f"{version_prefix}-{attempt_id}")
            job_dir.touch(f"{version_prefix}-{attempt_id}/_LANDED")
        return f"{job_dir.path}/landing/{source}"


def add_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    """Add a ``batch_id`` column identifying the micro-batch that delivered the rows."""
    return df.withColumn("batch_id", F.lit(batch_id))
