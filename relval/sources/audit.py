"""Append-only audit log of loads: one entry when a run starts, and one with its row count when it finishes."""

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from relval.sources.files import StorageFolder
from relval.sources.layout import SCHEMA_FILE, MissingTableError
from relval.sources.schemas import RUN_ENTRY_SCHEMA

AUDIT_TABLE = "load_process_meta"
VOLUME_SCHEMA_GLOB = f"volume=*/{SCHEMA_FILE}"
RUNS_QUERY = """
    SELECT process_uuid, min(run_timestamp) AS run_timestamp, parent_process_uuid, process_name, year_processed,
           max(records_processed) AS records_processed
    FROM {entries} GROUP BY ALL"""

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """A completed run: the ID stored on its output rows, its row count, and its child runs."""

    id: str
    records: int
    stages: tuple["Run", ...] = ()


class AuditLog:
    """Audit log partitioned into numbered volumes. Only the latest volume is active."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = StorageFolder(spark, path)
        self._schema = StructType.fromDDL(RUN_ENTRY_SCHEMA)

    def create(self, reset: bool = False) -> None:
        """Create the audit log if it does not exist. If ``reset`` is set, start a new empty volume."""
        num_volumes = len(self._folder.glob(VOLUME_SCHEMA_GLOB))
        if reset or not num_volumes:
            self._folder.write_rows(
                f"volume={num_volumes + 1}/{SCHEMA_FILE}", [], self._schema
            )

    def _volume(self) -> StorageFolder:
        if not (num_volumes := len(self._folder.glob(VOLUME_SCHEMA_GLOB))):
            raise MissingTableError(AUDIT_TABLE, self._folder.path)
        return StorageFolder(self.spark, f"{self._folder.path}/volume={num_volumes}")

    def read(self) -> DataFrame:
        """Return all attempt and finish entries in the active volume."""
        return self.spark.read.schema(self._schema).parquet(self._volume().path)

    def runs(self) -> DataFrame:
        """Return one row per run with its start timestamp. ``records_processed`` is null for unfinished runs."""
        return self.spark.sql(RUNS_QUERY, entries=self.read())

    def statement(self) -> str:
        """Return a SQL query equivalent to ``runs`` that resolves the active volume at execution time."""
        self._volume()
        latest_volume_sql = f"(SELECT count(*) FROM binaryFile.{self._folder.sql_name(VOLUME_SCHEMA_GLOB)})"
        return RUNS_QUERY.format(
            entries=f"(SELECT * FROM parquet.{self._folder.sql_name('')} WHERE volume = {latest_volume_sql})"
        )

    def record(
        self,
        process_name: str,
        year: int | None,
        parent_id: str | None,
        load_fn: Callable[[str], int],
    ) -> Run:
        """Call ``load_fn`` with a new run ID and log the run. ``load_fn`` must return the number of rows written.

        If it fails, the attempt entry remains in the audit log without a row count.
        """
        volume, run_id = self._volume(), str(uuid.uuid4())

        def add_entry(event: str, row_count: int | None) -> None:
            entry = dict(
                zip(
                    self._schema.names,
                    (
                        run_id,
                        datetime.now(UTC),
                        parent_id,
                        process_name,
                        year,
                        row_count,
                    ),
                )
            )
            volume.write_rows(f"{run_id}-{event}.parquet", [entry], self._schema)

        add_entry("attempt", None)
        row_count = load_fn(run_id)
        add_entry("finish", row_count)
        log.info(
            "%s wrote %d rows for %s (run %s)",
            process_name,
            row_count,
            year or "all years",
            run_id,
        )
        return Run(run_id, row_count)
