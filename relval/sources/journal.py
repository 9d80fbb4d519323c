"""Append-only Parquet tables, deduplicated on read, for feeds whose rows carry their own version ordering."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from relval.execution import materialize_with_metrics, unless_set
from relval.operators.latest import get_latest_by_high_cardinality_key
from relval.session import FILE_WRITER_CONFIG
from relval.sources.files import StorageFolder
from relval.sources.layout import (
    PERIOD_COLUMN,
    SCHEMA_FILE,
    TableSpec,
    MissingTableError,
    counting_writer,
)


class Journal:
    """An append-only table at ``path`` that stores every version of each key, partitioned by year.

    Write cost depends only on the incoming rows, regardless of their years. Replaying all or part of a write does
    not change the result of ``read``. Writes reject null keys, return their row count and must not run concurrently.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.layout = spec
        self.schema = StructType.fromDDL(spec.columns)
        self._folder = StorageFolder(spark, path)
        self.path = self._folder.path

    def exists(self) -> bool:
        return self._folder.has(SCHEMA_FILE)

    def require(self) -> "Journal":
        if not self.exists():
            raise MissingTableError(self.layout.name, self.path)
        return self

    def create(self) -> "Journal":
        """Create an empty journal with the table's schema if it does not exist."""
        if not self.exists():
            self._folder.write_rows(SCHEMA_FILE, [], self.schema)
        return self

    def is_started(self) -> bool:
        """Return whether at least one write has completed."""
        return self._folder.has("rows/_SUCCESS")

    def years(self) -> list[int]:
        self.require()
        return sorted(
            int(name.rpartition("=")[2])
            for name in self._folder.glob(f"rows/{PERIOD_COLUMN}=*")
        )

    def versions(self, years: Iterable[int] | None = None) -> DataFrame:
        """Return a snapshot of all row versions, pruned to ``years`` if given. Later writes don't affect it."""
        selected_years = (
            self.years() if years is None else set(self.years()) & set(years)
        )
        rel_paths = [f"rows/{PERIOD_COLUMN}={year}" for year in selected_years] or [
            SCHEMA_FILE
        ]
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{rel_path}" for rel_path in rel_paths)
        )

    def read(self, years: Iterable[int] | None = None) -> DataFrame:
        """Return the latest version of each key."""
        return get_latest_by_high_cardinality_key(
            self.versions(years), self.layout.key, self.layout.newest_by
        )

    def upsert(self, df: DataFrame) -> int:
        """Append ``df``. Each row becomes the current version of its key unless a newer version is stored."""
        self.require()
        writer, observation = counting_writer(
            self.layout.checked(df).withColumn(
                PERIOD_COLUMN, F.expr(self.layout.period)
            )
        )
        with unless_set(df.sparkSession, FILE_WRITER_CONFIG):
            writer.mode("append").partitionBy(PERIOD_COLUMN).save(f"{self.path}/rows")
        return observation.get["rows"]

    def insert_missing(self, df: DataFrame) -> int:
        """Insert rows whose key does not exist yet, scanning only the partitions for the years in ``df``."""
        if self.years():
            incoming = materialize_with_metrics(
                df, years=F.collect_set(F.expr(self.layout.period))
            )
            df = incoming.frame.join(
                self.versions(incoming.metrics["years"]),
                list(self.layout.key),
                "left_anti",
            )
        return self.upsert(df)
