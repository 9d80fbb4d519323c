"""Partitioned Parquet tables with atomic per-year overwrites and upserts.

Overwriting a directory in place loses data if the job fails, and deletes files that running queries still
need. Instead, Spark writes changed partitions to a new version directory, which becomes visible once its commit
marker exists. Each partition is read from the latest version whose marker lists it::

    spreads/rows/version=00000001_3fa9c2d1/period=202103/part-*.parquet
    spreads/finished/00000001_3fa9c2d1.parquet

When a few tickers are added or removed, the marker also references the base version that holds the unchanged pairs.

Files are never deleted. Each year of a table allows one writer at a time; different years can be written concurrently.
"""

import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from datetime import timedelta
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from relval.execution import materialize_with_metrics, unless_set
from relval.functions.pairs import WHOLE_PAIRS
from relval.session import (
    BUCKETED_JOIN_CONFIG,
    FILE_WRITER_CONFIG,
    BUCKETED_SCAN_CONFIG,
)
from relval.sources.files import StorageFolder
from relval.sources.layout import (
    PERIOD_COLUMN,
    SCHEMA_FILE,
    UNDATED_PERIOD,
    TableSpec,
    MissingTableError,
    counting_writer,
)

INITIAL_VERSION = "00000000_created"
MARKER_SCHEMA = f"{PERIOD_COLUMN} int, version string, has_folder boolean, buckets int, base string, left_out array<string>"
# Maximum number of tickers filtered out at read time. Beyond this, the year must be rewritten.
MAX_EXCLUDED_KEYS = 200


class Partition(NamedTuple):
    """A partition's entry in a commit marker. A write that empties a period creates no directory for it.

    The partition also includes the period's rows from the ``base`` version, excluding the tickers in ``left_out``.
    """

    period: int
    version: str
    has_folder: bool
    buckets: int | None
    base: str | None = None
    left_out: Sequence[str] = ()

    @property
    def folders(self) -> dict[str, str]:
        """The partition's data directories, keyed by version."""
        versions = filter(None, (self.base, self.has_folder and self.version))
        return {
            version: f"{_version_folder(version)}/{PERIOD_COLUMN}={self.period}"
            for version in versions
        }


def _version_folder(version: str) -> str:
    return f"rows/version={version}"


def _marker_path(version: str) -> str:
    return f"finished/{version}.parquet"


def _get_latest_partitions(table_dir: StorageFolder) -> list[Partition]:
    entries = (
        Partition(**row)
        for marker in table_dir.glob(_marker_path("[0-9]*"))
        for row in table_dir.read_rows(marker)
    )
    return sorted({entry.period: entry for entry in entries}.values())


def _get_common_bucket_count(partitions: list[Partition]) -> int | None:
    bucket_counts = {partition.buckets for partition in partitions}
    return bucket_counts.pop() if len(bucket_counts) == 1 else None


def superseded(table_dir: StorageFolder, abandoned_after: timedelta) -> list[str]:
    """List the table paths that no new read will use: replaced partitions, their markers, and abandoned writes."""
    # List the markers first, so that a concurrent commit is not mistaken for a superseded one.
    markers = set(table_dir.glob(_marker_path("[0-9]*")))
    latest = [
        *_get_latest_partitions(table_dir),
        Partition(UNDATED_PERIOD, INITIAL_VERSION, True, None),
    ]
    candidates = set(markers)
    cutoff_ms = 1000 * (time.time() - abandoned_after.total_seconds())
    for folder in table_dir.glob(_version_folder("*")):
        marker = _marker_path(folder.rpartition("=")[2])
        if marker in markers:
            candidates.update(table_dir.glob(f"{folder}/{PERIOD_COLUMN}=*"))
        elif table_dir.modified_at(folder) <= cutoff_ms and not table_dir.has(marker):
            candidates.add(folder)
    in_use = {folder for partition in latest for folder in partition.folders.values()}
    in_use |= {
        _marker_path(version)
        for partition in latest
        for version in (partition.version, *partition.folders)
    }
    return [f"{table_dir.path}/{name}" for name in sorted(candidates - in_use)]


class Table:
    """A versioned table stored at ``path``. Every write rejects null keys and returns its input row count."""

    def __init__(self, spark: SparkSession, path: str, layout: TableSpec):
        self.spark = spark
        self.layout = layout
        self.schema = StructType.fromDDL(layout.columns)
        self._folder = StorageFolder(spark, path)
        self.path = self._folder.path

    def exists(self) -> bool:
        return self._folder.has(_marker_path(INITIAL_VERSION))

    def require(self) -> "Table":
        if not self.exists():
            raise MissingTableError(self.layout.name, self.path)
        return self

    def create(self) -> "Table":
        """Create an empty table with the declared schema if it doesn't exist."""
        if not self.exists():
            self._add_empty_file(INITIAL_VERSION, UNDATED_PERIOD)
            self._finish(INITIAL_VERSION, [])
        return self

    def periods(self) -> list[int]:
        """Return the partition values that have files, in ascending order."""
        return [partition.period for partition in self._partitions()]

    def years(self) -> list[int]:
        """Return the years that have rows or were last replaced with an empty DataFrame."""
        return self.layout.years_of(self.periods())

    def read(self, years: Iterable[int] | None = None) -> DataFrame:
        """Read the current snapshot, pruned to the partitions of ``years``. Later writes don't affect the result."""
        return self.read_periods(
            None if years is None else self.layout.periods_of(years)
        )

    def read_periods(self, periods: Iterable[int] | None) -> DataFrame:
        return self._read(self._partitions(periods))

    @contextmanager
    def read_buckets(self, year: int) -> Iterator[DataFrame]:
        """Read one year, exposing any bucketing metadata to Spark.

        This needs a temporary catalog entry, so the DataFrame must be consumed inside the ``with`` block.
        """
        with self._in_buckets(self._partitions(self.layout.periods_of([year]))) as df:
            yield df

    @contextmanager
    def read_whole_pairs(self, year: int) -> Iterator[DataFrame]:
        """Like ``read_buckets``, but add the ``WHOLE_PAIRS`` flag if each task is guaranteed one complete bucket."""
        partitions = self._partitions(self.layout.periods_of([year]))
        buckets = _get_common_bucket_count(partitions)
        with (
            self._in_buckets(partitions) as df,
            unless_set(self.spark, BUCKETED_SCAN_CONFIG),
        ):
            if buckets and all(
                self.spark.conf.get(name) == value
                for name, value in BUCKETED_SCAN_CONFIG.items()
            ):
                df = self._hashed(df, buckets).withColumn(WHOLE_PAIRS, F.lit(True))
            yield df

    def read_each_period(self, year: int) -> dict[int, DataFrame]:
        """Return a DataFrame for each stored partition of a year, exposing bucketing metadata to Spark.

        Unlike with ``read_buckets``, the files are listed up front, so the DataFrames outlive their catalog entries.
        """

        def read_partition(partition: Partition) -> DataFrame:
            if partition.base or not partition.buckets:
                return self._read([partition])
            with self._catalog_entry() as table_name:
                self.spark.sql(
                    f"CREATE TABLE {table_name} ({self.layout.columns}) USING parquet"
                    f" CLUSTERED BY ({', '.join(self.layout.bucketed_by)}) INTO {partition.buckets} BUCKETS"
                    f" LOCATION {self._folder.sql_string(partition.folders[partition.version])}"
                )
                return self.spark.table(table_name)

        return {
            partition.period: read_partition(partition)
            for partition in self._partitions(self.layout.periods_of([year]))
        }

    def statement(self) -> str:
        """Build a SQL query that resolves the latest snapshot at run time and prunes superseded partitions."""
        self.require()

        def latest_expr(name: str) -> str:
            return f"(SELECT map_from_entries(collect_list(struct({PERIOD_COLUMN}, line.{name}))) FROM latest)[{PERIOD_COLUMN}]"

        is_current = f"version = {latest_expr('version')}"
        if self._is_amendable():
            is_excluded = " OR ".join(
                f"array_contains({latest_expr('left_out')}, {leg})"
                for leg in self.layout.bucketed_by
            )
            is_current = f"""({is_current} OR version = {latest_expr("base")})
              AND ((SELECT count(line.base) = 0 FROM latest) OR {is_current} OR NOT ({is_excluded}))"""
        # Reference the markers first, so Spark lists them before the data and never sees a commit without its files.
        return f"""
            WITH latest AS (
                SELECT {PERIOD_COLUMN}, max_by(struct(*), version) AS line
                FROM parquet.{self._folder.sql_name("finished")} GROUP BY {PERIOD_COLUMN})
            SELECT {", ".join(f"`{name}`" for name in self.schema.names)}
            FROM parquet.{self._folder.sql_name("rows")}
            WHERE {is_current}
              AND {self._in_own_partition}"""

    def replace_year(
        self,
        rows: DataFrame,
        year: int,
        buckets: int | None = None,
        in_order: bool = False,
    ) -> int:
        """Overwrite one year with ``rows``, even if empty. ``buckets`` is the optional bucket count.

        No shuffle is performed. Each task writes one file per bucket and period it holds, so input to a
        bucketed write should be hash-partitioned on the bucket columns into ``buckets`` partitions. Set
        ``in_order`` to skip the sort when each partition is already in the layout's sort order.
        """
        return self._write(
            rows, self.layout.periods_of([year]), year, buckets, in_order
        )

    def can_amend(self, year: int, removed_tickers: Sequence[str]) -> bool:
        """Return whether ``amend_year`` can remove these tickers. If not, the year must be replaced."""
        existing = self._partitions(self.layout.periods_of([year]))
        excluded_tickers = set(removed_tickers).union(
            *(partition.left_out for partition in existing)
        )
        return self._is_amendable() and len(excluded_tickers) <= MAX_EXCLUDED_KEYS

    def amend_year(
        self, rows: DataFrame, year: int, removed_tickers: Sequence[str]
    ) -> int:
        """Incrementally update a year: add ``rows`` for new pairs and remove the pairs of ``removed_tickers``.

        The base files are left in place. Only rows added by an earlier amendment are rewritten, so a period
        never spans more than two directories.
        """
        if not self.can_amend(year, removed_tickers):
            raise ValueError(
                f"The year {year} of {self.layout.name} can't be amended; replace it"
            )
        version = self._next_version()
        existing = self._partitions(self.layout.periods_of([year]))
        buckets = _get_common_bucket_count(existing)
        with self._adding(version, year, buckets) as append_rows:
            row_count = append_rows(self._hashed(rows, buckets))
            if prior_deltas := [
                old._replace(base=None, left_out=())
                for old in existing
                if old.base and old.has_folder
            ]:
                append_rows(
                    self._hashed(
                        self._read(prior_deltas).filter(
                            ~self._has_leg_in(removed_tickers)
                        ),
                        buckets,
                    )
                )
        written_periods = self._written(version)
        entries = {
            period: Partition(period, version, True, buckets)
            for period in written_periods
        }
        for old in existing:
            base_fields = (
                old.base or old.version,
                sorted({*old.left_out, *removed_tickers}),
            )
            entries[old.period] = Partition(
                old.period,
                version,
                old.period in written_periods,
                buckets,
                *base_fields,
            )
        self._finish(version, list(entries.values()))
        return row_count

    def overwrite(self, rows: DataFrame) -> int:
        """Overwrite the entire table with ``rows``."""
        return self._write(rows, set(self.periods()))

    def clear(self) -> None:
        version = self._next_version()
        self._finish(
            version,
            [Partition(period, version, False, None) for period in self.periods()],
        )

    def upsert(
        self,
        rows: DataFrame,
        year: int | None = None,
        delete_if: Column | None = None,
        buckets: int | None = None,
    ) -> int:
        """Insert or update ``rows``, which must be unique by key, by rewriting the affected partitions.

        Rows matching ``delete_if`` delete their key instead. If ``year`` is given, rows from other years are
        rejected. Upserts are idempotent. Existing years keep their bucket count, and new years use ``buckets``.
        """
        layout = self.layout
        if layout.year and year is not None and delete_if is None:
            return self._upsert_year(rows, year, buckets)
        flagged_df = rows.withColumn(
            "_deleted",
            F.lit(False) if delete_if is None else delete_if.eqNullSafe(True),
        )
        changes = materialize_with_metrics(
            flagged_df.select(*self.schema.names, "_deleted"),
            periods=F.collect_set(F.expr(layout.period)),
        )
        if changes.rows:
            periods = set(changes.metrics["periods"])
            unchanged_df = self.read_periods(periods).join(
                changes.hinted(), list(layout.key), "left_anti"
            )
            merged_df = (
                changes.frame.filter("NOT _deleted")
                .drop("_deleted")
                .unionByName(unchanged_df)
            )
            if existing := self._partitions(
                layout.periods_of(layout.years_of(periods))
            ):
                buckets = _get_common_bucket_count(existing)
            self._write(self._hashed(merged_df, buckets), periods, year, buckets)
        return changes.rows

    def _upsert_year(self, rows: DataFrame, year: int, buckets: int | None) -> int:
        """Write ``rows`` directly to a new version, then append the unchanged rows of the affected partitions.

        This avoids staging the input. It also avoids a shuffle if the input's partitioning matches the table's buckets.
        """
        layout = self.layout
        version = self._next_version()
        if existing := self._partitions(layout.periods_of([year])):
            buckets = _get_common_bucket_count(existing)
        with self._adding(version, year, buckets) as append_rows:
            if not (row_count := append_rows(self._hashed(rows, buckets))):
                return 0
            periods = self._written(version)
            new_partitions = [
                Partition(period, version, True, buckets) for period in periods
            ]
            if old_partitions := [
                partition for partition in existing if partition.period in periods
            ]:
                with (
                    self._in_buckets(old_partitions) as old_df,
                    self._in_buckets(new_partitions) as new_df,
                    unless_set(self.spark, BUCKETED_JOIN_CONFIG if buckets else {}),
                ):
                    # Match the join keys to the file sort order, so the write needs no extra sort.
                    join_keys = list(
                        layout.sorted_by
                        if set(layout.sorted_by) == set(layout.key)
                        else layout.key
                    )
                    append_rows(
                        self._hashed(
                            old_df.join(
                                new_df.hint("merge") if buckets else new_df,
                                join_keys,
                                "left_anti",
                            ),
                            buckets,
                        )
                    )
        self._finish(version, new_partitions)
        return row_count

    def _hashed(self, rows: DataFrame, buckets: int | None) -> DataFrame:
        """Hash-partition ``rows`` into one partition per bucket. Spark skips the shuffle if they already match."""
        return rows.repartition(buckets, *self.layout.bucketed_by) if buckets else rows

    def _is_amendable(self) -> bool:
        """Check for bucket columns and a ``base`` column in the first marker, from which SQL infers the marker schema."""
        return bool(self.layout.bucketed_by) and "base" in self._folder.read_columns(
            _marker_path(INITIAL_VERSION)
        )

    def _has_leg_in(self, tickers: Sequence[str]) -> Column:
        return reduce(
            or_, (F.col(leg).isin(list(tickers)) for leg in self.layout.bucketed_by)
        )

    def _without_left_out(
        self, rows: DataFrame, partitions: list[Partition]
    ) -> DataFrame:
        periods_by_exclusion = {}
        for partition in partitions:
            if partition.left_out:
                periods_by_exclusion.setdefault(
                    (partition.base, *partition.left_out), []
                ).append(partition.period)
        for (base, *tickers), periods in periods_by_exclusion.items():
            rows = rows.filter(
                ~(
                    self._has_leg_in(tickers)
                    & (F.col("version") == base)
                    & F.col(PERIOD_COLUMN).isin(periods)
                )
            )
        return rows.select(*self.schema.names)

    @property
    def _in_own_partition(self) -> str:
        """An always-true predicate that lets Spark derive partition pruning from a query's date filter."""
        return (
            f"{PERIOD_COLUMN} = {self.layout.period}" if self.layout.month else "true"
        )

    def _partitions(self, periods: Iterable[int] | None = None) -> list[Partition]:
        self.require()
        by_period = {
            partition.period: partition
            for partition in _get_latest_partitions(self._folder)
            if partition.folders
        }
        return [
            by_period[period]
            for period in sorted(
                by_period if periods is None else by_period.keys() & set(periods)
            )
        ]

    def _read(self, partitions: list[Partition]) -> DataFrame:
        partitions = partitions or [
            Partition(UNDATED_PERIOD, INITIAL_VERSION, True, None)
        ]
        reader = self.spark.read.schema(
            f"{self.layout.columns}, version string, {PERIOD_COLUMN} int"
        )
        paths = (
            f"{self.path}/{folder}"
            for partition in partitions
            for folder in partition.folders.values()
        )
        df = reader.option("basePath", f"{self.path}/rows").parquet(*paths)
        return self._without_left_out(df.filter(self._in_own_partition), partitions)

    @contextmanager
    def _in_buckets(self, partitions: list[Partition]) -> Iterator[DataFrame]:
        if not (buckets := _get_common_bucket_count(partitions)):
            yield self._read(partitions)
            return
        with self._catalog_entry() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({self.layout.columns}, version string, {PERIOD_COLUMN} int) USING parquet"
                f" PARTITIONED BY (version, {PERIOD_COLUMN})"
                f" CLUSTERED BY ({', '.join(self.layout.bucketed_by)}) INTO {buckets} BUCKETS"
                f" LOCATION {self._folder.sql_string('rows')}"
            )
            partition_clauses = (
                f"PARTITION (version = '{version}', {PERIOD_COLUMN} = {entry.period}) LOCATION {self._folder.sql_string(path)}"
                for entry in partitions
                for version, path in entry.folders.items()
            )
            self.spark.sql(
                f"ALTER TABLE {table_name} ADD {' '.join(partition_clauses)}"
            )
            yield self._without_left_out(self.spark.table(table_name), partitions)

    def _next_version(self) -> str:
        self.require()
        latest_marker = self._folder.glob(_marker_path("[0-9]*"))[-1].rpartition("/")[2]
        return f"{int(latest_marker.partition('_')[0]) + 1:08d}_{uuid.uuid4().hex[:8]}"

    def _write(
        self,
        rows: DataFrame,
        replaced_periods: set[int],
        year: int | None = None,
        buckets: int | None = None,
        in_order: bool = False,
    ) -> int:
        """Commit ``rows`` as a new version, overwriting the periods they fall into and ``replaced_periods``."""
        layout = self.layout
        version = self._next_version()
        with self._adding(version, year, buckets, in_order) as append_rows:
            row_count = append_rows(rows)
        written_periods = self._written(version)
        if (
            not written_periods
            and year is not None
            and replaced_periods == layout.periods_of([year])
        ):
            # An empty file distinguishes a year loaded with no rows from one that was never loaded.
            written_periods, buckets = {min(replaced_periods)}, None
            self._add_empty_file(version, min(replaced_periods))
        self._finish(
            version,
            [
                Partition(period, version, period in written_periods, buckets)
                for period in replaced_periods | written_periods
            ],
        )
        return row_count

    @contextmanager
    def _adding(
        self,
        version: str,
        year: int | None,
        buckets: int | None,
        in_order: bool = False,
    ) -> Iterator[Callable[[DataFrame], int]]:
        """Yield a function that appends rows to an uncommitted version and returns the row count."""
        layout = self.layout
        version_path = f"{self.path}/{_version_folder(version)}"

        def append_rows(rows: DataFrame) -> int:
            if layout.sorted_by and not in_order:
                rows = rows.sortWithinPartitions(*layout.sorted_by)
            rows = layout.checked(rows, year)
            if layout.month or (layout.year and year is None):
                writer, observation = counting_writer(
                    rows.withColumn(PERIOD_COLUMN, F.expr(layout.period))
                )
                writer = writer.partitionBy(PERIOD_COLUMN).option("path", version_path)
            else:
                writer, observation = counting_writer(rows)
                writer = writer.option(
                    "path",
                    f"{version_path}/{PERIOD_COLUMN}={year if layout.year else UNDATED_PERIOD}",
                )
            writer = writer.mode("append")
            with unless_set(rows.sparkSession, FILE_WRITER_CONFIG):
                if buckets:
                    writer.bucketBy(buckets, *layout.bucketed_by).saveAsTable(
                        table_name
                    )
                else:
                    writer.save()
            return observation.get["rows"]

        with self._catalog_entry() if buckets else nullcontext() as table_name:
            yield append_rows

    def _written(self, version: str) -> set[int]:
        return {
            int(name.rpartition("=")[2])
            for name in self._folder.glob(
                f"{_version_folder(version)}/{PERIOD_COLUMN}=*"
            )
        }

    def _add_empty_file(self, version: str, period: int) -> None:
        file_path = f"{_version_folder(version)}/{PERIOD_COLUMN}={period}/{SCHEMA_FILE}"
        if not self._folder.has(file_path):
            self._folder.write_rows(file_path, [], self.schema)

    def _finish(self, version: str, partitions: list[Partition]) -> None:
        entries = [partition._asdict() for partition in partitions]
        self._folder.write_rows(
            _marker_path(version), entries, StructType.fromDDL(MARKER_SCHEMA)
        )

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a unique name for an external table, and drop the table on exit. Its data files are kept."""
        table_name = f"relval_{self.layout.name}_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
