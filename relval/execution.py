"""Reliable checkpoints, scratch directories and size-checked broadcasts."""

import math
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

BROADCAST_LIMIT_BYTES = 128 * 2**20
# Above this limit, scheduling overhead costs more than running larger tasks that spill.
MAX_TASKS = 100_000
MAX_CONCURRENT_JOBS = 4

_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_ref_count_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a session that runs on one machine may leave the setting out.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="relval-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared directory so that it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def unless_set(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session.

    Threads share a session, so each setting is reference-counted and unset when its last user exits.
    """
    with _ref_count_lock:
        applied_keys = [
            key
            for key in settings
            if _ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            spark.conf.set(key, settings[key])
            _ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _ref_count_lock:
            for key in applied_keys:
                _ref_counts[spark, key] -= 1
                if not _ref_counts[spark, key]:
                    del _ref_counts[spark, key]
                    spark.conf.unset(key)


def scratch_table(frame: DataFrame) -> DataFrame:
    """Like ``materialize``, but using Parquet: more setup overhead, but much cheaper at fact-table scale.

    Iterative self-joins also need this. A checkpoint inherits Spark's size estimate, which each
    self-join squares, until the planner stalls on numbers with millions of digits.
    """
    spark = frame.sparkSession
    path = new_scratch_dir(spark, "table")
    # Clean up upstream shuffle files, which only waste executor disk space once the table is written.
    with unless_set(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@dataclass(frozen=True)
class MaterializedFrame:
    """A materialized DataFrame and the metrics observed while writing it."""

    frame: DataFrame
    rows: int
    size_bytes: int
    metrics: dict

    @property
    def broadcastable(self) -> bool:
        return self.size_bytes <= BROADCAST_LIMIT_BYTES

    def hinted(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if it is small enough, or a sort-merge join hint otherwise."""
        return self.frame.hint("broadcast" if self.broadcastable else "merge")


def materialize_with_metrics(
    frame: DataFrame,
    keep: Callable[[DataFrame], DataFrame] = materialize,
    **metrics: Column,
) -> MaterializedFrame:
    """Materialize ``frame`` using ``keep``, collecting its row count, size and any ``metrics`` in the same pass."""
    row_size_sql = " + ".join(
        _byte_size_sql(f"`{field.name}`", field.dataType) for field in frame.schema
    )
    aggregates = {
        "rows": F.expr("count(1)"),
        "size_bytes": F.expr(f"sum(8L + {row_size_sql})"),
        **metrics,
    }
    observation = Observation()
    materialized_df = keep(
        frame.observe(
            observation, *(value.alias(name) for name, value in aggregates.items())
        )
    )
    observed = observation.get
    return MaterializedFrame(
        materialized_df,
        observed["rows"],
        observed["size_bytes"] or 0,
        {name: observed[name] for name in metrics},
    )


def _byte_size_sql(expr: str, data_type: DataType) -> str:
    """Build SQL that estimates the in-row byte size of a scalar, a string, or arbitrarily nested arrays and structs."""
    if isinstance(data_type, StringType | BinaryType):
        return f"(16 + coalesce(octet_length({expr}), 0))"
    if isinstance(data_type, StructType):
        field_sizes = (
            _byte_size_sql(f"{expr}.`{field.name}`", field.dataType)
            for field in data_type
        )
        return f"(16 + {' + '.join(field_sizes)})"
    if not isinstance(data_type, ArrayType):
        return "8"
    if isinstance(
        data_type.elementType, StringType | BinaryType | ArrayType | StructType
    ):
        item_size_sql = _byte_size_sql("item", data_type.elementType)
        return f"coalesce(aggregate({expr}, 24L, (total, item) -> total + {item_size_sql}), 8)"
    return f"(24 + 8 * greatest(size({expr}), 0))"


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join and broadcast it only if it is within the size limit."""
    return materialize_with_metrics(frame).hinted()


def estimate_task_count(spark: SparkSession, work: float, per_task: float) -> int:
    """Estimate the task count needed to saturate the cluster and keep each task within ``per_task`` units of work.

    Adaptive query execution sizes tasks by their input, so it underestimates steps with high row fan-out.
    """
    return max(
        spark.sparkContext.defaultParallelism,
        min(math.ceil(work / per_task), MAX_TASKS),
    )


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable]) -> list:
    """Run independent ``jobs`` in a bounded thread pool to make use of idle cores, and return their results.

    Exceptions propagate only after all jobs have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )
