"""Distributed row numbers, running minimums and lags for groups that are too large for one task.

A window function sorts each group in a single task. These operators split the ordering into balanced ranges
instead, process each range separately, and carry one boundary row or offset between ranges.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relval.execution import materialize

ROWS_PER_BLOCK = 100_000


def _range_partition_and_sort(
    rows: DataFrame,
    sort_keys: Sequence[Column | str],
    keep: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Range-partition and sort, adding the partition ID ``_range`` and a ``_serial`` that is consecutive within it.

    Range boundaries are sampled, so the result is materialised with ``keep`` to give all readers the same partitions.
    """
    ordered = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    numbered = ordered.withColumns(
        {"_range": F.spark_partition_id(), "_serial": F.monotonically_increasing_id()}
    )
    return keep(numbered)


def with_position(
    rows: DataFrame,
    order: Sequence[Column | str],
    by: Sequence[str],
    counted: str = "*",
    keep: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group, and ``group_size``, its count of ``counted``.

    Groups may be of any size, but their keys must be non-null and low-cardinality (such as years or months):
    one offset is broadcast per group and range partition. ``order`` must break all ties.
    """
    partitioned = _range_partition_and_sort(rows, [*by, *order], keep)
    group_window = Window.partitionBy(*by)
    offsets = (
        partitioned.groupBy(*by, "_range")
        .agg(
            F.count("*").alias("size"),
            F.count(counted).alias("counted"),
            F.max("_serial").alias("last"),
        )
        .select(
            *by,
            "_range",
            (F.sum("size").over(group_window.orderBy("_range")) - F.col("last")).alias(
                "_offset"
            ),
            F.sum("counted").over(group_window).alias("group_size"),
        )
    )
    return partitioned.join(F.broadcast(offsets), [*by, "_range"]).select(
        *rows.columns,
        (F.col("_serial") + F.col("_offset")).alias("position"),
        "group_size",
    )


def with_running_min(ranked: DataFrame, value_col: str, name: str) -> DataFrame:
    """Add the running minimum of ``value_col`` as ``name``. Rows must be ranked as one group by ``with_position``."""
    with_blocks = ranked.withColumn("_block", F.expr(f"position div {ROWS_PER_BLOCK}"))
    # The unpartitioned window has one row per block and computes the minimum over all preceding blocks.
    preceding_blocks = Window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_mins = with_blocks.groupBy("_block").agg(
        F.min(F.min(value_col)).over(preceding_blocks).alias("_carried")
    )
    running_window = (
        Window.partitionBy("_block")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_min = F.least("_carried", F.min(value_col).over(running_window))
    return with_blocks.join(prefix_mins, "_block").select(
        *ranked.columns, running_min.alias(name)
    )


def with_previous(
    rows: DataFrame,
    order: Sequence[Column | str],
    by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous``: a struct with ``columns`` of the group's preceding row, null on its first row.

    Supports any number and size of groups. ``order`` must break all ties.
    """
    partitioned = _range_partition_and_sort(rows, [*by, *order])
    # One row per partition: its last row, which is replicated to the next non-empty partition.
    boundary_rows = (
        partitioned.groupBy("_range")
        .agg(F.max("_serial").alias("_serial"))
        .select(
            "_serial",
            F.lead("_range").over(Window.orderBy("_range")).alias("_borrower"),
        )
    )
    previous_row = F.lag(F.struct(*by, *columns)).over(
        Window.partitionBy("_reader").orderBy("_serial")
    )
    same_group = F.expr(" AND ".join(f"previous.{name} <=> {name}" for name in by))
    return (
        partitioned.join(F.broadcast(boundary_rows), "_serial", "left")
        .withColumn(
            "_reader",
            F.expr(
                "explode(if(_borrower IS NULL, array(_range), array(_range, _borrower)))"
            ),
        )
        .repartitionById(partitioned.rdd.getNumPartitions() or 1, "_reader")
        .withColumn("previous", previous_row)
        .filter(F.col("_reader") == F.col("_range"))
        .select(*rows.columns, F.when(same_group, F.col("previous")).alias("previous"))
    )
