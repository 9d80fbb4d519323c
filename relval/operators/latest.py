"""Deduplicate to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relval.execution import estimate_task_count

ROWS_PER_TASK = 500_000
# Rows sampled per `ROWS_PER_TASK` input rows to detect skewed key values that would overload a task.
SAMPLED_PER_TASK = 200


def get_latest_by_key(
    rows: DataFrame, key: Sequence[str], *order_cols: str
) -> DataFrame:
    """Return the row with the highest ``order_cols`` values per key, preserving nulls. Tied rows must be identical.

    Uses an aggregation rather than a window, so partial aggregation reduces a skewed key to one row per
    task before the shuffle, and unused columns can be pruned.
    """
    order_expr = (
        order_cols[0] if len(order_cols) == 1 else f"struct({', '.join(order_cols)})"
    )
    agg_exprs = [
        F.expr(f"max_by(`{name}`, {order_expr}) AS `{name}`")
        for name in rows.columns
        if name not in key
    ]
    return rows.groupBy(*key).agg(*agg_exprs).select(*rows.columns)


def get_latest_by_high_cardinality_key(
    rows: DataFrame, key: Sequence[str], *order_cols: str
) -> DataFrame:
    """Apply ``get_latest_by_key`` to a large table with mostly unique keys, keeping task size bounded.

    Partial aggregation removes few such rows and makes each task buffer its whole input. Instead, rows are
    hash-partitioned by the first key column, which also saves later steps on that column a shuffle. Only
    skewed values that would overload a task are pre-aggregated. The sample used to detect skew
    affects partitioning only, never the result.
    """
    if (row_count := rows.count()) <= ROWS_PER_TASK:
        return get_latest_by_key(rows, key, *order_cols)
    partition_col = F.col(key[0])
    sample = (
        rows.select(partition_col)
        .dropna()
        .sample(min(SAMPLED_PER_TASK / ROWS_PER_TASK, 1.0), seed=0)
    )
    # Safe to collect: there is at most about one skewed value per task.
    if skewed_values := [
        row[0]
        for row in sample.groupBy(partition_col)
        .count()
        .filter(F.col("count") > SAMPLED_PER_TASK)
        .collect()
    ]:
        pre_aggregated = get_latest_by_key(
            rows.filter(partition_col.isin(skewed_values)), key, *order_cols
        )
        rows = rows.filter(
            partition_col.isNull() | ~partition_col.isin(skewed_values)
        ).unionByName(pre_aggregated)
    return get_latest_by_key(
        rows.repartition(
            estimate_task_count(rows.sparkSession, row_count, ROWS_PER_TASK),
            partition_col,
        ),
        key,
        *order_cols,
    )
