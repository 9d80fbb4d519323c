"""Stream sorted groups of rows through Python without requiring a whole group to fit in memory."""

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from relval.llm.frames import SLICE_SIZE


def _rows(
    batches: Iterator[pa.RecordBatch], column_names: Sequence[str]
) -> Iterator[tuple]:
    row_type = namedtuple("Row", column_names)
    for batch in batches:
        yield from map(row_type, *(column.to_pylist() for column in batch.columns))


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Pack rows into Arrow record batches of bounded size."""
    while True:
        batch, size = [], 0
        while size < SLICE_SIZE and (row := next(rows, None)):
            batch.append(row)
            size += sum(
                len(value) if isinstance(value, (str, bytes)) else 8 for value in row
            )
        if not batch:
            return
        yield pa.record_batch(list(zip(*batch)), schema=schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    result_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each group and return the group's ``keys`` with the columns declared in ``result_ddl``.

    ``func`` receives named tuples sorted by ``order_by``. Each group must be in a single partition of ``df``.
    """
    column_names = [*keys, *(name for name in df.columns if name not in keys)]
    schema = StructType([*df.select(*keys).schema, *StructType.fromDDL(result_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = groupby(_rows(batches, column_names), itemgetter(slice(len(keys))))
        return _to_record_batches(
            ((*key, *result) for key, group in groups for result in func(group)),
            arrow_schema,
        )

    return (
        df.sortWithinPartitions(*keys, *order_by)
        .select(*column_names)
        .mapInArrow(process_partition, schema)
    )
