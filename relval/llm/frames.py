"""Shared DataFrame helpers for corpus operators: text normalisation, collision-safe column addition and sampling."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from relval.execution import broadcast_if_small

# Limits for each slice passed to Python: maximum row count, and approximate size in bytes or list items.
SLICE_ROWS = 512
SLICE_SIZE = 2**20


def text_or_empty(column: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing null with the empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters A to Z, leaving all other characters unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def map_sliding_windows(
    array_column: str, width: int, func: Callable[[Column, list[Column]], Column]
) -> Column:
    """Apply ``func`` to the zero-based start index and the elements of each sliding window of size ``width``.

    An array shorter than ``width`` produces one window, padded with nulls. Elements are fetched individually
    because ``slice`` copies the whole array on every call inside a lambda.
    """
    starts = F.sequence(F.lit(0), F.greatest(F.size(array_column) - width, F.lit(0)))
    return F.transform(
        starts,
        lambda start: func(
            start, [F.get(array_column, start + i) for i in range(width)]
        ),
    )


def row_key(id_column: str, text_column: str) -> Column:
    """Build a non-null join key that distinguishes rows with the same id but different texts."""
    return F.struct(
        F.col(id_column).alias("id"),
        F.xxhash64(text_or_empty(text_column)).alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_lookup_columns(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``lookup_df`` on ``key`` and add the columns that ``build_columns`` derives from the matched row.

    ``build_columns`` receives the row as a struct, which is null if there is no match. The lookup table
    is broadcast if it is small enough, to avoid shuffling the texts in ``df``.
    """
    key_column = unique_column_name(df, "fact_key")
    lookup_column = unique_column_name(df, "fact")
    lookup_structs = broadcast_if_small(
        lookup_df.select(F.struct("*").alias(lookup_column))
    )
    joined = df.withColumn(key_column, key).join(
        lookup_structs, F.col(key_column) == F.col(lookup_column)["key"], "left"
    )
    return joined.withColumns(build_columns(F.col(lookup_column))).drop(
        key_column, lookup_column
    )


def _slice_batches(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        length_func = (
            pc.list_value_length if batch.type.num_fields else pc.binary_length
        )
        end_offsets = np.cumsum(
            length_func(batch).fill_null(0).to_numpy(), dtype=np.int64
        )
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(end_offsets, end_offsets[start] + SLICE_SIZE)),
                start + SLICE_ROWS,
            )
            yield batch[start:stop]
            start = stop


def with_python_columns(
    df: DataFrame,
    input_column: Column,
    compute: Callable[[Iterator[pa.Array]], Iterator[Iterable]],
    schema_ddl: str,
) -> DataFrame:
    """Add the columns declared in ``schema_ddl``, computed from ``input_column`` by an Arrow UDF.

    ``compute`` is called once per task. It receives the input in slices of bounded size and, for each slice,
    yields one list or array per output column. No other column of ``df`` leaves the JVM.
    """
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_type(schema))

    @F.arrow_udf(schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for results in compute(_slice_batches(batches)):
            arrays = [
                pa.array(result, field.type)
                for result, field in zip(results, fields, strict=True)
            ]
            yield pa.StructArray.from_arrays(arrays, fields=fields)

    result_column = unique_column_name(df, "computed")
    # Mark the UDF as nondeterministic, or Spark would evaluate it again for any filter on its result.
    df = df.withColumn(result_column, compute_udf.asNondeterministic()(input_column))
    return df.withColumns(
        {column: F.col(result_column)[column] for column in schema.names}
    ).drop(result_column)


def sample_texts(df: DataFrame, stratum_column: str, limit: int) -> DataFrame:
    """Return a hash-based stratified sample of at most ``limit`` rows with distinct ``text`` per stratum.

    Assumes a small number of strata. ``weight`` estimates how many distinct texts a sampled row represents.
    Duplicate texts resolve to the minimum row, so the sample does not depend on partitioning.
    """
    hashed = df.withColumn("draw", F.xxhash64("text", F.lit("sample")))
    stratum_counts = (
        hashed.groupBy(stratum_column)
        .agg(F.approx_count_distinct("draw"))
        .dropna()
        .collect()
    )
    count_by_stratum = F.create_map(
        *(F.lit(value) for row in stratum_counts for value in row)
    )
    population = count_by_stratum[F.col(stratum_column)] if stratum_counts else F.lit(1)
    # Prefilter each stratum to about twice the limit to keep the shuffle and sort small.
    return (
        hashed.where(F.col("draw") / 2.0**64 + 0.5 <= 2 * limit / population)
        .groupBy(stratum_column, "draw")
        .agg(F.min(F.struct(*df.columns)).alias("row"))
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy(stratum_column).orderBy("draw")),
        )
        .where(F.col("place") <= limit)
        .select("row.*", F.greatest(population / limit, F.lit(1.0)).alias("weight"))
    )
