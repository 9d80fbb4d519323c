"""Helpers for comparing Spark results with DuckDB results and with each other."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from tempfile import TemporaryDirectory

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from relval.sources.schemas import SOURCE_SCHEMAS


def run_sql(source_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the source tables in ``source_dir`` and return an Arrow table."""
    with (
        TemporaryDirectory() as spill_dir,
        duckdb.connect(
            config={"memory_limit": "4GB", "temp_directory": spill_dir}
        ) as connection,
    ):
        for source in SOURCE_SCHEMAS:
            path = Path(source_dir, f"{source}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {source} AS FROM read_parquet('{files}')"
                )
        return connection.sql(query).to_arrow_table()


def _normalize_for_comparison(data: DataFrame | pa.Table) -> pa.Table:
    """Convert to Arrow, strip time zones from timestamps and sort by all non-float, non-nested columns."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    sort_keys = [
        field.name
        for field in table.schema
        if not pa.types.is_floating(field.type) and not field.type.num_fields
    ]
    return pa.table(columns, table.column_names).sort_by(
        [(name, "ascending") for name in sort_keys]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order.

    Null is distinct from NaN. Floating-point values must agree within ``tolerance``.
    """
    actual, expected = _normalize_for_comparison(actual), _normalize_for_comparison(
        expected
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        actual_col, expected_col = (
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
        )
        if pa.types.is_list(actual_col.type):
            assert actual_col.value_lengths().equals(expected_col.value_lengths()), name
            actual_col, expected_col = actual_col.flatten(), expected_col.flatten()
        assert (
            actual_col.type == expected_col.type
        ), f"{name} is {actual_col.type} instead of {expected_col.type}"
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name} is null in other rows"
            actual_col, expected_col = (
                actual_col.drop_null().to_numpy(),
                expected_col.drop_null().to_numpy(),
            )
            np.testing.assert_allclose(
                actual_col,
                expected_col,
                rtol=tolerance,
                atol=tolerance,
                equal_nan=False,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_indices = [
                i
                for i, values in enumerate(zip(actual_col, expected_col))
                if values[0] != values[1]
            ]
            sample = pd.concat(
                [
                    table.take(mismatch_indices[:3]).to_pandas()
                    for table in (actual, expected)
                ]
            )
            raise AssertionError(
                f"{name} differs in {len(mismatch_indices)} rows:\n{sample.to_string()}"
            )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order with nulls first, selecting only ``columns`` if given."""
    df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def run_concurrently(func: Callable, cases: Iterable) -> list:
    """Map ``func`` over ``cases`` in a thread pool, since a single small Spark job leaves most cores idle."""
    with ThreadPoolExecutor(6) as pool:
        return list(pool.map(func, cases))
