"""Tests for reading stores by published name and from another application. All stored rows are synthetic."""

import math
import os
import subprocess
import sys
from datetime import date
from pathlib import Path

import pytest
from relval.sources.store import (
    LASSO_FEATURE,
    SPREADS,
    Store,
)
from tests.builders import frame
from tests.support import collect_sorted_rows

YEAR_END = date(2020, 12, 30)
MARCH = date(2021, 3, 10)
APRIL = date(2021, 4, 6)


def write_year(store: Store, table_spec, year: int, *rows: tuple) -> None:
    num_buckets = 2 if table_spec is SPREADS else None
    store.table(table_spec).replace_year(
        frame(store.spark, table_spec.columns, rows), year, num_buckets
    )


def corrupt_files(store: Store, pattern: str) -> None:
    """Corrupt the matching part files so that any attempt to read them fails."""
    for path in Path(store.root).glob(f"{pattern}/part-*"):
        path.write_bytes(b"made-up damage")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "it's a `store`")).create()


@pytest.mark.parametrize("database", [None, "published"])
def test_views_reflect_committed_writes_without_republishing(spark, store, database):
    reader = spark.newSession()
    table = store.table(LASSO_FEATURE)
    *_, lasso_view, audit_view = Store(
        spark if database else reader, store.root
    ).publish(database)
    assert reader.table(lasso_view).isEmpty() and reader.table(audit_view).isEmpty()

    write_year(store, LASSO_FEATURE, 2021, ("A", "B", True, 2021))
    write_year(store, LASSO_FEATURE, 2022, ("C", "D", True, 2022))
    store.audit.record("some job", 2022, None, lambda run_id: 7)
    assert collect_sorted_rows(reader.table(lasso_view), "stock1") == [("A",), ("C",)]
    assert collect_sorted_rows(
        reader.table(audit_view), "process_name", "records_processed"
    ) == [("some job", 7)]

    write_year(store, LASSO_FEATURE, 2021)
    table.upsert(frame(spark, LASSO_FEATURE.columns, [("E", "F", True, 2022)]))
    table.read().write.parquet(
        f"{table.path}/rows/version=00000009_stopped/period=2022"
    )
    corrupt_files(store, "lasso_feature/rows/version=0000000[129]_*/*")
    assert collect_sorted_rows(reader.table(lasso_view), "stock1") == [("C",), ("E",)]

    store.create(reset=True)
    assert reader.table(lasso_view).isEmpty() and reader.table(audit_view).isEmpty()


def test_separate_application_queries_store_by_path(store, tmp_path, monkeypatch):
    write_year(store, LASSO_FEATURE, 2022, ("FIRST", "SECOND", True, 2022))
    command = [
        "query_store",
        store.root,
        "--sql",
        "SELECT stock1 || stock2 FROM lasso_feature",
    ]
    monkeypatch.setenv("PYTHONPATH", str(Path(__file__).parents[1]), prepend=os.pathsep)
    result = subprocess.run(
        [sys.executable, "-m", "relval", *command],
        cwd=tmp_path,
        capture_output=True,
        timeout=600,
    )
    assert b"FIRSTSECOND" in result.stdout, result.stderr.decode()
