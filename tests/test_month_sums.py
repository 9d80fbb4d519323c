import math
from datetime import date, timedelta

import pyarrow as pa
import pytest

from relval.functions import month_sums
from relval.operators import features
from relval.plans import loader as loader_module
from relval.plans.loader import Loader, FeatureStages
from relval.sources.store import FEATURE_TABLES, SPREADS, Store
from relval.sources.table import Table
from tests.builders import THREE_STOCK_CLOSES, frame, make_market
from tests.support import assert_same_rows


def make_spread_row(day: date, stock1: str, stock2: str, step: int) -> tuple:
    close1 = None if step % 7 == 3 else 2 + math.sin(step)
    close2 = 3 + math.cos(step)
    zscore = None if step % 5 == 0 else math.sin(3 * step)
    return (
        day,
        stock1,
        stock2,
        close1,
        close2,
        close1 and close1 / close2,
        None,
        None,
        None,
        zscore,
    )


PAIRS = [("A", "B"), ("A", "C"), ("B", "C"), ("B", "Ü"), ("C", "D")]
ROWS = [
    make_spread_row(date(2021, 1, 1) + timedelta(9 * step), *pair, step + offset)
    for offset, pair in enumerate(PAIRS)
    for step in range(offset, 5 if offset == 4 else 14)
]


def test_load_aggregates_stored_spreads_without_sort_or_window(
    spark, tmp_path, monkeypatch, plan_of
):
    loader = Loader(
        make_market(spark, THREE_STOCK_CLOSES), Store(spark, str(tmp_path)).create()
    )
    plans = []
    loader.load_stages(FEATURE_TABLES[:3], 2021)
    monkeypatch.setattr(
        loader_module, "scratch_table", lambda df: plans.append(plan_of(df))
    )
    assert FeatureStages(loader, 2021).monthly is None
    assert (
        "Bucketed: true" in plans[0]
        and "Window" not in plans[0]
        and "Sort [" not in plans[0]
    )


@pytest.mark.parametrize(
    "setting",
    [
        ("spark.sql.execution.arrow.maxRecordsPerBatch", "3"),
        ("spark.sql.sources.bucketing.enabled", "false"),
        ("spark.sql.sources.bucketing.autoBucketedScan.enabled", "true"),
    ],
)
def test_bucketed_sums_match_window_sums_when_month_spans_files(
    spark, tmp_path, setting
):
    table = Table(spark, str(tmp_path), SPREADS).create()
    table.replace_year(frame(spark, SPREADS.columns, ROWS[::2]), 2021, 2)
    table.upsert(frame(spark, SPREADS.columns, ROWS[1::2]), 2021)
    history = frame(
        spark,
        SPREADS.columns,
        [make_spread_row(date(2020, 12, 31), *pair, 1) for pair in PAIRS[1:]],
    )
    spark.conf.set(*setting)
    try:
        with table.read_whole_pairs(2021) as stored_spreads:
            actual = features.compute_features_with_history(
                history, stored_spreads, 2021
            )
            assert_same_rows(
                actual,
                features.compute_features_with_history(history, table.read(), 2021),
                1e-12,
            )
    finally:
        spark.conf.unset(setting[0])


def test_sums_are_independent_of_row_order_and_chunk_size(monkeypatch):
    def compute_monthly_sums(rows: list[tuple]) -> list[dict]:
        table = pa.Table.from_arrays(
            [*map(pa.array, zip(*rows))],
            SPREADS.columns.replace(",", "").split()[:20:2],
        )
        return [
            row
            for batch in month_sums.sum_months(table.to_batches(4))
            for row in batch.to_pylist()
        ]

    expected = compute_monthly_sums(ROWS)
    assert sum(row["bars"] for row in expected) == len(ROWS)
    monkeypatch.setattr(month_sums, "ROWS_PER_STEP", 5)
    assert compute_monthly_sums(ROWS[::-2] + ROWS[-2::-2]) == expected
    assert not list(month_sums.sum_months(iter([])))
