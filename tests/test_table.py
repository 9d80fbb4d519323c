import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from relval.sources import table as table_module
from relval.sources.journal import Journal
from relval.sources.layout import TableSpec, MissingTableError
from relval.sources.store import LASSO_FEATURE, SPREADS, Store
from relval.sources.table import Table
from tests.builders import frame
from tests.support import collect_sorted_rows

VALUES_SCHEMA = "year bigint, name string, value double"
VALUES_TABLE = TableSpec("values", VALUES_SCHEMA, key=("year", "name"), year="year")


@pytest.fixture
def rows(spark):
    return lambda *values: frame(spark, VALUES_SCHEMA, values)


@pytest.fixture
def table(spark, tmp_path, rows) -> Table:
    table = Table(spark, str(tmp_path / "a table"), VALUES_TABLE).create()
    table.overwrite(rows((2020, "old", 1.0), (2021, "old", 2.0)))
    return table


def test_replace_year_preserves_other_years(table, rows):
    assert (
        table.replace_year(rows((2021, "new", 3.0), (2021, "newer", None)), 2021) == 2
    )
    assert collect_sorted_rows(table.read()) == [
        (2020, "old", 1.0),
        (2021, "new", 3.0),
        (2021, "newer", None),
    ]


def test_replace_year_with_empty_input_clears_partition(table, rows):
    assert table.replace_year(rows(), 2021) == 0
    assert collect_sorted_rows(table.read()) == [(2020, "old", 1.0)]
    assert table.years() == [2020, 2021]


def test_read_prunes_partitions_by_year(table):
    assert all("period=2021" in path for path in table.read([2021]).inputFiles())
    assert table.read([1999]).isEmpty()


@pytest.mark.parametrize(
    ("bad_row", "message"),
    [
        ((2021, None, 1.0), "Null key name"),
        ((2020, "stray", 1.0), "not of the year 2021"),
    ],
)
def test_rejected_write_leaves_table_unchanged_and_can_be_retried(
    table, rows, bad_row, message
):
    with pytest.raises(PySparkException, match=message):
        table.replace_year(rows((2021, "fine", 1.0), bad_row).repartition(2), 2021)
    assert collect_sorted_rows(table.read([2021])) == [(2021, "old", 2.0)]
    table.replace_year(rows((2021, "fine", 1.0)), 2021)
    assert collect_sorted_rows(table.read([2021])) == [(2021, "fine", 1.0)]


def test_read_snapshot_is_isolated_from_later_overwrite(spark, tmp_path, table, rows):
    snapshot_df = table.read()
    table.overwrite(rows((2022, "new", 1.0)))
    assert collect_sorted_rows(snapshot_df, "year") == [(2020,), (2021,)]
    assert collect_sorted_rows(table.read(), "year") == [(2022,)]
    commit_marker, *partition_dirs = Store(spark, str(tmp_path)).superseded()
    assert "finished/00000001_" in commit_marker and [
        path.rpartition("=")[2] for path in partition_dirs
    ] == ["2020", "2021"]


def test_upserts_insert_update_and_delete_in_order(table, rows):
    table.upsert(
        rows((2020, "old", -1.0), (2021, "old", 5.0), (2022, "new", 6.0)),
        delete_if=F.col("value") < 0,
    )
    assert collect_sorted_rows(table.read()) == [(2021, "old", 5.0), (2022, "new", 6.0)]
    table.upsert(
        rows((2020, "old", 7.0), (2021, "old", None), (2022, "new", -1.0)),
        delete_if=F.col("value") < 0,
    )
    expected = [(2020, "old", 7.0), (2021, "old", None)]
    assert collect_sorted_rows(table.read()) == expected


def test_journal_returns_latest_record_regardless_of_upsert_order(
    spark, tmp_path, rows
):
    journal = Journal(
        spark,
        str(tmp_path),
        TableSpec("newest", VALUES_SCHEMA, key=("name",), newest_by="year"),
    ).create()
    assert journal.read().isEmpty() and not journal.is_started()
    for year in (2020, 2022, 2021, 2022):
        files_before = (
            set(journal.read().inputFiles()) if journal.is_started() else set()
        )
        assert journal.upsert(rows((year, "only", year / 2))) == 1
        assert files_before < set(journal.read().inputFiles())
    assert collect_sorted_rows(journal.read()) == [(2022, "only", 1011.0)]
    with pytest.raises(PySparkException, match="Null key name"):
        journal.upsert(rows((2024, "only", 1.0), (2024, None, 1.0)).repartition(2))
    assert journal.versions().count() == 4


def test_write_to_missing_table_raises(spark, tmp_path, rows):
    with pytest.raises(MissingTableError, match="values"):
        Table(spark, str(tmp_path), VALUES_TABLE).replace_year(rows(), 2021)


def test_store_create_truncates_tables_only_on_reset(spark, tmp_path):
    store = Store(spark, str(tmp_path)).create()
    store.table(LASSO_FEATURE).replace_year(
        frame(spark, LASSO_FEATURE.columns, [("A", "B", True, 2022)]), 2022
    )
    store.audit.record("some job", 2022, None, lambda run_id: 1)
    assert (
        store.create().table(LASSO_FEATURE).read().count()
        == store.audit.runs().count()
        == 1
    )
    assert (
        store.create(reset=True).table(LASSO_FEATURE).read().count()
        == store.audit.runs().count()
        == 0
    )


def test_upsert_rewrites_only_affected_partitions_and_preserves_bucketing(
    spark, tmp_path, plan_of
):
    table = Table(spark, str(tmp_path), SPREADS).create()
    days = [date(2021, month, 5) for month in (1, 2, 3)]
    initial_df = frame(
        spark,
        SPREADS.columns,
        [(day, "A", leg, 1.0) for day in days[:2] for leg in "BCD"],
    )
    table.replace_year(initial_df, 2021, buckets=4)
    files_before = set(table.read().inputFiles())
    assert (
        table.upsert(
            frame(spark, SPREADS.columns, [(day, "A", "C", 5.0) for day in days[1:]]),
            2021,
        )
        == 2
    )
    assert files_before & set(table.read().inputFiles()) == {
        path for path in files_before if "period=202101" in path
    }
    with table.read_buckets(2021) as bucketed_df:
        totals_df = bucketed_df.groupBy("stock1", "stock2").sum("close1")
        assert "Exchange" not in plan_of(totals_df)
        assert collect_sorted_rows(totals_df) == [
            ("A", "B", 2.0),
            ("A", "C", 11.0),
            ("A", "D", 2.0),
        ]
    assert spark.sql("SHOW TABLES LIKE 'relval_*'").isEmpty()


def test_removing_superseded_paths_preserves_current_data(spark, tmp_path, table, rows):
    table.replace_year(rows((2021, "new", 3.0)), 2021)
    table.upsert(
        rows((2021, "new", -1.0), (2022, "new", 4.0)), delete_if=F.col("value") < 0
    )
    superseded_paths = {
        path.removeprefix("file:") for path in Store(spark, str(tmp_path)).superseded()
    }

    def ignore_superseded(directory: str, names: list[str]) -> list[str]:
        return [
            name for name in names if str(Path(directory, name)) in superseded_paths
        ]

    copy_path = shutil.copytree(
        tmp_path / "a table", tmp_path / "copy", ignore=ignore_superseded
    )
    assert len(list(copy_path.glob("rows/*/period=20*"))) == 2
    assert collect_sorted_rows(Table(spark, str(copy_path), VALUES_TABLE).read()) == [
        (2020, "old", 1.0),
        (2022, "new", 4.0),
    ]


def test_concurrent_writes_to_different_years_all_commit(table, rows):
    with ThreadPoolExecutor(6) as pool:
        list(
            pool.map(
                lambda year: table.replace_year(rows((year, "new", 1.0)), year),
                range(2022, 2028),
            )
        )
    assert collect_sorted_rows(table.read(), "year") == [
        (year,) for year in range(2020, 2028)
    ]


def test_insert_missing_scans_only_matching_year_partitions(spark, rows, tmp_path):
    journal = Journal(
        spark,
        str(tmp_path),
        TableSpec("lines", VALUES_SCHEMA, VALUES_TABLE.key, "year", newest_by="value"),
    ).create()
    assert journal.insert_missing(rows((2020, "old", 1.0), (2021, "old", 2.0))) == 2
    # Corrupt a file in another year's partition so that scanning it would fail.
    next(tmp_path.glob("rows/period=2020/*.parquet")).write_bytes(b"made-up damage")
    assert journal.insert_missing(rows((2021, "old", 9.0), (2021, "new", 3.0))) == 1


def test_failed_write_is_listed_for_cleanup_after_retention_period(
    spark, tmp_path, table, rows
):
    with pytest.raises(PySparkException):
        table.replace_year(rows((2021, None, 1.0)).repartition(2), 2021)
    store = Store(spark, str(tmp_path))
    assert store.superseded() == []
    [orphaned_path] = store.superseded(abandoned_after=timedelta(0))
    assert "version=00000002_" in orphaned_path


def test_published_tables_can_be_queried_from_another_session(spark, tmp_path):
    store = Store(spark, str(tmp_path)).create()
    table = store.table(LASSO_FEATURE)
    for pair, year in (("AB", 2021), ("CD", 2022), ("EF", 2022)):
        table.upsert(frame(spark, LASSO_FEATURE.columns, [(*pair, True, year)]))
    store.publish("shared")
    other_session = spark.newSession()
    assert collect_sorted_rows(
        other_session.table("shared.lasso_feature")
    ) == collect_sorted_rows(table.read())
    assert other_session.table("shared.spreads").isEmpty()


def test_spreads_upsert_avoids_staging_and_extra_shuffle(
    spark, tmp_path, monkeypatch, plan_of
):
    table = Table(spark, str(tmp_path), SPREADS).create()
    day = date(2021, 1, 5)
    plans = []
    counting_writer = table_module.counting_writer

    def capture_write_plan(rows):
        # Spark eliminates a redundant repartition only when it has a parent operator, such as the write.
        plans.append(plan_of(rows.limit(1)))
        return counting_writer(rows)

    monkeypatch.setattr(table_module, "counting_writer", capture_write_plan)
    for legs, close in (("BCD", 1.0), ("DE", 2.0)):
        updates_df = frame(
            spark, SPREADS.columns, [(day, "A", leg, close) for leg in legs]
        )
        assert table.upsert(
            updates_df.repartition(4, *SPREADS.bucketed_by).distinct(), 2021, buckets=4
        ) == len(legs)
    assert [plan.count("Exchange") for plan in plans] == [1, 1, 0]
    assert plans[-1].count("Bucketed: true") == 2
    assert table.upsert(frame(spark, SPREADS.columns, []), 2021) == 0
    assert collect_sorted_rows(table.read(), "stock2", "close1") == [
        ("B", 1.0),
        ("C", 1.0),
        ("D", 2.0),
        ("E", 2.0),
    ]


def test_upsert_failure_before_copying_existing_rows_leaves_table_unchanged(
    table, rows, monkeypatch
):
    def simulate_outage(*args):
        raise OSError("Made-up outage")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "_in_buckets", simulate_outage)
        table.upsert(rows((2021, "new", 3.0)), 2021)
    assert collect_sorted_rows(table.read([2021])) == [(2021, "old", 2.0)]
    table.upsert(rows((2021, "new", 3.0)), 2021)
    assert collect_sorted_rows(table.read([2021])) == [
        (2021, "new", 3.0),
        (2021, "old", 2.0),
    ]


def test_amend_year_preserves_other_pairs_without_rewriting_files(
    spark, tmp_path, plan_of
):
    table = Table(spark, str(tmp_path / "spreads"), SPREADS).create()

    def make_spreads(close: float, *pairs: str):
        return frame(
            spark,
            SPREADS.columns,
            [
                (date(2021, month, 5), *pair, close)
                for pair in pairs
                for month in (1, 2)
            ],
        )

    query = table.statement()
    table.replace_year(make_spreads(1.0, "AB", "AC", "BC"), 2021, buckets=2)
    files_before = set(table.read().inputFiles())
    assert table.amend_year(make_spreads(2.0, "AD", "AE"), 2021, ["B"]) == 4
    assert table.amend_year(make_spreads(3.0, "AB"), 2021, ["E"]) == 2
    assert files_before < set(table.read().inputFiles())
    assert all("00000002_" in path for path in Store(spark, str(tmp_path)).superseded())
    assert not table.can_amend(
        2021, [f"T{i}" for i in range(table_module.MAX_EXCLUDED_KEYS)]
    )
    table.upsert(make_spreads(4.0, "AC").filter("month(date) = 2"), 2021)
    january_rows = [("A", "B", 3.0), ("A", "C", 1.0), ("A", "D", 2.0)]
    columns = ("stock1", "stock2", "close1")
    expected = sorted(
        [*january_rows, january_rows[0], ("A", "C", 4.0), january_rows[2]]
    )
    assert (
        collect_sorted_rows(table.read(), *columns)
        == collect_sorted_rows(spark.sql(query), *columns)
        == expected
    )
    assert (
        collect_sorted_rows(table.read_each_period(2021)[202101], *columns)
        == january_rows
    )
    with table.read_buckets(2021) as bucketed_df:
        assert collect_sorted_rows(bucketed_df, *columns) == expected
        assert "Exchange" not in plan_of(
            bucketed_df.groupBy("stock1", "stock2").count()
        )
