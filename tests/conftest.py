import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from relval import execution
from relval.operators import latest
from relval.session import build_session
from tests.odd_market import odd_tables, write_tables

pytest.register_assert_rewrite("tests.brute_force", "tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # On small test data, JIT-optimizing each query's generated code takes longer than running it.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the session time zone, so test with an unusual UTC offset.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def tiny_market_dir() -> str:
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def market_dir() -> str:
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_market_dir(tmp_path_factory) -> str:
    return write_tables(odd_tables(), tmp_path_factory.mktemp("odd_market"))


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def many_partitions(spark) -> Iterator[None]:
    """Disable AQE partition coalescing so small shuffles span multiple partitions, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def nothing_broadcastable(spark, monkeypatch) -> Iterator[None]:
    """Disable broadcast joins so every join runs as if its smaller side were too large to broadcast."""
    monkeypatch.setattr(execution, "BROADCAST_LIMIT_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def small_tasks(monkeypatch) -> int:
    """Lower and return the rows-per-task target so a few hundred bars exercise the large-table code path."""
    monkeypatch.setattr(latest, "ROWS_PER_TASK", 20)
    monkeypatch.setattr(latest, "SAMPLED_PER_TASK", 20)
    return latest.ROWS_PER_TASK
