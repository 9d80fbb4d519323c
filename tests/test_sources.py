import math
from datetime import date

import pytest

from relval.operators.prices import get_current_prices
from relval.sources.market import Market
from relval.sources.schemas import SOURCE_SCHEMAS, MissingColumnError
from tests.builders import frame
from tests.odd_market import make_timestamp, odd_tables, write_tables
from tests.support import collect_sorted_rows

DAY = date(2021, 3, 1)


def test_error_names_missing_column(spark, tmp_path):
    source_dir = write_tables(
        {"daily_prices": odd_tables()["daily_prices"].drop_columns("volume")}, tmp_path
    )
    with pytest.raises(
        MissingColumnError, match="daily_prices lacks the column.*volume"
    ):
        Market.from_folder(spark, source_dir).prices()


def test_catalog_tables_are_cast_to_declared_schema(spark):
    sectors = spark.sql(
        "SELECT 7 AS ticker, 'Money' AS sector, NULL AS industry, 1 AS extra"
    )
    sectors.createOrReplaceGlobalTempView("sectors")
    assert collect_sorted_rows(Market.from_catalog(spark, "global_temp").sectors()) == [
        ("7", "Money", None)
    ]


def test_current_prices_keep_latest_version_including_nulls(spark):
    original = ("A", DAY, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, make_timestamp(DAY, 1))
    latest = (
        "A",
        DAY,
        None,
        math.nan,
        -math.inf,
        0.0,
        -1.0,
        0.0,
        make_timestamp(DAY, 2),
    )
    bars = get_current_prices(
        frame(spark, SOURCE_SCHEMAS["daily_prices"], [latest, original, latest])
    ).drop("received_at")
    assert collect_sorted_rows(bars) == [("A", DAY, None, None, None, None, -1.0, 0.0)]
