import math

import pytest

from relval import cli
from relval.plans.loader import Loader
from relval.plans.profiles import Profile, ProfileStores, load_with_settings
from relval.plans.settings import GraphSettings, ScreenSettings, SettingsError
from relval.sources.market import Market
from relval.sources.store import OUTPUT_TABLES
from tests.support import collect_sorted_rows


def test_omitted_settings_use_defaults():
    profile = Profile.of("short", {"window": 5, "penalty": 0.1})
    assert profile == Profile(
        "short", ScreenSettings(1000, 5, 300_000, 5, 100), GraphSettings(3, 500, 0.1)
    )


@pytest.mark.parametrize(
    "settings",
    [
        {"windows": 5},
        {"window": 1},
        {"window": 2.5},
        {"buckets": 0},
        {"buckets": True},
        {"min_price": -1},
        {"min_volume": math.inf},
        {"min_marketcap": math.nan},
        {"lookback_years": -1},
        {"min_history": "500"},
        {"penalty": 0},
    ],
    ids=str,
)
def test_error_names_unknown_or_invalid_setting(settings):
    with pytest.raises(SettingsError, match=next(iter(settings))):
        Profile.of("faulty", settings)


@pytest.mark.parametrize(
    ("profiles", "year"),
    [
        ("[a]\n[b]\nwindow = 1", 2021),
        ('[a]\n["../b"]', 2021),
        ("window = 5", 2021),
        ("", 2021),
        ("[a]", 21),
    ],
)
def test_nothing_is_written_when_validation_fails(
    spark, tiny_market_dir, tmp_path, profiles, year
):
    (tmp_path / "profiles.toml").write_text(profiles)
    with pytest.raises(SettingsError):
        load_with_settings(
            spark,
            tiny_market_dir,
            str(tmp_path / "stores"),
            str(tmp_path / "profiles.toml"),
            year,
        )
    assert not (tmp_path / "stores").exists()


def test_cli_rejects_invalid_setting_before_starting_spark(capsys, monkeypatch):
    monkeypatch.delattr(cli, "build_session")
    with pytest.raises(SystemExit):
        cli.main(["stock_signals", "sources", "--window", "1"])
    assert "window must be a whole number from 2" in capsys.readouterr().err


def test_profile_stores_persist_settings_and_are_isolated(
    spark, tiny_market_dir, tmp_path
):
    market = Market.from_folder(spark, tiny_market_dir)
    stores = ProfileStores(spark, str(tmp_path))
    first_profile = Profile.of("first", {"buckets": 2, "min_price": 6})
    stores.load(market, [first_profile], [2021], [2022])
    store = stores.store("first")
    assert all(store.table(table).years() for table in OUTPUT_TABLES)
    assert (
        len(
            collect_sorted_rows(
                store.audit.runs().filter("records_processed IS NOT NULL")
            )
        )
        == 8
    )
    assert Loader(market, store).unfinished_years() == []

    original_mtimes = {
        path: path.stat().st_mtime_ns for path in (tmp_path / "first").rglob("*")
    }
    stores.load(market, [Profile.of("second", {"min_history": 9999})], [], [2022])
    with pytest.raises(SettingsError, match="other settings"):
        stores.load(market, [Profile("first")], [2020], [])
    assert original_mtimes == {
        path: path.stat().st_mtime_ns for path in (tmp_path / "first").rglob("*")
    }
    assert [stores.stored_profile(name) for name in ("first", "third")] == [
        first_profile,
        None,
    ]

    stores.load(market, [Profile("first")], [], [], replace=True)
    assert stores.stored_profile("first") == Profile("first")
    assert not any(store.table(table).years() for table in OUTPUT_TABLES)
