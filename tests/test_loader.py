import logging
from datetime import date

import pytest

from relval.operators import features
from relval.plans.loader import Loader, FeatureStages
from relval.sources import table as table_module
from relval.sources.store import FEATURE_TABLES, LSR_FEATURE, SPREADS, Store
from relval.sources.table import Table
from tests.builders import THREE_STOCK_CLOSES, make_market
from tests.odd_market import make_timestamp
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture
def loader(spark, tmp_path) -> Loader:
    return Loader(
        make_market(spark, THREE_STOCK_CLOSES), Store(spark, str(tmp_path)).create()
    )


def test_load_uses_stored_previous_year_end_and_reload_preserves_it(spark, loader):
    for year in (2020, 2021):
        loader.load_stages(FEATURE_TABLES[:4], year)
    january_row = collect_sorted_rows(loader.stored(LSR_FEATURE, 2021))[0]
    assert january_row == (
        date(2021, 1, 1),
        "AAA",
        "BBB",
        pytest.approx(1.705338 + 0.490129),
    )

    previous_year_rows = collect_sorted_rows(loader.store.table(SPREADS).read([2020]))
    assert Loader(make_market(spark, {}), loader.store).load_year(2021).records == 0
    assert collect_sorted_rows(loader.store.table(SPREADS).read()) == previous_year_rows


def test_merge_spreads_is_idempotent_and_matches_full_load(spark, tmp_path, caplog):
    closes = THREE_STOCK_CLOSES | {
        "DDD": {date(2021, 1, 4): -1.0, date(2021, 2, 1): 5.0}
    }
    loader = Loader(make_market(spark, closes), Store(spark, str(tmp_path)).create())
    watermark = make_timestamp(date(2021, 1, 6))
    with caplog.at_level(logging.WARNING):
        loader.load_stages(FEATURE_TABLES[:3], 2021)
    assert "1 bars of the tickers paired for 2021 have no usable close" in caplog.text
    full_load_df = loader.stored(SPREADS, 2021)
    Loader(loader.market.received_before(watermark), loader.store).load_stages(
        [SPREADS], 2021
    )
    for _ in range(2):
        assert loader.merge_spreads(2021, watermark).records == 12
        assert_same_rows(loader.stored(SPREADS, 2021), full_load_df)


@pytest.mark.parametrize("broadcasts", [True, False])
def test_single_stage_matches_full_load_without_shuffling_spreads(
    request, loader, monkeypatch, plan_of, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("nothing_broadcastable")
    loader.load_stages(FEATURE_TABLES[:3], 2020)
    plans = []
    original_monthly_features = features.monthly_features

    def spy_monthly_features(*args):
        plans.append(plan_of(original_monthly_features(*args)))
        return original_monthly_features(*args)

    monkeypatch.setattr(features, "monthly_features", spy_monthly_features)
    loader.load_stages(FEATURE_TABLES[:4], 2021)
    full_load_df = loader.stored(LSR_FEATURE, 2021)
    loader.load_stages([LSR_FEATURE], 2021)
    assert_same_rows(loader.stored(LSR_FEATURE, 2021), full_load_df)
    if broadcasts:
        assert [
            "Bucketed: true" in plan and "Exchange" not in plan for plan in plans
        ] == [True, True]
    else:
        assert "Generate explode" in plans[0].partition("Exchange")[0]


def test_partitioned_bucketed_spreads_write_needs_no_extra_shuffle_or_sort(
    loader, monkeypatch, plan_of
):
    written_dfs = []
    original_counting_writer = table_module.counting_writer
    monkeypatch.setattr(
        table_module,
        "counting_writer",
        lambda df: written_dfs.append(df) or original_counting_writer(df),
    )
    loader.load_stages(FEATURE_TABLES[:3], 2021)
    post_explode_plan, explode_node, _ = plan_of(written_dfs[-1]).partition(
        "Generate explode"
    )
    assert (
        explode_node
        and "Exchange" not in post_explode_plan
        and post_explode_plan.count("Sort [") == 0
    )


def test_stored_spreads_and_scratch_features_are_compressed(loader):
    loader.load_stages(FEATURE_TABLES[:3], 2021)
    assert {
        path.split(".")[-2] for path in loader.stored(SPREADS, 2021).inputFiles()
    } == {"zstd"}
    assert {
        path.split(".")[-1] for path in FeatureStages(loader, 2021).monthly.inputFiles()
    } == {"parquet"}
