import math

import pyarrow.parquet as pq
import pytest

from relval.plans.loader import Loader
from relval.plans.settings import ScreenSettings
from relval.sources import table as table_module
from relval.sources.store import FEATURE_TABLES, SPREADS, Store
from tests.builders import make_daily_series, make_market


@pytest.mark.parametrize(
    ("broadcasts", "window"), [(True, 20), (False, 20), (True, 30)]
)
def test_sorting_only_pairs_produces_sorted_spread_files(
    request, spark, tmp_path, monkeypatch, plan_of, broadcasts, window
):
    if not broadcasts:
        request.getfixturevalue("nothing_broadcastable")
    closes = {
        f"T{7 * i % 12}": make_daily_series(2 + math.sin(day + i) for day in range(35))
        for i in range(12)
    }
    loader = Loader(
        make_market(spark, closes),
        Store(spark, str(tmp_path)).create(),
        ScreenSettings(window=window),
    )
    written_dfs = []
    counting_writer = table_module.counting_writer
    monkeypatch.setattr(
        table_module,
        "counting_writer",
        lambda df: written_dfs.append(df) or counting_writer(df),
    )
    assert loader.load_stages(FEATURE_TABLES[:3], 2021)[-1].records == 66 * 35
    if window == 20:
        plan_above_explode, _, plan_below_explode = plan_of(written_dfs[-1]).partition(
            "Generate explode"
        )
        assert (
            "Sort [" not in plan_above_explode and "Sort [stock1" in plan_below_explode
        )
    for path in tmp_path.glob("spreads/rows/*/period=2021*/*.parquet"):
        keys = list(
            zip(
                *pq.ParquetFile(path).read(list(SPREADS.sorted_by)).to_pydict().values()
            )
        )
        assert keys == sorted(keys)
