from threading import Barrier

import pytest

from relval.plans.graph import DependenceGraph
from relval.plans.loader import Loader
from relval.plans.profiles import Profile, ProfileStores
from tests.builders import THREE_STOCK_CLOSES, make_market


def test_profile_pipelines_run_concurrently_and_propagate_errors(
    spark, tmp_path, monkeypatch
):
    barrier = Barrier(4, timeout=60)

    def fail_save(graph, store) -> None:
        barrier.wait()
        raise OSError("Made-up outage")

    monkeypatch.setattr(Loader, "backfill", lambda loader, years: barrier.wait())
    monkeypatch.setattr(DependenceGraph, "save", fail_save)
    stores = ProfileStores(spark, str(tmp_path))
    profiles = [Profile("one"), Profile("two")]
    with pytest.raises(OSError, match="Made-up outage"):
        stores.load(make_market(spark, THREE_STOCK_CLOSES), profiles, [2021], [2022])
