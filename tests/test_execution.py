"""Tests for job execution: physical plans, broadcast joins and the CLI."""

import re
from contextlib import ExitStack
from types import SimpleNamespace

import pytest

from relval import cli, execution
from relval.definitions import build_query
from relval.operators import features, pair_models, selection, signals
from relval.operators.ordering import with_previous
from relval.operators.tiles import PAIRS_PER_TASK, estimate_pair_tasks
from relval.plans.screen import Screen
from relval.sources.store import SPREADS
from tests.builders import generate_factor_returns, frame, make_returns
from tests.support import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def screen(spark, tiny_market_dir) -> Screen:
    return Screen.of(spark, tiny_market_dir, 2021)


def test_daily_pair_rows_are_sorted_once_without_shuffle(screen, plan_of):
    plan = plan_of(features.monthly_features(screen.spreads))
    post_explode_plan = plan[: plan.index("Generate explode")]
    assert "Exchange" not in post_explode_plan
    assert post_explode_plan.count("Sort [") == 1
    assert not re.search("Cartesian|NestedLoop|Python|Pandas|SinglePartition", plan)


def test_series_too_large_to_broadcast_are_not_shuffled_per_pair(
    spark, tiny_market_dir, plan_of, nothing_broadcastable
):
    screen = Screen.of(spark, tiny_market_dir, 2021)
    for df in (
        features.monthly_features(screen.spreads),
        signals.find_divergence_episodes(screen.spreads),
        pair_models.compute_cointegration(screen.log_closes),
    ):
        final_stage_plan, _, upstream_plan = plan_of(df).partition("Exchange")
        assert final_stage_plan.count("ShuffledHashJoin [tile") == 2
        assert "closes" not in "".join(upstream_plan.splitlines()[:2])


@pytest.mark.parametrize(
    "name",
    ["daily_lsr", "zscore_window_sweep", "dynamic_hedge_ratios", "latest_pair_signals"],
)
def test_jobs_match_reference_sql_without_broadcasts(
    spark, tiny_market_dir, name, nothing_broadcastable
):
    assert_same_rows(
        cli.discover_jobs()[name](spark, tiny_market_dir),
        run_sql(tiny_market_dir, build_query(name)),
    )


def test_bucket_count_is_stable_across_similar_universe_sizes(spark):
    task_counts = {
        size: estimate_pair_tasks(
            execution.MaterializedFrame(spark.range(size), size, 0, {})
        )
        for size in range(3000, 3100, 10)
    }
    assert len(set(task_counts.values())) <= 2
    assert all(
        size**2 / 2 <= count * PAIRS_PER_TASK for size, count in task_counts.items()
    )


def test_industry_pairs_use_industry_as_join_key(screen, plan_of):
    assert re.search(r"Join \[[^]]*industry", plan_of(screen.industry_pairs))


def test_spreads_table_sort_order_reuses_window_sort(screen, plan_of):
    assert (
        plan_of(screen.spreads.sortWithinPartitions(*SPREADS.sorted_by)).count("Sort [")
        == 1
    )


def test_pair_ranking_avoids_single_partition(screen, plan_of):
    plan = plan_of(selection.select_best_partners(screen.scores))
    assert "SinglePartition" not in plan
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_with_previous_preserves_balanced_range_partitions(
    spark, plan_of, many_partitions
):
    plan = plan_of(
        with_previous(
            spark.range(1000).selectExpr("id", "id > 9 AS hot"), ["id"], ["hot"], ["id"]
        )
    )
    assert re.search(r"Exchange (\w+)", plan)[1] == "shufflepartitionidpassthrough"


def test_bars_are_filtered_and_pruned_before_deduplication_shuffle(screen, plan_of):
    recent_prices = screen.market.prices().where("date >= DATE '2021-01-01'")
    member_prices = recent_prices.join(screen.members.hinted(), "ticker", "left_semi")
    plan = plan_of(member_prices.select("close"), "formatted")
    assert plan.index("+- Exchange") < plan.index("BroadcastHashJoin LeftSemi")
    assert "GreaterThanOrEqual(date,2021-01-01)" in plan
    assert (
        "ReadSchema: struct<ticker:string,date:date,close:double,received_at:timestamp>"
        in plan
    )


def test_join_side_is_broadcast_only_within_size_limit(spark, plan_of, monkeypatch):
    monkeypatch.setattr(execution, "BROADCAST_LIMIT_BYTES", 5000)
    for length, strategy in ((10, "BroadcastHashJoin"), (1000, "SortMergeJoin")):
        right_df = execution.broadcast_if_small(
            frame(spark, "id bigint, values array<double>", [(1, [0.5] * length)])
        )
        assert strategy in plan_of(spark.range(10**9).join(right_df, "id"))


def test_scratch_dir_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in execution.new_scratch_dir(
        spark, "anything"
    )


def test_temporary_config_persists_until_last_overlapping_job_exits(spark):
    config_key = "spark.sql.files.maxRecordsPerFile"
    with ExitStack() as second_job:
        with execution.unless_set(spark, {config_key: "3"}):
            second_job.enter_context(execution.unless_set(spark, {config_key: "3"}))
        assert spark.conf.get(config_key) == "3"
    assert spark.conf.get(config_key, None) is None


def test_cluster_without_shared_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        execution.get_shared_dir(cluster_session)


def test_cli_writes_job_output(spark, tiny_market_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(["start_of_year", tiny_market_dir, "--output", str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).columns == [
        "year",
        "start_of_year",
    ]


def test_saved_matrix_respects_cli_options_and_preserves_ticker_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    wide_returns = generate_factor_returns(3, 10, groups=1)
    make_returns(spark, wide_returns[wide_returns.columns[::-1]]).write.parquet(
        str(tmp_path / "stock_returns.parquet")
    )
    options = [
        "--year",
        "2030",
        "--lookback-years",
        "9",
        "--min-history",
        "10",
        "--output",
        str(tmp_path / "matrix"),
    ]
    cli.main(["returns_matrix", str(tmp_path), *options])
    saved_df = spark.newSession().read.parquet(str(tmp_path / "matrix"))
    tickers = saved_df.schema["ticker_returns"].metadata["tickers"]
    assert (
        dict(zip(tickers, saved_df.orderBy("date").first().ticker_returns))
        == wide_returns.iloc[0].to_dict()
    )
