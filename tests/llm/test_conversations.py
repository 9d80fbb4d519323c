"""Tests for conversation repair. All chat turns are synthetic."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from relval.llm import conversations, turn_faults
from relval.llm.conversations import (
    DEFAULT_COSTS,
    Costs,
    repair_conversations,
    repair_report,
)
from relval.llm.survivors import SurvivorPaths
from tests.builders import frame
from tests.llm import brute_force
from tests.llm.corpus import with_colliding_columns
from tests.support import assert_same_rows, collect_sorted_rows, run_concurrently


def make_turns(spark, rows):
    return frame(
        spark, "conv_id bigint, turn bigint, role string, text string", rows
    ).repartition(3)


def generate_random_turns(
    n_conversations: int, max_turns: int, seed: int
) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for conv_id in range(n_conversations):
        roles = rng.choice(
            [
                ["user"],
                ["user", "assistant"],
                ["system", "user", "assistant", "tool", None],
            ]
        )
        for turn in range(rng.randint(1, max_turns)):
            text = rng.choice(
                [f"Fine {turn}."] * 5
                + [f"Cut {turn}", f"So {turn}?\v\n", "Same!", " \t", "", None]
            )
            rows.append(
                (
                    conv_id,
                    rng.choice([turn] * 8 + [None, turn + 3]),
                    rng.choice(roles),
                    text,
                )
            )
    return rows


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Why?"),
        (1, 1, "user", "Why?"),
        (1, 2, "user", "Because"),
        (1, 5, "assistant", " "),
        (1, 6, "user", "Thanks! "),
    ]
    # Deleting the truncated turn and relabelling "Thanks!" as assistant costs 7; keeping both unchanged would cost 9.
    assert collect_sorted_rows(
        repair_conversations(make_turns(spark, rows)).drop("conv_id")
    ) == [
        (0, "K", 0, "system", "Be brief.", 0, "system", None),
        (1, "K", 0, "user", "Why?", 1, "user", None),
        (2, "D", 4, "user", "Why?", 1, "user", "duplicate"),
        (3, "D", 4, "user", "Because", 2, "user", "truncated"),
        (4, "D", 4, "assistant", " ", 5, "assistant", "blank"),
        (5, "R", 3, "assistant", "Thanks! ", 6, "user", None),
    ]
    digest = sha256(b"system:Be brief.\nuser:Why?\nassistant:Thanks! ").hexdigest()
    assert collect_sorted_rows(repair_report(make_turns(spark, rows))) == [
        (1, 2, 1, 1, 1, 2, 15, "KKDDDR", digest)
    ]


@pytest.mark.parametrize(
    "costs", [DEFAULT_COSTS, Costs(1, 1, 1, 1), Costs(9, 7, 1, 2), Costs(2, 1, 6, 5)]
)
def test_short_conversations_match_exhaustive_search(spark, many_partitions, costs):
    rows = generate_random_turns(300, 5, seed=1)
    expected = brute_force.build_conversation_reports(rows, costs, exhaustive=True)
    assert (
        collect_sorted_rows(repair_report(make_turns(spark, rows), costs)) == expected
    )


def test_long_conversations_match_reference_viterbi_across_batches(spark):
    rows = generate_random_turns(60, 400, seed=2)
    assert collect_sorted_rows(
        repair_report(make_turns(spark, rows))
    ) == brute_force.build_conversation_reports(rows)


def test_repair_is_independent_of_section_size(spark, many_partitions):
    rows = generate_random_turns(80, 40, seed=4)
    cases = [
        (DEFAULT_COSTS, 1),
        (DEFAULT_COSTS, 7),
        (Costs(1, 1, 1, 1), 2),
        (Costs(9, 7, 1, 2), 3),
    ]
    reports = run_concurrently(
        lambda case: collect_sorted_rows(repair_report(make_turns(spark, rows), *case)),
        cases,
    )
    assert reports == [
        brute_force.build_conversation_reports(rows, costs) for costs, _ in cases
    ]


def test_edit_and_fault_numbering_continues_across_sections(
    spark, many_partitions, nothing_broadcastable
):
    turns = make_turns(spark, generate_random_turns(20, 60, seed=5))

    def assert_matches_default(operator):
        assert_same_rows(operator(turns, section_rows=9), operator(turns))

    run_concurrently(
        assert_matches_default, [repair_conversations, turn_faults.find_faults]
    )


def test_skewed_conversation_of_duplicates_is_distributed_across_tasks(
    spark, many_partitions
):
    duplicates = spark.range(6000).selectExpr(
        "7 AS conv_id", "0 AS turn", "'user' AS role", "'Again?' AS text"
    )
    edits = (
        repair_conversations(duplicates, section_rows=100)
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert "".join(edits.sort_values("step")["edit"]) == "K" + "D" * 5999 + "I"
    assert edits["task"].value_counts().max() <= max(
        3 * len(edits) / spark.sparkContext.defaultParallelism, 1000
    )


def unresolved_steps(roles: list[str]) -> list[int]:
    survivors = SurvivorPaths(
        conversations._build_trellis(DEFAULT_COSTS), conversations.START_STATE
    )
    counts = []
    for role in roles:
        survivors.advance((role[0], None))
        counts.append(survivors.unresolved_steps)
    return counts


def test_edits_are_emitted_exactly_when_survivor_paths_merge():
    assert (
        max(
            unresolved_steps(
                ["user", "assistant", "user", "assistant", "assistant"] * 2000
            )
        )
        <= 6
    )
    # In a single-role conversation, the first edits depend on the parity of the turn count.
    assert unresolved_steps(["user"] * 500)[-1] >= 499


def test_trellis_step_cache_is_bounded():
    rng = random.Random(3)
    trellis = conversations._build_trellis(DEFAULT_COSTS)
    survivors = SurvivorPaths(trellis, conversations.START_STATE)
    for _ in range(50_000):
        survivors.advance(
            (rng.choice("suat"), rng.choice([None, *conversations.FAULTS]))
        )
    assert len(trellis.steps) < 500


def test_initial_tie_is_resolved_by_last_turn_of_long_conversation(spark):
    turns = spark.range(60_001).selectExpr(
        "id % 2 AS conv_id", "id AS turn", "'user' AS role", "id || '.' AS text"
    )
    assert collect_sorted_rows(repair_report(turns), "conv_id", "audit") == [
        (0, "KI" + "KR" * 15_000),
        (1, "KR" * 15_000),
    ]


@pytest.mark.parametrize("section_rows", [turn_faults.SECTION_ROWS, 1])
def test_handles_edge_case_rows_and_colliding_columns(spark, section_rows):
    rows = [
        (None, None, None, None),
        (None, 1, "assistant", "Stray."),
        (1, None, "user", "é😀\x00" * 400_000 + "?"),
        (1, None, "user", " "),
        (2, 3, "", "No role."),
        (3, 0, "system", "Alone."),
    ]
    turns = with_colliding_columns(
        make_turns(spark, rows),
        "fault",
        "with_text",
        "step",
        "audit",
        "cost",
        "section",
    )
    assert collect_sorted_rows(
        repair_report(turns, section_rows=section_rows)
    ) == brute_force.build_conversation_reports(rows)
    boundary_turns = make_turns(
        spark, [(1, -(2**63), "user", "First."), (1, 2**63 - 1, "assistant", "Last.")]
    )
    assert collect_sorted_rows(
        repair_report(boundary_turns, section_rows=section_rows), "gaps", "audit"
    ) == [(2**63 - 1, "KK")]


def test_empty_table_produces_no_edits(spark):
    assert (
        repair_conversations(make_turns(spark, [])).collect()
        == repair_report(make_turns(spark, [])).collect()
        == []
    )


def test_rejects_zero_edit_cost():
    with pytest.raises(ValueError, match="positive"):
        Costs(insert=0)
