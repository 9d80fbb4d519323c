"""Minimum-cost repair of chat transcripts into an optional system turn followed by user/assistant pairs.

A repaired conversation's role initials match ``(s?(ua)+)?``. Each row is kept (K), reassigned the expected
role (R) or deleted (D), and empty turns may be inserted (I) anywhere. The sequence of edit codes is the
*audit* string; ties on cost are broken by the lexicographically smallest audit.

Each task makes two passes over a conversation, one without text to choose the edits and one with text to
apply them, so it only holds one byte per edit plus the unresolved choices. Long conversations are first split
into sections. Each section is reduced to a few candidate paths, a second decoding pass selects among them,
and the sections are then repaired in parallel, each between its selected entry and exit states.
"""

import hashlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import astuple, dataclass
from functools import partial
from itertools import chain, groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relval.execution import broadcast_if_small, estimate_task_count
from relval.llm.frames import SLICE_SIZE
from relval.llm.sorted_groups import map_groups
from relval.llm.survivors import Transition, SurvivorPaths, Trellis, SectionPath
from relval.llm.turn_faults import (
    FAULTS,
    SECTION_ROWS,
    find_faults_by_length,
    with_conversation_key,
)

# Allowed pairs of consecutive roles, by initial.
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

# A state is the initial of the last repaired role. Each maps to the next role and the edits needed to finish.
START_STATE = ""
EXPECTED_NEXT_ROLE = {START_STATE: "user", "s": "user", "u": "assistant", "a": "user"}
CLOSING_EDITS = {START_STATE: "", "s": "II", "u": "I", "a": ""}
# The decoder reads each row as (role initial, fault), and this sentinel after a conversation's last row.
# After the last row of a non-final section, it reads the required exit state instead.
END_STATE = None

EDIT_SCHEMA = "edit string, cost bigint, role string, text string, turn bigint, original_role string, fault string"
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
REPORT_SCHEMA = (
    ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    + ", audit string, repaired_sha256 string"
)
PARTIAL_REPORT_SCHEMA = "step bigint, counts array<bigint>, audit string, lines binary"
SECTION_PATHS_SCHEMA = (
    "place bigint, last_turn bigint, last_role string, is_last boolean,"
    " ways array<struct<entry string, exit string, cost bigint, length bigint>>"
)
SECTION_CONTEXT_SCHEMA = "entry string, exit string, first_step bigint, previous_turn bigint, previous_role string"
ROWS_PER_TASK = 500_000
MAX_BIGINT = 2**63 - 1


@dataclass(frozen=True)
class Costs:
    """The cost of each edit, and the extra cost of retaining a ``truncated`` row. Keeping any other row is free."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError(f"Costs must be positive, unlike {self}")

    @property
    def slack(self) -> int:
        """Maximum cost advantage of one state over another: inserting two turns and deleting a system turn."""
        return 2 * self.insert + self.delete


DEFAULT_COSTS = Costs()


class _SectionContext(NamedTuple):
    """A section's entry and exit states and its preceding context. The defaults describe a whole conversation."""

    entry: str = START_STATE
    exit: str | None = END_STATE
    first_step: int = 0
    previous_turn: int | None = None
    previous_role: str | None = None


class _PartialReport(NamedTuple):
    """Partial aggregate of consecutive edits starting at ``step``. Each of the repaired ``lines`` has a leading newline."""

    step: int
    counts: list[int]
    audit: str
    lines: bytes


class Edit(NamedTuple):
    edit: str
    cost: int
    role: str
    text: str
    turn: int | None = None
    original_role: str | None = None
    fault: str | None = None


def _row_cost(costs: Costs, edit_code: str, fault: str | None) -> int:
    if edit_code == "D":
        return costs.delete
    return (costs.rerole if edit_code == "R" else 0) + (costs.truncated if fault else 0)


def _moves(
    costs: Costs, symbol: tuple[str, str | None] | str | None, state: str
) -> Iterator[Transition]:
    """Yield the transitions for a row, with at most one turn inserted first. More insertions can always be deferred."""
    if symbol is END_STATE:
        yield Transition(
            CLOSING_EDITS[state], len(CLOSING_EDITS[state]) * costs.insert, START_STATE
        )
        return
    if isinstance(symbol, str):
        if state == symbol:
            yield Transition("", 0, state)
        return
    role_initial, fault = symbol
    for prefix, prefix_cost, current_state in (
        ("", 0, state),
        ("I", costs.insert, EXPECTED_NEXT_ROLE[state][0]),
    ):
        next_states = {"D": current_state}
        if fault in (None, "truncated"):
            next_states["R"] = EXPECTED_NEXT_ROLE[current_state][0]
            if role_initial == EXPECTED_NEXT_ROLE[current_state][0] or (
                role_initial == "s" and current_state == START_STATE
            ):
                next_states["K"] = role_initial
        for edit_code, next_state in next_states.items():
            yield Transition(
                prefix + edit_code,
                prefix_cost + _row_cost(costs, edit_code, fault),
                next_state,
            )


def _build_trellis(costs: Costs) -> Trellis:
    return Trellis(partial(_moves, costs), costs.slack)


def _decode_edit_codes(
    rows: Iterable[tuple], trellis: Trellis, setting: _SectionContext
) -> Iterator[str]:
    """Yield the minimum-cost edit codes, each as soon as no later row can change it."""
    survivors = SurvivorPaths(trellis, setting.entry)
    for row in rows:
        yield from "".join(survivors.advance((row.role[:1], row.fault)))
    yield from "".join(survivors.advance(setting.exit))


def _generate_edits(
    rows: Iterable[tuple], costs: Costs, trellis: Trellis, setting: _SectionContext
) -> Iterator[Edit]:
    """Yield the edits for a conversation or section. Its rows must arrive twice: without text, then with text."""
    passes = groupby(rows, attrgetter("with_text"))
    audit = bytes(map(ord, _decode_edit_codes(next(passes)[1], trellis, setting)))
    text_rows, state = next(passes)[1], setting.entry
    for edit_code in map(chr, audit):
        if edit_code == "I":
            edit = Edit(edit_code, costs.insert, EXPECTED_NEXT_ROLE[state], "")
        else:
            row = next(text_rows)
            role = EXPECTED_NEXT_ROLE[state] if edit_code == "R" else row.role
            edit = Edit(
                edit_code,
                _row_cost(costs, edit_code, row.fault),
                role,
                row.text,
                row.turn,
                row.role,
                row.fault,
            )
        state = state if edit_code == "D" else edit.role[0]
        yield edit


def _number_edits(edits: Iterator[Edit], setting: _SectionContext) -> Iterator[tuple]:
    return ((step, *edit) for step, edit in enumerate(edits, setting.first_step))


def _build_partial_reports(
    edits: Iterator[Edit], setting: _SectionContext
) -> Iterator[_PartialReport]:
    """Aggregate the edits into partial reports whose ``lines`` are bounded in size."""
    step = setting.first_step
    last_turn = setting.previous_turn
    last_role = setting.previous_role
    for first_edit in edits:
        fault_counts = dict.fromkeys((*FAULTS, None), 0)
        audit = []
        lines = bytearray()
        gap_count = illegal_count = total_cost = 0
        for edit_code, cost, role, text, turn, original_role, fault in chain(
            [first_edit], edits
        ):
            audit.append(edit_code)
            total_cost += cost
            if edit_code != "D":
                lines += f"\n{role}:{text}".encode()
            if edit_code != "I":
                fault_counts[fault] += 1
                if last_role is not None:
                    illegal_count += (
                        last_role[:1] + original_role[:1] not in VALID_ROLE_TRANSITIONS
                    )
                if last_turn is not None and turn > last_turn:
                    gap_count += turn - last_turn - 1
                last_turn, last_role = turn, original_role
            if len(lines) >= SLICE_SIZE:
                break
        counts = [
            min(gap_count, MAX_BIGINT),
            *map(fault_counts.get, FAULTS),
            illegal_count,
            total_cost,
        ]
        yield _PartialReport(step, counts, "".join(audit), bytes(lines))
        step += len(audit)


def _merge_partial_reports(parts: Iterable[_PartialReport]) -> Iterator[tuple]:
    totals, audits, digest, has_lines = (
        [0] * len(COUNT_COLUMNS),
        [],
        hashlib.sha256(),
        False,
    )
    for part in parts:
        totals = [
            min(total + count, MAX_BIGINT) for total, count in zip(totals, part.counts)
        ]
        audits.append(part.audit)
        digest.update(part.lines if has_lines else part.lines[1:])
        has_lines |= bool(part.lines)
    yield *totals, "".join(audits), digest.hexdigest()


def _compute_section_paths(trellis: Trellis, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield a section's start position, its last row's metadata, and its candidate paths from every entry state."""
    section = list(rows)
    last_row = section[-1]
    symbols = [(row.initial, row.fault) for row in section] + (
        [END_STATE] if last_row.is_last else []
    )
    paths = [
        path
        for entry_state in EXPECTED_NEXT_ROLE
        for path in trellis.ways(entry_state, symbols)
    ]
    yield section[0].place, last_row.turn, last_row.initial, last_row.is_last, paths


def _resolve_section_contexts(
    trellis: Trellis, crossings: Iterator[tuple]
) -> Iterator[tuple[int, _SectionContext]]:
    """Yield the start position and context of each section of a conversation, once no later section can change it."""
    survivors = SurvivorPaths(trellis.over_sections(), START_STATE)
    pending_sections = deque()
    step = 0
    previous_turn_and_role = ()
    for row in crossings:
        pending_sections.append(
            row._replace(ways=tuple(SectionPath(**path) for path in row.ways))
        )
        for path_index in survivors.advance(pending_sections[-1].ways):
            section = pending_sections.popleft()
            path = section.ways[path_index]
            yield section.place, _SectionContext(
                path.entry,
                END_STATE if section.is_last else path.exit,
                step,
                *previous_turn_and_role,
            )
            step = step + path.length
            previous_turn_and_role = (section.last_turn, section.last_role)


# Converts the edits of a conversation or section into output rows.
_Summarizer = Callable[[Iterator[Edit], _SectionContext], Iterable[tuple]]


def _map_groups_two_pass(
    rows: DataFrame, keys: list[str], func: Callable, schema: str
) -> DataFrame:
    two_pass_rows = rows.withColumn("with_text", F.explode(F.lit([False, True])))
    two_pass_rows = two_pass_rows.withColumn(
        "text", F.when(F.col("with_text"), F.col("text"))
    )
    return map_groups(two_pass_rows, keys, ["with_text", "place"], func, schema)


def _repair_short_conversations(
    rows: DataFrame, costs: Costs, summarize: _Summarizer, schema: str
) -> DataFrame:
    """Repair each short conversation, returning ``conv_id`` and the ``schema`` columns from ``summarize``."""
    trellis = _build_trellis(costs)
    context = _SectionContext()
    return _map_groups_two_pass(
        rows,
        ["conv_id"],
        lambda group: summarize(
            _generate_edits(group, costs, trellis, context), context
        ),
        schema,
    )


def _repair_long_conversations(
    rows: DataFrame,
    costs: Costs,
    section_rows: int,
    summarize: _Summarizer,
    schema: str,
) -> DataFrame:
    """Repair long conversations by section, returning ``conv_id`` and the ``schema`` columns from ``summarize``."""
    trellis = _build_trellis(costs)
    section_keys = ["conv_id", "section"]
    n_partitions = estimate_task_count(rows.sparkSession, rows.count(), ROWS_PER_TASK)
    rows = rows.withColumn("section", F.expr(f"(place - 1) div {section_rows}"))
    symbols = rows.selectExpr(
        *section_keys, "place", "turn", "left(role, 1) AS initial", "fault", "is_last"
    )
    symbols = symbols.repartition(n_partitions, *section_keys)
    section_paths = map_groups(
        symbols,
        section_keys,
        ["place"],
        partial(_compute_section_paths, trellis),
        SECTION_PATHS_SCHEMA,
    )
    context_schema = f"place bigint, setting struct<{SECTION_CONTEXT_SCHEMA}>"
    contexts = map_groups(
        section_paths.repartition("conv_id"),
        ["conv_id"],
        ["place"],
        partial(_resolve_section_contexts, trellis),
        context_schema,
    )

    def repair_section(group: Iterator[tuple]) -> Iterable[tuple]:
        first_row = next(group)
        context = _SectionContext(**first_row.setting)
        return summarize(
            _generate_edits(chain([first_row], group), costs, trellis, context), context
        )

    rows_with_context = with_conversation_key(rows).join(
        broadcast_if_small(with_conversation_key(contexts).drop("conv_id")),
        ["conversation", "place"],
        "left",
    )
    rows_with_context = rows_with_context.drop("conversation", "is_last").repartition(
        n_partitions, *section_keys
    )
    return _map_groups_two_pass(
        rows_with_context, section_keys, repair_section, schema
    ).drop("section")


def repair_conversations(
    turns: DataFrame, costs: Costs = DEFAULT_COSTS, section_rows: int = SECTION_ROWS
) -> DataFrame:
    """Return one row per edit, with a zero-based ``step``. Rows whose ``edit`` is not 'D' form the repaired conversation.

    ``role`` and ``text`` hold the repaired values. ``turn``, ``original_role`` and ``fault`` are null for
    insertions and otherwise as in ``find_faults``, which also documents null ordering and tie-breaking.
    Repeated rows count as duplicates, rows with a null ``conv_id`` form one conversation, and texts may have
    any length. Other columns are ignored regardless of name, and empty input gives empty output. Conversations
    with more than ``section_rows`` rows are split across tasks, which does not affect the result.
    """
    short_conversations, long_conversations = find_faults_by_length(turns, section_rows)
    schema = f"step bigint, {EDIT_SCHEMA}"
    edits = _repair_short_conversations(
        short_conversations, costs, _number_edits, schema
    )
    return (
        edits
        if long_conversations is None
        else edits.union(
            _repair_long_conversations(
                long_conversations, costs, section_rows, _number_edits, schema
            )
        )
    )


def repair_report(
    turns: DataFrame, costs: Costs = DEFAULT_COSTS, section_rows: int = SECTION_ROWS
) -> DataFrame:
    """Aggregate the edits of ``repair_conversations`` per conversation, with the same edge case handling.

    The report counts missing turn numbers between the first and last turn (``gaps``, capped at the maximum
    bigint), rows with each fault, and ``illegal`` role transitions. ``repaired_sha256`` is the hash of the
    repaired rows, formatted as "role:text" and joined by newlines. SHA-256 can't be parallelised, so the
    repaired bytes of a long conversation are streamed through a single task solely to compute it.
    """
    short_conversations, long_conversations = find_faults_by_length(turns, section_rows)
    reports = _repair_short_conversations(
        short_conversations,
        costs,
        lambda edits, context: _merge_partial_reports(
            _build_partial_reports(edits, context)
        ),
        REPORT_SCHEMA,
    )
    if long_conversations is None:
        return reports
    partial_reports = _repair_long_conversations(
        long_conversations,
        costs,
        section_rows,
        _build_partial_reports,
        PARTIAL_REPORT_SCHEMA,
    ).repartition("conv_id")
    return reports.union(
        map_groups(
            partial_reports,
            ["conv_id"],
            ["step"],
            _merge_partial_reports,
            REPORT_SCHEMA,
        )
    )
