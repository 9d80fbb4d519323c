"""Online Viterbi decoding (Šrámek, Brejová and Vinař, 2007).

The best path to each state, its *survivor path*, is a chain of backpointers, and together they form a tree.
Nodes are reference counted and released when no child or survivor refers to them. Once a step has a single
live node, every survivor descends from it, so its label is final and can be emitted and discarded.

A long sequence can be decoded in sections. Within each section, the best path follows a survivor from one of
the entry states, so these few ``SectionPath``s form the transitions of a second trellis with one step per section.
"""

from collections import deque
from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

from relval.llm.memo import BoundedCache

# The output label of a transition. Cost ties go to the path with the lexicographically smallest labels.
Label = str | int
# Each survivor's state and its cost relative to the best path. Entries are sorted by their full unresolved
# label suffixes, so a single index comparison breaks a tie.
StateCosts = tuple[tuple[Hashable, int], ...]
# For each survivor after a step, the index of its predecessor and the label of its transition.
Backpointers = tuple[tuple[int, Label], ...]


class Transition(NamedTuple):
    label: Label
    cost: int
    target: Hashable


class SectionPath(NamedTuple):
    """The best path through a section between two states, with the total ``length`` of its labels."""

    entry: Hashable
    exit: Hashable
    cost: int
    length: int


@dataclass(slots=True)
class _Node:
    parent: "_Node | None"
    label: Label
    references: int = 1


class Trellis:
    """Memoized Viterbi ``steps``, where ``transitions`` gives the valid transitions for a symbol and state.

    Survivors that cost more than ``beam_width`` above the best are pruned. Pruning is lossless if the
    remainder of any path can be followed from any other state for at most that much extra cost. It also
    leaves few distinct ``StateCosts``, so each step is computed once and reused across sequences.
    """

    def __init__(
        self,
        transitions: Callable[[Hashable, Hashable], Iterable[Transition]],
        beam_width: float,
    ):
        self._moves, self._slack = transitions, beam_width
        self.steps = BoundedCache(self._step, capacity=2**14)

    def _step(
        self, key: tuple[StateCosts, Hashable]
    ) -> tuple[StateCosts, Backpointers, int]:
        """Return the next state costs, their backpointers, and the increase in the minimum cost."""
        state_costs, symbol = key
        best = {}
        for index, (state, cost) in enumerate(state_costs):
            for transition in self._moves(symbol, state):
                candidate = (cost + transition.cost, index, transition.label)
                best[transition.target] = min(
                    candidate, best.get(transition.target, candidate)
                )
        min_cost = min(best.values())[0]
        candidates = (
            ((index, label), (state, cost - min_cost))
            for state, (cost, index, label) in best.items()
        )
        backpointers, state_costs = zip(
            *sorted(
                (ptr, survivor)
                for ptr, survivor in candidates
                if survivor[1] <= self._slack
            )
        )
        return state_costs, backpointers, min_cost

    def ways(
        self, entry_state: Hashable, symbols: Iterable[Hashable]
    ) -> list[SectionPath]:
        """Return the survivor paths through a section from ``entry_state``, ordered by their labels."""
        state_costs, lengths, base_cost = ((entry_state, 0),), [0], 0
        for symbol in symbols:
            state_costs, backpointers, cost_delta = self.steps[state_costs, symbol]
            lengths = [lengths[index] + len(label) for index, label in backpointers]
            base_cost += cost_delta
        return [
            SectionPath(entry_state, state, base_cost + cost, length)
            for (state, cost), length in zip(state_costs, lengths)
        ]

    def over_sections(self) -> "Trellis":
        """Build the section-level trellis: a symbol is a tuple of all a section's paths, and labels index into it."""

        def transitions(
            paths: tuple[SectionPath, ...], state: Hashable
        ) -> Iterable[Transition]:
            return (
                Transition(index, path.cost, path.exit)
                for index, path in enumerate(paths)
                if path.entry == state
            )

        return Trellis(transitions, self._slack)


class SurvivorPaths:
    """Tracks the minimum-cost path from ``start`` to each state, breaking ties by the smallest label sequence."""

    def __init__(self, trellis: Trellis, start: Hashable):
        self._steps = trellis.steps
        self._standing: StateCosts = ((start, 0),)
        self._leaves: list[_Node | None] = [None]
        self._unresolved: deque[list[_Node]] = deque()

    @property
    def unresolved_steps(self) -> int:
        return len(self._unresolved)

    def advance(self, symbol: Hashable) -> list[Label]:
        """Consume a symbol and return the newly finalized labels. A step with one target state finalizes them all."""
        previous_leaves = self._leaves
        self._standing, backpointers, _ = self._steps[self._standing, symbol]
        self._leaves = [
            _create_child(previous_leaves[index], label)
            for index, label in backpointers
        ]
        self._unresolved.append(self._leaves)
        for node in previous_leaves:
            _release(node)
        return self._settled()

    def _settled(self) -> list[Label]:
        labels = []
        while (
            self._unresolved
            and len(
                live_nodes := [node for node in self._unresolved[0] if node.references]
            )
            == 1
        ):
            self._unresolved.popleft()
            live_nodes[0].parent = None
            labels.append(live_nodes[0].label)
        return labels


def _create_child(parent: _Node | None, label: Label) -> _Node:
    if parent:
        parent.references += 1
    return _Node(parent, label)


def _release(node: _Node | None) -> None:
    while node:
        node.references -= 1
        node = None if node.references else node.parent
