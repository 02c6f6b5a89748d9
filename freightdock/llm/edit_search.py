"""Find minimum-cost edits that make conversation roles alternate, using iterative-deepening A*.

A well-formed conversation is either empty or an optional system turn followed by user/assistant
pairs. A repair passes through *stages*: one per row, plus a final one that closes the conversation.
A stage maps each state of this grammar to its available moves. Consecutive stages can be merged
into a single stage by solving them for every pair of entry and exit states.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import accumulate
from typing import NamedTuple

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
BLANK = "blank"
DUPLICATE = "duplicate"
TRUNCATED = "truncated"

# States: no turns yet; after a system, user or assistant turn; and closed.
START = "^"
SYSTEM = "s"
USER = "u"
ASSISTANT = "a"
CLOSED = "$"

# The role expected next in each state, which is also the resulting state.
_NEXT_ROLE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
# Edits never transition to a lower-ranked state.
_STATE_RANK = {START: 0, SYSTEM: 1, USER: 2, ASSISTANT: 2, CLOSED: 3}


class Move(NamedTuple):
    """A sequence of one-letter edit codes leading to ``state``. Sorts by ``edits`` in ASCII order."""

    edits: str
    cost: int
    state: str


Stage = Mapping[str, Sequence[Move]]
Failures = dict[tuple[int, str], float]


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a row is free; retaining a truncated row adds ``truncated``."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "edits must cost at least 1, and truncated rows at least 0"
            )


@lru_cache(maxsize=256)
def row_stage(initial: str, fault: str | None, costs: EditCosts) -> Stage:
    """Build the moves for a row whose role starts with ``initial``: any inserts, then its edit."""
    penalty = costs.truncated if fault == TRUNCATED else 0

    def generate_moves(entry: str) -> Iterator[Move]:
        for inserts, cost, state in _insertion_moves(entry, costs):
            yield Move(inserts + DELETE, cost + costs.delete, state)
            if fault in (BLANK, DUPLICATE):
                continue
            if initial == _NEXT_ROLE[state] or (initial, state) == (SYSTEM, START):
                yield Move(inserts + KEEP, cost + penalty, initial)
            if initial != _NEXT_ROLE[state]:
                yield Move(
                    inserts + REROLE, cost + penalty + costs.rerole, _NEXT_ROLE[state]
                )

    return {entry: _cheapest_per_state(generate_moves(entry)) for entry in _NEXT_ROLE}


@lru_cache(maxsize=16)
def closing_stage(costs: EditCosts) -> Stage:
    """Build the final stage, which inserts any turns needed to end the conversation."""
    return {
        entry: _cheapest_per_state(
            move._replace(state=CLOSED)
            for move in _insertion_moves(entry, costs)
            if move.state in (START, ASSISTANT)
        )
        for entry in _NEXT_ROLE
    }


def merge_stages(stages: Sequence[Stage], is_first: bool) -> Stage:
    """Merge consecutive stages, keeping the cheapest path for each entry and exit state."""
    exit_states = {move.state for moves in stages[-1].values() for move in moves}
    # Cost bounds for an exit state hold for every entry state, so share one table per exit state.
    searches = [
        partial(cheapest_path, stages, goal=goal, failed={}) for goal in exit_states
    ]
    return {
        entry: sorted(filter(None, (search(entry) for search in searches)))
        for entry in ([START] if is_first else _NEXT_ROLE)
    }


def cheapest_path(
    stages: Sequence[Stage], entry: str, goal: str, failed: Failures | None = None
) -> Move | None:
    """Return the cheapest path through all stages, breaking ties in ASCII order, or None.

    Each iteration is a depth-first search that tries moves in ASCII order and prunes a branch when
    its cost plus the heuristic exceeds a bound. The heuristic is admissible, and the bound rises
    only to the smallest total that exceeded it, so the first path to reach the goal is optimal.

    The transposition table ``failed`` stores a lower bound on the remaining cost for each stage and
    state where the search failed. A state is only expanded again with a larger budget.
    """
    min_costs = (
        min(move.cost for moves in stage.values() for move in moves)
        for stage in stages[::-1]
    )
    min_remaining = list(accumulate(min_costs, initial=0))[::-1]
    failed = {} if failed is None else failed

    def heuristic(depth: int, state: str) -> float:
        if _STATE_RANK[state] > _STATE_RANK[goal] or (
            depth == len(stages) and state != goal
        ):
            return math.inf
        return failed.get((depth, state), min_remaining[depth])

    while (bound := heuristic(0, entry)) < math.inf:
        path = [(Move("", 0, entry), bound, iter(stages[0].get(entry, ())))]
        while path:
            (last_move, budget, untried), depth = path[-1], len(path)
            within_budget = (
                m for m in untried if m.cost + heuristic(depth, m.state) <= budget
            )
            if (move := next(within_budget, None)) is None:
                tried = stages[depth - 1].get(last_move.state, ())
                totals = (m.cost + heuristic(depth, m.state) for m in tried)
                failed[depth - 1, last_move.state] = min(totals, default=math.inf)
                path.pop()
            elif depth < len(stages):
                path.append(
                    (move, budget - move.cost, iter(stages[depth].get(move.state, ())))
                )
            else:
                return Move(
                    "".join(step.edits for step, *_ in path) + move.edits, bound, goal
                )
    return None


def _insertion_moves(state: str, costs: EditCosts) -> Iterator[Move]:
    """Yield moves that insert zero, one or two turns. A third would only revisit a state."""
    for count in range(3):
        yield Move(INSERT * count, costs.insert * count, state)
        state = _NEXT_ROLE[state]


def _cheapest_per_state(moves: Iterator[Move]) -> list[Move]:
    by_cost_desc = sorted(moves, key=lambda move: (move.cost, move.edits), reverse=True)
    return sorted({move.state: move for move in by_cost_desc}.values())
