"""Find the minimum-cost edits that turn a role sequence into a valid conversation, using generalised LR parsing.

The parser explores all actions at once: every reduction, and every way to keep, relabel, delete or insert a
turn. Stacks share their lower nodes, forming a graph-structured stack. In this grammar the top state determines
all possible continuations, so stacks with the same top state are merged, keeping the lowest (cost, audit).

A conversation is encoded as two strings with one character per turn: the role's initial and the fault code.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

SOUND, BLANK, DUPLICATE, TRUNCATED = "-bdt"
# Roles allowed for relabelled or inserted turns.
NEW_ROLES = {"u": "user", "a": "assistant"}
# The parser's initial state, and a sentinel for having accepted a complete conversation.
OPENING, CLOSED = 0, -1

_GRAMMAR = (
    ("conversation", ()),
    ("conversation", ("dialogue",)),
    ("conversation", ("s", "dialogue")),
    ("dialogue", ("exchange",)),
    ("dialogue", ("dialogue", "exchange")),
    ("exchange", ("u", "a")),
)


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, and the penalty for retaining a ``truncated`` turn. Keeping a turn is otherwise free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) <= 0 or self.truncated < 0:
            raise ValueError(
                "every edit must cost something, and a truncated turn must not earn anything"
            )


class Repair(NamedTuple):
    """An edit script. ``audit`` has the initial of each Keep, Rerole, Delete or Insert; ``roles`` the output roles."""

    cost: int
    audit: str
    roles: str

    def then(self, cost: int, edit: str, role: str = "") -> "Repair":
        """Return a new repair with one edit appended."""
        return Repair(self.cost + cost, self.audit + edit, self.roles + role)


class PartTransition(NamedTuple):
    """A state transition across one conversation part. ``audit_rank`` ranks its audit string within the part."""

    entry: int
    exit: int
    cost: int
    audit_rank: int


class _Stack(NamedTuple):
    state: int
    below: "_Stack | None"


_ParseFrontier = dict[int, tuple[Repair, _Stack]]


@lru_cache(maxsize=4096)
def cheapest_repairs(
    roles: str, faults: str, entry: int, costs: EditCosts
) -> dict[int, Repair]:
    """Return the minimum-cost repair of the turns for each state reachable from ``entry``, including ``CLOSED``."""
    frontier = {entry: (Repair(0, "", ""), _SHORTEST_STACKS[entry])}
    for role, fault in zip(roles, faults, strict=True):
        prev_frontier, frontier = _reduce_and_insert(frontier, costs), {}
        penalty = costs.truncated if fault == TRUNCATED else 0
        for repair, stack in prev_frontier.values():
            _update_frontier(frontier, repair.then(costs.delete, "D"), stack)
            if fault in (BLANK, DUPLICATE):
                continue
            for symbol, state in _MOVES[stack.state].items():
                if symbol == role:
                    _update_frontier(
                        frontier,
                        repair.then(penalty, "K", symbol),
                        _Stack(state, stack),
                    )
                elif symbol in NEW_ROLES:
                    _update_frontier(
                        frontier,
                        repair.then(penalty + costs.rerole, "R", symbol),
                        _Stack(state, stack),
                    )
    accepted_repair, _ = _reduce_and_insert(frontier, costs)[
        _MOVES[OPENING]["conversation"]
    ]
    return {state: repair for state, (repair, _) in frontier.items()} | {
        CLOSED: accepted_repair
    }


def compute_part_transitions(
    roles: str, faults: str, costs: EditCosts
) -> list[PartTransition]:
    """Return the best transition for each (entry, exit) state pair, for a part whose context is not yet known."""
    repairs = {
        (entry, state): repair
        for entry in range(len(_MOVES))
        for state, repair in cheapest_repairs(roles, faults, entry, costs).items()
    }
    ranks = _dense_ranks(repair.audit for repair in repairs.values())
    return [
        PartTransition(*state_pair, repair.cost, ranks[repair.audit])
        for state_pair, repair in repairs.items()
    ]


def find_best_state_path(parts: Iterable[Sequence[PartTransition]]) -> list[int]:
    """Return the states before, between and after the parts on the minimum-cost path from ``OPENING`` to ``CLOSED``."""
    frontier, backpointers = {OPENING: (0, 0)}, []
    for transitions in parts:
        best_by_exit = {}
        for transition in (
            transition for transition in transitions if transition.entry in frontier
        ):
            cost, rank = frontier[transition.entry]
            candidate = (
                cost + transition.cost,
                (rank, transition.audit_rank),
                transition.entry,
            )
            best_by_exit[transition.exit] = min(
                candidate, best_by_exit.get(transition.exit, candidate)
            )
        ranks = _dense_ranks(audit for _, audit, _ in best_by_exit.values())
        frontier = {
            state: (cost, ranks[audit])
            for state, (cost, audit, _) in best_by_exit.items()
        }
        backpointers.append(
            {state: entry for state, (_, _, entry) in best_by_exit.items()}
        )
    states = [CLOSED]
    for entry_by_exit in reversed(backpointers):
        states.append(entry_by_exit[states[-1]])
    return states[::-1]


def _reduce_and_insert(frontier: _ParseFrontier, costs: EditCosts) -> _ParseFrontier:
    """Return the frontier extended with every state reachable without consuming a turn."""
    frontier, pending = dict(frontier), list(frontier)
    while pending:
        repair, stack = frontier[pending.pop()]
        transitions = _MOVES[stack.state]
        successors = [
            (repair.then(costs.insert, "I", role), _Stack(transitions[role], stack))
            for role in NEW_ROLES
            if role in transitions
        ]
        for head, body_length in _REDUCTIONS[stack.state]:
            base = stack
            for _ in range(body_length):
                base = base.below
            successors.append((repair, _Stack(_MOVES[base.state][head], base)))
        pending += [
            stack.state
            for repair, stack in successors
            if _update_frontier(frontier, repair, stack)
        ]
    return frontier


def _update_frontier(frontier: _ParseFrontier, repair: Repair, stack: _Stack) -> bool:
    """Store the stack if its repair is the best so far for its top state, and return whether it was stored."""
    is_best = stack.state not in frontier or repair < frontier[stack.state][0]
    if is_best:
        frontier[stack.state] = repair, stack
    return is_best


def _dense_ranks(values: Iterable) -> dict:
    return {value: rank for rank, value in enumerate(sorted(set(values)))}


def _build_lr0_automaton() -> (
    tuple[list[dict[str, int]], list[list[tuple[str, int]]], list[_Stack]]
):
    """Build the LR(0) automaton: each state's transitions, its reductions, and a shortest stack that reaches it."""

    def closure(items: set[tuple]) -> set[tuple]:
        next_symbols = {body[dot] for _, body, dot in items if dot < len(body)}
        implied_items = {
            (head, body, 0) for head, body in _GRAMMAR if head in next_symbols
        }
        return items if implied_items <= items else closure(items | implied_items)

    states = [closure({("", ("conversation",), 0)})]
    transitions = []
    stacks = [_Stack(OPENING, None)]
    for state_id, items in enumerate(states):
        transitions.append({})
        for symbol in sorted({body[dot] for _, body, dot in items if dot < len(body)}):
            next_items = closure(
                {
                    (head, body, dot + 1)
                    for head, body, dot in items
                    if body[dot : dot + 1] == (symbol,)
                }
            )
            if next_items not in states:
                stacks.append(_Stack(len(states), stacks[state_id]))
                states.append(next_items)
            transitions[state_id][symbol] = states.index(next_items)
    reductions = [
        [(head, dot) for head, body, dot in items if head and dot == len(body)]
        for items in states
    ]
    return transitions, reductions, stacks


_MOVES, _REDUCTIONS, _SHORTEST_STACKS = _build_lr0_automaton()
