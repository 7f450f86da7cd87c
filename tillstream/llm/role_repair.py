"""Minimum-cost repair of role sequences, using dynamic programming over a state machine.

A valid conversation is an optional system message followed by one or more user/assistant message
pairs. The state is the role of the latest message. Turns are never dropped: each one either starts
a new message, under its original role or a different one, or is merged into the current message.
Empty filler messages may be inserted anywhere.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import inf
from typing import NamedTuple

START, SYSTEM, USER, ASSISTANT = STATES = range(4)
ROLES = (None, "system", "user", "assistant")

_ALLOWED_TRANSITIONS = {
    START: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER,),
}

# Role of a filler message inserted after each state. An empty system message is never useful.
_FILLER_ROLE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Merging a turn into a different role also incurs the relabel cost."""

    merge: int = 2
    insert: int = 3
    relabel: int = 4
    label_unknown: int = 1


class RepairStep(NamedTuple):
    """The edit applied to one turn: the filler messages inserted before it and its final role."""

    cost: int
    inserted: tuple[int, ...]
    role: int
    is_merged: bool


def find_filler_roles(
    state: int, target_states: Sequence[int]
) -> tuple[int, ...] | None:
    """Return the shortest filler sequence from ``state`` to a target state, or None if unreachable."""
    path = (state, _FILLER_ROLE[state], _FILLER_ROLE[_FILLER_ROLE[state]])
    return next(
        (path[1 : n + 1] for n, reached in enumerate(path) if reached in target_states),
        None,
    )


def find_closing_roles(state: int) -> tuple[int, ...]:
    """Return the filler roles needed to end the conversation in a valid state."""
    return find_filler_roles(state, [ASSISTANT])


class RoleRepairer:
    """Finds minimum-cost repairs. Ties go to the lowest-numbered states, compared from the end."""

    def __init__(self, costs: EditCosts):
        self._costs = costs
        self._steps = {
            role: [
                (state, step)
                for state in STATES
                for step in self._steps_from(state, role)
            ]
            for role in ROLES
        }

    def costs_between(self, roles: Sequence[str | None]) -> list[list[float]]:
        """Return the minimum repair cost of these turns for each pair of entry and exit states."""
        return [self._search(roles, entry_state)[0] for entry_state in STATES]

    def repair(
        self, roles: Sequence[str | None], entry_state: int, exit_state: int | None
    ) -> list[RepairStep]:
        """Return one step per turn, from ``entry_state`` to ``exit_state`` (a valid end if None)."""
        totals, backpointers = self._search(roles, entry_state)
        state = self._best_end(totals) if exit_state is None else exit_state
        steps = []
        for pointers in reversed(backpointers):
            state, step = pointers[state]
            steps.append(step)
        return steps[::-1]

    def entries(self, cost_matrices: Sequence[Sequence[Sequence[float]]]) -> list[int]:
        """Return each segment's entry state in the minimum-cost repair, given their cost matrices."""
        totals, backpointers = [0 if state == START else inf for state in STATES], []
        for costs in cost_matrices:
            best = [
                min((totals[src] + costs[src][dst], src) for src in STATES)
                for dst in STATES
            ]
            totals = [total for total, _ in best]
            backpointers.append([entry_state for _, entry_state in best])
        states = [self._best_end(totals)]
        for pointers in reversed(backpointers):
            states.append(pointers[states[-1]])
        return states[:0:-1]

    def _best_end(self, totals: Sequence[float]) -> int:
        return min(
            STATES,
            key=lambda state: totals[state]
            + self._costs.insert * len(find_closing_roles(state)),
        )

    def _search(
        self, roles: Sequence[str | None], entry_state: int
    ) -> tuple[list[float], list[list]]:
        totals = [0 if state == entry_state else inf for state in STATES]
        backpointers = []
        for role in roles:
            prev_totals = totals
            totals = [inf] * len(STATES)
            pointers = [None] * len(STATES)
            for state, step in self._steps[role]:
                if prev_totals[state] + step.cost < totals[step.role]:
                    totals[step.role], pointers[step.role] = prev_totals[
                        state
                    ] + step.cost, (state, step)
            backpointers.append(pointers)
        return totals, backpointers

    def _steps_from(self, state: int, role: str | None) -> Iterator[RepairStep]:
        def get_label_cost(target: int) -> int:
            if role is None:
                return self._costs.label_unknown
            return 0 if role == ROLES[target] else self._costs.relabel

        for target in (SYSTEM, USER, ASSISTANT):
            inserted = find_filler_roles(
                state, [src for src in STATES if target in _ALLOWED_TRANSITIONS[src]]
            )
            if inserted is not None:
                cost = get_label_cost(target) + self._costs.insert * len(inserted)
                yield RepairStep(cost, inserted, target, False)
        if state != START:
            yield RepairStep(get_label_cost(state) + self._costs.merge, (), state, True)
