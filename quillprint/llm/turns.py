"""A state machine for valid chat role sequences, and minimum-cost repair of conversations.

The state is the role of the current message. Each turn is a matrix of minimum transition costs
between states, and the best repair is the minimum-cost path through these matrices. Consecutive
turns can be combined with the min-plus product, so a long conversation can be split across tasks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np

START, END = "<start>", "<end>"

ALLOWED_TRANSITIONS = {
    START: ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool", END),
    "tool": ("assistant",),
}
# Alternative role names used in chat datasets.
ROLE_ALIASES = {
    "developer": "system",
    "human": "user",
    "prompter": "user",
    "bot": "assistant",
    "gpt": "assistant",
    "model": "assistant",
    "function": "tool",
}


class TurnEdit(NamedTuple):
    """An edit to a turn: the empty messages inserted before it, its role, and whether it merges."""

    cost: float
    inserted: tuple[str, ...]
    role: str
    merged: bool
    relabelled: bool


@dataclass(frozen=True)
class RoleAutomaton:
    """The allowed role transitions and the cost of each repair operation.

    Attributes:
        speakers: the roles allowed for relabelled turns and inserted empty messages.
        merge: the cost of merging a turn into the current message.
        insert: the cost of inserting an empty message.
        relabel: the cost of changing a known role.
        label: the cost of assigning a role to a turn whose role is missing or unknown.
    """

    follows: Mapping[str, Sequence[str]] = field(
        default_factory=ALLOWED_TRANSITIONS.copy
    )
    aliases: Mapping[str, str] = field(default_factory=ROLE_ALIASES.copy)
    speakers: Sequence[str] = ("user", "assistant")
    merge: int = 2
    insert: int = 3
    relabel: int = 3
    label: int = 1

    @cached_property
    def states(self) -> list[str]:
        """All states, from ``START`` to ``END``."""
        return [START, *(role for role in self.follows if role != START), END]

    def recognise(self, role: str | None) -> str | None:
        """Return the canonical name of ``role``, or ``None`` if it is unknown."""
        name = (role or "").strip().lower()
        name = self.aliases.get(name, name)
        return name if name in self.states[1:-1] else None

    @cached_property
    def edits(self) -> dict[str | None, list[list[TurnEdit]]]:
        """The minimum-cost edit for each pair of states, keyed by the turn's role or ``END``."""
        return {
            role: [
                [self._edit(role, source, target) for target in self.states]
                for source in self.states
            ]
            for role in [None, *self.states[1:]]
        }

    @cached_property
    def costs(self) -> dict[str | None, np.ndarray]:
        """The cost matrices for ``edits``, with infinity for impossible transitions."""
        return {
            role: np.array([[edit.cost for edit in row] for row in edits], float)
            for role, edits in self.edits.items()
        }

    def _edit(self, role: str | None, source: str, target: str) -> TurnEdit:
        relabelled = role != target
        candidates = [TurnEdit(np.inf, (), target, False, relabelled)]
        if not relabelled or (target in self.speakers and role != END):
            label_cost = (self.relabel if role else self.label) if relabelled else 0
            if source == target != END:
                candidates.append(
                    TurnEdit(label_cost + self.merge, (), target, True, relabelled)
                )
            if (inserted := self._bridge(source, target)) is not None:
                candidates.append(
                    TurnEdit(
                        label_cost + self.insert * len(inserted),
                        inserted,
                        target,
                        False,
                        relabelled,
                    )
                )
        return min(candidates)

    def _bridge(self, source: str, target: str) -> tuple[str, ...] | None:
        """Return the shortest sequence of roles to insert so ``target`` can follow ``source``."""
        paths = [(source,)]
        for path in paths:
            allowed = self.follows.get(path[-1], ())
            if target in allowed:
                return path[1:]
            paths += [
                (*path, r) for r in allowed if r in self.speakers and r not in path
            ]
        return None


def min_plus_product(matrices: Sequence[np.ndarray]) -> np.ndarray:
    """Return the min-plus product: the minimum cost between each pair of states over all steps."""
    return reduce(lambda left, right: (left[:, :, None] + right).min(axis=1), matrices)


def find_min_cost_path(
    matrices: Sequence[np.ndarray], start_state: int, end_state: int
) -> list[int]:
    """Return the states on the minimum-cost path, including both ends. Ties use the lowest index."""
    costs_to_go = [np.where(np.arange(len(matrices[0])) == end_state, 0, np.inf)]
    for matrix in reversed(matrices):
        costs_to_go.append((matrix + costs_to_go[-1]).min(axis=1))
    if np.isinf(costs_to_go.pop()[start_state]):
        raise ValueError("The automaton allows no repair of this conversation.")
    path = [start_state]
    for matrix in matrices:
        path.append(int((matrix[path[-1]] + costs_to_go.pop()).argmin()))
    return path
