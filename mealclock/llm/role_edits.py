"""Find the minimum-cost edits that make conversation roles alternate, in bounded memory.

A conversation is well formed if its role initials match ``(s?(ua)+)?``. Messages are processed in
two passes. The backward pass uses dynamic programming to track the minimum remaining cost from
each of four states, storing one byte of backpointers per message. The forward pass follows those
backpointers. Running backwards lets each tie be broken immediately, by the edit's initial.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import zstandard

from mealclock.llm.documents import resolve_file_system

# Listed in tie-breaking order for edits of equal cost.
EDITS = DELETE, INSERT, KEEP, REROLE = "DIKR"
FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

_STATES = _START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = range(4)
# Indexed by state: the next state for each valid role initial, and the role an edit can assign.
_TRANSITIONS = (
    {"s": _AFTER_SYSTEM, "u": _AFTER_USER},
    {"u": _AFTER_USER},
    {"a": _AFTER_ASSISTANT},
    {"u": _AFTER_USER},
)
_EXPECTED_ROLE = ("user", "user", "assistant", "user")
_MISSING_AT_END = (0, 2, 1, 0)


@dataclass(frozen=True)
class EditCosts:
    """Cost per edit type. Keeping is free, but retaining a ``truncated`` message adds a penalty."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) <= 0 or self.truncated < 0:
            raise ValueError(
                "Every change must cost something, and nothing less than nothing"
            )

    def of(self, edit: str, fault: str | None) -> int:
        """Return the cost of applying ``edit`` to a message with the given ``fault``."""
        penalty = self.truncated if fault == TRUNCATED and edit in (KEEP, REROLE) else 0
        base_costs = {
            DELETE: self.delete,
            INSERT: self.insert,
            KEEP: 0,
            REROLE: self.rerole,
        }
        return base_costs[edit] + penalty


class Edit(NamedTuple):
    """An edit's one-letter code, its cost, and the message's resulting role."""

    initial: str
    cost: int
    role: str


class SpillingStack:
    """A byte stack that spills full pages to files in ``folder`` and reloads them on pop."""

    def __init__(self, folder: str, page_bytes: int) -> None:
        self._folder = folder
        self._page_bytes = page_bytes
        self._top = bytearray()
        self._name = uuid.uuid4().hex
        self.n_spilled = 0

    def __bool__(self) -> bool:
        return bool(self._top or self.n_spilled)

    def push(self, byte: int) -> None:
        """Push a byte, first spilling the in-memory page if it is full."""
        if len(self._top) == self._page_bytes:
            fs, spill_dir = resolve_file_system(self._folder)
            fs.create_dir(spill_dir)
            with fs.open_output_stream(
                f"{spill_dir}/{self._name}-{self.n_spilled}"
            ) as stream:
                stream.write(zstandard.compress(self._top))
            self._top, self.n_spilled = bytearray(), self.n_spilled + 1
        self._top.append(byte)

    def pop(self) -> int:
        """Remove and return the top byte, reloading a spilled page if needed."""
        if not self._top:
            self.n_spilled -= 1
            fs, page_path = resolve_file_system(
                f"{self._folder}/{self._name}-{self.n_spilled}"
            )
            with fs.open_input_stream(page_path) as stream:
                self._top = bytearray(zstandard.decompress(stream.read()))
            fs.delete_file(page_path)
        return self._top.pop()


class RoleEditor:
    """Edits one conversation at a time: :meth:`look_back` on every message, then :meth:`edit`."""

    def __init__(self, costs: EditCosts, backpointers: SpillingStack) -> None:
        self._costs = costs
        self._backpointers = backpointers
        self._at_end = tuple(costs.insert * n_missing for n_missing in _MISSING_AT_END)
        self._to_finish = self._at_end
        self._state = _START
        # Costs are relative to the minimum, so only a few dozen distinct steps are ever cached.
        self._step = cache(self._best_step)

    def look_back(self, role: str, fault: str | None) -> None:
        """Process one message of the backward pass. Call in reverse message order."""
        initial = role[:1] if role.startswith(("s", "u", "a")) else ""
        self._to_finish, pointers = self._step(self._to_finish, initial, fault)
        self._backpointers.push(pointers)

    def edit(self, role: str, fault: str | None) -> Iterator[Edit]:
        """Yield the next message's edit, with any insertions before it and, if last, after it."""
        pointers = self._backpointers.pop()
        while (edit := EDITS[pointers >> 2 * self._state & 3]) == INSERT:
            yield self._apply(INSERT)
        yield self._apply(edit, role, fault)
        if not self._backpointers:
            while _MISSING_AT_END[self._state]:
                yield self._apply(INSERT)
            self._to_finish, self._state = self._at_end, _START

    def _apply(self, edit: str, role: str = "", fault: str | None = None) -> Edit:
        if edit in (INSERT, REROLE):
            role = _EXPECTED_ROLE[self._state]
        if edit != DELETE:
            self._state = _TRANSITIONS[self._state][role[0]]
        return Edit(edit, self._costs.of(edit, fault), role)

    def _best_step(
        self, next_costs: tuple[int, ...], initial: str, fault: str | None
    ) -> tuple[tuple[int, ...], int]:
        """Return each state's remaining cost before a message and its first edit (2 bits each)."""
        best = [(math.inf, INSERT)] * len(_STATES)
        # An insertion changes state without consuming the message, so relax costs iteratively.
        for state in [*_STATES] * len(_STATES):
            next_state = _TRANSITIONS[state][_EXPECTED_ROLE[state][0]]
            remaining = {DELETE: next_costs[state], INSERT: best[next_state][0]}
            if fault not in (BLANK, DUPLICATE):
                remaining[REROLE] = next_costs[next_state]
                if initial in _TRANSITIONS[state]:
                    remaining[KEEP] = next_costs[_TRANSITIONS[state][initial]]
            best[state] = min(
                (self._costs.of(edit, fault) + remaining[edit], edit)
                for edit in remaining
            )
        min_cost, _ = min(best)
        pointers = sum(
            EDITS.index(edit) << 2 * state for state, (_, edit) in enumerate(best)
        )
        return tuple(cost - min_cost for cost, _ in best), pointers
