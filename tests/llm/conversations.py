"""Reference implementation of conversation repair using uniform-cost search over edit scripts."""

from __future__ import annotations

import hashlib
import heapq
import re
from collections.abc import Iterable
from itertools import pairwise

Message = tuple[int | None, str | None, str | None]


def expected_report(messages: Iterable[Message]) -> tuple:
    """Return the expected report for a conversation of ``(turn, role, text)`` messages.

    The report holds the counts of missing turns, of blank, duplicate and truncated messages,
    and of invalid role transitions, followed by the repair cost, audit string and digest.
    """
    normalized = ((turn, role or "", text or "") for turn, role, text in messages)
    rows = sorted(
        normalized, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
    )
    ordered = [row[1:] for row in rows]
    faults = [
        _detect_fault(message, ordered[:index]) for index, message in enumerate(ordered)
    ]
    turns = {turn for turn, _, _ in rows} - {None}
    cost, audit, repaired = _find_min_cost_repair(ordered, faults)
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(ordered)
        ),
        cost,
        audit,
        digest(repaired),
    )


def digest(messages: Iterable[tuple[str, str]]) -> str:
    """Return the SHA-256 hex digest of a conversation of ``(role, text)`` messages."""
    return hashlib.sha256("\n".join(map(":".join, messages)).encode()).hexdigest()


def _detect_fault(
    message: tuple[str, str], previous_messages: list[tuple[str, str]]
) -> str | None:
    non_whitespace = re.findall(r"[^\x20\x09-\x0D]", message[1])
    if not non_whitespace:
        return "blank"
    if message in previous_messages:
        return "duplicate"
    return None if non_whitespace[-1] in ".!?" else "truncated"


def _find_min_cost_repair(
    messages: list[tuple[str, str]], faults: list[str | None]
) -> tuple[int, str, tuple]:
    heap = [(0, "", ())]
    while True:
        cost, audit, repaired = candidate = heapq.heappop(heap)
        role_codes = "".join(role[:1] or "?" for role, _ in repaired)
        index = len(audit) - audit.count("I")
        if not re.fullmatch("s?(ua)*u?", role_codes):
            continue
        if index == len(messages) and re.fullmatch("(s?(ua)+)?", role_codes):
            return candidate
        edits = [(2, "I", [(role, "")]) for role in ("user", "assistant")]
        if index < len(messages):
            edits.append((3, "D", []))
            if faults[index] not in ("blank", "duplicate"):
                penalty, text = faults[index] == "truncated", messages[index][1]
                edits.append((penalty, "K", [messages[index]]))
                edits += [
                    (2 + penalty, "R", [(role, text)]) for role in ("user", "assistant")
                ]
        for edit_cost, op_code, added in edits:
            heapq.heappush(
                heap, (cost + edit_cost, audit + op_code, (*repaired, *added))
            )
