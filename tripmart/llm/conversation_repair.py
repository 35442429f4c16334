"""Restore the order of speakers in damaged conversations with the cheapest edits."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: What an edit costs: delete, insert an empty turn, keep, or give a turn to the other speaker.
COST = {"D": 2, "I": 5, "K": 0, "R": 1}
#: Added for a turn that stays although its text breaks off.
TRUNCATED = 5
SPEAKER = {"u": "user", "a": "assistant"}
OTHER = {"u": "a", "a": "u"}
#: What comes after each last speaker; at first, or after the system's turn, it is the user.
NEXT = {"": "u", "s": "u", "a": "u", "u": "a"}
WORDED = re.compile(r"[^ \t-\r]")
#: Turns aligned at once. Longer conversations are aligned part by part, from the last, which gives the same result.
PART = 200
NEVER = 1 << 60

Turn = tuple[str, bool, int]  # first letter of the role, whether it must go, cost of a text that breaks off
Rest = dict[str, tuple[int, str]]  # by the last speaker so far: cost and audit of the turns still to come


def _incumbent(turns: list[Turn], end: str) -> int:
    """The dearest, over all beginnings, of the repairs that only delete what doesn't fit and insert at the end."""
    worst = 0
    for last in NEXT:
        cost = 0
        for initial, gone, extra in turns:
            if gone or extra or initial != NEXT[last]:
                cost += COST["D"]
            else:
                last = initial
        missing = 0 if last == end else 1 if NEXT[last] == end else 2
        worst = max(worst, cost + missing * COST["I"])
    return worst


def _table(turns: list[Turn], end: str, limit: int) -> list[list[int]]:
    """Wagner and Fischer's table: the cost of turning the turns from i on into the last r places of the target.

    The target alternates and ends with ``end``. Cells that a repair within
    ``limit`` can't pass, as the lengths left differ too much, stay out (Ukkonen's band).
    """
    n, width = len(turns), len(turns) + limit // COST["I"] + 1
    table = [[NEVER] * (width + 1) for _ in range(n + 1)]
    for i in range(n, -1, -1):
        row, below = table[i], table[i + 1] if i < n else None
        initial, gone, extra = turns[i] if i < n else ("", True, 0)
        speaker = end if max(0, n - i - limit // COST["D"]) % 2 else OTHER[end]
        for r in range(max(0, n - i - limit // COST["D"]), min(width, n - i + limit // COST["I"]) + 1):
            best = 0 if i == n and r == 0 else NEVER
            if below:
                best = below[r] + COST["D"]
            if r:
                best = min(best, row[r - 1] + COST["I"])
                if not gone:
                    best = min(best, below[r - 1] + extra + (initial != speaker))
            row[r], speaker = min(best, NEVER), OTHER[speaker]
    return table


def _backtrace(turns: list[Turn], end: str, table: list[list[int]], i: int, r: int) -> str:
    """The first in ASCII order of the cheapest audits from cell (i, r)."""
    audit, n = [], len(turns)
    while i < n or r:
        here = table[i][r]
        if i < n and table[i + 1][r] + COST["D"] == here:
            audit.append("D")
            i += 1
        elif r and table[i][r - 1] + COST["I"] == here:
            audit.append("I")
            r -= 1
        else:
            audit.append("K" if turns[i][0] == (end if r % 2 else OTHER[end]) else "R")
            i, r = i + 1, r - 1
    return "".join(audit)


def _align(turns: list[Turn], rest: Rest) -> Rest:
    """Cost and audit from these turns on, by the last speaker before them, given those of the turns after them.

    Aligns the turns to the alternating target of every feasible length. Two
    audits of equal cost are never one the beginning of the other, so the first
    in ASCII order stays first whatever follows.
    """
    n, found = len(turns), {}

    def offer(last: str, cost: int, audit) -> None:
        if cost < NEVER and (last not in found or cost <= found[last][0]):
            found[last] = min(found.get(last, (NEVER, "")), (cost, audit()))

    systems = [i for i, (initial, gone, _) in enumerate(turns) if initial == "s" and not gone]
    for last, (cost, after) in rest.items():
        offer(last, cost + n * COST["D"], lambda: "D" * n + after)
    if "s" in rest:
        for i in systems:
            offer("", rest["s"][0] + (n - 1) * COST["D"] + turns[i][2], lambda: "D" * i + "K" + "D" * (n - 1 - i) + rest["s"][1])
    for end in OTHER:
        if end in rest:
            cost, after = rest[end]
            table = _table(turns, end, _incumbent(turns, end))
            for r in range(1, len(table[0])):
                first = end if r % 2 else OTHER[end]
                for last in NEXT:
                    if NEXT[last] == first:
                        offer(last, cost + table[0][r], lambda: _backtrace(turns, end, table, 0, r) + after)
                if first == "u":
                    for i in systems:
                        offer("", cost + table[i + 1][r] + i * COST["D"] + turns[i][2],
                              lambda: "D" * i + "K" + _backtrace(turns, end, table, i + 1, r) + after)
    return found


def cheapest_repair(turns: list[Turn]) -> tuple[int, str]:
    """Cost and audit of the cheapest edits after which an optional system turn and pairs of user and assistant are left."""
    rest: Rest = {"": (0, ""), "a": (0, "")}
    for start in range((len(turns) - 1) // PART * PART, -1, -PART):
        rest = _align(turns[start:start + PART], rest)
    return rest[""]


def _repair(rows: list[tuple[int | None, str, str]]) -> dict:
    """Faults, cheapest repair and repaired text of one conversation's (turn, role, text)."""
    counts, seen, turns = dict.fromkeys(("blank", "duplicate", "truncated"), 0), set(), []
    for _, role, text in rows:
        worded = WORDED.search(text)
        fault = ("blank" if not worded else "duplicate" if (role, text) in seen
                 else "truncated" if text.rstrip(" \t\n\v\f\r")[-1] not in ".!?" else "")
        if fault:
            counts[fault] += 1
        seen.add((role, text))
        turns.append((role[:1], fault in ("blank", "duplicate"), TRUNCATED * (fault == "truncated")))
    numbers = {turn for turn, _, _ in rows if turn is not None}
    cost, audit = cheapest_repair(turns)
    left, last, at = [], "", 0
    for edit in audit:
        _, role, text = (None, "", "") if edit == "I" else rows[at]
        at += edit != "I"
        if edit != "D":
            role = role if edit == "K" else SPEAKER[NEXT[last]]
            last = role[:1]
            left.append(f"{role}:{text}")
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, **counts,
            "illegal": sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])),
            "cost": cost, "audit": audit, "repaired": "\n".join(left)}


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its faults and its cheapest repair.

    A repaired conversation has at most one system turn, at its start, then
    pairs of a user's and an assistant's turn, or nothing. Blank turns and those
    that repeat an earlier role and text must go. ``audit`` has one letter per edit, in
    order (see ``COST``); of equally cheap ones the first in ASCII order counts.
    ``repaired`` has a line ``role:text`` for each turn left.

    Turns are ordered by number, nulls first, then by role and text, so rows
    may repeat. A null role or text counts as one space. Null conv_ids form one
    conversation. Other columns are passed over. A conversation's text is one value of the result, so
    its turns are read by one task.
    """
    kind = turns.schema["conv_id"].dataType
    rows = (turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    columns = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired"]
    schema = ", ".join(f"{c} {kind.simpleString() if c == 'conv_id' else 'string' if c in ('audit', 'repaired') else 'long'}" for c in columns)

    def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        current, held = None, []
        for batch in batches:
            for conv, *row in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text"))):
                if held and conv != current:
                    yield current, held
                    held = []
                current = conv
                held.append(row)
        if held:
            yield current, held

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size, types = [], 0, None

        def peek():
            nonlocal types
            for batch in batches:
                types = batch.schema.field("conv_id").type
                yield batch

        def pack() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({c: pa.array([r[c] for r in out], types if c == "conv_id" else pa.string() if c in ("audit", "repaired") else pa.int64())
                                               for c in columns})

        for conv, held in conversations(peek()):
            out.append({"conv_id": conv} | _repair(held))
            size += len(out[-1]["repaired"])
            if size > 1 << 22 or len(out) >= 5000:
                yield pack()
                out, size = [], 0
        if out:
            yield pack()

    return rows.mapInArrow(repair, schema)
