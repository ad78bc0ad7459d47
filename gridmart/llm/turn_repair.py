"""Repairs the structure of conversations with the fewest edits.

A sound conversation is an optional system turn, then user and assistant turns in alternation, the
assistant last. Blank and repeated turns must go. Edits are found by depth-first branch-and-bound: an
explicit stack of prefixes, a lower bound of what the remaining turns cost, the best complete repair so
far, and per node the best prefix that reached it, which drops every worse one. Long conversations are
solved in pieces, whose best repairs between all roles are then joined.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = 0, 2, 3, 2
TRUNCATED = 1  # what an unfinished turn costs if it stays
PIECE = 12

ROLES = {"u": "user", "a": "assistant"}
# Which roles may follow the last one; "" is the beginning.
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")

_BLANKS = " \t\n\x0b\x0c\r"
_SQL_TYPE = ("gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
             "audit string, repaired array<struct<role: string, text: string>>")
_RESULT = pa.struct([
    *[(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string()),
    ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])


def _steps(code: str, last: str) -> list[tuple[int, str, int, str]]:
    """Edits possible before a turn, worst first: ``(cost, letter, turns consumed, last role after it)``.

    ``code`` is the initial of the turn's role, upper case if the turn is truncated; ``x`` must go; empty
    after the last turn.
    """
    follow = [r for r in FOLLOWERS[last] if r in ROLES]
    steps = [(INSERT, "I", 0, r) for r in follow]
    if code:
        steps.append((DELETE, "D", 1, last))
    if code and code != "x":
        extra = TRUNCATED * code.isupper()
        steps += [(REROLE + extra, "R", 1, r) for r in follow if r != code.lower()]
        steps += [(KEEP + extra, "K", 1, code.lower())] * (code.lower() in FOLLOWERS[last])
    return sorted(steps, reverse=True)


@lru_cache(maxsize=1 << 16)
def best_edits(codes: str, first: str, ends: tuple[str, ...]) -> tuple[int, str] | None:
    """The cheapest edits ``(cost, letters)`` from last role ``first`` over all turns to one of ``ends``.

    Of equally cheap ones, the first in ASCII order.
    """
    bounds = [0]
    for code in reversed(codes):
        bounds.append(bounds[-1] + min(cost for last in FOLLOWERS for cost, _, used, _ in _steps(code, last) if used))
    bounds.reverse()
    best: tuple[int, str] | None = None
    reached: dict[tuple[int, str], tuple[int, str]] = {}
    stack = [(0, "", 0, first)]
    while stack:
        cost, audit, at, last = stack.pop()
        if best and (cost + bounds[at], audit) >= best:
            continue
        # Equal costs never belong to letters of which one begins with the other: insertions cost something.
        if (at, last) in reached and reached[at, last] <= (cost, audit):
            continue
        reached[at, last] = cost, audit
        if at == len(codes) and last in ends:
            best = cost, audit
        stack += [(cost + c, audit + letter, at + used, role)
                  for c, letter, used, role in _steps(codes[at:at + 1], last)]
    return best


def cheapest_repair(codes: str) -> tuple[int, str]:
    """The cheapest edits of a whole conversation, given one code a turn (see ``_steps``)."""
    if len(codes) <= PIECE:
        return best_edits(codes, "", ENDS)
    prefixes = {"": (0, "")}
    for at in range(0, len(codes), PIECE):
        longer: dict[str, tuple[int, str]] = {}
        for first, (cost, audit) in prefixes.items():
            for end in FOLLOWERS:
                if piece := best_edits(codes[at:at + PIECE], first, (end,)):
                    found = cost + piece[0], audit + piece[1]
                    longer[end] = min(found, longer.get(end, found))
        prefixes = longer
    return min(prefixes[end] for end in ENDS if end in prefixes)


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The repaired turns; new and changed roles follow from their place."""
    repaired, rest, last = [], iter(turns), ""
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(rest)
        if letter == "D":
            continue
        last = role[:1] if letter == "K" else FOLLOWERS[last][-1]
        repaired.append((role if letter == "K" else ROLES[last], text))
    return repaired


def repair_turns(numbers: list[int | None], turns: list[tuple[str, str]]) -> dict:
    """Faults, edits and repaired turns of one conversation, as ``repair`` returns them."""
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    seen, codes = set(), []
    for role, text in turns:
        end = text.rstrip(_BLANKS)[-1:]
        fault = ("blank" if not end else "duplicate" if (role, text) in seen
                 else "truncated" if end not in ".!?" else None)
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
        codes.append("x" if fault in ("blank", "duplicate") else initial.upper() if fault else initial)
    known = {n for n in numbers if n is not None}
    cost, audit = cheapest_repair("".join(codes))
    pairs = zip(turns[:-1], turns[1:])
    return faults | {
        "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
        "illegal": sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairs), "cost": cost, "audit": audit,
        "repaired": [{"role": role, "text": text} for role, text in apply_edits(turns, audit)]}


def repair(turns: Column | str) -> Column:
    """The repair of a column that holds conversations as arrays of ``(turn, role, text)`` in order.

    Returns a struct: ``gaps`` (turn numbers missing between the smallest and the largest), the numbers of
    ``blank``, ``duplicate`` and ``truncated`` turns (each counts under its first fault) and of ``illegal``
    neighbours, the ``cost`` of the cheapest edits, those edits as letters in ``audit`` (Keep, Rerole, Delete,
    Insert), and the ``repaired`` turns. NULL roles and texts count as one space. A NULL or empty conversation
    has no faults and no edits.
    """

    @F.arrow_udf(_SQL_TYPE)
    def repaired(conversations: pa.Array) -> pa.Array:
        rows = ([] if c is None else c for c in (c.as_py() for c in conversations))
        return pa.array([repair_turns(
            [t["turn"] for t in c],
            [(" " if t["role"] is None else t["role"], " " if t["text"] is None else t["text"]) for t in c])
            for c in rows], _RESULT)

    return repaired(turns)


def ordered_turns(rows: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """One row per conversation: its id and ``turns``, the ``(turn, role, text)`` of all its rows by turn number.

    NULL numbers come first, equal ones in order of role and text; repeated rows stay. A row with a NULL
    turn, role and text stands for a conversation without turns.
    """
    turn = F.struct("turn", "role", "text")
    held = F.when(F.coalesce(F.col("turn").cast("string"), "role", "text").isNotNull(), turn)
    return rows.groupBy(id_column).agg(F.sort_array(F.collect_list(held)).alias("turns"))
