"""Repair the turn structure of conversations by generalised LR parsing.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  Roles are told apart by their first letter.  The
parser reads the turns once and keeps a graph-structured stack: every way to
keep, rerole, delete or insert turns so far is a path, and paths whose stacks
end in the same symbol merge into the one of least (cost, audit), since all of
them can go on alike.  A conversation has at most four stack ends at a time.

The *audit* writes one letter per edit: K(eep), R(erole), D(elete), I(nsert).
Blank turns and turns whose role and text came before must be deleted; turns
that do not end in ``.``, ``!`` or ``?`` cost one more unless deleted.
"""

from __future__ import annotations

from functools import cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
SOUND_PAIRS = {"su", "ua", "au"}
DELETE, REROLE, INSERT, TRUNCATED = 3, 2, 2, 1

# Stack ends, each with the roles that may follow and the stack end they lead to.
# A user and an assistant turn are reduced to "pairs" at once.
SHIFT = {
    "start": {"s": "system", "u": "user"},
    "system": {"u": "user"},
    "user": {"a": "pairs"},
    "pairs": {"u": "user"},
}
ACCEPTED = {"start", "pairs"}


@cache
def insertions(end: str) -> list[tuple[int, str, str]]:
    """``(cost, audit, stack end)`` of inserting no, one or more turns."""
    found, seen = [(0, "", end)], {end}
    while True:
        cost, audit, end = found[-1]
        end = next(SHIFT[end][role] for role in "ua" if role in SHIFT[end])
        if end in seen:
            return found
        seen.add(end)
        found.append((cost + INSERT, audit + "I", end))


@cache
def moves(end: str, initial: str, fault: str | None) -> list[tuple[int, str, str]]:
    """Cheapest ``(cost, audit, stack end)`` per new stack end when the next turn is read."""
    best: dict[str, tuple[int, str]] = {}
    for cost, audit, at in insertions(end):
        options = [(DELETE, "D", at)]
        if fault not in ("blank", "duplicate"):
            late = TRUNCATED if fault == "truncated" else 0
            options += [(late, "K", to) for role, to in SHIFT[at].items() if role == initial]
            options += [(late + REROLE, "R", to) for role, to in SHIFT[at].items() if role in "ua"]
        for price, letter, to in options:
            best[to] = min(best.get(to, (cost + price, audit + letter)), (cost + price, audit + letter))
    return [(cost, audit, to) for to, (cost, audit) in best.items()]


def find_faults(roles: list[str], texts: list[str]) -> list[str | None]:
    """The first fault of each turn: blank, duplicate, truncated or None."""
    faults, seen = [], set()
    for role, text in zip(roles, texts):
        end = text.rstrip(WHITE_SPACE)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated"
        faults.append(fault)
        seen.add((role, text))
    return faults


def cheapest_edits(initials: list[str], faults: list[str | None]) -> tuple[int, str]:
    """Least cost of a repair and its audit, the first in ASCII order among equals.

    A path is ``(cost, rank, steps)``.  Ranks order the audits of the current
    paths: all of them end with the same turn, so none begins another and
    longer audits keep the order of their beginnings.
    """
    paths = {"start": (0, 0, None)}
    for initial, fault in zip(initials, faults):
        best: dict[str, tuple] = {}
        for end, (cost, rank, steps) in paths.items():
            for price, letters, to in moves(end, initial, fault):
                option = (cost + price, rank, letters, steps)
                if to not in best or option[:3] < best[to][:3]:
                    best[to] = option
        order = sorted(best, key=lambda end: best[end][1:3])
        paths = {end: (best[end][0], rank, (best[end][3], best[end][2])) for rank, end in enumerate(order)}
    cost, _, letters, steps = min(((cost + price, rank, letters, steps) for end, (cost, rank, steps) in paths.items()
                                   for price, letters, to in insertions(end) if to in ACCEPTED), key=lambda option: option[:3])
    audit = [letters]
    while steps:
        steps, letters = steps
        audit.append(letters)
    return cost, "".join(reversed(audit))


def apply_edits(roles: list[str], texts: list[str], audit: str) -> tuple[list[str], list[str]]:
    """Roles and texts after the edits of an audit."""
    turns, new_roles, new_texts = iter(zip(roles, texts)), [], []
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit in "IR":
            role = "assistant" if new_roles and new_roles[-1][0] == "u" else "user"
        if edit != "D":
            new_roles.append(role)
            new_texts.append(text)
    return new_roles, new_texts


def repair_conversations(turns: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Repair each conversation of ``conv_id, turn, role, text`` rows.

    Returns ``conv_id, gaps, blank, duplicate, truncated, illegal, cost,
    audit, roles, texts``: missing turn numbers, turns by their first fault,
    pairs of neighbours that may not follow each other, the least cost, its
    audit, and the repaired turns.  ``known`` may name conversations
    (``conv_id``) that are to be reported even if no turn of theirs is left.

    NULL roles and texts count as empty.  Turns are ordered by turn, role and
    text, NULL first; repeated rows are repeated turns, and a NULL ``conv_id``
    is a conversation.  Other columns are ignored.  Each conversation is read
    by one task.
    """
    @F.pandas_udf("blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
                  "roles array<string>, texts array<string>")
    def repaired(all_roles: pd.Series, all_texts: pd.Series) -> pd.DataFrame:
        rows = []
        for roles, texts in zip(all_roles, all_texts):
            faults, initials = find_faults(roles, texts), [role[:1] for role in roles]
            cost, audit = cheapest_edits(initials, faults)
            illegal = sum(a + b not in SOUND_PAIRS for a, b in zip(initials, initials[1:]))
            rows.append((faults.count("blank"), faults.count("duplicate"), faults.count("truncated"), illegal, cost, audit,
                         *apply_edits(roles, texts, audit)))
        return pd.DataFrame(rows, columns=["blank", "duplicate", "truncated", "illegal", "cost", "audit", "roles", "texts"])

    turn = F.struct("turn", *[F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("role", "text")])
    rows = turns.select("conv_id", turn.alias("turn"))
    if known is not None:
        # A NULL turn adds the conversation but no turn.
        rows = rows.unionByName(known.select("conv_id", F.lit(None).alias("turn")))
    numbers = F.array_compact("turns.turn")
    gaps = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers))
    return (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
                    repaired("turns.role", "turns.text").alias("r"))
            .select("conv_id", "gaps", "r.*"))


def with_digest(repaired: DataFrame) -> DataFrame:
    """Repaired conversations with a digest of their ``role:text`` lines in place of the turns."""
    lines = F.transform(F.arrays_zip("roles", "texts"), lambda turn: F.concat(turn["roles"], F.lit(":"), turn["texts"]))
    return repaired.withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("roles", "texts")
