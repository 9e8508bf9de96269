"""Repairing the structure of conversations with the cheapest edits.

A sound conversation has an optional system turn, then user and assistant in
turn, ending with the assistant; or no turn at all.  The edits are

====== ==== ==================================================
Keep   0    the turn stays as it is
Rerole 2    the turn becomes one of the user or the assistant
Delete 3    the only choice for blank and repeated turns
Insert 2    a turn without text, of the user or the assistant
====== ==== ==================================================

and a truncated turn that is not deleted costs 1 more.  An item states that the
first so many turns are edited and what the last role is; each edit deduces an
item from another one.  An edit only ever adds to the cost and to the end of the
audit (the initials of the edits), so items can leave an agenda lightest first,
and each is final when it leaves: the first complete conversation to leave has
the cheapest edits, and of equally cheap ones those first in the alphabet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.session import materialize

SPACE = r"\x20\x09-\x0D"
AFTER = {"": "su", "s": "u", "u": "a", "a": "u"}       # roles that may follow each role, by initials
ROLES = {"u": "user", "a": "assistant"}
REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
TURN = "position long, role string, was string, text_key long"
BLOCK = 200

Weight = tuple[int, str]                               # cost and audit


def edits(code: str, last: str) -> Iterator[tuple[int, str, str]]:
    """``cost, initial, role afterwards`` of what can be done with a turn after the role ``last``.

    The code of a turn is its role's initial, ``?`` for roles without a place, in
    upper case if truncated; ``-`` must go.
    """
    yield 3, "D", last
    if code != "-":
        extra = int(code.isupper())
        if code.lower() in AFTER[last]:
            yield extra, "K", code.lower()
        for role in ROLES:
            if role in AFTER[last]:
                yield 2 + extra, "R", role


@lru_cache(maxsize=20_000)
def lightest(codes: str, last: str, complete: bool) -> dict[str, Weight]:
    """The lightest edits of turns after the role ``last``, for each role that they can end with.

    With ``complete`` only the lightest of those that end a conversation.
    """
    agenda: list[tuple[int, str, int, str]] = [(0, "", 0, last)]
    final: set[tuple[int, str]] = set()
    ends: dict[str, Weight] = {}
    while agenda:
        cost, audit, done, role = heappop(agenda)
        if (done, role) in final:
            continue
        final.add((done, role))
        if done == len(codes):
            if not complete or role in ("", "a"):
                ends[role] = cost, audit
            if complete and ends:
                break
        else:
            for more, edit, after in edits(codes[done], role):
                heappush(agenda, (cost + more, audit + edit, done + 1, after))
        for after in ROLES:
            if after in AFTER[role]:
                heappush(agenda, (cost + 2, audit + "I", done, after))
    return ends


def repair(codes: str) -> Weight:
    """Cost and audit of the best repair.  Long conversations are deduced block by block."""
    known: dict[str, Weight] = {"": (0, "")}
    for start in range(0, max(1, len(codes)), BLOCK):
        ends: dict[str, Weight] = {}
        for last, (cost, audit) in known.items():
            for role, (more, added) in lightest(codes[start:start + BLOCK], last, start + BLOCK >= len(codes)).items():
                ends[role] = min(ends.get(role, (cost + more, audit + added)), (cost + more, audit + added))
        known = ends
    return min(known.values())


class Conversation:
    """What is kept of one conversation while its turns pass by: some bytes a turn, no texts."""

    def __init__(self):
        self.codes, self.roles, self.keys, self.seen = [], [], [], set()
        self.numbers: list[int] = []
        self.blank = self.duplicate = self.truncated = 0

    def add(self, turn: float, role: str, text_key: int, fault: str) -> None:
        if fault != "blank" and (role, text_key) in self.seen:
            fault = "duplicate"
        self.seen.add((role, text_key))
        code = role[:1] if role[:1] in ("s", "u", "a") else "?"
        if fault == "truncated":
            self.truncated += 1
            code = code.upper() if code != "?" else "X"
        elif fault:
            self.blank += fault == "blank"
            self.duplicate += fault == "duplicate"
            code = "-"
        self.codes.append(code)
        self.roles.append(role)
        self.keys.append(text_key)
        if turn == turn and (not self.numbers or self.numbers[-1] != turn):  # in order, and not null
            self.numbers.append(int(turn))

    def report(self) -> tuple:
        cost, self.audit = repair("".join(self.codes))
        gaps = self.numbers[-1] - self.numbers[0] + 1 - len(self.numbers) if self.numbers else 0
        pairs = zip(self.roles, self.roles[1:])
        illegal = sum(a[:1] + b[:1] not in ("su", "ua", "au") for a, b in pairs)
        return gaps, self.blank, self.duplicate, self.truncated, illegal, cost, self.audit

    def repaired(self) -> Iterator[tuple]:
        """``position, role, role before, text_key`` of the turns after the edits; the last two are null for new turns."""
        last, turns, position = "", iter(zip(self.roles, self.keys)), 0
        for edit in self.audit:
            role, key = (None, None) if edit == "I" else next(turns)
            if edit != "D":
                last = role[:1] if edit == "K" else AFTER[last][-1]
                yield position, role if edit == "K" else ROLES[last], role, key
                position += 1


def repair_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reports and repaired turns of ``conversations(conv_id, turn, role, text)``.

    Reports have a row for each conv_id: ``gaps`` in the turn numbers, turns that
    are ``blank``, ``duplicate`` or else ``truncated``, ``illegal`` neighbours, and
    ``cost`` and ``audit`` of the repair.  Turns are ``conv_id, position, role,
    text``, positions counting from 0.

    Turns are taken in order of turn (nulls first), role and text.  A null role or
    text counts as one space.  Rows without conv_id form a conversation of their
    own.  Repeated rows are duplicates and go.
    """
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    given = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    given = given.withColumn("text_key", F.xxhash64("text"))
    fault = (F.when(~F.col("text").rlike(f"[^{SPACE}]"), "blank")
             .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), "truncated").otherwise(""))

    def derive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv_id, current = None, None

        def finished() -> Iterator[pd.DataFrame]:
            if current is not None:
                report = current.report()
                rows = [(conv_id, *report, None, None, None, None), *((conv_id, *[None] * 7, *t) for t in current.repaired())]
                yield from rows

        for batch in batches:
            out = []
            ids = batch["conv_id"].astype(object).where(batch["conv_id"].notna(), None)
            for row_id, *turn in zip(ids, batch["turn"], batch["role"], batch["text_key"], batch["fault"], strict=True):
                if current is None or row_id != conv_id:
                    out += finished()
                    conv_id, current = row_id, Conversation()
                current.add(*turn)
            yield table(out)
        yield table(list(finished()))

    kind = conversations.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, {REPORT}, {TURN}"
    names = [part.split()[0] for part in schema.split(", ")]

    def table(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=names, dtype=object)

    light = given.select("conv_id", "turn", "role", "text_key", fault.alias("fault"))
    derived = materialize(light.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text_key")
                          .mapInPandas(derive, schema))
    reports = derived.where("audit IS NOT NULL").select(*names[:8])
    # Copies of a turn never stay together, so what a turn was tells it from all others that stay.
    turns = derived.where("audit IS NULL").select("conv_id", *names[8:])
    texts = given.groupBy("conv_id", F.col("role").alias("was"), "text_key").agg(F.first("text").alias("text"))
    same = turns["conv_id"].eqNullSafe(texts["conv_id"]) & (turns["was"] == texts["was"]) & (turns["text_key"] == texts["text_key"])
    stay = turns.join(texts, same, "left")
    return reports, stay.select(turns["conv_id"], "position", turns["role"], F.coalesce("text", F.lit("")).alias("text"))
