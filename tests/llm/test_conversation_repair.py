"""Repairs against a search through all short edits, and against a plain version of the whole job."""

from __future__ import annotations

import random
import re

from transitlens.llm import conversation_repair
from transitlens.llm.conversation_repair import repair, repair_conversations


def all_repairs(codes: str, spare: int = 3) -> tuple[int, str]:
    """The best of all edits with up to ``spare`` new turns, tried one by one."""
    best = (10**9, "")

    def go(i: int, roles: str, cost: int, audit: str, spare: int) -> None:
        nonlocal best
        if (cost, audit) >= best and cost >= best[0]:
            return
        if i == len(codes):
            if re.fullmatch("(s?(ua)+)?", roles):
                best = min(best, (cost, audit))
        else:
            code = codes[i]
            go(i + 1, roles, cost + 3, audit + "D", spare)
            if code != "-":
                go(i + 1, roles + code.lower(), cost + code.isupper(), audit + "K", spare)
                for role in "ua":
                    go(i + 1, roles + role, cost + 2 + code.isupper(), audit + "R", spare)
        if spare:
            for role in "ua":
                go(i, roles + role, cost + 2, audit + "I", spare - 1)

    go(0, "", 0, "", spare)
    return best


def test_repairs_are_the_best_of_all(monkeypatch):
    pick = random.Random(5)
    cases = ["", "s", "S", "a", "u", "-", "au", "sua", "uu", "ss", "?u"] + ["".join(pick.choices("suaSUA-?X", k=pick.randrange(1, 6))) for _ in range(150)]
    want = {codes: all_repairs(codes) for codes in cases}
    assert {codes: repair(codes) for codes in cases} == want
    monkeypatch.setattr(conversation_repair, "BLOCK", 2)
    assert {codes: repair(codes) for codes in cases} == want


def test_long_conversations():
    assert repair("ua" * 50_000) == (0, "K" * 100_000)
    assert repair("u" + "-" * 3001) == (3 * 3001 + 2, "K" + "D" * 3001 + "I")


def test_reports_and_turns(spark):
    # Invented chat turns.
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes?"), (1, 1, "assistant", "Yes?"), (1, 4, "user", "More"), (1, 5, "assistant", "No. "),
            (2, None, None, None), (2, None, "system", "Be brief."), (3, 7, "tool", "42."), (3, 9, "assistant", "42!\n"),
            (4, None, "user", ""), (None, 0, "user", "Who?"), (None, 1, "assistant", "Me.")]
    frame = spark.createDataFrame([(*r, "x", k) for k, r in enumerate(rows)],
                                  "conv_id long, turn long, role string, text string, was string, position long")
    reports, turns = repair_conversations(frame)
    assert {tuple(r) for r in reports.collect()} == {
        (1, 2, 0, 1, 1, 1, 4, "KKDKK"), (2, 0, 1, 0, 0, 1, 6, "DD"), (3, 1, 0, 0, 0, 1, 2, "RK"), (4, 0, 1, 0, 0, 0, 3, "D"),
        (None, 0, 0, 0, 0, 0, 0, "KK")}
    got = sorted((tuple(r) for r in turns.collect()), key=str)
    assert got == sorted([(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes?"), (1, 2, "user", "More"), (1, 3, "assistant", "No. "),
                          (3, 0, "user", "42."), (3, 1, "assistant", "42!\n"), (None, 0, "user", "Who?"), (None, 1, "assistant", "Me.")], key=str)
    assert [frame.count() for frame in repair_conversations(frame.limit(0))] == [0, 0]
