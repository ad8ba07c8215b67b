"""Conversation repair against a search through all edits. All messages are made up for the tests."""

from __future__ import annotations

import random
import re

from shelfwise.llm import repair

SOUND = re.compile(r"(s?(ua)+)?\Z")


def plain_repair(initials: list[str], faults: list[str | None]) -> tuple[int, str]:
    """The least (cost, edits) of all that give a sound order, with up to two insertions in a row."""
    best = (10**9, "")

    def edit(at: int, roles: str, cost: int, audit: str, inserted: int) -> None:
        nonlocal best
        if cost > best[0]:
            return
        if at == len(initials) and SOUND.match(roles):
            best = min(best, (cost, audit))
        if inserted < 2:
            for role in "ua":
                edit(at, roles + role, cost + 3, audit + "I", inserted + 1)
        if at < len(initials):
            edit(at + 1, roles, cost + 4, audit + "D", 0)
            if faults[at] not in (repair.BLANK, repair.DUPLICATE):
                more = cost + (3 if faults[at] else 0)
                edit(at + 1, roles + initials[at], more, audit + "K", 0)
                for role in "ua":
                    edit(at + 1, roles + role, more + 3, audit + "R", 0)

    edit(0, "", 0, "", 0)
    return best


def test_cheapest_repair_equals_a_plain_search():
    rng = random.Random(4)
    for _ in range(150):
        n = rng.randrange(5)
        initials = [rng.choice("suat") for _ in range(n)]
        faults = [rng.choice([None, None, repair.BLANK, repair.DUPLICATE, repair.TRUNCATED]) for _ in range(n)]
        assert repair.cheapest(initials, faults) == plain_repair(initials, faults)


def test_long_conversations():
    cost, audit = repair.cheapest(list("ua") * 20_000 + ["u"], [None] * 40_001)
    assert (cost, audit) == (3, "K" * 40_001 + "I")


def test_repair_of_conversations(spark):
    rows = [
        (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello."), (1, 2, "assistant", "Hello."), (1, 5, "user", "Well"), (1, None, "system", "Be kind."),
        (2, 1, "assistant", " \t"), (2, 3, None, None), (3, None, "user", "One."), (3, None, "assistant", "Two!"), (None, 1, "user", "Who?"),
    ]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, messages string")
    found = {r["conv_id"]: r for r in repair.repair(table, spark.createDataFrame([(1,), (9,), (9,)], "conv_id long")).collect()}
    assert len(found) == 5
    assert tuple(found[1])[1:-1] == (2, 0, 1, 1, 1, 8, "KKKDD")
    assert found[1]["repaired"] == [("system", "Be kind."), ("user", "Hi."), ("assistant", "Hello.")]
    assert tuple(found[2])[1:] == (1, 2, 0, 0, 1, 8, "DD", [])
    # Messages without a turn are in order of their roles.
    assert tuple(found[3])[1:-1] == (0, 0, 0, 0, 0, 6, "IKKI")
    assert tuple(found[9])[1:] == (0, 0, 0, 0, 0, 0, "", [])
    assert found[None]["audit"] == "KI"
    assert repair.repair(table.limit(0)).isEmpty()
