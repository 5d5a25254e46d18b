"""Repair of conversations. All turns are made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from slotsync.llm.conversations import Repair, Script, audit_conversations, repair_conversations

INSERTED = [(0, "", ""), *[(5, "I", r) for r in "ua"], *[(10, "II", r) for r in ("ua", "au")]]


def _cheapest(turns):
    """(cost, letters, roles) by trying everything: turns are (initial, must go, cut off)."""
    slots = [INSERTED]
    for initial, must_go, cut_off in turns:
        stay = [] if must_go else [(5 * cut_off, "K", initial), *[(1 + 5 * cut_off, "R", r) for r in "ua"]]
        slots += [[(2, "D", ""), *stay], INSERTED]
    ways = {("", ""): 0}
    for slot in slots:
        grown = {}
        for (letters, roles), cost in ways.items():
            for more, letter, role in slot:
                key = letters + letter, roles + role
                grown[key] = min(grown.get(key, 1 << 30), cost + more)
        ways = {k: c for k, c in grown.items() if c <= 2 * len(turns)}
    return min((c, *k) for k, c in ways.items() if re.fullmatch("(s?(ua)+)?", k[1]))


def test_edits_are_the_cheapest_of_all():
    draw = random.Random(3)
    for _ in range(400):
        turns = [(draw.choice("suaux"), draw.random() < 0.2, draw.random() < 0.3) for _ in range(draw.randint(0, 4))]
        script = Script()
        repair = Repair(script.write)
        for initial, *faults in turns:
            repair.add((initial, ""), initial, *faults)
        cost, lines = repair.finish(), script.take()
        assert (cost, "".join(e for e, _, _ in lines), "".join(r[:1] for e, r, _ in lines if e != "D")) == _cheapest(turns)


def test_memory_holds_only_undecided_turns():
    draw, script = random.Random(4), Script()
    repair = Repair(script.write)
    most = edits = 0
    for _ in range(20_000):
        initial = draw.choice("ua")
        repair.add((initial, ""), initial, draw.random() < 0.1, draw.random() < 0.1)
        most, edits = max(most, repair.undecided), edits + len(script.take())
    assert most < 500 and edits > 19_000


@pytest.fixture(scope="module")
def turns(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 1, "assistant", "Hello!"), (1, 4, "user", "Hi."), (1, 5, "assistant", "cut of"),
            (2, None, None, None), (2, 3, "system", " \t"), (3, 0, "user", "Why?"), (3, 1, "user", "Because."), (None, 0, "user", "So.\n"),
            (4, 0, "system", "Be kind."), (4, 1, "user", "x" * 100_000 + ".")]
    return spark.createDataFrame([(*r, "extra", 1) for r in rows], "id long, at long, who string, said string, edit string, conv int").repartition(3)


def test_reports_and_repaired_turns(turns):
    got = {r["id"]: tuple(r)[1:] for r in audit_conversations(turns, "id", "at", "who", "said").collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert got[1] == (2, 0, 2, 1, 1, 6, "KKDDD", digest("user:Hi.", "assistant:Hello!"))
    assert got[2] == (0, 2, 0, 0, 1, 4, "DD", digest())
    assert got[3] == (0, 0, 0, 0, 1, 1, "KR", digest("user:Why?", "assistant:Because."))
    assert got[None][-2] == "D" and got[4][-3:-1] == (2, "RR")
    lines = sorted(map(tuple, repair_conversations(turns, "id", "at", "who", "said").filter("id = 3").collect()))
    assert lines == [(3, 1, "K", "user", "Why?"), (3, 2, "R", "assistant", "Because.")]


def test_tables_without_rows(turns):
    assert audit_conversations(turns.limit(0), "id", "at", "who", "said").count() == 0
    assert repair_conversations(turns.limit(0), "id", "at", "who", "said").count() == 0
