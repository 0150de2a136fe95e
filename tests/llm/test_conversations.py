"""Conversation repair against trying every edit, on made-up turns."""

import hashlib
import itertools
import random
import re

import pytest

from cinelytics.llm import conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, step string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(rows: str) -> tuple[int, str]:
    """Every way to keep, delete or give a role to each row, with at most one insertion between rows."""
    found = []
    gaps = list(itertools.product(("", "I"), repeat=len(rows) + 1))
    for edits in itertools.product("DKR", repeat=len(rows)):
        if any(e != "D" and r in "0123" for e, r in zip(edits, rows)):
            continue
        for inserted in [*gaps, *([*g[:-1], "II"] for g in gaps)]:
            audit = "".join(a + b for a, b in zip(inserted, [*edits, ""]))
            cost, last, row = 0, "", 0
            for e in audit:
                code = rows[row] if e != "I" else ""
                row += e != "I"
                cost += {"D": 3, "I": 2, "K": 0, "R": 2}[e] + (e in "KR" and code.isupper())
                if e == "D":
                    continue
                role = code.lower() if e == "K" else FOLLOWS[last][-1]
                if role not in FOLLOWS[last]:
                    break
                last = role
            else:
                if last in ("", "a"):
                    found.append((cost, audit))
    return min(found)


def test_lightest_derivation_is_the_cheapest_of_all_edits():
    for n in range(4):
        for rows in map("".join, itertools.product("suaxUA2", repeat=n)):
            assert conversations.lightest(rows) == cheapest(rows), rows
    rng = random.Random(1)
    for rows in ("".join(rng.choice("suaxSUAX01") for _ in range(5)) for _ in range(40)):
        assert conversations.lightest(rows) == cheapest(rows), rows


def test_long_conversations_are_derived_in_parts(monkeypatch):
    rng = random.Random(2)
    chains = ["".join(rng.choice("suaxUA2") for _ in range(rng.randint(1, 60))) for _ in range(100)]
    whole = [conversations.lightest(c) for c in chains]
    monkeypatch.setattr(conversations, "PART", 4)
    assert [conversations.lightest(c) for c in chains] == whole
    monkeypatch.undo()
    cost, audit = conversations.lightest("uA" * 100_000)
    assert cost == 100_000 and audit == "K" * 200_000


@pytest.fixture(scope="module")
def talk(spark):
    # Made-up turns, some of them deliberately broken.
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
        (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 5, "assistant", "Two"),
        (3, None, "assistant", "First."), (3, 2, "tool", "Second."), (3, 3, None, None),
        (4, 1, "user", " \n"), (5, 7, "user", "Alone. \t"), (None, 1, "user", "Lost."), (None, 2, "assistant", "Found."),
    ]
    return spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(5)


def test_rows_are_repaired_and_reported(talk):
    repaired, report = conversations.repair(talk)
    assert {tuple(r) for r in report.collect()} == {
        (1, 0, 0, 0, 0, 0, 0, "KKK"), (2, 4, 0, 1, 1, 1, 4, "KDK"), (3, 0, 1, 0, 0, 2, 7, "RRD"),
        (4, 0, 1, 0, 0, 0, 3, "D"), (5, 0, 0, 0, 0, 0, 2, "KI"), (None, 0, 0, 0, 0, 0, 0, "KK"),
    }
    lines: dict = {}
    for r in sorted(repaired.collect(), key=lambda r: r.step):
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert lines == {
        1: ["system:Be brief.", "user:Hello?", "assistant:Hi!"], 2: ["user:One.", "assistant:Two"],
        3: ["user:First.", "assistant:Second."], 5: ["user:Alone. \t", "assistant:"], None: ["user:Lost.", "assistant:Found."],
    }
    sums = {r.conv_id: r.sha256 for r in conversations.digests(repaired).collect()}
    assert sums == {i: hashlib.sha256("\n".join(x).encode()).hexdigest() for i, x in lines.items()}


def test_sound_conversations_stay_and_repairs_hold(spark, talk):
    rng = random.Random(3)
    rows = [(c, t, rng.choice(("user", "assistant", "system", "x")), rng.choice(("Yes.", "No", "", f"{t}!")), None) for c in range(60) for t in range(c)]
    repaired, _ = conversations.repair(spark.createDataFrame(rows, SCHEMA))
    again, report = conversations.repair(repaired.where("text != ''").selectExpr("conv_id", "step AS turn", "role", "text", "edit AS step"))
    roles: dict = {}
    for r in repaired.orderBy("conv_id", "step").collect():
        roles[r.conv_id] = roles.get(r.conv_id, "") + r.role[0]
    assert len(roles) > 40 and all(re.fullmatch("(s?(ua)+)?", x) for x in roles.values())
    empty = conversations.repair(talk.limit(0))
    assert empty[0].count() == empty[1].count() == conversations.digests(empty[0]).count() == 0
