"""Repaired conversations against plain searches over all edits."""

from __future__ import annotations

import hashlib
import itertools
import re
from functools import cache

import numpy as np
import pytest

from casebook.llm import turn_repair

SCHEMA = "conv_id long, turn long, role string, text string, place string, fault string"


def first_faults(turns):
    """Each turn's first fault, as the rules state them."""
    faults, seen = [], set()
    for role, text in turns:
        spoken = text.rstrip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not spoken else "duplicate" if (role, text) in seen
                      else "truncated" if spoken[-1] not in ".!?" else "")
        seen.add((role, text))
    return faults


@cache
def cheapest(turns, faults, state="", inserted=0):
    """Cost, audit and turns of the cheapest repair from here on, by trying every edit; ``state`` is the last role."""
    follow = "assistant" if state == "user" else "user"
    ways = []
    if inserted < 2:
        ways.append((3, "I", follow, (follow, ""), turns, faults, inserted + 1))
    if not turns:
        if state in ("", "assistant"):
            ways.append((0, "", None, None, None, None, 0))
    else:
        (role, text), rest = turns[0], turns[1:]
        ways.append((4, "D", state, None, rest, faults[1:], 0))
        if faults[0] not in ("blank", "duplicate"):
            more = 3 * (faults[0] == "truncated")
            ways.append((3 + more, "R", follow, (follow, text), rest, faults[1:], 0))
            if role == follow or (role == "system" and not state):
                ways.append((more, "K", role, (role, text), rest, faults[1:], 0))
    found = []
    for cost, letter, to, turn, rest, left, count in ways:
        after = (0, "", []) if rest is None else cheapest(rest, left, to, count)
        if after:
            found.append((cost + after[0], letter + after[1], [turn] * bool(turn) + after[2]))
    return min(found, key=lambda way: way[:2]) if found else None


def made_up_turns(seed, count):
    """Turns that often repeat, stop short, stay empty or come from the wrong speaker, invented for these tests."""
    rng = np.random.default_rng(seed)
    roles = rng.choice(["user", "assistant", "system", "tool", "user"], count)
    texts = rng.choice(["", " \n", "Yes.", "No", "Why? "] + [f"Word {i}." for i in range(9)], count)
    return [(str(r), str(t)) for r, t in zip(roles, texts)]


def expected(turns):
    faults = first_faults(turns)
    cost, audit, left = cheapest(tuple(turns), tuple(faults))
    initials = "".join(role[0] for role, _ in turns)
    return {"cost": cost, "audit": audit, "turns": left,
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials)),
            **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")}}


@pytest.mark.parametrize("section", [2, 4096])
def test_repairs_equal_a_plain_search(spark, monkeypatch, section):
    monkeypatch.setattr(turn_repair, "SECTION", section)
    made_up = {i: made_up_turns(i, i % 8 + 1) for i in range(60)}
    rows = [(i, n, role, text, "x", "x") for i, turns in made_up.items() for n, (role, text) in enumerate(turns)]
    found, repaired = turn_repair.repair(spark.createDataFrame(rows, SCHEMA).repartition(5))
    left = {}
    for row in sorted(repaired.collect(), key=lambda r: r["position"]):
        left.setdefault(row["conversation"], []).append((row["role"], row["text"]))
    for row in found.collect():
        want = expected(made_up[row["conversation"]])
        assert row["gaps"] == 0
        assert {**row.asDict(), "turns": left.get(row["conversation"], [])} == want | {
            "conversation": row["conversation"], "gaps": 0}
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in want["turns"]))
    assert found.count() == len(made_up)
    for row in turn_repair.digests(repaired).collect():
        lines = "\n".join(f"{role}:{text}" for role, text in left[row["conversation"]])
        assert row["sha256"] == hashlib.sha256(lines.encode()).hexdigest()


def test_costs_and_edits_do_not_depend_on_sections():
    rng = np.random.default_rng(5)
    for roles in ["u" * 50, "s" * 50, "".join(rng.choice(list("sua-"), 50))]:
        faults = "".join(rng.choice(list("b-t--"), 50))
        (_, whole, cost), = turn_repair.section_costs(roles, faults, [turn_repair.END])
        (_, half, late), = turn_repair.section_costs(roles[20:], faults[20:], [turn_repair.END])
        (_, start, early), = turn_repair.section_costs(roles[:20], faults[:20], [half])
        assert (whole, cost) == (start, early + late)


def test_a_conversation_far_longer_than_a_section(spark, monkeypatch):
    monkeypatch.setattr(turn_repair, "SECTION", 16)
    # All turns are a user's: the best edits alternate, which a section can't know without the next one.
    rows = [(1, n // 2, "user", f"Turn {n}.", "x", "x") for n in range(501)]
    row, = turn_repair.repair(spark.createDataFrame(rows, SCHEMA)).conversations.collect()
    faults = "-" * 501
    (letters, _), *_ = turn_repair.section_edits("u" * 501, faults, turn_repair.END, True)
    assert (row["audit"], row["cost"], row["gaps"]) == (letters, 3 * (letters.count("I") + letters.count("R")), 0)
    assert row["illegal"] == 500


def test_nulls_gaps_and_empty_tables(spark):
    rows = [(1, None, None, "Hi.", "x", "x"), (1, 3, "user", None, "x", "x"), (1, 7, "user", "Why?", "x", "x"),
            (None, 2, "user", "So?", "x", "x"), (2, None, "user", "So?", "x", "x")]
    df = spark.createDataFrame(rows, SCHEMA)
    found, repaired = turn_repair.repair(df)
    rows = {r["conversation"]: r for r in found.collect()}
    # Two new roles and a deletion cost 10; deleting two turns and inserting an answer would cost 11.
    assert {c: (r["gaps"], r["blank"], r["cost"], r["audit"]) for c, r in rows.items()} == {
        1: (3, 1, 10, "RDR"), None: (0, 0, 3, "KI"), 2: (0, 0, 3, "KI")}
    assert turn_repair.digests(repaired).count() == 3
    found, repaired = turn_repair.repair(df.limit(0))
    assert found.count() == repaired.count() == turn_repair.digests(repaired).count() == 0
