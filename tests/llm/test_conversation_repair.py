"""Repair of conversations. All turns are made up for the tests."""

import random

import pytest

from talentlake.llm import conversation_repair as repair

FOLLOWS = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}


def plain_search(turns):
    """Cheapest edits by trying them all until nothing gets better."""
    best, changed = {(0, ""): (0, "")}, True
    while changed:
        changed = False
        for (at, last), (cost, edits) in list(best.items()):
            ways = [(2, "I", at, role) for role in "ua"]
            if at < len(turns):
                extra, role = turns[at].isupper(), turns[at].lower()
                ways.append((3, "D", at + 1, last))
                if role != "-":
                    ways += [(extra, "K", at + 1, role)] + [(2 + extra, "R", at + 1, other) for other in "ua"]
            for more, edit, then, role in ways:
                if edit != "D" and (last, role) not in FOLLOWS:
                    continue
                found = cost + more, edits + edit
                if found < best.get((then, role), (99999, "")):
                    best[then, role], changed = found, True
    return min(best[len(turns), last] for last in ("", "a") if (len(turns), last) in best)


def test_cheapest_edits_equal_plain_search():
    draw = random.Random(7)
    cases = ["", "ua", "sua", "uu", "a", "s", "-", "x", "sS", "auau"]
    cases += ["".join(draw.choice("suauaSUAx-") for _ in range(draw.randint(1, 12))) for _ in range(400)]
    for turns in cases:
        assert repair.cheapest_edits(turns) == plain_search(turns), turns


def test_blocks_give_the_same_edits():
    draw = random.Random(8)
    for _ in range(60):
        turns = "".join(draw.choice("uauasUA-") for _ in range(draw.randint(5, 40)))
        assert repair.repair_plan(turns, block_turns=4) == repair.cheapest_edits(turns), turns


def test_long_conversation():
    cost, edits = repair.repair_plan("ua" * 50_000 + "u")
    assert cost == 2 and edits == "K" * 100_001 + "I"


def rows_of(df):
    return {r.conv_id: r for r in df.collect()}


@pytest.fixture(scope="module")
def found(spark):
    rows = [("fine", 1, "user", "Hello."), ("fine", 2, "assistant", "Hi! "), ("late", 4, "assistant", "Yes."), ("late", 1, "user", "Is it?"),
            ("odd", None, "user", "One."), ("odd", 3, "user", "One."), ("odd", 3, None, "Two."), ("odd", 9, "assistant", None),
            ("odd", 5, "assistant", "cut off"), ("gone", 1, "system", ""), (None, 1, "user", "Nobody.")]
    table = spark.createDataFrame([(*row, 1) for row in rows], "conv_id string, turn int, role string, text string, audit int")
    plans, turns = repair.repair(table)
    return rows_of(plans), sorted(((r.conv_id or "", r.place, r.role, r.text) for r in turns.collect()))


def test_faults_are_counted_once(found):
    plans, _ = found
    assert tuple(plans["fine"])[1:] == (0, 0, 0, 0, 0, 0, "KK")
    assert tuple(plans["late"])[1:] == (2, 0, 0, 0, 0, 0, "KK")
    odd = plans["odd"]
    assert (odd.gaps, odd.blank, odd.duplicate, odd.truncated, odd.illegal) == (4, 1, 1, 1, 3)
    # kept user, then the turn without role, the repeated one, the cut-off one and the empty one
    assert (odd.cost, odd.audit) == (10, "KDDKD")
    assert (plans["gone"].cost, plans["gone"].audit) == (3, "D")
    assert (plans[None].cost, plans[None].audit) == (2, "KI")


def test_edits_are_carried_out(found):
    _, turns = found
    assert [t for t in turns if t[0] == "odd"] == [("odd", 0, "user", "One."), ("odd", 1, "assistant", "cut off")]
    assert [t for t in turns if t[0] == ""] == [("", 0, "user", "Nobody."), ("", 1, "assistant", "")]
    assert not [t for t in turns if t[0] == "gone"]


def test_empty_table(spark):
    plans, turns = repair.repair(spark.createDataFrame([], "conv_id string, turn int, role string, text string"))
    assert plans.count() == 0 and turns.count() == 0
