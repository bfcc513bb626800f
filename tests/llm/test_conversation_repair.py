"""Repairs against an exhaustive search; all chat turns here are made up for the tests."""

import random
from functools import cache

import pytest

from affinity.llm.conversation_repair import Repair, repair


def cheapest(turns):
    """Cost and edits of the best repair, worked out from the end; ``turns`` are (initial, fault)."""
    step = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}

    @cache
    def best(i, last, inserts=2):
        found = [(0, "")] if i == len(turns) and last in ("", "a") else []
        ways = [(2, "I", i, r, inserts - 1) for r in "ua" if inserts]
        if i < len(turns):
            initial, fault = turns[i]
            ways.append((3, "D", i + 1, None, 2))
            if fault not in ("blank", "duplicate"):
                extra = int(fault == "truncated")
                ways += [(extra, "K", i + 1, initial, 2), (2 + extra, "R", i + 1, "u", 2), (2 + extra, "R", i + 1, "a", 2)]
        for cost, edit, j, role, left in ways:
            after = last if role is None else step.get((last, role))
            if after is not None:
                rest = best(j, after, left)
                if rest:
                    found.append((cost + rest[0], edit + rest[1]))
        return min(found, default=None)

    return best(0, "")


@pytest.mark.parametrize("roles", ["sua", "suax", "x", "uuua", "ssssu"])
def test_search_equals_exhaustive_one(roles):
    rng = random.Random(roles)
    for _ in range(1500):
        turns = [(rng.choice(roles), rng.choice([None] * 5 + ["blank", "duplicate", "truncated", "truncated"]))
                 for _ in range(rng.randrange(13))]
        search, done = Repair(), []
        for role, fault in turns:
            done += search.add((role,), fault)
        done += search.end()
        cost, edits = cheapest(turns)
        assert "".join(e for e, _, _ in done) == edits, turns


def test_decided_edits_leave_the_tree():
    search = Repair()
    waiting = [len(list(search.add((role,), None))) for role in ["system", *["user", "assistant"] * 500]]
    assert sum(waiting) > 990


def made(spark, rows):
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, extra string, edit int")


def test_rows(spark):
    df = made(spark, [
        (1, 2, "assistant", "Hello.", "x", 1), (1, 1, "user", "Hi!", None, 2),      # in no order
        (2, 1, "user", "One.", None, 0), (2, 1, "user", "One.", None, 0), (2, 3, "assistant", "cut off", None, 0),
        (3, None, None, None, None, None), (3, 0, "user", "Why?\n ", None, 0),
        (4, 0, "system", "Rules.", None, 0), (4, 1, "assistant", "So.", None, 0), (4, 2, "assistant", "So.", None, 0),
        (None, 0, "tool", "Result.", None, 0)]).repartition(5)
    got = {}
    for r in repair(df).collect():
        got.setdefault(r.conv_id, []).append((r.turn, r.edit, r.cost, r.role, r.text, r.fault, r.misplaced))
    assert got == {
        1: [(1, "K", 0, "user", "Hi!", None, False), (2, "K", 0, "assistant", "Hello.", None, False)],
        2: [(1, "K", 0, "user", "One.", None, False), (1, "D", 3, "user", "One.", "duplicate", True),
            (3, "K", 1, "assistant", "cut off", "truncated", False)],
        3: [(None, "D", 3, "", "", "blank", False), (0, "K", 0, "user", "Why?\n ", None, True),
            (None, "I", 2, "assistant", "", None, None)],
        4: [(0, "K", 0, "system", "Rules.", None, False), (None, "I", 2, "user", "", None, None),
            (1, "K", 0, "assistant", "So.", None, True), (2, "D", 3, "assistant", "So.", "duplicate", True)],
        None: [(0, "D", 3, "tool", "Result.", None, False)]}


def test_no_rows_and_one_long_conversation(spark):
    assert repair(made(spark, []).limit(0)).count() == 0
    rows = spark.range(30_000).selectExpr(
        "7L AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role", "concat('Turn ', id, '.') AS text")
    assert repair(rows).where("edit = 'K'").count() == 30_000
