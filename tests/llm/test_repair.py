"""Repairs of short made-up conversations against all possible lists of edits."""

import hashlib
import random
import re
from functools import cache

import pytest

from cellwatch.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest(codes):
    """(cost, letters, new roles) of the best repair; every edit is tried, with a bound on inserted turns."""
    @cache
    def best(i, last, room):
        ways = [(0, "", ())] if i == len(codes) and last in ("", "a") else []

        def step(letter, cost, role, done, left):
            if role is None or role in {"": "su", "s": "u", "u": "a", "a": "u"}[last]:
                rest = best(i + done, last if role is None else role, left)
                if rest:
                    ways.append((cost + rest[0], letter + rest[1], ((role if letter in "RI" else None),) + rest[2]))

        if room:
            for role in "ua":
                step("I", 3, role, 0, room - 1)
        if i < len(codes):
            step("D", 4, None, 1, 2)
            if codes[i] != "x":
                more = 3 * codes[i].isupper()
                step("K", more, codes[i].lower(), 1, 2)
                for role in "ua":
                    step("R", 3 + more, role, 1, 2)
        return min(ways, default=None)

    return best(0, "", 2)


@pytest.mark.parametrize("block", [3, 16])
def test_no_repair_is_cheaper_or_comes_first(monkeypatch, block):
    monkeypatch.setattr(repair, "BLOCK", block)
    rnd = random.Random(4)
    for _ in range(600):
        codes = "".join(rnd.choice("suaUAxoOuuaa") for _ in range(rnd.randint(0, 9)))
        got = list(repair.edits(codes))
        want = cheapest(codes)
        assert "".join(e for _, e, _ in got) == want[1], codes
        assert [r and r[0] for _, _, r in got] == list(want[2])
        assert sum(repair.COST[e] + 3 * (e != "D" and e != "I" and codes[i].isupper()) for i, e, _ in got) == want[0]


def test_long_conversations_stay_cheap():
    codes = "xuUaoA" * 20_000
    letters = "".join(e for _, e, _ in repair.edits(codes))
    assert len(re.sub("I", "", letters)) == len(codes) and letters.count("D") >= 20_000


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_report(spark):
    given = {1: [(0, "system", "Be kind."), (1, "user", "Hi!"), (2, "assistant", "Hello.")],
             2: [(0, "assistant", "Who?"), (3, "user", "me"), (3, "user", "me"), (None, "user", " \n")],
             3: [(5, "user", " ")], 4: [(1, "tool", "Found it! ")]}
    df = spark.createDataFrame([(c, *t) for c, ts in given.items() for t in ts], SCHEMA).selectExpr("*", "1 as step", "'x' as edit")
    got = {r.conv_id: tuple(r)[1:] for r in repair.repair_report(df).collect()}
    assert got == {1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.\nuser:Hi!\nassistant:Hello.")),
                   2: (2, 1, 1, 1, 1, 15, "DIKDD", sha("user:\nassistant:Who?")),
                   3: (0, 1, 0, 0, 0, 4, "D", sha("")), 4: (0, 0, 0, 0, 0, 4, "D", sha(""))}
    assert repair.repair_report(df.limit(0)).collect() == []


def test_odd_rows(spark):
    given = [(1, None, None, None), (None, 1, "user", "lost"), (2, 2 ** 60, "", "."), (3, 1, "user", "long " * 10 ** 6 + "."), (3, 1, "user", "long " * 10 ** 6 + ".")]
    _, repaired = repair.repair_conversations(spark.createDataFrame(given, SCHEMA))
    got = {}
    for r in repaired.orderBy("conv_id", "step").collect():
        got.setdefault(r.conv_id, []).append((r.edit, r.role, len(r.text)))
    size = 5 * 10 ** 6 + 1
    assert got == {1: [("D", "", 0)], 2: [("D", "", 1)], 3: [("K", "user", size), ("D", "user", size), ("I", "assistant", 0)]}
