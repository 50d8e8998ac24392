"""The tree of shared beginnings against a plain one built node by node, from made-up conversations."""

import hashlib
import random

import pytest

from cellwatch.llm import prefixes

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_tree(conversations):
    """{(turns): row} for conversations {id: [(role, text), ...]}."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = []
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in below if m)]
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        out.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children), len(leaves),
                    sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("seed", range(2))
def test_equals_a_plain_tree(spark, seed):
    rnd = random.Random(seed)
    talks = {c: [(rnd.choice("ua"), rnd.choice(["x", "yé", ""])) for _ in range(rnd.choice([0, 1, 2, 3, 3, 6]))] for c in rnd.sample(range(-20, 40_000), 30)}
    talks |= {c + 50_000: t for c, t in list(talks.items())[:9]} | {70_000: [("u", "same")] * 5, 70_001: [("u", "same")] * 7}
    turns = [(c, i, *t) for c, ts in talks.items() for i, t in enumerate(ts)]
    rnd.shuffle(turns)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    assert rows(prefixes.prefix_tree(spark.createDataFrame(turns, SCHEMA), ids)) == plain_tree(talks)


def test_odd_rows(spark):
    given = [(1, None, "u", None), (1, None, None, "b"), (1, 0, "u", "c"), (2, 7, "", "b"), (2, 9, "u", ""), (None, 1, "u", "lost"), (3, 1, "u", "x" * 10 ** 6)]
    df = spark.createDataFrame(given, SCHEMA).selectExpr("*", "1 as depth", "2 as key", "3 as n")
    want = plain_tree({1: [("", "b"), ("u", ""), ("u", "c")], 2: [("", "b"), ("u", "")], 3: [("u", "x" * 10 ** 6)]})
    assert rows(prefixes.prefix_tree(df)) == want
    assert prefixes.prefix_tree(df.limit(0)).collect() == []
