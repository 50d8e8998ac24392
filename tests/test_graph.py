"""Components against a plain union-find over made-up graphs."""

import random

import pytest

from cellwatch.operators import graph


def by_hand(edges):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for a, b in edges:
        x, y = find(a), find(b)
        root[max(x, y)] = min(x, y)
    return {x: find(x) for x in root}


def components(spark, edges):
    df = spark.createDataFrame(edges, "a long, b long")
    return {r.node: r.component for r in graph.connected_components(df).collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_random_graphs(spark, seed):
    rnd = random.Random(seed)
    edges = [(rnd.randrange(300), rnd.randrange(300)) for _ in range(170)]
    edges = [(a, b) for a, b in edges if a != b]
    assert components(spark, edges) == by_hand(edges)


def test_long_chain_needs_few_rounds(spark, monkeypatch):
    order = list(range(500))
    random.Random(5).shuffle(order)
    # Neighbouring numbers lie far apart on half of the chain and in rising order on the other half.
    order = order[:250] + sorted(order[250:])
    edges = list(zip(order, order[1:]))
    reads = []
    read = type(spark.read).parquet
    monkeypatch.setattr(type(spark.read), "parquet", lambda self, *p: reads.append(p[0]) or read(self, *p))
    assert set(components(spark, edges).values()) == {0}
    assert len({p for p in reads if "parents-" in p}) <= 20


def test_no_edges_and_edges_without_meaning(spark):
    assert components(spark, []) == {}
    assert components(spark, [(3, 3), (None, 2), (4, None)]) == {}
