"""Links and groups against all pairs of made-up vectors."""

import numpy as np
import pytest

from cellwatch.llm import vectors
from tests.test_graph import by_hand


def plain(units, cosine=0.9):
    close = np.triu(units @ units.T >= cosine, 1)
    pairs = list(zip(*map(list, np.nonzero(close))))
    return pairs, (close | close.T).sum(1)


def at_cosine(rng, unit, cosine):
    other = rng.normal(size=unit.shape)
    other -= (other @ unit) * unit
    return cosine * unit + np.sqrt(1 - cosine ** 2) * other / np.linalg.norm(other)


@pytest.fixture(scope="module")
def made_up():
    """Lone vectors, pairs just above and below the threshold, chains and a crowded spot."""
    rng = np.random.default_rng(3)
    lone = rng.normal(size=(1500, 32))
    lone /= np.linalg.norm(lone, axis=1)[:, None]
    rows = list(lone)
    for i in range(300):
        rows.append(at_cosine(rng, lone[i], rng.choice([0.88, 0.91, 0.93, 0.97, 0.999])))
    for _ in range(20):
        rows.append(at_cosine(rng, rows[-1], 0.93))
    rows += [at_cosine(rng, lone[7], 0.995) for _ in range(150)]
    return np.array(rows)


def result(spark, rows, **more):
    df = spark.createDataFrame([(i, v.tolist()) for i, v in rows], "vec_id long, embedding array<double>")
    return {r.vec_id: r for r in vectors.near_duplicate_vectors(df, **more).collect()}


def test_all_lists_give_all_links(spark, made_up, monkeypatch):
    monkeypatch.setattr(vectors, "MEMBERS", 40)
    monkeypatch.setattr(vectors, "SEARCHERS", 300)
    pairs, links = plain(made_up)
    got = result(spark, enumerate(made_up * 3), probes=1000)
    want = by_hand(pairs)
    assert [got[i].n_links for i in range(len(made_up))] == links.tolist()
    assert [got[i].component_id for i in range(len(made_up))] == [want.get(i, i) for i in range(len(made_up))]
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_recall_with_the_usual_probes(spark, made_up):
    _, links = plain(made_up)
    got = result(spark, enumerate(made_up))
    found = np.array([got[i].n_links for i in range(len(made_up))])
    assert (found <= links).all()
    hard = np.r_[0:7, 8:300]  # outside the crowded spot, whose links are easy
    assert found[hard].sum() >= 0.93 * links[hard].sum()


def test_odd_rows(spark):
    a, b = [1.0, 0.0, 0.0], [0.0, 2.0, 0.0]
    rows = [(1, a), (2, a), (2, a), (3, [5.0, 0.1, 0.0]), (4, b), (5, None), (6, []), (7, [0.0, 0.0, 0.0]), (8, [1.0, None, 0.0]),
            (9, [float("nan"), 0.0, 0.0]), (10, [float("inf"), 0.0, 0.0]), (None, a)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 as unit", "2 as id", "3 as n", "'x' as list")
    got = vectors.near_duplicate_vectors(df).collect()
    assert sorted((tuple(r) for r in got), key=str) == sorted(
        [(1, 2, 1, True), (2, 2, 1, False), (2, 2, 1, False), (3, 2, 1, False), (4, 0, 4, True), (None, 0, None, True)]
        + [(i, 0, i, True) for i in range(5, 11)], key=str)
    assert vectors.near_duplicate_vectors(df.limit(0)).collect() == []


def test_vectors_of_another_length_link_with_nothing(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0, 0.0]), (3, [1.0, 0.0]), (4, [1.0, 0.1, 0.0]), (5, [0.0, 0.0, 3.0])]
    got = vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(map(tuple, got)) == [(1, 0, 1, True), (2, 1, 2, True), (3, 0, 3, True), (4, 1, 2, False), (5, 0, 5, True)]


@pytest.mark.parametrize("n", [2_000, 2_000_000, 20_000_000])
def test_probing_finds_links_in_tables_of_any_size(n):
    """Pairs at the threshold, among as many lists as a table of ``n`` vectors has."""
    rng = np.random.default_rng(5)
    units = lambda k: (lambda v: v / np.linalg.norm(v, axis=1)[:, None])(rng.normal(size=(k, 64)))
    centres = vectors.k_means(units(min(n, vectors.SAMPLE)), int(n ** 0.5) + 1, rounds=2)
    one = units(1000)
    other = np.array([at_cosine(rng, v, 0.9) for v in one])
    probes = vectors.usual_probes(len(centres))
    a, b = vectors.nearest(one, centres, probes), vectors.nearest(other, centres, probes)
    assert ((a == b[:, :1]).any(1) | (b == a[:, :1]).any(1)).mean() >= 0.98
