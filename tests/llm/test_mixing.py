"""Targets and copies against a plain water-filling loop."""

import random

import pytest

from cellwatch.llm import mixing
from tests.llm.frames import docs_df, odd_docs


def plain_targets(sizes, weights=(5, 2, 1), cap=3):
    """Share out the total by weight and reshare the excess until no target is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    target, capped, left = {}, set(), float(sum(sizes.values()))
    while True:
        free = [s for s in order if s not in capped]
        level = left / sum(weight[s] for s in free) if free else 0
        over = [s for s in free if level * weight[s] > cap * sizes[s]]
        if not over:
            return target | {s: level * weight[s] for s in free}
        for s in over:
            capped.add(s)
            target[s] = cap * sizes[s]
            left -= target[s]


@pytest.mark.parametrize("seed", range(3))
def test_targets(spark, seed):
    rnd = random.Random(seed)
    sizes = {s: rnd.choice([0, 3, 50, 1000, 90000]) for s in ["a", "b", "ä", "Z", "", None, "\U0001f600", "�"]}
    got = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"))
    want = plain_targets(sizes)
    for r in got.collect():
        assert r.target == pytest.approx(want[r.source])


def test_taken_words_come_near_their_targets(spark):
    rnd = random.Random(1)
    texts = ["w " * int(rnd.lognormvariate(4, 1)) for _ in range(3000)]
    sources = [rnd.choice(["big"] * 6 + ["mid", "mid", "small", None]) for _ in texts]
    docs = docs_df(spark, texts, sources)
    rows = mixing.copies_per_document(docs).collect()
    assert len(rows) == len(texts) and max(r.copies for r in rows) <= 3 and min(r.copies for r in rows) >= 0
    for source in set(sources):
        own = [r for r in rows if r.source == source]
        largest = max(r.size for r in own)
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= largest + 0.02 * own[0].target
        assert own[0].source_size == sum(r.size for r in own)
    again = {(r.doc_id, r.copies) for r in mixing.copies_per_document(docs.repartition(7)).collect()}
    assert again == {(r.doc_id, r.copies) for r in rows}
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)


def test_odd_rows(spark):
    docs = odd_docs(spark)
    rows = {(r.doc_id, r.source): r for r in mixing.copies_per_document(docs).collect()}
    assert len(rows) == 9
    assert rows[(4, "a")].size == 16 and rows[(None, None)].size == 0 and rows[(6, "b")].size == 54000
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies * (2 if k == (4, "a") else 1) for k, r in rows.items())
    assert mixing.copies_per_document(docs.limit(0)).collect() == []
