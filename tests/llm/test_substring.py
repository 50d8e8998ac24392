"""Repeated passages against a plain loop over all windows."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from cellwatch.llm import substring
from tests.llm.frames import docs_df, odd_docs


def plain(texts, window):
    """Removed word positions per document, documents in the order of their ids."""
    first, removed = {}, []
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    for d, words in enumerate(split):
        for i in range(len(words) - window + 1):
            first.setdefault(tuple(words[i:i + window]), d)
    for d, words in enumerate(split):
        removed.append({i + k for i in range(len(words) - window + 1) if first[tuple(words[i:i + window])] < d for k in range(window)})
    return split, removed


def made_up(seed):
    rnd = random.Random(seed)
    word = lambda: rnd.choice("a b c d e f g é, h. i j k".split())
    passages = [[word() for _ in range(rnd.randint(10, 40))] for _ in range(6)]
    texts = [None, "", "the " * 60, "the " * 30 + "end"]
    for _ in range(60):
        words = []
        for _ in range(rnd.randint(0, 6)):
            words += rnd.choice(passages) if rnd.random() < 0.5 else [word() for _ in range(rnd.randint(1, 30))]
        texts.append("".join(w + rnd.choice([" ", "\n", "\t "]) for w in words))
    return texts + texts[4:8]


@pytest.mark.parametrize("seed", [1, 2])
def test_removed_words(spark, seed):
    texts = made_up(seed)
    split, removed = plain(texts, 13)
    got = {r.row.doc_id: r for r in substring.drop_repeated_passages(docs_df(spark, texts).repartition(3)).collect()}
    for d, words in enumerate(split):
        assert got[d].n_removed == len(removed[d])
        assert (got[d].row.text or "").split() == [w for i, w in enumerate(words) if i not in removed[d]]
        if not removed[d]:
            assert got[d].row.text == texts[d]


def test_different_words_stay_though_their_hashes_meet(spark):
    start = " ".join(f"w{i}" for i in range(12))
    given = [f"{start} x143718", f"{start} x159505"]  # equal in the last 32 bits of their windows' hashes
    got = substring.drop_repeated_passages(docs_df(spark, given)).collect()
    assert sorted((r.row.text, r.n_removed) for r in got) == [(t, 0) for t in given]


def test_words_decide_over_spans():
    own, other = [f"w{i}" for i in range(20)], [f"w{i}" for i in range(15)] + ["x"] * 5
    text = " ".join(own)
    at = np.array([substring.text_mark(text.encode())])
    assert substring.without_spans(text, at, np.array([8]), [[" ".join(other).encode()]], 13) == (" ".join(own[15:]), 15)


def test_batch_borders_do_not_matter():
    texts = [t.encode() for t in made_up(3) if t]
    ids = list(range(len(texts)))
    whole = substring.path_pieces(ids, texts, 13)
    order = pa.table(whole).sort_by([("key", "ascending"), ("doc_id", "ascending"), ("at", "ascending")]).combine_chunks()
    places = lambda batches: sorted((d, p + i) for b in substring.repeated_spans(batches)
                                    for d, p, n, *_ in zip(*(c.to_pylist() for c in b.columns)) for i in range(n))
    assert places(order.to_batches()) == places(order.to_batches(max_chunksize=3)) != []


def test_odd_rows(spark):
    docs = odd_docs(spark)
    got = substring.drop_repeated_passages(docs)
    assert got.select("row.*").columns == docs.columns
    assert sorted(map(str, (tuple(r.row) for r in got.collect()))) == sorted(map(str, (tuple(r) for r in docs.collect())))
    assert substring.drop_repeated_passages(docs.limit(0)).collect() == []
    passage = " ".join(f"w{i}" for i in range(20))
    rows = substring.drop_repeated_passages(docs_df(spark, [passage, f"x {passage}", f"y z {passage} end", passage], ids=[1, 2, 2, None])).collect()
    assert sorted(r.row.text for r in rows) == sorted([passage, "x ", "y z end", passage])
