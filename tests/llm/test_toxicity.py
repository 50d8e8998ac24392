"""Restored words and scores on made-up texts; ``grobian`` and ``numpty`` stand for insults."""

import itertools
import random
from math import log

import pytest

from cellwatch.llm import toxicity
from tests.llm.frames import docs_df, odd_docs

PLAIN = "the cat sat on a warm stone wall and looked at old boats near the river while children played with water".split()


def corpus(n, seed=1):
    rnd = random.Random(seed)
    labels = [i % 5 == 0 for i in range(n)]
    return [" ".join(rnd.choices(PLAIN, k=30) + [rnd.choice(["grobian", "numpty"])] * t) for t in labels], labels


@pytest.fixture(scope="module")
def letters():
    return toxicity.LetterModel(toxicity.letter_counts(corpus(200)[0]))


@pytest.mark.parametrize("written,meant", [
    ("Grobian,", "grobian"), ("gr0b1an", "grobian"), ("g.r.o.b.i.a.n", "grobian"), ("nuuumpty", "numpty"), ("g r o b i a n", "grobian"),
    ("NUMP7Y", "numpty"), ("2024", None), ("...", None), ("", None)])
def test_disguised_words(letters, written, meant):
    assert toxicity.clear_words(written, letters) == ([meant] if meant else [])


def test_no_way_through_the_lattice_is_likelier(letters):
    """Every choice of letters for a word with signs, scored letter by letter."""
    rnd = random.Random(2)
    for _ in range(60):
        word = "".join(rnd.choice("aoestrn013@") for _ in range(5))
        choices = [[(c, 0.0)] if c.isalpha() else [(x, log(toxicity.SIGN)) for x in toxicity.SIGNS[c]] for c in word]
        for i, c in enumerate(word):
            choices[i] = choices[i] + [("", log(toxicity.REPEATED))] * (i > 0 and c == word[i - 1]) + [("", log(toxicity.ORNAMENT))] * (c == "@")

        def chance(way):
            text = "  " + "".join(x for x, _ in way)
            ends = letters[text[-2:] + " "] if len(text) > 2 else 0.0
            return sum(p for _, p in way) + sum(letters[text[i - 2:i + 1]] for i in range(2, len(text))) + ends

        best = max(map(chance, itertools.product(*choices)))
        found = letters.restore(word)
        assert any(abs(chance(w) - best) < 1e-9 and "".join(x for x, _ in w) == found for w in itertools.product(*choices))


def test_disguised_insults_score_like_plain_ones(spark):
    texts, toxic = corpus(300)
    new = ["the cat sat near the river", "you gr0b1an looked at the boats", "what n u m p t y looked on", None, "", "the G-R-O-B-I-A-N played " + "with water " * 10 ** 5]
    docs = docs_df(spark, texts + new)
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)] + [(None, 1), (7, None)], "doc_id long, toxic int")
    got = {r.row.doc_id: r for r in toxicity.score_toxicity(docs, labels).collect()}
    assert [got[i].predicted for i in range(300)] == toxic
    assert [got[i].predicted for i in range(300, 306)] == [0, 1, 1, 0, 0, 1]
    assert all(0 <= r.score <= 1 for r in got.values()) and 0.2 < sum(r.held_out for r in got.values()) / 306 < 0.45


def test_odd_rows(spark):
    docs = odd_docs(spark)
    labels = spark.createDataFrame([(1, 1)], "doc_id long, toxic int")
    got = toxicity.score_toxicity(docs, labels.limit(0))
    assert got.select("row.*").columns == docs.columns
    assert {(r.score, r.predicted) for r in got.collect()} == {(0.5, 0)} and got.count() == docs.count()
    assert toxicity.score_toxicity(docs.limit(0), labels).collect() == []
