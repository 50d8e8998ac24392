"""Held-out accuracy and mixtures over made-up languages."""

import random
import zlib

import pytest

from cellwatch.llm import language
from tests.llm.frames import docs_df, odd_docs

SYLLABLES = {"aa": "ta ko ri mu sen", "bb": "bré dü gal tos kin", "cc": "ta gal plo vix umu"}


def prose(rnd, lang, n):
    return " ".join("".join(rnd.choice(SYLLABLES[lang].split()) for _ in range(rnd.randint(1, 3))) for _ in range(n))


def test_held_out_documents_and_shares(spark):
    rnd = random.Random(1)
    langs = [rnd.choice(list(SYLLABLES)) for _ in range(300)]
    texts = [prose(rnd, lang, rnd.randint(15, 80)) for lang in langs]
    docs = docs_df(spark, texts, langs=langs)
    rows = language.identify_languages(docs).collect()
    assert all(r.held_out == (zlib.crc32(str(r.row.doc_id).encode()) % 4 == 2) for r in rows)
    tested = [r for r in rows if r.held_out]
    assert len(tested) > 50
    assert sum(r.language.lang_pred == r.row.lang for r in tested) >= 0.97 * len(tested)
    model = language.learn_languages(docs)
    name, share = model.identify(prose(rnd, "aa", 300) + " " + prose(rnd, "bb", 100))
    assert name == "aa" and share == pytest.approx(0.75, abs=0.08)
    assert model.identify(prose(rnd, "bb", 200)) == ("bb", 1.0)


def test_odd_rows(spark):
    docs = odd_docs(spark)
    found = language.identify_languages(docs)
    assert found.select("row.*").columns == docs.columns
    rows = found.collect()
    assert len(rows) == 10
    for r in rows:
        if not any(c.isalpha() for c in r.row.text or ""):
            assert tuple(r.language) == ("und", 0.0)
        else:
            assert r.language.lang_pred in ("en", "fr", "", "und") and 0 <= r.language.score <= 1
    assert language.identify_languages(docs.limit(0)).collect() == []
    unlabelled = docs_df(spark, ["some text"])
    assert language.identify_languages(unlabelled).first().language.lang_pred == "und"
