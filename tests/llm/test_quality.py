"""Text statistics against plain loops, and verdicts on made-up prose and junk."""

import random
import re
from collections import Counter

from cellwatch.llm import quality
from tests.llm.frames import docs_df, odd_docs


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, repeats = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeats += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(covered)


def test_statistics(spark):
    rnd = random.Random(1)
    texts = [None, "", " \n ", "a", "a b", "a b c", "a a a", "a a a a", "x\nx\n\n \n \nx\r\n#\U0001f600 é"]
    texts += ["".join(rnd.choice(["a ", "b ", "c\n", "dé\t", "| ", "e\x0b", "\n"]) for _ in range(rnd.randint(1, 60))) for _ in range(150)]
    rows = quality.text_statistics(docs_df(spark, texts).select("doc_id", "text")).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows} == {
        i: plain(t) for i, t in enumerate(texts)}


def test_verdicts(spark):
    rnd = random.Random(2)
    common, rare = ["the", "of", "and", "to", "in", "is"], ["".join(rnd.choice("abcdefgh") for _ in range(6)) for _ in range(3000)]
    prose = lambda: [rnd.choice(common if rnd.random() < 0.5 else rare) for _ in range(200)]
    good = [" ".join(prose()) + "." for _ in range(60)]
    shouted = " ".join(w.upper() + "!!" for w in prose())
    word_list = " | ".join(rnd.choice(rare) for _ in range(200))
    texts = good + [shouted, word_list, "the end " * 100, "too short", None]
    rows = {r.row.doc_id: r.quality for r in quality.judge_quality(docs_df(spark, texts, langs=["en"] * 60 + [None] * 5)).collect()}
    assert [i for i, q in rows.items() if q.kept] == list(range(60))
    assert [rows[i].base_failed for i in range(60, 65)] == [False, False, True, True, True]


def test_references_count_every_labelled_document(spark):
    docs = spark.range(45_000).selectExpr("id as doc_id", "if(id % 5 = 0, 'the OF', 'the in') as text", "if(id % 9 = 0, null, 'en') as lang")
    [found] = quality.language_references(docs)
    assert found.lang == "en" and found.words == {"the": 0.5, "in": 0.4, "of": 0.1}
    assert found.classes == [16_000 / 240_000, 0, 0, 0, 224_000 / 240_000]


def test_odd_rows(spark):
    docs = odd_docs(spark)
    got = quality.judge_quality(docs)
    assert got.select("row.*").columns == docs.columns
    rows = got.collect()
    assert len(rows) == 10 and all(r.quality.base_failed for r in rows)
    assert quality.judge_quality(docs.limit(0)).collect() == []
    alone = quality.judge_quality(docs_df(spark, [" ".join(f"w{i}" for i in range(60))])).first().quality
    assert alone.kept and alone.word_distance is None
