"""The pipeline's steps on small made-up documents."""

import random

import pytest

import corpus_pipeline
from tests.llm.frames import docs_df, odd_docs

WORDS = {"en": "the of and to in river stone window light garden paper".split(), "fr": "le la des et dans rivière pierre fenêtre jardin".split()}


def prose(rnd, lang, n):
    return " ".join(rnd.choice(WORDS[lang]) for _ in range(n))


def stages(spark, docs, tmp_path):
    """The table after each step, written and read back in between."""
    after = []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, "").write.parquet(str(tmp_path / str(i)))
        docs = spark.read.parquet(str(tmp_path / str(i)))
        after.append(docs)
    return after


@pytest.fixture()
def texts():
    rnd = random.Random(1)
    notice = "please accept our cookies before you read on"
    texts = [f"{prose(rnd, 'en' if i % 3 else 'fr', 150)}\n{notice}\n{prose(rnd, 'en' if i % 3 else 'fr', 120)}" for i in range(40)]
    return texts + [texts[1], texts[1], "12345 %%% 67890", None]


def test_each_step_does_its_work(spark, texts, tmp_path):
    docs = docs_df(spark, texts, sources=["a" if i % 4 else "b" for i in range(len(texts))], langs=["en" if i % 3 else "fr" for i in range(len(texts))])
    language, lines, unique, mixed, packed = stages(spark, docs, tmp_path)
    for table in (language, lines, unique, mixed):
        assert table.columns == docs.columns
    assert {r.doc_id for r in language.collect()} == set(range(42))
    kept = {r.doc_id: r for r in lines.collect()}
    assert [i for i, r in kept.items() if "cookies" in r.text] == [0] and all(r.n_chars == len(r.text) for r in kept.values())
    assert {i for i in range(42)} >= {r.doc_id for r in unique.collect()} >= set(range(40))
    copies = {i: sum(r.doc_id == i for r in mixed.collect()) for i in range(40)}
    assert max(copies.values()) <= 3 and 0 < sum(copies.values())
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in mixed.collect()}


def test_run_reads_the_documents_table(spark, texts, tmp_path):
    docs_df(spark, texts, langs=["en"] * len(texts)).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0


def test_odd_rows_and_empty_tables_pass(spark, tmp_path):
    docs = odd_docs(spark)
    *tables, packed = stages(spark, docs, tmp_path)
    assert all(t.columns == docs.columns for t in tables) and packed.count() > 0
    assert stages(spark, docs.limit(0), tmp_path / "none")[-1].count() == 0
