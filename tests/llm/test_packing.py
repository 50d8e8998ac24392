"""Packing as an exact round trip to the tokenizer's ids."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cellwatch.llm import packing
from tests.llm.frames import docs_df, odd_docs

FILE = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.mark.parametrize("text", ["", "a", " \n a  b ", "it's WE'LL 12ab 3,4 \xa0é　x", "日本 語\r\n\x1c \x85 ‍", "<|endoftext|> x", "a <|endoftext|><|endoftext|>b <|endoftext"])
def test_ids_equal_the_tokenizers(tokenizer, text):
    ids = np.frombuffer(packing.encode(text, FILE), "<u4").tolist()
    assert ids == tokenizer.encode(text, add_special_tokens=False).ids


def test_best_fit_takes_the_tightest_window():
    rnd = random.Random(2)
    tree, rooms = packing.OpenWindows(100), []
    for _ in range(3000):
        need = rnd.randint(1, 100)
        fitting = [r for r in rooms if r >= need]
        window, offset = tree.place(need)
        if fitting:
            assert 100 - offset == min(fitting)
            rooms.remove(min(fitting))
        else:
            assert offset == 0
        rooms.append(100 - offset - need)


def check(rows, texts, tokenizer, window):
    """Every id in exactly one piece, every sequence gapless and within the window; returns the fill."""
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        docs[r.doc_id].append((r.start, np.frombuffer(r.token_ids, "<u4").tolist(), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.length == len(r.token_ids) // 4
    for i, text in enumerate(texts):
        joined = []
        for start, ids, total in sorted(docs.pop(i)):
            assert start == len(joined)
            joined += ids
        assert joined == tokenizer.encode(text or "", add_special_tokens=False).ids + [1] and total == len(joined)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= window
    return sum(r.length for r in rows) / len(sequences) / window


def test_round_trip(spark, tokenizer):
    rnd = random.Random(5)
    texts = [None, ""] + [" ".join(rnd.choice(["alpha", "béta", "γ,", "12\n"]) for _ in range(rnd.randint(1, 400)))
                          for _ in range(300)] + ["long " * 5000]
    rows = packing.pack_documents(docs_df(spark, texts).coalesce(1), FILE, window=256).collect()
    assert check(rows, texts, tokenizer, 256) > 0.98


def test_small_gatherings_keep_windows_open():
    docs = [(i, b"abcd" * (1 + i % 40)) for i in range(1000)]
    pieces = [p for part in packing.pack(docs, window=64, gather=200) for p in part]
    assert len(pieces) == 1000
    assert sum(p[2] for p in pieces) / 64 / len({p[5] for p in pieces}) > 0.95


def test_odd_rows(spark):
    docs = odd_docs(spark)
    rows = packing.pack_documents(docs, FILE).collect()
    assert sorted({(r.doc_id, r.doc_tokens) for r in rows if r.doc_id in (1, 4)}) == [(1, 1), (4, 9)]
    assert sum(r.doc_id == 4 for r in rows) == 2 and sum(r.doc_id is None for r in rows) == 2
    assert packing.pack_documents(docs.limit(0), FILE).collect() == []
