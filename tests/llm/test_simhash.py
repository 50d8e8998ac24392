"""Fingerprints and groups against plain loops over all pairs."""

import random
import re

import pytest
import xxhash

from cellwatch.llm import simhash
from tests.llm.frames import docs_df, odd_docs
from tests.test_graph import by_hand


def plain_fingerprint(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "One", "One two", "A b\x0bC\xa0d É e", "Ä B c " * 50, "x y z w " * 30000])
def test_fingerprint_of_whole_text(text):
    assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_shards_join_every_close_pair():
    rnd = random.Random(3)
    prints = {rnd.getrandbits(64) for _ in range(60)}
    prints |= {p ^ 1 << rnd.randrange(64) ^ 1 << rnd.randrange(64) for p in list(prints) * 3} | {0, (1 << 64) - 1}
    signed = {p: p - (1 << 64) if p >> 63 else p for p in prints}
    close = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 2]
    found = []
    for mask in simhash.shard_masks(2):
        shards = {}
        for p in prints:
            shards.setdefault(signed[p] & mask, []).append(signed[p])
        found += [link for members in shards.values() for link in simhash.shard_links(members, 2)]
    assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= 2 for a, b in found)
    assert by_hand(found) == by_hand([(signed[a], signed[b]) for a, b in close])


def test_groups_match_all_pairs(spark):
    rnd = random.Random(4)
    base = [[rnd.choice("abcdefgh") * rnd.randint(1, 3) for _ in range(400)] for _ in range(12)]
    texts = [None, "", "Same Text here", "same text HERE"]
    for words in base:
        for edits in range(4):
            copy = words[:]
            for _ in range(edits):
                copy[rnd.randrange(len(copy))] = "edited"
            texts.append(" ".join(copy))
    rnd.shuffle(texts)
    prints = [plain_fingerprint(t) for t in texts]
    near = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    want = by_hand(near)
    got = {r.doc_id: (r.fp & (1 << 64) - 1, r.component_id) for r in simhash.near_duplicates(docs_df(spark, texts)).collect()}
    assert got == {i: (p, want.get(i, i)) for i, p in enumerate(prints)}
    kept = {r.doc_id for r in simhash.keep_one_per_group(docs_df(spark, texts)).collect()}
    assert kept == {want.get(i, i) for i in range(len(texts))}


def test_odd_rows(spark):
    docs = odd_docs(spark)
    got = sorted(((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()), key=str)
    assert got == sorted([(None, 1), (1, 1), (2, 1), (3, 3), (4, 4), (4, 4), (5, 4), (None, None), (6, 6), (7, 7)], key=str)
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [1, 3, 4, 4, 6, 7, None, None]
    assert simhash.near_duplicates(docs.limit(0)).collect() == []
