"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits; each is the majority vote of the hashes of a
document's word shingles.  Documents whose fingerprints differ in at most
``radius`` bits are linked, and chains of links form groups.

Finding the links takes no pass over all pairs.  The 64 bits are cut into
``radius + 4`` blocks.  Two fingerprints within the radius agree on at least
four whole blocks, so each distinct fingerprint goes to one shard for every
choice of four blocks, keyed by those bits.  Every shard gets its own BK-tree,
and a fingerprint looks for neighbours only along edges whose distance label is
within the radius.  The trees stay where their shards are: together they grow
with the corpus, too large to send to every executor.  A shard can't outgrow a
task, since at most 2**(free bits) different fingerprints agree on its key.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.llm.tables import saved, table
from cellwatch.operators.graph import connected_components

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
#: Shingles voted on at a time, which bounds the memory of very long texts.
VOTES = 1 << 16


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as an unsigned number; zero for a text without words."""
    words = (text or "").encode("utf-8").lower().split()  # on bytes, both concern ASCII only
    if not words:
        return 0
    size = min(shingle, len(words))
    grams = map(b" ".join, zip(*(itertools.islice(words, i, None) for i in range(size))))
    n = len(words) - size + 1
    ones = np.zeros(64, np.int64)
    while len(part := np.fromiter((xxhash.xxh64_intdigest(g, SEED) for g in itertools.islice(grams, VOTES)), "<u8")):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


class BKTree:
    """Different fingerprints; children hang on edges labelled with their distance to the parent."""

    def __init__(self) -> None:
        self.root: tuple[int, int, dict] | None = None

    def near(self, key: int, radius: int) -> list[int]:
        """Values of all keys within ``radius`` bits."""
        found, open_nodes = [], [self.root] if self.root else []
        while open_nodes:
            other, value, children = open_nodes.pop()
            distance = (key ^ other).bit_count()
            if distance <= radius:
                found.append(value)
            open_nodes += [c for d, c in children.items() if distance - radius <= d <= distance + radius]
        return found

    def add(self, key: int, value: int) -> None:
        if not self.root:
            self.root = (key, value, {})
            return
        node = self.root
        while (child := node[2].get(distance := (key ^ node[0]).bit_count())):
            node = child
        node[2][distance] = (key, value, {})


def shard_links(prints: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that join a shard's (signed) fingerprints exactly as all its pairs within the radius would."""
    tree, root = BKTree(), {}

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for fp in prints:
        root[fp] = fp
        key = fp & (1 << 64) - 1
        for other in tree.near(key, radius):
            if (top := find(other)) != find(fp):
                root[find(fp)] = top
                yield fp, other
        tree.add(key, fp)


def shard_masks(radius: int) -> list[int]:
    """Bit masks of every choice of four blocks, as signed numbers."""
    edges = [round(i * 64 / (radius + 4)) for i in range(radius + 5)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in map(sum, itertools.combinations(blocks, 4))]


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp) per row of ``docs``; fp is the fingerprint's signed 64-bit form."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            fp = np.fromiter((fingerprint(t, shingle) for t in b["text"]), np.uint64, len(b))
            yield pd.DataFrame({"doc_id": b["doc_id"], "fp": fp.view(np.int64)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, "doc_id long, fp long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row per document: doc_id, fp and component_id, the smallest doc_id of its group.

    Null, empty and blank texts share fingerprint zero and link like any other.
    Repeated rows come back as often as they came in.  A document without an id
    can't be a group's smallest: if no id is reachable, component_id is null.
    Other columns of ``docs`` are not read, whatever their names.
    """
    marks = saved(fingerprints(docs, shingle), "fingerprints")
    classes = saved(marks.groupBy("fp").agg(F.min("doc_id").alias("first")), "fingerprint_classes")

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [link for prints in b["prints"] for link in shard_links(prints.tolist(), radius)]
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    shards = F.explode(F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits"))
                                 for i, m in enumerate(shard_masks(radius))]))
    edges = (classes.select("fp", shards.alias("shard")).groupBy("shard")
             .agg(F.collect_list("fp").alias("prints")).where(F.size("prints") > 1)
             .select("prints").mapInPandas(links, "a long, b long"))
    groups = connected_components(edges)
    placed = classes.join(groups, classes.fp == groups.node, "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("group"))
    smallest = placed.groupBy("group").agg(F.min("first").alias("component_id"))
    named = saved(placed.join(smallest, "group").select("fp", "component_id"), "fingerprint_groups")
    return marks.join(named, "fp").select("doc_id", "fp", "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """The documents with the smallest doc_id of their group, all columns kept.

    Rows that share that doc_id are one document and stay together; documents
    without an id are all kept.
    """
    others = near_duplicates(docs, shingle, radius).where(F.col("doc_id") != F.col("component_id"))
    return docs.join(others.select("doc_id").distinct(), "doc_id", "left_anti")


def document_fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
