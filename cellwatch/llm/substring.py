"""Removing passages that repeat across documents, word by word exact.

Windows of ``window`` words could be drawn as the edges of a De Bruijn graph, with a
document as a path through it.  No such graph is built here: only its edges are
compared.  Paths are cut where the smallest hash of the
short word groups inside the windows changes.  Equal windows have equal smallest
hashes, so every piece of path goes to the task of its hash (the way large
genome graphs are partitioned), and one shuffle brings all occurrences of a window
together without a row per window.  There, edges that an earlier document has
already are marked, and neighbouring ones are joined into spans.

Hashes only find repeats.  Every span names the place it repeats; the words there
are fetched and compared with the span's own before anything is removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.llm.tables import saved, table, words

WINDOW = 13
#: Words in the groups whose hashes cut the paths; must be less than the window.
GROUP = 5
#: Words hashed at a time, unless one text has more.
CHUNK = 500_000
#: Positions carry some bits of their text's hash above these bits, to tell rows with equal doc_id apart.
POSITION_BITS = 40

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(29)


def _rolling(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` neighbours."""
    n = max(len(hashes) - size + 1, 0)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * _STEP + hashes[i:i + n]
    return _mixed(total)


def text_mark(text: bytes) -> int:
    return (xxhash.xxh64_intdigest(text) >> POSITION_BITS + 1) << POSITION_BITS


def path_pieces(ids: list[int], texts: list[bytes], window: int) -> pa.RecordBatch:
    """Each text's windows, cut into pieces with the same smallest group hash."""
    own = [t.split() for t in texts]  # on bytes, white space is ASCII only
    sizes = np.array([len(w) for w in own])
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for ws in own for w in ws), np.uint64, sizes.sum())
    edges, groups = _rolling(hashes, window), _rolling(hashes, GROUP)
    smallest = groups[:len(edges)].copy()
    for i in range(1, window - GROUP + 1):
        np.minimum(smallest, groups[i:i + len(edges)], out=smallest)
    doc = np.repeat(np.arange(len(own)), sizes)
    first = np.cumsum(sizes) - sizes
    inside = np.flatnonzero(doc[:len(edges)] == doc[window - 1:])  # windows that don't reach into the next text
    edges, smallest, doc, at = edges[inside], smallest[inside], doc[inside], inside - first[doc[inside]]
    cut = np.flatnonzero(np.r_[len(edges) > 0, (smallest[1:] != smallest[:-1]) | (doc[1:] != doc[:-1])])
    ends = np.r_[cut, len(edges)].astype(np.int32) * 8
    marks = np.array([text_mark(t) for t in texts], np.int64)
    return pa.RecordBatch.from_arrays([
        pa.array(smallest[cut].view(np.int64)), pa.array(np.array(ids, np.int64)[doc[cut]]), pa.array(marks[doc[cut]] + at[cut]),
        pa.BinaryArray.from_buffers(pa.binary(), len(cut), [None, pa.py_buffer(ends), pa.py_buffer(edges)])],
        names=["key", "doc_id", "at", "edges"])


def repeated_spans(pieces: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of windows that a smaller doc_id has too, and where, from pieces in the order of key, doc_id and position.

    Only the latest key's windows are remembered from batch to batch.
    """
    known_key, known, owner, origin = 0, np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    for b in pieces:
        if not b.num_rows:
            continue
        key, doc, at = (b.column(i).to_numpy() for i in range(3))
        flat = pa.concat_arrays([b.column(3)])  # without an offset
        ends = np.frombuffer(flat.buffers()[1], np.int32)[:len(flat) + 1] // 8
        edges = np.frombuffer(flat.buffers()[2], np.uint64)[ends[0]:ends[-1]]
        size = np.diff(ends)
        piece = np.repeat(np.arange(len(size)), size)
        place = at[piece] + np.arange(len(edges)) - (ends[:-1] - ends[0])[piece]
        if key[0] != known_key:
            known, owner, origin = known[:0], owner[:0], origin[:0]
        docs, places = np.r_[owner, doc[piece]], np.r_[origin, place]
        distinct, first, which = np.unique(np.r_[known, edges], return_index=True, return_inverse=True)
        which = which[len(known):]
        owners, origins = docs[first], places[first]  # rows come by doc_id, so the first one has the smallest
        hit = np.flatnonzero(doc[piece] > owners[which])
        last = np.zeros(len(distinct), bool)
        last[which[key[piece] == key[-1]]] = True
        if key[0] == key[-1] == known_key:
            last[:] = True
        known_key, known, owner, origin = key[-1], distinct[last], owners[last], origins[last]
        if len(hit):
            yield from joined_spans([pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (doc[piece][hit], place[hit], np.ones(len(hit), np.int64), owners[which[hit]], origins[which[hit]])],
                names=["doc_id", "at", "n", "source", "source_at"])])


def joined_spans(spans: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans in the order of doc_id and position, those that read on in both documents made one."""
    for b in spans:
        if not b.num_rows:
            continue
        doc, at, n, source, source_at = (c.to_numpy() for c in b.columns)
        start = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (at[1:] != at[:-1] + n[:-1]) | (source[1:] != source[:-1])
                                     | (source_at[1:] != source_at[:-1] + n[:-1])])
        yield pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (doc[start], at[start], np.add.reduceat(n, start), source[start], source_at[start])],
            names=b.schema.names)


def passages(text: str, starts: np.ndarray, sizes: np.ndarray, window: int) -> list[dict]:
    """The words under spans of a text; none for spans of another text with its doc_id."""
    raw = text.encode("utf-8")
    mark, own = text_mark(raw), raw.split()
    return [{"source_at": at, "n": n, "words": b" ".join(own[at - mark:at - mark + n + window - 1])}
            for at, n in zip(starts.tolist(), sizes.tolist()) if at >> POSITION_BITS == mark >> POSITION_BITS]


def equal_windows(own: list[bytes], other: list[bytes], window: int) -> np.ndarray:
    """Which windows of two runs of words are equal word by word."""
    if own == other:
        return np.ones(max(len(own) - window + 1, 0), bool)
    total = np.cumsum([0, *(a == b for a, b in zip(own, other))])
    return total[window:] - total[:-window] == window


def without_spans(text: str, starts: np.ndarray, sizes: np.ndarray, sources: np.ndarray, window: int) -> tuple[str, int]:
    """The text without the words that the windows of its spans cover, and their number.

    ``sources`` has the words that each span is said to repeat; windows that
    differ from them stay.  A removed word takes the white space behind it along.
    """
    raw = text.encode("utf-8")
    mark = text_mark(raw)
    if not (starts >> POSITION_BITS == mark >> POSITION_BITS).any():
        return text, 0
    begin, own = [m.start() for m in re.finditer(rb"[^\x20\x09-\x0D]+", raw)], raw.split()
    change = np.zeros(len(begin) + 1, np.int64)
    for at, n, given in zip(starts.tolist(), sizes.tolist(), sources):
        if at >> POSITION_BITS == mark >> POSITION_BITS:
            at -= mark
            for source in given:
                equal = at + np.flatnonzero(equal_windows(own[at:at + n + window - 1], source.split(), window))
                change[equal] += 1
                change[equal + window] -= 1
    gone = np.cumsum(change[:-1]) > 0
    if not gone.any():
        return text, 0
    edge = np.flatnonzero(np.diff(np.r_[False, gone, False]))
    begin.append(len(raw))
    cuts = [0, *(begin[i] for i in edge), len(raw)]
    return b"".join(raw[a:b] for a, b in zip(cuts[::2], cuts[1::2])).decode("utf-8"), int(gone.sum())


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` as a struct ``row`` with shortened texts, and ``n_removed``, the number of words removed.

    A word goes if a window that covers it also starts in a document with a
    smaller doc_id; windows are those of the texts as given.  Texts without
    repeats keep every character; null texts stay null.  Documents without an id
    have no place in the order: they lose nothing and no other loses by them.
    Rows with equal doc_id are one document and do not count as repeats.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids, texts, held = [], [], 0
            for doc, text in zip(b.column(0).to_pylist(), b.column(1)):
                ids.append(doc)
                texts.append(text.as_buffer().to_pybytes())
                held += len(texts[-1]) // 6
                if held >= CHUNK:
                    yield path_pieces(ids, texts, window)
                    ids, texts, held = [], [], 0
            if ids:
                yield path_pieces(ids, texts, window)

    def cut(rows: pd.Series, starts: pd.Series, sizes: pd.Series, sources: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(t, 0) if s is None or t is None else without_spans(t, s, n, w, window)
                             for t, s, n, w in zip(rows, starts, sizes, sources)], columns=["text", "n_removed"])

    @F.pandas_udf("array<struct<source_at: long, n: long, words: binary>>")
    def fetched(rows: pd.Series, starts: pd.Series, sizes: pd.Series) -> pd.Series:
        return pd.Series([passages(t, s, n, window) for t, s, n in zip(rows, starts, sizes)])

    named = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    columns = "doc_id long, at long, n long, source long, source_at long"
    found = saved(named.mapInArrow(pieces, "key long, doc_id long, at long, edges binary")
                  .repartition("key").sortWithinPartitions("key", "doc_id", "at").mapInArrow(repeated_spans, columns)
                  .repartition("doc_id").sortWithinPartitions("doc_id", "at").mapInArrow(joined_spans, columns), "repeated_spans")
    place = ["source", "source_at", "n"]
    asked = found.select(*place).distinct().groupBy("source").agg(F.collect_list(F.struct("source_at", "n")).alias("asked"))
    # Written first: Spark splits the spans of a passage that many documents share only if it joins them with a plain table.
    sources = saved(named.join(asked, F.col("doc_id") == F.col("source"))
               .select("source", F.explode(fetched("text", "asked.source_at", "asked.n")).alias("p")).select("source", "p.*")
               .groupBy(*place).agg(F.collect_set("words").alias("words")), "repeated_words")  # rows may repeat a document
    spans = (found.join(sources, place).groupBy("doc_id").agg(F.collect_list(F.struct("at", "n", "words")).alias("spans"))
             .select(F.col("doc_id").alias("key"), "spans.at", "spans.n", "spans.words"))
    shortened = F.pandas_udf(cut, "text string, n_removed long")
    joined = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("key")).join(spans, "key", "left")
    return (joined.select("row", shortened(F.col("row.text"), "at", "n", "words").alias("new"))
            .select(F.struct(*[F.col("new.text" if c == "text" else f"row.`{c}`").alias(c) for c in docs.columns]).alias("row"),
                    F.col("new.n_removed").alias("n_removed")))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words and removed words of every document, with a checksum of the words that stay."""
    left = drop_repeated_passages(table(spark, folder, "documents").select("doc_id", "text"))
    kept = left.select("row.doc_id", "n_removed", words(F.col("row.text")).alias("kept"))
    return kept.select("doc_id", (F.size("kept") + F.col("n_removed")).alias("n_words"), "n_removed",
                       F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"))
