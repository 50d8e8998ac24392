"""Packing documents into fixed-length training sequences.

Each task tokenises the documents it reads and packs them on the spot, so no
text and no token is shuffled.  Documents longer than a window are first cut
into full windows.  The other pieces, longest first, go by best fit into the
open window with the least room that still holds them.  A segment tree over
remaining capacities finds that window in a few steps.  Pieces are gathered up to
a fixed number of tokens, which bounds a task's memory; windows that are still
open then take pieces of the next gathering.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.llm.tables import table

WINDOW = 2048
END_ID = 1
#: Tokens gathered before they are packed.
GATHER = 8_000_000
VOCABULARY = "byte_bpe_50k.tiktoken"
#: How the vocabulary's byte-pair merges see a text: contractions, words, numbers, signs, white space.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@cache
def encoding(path: str) -> tiktoken.Encoding:
    """The vocabulary in a file of byte-pair ranks, read once per Python worker.

    Tokens that stand for themselves, such as the end of a text, come from the JSON file of the same name.
    """
    with open(path, "rb") as f:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, f)}
    with open(f"{os.path.splitext(path)[0]}.json", encoding="utf-8") as f:
        special = {t["content"]: t["id"] for t in json.load(f)["added_tokens"]}
    return tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks={k: v for k, v in ranks.items() if v not in special.values()}, special_tokens=special)


def encode(text: str, path: str) -> bytes:
    """Token ids of a whole text as little-endian unsigned 32-bit numbers."""
    known = encoding(path)
    plain = not any(token in text for token in known.special_tokens_set)
    return np.array(known.encode_ordinary(text) if plain else known.encode(text, allowed_special="all"), "<u4").tobytes()


class OpenWindows:
    """Windows by remaining capacity, in a segment tree of counts."""

    def __init__(self, size: int) -> None:
        self.size = size
        self.width = 1 << size.bit_length()
        self.count = [0] * (2 * self.width)
        self.at: list[list[int]] = [[] for _ in range(size + 1)]
        self.made = 0

    def _change(self, room: int, by: int) -> None:
        node = room + self.width
        while node:
            self.count[node] += by
            node >>= 1

    def _tightest(self, need: int) -> int | None:
        """Smallest remaining capacity of at least ``need`` that an open window has."""
        node = need + self.width
        if self.count[node]:
            return need
        while node > 1:  # up to the first right-hand neighbour that holds windows, then down its left edge
            if not node & 1 and self.count[node + 1]:
                node += 1
                while node < self.width:
                    node = 2 * node if self.count[2 * node] else 2 * node + 1
                return node - self.width
            node >>= 1
        return None

    def place(self, length: int) -> tuple[int, int]:
        """(window, offset) of a piece."""
        room = self._tightest(length)
        if room is None:
            window, room = self.made, self.size
            self.made += 1
        else:
            window = self.at[room].pop()
            self._change(room, -1)
        if left := room - length:
            self.at[left].append(window)
            self._change(left, 1)
        return window, self.size - room


def pack(documents: Iterable[tuple[int | None, bytes]], window: int = WINDOW,
         gather: int = GATHER) -> Iterator[list[tuple]]:
    """Lists of (doc_id, start, length, ids, doc_tokens, window, offset) for encoded documents."""
    windows, pieces, held = OpenWindows(window), [], 0

    def placed() -> list[tuple]:
        pieces.sort(key=lambda p: -p[2])
        return [(*p, *windows.place(p[2])) for p in pieces]

    for doc, ids in documents:
        total = len(ids) // 4
        for start in range(0, total, window):
            part = ids[4 * start:4 * (start + window)]
            pieces.append((doc, start, len(part) // 4, part, total))
            held += len(part) // 4
            if held >= gather:
                yield placed()
                pieces, held = [], 0
    yield placed()


SEQUENCE_PIECES = ("doc_id long, start long, length long, token_ids binary, doc_tokens long, "
                   "sequence_id long, offset long")


def pack_documents(docs: DataFrame, vocabulary: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Pieces of all documents with their place in sequences of at most ``window`` tokens.

    ``vocabulary`` is a file of byte-pair ranks that every executor can read.
    ``token_ids`` holds little-endian unsigned 32-bit ids; ``end_id`` closes
    every document, so null and empty texts become a piece of one token.
    Repeated rows are packed as often as they occur, a null doc_id is kept, and
    columns other than doc_id and text are not read.  Sequence ids are unique
    across tasks; each task leaves at most its last windows unfilled.
    """
    end = np.array([end_id], "<u4").tobytes()
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                        ("token_ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
                        ("offset", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 33
        encoded = ((doc.as_py(), encode(text.as_py(), vocabulary) + end) for b in batches for doc, text in zip(*b.columns))
        for pieces in pack(encoded, window):
            for i in range(0, len(pieces), 5000):
                *columns, windows, offsets = zip(*pieces[i:i + 5000])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip([*columns, [base + w for w in windows], offsets], schema)],
                    schema=schema)

    return (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(run, SEQUENCE_PIECES))


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its ids."""
    return packed_digest(table(spark, folder, "documents"), tokenizers)


def packed_digest(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """``pack_documents`` with a checksum in place of the ids; the vocabulary lies in ``TOKENIZER_DIR`` by default."""
    pieces = pack_documents(docs, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
