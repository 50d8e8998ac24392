"""Shared helpers: tables of a corpus folder, intermediate tables, word patterns."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellwatch.session import work_path

#: A word is a longest run without ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Work done once, a short plan afterwards, and nothing to recompute when an
    executor is lost.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def words(text: Column) -> Column:
    """The words of a text as an array; empty for null and blank texts."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), GAP), lambda w: w != "")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def hash_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows of ``df``, chosen by a hash of ``key``; all of them if there are no more.

    Equal tables give equal samples.  The limit, which guards the reader's
    memory, takes effect only where rows repeat one key in great numbers.
    """
    every = max(1, -(-df.count() // size))
    return df.where(F.pmod(F.xxhash64(key), F.lit(every)) == 0).limit(2 * size)


def ordered_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, position, turn, role, text): the turns of every conversation, numbered from 0.

    Turns are in the order of their number, null first, ties by role and text.  Null roles and texts
    become empty; turns without conv_id belong to no conversation and are left out.  The
    numbering streams through a conversation's turns and holds none of them.
    """
    rows = turns.where("conv_id is not null").select(
        "conv_id", F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    number = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return rows.select("conv_id", (number - 1).alias("position"), "turn", "role", "text")


def joined_text(pieces: DataFrame, key: str, order: str, piece: str, block: int = 1000) -> DataFrame:
    """(key, piece): all short ``piece`` values of a key in the order of a whole number, as one string.

    Blocks of the order are joined first, so no task lists the single pieces of a large key.
    """
    def join(df: DataFrame, at: str, *keys: str) -> DataFrame:
        parts = F.sort_array(F.collect_list(F.struct(at, piece)))
        return df.groupBy(*keys).agg(F.array_join(F.transform(parts, lambda p: p[piece]), "").alias(piece))

    blocks = pieces.select(key, order, piece, F.floor(F.col(order) / block).alias("block"))
    return join(join(blocks, order, key, "block"), "block", key)


def joined_digests(pieces: DataFrame, key: str, order: str, piece: str, separator: str) -> DataFrame:
    """(key, digest): SHA-256 in hex of all ``piece`` strings of a key, in order, joined by ``separator``.

    The pieces of a key stream through one task, which holds a single piece at a time.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, state = None, None
        for batch in batches:
            done = []
            for now, text in zip(batch[key], batch[piece]):
                if state is None or now != last:
                    if state is not None:
                        done.append((last, state.hexdigest()))
                    last, state = now, hashlib.sha256(text.encode())
                else:
                    state.update(f"{separator}{text}".encode())
            yield pd.DataFrame(done, columns=[key, "digest"])
        if state is not None:
            yield pd.DataFrame([(last, state.hexdigest())], columns=[key, "digest"])

    kind = pieces.schema[key].dataType.simpleString()
    return (pieces.select(key, order, piece).repartition(key).sortWithinPartitions(key, order)
            .select(key, piece).mapInPandas(digest, f"{key} {kind}, digest string"))
