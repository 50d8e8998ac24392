"""Tree of the beginnings that conversations share, with what a cache of them would save.

Every distinct sequence of first turns is a node.  The tree is built by peeling:
from the deepest shared level up, conversations that end at a level are merged with the nodes that
survived the level below, then all lose their last turn and are grouped again.  Counts
and sums over subtrees grow on the way, so one pass finds the nodes and aggregates them.

Most of a conversation's turns are shared with no other one.  That tail needs no
grouping: its nodes are written at once, and the peeling starts where the
conversation meets another.  The number of rounds is thus the depth of the
deepest shared beginning, not that of the longest conversation.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwatch.llm.tables import joined_digests, ordered_turns, saved
from cellwatch.operators.skew import hot_keys, salted_join
from cellwatch.session import work_path

#: Key of the node without turns; other keys are 16 bytes.
ROOT = b""
#: conv_ids per piece of a node's list.
BLOCK = 10_000
#: Children of one node that a task should get.
CHILDREN = 10_000


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, keys, sizes, left): for every depth of a conversation a key of all turns so far, its text's bytes, and all bytes from there on."""
    @F.pandas_udf("keys array<binary>, left array<long>")
    def follow(digests: pd.Series, sizes: pd.Series) -> pd.DataFrame:
        out = []
        for own, size in zip(digests, sizes):
            key, keys = ROOT, []
            for d in own:
                key = hashlib.blake2b(key + d, digest_size=16).digest()
                keys.append(key)
            out.append((keys, size[::-1].cumsum()[::-1]))
        return pd.DataFrame(out, columns=["keys", "left"])

    turn = F.struct("position", F.unhex(F.sha2(F.concat(F.length("role"), F.lit(":"), "role", "text"), 256)).alias("digest"),
                    F.octet_length("text").cast("long").alias("size"))
    rows = (ordered_turns(turns).groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("t"))
            .select("conv_id", F.col("t.size").alias("sizes"), follow("t.digest", "t.size").alias("s"))
            .select("conv_id", "s.keys", "sizes", "s.left"))
    if conversations is None:
        return rows
    return conversations.select("conv_id").where("conv_id is not null").distinct().join(rows, "conv_id", "left").select(
        "conv_id", *[F.coalesce(c, F.array().cast(rows.schema[c].dataType)).alias(c) for c in ("keys", "sizes", "left")])


def _distinct_sequences(rows: DataFrame) -> DataFrame:
    """Every sequence of turns once: its number of conversations and their digest, its smallest conv_id, and ``meets``.

    ``meets`` is the number of first turns that another sequence has too; null if it has them all.
    """
    rows = rows.withColumn("end", _last("keys"))
    ids = (rows.groupBy("end", F.floor(F.col("conv_id") / BLOCK).alias("block"))
           .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    same = saved(rows.groupBy("end").agg(F.count("*").alias("n"), F.min(F.struct("conv_id", "keys", "sizes", "left")).alias("s"))
                 .select("end", "n", "s.*"), "distinct_sequences")
    alone = (same.select("end", F.posexplode("keys").alias("depth", "key"))
             .groupBy("key").agg(F.count("*").alias("n"), F.min("end").alias("end"), F.min("depth").alias("depth")).where("n = 1")
             .groupBy("end").agg(F.min("depth").alias("meets")))
    return same.join(joined_digests(ids, "end", "block", "ids", ","), "end").join(alone, "end", "left")


def _last(keys: str) -> Column:
    return F.coalesce(F.get(keys, F.size(keys) - 1), F.lit(ROOT))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    Columns: ``conv_id`` (smallest member) and ``depth`` name the node, ``parent_conv_id`` the node one turn
    shorter (null for the root); ``n_convs`` members, ``n_children``, ``n_leaves`` below or at the node;
    ``saved_tokens``, the bytes of text that members repeat, summed over the subtree; ``ends_sha256`` of the
    comma-joined ids of conversations that end here.  Turns are ordered and cleared of nulls as in
    ``ordered_turns``.  ``conversations`` may name ones without turns, which end at the root.  Without any there are no nodes.
    """
    spark, folder = turns.sparkSession, work_path(turns.sparkSession, "peeled_turns")
    sequences = saved(_distinct_sequences(saved(_sequences(turns, conversations), "turn_sequences")), "sequences")
    tail, shared = F.col("meets").isNotNull(), F.coalesce("meets", F.size("keys"))
    path = F.slice(F.arrays_zip("keys", "sizes"), F.lit(1), shared)
    arrivals = sequences.select(
        shared.alias("depth"), "n", "conv_id", tail.cast("long").alias("children"), tail.cast("long").alias("leaves"),
        F.when(tail, (F.col("n") - 1) * F.get("left", "meets")).otherwise(0).alias("saved"), F.when(~tail, F.col("digest")).alias("ends"), path.alias("path"))
    arrivals.write.partitionBy("depth").option("maxRecordsPerFile", 5_000_000).parquet(f"{folder}/arrivals")
    arrivals = spark.read.schema(arrivals.schema).parquet(f"{folder}/arrivals")

    deepest = sequences.agg(F.max(shared)).first()[0] or 0
    top, up = F.get("path", F.size("path") - 1), F.get("path", F.size("path") - 2)
    survivors = None
    for depth in range(deepest, -1, -1):
        here = arrivals.where(F.col("depth") == depth).drop("depth")
        here = here if survivors is None else here.unionByName(survivors)
        (here.groupBy(F.coalesce(top["keys"], F.lit(ROOT)).alias("key"))
         .agg(F.sum("n").alias("n"), F.min("conv_id").alias("conv_id"), F.sum("children").alias("children"), F.sum("leaves").alias("leaves"),
              F.sum("saved").alias("saved"), F.max("ends").alias("ends"), F.any_value("path").alias("path"))
         .select("key", F.when(F.size("path") > 0, F.coalesce(up["keys"], F.lit(ROOT))).alias("parent"), F.lit(depth).alias("depth"), "n", "conv_id",
                 "children", F.greatest("leaves", F.lit(1)).alias("leaves"),
                 (F.col("saved") + (F.col("n") - 1) * F.coalesce(top["sizes"], F.lit(0))).alias("saved"), "ends", "path")
         .write.parquet(f"{folder}/level-{depth}"))
        survivors = spark.read.parquet(f"{folder}/level-{depth}").select(
            "n", "conv_id", F.lit(1).cast("long").alias("children"), "leaves", "saved", F.lit(None).cast("string").alias("ends"),
            F.slice("path", F.lit(1), F.greatest(F.size("path") - 1, F.lit(0))).alias("path"))
    nodes = spark.read.parquet(*[f"{folder}/level-{depth}" for depth in range(deepest + 1)]).drop("path")

    own = (sequences.where(tail).select(
        "n", "conv_id", "meets", "digest", F.size("keys").alias("size"), F.coalesce(F.get("keys", F.col("meets") - 1), F.lit(ROOT)).alias("parent"),
        F.posexplode(F.slice("left", F.col("meets") + 1, F.size("keys"))).alias("below", "left"))
        .withColumn("depth", F.col("meets") + F.col("below") + 1)
        .select("parent", "below", "depth", "n", "conv_id", (F.col("depth") < F.col("size")).cast("long").alias("children"), F.lit(1).cast("long").alias("leaves"),
                ((F.col("n") - 1) * F.col("left")).alias("saved"), F.when(F.col("depth") == F.col("size"), F.col("digest")).alias("ends")))
    children = nodes.drop("key").unionByName(own.where("below = 0").drop("below"))
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    joined = salted_join(children, parents, ["parent"], ["conv_id", "depth"], "left", hot_keys(children, ["parent"], rows_per_task=CHILDREN))
    deeper = own.where("below > 0").drop("below").withColumn("parent_conv_id", F.col("conv_id"))
    return joined.unionByName(deeper).select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", F.col("n").alias("n_convs"), F.col("children").alias("n_children"),
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("ends", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
