"""Connected components of a graph held as an edge table.

Every node keeps a parent, at first its smallest neighbour.  A round looks at
the grandparents of a node's neighbours, hangs the node and its parent under
the smallest of them, and shortens the path to the root.  Trees merge and
flatten at the same time, so chains finish in a number of rounds that grows
with the logarithm of their length.  Each round's parents are written to the
shared work folder and read back: plans stay small, size estimates are real,
and a lost executor costs no more than one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.session import work_path


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node with an edge; the component is its smallest node.

    Nodes may be of any type that Spark can order, structs included.  Edges
    may be repeated and given in either direction.  Edges with a null end and
    edges from a node to itself say nothing and are left out.
    """
    spark = edges.sparkSession
    folder = work_path(spark, "components")
    one_way = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where(F.col("u") != F.col("v"))
    one_way.unionByName(one_way.select(F.col("v").alias("u"), F.col("u").alias("v"))) \
        .write.parquet(f"{folder}/edges")
    links = spark.read.parquet(f"{folder}/edges")
    links.groupBy("u").agg(F.min("v").alias("v")) \
        .select(F.col("u").alias("node"), F.least("u", "v").alias("parent"), F.lit(True).alias("moved")) \
        .write.parquet(f"{folder}/parents-0")
    done = 0
    while True:
        parents = spark.read.parquet(f"{folder}/parents-{done}").select("node", "parent")
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("grand"))
        tree = parents.join(above, "parent")
        nearby = (links.join(tree.select(F.col("node").alias("v"), "grand"), "v")
                  .groupBy("u").agg(F.min("grand").alias("best")))
        hung = tree.join(nearby, tree.node == nearby.u).select(F.explode(F.array(
            F.struct("node", F.least("grand", "best").alias("parent"), F.col("parent").alias("old")),
            F.struct(F.col("parent").alias("node"), F.col("best").alias("parent"),
                     F.col("parent").alias("old")))).alias("x")).select("x.*")
        # A node's own row holds its old parent, rows from its children hold the node itself, never smaller.
        (hung.groupBy("node").agg(F.min("parent").alias("parent"), F.min("old").alias("old"))
         .select("node", F.least("node", "parent").alias("parent"),
                 (F.least("node", "parent") < F.col("old")).alias("moved"))
         .write.parquet(f"{folder}/parents-{done + 1}"))
        done += 1
        now = spark.read.parquet(f"{folder}/parents-{done}")
        if now.where("moved").isEmpty():
            return now.select("node", F.col("parent").alias("component"))
