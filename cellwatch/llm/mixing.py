"""Mixing the sources of a corpus to target weights by systematic sampling.

Every source gets a target in words.  The expected number of copies of each of
its documents is the target over the source's size.  Along the source's documents
these expectations add up; with one random offset per source, a document is
emitted once for every whole number its stretch of the sum crosses.

The sum needs no pass through one task, not even for a source that holds most
of the corpus: documents lie in bands of similar size, bands are split into
cells by a hash, and a document's place follows from counts per band and cell
and from its rank within its cell.  Neighbours in that order have similar sizes,
which keeps the words taken close to the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellwatch.llm.tables import saved, table, word_count

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
SEED = 11
#: Hash cells per band: few enough to add up in one task, enough to split the largest band.
CELLS = 64
#: Size bands per doubling of the size.
BANDS = 4


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """(source, source_size, target) from (source, source_size): one row per source.

    Weights go round the sources in code-point order, null last, and share out
    the total size.  No target exceeds ``max_copies`` times its source's size;
    what is cut off goes to the others by weight until none is above.  So the
    uncapped sources share one level per unit of weight: filling sources in the
    order of their caps per weight, it is the highest level ever offered.
    """
    everything = Window.partitionBy()
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    fill = Window.orderBy("cap_per_weight", F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    return (sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
            .withColumn("cap", F.col("source_size") * F.lit(float(max_copies)))
            .withColumn("cap_per_weight", F.col("cap") / F.col("weight"))
            .withColumn("level", level)
            .select("source", "source_size",
                    F.least("cap", F.max("level").over(everything) * F.col("weight")).alias("target")))


def copies_per_document(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES,
                        seed: int = SEED) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies), one row per document.

    A size is a number of words, 0 for null and blank texts.  Rows that share
    doc_id and source are one document with their sizes added up.  Documents
    without a source form a source of their own.  The same input and seed
    always give the same copies.  Other columns of ``docs`` are not read.
    """
    cell = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(CELLS))
    band = F.floor(F.log2(F.col("size") + 1) * BANDS)
    sized = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
                  .groupBy("doc_id", "source").agg(F.sum("size").alias("size"))
                  .select("*", F.struct("source").alias("s"), band.alias("band"), cell.alias("cell")), "sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_copies)
    rates = targets.select(F.struct("source").alias("s"), "source_size", "target",
                           F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                           .otherwise(0.0).alias("rate"))
    running = (Window.unboundedPreceding, -1)
    cells = sized.groupBy("s", "band", "cell").agg(F.count("*").alias("n"))
    bands = (cells.groupBy("s", "band").agg(F.sum("n").alias("n"))
             .select("s", "band", F.sum("n").over(Window.partitionBy("s").orderBy("band").rowsBetween(*running))
                     .alias("before_band")))
    starts = (cells.select("s", "band", "cell", F.sum("n").over(
                  Window.partitionBy("s", "band").orderBy("cell").rowsBetween(*running)).alias("before_cell"))
              .join(bands, ["s", "band"]).join(rates, "s")
              .select("s", "band", "cell", "source_size", "target", "rate",
                      (F.coalesce("before_band", F.lit(0)) + F.coalesce("before_cell", F.lit(0))).alias("start")))
    rank = F.row_number().over(Window.partitionBy("s", "band", "cell").orderBy("size", "doc_id"))
    last = F.col("start") + F.col("rank")
    # A multiple of 2**-20, so that whole rates add up without rounding.
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    crossed = F.floor(last * F.col("rate") + offset) - F.floor((last - 1) * F.col("rate") + offset)
    return (sized.withColumn("rank", rank).join(starts, ["s", "band", "cell"])
            .select("doc_id", "source", "size", "source_size", "target", crossed.alias("copies")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES,
                seed: int = SEED) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it, columns unchanged."""
    taken = copies_per_document(docs, weights, max_copies, seed).where(F.col("copies") > 0).select(
        F.struct("doc_id", "source").alias("mix_key"), F.sequence(F.lit(1), F.col("copies")).alias("mix_turns"))
    return (docs.select(F.struct("doc_id", "source").alias("mix_key"), F.struct("*").alias("mix_row"))
            .join(taken, "mix_key").select("mix_row", F.explode("mix_turns")).select("mix_row.*"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size, its source's size and target, and the words the mix takes from it."""
    return copies_per_document(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
