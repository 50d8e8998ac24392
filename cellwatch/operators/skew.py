"""Joins that stay balanced when one key holds a large share of the rows.

A ticket feed is dominated by a few flapping cells and sites; a plain shuffle
join sends every row of such a key to one task.  Here the keys holding at
least ``min_share`` of the rows are found first from partial-aggregated counts
(at most ``1 / min_share`` keys, so the list is small by construction and safe
to broadcast).  Each hot key gets a number of salts proportional to its rows
(about ``rows_per_task`` rows per salt); its rows on the large side take a
salt from a hash of their content, so a retried task deals them out as before, and its rows on the small side are repeated once per salt.  Other
keys keep salt 0 and join exactly as before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MIN_SHARE = 0.01
ROWS_PER_TASK = 2_000_000
MAX_SALTS = 100_000


def hot_keys_from_counts(counts: DataFrame, keys: list[str], min_share: float = MIN_SHARE,
                         rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Hot keys with their salt count, from (keys..., _n) counts of the large side.

    The total comes from a window over the per-key counts, so everything stays
    one lazy plan; the counts have one row per key, not per input row.
    """
    per_key = counts.groupBy(*keys).agg(F.sum("_n").alias("_n"))
    total = F.sum("_n").over(Window.partitionBy())
    salts = F.least(F.greatest(F.ceil(F.col("_n") / F.lit(rows_per_task)), F.lit(2)), F.lit(MAX_SALTS))
    return (per_key.withColumn("_total", total)
            .where(F.col("_n") >= F.lit(float(min_share)) * F.col("_total"))
            .select(*keys, salts.cast("int").alias("_salts")))


def hot_keys(df: DataFrame, keys: list[str], min_share: float = MIN_SHARE,
             rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Keys of ``df`` holding at least ``min_share`` of its rows, with their salt counts."""
    counts = df.groupBy(*keys).agg(F.count("*").alias("_n"))
    return hot_keys_from_counts(counts, keys, min_share, rows_per_task)


def salted_join(big: DataFrame, small: DataFrame, keys: list[str], spread: list[str], how: str = "inner",
                hot: DataFrame | None = None) -> DataFrame:
    """``big.join(small, keys, how)`` with the hot keys of ``big`` spread over several tasks.

    Salts follow from the ``spread`` columns of ``big``; they should be short
    and tell the rows of a key apart.  ``hot`` (keys plus ``_salts``) may be passed in when it was computed once
    for several joins; otherwise it is derived from ``big``.
    """
    hot = F.broadcast(hot if hot is not None else hot_keys(big, keys))
    salt = F.when(F.col("_salts").isNotNull(), F.pmod(F.xxhash64(*spread), "_salts").cast("int")) \
        .otherwise(F.lit(0))
    big_salted = big.join(hot, keys, "left").withColumn("_salt", salt).drop("_salts")
    copies = F.when(F.col("_salts").isNotNull(), F.sequence(F.lit(0), F.col("_salts") - 1)) \
        .otherwise(F.array(F.lit(0)))
    small_salted = small.join(hot, keys, "left").withColumn("_salt", F.explode(copies)).drop("_salts")
    return big_salted.join(small_salted, keys + ["_salt"], how).drop("_salt")
