"""Exact order statistics that scale with skewed groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, keys: list[str], value: str, name: str = "median") -> DataFrame:
    """Per group, the middle value (or the mean of the two middle values) of non-null ``value``.

    Values are first counted per (group, value), combining on every partition,
    so repeated values cost nothing.  A running count over each group's
    distinct values, sorted, finds the two middle positions; the window sorts
    and spills like any other, so a group holding a large share of the rows
    never has to fit in memory.
    """
    hist = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("_c"))
    ordered = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*keys)
    cum = hist.select(*keys, value, F.sum("_c").over(ordered).alias("_cum"), F.sum("_c").over(whole).alias("_n"))
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    mids = cum.groupBy(*keys).agg(F.min(F.when(F.col("_cum") >= lo, F.col(value))).alias("_lo"),
                                  F.min(F.when(F.col("_cum") >= hi, F.col(value))).alias("_hi"))
    return mids.select(*keys, ((F.col("_lo") + F.col("_hi")) / 2).alias(name))
