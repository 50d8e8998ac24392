"""A keyed table that micro-batches keep up to date.

Rows lie in buckets named by the last bits of their key's hash.  A batch rewrites only the buckets it
touches, as a new version beside the old one, and then publishes a small
manifest that names the current version of every bucket.  A bucket that grows past its size is
split by further bits when it is rewritten, so the work of a batch follows its
own rows and not those of the table.  Readers see the last
published manifest: one row per key, however many batches came before.  A batch that stopped
half-way has published nothing; when it runs again it starts from the same
state and gives the same version.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bits of the buckets for rows without a key.  Those rows are kept as they are and never merged, so every batch has its own bucket.
NO_KEY = -1
#: Rows of a bucket above which it is split.
BUCKET_ROWS = 250_000

def last_complete(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """Number of the last completely written ``root/batch=<number>`` folder, or of the last one before a batch."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/batch=*/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    numbers = [int(f.getPath().getParent().getName().removeprefix("batch=")) for f in found]
    return max((n for n in numbers if before is None or n < before), default=None)


class UpsertTable:
    """The table at ``root``, one row per ``key``: the one with the greatest ``order`` columns, ties by the others."""

    def __init__(self, spark: SparkSession, root: str, key: str, order: list[str], bucket_rows: int = BUCKET_ROWS) -> None:
        self.spark, self.root, self.key, self.order, self.bucket_rows = spark, root, key, order, bucket_rows

    def _buckets(self, before: int | None = None) -> dict[tuple[int, int], tuple[int, int]]:
        """Version and rows of each bucket (bits, number) as last published; one small entry per bucket."""
        number = last_complete(self.spark, f"{self.root}/manifests", before)
        if number is None:
            return {}
        return {(r.bits, r.number): (r.version, r.rows) for r in self.spark.read.parquet(f"{self.root}/manifests/batch={number}").collect()}

    def _rows(self, buckets: dict[tuple[int, int], tuple[int, int]]) -> DataFrame | None:
        paths = [f"{self.root}/data/version={v}/bits={bits}/number={n}" for (bits, n), (v, rows) in sorted(buckets.items()) if rows]
        return self.spark.read.parquet(*paths) if paths else None

    def _placed(self, rows: DataFrame, buckets: list[tuple[int, int, int]]) -> DataFrame:
        """The rows of ``buckets`` (bits, number, further bits to split by), each with the bucket it goes to."""
        number = F.expr(f"pmod(xxhash64(`{self.key}`), shiftleft(1L, bits))")
        depths = F.array(*[F.lit(bits) for bits in sorted({b[0] for b in buckets})])
        # One small row per bucket; the caller holds the same list.
        known = F.broadcast(self.spark.createDataFrame(buckets, "bits int, number long, more int"))
        found = (rows.where(F.col(self.key).isNotNull()).withColumn("bits", F.explode(depths)).withColumn("number", number)
                 .join(known, ["bits", "number"]))
        return found.withColumn("bits", F.col("bits") + F.col("more")).withColumn("number", number).select("bits", "number", *rows.columns)

    def _merged(self, rows: DataFrame, buckets: list[tuple[int, int, int]]) -> DataFrame:
        """One row per key of ``buckets``, each with the bucket it goes to.

        Rows travel once, to their bucket, and are sorted once, by bucket and
        key: merging and writing both need no more.
        """
        others = [c for c in rows.columns if c != self.key and c not in self.order]
        return (self._placed(rows, buckets).repartition("bits", "number").groupBy("bits", "number", self.key)
                .agg(F.max(F.struct(*self.order, *others)).alias("row")).select("bits", "number", self.key, "row.*"))

    def merge(self, rows: DataFrame, batch: int) -> None:
        """Apply ``rows`` as batch number ``batch``; numbers must rise, and a repeated one replaces itself."""
        buckets = self._buckets(before=batch)
        whole = [b for b in buckets if b[0] != NO_KEY] or [(0, 0)]
        arrived = {(r.bits, r.number): r["count"] for r in self._placed(rows, [(*b, 0) for b in whole])
                   .groupBy("bits", "number").count().collect()}
        old = self._rows({b: buckets[b] for b in arrived if b in buckets})
        split = []
        for b, new in arrived.items():
            filled = (new + buckets.get(b, (0, 0))[1]) / self.bucket_rows
            split.append((*b, max(0, math.ceil(math.log2(filled)))))
        data = f"{self.root}/data/version={batch}"
        unkeyed = rows.where(F.col(self.key).isNull()).select(
            F.lit(NO_KEY).alias("bits"), F.lit(batch).cast("long").alias("number"), *rows.columns)
        unkeyed.hint("rebalance").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("bits", "number").parquet(data)
        if split:
            merged = self._merged(rows if old is None else rows.unionByName(old), split)
            merged.write.mode("append").partitionBy("bits", "number").parquet(data)
        for bits, number, more in split:
            buckets.pop((bits, number), None)
            buckets |= {(bits + more, number + (i << bits)): (batch, 0) for i in range(1 << more)}
        written = self.spark.read.schema("bits int, number long").parquet(data).groupBy("bits", "number").count()
        buckets |= {(r.bits, r.number): (batch, r["count"]) for r in written.collect()}
        (self.spark.createDataFrame([(*b, *v) for b, v in sorted(buckets.items())], "bits int, number long, version long, rows long")
         .coalesce(1).write.mode("overwrite").parquet(f"{self.root}/manifests/batch={batch}"))

    def read(self, schema: str | None = None) -> DataFrame | None:
        """The table as last published; before the first batch that had rows an empty one of ``schema``, or None without it."""
        rows = self._rows(self._buckets())
        return self.spark.createDataFrame([], schema) if rows is None and schema else rows
