"""Near-duplicate vectors by product quantisation.

Every vector lies in the inverted list of its nearest coarse centroid and is also
kept as a short code of its residual, one codeword per subspace.  A vector looks
through the lists of its nearest centroids: table lookups give its product with
each coded vector, a bound derived from that vector's own quantisation error
discards what can't reach the threshold, and exact cosines settle the rest.  So the
number of lists probed is the only thing that can cost a link.  It grows with the
number of lists, which keeps the share of links found steady; probing all lists finds every link.

Lists are dealt out in blocks of members and of searchers, so a crowded list is
shared by many tasks.  A block reports counts of links and only as many links as it takes to keep
its groups together, never all pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.llm.tables import hash_sample, saved, table
from cellwatch.operators.graph import connected_components

MIN_COSINE = 0.9
#: Vectors the centroids and codewords are fitted on, about.
SAMPLE = 20_000
#: Lists searched per vector, times the cube root of their number.  Two vectors in isotropic data at the threshold
#: meet in them in over 99 % of cases, from thousands of vectors to tens of millions.
PROBES = 2.3
SUBSPACES = 8
CODEWORDS = 256
#: Members and searchers of one list that meet in one task.
MEMBERS = 1024
SEARCHERS = 8192


def usual_probes(lists: int) -> int:
    """Lists to search per vector out of ``lists``."""
    return max(8, math.ceil(PROBES * lists ** (1 / 3)))


def nearest(points: np.ndarray, centres: np.ndarray, n: int = 1) -> np.ndarray:
    """Indexes of the ``n`` nearest centres, nearest first, ties by index."""
    found = []
    for i in range(0, len(points), 4096):
        far = (centres ** 2).sum(1) - 2 * points[i:i + 4096] @ centres.T
        found.append(np.argsort(far, axis=1, kind="stable")[:, :n] if n > 1 else far.argmin(1)[:, None])
    return np.concatenate(found) if found else np.empty((0, n), int)


def k_means(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``k`` clusters; starts from evenly spread points, so equal input gives equal centres."""
    centres = points[np.linspace(0, len(points) - 1, k).astype(int)]
    for _ in range(rounds):
        own = nearest(points, centres)[:, 0]
        size = np.bincount(own, minlength=k)
        sums = np.stack([np.bincount(own, column, k) for column in points.T], 1)
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centres)
    return centres


@dataclass(frozen=True)
class Quantiser:
    """Coarse centroids and per-subspace codewords of their residuals."""

    centroids: np.ndarray
    codewords: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> Quantiser:
        centroids = k_means(sample, min(lists, len(sample)))
        residuals = sample - centroids[nearest(sample, centroids)[:, 0]]
        parts = np.array_split(residuals, min(SUBSPACES, sample.shape[1]), axis=1)
        return cls(centroids, [k_means(p, min(CODEWORDS, len(p))) for p in parts])

    def _parts(self, vectors: np.ndarray) -> list[np.ndarray]:
        return np.split(vectors, np.cumsum([w.shape[1] for w in self.codewords])[:-1], axis=1)

    def encode(self, vectors: np.ndarray, lists: np.ndarray) -> np.ndarray:
        residuals = vectors - self.centroids[lists]
        return np.concatenate([nearest(p, w) for p, w in zip(self._parts(residuals), self.codewords)], 1).astype(np.uint8)

    def decode(self, codes: np.ndarray, lists: np.ndarray) -> np.ndarray:
        return self.centroids[lists] + np.concatenate([w[c] for w, c in zip(self.codewords, codes.T)], 1)

    def products(self, queries: np.ndarray, codes: np.ndarray, in_list: int) -> np.ndarray:
        """Products of whole queries with coded vectors of one list, added up from one table per subspace."""
        total = np.repeat((queries @ self.centroids[in_list])[:, None], len(codes), 1)
        for part, words, code in zip(self._parts(queries), self.codewords, codes.T):
            total += (part @ words.T)[:, code]
        return total


def least_product(vectors: np.ndarray, decoded: np.ndarray, cosine: float) -> np.ndarray:
    """The least product with its decoded form that any unit vector within ``cosine`` of each vector can have."""
    along = (vectors * decoded).sum(1)
    across = np.sqrt(np.maximum((decoded ** 2).sum(1) - along ** 2, 0))
    return cosine * along - math.sqrt(1 - cosine ** 2) * across - 1e-9


def block_links(members: pd.DataFrame, searchers: pd.DataFrame, quantiser: Quantiser, cosine: float) -> pd.DataFrame:
    """(a, b, n): n links of a, and where b is given a link that keeps a group together."""
    empty = pd.DataFrame({"a": [], "b": [], "n": []}).astype({"a": "int64", "b": "Int64", "n": "int64"})
    if members.empty or searchers.empty:
        return empty
    units, lookers = np.stack(members["unit"]), np.stack(searchers["unit"])
    ids, copies, probes = members["id"].to_numpy(), members["copies"].to_numpy(), np.stack(members["probes"])
    in_list = int(members["list"].iloc[0])
    codes = quantiser.encode(units, np.full(len(units), in_list))
    least = least_product(units, quantiser.decode(codes, np.full(len(units), in_list)), cosine)
    group, credit, links, counts = np.arange(len(ids)), np.zeros(len(ids), np.int64), [], []
    own, home, weight = searchers["id"].to_numpy(), searchers["home"].to_numpy(), searchers["copies"].to_numpy()
    for start in range(0, len(own), 512):
        q = slice(start, start + 512)
        who, whom = np.nonzero(quantiser.products(lookers[q], codes, in_list) >= least)
        who = who + start
        close = (own[who] != ids[whom]) & ((lookers[who] * units[whom]).sum(1) >= cosine)
        who, whom = who[close], whom[close]
        counts.append(np.bincount(who - start, copies[whom], len(own[q])).astype(np.int64))
        # A member that doesn't search the searcher's own list will not find this link itself.
        unaware = (probes[whom] != home[who][:, None]).all(1)
        np.add.at(credit, whom[unaware], weight[who[unaware]])
        edges = np.searchsorted(who, np.arange(start, start + len(own[q]) + 1))
        for i in np.flatnonzero(np.diff(edges)):
            met = np.unique(group[whom[edges[i]:edges[i + 1]]])
            links += [(own[start + i], ids[g]) for g in met]
            if len(met) > 1:
                group[np.isin(group, met)] = met[0]
    totals = pd.DataFrame({"a": np.r_[own, ids], "b": pd.NA, "n": np.r_[np.concatenate(counts), credit]})
    together = pd.DataFrame(links, columns=["a", "b"]).assign(n=0)
    return pd.concat([empty, totals[totals["n"] > 0], together]).astype(empty.dtypes.to_dict())


def _links(classes: DataFrame, cosine: float, probes: int | None) -> DataFrame:
    """Link counts and links between classes (id, unit, copies) of different vectors; as in ``block_links``."""
    sample = hash_sample(classes.select("id", "unit"), "id", SAMPLE).toPandas().sort_values("id")
    n = classes.count()
    quantiser = Quantiser.fit(np.stack(sample["unit"]), math.isqrt(n) + 1) if n else None
    lists = min(math.isqrt(n) + 1, max(len(sample), 1))
    probes = min(probes or usual_probes(lists), lists)

    def route(batches):
        for b in batches:
            if len(b):
                yield b.assign(probes=list(nearest(np.stack(b["unit"]), quantiser.centroids, probes).astype(np.int32)))

    routed = saved(classes.mapInPandas(route, "id long, unit array<double>, copies long, probes array<int>"), "routed_vectors")
    home = F.col("probes")[0]
    deal = lambda blocks: F.pmod(F.xxhash64("id"), F.col(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))
    # One row per list: at most as many as there are centroids, and those are bounded by the sample.
    sizes = F.broadcast(saved(
        routed.select("probes", F.posexplode("probes").alias("rank", "list")).groupBy("list")
        .agg(F.count("*").alias("searchers"), F.count_if(F.col("rank") == 0).alias("members"))
        .select("list", F.ceil(F.col("members") / MEMBERS).alias("m"), F.ceil(F.col("searchers") / SEARCHERS).alias("s")), "list_sizes"))
    members = (routed.withColumn("list", home).join(sizes, "list")
               .select("list", "id", "unit", "copies", "probes", deal("m").alias("m"), every("s").alias("s")))
    searchers = (routed.toDF(*routed.columns).select("id", "unit", "copies", home.alias("home"),
                                                      F.explode("probes").alias("list"))
                 .join(sizes.where("m > 0"), "list")
                 .select("list", "id", "unit", "copies", "home", every("m").alias("m"), deal("s").alias("s")))
    keys = ["list", "m", "s"]
    return members.groupBy(*keys).cogroup(searchers.groupBy(*keys)).applyInPandas(
        lambda a, b: block_links(a, b, quantiser, cosine), "a long, b long, n long")


def near_duplicate_vectors(vectors: DataFrame, cosine: float = MIN_COSINE, probes: int | None = None) -> DataFrame:
    """(vec_id, n_links, component_id, kept), one row per row of ``vectors`` (vec_id, embedding).

    n_links counts the other vectors within ``cosine``, component_id is the smallest
    vec_id reachable by links, and kept marks the rows that have it.  Null and
    zero vectors, those with null or non-finite components and rows without vec_id link
    with nothing, and neither do those of another length than most (of equally frequent lengths the
    smallest counts).  Equal vectors are compared as one and counted as many; a
    repeated row is no other vector.  ``probes`` as large as the number of lists, the square root
    of that of the vectors, finds every link, at a cost that grows with the square of the table.
    """
    vector = F.col("embedding").cast("array<double>")
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    usable = F.coalesce(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    rows = saved(vectors.select(F.col("vec_id").cast("long"), vector.alias("v"))
                 .select("vec_id", F.when(usable & F.col("vec_id").isNotNull(), F.col("v")).alias("v"))
                 .select("vec_id", F.when(length > 0, F.transform("v", lambda x: x / length)).alias("unit")), "unit_vectors")
    lengths = rows.where("unit is not null").groupBy(F.size("unit").alias("length")).count().orderBy(F.desc("count"), "length").first()
    classes = saved(rows.where(F.size("unit") == (lengths.length if lengths else 0)).distinct().groupBy("unit")
                    .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).select("id", "unit", "copies"), "vector_classes")
    links = saved(_links(classes, cosine, probes), "vector_links")
    groups = connected_components(links.where("b is not null"))
    counts = links.groupBy("a").agg(F.sum("n").alias("n"))
    settled = saved(classes.join(counts, classes.id == counts.a, "left").join(groups, F.col("id") == F.col("node"), "left")
                    .select("unit", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                            F.coalesce("component", "id").alias("component_id")), "vector_groups")
    component = F.coalesce("component_id", "vec_id")
    return rows.join(settled, "unit", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links, group and verdict of every embedding."""
    return near_duplicate_vectors(table(spark, folder, "embeddings"))
