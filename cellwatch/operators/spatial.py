"""Site-to-site distance work: radius pairs, nearest neighbours, outage clusters.

Pairs are found with a spatial equi-join instead of a cross join.  Each site is
placed on the unit sphere and into a cube of edge ``h`` (a chord length); two
sites whose chord distance is at most ``h`` always lie in neighbouring cubes,
so joining every site's 27 neighbour cubes with every site's own cube finds
all close pairs, and the candidate count stays proportional to the answer.
Cubes on the sphere behave the same at every latitude, poles included.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.constants import AVAILABILITY_TICKET, EARTH_RADIUS_KM
from cellwatch.functions.geo import chord_for_km, haversine_km, unit_vector
from cellwatch.operators.graph import connected_components

_OFFSETS = list(itertools.product((-1, 0, 1), repeat=3))


def _with_cube(df: DataFrame, h: float) -> DataFrame:
    x, y, z = unit_vector("latitude", "longitude")
    inv = F.lit(1.0 / h)
    return df.select("*", F.floor(x * inv).alias("_cx"), F.floor(y * inv).alias("_cy"),
                     F.floor(z * inv).alias("_cz"))


def _neighbour_cubes(df: DataFrame) -> DataFrame:
    keys = F.array(*[F.struct((F.col("_cx") + dx).alias("cx"), (F.col("_cy") + dy).alias("cy"),
                              (F.col("_cz") + dz).alias("cz")) for dx, dy, dz in _OFFSETS])
    return df.select("*", F.explode(keys).alias("_k")).select(
        "*", F.col("_k.cx").alias("cx"), F.col("_k.cy").alias("cy"), F.col("_k.cz").alias("cz")).drop("_k")


def _own_cube(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("_cx", "cx").withColumnRenamed("_cy", "cy").withColumnRenamed("_cz", "cz")


def located_sites(sites: DataFrame) -> DataFrame:
    """Sites with both latitude and longitude."""
    return sites.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()) \
        .select("site", "latitude", "longitude")


def close_pairs(points: DataFrame, radius_km: float, keys: list[str] | None = None) -> DataFrame:
    """Unordered pairs (site_a < site_b) of points within ``radius_km``, per optional keys."""
    keys = keys or []
    h = chord_for_km(radius_km) * (1 + 1e-9) + 1e-12
    cubed = _with_cube(points, h)
    a = _neighbour_cubes(cubed).select(*keys, "cx", "cy", "cz", F.col("site").alias("site_a"),
                                       F.col("latitude").alias("lat_a"), F.col("longitude").alias("lon_a"))
    b = _own_cube(cubed).select(*keys, "cx", "cy", "cz", F.col("site").alias("site_b"),
                                F.col("latitude").alias("lat_b"), F.col("longitude").alias("lon_b"))
    pairs = a.join(b, keys + ["cx", "cy", "cz"]).where(F.col("site_a") < F.col("site_b"))
    dist = haversine_km("lat_a", "lon_a", "lat_b", "lon_b")
    return (pairs.select(*keys, "site_a", "site_b", dist.alias("distance_km"))
            .where(F.col("distance_km") <= F.lit(float(radius_km))))


def sites_within_radius(sites: DataFrame, radius_km: float) -> DataFrame:
    """All pairs of located sites at most ``radius_km`` apart, ``site_a < site_b``."""
    return close_pairs(located_sites(sites), radius_km)


def _typical_spacing_km(pts: DataFrame) -> float:
    """Twice the typical spacing of points, from how many share a cube, at the first of several sizes where they do.

    A stray point adds one occupied cube and hardly moves the result.
    """
    x, y, z = unit_vector("latitude", "longitude")
    sizes = F.explode(F.array(*[F.lit(float(km)) for km in (10, 40, 160, 640, 2560)]))
    at = pts.select(x.alias("x"), y.alias("y"), z.alias("z"), sizes.alias("km"))
    edge = F.col("km") / F.lit(EARTH_RADIUS_KM)
    cubes = at.groupBy("km", *[F.floor(F.col(c) / edge).alias(c) for c in "xyz"]).agg(F.count("*").alias("n"))
    shared = cubes.groupBy("km").agg((F.sum(F.col("n") * F.col("n")) / F.sum("n")).alias("n")).orderBy("km").collect()
    found = next((r for r in shared if r.n >= 4), shared[-1] if shared else None)
    return max(2 * found.km / math.sqrt(found.n), 0.05) if found else 1.0


def site_nearest_neighbour(sites: DataFrame, start_km: float | None = None, growth: float = 8.0) -> DataFrame:
    """Nearest other located site of every located site, ties by site ascending.

    Sites sharing exact coordinates are settled first (distance 0, the smallest
    other site of the group), so a crowded location never produces all pairs.
    The remaining search runs on one representative per location, the smallest
    site there, in rounds of growing cube size: a site is settled as soon as its
    best candidate is closer than the cube edge, because nothing outside its 27
    neighbour cubes can be closer.  Only unsettled sites go to the next round,
    and the last round's cubes span the whole sphere, so the answer is exact.
    Without ``start_km`` the first cube edge is twice the typical spacing of the
    sites, so most of them settle in the first round.
    """
    pts = located_sites(sites)

    by_place = pts.groupBy("latitude", "longitude").agg(
        F.min("site").alias("first"), F.count("*").alias("n"))
    second = (pts.join(by_place.where(F.col("n") > 1), ["latitude", "longitude"])
              .where(F.col("site") != F.col("first"))
              .groupBy("latitude", "longitude").agg(F.min("site").alias("second")))
    crowded = (pts.join(by_place.where(F.col("n") > 1), ["latitude", "longitude"])
               .join(second, ["latitude", "longitude"])
               .select("site", F.when(F.col("site") == F.col("first"), F.col("second"))
                       .otherwise(F.col("first")).alias("neighbour"),
                       F.lit(0.0).alias("distance_km")))

    # The representatives are read by every round: materialise them once.
    reps = by_place.select(F.col("first").alias("site"), "latitude", "longitude").checkpoint(eager=True)
    pending = reps
    settled_parts = []
    h = chord_for_km(start_km if start_km is not None else _typical_spacing_km(reps))
    while True:
        last = h >= 2.0
        cubed = _with_cube(pending, h)
        q = _neighbour_cubes(cubed).select("cx", "cy", "cz", "site", "latitude", "longitude")
        cand = _own_cube(_with_cube(reps, h)).select(
            "cx", "cy", "cz", F.col("site").alias("other"),
            F.col("latitude").alias("o_lat"), F.col("longitude").alias("o_lon"))
        dist = haversine_km("latitude", "longitude", "o_lat", "o_lon")
        best = (q.join(cand, ["cx", "cy", "cz"]).where(F.col("site") != F.col("other"))
                .groupBy("site").agg(F.min(F.struct(dist.alias("d"), F.col("other").alias("o"))).alias("b")))
        scored = pending.join(best, "site", "left")
        limit_km = 2 * EARTH_RADIUS_KM * _asin_half(h)
        ok = F.lit(True) if last else (F.col("b").isNotNull() & (F.col("b.d") <= F.lit(limit_km * (1 - 1e-9))))
        scored = scored.checkpoint(eager=True)
        settled_parts.append(scored.where(ok).select(
            "site", F.col("b.o").alias("neighbour"), F.col("b.d").alias("distance_km")))
        if last:
            break
        pending = scored.where(~ok).select("site", "latitude", "longitude")
        if pending.isEmpty():
            break
        h = min(h * growth, 2.0)

    spread = settled_parts[0]
    for part in settled_parts[1:]:
        spread = spread.unionByName(part)
    lone = pts.join(by_place.where(F.col("n") == 1).select("latitude", "longitude"),
                    ["latitude", "longitude"], "left_semi").select("site")
    result = lone.join(spread, "site", "left").unionByName(crowded)
    return result.select("site", "neighbour", "distance_km")


def _asin_half(h: float) -> float:
    return math.asin(min(h / 2, 1.0))


def outage_clusters(enriched: DataFrame, sites: DataFrame, radius_km: float = 10.0) -> DataFrame:
    """Per report day, group availability-ticket sites within ``radius_km`` chains.

    Sites sharing a position are always in one cluster, so each day's distinct
    positions are the graph nodes (named by their smallest site); pairs are
    only formed between different positions, and a crowded position never
    produces all pairs of its sites.
    """
    rows = enriched.where((F.col("issue_type") == F.lit(AVAILABILITY_TICKET)) & F.col("reported").isNotNull()
                          & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    day_sites = rows.select(F.to_date("reported").alias("day"), "site").distinct()
    pts = day_sites.join(located_sites(sites), "site")
    places = pts.groupBy("day", "latitude", "longitude").agg(F.min("site").alias("place"))
    members = pts.join(places, ["day", "latitude", "longitude"]).select("day", "site", "place")
    pairs = close_pairs(places.select("day", F.col("place").alias("site"), "latitude", "longitude"),
                        radius_km, keys=["day"])
    labels = connected_components(pairs.select(F.struct("day", F.col("site_a").alias("place")).alias("a"),
                                               F.struct("day", F.col("site_b").alias("place")).alias("b")))
    clustered = (members.join(labels.select("node.day", "node.place", F.col("component.place").alias("label")),
                              ["day", "place"], "left")
                 .withColumn("label", F.coalesce("label", "place")))
    sizes = clustered.groupBy("day", "label").agg(F.count("*").alias("cluster_sites"))
    return (clustered.join(sizes, ["day", "label"])
            .select("day", "site", F.col("label").alias("cluster_id"), "cluster_sites"))
