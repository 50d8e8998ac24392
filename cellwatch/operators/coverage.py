"""What antennas cover: overlapping footprints and the technologies that reach each point.

Shapes meet through tiles, never pair by pair.  A shape lies in the tiles of the first grid whose
tiles are at least as large as its bounding box, so at most four; it looks for larger
shapes in the coarser grids, again in at most four tiles each.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwatch.constants import BEAM_WIDTH_DEG, EARTH_RADIUS_KM, KPI_TICKET
from cellwatch.functions.geo import add_sector_ring, haversine_km, round_half_even
from cellwatch.functions.identifiers import strip_space

#: Edge of the finest tiles in degrees, and the number of grids, each twice as coarse as the one before.
FINEST_TILE, GRIDS = 0.005, 17
#: Least share of the smaller shape's area that an overlap must have.
LEAST_SHARE = 1e-6
#: Grid points per degree of latitude and longitude.
POINTS_PER_DEGREE = 200
TECHNOLOGIES = ("2G", "3G", "4G")

Ring = list[tuple[float, float]]


def ring_area(ring: Ring) -> float:
    """Area inside a flat ring, positive if it runs anticlockwise; measured from its first point, so small rings keep their digits."""
    x0, y0 = ring[0] if ring else (0.0, 0.0)
    return sum((ax - x0) * (by - y0) - (bx - x0) * (ay - y0) for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1])) / 2


def shared_area(a: Ring, b: Ring) -> float:
    """Area that two flat convex rings have in common: ``a`` is cut along every edge of ``b``."""
    turn = ring_area(b)
    if turn == 0:
        return 0.0
    for (px, py), (qx, qy) in zip(b, b[1:] + b[:1]):
        sides = [math.copysign(1.0, turn) * ((qx - px) * (y - py) - (qy - py) * (x - px)) for x, y in a]
        cut: Ring = []
        for i, (here, side) in enumerate(zip(a, sides)):
            (x, y), before = a[i - 1], sides[i - 1]
            if before * side < 0:
                t = before / (before - side)
                cut.append((x + t * (here[0] - x), y + t * (here[1] - y)))
            if side >= 0:
                cut.append(here)
        a = cut
    return abs(ring_area(a))


def overlapping_shapes(shapes: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """Pairs (a, b) of ``shapes`` (id, ring) whose convex rings share area, with a.id < b.id.

    ``ring`` is a list of [x, y] points, the last equal to the first.  Rings that only touch are no pair.
    """
    def ends(axis: int) -> tuple[Column, Column]:
        values = F.transform("ring", lambda p: p[axis])
        return F.array_min(values), F.array_max(values)

    (x0, x1), (y0, y1) = ends(0), ends(1)
    boxes = shapes.select(F.struct("id", "ring", x0.alias("x0"), x1.alias("x1"), y0.alias("y0"), y1.alias("y1")).alias("s"))
    extent = F.greatest(F.col("s.x1") - F.col("s.x0"), F.col("s.y1") - F.col("s.y0"), F.lit(FINEST_TILE))
    own = F.least(F.ceil(F.log2(extent / FINEST_TILE)), F.lit(GRIDS - 1)).cast("int")

    def tiles(df: DataFrame, grid: Column, name: str) -> DataFrame:
        edge = F.lit(FINEST_TILE) * F.pow(F.lit(2.0), F.col("grid"))
        df = df.select("s", F.col("own"), grid.alias("grid"))
        for axis in "xy":
            df = df.select("*", F.explode(F.sequence(F.floor(F.col(f"s.{axis}0") / edge), F.floor(F.col(f"s.{axis}1") / edge))).alias(f"tile_{axis}"))
        return df.withColumnsRenamed({"s": name, "own": f"own_{name}"})

    boxes = boxes.withColumn("own", own)
    small = tiles(boxes, F.explode(F.sequence("own", F.lit(GRIDS - 1))), "a")
    large = tiles(boxes, F.col("own"), "b")
    edge = F.lit(FINEST_TILE) * F.pow(F.lit(2.0), F.col("grid"))
    # The lower left corner of what two boxes share lies in one tile only, so a pair comes up once.
    corner = [F.floor(F.greatest(f"a.{axis}0", f"b.{axis}0") / edge) == F.col(f"tile_{axis}") for axis in "xy"]
    meet = [F.least(f"a.{axis}1", f"b.{axis}1") > F.greatest(f"a.{axis}0", f"b.{axis}0") for axis in "xy"]
    pairs = small.join(large, ["grid", "tile_x", "tile_y"]).where(
        ((F.col("own_a") < F.col("own_b")) | (F.col("a.id") < F.col("b.id"))) & corner[0] & corner[1] & meet[0] & meet[1])

    @F.pandas_udf("boolean")
    def overlap(first: pd.Series, second: pd.Series) -> pd.Series:
        def share(a: list, b: list) -> bool:
            a, b = ([(p[0], p[1]) for p in ring[:-1]] for ring in (a, b))
            return shared_area(a, b) > least_share * min(abs(ring_area(a)), abs(ring_area(b)))

        return pd.Series([share(a, b) for a, b in zip(first, second)], dtype="bool")

    found = pairs.select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b"), overlap("a.ring", "b.ring").alias("yes"))
    return found.where("yes").select("a", "b")


def sector_footprint_overlaps(enriched: DataFrame, cells: DataFrame) -> DataFrame:
    """Per day, pairs of sectors whose KPI-ticket footprints share area, with their tickets and whether they use one frequency band.

    ``enriched`` is the enrichment with its ``_azimuth_filled`` flag; ``cells`` the cell inventory.  Footprints are compared
    once per sector and shape, not once per ticket or day; a tile holds as many as there are antennas in it.
    """
    shape = F.struct("sector", "longitude", "latitude", "azimuth", "ta")
    known = [F.col(c).isNotNull() for c in ("ticket_id", "reported", "longitude", "sector", "ta")]
    rows = enriched.where((F.col("issue_type") == KPI_TICKET) & ~F.col("_azimuth_filled"))
    for condition in known:
        rows = rows.where(condition)
    rows = rows.select(F.to_date("reported").alias("day"), shape.alias("id"), "sector", "cell", "ticket_id")
    shown = rows.select("day", "id").distinct()
    shapes = add_sector_ring(rows.select("id").distinct(), F.col("id.longitude"), F.col("id.latitude"), F.col("id.azimuth"), F.col("id.ta"))
    pairs = overlapping_shapes(shapes.select("id", "ring")).where("a.sector != b.sector")

    bands = cells.where("cell is not null and band_mhz is not null").select("cell", "band_mhz").distinct()
    used = (rows.select("day", "sector", "cell").distinct().join(bands, "cell").groupBy("day", "sector").agg(F.collect_set("band_mhz").alias("bands")))
    sectors = (rows.groupBy("day", "sector").agg(F.count_distinct("ticket_id").alias("tickets")).join(used, ["day", "sector"], "left")
               .withColumn("bands", F.coalesce("bands", F.array().cast("array<bigint>"))))

    def side(name: str) -> DataFrame:
        return sectors.select("day", F.col("sector").alias(f"sector_{name}"), F.col("tickets").alias(f"tickets_{name}"), F.col("bands").alias(f"bands_{name}"))

    days = (pairs.join(shown.withColumnRenamed("id", "a"), "a").join(shown.withColumnRenamed("id", "b"), ["day", "b"])
            .select("day", F.col("a.sector").alias("sector_a"), F.col("b.sector").alias("sector_b")).distinct())
    return (days.join(side("a"), ["day", "sector_a"]).join(side("b"), ["day", "sector_b"])
            .select("day", "sector_a", "sector_b", "tickets_a", "tickets_b", F.arrays_overlap("bands_a", "bands_b").alias("common_band")))


def covered_points(sectors: DataFrame) -> DataFrame:
    """``sectors`` (latitude, longitude, azimuth, ta in km, more) once per grid point that the wedge covers.

    First come the grid's latitudes within reach, then on each only the longitudes within reach, so a
    sector gives little more rows than points in its circle.
    """
    scale = F.lit(float(POINTS_PER_DEGREE))
    reach = F.col("ta") / EARTH_RADIUS_KM
    up = F.degrees(reach) + 1e-9
    lines = sectors.where((F.col("ta") >= 0) & F.col("latitude").between(-90, 90)).select("*", F.explode(F.sequence(
        F.ceil(F.greatest(F.col("latitude") - up, F.lit(-90.0)) * scale), F.ceil(F.least(F.col("latitude") + up, F.lit(90.0)) * scale))).alias("lat_index"))
    # cos(reach) = sin a sin b + cos a cos b cos(difference of longitudes)
    a, b = F.radians("latitude"), F.radians(F.col("lat_index") / scale)
    cosine = (F.cos(reach) - F.sin(a) * F.sin(b)) / F.greatest(F.cos(a) * F.cos(b), F.lit(1e-15))
    across = F.degrees(F.acos(F.greatest(F.least(cosine, F.lit(1.0)), F.lit(-1.0)))) + 1e-6
    points = lines.select("*", F.explode(F.sequence(F.floor((F.col("longitude") - across) * scale), F.ceil((F.col("longitude") + across) * scale))).alias("lon_index"))
    points = points.select("*", (F.col("lat_index") / scale).alias("_lat"), (F.col("lon_index") / scale).alias("_lon"))
    p, q, d = F.radians("latitude"), F.radians("_lat"), F.radians("_lon") - F.radians("longitude")
    bearing = F.degrees(F.atan2(F.sin(d) * F.cos(q), F.cos(p) * F.sin(q) - F.sin(p) * F.cos(q) * F.cos(d)))
    off = F.abs(F.pmod(bearing - F.col("azimuth") + 180.0, F.lit(360.0)) - 180.0)
    return (points.select("*", haversine_km("latitude", "longitude", "_lat", "_lon").alias("_km"), off.alias("_off"))
            .where((F.col("_km") <= F.col("ta")) & ((F.col("_off") <= BEAM_WIDTH_DEG / 2) | (F.col("_km") == 0)))
            .drop("_lat", "_lon", "_km", "_off"))


def coverage_by_technology(sectors: DataFrame, cells: DataFrame) -> DataFrame:
    """Number of sectors that reach each grid point, per technology of their cells.

    A sector counts once, however often the inventories list it; its code is compared without white space at its ends.
    """
    has = [F.coalesce(F.bool_or(F.col("technology") == t), F.lit(False)).alias(t) for t in TECHNOLOGIES]
    technologies = cells.where("sector is not null").groupBy(strip_space("sector").alias("sector")).agg(*has)
    rows = (sectors.select(strip_space("sector").alias("sector"), "latitude", "longitude", "azimuth", round_half_even("ta").alias("ta"))
            .dropna().distinct().join(technologies, "sector", "left"))
    points = covered_points(rows).groupBy("lat_index", "lon_index", "sector").agg(*[F.bool_or(t).alias(t) for t in TECHNOLOGIES])
    return points.groupBy("lat_index", "lon_index").agg(*[F.count_if(t).alias(f"sectors_{t.lower()}") for t in TECHNOLOGIES])
