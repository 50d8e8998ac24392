"""Spherical geometry as Column expressions.

Distances and antenna wedges use a sphere of radius 6378.1 km.  A sector wedge
is a closed ring of seven ``[longitude, latitude]`` points: the site, five arc
points spread evenly across the beam (both edges included) at the timing-advance
radius, and the site again.  Longitude is not wrapped.  The arc points are
unrolled into plain expressions so the whole ring stays in generated code.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellwatch.constants import ARC_POINTS, BEAM_WIDTH_DEG, EARTH_RADIUS_KM


def _col(c) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, str):
        return F.col(c)
    return F.lit(float(c))


def beam_bearings(azimuth, width: float = BEAM_WIDTH_DEG, points: int = ARC_POINTS) -> list[Column]:
    """Bearings in degrees, evenly spaced across the beam, both edges included."""
    az = _col(azimuth)
    step = width / (points - 1)
    return [az - F.lit(width / 2) + F.lit(j * step) for j in range(points)]


def destination_point(lon, lat, bearing, distance_km, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """``[longitude, latitude]`` reached from a point along a great circle."""
    phi = F.radians(_col(lat))
    lam = F.radians(_col(lon))
    theta = F.radians(_col(bearing))
    d = _col(distance_km) / F.lit(radius_km)
    phi2 = F.asin(F.sin(phi) * F.cos(d) + F.cos(phi) * F.sin(d) * F.cos(theta))
    lam2 = lam + F.atan2(F.sin(theta) * F.sin(d) * F.cos(phi), F.cos(d) - F.sin(phi) * F.sin(phi2))
    return F.array(F.degrees(lam2), F.degrees(phi2))


def sector_ring(lon, lat, azimuth, radius_km, width: float = BEAM_WIDTH_DEG,
                points: int = ARC_POINTS, radius_of_earth_km: float = EARTH_RADIUS_KM) -> Column:
    """Closed wedge ring; null when any input is null."""
    lon_c, lat_c, az_c, r_c = _col(lon), _col(lat), _col(azimuth), _col(radius_km)
    site = F.array(lon_c, lat_c)
    arc = [destination_point(lon_c, lat_c, b, r_c, radius_of_earth_km)
           for b in beam_bearings(az_c, width, points)]
    known = lon_c.isNotNull() & lat_c.isNotNull() & az_c.isNotNull() & r_c.isNotNull()
    return F.when(known, F.array(site, *arc, site))


def add_sector_ring(df, lon, lat, azimuth, radius_km, name: str = "ring", width: float = BEAM_WIDTH_DEG,
                    points: int = ARC_POINTS, radius_of_earth_km: float = EARTH_RADIUS_KM):
    """``df`` with the wedge ring of ``sector_ring`` added as column ``name``.

    The ring is built in stages (inputs, then sines and cosines, then bearings,
    then arc latitudes, then the points) so that every trigonometric term is
    computed once per row.  A boolean ``<name>_known`` column tells whether the
    ring is non-null; filter on it rather than on the ring, because Spark would
    otherwise push the whole ring expression down into the filter.  Spark keeps the stages apart because their
    expressions are reused, and each stage compiles to compact code even when
    the inputs are themselves expressions of an upstream plan.
    """
    tmp = [f"_ring_{k}" for k in ("lon", "lat", "az", "r", "p", "l", "d", "sp", "cp", "sd", "cd")]
    s = df.select("*", _col(lon).alias(tmp[0]), _col(lat).alias(tmp[1]), _col(azimuth).alias(tmp[2]),
                  _col(radius_km).alias(tmp[3]))
    s = s.select("*", F.radians(tmp[1]).alias(tmp[4]), F.radians(tmp[0]).alias(tmp[5]),
                 (F.col(tmp[3]) / F.lit(radius_of_earth_km)).alias(tmp[6]))
    s = s.select("*", F.sin(tmp[4]).alias(tmp[7]), F.cos(tmp[4]).alias(tmp[8]), F.sin(tmp[6]).alias(tmp[9]),
                 F.cos(tmp[6]).alias(tmp[10]))
    thetas = [f"_ring_t{j}" for j in range(points)]
    lats = [f"_ring_q{j}" for j in range(points)]
    s = s.select("*", *[F.radians(b).alias(t) for b, t in zip(beam_bearings(F.col(tmp[2]), width, points), thetas)])
    sp, cp, sd, cd = (F.col(c) for c in tmp[7:11])
    s = s.select("*", *[F.asin(sp * cd + cp * sd * F.cos(t)).alias(q) for t, q in zip(thetas, lats)])
    arc = [F.array(F.degrees(F.col(tmp[5]) + F.atan2(F.sin(t) * sd * cp, cd - sp * F.sin(q))), F.degrees(q))
           for t, q in zip(thetas, lats)]
    site = F.array(tmp[0], tmp[1])
    known = F.col(tmp[0]).isNotNull() & F.col(tmp[1]).isNotNull() & F.col(tmp[2]).isNotNull() \
        & F.col(tmp[3]).isNotNull()
    return (s.withColumn(name, F.when(known, F.array(site, *arc, site)))
            .withColumn(f"{name}_known", known).drop(*tmp, *thetas, *lats))


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km by the haversine formula."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlam = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlam / 2), 2)
    # Clamp rounding overshoot without turning a null into 1 (least() skips nulls).
    a = F.when(a > F.lit(1.0), F.lit(1.0)).otherwise(a)
    return F.lit(2 * radius_km) * F.asin(F.sqrt(a))


def unit_vector(lat, lon) -> tuple[Column, Column, Column]:
    """Point on the unit sphere; chord length grows with great-circle distance."""
    p, l = F.radians(_col(lat)), F.radians(_col(lon))
    return F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p)


def chord_for_km(km: float, radius_km: float = EARTH_RADIUS_KM) -> float:
    """Chord length on the unit sphere that matches a great-circle distance."""
    angle = min(km / radius_km, math.pi)
    return 2 * math.sin(angle / 2)


def round_half_even(c, decimals: int = 3) -> Column:
    """Scale, round half to even on the scaled double, unscale (0.5015 -> 0.501)."""
    scale = float(10 ** decimals)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def ring_geojson(ring, *properties: str) -> Column:
    """FeatureCollection text with one MultiPolygon feature wrapping ``ring``, which names the given columns as properties."""
    geometry = F.struct(F.lit("MultiPolygon").alias("type"),
                        F.array(F.array(_col(ring))).alias("coordinates"))
    named = [F.struct(*properties).alias("properties")] if properties else []
    feature = F.struct(F.lit("Feature").alias("type"), *named, geometry.alias("geometry"))
    return F.to_json(F.struct(F.lit("FeatureCollection").alias("type"),
                              F.array(feature).alias("features")))
