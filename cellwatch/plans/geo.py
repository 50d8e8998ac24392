"""Map and geometry jobs: layers, centre, footprints, GeoJSON, site distances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.constants import KPI_TICKET
from cellwatch.functions.geo import add_sector_ring, ring_geojson
from cellwatch.operators import geo as G
from cellwatch.operators import spatial as S
from cellwatch.plans import inputs
from cellwatch.plans.inputs import DECODED_TICKETS_SQL, with_enriched
from cellwatch.session import work_path
from cellwatch.sources import sinks


def site_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The site table (first inventory row per site), written and read back."""
    out = work_path(spark, "site_dimension")
    sinks.write_table(inputs.sites(spark, folder), out)
    return spark.read.parquet(out).select("site", "latitude", "longitude", "province")


SITE_DIMENSION_SQL = "WITH " + DECODED_TICKETS_SQL + "\nSELECT site, latitude, longitude, province FROM site_dim"


def map_layers(spark: SparkSession, folder: str, day=None, province: str | None = None) -> DataFrame:
    """Sites, availability tickets and KPI tickets as one point table, optionally for one day and province."""
    return G.map_layers(inputs.enriched(spark, folder), inputs.sites(spark, folder), day, province)


MAP_LAYERS_SQL = with_enriched("""
SELECT 'Sites' AS layer, site, latitude, longitude, CAST(NULL AS VARCHAR) AS ticket_id FROM site_dim
UNION ALL
SELECT CASE WHEN issue_type = 'Avail_TT' THEN 'Availability' ELSE 'KPI Issue' END, site, latitude, longitude,
       ticket_id
FROM enriched""")


def map_center(spark: SparkSession, folder: str, day=None, province: str | None = None) -> DataFrame:
    """Mean position of the KPI tickets left after the optional day and province filters (one row)."""
    return G.map_center(inputs.enriched(spark, folder), day, province)


MAP_CENTER_SQL = with_enriched("""
SELECT avg(latitude) AS latitude, avg(longitude) AS longitude FROM enriched WHERE issue_type = 'KPI_TT'""")


def _ring_sql(lon: str, lat: str, az: str, r: str) -> str:
    """DuckDB expression of the seven-point wedge ring (reference for the checks)."""
    pts = []
    for j in range(5):
        theta = f"radians({az} - 30 + {15 * j})"
        d = f"({r} / 6378.1)"
        phi = f"radians({lat})"
        lam = f"radians({lon})"
        phi2 = f"asin(sin({phi}) * cos({d}) + cos({phi}) * sin({d}) * cos({theta}))"
        lam2 = f"{lam} + atan2(sin({theta}) * sin({d}) * cos({phi}), cos({d}) - sin({phi}) * sin({phi2}))"
        pts.append(f"[degrees({lam2}), degrees({phi2})]")
    site = f"[{lon}, {lat}]"
    known = f"{lon} IS NOT NULL AND {lat} IS NOT NULL AND {az} IS NOT NULL AND {r} IS NOT NULL"
    return f"CASE WHEN {known} THEN [{site}, {', '.join(pts)}, {site}] END"


def ticket_footprints(spark: SparkSession, folder: str) -> DataFrame:
    """Wedge ring of every KPI ticket from its site, bearing and timing-advance radius."""
    return G.ticket_footprints(inputs.enriched(spark, folder, keep_fill_flag=True))


TICKET_FOOTPRINTS_SQL = with_enriched(f"""
SELECT ticket_id, sector, azimuth, ta, {_ring_sql('longitude', 'latitude', 'azimuth', 'ta')} AS ring,
       NOT azimuth_filled AS azimuth_known
FROM enriched WHERE issue_type = 'KPI_TT'""")


def ticket_footprint_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Every KPI ticket footprint as seven vertex rows (0 and 6 are the site)."""
    return G.footprint_vertices(G.ticket_footprints(inputs.enriched(spark, folder, keep_fill_flag=True), True))


TICKET_FOOTPRINT_VERTICES_SQL = with_enriched(f"""
, fp AS (SELECT ticket_id, sector, {_ring_sql('longitude', 'latitude', 'azimuth', 'ta')} AS ring
         FROM enriched WHERE issue_type = 'KPI_TT')
SELECT ticket_id, sector, CAST(v - 1 AS INTEGER) AS vertex, ring[v][1] AS longitude, ring[v][2] AS latitude
FROM fp, range(1, 8) r(v) WHERE ring IS NOT NULL""")


def ticket_footprint_geojson(spark: SparkSession, folder: str) -> DataFrame:
    """One GeoJSON FeatureCollection per footprint, also written one document per line."""
    docs = _computed_once(G.footprint_geojson(G.ticket_footprints(inputs.enriched(spark, folder, keep_fill_flag=True), True)),
                          "ticket_footprints")
    sinks.write_text(docs, "geojson", work_path(spark, "ticket_footprints_geojson"))
    return docs


def province_footprint_collection(spark: SparkSession, folder: str) -> DataFrame:
    """One FeatureCollection per province and report day, also written as one file for each."""
    collections = _computed_once(G.province_footprint_collection(_footprints_with_province(inputs.enriched(spark, folder))),
                                 "province_collections")
    sinks.write_text(collections, "geojson", work_path(spark, "province_footprints"), partition_by=["province", "day"])
    return collections


def _computed_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table and read back, for a job that exports its documents and returns them too."""
    path = work_path(df.sparkSession, name)
    sinks.write_table(df, path)
    return df.sparkSession.read.parquet(path)


def _footprints_with_province(enriched: DataFrame) -> DataFrame:
    rows = enriched.where(F.col("issue_type") == F.lit(KPI_TICKET)).select(
        "province", F.to_date("reported").alias("day"), "ticket_id", "sector", "longitude", "latitude", "azimuth", "ta")
    return add_sector_ring(rows, "longitude", "latitude", "azimuth", "ta").select(
        "province", "day", "ticket_id", "sector", "ring", "ring_known")


def sector_coverage_polygons(spark: SparkSession, folder: str) -> DataFrame:
    """Wedge of every inventory row, also written as one GeoJSON document per sector that names the sector and its row."""
    polys = _computed_once(G.sector_coverage_polygons(inputs.sectors(spark, folder)), "sector_rings")
    docs = polys.where("ring is not null").select(ring_geojson("ring", "sector", "src_row").alias("geojson"))
    sinks.write_text(docs, "geojson", work_path(spark, "sector_polygons"))
    return polys


SECTOR_COVERAGE_POLYGONS_SQL = f"""
SELECT src_row, site, sector,
       {_ring_sql('longitude', 'latitude', 'azimuth', 'round_even(ta * 1000, 0) / 1000')} AS ring
FROM sector_inventory"""


def province_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Sites, located sites and mean located position per province."""
    return G.province_centroids(inputs.sites(spark, folder))


PROVINCE_CENTROIDS_SQL = "WITH " + DECODED_TICKETS_SQL + """
SELECT province, count(*) AS sites,
       count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS located_sites,
       avg(latitude) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS mean_latitude,
       avg(longitude) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS mean_longitude
FROM site_dim GROUP BY province"""


def ticket_density_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Daily KPI-ticket counts and distinct sites on a 0.1-degree grid."""
    return G.ticket_density_grid(inputs.enriched(spark, folder))


TICKET_DENSITY_GRID_SQL = with_enriched("""
SELECT CAST(reported AS DATE) AS day, CAST(floor(latitude * 10) AS BIGINT) AS lat_index,
       CAST(floor(longitude * 10) AS BIGINT) AS lon_index, count(ticket_id) AS tickets,
       count(DISTINCT site) AS sites
FROM enriched
WHERE issue_type = 'KPI_TT' AND reported IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY 1, 2, 3""")


_HAVERSINE_SQL = ("2 * 6378.1 * asin(sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2) + "
                  "cos(radians(a.latitude)) * cos(radians(b.latitude)) * "
                  "pow(sin(radians(b.longitude - a.longitude) / 2), 2)))")


def site_nearest_neighbour(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest other located site of every located site and its distance in km."""
    return S.site_nearest_neighbour(inputs.sites(spark, folder))


SITE_NEAREST_NEIGHBOUR_SQL = "WITH " + DECODED_TICKETS_SQL + f""",
pts AS (SELECT site, latitude, longitude FROM site_dim WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
d AS (SELECT a.site, b.site AS neighbour, {_HAVERSINE_SQL} AS distance_km
      FROM pts a JOIN pts b ON a.site <> b.site),
r AS (SELECT *, row_number() OVER (PARTITION BY site ORDER BY distance_km, neighbour) AS rn FROM d)
SELECT p.site, r.neighbour, r.distance_km FROM pts p LEFT JOIN r ON p.site = r.site AND r.rn = 1"""


def sites_within_radius(spark: SparkSession, folder: str, radius_km: float = 10.0) -> DataFrame:
    """Pairs of located sites at most ``radius_km`` apart."""
    return S.sites_within_radius(inputs.sites(spark, folder), radius_km)


SITES_WITHIN_RADIUS_SQL = "WITH " + DECODED_TICKETS_SQL + f""",
pts AS (SELECT site, latitude, longitude FROM site_dim WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT a.site AS site_a, b.site AS site_b, {_HAVERSINE_SQL} AS distance_km
FROM pts a JOIN pts b ON a.site < b.site WHERE {_HAVERSINE_SQL} <= 10.0"""


def outage_clusters(spark: SparkSession, folder: str, radius_km: float = 10.0) -> DataFrame:
    """Per report day, availability-ticket sites chained within ``radius_km`` grouped into clusters."""
    return S.outage_clusters(inputs.enriched(spark, folder), inputs.sites(spark, folder), radius_km)

