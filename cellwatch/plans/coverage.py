"""Coverage jobs over both antenna inventories and both ticket feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellwatch.operators import coverage as C
from cellwatch.plans import inputs
from cellwatch.session import work_path
from cellwatch.sources import sinks


def ticket_sector_footprint_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of sectors whose KPI-ticket footprints overlap on a day, marked where they share a frequency band."""
    return C.sector_footprint_overlaps(inputs.all_enriched(spark, folder), inputs.cells(spark, folder))


def coverage_by_technology(spark: SparkSession, folder: str) -> DataFrame:
    """Sectors with 2G, 3G and 4G cells that reach each point of a fine grid, written and read back."""
    out = work_path(spark, "coverage_by_technology")
    sinks.write_table(C.coverage_by_technology(inputs.all_sectors(spark, folder), inputs.cells(spark, folder)), out)
    return spark.read.parquet(out)


COVERAGE_BY_TECHNOLOGY_SQL = """
WITH s AS (SELECT DISTINCT trim(sector, ' \t') AS sector, latitude, longitude, azimuth, round_even(ta * 1000, 0) / 1000 AS ta
           FROM (SELECT * FROM sector_inventory UNION ALL BY NAME SELECT * FROM city_sectors)
           WHERE sector IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND azimuth IS NOT NULL AND ta IS NOT NULL),
la AS (SELECT *, unnest(generate_series(CAST(floor((latitude - ta / 100) * 200) AS BIGINT), CAST(ceil((latitude + ta / 100) * 200) AS BIGINT))) AS lat_index FROM s),
p AS (SELECT *, unnest(generate_series(CAST(floor((longitude - ta / 50) * 200) AS BIGINT), CAST(ceil((longitude + ta / 50) * 200) AS BIGINT))) AS lon_index FROM la),
d AS (SELECT *, radians(lat_index / 200) AS q, radians(latitude) AS r, radians(lon_index / 200) - radians(longitude) AS l FROM p),
g AS (SELECT *, 2 * 6378.1 * asin(sqrt(pow(sin((q - r) / 2), 2) + cos(r) * cos(q) * pow(sin(l / 2), 2))) AS km,
             degrees(atan2(sin(l) * cos(q), cos(r) * sin(q) - sin(r) * cos(q) * cos(l))) - azimuth AS turn FROM d),
c AS (SELECT DISTINCT lat_index, lon_index, sector FROM g
      WHERE km <= ta AND (km = 0 OR least(abs(turn), abs(turn + 360), abs(turn - 360), abs(turn + 720)) <= 30)),
t AS (SELECT trim(sector, ' \t') AS sector, bool_or(technology = '2G') AS g2, bool_or(technology = '3G') AS g3, bool_or(technology = '4G') AS g4
      FROM cell_inventory WHERE sector IS NOT NULL GROUP BY 1)
SELECT lat_index, lon_index, count(*) FILTER (WHERE g2) AS sectors_2g, count(*) FILTER (WHERE g3) AS sectors_3g, count(*) FILTER (WHERE g4) AS sectors_4g
FROM c LEFT JOIN t ON c.sector = t.sector GROUP BY 1, 2"""
