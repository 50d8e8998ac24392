"""Data-quality jobs on the ticket feed and the sector inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellwatch.operators import quality as Q
from cellwatch.plans import inputs
from cellwatch.plans.inputs import DECODED_TICKETS_SQL, with_enriched


def decode_equipment_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct equipment index with its decoded cell, site, sector and province."""
    return Q.decode_equipment_index(inputs.tickets(spark, folder))


_DECODE_SQL = """
d AS (
  SELECT equipment_index, coalesce(regexp_replace(
           (CASE WHEN length(equipment_index) > 10 THEN string_split(equipment_index, '|')
                 ELSE string_split(equipment_index, '_') END)[2], '^\\s+|\\s+$', '', 'g'), 'XX') AS cell
  FROM (SELECT DISTINCT equipment_index FROM trouble_tickets)
),
e AS (
  SELECT *, CASE WHEN length(cell) < 8 THEN substring(cell, 1, 6)
                 ELSE substring(cell, 1, 2) || substring(cell, 5, 4) END AS site,
            CASE WHEN length(cell) < 8 THEN cell
                 ELSE substring(cell, 1, 2) || substring(cell, 5, 5) END AS sector
  FROM d
)"""

DECODE_EQUIPMENT_INDEX_SQL = "WITH " + _DECODE_SQL + """
SELECT equipment_index, cell, site, sector, substring(site, 1, 2) AS province FROM e"""


def ticket_decode_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Radio ticket rows per equipment type whose index gives no cell or an empty cell."""
    return Q.ticket_decode_failures(inputs.tickets(spark, folder))


TICKET_DECODE_FAILURES_SQL = "WITH " + DECODED_TICKETS_SQL + """
SELECT equipment_type, count(*) AS rows, count(*) FILTER (WHERE cell = 'XX') AS missing_cell,
       count(*) FILTER (WHERE cell = '') AS empty_cell
FROM decoded GROUP BY equipment_type"""


def unlocated_ticket_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket sites missing from the site table or without a latitude there, with counts."""
    return Q.unlocated_ticket_sites(inputs.tickets(spark, folder), inputs.sectors(spark, folder))


UNLOCATED_TICKET_SITES_SQL = "WITH " + DECODED_TICKETS_SQL + """
SELECT d.site, CASE WHEN s.site IS NULL THEN 'no_site' ELSE 'null_latitude' END AS reason,
       count(*) AS rows, count(DISTINCT d.ticket_id) AS tickets
FROM decoded d LEFT JOIN site_dim s ON d.site = s.site
WHERE s.site IS NULL OR s.latitude IS NULL
GROUP BY d.site, s.site"""


def unmatched_ticket_sectors(spark: SparkSession, folder: str) -> DataFrame:
    """Sectors of located tickets with no inventory row, with ticket counts."""
    return Q.unmatched_ticket_sectors(inputs.tickets(spark, folder), inputs.sectors(spark, folder))


UNMATCHED_TICKET_SECTORS_SQL = "WITH " + DECODED_TICKETS_SQL + """
SELECT sector, site, count(*) AS rows, count(DISTINCT ticket_id) AS tickets
FROM located WHERE sector NOT IN (SELECT sector FROM sector_inventory WHERE sector IS NOT NULL)
GROUP BY sector, site"""


def duplicate_sectors(spark: SparkSession, folder: str) -> DataFrame:
    """Sectors listed more than once in the inventory and the extra ticket rows they cause."""
    return Q.duplicate_sectors(inputs.tickets(spark, folder), inputs.sectors(spark, folder))


DUPLICATE_SECTORS_SQL = "WITH " + DECODED_TICKETS_SQL + """,
dup AS (SELECT sector, count(*) AS rows, count(DISTINCT azimuth) AS azimuths, count(DISTINCT ta) AS tas
        FROM sector_inventory WHERE sector IS NOT NULL GROUP BY sector HAVING count(*) >= 2),
t AS (SELECT sector, count(*) AS n FROM located GROUP BY sector)
SELECT dup.sector, rows, azimuths, tas, (rows - 1) * coalesce(t.n, 0) AS extra_ticket_rows
FROM dup LEFT JOIN t USING (sector)"""


def site_coordinate_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Sites whose inventory rows disagree on position or whose first row lacks a latitude."""
    return Q.site_coordinate_conflicts(inputs.sectors(spark, folder))


SITE_COORDINATE_CONFLICTS_SQL = """
WITH s AS (
  SELECT site, count(*) AS rows, min(latitude) AS min_latitude, max(latitude) AS max_latitude,
         min(longitude) AS min_longitude, max(longitude) AS max_longitude,
         bool_or(src_row = first_row AND latitude IS NULL) AND count(latitude) > 0 AS first_row_null
  FROM (SELECT *, min(src_row) OVER (PARTITION BY site) AS first_row FROM sector_inventory WHERE site IS NOT NULL)
  GROUP BY site)
SELECT * FROM s
WHERE min_latitude <> max_latitude OR min_longitude <> max_longitude OR first_row_null"""


def sector_inventory_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per-province completeness counts of the sector inventory."""
    return Q.sector_inventory_quality(inputs.sectors(spark, folder))


SECTOR_INVENTORY_QUALITY_SQL = """
SELECT substring(site, 1, 2) AS province, count(*) AS rows, count(DISTINCT site) AS sites,
       count(*) FILTER (WHERE latitude IS NULL) AS null_latitude,
       count(*) FILTER (WHERE longitude IS NULL) AS null_longitude,
       count(*) FILTER (WHERE azimuth IS NULL) AS null_azimuth,
       count(*) FILTER (WHERE ta IS NULL) AS null_ta,
       count(*) FILTER (WHERE coverage IS NULL) AS null_coverage,
       count(sector) - count(DISTINCT sector) AS duplicate_rows,
       count(*) FILTER (WHERE regexp_matches(sector, '^\\s|\\s$')) AS padded_sectors
FROM sector_inventory GROUP BY 1"""


def sectors_without_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory sectors that no enriched ticket refers to."""
    return Q.sectors_without_tickets(inputs.tickets(spark, folder), inputs.sectors(spark, folder))


SECTORS_WITHOUT_TICKETS_SQL = with_enriched("""
SELECT sector, arg_min(site, src_row) AS site FROM sector_inventory
WHERE sector IS NOT NULL AND sector NOT IN (SELECT sector FROM enriched WHERE sector IS NOT NULL)
GROUP BY sector""")


def duplicate_ticket_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket rows exported more than once, identical in every column, with their copies."""
    return Q.duplicate_ticket_rows(inputs.tickets(spark, folder))


DUPLICATE_TICKET_ROWS_SQL = """
SELECT *, count(*) AS copies FROM trouble_tickets GROUP BY ALL HAVING count(*) > 1"""


def ticket_feed_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, late rows and largest export delay per report day."""
    return Q.ticket_feed_lateness(inputs.tickets(spark, folder))


TICKET_FEED_LATENESS_SQL = """
SELECT CAST(reported AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(extracted) - epoch_us(reported) > 86400000000) AS late_rows,
       max((epoch_us(extracted) - epoch_us(reported)) / 3600000000.0) AS max_delay_hours
FROM trouble_tickets WHERE reported IS NOT NULL GROUP BY 1"""
