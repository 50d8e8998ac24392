"""Input loading and the enrichment shared by the ticket jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellwatch.constants import AVAILABILITY_KPIS
from cellwatch.operators.enrich import enrich_tickets, site_dimension
from cellwatch.sources import tables


def tickets(spark: SparkSession, folder: str) -> DataFrame:
    """The raw ticket feed."""
    return tables.trouble_tickets(spark, folder)


def sectors(spark: SparkSession, folder: str) -> DataFrame:
    """The sector inventory."""
    return tables.sector_inventory(spark, folder)


def kpi(spark: SparkSession, folder: str) -> DataFrame:
    """The wide hourly KPI table."""
    return tables.cell_kpi_hourly(spark, folder)


def kpi_3g4g(spark: SparkSession, folder: str) -> DataFrame:
    """The wide hourly KPI table of 3G and 4G cells."""
    return tables.read_table(spark, folder, tables.CELL_KPI_HOURLY_3G4G)


def cells(spark: SparkSession, folder: str) -> DataFrame:
    """The cell inventory with technologies and frequency bands."""
    return tables.read_table(spark, folder, tables.CELL_INVENTORY)


def all_sectors(spark: SparkSession, folder: str) -> DataFrame:
    """The sector inventories of the network and of its dense cities together."""
    return sectors(spark, folder).unionByName(tables.read_table(spark, folder, tables.CITY_SECTORS))


def all_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched tickets of the network and of its dense cities together, with the azimuth flag."""
    feed = tickets(spark, folder).unionByName(tables.read_table(spark, folder, tables.CITY_TICKETS))
    return enrich_tickets(feed, all_sectors(spark, folder), keep_fill_flag=True)


def exports(spark: SparkSession, folder: str) -> DataFrame:
    """The raw CSV export records."""
    return tables.ticket_exports(spark, folder)


def enriched(spark: SparkSession, folder: str, keep_fill_flag: bool = False) -> DataFrame:
    """The enriched ticket table as a lazy plan."""
    return enrich_tickets(tickets(spark, folder), sectors(spark, folder), keep_fill_flag)


def sites(spark: SparkSession, folder: str) -> DataFrame:
    """The site table (first inventory row per site)."""
    return site_dimension(sectors(spark, folder))


# Reference SQL for the enrichment, used as a common table expression by the
# checks of every report built on it.  Radio tickets are classified, decoded,
# located at the first inventory row of their site and fanned out over every
# inventory row of their sector.
AVAILABILITY_KPI_SQL_LIST = ", ".join(f"'{name}'" for name in sorted(AVAILABILITY_KPIS))

DECODED_TICKETS_SQL = f"""
radio AS (
  SELECT t.* REPLACE (CASE WHEN root_cause IN ('NA', 'N/A', '') THEN NULL ELSE root_cause END AS root_cause),
         CASE WHEN degraded_kpi IN ({AVAILABILITY_KPI_SQL_LIST}) THEN 'Avail_TT' ELSE 'KPI_TT' END AS issue_type,
         coalesce(regexp_replace(
           (CASE WHEN length(equipment_index) > 10 THEN string_split(equipment_index, '|')
                 ELSE string_split(equipment_index, '_') END)[2],
           '^\\s+|\\s+$', '', 'g'), 'XX') AS cell
  FROM trouble_tickets t
  WHERE equipment_type IN ('BTS', 'ENODEB', 'NODEB', 'WBTS')
),
decoded AS (
  SELECT *,
         CASE WHEN length(cell) < 8 THEN substring(cell, 1, 6)
              ELSE substring(cell, 1, 2) || substring(cell, 5, 4) END AS site,
         CASE WHEN length(cell) < 8 THEN cell
              ELSE substring(cell, 1, 2) || substring(cell, 5, 5) END AS sector
  FROM radio
),
site_dim AS (
  SELECT site, latitude, longitude, substring(site, 1, 2) AS province
  FROM (SELECT *, row_number() OVER (PARTITION BY site ORDER BY src_row) AS rn
        FROM sector_inventory WHERE site IS NOT NULL)
  WHERE rn = 1
),
located AS (
  SELECT d.*, s.latitude, s.longitude, s.province
  FROM decoded d JOIN site_dim s ON d.site = s.site
  WHERE s.latitude IS NOT NULL
)"""

ENRICHED_SQL = DECODED_TICKETS_SQL + """,
enriched_raw AS (
  SELECT l.*, i.azimuth AS raw_azimuth, round_even(i.ta * 1000, 0) / 1000 AS ta, i.coverage
  FROM located l
  LEFT JOIN (SELECT sector, azimuth, ta, coverage FROM sector_inventory WHERE sector IS NOT NULL) i
    ON l.sector = i.sector
),
enriched AS (
  SELECT ticket_id, reported, equipment_type, equipment_index, degraded_kpi, root_cause, alarm_count,
         status, severity, cleared, description, extracted, issue_type, site, cell, province,
         latitude, longitude, sector,
         CASE WHEN issue_type = 'KPI_TT' AND raw_azimuth IS NULL THEN -1.0 ELSE raw_azimuth END AS azimuth,
         ta, coverage,
         (issue_type = 'KPI_TT' AND raw_azimuth IS NULL) AS azimuth_filled
  FROM enriched_raw
)"""


def with_enriched(sql: str) -> str:
    """Prefix a query over ``enriched`` with the enrichment CTEs."""
    return "WITH " + ENRICHED_SQL + "\n" + sql
