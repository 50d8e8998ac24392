"""Outage jobs: missed by ticketing, and what they cost in traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellwatch.operators import outages as O
from cellwatch.operators import spatial as S
from cellwatch.plans import inputs
from cellwatch.plans.inputs import DECODED_TICKETS_SQL
from cellwatch.session import work_path


def _hours(spark: SparkSession, folder: str) -> DataFrame:
    return O.cell_hours(inputs.kpi(spark, folder), inputs.kpi_3g4g(spark, folder))


def unticketed_outages(spark: SparkSession, folder: str, threshold: float = 50.0) -> DataFrame:
    """Outages in the hourly KPIs during which no availability ticket was open for the cell, its sector or its site."""
    out = work_path(spark, "outage_periods")
    O.outage_periods(_hours(spark, folder), threshold).write.parquet(out)
    return O.unticketed_outages(spark.read.parquet(out), O.availability_intervals(inputs.tickets(spark, folder)))


UNTICKETED_OUTAGES_SQL = "WITH " + DECODED_TICKETS_SQL + """,
h AS (SELECT cell, ts, tch_availability AS a FROM cell_kpi_hourly UNION ALL SELECT cell, ts, cell_availability FROM cell_kpi_hourly_3g4g),
down AS (SELECT cell, ts, min(a) AS a FROM h WHERE ts IS NOT NULL AND a IS NOT NULL AND NOT isnan(a) AND a < 50 GROUP BY 1, 2),
run AS (SELECT *, ts - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY cell, minute(ts), second(ts) ORDER BY ts) AS r FROM down),
period AS (SELECT cell, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS hours, min(a) AS min_availability FROM run GROUP BY cell, r),
ticket AS (SELECT cell, min(reported) AS reported, max(cleared) AS cleared FROM decoded
           WHERE issue_type = 'Avail_TT' AND ticket_id IS NOT NULL AND (status IS NULL OR status <> 'Cancelled')
           GROUP BY ticket_id, cell HAVING min(reported) IS NOT NULL)
SELECT * FROM period p WHERE NOT EXISTS (
  SELECT 1 FROM ticket t WHERE length(t.cell) >= 6 AND starts_with(p.cell, t.cell)
    AND t.reported < p.end_ts + INTERVAL 1 HOUR AND (t.cleared IS NULL OR t.cleared > p.start_ts))"""


def site_outage_kpi_impact(spark: SparkSession, folder: str, radius_km: float = 10.0, threshold: float = 50.0) -> DataFrame:
    """Voice and data traffic lost per day and outage cluster while its cells were down."""
    out = work_path(spark, "outage_clusters")
    S.outage_clusters(inputs.enriched(spark, folder), inputs.sites(spark, folder), radius_km).write.parquet(out)
    return O.outage_traffic_losses(spark.read.parquet(out), _hours(spark, folder), threshold)
