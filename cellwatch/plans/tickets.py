"""Ticket jobs: enrichment, classification, trends, counts, filter lists, rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.constants import ENRICHED_COLUMNS
from cellwatch.functions.identifiers import with_decoded_index
from cellwatch.functions.times import report_day
from cellwatch.operators import enrich as E
from cellwatch.operators import tickets as T
from cellwatch.plans import inputs
from cellwatch.plans.inputs import AVAILABILITY_KPI_SQL_LIST, DECODED_TICKETS_SQL, with_enriched
from cellwatch.session import work_path
from cellwatch.sources import sinks
from cellwatch.sources.tables import SECTOR_INVENTORY, TROUBLE_TICKETS, table_path


# ------------------------------------------------------------ enrichment

def run_enrichment(spark: SparkSession, tickets_path: str, sectors_path: str, output_path: str) -> str:
    """Enrich the tickets at ``tickets_path`` and write them to ``output_path``.

    The table is written once, partitioned by issue type, so the availability
    tickets and the KPI tickets are two folders of one table
    (``issue_type=Avail_TT`` and ``issue_type=KPI_TT``) and each can be read
    alone with partition pruning.  Rerunning replaces the output.
    """
    enriched = E.enrich_tickets(spark.read.parquet(tickets_path), spark.read.parquet(sectors_path))
    sinks.write_table(enriched, output_path, partition_by=["issue_type"])
    return output_path


def read_enriched(spark: SparkSession, path: str, issue_type: str | None = None) -> DataFrame:
    """Read an enriched table written by ``run_enrichment``, optionally one issue type."""
    df = spark.read.parquet(path)
    if issue_type is not None:
        df = df.where(F.col("issue_type") == F.lit(issue_type))
    return df.select(*ENRICHED_COLUMNS)


def enrich_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Located, classified radio tickets, written to the work folder and read back."""
    out = work_path(spark, "enriched_tickets")
    run_enrichment(spark, table_path(folder, TROUBLE_TICKETS), table_path(folder, SECTOR_INVENTORY), out)
    return read_enriched(spark, out)


ENRICH_TICKETS_SQL = with_enriched(
    "SELECT * EXCLUDE (azimuth_filled) FROM enriched")


def availability_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Availability tickets of the enrichment (no azimuth fill)."""
    return E.availability_tickets(inputs.enriched(spark, folder))


AVAILABILITY_TICKETS_SQL = with_enriched(
    "SELECT * EXCLUDE (azimuth_filled) FROM enriched WHERE issue_type = 'Avail_TT'")


def classify_issue_type(spark: SparkSession, folder: str) -> DataFrame:
    """Radio tickets labelled as availability or KPI tickets."""
    radio = E.filter_radio_equipment(inputs.tickets(spark, folder))
    return E.classify_issue_type(radio).select("ticket_id", "equipment_type", "degraded_kpi", "issue_type")


CLASSIFY_ISSUE_TYPE_SQL = f"""
SELECT ticket_id, equipment_type, degraded_kpi,
       CASE WHEN degraded_kpi IN ({AVAILABILITY_KPI_SQL_LIST}) THEN 'Avail_TT' ELSE 'KPI_TT' END AS issue_type
FROM trouble_tickets WHERE equipment_type IN ('BTS', 'ENODEB', 'NODEB', 'WBTS')"""


def kpi_ticket_details(spark: SparkSession, folder: str) -> DataFrame:
    """Cell, KPI, root cause, alarms, timing advance, coverage and azimuth of every KPI ticket row."""
    return T.ticket_details(inputs.enriched(spark, folder))


KPI_TICKET_DETAILS_SQL = with_enriched("""
SELECT ticket_id, cell, degraded_kpi, root_cause, alarm_count, ta, coverage, azimuth
FROM enriched WHERE issue_type = 'KPI_TT'""")


# ------------------------------------------------------------ trends

def ticket_trend_daily(spark: SparkSession, folder: str, province: str | None = None,
                       degraded_kpi: str | None = None) -> DataFrame:
    """Daily KPI-ticket counts with zero days, optionally for one province and KPI."""
    return T.ticket_trend(inputs.enriched(spark, folder), province, degraded_kpi)


TICKET_TREND_DAILY_SQL = with_enriched("""
, f AS (SELECT * FROM enriched WHERE issue_type = 'KPI_TT' AND reported IS NOT NULL),
counts AS (SELECT CAST(reported AS DATE) AS day, count(ticket_id) AS tickets FROM f GROUP BY 1),
cal AS (SELECT CAST(d AS DATE) AS day
        FROM (SELECT min(day) AS a, max(day) AS b FROM counts) s,
             range(s.a, s.b + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d) WHERE s.a IS NOT NULL)
SELECT cal.day, coalesce(counts.tickets, 0) AS tickets FROM cal LEFT JOIN counts USING (day)""")


def ticket_trend_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Daily KPI-ticket counts for every province, each zero-filled over its own span."""
    return T.ticket_trend_by_province(inputs.enriched(spark, folder))


TICKET_TREND_BY_PROVINCE_SQL = with_enriched("""
, f AS (SELECT * FROM enriched WHERE issue_type = 'KPI_TT' AND reported IS NOT NULL AND province IS NOT NULL),
counts AS (SELECT province, CAST(reported AS DATE) AS day, count(ticket_id) AS tickets FROM f GROUP BY 1, 2),
bounds AS (SELECT province, min(day) AS a, max(day) AS b FROM counts GROUP BY 1),
cal AS (SELECT province, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM bounds)
SELECT cal.province, cal.day, coalesce(counts.tickets, 0) AS tickets
FROM cal LEFT JOIN counts USING (province, day)""")


def daily_tickets_by_issue_type(spark: SparkSession, folder: str) -> DataFrame:
    """Daily availability and KPI ticket counts over the whole report span."""
    return T.daily_tickets_by_issue_type(inputs.enriched(spark, folder))


DAILY_TICKETS_BY_ISSUE_TYPE_SQL = with_enriched("""
, f AS (SELECT CAST(reported AS DATE) AS day, issue_type, ticket_id FROM enriched WHERE reported IS NOT NULL),
counts AS (SELECT day, issue_type, count(ticket_id) AS tickets FROM f GROUP BY 1, 2),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM f),
types AS (SELECT * FROM (VALUES ('Avail_TT'), ('KPI_TT')) v(issue_type))
SELECT cal.day, types.issue_type, coalesce(counts.tickets, 0) AS tickets
FROM cal CROSS JOIN types LEFT JOIN counts ON counts.day = cal.day AND counts.issue_type = types.issue_type""")


def hourly_ticket_profile(spark: SparkSession, folder: str) -> DataFrame:
    """KPI ticket arrivals by weekday and hour of day (all 168 cells)."""
    return T.hourly_ticket_profile(inputs.enriched(spark, folder))


HOURLY_TICKET_PROFILE_SQL = with_enriched("""
, counts AS (SELECT isodow(reported) AS weekday, hour(reported) AS hour, count(ticket_id) AS tickets
             FROM enriched WHERE issue_type = 'KPI_TT' AND reported IS NOT NULL GROUP BY 1, 2),
grid AS (SELECT CAST(w AS INTEGER) AS weekday, CAST(h AS INTEGER) AS hour
         FROM range(1, 8) a(w), range(0, 24) b(h))
SELECT grid.weekday, grid.hour, coalesce(counts.tickets, 0) AS tickets
FROM grid LEFT JOIN counts USING (weekday, hour)""")


# ------------------------------------------------------------ counts and lists

def tickets_per_province_kpi(spark: SparkSession, folder: str, day=None,
                             degraded_kpi: str | None = None) -> DataFrame:
    """KPI tickets per province and degraded KPI, optionally for one day and one KPI."""
    return T.tickets_per_province(inputs.enriched(spark, folder), day, degraded_kpi)


TICKETS_PER_PROVINCE_KPI_SQL = with_enriched("""
SELECT province, degraded_kpi, count(ticket_id) AS tickets
FROM enriched WHERE issue_type = 'KPI_TT' AND province IS NOT NULL AND degraded_kpi IS NOT NULL
GROUP BY 1, 2""")


def kpi_ticket_count(spark: SparkSession, folder: str, day=None, province: str | None = None,
                     degraded_kpi: str | None = None) -> DataFrame:
    """Number of KPI tickets after the optional day, province and KPI filters (one row)."""
    return T.ticket_count(inputs.enriched(spark, folder), day, province, degraded_kpi)


KPI_TICKET_COUNT_SQL = with_enriched(
    "SELECT count(ticket_id) AS tickets FROM enriched WHERE issue_type = 'KPI_TT'")


def report_date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and latest report time of KPI tickets (one row)."""
    return T.report_date_bounds(inputs.enriched(spark, folder))


REPORT_DATE_BOUNDS_SQL = with_enriched("""
SELECT min(reported) AS first_reported, max(reported) AS last_reported
FROM enriched WHERE issue_type = 'KPI_TT'""")


def distinct_provinces(spark: SparkSession, folder: str) -> DataFrame:
    """Provinces with KPI tickets, numbered in code order."""
    return T.distinct_provinces(inputs.enriched(spark, folder))


DISTINCT_PROVINCES_SQL = with_enriched("""
SELECT CAST(row_number() OVER (ORDER BY province) AS INTEGER) AS position, province
FROM (SELECT DISTINCT province FROM enriched WHERE issue_type = 'KPI_TT' AND province IS NOT NULL)""")


def distinct_degraded_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Degraded KPI names of KPI tickets, numbered in binary order."""
    return T.distinct_degraded_kpis(inputs.enriched(spark, folder))


DISTINCT_DEGRADED_KPIS_SQL = with_enriched("""
SELECT CAST(row_number() OVER (ORDER BY degraded_kpi) AS INTEGER) AS position, degraded_kpi
FROM (SELECT DISTINCT degraded_kpi FROM enriched WHERE issue_type = 'KPI_TT' AND degraded_kpi IS NOT NULL)""")


# ------------------------------------------------------------ rankings

def top_sites_by_tickets(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` sites with the most distinct tickets."""
    return T.top_sites_by_tickets(inputs.enriched(spark, folder), k)


TOP_SITES_BY_TICKETS_SQL = with_enriched("""
, s AS (SELECT site, count(DISTINCT ticket_id) AS tickets,
               count(DISTINCT CASE WHEN issue_type = 'KPI_TT' THEN ticket_id END) AS kpi_tickets
        FROM enriched GROUP BY site),
r AS (SELECT CAST(row_number() OVER (ORDER BY tickets DESC, site) AS INTEGER) AS rank, * FROM s)
SELECT rank, site, substring(site, 1, 2) AS province, tickets, kpi_tickets FROM r WHERE rank <= 20""")


def top_cells_per_province(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Per province, the ``k`` cells with the most distinct KPI tickets."""
    return T.top_cells_per_province(inputs.enriched(spark, folder), k)


TOP_CELLS_PER_PROVINCE_SQL = with_enriched("""
, s AS (SELECT province, cell, count(DISTINCT ticket_id) AS tickets
        FROM enriched WHERE issue_type = 'KPI_TT' GROUP BY 1, 2 HAVING count(DISTINCT ticket_id) > 0),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY province ORDER BY tickets DESC, cell) AS INTEGER) AS rank
      FROM s)
SELECT province, rank, cell, tickets FROM r WHERE rank <= 5""")


def repeat_ticket_cells(spark: SparkSession, folder: str, min_days: int = 3) -> DataFrame:
    """Cells with KPI tickets on at least ``min_days`` distinct days."""
    return T.repeat_ticket_cells(inputs.enriched(spark, folder), min_days)


REPEAT_TICKET_CELLS_SQL = with_enriched("""
, s AS (SELECT cell, count(DISTINCT CAST(reported AS DATE)) AS days, count(DISTINCT ticket_id) AS tickets,
               min(CAST(reported AS DATE)) AS first_day, max(CAST(reported AS DATE)) AS last_day
        FROM enriched WHERE issue_type = 'KPI_TT' AND reported IS NOT NULL AND ticket_id IS NOT NULL
        GROUP BY cell)
SELECT cell,
       CASE WHEN length(cell) < 8 THEN substring(cell, 1, 6) ELSE substring(cell, 1, 2) || substring(cell, 5, 4) END AS site,
       substring(CASE WHEN length(cell) < 8 THEN substring(cell, 1, 6)
                      ELSE substring(cell, 1, 2) || substring(cell, 5, 4) END, 1, 2) AS province,
       days, tickets, first_day, last_day
FROM s WHERE days >= 3""")


def tickets_per_report_time(spark: SparkSession, folder: str, province: str | None = None,
                            degraded_kpi: str | None = None) -> DataFrame:
    """KPI tickets per exact report time, to find batches raised at once, with the day as text."""
    rows = T.filter_degraded_kpi(T.filter_province(T.kpi_only(inputs.enriched(spark, folder)), province), degraded_kpi)
    return T.count_by_timestamp(rows).select("reported", report_day("reported").alias("report_day"), "tickets")


TICKETS_PER_REPORT_TIME_SQL = with_enriched("""
SELECT reported, strftime(reported, '%Y-%m-%d') AS report_day, count(ticket_id) AS tickets
FROM enriched WHERE issue_type = 'KPI_TT' AND reported IS NOT NULL GROUP BY reported""")


def ticket_flap_cells(spark: SparkSession, folder: str, max_hours: float = 4.0, gap_hours: float = 6.0,
                      min_tickets: int = 3) -> DataFrame:
    """Cells whose tickets open and clear repeatedly within hours, to tell flapping alarms from real faults."""
    radio = E.filter_radio_equipment(inputs.tickets(spark, folder)).select("ticket_id", "equipment_index", "reported", "cleared")
    return T.flapping_cells(with_decoded_index(radio), max_hours, gap_hours, min_tickets)


TICKET_FLAP_CELLS_SQL = "WITH " + DECODED_TICKETS_SQL + """
, t AS (SELECT ticket_id, cell, min(reported) AS reported, max(cleared) AS cleared FROM decoded
        WHERE ticket_id IS NOT NULL AND cell NOT IN ('XX', '') GROUP BY 1, 2 HAVING min(reported) IS NOT NULL),
s AS (SELECT *, CASE WHEN reported - lag(reported) OVER w <= INTERVAL 6 HOUR THEN 0 ELSE 1 END AS new
      FROM t WHERE cleared >= reported AND cleared - reported <= INTERVAL 4 HOUR
      WINDOW w AS (PARTITION BY cell ORDER BY reported)),
n AS (SELECT *, sum(new) OVER (PARTITION BY cell ORDER BY reported) AS episode FROM s),
e AS (SELECT cell, episode, count(*) AS tickets, min(reported) AS a, max(reported) AS b FROM n GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT cell, count(*) AS episodes, sum(tickets) AS flap_tickets,
       (SELECT count(*) FROM t WHERE t.cell = e.cell) - sum(tickets) AS other_tickets, min(a) AS first_flap, max(b) AS last_flap
FROM e GROUP BY cell"""
