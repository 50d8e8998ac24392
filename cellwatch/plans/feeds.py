"""Ticket feed jobs: current state, history reports, CSV ingest, upserts, exports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cellwatch.constants import ENRICHED_COLUMNS, EXPORT_TIME_PATTERN, TICKET_COLUMNS
from cellwatch.operators import approx as A
from cellwatch.operators import context as C
from cellwatch.operators import versions as V
from cellwatch.operators.enrich import kpi_tickets
from cellwatch.plans import inputs
from cellwatch.plans.inputs import DECODED_TICKETS_SQL, with_enriched
from cellwatch.session import work_path
from cellwatch.sources import exports as X
from cellwatch.sources import sinks
from cellwatch.sources.tables import TROUBLE_TICKETS, table_path

# ------------------------------------------------------------ current state

LATEST_VERSION_SQL = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY ticket_id
      ORDER BY extracted DESC, reported DESC NULLS LAST, equipment_type DESC NULLS LAST,
               equipment_index DESC NULLS LAST, degraded_kpi DESC NULLS LAST, root_cause DESC NULLS LAST,
               alarm_count DESC NULLS LAST, status DESC NULLS LAST, severity DESC NULLS LAST,
               cleared DESC NULLS LAST, description DESC NULLS LAST) AS rn
    FROM trouble_tickets WHERE ticket_id IS NOT NULL)
  WHERE rn = 1
)"""


def write_latest_version(tickets: DataFrame, path: str) -> None:
    """Write the current-state ticket table (one row per ticket)."""
    sinks.write_table(V.latest_version(tickets), path)


def ticket_latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """Latest exported state of every ticket, written as the current-state table and read back."""
    out = work_path(spark, "ticket_current_state")
    write_latest_version(inputs.tickets(spark, folder), out)
    return spark.read.parquet(out).select(*TICKET_COLUMNS)


TICKET_LATEST_VERSION_SQL = "WITH " + LATEST_VERSION_SQL + "\nSELECT * FROM latest"


def _latest_states(spark: SparkSession, folder: str) -> DataFrame:
    """Latest state of every ticket without its description, which no report reads."""
    return V.latest_version(inputs.tickets(spark, folder).drop("description"))


def ticket_resolution_time(spark: SparkSession, folder: str) -> DataFrame:
    """Hours from report to clearance of current radio tickets per province and issue type: count, mean, median, max."""
    return V.ticket_resolution_time(_latest_states(spark, folder))


_LATEST_DECODED_SQL = DECODED_TICKETS_SQL.replace("FROM trouble_tickets t", "FROM latest t")

TICKET_RESOLUTION_TIME_SQL = "WITH " + LATEST_VERSION_SQL + "," + _LATEST_DECODED_SQL + """
, h AS (SELECT substring(site, 1, 2) AS province, issue_type,
               (epoch_us(cleared) - epoch_us(reported)) / 3600000000.0 AS hours
        FROM decoded WHERE reported IS NOT NULL AND cleared IS NOT NULL)
SELECT province, issue_type, count(*) AS tickets, avg(hours) AS mean_hours, median(hours) AS median_hours,
       max(hours) AS max_hours
FROM h GROUP BY 1, 2"""


def ticket_backlog_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Open radio tickets per province at the end of every day of the report span."""
    return V.ticket_backlog_daily(_latest_states(spark, folder))


TICKET_BACKLOG_DAILY_SQL = "WITH " + LATEST_VERSION_SQL + "," + _LATEST_DECODED_SQL + """
, t AS (SELECT substring(site, 1, 2) AS province, reported, cleared FROM decoded
        WHERE reported IS NOT NULL AND (status IS NULL OR status <> 'Cancelled')),
days AS (SELECT CAST(unnest(generate_series(min(CAST(reported AS DATE)), max(CAST(reported AS DATE)),
                                            INTERVAL 1 DAY)) AS DATE) AS day FROM t),
p AS (SELECT DISTINCT province FROM t)
SELECT days.day, p.province,
       (SELECT count(*) FROM t WHERE t.province = p.province AND t.reported < days.day + INTERVAL 1 DAY
          AND (t.cleared IS NULL OR t.cleared >= days.day + INTERVAL 1 DAY)) AS open_tickets
FROM days CROSS JOIN p"""


def root_cause_by_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Current tickets per (degraded KPI, root cause) with the cause's share of the KPI."""
    return V.root_cause_by_kpi(_latest_states(spark, folder))


ROOT_CAUSE_BY_KPI_SQL = "WITH " + LATEST_VERSION_SQL + """,
c AS (SELECT degraded_kpi, CASE WHEN root_cause IN ('NA', 'N/A', '') THEN NULL ELSE root_cause END AS root_cause,
             count(*) AS tickets FROM latest GROUP BY 1, 2)
SELECT degraded_kpi, root_cause, tickets,
       tickets / sum(tickets) OVER (PARTITION BY degraded_kpi) AS share FROM c"""


# ------------------------------------------------------------ CSV exports

def ingest_exports(records: DataFrame, output_path: str, quarantine_path: str,
                   time_pattern: str = EXPORT_TIME_PATTERN, number: str = "line_no") -> tuple[str, str]:
    """Parse export records; write typed good rows and quarantined bad records, which say where they are in the column ``number``.

    The parsed records are written once to the work folder, and both tables are
    split from there, so every record is parsed only once.
    """
    spark, parsed = records.sparkSession, work_path(records.sparkSession, "parsed_exports")
    X.parse_export_records(records, time_pattern).write.parquet(parsed)
    sinks.write_table(X.good_records(spark.read.parquet(parsed)), output_path)
    sinks.write_table(X.bad_records(spark.read.parquet(parsed)).withColumnRenamed("line_no", number), quarantine_path)
    return output_path, quarantine_path


def ingest_ticket_csv_files(spark: SparkSession, path: str, time_pattern: str = EXPORT_TIME_PATTERN) -> DataFrame:
    """Typed ticket rows of the CSV files under ``path``, bad records written to quarantine."""
    base = work_path(spark, "ticket_csv_files")
    good, _ = ingest_exports(X.csv_file_records(spark, path), os.path.join(base, "tickets"),
                             os.path.join(base, "quarantine"), time_pattern, "start_line")
    return spark.read.parquet(good).select(*X.EXPORT_COLUMNS, "file_name", F.col("line_no").alias("start_line"))


def ingest_ticket_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ticket rows of the export records, bad records written to quarantine."""
    base = work_path(spark, "ticket_exports")
    good, _ = ingest_exports(inputs.exports(spark, folder), os.path.join(base, "tickets"),
                             os.path.join(base, "quarantine"))
    return spark.read.parquet(good).select(*X.EXPORT_COLUMNS, "file_name", "line_no")


_FIELD_RE = r'(?:"(?:[^"]|"")*"|[^,"][^,]*|)'
PARSED_EXPORTS_SQL = f"""
recs AS (SELECT file_name, line_no, line,
                regexp_full_match(line, '{_FIELD_RE}(?:,{_FIELD_RE})*') AS ok,
                regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"][^,]*|)', 1) AS f
         FROM ticket_exports WHERE line_no <> 1 AND line <> ''),
vals AS (SELECT file_name, line_no, ok, len(f) AS n,
                list_transform(f, lambda x: CASE WHEN x IN ('NA', 'N/A', '') THEN NULL
                                            WHEN starts_with(x, '"') THEN
                                              nullif(nullif(nullif(replace(x[2:-2], '""', '"'), 'NA'), 'N/A'), '')
                                            ELSE x END) AS v
         FROM recs),
typed AS (SELECT file_name, line_no, ok, n, v,
                 try_strptime(v[2], '%-m/%-d/%Y %-H:%M') AS reported,
                 try_strptime(v[10], '%-m/%-d/%Y %-H:%M') AS cleared,
                 CASE WHEN regexp_full_match(v[7], '-?[0-9]+') THEN TRY_CAST(v[7] AS BIGINT) END AS alarms
          FROM vals),
good AS (SELECT v[1] AS ticket_id, reported, v[3] AS equipment_type, v[4] AS equipment_index,
                v[5] AS degraded_kpi, v[6] AS root_cause, alarms AS alarm_count, v[8] AS status,
                v[9] AS severity, cleared, v[11] AS description, file_name, line_no
         FROM typed
         WHERE ok AND n = 11 AND (v[2] IS NULL OR reported IS NOT NULL)
           AND (v[10] IS NULL OR cleared IS NOT NULL) AND (v[7] IS NULL OR alarms IS NOT NULL))"""

INGEST_TICKET_EXPORTS_SQL = "WITH " + PARSED_EXPORTS_SQL + "\nSELECT * FROM good"


def upsert_tickets(spark: SparkSession, target_path: str, source: DataFrame, output_path: str) -> str:
    """Write ``target`` merged with the parsed export rows to ``output_path``.

    The output replaces whatever a stopped earlier run left there, and the merge
    is idempotent, so rerunning with the same source gives the same table.
    """
    target = spark.read.parquet(target_path)
    sinks.write_table(V.upsert_merge(target, source), output_path)
    return output_path


def ticket_upsert_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The ticket table with the good export records applied by ticket number, written and read back."""
    parsed = X.good_records(X.parse_export_records(inputs.exports(spark, folder)))
    out = work_path(spark, "tickets_merged")
    upsert_tickets(spark, table_path(folder, TROUBLE_TICKETS), parsed, out)
    return spark.read.parquet(out).select(*TICKET_COLUMNS, "origin")


TICKET_UPSERT_MERGE_SQL = "WITH " + PARSED_EXPORTS_SQL + "," + LATEST_VERSION_SQL + """,
src AS (SELECT * EXCLUDE (rn) FROM (
          SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY file_name DESC, line_no DESC) AS rn
          FROM good WHERE ticket_id IS NOT NULL) WHERE rn = 1)
SELECT ticket_id, reported, equipment_type, equipment_index, degraded_kpi, root_cause, alarm_count, status,
       severity, cleared, description, CAST(NULL AS TIMESTAMP) AS extracted, 'export' AS origin FROM src
UNION ALL
SELECT *, 'table' FROM latest WHERE ticket_id NOT IN (SELECT ticket_id FROM src)
UNION ALL
SELECT *, 'table' FROM trouble_tickets WHERE ticket_id IS NULL"""


# ------------------------------------------------------------ enriched table outputs

def write_enriched_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched tickets written partitioned by report day, replacing only the days present."""
    out = work_path(spark, "enriched_by_day")
    sinks.write_by_day(inputs.enriched(spark, folder), out)
    return spark.read.parquet(out).select(*ENRICHED_COLUMNS, "report_day")


WRITE_ENRICHED_BY_DAY_SQL = with_enriched(
    "SELECT * EXCLUDE (azimuth_filled), CAST(reported AS DATE) AS report_day FROM enriched")


def enriched_schema(df: DataFrame) -> StructType:
    """Schema of the enriched ticket columns, for reading written copies back."""
    return StructType([StructField(f.name, f.dataType) for f in df.select(*ENRICHED_COLUMNS).schema.fields])


def export_enriched_tickets_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched tickets written as CSV with a header line, then read back with their schema."""
    enriched = inputs.enriched(spark, folder)
    out = work_path(spark, "enriched_csv")
    sinks.write_csv(enriched, out)
    return sinks.read_csv(spark, out, enriched_schema(enriched))


_STRING_COLUMNS = ("ticket_id", "equipment_type", "equipment_index", "degraded_kpi", "root_cause", "status",
                   "severity", "description", "issue_type", "site", "cell", "province", "sector", "coverage")

EXPORT_ENRICHED_TICKETS_CSV_SQL = with_enriched(
    "SELECT " + ", ".join(f"nullif({c}, '') AS {c}" if c in _STRING_COLUMNS else c for c in ENRICHED_COLUMNS)
    + " FROM enriched")


# ------------------------------------------------------------ tickets with KPI context

def ticket_kpi_context(spark: SparkSession, folder: str) -> DataFrame:
    """For each located ticket on a KPI cell, the values of the latest KPI hour within the 24 hours up to the report."""
    return C.ticket_kpi_context(inputs.enriched(spark, folder), inputs.kpi(spark, folder))


_TICKET_KEYS_SQL = """
, keys AS (SELECT DISTINCT ticket_id, reported, cell FROM enriched
           WHERE ticket_id IS NOT NULL AND reported IS NOT NULL
             AND cell IN (SELECT cell FROM cell_kpi_hourly WHERE cell IS NOT NULL))"""

TICKET_KPI_CONTEXT_SQL = with_enriched(_TICKET_KEYS_SQL + """
, c AS (SELECT k.ticket_id, k.reported, k.cell, h.src_row, h.ts, h.tch_availability, h.tch_drop_rate,
               h.tch_traffic_erl,
               row_number() OVER (PARTITION BY k.ticket_id, k.reported, k.cell ORDER BY h.ts DESC, h.src_row DESC) AS rn
        FROM keys k JOIN cell_kpi_hourly h ON h.cell = k.cell
         AND h.ts > k.reported - INTERVAL 24 HOUR AND h.ts <= k.reported)
SELECT k.ticket_id, k.reported, k.cell, c.src_row AS kpi_src_row, c.ts AS kpi_ts, c.tch_availability,
       c.tch_drop_rate, c.tch_traffic_erl
FROM keys k LEFT JOIN c ON c.ticket_id = k.ticket_id AND c.reported = k.reported AND c.cell = k.cell
 AND c.rn = 1""")


def ticket_kpi_before_after(spark: SparkSession, folder: str, measure: str = "tch_availability") -> DataFrame:
    """Mean of a measure over the 24 hours before and after each ticket's report, and the change."""
    return C.ticket_kpi_before_after(inputs.enriched(spark, folder), inputs.kpi(spark, folder), measure)


TICKET_KPI_BEFORE_AFTER_SQL = with_enriched(_TICKET_KEYS_SQL + """
, h AS (SELECT cell, ts, CASE WHEN isnan(tch_availability) THEN NULL ELSE tch_availability END AS v
        FROM cell_kpi_hourly WHERE ts IS NOT NULL),
s AS (SELECT k.ticket_id, k.reported, k.cell,
             count(h.v) FILTER (WHERE h.ts < k.reported) AS before_samples,
             avg(h.v) FILTER (WHERE h.ts < k.reported) AS before_mean,
             count(h.v) FILTER (WHERE h.ts >= k.reported) AS after_samples,
             avg(h.v) FILTER (WHERE h.ts >= k.reported) AS after_mean
      FROM keys k LEFT JOIN h ON h.cell = k.cell AND h.ts >= k.reported - INTERVAL 24 HOUR
       AND h.ts < k.reported + INTERVAL 24 HOUR
      GROUP BY 1, 2, 3)
SELECT *, after_mean - before_mean AS change FROM s""")


# ------------------------------------------------------------ sketches

def ticket_kpi_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Every KPI ticket with the KPI that it names over the last 24 hours against the cell's usual level."""
    tickets = kpi_tickets(inputs.enriched(spark, folder))
    return C.ticket_kpi_evidence(tickets, inputs.kpi(spark, folder), inputs.kpi_3g4g(spark, folder))


TICKET_KPI_EVIDENCE_SQL = with_enriched("""
, t AS (SELECT DISTINCT ticket_id, reported, cell, degraded_kpi, lower(regexp_replace(split_part(degraded_kpi, '(', 1), '^\\s+|\\s+$', '', 'g')) AS name
        FROM enriched WHERE issue_type = 'KPI_TT' AND ticket_id IS NOT NULL AND reported IS NOT NULL AND degraded_kpi IS NOT NULL),
wide2 AS (SELECT * FROM cell_kpi_hourly QUALIFY row_number() OVER (PARTITION BY cell, ts ORDER BY src_row DESC) = 1),
wide3 AS (SELECT * FROM cell_kpi_hourly_3g4g QUALIFY row_number() OVER (PARTITION BY cell, ts ORDER BY src_row DESC) = 1),
two AS (SELECT * EXCLUDE (src_row, bsc, region, province, lac, cid) FROM wide2),
three AS (SELECT * EXCLUDE (src_row) FROM wide3),
long AS (FROM two UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (cell, ts))))
         UNION ALL FROM three UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (cell, ts))))),
v AS (SELECT cell, ts, measure, CASE WHEN ts IS NOT NULL AND NOT isnan(value) THEN value END AS value FROM long),
s AS (SELECT cell, measure, avg(value) AS usual_mean, stddev_pop(value) AS usual_sd FROM v GROUP BY 1, 2),
m AS (SELECT t.ticket_id, t.reported, t.cell, t.degraded_kpi, s.measure, avg(v.value) AS ticket_mean, any_value(usual_mean) AS usual_mean, any_value(usual_sd) AS usual_sd
      FROM t JOIN s ON t.cell = s.cell AND t.name = lower(s.measure)
      LEFT JOIN v ON v.cell = t.cell AND v.measure = s.measure AND v.ts > t.reported - INTERVAL 24 HOUR AND v.ts <= t.reported
      GROUP BY 1, 2, 3, 4, 5)
SELECT ticket_id, reported, cell, degraded_kpi, measure, ticket_mean, usual_mean, usual_sd,
       CASE WHEN usual_sd > 0 THEN (ticket_mean - usual_mean) / usual_sd END AS z FROM m""")


def approx_distinct_cells_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct cells with KPI tickets per report day and province."""
    return A.approx_distinct_cells_per_day(inputs.enriched(spark, folder))


def approx_heavy_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Sites carrying at least one percent of all radio ticket rows, with their counts and share."""
    return A.approx_heavy_sites(inputs.tickets(spark, folder))


APPROX_HEAVY_SITES_SQL = "WITH " + DECODED_TICKETS_SQL + """,
c AS (SELECT site, count(*) AS rows FROM decoded GROUP BY site)
SELECT site, rows, rows / (SELECT count(*) FROM decoded) AS share FROM c
WHERE rows >= 0.01 * (SELECT count(*) FROM decoded)"""
