"""Hourly KPI jobs: catalog, histories, long form, rollups, windows, anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.operators import kpi as K
from cellwatch.plans import inputs
from cellwatch.session import work_path
from cellwatch.sources import sinks
from cellwatch.sources.tables import CELL_KPI_HOURLY_3G4G, table_path

DEFAULT_MEASURE = "tch_availability"

_NOT_MEASURES = "src_row, ts, cell, bsc, region, province, lac, cid"
_LONG_SQL = f"""
long AS (
  SELECT src_row, ts, cell, measure, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM cell_kpi_hourly
  UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE ({_NOT_MEASURES}))))
)"""


def kpi_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Measure columns of the hourly KPI table with their position in name order."""
    return K.kpi_catalog(inputs.kpi(spark, folder))


KPI_CATALOG_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY column_name) AS INTEGER) AS position, column_name AS measure
FROM (DESCRIBE cell_kpi_hourly)
WHERE column_name NOT IN ('src_row', 'ts', 'cell', 'bsc', 'region', 'province', 'lac', 'cid')"""


def distinct_kpi_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of the hourly KPI table numbered in code order."""
    return K.distinct_kpi_cells(inputs.kpi(spark, folder))


DISTINCT_KPI_CELLS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY cell) AS INTEGER) AS position, cell
FROM (SELECT DISTINCT cell FROM cell_kpi_hourly WHERE cell IS NOT NULL)"""


def kpi_trend_cell(spark: SparkSession, folder: str, cell: str | None = None,
                   measure: str = DEFAULT_MEASURE, days: int = 1) -> DataFrame:
    """Last ``24 * days`` rows of one cell; without a cell, the first cell in code order."""
    kpi = inputs.kpi(spark, folder)
    chosen = cell if cell is not None else kpi.select(F.min("cell")).scalar()
    return K.kpi_trend(kpi, chosen, measure, days)


KPI_TREND_CELL_SQL = """
WITH r AS (SELECT ts, src_row, tch_availability AS value,
                  row_number() OVER (ORDER BY ts DESC NULLS FIRST, src_row DESC) AS rn
           FROM cell_kpi_hourly WHERE cell = (SELECT min(cell) FROM cell_kpi_hourly)),
k AS (SELECT * FROM r WHERE rn <= 24)
SELECT CAST(count(*) OVER () - rn + 1 AS INTEGER) AS position, ts, src_row, value FROM k"""


def kpi_last_n_all_cells(spark: SparkSession, folder: str, measure: str = DEFAULT_MEASURE,
                         days: int = 1) -> DataFrame:
    """The last ``24 * days`` rows of a measure for every cell, oldest first."""
    return K.last_rows(inputs.kpi(spark, folder), measure, days)


KPI_LAST_N_ALL_CELLS_SQL = """
WITH r AS (SELECT cell, ts, src_row, tch_availability AS value,
                  row_number() OVER (PARTITION BY cell ORDER BY ts DESC NULLS FIRST, src_row DESC) AS rn
           FROM cell_kpi_hourly WHERE cell IS NOT NULL),
k AS (SELECT * FROM r WHERE rn <= 24)
SELECT cell, CAST(count(*) OVER (PARTITION BY cell) - rn + 1 AS INTEGER) AS position, ts, src_row, value FROM k"""


def kpi_long_form(spark: SparkSession, folder: str) -> DataFrame:
    """One row per cell-hour row and measure, written as a table and read back."""
    out = work_path(spark, "kpi_long_form")
    sinks.write_table(K.kpi_long_form(inputs.kpi(spark, folder)), out)
    return spark.read.parquet(out).select("src_row", "ts", "cell", "measure", "value")


KPI_LONG_FORM_SQL = "WITH " + _LONG_SQL + "\nSELECT * FROM long"


def kpi_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Daily samples, mean, minimum and maximum of every measure per cell."""
    return K.kpi_daily_rollup(inputs.kpi(spark, folder))


KPI_DAILY_ROLLUP_SQL = "WITH " + _LONG_SQL + """
SELECT cell, CAST(ts AS DATE) AS day, measure, count(value) AS samples, avg(value) AS mean_value,
       min(value) AS min_value, max(value) AS max_value
FROM long WHERE ts IS NOT NULL GROUP BY 1, 2, 3"""


def kpi_rolling_24h(spark: SparkSession, folder: str, measure: str = DEFAULT_MEASURE) -> DataFrame:
    """Trailing 24-hour mean of a measure at every hourly row."""
    return K.kpi_rolling_24h(inputs.kpi(spark, folder), measure)


KPI_ROLLING_24H_SQL = """
WITH k AS (SELECT src_row, cell, ts, CASE WHEN isnan(tch_availability) THEN NULL ELSE tch_availability END AS v
           FROM cell_kpi_hourly WHERE ts IS NOT NULL)
SELECT a.src_row, a.cell, a.ts, count(b.v) AS samples, avg(b.v) AS rolling_mean
FROM k a JOIN k b ON a.cell = b.cell AND b.ts > a.ts - INTERVAL 24 HOUR AND b.ts <= a.ts
GROUP BY a.src_row, a.cell, a.ts"""


def kpi_availability_breaches(spark: SparkSession, folder: str, threshold: float = 90.0) -> DataFrame:
    """Hourly rows with traffic-channel availability below ``threshold`` percent."""
    return K.availability_breaches(inputs.kpi(spark, folder), threshold)


KPI_AVAILABILITY_BREACHES_SQL = """
SELECT src_row, ts, cell, province, tch_availability, tch_traffic_erl FROM cell_kpi_hourly
WHERE tch_availability IS NOT NULL AND NOT isnan(tch_availability) AND tch_availability < 90.0"""


def kpi_outage_periods(spark: SparkSession, folder: str, threshold: float = 90.0) -> DataFrame:
    """Runs of consecutive hours below the availability ``threshold`` per cell."""
    return K.kpi_outage_periods(inputs.kpi(spark, folder), threshold)


KPI_OUTAGE_PERIODS_SQL = """
WITH d AS (SELECT cell, ts, min(tch_availability) AS a FROM cell_kpi_hourly
           WHERE ts IS NOT NULL AND tch_availability IS NOT NULL AND NOT isnan(tch_availability)
             AND tch_availability < 90.0 GROUP BY 1, 2),
s AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY cell ORDER BY ts) = ts - INTERVAL 1 HOUR THEN 0 ELSE 1 END AS n
      FROM d),
g AS (SELECT *, sum(n) OVER (PARTITION BY cell ORDER BY ts ROWS UNBOUNDED PRECEDING) AS run FROM s)
SELECT cell, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS hours, min(a) AS min_availability
FROM g GROUP BY cell, run"""


def kpi_zscore_anomalies(spark: SparkSession, folder: str, k: float = 3.0) -> DataFrame:
    """Values more than ``k`` standard deviations from their cell's mean, per measure."""
    return K.kpi_zscore_anomalies(inputs.kpi(spark, folder), k)


KPI_ZSCORE_ANOMALIES_SQL = "WITH " + _LONG_SQL + """,
st AS (SELECT cell, measure, avg(value) AS mu, stddev_pop(value) AS sd FROM long GROUP BY 1, 2)
SELECT l.src_row, l.measure, l.cell, l.ts, l.value, (l.value - st.mu) / st.sd AS z
FROM long l JOIN st USING (cell, measure)
WHERE l.value IS NOT NULL AND st.sd > 0 AND abs((l.value - st.mu) / st.sd) > 3.0"""


def kpi_province_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Cells reporting, rows, carried traffic and mean availability per province and hour."""
    return K.kpi_province_hourly(inputs.kpi(spark, folder))


KPI_PROVINCE_HOURLY_SQL = """
SELECT province, ts, count(DISTINCT cell) AS cells, count(*) AS rows,
       sum(CASE WHEN isnan(tch_traffic_erl) THEN NULL ELSE tch_traffic_erl END) AS traffic_erl,
       avg(CASE WHEN isnan(tch_availability) THEN NULL ELSE tch_availability END) AS mean_availability
FROM cell_kpi_hourly WHERE ts IS NOT NULL GROUP BY 1, 2"""


def kpi_hourly_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Expected, present and missing hours of each cell's series and its longest gap."""
    return K.kpi_hourly_gaps(inputs.kpi(spark, folder))


KPI_HOURLY_GAPS_SQL = """
WITH h AS (SELECT DISTINCT cell, ts FROM cell_kpi_hourly WHERE ts IS NOT NULL),
g AS (SELECT *, date_diff('hour', lag(ts) OVER (PARTITION BY cell ORDER BY ts), ts) - 1 AS gap FROM h)
SELECT cell, min(ts) AS first_ts, max(ts) AS last_ts,
       date_diff('hour', min(ts), max(ts)) + 1 AS expected_hours, count(*) AS present_hours,
       date_diff('hour', min(ts), max(ts)) + 1 - count(*) AS missing_hours,
       CAST(greatest(coalesce(max(gap), 0), 0) AS BIGINT) AS longest_gap_hours
FROM g GROUP BY cell"""


def kpi_duplicate_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Cell-hours stored more than once and whether the copies agree."""
    return K.kpi_duplicate_hours(inputs.kpi(spark, folder))


KPI_DUPLICATE_HOURS_SQL = """
WITH v AS (SELECT cell, ts, count(*) AS n FROM cell_kpi_hourly WHERE ts IS NOT NULL
           GROUP BY cell, ts, bsc, region, province, lac, cid, tch_availability, tch_traffic_erl, tch_drop_rate,
                    sdcch_drop_rate, tch_congestion_rate, ho_success_rate)
SELECT cell, ts, CAST(sum(n) AS BIGINT) AS rows, count(*) = 1 AS identical
FROM v GROUP BY cell, ts HAVING sum(n) > 1"""


def approx_kpi_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile of every measure per cell."""
    return K.approx_kpi_percentiles(inputs.kpi(spark, folder))


def cell_busy_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Busy hour of every 2G cell by carried traffic and of every 3G and 4G cell by data volume, per day."""
    newer = spark.read.parquet(table_path(folder, CELL_KPI_HOURLY_3G4G))
    return K.busy_hours(inputs.kpi(spark, folder), "tch_traffic_erl").unionByName(K.busy_hours(newer, "data_volume_gb"))


CELL_BUSY_HOUR_SQL = """
WITH u AS (SELECT 'tch_traffic_erl' AS measure, cell, ts, src_row, tch_traffic_erl AS v FROM cell_kpi_hourly
           UNION ALL SELECT 'data_volume_gb', cell, ts, src_row, data_volume_gb FROM cell_kpi_hourly_3g4g),
h AS (SELECT measure, cell, ts, arg_max(struct_pack(v := v), src_row).v AS v FROM u WHERE ts IS NOT NULL GROUP BY 1, 2, 3),
k AS (SELECT *, CAST(ts AS DATE) AS day FROM h WHERE v IS NOT NULL AND NOT isnan(v)),
r AS (SELECT *, row_number() OVER (PARTITION BY measure, cell, day ORDER BY v DESC, ts) AS n,
             count(*) OVER (PARTITION BY measure, cell, day) AS hours, sum(v) OVER (PARTITION BY measure, cell, day) AS day_load FROM k)
SELECT measure, cell, day, ts AS busy_ts, v AS busy_load, hours, day_load, v / nullif(day_load, 0) AS busy_share FROM r WHERE n = 1"""
