"""The daily overview of every site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellwatch.operators import overview
from cellwatch.plans import inputs
from cellwatch.plans.inputs import with_enriched
from cellwatch.session import work_path
from cellwatch.sources import sinks


def site_daily_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Position, tickets, traffic and availability of every site and day, written and read back."""
    out = work_path(spark, "site_daily_overview")
    sinks.write_table(overview.site_daily_overview(
        inputs.enriched(spark, folder), inputs.sites(spark, folder), inputs.kpi(spark, folder), inputs.kpi_3g4g(spark, folder)), out)
    return spark.read.parquet(out)


SITE_DAILY_OVERVIEW_SQL = with_enriched("""
, t AS (SELECT site, CAST(reported AS DATE) AS day, count(DISTINCT ticket_id) FILTER (WHERE issue_type = 'Avail_TT') AS a,
               count(DISTINCT ticket_id) FILTER (WHERE issue_type = 'KPI_TT') AS k
        FROM enriched WHERE reported IS NOT NULL GROUP BY 1, 2),
two AS (SELECT cell, ts, tch_traffic_erl AS erl, NULL::DOUBLE AS gb, tch_availability AS av FROM cell_kpi_hourly
        QUALIFY row_number() OVER (PARTITION BY cell, ts ORDER BY src_row DESC) = 1),
three AS (SELECT cell, ts, NULL::DOUBLE AS erl, data_volume_gb AS gb, cell_availability AS av FROM cell_kpi_hourly_3g4g
          QUALIFY row_number() OVER (PARTITION BY cell, ts ORDER BY src_row DESC) = 1),
m AS (SELECT CASE WHEN length(cell) < 8 THEN cell[1:6] ELSE cell[1:2] || cell[5:8] END AS site, CAST(ts AS DATE) AS day,
             sum(erl) FILTER (WHERE NOT isnan(erl)) AS erl, sum(gb) FILTER (WHERE NOT isnan(gb)) AS gb, avg(av) FILTER (WHERE NOT isnan(av)) AS av
      FROM (FROM two UNION ALL FROM three) WHERE ts IS NOT NULL GROUP BY 1, 2)
SELECT site, day, province, latitude, longitude, coalesce(a, 0) AS availability_tickets, coalesce(k, 0) AS kpi_tickets,
       erl AS traffic_erl, gb AS data_volume_gb, av AS mean_availability
FROM t FULL JOIN m USING (site, day) JOIN site_dim USING (site) WHERE latitude IS NOT NULL""")
