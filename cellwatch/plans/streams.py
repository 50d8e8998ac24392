"""Streaming jobs over the input tables, run until all present input is processed.

Each job reads its table as a stream, writes to a fresh folder under the work
folder with its checkpoint beside it, and returns the resulting table.  Running
the same writer again with the same checkpoint processes only new input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cellwatch.plans import inputs
from cellwatch.plans.feeds import TICKET_LATEST_VERSION_SQL, TICKET_UPSERT_MERGE_SQL
from cellwatch.plans.kpi import KPI_AVAILABILITY_BREACHES_SQL
from cellwatch.plans.tickets import ENRICH_TICKETS_SQL
from cellwatch.plans.inputs import with_enriched
from cellwatch.session import work_path
from cellwatch.sources.tables import CELL_KPI_HOURLY, TICKET_EXPORTS, TROUBLE_TICKETS
from cellwatch.streaming import kpi as SK
from cellwatch.streaming import tickets as ST
from cellwatch.streaming.sources import table_stream


def stream_ticket_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets read as a stream and appended enriched; returns the enriched output table."""
    root = work_path(spark, "stream_enrichment")
    out = os.path.join(root, "enriched")
    ST.enrich_stream(table_stream(spark, folder, TROUBLE_TICKETS), inputs.sectors(spark, folder), out,
                     os.path.join(root, "checkpoint"))
    return ST.read_enriched_stream_output(spark, out)


STREAM_TICKET_ENRICHMENT_SQL = ENRICH_TICKETS_SQL


def stream_ticket_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Daily ticket counts per province and issue type kept current from the stream."""
    root = work_path(spark, "stream_daily_counts")
    out = os.path.join(root, "counts")
    ST.daily_counts_stream(table_stream(spark, folder, TROUBLE_TICKETS), inputs.sectors(spark, folder), out,
                           os.path.join(root, "checkpoint"))
    return ST.read_daily_counts(spark, out)


STREAM_TICKET_DAILY_COUNTS_SQL = with_enriched("""
SELECT CAST(reported AS DATE) AS day, province, issue_type, count(ticket_id) AS tickets
FROM enriched WHERE reported IS NOT NULL GROUP BY 1, 2, 3""")


def stream_ticket_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """Latest state of every ticket maintained from the stream."""
    root = work_path(spark, "stream_current_state")
    table = os.path.join(root, "table")
    ST.current_state_stream(table_stream(spark, folder, TROUBLE_TICKETS), table, os.path.join(root, "checkpoint"))
    return ST.read_current_state(spark, table)


STREAM_TICKET_CURRENT_STATE_SQL = TICKET_LATEST_VERSION_SQL


def stream_ticket_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Export records applied to the ticket table as they arrive; returns the merged table."""
    root = work_path(spark, "stream_upsert")
    ST.export_upsert_stream(table_stream(spark, folder, TICKET_EXPORTS), inputs.tickets(spark, folder), root,
                            os.path.join(root, "checkpoint"))
    return ST.read_upserted(spark, root)


STREAM_TICKET_UPSERT_SQL = TICKET_UPSERT_MERGE_SQL


def stream_kpi_availability_alerts(spark: SparkSession, folder: str, threshold: float = 90.0) -> DataFrame:
    """Alerts for hourly KPI rows below the availability threshold, from the stream."""
    root = work_path(spark, "stream_kpi_alerts")
    out = os.path.join(root, "alerts")
    SK.availability_alert_stream(table_stream(spark, folder, CELL_KPI_HOURLY), out,
                                 os.path.join(root, "checkpoint"), threshold)
    return spark.read.parquet(out).select("src_row", "ts", "cell", "province", "tch_availability",
                                          "tch_traffic_erl")


STREAM_KPI_AVAILABILITY_ALERTS_SQL = KPI_AVAILABILITY_BREACHES_SQL
