"""The whole dashboard preparation as one job: every table that the dashboard shows, published together.

A refresh writes its tables into a folder of its own and names that folder in a small
manifest at the very end.  Readers follow the last manifest, so they never see tables of two
refreshes, and a refresh that stopped half-way has changed nothing.  Folders of earlier
refreshes stay; an operator may expire those that no manifest in use names.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.constants import ENRICHED_COLUMNS
from cellwatch.operators import enrich as E
from cellwatch.operators import geo as G
from cellwatch.operators import kpi as K
from cellwatch.operators import tickets as T
from cellwatch.plans import inputs
from cellwatch.plans.feeds import ingest_exports
from cellwatch.session import work_path
from cellwatch.sources import exports as X
from cellwatch.sources import sinks
from cellwatch.streaming.upserts import last_complete

TABLES = ("sites", "availability_tickets", "kpi_tickets", "ticket_trend", "province_counts", "footprints", "kpi_history", "quarantine")


def publish_dashboard(records: DataFrame, sectors: DataFrame, kpi: DataFrame, output: str) -> DataFrame:
    """Write all tables under ``output`` from export records, sector inventory and hourly KPIs; returns the published summary.

    Every good record is a ticket row of its own; updates of a ticket are not merged.  Running again on
    the same inputs publishes the same tables anew.
    """
    spark = records.sparkSession
    version = f"{output}/versions/{uuid.uuid4().hex}"
    good, _ = ingest_exports(records, f"{version}/parsed", f"{version}/quarantine")
    tickets = spark.read.parquet(good).select(*X.EXPORT_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("extracted"))
    sinks.write_table(E.enrich_tickets(tickets, sectors, keep_fill_flag=True), f"{version}/enriched")
    flagged = spark.read.parquet(f"{version}/enriched")
    enriched = flagged.select(*ENRICHED_COLUMNS)
    tables = {
        "sites": E.site_dimension(sectors), "availability_tickets": E.availability_tickets(enriched), "kpi_tickets": E.kpi_tickets(enriched),
        "ticket_trend": T.ticket_trend(enriched), "province_counts": T.tickets_per_province(enriched),
        "footprints": G.ticket_footprints(flagged), "kpi_history": K.kpi_long_form(kpi)}
    for name, table in tables.items():
        sinks.write_table(table, f"{version}/{name}")
    summary = []
    for name in TABLES:
        written = spark.read.parquet(f"{version}/{name}")
        numbers = [F.count("*")] + [F.count_distinct("ticket_id")] * ("ticket_id" in written.columns)
        rows, *tickets_found = written.agg(*[n.alias(f"n{i}") for i, n in enumerate(numbers)]).first()
        summary.append((name, rows, *(tickets_found or [None]), f"{version}/{name}"))
    number = last_complete(spark, f"{output}/published")
    (spark.createDataFrame(summary, "table_name string, rows long, tickets long, path string").coalesce(1)
     .write.mode("overwrite").parquet(f"{output}/published/batch={0 if number is None else number + 1}"))
    return dashboard_summary(spark, output)


def _published(spark: SparkSession, output: str) -> DataFrame:
    number = last_complete(spark, f"{output}/published")
    if number is None:
        raise ValueError(f"no finished refresh under {output}")
    return spark.read.parquet(f"{output}/published/batch={number}")


def dashboard_summary(spark: SparkSession, output: str) -> DataFrame:
    """(table_name, rows, tickets) of the last finished refresh; ``tickets`` is null for tables without ticket numbers."""
    return _published(spark, output).select("table_name", "rows", "tickets")


def read_dashboard_table(spark: SparkSession, output: str, name: str) -> DataFrame:
    """One of ``TABLES`` as the last finished refresh left it."""
    paths = {r.table_name: r.path for r in _published(spark, output).collect()}
    return spark.read.parquet(paths[name])


def refresh_dashboard_tables(spark: SparkSession, folder: str) -> DataFrame:
    """All dashboard tables from the ticket exports, the sector inventory and the hourly KPIs, with their sizes."""
    return publish_dashboard(inputs.exports(spark, folder), inputs.sectors(spark, folder), inputs.kpi(spark, folder), work_path(spark, "dashboard"))
