"""Tickets and KPIs of a site side by side, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.constants import AVAILABILITY_TICKET, KPI_TICKET
from cellwatch.functions.identifiers import site_from_cell


def _site_tickets(enriched: DataFrame) -> DataFrame:
    """Distinct tickets of both types per site and day."""
    found = enriched.where("reported is not null").select("site", F.to_date("reported").alias("day"), "issue_type", "ticket_id").distinct()
    of = lambda kind: F.count(F.when(F.col("issue_type") == kind, F.col("ticket_id")))
    return found.groupBy("site", "day").agg(of(AVAILABILITY_TICKET).alias("availability_tickets"), of(KPI_TICKET).alias("kpi_tickets"))


def _site_measures(kpi_2g: DataFrame, kpi_3g4g: DataFrame) -> DataFrame:
    """Traffic, data volume and mean availability per site and day; of a repeated cell hour the last row counts."""
    def hours(kpi: DataFrame, **measures: str) -> DataFrame:
        values = [F.nullif(F.col(m), F.lit(float("nan"))).alias(name) for name, m in measures.items()]
        return (kpi.where("cell is not null and ts is not null").groupBy("cell", "ts")
                .agg(F.max_by(F.struct(*values), "src_row").alias("v")).select("cell", "ts", "v.*"))

    both = hours(kpi_2g, traffic_erl="tch_traffic_erl", availability="tch_availability").unionByName(
        hours(kpi_3g4g, data_volume_gb="data_volume_gb", availability="cell_availability"), allowMissingColumns=True)
    return both.groupBy(site_from_cell("cell").alias("site"), F.to_date("ts").alias("day")).agg(
        F.sum("traffic_erl").alias("traffic_erl"), F.sum("data_volume_gb").alias("data_volume_gb"), F.avg("availability").alias("mean_availability"))


def site_daily_overview(enriched: DataFrame, sites: DataFrame, kpi_2g: DataFrame, kpi_3g4g: DataFrame) -> DataFrame:
    """One row per located site and day that has tickets or hourly KPIs.

    Both sides are reduced to a row per site and day before they meet.
    """
    days = _site_tickets(enriched).join(_site_measures(kpi_2g, kpi_3g4g), ["site", "day"], "full")
    return days.join(sites.where("latitude is not null"), "site").select(
        "site", "day", "province", "latitude", "longitude",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("availability_tickets", "kpi_tickets")],
        "traffic_erl", "data_volume_gb", "mean_availability")
