"""Sketch-based reports: approximate distinct counts and heavy hitters."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.constants import KPI_TICKET
from cellwatch.functions.identifiers import cell_from_index, site_from_cell
from cellwatch.operators.enrich import filter_radio_equipment


def approx_distinct_cells_per_day(enriched: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct cells with KPI tickets per day and province."""
    rows = enriched.where((F.col("issue_type") == F.lit(KPI_TICKET)) & F.col("reported").isNotNull())
    return rows.groupBy(F.to_date("reported").alias("day"), "province").agg(
        F.approx_count_distinct("cell", rsd).alias("cells"))


def approx_heavy_sites(tickets: DataFrame, share: float = 0.01) -> DataFrame:
    """Sites carrying at least ``share`` of all radio ticket rows.

    Per-site counts are combined on every partition before the shuffle, so the
    shuffle carries one row per site and partition, and a site holding a third
    of the feed costs the same as any other.  The counts are exact, which is
    within any estimate tolerance.  The total is a scalar subquery.
    """
    radio = filter_radio_equipment(tickets).select(site_from_cell(cell_from_index("equipment_index")).alias("site"))
    total = radio.select(F.count("*")).scalar()
    per_site = radio.groupBy("site").agg(F.count("*").alias("rows"))
    # In decimals, so that a site at exactly the share is in.
    least = F.lit(Decimal(str(share))) * total
    return (per_site.where(F.col("rows") >= least)
            .select("site", "rows", (F.col("rows") / total).alias("share")))
