"""Ticket enrichment: raw trouble tickets to located, classified radio tickets.

Steps, each a lazy transformation:

1. keep radio equipment types (exact match);
2. classify availability versus KPI tickets from the degraded KPI name;
3. clean the root cause (``NA``, ``N/A`` and empty become null);
4. decode cell, site, sector and province from the equipment index;
5. attach the site position from the site dimension (first inventory row per
   site) and drop tickets whose site is unknown or has no latitude;
6. attach azimuth, timing advance and coverage from every inventory row of the
   ticket's sector.  Sector codes that appear twice in the inventory give two
   ticket rows; this fan-out is part of the result and is kept;
7. round the timing advance to metres (half to even) and give KPI tickets
   without an azimuth the bearing -1.

Both joins are equi-joins against dimensions derived from the sector inventory.
The inventory is counted first: a small one is broadcast (the ticket side is
then never shuffled), a large one is joined by shuffle with the sites and
sectors that hold a large share of the tickets salted, so that a flapping cell
carrying a tenth of the feed or more is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.constants import (
    AVAILABILITY_KPIS, AVAILABILITY_TICKET, ENRICHED_COLUMNS, KPI_TICKET,
    RADIO_EQUIPMENT_TYPES, UNKNOWN_AZIMUTH,
)
from cellwatch.functions.geo import round_half_even
from cellwatch.functions.identifiers import province_from_site, with_decoded_index
from cellwatch.functions.values import null_if_missing
from cellwatch.operators.skew import hot_keys_from_counts, salted_join

# Sites and sectors holding at least this share of the tickets are spread over
# several tasks in the joins (see ``cellwatch.operators.skew``).
SKEW_SHARE = 0.01
# Inventories up to this many rows are broadcast: the joined columns (codes,
# position, azimuth, timing advance, coverage) take well under 100 bytes a row.
BROADCAST_ROWS = 2_000_000
#: Columns that tell most rows of a busy site apart.
ROW_MARKS = ["ticket_id", "reported", "extracted"]


def filter_radio_equipment(tickets: DataFrame, types=RADIO_EQUIPMENT_TYPES) -> DataFrame:
    """Tickets raised on radio equipment; case-sensitive, null dropped."""
    return tickets.where(F.col("equipment_type").isin(*types))


def issue_type(degraded_kpi="degraded_kpi", availability_kpis=AVAILABILITY_KPIS):
    """``Avail_TT`` for the availability KPI names, ``KPI_TT`` otherwise (null included)."""
    c = F.col(degraded_kpi) if isinstance(degraded_kpi, str) else degraded_kpi
    return F.when(c.isin(*availability_kpis), F.lit(AVAILABILITY_TICKET)).otherwise(F.lit(KPI_TICKET))


def classify_issue_type(tickets: DataFrame, availability_kpis=AVAILABILITY_KPIS) -> DataFrame:
    """Add ``issue_type`` from the degraded KPI name."""
    return tickets.withColumn("issue_type", issue_type("degraded_kpi", availability_kpis))


def clean_root_cause(tickets: DataFrame) -> DataFrame:
    """Root cause ``NA``, ``N/A`` or empty becomes null."""
    return tickets.withColumn("root_cause", null_if_missing("root_cause"))


def site_dimension(sectors: DataFrame, order_by: str = "src_row") -> DataFrame:
    """One row per site with the position of its first inventory row.

    The first row wins even when its latitude is null and a later row has one.
    ``order_by`` is unique per row, so ``min_by`` of latitude and of longitude
    come from the same row; both keep fixed-width buffers, so the aggregation
    is hash-based and combines partially before the shuffle, and a site with
    many rows costs no more than one with few.
    """
    order = F.col(order_by)
    return (sectors.where(F.col("site").isNotNull())
            .groupBy("site")
            .agg(F.min_by("latitude", order).alias("latitude"), F.min_by("longitude", order).alias("longitude"))
            .select("site", "latitude", "longitude", province_from_site("site").alias("province")))


def decode_tickets(tickets: DataFrame) -> DataFrame:
    """Radio tickets, classified, cleaned and decoded (no join yet)."""
    radio = filter_radio_equipment(tickets)
    return with_decoded_index(clean_root_cause(classify_issue_type(radio)))


def locate_tickets(decoded: DataFrame, sites: DataFrame, hot_sites: DataFrame | None = None) -> DataFrame:
    """Attach site latitude and longitude; drop tickets with no site or no latitude.

    A left join followed by dropping null latitudes equals an inner join with
    the located sites, which is what is written here.  ``hot_sites`` (from
    ``cellwatch.operators.skew``) spreads the busiest sites over several tasks.
    """
    located_sites = sites.where(F.col("latitude").isNotNull()).select("site", "latitude", "longitude")
    if hot_sites is None:
        return decoded.join(located_sites, "site", "inner")
    return salted_join(decoded, located_sites, ["site"], ROW_MARKS, "inner", hot_sites)


def attach_sector(located: DataFrame, sectors: DataFrame, hot_sectors: DataFrame | None = None) -> DataFrame:
    """Left join on the exact sector code; duplicated sectors multiply tickets."""
    attrs = sectors.where(F.col("sector").isNotNull()).select("sector", "azimuth", "ta", "coverage")
    if hot_sectors is None:
        return located.join(attrs, "sector", "left")
    return salted_join(located, attrs, ["sector"], ROW_MARKS, "left", hot_sectors)


def drop_unlocated(df: DataFrame) -> DataFrame:
    """Rows with a latitude; longitude is not checked."""
    return df.where(F.col("latitude").isNotNull())


def fill_missing_azimuth(df: DataFrame) -> DataFrame:
    """KPI tickets without an azimuth get the bearing -1; availability tickets keep null."""
    filled = (F.col("issue_type") == F.lit(KPI_TICKET)) & F.col("azimuth").isNull()
    return df.withColumn("azimuth", F.when(filled, F.lit(UNKNOWN_AZIMUTH)).otherwise(F.col("azimuth")))


def finish(attached: DataFrame, keep_fill_flag: bool = False) -> DataFrame:
    """Round the timing advance, fill the KPI-ticket azimuth, order columns."""
    is_kpi = F.col("issue_type") == F.lit(KPI_TICKET)
    filled = is_kpi & F.col("azimuth").isNull()
    out = (attached
           .withColumn("ta", round_half_even("ta", 3))
           .withColumn("_azimuth_filled", filled)
           .withColumn("azimuth", F.when(filled, F.lit(UNKNOWN_AZIMUTH)).otherwise(F.col("azimuth"))))
    cols = list(ENRICHED_COLUMNS) + (["_azimuth_filled"] if keep_fill_flag else [])
    return out.select(*cols)


def enrich_tickets(tickets: DataFrame, sectors: DataFrame, keep_fill_flag: bool = False,
                   skew_share: float | None = SKEW_SHARE, broadcast_rows: int | None = BROADCAST_ROWS) -> DataFrame:
    """The full enrichment as one lazy plan (see module docstring).

    Join strategy, chosen by a size check of the inventory:

    * at most ``broadcast_rows`` inventory rows: both dimensions (which have
      no more rows than the inventory) are broadcast, and the ticket side is
      never shuffled, however skewed;
    * more rows: shuffle joins, with the sites and sectors that hold at least
      ``skew_share`` of the tickets salted.  They are found together from one
      count of the decoded tickets per (site, sector).

    ``skew_share=None`` and ``broadcast_rows=None`` give plain joins that are
    left to adaptive execution.
    """
    decoded = decode_tickets(tickets)
    sites = site_dimension(sectors)
    if broadcast_rows is not None and sectors.count() <= broadcast_rows:
        located = locate_tickets(decoded, F.broadcast(sites))
        return finish(attach_sector(located, F.broadcast(sectors)), keep_fill_flag)
    hot_sites = hot_sectors = None
    if skew_share is not None and not tickets.isStreaming:
        counts = decoded.groupBy("site", "sector").agg(F.count("*").alias("_n"))
        hot_sites = hot_keys_from_counts(counts, ["site"], skew_share)
        hot_sectors = hot_keys_from_counts(counts, ["sector"], skew_share)
    located = locate_tickets(decoded, sites, hot_sites)
    return finish(attach_sector(located, sectors, hot_sectors), keep_fill_flag)


def split_by_issue_type(enriched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(availability tickets, KPI tickets) of one enrichment."""
    is_avail = F.col("issue_type") == F.lit(AVAILABILITY_TICKET)
    return enriched.where(is_avail), enriched.where(~is_avail)


def kpi_tickets(enriched: DataFrame) -> DataFrame:
    """KPI tickets of an enrichment."""
    return enriched.where(F.col("issue_type") == F.lit(KPI_TICKET))


def availability_tickets(enriched: DataFrame) -> DataFrame:
    """Availability tickets of an enrichment."""
    return enriched.where(F.col("issue_type") == F.lit(AVAILABILITY_TICKET))
