"""Data-quality reports on the ticket feed and the sector inventory.

Every report pre-aggregates the large ticket side to one row per key before it
meets the inventory, so joins only ever see aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.constants import TICKET_COLUMNS, UNKNOWN_CELL
from cellwatch.functions.identifiers import province_from_site, with_decoded_index
from cellwatch.functions.times import hours_between
from cellwatch.operators.enrich import decode_tickets, filter_radio_equipment, site_dimension

_SPACE_AT_EDGE = r"(?U)^\s|\s$"


def decode_equipment_index(tickets: DataFrame) -> DataFrame:
    """Every distinct equipment index (null included) with its decoded codes."""
    return with_decoded_index(tickets.select("equipment_index").distinct()) \
        .select("equipment_index", "cell", "site", "sector", "province")


def ticket_decode_failures(tickets: DataFrame) -> DataFrame:
    """Per radio equipment type: rows, rows without a cell (XX) and with an empty cell."""
    decoded = with_decoded_index(filter_radio_equipment(tickets).select("equipment_type", "equipment_index"))
    return decoded.groupBy("equipment_type").agg(
        F.count("*").alias("rows"),
        F.count(F.when(F.col("cell") == F.lit(UNKNOWN_CELL), F.lit(1))).alias("missing_cell"),
        F.count(F.when(F.col("cell") == F.lit(""), F.lit(1))).alias("empty_cell"))


def unlocated_ticket_sites(tickets: DataFrame, sectors: DataFrame) -> DataFrame:
    """Ticket sites missing from the site table or without a latitude there."""
    per_site = (decode_tickets(tickets).groupBy("site")
                .agg(F.count("*").alias("rows"), F.count_distinct("ticket_id").alias("tickets")))
    sites = site_dimension(sectors).select("site", F.lit(True).alias("_known"), "latitude")
    joined = per_site.join(sites, "site", "left")
    reason = F.when(F.col("_known").isNull(), F.lit("no_site")) \
        .when(F.col("latitude").isNull(), F.lit("null_latitude"))
    return joined.select("site", reason.alias("reason"), "rows", "tickets").where(F.col("reason").isNotNull())


def located_ticket_sectors(tickets: DataFrame, sectors: DataFrame) -> DataFrame:
    """(site, sector, rows, tickets) of radio tickets with a located site, before the sector step."""
    per_sector = (decode_tickets(tickets).groupBy("site", "sector")
                  .agg(F.count("*").alias("rows"), F.count_distinct("ticket_id").alias("tickets")))
    sites = site_dimension(sectors).where(F.col("latitude").isNotNull()).select("site")
    return per_sector.join(sites, "site", "left_semi")


def unmatched_ticket_sectors(tickets: DataFrame, sectors: DataFrame) -> DataFrame:
    """Sectors of located tickets that no inventory row has (exact text)."""
    known = sectors.where(F.col("sector").isNotNull()).select("sector")
    return located_ticket_sectors(tickets, sectors).join(known, "sector", "left_anti") \
        .select("sector", "site", "rows", "tickets")


def duplicate_sectors(tickets: DataFrame, sectors: DataFrame) -> DataFrame:
    """Sectors listed more than once and the extra ticket rows they cause."""
    dup = (sectors.where(F.col("sector").isNotNull()).groupBy("sector")
           .agg(F.count("*").alias("rows"), F.count_distinct("azimuth").alias("azimuths"),
                F.count_distinct("ta").alias("tas"))
           .where(F.col("rows") >= 2))
    per_sector = located_ticket_sectors(tickets, sectors).groupBy("sector").agg(F.sum("rows").alias("_t"))
    return (dup.join(per_sector, "sector", "left")
            .select("sector", "rows", "azimuths", "tas",
                    ((F.col("rows") - 1) * F.coalesce("_t", F.lit(0))).alias("extra_ticket_rows")))


def site_coordinate_conflicts(sectors: DataFrame) -> DataFrame:
    """Sites whose rows disagree on position, or whose first row lacks a known latitude."""
    per_site = sectors.where(F.col("site").isNotNull()).groupBy("site").agg(
        F.count("*").alias("rows"),
        F.min("latitude").alias("min_latitude"), F.max("latitude").alias("max_latitude"),
        F.min("longitude").alias("min_longitude"), F.max("longitude").alias("max_longitude"),
        F.min_by(F.col("latitude").isNull(), F.col("src_row")).alias("_first_null"),
        F.count("latitude").alias("_lat_rows"))
    first_row_null = F.col("_first_null") & (F.col("_lat_rows") > 0)
    out = per_site.select("site", "rows", "min_latitude", "max_latitude", "min_longitude", "max_longitude",
                          first_row_null.alias("first_row_null"))
    return out.where((F.col("min_latitude") != F.col("max_latitude"))
                     | (F.col("min_longitude") != F.col("max_longitude"))
                     | F.col("first_row_null"))


def sector_inventory_quality(sectors: DataFrame) -> DataFrame:
    """Per-province completeness counts of the sector inventory."""
    def nulls(c):
        return F.count(F.when(F.col(c).isNull(), F.lit(1)))
    return sectors.groupBy(province_from_site("site").alias("province")).agg(
        F.count("*").alias("rows"), F.count_distinct("site").alias("sites"),
        nulls("latitude").alias("null_latitude"), nulls("longitude").alias("null_longitude"),
        nulls("azimuth").alias("null_azimuth"), nulls("ta").alias("null_ta"),
        nulls("coverage").alias("null_coverage"),
        (F.count("sector") - F.count_distinct("sector")).alias("duplicate_rows"),
        F.count(F.when(F.col("sector").rlike(_SPACE_AT_EDGE), F.lit(1))).alias("padded_sectors"))


def sectors_without_tickets(tickets: DataFrame, sectors: DataFrame) -> DataFrame:
    """Inventory sectors that no located ticket refers to, with their first site."""
    inv = (sectors.where(F.col("sector").isNotNull()).groupBy("sector")
           .agg(F.min_by("site", "src_row").alias("site")))
    return inv.join(located_ticket_sectors(tickets, sectors), "sector", "left_anti").select("sector", "site")


def duplicate_ticket_rows(tickets: DataFrame) -> DataFrame:
    """Raw ticket rows that occur more than once, identical in every column.

    Row hashes are counted first; only rows whose hash repeats are compared in full.
    """
    hashed = tickets.select(*TICKET_COLUMNS, F.xxhash64(*TICKET_COLUMNS).alias("_hash"))
    repeated = hashed.groupBy("_hash").agg(F.count("*").alias("_n")).where(F.col("_n") > 1).select("_hash")
    return (hashed.join(repeated, "_hash", "left_semi").groupBy(*TICKET_COLUMNS)
            .agg(F.count("*").alias("copies")).where(F.col("copies") > 1))


def ticket_feed_lateness(tickets: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per report day: rows, rows exported more than ``late_hours`` late, largest delay."""
    rows = tickets.where(F.col("reported").isNotNull())
    delay = hours_between("reported", "extracted")
    return rows.groupBy(F.to_date("reported").alias("day")).agg(
        F.count("*").alias("rows"),
        F.count(F.when(delay > F.lit(float(late_hours)), F.lit(1))).alias("late_rows"),
        F.max(delay).alias("max_delay_hours"))
