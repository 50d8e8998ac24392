"""Map data: point layers, map centre, antenna footprints and GeoJSON.

Footprint rings are plain Column expressions (see ``cellwatch.functions.geo``),
so computing them adds no shuffle; GeoJSON text is built with ``to_json`` over
structs, never by string formatting in Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.constants import (
    AVAILABILITY_TICKET, KPI_TICKET, LAYER_AVAILABILITY, LAYER_KPI, LAYER_SITES,
)
from cellwatch.functions.geo import add_sector_ring, ring_geojson, round_half_even
from cellwatch.operators.tickets import filter_province, filter_report_day


def map_layers(enriched: DataFrame, sites: DataFrame, day=None, province: str | None = None) -> DataFrame:
    """Sites, availability tickets and KPI tickets as one point table.

    Province filters all three layers; the day filters only the ticket layers.
    """
    site_layer = filter_province(sites, province).select(
        F.lit(LAYER_SITES).alias("layer"), "site", "latitude", "longitude",
        F.lit(None).cast("string").alias("ticket_id"))
    tickets = filter_report_day(filter_province(enriched, province), day)
    layer = F.when(F.col("issue_type") == F.lit(AVAILABILITY_TICKET), F.lit(LAYER_AVAILABILITY)) \
        .otherwise(F.lit(LAYER_KPI))
    ticket_layers = tickets.select(layer.alias("layer"), "site", "latitude", "longitude", "ticket_id")
    return site_layer.unionByName(ticket_layers)


def map_center(enriched: DataFrame, day=None, province: str | None = None) -> DataFrame:
    """Mean position of the filtered KPI tickets, each row weighing once (one row)."""
    rows = filter_report_day(filter_province(
        enriched.where(F.col("issue_type") == F.lit(KPI_TICKET)), province), day)
    return rows.agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"))


def ticket_footprints(enriched_with_flag: DataFrame, with_known: bool = False) -> DataFrame:
    """Wedge ring per KPI ticket from its site, azimuth (or -1) and rounded TA radius.

    Expects the enrichment with its ``_azimuth_filled`` flag so that a filled
    bearing is told apart from a stored one.  ``with_known`` keeps the
    ``ring_known`` flag that the vertex and GeoJSON steps filter on.
    """
    rows = enriched_with_flag.where(F.col("issue_type") == F.lit(KPI_TICKET))
    rows = rows.select("ticket_id", "sector", "azimuth", "ta", "longitude", "latitude", "_azimuth_filled")
    cols = ["ticket_id", "sector", "azimuth", "ta", "ring", (~F.col("_azimuth_filled")).alias("azimuth_known")]
    return add_sector_ring(rows, "longitude", "latitude", "azimuth", "ta").select(
        *cols, *(["ring_known"] if with_known else []))


def _known(footprints: DataFrame):
    return F.col("ring_known") if "ring_known" in footprints.columns else F.col("ring").isNotNull()


def footprint_vertices(footprints: DataFrame) -> DataFrame:
    """One row per ring vertex (0..6) of every non-null footprint.

    ``posexplode_outer`` over rows already known to have a ring gives the same
    rows as ``posexplode`` without letting Spark infer a filter on the ring.
    """
    exploded = footprints.where(_known(footprints)).select(
        "ticket_id", "sector", F.posexplode_outer("ring").alias("vertex", "point"))
    return exploded.select("ticket_id", "sector", F.col("vertex").cast("int").alias("vertex"),
                           F.col("point")[0].alias("longitude"), F.col("point")[1].alias("latitude"))


def footprint_geojson(footprints: DataFrame) -> DataFrame:
    """One FeatureCollection document per non-null footprint."""
    return footprints.where(_known(footprints)).select(
        "ticket_id", "sector", ring_geojson("ring").alias("geojson"))


def sector_coverage_polygons(sectors: DataFrame) -> DataFrame:
    """Wedge of every inventory row from its own position, azimuth and rounded TA."""
    rows = sectors.select("src_row", "site", "sector", "longitude", "latitude", "azimuth", "ta")
    return add_sector_ring(rows, "longitude", "latitude", "azimuth", round_half_even("ta", 3)).select(
        "src_row", "site", "sector", "ring")


def province_footprint_collection(footprints_with_province: DataFrame,
                                  features_per_piece: int = 20_000) -> DataFrame:
    """One FeatureCollection per province and report day with every footprint feature of it.

    Tickets without a report time share a collection with a null day.  A busy day
    is joined in two steps: first in hashed pieces of about
    ``features_per_piece`` features each, spread over many tasks, then the pieces
    are put together.  Rings travel to their piece as numbers, half as long as
    their text, which is written there.
    """
    rows = footprints_with_province.where(_known(footprints_with_province)).select("province", "day", "ticket_id", "sector", "ring")
    # One short row per province and day.
    sizes = F.broadcast(rows.groupBy("province", "day").agg(F.ceil(F.count("*") / features_per_piece).alias("pieces")).toDF("p", "d", "pieces"))
    dealt = (rows.join(sizes, F.col("province").eqNullSafe(F.col("p")) & F.col("day").eqNullSafe(F.col("d")))
             .select(*rows.columns, F.pmod(F.xxhash64("ticket_id", "sector", "ring"), "pieces").alias("piece"))
             .repartition("province", "day", "piece"))
    geometry = F.struct(F.lit("MultiPolygon").alias("type"), F.array(F.array("ring")).alias("coordinates"))
    feature = F.to_json(F.struct(
        F.lit("Feature").alias("type"),
        F.struct("ticket_id", "sector").alias("properties"),
        geometry.alias("geometry")))
    pieces = dealt.groupBy("province", "day", "piece").agg(
        F.count("*").alias("n"), F.concat_ws(",", F.collect_list(feature)).alias("body"))
    whole = pieces.groupBy("province", "day").agg(F.sum("n").alias("features"), F.concat_ws(",", F.collect_list("body")).alias("body"))
    doc = F.concat(F.lit('{"type":"FeatureCollection","features":['), F.col("body"), F.lit("]}"))
    return whole.select("province", "day", "features", doc.alias("geojson"))


def ticket_density_grid(enriched: DataFrame, cell_deg: float = 0.1) -> DataFrame:
    """Daily KPI-ticket counts and distinct sites on a lat/lon grid of ``cell_deg`` degrees."""
    rows = enriched.where((F.col("issue_type") == F.lit(KPI_TICKET)) & F.col("reported").isNotNull()
                          & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    scale = F.lit(1.0 / cell_deg)
    return (rows.groupBy(F.to_date("reported").alias("day"),
                         F.floor(F.col("latitude") * scale).cast("long").alias("lat_index"),
                         F.floor(F.col("longitude") * scale).cast("long").alias("lon_index"))
            .agg(F.count("ticket_id").alias("tickets"), F.count_distinct("site").alias("sites")))


def province_centroids(sites: DataFrame) -> DataFrame:
    """Sites, located sites and mean located position per province."""
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return sites.groupBy("province").agg(
        F.count("*").alias("sites"),
        F.count(F.when(located, F.lit(1))).alias("located_sites"),
        F.avg(F.when(located, F.col("latitude"))).alias("mean_latitude"),
        F.avg(F.when(located, F.col("longitude"))).alias("mean_longitude"))
