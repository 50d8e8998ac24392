"""Cell outages seen in the hourly KPIs, held against tickets and outage clusters.

Hours of 2G cells and of 3G and 4G cells are read as one table.  No step needs a cell's whole history in one
task: hours are joined within a day first, and only what reaches over midnight is followed from day to day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwatch.constants import AVAILABILITY_TICKET
from cellwatch.functions.identifiers import site_from_cell
from cellwatch.functions.times import MICROS_PER_HOUR, epoch_micros
from cellwatch.functions.values import nan_to_null
from cellwatch.operators.enrich import decode_tickets

#: Least length of a ticket's cell code that can stand for all cells whose code begins with it.
SITE_LENGTH = 6
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def cell_hours(kpi_2g: DataFrame, kpi_3g4g: DataFrame) -> DataFrame:
    """(cell, ts, source, src_row, availability, erl, gb) of both KPI tables; NaN is null, rows without a time are left out."""
    nothing = F.lit(None).cast("double")

    def rows(kpi: DataFrame, source: str, availability: str, erl: Column, gb: Column) -> DataFrame:
        return kpi.where("ts is not null").select("cell", "ts", F.lit(source).alias("source"), "src_row", nan_to_null(availability).alias("availability"),
                                                  erl.alias("erl"), gb.alias("gb"))

    return rows(kpi_2g, "2G", "tch_availability", nan_to_null("tch_traffic_erl"), nothing).unionByName(
        rows(kpi_3g4g, "3G4G", "cell_availability", nothing, nan_to_null("data_volume_gb")))


def outage_periods(hours: DataFrame, threshold: float = 50.0) -> DataFrame:
    """Runs of consecutive hours (cell, ts, availability) below ``threshold`` percent, per cell.

    An hour that comes up more than once is down if one of its rows says so.
    """
    down = (hours.where(F.col("availability") < threshold).groupBy("cell", "ts").agg(F.min("availability").alias("low"))
            .withColumn("us", epoch_micros("ts"))
            .select("cell", "ts", "low", F.floor(F.col("us") / MICROS_PER_DAY).alias("day"), F.floor(F.pmod("us", F.lit(MICROS_PER_DAY)) / MICROS_PER_HOUR).alias("hour"),
                    F.pmod("us", F.lit(MICROS_PER_HOUR)).alias("past")))
    # Within a day the hour less its rank is the same all through a run.
    rank = F.row_number().over(Window.partitionBy("cell", "day", "past").orderBy("hour"))
    runs = (down.withColumn("run", F.col("hour") - rank).groupBy("cell", "past", "day", "run")
            .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count("*").alias("hours"), F.min("low").alias("min_availability"),
                 F.min("hour").alias("first"), F.max("hour").alias("last")))
    inside = (F.col("first") > 0) & (F.col("last") < 23)
    # At most two runs a day touch midnight.
    order = Window.partitionBy("cell", "past").orderBy("start_ts")
    follows = (F.col("first") == 0) & (F.lag("last").over(order) == 23) & (F.lag("day").over(order) == F.col("day") - 1)
    chained = (runs.where(~inside).withColumn("new", F.when(follows, 0).otherwise(1)).withColumn("chain", F.sum("new").over(order))
               .groupBy("cell", "past", "chain").agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.sum("hours").alias("hours"),
                                                     F.min("min_availability").alias("min_availability")))
    columns = ["cell", "start_ts", "end_ts", "hours", "min_availability"]
    return runs.where(inside).select(columns).unionByName(chained.select(columns))


def availability_intervals(tickets: DataFrame) -> DataFrame:
    """(cell, reported, cleared) of every availability ticket: earliest report, latest clearance, null while none is known.

    Rows with equal ticket_id and cell are one ticket; cancelled rows and tickets without a report time are left out.
    """
    rows = decode_tickets(tickets).where((F.col("issue_type") == AVAILABILITY_TICKET) & F.col("ticket_id").isNotNull()
                                         & (F.col("status").isNull() | (F.col("status") != "Cancelled")))
    return (rows.groupBy("ticket_id", "cell").agg(F.min("reported").alias("reported"), F.max("cleared").alias("cleared"))
            .where("reported is not null").select("cell", "reported", "cleared"))


def unticketed_outages(periods: DataFrame, intervals: DataFrame) -> DataFrame:
    """The ``periods`` during which no ticket was open for the cell or for a site or sector that its code begins with.

    A period is covered if, of the tickets reported before it ended, the last to be cleared was cleared after it began.
    So it is enough to carry a running maximum of clearances along each code: exact within the day, and one value for all days before.
    """
    forever = F.lit("9999-12-31").cast("timestamp_ntz")
    codes = F.transform(F.sequence(F.lit(SITE_LENGTH), F.length("cell")), lambda n: F.substring(F.col("cell"), F.lit(1), n))
    end = F.col("end_ts") + F.expr("INTERVAL 1 HOUR")
    asked = periods.where(F.length("cell") >= SITE_LENGTH).select(F.explode(codes).alias("code"), end.alias("at"), F.lit(None).cast("timestamp_ntz").alias("until"), "cell", "start_ts")
    known = intervals.select(F.col("cell").alias("code"), F.col("reported").alias("at"), F.coalesce("cleared", forever).alias("until"),
                             F.lit(None).cast("string").alias("cell"), F.lit(None).cast("timestamp_ntz").alias("start_ts"))
    rows = asked.unionByName(known).withColumn("day", F.to_date("at")).withColumn("us", epoch_micros("at"))
    same_day = F.max("until").over(Window.partitionBy("code", "day").orderBy("us").rangeBetween(Window.unboundedPreceding, -1))
    days = rows.groupBy("code", "day").agg(F.max("until").alias("until"))
    earlier = F.max("until").over(Window.partitionBy("code").orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    covered = (rows.withColumn("same_day", same_day).where("cell is not null")
               .join(days.select("code", "day", earlier.alias("earlier")), ["code", "day"])
               .where(F.greatest("same_day", "earlier") > F.col("start_ts")).select("cell", "start_ts").distinct())
    return periods.join(covered, ["cell", "start_ts"], "left_anti")


def outage_traffic_losses(clusters: DataFrame, hours: DataFrame, threshold: float = 50.0) -> DataFrame:
    """Traffic lost per day and outage cluster: what its cells usually carry at that time of day less what they carried.

    ``clusters`` has (day, site, cluster_id, cluster_sites), ``hours`` comes from ``cell_hours``.  Of repeated cell-hours the last exported row
    counts.  A cell's usual traffic at an hour of the day is its mean over all hours that were no outage.
    """
    values = ["availability", "erl", "gb"]
    rows = (hours.groupBy("source", "cell", "ts").agg(F.max(F.struct("src_row", *values)).alias("r"))
            .select("cell", "ts", F.hour("ts").alias("hour"), *[F.col(f"r.{v}").alias(v) for v in values])
            .withColumn("down", F.coalesce(F.col("availability") < threshold, F.lit(False))))
    usual = rows.groupBy("cell", "hour").agg(*[F.avg(F.when(~F.col("down"), F.col(v))).alias(f"usual_{v}") for v in ("erl", "gb")])
    hit = rows.where("down").withColumn("day", F.to_date("ts")).withColumn("site", site_from_cell("cell")).join(clusters.select("day", "site", "cluster_id"), ["day", "site"])
    less = {v: F.col(f"usual_{v}") - F.col(v) for v in ("erl", "gb")}  # null if either is unknown
    lost = [F.sum(F.when(loss > 0, loss)).alias(f"lost_{v}") for v, loss in less.items()]
    losses = hit.join(usual, ["cell", "hour"]).groupBy("day", "cluster_id").agg(F.count_distinct("cell").alias("cells"), F.count("*").alias("outage_hours"), *lost)
    all_clusters = clusters.groupBy("day", "cluster_id").agg(F.max("cluster_sites").alias("cluster_sites"))
    zero = {"cells": 0, "outage_hours": 0, "lost_erl": 0.0, "lost_gb": 0.0}
    return all_clusters.join(losses, ["day", "cluster_id"], "left").select("day", "cluster_id", "cluster_sites", *[F.coalesce(c, F.lit(z)).alias(c) for c, z in zero.items()])
