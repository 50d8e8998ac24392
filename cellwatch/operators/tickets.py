"""Ticket reports over the enriched table: filters, trends, counts, rankings.

Counting rules follow the ticket table as it is: repeated rows and sector
fan-out rows each count, ``count(ticket_id)`` skips null ticket numbers, and
grouping never invents a key that does not occur unless a report asks for a
zero-filled calendar.  Calendars are filled in between the counted days, so their
size is the number of days, never the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwatch.constants import AVAILABILITY_TICKET, KPI_TICKET, UNKNOWN_CELL
from cellwatch.functions.identifiers import province_from_site, site_from_cell
from cellwatch.functions.times import MICROS_PER_HOUR, epoch_micros, hours_between, on_day
from cellwatch.session import work_path


# ---------------------------------------------------------------- filters

def filter_province(df: DataFrame, province: str | None = None) -> DataFrame:
    """Exact province filter; ``None`` adds no filter."""
    return df if province is None else df.where(F.col("province") == F.lit(province))


def filter_degraded_kpi(df: DataFrame, kpi: str | None = None) -> DataFrame:
    """Exact degraded-KPI filter; ``None`` adds no filter."""
    return df if kpi is None else df.where(F.col("degraded_kpi") == F.lit(kpi))


def filter_report_day(df: DataFrame, day=None, ts: str = "reported") -> DataFrame:
    """``day <= reported < day + 1``; rows with null time drop out when a day is given."""
    return df if day is None else df.where(on_day(ts, day))


# ---------------------------------------------------------------- calendars

def _every_day(counts: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """``counts`` (one row per key and day) with rows of 0 for the days in between.

    Each row also fills the gap to its key's next day, so the counts are read
    once; the window holds one row per day.
    """
    after = F.lead("day").over(Window.partitionBy(*keys).orderBy("day"))
    spans = counts.select(*keys, "day", *values, F.coalesce(F.date_sub(after, 1), "day").alias("until"))
    days = spans.select(*keys, F.col("day").alias("counted"), *values, F.explode(F.sequence("day", "until")).alias("day"))
    return days.select(*keys, "day", *[F.when(F.col("day") == F.col("counted"), F.col(v)).otherwise(0).alias(v) for v in values])


def count_by_timestamp(rows: DataFrame) -> DataFrame:
    """Tickets (non-null ids) per exact report time; null times are left out."""
    return (rows.where(F.col("reported").isNotNull()).groupBy("reported")
            .agg(F.count("ticket_id").alias("tickets")))


def daily_counts_zero_filled(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per key, one row per day from its first to its last report day, 0 for empty days.

    Counting happens once per (key, day) with partial aggregation; the gaps are
    filled from those counts.
    """
    keys = keys or []
    dated = rows.where(F.col("reported").isNotNull()).withColumn("day", F.to_date("reported"))
    return _every_day(dated.groupBy(*keys, "day").agg(F.count("ticket_id").alias("tickets")), keys, ["tickets"])


def ticket_trend(enriched: DataFrame, province: str | None = None, kpi: str | None = None) -> DataFrame:
    """Daily KPI-ticket counts, optionally for one province and one KPI: (day, tickets)."""
    rows = filter_degraded_kpi(filter_province(kpi_only(enriched), province), kpi)
    return daily_counts_zero_filled(rows)


def ticket_trend_by_province(enriched: DataFrame) -> DataFrame:
    """Daily KPI-ticket counts for every province, each over its own span of days."""
    rows = kpi_only(enriched).where(F.col("province").isNotNull())
    return daily_counts_zero_filled(rows, ["province"]).select("province", "day", "tickets")


def daily_tickets_by_issue_type(enriched: DataFrame) -> DataFrame:
    """Availability and KPI ticket counts per day over the whole report span."""
    dated = enriched.where(F.col("reported").isNotNull()).withColumn("day", F.to_date("reported"))
    types = [AVAILABILITY_TICKET, KPI_TICKET]
    counts = dated.groupBy("day").agg(*[
        F.count(F.when(F.col("issue_type") == F.lit(t), F.col("ticket_id"))).alias(t) for t in types])
    return (_every_day(counts, [], types)
            .select("day", F.explode(F.array(*[F.struct(F.lit(t).alias("issue_type"), F.col(t).alias("tickets")) for t in types]))
                    .alias("c")).select("day", "c.issue_type", "c.tickets"))


def hourly_ticket_profile(enriched: DataFrame) -> DataFrame:
    """KPI tickets by weekday (1 = Monday) and hour of day, all 168 cells present."""
    rows = kpi_only(enriched).where(F.col("reported").isNotNull())
    counts = (rows.groupBy((F.weekday("reported") + 1).alias("weekday"), F.hour("reported").alias("hour"))
              .agg(F.count("ticket_id").alias("tickets")))
    spark = enriched.sparkSession
    grid = spark.range(7 * 24).select(
        (F.col("id") / 24 + 1).cast("int").alias("weekday"), (F.col("id") % 24).cast("int").alias("hour"))
    return (grid.join(counts, ["weekday", "hour"], "left")
            .select("weekday", "hour", F.coalesce("tickets", F.lit(0)).alias("tickets")))


# ---------------------------------------------------------------- counts

def kpi_only(enriched: DataFrame) -> DataFrame:
    """KPI tickets of an enrichment."""
    return enriched.where(F.col("issue_type") == F.lit(KPI_TICKET))


def tickets_per_province(enriched: DataFrame, day=None, kpi: str | None = None) -> DataFrame:
    """KPI tickets per observed (province, degraded KPI) pair."""
    rows = filter_degraded_kpi(filter_report_day(kpi_only(enriched), day), kpi)
    rows = rows.where(F.col("province").isNotNull() & F.col("degraded_kpi").isNotNull())
    return rows.groupBy("province", "degraded_kpi").agg(F.count("ticket_id").alias("tickets"))


def ticket_count(enriched: DataFrame, day=None, province: str | None = None,
                 kpi: str | None = None) -> DataFrame:
    """One row: the number of KPI tickets left after the optional filters."""
    rows = filter_degraded_kpi(filter_province(filter_report_day(kpi_only(enriched), day), province), kpi)
    return rows.agg(F.count("ticket_id").alias("tickets"))


def report_date_bounds(enriched: DataFrame) -> DataFrame:
    """Earliest and latest report time of KPI tickets (one row)."""
    return kpi_only(enriched).agg(F.min("reported").alias("first_reported"),
                                  F.max("reported").alias("last_reported"))


def numbered_distinct(df: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """Distinct non-null values numbered from 1 in ascending binary order.

    The values are range-partitioned, so partition i holds only values below
    those of partition i + 1.  Each value's position is its rank inside its
    partition plus the sizes of all earlier partitions.  Only the partition
    sizes (one row per partition) are ordered globally, so no task ever holds
    all values.  The partitioned values are written once, since the borders of
    a range partitioning may differ from one run of it to the next.
    """
    name = name or column
    values = df.where(F.col(column).isNotNull()).select(F.col(column).alias(name)).distinct()
    path = work_path(df.sparkSession, "ranged_values")
    values.repartitionByRange(name).withColumn("_part", F.spark_partition_id()).write.parquet(path)
    ranged = df.sparkSession.read.parquet(path)
    sizes = ranged.groupBy("_part").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy("_part").orderBy(name))
    return (ranged.withColumn("_local", local).join(F.broadcast(offsets), "_part")
            .select((F.col("_offset") + F.col("_local")).cast("int").alias("position"), name))


def distinct_provinces(enriched: DataFrame) -> DataFrame:
    """Provinces with KPI tickets, numbered in code order."""
    return numbered_distinct(kpi_only(enriched), "province")


def distinct_degraded_kpis(enriched: DataFrame) -> DataFrame:
    """Degraded KPI names of KPI tickets, numbered in binary order."""
    return numbered_distinct(kpi_only(enriched), "degraded_kpi")


def ticket_details(enriched: DataFrame) -> DataFrame:
    """Per KPI ticket row: cell, KPI, root cause, alarms, timing advance, coverage, azimuth."""
    return kpi_only(enriched).select("ticket_id", "cell", "degraded_kpi", "root_cause", "alarm_count",
                                     "ta", "coverage", "azimuth")


# ---------------------------------------------------------------- rankings

def top_sites_by_tickets(enriched: DataFrame, k: int = 20) -> DataFrame:
    """The k sites with the most distinct tickets; ties by site ascending.

    The per-site counts come from one aggregation; ``orderBy(...).limit(k)``
    becomes a distributed top-k that keeps k rows per partition, and only
    those k rows get their rank number.
    """
    is_kpi = F.col("issue_type") == F.lit(KPI_TICKET)
    per_site = (enriched.groupBy("site")
                .agg(F.count_distinct("ticket_id").alias("tickets"),
                     F.count_distinct(F.when(is_kpi, F.col("ticket_id"))).alias("kpi_tickets")))
    top = per_site.orderBy(F.col("tickets").desc(), F.col("site").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("tickets").desc(), F.col("site").asc()))
    return top.select(rank.alias("rank"), "site", province_from_site("site").alias("province"),
                      "tickets", "kpi_tickets")


def top_cells_per_province(enriched: DataFrame, k: int = 5) -> DataFrame:
    """Per province, the k cells with the most distinct KPI tickets (ties by cell)."""
    per_cell = (kpi_only(enriched).groupBy("province", "cell")
                .agg(F.count_distinct("ticket_id").alias("tickets"))
                .where(F.col("tickets") > 0))
    w = Window.partitionBy("province").orderBy(F.col("tickets").desc(), F.col("cell").asc())
    return (per_cell.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("province", "rank", "cell", "tickets"))


def repeat_ticket_cells(enriched: DataFrame, min_days: int = 3) -> DataFrame:
    """Cells with KPI tickets on at least ``min_days`` distinct report days."""
    rows = kpi_only(enriched).where(F.col("reported").isNotNull() & F.col("ticket_id").isNotNull())
    day = F.to_date("reported")
    per_cell = rows.groupBy("cell").agg(
        F.count_distinct(day).alias("days"), F.count_distinct("ticket_id").alias("tickets"),
        F.min(day).alias("first_day"), F.max(day).alias("last_day"))
    site = site_from_cell("cell")
    return (per_cell.where(F.col("days") >= F.lit(min_days))
            .select("cell", site.alias("site"), province_from_site(site).alias("province"),
                    "days", "tickets", "first_day", "last_day"))


def flapping_cells(decoded: DataFrame, max_hours: float = 4.0, gap_hours: float = 6.0, min_tickets: int = 3) -> DataFrame:
    """Cells with episodes of at least ``min_tickets`` tickets that each clear within ``max_hours``.

    An episode ends when no such ticket follows within ``gap_hours``.  Tickets
    are first counted per cell and stretch of ``gap_hours``, within which no
    episode can end, so a busy cell's window holds one row per stretch.
    """
    known = F.col("ticket_id").isNotNull() & ~F.col("cell").isin("", UNKNOWN_CELL)
    tickets = (decoded.where(known).groupBy("cell", "ticket_id")
               .agg(F.min("reported").alias("reported"), F.max("cleared").alias("cleared"))
               .where(F.col("reported").isNotNull()))
    short = F.coalesce(hours_between("reported", "cleared").between(0, max_hours), F.lit(False))
    stretch = F.floor(epoch_micros("reported") / F.lit(gap_hours * MICROS_PER_HOUR))
    counts = tickets.groupBy("cell", F.when(short, stretch).alias("stretch")).agg(
        F.count("*").alias("n"), F.min("reported").alias("first"), F.max("reported").alias("last"))
    in_order = Window.partitionBy("cell").orderBy("stretch")
    gap = hours_between(F.lag("last").over(in_order), F.col("first"))
    episodes = (counts.where(F.col("stretch").isNotNull())
                .withColumn("new", F.when(gap <= gap_hours, 0).otherwise(1))
                .withColumn("episode", F.sum("new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
                .groupBy("cell", "episode").agg(F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"))
                .where(F.col("n") >= min_tickets)
                .groupBy("cell").agg(F.count("*").alias("episodes"), F.sum("n").alias("flap_tickets"),
                                     F.min("first").alias("first_flap"), F.max("last").alias("last_flap")))
    totals = counts.groupBy("cell").agg(F.sum("n").alias("all"))
    return episodes.join(totals, "cell").select(
        "cell", "episodes", "flap_tickets", (F.col("all") - F.col("flap_tickets")).alias("other_tickets"), "first_flap", "last_flap")
