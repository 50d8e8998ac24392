"""Ticket state history: latest state per ticket, resolution times, backlog, merges.

The feed exports a ticket again every time its state changes.  The latest state
is the row with the greatest ``extracted`` time; the maximum of a struct that starts
with it picks that row with partial aggregation, so a ticket with many states (or
one repeated many times) never concentrates in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwatch.constants import TICKET_COLUMNS
from cellwatch.functions.identifiers import cell_from_index, province_from_site, site_from_cell
from cellwatch.functions.times import hours_between
from cellwatch.functions.values import null_if_missing
from cellwatch.operators.enrich import filter_radio_equipment, issue_type
from cellwatch.operators.stats import exact_median


def latest_version(tickets: DataFrame, order_by: str = "extracted") -> DataFrame:
    """One row per non-null ticket_id: its row with the greatest ``order_by``.

    Rows tied on ``order_by`` are ordered by their remaining columns (null
    lowest), so the choice is the same on every run and after every retry.
    Reports should drop columns they don't need first, above all long texts.
    """
    others = [c for c in tickets.columns if c != "ticket_id"]
    return (tickets.where(F.col("ticket_id").isNotNull())
            .groupBy("ticket_id")
            .agg(F.max(F.struct(order_by, *[c for c in others if c != order_by])).alias("_r"))
            .select("ticket_id", *[F.col(f"_r.{c}").alias(c) for c in others]))


def _radio_province(df: DataFrame) -> DataFrame:
    site = site_from_cell(cell_from_index("equipment_index"))
    return filter_radio_equipment(df).withColumn("province", province_from_site(site))


def ticket_resolution_time(latest: DataFrame) -> DataFrame:
    """Hours from report to clearance per province and issue type."""
    rows = (_radio_province(latest).where(F.col("reported").isNotNull() & F.col("cleared").isNotNull())
            .select("province", issue_type().alias("issue_type"), hours_between("reported", "cleared").alias("h")))
    summary = rows.groupBy("province", "issue_type").agg(
        F.count("*").alias("tickets"), F.avg("h").alias("mean_hours"), F.max("h").alias("max_hours"))
    median = exact_median(rows, ["province", "issue_type"], "h", "median_hours")
    return (summary.join(median, ["province", "issue_type"])
            .select("province", "issue_type", "tickets", "mean_hours", "median_hours", "max_hours"))


def ticket_backlog_daily(latest: DataFrame) -> DataFrame:
    """Open tickets per province at the end of each day of the report span.

    A ticket is open at the end of day D when it was reported before D + 1 and
    not cleared before D + 1.  Each ticket adds +1 on its report day and -1 on
    its clearance day; a running sum over a per-province calendar turns these
    daily deltas into the backlog, so the work is one aggregation plus a
    window over days, whatever the number of tickets.
    """
    rows = (_radio_province(latest)
            .where(F.col("reported").isNotNull()
                   & (F.col("status").isNull() | (F.col("status") != F.lit("Cancelled"))))
            .groupBy("province", F.to_date("reported").alias("r"), F.to_date("cleared").alias("c"))
            .agg(F.count("*").alias("n")))
    # ``rows`` is small (one row per province, report day and clear day); every
    # part below reads it, never the tickets again.
    opens = rows.where(F.col("c").isNull() | (F.col("c") > F.col("r")))
    deltas = (opens.select("province", F.col("r").alias("day"), F.col("n").alias("d"))
              .unionByName(opens.where(F.col("c").isNotNull())
                           .select("province", F.col("c").alias("day"), (-F.col("n")).alias("d")))
              .groupBy("province", "day").agg(F.sum("d").alias("d")))
    # The span is two scalar subqueries, so every province row carries the
    # whole calendar without joining provinces to days.
    first_day = rows.select(F.min("r")).scalar()
    last_day = rows.select(F.max("r")).scalar()
    calendar = rows.select("province").distinct().select(
        "province", F.explode(F.sequence(first_day, last_day)).alias("day"))
    w = Window.partitionBy("province").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = (calendar.join(deltas, ["province", "day"], "left")
               .select("province", "day", F.sum(F.coalesce("d", F.lit(0))).over(w).alias("open_tickets")))
    return running.select("day", "province", F.col("open_tickets").cast("long").alias("open_tickets"))


def root_cause_by_kpi(latest: DataFrame) -> DataFrame:
    """How often each root cause occurs per degraded KPI, with its share."""
    rows = latest.select("degraded_kpi", null_if_missing("root_cause").alias("root_cause"))
    counts = rows.groupBy("degraded_kpi", "root_cause").agg(F.count("*").alias("tickets"))
    total = F.sum("tickets").over(Window.partitionBy("degraded_kpi"))
    return counts.select("degraded_kpi", "root_cause", "tickets", (F.col("tickets") / total).alias("share"))


def upsert_merge(target: DataFrame, source: DataFrame) -> DataFrame:
    """Merge parsed export records into the ticket table, keyed by ticket_id.

    An id present in the source takes the source row with the greatest
    (file_name, line_no), with ``extracted`` null and origin ``export``; other
    ids keep their latest table row (origin ``table``).  Table rows without an
    id stay as they are; source rows without an id are dropped.  Applying the
    same source to the result again changes nothing.
    """
    cols = list(TICKET_COLUMNS)
    src_cols = [c for c in cols if c not in ("ticket_id", "extracted")]
    src = (source.where(F.col("ticket_id").isNotNull()).groupBy("ticket_id")
           .agg(F.max_by(F.struct(*src_cols), F.struct("file_name", "line_no")).alias("_r"))
           .select("ticket_id", *[F.col(f"_r.{c}").alias(c) for c in src_cols])
           .withColumn("extracted", F.lit(None).cast("timestamp_ntz"))
           .withColumn("origin", F.lit("export")).select(*cols, "origin"))
    keep = latest_version(target.select(*cols)).join(src.select("ticket_id"), "ticket_id", "left_anti") \
        .withColumn("origin", F.lit("table")).select(*cols, "origin")
    no_id = target.where(F.col("ticket_id").isNull()).select(*cols).withColumn("origin", F.lit("table"))
    return src.unionByName(keep).unionByName(no_id)
