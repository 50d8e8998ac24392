"""Tickets in their KPI context: as-of and windowed joins against hourly KPIs.

Spark has no as-of join, and a window over a whole cell's history would put a
busy cell into one task.  Instead the KPI rows of a cell and day become one
array, a ticket meets the two or three days its time window touches, and the
exact hours are picked inside the row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwatch.functions.identifiers import strip_space
from cellwatch.functions.values import nan_to_null
from cellwatch.operators.kpi import measure_names
from cellwatch.operators.skew import salted_join
from cellwatch.session import work_path


def _day():
    return F.expr("INTERVAL 24 HOURS")


def ticket_keys(enriched: DataFrame, kpi: DataFrame) -> DataFrame:
    """Distinct (ticket_id, reported, cell) of tickets on cells that have KPI rows."""
    cells = kpi.select("cell").where(F.col("cell").isNotNull()).distinct()
    return (enriched.where(F.col("ticket_id").isNotNull() & F.col("reported").isNotNull())
            .select("ticket_id", "reported", "cell").distinct()
            .join(cells, "cell", "left_semi"))


def _hours_per_day(kpi: DataFrame, measures: dict) -> DataFrame:
    """(cell, day, hours): one array of the day's KPI rows per cell, in time order."""
    return (kpi.where(F.col("ts").isNotNull())
            .groupBy("cell", F.to_date("ts").alias("day"))
            .agg(F.sort_array(F.collect_list(F.struct("ts", "src_row", *[c.alias(m) for m, c in measures.items()]))).alias("hours")))


def _with_hours(keys: DataFrame, days: DataFrame, offsets: list[int]) -> DataFrame:
    """One row per ticket and day that its window touches, with that day's KPI rows (null if there are none)."""
    touched = F.array(*[F.date_add(F.to_date("reported"), o) for o in offsets])
    return keys.select("*", F.explode(touched).alias("day")).join(days, ["cell", "day"], "left")


def ticket_kpi_context(enriched: DataFrame, kpi: DataFrame,
                       measures=("tch_availability", "tch_drop_rate", "tch_traffic_erl")) -> DataFrame:
    """KPI values of the latest hour in ``(reported - 24 h, reported]`` of the ticket's cell."""
    days = _hours_per_day(kpi, {m: F.col(m) for m in measures})
    inside = F.filter("hours", lambda h: (h["ts"] > F.col("reported") - _day()) & (h["ts"] <= F.col("reported")))
    best = (_with_hours(ticket_keys(enriched, kpi), days, [-1, 0])
            .select("ticket_id", "reported", "cell", F.try_element_at(inside, F.lit(-1)).alias("_k"))
            .groupBy("ticket_id", "reported", "cell").agg(F.max("_k").alias("_k")))
    return best.select("ticket_id", "reported", "cell", F.col("_k.src_row").alias("kpi_src_row"),
                       F.col("_k.ts").alias("kpi_ts"), *[F.col(f"_k.{m}").alias(m) for m in measures])


def ticket_kpi_before_after(enriched: DataFrame, kpi: DataFrame, measure: str = "tch_availability") -> DataFrame:
    """Mean of a measure in the 24 h before versus the 24 h after each report."""
    days = _hours_per_day(kpi, {"v": nan_to_null(F.col(f"`{measure}`"))})
    known = F.filter("hours", lambda h: h["v"].isNotNull())
    before = F.filter("known", lambda h: (h["ts"] >= F.col("reported") - _day()) & (h["ts"] < F.col("reported")))
    after = F.filter("known", lambda h: (h["ts"] >= F.col("reported")) & (h["ts"] < F.col("reported") + _day()))

    def total(hours: str):
        return F.sum(F.aggregate(hours, F.lit(0.0), lambda s, h: s + h["v"]))

    def samples(hours: str):
        return F.coalesce(F.sum(F.array_size(hours)), F.lit(0)).cast("long")

    sums = (_with_hours(ticket_keys(enriched, kpi), days, [-1, 0, 1])
            .select("ticket_id", "reported", "cell", known.alias("known"))
            .select("ticket_id", "reported", "cell", before.alias("before"), after.alias("after"))
            .groupBy("ticket_id", "reported", "cell").agg(
                samples("before").alias("before_samples"), total("before").alias("_b"),
                samples("after").alias("after_samples"), total("after").alias("_a")))
    means = sums.select("*", F.try_divide("_b", "before_samples").alias("before_mean"),
                        F.try_divide("_a", "after_samples").alias("after_mean"))
    return means.select("ticket_id", "reported", "cell", "before_samples", "before_mean", "after_samples",
                        "after_mean", (F.col("after_mean") - F.col("before_mean")).alias("change"))


def named_measure(degraded_kpi: Column) -> Column:
    """The measure that a degraded KPI names: all before its first bracket, in lower case, without white space at its ends."""
    return F.lower(strip_space(F.split(degraded_kpi, r"\(")[0]))


def ticket_kpi_evidence(kpi_tickets: DataFrame, *kpis: DataFrame) -> DataFrame:
    """How far the KPI that a ticket names was from its cell's usual level in the 24 hours up to the report.

    ``kpi_tickets`` are enriched KPI tickets; each of ``kpis`` is an hourly table with measures of its own.  Tickets whose KPI is no measure or
    whose cell has no rows in that measure's table are left out.  Of repeated cell-hours the last exported row counts.  ``z`` is null
    where all of the cell's values are equal.  Every KPI table is scanned once; hours, days and levels come from what that scan wrote.
    """
    spark = kpi_tickets.sparkSession
    keys = ["ticket_id", "reported", "cell", "degraded_kpi"]
    tickets = kpi_tickets.select(keys).dropna().distinct().withColumn("name", named_measure(F.col("degraded_kpi")))
    parts = []
    for kpi in kpis:
        names = measure_names(kpi)
        values = F.struct(*[nan_to_null(F.col(f"`{m}`").cast("double")).alias(m) for m in names])
        out = work_path(spark, "cell_hours")
        kpi.where("cell is not null").groupBy("cell", "ts").agg(F.max_by(values, "src_row").alias("v")).write.parquet(out)
        hours = spark.read.parquet(out)
        timed = [F.when(F.col("ts").isNotNull(), F.col(f"v.`{m}`")) for m in names]
        levels = hours.groupBy("cell").agg(*[f(v).alias(f"{f.__name__}{i}") for i, v in enumerate(timed) for f in (F.avg, F.stddev_pop, F.min, F.max)])
        levels = levels.select("cell", F.inline(F.array(*[F.struct(
            F.lit(m.lower()).alias("name"), F.lit(m).alias("measure"), F.col(f"avg{i}").alias("usual_mean"),
            F.when(F.col(f"min{i}") == F.col(f"max{i}"), 0.0).otherwise(F.col(f"stddev_pop{i}")).alias("usual_sd")) for i, m in enumerate(names)])))
        asked = salted_join(tickets, levels, ["cell", "name"], ["ticket_id", "reported"])
        days = (hours.where("ts is not null").groupBy("cell", F.to_date("ts").alias("day")).agg(F.collect_list(F.struct("ts", "v")).alias("hours")))
        recent = F.filter("hours", lambda h: (h["ts"] > F.col("reported") - _day()) & (h["ts"] <= F.col("reported")))
        value = F.transform(recent, lambda h: reduce(lambda rest, m: F.when(F.col("measure") == m, h["v"][m]).otherwise(rest), names, F.lit(None).cast("double")))
        own = _with_hours(asked, days, [-1, 0]).select(*keys, "measure", "usual_mean", "usual_sd", F.filter(value, lambda v: v.isNotNull()).alias("own"))
        total = F.sum(F.aggregate("own", F.lit(0.0), lambda s, v: s + v))
        parts.append(own.groupBy(*keys, "measure", "usual_mean", "usual_sd").agg(F.try_divide(total, F.sum(F.array_size("own"))).alias("ticket_mean")))
    return reduce(DataFrame.unionByName, parts).select(
        *keys, "measure", "ticket_mean", "usual_mean", "usual_sd", F.when(F.col("usual_sd") > 0, (F.col("ticket_mean") - F.col("usual_mean")) / F.col("usual_sd")).alias("z"))
