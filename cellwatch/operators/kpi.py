"""Hourly cell KPI operators.

The KPI export is wide: identifier columns plus one column per measure.  Any
column outside the identifiers is a measure, so the catalog comes from the
schema and every measure-wise report works for whatever measures a file has.
Aggregations run on the wide rows (one pass, partial aggregation on every
partition) and only their small results are reshaped to one row per measure.
NaN is treated as missing wherever values are counted, averaged or ranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwatch.constants import KPI_ID_COLUMNS, ROWS_PER_DAY, TREND_DAY_CHOICES
from cellwatch.functions.times import MICROS_PER_HOUR, epoch_micros, hours_between
from cellwatch.functions.values import nan_to_null
from cellwatch.operators.skew import salted_join
from cellwatch.operators.tickets import numbered_distinct


def measure_names(kpi: DataFrame, id_columns=KPI_ID_COLUMNS) -> list[str]:
    """Measure columns, sorted by name."""
    return sorted(c for c in kpi.columns if c not in id_columns)


def kpi_catalog(kpi: DataFrame) -> DataFrame:
    """(position, measure) for every measure column; reads the schema only."""
    rows = [(i + 1, m) for i, m in enumerate(measure_names(kpi))]
    return kpi.sparkSession.createDataFrame(rows, "position int, measure string")


def _measure(kpi: DataFrame, measure: str):
    names = measure_names(kpi)
    if measure not in names:
        raise ValueError(f"unknown measure {measure!r}; choose one of {names}")
    # Backticks keep names with dots or brackets usable as plain column names.
    return F.col(f"`{measure}`")


def distinct_kpi_cells(kpi: DataFrame) -> DataFrame:
    """Cells of the KPI table numbered in code order."""
    return numbered_distinct(kpi, "cell")


def last_rows(kpi: DataFrame, measure: str, days: int = 1, cell=None) -> DataFrame:
    """Last ``24 * days`` rows of each cell (or one cell), numbered oldest first.

    The window counts rows, not hours.  Newest first means time descending
    with null times first, then ``src_row`` descending; ``position`` numbers the
    kept rows the other way round.  A row-number filter lets Spark keep only
    the top rows of every cell before the shuffle.
    """
    if days not in TREND_DAY_CHOICES:
        raise ValueError(f"days must be one of {TREND_DAY_CHOICES}")
    n = ROWS_PER_DAY * days
    value = _measure(kpi, measure)
    rows = kpi.where(F.col("cell").isNotNull())
    if cell is not None:
        rows = rows.where(F.col("cell") == (cell if isinstance(cell, Column) else F.lit(cell)))
    newest_first = Window.partitionBy("cell").orderBy(F.col("ts").desc_nulls_first(), F.col("src_row").desc())
    kept = (rows.select("cell", "ts", "src_row", value.alias("value"))
            .withColumn("_rn", F.row_number().over(newest_first))
            .where(F.col("_rn") <= F.lit(n)))
    kept_count = F.count("*").over(Window.partitionBy("cell"))
    return kept.select("cell", (kept_count - F.col("_rn") + 1).cast("int").alias("position"),
                       "ts", "src_row", "value")


def select_cell_kpi(kpi: DataFrame, cell: str, measure: str) -> DataFrame:
    """One cell's (ts, src_row, value) series of a measure chosen at run time."""
    return kpi.where(F.col("cell") == F.lit(cell)).select("ts", "src_row", _measure(kpi, measure).alias("value"))


def sort_kpi_by_time(df: DataFrame) -> DataFrame:
    """Ascending by time with null times last, ties in export order."""
    return df.orderBy(F.col("ts").asc_nulls_last(), F.col("src_row").asc())


def kpi_history(kpi: DataFrame, cell: str | None = None, measure: str | None = None, days: int = 1) -> DataFrame:
    """KPI chart data: a cell's last ``24 * days`` rows of a measure, oldest first.

    Until both a cell and a measure are chosen the chart shows the whole table,
    unfiltered and unlimited, which is what this returns in that case.
    """
    if cell is None or measure is None:
        return kpi
    return kpi_trend(kpi, cell, measure, days).orderBy("position")


def kpi_trend(kpi: DataFrame, cell, measure: str, days: int = 1) -> DataFrame:
    """One cell's last ``24 * days`` rows of a measure: (position, ts, src_row, value)."""
    return last_rows(kpi, measure, days, cell).select("position", "ts", "src_row", "value")


def kpi_long_form(kpi: DataFrame) -> DataFrame:
    """One row per input row and measure; NaN becomes null."""
    measures = measure_names(kpi)
    long = kpi.unpivot(["src_row", "ts", "cell"], [F.col(f"`{m}`").cast("double").alias(m) for m in measures],
                       "measure", "value")
    return long.select("src_row", "ts", "cell", "measure", nan_to_null("value").alias("value"))


def kpi_daily_rollup(kpi: DataFrame) -> DataFrame:
    """Per cell, day and measure: samples, mean, min and max of non-missing values."""
    measures = measure_names(kpi)
    rows = kpi.where(F.col("ts").isNotNull())
    aggs = []
    for i, m in enumerate(measures):
        v = nan_to_null(F.col(f"`{m}`"))
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"a{i}"), F.min(v).alias(f"lo{i}"),
                 F.max(v).alias(f"hi{i}")]
    wide = rows.groupBy("cell", F.to_date("ts").alias("day")).agg(*aggs)
    stacked = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"n{i}").alias("samples"),
                                 F.col(f"a{i}").alias("mean_value"), F.col(f"lo{i}").alias("min_value"),
                                 F.col(f"hi{i}").alias("max_value")) for i, m in enumerate(measures)])
    return wide.select("cell", "day", F.inline(stacked))


def kpi_rolling_24h(kpi: DataFrame, measure: str) -> DataFrame:
    """Trailing mean over ``(ts - 24 h, ts]`` of the same cell at every row."""
    value = nan_to_null(_measure(kpi, measure))
    rows = kpi.where(F.col("ts").isNotNull()).select("src_row", "cell", "ts", value.alias("v"),
                                                     epoch_micros("ts").alias("_us"))
    w = Window.partitionBy("cell").orderBy("_us").rangeBetween(-(24 * MICROS_PER_HOUR) + 1, 0)
    return rows.select("src_row", "cell", "ts", F.count("v").over(w).alias("samples"),
                       F.avg("v").over(w).alias("rolling_mean"))


def availability_breaches(kpi: DataFrame, threshold: float = 90.0) -> DataFrame:
    """Rows whose traffic-channel availability is below ``threshold`` percent."""
    a = F.col("tch_availability")
    return (kpi.where(a.isNotNull() & ~F.isnan(a) & (a < F.lit(float(threshold))))
            .select("src_row", "ts", "cell", "province", "tch_availability", "tch_traffic_erl"))


def kpi_outage_periods(kpi: DataFrame, threshold: float = 90.0) -> DataFrame:
    """Runs of consecutive down hours per cell (gaps-and-islands on hour steps)."""
    down = (availability_breaches(kpi, threshold).where(F.col("ts").isNotNull())
            .groupBy("cell", "ts").agg(F.min("tch_availability").alias("avail")))
    w = Window.partitionBy("cell").orderBy("ts")
    step = hours_between(F.lag("ts").over(w), F.col("ts"))
    starts = down.withColumn("_new", F.when(step == F.lit(1.0), F.lit(0)).otherwise(F.lit(1)))
    runs = starts.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (runs.groupBy("cell", "_run")
            .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
                 F.count("*").alias("hours"), F.min("avail").alias("min_availability"))
            .drop("_run"))


def kpi_zscore_anomalies(kpi: DataFrame, k: float = 3.0) -> DataFrame:
    """Values more than ``k`` population standard deviations from their cell's mean."""
    measures = measure_names(kpi)
    stats_aggs = []
    for i, m in enumerate(measures):
        v = nan_to_null(F.col(f"`{m}`"))
        stats_aggs += [F.avg(v).alias(f"mu{i}"), F.stddev_pop(v).alias(f"sd{i}")]
    stats = kpi.groupBy("cell").agg(*stats_aggs)
    # The statistics side is an aggregate, which adaptive skew splitting cannot
    # split; busy cells are salted instead (small statistics are still broadcast).
    joined = salted_join(kpi, stats, ["cell"], ["src_row"], "inner")
    parts = F.array(*[F.struct(F.lit(m).alias("measure"), nan_to_null(F.col(f"`{m}`")).alias("value"),
                               F.col(f"mu{i}").alias("mu"), F.col(f"sd{i}").alias("sd"))
                      for i, m in enumerate(measures)])
    long = joined.select("src_row", "cell", "ts", F.inline(parts))
    z = (F.col("value") - F.col("mu")) / F.col("sd")
    return (long.where(F.col("value").isNotNull() & (F.col("sd") > 0))
            .withColumn("z", z).where(F.abs("z") > F.lit(float(k)))
            .select("src_row", "measure", "cell", "ts", "value", "z"))


def kpi_province_hourly(kpi: DataFrame) -> DataFrame:
    """Per province and hour: cells reporting, rows, traffic total, mean availability."""
    rows = kpi.where(F.col("ts").isNotNull())
    return rows.groupBy("province", "ts").agg(
        F.count_distinct("cell").alias("cells"), F.count("*").alias("rows"),
        F.sum(nan_to_null(F.col("tch_traffic_erl"))).alias("traffic_erl"),
        F.avg(nan_to_null(F.col("tch_availability"))).alias("mean_availability"))


def kpi_hourly_gaps(kpi: DataFrame) -> DataFrame:
    """Expected, present and missing hours per cell and its longest run of missing hours."""
    hours = kpi.where(F.col("ts").isNotNull()).select("cell", "ts").distinct()
    w = Window.partitionBy("cell").orderBy("ts")
    gap = hours_between(F.lag("ts").over(w), F.col("ts")) - F.lit(1.0)
    with_gap = hours.withColumn("_gap", gap)
    agg = with_gap.groupBy("cell").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count("*").alias("present_hours"), F.max("_gap").alias("_max_gap"))
    expected = (F.floor(hours_between("first_ts", "last_ts")) + 1).cast("long")
    return agg.select("cell", "first_ts", "last_ts", expected.alias("expected_hours"), "present_hours",
                      (expected - F.col("present_hours")).alias("missing_hours"),
                      F.greatest(F.coalesce(F.ceil("_max_gap"), F.lit(0)), F.lit(0)).cast("long")
                      .alias("longest_gap_hours"))


def kpi_duplicate_hours(kpi: DataFrame) -> DataFrame:
    """Cell-hours stored more than once and whether all copies agree.

    Rows are first counted per exact content (grouping treats null as equal to
    null and NaN as equal to NaN), then per cell-hour: the copies agree when a
    cell-hour has a single distinct content.
    """
    content = [c for c in kpi.columns if c not in ("src_row", "cell", "ts")]
    variants = (kpi.where(F.col("ts").isNotNull())
                .groupBy("cell", "ts", *[F.col(f"`{c}`") for c in content]).agg(F.count("*").alias("n")))
    per_hour = variants.groupBy("cell", "ts").agg(F.sum("n").alias("rows"), F.count("*").alias("variants"))
    return per_hour.where(F.col("rows") > 1).select(
        "cell", "ts", F.col("rows").cast("long").alias("rows"), (F.col("variants") == 1).alias("identical"))


def approx_kpi_percentiles(kpi: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of every measure per cell.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so a
    cell with a long history costs a bounded amount of memory; with the
    default accuracy the rank error is at most n / 10000.
    """
    measures = measure_names(kpi)
    aggs = []
    for i, m in enumerate(measures):
        v = nan_to_null(F.col(f"`{m}`"))
        aggs += [F.count(v).alias(f"n{i}"),
                 F.percentile_approx(v, [0.5, 0.95], accuracy).alias(f"p{i}")]
    wide = kpi.groupBy("cell").agg(*aggs)
    stacked = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"n{i}").alias("samples"),
                                 F.col(f"p{i}")[0].alias("p50"), F.col(f"p{i}")[1].alias("p95"))
                        for i, m in enumerate(measures)])
    return wide.select("cell", F.inline(stacked))


def busy_hours(kpi: DataFrame, load: str) -> DataFrame:
    """Per cell and day, the hour with the greatest ``load``, its load and its share of the day's.

    Of repeated cell-hours only the last exported row counts; hours without a load are left out.
    """
    hours = (kpi.where(F.col("ts").isNotNull()).groupBy("cell", "ts")
             .agg(F.max(F.struct("src_row", nan_to_null(_measure(kpi, load)).alias("load"))).alias("r"))
             .select("cell", "ts", F.col("r.load").alias("load")).where(F.col("load").isNotNull()))
    # The least negative load is the greatest one, and the earliest hour among equals.
    days = hours.groupBy("cell", F.to_date("ts").alias("day")).agg(
        F.min(F.struct((-F.col("load")).alias("minus"), "ts")).alias("busy"),
        F.count("*").alias("hours"), F.sum("load").alias("day_load"))
    return days.select(F.lit(load).alias("measure"), "cell", "day", F.col("busy.ts").alias("busy_ts"),
                       (-F.col("busy.minus")).alias("busy_load"), "hours", "day_load",
                       F.try_divide(-F.col("busy.minus"), "day_load").alias("busy_share"))
