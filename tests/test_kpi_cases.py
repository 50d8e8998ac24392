"""Hourly KPI edge cases on small literal tables."""

import datetime as dt
import math

import pytest

from cellwatch.operators import kpi as K
from tests.frames import kpi_df, kpi_row

H = dt.timedelta(hours=1)
T0 = dt.datetime(2024, 3, 1)


def test_null_time_sorts_last_inside_the_window(spark):
    rows = [kpi_row(i, T0 + i * H) for i in range(30)] + [kpi_row(100, None)]
    out = K.kpi_trend(kpi_df(spark, rows), "KH0042A", "tch_availability", 1).orderBy("position").collect()
    assert len(out) == 24
    assert out[-1].src_row == 100 and out[-1].ts is None
    assert [r.src_row for r in out[:-1]] == list(range(7, 30))
    assert [r.position for r in out] == list(range(1, 25))


def test_window_counts_rows_not_hours(spark):
    rows = [kpi_row(i, T0 + 2 * i * H) for i in range(40)] + [kpi_row(99, T0 + 78 * H)]
    out = K.kpi_trend(kpi_df(spark, rows), "KH0042A", "tch_availability", 1).collect()
    assert len(out) == 24
    assert min(r.src_row for r in out) == 17


def test_unknown_days_rejected(spark):
    with pytest.raises(ValueError):
        K.kpi_trend(kpi_df(spark, [kpi_row(0, T0)]), "KH0042A", "tch_availability", 5)


def test_measure_with_dots_is_selectable(spark):
    df = kpi_df(spark, [kpi_row(i, T0 + i * H) for i in range(3)]).withColumnRenamed(
        "tch_traffic_erl", "Drop.Rate(%)")
    assert "Drop.Rate(%)" in K.measure_names(df)
    out = K.kpi_trend(df, "KH0042A", "Drop.Rate(%)", 1).collect()
    assert len(out) == 3
    with pytest.raises(ValueError):
        K.kpi_trend(df, "KH0042A", "missing", 1)


def test_nan_is_skipped_in_rollups_and_kept_in_history(spark):
    rows = [kpi_row(0, T0, availability=float("nan")), kpi_row(1, T0 + H, availability=50.0),
            kpi_row(2, T0 + 2 * H, availability=None)]
    df = kpi_df(spark, rows)
    roll = {r.measure: r for r in K.kpi_daily_rollup(df).collect()}["tch_availability"]
    assert roll.samples == 1 and roll.mean_value == 50.0
    hist = {r.src_row: r.value for r in K.kpi_trend(df, "KH0042A", "tch_availability").collect()}
    assert math.isnan(hist[0]) and hist[2] is None


def test_rolling_window_is_a_time_range(spark):
    rows = [kpi_row(0, T0, availability=10.0), kpi_row(1, T0 + 23 * H, availability=20.0),
            kpi_row(2, T0 + 24 * H, availability=30.0), kpi_row(3, T0 + 24 * H, availability=40.0)]
    out = {r.src_row: (r.samples, r.rolling_mean) for r in K.kpi_rolling_24h(kpi_df(spark, rows),
                                                                            "tch_availability").collect()}
    assert out[0] == (1, 10.0) and out[1] == (2, 15.0)
    assert out[2] == (3, 30.0) and out[3] == (3, 30.0)


def test_outage_periods_break_on_missing_hours(spark):
    av = {0: 50.0, 1: 40.0, 2: 99.0, 3: 10.0, 5: 20.0, 6: 30.0}
    rows = [kpi_row(h, T0 + h * H, availability=a) for h, a in av.items()]
    out = sorted((r.start_ts, r.hours, r.min_availability)
                 for r in K.kpi_outage_periods(kpi_df(spark, rows), 90.0).collect())
    assert out == [(T0, 2, 40.0), (T0 + 3 * H, 1, 10.0), (T0 + 5 * H, 2, 20.0)]


def test_hourly_gaps(spark):
    rows = [kpi_row(h, T0 + h * H) for h in (0, 1, 2, 6, 7, 7, 9)] + [kpi_row(50, None)]
    g = K.kpi_hourly_gaps(kpi_df(spark, rows)).first()
    assert (g.expected_hours, g.present_hours, g.missing_hours, g.longest_gap_hours) == (10, 6, 4, 3)


def test_duplicate_hours_compare_every_column(spark):
    rows = [kpi_row(0, T0, availability=float("nan")), kpi_row(1, T0, availability=float("nan")),
            kpi_row(2, T0 + H, availability=None), kpi_row(3, T0 + H, availability=1.0)]
    out = {r.ts: (r.rows, r.identical) for r in K.kpi_duplicate_hours(kpi_df(spark, rows)).collect()}
    assert out == {T0: (2, True), T0 + H: (2, False)}


def test_percentiles_are_ranks_within_tolerance(spark):
    values = [float(v) for v in range(1, 1001)]
    rows = [kpi_row(i, T0 + i * H, availability=v) for i, v in enumerate(values)]
    r = {x.measure: x for x in K.approx_kpi_percentiles(kpi_df(spark, rows)).collect()}["tch_availability"]
    assert r.samples == 1000
    assert abs(r.p50 - 500) <= 10 and abs(r.p95 - 950) <= 10


def test_history_without_cell_or_measure_is_the_whole_table(spark):
    df = kpi_df(spark, [kpi_row(i, T0 + i * H) for i in range(30)])
    assert K.kpi_history(df, None, "tch_availability").count() == 30
    assert K.kpi_history(df, "KH0042A", None).count() == 30
    assert K.kpi_history(df, "KH0042A", "tch_availability").count() == 24


def test_select_and_sort_cell_series(spark):
    rows = [kpi_row(2, None), kpi_row(1, T0 + H), kpi_row(0, T0 + H), kpi_row(3, T0, cell="OTHER")]
    out = K.sort_kpi_by_time(K.select_cell_kpi(kpi_df(spark, rows), "KH0042A", "tch_availability")).collect()
    assert [r.src_row for r in out] == [0, 1, 2]


@pytest.mark.parametrize("n", [1, 2, 5, 6])
def test_exact_median_matches_python(spark, n):
    import random
    import statistics
    from cellwatch.operators.stats import exact_median
    rnd = random.Random(n)
    rows = [("a" if i % 3 else "b", float(rnd.randint(0, 4))) for i in range(n * 7)] + [("a", None)]
    got = {r.k: r.median for r in exact_median(spark.createDataFrame(rows, "k string, v double"),
                                                ["k"], "v").collect()}
    want = {}
    for k, v in rows:
        if v is not None:
            want.setdefault(k, []).append(v)
    assert got == {k: statistics.median(vs) for k, vs in want.items()}
