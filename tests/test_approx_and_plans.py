"""Approximate reports within their tolerances, and the shape of key physical plans."""

import os

import pytest
from pyspark.sql import functions as F

from cellwatch.operators import tickets as T
from cellwatch.operators.tickets import numbered_distinct
from cellwatch.plans import feeds, inputs, kpi, models, tickets
from tests.compare import duckdb_rows


def test_approx_distinct_cells_within_tolerance(spark, sf001):
    got = {(r.day, r.province): r.cells for r in feeds.approx_distinct_cells_per_day(spark, sf001).collect()}
    exact = {(r.day, r.province): r.n for r in inputs.enriched(spark, sf001).where(
        (F.col("issue_type") == "KPI_TT") & F.col("reported").isNotNull()).groupBy(
        F.to_date("reported").alias("day"), "province").agg(F.count_distinct("cell").alias("n")).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - v) / v for k, v in exact.items()]
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert max(errors) <= 0.15
    assert all(got[k] == 1 for k, v in exact.items() if v == 1)


def test_approx_percentiles_rank_tolerance(spark, sf001):
    out = kpi.approx_kpi_percentiles(spark, sf001).where(F.col("measure") == "tch_traffic_erl").collect()
    _, rows = duckdb_rows(sf001, "SELECT cell, list_sort(list(tch_traffic_erl)) FROM cell_kpi_hourly "
                                 "WHERE tch_traffic_erl IS NOT NULL AND NOT isnan(tch_traffic_erl) GROUP BY cell")
    values = dict(rows)
    import math
    for r in out:
        vals = values.get(r.cell, [])
        assert r.samples == len(vals)
        if not vals:
            assert r.p50 is None
            continue
        n = len(vals)
        for p, got in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_reaches_the_scan(spark, sf001):
    rows = T.filter_report_day(inputs.tickets(spark, sf001), "2024-03-05")
    plan = _plan(rows)
    assert "PushedFilters: [IsNotNull(reported), GreaterThanOrEqual(reported" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(T.tickets_per_province(inputs.enriched(spark, sf001)))
    assert "description" not in plan and "cleared" not in plan


def test_no_python_in_ticket_plans(spark, sf001):
    for df in (inputs.enriched(spark, sf001), T.ticket_trend(inputs.enriched(spark, sf001)),
               kpi.kpi_rolling_24h(spark, sf001)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_windows_are_partitioned(spark, sf001):
    plan = _plan(kpi.kpi_last_n_all_cells(spark, sf001))
    assert "SinglePartition" not in plan
    assert os.environ["TEST_DATA_DIR"]


def test_trend_laws_hold_for_every_province(spark, sf001):
    import datetime as dt
    enriched = inputs.enriched(spark, sf001)
    kpi_rows = T.kpi_only(enriched)
    by_province = {}
    for r in T.ticket_trend_by_province(enriched).collect():
        by_province.setdefault(r.province, []).append((r.day, r.tickets))
    want = {r.province: r.n for r in kpi_rows.where(F.col("ticket_id").isNotNull() & F.col("reported").isNotNull())
            .groupBy("province").agg(F.count("*").alias("n")).collect()}
    assert set(by_province) == set(want)
    for province, rows in by_province.items():
        rows.sort()
        days = [d for d, _ in rows]
        assert days == [days[0] + dt.timedelta(days=i) for i in range(len(days))]
        assert sum(n for _, n in rows) == want[province]
    one = sorted(next(iter(by_province.items()))[1])
    province = next(iter(by_province))
    assert sorted(map(tuple, T.ticket_trend(enriched, province=province).collect())) == one


def ticket_scans(df) -> list[str]:
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return [line for line in plan.split("\n") if "Relation" in line and "equipment_index" in line]


@pytest.mark.parametrize("job", [tickets.ticket_trend_daily, tickets.ticket_trend_by_province,
                                 tickets.daily_tickets_by_issue_type, models.ticket_volume_forecast])
def test_trends_read_the_tickets_once(spark, sf0001, job):
    assert len(ticket_scans(job(spark, sf0001))) == 1


@pytest.mark.parametrize("job", [feeds.ticket_resolution_time, feeds.ticket_backlog_daily, feeds.root_cause_by_kpi])
def test_reports_on_latest_states_never_read_descriptions(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan and "description" not in plan


def test_positions_do_not_depend_on_reused_exchanges(spark):
    values = spark.range(60000).selectExpr("concat('c', id) as cell")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = numbered_distinct(values, "cell").orderBy("position").collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert [tuple(r) for r in got] == list(enumerate(sorted(f"c{i}" for i in range(60000)), 1))
