"""Outages against plain loops; the small cases are made up."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from cellwatch.functions.identifiers import site_from_cell
from cellwatch.operators import outages, spatial
from cellwatch.plans import inputs
from cellwatch.plans.outages import site_outage_kpi_impact

T = dt.datetime(2024, 3, 5)


def at(hours):
    return T + dt.timedelta(hours=hours)


def test_periods_run_over_midnight(spark):
    down = [("A", h) for h in [1, 2, 4, *range(22, 75), 80, 95, 96]] + [("B", 23), ("B", 25), ("B", 0.5), ("B", 1.5), ("B", 1)]
    rows = [(c, at(h), 10.0 + h) for c, h in down] + [("A", at(3), 50.0), ("A", at(5), None), ("A", at(1), 99.0), (None, at(1), 5.0)]
    got = outages.outage_periods(spark.createDataFrame(rows, "cell string, ts timestamp_ntz, availability double"), 50.0)
    low = {(r.cell, r.start_ts): (r.end_ts, r.hours) for r in got.collect()}
    assert low == {("A", at(1)): (at(2), 2), ("A", at(4)): (at(4), 1), ("A", at(22)): (at(39), 18), ("B", at(0.5)): (at(1.5), 2), ("B", at(1)): (at(1), 1),
                   ("B", at(23)): (at(23), 1), ("B", at(25)): (at(25), 1), (None, at(1)): (at(1), 1)}


@pytest.mark.parametrize("code,reported,cleared,covered", [
    ("KH0042A", 9, 11, True), ("KH0042", 9, None, True), ("KH004", 9, None, False), ("KH0042B", 9, None, False),
    ("KH0042A", 9, 10, False), ("KH0042A", 9, 10.1, True), ("KH0042A", 13, None, False), ("KH0042A", 12.9, None, True), ("KH0042A", -90, None, True)])
def test_which_tickets_cover_an_outage(spark, code, reported, cleared, covered):
    periods = spark.createDataFrame([("KH0042A", at(10), at(12), 3, 0.0)], "cell string, start_ts timestamp_ntz, end_ts timestamp_ntz, hours long, min_availability double")
    tickets = spark.createDataFrame([(code, at(reported), None if cleared is None else at(cleared)), ("KH0042A", at(-99), at(-98)), ("KH0042A", at(11), at(11.5)) if covered else ("X", at(0), None)],
                                    "cell string, reported timestamp_ntz, cleared timestamp_ntz")
    assert outages.unticketed_outages(periods, tickets).count() == (not covered)


@pytest.mark.parametrize("name", ["sf0001", "odd"])
def test_traffic_losses_equal_a_plain_loop(spark, name, request):
    folder = request.getfixturevalue(name)
    clusters = spatial.outage_clusters(inputs.enriched(spark, folder), inputs.sites(spark, folder)).collect()
    rows = []
    for kpi, a, erl, gb in ((inputs.kpi(spark, folder), "tch_availability", "tch_traffic_erl", None), (inputs.kpi_3g4g(spark, folder), "cell_availability", None, "data_volume_gb")):
        last = {}
        for r in kpi.withColumn("site", site_from_cell("cell")).where("ts is not null").collect():
            if (r.cell, r.ts) not in last or r.src_row > last[r.cell, r.ts].src_row:
                last[r.cell, r.ts] = r
        known = lambda r, c: None if c is None or r[c] is None or math.isnan(r[c]) else r[c]
        rows += [(r.cell, r.site, r.ts, known(r, a), (known(r, erl), known(r, gb))) for r in last.values()]
    usual = defaultdict(list)
    for cell, _, ts, a, values in rows:
        for k, v in enumerate(values):
            if v is not None and not (a is not None and a < 50):
                usual[cell, ts.hour, k].append(v)
    want = {(c.day, c.cluster_id): [c.cluster_sites, set(), 0, 0.0, 0.0] for c in clusters}
    where = {(c.day, c.site): c.cluster_id for c in clusters}
    for cell, site, ts, a, values in rows:
        if a is not None and a < 50 and (ts.date(), site) in where:
            row = want[ts.date(), where[ts.date(), site]]
            row[1].add(cell)
            row[2] += 1
            for k, v in enumerate(values):
                typical = usual[cell, ts.hour, k]
                if v is not None and typical:
                    row[3 + k] += max(sum(typical) / len(typical) - v, 0)
    got = {(r.day, r.cluster_id): r for r in site_outage_kpi_impact(spark, folder).collect()}
    assert set(got) == set(want)
    for key, (sites, cells, hours, erl, gb) in want.items():
        r = got[key]
        assert (r.cluster_sites, r.cells, r.outage_hours) == (sites, len(cells), hours)
        assert r.lost_erl == pytest.approx(erl) and r.lost_gb == pytest.approx(gb)
