"""Overlapping footprints against every pair of rings, on the test tables and on small made-up shapes."""

import math
import random
from collections import defaultdict

import pytest

from cellwatch.operators import coverage
from cellwatch.plans import inputs
from cellwatch.plans.coverage import ticket_sector_footprint_overlap


def box(x, y, w, h):
    return [(x, y), (x + w, y), (x + w, y + h), (x, y + h)]


@pytest.mark.parametrize("a,b,area", [
    (box(0, 0, 2, 2), box(1, 1, 2, 2), 1), (box(0, 0, 1, 1), box(1, 0, 1, 1), 0), (box(0, 0, 4, 4), box(1, 1, 1, 1), 1),
    (box(0, 0, 1, 1), box(0, 0, 1, 1), 1), (box(0, 0, 1, 1), box(3, 3, 1, 1), 0), (box(0, 0, 2, 1), [(0, 0), (0, 1), (2, 0)], 1)])
def test_shared_area(a, b, area):
    assert coverage.shared_area(a, b) == coverage.shared_area(b[::-1], a) == area


def test_shapes_of_all_sizes_meet_once(spark):
    rnd = random.Random(3)
    shapes = {i: box(rnd.uniform(-1, 1), rnd.uniform(-1, 1), s, s) for i in range(150) for s in [10 ** rnd.uniform(-4, 0.5)]} | {900: box(0, 0, 0, 0)}
    df = spark.createDataFrame([(i, [list(map(float, p)) for p in s + s[:1]]) for i, s in shapes.items()], "id long, ring array<array<double>>")
    got = sorted(map(tuple, coverage.overlapping_shapes(df).collect()))
    assert got == sorted((i, j) for i in shapes for j in shapes if i < j and coverage.shared_area(shapes[i], shapes[j]) > 1e-12)


@pytest.mark.parametrize("name", ["sf0001", "odd"])
def test_overlaps_equal_a_plain_loop(spark, name, request):
    folder = request.getfixturevalue(name)
    rows = [r for r in inputs.all_enriched(spark, folder).collect() if r.issue_type == "KPI_TT" and not r._azimuth_filled
            and None not in (r.ticket_id, r.reported, r.longitude, r.latitude, r.sector, r.ta)]
    bands = defaultdict(set)
    for c in inputs.cells(spark, folder).collect():
        bands[c.cell] |= {c.band_mhz} - {None}
    days = defaultdict(lambda: defaultdict(lambda: (set(), set(), set())))
    for r in rows:
        tickets, rings, used = days[r.reported.date()][r.sector]
        tickets.add(r.ticket_id)
        used |= bands[r.cell]
        p, q, d = math.radians(r.latitude), math.radians(r.longitude), r.ta / 6378.1
        ring = [(r.longitude, r.latitude)]
        for j in range(5):
            t = math.radians(r.azimuth - 30 + 15 * j)
            lat = math.asin(math.sin(p) * math.cos(d) + math.cos(p) * math.sin(d) * math.cos(t))
            ring.append((math.degrees(q + math.atan2(math.sin(t) * math.sin(d) * math.cos(p), math.cos(d) - math.sin(p) * math.sin(lat))), math.degrees(lat)))
        rings.add(tuple(ring))

    def meet(a, b):
        return any(coverage.shared_area(list(x), list(y)) > 1e-6 * min(abs(coverage.ring_area(list(x))), abs(coverage.ring_area(list(y)))) for x in a for y in b)

    want = sorted((day, a, b, len(s[a][0]), len(s[b][0]), bool(s[a][2] & s[b][2])) for day, s in days.items() for a in s for b in s if a < b and meet(s[a][1], s[b][1]))
    got = sorted(map(tuple, ticket_sector_footprint_overlap(spark, folder).collect()))
    assert len(want) > 10 and got == want
