"""Site distances and clusters against brute force over small made-up site sets."""

import itertools
import math
import random

import pytest

from cellwatch.operators import spatial as S

R = 6378.1


def hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1] - a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * R * math.asin(min(1.0, math.sqrt(h)))


def make_sites(seed, n=60):
    rnd = random.Random(seed)
    sites = []
    for i in range(n):
        if i % 10 == 9:
            lat, lon = sites[i - 3][1], sites[i - 3][2]
        elif i % 7 == 0:
            lat, lon = rnd.uniform(-89.9, 89.9), rnd.uniform(-180, 180)
        else:
            lat, lon = 35 + rnd.uniform(0, 0.3), 51 + rnd.uniform(0, 0.3)
        sites.append((f"S{i:03d}", lat, lon, f"S{i:03d}"[:2]))
    sites.append(("S999", None, 51.0, "S9"))
    return sites


def frame(spark, sites):
    return spark.createDataFrame(sites, "site string, latitude double, longitude double, province string")


@pytest.mark.parametrize("seed,start_km", [(1, None), (2, None), (1, 50.0)])
def test_nearest_neighbour_matches_brute_force(spark, seed, start_km):
    sites = make_sites(seed)
    pts = {s: (a, b) for s, a, b, _ in sites if a is not None and b is not None}
    got = {r.site: (r.neighbour, r.distance_km)
           for r in S.site_nearest_neighbour(frame(spark, sites), start_km=start_km).collect()}
    assert set(got) == set(pts)
    for s, p in pts.items():
        best = min((hav(p, q), o) for o, q in pts.items() if o != s)
        assert got[s][0] == best[1], s
        assert math.isclose(got[s][1], best[0], abs_tol=1e-6)


def test_lone_site_has_no_neighbour(spark):
    got = S.site_nearest_neighbour(frame(spark, [("A", 1.0, 2.0, "A")])).collect()
    assert [(r.site, r.neighbour, r.distance_km) for r in got] == [("A", None, None)]


@pytest.mark.parametrize("radius", [0.0, 3.0, 25.0, 5000.0])
def test_sites_within_radius_matches_brute_force(spark, radius):
    sites = make_sites(3)
    pts = {s: (a, b) for s, a, b, _ in sites if a is not None and b is not None}
    want = {(a, b) for a, b in itertools.combinations(sorted(pts), 2) if hav(pts[a], pts[b]) <= radius}
    got = {(r.site_a, r.site_b) for r in S.sites_within_radius(frame(spark, sites), radius).collect()}
    assert got == want


def test_components_per_day_follow_chains(spark):
    chain = [(1, f"N{i:02d}", f"N{i + 1:02d}") for i in range(0, 6)] + [(1, "N09", "N08"), (1, "N11", "N10"), (2, "N05", "N06")]
    edges = spark.createDataFrame(chain, "day int, a string, b string")
    ends = edges.selectExpr("struct(day, a as site) as a", "struct(day, b as site) as b")
    got = {tuple(r.node): r.component.site for r in S.connected_components(ends).collect()}
    for i in range(7):
        assert got[(1, f"N{i:02d}")] == "N00"
    assert got[(1, "N09")] == "N08" and got[(1, "N11")] == "N10" and (1, "N07") not in got
    assert got[(2, "N06")] == "N05"


def test_a_stray_position_hardly_changes_the_first_search(spark):
    sites = frame(spark, [s for s in make_sites(8, 400) if s[1] and 34 < s[1] < 36])
    stray = sites.union(frame(spark, [("Z", -80.0, -170.0, "Z")]))
    assert S._typical_spacing_km(stray) < 1.1 * S._typical_spacing_km(sites)


def test_outage_clusters_with_shared_positions(spark):
    from cellwatch.operators import enrich as E
    from tests.frames import sector, sectors_df, ticket, tickets_df
    # Made-up inventory: five sites at one position, one 2 km away, one far away.
    pos = {"KH0001": (36.0, 59.0), "KH0002": (36.0, 59.0), "KH0003": (36.0, 59.0), "KH0004": (36.0, 59.0),
           "KH0005": (36.0, 59.0), "KH0006": (36.018, 59.0), "KH0007": (40.0, 50.0)}
    sectors = [sector(i, s, s + "A", latitude=a, longitude=b) for i, (s, (a, b)) in enumerate(sorted(pos.items()))]
    rows = [ticket(str(i), equipment_index=f"BSC01|{s}A", degraded_kpi="TCH_Availability(HU_Cell)")
            for i, s in enumerate(sorted(pos))]
    enriched = E.enrich_tickets(tickets_df(spark, rows), sectors_df(spark, sectors))
    sites = E.site_dimension(sectors_df(spark, sectors))
    got = {r.site: (r.cluster_id, r.cluster_sites) for r in S.outage_clusters(enriched, sites, 5.0).collect()}
    assert got == {**{s: ("KH0001", 6) for s in list(pos)[:6]}, "KH0007": ("KH0007", 1)}
