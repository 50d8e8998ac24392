"""Written outputs: round trips, reruns and GeoJSON documents."""

import json
import os

from pyspark.sql import functions as F

from cellwatch.constants import ENRICHED_COLUMNS
from cellwatch.operators import versions as V
from cellwatch.plans import feeds, geo, inputs, tickets
from cellwatch.sources import exports as X
from cellwatch.sources import sinks
from cellwatch.sources.tables import SECTOR_INVENTORY, TROUBLE_TICKETS, table_path


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_enrichment_job_writes_two_outputs(spark, sf0001, tmp_path):
    out = str(tmp_path / "enriched")
    tickets.run_enrichment(spark, table_path(sf0001, TROUBLE_TICKETS), table_path(sf0001, SECTOR_INVENTORY), out)
    assert sorted(d for d in os.listdir(out) if d.startswith("issue_type=")) == [
        "issue_type=Avail_TT", "issue_type=KPI_TT"]
    whole = tickets.read_enriched(spark, out)
    assert whole.columns == list(ENRICHED_COLUMNS)
    a = tickets.read_enriched(spark, out, "Avail_TT").count()
    k = tickets.read_enriched(spark, out, "KPI_TT").count()
    assert a + k == whole.count() == inputs.enriched(spark, sf0001).count()


def test_write_by_day_twice_keeps_one_copy(spark, sf0001, tmp_path):
    enriched = inputs.enriched(spark, sf0001)
    out = str(tmp_path / "by_day")
    sinks.write_by_day(enriched, out)
    first = spark.read.parquet(out).count()
    sinks.write_by_day(enriched, out)
    assert spark.read.parquet(out).count() == first == enriched.count()
    one_day = enriched.where(F.to_date("reported") == F.lit("2024-03-05").cast("date"))
    sinks.write_by_day(one_day.limit(3), out)
    back = spark.read.parquet(out)
    assert back.where(F.col("report_day") == F.lit("2024-03-05").cast("date")).count() == 3
    assert back.where(F.col("report_day") != F.lit("2024-03-05").cast("date")).count() == \
        enriched.where(F.to_date("reported") != F.lit("2024-03-05").cast("date")).count()


def test_csv_round_trip_keeps_text(spark, sf0001, tmp_path):
    enriched = inputs.enriched(spark, sf0001)
    out = str(tmp_path / "csv")
    sinks.write_csv(enriched, out)
    with open(next(os.path.join(out, f) for f in sorted(os.listdir(out)) if f.endswith(".csv")),
              encoding="utf-8") as fh:
        assert fh.readline().rstrip("\n") == ",".join(ENRICHED_COLUMNS)
    back = sinks.read_csv(spark, out, feeds.enriched_schema(enriched))
    blank_to_null = enriched.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c)
                                      for c, t in enriched.dtypes])
    assert _rows(back) == _rows(blank_to_null)


def test_upsert_merge_is_idempotent(spark, sf001):
    target = inputs.tickets(spark, sf001)
    source = X.good_records(X.parse_export_records(inputs.exports(spark, sf001)))
    once = V.upsert_merge(target, source)
    twice = V.upsert_merge(once.drop("origin"), source)
    assert _rows(once) == _rows(twice)
    ids = once.where(F.col("ticket_id").isNotNull())
    assert ids.count() == ids.select("ticket_id").distinct().count()


def test_footprint_geojson_parses_to_the_ring(spark, sf0001):
    fps = {(r.ticket_id, r.sector, json.dumps(r.ring)) for r in
           geo.ticket_footprints(spark, sf0001).where(F.col("ring").isNotNull()).collect()}
    docs = geo.ticket_footprint_geojson(spark, sf0001).collect()
    assert len(docs) >= len(fps)
    for d in docs:
        doc = json.loads(d.geojson)
        assert doc["type"] == "FeatureCollection" and len(doc["features"]) == 1
        geom = doc["features"][0]["geometry"]
        assert geom["type"] == "MultiPolygon"
        ring = geom["coordinates"][0][0]
        assert len(ring) == 7 and ring[0] == ring[6]
        assert (d.ticket_id, d.sector, json.dumps(ring)) in fps


def test_province_collection_holds_every_footprint(spark, sf0001):
    enriched = inputs.enriched(spark, sf0001)
    want = {(r.province, r.day): r["count"] for r in enriched.where(
        (F.col("issue_type") == "KPI_TT") & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & F.col("ta").isNotNull()).groupBy("province", F.to_date("reported").alias("day")).count().collect()}
    got = geo.province_footprint_collection(spark, sf0001).collect()
    assert {(r.province, r.day): r.features for r in got} == want and len(got) == len(want)
    for r in got:
        doc = json.loads(r.geojson)
        assert doc["type"] == "FeatureCollection" and len(doc["features"]) == r.features
        assert all(f["geometry"]["type"] == "MultiPolygon" for f in doc["features"])


def test_outage_clusters_match_union_find(spark, sf001):
    import math
    clusters = geo.outage_clusters(spark, sf001, radius_km=10.0).collect()
    enriched = inputs.enriched(spark, sf001)
    sites = {r.site: (r.latitude, r.longitude) for r in inputs.sites(spark, sf001).collect()
             if r.latitude is not None and r.longitude is not None}
    nodes = {}
    for r in enriched.where((F.col("issue_type") == "Avail_TT") & F.col("reported").isNotNull()).select(
            F.to_date("reported").alias("day"), "site").distinct().collect():
        if r.site in sites:
            nodes.setdefault(r.day, []).append(r.site)

    def hav(a, b):
        p1, p2 = math.radians(a[0]), math.radians(b[0])
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
            math.radians(b[1] - a[1]) / 2) ** 2
        return 2 * 6378.1 * math.asin(min(1.0, math.sqrt(h)))

    want = {}
    for day, members in nodes.items():
        parent = {s: s for s in members}

        def find(x):
            while parent[x] != x:
                x = parent[x]
            return x
        for i, a in enumerate(members):
            for b in members[i + 1:]:
                if hav(sites[a], sites[b]) <= 10.0:
                    ra, rb = find(a), find(b)
                    parent[max(ra, rb)] = min(ra, rb)
        groups = {}
        for s in members:
            groups.setdefault(find(s), []).append(s)
        for g in groups.values():
            for s in g:
                want[(day, s)] = (min(g), len(g))
    assert {(r.day, r.site): (r.cluster_id, r.cluster_sites) for r in clusters} == want


def test_province_collection_pieces_do_not_change_documents(spark, sf0001):
    from cellwatch.operators import geo as G
    from cellwatch.plans.geo import _footprints_with_province
    fps = _footprints_with_province(inputs.enriched(spark, sf0001))

    def features(df):
        return {(r.province, r.day): sorted(json.dumps(f, sort_keys=True) for f in json.loads(r.geojson)["features"])
                for r in df.collect()}
    assert features(G.province_footprint_collection(fps, features_per_piece=3)) == \
        features(G.province_footprint_collection(fps))


def test_tickets_without_a_report_time_have_their_own_collection(spark):
    # Made-up footprints.
    from cellwatch.operators import geo as G
    ring = [[1.0, 2.0], [1.5, 2.0], [1.0, 2.0]]
    rows = spark.createDataFrame([("KH", None, "1", "s", ring), ("KH", None, None, "s", ring), ("KH", "2024-03-05", "2", "s", ring)],
                                 "province string, day string, ticket_id string, sector string, ring array<array<double>>")
    got = {(r.province, r.day): r for r in G.province_footprint_collection(rows).collect()}
    assert {k: r.features for k, r in got.items()} == {("KH", None): 2, ("KH", "2024-03-05"): 1}
    assert json.loads(got["KH", "2024-03-05"].geojson)["features"][0]["properties"] == {"ticket_id": "2", "sector": "s"}


def test_coverage_documents_name_their_sector(spark):
    from cellwatch.functions.geo import ring_geojson
    (row,) = spark.createDataFrame([("KH01A", 7, [[1.0, 2.0]])], "sector string, src_row long, ring array<array<double>>") \
        .select(ring_geojson("ring", "sector", "src_row").alias("doc")).collect()
    assert json.loads(row.doc)["features"][0]["properties"] == {"sector": "KH01A", "src_row": 7}


def test_footprints_travel_to_their_piece_and_their_collection_only(spark):
    # Made-up footprints.
    from cellwatch.operators import geo as G
    rows = spark.createDataFrame([("KH", "2024-03-05", "2", "s", [[1.0, 2.0]])],
                                 "province string, day string, ticket_id string, sector string, ring array<array<double>>")
    plan = G.province_footprint_collection(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") + plan.count("Exchange SinglePartition") == 3  # one of them counts
    assert "SortMergeJoin" not in plan
