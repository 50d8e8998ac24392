"""Equipment index decoding, rounding and wedge geometry on literal values."""

import math

import pytest
from pyspark.sql import functions as F

from cellwatch.functions.geo import haversine_km, round_half_even, sector_ring
from cellwatch.functions.identifiers import with_decoded_index

DECODE_CASES = [
    ("B1_KH0042", "KH0042", "KH0042", "KH0042"),
    ("B1_KH0042A", "KH0042A", "KH0042", "KH0042A"),
    ("B12_KH0042A", "XX", "XX", "XX"),
    ("B1|KH0042A", "XX", "XX", "XX"),
    ("BSC01|KH0042B", "KH0042B", "KH0042", "KH0042B"),
    ("ENB01|KH4G0042", "KH4G0042", "KH0042", "KH0042"),
    ("RNC01| KH3G0042C\t", "KH3G0042C", "KH0042", "KH0042C"),
    ("ENB01|KH4G0042A1", "KH4G0042A1", "KH0042", "KH0042A"),
    ("B1_", "", "", ""),
    ("BSC01|KH0042A|X", "KH0042A", "KH0042", "KH0042A"),
    ("BSC07_KH0142A", "XX", "XX", "XX"),
    (None, "XX", "XX", "XX"),
]


def test_decode_equipment_index(spark):
    df = spark.createDataFrame([(c[0],) for c in DECODE_CASES], "equipment_index string")
    got = {r.equipment_index: (r.cell, r.site, r.sector, r.province)
           for r in with_decoded_index(df).collect()}
    for idx, cell, site, sector in DECODE_CASES:
        assert got[idx] == (cell, site, sector, site[:2]), idx


@pytest.mark.parametrize("value,expected", [(0.5015, 0.501), (2.0035, 2.003), (2.0625, 2.062), (1.0005, 1.0)])
def test_round_half_even_on_scaled_double(spark, value, expected):
    got = spark.createDataFrame([(value,)], "x double").select(round_half_even("x", 3)).first()[0]
    assert got == expected


def test_sector_ring_example(spark):
    df = spark.createDataFrame([(59.0, 36.0, 90.0, 0.5)], "lon double, lat double, az double, r double")
    ring = df.select(sector_ring("lon", "lat", "az", "r").alias("ring")).first().ring
    expected = [(59.0, 36.0), (59.004808, 36.002246), (59.005363, 36.001162), (59.005552, 36.0),
                (59.005363, 35.998837), (59.004808, 35.997754), (59.0, 36.0)]
    assert len(ring) == 7
    for (lon, lat), (elon, elat) in zip(ring, expected):
        assert abs(lon - elon) < 1e-6 and abs(lat - elat) < 1e-6


def test_ring_arc_points_lie_at_the_radius(spark):
    rows = [(10.0 + i, 50.0 - i, 37.0 * i, 0.3 + i) for i in range(6)]
    df = spark.createDataFrame(rows, "lon double, lat double, az double, r double")
    out = df.select("lon", "lat", "r", F.posexplode(sector_ring("lon", "lat", "az", "r")).alias("v", "p"))
    out = out.where((F.col("v") > 0) & (F.col("v") < 6)).select(
        "r", haversine_km("lat", "lon", F.col("p")[1], F.col("p")[0]).alias("d"))
    for r in out.collect():
        assert math.isclose(r.d, r.r, rel_tol=1e-9)


def test_ring_is_null_when_an_input_is_null(spark):
    df = spark.createDataFrame([(59.0, None, 90.0, 0.5), (59.0, 36.0, None, 0.5), (59.0, 36.0, 90.0, None)],
                               "lon double, lat double, az double, r double")
    assert all(r.ring is None for r in df.select(sector_ring("lon", "lat", "az", "r").alias("ring")).collect())


def test_haversine_of_null_is_null(spark):
    df = spark.createDataFrame([(None, 1.0, 2.0, 3.0)], "a double, b double, c double, d double")
    assert df.select(haversine_km("a", "b", "c", "d")).first()[0] is None


def test_numbered_distinct_matches_sorted_order(spark):
    import random
    from cellwatch.operators.tickets import numbered_distinct
    rnd = random.Random(3)
    words = ["".join(rnd.choice("abcXYZ _|é") for _ in range(rnd.randint(1, 6))) for _ in range(3000)]
    df = spark.createDataFrame([(w,) for w in words] + [(None,)], "w string").repartition(9)
    got = [(r.position, r.w) for r in numbered_distinct(df, "w").orderBy("position").collect()]
    want = sorted(set(words), key=lambda x: x.encode("utf-8"))
    assert got == list(enumerate(want, start=1))


def test_parse_timestamps_pattern_and_errors(spark):
    import datetime as dt

    from cellwatch.functions.times import parse_timestamps
    ok = spark.createDataFrame([("3/7/2024 9:05",), (None,)], "s string")
    got = [r.t for r in ok.select(parse_timestamps("s", "M/d/yyyy H:mm").alias("t")).collect()]
    assert got == [dt.datetime(2024, 3, 7, 9, 5), None]
    iso = spark.createDataFrame([("2024-03-07 09:05:00",)], "s string")
    assert iso.select(parse_timestamps("s").alias("t")).first().t == dt.datetime(2024, 3, 7, 9, 5)
    bad = spark.createDataFrame([("not a time",)], "s string")
    with pytest.raises(Exception):
        bad.select(parse_timestamps("s", "M/d/yyyy H:mm")).collect()


def test_wall_clock_arithmetic_ignores_session_zone(spark):
    import datetime as dt

    from cellwatch.functions.times import epoch_micros, hours_between
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 1, 30), dt.datetime(2024, 3, 10, 2, 30, 0, 5))],
                                   "a timestamp_ntz, b timestamp_ntz")
        r = df.select(epoch_micros("b").alias("e"), hours_between("a", "b").alias("h")).first()
        assert r.e == int((dt.datetime(2024, 3, 10, 2, 30) - dt.datetime(1970, 1, 1)).total_seconds()) * 10**6 + 5
        assert abs(r.h - (1 + 5 / 3.6e9)) < 1e-12
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
