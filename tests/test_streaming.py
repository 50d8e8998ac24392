"""Streaming jobs fed in several drops, restarted on the same checkpoint."""

import os

import pytest
from pyspark.sql import functions as F

from cellwatch.constants import TICKET_COLUMNS
from cellwatch.operators import enrich as E
from cellwatch.operators import kpi as K
from cellwatch.operators import versions as V
from cellwatch.plans import inputs
from cellwatch.sources import exports as X
from cellwatch.streaming import kpi as SK
from cellwatch.streaming import tickets as ST
from cellwatch.streaming.sources import parquet_stream
from cellwatch.streaming.upserts import UpsertTable


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _drops(df, folder, parts, order_col):
    """Write ``df`` as several files, later drops holding rows that sort first (late arrivals)."""
    bucket = F.pmod(F.xxhash64(order_col), F.lit(parts))
    for i in range(parts):
        df.where(bucket == i).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"drop{i}"))


@pytest.fixture()
def ticket_drops(spark, sf0001, tmp_path):
    tickets = inputs.tickets(spark, sf0001)
    src = str(tmp_path / "src")
    _drops(tickets, src, 3, "ticket_id")
    return tickets, src


def _run_in_two_drops(src, tmp_path, start):
    """Process drop0 first, then the remaining drops on the same checkpoint."""
    for drop_no, allowed in enumerate((["drop0"], ["drop0", "drop1", "drop2"])):
        for d in allowed:
            os.makedirs(os.path.join(str(tmp_path), "live", d), exist_ok=True)
            for f in os.listdir(os.path.join(src, d)):
                target = os.path.join(str(tmp_path), "live", d, f)
                if f.endswith(".parquet") and not os.path.exists(target):
                    with open(os.path.join(src, d, f), "rb") as a, open(target, "wb") as b:
                        b.write(a.read())
        start(os.path.join(str(tmp_path), "live", "*", "*.parquet"), drop_no)


def test_enrichment_stream_restarts_without_loss_or_doubles(spark, sf0001, ticket_drops, tmp_path):
    tickets, src = ticket_drops
    sectors = inputs.sectors(spark, sf0001)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def start(path, _):
        ST.enrich_stream(parquet_stream(spark, path, tickets.schema, 1), sectors, out, ckpt)
    _run_in_two_drops(src, tmp_path, start)
    start(os.path.join(str(tmp_path), "live", "*", "*.parquet"), 2)
    assert _rows(ST.read_enriched_stream_output(spark, out)) == _rows(E.enrich_tickets(tickets, sectors))


def test_current_state_stream_ignores_older_late_rows(spark, ticket_drops, tmp_path):
    tickets, src = ticket_drops
    changes, ckpt = str(tmp_path / "changes"), str(tmp_path / "ckpt")

    def start(path, _):
        ST.current_state_stream(parquet_stream(spark, path, tickets.schema, 1), changes, ckpt)
    _run_in_two_drops(src, tmp_path, start)
    assert _rows(ST.read_current_state(spark, changes)) == _rows(V.latest_version(tickets).select(*TICKET_COLUMNS))


def test_daily_counts_stream_counts_late_rows(spark, sf0001, ticket_drops, tmp_path):
    tickets, src = ticket_drops
    sectors = inputs.sectors(spark, sf0001)
    out, ckpt = str(tmp_path / "counts"), str(tmp_path / "ckpt")

    def start(path, _):
        ST.daily_counts_stream(parquet_stream(spark, path, tickets.schema, 1), sectors, out, ckpt)
    _run_in_two_drops(src, tmp_path, start)
    want = (E.enrich_tickets(tickets, sectors).where(F.col("reported").isNotNull())
            .groupBy(F.to_date("reported").alias("day"), "province", "issue_type")
            .agg(F.count("ticket_id").alias("tickets")))
    assert _rows(ST.read_daily_counts(spark, out)) == _rows(want)


def test_export_upsert_stream_matches_batch_merge(spark, sf0001, tmp_path):
    records = inputs.exports(spark, sf0001)
    src = str(tmp_path / "src")
    _drops(records, src, 3, "line_no")
    root, ckpt = str(tmp_path / "up"), str(tmp_path / "ckpt")

    def start(path, _):
        ST.export_upsert_stream(parquet_stream(spark, path, records.schema, 1), target, root, ckpt)
    target = inputs.tickets(spark, sf0001)
    _run_in_two_drops(src, tmp_path, start)
    parsed = X.parse_export_records(records)
    assert _rows(ST.read_upserted(spark, root)) == _rows(V.upsert_merge(target, X.good_records(parsed)))
    assert _rows(ST.read_quarantine(spark, root).drop("batch")) == _rows(X.bad_records(parsed))


def test_alert_stream_restarts(spark, sf0001, tmp_path):
    kpi = inputs.kpi(spark, sf0001)
    src = str(tmp_path / "src")
    _drops(kpi, src, 3, "src_row")
    out, ckpt = str(tmp_path / "alerts"), str(tmp_path / "ckpt")

    def start(path, _):
        SK.availability_alert_stream(parquet_stream(spark, path, kpi.schema, 1), out, ckpt, 95.0)
    _run_in_two_drops(src, tmp_path, start)
    assert _rows(spark.read.parquet(out)) == _rows(K.availability_breaches(kpi, 95.0))


def test_a_half_written_batch_is_replayed(spark, tmp_path):
    # Made-up states; a second batch stops after its data but before its manifest.
    table = UpsertTable(spark, str(tmp_path), "k", ["at"], bucket_rows=2)
    frame = lambda rows: spark.createDataFrame(rows, "k string, at int, v string")
    assert table.read() is None
    table.merge(frame([("a", 2, "x"), ("b", 1, "y"), (None, 1, "n"), (None, 1, "n")]), 0)
    before = _rows(table.read())
    second = frame([("a", 1, "older"), ("b", 3, "newer"), ("c", 1, "z")])
    table.merge(second, 1)
    after = _rows(table.read())
    assert after == sorted([("a", 2, "x"), ("b", 3, "newer"), ("c", 1, "z"), (None, 1, "n"), (None, 1, "n")], key=repr)
    os.remove(tmp_path / "manifests" / "batch=1" / "_SUCCESS")
    assert _rows(table.read()) == before
    table.merge(second, 1)
    assert _rows(table.read()) == after
    for number in range(2, 6):
        table.merge(frame([("d", number, "w")]), number)
    # Reads cover one version per bucket, whatever the number of batches.
    assert len(_rows(table.read())) == len({r[0] for r in after}) + 2
    assert len(table.read().inputFiles()) <= 5


def test_tables_are_empty_before_the_first_rows(spark, tmp_path):
    assert ST.read_current_state(spark, str(tmp_path)).columns == list(TICKET_COLUMNS)
    assert ST.read_upserted(spark, str(tmp_path)).count() == 0


def test_a_small_batch_rewrites_a_small_part_of_a_large_table(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "k", ["at"], bucket_rows=100)
    numbers = lambda *span: spark.range(*span).select(F.col("id").cast("string").alias("k"), F.lit(span[0]).alias("at"))
    table.merge(numbers(0, 500), 0)
    few = len(table._buckets())
    table.merge(numbers(400, 3000), 1)
    assert len(table._buckets()) > 3 * few  # buckets are split as the table grows
    table.merge(numbers(2999, 3001), 2)
    assert spark.read.parquet(str(tmp_path / "data" / "version=2")).count() <= 2 * 100 + 1
    assert _rows(table.read()) == sorted([(str(i), 0) for i in range(400)] + [(str(i), 400) for i in range(400, 2999)]
                                         + [("2999", 2999), ("3000", 2999)], key=repr)


def test_merged_rows_travel_and_are_sorted_once(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("b", 1, "z")], "k string, at int, v string")
    merged = UpsertTable(spark, str(tmp_path), "k", ["at"])._merged(rows, [(0, 0, 1)])
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and plan.count("Sort [") == 1
    assert sorted((r.k, r.at, r.v) for r in merged.collect()) == [("a", 2, "y"), ("b", 1, "z")]
