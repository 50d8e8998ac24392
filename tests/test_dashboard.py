"""The dashboard refresh: sizes of its tables, a second run, and a run that stops half-way."""

import pytest

from cellwatch.plans import dashboard, feeds, inputs, kpi
from cellwatch.sources import sinks


def test_refresh_again_and_after_a_stop(spark, sf0001, tmp_path, monkeypatch):
    given = inputs.exports(spark, sf0001), inputs.sectors(spark, sf0001), inputs.kpi(spark, sf0001)
    out = str(tmp_path / "dashboard")
    with pytest.raises(ValueError):
        dashboard.dashboard_summary(spark, out)
    first = {r.table_name: (r.rows, r.tickets) for r in dashboard.publish_dashboard(*given, out).collect()}
    assert set(first) == set(dashboard.TABLES)
    good = feeds.ingest_ticket_exports(spark, sf0001)
    assert 0 < first["kpi_tickets"][1] <= good.select("ticket_id").distinct().count()
    assert first["kpi_history"] == (kpi.kpi_long_form(spark, sf0001).count(), None)
    assert first["sites"][0] == inputs.sites(spark, sf0001).count() and first["quarantine"][0] > 0
    assert first["footprints"] == first["kpi_tickets"]
    trend = sorted(map(tuple, dashboard.read_dashboard_table(spark, out, "ticket_trend").collect()))

    def stop(df, path, *more):
        if path.endswith("footprints"):
            raise RuntimeError("stopped")
        write(df, path, *more)

    write = sinks.write_table
    monkeypatch.setattr(sinks, "write_table", stop)
    with pytest.raises(RuntimeError):
        dashboard.publish_dashboard(given[0].limit(50), *given[1:], out)
    assert {r.table_name: (r.rows, r.tickets) for r in dashboard.dashboard_summary(spark, out).collect()} == first
    monkeypatch.undo()
    assert {r.table_name: (r.rows, r.tickets) for r in dashboard.publish_dashboard(*given, out).collect()} == first
    assert sorted(map(tuple, dashboard.read_dashboard_table(spark, out, "ticket_trend").collect())) == trend


def test_no_records(spark, sf0001, tmp_path):
    empty = [df.limit(0) for df in (inputs.exports(spark, sf0001), inputs.sectors(spark, sf0001), inputs.kpi(spark, sf0001))]
    got = dashboard.publish_dashboard(*empty, str(tmp_path / "empty")).collect()
    assert {r.rows for r in got} == {0} and len(got) == 8
