"""Enrichment and ticket report edge cases on small literal tables."""

import datetime as dt


from cellwatch.operators import enrich as E
from cellwatch.operators import geo as G
from cellwatch.operators import tickets as T
from tests.frames import T0, sector, sectors_df, ticket, tickets_df


def _enrich(spark, tickets, sectors):
    return E.enrich_tickets(tickets_df(spark, tickets), sectors_df(spark, sectors))


def test_first_inventory_row_wins_even_without_latitude(spark):
    sectors = [sector(2, "KH0042", "KH0042A", latitude=None), sector(3, "KH0042", "KH0042B", latitude=36.5),
               sector(5, "KH0043", "KH0043A", latitude=None, longitude=None),
               sector(4, "KH0043", "KH0043B", latitude=30.0, longitude=None)]
    out = _enrich(spark, [ticket("1", equipment_index="BSC01|KH0042A"),
                          ticket("2", equipment_index="BSC01|KH0043A")], sectors)
    rows = out.collect()
    assert [r.ticket_id for r in rows] == ["2"]
    assert rows[0].latitude == 30.0 and rows[0].longitude is None
    assert rows[0].azimuth == 90.0


def test_null_kpi_is_kpi_ticket_counted_in_trend_not_in_per_province(spark):
    out = _enrich(spark, [ticket("1", degraded_kpi=None)], [sector(0, "KH0042", "KH0042A")])
    assert out.first().issue_type == "KPI_TT"
    assert [tuple(r) for r in T.ticket_trend(out).collect()] == [(T0.date(), 1)]
    assert T.tickets_per_province(out).count() == 0


def test_null_report_time_skipped_by_trend_counted_by_per_province(spark):
    out = _enrich(spark, [ticket("1", reported=None)], [sector(0, "KH0042", "KH0042A")])
    assert T.ticket_trend(out).count() == 0
    assert T.tickets_per_province(out).first().tickets == 1
    assert T.tickets_per_province(out, day=T0.date()).count() == 0


def test_last_microsecond_and_next_midnight_are_different_days(spark):
    late = dt.datetime(2024, 3, 5, 23, 59, 59, 999999)
    out = _enrich(spark, [ticket("1", reported=late), ticket("2", reported=late + dt.timedelta(microseconds=1))],
                  [sector(0, "KH0042", "KH0042A")])
    trend = {r.day: r.tickets for r in T.ticket_trend(out).collect()}
    assert trend == {dt.date(2024, 3, 5): 1, dt.date(2024, 3, 6): 1}
    assert T.ticket_count(out, day="2024-03-05").first().tickets == 1


def test_filter_matching_nothing(spark):
    out = _enrich(spark, [ticket("1")], [sector(0, "KH0042", "KH0042A")])
    assert T.ticket_trend(out, province="ZZ").count() == 0
    assert T.tickets_per_province(out, kpi="nothing").count() == 0
    centre = G.map_center(out, province="ZZ").collect()
    assert len(centre) == 1 and centre[0].latitude is None and centre[0].longitude is None


def test_duplicate_sector_rows_multiply_tickets_and_fill_only_kpi(spark):
    sectors = [sector(0, "KH0042", "KH0042A", azimuth=None), sector(1, "KH0042", "KH0042A", azimuth=None)]
    out = _enrich(spark, [ticket("1"), ticket("2", degraded_kpi="TCH_Availability(HU_Cell)")], sectors)
    rows = out.collect()
    assert len(rows) == 4
    assert sorted((r.issue_type, r.azimuth) for r in rows) == [
        ("Avail_TT", None), ("Avail_TT", None), ("KPI_TT", -1.0), ("KPI_TT", -1.0)]
    avail, kpi = E.split_by_issue_type(out)
    assert avail.count() + kpi.count() == out.count()


def test_root_cause_missing_tokens_become_null(spark):
    rows = [ticket(str(i), root_cause=v) for i, v in enumerate(["NA", "N/A", "", "Power", None, " NA"])]
    out = _enrich(spark, rows, [sector(0, "KH0042", "KH0042A")])
    got = sorted((r.ticket_id, r.root_cause) for r in out.collect())
    assert got == [("0", None), ("1", None), ("2", None), ("3", "Power"), ("4", None), ("5", " NA")]


def test_equipment_type_is_exact(spark):
    rows = [ticket("1", equipment_type="Bts"), ticket("2", equipment_type="NodeB "), ticket("3", equipment_type=None),
            ticket("4", equipment_type="WBTS")]
    out = _enrich(spark, rows, [sector(0, "KH0042", "KH0042A")])
    assert [r.ticket_id for r in out.collect()] == ["4"]


def test_padded_inventory_sector_does_not_match(spark):
    out = _enrich(spark, [ticket("1")], [sector(0, "KH0042", "KH0042A "), sector(1, "KH0042", "KH0042B")])
    row = out.first()
    assert row.sector == "KH0042A" and row.ta is None and row.azimuth == -1.0


def test_timing_advance_is_rounded_half_even(spark):
    out = _enrich(spark, [ticket("1")], [sector(0, "KH0042", "KH0042A", ta=0.5015)])
    assert out.first().ta == 0.501


def test_trend_days_are_contiguous_and_sum_to_counted_tickets(spark):
    rows = [ticket(str(i), reported=T0 + dt.timedelta(days=3 * (i % 4), hours=i)) for i in range(12)]
    rows.append(ticket(None, reported=T0))
    out = _enrich(spark, rows, [sector(0, "KH0042", "KH0042A")])
    trend = sorted(tuple(r) for r in T.ticket_trend(out).collect())
    days = [d for d, _ in trend]
    assert days == [days[0] + dt.timedelta(days=i) for i in range(len(days))]
    assert sum(n for _, n in trend) == 12
    assert trend[1][1] == 0


def test_repartitioning_input_changes_nothing(spark):
    rows = [ticket(str(i), equipment_index=f"BSC01|KH004{i % 3}A") for i in range(30)]
    sectors = [sector(i, f"KH004{i}", f"KH004{i}A") for i in range(3)]
    a = E.enrich_tickets(tickets_df(spark, rows), sectors_df(spark, sectors))
    b = E.enrich_tickets(tickets_df(spark, rows).repartition(7), sectors_df(spark, sectors).repartition(3))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_map_layers_province_filters_sites_and_day_filters_tickets(spark):
    sectors = [sector(0, "KH0042", "KH0042A"), sector(1, "AB0001", "AB0001A")]
    rows = [ticket("1", reported=T0), ticket("2", reported=T0 + dt.timedelta(days=1)),
            ticket("3", degraded_kpi="TCH_Availability(HU_Cell)")]
    out = _enrich(spark, rows, sectors)
    sites = E.site_dimension(sectors_df(spark, sectors))
    layers = G.map_layers(out, sites, day=T0.date(), province="KH").groupBy("layer").count().collect()
    assert {r.layer: r["count"] for r in layers} == {"Sites": 1, "KPI Issue": 1, "Availability": 1}


def test_footprint_marks_filled_azimuth(spark):
    out = E.enrich_tickets(tickets_df(spark, [ticket("1")]),
                           sectors_df(spark, [sector(0, "KH0042", "KH0042A", azimuth=None)]), keep_fill_flag=True)
    fp = G.ticket_footprints(out).first()
    assert fp.azimuth == -1.0 and fp.azimuth_known is False and len(fp.ring) == 7


def test_count_by_timestamp_skips_null_ids_and_times(spark):
    rows = [ticket("1"), ticket("2"), ticket(None), ticket("3", reported=None)]
    out = T.count_by_timestamp(tickets_df(spark, rows)).collect()
    assert [(r.reported, r.tickets) for r in out] == [(T0, 2)]


def test_salted_enrichment_equals_plain_join_with_a_hot_site(spark):
    # Made-up feed where one sector carries a third of all tickets.
    rows = [ticket(str(i), equipment_index="BSC07|HM0100A" if i % 3 == 0 else f"BSC01|KH00{i % 40:02d}B")
            for i in range(600)]
    sectors = [sector(0, "HM0100", "HM0100A"), sector(1, "HM0100", "HM0100A", azimuth=10.0)] + \
        [sector(2 + i, f"KH00{i:02d}", f"KH00{i:02d}B") for i in range(0, 40, 2)]
    t, s = tickets_df(spark, rows), sectors_df(spark, sectors)
    salted = E.enrich_tickets(t, s, broadcast_rows=None)
    plain = E.enrich_tickets(t, s, skew_share=None, broadcast_rows=None)
    broadcast = E.enrich_tickets(t, s)
    assert sorted(map(tuple, broadcast.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)
    assert "_salt" in salted._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(tuple, salted.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)
    assert salted.count() == 400 + 20 * 10
