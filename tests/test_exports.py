"""Parsing of CSV export records.  Every record here is made up for the test."""

import datetime as dt

from cellwatch.sources import exports as X

HEADER = ",".join(["PROM_NUMBER", "REPORTED", "EQUP_EQUT_ABBREVIATION", "EQUP_INDEX", "DEGRADED_KPI",
                   "ROOT_CAUSE", "ALARM_COUNT", "STATUS", "SEVERITY", "CLEARED", "DESCRIPTION"])

RECORDS = [
    "1,3/7/2024 9:05,BTS,BSC01|KH0042A,TCH_Drop_Rate,Power,3,Open,Minor,,plain text",
    '2,3/7/2024 9:05,BTS,BSC01|KH0042A,TCH_Drop_Rate,NA,N/A,Open,Minor,3/8/2024 10:00,"has, comma and ""quotes"""',
    '3,3/7/2024 9:05,BTS,B1_KH0042,KPI,"NA",2,Closed,Major,,"line one\nline two"',
    '4,3/7/2024 9:05,BTS,B1_KH0042,KPI,x,2,Closed,Major,,"never closed',
    "5,3/7/2024 9:05,BTS,B1_KH0042,KPI,x,2,Closed,Major,,text,extra",
    "6,2/30/2024 9:05,BTS,B1_KH0042,KPI,x,2,Closed,Major,,text",
    "7,3/7/2024 9:05,BTS,B1_KH0042,KPI,x,two,Closed,Major,,text",
    "8,3/7/2024 9:05,BTS,B1_KH0042,KPI,x,2.0,Closed,Major,,text",
    "",
    "9,3/7/2024 9:05,BTS,B1_KH0042,KPI,x,,Closed,Major,3/7/2024 25:00,text",
    '10,3/7/2024 9:05,BTS,B1_KH0042,KPI,x,1,Closed,Major,,"' + "long " * 5000 + '"',
    ",,,,,,,,,,",
]


def parsed(spark):
    rows = [("f.csv", 1, HEADER)] + [("f.csv", i + 2, r) for i, r in enumerate(RECORDS)]
    return X.parse_export_records(spark.createDataFrame(rows, "file_name string, line_no long, line string"))


def test_good_rows_are_typed(spark):
    good = {r.line_no: r for r in X.good_records(parsed(spark)).collect()}
    assert sorted(good) == [2, 3, 4, 12, 13]
    assert good[2].reported == dt.datetime(2024, 3, 7, 9, 5) and good[2].alarm_count == 3
    assert good[2].cleared is None and good[2].description == "plain text"
    assert good[3].root_cause is None and good[3].alarm_count is None
    assert good[3].description == 'has, comma and "quotes"' and good[3].cleared == dt.datetime(2024, 3, 8, 10)
    assert good[4].root_cause is None and good[4].description == "line one\nline two"
    assert good[12].description == "long " * 5000
    assert good[13].ticket_id is None and good[13].reported is None


def test_bad_records_are_quarantined_with_a_reason(spark):
    bad = {r.line_no: r.reason for r in X.bad_records(parsed(spark)).collect()}
    assert bad == {5: "malformed_quotes", 6: "field_count", 7: "bad_reported", 8: "bad_alarm_count",
                   9: "bad_alarm_count", 11: "bad_cleared"}
