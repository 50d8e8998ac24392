"""Small literal input tables for unit tests.  All values are made up for the tests."""

import datetime as dt

TICKET_SCHEMA = ("ticket_id string, reported timestamp_ntz, equipment_type string, equipment_index string, "
                 "degraded_kpi string, root_cause string, alarm_count bigint, status string, severity string, "
                 "cleared timestamp_ntz, description string, extracted timestamp_ntz")
SECTOR_SCHEMA = ("src_row bigint, site string, sector string, latitude double, longitude double, "
                 "azimuth double, ta double, coverage string")
KPI_SCHEMA = ("src_row bigint, ts timestamp_ntz, cell string, bsc string, region string, province string, "
              "lac string, cid string, tch_availability double, tch_traffic_erl double")

T0 = dt.datetime(2024, 3, 5, 10, 0, 0)


def ticket(ticket_id="1", reported=T0, equipment_type="BTS", equipment_index="BSC01|KH0042A",
           degraded_kpi="TCH_Drop_Rate(Eric_Cell)", root_cause="Power", alarm_count=1, status="Open",
           severity="Minor", cleared=None, description="made-up ticket", extracted=None):
    return (ticket_id, reported, equipment_type, equipment_index, degraded_kpi, root_cause, alarm_count,
            status, severity, cleared, description, extracted or (reported or T0) + dt.timedelta(hours=1))


def sector(src_row, site, sector, latitude=36.0, longitude=59.0, azimuth=90.0, ta=0.5, coverage="Urban"):
    return (src_row, site, sector, latitude, longitude, azimuth, ta, coverage)


def tickets_df(spark, rows):
    return spark.createDataFrame(rows, TICKET_SCHEMA)


def sectors_df(spark, rows):
    return spark.createDataFrame(rows, SECTOR_SCHEMA)


def kpi_df(spark, rows):
    return spark.createDataFrame(rows, KPI_SCHEMA)


def kpi_row(src_row, ts, cell="KH0042A", availability=99.0, traffic=1.0):
    return (src_row, ts, cell, "BSC01", "R1", "KH", "100", "1", availability, traffic)
