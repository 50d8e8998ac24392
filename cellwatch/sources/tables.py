"""Access to the four input tables stored as Parquet under one folder.

``<folder>/<name>.parquet`` holds each table.  Parquet carries its own schema, so
the readers only check that the columns the operators rely on are present; the
scans stay lazy, and Catalyst prunes columns and pushes filters into them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cellwatch.constants import KPI_ID_COLUMNS, TICKET_COLUMNS

TROUBLE_TICKETS = "trouble_tickets"
SECTOR_INVENTORY = "sector_inventory"
CELL_KPI_HOURLY = "cell_kpi_hourly"
CELL_KPI_HOURLY_3G4G = "cell_kpi_hourly_3g4g"
TICKET_EXPORTS = "ticket_exports"
CITY_TICKETS = "city_tickets"
CITY_SECTORS = "city_sectors"
CELL_INVENTORY = "cell_inventory"

SECTOR_COLUMNS = ("src_row", "site", "sector", "latitude", "longitude", "azimuth", "ta", "coverage")
REQUIRED_COLUMNS = {
    TROUBLE_TICKETS: TICKET_COLUMNS,
    CITY_TICKETS: TICKET_COLUMNS,
    SECTOR_INVENTORY: SECTOR_COLUMNS,
    CITY_SECTORS: SECTOR_COLUMNS,
    CELL_INVENTORY: ("cell", "sector", "technology", "band_mhz"),
    CELL_KPI_HOURLY_3G4G: ("src_row", "ts", "cell"),
    CELL_KPI_HOURLY: KPI_ID_COLUMNS,
    TICKET_EXPORTS: ("file_name", "line_no", "line"),
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` under ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazy scan of one input table, checked for the columns operators need."""
    df = spark.read.parquet(table_path(folder, name))
    missing = [c for c in REQUIRED_COLUMNS.get(name, ()) if c not in df.columns]
    if missing:
        raise ValueError(f"{name} lacks columns {missing}")
    return df


def trouble_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """The raw ticket feed table."""
    return read_table(spark, folder, TROUBLE_TICKETS)


def sector_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """The sector inventory table."""
    return read_table(spark, folder, SECTOR_INVENTORY)


def cell_kpi_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly KPI table."""
    return read_table(spark, folder, CELL_KPI_HOURLY)


def ticket_exports(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV export records table."""
    return read_table(spark, folder, TICKET_EXPORTS)
