"""Spreadsheet workbook (XLSX) ingest spread over the executors.

Spark has no spreadsheet source, so workbooks are read as binary files and
decoded inside ``mapInPandas`` with the standard library (an XLSX file is a zip
archive of XML parts).  Only the first sheet is read; its first row is the
header.  A workbook cannot be split, so the work spreads by file: many
workbooks are decoded in parallel.  Rows keep their order through ``src_row``,
built from the file's position in path order and the row's position in the
sheet.

Workbooks may order their columns differently; each is read by its own header.
For KPI workbooks a first pass reads only header rows, because every
non-identifier header is a measure and the schema must be known beforehand.
"""

from __future__ import annotations

import io
import itertools
import re
import sys
import zipfile
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# The decoders run in Python workers; ship them by value so executors need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
# Excel sheets hold at most 2^20 rows, so file index * 2^20 + row keeps file-then-row order.
ROWS_PER_SHEET_LIMIT = 1 << 20
# Rows held in memory at a time while a workbook is decoded.
ROWS_PER_CHUNK = 5000
# Day zero of spreadsheet date serial numbers.
SERIAL_EPOCH = "1899-12-30"

# Spreadsheet headers of the sector inventory and our column names for them.
SECTOR_HEADERS = {"Site": "site", "Sector": "sector", "LATITUDE": "latitude", "LONGITUDE": "longitude",
                  "AZIMUTH": "azimuth", "TA": "ta", "Coverage": "coverage"}
SECTOR_TYPES = {"site": "string", "sector": "string", "latitude": "double", "longitude": "double",
                "azimuth": "double", "ta": "double", "coverage": "string"}
# Identifier headers of the KPI workbooks; every other header is a measure.
KPI_ID_HEADERS = {"Date": "ts", "CELL": "cell", "BSC": "bsc", "REGION": "region", "PROVINCE": "province",
                  "LAC": "lac", "CID": "cid"}


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_name(zf: zipfile.ZipFile) -> str:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    sheet = wb.find(f"{_NS}sheets/{_NS}sheet")
    rid = sheet.get(f"{_REL_NS}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL_NS}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else "xl/" + target
    return "xl/worksheets/sheet1.xml"


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    out = []
    for _, el in ET.iterparse(io.BytesIO(zf.read("xl/sharedStrings.xml"))):
        if el.tag == f"{_NS}si":
            out.append("".join(t.text or "" for t in el.iter(f"{_NS}t")))
            el.clear()
    return out


def sheet_rows(content: bytes, header_only: bool = False):
    """Yield each row of the first sheet as a list of cell texts (None for empty cells)."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    strings = _shared_strings(zf)
    with zf.open(_first_sheet_name(zf)) as fh:
        for _, el in ET.iterparse(fh):
            if el.tag != f"{_NS}row":
                continue
            cells: dict[int, str | None] = {}
            for c in el.iter(f"{_NS}c"):
                kind = c.get("t")
                if kind == "inlineStr":
                    value = "".join(t.text or "" for t in c.iter(f"{_NS}t"))
                else:
                    v = c.find(f"{_NS}v")
                    value = None if v is None else v.text
                    if value is not None and kind == "s":
                        value = strings[int(value)]
                cells[_column_index(c.get("r"))] = value
            el.clear()
            width = max(cells) + 1 if cells else 0
            yield [cells.get(i) for i in range(width)]
            if header_only:
                return


def _decode_headers(batches):
    for pdf in batches:
        paths, headers = [], []
        for path, content in zip(pdf["path"], pdf["content"]):
            paths.append(path)
            headers.append(next(sheet_rows(content, header_only=True), []))
        yield pd.DataFrame({"path": paths, "header": headers})


def _row_decoder(names: list[str]):
    """Rows of every workbook in chunks, each file's cells put in the order of ``names`` by its own header."""
    def decode(batches):
        for pdf in batches:
            for path, content, place in zip(pdf["path"], pdf["content"], pdf["file_index"]):
                rows = sheet_rows(content)
                own = {name: i for i, name in enumerate(next(rows, []))}
                places = [own.get(name) for name in names]
                for start in itertools.count(0, ROWS_PER_CHUNK):
                    cells = [[row[p] if p is not None and p < len(row) else None for p in places]
                             for row in itertools.islice(rows, ROWS_PER_CHUNK)]
                    if not cells:
                        break
                    yield pd.DataFrame({"path": path, "file_index": place, "row": range(start, start + len(cells)), "cells": cells})

    return decode


def workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """Every ``.xlsx`` file under ``path`` as (path, content, ...) rows."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path)


def workbook_headers(files: DataFrame) -> list[str]:
    """Every column name that some workbook has, in the order of the widest header, then by name."""
    heads = files.select("path", "content").mapInPandas(_decode_headers, "path string, header array<string>")
    found = sorted((r.header for r in heads.select("header").distinct().collect()), key=lambda h: (-len(h), h))
    return list(dict.fromkeys(name for header in found for name in header if name))


def workbook_cells(files: DataFrame, names: list[str]) -> DataFrame:
    """(src_row, cells) of every data row, in file-then-row order through ``src_row``; cells in the order of ``names``.

    Files get their place before they are decoded, from a short broadcast row
    for each, so decoded rows are never shuffled.
    """
    order = files.select("path").withColumn(
        "file_index", F.dense_rank().over(Window.orderBy("path")).cast("long") - 1)
    rows = files.select("path", "content").join(F.broadcast(order), "path").mapInPandas(
        _row_decoder(names), "path string, file_index long, row long, cells array<string>")
    return rows.select((F.col("file_index") * F.lit(ROWS_PER_SHEET_LIMIT) + F.col("row")).alias("src_row"), "path", "cells")


def _serial_or_text_time(c):
    """Spreadsheet date serial (days since 1899-12-30) or ISO text to a zone-less timestamp.

    The serial is split into a day count and microseconds of the day and put
    together with ``make_timestamp_ntz``, so no session time zone is involved.
    """
    serial = c.try_cast("double")
    micros = F.round(serial * F.lit(86_400_000_000.0)).cast("long")
    day_count = F.floor(micros / F.lit(86_400_000_000)).cast("int")
    of_day = micros - day_count.cast("long") * F.lit(86_400_000_000)
    day = F.date_add(F.lit(SERIAL_EPOCH).cast("date"), day_count)
    seconds = ((of_day % F.lit(60_000_000)) / F.lit(1_000_000.0)).cast("decimal(8,6)")
    from_serial = F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day), (of_day / F.lit(3_600_000_000)).cast("int"),
        ((of_day % F.lit(3_600_000_000)) / F.lit(60_000_000)).cast("int"), seconds)
    return F.when(serial.isNotNull(), from_serial).otherwise(F.to_timestamp_ntz(c))


def read_sector_workbooks(files: DataFrame) -> DataFrame:
    """The sector inventory from workbooks (path, content), with ``src_row``; columns a workbook lacks are null."""
    cells = workbook_cells(files, list(SECTOR_HEADERS))
    return cells.select("src_row", *[F.get("cells", F.lit(i)).cast(SECTOR_TYPES[name]).alias(name)
                                     for i, name in enumerate(SECTOR_HEADERS.values())])


def read_kpi_workbooks(files: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """Wide hourly KPIs from workbooks (path, content); ``Date`` becomes ``ts``.

    Every header outside the identifiers is a measure (cast to double).  To
    find them, a first pass reads all headers; pass ``measures`` to name them instead.
    """
    if measures is None:
        measures = [h for h in workbook_headers(files) if h not in KPI_ID_HEADERS]
    cells = workbook_cells(files, [*KPI_ID_HEADERS, *measures])
    cols = [F.col("src_row")]
    for i, name in enumerate(KPI_ID_HEADERS.values()):
        value = F.get("cells", F.lit(i))
        cols.append((_serial_or_text_time(value) if name == "ts" else value).alias(name))
    return cells.select(*cols, *[F.get("cells", F.lit(i)).try_cast("double").alias(m)
                                 for i, m in enumerate(measures, len(KPI_ID_HEADERS))])
