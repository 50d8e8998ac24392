"""Readers and writers: Parquet tables, CSV ticket exports, spreadsheet workbooks, sinks."""
