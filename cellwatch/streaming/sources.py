"""Streaming reads of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def parquet_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None,
                   base_path: str | None = None) -> DataFrame:
    """Stream the Parquet files found at ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.parquet(path)


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one ``<folder>/<name>.parquet`` table file (a glob that matches only it)."""
    schema = spark.read.parquet(os.path.join(folder, f"{name}.parquet")).schema
    pattern = os.path.join(folder, f"[{name[0]}]{name[1:]}.parquet")
    return parquet_stream(spark, pattern, schema, max_files_per_trigger, base_path=folder)


def run_to_end(writer, path: str | None = None):
    """Start with an available-now trigger and wait until all input is processed."""
    query = writer.trigger(availableNow=True).start(path) if path else writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
