"""Streaming KPI job: availability alerts as hourly rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cellwatch.operators.kpi import availability_breaches
from cellwatch.streaming.sources import run_to_end


def availability_alert_stream(kpi: DataFrame, output_path: str, checkpoint: str, threshold: float = 90.0):
    """Append one alert per KPI row whose availability is below ``threshold``."""
    writer = (availability_breaches(kpi, threshold).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return run_to_end(writer, output_path)
