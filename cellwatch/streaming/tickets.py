"""Streaming ticket jobs: enrichment, daily counts, current state, export upserts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.constants import ENRICHED_COLUMNS, TICKET_COLUMNS
from cellwatch.operators.enrich import enrich_tickets
from cellwatch.sources import exports as X
from cellwatch.streaming.sources import run_to_end
from cellwatch.streaming.upserts import UpsertTable, last_complete


TICKET_SCHEMA = ", ".join([*[f"{f.name} {f.dataType.simpleString()}" for f in X.EXPORT_SCHEMA.fields], "extracted timestamp_ntz"])


def _batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch={batch_id}")


def enrich_stream(tickets: DataFrame, sectors: DataFrame, output_path: str, checkpoint: str):
    """Append every arriving ticket row, enriched against the static inventory.

    The inventory side (site dimension and sector attributes) is static, so
    each micro-batch is joined to it without any streaming state.
    """
    enriched = enrich_tickets(tickets, sectors)
    writer = (enriched.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return run_to_end(writer, output_path)


def read_enriched_stream_output(spark: SparkSession, output_path: str) -> DataFrame:
    """The enriched table written by ``enrich_stream``."""
    return spark.read.parquet(output_path).select(*ENRICHED_COLUMNS)


def daily_counts_stream(tickets: DataFrame, sectors: DataFrame, output_path: str, checkpoint: str):
    """Keep (day, province, issue type) ticket counts current as rows arrive.

    Running counts live in the streaming state; rows that arrive days late
    update their own day because no watermark drops them.  The counts table
    is small (days x provinces x 2), and every micro-batch writes it anew beside
    the version before; readers take the last complete one.
    """
    enriched = enrich_tickets(tickets, sectors).where(F.col("reported").isNotNull())
    counts = (enriched.groupBy(F.to_date("reported").alias("day"), "province", "issue_type")
              .agg(F.count("ticket_id").alias("tickets")))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(output_path, batch_id))

    writer = (counts.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return run_to_end(writer)


def read_daily_counts(spark: SparkSession, output_path: str) -> DataFrame:
    """The counts as of the last finished batch."""
    number = last_complete(spark, output_path)
    return spark.read.parquet(_batch_path(output_path, number)).select("day", "province", "issue_type", "tickets")


def current_state(spark: SparkSession, root: str) -> UpsertTable:
    """The table of every ticket's latest state at ``root``."""
    return UpsertTable(spark, root, "ticket_id", ["extracted"])


def current_state_stream(tickets: DataFrame, root: str, checkpoint: str):
    """Keep the table of latest ticket states at ``root`` current as rows arrive.

    A late row with an older export time never replaces a newer one.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        current_state(batch.sparkSession, root).merge(batch.select(*TICKET_COLUMNS), batch_id)

    writer = (tickets.where(F.col("ticket_id").isNotNull()).writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return run_to_end(writer)


def read_current_state(spark: SparkSession, root: str) -> DataFrame:
    """One row per ticket, as of the last finished batch."""
    return current_state(spark, root).read(TICKET_SCHEMA).select(*TICKET_COLUMNS)


def merged_tickets(spark: SparkSession, root: str) -> UpsertTable:
    """The ticket table with export records applied: any export row wins, the last by file and record."""
    return UpsertTable(spark, root, "ticket_id", ["file_name", "line_no", "extracted"])


def _merge_rows(rows: DataFrame, origin: str) -> DataFrame:
    """Rows in the layout of the merged table; table rows have no file, which sorts them below every export row."""
    return rows.select(*[F.col(c) if c in rows.columns else F.lit(None).cast("timestamp_ntz").alias(c) for c in TICKET_COLUMNS],
                       F.lit(origin).alias("origin"),
                       *[F.col(c) if c in rows.columns else F.lit(None).cast(t).alias(c) for c, t in (("file_name", "string"), ("line_no", "long"))])


def export_upsert_stream(records: DataFrame, target: DataFrame, root: str, checkpoint: str):
    """Apply export records to the ticket table at ``root/tickets`` as they arrive; bad ones go to quarantine.

    The table starts as ``target``, merged once before the first batch.  Each batch's parsed
    records are written once and read for both purposes.
    """
    spark = records.sparkSession
    table = merged_tickets(spark, os.path.join(root, "tickets"))
    if table.read() is None:
        table.merge(_merge_rows(target, "table"), -1)

    def write(batch: DataFrame, batch_id: int) -> None:
        session, parsed = batch.sparkSession, _batch_path(os.path.join(root, "parsed"), batch_id)
        X.parse_export_records(batch).write.mode("overwrite").parquet(parsed)
        good = X.good_records(session.read.parquet(parsed)).where(F.col("ticket_id").isNotNull())
        merged_tickets(session, os.path.join(root, "tickets")).merge(_merge_rows(good, "export"), batch_id)
        X.bad_records(session.read.parquet(parsed)).write.mode("overwrite").parquet(
            _batch_path(os.path.join(root, "quarantine"), batch_id))

    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return run_to_end(writer)


def read_upserted(spark: SparkSession, root: str) -> DataFrame:
    """The merged ticket table, as of the last finished batch."""
    return merged_tickets(spark, os.path.join(root, "tickets")).read(f"{TICKET_SCHEMA}, origin string").select(*TICKET_COLUMNS, "origin")


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Export records quarantined by ``export_upsert_stream``."""
    return spark.read.parquet(os.path.join(root, "quarantine"))
