"""Model jobs: root-cause filling and forecasts from the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.functions.identifiers import cell_from_index
from cellwatch.operators import context as C
from cellwatch.operators import models as M
from cellwatch.operators import versions as V
from cellwatch.operators.enrich import filter_radio_equipment
from cellwatch.operators.tickets import daily_counts_zero_filled, kpi_only
from cellwatch.plans import inputs
from cellwatch.session import checkpoint_root


def ticket_features(spark: SparkSession, folder: str) -> DataFrame:
    """Current radio tickets with their decoded cell and the KPI values at report time."""
    latest = filter_radio_equipment(V.latest_version(inputs.tickets(spark, folder).drop("description")))
    tickets = latest.withColumn("cell", cell_from_index("equipment_index")).withColumn(
        "root_cause", F.when(~F.col("root_cause").isin("NA", "N/A", ""), F.col("root_cause")))
    context = C.ticket_kpi_context(tickets, inputs.kpi(spark, folder))
    return tickets.join(context, ["ticket_id", "reported", "cell"], "left")


def root_cause_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Every current radio ticket with its root cause, filled by the model where missing."""
    # Training passes over the rows several times; a reliable checkpoint keeps
    # them on the shared file system instead of recomputing the joins each pass.
    checkpoint_root(spark)
    kept = ["ticket_id", "reported", "cell", "degraded_kpi", "equipment_type", "alarm_count"]
    features = [*M.CATEGORICAL_FEATURES, *M.NUMERIC_FEATURES, "root_cause"]
    rows = ticket_features(spark, folder).select(*dict.fromkeys(kept + features)).checkpoint(eager=True)
    return M.fill_root_cause(M.train_root_cause_model(rows), rows, kept)


def ticket_volume_forecast(spark: SparkSession, folder: str, horizon: int = 7) -> DataFrame:
    """Daily KPI-ticket counts per province for the next ``horizon`` days."""
    rows = kpi_only(inputs.enriched(spark, folder)).where(F.col("province").isNotNull())
    daily = daily_counts_zero_filled(rows, ["province"]).withColumnRenamed("tickets", "value")
    return M.daily_forecast(daily, "province", horizon).withColumnRenamed("forecast", "forecast_tickets")


def kpi_traffic_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Carried traffic for every hour of the next day, per cell."""
    return M.hourly_forecast(inputs.kpi(spark, folder), "cell", "tch_traffic_erl") \
        .withColumnRenamed("forecast", "forecast_traffic_erl")
