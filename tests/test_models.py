"""Held-out accuracy of the classifier and the forecasts."""

import datetime as dt
import random

from pyspark.sql import functions as F

from cellwatch.operators import models as M
from cellwatch.operators.tickets import daily_counts_zero_filled, kpi_only
from cellwatch.plans import inputs, models


def _split(df, key="ticket_id"):
    bucket = F.pmod(F.xxhash64(key), F.lit(5))
    return df.where(bucket != 0), df.where(bucket == 0)


def test_classifier_learns_a_clear_rule(spark):
    # Made-up tickets whose root cause follows from the KPI name and the alarm count.
    rnd = random.Random(7)
    kpis = ["A_Rate", "B_Rate", "C_Rate", "D_Rate"]
    rows = []
    for i in range(2000):
        k = rnd.choice(kpis)
        alarms = rnd.randint(0, 9)
        cause = {"A_Rate": "Power", "B_Rate": "Transmission", "C_Rate": "Weather"}.get(
            k, "Hardware" if alarms >= 5 else "Software")
        rows.append((str(i), k, rnd.choice(["BTS", "NODEB"]), "Minor", alarms,
                     rnd.choice([None, 90.0 + rnd.random()]), None, None, cause))
    df = spark.createDataFrame(rows, "ticket_id string, degraded_kpi string, equipment_type string, "
                                     "severity string, alarm_count long, tch_availability double, "
                                     "tch_drop_rate double, tch_traffic_erl double, root_cause string")
    train, test = _split(df)
    model = M.train_root_cause_model(train, max_iter=100)
    pred = M.predict_root_cause(model, test)
    acc = pred.select(F.avg((F.col("predicted_root_cause") == F.col("root_cause")).cast("double"))).first()[0]
    assert acc > 0.95


def test_classifier_is_no_worse_than_majority_on_the_feed(spark, sf001):
    rows = models.ticket_features(spark, sf001).where(F.col("root_cause").isNotNull())
    train, test = _split(rows)
    model = M.train_root_cause_model(train, max_iter=30)
    pred = M.predict_root_cause(model, test)
    acc = pred.select(F.avg((F.col("predicted_root_cause") == F.col("root_cause")).cast("double"))).first()[0]
    top = train.groupBy("root_cause").count().orderBy(F.desc("count")).first().root_cause
    base = test.select(F.avg((F.col("root_cause") == F.lit(top)).cast("double"))).first()[0]
    assert acc >= base - 0.03


def test_fill_keeps_known_root_causes(spark, sf0001):
    out = models.root_cause_classifier(spark, sf0001)
    assert out.where(~F.col("was_missing") & (F.col("root_cause_filled") != F.col("root_cause"))).count() == 0
    assert out.where(F.col("root_cause_filled").isNull()).count() == 0
    assert out.select("ticket_id").distinct().count() == out.count()


def test_ticket_forecast_beats_last_value_on_held_out_week(spark, sf001):
    rows = kpi_only(inputs.enriched(spark, sf001)).where(F.col("province").isNotNull())
    daily = daily_counts_zero_filled(rows, ["province"]).withColumnRenamed("tickets", "value")
    last = daily.groupBy("province").agg(F.max("day").alias("end"))
    d = daily.join(last, "province")
    history = d.where(F.col("day") <= F.date_sub("end", 7)).drop("end")
    actual = d.where(F.col("day") > F.date_sub("end", 7)).select("province", "day", "value")
    fc = M.daily_forecast(history, "province", 7).join(actual, ["province", "day"])
    naive = history.groupBy("province").agg(F.max_by("value", "day").alias("naive"))
    scored = fc.join(naive, "province").agg(
        F.avg(F.abs(F.col("forecast") - F.col("value"))).alias("mae"),
        F.avg(F.abs(F.col("naive") - F.col("value"))).alias("naive_mae")).first()
    assert scored.mae <= scored.naive_mae


def test_traffic_forecast_beats_persistence_on_held_out_day(spark, sf001):
    kpi = inputs.kpi(spark, sf001)
    last = kpi.where(F.col("ts").isNotNull()).groupBy("cell").agg(F.max(F.to_date("ts")).alias("end"))
    k = kpi.join(last, "cell")
    history = k.where(F.to_date("ts") < F.col("end")).drop("end")
    actual = (k.where(F.to_date("ts") == F.col("end"))
              .groupBy("cell", "ts").agg(F.avg("tch_traffic_erl").alias("actual")))
    fc = M.hourly_forecast(history, "cell", "tch_traffic_erl").join(actual, ["cell", "ts"])
    prev = history.select("cell", (F.col("ts") + F.expr("INTERVAL 24 HOURS")).alias("ts"),
                          F.col("tch_traffic_erl").alias("persist"))
    prev = prev.groupBy("cell", "ts").agg(F.avg("persist").alias("persist"))
    scored = fc.join(prev, ["cell", "ts"]).where(F.col("actual").isNotNull() & F.col("persist").isNotNull()
                                                 & ~F.isnan("actual") & ~F.isnan("persist")).agg(
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mae"),
        F.avg(F.abs(F.col("persist") - F.col("actual"))).alias("persist_mae")).first()
    assert scored.mae <= scored.persist_mae


def test_a_stray_date_changes_no_other_forecast(spark):
    # Made-up series: two cells over four weeks, and one row of the second dated 2099.
    days = [(c, dt.date(2024, 3, 1) + dt.timedelta(days=i), float(i % 7 + k)) for k, c in enumerate("ab") for i in range(28)]
    schema = "cell string, day date, value double"

    def forecast(rows):
        return {(r.cell, r.day): r.forecast for r in M.daily_forecast(spark.createDataFrame(rows, schema), "cell", 7).collect()}

    plain = forecast(days)
    assert len(plain) == 14 and forecast(days + [("b", dt.date(2099, 1, 1), 50.0)]) == plain
    assert forecast([]) == {}
