"""Learned and forecast outputs: root-cause classifier, ticket and traffic forecasts.

Training and scoring run on the executors: the classifier is a Spark ML
pipeline (string indexing, one-hot encoding, imputation, multinomial logistic
regression), and the forecasts are DataFrame aggregates over the whole
history of every series, so each province or cell is forecast in parallel.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwatch.functions.values import nan_to_null

CATEGORICAL_FEATURES = ("degraded_kpi", "equipment_type", "severity")
NUMERIC_FEATURES = ("alarm_count", "tch_availability", "tch_drop_rate", "tch_traffic_erl")


def root_cause_pipeline(max_iter: int = 50, reg: float = 0.01) -> Pipeline:
    """Feature preparation and multinomial logistic regression over ``root_cause``."""
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL_FEATURES]
    onehot = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL_FEATURES],
                           outputCols=[f"{c}_vec" for c in CATEGORICAL_FEATURES], handleInvalid="keep")
    assemble = VectorAssembler(
        inputCols=[f"{c}_vec" for c in CATEGORICAL_FEATURES] + [f"{c}_imp" for c in NUMERIC_FEATURES]
        + [f"{c}_missing" for c in NUMERIC_FEATURES], outputCol="features")
    label = StringIndexer(inputCol="root_cause", outputCol="label", handleInvalid="skip")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg,
                            family="multinomial")
    return Pipeline(stages=[*idx, onehot, assemble, label, lr])


def prepare_features(rows: DataFrame) -> DataFrame:
    """Numeric features as doubles, 0 where missing, each with a missing flag beside it."""
    out = rows
    for c in NUMERIC_FEATURES:
        v = nan_to_null(F.col(c).cast("double"))
        out = out.withColumn(f"{c}_imp", F.coalesce(v, F.lit(0.0))) \
            .withColumn(f"{c}_missing", v.isNull().cast("double"))
    return out


def train_root_cause_model(labelled: DataFrame, max_iter: int = 50):
    """Fit the pipeline on rows with a known root cause."""
    return root_cause_pipeline(max_iter).fit(prepare_features(labelled.where(F.col("root_cause").isNotNull())))


def predict_root_cause(model, rows: DataFrame) -> DataFrame:
    """Add ``predicted_root_cause`` and its probability to every row."""
    labels = model.stages[-2].labels
    scored = model.transform(prepare_features(rows))
    to_text = IndexToString(inputCol="prediction", outputCol="predicted_root_cause", labels=labels)
    return to_text.transform(scored).withColumn(
        "prediction_probability", F.array_max(vector_to_array("probability")))


def fill_root_cause(model, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Rows with the root cause filled in by the model where it is missing."""
    pred = predict_root_cause(model, rows)
    return pred.select(*keep, "root_cause", "predicted_root_cause", "prediction_probability",
                       F.coalesce("root_cause", "predicted_root_cause").alias("root_cause_filled"),
                       F.col("root_cause").isNull().alias("was_missing"))


#: Days by which a series may outlast most others; what lies further ahead is a wrong date.
DAYS_AHEAD = 7


def _seasonal_profile(rows: DataFrame, key: str, season: Column, half_life: float) -> DataFrame:
    """(key, last_day, season -> mean and samples, level) from (key, day, value), in one pass over all of it.

    A value's weight doubles with every ``half_life`` days that it is younger, so old
    history counts little but is never cut off.  Days are counted back from the last one that half of the series reach,
    and rows over ``DAYS_AHEAD`` days later are left out, so a stray date harms no forecast.
    """
    ends = rows.groupBy(key).agg(F.max("day").alias("day"))
    newest = F.lit(ends.agg(F.expr("percentile_disc(0.5) within group (order by datediff(day, date'1970-01-01'))")).first()[0])
    age = newest - F.datediff("day", F.lit("1970-01-01").cast("date"))
    rows, weight = rows.where(age >= -DAYS_AHEAD), F.pow(F.lit(2.0), -age / F.lit(half_life))
    known = F.col("value").isNotNull()
    sums = rows.groupBy(key, season.alias("season")).agg(
        F.max("day").alias("last_day"), F.count("value").alias("samples"),
        F.sum(F.when(known, weight)).alias("w"), F.sum(weight * F.col("value")).alias("wv"))
    return sums.groupBy(key).agg(
        F.max("last_day").alias("last_day"), F.try_divide(F.sum("wv"), F.sum("w")).alias("level"),
        F.map_from_entries(F.collect_list(F.struct("season", F.struct(
            F.try_divide("wv", "w").alias("mean"), "samples")))).alias("profile"))


def _forecast(season: Column) -> list[Column]:
    found = F.element_at("profile", season)
    return [F.coalesce(found["mean"], "level").alias("forecast"), F.coalesce(found["samples"], F.lit(0)).alias("samples")]


def daily_forecast(daily: DataFrame, key: str, horizon: int = 7, half_life: float = 28.0) -> DataFrame:
    """Next ``horizon`` days per key: weighted mean of the same weekday over the whole history.

    ``daily`` holds (key, day, value) with one row per day of each key's span.
    Each key's history ends on its own last day; days before that span count as
    absent, not zero.
    """
    profile = _seasonal_profile(daily, key, F.dayofweek("day"), half_life)
    future = profile.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")) \
        .withColumn("day", F.date_add("last_day", F.col("step")))
    return future.select(key, "day", "step", *_forecast(F.dayofweek("day")))


def hourly_forecast(hourly: DataFrame, key: str, value: str, half_life: float = 7.0) -> DataFrame:
    """Next day's 24 hours per key: weighted mean of the same hour over the whole history."""
    rows = hourly.where(F.col("ts").isNotNull()).select(
        key, F.to_date("ts").alias("day"), F.hour("ts").alias("hour"), nan_to_null(F.col(value)).alias("value"))
    hours = _seasonal_profile(rows, key, F.col("hour"), half_life).select(
        "*", F.date_add("last_day", 1).alias("next"), F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    ts = F.make_timestamp_ntz(F.year("next"), F.month("next"), F.dayofmonth("next"), F.col("hour"), F.lit(0), F.lit(0))
    return hours.select(key, ts.alias("ts"), *_forecast(F.col("hour")))
