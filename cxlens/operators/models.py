"""Predictive jobs: a dissatisfaction classifier for CSAT cases and a contact-volume forecast.

Both train on the cluster with DataFrame operations (Spark ML for the classifier, grouped
least-squares sums for the forecast); no training data is collected to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cxlens.operators.contacts import normalise_reason
from cxlens.sources.layout import within_days
from cxlens.sources.tables import Star

_INPUTS = ["reason_key", "channel_key", "resolved_key", "log_minutes", "minutes_unknown"]
# Places in the weight vector. Reasons are partly free text, so they are hashed instead of listed.
_HASHED_FEATURES = 2**14


def _case_features(csat: DataFrame, channels: DataFrame) -> DataFrame:
    """Model inputs of each CSAT case: reason, channel, resolution flag and time (never the score)."""
    ch = channels.select("channel_id", "channel")
    minutes = F.col("resolution_min")
    return (
        csat.join(ch, "channel_id", "left")
        .select(
            "csat_id", "date_id", "csat_score",
            F.coalesce(normalise_reason(F.col("reason")), F.lit("(none)")).alias("reason_key"),
            F.coalesce(F.col("channel"), F.lit("(none)")).alias("channel_key"),
            F.coalesce(F.col("resolved").cast("string"), F.lit("(none)")).alias("resolved_key"),
            F.log1p(F.greatest(F.coalesce(minutes, F.lit(0)), F.lit(0)).cast("double")).alias("log_minutes"),
            F.when(minutes.isNull() | (minutes < 0), 1.0).otherwise(0.0).alias("minutes_unknown"),
        )
    )


def train_dissatisfaction_model(star: Star, cutoff_date_id: int) -> PipelineModel:
    """Fit P(score <= 2) on cases dated before ``cutoff_date_id`` with a valid 1-5 score."""
    train = (
        _case_features(star.csat.where(F.col("date_id") < cutoff_date_id), star.channels)
        .where(F.col("csat_score").between(1, 5))
        .withColumn("label", (F.col("csat_score") <= 2).cast("double"))
    )
    hashed = FeatureHasher(inputCols=_INPUTS, outputCol="features", numFeatures=_HASHED_FEATURES)
    return Pipeline(stages=[hashed, LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)]).fit(train)


def score_dissatisfaction(model: PipelineModel, star: Star, first_date_id: int, last_date_id: int) -> DataFrame:
    """(csat_id, p_dissatisfied) for every case dated in the range, whatever its score."""
    cases = _case_features(
        within_days(star.csat, first_date_id, last_date_id).drop("csat_score")
        .withColumn("csat_score", F.lit(None).cast("int")),
        star.channels,
    )
    scored = model.transform(cases)
    return scored.select("csat_id", F.element_at(vector_to_array("probability"), 2).alias("p_dissatisfied"))


def contact_volume_forecast(star: Star, horizon_days: int | None = None) -> DataFrame:
    """Daily contacts per channel for the calendar month after the last day of history.

    Model per channel: a linear trend over the day index, fitted by grouped least-squares sums,
    times a weekday factor (mean ratio of actual to trend on that weekday). From a channel's first
    contact on, days without contacts count as zero. The forecast dates are generated from each channel's fitted
    row, so no join pairs channels with dates.
    """
    cal = star.small("calendar").select("date_id", "date")
    ch = star.small("channels").select("channel_id", "channel")
    counted = (
        star.contacts.groupBy("date_id", "channel_id").agg(F.count(F.lit(1)).alias("n"))
        .join(cal, "date_id").join(ch, "channel_id").groupBy("channel", "date").agg(F.sum("n").alias("y"))
    )
    spans = counted.groupBy("channel").agg(F.min("date").alias("first"), F.max("date").alias("last")).withColumn(
        "last", F.max("last").over(Window.partitionBy()))
    daily = (
        spans.select("channel", F.explode(F.sequence("first", "last")).alias("date"))
        .join(counted, ["channel", "date"], "left").fillna(0, ["y"])
        .withColumn("t", F.unix_date("date").cast("double"))
    )
    fit = daily.groupBy("channel").agg(
        F.count(F.lit(1)).alias("n"), F.sum("t").alias("st"), F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"), F.sum(F.col("t") * F.col("y")).alias("sty"),
        F.max("date").alias("last_date"),
    )
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    fit = fit.withColumn("slope", slope).withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("st")) / F.col("n"))
    trend = F.greatest(F.col("intercept") + F.col("slope") * F.col("t"), F.lit(1e-9))
    factors = (
        daily.join(fit.select("channel", "slope", "intercept"), "channel")
        .withColumn("ratio", F.col("y") / trend)
        .groupBy("channel", F.dayofweek("date").alias("dow")).agg(F.avg("ratio").alias("factor"))
    )
    last = F.max("last_date").over(Window.partitionBy())
    start = F.date_add(F.col("horizon_last"), 1)
    fit = fit.withColumn("horizon_last", last)
    if horizon_days is None:
        end = F.last_day(start)
    else:
        end = F.date_add(F.col("horizon_last"), horizon_days)
    days = fit.select("channel", "slope", "intercept", F.explode(F.sequence(start, end)).alias("date"))
    out = (
        days.withColumn("t", F.unix_date("date").cast("double"))
        .join(factors, (days.channel == factors.channel) & (F.dayofweek(days.date) == factors.dow), "left")
        .select(
            days.channel, days.date, F.date_format(days.date, "EEEE").alias("weekday"),
            F.greatest((F.col("intercept") + F.col("slope") * F.col("t")) * F.coalesce(F.col("factor"), F.lit(1.0)),
                       F.lit(0.0)).alias("forecast_contacts"),
        )
    )
    return out


def save_model(model: PipelineModel, path: str) -> None:
    model.write().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
