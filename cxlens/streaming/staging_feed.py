"""Structured Streaming jobs over the NPS staging feed.

The feed is a folder (or glob) of Parquet files that land over time, each holding staged rows
in landing (``received_at``) order. Three jobs read it as a stream:

* ``StreamLoad``: append new valid surveys to the NPS fact as rows land. Each micro-batch keeps
  the earliest landing of each survey id, drops ids already in the table, and writes its rows,
  its rejects and its log row into folders named by the batch id. A batch that is replayed
  after a crash rewrites the same folders, and the checkpoint's progress stops committed
  batches from running again, so a restart neither loses nor doubles rows or log rows.
* ``running_nps_by_channel_day``: NPS per answer day and channel. Each micro-batch keeps the
  earliest landing of each survey id, drops ids counted before, and appends its partial counts,
  which the result view sums. No row is dropped for landing late: nothing is keyed on a
  watermark, so an answer landing weeks after it was given still counts on its answer day.
* ``landing_monitor``: rows landed, rejected and landing late per landing day, as partial
  counts per micro-batch summed by the result view.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import StreamingQueryException

from cxlens.functions import kpi
from cxlens.operators.ingest import NPS_COLUMNS, PROCESS, channel_key, not_seen, read_or_empty
from cxlens.sources.tables import NPS, NPS_STAGING, Star

def read_feed(spark: SparkSession, feed: str, files_per_batch: int | None = None) -> DataFrame:
    """The staging feed as a stream, with the staging schema (never inferred)."""
    reader = spark.readStream.schema(NPS_STAGING)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(feed)


def _lookups(staged: DataFrame, star: Star) -> DataFrame:
    """Staged rows with flags for a known customer, a known channel and a calendar day."""
    cust = star.customers.select("customer_id", F.lit(True).alias("_known_customer")).dropDuplicates(["customer_id"])
    ch = star.channels.select(channel_key(F.col("channel")).alias("_ck"), "channel_id").dropDuplicates(["_ck"])
    days = star.calendar.select(F.col("date_id").alias("_day"), F.lit(True).alias("_known_day"))
    return (
        staged.join(cust, "customer_id", "left")
        .withColumn("_ck", channel_key(F.col("channel")))
        .join(ch, "_ck", "left")
        .withColumn("_day", kpi.date_key_of(F.col("responded_at")))
        .join(days, "_day", "left")
    )


def feed_reject_reason() -> Column:
    """First rule a looked-up staged row breaks, NULL when it conforms."""
    return (
        F.when(F.col("survey_id").isNull(), F.lit("null_id"))
        .when(F.col("_known_day").isNull(), F.lit("date_outside_calendar"))
        .when(~F.coalesce(F.col("nps_score").between(0, 10), F.lit(False)), F.lit("bad_score"))
        .when(F.col("_known_customer").isNull(), F.lit("unknown_customer"))
        .when(F.col("channel_id").isNull(), F.lit("unknown_channel"))
    )


def _fact_rows(df: DataFrame) -> DataFrame:
    return df.select(
        "survey_id", "customer_id", "channel_id", kpi.date_key_of(F.col("responded_at")).alias("date_id"),
        "nps_score", kpi.classify_nps(F.col("nps_score")).alias("category"),
        F.trim(F.col("comment")).alias("comment"), "product", F.col("responded_at").alias("sent_at"),
    )


LOG_SCHEMA = T.StructType([
    T.StructField("process", T.StringType()), T.StructField("run_at", T.TimestampNTZType()),
    T.StructField("rows_inserted", T.LongType()), T.StructField("batch_id", T.LongType()),
])


@dataclass
class StreamLoad:
    """Continuous load of the staging feed into an NPS table folder.

    ``base`` is the stored fact the folder starts from; appended rows live in
    ``folder/appended/batch=N``, rejects in ``folder/quarantine/batch=N`` and one log row per
    micro-batch in ``folder/load_log/batch=N``. Progress is kept in ``folder/_progress``.
    """

    star: Star
    folder: str
    process: str = PROCESS

    @property
    def spark(self) -> SparkSession:
        return self.star.nps.sparkSession

    def _appended(self) -> DataFrame:
        schema = T.StructType(list(NPS.fields) + [T.StructField("batch", T.LongType())])
        return read_or_empty(self.spark, f"{self.folder}/appended", schema)

    def table(self) -> DataFrame:
        """The NPS fact as it stands: stored rows plus every committed micro-batch."""
        return self.star.nps.select(*NPS_COLUMNS).unionByName(self._appended().select(*NPS_COLUMNS))

    def log(self) -> DataFrame:
        schema = T.StructType(list(LOG_SCHEMA.fields) + [T.StructField("batch", T.LongType())])
        return read_or_empty(self.spark, f"{self.folder}/load_log", schema).select(*LOG_SCHEMA.fieldNames())

    def quarantine(self) -> DataFrame:
        schema = T.StructType(list(NPS_STAGING.fields) + [T.StructField("reject_reason", T.StringType()),
                                                          T.StructField("batch", T.LongType())])
        return read_or_empty(self.spark, f"{self.folder}/quarantine", schema).drop("batch")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        looked = _lookups(batch, self.star).withColumn("reject_reason", feed_reject_reason())
        looked = looked.persist()
        try:
            looked.where(F.col("reject_reason").isNotNull()).select(*NPS_STAGING.fieldNames(), "reject_reason") \
                .write.mode("overwrite").parquet(f"{self.folder}/quarantine/batch={batch_id}")
            earliest = kpi.pick_per_group(
                looked.where(F.col("reject_reason").isNull()), ["survey_id"], ["received_at"], latest=False)
            stored = self.star.nps.select("survey_id").unionByName(
                self._appended().where(F.col("batch") != batch_id).select("survey_id"))
            new_rows = _fact_rows(not_seen(earliest, stored))
            path = f"{self.folder}/appended/batch={batch_id}"
            new_rows.write.mode("overwrite").parquet(path)
            inserted = self.spark.read.schema(NPS).parquet(path).count()
            row = self.spark.createDataFrame([(self.process, datetime.now(), inserted, batch_id)], LOG_SCHEMA)
            row.coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/load_log/batch={batch_id}")
        finally:
            looked.unpersist()

    def run(self, feed: str, files_per_batch: int | None = None, max_batches: int | None = None) -> None:
        """Process everything that has landed, then stop (``availableNow``).

        ``max_batches`` stops after that many micro-batches of this run, as a stop in the middle
        of the feed would; running again resumes from the saved progress.
        """
        stream = read_feed(self.spark, feed, files_per_batch)
        seen = {"n": 0}

        def handle(batch: DataFrame, batch_id: int) -> None:
            if max_batches is not None and seen["n"] >= max_batches:
                raise _StopRequested()
            self.process_batch(batch, batch_id)
            seen["n"] += 1

        query = (
            stream.writeStream.foreachBatch(handle)
            .option("checkpointLocation", f"{self.folder}/_progress")
            .trigger(availableNow=True).start()
        )
        try:
            query.awaitTermination()
        except StreamingQueryException as error:
            if max_batches is None or _StopRequested.__name__ not in str(error):
                raise
        finally:
            query.stop()


class _StopRequested(RuntimeError):
    """Raised inside a micro-batch to stop a run before the batch does any work."""


def _partials_run(spark: SparkSession, stream: DataFrame, folder: str, per_batch) -> None:
    """Run ``stream`` to the end of what has landed, writing ``per_batch`` of each micro-batch."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        per_batch(batch).write.mode("overwrite").parquet(f"{folder}/partials/batch={batch_id}")

    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{folder}/_progress")
        .trigger(availableNow=True).start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def running_nps_by_channel_day(star: Star, feed: str, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Run the running-NPS stream over what has landed; return the summed result.

    Rows count with a survey id, an answer time, a 0-10 score and a known channel. Each survey
    id counts once, at its earliest landing: a micro-batch keeps the earliest landing of each id
    it holds and drops ids already counted by earlier batches (kept per batch in
    ``folder/ids``), then appends its partial counts per (answer day, channel).
    """
    spark = star.nps.sparkSession
    ch = star.channels.select(channel_key(F.col("channel")).alias("_ck"), F.col("channel").alias("channel_name"))
    valid = (
        read_feed(spark, feed, files_per_batch)
        .where(F.col("survey_id").isNotNull() & F.col("responded_at").isNotNull() & F.col("channel").isNotNull()
               & F.col("nps_score").between(0, 10))
        .withColumn("_ck", channel_key(F.col("channel")))
        .join(ch, "_ck")
    )
    ids_schema = T.StructType([T.StructField("survey_id", T.LongType()), T.StructField("batch", T.LongType())])

    def handle(batch: DataFrame, batch_id: int) -> None:
        earliest = kpi.pick_per_group(batch, ["survey_id"], ["received_at"], latest=False)
        counted = read_or_empty(spark, f"{folder}/ids", ids_schema).where(F.col("batch") != batch_id).select("survey_id")
        fresh = not_seen(earliest, counted)
        ids_path = f"{folder}/ids/batch={batch_id}"
        fresh.select("survey_id", F.to_date("responded_at").alias("day"), F.col("channel_name").alias("channel"), "nps_score") \
            .write.mode("overwrite").parquet(ids_path)
        rows = spark.read.parquet(ids_path)
        rows.groupBy("day", "channel").agg(
            F.count(F.lit(1)).alias("surveys"),
            F.count_if(F.col("nps_score") >= 9).alias("promoters"),
            F.count_if(F.col("nps_score") <= 6).alias("detractors"),
        ).write.mode("overwrite").parquet(f"{folder}/partials/batch={batch_id}")

    query = (
        valid.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{folder}/_progress")
        .trigger(availableNow=True).start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return running_nps_result(spark, folder)


def running_nps_result(spark: SparkSession, folder: str) -> DataFrame:
    parts = spark.read.parquet(f"{folder}/partials")
    g = parts.groupBy("day", "channel").agg(*[F.sum(c).alias(c) for c in ("surveys", "promoters", "detractors")])
    return g.select("day", "channel", "surveys", "promoters", "detractors",
                    kpi.nps_value(F.col("promoters"), F.col("detractors"), F.col("surveys")).alias("nps"))


def landing_monitor(star: Star, feed: str, folder: str, late_days: int = 7, files_per_batch: int | None = None) -> DataFrame:
    """Run the landing monitor over what has landed; return rows landed, rejected, late per day."""
    spark = star.nps.sparkSession
    stream = read_feed(spark, feed, files_per_batch)

    def per_batch(batch: DataFrame) -> DataFrame:
        looked = _lookups(batch, star)
        rejected = (
            F.col("survey_id").isNull() | F.col("responded_at").isNull()
            | ~F.coalesce(F.col("nps_score").between(0, 10), F.lit(False))
            | F.col("_known_customer").isNull() | F.col("channel_id").isNull()
        )
        late = F.col("received_at") > F.col("responded_at") + F.expr(f"INTERVAL {late_days} DAYS")
        return looked.groupBy(F.to_date("received_at").alias("landing_day")).agg(
            F.count(F.lit(1)).alias("landed"),
            F.count_if(rejected).alias("rejected"),
            F.count_if(F.coalesce(late, F.lit(False))).alias("late"),
        )

    _partials_run(spark, stream, folder, per_batch)
    parts = spark.read.parquet(f"{folder}/partials")
    return parts.groupBy("landing_day").agg(*[F.sum(c).alias(c) for c in ("landed", "rejected", "late")])
