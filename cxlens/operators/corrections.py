"""Bring scores that the source corrected after loading into the stored surveys.

The regular load only inserts, so a staged row with a known id never changes a survey. This job applies such rows
as the next version of the loaded table: only months with a changed survey are rewritten, and the log row commits
table and change log together.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cxlens.functions import kpi
from cxlens.operators.ingest import LOG_SCHEMA, NPS_COLUMNS, NpsTable, read_or_empty
from cxlens.sources import layout
from cxlens.sources.tables import NPS_STAGING

PROCESS = "NPS_CORRECTIONS"
CHANGES = T.StructType([
    T.StructField("survey_id", T.LongType()), T.StructField("date_id", T.LongType()), T.StructField("old_score", T.IntegerType()),
    T.StructField("new_score", T.IntegerType()), T.StructField("landed_at", NPS_STAGING["received_at"].dataType),
])


def survey_changes(nps: DataFrame, staging: DataFrame) -> DataFrame:
    """Stored surveys whose score or category a staged row corrects: ``survey_id, date_id, old_score, new_score, landed_at``.

    Of a survey's staged rows with a valid score the latest landing counts, ties go to the highest score.
    """
    latest = (
        staging.where("survey_id is not null and nps_score between 0 and 10")
        .groupBy("survey_id").agg(F.max(F.struct("received_at", "nps_score")).alias("latest"))
    )
    new = F.col("latest.nps_score")
    same = F.col("nps_score").eqNullSafe(new) & F.col("category").eqNullSafe(kpi.classify_nps(new))
    return nps.select("survey_id", "date_id", "nps_score", "category").join(latest, "survey_id").where(~same).select(
        "survey_id", "date_id", F.col("nps_score").alias("old_score"), new.alias("new_score"), F.col("latest.received_at").alias("landed_at"))


def change_log(target: NpsTable) -> DataFrame:
    """Every correction applied so far, with the table version that applied it."""
    committed = target.log().where(F.col("process") == PROCESS).select(F.col("table_version").alias("version"))
    changes = read_or_empty(target.spark, f"{target.folder}/corrections", T.StructType([*CHANGES.fields, T.StructField("version", T.IntegerType())]))
    return changes.join(committed, "version", "left_semi")


def apply_corrections(target: NpsTable, staging: DataFrame, run_at: datetime | None = None) -> DataFrame:
    """Apply all corrections of the staging feed; returns the stored surveys as they are then.

    No survey comes or goes, and columns other than score and category stay. If nothing is to be corrected, as
    in a second run, no version is written. KPI tables kept by ``refresh.load_and_refresh`` don't follow; rebuild them.
    """
    spark, version = target.spark, target.current_version()
    path = f"{target.folder}/corrections/version={version + 1}"
    survey_changes(target.read(version), staging).write.mode("overwrite").parquet(path)
    changes = spark.read.schema(CHANGES).parquet(path)
    months = [r.month for r in changes.select(layout.year_month(F.col("date_id")).alias("month")).distinct().collect()]
    if not months:
        return target.read(version)
    score = changes.select("survey_id", "new_score").distinct()
    corrected = target.read(version, months).join(score, "survey_id", "left").withColumns({
        "nps_score": F.coalesce("new_score", "nps_score"),
        "category": F.when(F.col("new_score").isNotNull(), kpi.classify_nps(F.col("new_score"))).otherwise(F.col("category")),
    })
    target.write_months(version + 1, version, corrected.select(*NPS_COLUMNS), months)
    row = (PROCESS, run_at or datetime.now(), changes.count(), version + 1)
    spark.createDataFrame([row], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(target.log_path)
    return target.read(version + 1)
