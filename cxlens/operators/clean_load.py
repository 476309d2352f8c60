"""Load exported facts into a star that keeps its constraints, with a quarantine and a log.

Every run writes a folder of its own: the good rows of each fact by month and the rejected rows
with their reasons. It is published by its log rows, written last, so a run that stops or is
refused leaves the tables published before as they were.
"""

from __future__ import annotations

import uuid
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cxlens.operators import quality
from cxlens.operators.ingest import read_or_empty, remove_written
from cxlens.session import dealt
from cxlens.sources import layout
from cxlens.sources.tables import LOAD_LOG, PRIMARY_KEYS, TABLES, Star

# Name of each fact's table in a star, by stored name.
FACTS = {stored: name for name, (stored, _) in TABLES.items() if stored in quality.FACTS}

CLEAN_LOG = T.StructType([*LOAD_LOG.fields, T.StructField("table_name", T.StringType()), T.StructField("run", T.StringType())])


def load_log(spark: SparkSession, folder: str) -> DataFrame:
    """One row per fact and finished run: ``process, run_at, rows_inserted, table_name, run``."""
    return read_or_empty(spark, f"{folder}/load_log", CLEAN_LOG)


def run_tables(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The clean facts that one run wrote."""
    return {name: layout.read_fact_layout(spark, f"{path}/{stored}", name).drop("year_month") for stored, name in FACTS.items()}


def published_star(star: Star, folder: str) -> Star:
    """The star with the clean facts of the last finished run."""
    spark = star.customers.sparkSession
    run = load_log(spark, folder).agg(F.max_by("run", "run_at")).first()[0]
    if run is None:
        raise ValueError(f"no finished load in {folder}")
    return star.replace(**run_tables(spark, f"{folder}/{run}"))


def load_clean_star(star: Star, folder: str, process: str = "STAR_CLEAN_LOAD") -> DataFrame:
    """Split each fact into clean and rejected rows, check the clean star and publish it.

    Equal rows are one row. Raises ``StarIntegrityError`` if the clean facts still break a key, a link,
    a score range or a text limit; nothing of the run stays then. Returns one row per different row:
    ``table_name, row_id, year_month, reject_reason`` (NULL if loaded).
    """
    spark = star.customers.sparkSession
    run = f"run-{uuid.uuid4().hex[:12]}"
    path = f"{folder}/{run}"
    for stored, name in FACTS.items():
        rows = dealt(quality.with_reject_reason(star, stored), PRIMARY_KEYS[stored]).distinct()
        layout.write_fact_layout(rows.where("reject_reason IS NULL").drop("reject_reason"), name, f"{path}/{stored}")
        rows.where("reject_reason IS NOT NULL").write.parquet(f"{path}/quarantine/{stored}")
    clean = run_tables(spark, path)
    try:
        quality.assert_clean(quality.star_integrity_report(star.replace(**clean)).where(F.col("table_name").isin(*FACTS)))
    except quality.StarIntegrityError:
        remove_written(spark, path)
        raise
    finished = datetime.now()
    entries = [(process, finished, clean[name].count(), stored, run) for stored, name in FACTS.items()]
    spark.createDataFrame(entries, CLEAN_LOG).coalesce(1).write.mode("append").parquet(f"{folder}/load_log")

    def outcome(rows: DataFrame, stored: str, reason) -> DataFrame:
        return rows.select(F.lit(stored).alias("table_name"), F.col(PRIMARY_KEYS[stored]).alias("row_id"),
                           layout.year_month(F.col("date_id")).alias("year_month"), reason.alias("reject_reason"))

    loaded = [outcome(clean[name], stored, F.lit(None).cast("string")) for stored, name in FACTS.items()]
    rejected = [outcome(spark.read.parquet(f"{path}/quarantine/{stored}"), stored, F.col("reject_reason")) for stored in FACTS]
    return reduce(DataFrame.unionByName, loaded + rejected)
