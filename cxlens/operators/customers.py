"""Customer care jobs: erase those who left, and draw those to invite to a survey."""

from __future__ import annotations

import uuid
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cxlens.operators.ingest import read_or_empty
from cxlens.sources import layout
from cxlens.sources.tables import TABLES, Star

ERASURE_LOG = "run string, finished_at timestamp, table_name string, erased_rows long"

# Tables with rows about customers, by their name in a star.
ABOUT_CUSTOMERS = ["nps", "csat", "contacts", "nps_staging"]

# Parts that the customers of a stratum are dealt to by chance; only one part of each is ever sorted.
DRAW_PARTS = 4096


def erasure_log(star: Star, folder: str) -> DataFrame:
    """Rows erased per table and finished run."""
    schema = star.customers.sparkSession.createDataFrame([], ERASURE_LOG).schema
    return read_or_empty(star.customers.sparkSession, f"{folder}/erasure_log", schema)


def erased_star(star: Star, folder: str) -> Star:
    """The star with the five tables of the last finished erasure in ``folder``."""
    spark = star.customers.sparkSession
    run = erasure_log(star, folder).agg(F.max_by("run", "finished_at")).first()[0]
    if run is None:
        raise ValueError(f"no finished erasure in {folder}")
    return star.replace(**{name: spark.read.schema(TABLES[name][1]).parquet(f"{folder}/{run}/{TABLES[name][0]}")
                           for name in ["customers", *ABOUT_CUSTOMERS]})


def erase_former_customers(star: Star, folder: str) -> Star:
    """Write the star without a trace of customers whose ``active`` is false; returns it as published.

    Their own rows go. Rows about them stay, so KPIs per day and channel do too, but lose customer number and comment.
    The run's log rows, written last, publish all five tables at once. They and the tables hold no erased value;
    the tables read are left to their owner to delete.
    """
    spark = star.customers.sparkSession
    run = f"run-{uuid.uuid4().hex[:12]}"
    former = star.customers.where("active = false and customer_id is not null").select("customer_id").distinct()
    tables = {"customers": star.customers.join(former, "customer_id", "left_anti")}
    for name in ABOUT_CUSTOMERS:
        rows = getattr(star, name).join(former.withColumn("former", F.lit(True)), "customer_id", "left")
        hidden = [c for c in ("customer_id", "comment") if c in rows.columns]
        tables[name] = rows.withColumns({c: F.when(F.col("former").isNull(), F.col(c)) for c in hidden})
    erased = []
    for name, rows in tables.items():
        stored, schema = TABLES[name]
        path = f"{folder}/{run}/{stored}"
        rows = rows.select(*schema.fieldNames())
        if name in layout.SORT_KEYS:
            layout.write_fact_layout(rows, name, path)
        else:
            rows.write.parquet(path)
        held = [t.agg(F.count("customer_id")).first()[0] for t in (getattr(star, name), spark.read.schema(schema).parquet(path))]
        erased.append((run, stored, held[0] - held[1]))
    finished = datetime.now()
    spark.createDataFrame([(run, finished, stored, n) for run, stored, n in erased], ERASURE_LOG).coalesce(1) \
        .write.mode("append").parquet(f"{folder}/erasure_log")
    return erased_star(star, folder)


def customer_references(star: Star) -> DataFrame:
    """What each row about a customer still tells: ``table_name, row_id, customer_id, comment``."""
    def of(name: str) -> DataFrame:
        stored, schema = TABLES[name]
        comment = F.col("comment") if "comment" in schema.fieldNames() else F.lit(None).cast("string")
        return getattr(star, name).select(F.lit(stored).alias("table_name"), F.col(schema.fieldNames()[0]).alias("row_id"), "customer_id",
                                          comment.alias("comment"))

    return reduce(DataFrame.unionByName, map(of, ABOUT_CUSTOMERS))


def survey_invitation_sample(star: Star, surveyed_since: int, seed: int, one_in: int = 10) -> DataFrame:
    """Draw one in ``one_in`` customers of every segment, rounded up: ``customer_id, segment``.

    Drawn from are active customers without a survey on or after the day key ``surveyed_since``. Spellings of a segment
    that differ in case, outer white space or the encoding of accents are one; customers without any are one too. A
    customer's chance number depends on ``seed`` and ``customer_id`` only, so a draw can be repeated.

    The customers with the lowest numbers are drawn. Counts per part of the number range tell in which part a
    segment's draw ends; customers are ranked in that part alone.
    """
    surveyed = star.nps.where(F.col("date_id") >= surveyed_since).select("customer_id")
    plain = F.lower(F.regexp_replace("segment", r"^\s+|\s+$", ""))
    chance = F.xxhash64(F.lit(seed).cast("long"), "customer_id")
    eligible = (
        star.customers.where("active = true and customer_id is not null").join(surveyed, "customer_id", "left_anti")
        .groupBy("customer_id").agg(F.min("segment").alias("segment"))
        .select("customer_id", "segment", F.coalesce(F.concat(F.lit("="), plain), F.lit("")).alias("stratum"), chance.alias("chance"))
        .withColumns({"stratum": F.collate("stratum", "UNICODE"), "part": F.pmod("chance", F.lit(DRAW_PARTS))})
    )
    ordered = Window.partitionBy("stratum").orderBy("part")
    parts = eligible.groupBy("stratum", "part").agg(F.count(F.lit(1)).alias("n")).select(
        "stratum", "part", "n", (F.sum("n").over(ordered) - F.col("n")).alias("before"),
        F.ceil(F.sum("n").over(Window.partitionBy("stratum")) / one_in).alias("wanted"))
    dealt = eligible.join(parts.where("before < wanted"), ["stratum", "part"])
    whole = F.col("before") + F.col("n") <= F.col("wanted")
    rank = F.row_number().over(Window.partitionBy("stratum", "part").orderBy("chance", "customer_id"))
    last = dealt.where(~whole).withColumn("rank", rank).where("before + rank <= wanted")
    return dealt.where(whole).select("customer_id", "segment").unionByName(last.select("customer_id", "segment"))
