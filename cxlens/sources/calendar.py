"""Build the calendar dimension from a date range.

One row per day with the attributes reports group by: the ``yyyymmdd`` key, year, month,
quarter, ISO week (weeks start on Monday; week 1 holds the year's first Thursday) and the
English weekday name. Days come from ``spark.range``, so the rows are generated in parallel
across tasks and the dimension is written like any other table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cxlens.sources.tables import CALENDAR


def calendar_columns(day: F.Column) -> list[F.Column]:
    """The calendar attributes of a date column, in the stored column order."""
    return [
        F.date_format(day, "yyyyMMdd").cast("long").alias("date_id"),
        day.alias("date"),
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.quarter(day).alias("quarter"),
        F.weekofyear(day).alias("iso_week"),
        F.date_format(day, "EEEE").alias("weekday"),
    ]


def build_calendar(spark: SparkSession, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Every day from ``start`` to ``end``, both included, with the stored calendar schema."""
    first = dt.date.fromisoformat(str(start))
    last = dt.date.fromisoformat(str(end))
    if last < first:
        raise ValueError(f"calendar end {last} is before its start {first}")
    days = spark.range((last - first).days + 1)
    day = F.date_add(F.lit(first), F.col("id").cast("int"))
    return days.select(calendar_columns(day)).to(CALENDAR)


def calendar_between(bounds: DataFrame) -> DataFrame:
    """The calendar of every day between the ``first`` and ``last`` date of a one-row frame.

    The bounds stay inside the plan (no driver round trip): the single row explodes into its
    days, which is bounded by the length of the span, not by the size of the data behind it.
    """
    day = F.explode(F.sequence(F.col("first"), F.col("last"))).alias("day")
    return bounds.where(F.col("first").isNotNull()).select(day).select(calendar_columns(F.col("day"))).to(CALENDAR)


def fact_calendar(star) -> DataFrame:
    """The calendar covering every day from the earliest to the latest day any fact refers to.

    Rebuilds the dimension from the facts themselves, so a day a fact references but the stored
    calendar lacks (an orphan date key) gets its row. The bounds are one partial aggregate per
    fact (a min and a max per task, combined without shuffling rows).
    """
    facts = [star.nps, star.csat, star.contacts]
    spans = [f.select(F.min("date_id").alias("first"), F.max("date_id").alias("last")) for f in facts]
    union = spans[0]
    for s in spans[1:]:
        union = union.unionByName(s)
    bounds = union.select(*[F.to_date(key.cast("string"), "yyyyMMdd").alias(name)
                            for name, key in (("first", F.min("first")), ("last", F.max("last")))])
    return calendar_between(bounds)
