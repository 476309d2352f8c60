"""Month layout of a fact table: files split by ``year_month`` for fast date-range reads.

``year_month`` (yyyyMM = date_id div 100) is a directory partition, so a read restricted to a
date range lists and opens only the months it asks for (partition pruning), and inside each
month files are range-partitioned and sorted by (date_id, channel_id) or (date_id, customer_id)
so row-group statistics skip the rest. This serves the role secondary indexes on (day, channel)
and (day, customer) would play in a row store.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cxlens.functions import kpi
from cxlens.sources.tables import TABLES, Star, load_star

# Sort order inside each month, matching how the reports probe each fact.
SORT_KEYS = {
    "nps": ["date_id", "channel_id"],
    "csat": ["date_id", "customer_id"],
    "contacts": ["date_id", "channel_id"],
}


# Row ids that end the range key: rows of one day and channel can then be split over tasks.
ROW_IDS = {"nps": "survey_id", "csat": "csat_id", "contacts": "interaction_id"}


def year_month(date_id: Column) -> Column:
    """yyyyMM of a yyyyMMdd key."""
    return F.call_function("div", date_id, F.lit(100)).cast("int")


def in_months(date_id: Column, months: list) -> Column:
    """Whether a day key lies in one of ``months`` (yyyyMM, or None for no key), as ranges a Parquet scan can use."""
    wanted = reduce(or_, (date_id.between(m * 100, m * 100 + 99) for m in months if m is not None), F.lit(False))
    return wanted | date_id.isNull() if None in months else wanted


def within_days(fact: DataFrame, first: int, last: int | None = None) -> DataFrame:
    """A fact's rows with a day key from ``first`` to ``last`` (yyyyMMdd), or without end.

    Of a fact in month layout only those months' folders are opened.
    """
    def inside(column: str, lowest: int, highest: int | None) -> Column:
        return F.col(column) >= lowest if highest is None else F.col(column).between(lowest, highest)

    rows = fact.where(inside("date_id", first, last))
    return rows.where(inside("year_month", first // 100, last and last // 100)) if "year_month" in fact.columns else rows


def with_year_month(df: DataFrame) -> DataFrame:
    return df.withColumn("year_month", year_month(F.col("date_id")))


def write_fact_layout(df: DataFrame, table: str, path: str, mode: str = "overwrite") -> None:
    """Write a fact split by month of ``date_id``; content unchanged (NULL keys kept).

    Rows are range-partitioned on (year_month, sort keys, row id) so a large month, day or
    channel spreads over many tasks instead of landing in one, then sorted inside each task. Bloom
    filters let a search for one customer skip the row groups without them.
    """
    keys = [*SORT_KEYS[table], ROW_IDS[table]]
    laid = with_year_month(df).repartitionByRange("year_month", *keys).sortWithinPartitions("year_month", *keys)
    laid.write.mode(mode).partitionBy("year_month").option("parquet.bloom.filter.enabled#customer_id", "true").parquet(path)


def read_fact_layout(spark: SparkSession, path: str, table: str, date_range: tuple | None = None) -> DataFrame:
    """Read a month layout with the table's schema plus ``year_month``.

    ``date_range`` (two dates) filters on both the partition column, which prunes whole month
    folders, and ``date_id``, which trims the boundary months.
    """
    _, schema = TABLES[table]
    full = T.StructType(list(schema.fields) + [T.StructField("year_month", T.IntegerType())])
    df = spark.read.schema(full).parquet(path)
    return df if date_range is None else within_days(df, *(kpi.date_key(kpi.parse_day(d)) for d in date_range))


def load_laid_out_star(spark: SparkSession, root: str, folder: str) -> Star:
    """The star of ``root`` with its facts read from the month layouts in ``folder`` (``nps``, ``csat``, ``contacts``).

    Reports for a period, and slices by any column of the calendar, then open only the months they need.
    """
    return load_star(spark, root).replace(**{table: read_fact_layout(spark, f"{folder}/{table}", table) for table in SORT_KEYS})
