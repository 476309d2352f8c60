"""Exact numbers of different customers for any choice of days, channels and segments.

Distinct counts cannot be summed, sets can be united. So each day, channel and segment keeps its customers as
bitmaps: one bit per customer number, 32,768 numbers to a bitmap. Any choice is then answered by uniting bitmaps
and counting bits, without the facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cxlens.session import dealt
from cxlens.sources.tables import Star

ALL_CHANNELS = "All channels"


def customer_bitmaps(star: Star) -> DataFrame:
    """Who answered (``fact`` nps) or made contact (``fact`` contacts), per day, channel and segment.

    Columns: ``date_id, channel_id, segment, fact, bucket, customers``, the last one a bitmap of the customer
    numbers that fall in the bucket. Rows without a customer are left out; an unknown customer has no segment.
    Customer numbers should lie close together: each bucket in use takes 4 KB before compression.
    """
    facts = [dealt(getattr(star, name).where("customer_id is not null").select("date_id", "channel_id", "customer_id"), "customer_id", "date_id")
             .distinct().withColumn("fact", F.lit(name)) for name in ("nps", "contacts")]
    rows = facts[0].unionByName(facts[1]).join(star.customers.select("customer_id", "segment"), "customer_id", "left")
    # Customers meet before they become bits: half-filled bitmaps of every task would be far larger than they are.
    group = ["date_id", "channel_id", "segment", "fact", "bucket"]
    return dealt(rows.withColumn("bucket", F.bitmap_bucket_number("customer_id")), *group).groupBy(*group).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("customer_id")).alias("customers"))


def count_customers(bitmaps: DataFrame, by: list[str]) -> DataFrame:
    """Different customers per ``by`` over the given rows of ``customer_bitmaps``, as ``customers``."""
    united = bitmaps.groupBy(*by, "bucket").agg(F.bitmap_or_agg("customers").alias("customers"))
    return united.groupBy(*by).agg(F.sum(F.bitmap_count("customers")).alias("customers"))


def rolling_distinct_customers(star: Star, bitmaps: DataFrame, days: int = 30) -> DataFrame:
    """Different customers of the ``days`` days that end with each calendar day, per channel and segment.

    Returns ``date, channel, segment, respondents, contact_customers`` where either number is above 0. Rows of
    ``All channels`` cover every channel, unknown ones too.
    """
    calendar, channels = star.small("calendar").select("date_id", "date"), star.small("channels").select("channel_id", "channel")
    dated = bitmaps.join(calendar, "date_id")
    shown = dated.join(channels, "channel_id").unionByName(dated.withColumn("channel", F.lit(ALL_CHANNELS)))
    group = ["channel", "segment", "fact", "bucket"]
    daily = dealt(shown.withColumn("day", F.unix_date("date")), *group, times=4).groupBy(*group, "day").agg(F.bitmap_or_agg("customers").alias("customers"))
    # A day's customers still count on the days after it: those without rows of their own get an empty one.
    order = Window.partitionBy(*group).orderBy("day")
    daily = daily.withColumn("last", F.least(F.col("day") + days - 1, F.lead("day").over(order) - 1))
    filled = daily.select(*group, "day", "customers", F.explode(F.sequence("day", "last")).alias("on")).select(
        *group, F.col("on").alias("day"), F.when(F.col("on") == F.col("day"), F.col("customers")).alias("customers"))
    united = F.bitmap_or_agg("customers").over(order.rangeBetween(1 - days, 0))
    counted = filled.select(*group, F.date_from_unix_date("day").alias("date"), F.bitmap_count(united).alias("found"))
    sums = [F.sum(F.when(F.col("fact") == fact, F.col("found")).otherwise(0)).alias(name)
            for fact, name in (("nps", "respondents"), ("contacts", "contact_customers"))]
    return counted.join(calendar.select("date").distinct(), "date", "left_semi").groupBy("date", "channel", "segment").agg(*sums).where(
        "respondents > 0 or contact_customers > 0")
