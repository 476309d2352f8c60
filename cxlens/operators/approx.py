"""Approximate aggregates with bounded memory per group.

* Distinct respondents use HyperLogLog++ sketches (``approx_count_distinct``), merged map-side.
* Handling-time quantiles use Greenwald-Khanna summaries (``percentile_approx``); with
  accuracy A the rank error is at most n / A.
* Top reasons per month use frequent-item sketches (``approx_top_k``), merged map-side. A sketch
  tracks a fixed number of reasons, however many free texts there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cxlens.operators.contacts import normalise_reason
from cxlens.sources.tables import Star

# Relative standard deviation of the distinct-count sketch (0.5%: results within 2% with
# wide margin).
DISTINCT_RSD = 0.005
# Quantile summary accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000
# Reasons a month's sketch tracks: counts are off by far less than 1% of the month's contacts.
TRACKED_REASONS = 10_000


def approx_distinct_respondents_monthly(star: Star, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct customers answering NPS per (year, month, channel)."""
    cal = star.small("calendar").select("date_id", "year", "month")
    ch = star.small("channels").select("channel_id", "channel")
    return (
        star.nps.select("date_id", "channel_id", "customer_id")
        .join(cal, "date_id").join(ch, "channel_id")
        .groupBy("year", "month", "channel")
        .agg(F.approx_count_distinct("customer_id", rsd).alias("respondents"))
    )


def approx_handle_time_quantiles(star: Star, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of handling seconds per channel."""
    ch = star.small("channels").select("channel_id", "channel")
    return (
        star.contacts.select("channel_id", "duration_sec")
        .join(ch, "channel_id", "left")
        .groupBy("channel")
        .agg(
            F.count(F.lit(1)).alias("contacts"),
            F.percentile_approx("duration_sec", 0.5, accuracy).cast("int").alias("p50_sec"),
            F.percentile_approx("duration_sec", 0.9, accuracy).cast("int").alias("p90_sec"),
        )
    )


def approx_top_reasons_monthly(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` most frequent normalised contact reasons per month, with their estimated counts."""
    cal = star.small("calendar").select("date_id", "year", "month")
    top = F.call_function("approx_top_k", F.col("reason"), F.lit(k), F.lit(TRACKED_REASONS))
    return (
        star.contacts.select("date_id", normalise_reason(F.col("reason")).alias("reason"))
        .where(F.col("reason").isNotNull())
        .join(cal, "date_id")
        .groupBy("year", "month").agg(top.alias("top"))
        .select("year", "month", F.inline("top").alias("reason", "contacts"))
    )
