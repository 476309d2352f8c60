"""What customers went through around a survey: contacts before it, issues, and who served them.

One business account holds a tenth of all contacts. Contacts are therefore first counted per
customer and day, so that joins and windows meet one row per active day, however busy it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cxlens.functions import kpi
from cxlens.operators.contacts import contacts_dedup, normalise_reason
from cxlens.session import dealt
from cxlens.sources.tables import Star


def dated_contacts(star: Star) -> DataFrame:
    """Distinct contacts of a known customer on a calendar day, with that ``date``."""
    days = star.small("calendar").select("date_id", "date")
    return contacts_dedup(star.contacts.where(F.col("customer_id").isNotNull())).join(days, "date_id")


def linked_surveys(star: Star) -> DataFrame:
    """Every NPS answer with its date, channel name and customer segment and region, NULL if unmatched."""
    return (
        star.nps.join(star.small("calendar").select("date_id", "date"), "date_id", "left")
        .join(star.small("channels").select("channel_id", "channel"), "channel_id", "left")
        .join(star.customers.select("customer_id", "segment", "region"), "customer_id", "left")
        .select("survey_id", "customer_id", "date", "segment", "region", "channel", "nps_score",
                kpi.classify_nps(F.col("nps_score")).alias("category"), "comment", "product", "sent_at")
    )


def survey_contact_history(star: Star, days: int = 30) -> DataFrame:
    """Each dated NPS answer with its customer's contacts of the ``days`` days before it and that day.

    ``contacts``, ``unresolved`` (not resolved at first contact), ``escalated`` and ``channels``
    (different ones) are 0 without contacts; ``days_since_last`` and ``last_reason`` (of the highest
    contact id of the latest day) are NULL then.
    """
    surveys = star.nps.select("survey_id", "customer_id", "date_id", "nps_score").join(
        star.small("calendar").select("date_id", "date"), "date_id")
    served = dated_contacts(star).groupBy("customer_id", "date").agg(
        F.count(F.lit(1)).alias("contacts"), F.count_if(~F.col("resolved_first")).alias("unresolved"),
        F.count_if(F.col("escalated")).alias("escalated"), F.collect_set("channel_id").alias("used"),
        F.max(F.struct("interaction_id", "reason")).alias("last"))
    asked = surveys.where(F.col("customer_id").isNotNull()).select("customer_id", "date").distinct()
    before = Window.partitionBy("customer_id").orderBy(F.unix_date("date")).rangeBetween(-days, 0)
    counts = ["contacts", "unresolved", "escalated"]
    latest = F.max(F.when(F.col("contacts").isNotNull(), F.struct("date", "last"))).over(before)
    history = asked.join(served, ["customer_id", "date"], "full").select(
        "customer_id", "date", *[F.sum(c).over(before).alias(c) for c in counts],
        F.size(F.array_distinct(F.flatten(F.collect_list("used").over(before)))).cast("long").alias("channels"),
        latest.alias("latest"))
    return surveys.join(history, ["customer_id", "date"], "left").select(
        "survey_id", "nps_score", *[F.coalesce(c, F.lit(0)).alias(c) for c in [*counts, "channels"]],
        F.date_diff("date", "latest.date").alias("days_since_last"), F.col("latest.last.reason").alias("last_reason"))


def issue_episodes(star: Star, max_gap: int = 7) -> DataFrame:
    """Successive contacts of a customer about one reason, at most ``max_gap`` days apart, as one issue.

    Reasons compare in lower case without outer white space; NULL is one reason. ``claimed_resolved``
    counts contacts flagged as resolved at first contact, whatever followed.
    """
    daily = dated_contacts(star).groupBy("customer_id", normalise_reason(F.col("reason")).alias("reason"), "date", "channel_id").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count_if(F.col("resolved_first")).alias("claimed_resolved"), F.count_if(F.col("escalated")).alias("escalated"),
        F.sum("duration_sec").alias("handling_sec"))
    line = Window.partitionBy("customer_id", "reason").orderBy("date")
    begins = F.coalesce(F.date_diff("date", F.lag("date").over(line)) > max_gap, F.lit(True))
    numbered = dealt(daily, "customer_id", "reason").withColumn("begins", begins).withColumn("issue", F.count_if(F.col("begins")).over(line))
    sums = [F.sum(c).alias(c) for c in ("claimed_resolved", "escalated", "handling_sec")]
    by_channel = numbered.groupBy("customer_id", "reason", "issue", "channel_id").agg(
        F.min("date").alias("first_day"), F.max("date").alias("last_day"), F.sum("contacts").alias("contacts"), *sums)
    return by_channel.groupBy("customer_id", "reason", "issue").agg(
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"), F.sum("contacts").alias("contacts"),
        F.count("channel_id").alias("channels"), *sums).drop("issue")


def agent_csat_attribution(star: Star) -> DataFrame:
    """CSAT per agent over the answers of customers the agent served on the answer's day.

    An answer counts once for each agent who served that customer that day. ``shared_answers`` are
    those that other agents have too, and ``own_csat_pct`` leaves them out.
    """
    day = ["customer_id", "date_id"]
    served = star.contacts.where(F.col("customer_id").isNotNull() & F.col("agent_id").isNotNull()).select(*day, "agent_id").distinct()
    agents = served.groupBy(*day).agg((F.count(F.lit(1)) > 1).alias("shared"))
    answers = star.csat.groupBy(*day).agg(*kpi.csat_parts()).join(agents, day)
    own = [F.sum(F.when(~F.col("shared"), F.col(c))).alias(f"own_{c}") for c in ("csat_sum", "csat_n")]
    g = served.join(answers, day).groupBy("agent_id").agg(
        *kpi.sum_parts(["csat_rows", "csat_sum", "csat_n"]), *own,
        F.sum(F.when(F.col("shared"), F.col("csat_rows")).otherwise(0)).alias("shared_answers"))
    return g.select("agent_id", F.col("csat_rows").alias("answers"), "shared_answers",
                    kpi.csat_value(F.col("csat_sum"), F.col("csat_n")).alias("csat_pct"),
                    kpi.csat_value(F.col("own_csat_sum"), F.col("own_csat_n")).alias("own_csat_pct"))


def customer_timeline(star: Star) -> DataFrame:
    """Every contact, CSAT answer and survey of each customer, numbered by ``position`` from 1.

    Events are ordered by day, within a day contacts before CSAT answers before surveys, then by id. Copies of a
    contact are one event; events without a customer are left out. What a kind of event lacks is NULL.

    Only the events of one customer and day are sorted together; counts per day give where that day begins.
    """
    key = [F.col("customer_id"), F.col("date_id"), F.col("channel_id")]
    none = F.lit(None)
    events = contacts_dedup(star.contacts).select(
        *key, F.lit("contact").alias("event"), F.col("interaction_id").alias("event_id"), "reason", F.col("resolved_first").alias("resolved"),
        none.cast("int").alias("score"))
    events = events.unionByName(star.csat.select(
        *key, F.lit("csat").alias("event"), F.col("csat_id").alias("event_id"), "reason", "resolved", F.col("csat_score").alias("score")))
    events = events.unionByName(star.nps.select(
        *key, F.lit("nps").alias("event"), F.col("survey_id").alias("event_id"), none.cast("string").alias("reason"),
        none.cast("boolean").alias("resolved"), F.col("nps_score").alias("score"))).where("customer_id is not null")
    earlier = Window.partitionBy("customer_id").orderBy("date_id").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("customer_id", "date_id").agg(F.count(F.lit(1)).alias("events")).select(
        "customer_id", "date_id", F.coalesce(F.sum("events").over(earlier), F.lit(0)).alias("before"))
    # The names of the kinds of event sort in the order wanted.
    in_day = Window.partitionBy("customer_id", "date_id").orderBy("event", "event_id")
    return events.withColumn("place", F.row_number().over(in_day)).join(days, ["customer_id", "date_id"]).select(
        "customer_id", (F.col("before") + F.col("place")).alias("position"), "event", "event_id", "date_id", "channel_id", "reason", "resolved", "score")


def write_timeline(timeline: DataFrame, path: str) -> None:
    """Store a timeline in the order of its customers, so that one history is found in a few row groups."""
    timeline.repartitionByRange("customer_id", "position").sortWithinPartitions("customer_id", "position").write.mode("overwrite").parquet(path)


def detractor_recovery(star: Star) -> DataFrame:
    """Each detractor's survey with the same customer's next one, and the contacts between the two.

    The next survey is that of the earliest later day, the highest id within the day; ``won_back`` says whether it is
    no detractor's. ``contacts`` counts those after the survey's day up to the next survey's, or all later
    ones if there is none. Surveys without a customer or a calendar day are left out.
    """
    surveys = star.nps.where("customer_id is not null").join(star.small("calendar").select("date_id", "date"), "date_id")
    answered = surveys.groupBy("customer_id", "date").agg(F.max(F.struct("survey_id", "nps_score")).alias("survey"))
    served = dated_contacts(star).groupBy("customer_id", "date").agg(F.count(F.lit(1)).alias("contacts"))
    days = answered.join(served, ["customer_id", "date"], "full")
    up_to = Window.partitionBy("customer_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    later = Window.partitionBy("customer_id").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("so_far", F.coalesce(F.sum("contacts").over(up_to), F.lit(0)))
    following = F.last(F.when(F.col("survey").isNotNull(), F.struct("date", "survey", "so_far")), ignorenulls=True).over(later)
    days = days.select("customer_id", "date", "so_far", following.alias("next"), F.coalesce(F.sum("contacts").over(later), F.lit(0)).alias("all_later"))
    return surveys.where(kpi.is_detractor(F.col("nps_score"))).join(days, ["customer_id", "date"]).select(
        "survey_id", "customer_id", F.col("next.survey.survey_id").alias("next_survey_id"), F.date_diff("next.date", "date").alias("days_to_next"),
        F.when(F.col("next").isNotNull(), ~kpi.is_detractor(F.col("next.survey.nps_score"))).alias("won_back"),
        F.coalesce(F.col("next.so_far") - F.col("so_far"), F.col("all_later")).alias("contacts"))
