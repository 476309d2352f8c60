"""Service-contact analyses: agents, escalations, repeat contacts, customer profiles, dedup.

Contacts are the largest fact and one business account holds a tenth of them, so every
operator here reduces contacts to small per-key parts (map-side partial aggregation) before any
join or window, and never gathers one customer's contacts into a single task row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cxlens.functions import kpi
from cxlens.session import dealt
from cxlens.sources.tables import Star


def normalise_reason(reason: Column) -> Column:
    """Reason spelling variants merged: lower case, leading and trailing white space removed."""
    return F.lower(F.regexp_replace(reason, r"^\s+|\s+$", ""))


def contacts_dedup(contacts: DataFrame) -> DataFrame:
    """One row per distinct contact row; rows equal in every column (NULLs equal) collapse."""
    return dealt(contacts, "interaction_id").distinct()


def agent_scorecard(star: Star) -> DataFrame:
    """Per agent: contacts, FCR, escalation rate and handling time (NULL agent = self-service)."""
    g = star.contacts.groupBy("agent_id").agg(
        *kpi.fcr_parts(),
        F.count_if(F.col("escalated")).alias("escalated"),
        F.avg("duration_sec").alias("avg_duration_sec"),
        F.max("duration_sec").alias("max_duration_sec"),
    )
    return g.select(
        "agent_id", "contacts", kpi.pct(F.col("resolved"), F.col("contacts")).alias("fcr_pct"),
        kpi.pct(F.col("escalated"), F.col("contacts")).alias("escalation_pct"),
        "avg_duration_sec", "max_duration_sec",
    )


def escalation_by_reason(star: Star) -> DataFrame:
    """Escalation and FCR per normalised reason and channel."""
    parts = (
        star.contacts.groupBy(normalise_reason(F.col("reason")).alias("reason"), "channel_id")
        .agg(*kpi.fcr_parts(), F.count_if(F.col("escalated")).alias("escalated"))
    )
    ch = star.small("channels").select("channel_id", "channel")
    g = parts.join(ch, "channel_id", "left").groupBy("reason", "channel").agg(
        *kpi.sum_parts(["contacts", "resolved", "escalated"]))
    return g.select(
        "reason", "channel", "contacts", "escalated",
        kpi.pct(F.col("escalated"), F.col("contacts")).alias("escalation_pct"),
        kpi.pct(F.col("resolved"), F.col("contacts")).alias("fcr_pct"),
    )


def repeat_contact_rate(star: Star, days: int = 7) -> DataFrame:
    """Share of contacts followed by another contact of the same customer within ``days`` days.

    Distinct contacts of known calendar days and channels count. A contact on day d is repeated
    when the customer has another contact dated d to d + ``days`` (same day included). Contacts
    are first counted per (customer, day, channel): with n_d contacts on day d, a contact of day d is
    repeated iff n_d + n_(d+1) + ... + n_(d+days) >= 2. That sum is a range window over the
    customer's counts, so the window holds one row per active day and channel, not one per contact.
    """
    cal = star.small("calendar").select("date_id", "date", "year", "month")
    ch = star.small("channels").select("channel_id", "channel")
    base = (
        contacts_dedup(star.contacts.where(F.col("customer_id").isNotNull()).select("interaction_id", "customer_id", "channel_id", "date_id"))
        .join(cal, "date_id").join(ch, "channel_id")
    )
    per_day_channel = base.groupBy("customer_id", "date", "year", "month", "channel").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("customer_id").orderBy(F.unix_date("date")).rangeBetween(0, days)
    g = (
        dealt(per_day_channel, "customer_id").withColumn("repeated", F.sum("n").over(w) >= 2)
        .groupBy("year", "month", "channel")
        .agg(F.sum("n").alias("contacts"), F.sum(F.when(F.col("repeated"), F.col("n")).otherwise(0)).alias("repeated"))
    )
    return g.select("year", "month", "channel", "contacts", "repeated",
                    kpi.pct(F.col("repeated"), F.col("contacts")).alias("repeat_pct"))


def channel_switching(star: Star) -> DataFrame:
    """Customers moving between assisted and digital service, month over month.

    Distinct contacts with a customer, a calendar day and a known channel count. A channel is
    digital when its type is ``digital`` (case-insensitive) and assisted otherwise (phone, in
    person). A customer-month is ``digital`` when it has more digital than assisted contacts,
    ``assisted`` when it has more assisted ones, and mixed on a tie. Each customer-month is
    compared with the same customer's previous calendar month; customers without contacts in
    either month are not compared. One row per (year, month) of the later month:
    ``customers`` compared, ``assisted_before`` (assisted in the previous month),
    ``moved_to_digital`` (assisted then digital), ``moved_to_assisted`` (digital then
    assisted) and ``to_digital_pct`` = 100 x moved_to_digital / assisted_before, unrounded.

    Contacts are first counted per (customer, month), so the self-join pairs one row per
    customer and month on each side, however many contacts a customer has; both sides are
    keyed by (customer, month index) and the grouped side keeps its partitioning.
    """
    cal = star.small("calendar").select("date_id", kpi.month_index(F.col("year"), F.col("month")).alias("idx"))
    ch = star.small("channels").select("channel_id", (F.lower(F.col("channel_type")) == "digital").alias("digital"))
    per_month = (
        star.contacts.where(F.col("customer_id").isNotNull())
        .select("interaction_id", "customer_id", "channel_id", "date_id")
        .join(cal, "date_id").join(ch, "channel_id")
        .select("interaction_id", "customer_id", "idx", "digital").distinct()
        .groupBy("customer_id", "idx")
        .agg(F.count_if(F.coalesce(F.col("digital"), F.lit(False))).alias("d"),
             F.count_if(~F.coalesce(F.col("digital"), F.lit(False))).alias("a"))
        .select("customer_id", "idx",
                F.when(F.col("d") > F.col("a"), F.lit("digital"))
                .when(F.col("a") > F.col("d"), F.lit("assisted")).otherwise(F.lit("mixed")).alias("mode"))
    )
    before = per_month.select("customer_id", (F.col("idx") + 1).alias("idx"), F.col("mode").alias("before"))
    pairs = per_month.join(before, ["customer_id", "idx"])
    g = pairs.groupBy("idx").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("before") == "assisted").alias("assisted_before"),
        F.count_if((F.col("before") == "assisted") & (F.col("mode") == "digital")).alias("moved_to_digital"),
        F.count_if((F.col("before") == "digital") & (F.col("mode") == "assisted")).alias("moved_to_assisted"),
    )
    return g.select(
        F.floor(F.col("idx") / 12).cast("int").alias("year"), (F.col("idx") % 12 + 1).cast("int").alias("month"),
        "customers", "assisted_before", "moved_to_digital", "moved_to_assisted",
        kpi.pct(F.col("moved_to_digital"), F.col("assisted_before")).alias("to_digital_pct"),
    ).transform(kpi.sorted_by("year", "month"))


def customer_kpi_profile(star: Star) -> DataFrame:
    """One row per customer with survey, CSAT and contact counts and KPIs over all history."""
    nps = star.nps.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        *kpi.nps_parts(), F.sum(F.col("nps_score").cast("long")).alias("score_sum"), F.count("nps_score").alias("score_n"))
    csat = star.csat.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(*kpi.csat_parts())
    con = star.contacts.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        *kpi.fcr_parts(), F.count_if(F.col("escalated")).alias("escalated"))
    j = (
        star.customers.select("customer_id")
        .join(nps, "customer_id", "left").join(csat, "customer_id", "left").join(con, "customer_id", "left")
    )

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0))

    return j.select(
        "customer_id", z("answers").alias("surveys"),
        kpi.mean(F.col("score_sum"), F.col("score_n")).alias("avg_nps_score"),
        kpi.nps_value(F.col("promoters"), F.col("detractors"), F.col("answers")).alias("nps"),
        z("csat_rows").alias("csat_answers"), kpi.csat_value(F.col("csat_sum"), F.col("csat_n")).alias("csat_pct"),
        z("contacts").alias("contacts"), kpi.pct(F.col("resolved"), F.col("contacts")).alias("fcr_pct"),
        z("escalated").alias("escalated"),
    )


def agent_fcr_adjusted(star: Star) -> DataFrame:
    """First-contact resolution per agent beside what all agents reach on the same kinds of case.

    A kind of case is a channel and a reason. ``expected_fcr_pct`` weighs all agents' resolution of each kind by
    the agent's own contacts of that kind. Copies of a contact count once; contacts without an agent are left out.
    """
    kind = ["channel_id", "reason"]
    rows = contacts_dedup(star.contacts.where(F.col("agent_id").isNotNull()))
    own = rows.groupBy("agent_id", "channel_id", normalise_reason(F.col("reason")).alias("reason")).agg(
        F.count(F.lit(1)).alias("contacts"), F.count_if("resolved_first").alias("resolved"))
    every = own.groupBy(*kind).agg((F.sum("resolved") / F.sum("contacts")).alias("usual")).select(
        F.col("channel_id").alias("_channel"), F.col("reason").alias("_reason"), "usual")
    met = own.join(every, F.col("channel_id").eqNullSafe(F.col("_channel")) & F.col("reason").eqNullSafe(F.col("_reason")))
    n = F.sum("contacts")
    return met.groupBy("agent_id").agg(
        n.alias("contacts"), (100 * F.sum("resolved") / n).alias("fcr_pct"), (100 * F.sum(F.col("contacts") * F.col("usual")) / n).alias("expected_fcr_pct"))


def contact_surges(star: Star, weeks: int = 8) -> DataFrame:
    """Contacts per day, channel and reason beside the median of the same weekday in the ``weeks`` weeks before.

    Returns ``date, channel_id, reason, contacts, usual, excess`` for each calendar day with that many weeks before it
    and each channel and reason seen on it or on one of those days. A day without such contacts counts as 0.
    Contacts are counted first; only the counts are carried forward to the days they are compared with.
    """
    days = star.small("calendar").select("date_id", "date")
    counts = contacts_dedup(star.contacts).join(days, "date_id").groupBy("date", "channel_id", normalise_reason(F.col("reason")).alias("reason")).agg(
        F.count(F.lit(1)).alias("contacts"))
    met = counts.select(F.explode(F.sequence(F.lit(0), F.lit(weeks))).alias("ago"), "*").withColumn("date", F.date_add("date", F.col("ago") * 7))
    found = met.groupBy("date", "channel_id", "reason").agg(
        F.coalesce(F.max(F.when(F.col("ago") == 0, F.col("contacts"))), F.lit(0)).alias("contacts"),
        F.collect_list(F.when(F.col("ago") > 0, F.col("contacts"))).alias("earlier"))
    padded = F.array_sort(F.concat("earlier", F.array_repeat(F.lit(0).cast("long"), weeks - F.size("earlier"))))
    usual = (F.element_at(padded, (weeks + 1) // 2) + F.element_at(padded, weeks // 2 + 1)) / 2
    compared = days.join(days.agg(F.min("date").alias("first")), F.col("date") >= F.date_add("first", 7 * weeks)).select("date").distinct()
    return found.join(compared, "date", "left_semi").withColumn("usual", usual).select(
        "date", "channel_id", "reason", "contacts", "usual", (F.col("contacts") - F.col("usual")).alias("excess"))
