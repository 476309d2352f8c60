"""Analyses behind the business questions: targets, scorecards, trends and profiles.

All of them reuse the additive KPI parts of ``cxlens.functions.kpi`` and the partial-aggregate
lookups of ``cxlens.operators.measures``: each fact is reduced to small per-key parts before
it meets a dimension or another fact.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cxlens.functions import kpi
from cxlens.operators import measures as M
from cxlens.operators.reports import churn_history_start, risk_tier
from cxlens.sources.layout import within_days
from cxlens.sources.tables import Star


def _nps() -> Column:
    return kpi.nps_value(F.col("promoters"), F.col("detractors"), F.col("answers"))


def _csat() -> Column:
    return kpi.csat_value(F.col("csat_sum"), F.col("csat_n"))


def _fcr() -> Column:
    return kpi.pct(F.col("resolved"), F.col("contacts"))


def nps_vs_target(star: Star, as_of, months: int = 6, target: float = 55.0) -> DataFrame:
    """NPS for each of the ``months`` calendar months ending with the clock's month, vs target.

    Every month of the span has a row, NULL NPS when it has no surveys.
    """
    clock = kpi.parse_clock(as_of)
    end = clock.year * 12 + clock.month - 1
    cal = star.small("calendar").select("date_id", "year", "month").where(
        kpi.month_index(F.col("year"), F.col("month")).between(end - months + 1, end))
    spark = star.nps.sparkSession
    span = spark.range(end - months + 1, end + 1).select(
        (F.col("id") / 12).cast("int").alias("year"), (F.col("id") % 12 + 1).cast("int").alias("month"))
    first, last = (n // 12 * 100 + n % 12 + 1 for n in (end - months + 1, end))
    recent = within_days(star.nps, first * 100 + 1, last * 100 + 31)
    g = recent.select("date_id", "nps_score").join(cal, "date_id").groupBy("year", "month").agg(*kpi.nps_parts())
    out = span.join(g, ["year", "month"], "left").select("year", "month", _nps().alias("nps"))
    return out.select(
        "year", "month", "nps", (F.col("nps") - F.lit(float(target))).alias("gap"),
        (F.col("nps") >= F.lit(float(target))).alias("met"),
    ).transform(kpi.sorted_by("year", "month"))


def fcr_vs_target(star: Star, target: float = 75.0) -> DataFrame:
    """FCR per channel against the target; unmatched channels form a NULL group."""
    g = M._measure(star, star.contacts, ["channel"], kpi.fcr_parts(), M.FCR_PARTS)
    return g.select(
        "channel", "contacts", _fcr().alias("fcr_pct"),
        (_fcr() - F.lit(float(target))).alias("gap"), (_fcr() >= F.lit(float(target))).alias("met"),
    )


def fcr_point_value(star: Star) -> DataFrame:
    """Contacts avoided per month by one more FCR point: mean monthly volume / 100 per channel."""
    cal = star.small("calendar").select("date_id", "year", "month")
    ch = star.small("channels").select("channel_id", "channel")
    per_month = (
        star.contacts.select("date_id", "channel_id")
        .join(cal, "date_id").join(ch, "channel_id")
        .groupBy("channel", "year", "month").agg(F.count(F.lit(1)).alias("n"))
    )
    g = per_month.groupBy("channel").agg(F.sum("n").alias("contacts"), F.count(F.lit(1)).alias("months"))
    monthly = F.col("contacts").cast("double") / F.col("months")
    return g.select("channel", "contacts", "months", monthly.alias("monthly_contacts"), (monthly / 100).alias("contacts_per_point"))


def _rank_desc(col: str) -> Column:
    """1 + number of rows with a strictly higher value; NULL for NULL values."""
    w = Window.partitionBy(F.col(col).isNull()).orderBy(F.desc(col))
    return F.when(F.col(col).isNotNull(), F.rank().over(w)).cast("int")


def segment_scorecard(star: Star) -> DataFrame:
    """NPS, CSAT and FCR per customer segment, ranked on CSAT and FCR (1 = best)."""
    g = M._kpi_row(star, ["segment"])
    s = g.select("segment", _nps().alias("nps"), _csat().alias("csat_pct"), _fcr().alias("fcr_pct"))
    return s.select("*", _rank_desc("csat_pct").alias("csat_rank"), _rank_desc("fcr_pct").alias("fcr_rank"))


def region_scorecard(star: Star) -> DataFrame:
    """NPS, CSAT, FCR and contact volume per customer region."""
    g = M._kpi_row(star, ["region"])
    return g.select(
        "region", _nps().alias("nps"), _csat().alias("csat_pct"), _fcr().alias("fcr_pct"),
        F.coalesce(F.col("contacts"), F.lit(0)).alias("contacts"),
    )


# Tenure bands: upper bound in years (exclusive) and label; 10 years and more is the last band.
TENURE_BANDS = [(1, "under 1 year"), (3, "1-3 years"), (5, "3-5 years"), (10, "5-10 years")]
TENURE_OPEN_BAND = "10+ years"


def tenure_band(years: Column) -> Column:
    """Band label of a tenure in years; ``unknown`` for NULL."""
    band = F.when(years.isNull(), F.lit("unknown"))
    for upper, label in TENURE_BANDS:
        band = band.when(years < upper, F.lit(label))
    return band.otherwise(F.lit(TENURE_OPEN_BAND))


def nps_by_tenure_band(star: Star) -> DataFrame:
    """NPS and survey counts per customer tenure band and month, to see whether newer customers
    score differently from long-standing ones.

    Surveys of a calendar day count (others drop). A customer stored more than once takes its
    largest tenure; a survey whose customer is NULL, unknown or without tenure falls in the
    ``unknown`` band. NPS is unrounded. Surveys are reduced to counts per (customer, month)
    before the customer join, so a heavy customer crosses the join as one row per month.
    """
    cal = star.small("calendar").select("date_id", "year", "month")
    per_customer = (
        star.nps.select("customer_id", "date_id", "nps_score").join(cal, "date_id")
        .groupBy("customer_id", "year", "month").agg(*kpi.nps_parts())
    )
    tenure = (
        star.customers.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id").agg(F.max("tenure_years").alias("tenure_years"))
    )
    g = (
        per_customer.join(tenure, "customer_id", "left")
        .groupBy("year", "month", tenure_band(F.col("tenure_years")).alias("tenure_band"))
        .agg(*kpi.sum_parts(["answers", "promoters", "detractors"]))
    )
    return g.select(
        "year", "month", "tenure_band", F.col("answers").alias("surveys"), "promoters", "detractors",
        kpi.nps_value(F.col("promoters"), F.col("detractors"), F.col("answers")).alias("nps"),
    ).transform(kpi.sorted_by("year", "month", "tenure_band"))


def nps_period_change(star: Star) -> DataFrame:
    """NPS of the first and last month with surveys and the change between them."""
    cal = star.small("calendar").select("date_id", "year", "month")
    g = (
        star.nps.select("date_id", "nps_score").join(cal, "date_id")
        .groupBy("year", "month").agg(*kpi.nps_parts())
        .select("year", "month", _nps().alias("nps"), kpi.month_index(F.col("year"), F.col("month")).alias("m"))
    )
    one = g.agg(
        F.min_by(F.struct("year", "month", "nps"), "m").alias("first"),
        F.max_by(F.struct("year", "month", "nps"), "m").alias("last"),
    )
    return one.select(
        F.col("first.year").alias("first_year"), F.col("first.month").alias("first_month"),
        F.col("first.nps").alias("first_nps"),
        F.col("last.year").alias("last_year"), F.col("last.month").alias("last_month"),
        F.col("last.nps").alias("last_nps"),
        (F.col("last.nps") - F.col("first.nps")).alias("change"),
    ).where(F.col("first").isNotNull())


def retention_list(star: Star, threshold: float = 4.0) -> DataFrame:
    """Customers whose mean NPS score over all history is below ``threshold``."""
    g = (
        star.nps.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("surveys"), F.avg("nps_score").alias("avg_score"))
        .where(F.col("avg_score") < threshold)
    )
    cust = star.customers.select("customer_id", "segment")
    return g.join(cust, "customer_id").select("customer_id", "segment", "surveys", "avg_score")


def weekly_nps_trend(star: Star) -> DataFrame:
    """NPS and survey volume per ISO week (Monday start) over the whole calendar."""
    cal = star.small("calendar").select("date_id", F.date_trunc("week", "date").cast("date").alias("week_start"))
    g = star.nps.select("date_id", "nps_score").join(cal, "date_id").groupBy("week_start").agg(*kpi.nps_parts())
    return g.select("week_start", F.col("answers").alias("surveys"), _nps().alias("nps")).transform(kpi.sorted_by("week_start"))


def executive_quarterly(star: Star) -> DataFrame:
    """Quarterly NPS, CSAT, FCR and contact volume, each from its own fact, rounded to 1."""
    cal = star.small("calendar").select("date_id", "year", "quarter")
    quarters = cal.select("year", "quarter").distinct()
    keys = ["year", "quarter"]
    nps = star.nps.select("date_id", "nps_score").join(cal, "date_id").groupBy(*keys).agg(*kpi.nps_parts())
    csat = star.csat.select("date_id", "csat_score").join(cal, "date_id").groupBy(*keys).agg(*kpi.csat_parts())
    con = star.contacts.select("date_id", "resolved_first").join(cal, "date_id").groupBy(*keys).agg(*kpi.fcr_parts())
    j = quarters.join(nps, keys, "left").join(csat, keys, "left").join(con, keys, "left")
    return j.select(
        F.col("year").cast("int"), F.col("quarter").cast("int"),
        kpi.round_ratio(F.lit(100) * (F.col("promoters") - F.col("detractors")), F.col("answers"), 1).alias("nps"),
        kpi.round_ratio(F.lit(20) * F.col("csat_sum"), F.col("csat_n"), 1).alias("csat_pct"),
        kpi.round_ratio(F.lit(100) * F.col("resolved"), F.col("contacts"), 1).alias("fcr_pct"),
        F.coalesce(F.col("contacts"), F.lit(0)).alias("contacts"),
    ).transform(kpi.sorted_by("year", "quarter"))


def churn_snapshot_bounds(snapshot_months: list[tuple[int, int]], months: int = 6):
    """(yyyyMM, first date, last date) of the history of each month-end snapshot.

    The clock of a snapshot is the month's last day at 12:00; history runs from clock - months
    (calendar months, day clamped) to the clock, each day taken at midnight.
    """
    out = []
    for year, month in snapshot_months:
        nxt = date(year + (month == 12), month % 12 + 1, 1)
        last = nxt - timedelta(days=1)
        clock = datetime(last.year, last.month, last.day, 12)
        start = kpi.first_day_on_or_after(kpi.add_months(clock, -months))
        out.append((year * 100 + month, start, last))
    return out


def churn_risk_monthly_snapshots(star: Star, snapshot_months: list[tuple[int, int]], months: int = 6, min_n: int = 2) -> DataFrame:
    """Churn-risk tiers as they stood at the middle of each listed month's last day.

    Every customer's answers are aggregated once, with sums for each snapshot's history, and then
    unfolded into one row per snapshot.
    """
    bounds = churn_snapshot_bounds(snapshot_months, months)
    lo = min(b[1] for b in bounds)
    hi = max(b[2] for b in bounds)
    score = F.col("nps_score")

    def snapshot(month: int, first: date, last: date) -> Column:
        inside = F.col("date_id").between(kpi.date_key(first), kpi.date_key(last))
        return F.struct(
            F.lit(month).alias("snapshot_month"), F.count_if(inside).alias("surveys"),
            F.count_if(inside & kpi.is_detractor(score)).alias("detractors"),
            F.sum(F.when(inside, score.cast("long"))).alias("t"), F.count(F.when(inside, score)).alias("k"))

    g = (
        within_days(star.nps, kpi.date_key(lo), kpi.date_key(hi))
        .select("customer_id", "date_id", "nps_score")
        .join(star.small("calendar").select("date_id"), "date_id", "left_semi")
        .groupBy("customer_id").agg(F.array(*[snapshot(*b) for b in bounds]).alias("snapshots"))
        .select("customer_id", F.inline("snapshots"))
        .where(F.col("surveys") >= min_n)
        .join(star.customers.select("customer_id"), "customer_id", "left_semi")
    )
    avg = kpi.mean(F.col("t"), F.col("k"))
    return g.select(
        F.col("snapshot_month").cast("int"), "customer_id", "surveys", "detractors",
        avg.alias("avg_score"), risk_tier(avg, F.col("detractors")).alias("risk"),
    )


def churn_risk_by_segment(star: Star, as_of, months: int = 6, min_n: int = 2) -> DataFrame:
    """Customers per churn-risk tier and customer segment."""
    start = churn_history_start(as_of, months)
    cal = star.small("calendar").where(F.col("date") >= F.lit(start)).select("date_id")
    per_customer = (
        within_days(star.nps, kpi.date_key(start))
        .select("customer_id", "date_id", "nps_score").join(cal, "date_id", "left_semi")
        .groupBy("customer_id")
        .agg(F.avg("nps_score").alias("avg_score"),
             F.count_if(kpi.is_detractor(F.col("nps_score"))).alias("detractors"),
             F.count(F.lit(1)).alias("surveys"))
        .where(F.col("surveys") >= min_n)
    )
    tiers = per_customer.join(star.customers.select("customer_id", "segment"), "customer_id")
    return (
        tiers.withColumn("risk", risk_tier(F.col("avg_score"), F.col("detractors")))
        .groupBy("segment", "risk").agg(F.count(F.lit(1)).alias("customers"))
    )


def nps_by_product_month(star: Star) -> DataFrame:
    """Monthly NPS and survey counts per product (exact product text, NULL one group)."""
    cal = star.small("calendar").select("date_id", "year", "month")
    g = star.nps.select("date_id", "product", "nps_score").join(cal, "date_id").groupBy("year", "month", "product").agg(*kpi.nps_parts())
    return g.select("year", "month", "product", F.col("answers").alias("surveys"), "promoters", "detractors", _nps().alias("nps"))


def nps_category_mix_monthly(star: Star) -> DataFrame:
    """Monthly share of promoters, passives and detractors (category from the score)."""
    cal = star.small("calendar").select("date_id", "year", "month")
    g = (
        star.nps.select("date_id", kpi.classify_nps(F.col("nps_score")).alias("category"))
        .join(cal, "date_id").groupBy("year", "month", "category").agg(F.count(F.lit(1)).alias("surveys"))
    )
    month_total = F.sum("surveys").over(Window.partitionBy("year", "month"))
    return g.select("year", "month", "category", "surveys", (F.col("surveys").cast("double") / month_total).alias("share"))


def detractor_comment_feed(star: Star, as_of) -> DataFrame:
    """Detractor answers of the clock's month with a usable comment, for follow-up.

    The comment is kept when non-empty after stripping leading and trailing white space
    (spaces, tabs, line breaks); that stripped text is returned, inner text unchanged.
    """
    clock = kpi.parse_clock(as_of)
    lo = clock.year * 10000 + clock.month * 100 + 1
    hi = clock.year * 10000 + clock.month * 100 + 31
    stripped = F.regexp_replace(F.col("comment"), r"^\s+|\s+$", "")
    f = (
        within_days(star.nps, lo, hi).where(F.col("nps_score").between(0, 6))
        .select("survey_id", "customer_id", "channel_id", "nps_score", stripped.alias("comment"), "sent_at")
        .where(F.length("comment") > 0)
    )
    cust = star.customers.select("customer_id", "segment")
    ch = star.small("channels").select("channel_id", "channel")
    return f.join(cust, "customer_id", "left").join(ch, "channel_id", "left").select(
        "survey_id", "customer_id", "segment", "channel", "nps_score", "comment", "sent_at")


def weekday_contact_profile(star: Star) -> DataFrame:
    """Mean daily contacts and FCR per weekday and channel (days = all calendar days)."""
    cal = star.small("calendar").select("date_id", "weekday")
    ch = star.small("channels").select("channel_id", "channel")
    days = star.calendar.groupBy("weekday").agg(F.count(F.lit(1)).alias("days"))
    g = (
        star.contacts.select("date_id", "channel_id", "resolved_first")
        .join(cal, "date_id").join(ch, "channel_id")
        .groupBy("weekday", "channel").agg(*kpi.fcr_parts())
    )
    return g.join(days, "weekday").select(
        "weekday", "channel", "contacts", "days",
        (F.col("contacts").cast("double") / F.col("days")).alias("avg_daily_contacts"), _fcr().alias("fcr_pct"))


def csat_resolution_by_channel(star: Star) -> DataFrame:
    """CSAT percent and resolution time per channel, split by resolved (negative time unknown)."""
    minutes = F.when(F.col("resolution_min") >= 0, F.col("resolution_min"))
    g = M._measure(
        star, star.csat.withColumn("resolution_min", minutes), ["channel", "resolved"],
        [*kpi.csat_parts(), F.sum(F.col("resolution_min").cast("long")).alias("res_sum"), F.count("resolution_min").alias("res_n")],
        [*M.CSAT_PARTS, "res_sum", "res_n"],
    )
    return g.select("channel", "resolved", F.col("csat_rows").alias("answers"), _csat().alias("csat_pct"),
                    kpi.mean(F.col("res_sum"), F.col("res_n")).alias("avg_resolution_min"))


def daily_channel_kpis(star: Star) -> DataFrame:
    """One row per calendar day and channel, also without facts; each KPI from its own fact."""
    keys = ["date_id", "channel_id"]
    grid = _calendar_channel_grid(star)
    nps = star.nps.groupBy(*keys).agg(*kpi.nps_parts())
    csat = star.csat.groupBy(*keys).agg(*kpi.csat_parts())
    con = star.contacts.groupBy(*keys).agg(*kpi.fcr_parts())
    j = grid.join(nps, keys, "left").join(csat, keys, "left").join(con, keys, "left")

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0))

    return j.select(
        "date", "channel", z("answers").alias("surveys"), _nps().alias("nps"),
        z("csat_rows").alias("csat_answers"), _csat().alias("csat_pct"),
        z("contacts").alias("contacts"), _fcr().alias("fcr_pct"),
    )


def _calendar_channel_grid(star: Star) -> DataFrame:
    """Every (day, channel) pair of the two fixed dimensions.

    The channel list (the bank's service channels, a handful of rows) is packed into one array
    by a scalar subquery, evaluated once inside the plan, and exploded onto each calendar day,
    so no join operator pairs the tables and nothing passes through the Spark driver.
    """
    chs = star.channels.select(F.collect_list(F.struct("channel_id", "channel")).alias("chs")).scalar()
    days = star.small("calendar").select("date_id", "date")
    return days.select("date_id", "date", F.explode(chs).alias("c")).select("date_id", "date", "c.channel_id", "c.channel")


def nps_change_drivers(star: Star, earlier: int, later: int) -> DataFrame:
    """Split the NPS change between two months (yyyyMM) into better scores and other customers answering.

    One row per channel and segment found in either month: its surveys in both, ``score_effect`` (its own NPS change by
    its mean share of the surveys) and ``mix_effect`` (its change of share by how far its NPS lies from the
    total). All effects add up to the total change. A group missing in a month has share 0 there and its other NPS.
    """
    months = {"earlier": earlier, "later": later}

    def parts(month: int) -> DataFrame:
        return M.nps_by(star.replace(nps=within_days(star.nps, month * 100 + 1, month * 100 + 31)), ["channel_id", "segment"])

    rows = [parts(month).withColumn("month", F.lit(name)) for name, month in months.items()]
    every = rows[0].unionByName(rows[1])
    sums = [F.coalesce(F.sum(F.when(F.col("month") == m, F.col(c))), F.lit(0)).alias(f"{m}_{c}") for m in months for c in M.NPS_PARTS]
    whole = Window.partitionBy()
    g = every.groupBy("channel_id", "segment").agg(*sums)
    for m in months:
        parts_of = [F.col(f"{m}_{c}") for c in ("promoters", "detractors", "answers")]
        g = g.withColumns({f"{m}_nps": kpi.nps_value(*parts_of), f"{m}_total": kpi.nps_value(*(F.sum(c).over(whole) for c in parts_of)),
                           f"{m}_share": F.coalesce(kpi.mean(parts_of[2], F.sum(parts_of[2]).over(whole)), F.lit(0.0))})
    then, now = F.coalesce("earlier_nps", "later_nps"), F.coalesce("later_nps", "earlier_nps")
    c = F.col
    return g.select(
        "channel_id", "segment", c("earlier_answers").alias("surveys_earlier"), c("later_answers").alias("surveys_later"),
        ((c("earlier_share") + c("later_share")) / 2 * (now - then)).alias("score_effect"),
        ((c("later_share") - c("earlier_share")) * ((then + now) / 2 - (c("earlier_total") + c("later_total")) / 2)).alias("mix_effect"))
