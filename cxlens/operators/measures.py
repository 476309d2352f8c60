"""Dashboard measures and the datasets behind each visual.

A measure is a KPI evaluated at any grain ``by`` (dimension columns or the fact's own columns),
unrounded and without a clock filter. Dimensions are looked up with left joins, so facts whose
key is NULL or unmatched still count, under NULL attributes.

Plan: each fact is first reduced to additive parts per (lookup keys + own grouping columns);
that partial aggregate, not the raw fact, meets the dimensions, and a second aggregate sums the
parts per ``by``. A customer holding a tenth of all contacts thus crosses the customer join as a
handful of rows, and the big customer table is joined once per distinct customer, not per
contact. Measures over several facts union their parts and aggregate once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cxlens.functions import kpi
from cxlens.sources.layout import with_year_month, within_days
from cxlens.sources.tables import Star

# Which dimension supplies each attribute, and the fact column that points to it.
_DIMENSIONS = {
    "calendar": ("date_id", ["date", "year", "month", "quarter", "iso_week", "weekday"]),
    "channels": ("channel_id", ["channel", "channel_type"]),
    "customers": ("customer_id", ["segment", "tenure_years", "main_channel", "region", "active"]),
}

NPS_PARTS = ["answers", "promoters", "detractors"]
CSAT_PARTS = ["csat_rows", "csat_sum", "csat_n"]
FCR_PARTS = ["contacts", "resolved", "flags"]


def _lookup(star: Star, fact: DataFrame, by: list[str], parts: list[Column]) -> DataFrame:
    """Partial parts of ``fact`` per ``by``, with dimension attributes looked up (left joins)."""
    needed = {}
    for dim, (key, attrs) in _DIMENSIONS.items():
        wanted = [a for a in by if a in attrs and a not in fact.columns]
        if wanted:
            needed[dim] = (key, wanted)
    keys = [k for k, _ in needed.values()]
    own = [c for c in by if c in fact.columns]
    partial = fact.groupBy(*dict.fromkeys(keys + own)).agg(*parts)
    for dim, (key, attrs) in needed.items():
        table = star.customers if dim == "customers" else star.small(dim)
        partial = partial.join(table.select(key, *attrs), key, "left")
    return partial


def _measure(star: Star, fact: DataFrame, by: list[str], parts: list[Column], names: list[str]) -> DataFrame:
    partial = _lookup(star, fact, by, parts)
    return partial.groupBy(*by).agg(*kpi.sum_parts(names)) if by else partial.agg(*kpi.sum_parts(names))


def _nps_col() -> Column:
    return kpi.nps_value(F.col("promoters"), F.col("detractors"), F.col("answers"))


def _csat_col() -> Column:
    return kpi.csat_value(F.col("csat_sum"), F.col("csat_n"))


def _fcr_col() -> Column:
    return kpi.pct(F.col("resolved"), F.col("contacts"))


def nps_by(star: Star, by: list[str]) -> DataFrame:
    """Answers, promoters and detractors at any grain."""
    return _measure(star, star.nps, by, kpi.nps_parts(), NPS_PARTS)


def measure_nps(star: Star, by: list[str]) -> DataFrame:
    """NPS at any grain: 100 x (promoters - detractors) / answers, every survey counted."""
    return nps_by(star, by).select(*by, _nps_col().alias("nps"))


def measure_csat(star: Star, by: list[str]) -> DataFrame:
    """CSAT percent at any grain, with the number of answers."""
    g = _measure(star, star.csat, by, kpi.csat_parts(), CSAT_PARTS)
    return g.select(*by, F.col("csat_rows").alias("responses"), _csat_col().alias("csat_pct"))


def measure_fcr(star: Star, by: list[str]) -> DataFrame:
    """First-contact resolution percent at any grain; NULL flags stay in the denominator."""
    g = _measure(star, star.contacts, by, kpi.fcr_parts(), FCR_PARTS)
    return g.select(*by, _fcr_col().alias("fcr_pct"))


def measure_tickets(star: Star, by: list[str]) -> DataFrame:
    """Number of contacts at any grain, repeated rows counted each time."""
    g = _measure(star, star.contacts, by, [F.count(F.lit(1)).alias("tickets")], ["tickets"])
    return g.select(*by, "tickets")


def measure_nps_mom(star: Star, by: list[str] | None = None, date_range: tuple | None = None) -> DataFrame:
    """NPS per (year, month, *by) minus the same group's NPS in the previous calendar month.

    With ``date_range`` (two dates, inclusive) only those days count, and each month's part compares
    with the same days one month earlier: 10-12 March with 10-12 February. Days that the later month
    lacks belong to its last day, so a whole month compares with the whole month before. A missing
    side gives NULL.
    """
    by = list(by or [])
    grain = ["year", "month", *by]

    def monthly(nps: DataFrame) -> DataFrame:
        g = _measure(star, nps, grain, kpi.nps_parts(), NPS_PARTS).select(*grain, _nps_col().alias("nps"))
        return g.withColumn("_m", kpi.month_index(F.col("year"), F.col("month")))

    if date_range is None:
        g = earlier = monthly(star.nps)
    else:
        lo, hi = (F.lit(kpi.parse_day(d)) for d in date_range)
        day, days = F.col("date"), star.small("calendar")
        g, earlier = (monthly(star.nps.join(days.where(shown.between(lo, hi)).select("date_id"), "date_id", "left_semi"))
                      for shown in (day, F.add_months(day, 1)))
    prev = earlier.select(*[F.col(c).alias(f"_p_{c}") for c in by], (F.col("_m") + 1).alias("_pm"), F.col("nps").alias("nps_prev"))
    cond = g["_m"] == prev["_pm"]
    for c in by:
        cond = cond & g[c].eqNullSafe(prev[f"_p_{c}"])
    return g.join(prev, cond, "left").select(
        *[g[c] for c in grain], g["nps"], prev["nps_prev"], (g["nps"] - prev["nps_prev"]).alias("nps_mom"),
    )


def slice_star(star: Star, date_range: tuple | None = None, **dim_filters) -> Star:
    """Carry dimension filters to all three facts, as a dashboard slicer does.

    ``date_range`` keeps calendar days between two dates (inclusive); each keyword filters a
    dimension column to one exact value (e.g. ``segment="Premium"``). A fact row stays when its
    keys match dimension rows passing the filters (semi-joins). A filter on one fact never
    reaches another. Facts in month layout are read from the folders of the months that are left.
    """
    cal_filter = None
    if date_range is not None:
        lo, hi = (kpi.parse_day(d) for d in date_range)
        cal_filter = F.col("date").between(F.lit(lo), F.lit(hi))
    filters: dict[str, list[Column]] = {"calendar": [cal_filter] if cal_filter is not None else []}
    for col, value in dim_filters.items():
        dim = next(d for d, (_, attrs) in _DIMENSIONS.items() if col in attrs)
        filters.setdefault(dim, []).append(F.col(col) == F.lit(value))
    facts = {}
    for fact_name in ("nps", "csat", "contacts"):
        fact = getattr(star, fact_name)
        for dim, preds in filters.items():
            if not preds:
                continue
            keys = [_DIMENSIONS[dim][0]]
            table = star.customers if dim == "customers" else star.small(dim)
            for p in preds:
                table = table.where(p)
            if dim == "calendar" and date_range is not None:
                fact = within_days(fact, kpi.date_key(lo), kpi.date_key(hi))
            if dim == "calendar" and "year_month" in fact.columns:
                # Lets Spark skip the folders of months without a day that passes.
                table, keys = with_year_month(table), [*keys, "year_month"]
            fact = fact.join(table.select(*keys), keys, "left_semi")
        facts[fact_name] = fact
    return star.replace(**facts)


def _kpi_row(star: Star, by: list[str]) -> DataFrame:
    """NPS, CSAT, FCR and ticket parts of all three facts per ``by``, aggregated once."""
    parts = [
        _lookup(star, star.nps, by, kpi.nps_parts()),
        _lookup(star, star.csat, by, kpi.csat_parts()),
        _lookup(star, star.contacts, by, kpi.fcr_parts()),
    ]
    cols = NPS_PARTS + CSAT_PARTS + FCR_PARTS
    u = parts[0].select(*by, *NPS_PARTS)
    u = u.unionByName(parts[1].select(*by, *CSAT_PARTS), allowMissingColumns=True)
    u = u.unionByName(parts[2].select(*by, *FCR_PARTS), allowMissingColumns=True)
    return u.groupBy(*by).agg(*kpi.sum_parts(cols)) if by else u.agg(*kpi.sum_parts(cols))


def kpi_cards(star: Star) -> DataFrame:
    """The four headline numbers over all data: NPS, CSAT percent, FCR percent, tickets."""
    g = _kpi_row(star, [])
    return g.select(
        _nps_col().alias("nps"), _csat_col().alias("csat_pct"), _fcr_col().alias("fcr_pct"),
        F.coalesce(F.col("contacts"), F.lit(0)).alias("tickets"),
    )


def nps_trend(star: Star) -> DataFrame:
    """NPS by (year, month) over all data; years never merge."""
    return measure_nps(star, ["year", "month"]).transform(kpi.sorted_by("year", "month"))


def _share(df: DataFrame, count_col: str) -> Column:
    # Grand total over an already aggregated (small) result.
    return F.col(count_col).cast("double") / F.sum(count_col).over(Window.partitionBy())


def ticket_share_by_channel(star: Star) -> DataFrame:
    """Contacts and share of all contacts per channel."""
    t = measure_tickets(star, ["channel"])
    return t.select("channel", "tickets", _share(t, "tickets").alias("share"))


def ticket_share_by_channel_type(star: Star) -> DataFrame:
    """Contacts and share per channel type (digital, phone, in person)."""
    t = measure_tickets(star, ["channel_type"])
    return t.select("channel_type", "tickets", _share(t, "tickets").alias("share"))


def contact_reasons(star: Star) -> DataFrame:
    """Contacts and share per reason, largest first; ties share a rank.

    Free text makes the reasons grow with the data, so only their distinct counts are ranked in one
    task: n contacts have fewer than the square root of 2n of them.
    """
    t = star.contacts.groupBy("reason").agg(F.count(F.lit(1)).alias("contacts"))
    larger = Window.orderBy(F.desc("contacts")).rowsBetween(Window.unboundedPreceding, -1)
    places = t.groupBy("contacts").agg(F.count(F.lit(1)).alias("reasons")).select(
        "contacts", (F.coalesce(F.sum("reasons").over(larger), F.lit(0)) + 1).cast("int").alias("rank"),
        F.sum(F.col("contacts") * F.col("reasons")).over(Window.partitionBy()).alias("total"))
    return t.join(places, "contacts").select(
        "reason", "contacts", (F.col("contacts").cast("double") / F.col("total")).alias("share"), "rank").orderBy("rank", "reason")


def channel_scorecard(star: Star) -> DataFrame:
    """NPS, CSAT and FCR per channel, each from all rows of its own fact and its own channel."""
    g = _kpi_row(star, ["channel"])
    return g.select("channel", _nps_col().alias("nps"), _csat_col().alias("csat_pct"), _fcr_col().alias("fcr_pct"))


def sliced_kpi_cards(star: Star, date_range: tuple, **dim_filters) -> DataFrame:
    """KPI cards after carrying dimension filters to every fact."""
    return kpi_cards(slice_star(star, date_range=date_range, **dim_filters))


def kpi_slicer_aggregate(star: Star) -> DataFrame:
    """Additive KPI parts of all three facts per day, channel, segment and region.

    Sums over any choice of rows give the same NPS, CSAT, FCR and contacts as the facts themselves.
    A missing or unknown reference is a group of its own (NULL).
    """
    by = ["date_id", "channel_id", "segment", "region"]
    names = {"answers": "surveys", "promoters": "promoters", "detractors": "detractors", "csat_n": "csat_answers",
             "csat_sum": "csat_score_sum", "contacts": "contacts", "resolved": "resolved_first"}
    return _kpi_row(star, by).select(*by, *[F.coalesce(part, F.lit(0)).alias(name) for part, name in names.items()])


def period_kpi_comparison(star: Star, date_range: tuple) -> DataFrame:
    """KPIs of the days between two dates (inclusive) and their change from the same dates one month earlier.

    One row per channel and one for ``All channels``, which includes facts without a known channel. A KPI
    over no rows is NULL, and so is a change with such a side; contacts are 0 then.
    """
    picked = [kpi.parse_day(d) for d in date_range]
    periods = {"": picked, "earlier_": [kpi.add_months(d, -1) for d in picked]}
    within = {prefix: F.col("date_id").between(*map(kpi.date_key, days)) for prefix, days in periods.items()}
    facts = {name: getattr(star, name).where(within[""] | within["earlier_"]) for name in ("nps", "csat", "contacts")}
    daily = _kpi_row(star.replace(**facts), ["channel_id", "date_id"])
    parts = [F.sum(F.when(inside, F.col(c))).alias(prefix + c)
             for prefix, inside in within.items() for c in NPS_PARTS + CSAT_PARTS + FCR_PARTS]
    each = star.small("channels").select("channel_id", "channel").join(daily.groupBy("channel_id").agg(*parts), "channel_id", "left")
    rows = each.drop("channel_id").unionByName(daily.agg(*parts).withColumn("channel", F.lit("All channels")))

    def values(prefix: str) -> dict[str, Column]:
        c = lambda name: F.col(prefix + name)
        return {"nps": kpi.nps_value(c("promoters"), c("detractors"), c("answers")), "csat_pct": kpi.csat_value(c("csat_sum"), c("csat_n")),
                "fcr_pct": kpi.pct(c("resolved"), c("contacts")), "contacts": F.coalesce(c("contacts"), F.lit(0))}

    earlier = values("earlier_")
    return rows.select("channel", *[
        column for name, value in values("").items() for column in (value.alias(name), (value - earlier[name]).alias(f"{name}_change"))])


def dashboard_datasets(star: Star) -> dict[str, DataFrame]:
    """The five visual datasets of the dashboard."""
    return {
        "kpi_cards": kpi_cards(star),
        "nps_trend": nps_trend(star),
        "ticket_share_by_channel": ticket_share_by_channel(star),
        "contact_reasons": contact_reasons(star),
        "channel_scorecard": channel_scorecard(star),
    }
