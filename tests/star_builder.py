"""Small stars built in tests from Python rows; every table not given is empty."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from cxlens.sources.tables import TABLES, Star

CHANNELS = [(1, "App", "digital"), (2, "Call Center", "phone"), (3, "Web", "digital"), (4, "Branch", "in_person")]


def calendar_rows(start: date, end: date) -> list[tuple]:
    rows, d = [], start
    while d <= end:
        rows.append((d.year * 10000 + d.month * 100 + d.day, d, d.year, d.month, (d.month - 1) // 3 + 1,
                     d.isocalendar()[1], d.strftime("%A")))
        d += timedelta(days=1)
    return rows


def key(d: date) -> int:
    return d.year * 10000 + d.month * 100 + d.day


def make_star(spark, **rows) -> Star:
    tables = {}
    for name, (_, schema) in TABLES.items():
        data = rows.get(name)
        if data is None and name == "channels":
            data = CHANNELS
        if data is None and name == "calendar":
            data = calendar_rows(date(2024, 10, 1), date(2025, 6, 30))
        tables[name] = spark.createDataFrame(data or [], schema)
    return Star(spark, None, **tables)


def nps_row(survey_id, customer_id, d: date, score, channel_id=1, sent_at: datetime | None = None, product="card"):
    from cxlens.functions.kpi import PROMOTER, PASSIVE, DETRACTOR
    cat = PROMOTER if score is not None and score >= 9 else PASSIVE if score is not None and score >= 7 else DETRACTOR
    return (survey_id, customer_id, channel_id, key(d), score, cat, None, product,
            sent_at or datetime(d.year, d.month, d.day, 10))


def csat_row(csat_id, customer_id, d: date, score, channel_id=1, reason="card", resolved=True, minutes=10):
    return (csat_id, customer_id, channel_id, key(d), score, reason, resolved, minutes)


def contact_row(interaction_id, customer_id, d: date, resolved=True, channel_id=1, reason="card", seconds=60,
                agent=5001, escalated=False):
    return (interaction_id, customer_id, channel_id, key(d), reason, resolved, seconds, agent, escalated)


def customer_row(customer_id, segment="Retail", region="North", main_channel="App", active=True):
    from decimal import Decimal
    return (customer_id, segment, Decimal("1.50"), main_channel, region, active)
