"""Laws and bounds for queries without exact reference SQL, on the stored sf0.01 star."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from cxlens.operators import approx, models
from cxlens.plans import jobs
from cxlens.sources import layout
from cxlens.sources.tables import load_star
from helpers import duck


def test_distinct_respondents_within_two_percent(spark, sf001):
    got = {(r.year, r.month, r.channel): r.respondents for r in jobs.approx_distinct_respondents_monthly(spark, sf001).collect()}
    exact = duck(sf001).execute("""
        SELECT d.year, d.month, c.channel, count(DISTINCT n.customer_id)
        FROM nps_responses n JOIN calendar_days d USING (date_id) JOIN channels c USING (channel_id) GROUP BY 1, 2, 3""").fetchall()
    assert len(got) == len(exact)
    for y, m, ch, n in exact:
        assert abs(got[(y, m, ch)] - n) <= 0.02 * n


def test_handle_time_quantile_ranks(spark, sf001):
    got = {r.channel: r for r in jobs.approx_handle_time_quantiles(spark, sf001).collect()}
    con = duck(sf001)
    for ch, r in got.items():
        cond = "c.channel IS NULL" if ch is None else f"c.channel = '{ch}'"
        values = [v for (v,) in con.execute(f"""SELECT duration_sec FROM contacts i LEFT JOIN channels c USING (channel_id)
                                                WHERE {cond} AND duration_sec IS NOT NULL ORDER BY 1""").fetchall()]
        n = len(values)
        for q, v in ((0.5, r.p50_sec), (0.9, r.p90_sec)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_top_reasons_bounds(spark, sf001):
    got = jobs.approx_top_reasons_monthly(spark, sf001).collect()
    con = duck(sf001)
    exact = con.execute("""
        SELECT d.year, d.month, lower(regexp_replace(reason, '^\\s+|\\s+$', '', 'g')) AS r, count(*)
        FROM contacts JOIN calendar_days d USING (date_id) WHERE reason IS NOT NULL GROUP BY 1, 2, 3""").fetchall()
    months = {}
    for y, m, r, n in exact:
        months.setdefault((y, m), {})[r] = n
    for (y, m), counts in months.items():
        total = con.execute(f"SELECT count(*) FROM contacts JOIN calendar_days d USING (date_id) WHERE d.year={y} AND d.month={m}").fetchone()[0]
        mine = {r.reason: r.contacts for r in got if (r.year, r.month) == (y, m)}
        assert len(mine) <= 10
        for reason, est in mine.items():
            assert abs(est - counts[reason]) <= 0.01 * total
        tenth = sorted(counts.values(), reverse=True)[:10][-1]
        for reason, n in counts.items():
            if n > tenth + 0.01 * total:
                assert reason in mine


def _auc(pairs):
    pos = [p for p, y in pairs if y]
    neg = [p for p, y in pairs if not y]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_dissatisfaction_model_held_out_auc(spark, sf001):
    scored = jobs.csat_dissatisfaction_model(spark, sf001)
    star = load_star(spark, sf001)
    june = star.csat.where(F.col("date_id").between(20250601, 20250630))
    assert scored.count() == june.count()
    rows = scored.join(june.select("csat_id", "csat_score"), "csat_id").where(F.col("csat_score").between(1, 5)).collect()
    assert all(0.0 <= r.p_dissatisfied <= 1.0 for r in rows)
    assert _auc([(r.p_dissatisfied, r.csat_score <= 2) for r in rows]) >= 0.75


def test_forecast_covers_next_month(spark, sf001):
    rows = jobs.contact_volume_forecast(spark, sf001).collect()
    channels = {r.channel for r in rows}
    assert len(rows) == 31 * len(channels) and all(r.forecast_contacts >= 0 for r in rows)
    assert min(r.date for r in rows).isoformat() == "2025-07-01"


def test_month_layout_prunes_and_round_trips(spark, sf001, tmp_path):
    star = load_star(spark, sf001)
    path = f"{tmp_path}/contacts"
    layout.write_fact_layout(star.contacts, "contacts", path)
    back = layout.read_fact_layout(spark, path, "contacts")
    assert sorted(back.drop("year_month").collect()) == sorted(star.contacts.collect())
    march = layout.read_fact_layout(spark, path, "contacts", ("2025-03-01", "2025-03-31"))
    plan = march._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "year_month" in plan
    assert march.count() == star.contacts.where(F.col("date_id").between(20250301, 20250331)).count()


def test_shares_sum_to_one(spark, sf001):
    for name in ("ticket_share_by_channel", "ticket_share_by_channel_type", "contact_reasons"):
        total = getattr(jobs, name)(spark, sf001).agg(F.sum("share")).first()[0]
        assert total == pytest.approx(1.0)


def test_dedup_is_idempotent(spark, sf001):
    from cxlens.operators.ingest import dedup_surveys
    star = load_star(spark, sf001)
    once = dedup_surveys(star.nps, "2025-03-01", "2025-03-31")
    twice = dedup_surveys(once, "2025-03-01", "2025-03-31")
    assert once.count() == twice.count() and once.exceptAll(twice).count() == 0


def test_plans_have_no_python_or_cartesian(spark, sf001):
    for name in ("executive_monthly_day_weighted", "channel_alerts", "dissatisfaction_drivers", "daily_channel_kpis",
                 "repeat_contact_rate", "customer_kpi_profile", "measure_tickets", "channel_switching",
                 "nps_by_tenure_band", "dashboard_detail"):
        plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
