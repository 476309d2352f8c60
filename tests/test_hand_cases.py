"""Hand-worked cases for the reports, loads and measures, on stars built in the test."""

from __future__ import annotations
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cxlens.functions import kpi
from cxlens.operators import contacts, ingest, insights, measures, models
from cxlens.plans import jobs
from cxlens.sources import layout
from cxlens.sources.tables import apply_defaults
from star_builder import contact_row, csat_row, customer_row, make_star, nps_row

CLOCK = "2025-06-30 12:00:00"
D = date(2025, 3, 10)


def test_classification_out_of_range_scores(spark):
    star = make_star(spark, nps=[nps_row(1, 1, D, 11), nps_row(2, 1, D, 99), nps_row(3, 1, D, -1)])
    cats = {r.survey_id: r.c for r in star.nps.select("survey_id", kpi.classify_nps(F.col("nps_score")).alias("c")).collect()}
    assert cats == {1: "promoter", 2: "promoter", 3: "detractor"}


def test_window_end_is_midnight(spark):
    staging = [
        (10, 1, "App", datetime(2025, 3, 31, 0, 0), 9, " hi ", "card", datetime(2025, 4, 1)),
        (11, 1, "App", datetime(2025, 3, 31, 10, 0), 9, None, "card", datetime(2025, 4, 1)),
    ]
    star = make_star(spark, customers=[customer_row(1)], nps_staging=staging)
    rows = ingest.conform_staging(star.nps_staging, star.customers, star.channels, "2025-03-01", "2025-03-31").collect()
    assert [r.survey_id for r in rows] == [10] and rows[0].comment == "hi" and rows[0].date_id == 20250331


def test_conform_rejects(spark):
    t = datetime(2025, 3, 5, 9)
    # Made-up staged rows, one per rejection rule, and one that loads.
    staging = [
        (1, 1, "App", t, -1, None, "p", t), (2, 1, "App", t, 11, None, "p", t), (3, 1, "App", t, None, None, "p", t),
        (4, 77, "App", t, 5, None, "p", t), (5, 1, "Fax", t, 5, None, "p", t), (6, 1, "APP ", t, 5, "\tx ", "p", t),
        (7, 1, " App", t, 5, None, "p", t),
    ]
    star = make_star(spark, customers=[customer_row(1)], nps_staging=staging)
    rows = ingest.conform_staging(star.nps_staging, star.customers, star.channels, "2025-03-01", "2025-03-31").collect()
    assert [(r.survey_id, r.channel_id, r.comment) for r in rows] == [(6, 1, "\tx")]
    q = ingest.staging_quarantine(star.nps_staging, star.customers, star.channels, star.nps, "2025-03-01", "2025-03-31")
    reasons = {r.survey_id: r.reject_reason for r in q.collect()}
    assert reasons == {1: "bad_score", 2: "bad_score", 3: "bad_score", 4: "unknown_customer", 5: "unknown_channel", 7: "unknown_channel"}


def test_load_rewrites_only_the_months_its_window_touches(spark, tmp_path):
    import os
    jan, mar = date(2025, 1, 10), date(2025, 3, 5)
    nps = [
        nps_row(10, 1, jan, 8),
        nps_row(11, 1, mar, 9, sent_at=datetime(2025, 3, 5, 10)),
        nps_row(12, 1, mar, 3, sent_at=datetime(2025, 3, 5, 8)),
        (13, 1, 1, None, 7, "passive", None, "card", None),
    ]
    t_mar, t_apr = datetime(2025, 3, 7, 9), datetime(2025, 4, 3, 9)
    staging = [(20, 1, "App", t_mar, 10, None, "p", t_mar), (21, 1, "App", t_apr, 2, None, "p", t_apr)]
    star = make_star(spark, customers=[customer_row(1)], nps=nps, nps_staging=staging)
    target = ingest.NpsTable(spark, f"{tmp_path}/t", star.nps)
    march = ingest.load_nps(star, target, "2025-03-01", "2025-03-31")
    assert sorted(r.survey_id for r in march.table.collect()) == [10, 11, 13, 20]
    assert sorted(d for d in os.listdir(target.version_path(1)) if d.startswith("year_month=")) == ["year_month=202503"]
    april = ingest.load_nps(star, target, "2025-04-01", "2025-04-30")
    assert sorted(r.survey_id for r in april.table.collect()) == [10, 11, 13, 20, 21]
    assert sorted(d for d in os.listdir(target.version_path(2)) if d.startswith("year_month=")) == ["year_month=202504"]
    held = {(r.year_month, r.version) for r in target.manifest(2).collect()}
    assert held == {(202503, 1), (202504, 2)}
    assert sorted(r.survey_id for r in target.read(1).collect()) == [10, 11, 13, 20]


def test_load_twice_keeps_duplicates_then_dedup_after(spark, tmp_path):
    t1, t2 = datetime(2025, 3, 5, 9), datetime(2025, 3, 5, 11)
    staging = [(1, 1, "App", t1, 9, None, "p", t1), (2, 1, "App", t2, 3, None, "p", t2)]
    folder = f"{tmp_path}/t"
    star = make_star(spark, customers=[customer_row(1)], nps_staging=staging)
    target = ingest.NpsTable(spark, folder, star.nps)
    first = ingest.load_nps(star, target, "2025-03-01", "2025-03-31", run_at=datetime(2025, 4, 1))
    assert first.table.count() == 2 and first.rows_inserted == 2
    second = ingest.load_nps(star, target, "2025-03-01", "2025-03-31", run_at=datetime(2025, 4, 2))
    assert second.table.count() == 2 and second.rows_inserted == 1
    assert [r.rows_inserted for r in target.log().orderBy("table_version").collect()] == [2, 1]
    other = ingest.NpsTable(spark, f"{tmp_path}/u", star.nps)
    for _ in range(2):
        res = ingest.load_nps(star, other, "2025-03-01", "2025-03-31", dedup_after=True)
        assert [r.survey_id for r in res.table.collect()] == [2]


def test_rerun_leaves_out_what_the_final_dedup_removed(spark, tmp_path):
    # Survey 1 is stored, staged twice with a later time, and replaced by survey 2, which the load brings.
    day = date(2025, 3, 5)
    later, latest = datetime(2025, 3, 5, 11), datetime(2025, 3, 5, 12)
    staging = [(1, 1, "App", latest, 9, None, "p", latest)] * 2 + [(2, 1, "App", later, 3, None, "p", later)]
    star = make_star(spark, customers=[customer_row(1)], nps=[nps_row(1, 1, day, 9)], nps_staging=staging)
    target = ingest.NpsTable(spark, f"{tmp_path}/t", star.nps)
    runs = [ingest.load_nps(star, target, "2025-03-01", "2025-03-31", dedup_after=True) for _ in range(2)]
    assert [[r.survey_id for r in run.table.collect()] for run in runs] == [[2], [2]]
    assert [run.rows_inserted for run in runs] == [1, 0]


def test_load_refuses_repeated_id_and_unknown_day(spark, tmp_path):
    t = datetime(2025, 3, 5, 9)
    star = make_star(spark, customers=[customer_row(1)], nps_staging=[(5, 1, "App", t, 9, None, "p", t)] * 2)
    target = ingest.NpsTable(spark, f"{tmp_path}/t", star.nps)
    with pytest.raises(ingest.LoadValidationError):
        ingest.load_nps(star, target, "2025-03-01", "2025-03-31")
    assert target.current_version() == 0 and target.log().count() == 0
    short = make_star(spark, customers=[customer_row(1)], nps_staging=[(5, 1, "App", t, 9, None, "p", t)],
                      calendar=[(20250301, date(2025, 3, 1), 2025, 3, 1, 9, "Saturday")])
    with pytest.raises(ingest.LoadValidationError):
        ingest.load_nps(short, ingest.NpsTable(spark, f"{tmp_path}/s", short.nps), "2025-03-01", "2025-03-31")


def test_load_stopped_before_commit_then_rerun(spark, tmp_path):
    t = datetime(2025, 3, 5, 9)
    staging = [(i, 1, "App", t, 9, None, "p", t) for i in range(1, 4)]
    star = make_star(spark, customers=[customer_row(1)], nps_staging=staging)
    target = ingest.NpsTable(spark, f"{tmp_path}/t", star.nps)

    def stop():
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        ingest.load_nps(star, target, "2025-03-01", "2025-03-31", dedup_after=True, before_commit=stop)
    assert target.current_version() == 0
    res = ingest.load_nps(star, target, "2025-03-01", "2025-03-31", dedup_after=True)
    clean = ingest.load_nps(star, ingest.NpsTable(spark, f"{tmp_path}/c", star.nps), "2025-03-01", "2025-03-31", dedup_after=True)
    assert sorted(res.table.collect()) == sorted(clean.table.collect())
    assert target.log().count() == 1


def test_measures_mom_and_blank_rules(spark):
    nps = [nps_row(1, 1, date(2025, 1, 5), 7), nps_row(2, 1, date(2025, 1, 6), 8), nps_row(3, 1, date(2025, 2, 5), 10),
           nps_row(4, 1, date(2025, 4, 5), 0)]
    star = make_star(spark, nps=nps)
    got = {r.month: (r.nps, r.nps_mom) for r in measures.measure_nps_mom(star, []).collect()}
    assert got == {1: (0.0, None), 2: (100.0, 100.0), 4: (-100.0, None)}


def test_calendar_iso_weeks(spark):
    star = make_star(spark, calendar=None)
    wk = {r.date: r.iso_week for r in star.calendar.where("date_id in (20250105, 20250106, 20241230)").collect()}
    assert wk == {date(2025, 1, 5): 1, date(2025, 1, 6): 2, date(2024, 12, 30): 1}


def test_repeat_contacts_window(spark):
    con = [contact_row(1, 1, date(2025, 3, 1)), contact_row(2, 1, date(2025, 3, 8)), contact_row(3, 1, date(2025, 3, 20)),
           contact_row(4, 2, date(2025, 3, 1)), contact_row(5, 2, date(2025, 3, 1)), contact_row(5, 2, date(2025, 3, 1))]
    from cxlens.operators import contacts
    r = contacts.repeat_contact_rate(make_star(spark, contacts=con)).collect()[0]
    assert (r.contacts, r.repeated) == (5, 3)


def test_month_snapshots_bounds():
    bounds = insights.churn_snapshot_bounds([(2025, 2), (2025, 6)])
    assert bounds == [(202502, date(2024, 8, 29), date(2025, 2, 28)), (202506, date(2024, 12, 31), date(2025, 6, 30))]


def test_channel_switching_compares_consecutive_months(spark):
    jan, feb, mar = date(2025, 1, 15), date(2025, 2, 15), date(2025, 3, 15)
    rows = [
        contact_row(1, 1, jan, channel_id=4), contact_row(2, 1, feb, channel_id=1),
        contact_row(3, 2, jan, channel_id=1), contact_row(4, 2, feb, channel_id=2),
        contact_row(5, 3, jan, channel_id=4), contact_row(6, 3, jan, channel_id=3), contact_row(7, 3, feb, channel_id=1),
        contact_row(8, 4, jan, channel_id=2), contact_row(9, 4, mar, channel_id=1),
        contact_row(10, 5, jan, channel_id=2), contact_row(11, 5, feb, channel_id=1), contact_row(11, 5, feb, channel_id=1),
        contact_row(12, None, jan, channel_id=2), contact_row(13, None, feb, channel_id=1),
    ]
    star = make_star(spark, contacts=rows)
    got = [tuple(r) for r in contacts.channel_switching(star).collect()]
    # February: customers 1, 2, 3 and 5 were also active in January; 1 and 5 were assisted and moved
    # to digital, 2 moved the other way, 3 was mixed. Customer 4 skipped February, so March compares
    # nobody. The repeated contact 11 counts once.
    assert got == [(2025, 2, 4, 2, 2, 1, 100.0)]


def test_nps_by_tenure_band_edges_and_unknowns(spark):
    from decimal import Decimal

    def cust(cid, years):
        return (cid, "Retail", None if years is None else Decimal(years), "App", "North", True)

    customers = [cust(1, "0.99"), cust(2, "1.00"), cust(3, "10.00"), cust(4, None), cust(5, "2.00"), cust(5, "12.00")]
    nps = [nps_row(1, 1, D, 10), nps_row(2, 2, D, 9), nps_row(3, 3, D, 3), nps_row(4, 4, D, 8),
           nps_row(5, 5, D, 10), nps_row(6, 99, D, 0), nps_row(7, None, D, None)]
    star = make_star(spark, customers=customers, nps=nps)
    got = {r.tenure_band: (r.surveys, r.promoters, r.detractors, r.nps) for r in insights.nps_by_tenure_band(star).collect()}
    assert got == {
        "under 1 year": (1, 1, 0, 100.0),
        "1-3 years": (1, 1, 0, 100.0),
        "10+ years": (2, 1, 1, 0.0),
        "unknown": (3, 0, 2, -200 / 3),
    }


@pytest.mark.parametrize("latest", [True, False])
def test_pick_per_group_matches_brute_force(spark, latest):
    import random

    rng = random.Random(7)

    def maybe(v):
        return None if rng.random() < 0.2 else v

    rows = [(maybe(rng.randint(1, 3)), maybe(rng.randint(1, 2)), maybe(rng.randint(0, 4)), maybe(rng.randint(0, 3)),
             maybe(rng.choice("abc"))) for _ in range(300)]
    rows += rows[:20]
    df = spark.createDataFrame(rows, "k1 int, k2 int, o1 int, o2 int, note string")
    got = [tuple(r) for r in kpi.pick_per_group(df, ["k1", "k2"], ["o1", "o2"], latest=latest).collect()]

    def rank(r):
        # NULL sorts below any value; order columns first, then the rest in column order.
        k1, k2, o1, o2, note = r
        return tuple((0,) if v is None else (1, v) for v in (o1, o2, k1, k2, note))

    groups = {}
    for r in rows:
        groups.setdefault((r[0], r[1]), []).append(r)
    pick = max if latest else min
    expected = [pick(g, key=rank) for g in groups.values()]
    assert sorted(got, key=rank) == sorted(expected, key=rank)


def test_month_over_month_respects_the_dates_picked(spark):
    days = [(date(2025, 2, 10), 10), (date(2025, 2, 20), 0), (date(2025, 3, 10), 10), (date(2025, 3, 12), 0), (date(2025, 3, 31), 10)]
    star = make_star(spark, nps=[nps_row(i, 1, d, s) for i, (d, s) in enumerate(days)])
    part, = measures.measure_nps_mom(star, [], ("2025-03-10", "2025-03-12")).collect()
    assert (part.month, part.nps, part.nps_prev, part.nps_mom) == (3, 0.0, 100.0, -100.0)
    whole, = measures.measure_nps_mom(star, [], ("2025-03-01", "2025-03-31")).collect()
    assert (round(whole.nps, 2), whole.nps_prev) == (33.33, 0.0)


def test_forecast_is_zero_on_closed_weekdays_and_starts_at_first_contact(spark):
    days = [date(2025, 5, 1) + timedelta(days=k) for k in range(61)]
    rows = [contact_row(k, 1, d, channel_id=4) for k, d in enumerate(days) if d.weekday() != 6]
    rows += [contact_row(100 + k, 1, d, channel_id=1) for k, d in enumerate(days) if d >= date(2025, 6, 17)]
    forecast = models.contact_volume_forecast(make_star(spark, contacts=rows)).collect()
    branch = {r.date.weekday(): r.forecast_contacts for r in forecast if r.channel == "Branch"}
    assert branch[6] == 0 and branch[0] > 0.8
    assert all(abs(r.forecast_contacts - 1) < 0.01 for r in forecast if r.channel == "App")


def test_contact_reasons_rank_ties_alike(spark):
    reasons = ["a", "a", "b", "b", "c", None, None, None]
    star = make_star(spark, contacts=[contact_row(k, 1, D, reason=r) for k, r in enumerate(reasons)])
    got = [(r.reason, r.contacts, r.share, r["rank"]) for r in measures.contact_reasons(star).collect()]
    assert got == [(None, 3, 0.375, 1), ("a", 2, 0.25, 2), ("b", 2, 0.25, 2), ("c", 1, 0.125, 4)]


def test_one_busy_day_and_channel_is_laid_out_by_several_tasks(spark, tmp_path):
    star = make_star(spark, contacts=[contact_row(k, 1, D) for k in range(4000)])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        layout.write_fact_layout(star.contacts.repartition(8), "contacts", f"{tmp_path}/contacts")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(list((tmp_path / "contacts" / "year_month=202503").glob("*.parquet"))) > 1


def test_unreadable_load_log_raises(spark, tmp_path):
    (tmp_path / "load_log").mkdir()
    (tmp_path / "load_log" / "part-0.parquet").write_text("not a table")
    table = ingest.NpsTable(spark, str(tmp_path), make_star(spark).nps)
    with pytest.raises(Exception, match="(?i)parquet"):
        table.current_version()


def test_slicer_filters_reach_every_fact(spark):
    other = date(2025, 4, 1)
    star = make_star(
        spark, customers=[customer_row(1, segment="Premium"), customer_row(2)], nps=[nps_row(1, 1, D, 9), nps_row(2, 2, D, 0), nps_row(3, 1, other, 0)],
        csat=[csat_row(1, 1, D, 4), csat_row(2, None, D, 1)], contacts=[contact_row(1, 1, D), contact_row(2, 99, D, False), contact_row(3, 1, other, False)])
    cards = measures.sliced_kpi_cards(star, ("2025-03-01", "2025-03-31"), segment="Premium").first()
    assert tuple(cards) == (100.0, 80.0, 100.0, 1)


def test_segment_scorecard_ranks_best_first(spark):
    star = make_star(spark, customers=[customer_row(1, segment="SME"), customer_row(2)], nps=[nps_row(1, 1, D, 9)],
                     csat=[csat_row(1, 1, D, 2), csat_row(2, 2, D, 5), csat_row(3, None, D, 5)], contacts=[contact_row(1, 1, D)])
    got = {r.segment: tuple(r)[1:] for r in insights.segment_scorecard(star).collect()}
    assert got == {"SME": (100.0, 40.0, 100.0, 3, 1), "Retail": (None, 100.0, None, 1, None), None: (None, 100.0, None, 1, None)}


def test_missing_columns_take_their_defaults(spark):
    rows = spark.createDataFrame([(1, None), (2, True)], "interaction_id long, resolved_first boolean")
    assert [r.escalated for r in apply_defaults(rows, "contacts").collect()] == [False, False]
    given = spark.createDataFrame([(1, None)], "customer_id long, active boolean")
    assert apply_defaults(given, "customers").first().active is None


def test_churn_history_and_model_stay_in_a_named_folder(spark, sf001, tmp_path):
    first = jobs.churn_risk_monthly_snapshots(spark, sf001, str(tmp_path)).count()
    assert first and jobs.churn_risk_monthly_snapshots(spark, sf001, str(tmp_path)).count() == first
    jobs.csat_dissatisfaction_model(spark, sf001, str(tmp_path))
    assert models.load_model(f"{tmp_path}/model").stages
