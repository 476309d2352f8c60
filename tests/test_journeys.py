"""Hand-worked cases for contact histories, issues, agents' CSAT, comment terms, period KPIs and the clean load."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from cxlens.operators import comments, journeys, measures
from cxlens.sources.csv_import import SOURCE_TABLES
from cxlens.sources.tables import read_table_csv
from star_builder import contact_row, csat_row, customer_row, make_star, nps_row

D = date(2025, 3, 10)


def day(n: int) -> date:
    return D + timedelta(days=n)


def test_contact_history_counts_thirty_days_and_the_survey_day(spark):
    star = make_star(
        spark,
        nps=[nps_row(1, 7, D, 3), nps_row(2, 8, D, 9), nps_row(3, None, D, 9), nps_row(4, 7, date(2026, 1, 1), 9)],
        contacts=[contact_row(1, 7, day(-31)), contact_row(2, 7, day(-30), False, channel_id=2, reason="old"),
                  contact_row(3, 7, D, None, channel_id=3, reason="first"), contact_row(4, 7, D, channel_id=3, reason=" Last", escalated=True),
                  contact_row(4, 7, D, channel_id=3, reason=" Last", escalated=True), contact_row(5, 7, day(1)), contact_row(6, None, D)])
    got = {r.survey_id: tuple(r)[1:] for r in journeys.survey_contact_history(star).collect()}
    assert got == {1: (3, 3, 1, 1, 2, 0, " Last"), 2: (9, 0, 0, 0, 0, None, None), 3: (9, 0, 0, 0, 0, None, None)}


def test_issues_split_after_more_than_seven_days(spark):
    star = make_star(spark, contacts=[
        contact_row(1, 7, D, reason="Card "), contact_row(2, 7, day(7), False, channel_id=2, reason="card"),
        contact_row(3, 7, day(15), reason="card", seconds=None), contact_row(4, 7, D, reason=None), contact_row(5, 8, day(1), reason="card"),
        contact_row(5, 8, day(1), reason="card"), contact_row(6, None, D)])
    got = sorted((tuple(r) for r in journeys.issue_episodes(star).collect()), key=str)
    assert got == sorted([
        (7, "card", D, day(7), 2, 2, 1, 0, 120), (7, "card", day(15), day(15), 1, 1, 1, 0, None),
        (7, None, D, D, 1, 1, 1, 0, 60), (8, "card", day(1), day(1), 1, 1, 1, 0, 60)], key=str)


def test_an_answer_counts_once_for_each_agent(spark):
    star = make_star(
        spark, csat=[csat_row(1, 7, D, 5), csat_row(2, 8, D, 1), csat_row(3, 8, D, None), csat_row(4, None, D, 5), csat_row(5, 7, day(1), 5)],
        contacts=[contact_row(1, 7, D, agent=1), contact_row(2, 7, D, agent=1), contact_row(3, 7, D, agent=2), contact_row(4, 8, D, agent=1),
                  contact_row(5, None, D, agent=1), contact_row(6, 7, D, agent=None)])
    got = {r.agent_id: tuple(r)[1:] for r in journeys.agent_csat_attribution(star).collect()}
    assert got == {1: (3, 1, 60.0, 20.0), 2: (1, 1, 100.0, None)}


def test_terms_are_words_and_pairs_parted_by_white_space_only(spark):
    # Invented comments; in the second a stray combining accent stands before the x.
    texts = ["  App crashed,\tapp  CRASHED app2day", "Muy\nlento café ́x", "don't", "\U0001f600 12", None, ""]
    rows = spark.createDataFrame([(t,) for t in texts], "comment string")
    got = [None if r.t is None else set(r.t) for r in rows.select(comments.comment_terms(F.col("comment")).alias("t")).collect()]
    assert got == [{"app", "crashed", "day", "app crashed", "crashed app"},
                   {"muy", "lento", "café", "x", "muy lento", "lento café"}, {"don", "t"}, set(), None, set()]


def test_period_compares_with_the_same_dates_a_month_earlier(spark):
    star = make_star(
        spark, channels=[(1, "App", "digital"), (2, "Web", "digital")],
        nps=[nps_row(1, 7, D, 9), nps_row(2, 7, date(2025, 2, 12), 0), nps_row(3, 7, date(2025, 2, 13), 9), nps_row(4, 7, D, 0, channel_id=None)],
        contacts=[contact_row(1, 7, D), contact_row(2, 7, day(2), False), contact_row(3, 7, day(3))])
    got = {r.channel: r for r in measures.period_kpi_comparison(star, ("2025-03-10", "2025-03-12")).collect()}
    assert set(got) == {"App", "Web", "All channels"}
    assert (got["App"].nps, got["App"].nps_change, got["App"].fcr_pct, got["App"].fcr_pct_change) == (100.0, 200.0, 50.0, None)
    assert (got["All channels"].nps, got["All channels"].contacts, got["All channels"].contacts_change) == (0.0, 2, 2)
    assert (got["Web"].nps, got["Web"].csat_pct, got["Web"].contacts, got["Web"].contacts_change) == (None, None, 0, 0)


def test_slicer_aggregate_keeps_totals(spark):
    star = make_star(spark, customers=[customer_row(7)], nps=[nps_row(1, 7, D, None), nps_row(2, 99, D, 9)],
                     csat=[csat_row(1, 7, D, 4), csat_row(2, 7, D, None)], contacts=[contact_row(1, None, D, None), contact_row(1, None, D, None)])
    got = {r.segment: tuple(r)[4:] for r in measures.kpi_slicer_aggregate(star).collect()}
    assert got == {"Retail": (1, 0, 1, 1, 4, 0, 0), None: (1, 1, 0, 0, 0, 2, 0)}


def test_csv_columns_are_found_by_source_name(spark, tmp_path):
    # Made-up channel export with another column order, an extra column and an empty text.
    (tmp_path / "dim_canal.csv").write_text('tipo,extra,canal_nome,canal_id\ndigital,x," A ""b"",\nc ",1\n,y,"",2\n', encoding="utf-8")
    columns = SOURCE_TABLES["channels"][1]
    got = read_table_csv(spark, str(tmp_path / "dim_canal.csv"), "channels", columns).orderBy("channel_id").collect()
    assert [tuple(r) for r in got] == [(1, ' A "b",\nc ', "digital"), (2, "", None)]
    (tmp_path / "short.csv").write_text("canal_id,tipo\n1,digital\n", encoding="utf-8")
    with pytest.raises(ValueError, match="channel"):
        read_table_csv(spark, str(tmp_path / "short.csv"), "channels", columns)
    (tmp_path / "bad.csv").write_text("canal_id,canal_nome,tipo\none,App,digital\n", encoding="utf-8")
    with pytest.raises(Exception, match="MALFORMED"):
        read_table_csv(spark, str(tmp_path / "bad.csv"), "channels", columns).collect()
