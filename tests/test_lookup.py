"""One customer's rows are found without reading most others; hand-worked cases of what customers went through."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cxlens.operators import contacts, insights, journeys
from cxlens.sources import layout
from star_builder import contact_row, csat_row, customer_row, make_star, nps_row

D = date(2025, 3, 10)


def rows_read(rows: DataFrame) -> tuple[int, int]:
    """How many rows a query over one table returns, and how many its scan has let through."""
    found = len(rows.collect())
    return found, rows._jdf.queryExecution().executedPlan().collectLeaves().apply(0).metrics().apply("numOutputRows").value()


def test_one_history_is_found_in_few_rows(spark, tmp_path):
    events = spark.range(200_000).select((F.col("id") % 5000).alias("customer_id"), (F.col("id") / 5000).cast("long").alias("position"))
    journeys.write_timeline(events, f"{tmp_path}/timeline")
    found, read = rows_read(spark.read.parquet(f"{tmp_path}/timeline").where("customer_id = 1234"))
    assert found == 40 and read <= 200_000 // 4


def test_row_groups_without_a_customer_are_skipped(spark, tmp_path):
    # So many customers that their numbers are stored without a dictionary. None has an odd number.
    star = make_star(spark)
    many = spark.range(400_000).select(
        F.col("id").alias("interaction_id"), (2 * F.col("id")).alias("customer_id"), F.lit(1).cast("long").alias("channel_id"),
        (20250301 + F.col("id") % 7).alias("date_id"), *[F.lit(None).cast(f.dataType).alias(f.name) for f in star.contacts.schema[4:]])
    layout.write_fact_layout(many.coalesce(1), "contacts", f"{tmp_path}/contacts")
    stored = layout.read_fact_layout(spark, f"{tmp_path}/contacts", "contacts")
    found, read = rows_read(stored.where("customer_id = 222222"))
    assert found == 1 and 0 < read < 400_000
    assert rows_read(stored.where("customer_id = 222223")) == (0, 0)


def test_timeline_orders_a_day_by_kind_of_event(spark):
    star = make_star(
        spark, nps=[nps_row(1, 7, D, 3)], csat=[csat_row(5, 7, D, 4)],
        contacts=[contact_row(9, 7, D), contact_row(9, 7, D), contact_row(2, 7, D + timedelta(days=1)), contact_row(3, None, D)])
    got = sorted((r.customer_id, r.position, r.event, r.event_id) for r in journeys.customer_timeline(star).collect())
    assert got == [(7, 1, "contact", 9), (7, 2, "csat", 5), (7, 3, "nps", 1), (7, 4, "contact", 2)]


def test_detractors_are_followed_to_the_next_day_with_a_survey(spark):
    day = [D + timedelta(days=k) for k in range(9)]
    star = make_star(
        spark, nps=[nps_row(1, 7, D, 3), nps_row(2, 7, D, 10), nps_row(3, 7, day[4], 9), nps_row(4, 7, day[4], None), nps_row(5, 8, D, 0)],
        contacts=[contact_row(k, 7, day[k]) for k in (0, 1, 4, 5)] + [contact_row(1, 7, day[1]), contact_row(8, 8, day[8])])
    got = {r.survey_id: tuple(r)[2:] for r in journeys.detractor_recovery(star).collect()}
    assert got == {1: (4, 4, False, 2), 4: (None, None, None, 1), 5: (None, None, None, 1)}


def test_surge_against_the_same_weekday(spark):
    first = date(2024, 10, 1)
    rows = [contact_row(10 * w + k, 1, first + timedelta(days=7 * w), reason=" Card") for w, n in enumerate([1, 2, 3, 4, 0, 0, 6, 6, 9]) for k in range(n)]
    got = {r.date: tuple(r)[1:] for r in contacts.contact_surges(make_star(spark, contacts=rows)).collect()}
    assert got[first + timedelta(days=56)] == (1, "card", 9, 2.5, 6.5)
    assert got[first + timedelta(days=63)] == (1, "card", 0, 3.5, -3.5) and min(got) == first + timedelta(days=56)


def test_agents_are_compared_on_their_own_cases(spark):
    rows = [contact_row(1, 1, D, True, agent=1, reason="a"), contact_row(2, 1, D, False, agent=2, reason="A "), contact_row(3, 1, D, None, agent=2, reason=None)]
    got = {r.agent_id: tuple(r)[1:] for r in contacts.agent_fcr_adjusted(make_star(spark, contacts=rows)).collect()}
    assert got == {1: (1, 100.0, 50.0), 2: (2, 0.0, 25.0)}


def test_effects_add_up_to_the_change(spark):
    january, june = date(2025, 1, 5), date(2025, 6, 5)
    nps = [nps_row(1, 1, january, 10), nps_row(2, 2, january, 0), nps_row(3, 1, june, 10), nps_row(4, 1, june, 10), nps_row(5, 2, june, 7), nps_row(6, 9, june, 9)]
    star = make_star(spark, customers=[customer_row(1, "A"), customer_row(2, "B")], nps=nps)
    got = {r.segment: tuple(r)[2:] for r in insights.nps_change_drivers(star, 202501, 202506).collect()}
    # Total NPS goes from 0 to 75; segment A keeps 100, B goes from -100 to 0, the unknown customer is new.
    assert got == {"A": (1, 2, 0.0, 0.0), "B": (1, 1, 37.5, 21.875), None: (0, 1, 0.0, 15.625)}
