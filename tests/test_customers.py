"""Corrected scores, erased customers and drawn invitations."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime

from cxlens.operators import corrections, customers, ingest, measures
from star_builder import contact_row, csat_row, customer_row, make_star, nps_row

D = date(2025, 3, 10)


def staged(survey_id, score, received_at, customer_id=1, comment=None):
    return (survey_id, customer_id, "App", datetime(2025, 3, 10), score, comment, "card", received_at)


def test_corrections_apply_once(spark, tmp_path):
    early, late = datetime(2025, 3, 11), datetime(2025, 3, 12)
    star = make_star(
        spark, nps=[nps_row(1, 1, D, 3), nps_row(2, 1, D, 9), nps_row(3, 1, date(2025, 4, 1), None), nps_row(4, 1, D, 5)],
        nps_staging=[staged(1, 10, early), staged(1, 7, late), staged(1, 8, late), staged(1, 8, late), staged(2, 11, late),
                     staged(3, 0, early), staged(4, 5, late), staged(9, 1, late), staged(None, 1, late)])
    target = ingest.NpsTable(spark, f"{tmp_path}/nps", star.nps)
    for _ in range(2):
        table = corrections.apply_corrections(target, star.nps_staging)
        assert sorted((r.survey_id, r.nps_score, r.category) for r in table.collect()) == [
            (1, 8, "passive"), (2, 9, "promoter"), (3, 0, "detractor"), (4, 5, "detractor")]
        log = corrections.change_log(target).select("survey_id", "old_score", "new_score", "landed_at").collect()
        assert sorted(map(tuple, log)) == [(1, 3, 8, late), (3, None, 0, early)]
    assert target.current_version() == 1


def test_corrections_that_stopped_are_not_in_the_log(spark, tmp_path):
    star = make_star(spark, nps=[nps_row(1, 1, D, 3)], nps_staging=[staged(1, 10, datetime(2025, 3, 11))])
    target = ingest.NpsTable(spark, f"{tmp_path}/nps", star.nps)
    corrections.survey_changes(star.nps, star.nps_staging).write.parquet(f"{target.folder}/corrections/version=1")
    assert corrections.change_log(target).count() == 0
    corrections.apply_corrections(target, star.nps_staging)
    assert corrections.change_log(target).count() == 1


def test_erasure_leaves_no_trace_and_all_kpis(spark, tmp_path):
    # The comments are made up for the test.
    landed = datetime(2025, 3, 11)
    star = make_star(
        spark, customers=[customer_row(1), customer_row(2, active=False), customer_row(3, active=None)],
        nps=[nps_row(k, k, D, 3 * k) for k in (1, 2, 3)], csat=[csat_row(k, k, D, k) for k in (1, 2, 3)],
        contacts=[contact_row(5, 2, D), contact_row(5, 2, D), contact_row(6, 1, D)],
        nps_staging=[staged(None, 3, landed, 2, "call me, I am number 2"), staged(8, 3, landed, 1, "fine")])
    erased = customers.erase_former_customers(star, f"{tmp_path}/erased")
    assert sorted(r.customer_id for r in erased.customers.collect()) == [1, 3]
    rows = Counter(map(tuple, customers.customer_references(erased).collect()))
    assert rows["contacts", 5, None, None] == 2 and rows["nps_staging", None, None, None] == 1 and rows["nps_staging", 8, 1, "fine"] == 1
    assert sum(rows.values()) == 11 and not any(row[2] == 2 for row in rows)
    assert sorted(map(str, measures.channel_scorecard(erased).collect())) == sorted(map(str, measures.channel_scorecard(star).collect()))
    log = {r.table_name: r.erased_rows for r in customers.erasure_log(star, f"{tmp_path}/erased").collect()}
    assert log == {"bank_customers": 1, "nps_responses": 1, "csat_responses": 1, "contacts": 2, "nps_staging": 1}
    again = customers.erase_former_customers(erased, f"{tmp_path}/again")
    assert Counter(map(tuple, customers.customer_references(again).collect())) == rows


def test_invitations_take_a_tenth_of_each_segment(spark):
    spellings = ["Pensi\u00f3n", "PENSI\u00d3N ", "Pensio\u0301n", "\tpensi\u00f3n"]
    people = [customer_row(k, segment=spellings[k % 4]) for k in range(1, 1002)]
    people += [customer_row(k, segment=None) for k in range(2001, 2012)] + [customer_row(k, segment="") for k in range(3001, 3004)]
    people += [customer_row(4001, segment="SME", active=False), customer_row(4002, segment="SME", active=None), customer_row(4003, segment="SME")]
    star = make_star(spark, customers=people, nps=[nps_row(1, 1, date(2025, 4, 2), 5), nps_row(2, 2, date(2025, 4, 1), 5), nps_row(3, 4003, D, 5)])

    def draw(seed, star=star):
        return sorted(r.customer_id for r in customers.survey_invitation_sample(star, 20250402, seed).collect())

    first = draw(1)
    assert Counter(k // 1000 if k > 1001 else 0 for k in first) == {0: 100, 2: 2, 3: 1, 4: 1}
    assert 1 not in first and len(set(first)) == len(first)
    assert first == draw(1, star.replace(customers=star.customers.repartition(7).sortWithinPartitions("region"))) != draw(2)
    drawn = Counter(k for seed in range(12) for k in draw(seed) if k <= 1001)
    assert max(drawn.values()) <= 7 and len(drawn) > 600
    assert draw(1, star.replace(customers=star.customers.limit(0))) == []
