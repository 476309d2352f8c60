"""After loads, the stored KPI table and violation report equal ones computed anew, and only changed months are written."""

from __future__ import annotations

import os
from collections import Counter
from datetime import date, datetime

import pytest

from cxlens.operators import ingest, refresh
from star_builder import contact_row, csat_row, customer_row, make_star, nps_row

MARCH, APRIL = ("2025-03-01", "2025-03-31"), ("2025-04-01", "2025-04-30")


def staged(survey_id, landed, score=10, customer_id=1):
    return (survey_id, customer_id, "App", landed, score, None, "p", landed)


@pytest.fixture
def star(spark):
    jan, mar = date(2025, 1, 10), date(2025, 3, 5)
    # A survey without a day, one of an unknown customer, and one sent again within March.
    nps = [nps_row(10, 1, jan, 8), nps_row(11, 1, mar, 11), nps_row(12, 1, mar, 3, sent_at=datetime(2025, 3, 5, 8)), nps_row(13, 77, mar, 3),
           (14, 2, 1, None, 7, "passive", None, "card", None)]
    march, april = datetime(2025, 3, 7, 9), datetime(2025, 4, 3, 9)
    return make_star(
        spark, customers=[customer_row(1), customer_row(2, segment=None)], nps=nps,
        csat=[csat_row(1, 1, mar, 5), csat_row(2, 2, jan, None)], contacts=[contact_row(1, 1, mar), contact_row(2, 9, date(2025, 4, 1))],
        nps_staging=[staged(20, march), staged(21, april, 2, 2), staged(22, april, 2, 1)])


def written_months(target, version):
    folder = f"{target.folder}/kpi_slicer_aggregate/version={version}"
    return sorted(d for d in os.listdir(folder) if d.startswith("year_month="))


def test_a_refused_load_changes_nothing(star, spark, tmp_path):
    target = ingest.NpsTable(spark, f"{tmp_path}/t", star.nps)
    refresh.load_and_refresh(star, target, *MARCH)
    kpis, report = refresh.kpi_table(target).read(1).collect(), refresh.violation_report(target).collect()
    again = star.replace(nps_staging=star.nps_staging.union(star.nps_staging))
    with pytest.raises(ingest.LoadValidationError):
        refresh.load_and_refresh(again, target, *APRIL)
    assert target.current_version() == 1 and target.log().count() == 1
    assert Counter(refresh.kpi_table(target).read(1).collect()) == Counter(kpis)
    assert Counter(refresh.violation_report(target).collect()) == Counter(report)
