"""Groups of few rows are formed after the rows are dealt over the tasks: no scan keeps nearly every row in memory."""

from __future__ import annotations

import pytest

from cxlens.operators import clean_load, contacts, distinct, journeys
from star_builder import make_star


def plan_of(rows) -> list[str]:
    """The steps of a plan, each before its inputs."""
    return rows._jdf.queryExecution().executedPlan().toString().splitlines()


def steps_before_grouping(rows, partial: str) -> list[str]:
    """The steps below the last one that names ``partial``."""
    plan = plan_of(rows)
    return plan[max(k for k, line in enumerate(plan) if partial in line) + 1:]


@pytest.mark.parametrize("find", [journeys.issue_episodes, contacts.repeat_contact_rate])
def test_each_task_sorts_its_share_of_customers(spark, find):
    plan = plan_of(find(make_star(spark)))
    window = next(k for k, line in enumerate(plan) if " Window [" in line or "Window [" in line)
    assert "REPARTITION_BY_NUM" in next(line for line in plan[window:] if "Exchange" in line)


def test_bitmaps_are_built_once(spark):
    plan = plan_of(distinct.customer_bitmaps(make_star(spark)))
    final, partial = (next(k for k, line in enumerate(plan) if name in line) for name in ("[bitmap_construct_agg", "partial_bitmap_construct_agg"))
    assert not any("Exchange" in line for line in plan[final:partial])


def test_clean_load_deals_rows_by_id(spark, tmp_path, monkeypatch):
    dealt_by = []
    deal = clean_load.dealt
    monkeypatch.setattr(clean_load, "dealt", lambda rows, *columns: dealt_by.append(columns) or deal(rows, *columns))
    assert clean_load.load_clean_star(make_star(spark), str(tmp_path)).count() == 0
    assert dealt_by == [("survey_id",), ("csat_id",), ("interaction_id",)]
