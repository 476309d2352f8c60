"""Every job with reference SQL returns the same rows as that SQL on DuckDB.

On the odd star (NULLs, repeated rows and keys) the staged feed holds new surveys that land
twice; a window load must then refuse to append and write nothing, so for the loads the test
expects the validation error whenever the reference result repeats a survey id.
"""

from __future__ import annotations

import pytest

from cxlens.operators.ingest import LoadValidationError
from cxlens.plans import jobs
from cxlens.plans.reference_sql import REFERENCE_SQL
from helpers import assert_same, duck

NAMES = sorted(REFERENCE_SQL)
LOADS = {"nps_incremental_load", "nps_load_restart", "nps_monthly_backfill"}


def _check(spark, root, name):
    con = duck(root)
    if name in LOADS:
        repeated = con.execute(
            f"SELECT count(*) FROM (SELECT survey_id FROM ({REFERENCE_SQL[name]}) GROUP BY 1 HAVING count(*) > 1)"
        ).fetchone()[0]
        if repeated:
            with pytest.raises(LoadValidationError):
                getattr(jobs, name)(spark, root).collect()
            return
    assert_same(getattr(jobs, name)(spark, root), con, REFERENCE_SQL[name])


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sf001(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_odd(spark, odd, name):
    _check(spark, odd, name)
