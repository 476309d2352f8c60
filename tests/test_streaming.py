"""Streaming over a staging feed that lands as several files, with a stop and a restart."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from cxlens.streaming.staging_feed import StreamLoad, landing_monitor, running_nps_by_channel_day
from star_builder import customer_row, make_star, nps_row


def _feed(spark, folder, batches):
    from cxlens.sources.tables import NPS_STAGING
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, NPS_STAGING).coalesce(1).write.mode("overwrite").parquet(f"{folder}/landing-{i:03d}")
    return f"{folder}/landing-*/*.parquet"


def _batches():
    a, b = datetime(2025, 3, 5, 9), datetime(2025, 3, 6, 9)
    late = datetime(2025, 4, 20, 9)
    # Made-up staged answers: a replay of a stored survey, a survey landing twice with a
    # different score, a late landing, and rejects.
    return [
        [(100, 1, "App", a, 9, " ok ", "p", a), (101, 1, "web ", a, 3, None, "p", a), (1, 1, "App", a, 0, None, "p", a)],
        [(101, 1, "Web", a, 10, None, "p", b), (102, 2, "Fax", a, 5, None, "p", b), (103, 1, "App", a, 11, None, "p", b)],
        [(104, 1, "Branch", a, 7, None, "p", late), (None, 1, "App", a, 7, None, "p", late)],
    ]


def _star(spark):
    return make_star(spark, customers=[customer_row(1)], nps=[nps_row(1, 1, date(2025, 3, 5), 5)])


def test_stream_load_restart_equals_uninterrupted(spark, tmp_path):
    star = _star(spark)
    feed = _feed(spark, f"{tmp_path}/feed", _batches())
    clean = StreamLoad(star, f"{tmp_path}/clean")
    clean.run(feed, files_per_batch=1)
    expected = sorted(clean.table().collect())
    assert [r.survey_id for r in expected] == [1, 100, 101, 104]
    assert {r.survey_id: r.nps_score for r in expected}[101] == 3
    StreamLoad(star, f"{tmp_path}/r").run(feed, files_per_batch=1, max_batches=1)
    again = StreamLoad(star, f"{tmp_path}/r")
    again.run(feed, files_per_batch=1)
    assert sorted(again.table().collect()) == expected
    assert sorted(r.batch_id for r in again.log().collect()) == [0, 1, 2]
    assert sum(r.rows_inserted for r in again.log().collect()) == 3
    reasons = sorted(r.reject_reason for r in again.quarantine().collect())
    assert reasons == ["bad_score", "null_id", "unknown_customer"]


def test_stream_stopped_between_rows_and_log_row(spark, tmp_path):
    star = _star(spark)
    feed = _feed(spark, f"{tmp_path}/feed", _batches())
    load = StreamLoad(star, f"{tmp_path}/r")
    # The folder's log can't be written: the first batch ends after its rows.
    blocked = tmp_path / "r" / "load_log"
    blocked.parent.mkdir()
    blocked.write_text("not a folder")
    with pytest.raises(Exception):
        load.run(feed, files_per_batch=1)
    blocked.unlink()
    load.run(feed, files_per_batch=1)
    assert sorted(r.survey_id for r in load.table().collect()) == [1, 100, 101, 104]
    assert sorted((r.batch_id, r.rows_inserted) for r in load.log().collect()) == [(0, 2), (1, 0), (2, 1)]


def test_running_nps_counts_each_survey_once(spark, tmp_path):
    star = _star(spark)
    feed = _feed(spark, f"{tmp_path}/feed", _batches())
    rows = {(r.day, r.channel): r for r in running_nps_by_channel_day(star, feed, f"{tmp_path}/out", files_per_batch=1).collect()}
    web = rows[(date(2025, 3, 5), "Web")]
    assert (web.surveys, web.promoters, web.detractors) == (1, 0, 1)
    assert rows[(date(2025, 3, 5), "Branch")].surveys == 1


def test_landing_monitor(spark, tmp_path):
    star = _star(spark)
    feed = _feed(spark, f"{tmp_path}/feed", _batches())
    rows = {r.landing_day: r for r in landing_monitor(star, feed, f"{tmp_path}/m", files_per_batch=1).collect()}
    assert (rows[date(2025, 4, 20)].landed, rows[date(2025, 4, 20)].rejected, rows[date(2025, 4, 20)].late) == (2, 1, 2)
    assert (rows[date(2025, 3, 6)].landed, rows[date(2025, 3, 6)].rejected) == (3, 2)
