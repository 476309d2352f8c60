"""Runnable jobs: each takes a SparkSession and the folder of a stored star.

These are the entry points a scheduler or a notebook calls. Each loads the star with fixed
schemas, runs one operator with the reporting parameters below and returns the result as a
lazy DataFrame. Jobs that write tables (loads, layouts, snapshots, published datasets) write
under a fresh run folder inside the cluster's shared folder (see ``cxlens.session``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cxlens.operators import approx, clean_load, comments, contacts, corrections, customers, distinct, ingest, insights, journeys, measures, models, quality, refresh, reports
from cxlens.plans import publish
from cxlens.streaming import staging_feed
from cxlens.session import run_folder
from cxlens.sources import layout
from cxlens.sources.calendar import fact_calendar as _fact_calendar
from cxlens.sources.tables import load_star

# Reporting clock: the close of the last loaded day (12:00 on 2025-06-30). Pass another clock
# to the operators to report as of another time.
CLOCK = "2025-06-30 12:00:00"
# Load window of the incremental NPS load.
LOAD_START, LOAD_END = "2025-03-01", "2025-03-31"


def nps_monthly_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return reports.nps_monthly_by_channel(load_star(spark, root), CLOCK)


def csat_by_segment_reason(spark: SparkSession, root: str) -> DataFrame:
    return reports.csat_by_segment_reason(load_star(spark, root), CLOCK)


def fcr_monthly_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return reports.fcr_monthly_by_channel(load_star(spark, root), CLOCK)


def executive_monthly(spark: SparkSession, root: str) -> DataFrame:
    return reports.executive_monthly(load_star(spark, root), CLOCK)


def executive_monthly_day_weighted(spark: SparkSession, root: str) -> DataFrame:
    return reports.executive_monthly_day_weighted(load_star(spark, root), CLOCK)


def dissatisfaction_drivers(spark: SparkSession, root: str) -> DataFrame:
    return reports.dissatisfaction_drivers(load_star(spark, root), CLOCK)


def churn_risk(spark: SparkSession, root: str) -> DataFrame:
    return reports.churn_risk(load_star(spark, root), CLOCK)


def dashboard_detail(spark: SparkSession, root: str) -> DataFrame:
    """The wide detail view, published under its name for SQL clients."""
    reports.dashboard_detail(load_star(spark, root)).createOrReplaceTempView("dashboard_detail")
    return spark.table("dashboard_detail")


def channel_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Current-month channel alerts, published under their name for SQL clients."""
    reports.channel_alerts(load_star(spark, root), CLOCK).createOrReplaceTempView("channel_alerts")
    return spark.table("channel_alerts")


def classify_nps(spark: SparkSession, root: str) -> DataFrame:
    from cxlens.functions.kpi import classify_nps as category
    nps = load_star(spark, root).nps
    return nps.select("survey_id", "nps_score", category(F.col("nps_score")).alias("category"))


# Measures and dashboard datasets.

def measure_nps(spark: SparkSession, root: str) -> DataFrame:
    return measures.measure_nps(load_star(spark, root), ["year", "month", "channel"])


def measure_csat(spark: SparkSession, root: str) -> DataFrame:
    return measures.measure_csat(load_star(spark, root), ["segment"])


def measure_fcr(spark: SparkSession, root: str) -> DataFrame:
    return measures.measure_fcr(load_star(spark, root), ["channel_type"])


def measure_tickets(spark: SparkSession, root: str) -> DataFrame:
    return measures.measure_tickets(load_star(spark, root), ["region", "segment"])


def measure_nps_mom(spark: SparkSession, root: str) -> DataFrame:
    return measures.measure_nps_mom(load_star(spark, root), ["channel"])


def kpi_cards(spark: SparkSession, root: str) -> DataFrame:
    return measures.kpi_cards(load_star(spark, root))


def nps_trend(spark: SparkSession, root: str) -> DataFrame:
    return measures.nps_trend(load_star(spark, root))


def ticket_share_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return measures.ticket_share_by_channel(load_star(spark, root))


def ticket_share_by_channel_type(spark: SparkSession, root: str) -> DataFrame:
    return measures.ticket_share_by_channel_type(load_star(spark, root))


def contact_reasons(spark: SparkSession, root: str) -> DataFrame:
    return measures.contact_reasons(load_star(spark, root))


def channel_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return measures.channel_scorecard(load_star(spark, root))


def sliced_kpi_cards(spark: SparkSession, root: str) -> DataFrame:
    """KPI cards for Premium customers over the second quarter of 2025."""
    return measures.sliced_kpi_cards(load_star(spark, root), ("2025-04-01", "2025-06-30"), segment="Premium")


def kpi_slicer_aggregate(spark: SparkSession, root: str) -> DataFrame:
    """The additive KPI table behind the dashboard's slicers, written for the report tool."""
    path = f"{run_folder(spark, 'slicer')}/kpi_slicer_aggregate"
    measures.kpi_slicer_aggregate(load_star(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def period_kpi_comparison(spark: SparkSession, root: str) -> DataFrame:
    """KPIs from 20 May to 10 June 2025 against the same dates one month earlier."""
    return measures.period_kpi_comparison(load_star(spark, root), ("2025-05-20", "2025-06-10"))


def rolling_distinct_customers(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Different customers of the last 30 days, counted from the table of customer bitmaps, which is written first."""
    star, path = load_star(spark, root), f"{folder or run_folder(spark, 'customer_bitmaps')}/customer_bitmaps"
    distinct.customer_bitmaps(star).write.mode("overwrite").parquet(path)
    return distinct.rolling_distinct_customers(star, spark.read.parquet(path))


# Analyses.

def nps_vs_target(spark: SparkSession, root: str) -> DataFrame:
    return insights.nps_vs_target(load_star(spark, root), CLOCK)


def fcr_vs_target(spark: SparkSession, root: str) -> DataFrame:
    return insights.fcr_vs_target(load_star(spark, root))


def fcr_point_value(spark: SparkSession, root: str) -> DataFrame:
    return insights.fcr_point_value(load_star(spark, root))


def segment_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return insights.segment_scorecard(load_star(spark, root))


def region_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return insights.region_scorecard(load_star(spark, root))


def nps_by_tenure_band(spark: SparkSession, root: str) -> DataFrame:
    return insights.nps_by_tenure_band(load_star(spark, root))


def nps_period_change(spark: SparkSession, root: str) -> DataFrame:
    return insights.nps_period_change(load_star(spark, root))


def retention_list(spark: SparkSession, root: str) -> DataFrame:
    return insights.retention_list(load_star(spark, root))


def nps_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    """What moved NPS from January to June 2025, per channel and segment."""
    return insights.nps_change_drivers(load_star(spark, root), 202501, 202506).withColumnsRenamed(
        {"surveys_earlier": "surveys_january", "surveys_later": "surveys_june"})


def weekly_nps_trend(spark: SparkSession, root: str) -> DataFrame:
    return insights.weekly_nps_trend(load_star(spark, root))


def executive_quarterly(spark: SparkSession, root: str) -> DataFrame:
    return insights.executive_quarterly(load_star(spark, root))


def churn_risk_by_segment(spark: SparkSession, root: str) -> DataFrame:
    return insights.churn_risk_by_segment(load_star(spark, root), CLOCK)


def churn_risk_monthly_snapshots(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The churn history after appending the month-end snapshots of January to June 2025.

    ``folder`` names a lasting history to go on with; months that it holds already stay as they are.
    """
    path = f"{folder or run_folder(spark, 'churn_snapshots')}/history"
    snaps = insights.churn_risk_monthly_snapshots(load_star(spark, root), [(2025, m) for m in range(1, 7)])
    held = ingest.read_or_empty(spark, path, snaps.schema).select("snapshot_month").distinct()
    snaps.join(held, "snapshot_month", "left_anti").write.mode("append").partitionBy("snapshot_month").parquet(path)
    return spark.read.schema(snaps.schema).parquet(path).select(*snaps.columns)


def nps_by_product_month(spark: SparkSession, root: str) -> DataFrame:
    return insights.nps_by_product_month(load_star(spark, root))


def nps_category_mix_monthly(spark: SparkSession, root: str) -> DataFrame:
    return insights.nps_category_mix_monthly(load_star(spark, root))


def detractor_comment_feed(spark: SparkSession, root: str) -> DataFrame:
    return insights.detractor_comment_feed(load_star(spark, root), CLOCK)


def weekday_contact_profile(spark: SparkSession, root: str) -> DataFrame:
    return insights.weekday_contact_profile(load_star(spark, root))


def csat_resolution_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return insights.csat_resolution_by_channel(load_star(spark, root))


def daily_channel_kpis(spark: SparkSession, root: str) -> DataFrame:
    return insights.daily_channel_kpis(load_star(spark, root))


def comment_term_drivers(spark: SparkSession, root: str) -> DataFrame:
    return comments.comment_term_drivers(load_star(spark, root).nps)


def fact_calendar(spark: SparkSession, root: str) -> DataFrame:
    """The calendar dimension rebuilt over the span of days the facts refer to."""
    return _fact_calendar(load_star(spark, root))


# Validation.

def primary_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.primary_key_violations(load_star(spark, root))


def foreign_key_orphans(spark: SparkSession, root: str) -> DataFrame:
    return quality.foreign_key_orphans(load_star(spark, root))


def domain_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.domain_violations(load_star(spark, root))


def star_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """The validation summary, written as a table beside the star's loads."""
    report = quality.star_integrity_report(load_star(spark, root))
    path = f"{run_folder(spark, 'integrity')}/star_integrity_report"
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Loading.

def dedup_surveys(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated NPS fact for the load window, written as the replacement table."""
    star = load_star(spark, root)
    path = f"{run_folder(spark, 'dedup_surveys')}/nps_responses"
    layout.write_fact_layout(ingest.dedup_surveys(star.nps, LOAD_START, LOAD_END), "nps", path)
    return layout.read_fact_layout(spark, path, "nps").select(*ingest.NPS_COLUMNS)


def conform_staging(spark: SparkSession, root: str) -> DataFrame:
    star = load_star(spark, root)
    return ingest.conform_staging(star.nps_staging, star.customers, star.channels, LOAD_START, LOAD_END)


def new_surveys(spark: SparkSession, root: str) -> DataFrame:
    star = load_star(spark, root)
    conformed = ingest.conform_staging(star.nps_staging, star.customers, star.channels, LOAD_START, LOAD_END)
    return ingest.new_surveys(conformed, ingest.dedup_surveys(star.nps, LOAD_START, LOAD_END))


def staging_quarantine(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Rejected staged rows of the load window, written to a new quarantine table in ``folder`` if one is named."""
    star = load_star(spark, root)
    rejected = ingest.staging_quarantine(
        star.nps_staging, star.customers, star.channels,
        ingest.dedup_surveys(star.nps, LOAD_START, LOAD_END), LOAD_START, LOAD_END)
    path = f"{folder or run_folder(spark, 'quarantine')}/nps_quarantine"
    rejected.write.parquet(path)
    return spark.read.parquet(path)


def _target(spark: SparkSession, root: str, job: str, folder: str | None = None):
    star = load_star(spark, root)
    return star, ingest.NpsTable(spark, folder or run_folder(spark, job), star.nps)


def nps_incremental_load(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The NPS fact after the window's load. ``folder`` names a lasting table and log to go on with."""
    star, target = _target(spark, root, "nps_load", folder)
    return ingest.load_nps(star, target, LOAD_START, LOAD_END).table


def load_audit_log(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The log row of the window's load, appended to the log in ``folder`` if one is named."""
    star, target = _target(spark, root, "nps_load", folder)
    return ingest.load_nps(star, target, LOAD_START, LOAD_END).log_row


def nps_load_restart(spark: SparkSession, root: str) -> DataFrame:
    """A finished window load run a second time: the table ends as one run plus a dedup pass."""
    star, target = _target(spark, root, "nps_load_restart")
    ingest.load_nps(star, target, LOAD_START, LOAD_END, dedup_after=True)
    return ingest.load_nps(star, target, LOAD_START, LOAD_END, dedup_after=True).table


def nps_monthly_backfill(spark: SparkSession, root: str) -> DataFrame:
    star, target = _target(spark, root, "nps_backfill")
    windows = ingest.monthly_windows((2025, 1), (2025, 6))
    return ingest.backfill_nps(star, target, windows).table


def post_load_refresh(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The dashboard's KPI table after the window's load, or as it was if the load refuses its rows.

    ``folder`` names lasting tables to go on with; the violation report is stored there too.
    """
    star, target = _target(spark, root, "post_load_refresh", folder)
    try:
        refresh.load_and_refresh(star, target, LOAD_START, LOAD_END)
    except ingest.LoadValidationError:
        pass
    return refresh.kpi_table(target).read(target.current_version())


def survey_corrections(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The stored surveys with the scores the source corrected later. ``folder`` names a lasting table and change log."""
    star, target = _target(spark, root, "survey_corrections", folder)
    return corrections.apply_corrections(target, star.nps_staging)


def former_customer_erasure(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """What the rows about customers still tell once former ones are erased. The new tables go to ``folder``, if one is named."""
    erased = customers.erase_former_customers(load_star(spark, root), folder or run_folder(spark, "erasure"))
    return customers.customer_references(erased)


# July's survey goes to customers that have had none in the 90 days before it.
SURVEYED_SINCE = 20250402


def survey_invitation_sample(spark: SparkSession, root: str, seed: int = 1) -> DataFrame:
    return customers.survey_invitation_sample(load_star(spark, root), SURVEYED_SINCE, seed)


def star_clean_load(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Where each row of the exported facts went. ``folder`` names lasting tables and a log to go on with."""
    return clean_load.load_clean_star(load_star(spark, root), folder or run_folder(spark, "star_clean_load"))


def fact_month_layout(spark: SparkSession, root: str) -> DataFrame:
    """All three facts stored by month; returns the contacts read back, with ``year_month``."""
    star = load_star(spark, root)
    folder = run_folder(spark, "layout")
    for table in layout.SORT_KEYS:
        layout.write_fact_layout(getattr(star, table), table, f"{folder}/{table}")
    return layout.read_fact_layout(spark, f"{folder}/contacts", "contacts")


# Contacts.

def contacts_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Contacts without export copies, written as the replacement table."""
    path = f"{run_folder(spark, 'contacts_dedup')}/contacts"
    layout.write_fact_layout(contacts.contacts_dedup(load_star(spark, root).contacts), "contacts", path)
    return layout.read_fact_layout(spark, path, "contacts").drop("year_month")


def agent_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return contacts.agent_scorecard(load_star(spark, root))


def escalation_by_reason(spark: SparkSession, root: str) -> DataFrame:
    return contacts.escalation_by_reason(load_star(spark, root))


def repeat_contact_rate(spark: SparkSession, root: str) -> DataFrame:
    return contacts.repeat_contact_rate(load_star(spark, root))


def channel_switching(spark: SparkSession, root: str) -> DataFrame:
    return contacts.channel_switching(load_star(spark, root))


def agent_csat_attribution(spark: SparkSession, root: str) -> DataFrame:
    return journeys.agent_csat_attribution(load_star(spark, root))


def issue_episodes(spark: SparkSession, root: str) -> DataFrame:
    return journeys.issue_episodes(load_star(spark, root))


def survey_contact_history(spark: SparkSession, root: str) -> DataFrame:
    return journeys.survey_contact_history(load_star(spark, root))


def customer_timeline(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every customer's history, written so that one customer's is found quickly."""
    path = f"{folder or run_folder(spark, 'timeline')}/customer_timeline"
    journeys.write_timeline(journeys.customer_timeline(load_star(spark, root)), path)
    return spark.read.parquet(path)


def detractor_recovery(spark: SparkSession, root: str) -> DataFrame:
    return journeys.detractor_recovery(load_star(spark, root))


def agent_fcr_adjusted(spark: SparkSession, root: str) -> DataFrame:
    return contacts.agent_fcr_adjusted(load_star(spark, root))


def contact_surges(spark: SparkSession, root: str) -> DataFrame:
    return contacts.contact_surges(load_star(spark, root))


def customer_kpi_profile(spark: SparkSession, root: str) -> DataFrame:
    return contacts.customer_kpi_profile(load_star(spark, root))


# Approximate aggregates.

def approx_distinct_respondents_monthly(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_respondents_monthly(load_star(spark, root))


def approx_handle_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_handle_time_quantiles(load_star(spark, root))


def approx_top_reasons_monthly(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_reasons_monthly(load_star(spark, root))


# Models.

# Cases before this day train the dissatisfaction model; the month from it on is scored.
MODEL_CUTOFF, MODEL_LAST = 20250601, 20250630


def csat_dissatisfaction_model(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Train on cases before June 2025, store the model, score June's cases.

    The model goes to ``model`` in ``folder``, if one is named, for later use with ``models.load_model``.
    """
    star = load_star(spark, root)
    model = models.train_dissatisfaction_model(star, MODEL_CUTOFF)
    path = f"{folder or run_folder(spark, 'csat_model')}/model"
    models.save_model(model, path)
    return models.score_dissatisfaction(models.load_model(path), star, MODEL_CUTOFF, MODEL_LAST)


def contact_volume_forecast(spark: SparkSession, root: str) -> DataFrame:
    return models.contact_volume_forecast(load_star(spark, root))


# Streaming over the staging feed (files matching nps_staging*.parquet in the star folder).

def _feed(root: str) -> str:
    return f"{root.rstrip('/')}/nps_staging*.parquet"


def staging_stream_load(spark: SparkSession, root: str) -> DataFrame:
    load = staging_feed.StreamLoad(load_star(spark, root), run_folder(spark, "stream_load"))
    load.run(_feed(root))
    return load.table()


def streaming_nps_by_channel_day(spark: SparkSession, root: str) -> DataFrame:
    return staging_feed.running_nps_by_channel_day(load_star(spark, root), _feed(root), run_folder(spark, "running_nps"))


def staging_landing_monitor(spark: SparkSession, root: str) -> DataFrame:
    return staging_feed.landing_monitor(load_star(spark, root), _feed(root), run_folder(spark, "landing_monitor"))


# Import and publishing.

def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Write the five dashboard datasets for the report tool; list what was written."""
    return publish.dashboard_refresh(load_star(spark, root), run_folder(spark, "dashboard"))


def report_pack_publish(spark: SparkSession, root: str) -> DataFrame:
    """Run the dated reports for the clock and publish each under its name."""
    return publish.report_pack_publish(load_star(spark, root), CLOCK, run_folder(spark, "report_pack"))
