"""Reference SQL of every query that has one, by query name.

Statements run over the stored tables registered as views under their stored names
(bank_customers, channels, calendar_days, nps_responses, csat_responses, contacts,
nps_staging). Queries whose result is approximate, learned, forecast, or a list of written
files have no entry; their tests check laws and round trips instead.
"""

from cxlens.operators import comments_sql, contacts_sql, customers_sql, distinct_sql, ingest_sql, insights_sql, journeys_sql, measures_sql, quality_sql, reports_sql

REFERENCE_SQL: dict[str, str] = {
    "nps_monthly_by_channel": reports_sql.NPS_MONTHLY_BY_CHANNEL_SQL,
    "csat_by_segment_reason": reports_sql.CSAT_BY_SEGMENT_REASON_SQL,
    "fcr_monthly_by_channel": reports_sql.FCR_MONTHLY_BY_CHANNEL_SQL,
    "executive_monthly": reports_sql.EXECUTIVE_MONTHLY_SQL,
    "executive_monthly_day_weighted": reports_sql.EXECUTIVE_MONTHLY_DAY_WEIGHTED_SQL,
    "dissatisfaction_drivers": reports_sql.DISSATISFACTION_DRIVERS_SQL,
    "churn_risk": reports_sql.CHURN_RISK_SQL,
    "dashboard_detail": reports_sql.DASHBOARD_DETAIL_SQL,
    "channel_alerts": reports_sql.CHANNEL_ALERTS_SQL,
    "classify_nps": contacts_sql.CLASSIFY_NPS_SQL,
    "measure_nps": measures_sql.MEASURE_NPS_SQL,
    "measure_csat": measures_sql.MEASURE_CSAT_SQL,
    "measure_fcr": measures_sql.MEASURE_FCR_SQL,
    "measure_tickets": measures_sql.MEASURE_TICKETS_SQL,
    "measure_nps_mom": measures_sql.MEASURE_NPS_MOM_SQL,
    "kpi_cards": measures_sql.KPI_CARDS_SQL,
    "nps_trend": measures_sql.NPS_TREND_SQL,
    "ticket_share_by_channel": measures_sql.TICKET_SHARE_BY_CHANNEL_SQL,
    "ticket_share_by_channel_type": measures_sql.TICKET_SHARE_BY_CHANNEL_TYPE_SQL,
    "contact_reasons": measures_sql.CONTACT_REASONS_SQL,
    "channel_scorecard": measures_sql.CHANNEL_SCORECARD_SQL,
    "sliced_kpi_cards": measures_sql.SLICED_KPI_CARDS_SQL,
    "nps_vs_target": insights_sql.NPS_VS_TARGET_SQL,
    "fcr_vs_target": insights_sql.FCR_VS_TARGET_SQL,
    "fcr_point_value": insights_sql.FCR_POINT_VALUE_SQL,
    "segment_scorecard": insights_sql.SEGMENT_SCORECARD_SQL,
    "region_scorecard": insights_sql.REGION_SCORECARD_SQL,
    "nps_by_tenure_band": insights_sql.NPS_BY_TENURE_BAND_SQL,
    "nps_period_change": insights_sql.NPS_PERIOD_CHANGE_SQL,
    "retention_list": insights_sql.RETENTION_LIST_SQL,
    "weekly_nps_trend": insights_sql.WEEKLY_NPS_TREND_SQL,
    "executive_quarterly": insights_sql.EXECUTIVE_QUARTERLY_SQL,
    "churn_risk_monthly_snapshots": insights_sql.CHURN_RISK_MONTHLY_SNAPSHOTS_SQL,
    "churn_risk_by_segment": insights_sql.CHURN_RISK_BY_SEGMENT_SQL,
    "nps_by_product_month": insights_sql.NPS_BY_PRODUCT_MONTH_SQL,
    "nps_category_mix_monthly": insights_sql.NPS_CATEGORY_MIX_MONTHLY_SQL,
    "detractor_comment_feed": insights_sql.DETRACTOR_COMMENT_FEED_SQL,
    "weekday_contact_profile": insights_sql.WEEKDAY_CONTACT_PROFILE_SQL,
    "csat_resolution_by_channel": insights_sql.CSAT_RESOLUTION_BY_CHANNEL_SQL,
    "daily_channel_kpis": insights_sql.DAILY_CHANNEL_KPIS_SQL,
    "primary_key_violations": quality_sql.PRIMARY_KEY_VIOLATIONS_SQL,
    "foreign_key_orphans": quality_sql.FOREIGN_KEY_ORPHANS_SQL,
    "domain_violations": quality_sql.DOMAIN_VIOLATIONS_SQL,
    "star_integrity_report": quality_sql.STAR_INTEGRITY_REPORT_SQL,
    "fact_calendar": quality_sql.FACT_CALENDAR_SQL,
    "dedup_surveys": ingest_sql.DEDUP_SURVEYS_SQL,
    "conform_staging": ingest_sql.CONFORM_STAGING_SQL,
    "new_surveys": ingest_sql.NEW_SURVEYS_SQL,
    "staging_quarantine": ingest_sql.STAGING_QUARANTINE_SQL,
    "nps_incremental_load": ingest_sql.NPS_INCREMENTAL_LOAD_SQL,
    "nps_load_restart": ingest_sql.NPS_LOAD_RESTART_SQL,
    "nps_monthly_backfill": ingest_sql.NPS_MONTHLY_BACKFILL_SQL,
    "post_load_refresh": ingest_sql.POST_LOAD_REFRESH_SQL,
    "staging_stream_load": ingest_sql.STAGING_STREAM_LOAD_SQL,
    "streaming_nps_by_channel_day": ingest_sql.STREAMING_NPS_BY_CHANNEL_DAY_SQL,
    "staging_landing_monitor": ingest_sql.STAGING_LANDING_MONITOR_SQL,
    "contacts_dedup": contacts_sql.CONTACTS_DEDUP_SQL,
    "agent_scorecard": contacts_sql.AGENT_SCORECARD_SQL,
    "escalation_by_reason": contacts_sql.ESCALATION_BY_REASON_SQL,
    "repeat_contact_rate": contacts_sql.REPEAT_CONTACT_RATE_SQL,
    "channel_switching": contacts_sql.CHANNEL_SWITCHING_SQL,
    "customer_kpi_profile": contacts_sql.CUSTOMER_KPI_PROFILE_SQL,
    "fact_month_layout": contacts_sql.FACT_MONTH_LAYOUT_SQL,
    "kpi_slicer_aggregate": measures_sql.KPI_SLICER_AGGREGATE_SQL,
    "period_kpi_comparison": measures_sql.PERIOD_KPI_COMPARISON_SQL,
    "rolling_distinct_customers": distinct_sql.ROLLING_DISTINCT_CUSTOMERS_SQL,
    "comment_term_drivers": comments_sql.COMMENT_TERM_DRIVERS_SQL,
    "agent_csat_attribution": journeys_sql.AGENT_CSAT_ATTRIBUTION_SQL,
    "issue_episodes": journeys_sql.ISSUE_EPISODES_SQL,
    "customer_timeline": journeys_sql.CUSTOMER_TIMELINE_SQL,
    "detractor_recovery": journeys_sql.DETRACTOR_RECOVERY_SQL,
    "agent_fcr_adjusted": contacts_sql.AGENT_FCR_ADJUSTED_SQL,
    "contact_surges": contacts_sql.CONTACT_SURGES_SQL,
    "nps_change_drivers": insights_sql.NPS_CHANGE_DRIVERS_SQL,
    "survey_contact_history": journeys_sql.SURVEY_CONTACT_HISTORY_SQL,
    "survey_corrections": customers_sql.SURVEY_CORRECTIONS_SQL,
    "former_customer_erasure": customers_sql.FORMER_CUSTOMER_ERASURE_SQL,
    "star_clean_load": quality_sql.STAR_CLEAN_LOAD_SQL,
}
