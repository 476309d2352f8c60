"""Reference SQL for the measures and dashboard datasets (unrounded, no clock filter)."""

from cxlens.functions.sqltext import nps_sql, pct

_NPS = nps_sql()
_CSAT = "(CAST(sum(csat_score) AS DOUBLE) * 20.0 / CAST(NULLIF(count(csat_score), 0) AS DOUBLE))"
_FCR = pct("count(*) FILTER (WHERE resolved_first)", "count(*)")

MEASURE_NPS_SQL = f"""
SELECT d.year, d.month, c.channel, {_NPS} AS nps
FROM nps_responses n
LEFT JOIN calendar_days d ON n.date_id = d.date_id
LEFT JOIN channels c ON n.channel_id = c.channel_id
GROUP BY d.year, d.month, c.channel
"""

MEASURE_CSAT_SQL = f"""
SELECT b.segment, count(*) AS responses, {_CSAT} AS csat_pct
FROM csat_responses s LEFT JOIN bank_customers b ON s.customer_id = b.customer_id
GROUP BY b.segment
"""

MEASURE_FCR_SQL = f"""
SELECT c.channel_type, {_FCR} AS fcr_pct
FROM contacts i LEFT JOIN channels c ON i.channel_id = c.channel_id
GROUP BY c.channel_type
"""

MEASURE_TICKETS_SQL = """
SELECT b.region, b.segment, count(*) AS tickets
FROM contacts i LEFT JOIN bank_customers b ON i.customer_id = b.customer_id
GROUP BY b.region, b.segment
"""

MEASURE_NPS_MOM_SQL = f"""
WITH m AS (
  SELECT d.year, d.month, c.channel, {_NPS} AS nps
  FROM nps_responses n
  LEFT JOIN calendar_days d ON n.date_id = d.date_id
  LEFT JOIN channels c ON n.channel_id = c.channel_id
  GROUP BY d.year, d.month, c.channel)
SELECT a.year, a.month, a.channel, a.nps, p.nps AS nps_prev, a.nps - p.nps AS nps_mom
FROM m a LEFT JOIN m p
  ON p.year * 12 + p.month + 1 = a.year * 12 + a.month AND p.channel IS NOT DISTINCT FROM a.channel
"""

KPI_CARDS_SQL = f"""
SELECT (SELECT {_NPS} FROM nps_responses) AS nps,
       (SELECT {_CSAT} FROM csat_responses) AS csat_pct,
       (SELECT {_FCR} FROM contacts) AS fcr_pct,
       (SELECT count(*) FROM contacts) AS tickets
"""

NPS_TREND_SQL = f"""
SELECT d.year, d.month, {_NPS} AS nps
FROM nps_responses n LEFT JOIN calendar_days d ON n.date_id = d.date_id
GROUP BY d.year, d.month
"""

TICKET_SHARE_BY_CHANNEL_SQL = """
SELECT c.channel, count(*) AS tickets, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM contacts) AS share
FROM contacts i LEFT JOIN channels c ON i.channel_id = c.channel_id
GROUP BY c.channel
"""

TICKET_SHARE_BY_CHANNEL_TYPE_SQL = """
SELECT c.channel_type, count(*) AS tickets, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM contacts) AS share
FROM contacts i LEFT JOIN channels c ON i.channel_id = c.channel_id
GROUP BY c.channel_type
"""

CONTACT_REASONS_SQL = """
SELECT reason, count(*) AS contacts, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM contacts) AS share,
       CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
FROM contacts GROUP BY reason
"""

CHANNEL_SCORECARD_SQL = f"""
WITH n AS (SELECT c.channel, {_NPS} AS nps FROM nps_responses x LEFT JOIN channels c ON x.channel_id = c.channel_id GROUP BY c.channel),
s AS (SELECT c.channel, {_CSAT} AS csat_pct FROM csat_responses x LEFT JOIN channels c ON x.channel_id = c.channel_id GROUP BY c.channel),
i AS (SELECT c.channel, {_FCR} AS fcr_pct FROM contacts x LEFT JOIN channels c ON x.channel_id = c.channel_id GROUP BY c.channel),
k AS (SELECT channel FROM n UNION SELECT channel FROM s UNION SELECT channel FROM i)
SELECT k.channel, n.nps, s.csat_pct, i.fcr_pct
FROM k LEFT JOIN n ON n.channel IS NOT DISTINCT FROM k.channel
       LEFT JOIN s ON s.channel IS NOT DISTINCT FROM k.channel
       LEFT JOIN i ON i.channel IS NOT DISTINCT FROM k.channel
"""

SLICED_KPI_CARDS_SQL = f"""
WITH cust AS (SELECT customer_id FROM bank_customers WHERE segment = 'Premium'),
days AS (SELECT date_id FROM calendar_days WHERE date BETWEEN DATE '2025-04-01' AND DATE '2025-06-30')
SELECT (SELECT {_NPS} FROM nps_responses WHERE customer_id IN (SELECT customer_id FROM cust) AND date_id IN (SELECT date_id FROM days)) AS nps,
       (SELECT {_CSAT} FROM csat_responses WHERE customer_id IN (SELECT customer_id FROM cust) AND date_id IN (SELECT date_id FROM days)) AS csat_pct,
       (SELECT {_FCR} FROM contacts WHERE customer_id IN (SELECT customer_id FROM cust) AND date_id IN (SELECT date_id FROM days)) AS fcr_pct,
       (SELECT count(*) FROM contacts WHERE customer_id IN (SELECT customer_id FROM cust) AND date_id IN (SELECT date_id FROM days)) AS tickets
"""

KPI_SLICER_AGGREGATE_SQL = """
WITH facts AS (
  SELECT date_id, channel_id, customer_id, 1 AS surveys, CAST(coalesce(nps_score >= 9, false) AS INTEGER) AS promoters,
         CAST(coalesce(nps_score < 7, true) AS INTEGER) AS detractors, 0 AS csat_answers, 0 AS csat_score_sum, 0 AS contacts,
         0 AS resolved_first
  FROM nps_responses
  UNION ALL
  SELECT date_id, channel_id, customer_id, 0, 0, 0, CAST(csat_score IS NOT NULL AS INTEGER), coalesce(csat_score, 0), 0, 0 FROM csat_responses
  UNION ALL
  SELECT date_id, channel_id, customer_id, 0, 0, 0, 0, 0, 1, CAST(coalesce(resolved_first, false) AS INTEGER) FROM contacts)
SELECT f.date_id, f.channel_id, b.segment, b.region, sum(surveys) AS surveys, sum(promoters) AS promoters, sum(detractors) AS detractors,
       sum(csat_answers) AS csat_answers, sum(csat_score_sum) AS csat_score_sum, sum(contacts) AS contacts, sum(resolved_first) AS resolved_first
FROM facts f LEFT JOIN bank_customers b ON f.customer_id = b.customer_id GROUP BY 1, 2, 3, 4
"""

PERIOD_KPI_COMPARISON_SQL = f"""
WITH periods(later, first_day, last_day) AS (VALUES (true, 20250520, 20250610), (false, 20250420, 20250510)),
shown AS (SELECT channel_id, channel FROM channels UNION ALL SELECT NULL, 'All channels'),
kpis AS (
  SELECT channel, later,
         (SELECT {_NPS} FROM nps_responses x
          WHERE date_id BETWEEN first_day AND last_day AND (shown.channel_id IS NULL OR x.channel_id = shown.channel_id)) AS nps,
         (SELECT {_CSAT} FROM csat_responses x
          WHERE date_id BETWEEN first_day AND last_day AND (shown.channel_id IS NULL OR x.channel_id = shown.channel_id)) AS csat_pct,
         (SELECT {_FCR} FROM contacts x
          WHERE date_id BETWEEN first_day AND last_day AND (shown.channel_id IS NULL OR x.channel_id = shown.channel_id)) AS fcr_pct,
         (SELECT count(*) FROM contacts x
          WHERE date_id BETWEEN first_day AND last_day AND (shown.channel_id IS NULL OR x.channel_id = shown.channel_id)) AS contacts
  FROM shown, periods)
SELECT a.channel, a.nps, a.nps - b.nps AS nps_change, a.csat_pct, a.csat_pct - b.csat_pct AS csat_pct_change,
       a.fcr_pct, a.fcr_pct - b.fcr_pct AS fcr_pct_change, a.contacts, a.contacts - b.contacts AS contacts_change
FROM kpis a JOIN kpis b ON a.channel = b.channel WHERE a.later AND NOT b.later
"""
