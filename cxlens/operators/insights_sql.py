"""Reference SQL for the analyses, for the clock 2025-06-30 12:00:00 where one applies."""

from cxlens.functions.sqltext import nps_sql, pct, rnd

_NPS = nps_sql()
_CSAT = "(CAST(sum(csat_score) AS DOUBLE) * 20.0 / CAST(NULLIF(count(csat_score), 0) AS DOUBLE))"
_FCR = pct("count(*) FILTER (WHERE resolved_first)", "count(*)")
_RISK = """CASE WHEN avg_score < 4 AND detractors >= 2 THEN 'high'
            WHEN avg_score < 6 OR detractors >= 1 THEN 'medium' ELSE 'low' END"""

NPS_VS_TARGET_SQL = f"""
WITH months AS (SELECT 2025 AS year, m AS month FROM range(1, 7) t(m)),
n AS (SELECT d.year, d.month, {_NPS} AS nps FROM nps_responses x JOIN calendar_days d ON x.date_id = d.date_id GROUP BY 1, 2)
SELECT months.year, months.month, n.nps, n.nps - 55.0 AS gap, n.nps >= 55.0 AS met
FROM months LEFT JOIN n USING (year, month)
"""

FCR_VS_TARGET_SQL = f"""
SELECT c.channel, count(*) AS contacts, {_FCR} AS fcr_pct, {_FCR} - 75.0 AS gap, {_FCR} >= 75.0 AS met
FROM contacts i LEFT JOIN channels c ON i.channel_id = c.channel_id GROUP BY c.channel
"""

FCR_POINT_VALUE_SQL = """
SELECT c.channel, count(*) AS contacts, count(DISTINCT (d.year, d.month)) AS months,
       CAST(count(*) AS DOUBLE) / count(DISTINCT (d.year, d.month)) AS monthly_contacts,
       CAST(count(*) AS DOUBLE) / count(DISTINCT (d.year, d.month)) / 100 AS contacts_per_point
FROM contacts i JOIN channels c ON i.channel_id = c.channel_id JOIN calendar_days d ON i.date_id = d.date_id
GROUP BY c.channel
"""


def _scorecard(dim: str) -> str:
    return f"""
WITH n AS (SELECT b.{dim} AS k, {_NPS} AS nps FROM nps_responses x LEFT JOIN bank_customers b ON x.customer_id = b.customer_id GROUP BY 1),
s AS (SELECT b.{dim} AS k, {_CSAT} AS csat_pct FROM csat_responses x LEFT JOIN bank_customers b ON x.customer_id = b.customer_id GROUP BY 1),
i AS (SELECT b.{dim} AS k, {_FCR} AS fcr_pct, count(*) AS contacts FROM contacts x LEFT JOIN bank_customers b ON x.customer_id = b.customer_id GROUP BY 1),
keys AS (SELECT k FROM n UNION SELECT k FROM s UNION SELECT k FROM i)
SELECT keys.k AS {dim}, n.nps, s.csat_pct, i.fcr_pct, coalesce(i.contacts, 0) AS contacts
FROM keys LEFT JOIN n ON n.k IS NOT DISTINCT FROM keys.k
          LEFT JOIN s ON s.k IS NOT DISTINCT FROM keys.k
          LEFT JOIN i ON i.k IS NOT DISTINCT FROM keys.k
"""


REGION_SCORECARD_SQL = _scorecard("region")

SEGMENT_SCORECARD_SQL = f"""
WITH sc AS ({_scorecard("segment")})
SELECT segment, nps, csat_pct, fcr_pct,
       CASE WHEN csat_pct IS NOT NULL THEN CAST(1 + (SELECT count(*) FROM sc o WHERE o.csat_pct > sc.csat_pct) AS INTEGER) END AS csat_rank,
       CASE WHEN fcr_pct IS NOT NULL THEN CAST(1 + (SELECT count(*) FROM sc o WHERE o.fcr_pct > sc.fcr_pct) AS INTEGER) END AS fcr_rank
FROM sc
"""

NPS_PERIOD_CHANGE_SQL = f"""
WITH m AS (SELECT d.year, d.month, {_NPS} AS nps FROM nps_responses x JOIN calendar_days d ON x.date_id = d.date_id GROUP BY 1, 2),
f AS (SELECT * FROM m ORDER BY year, month LIMIT 1),
l AS (SELECT * FROM m ORDER BY year DESC, month DESC LIMIT 1)
SELECT f.year AS first_year, f.month AS first_month, f.nps AS first_nps,
       l.year AS last_year, l.month AS last_month, l.nps AS last_nps, l.nps - f.nps AS change
FROM f, l
"""

RETENTION_LIST_SQL = """
SELECT n.customer_id, b.segment, count(*) AS surveys, avg(n.nps_score) AS avg_score
FROM nps_responses n JOIN bank_customers b ON n.customer_id = b.customer_id
GROUP BY n.customer_id, b.segment HAVING avg(n.nps_score) < 4
"""

WEEKLY_NPS_TREND_SQL = f"""
SELECT CAST(date_trunc('week', d.date) AS DATE) AS week_start, count(*) AS surveys, {_NPS} AS nps
FROM nps_responses x JOIN calendar_days d ON x.date_id = d.date_id GROUP BY 1
"""

EXECUTIVE_QUARTERLY_SQL = f"""
WITH q AS (SELECT DISTINCT year, quarter FROM calendar_days),
n AS (SELECT d.year, d.quarter, count(*) AS rows_n,
             count(*) FILTER (WHERE nps_score >= 9) - count(*) FILTER (WHERE nps_score < 7 OR nps_score IS NULL) AS net
      FROM nps_responses x JOIN calendar_days d ON x.date_id = d.date_id GROUP BY 1, 2),
s AS (SELECT d.year, d.quarter, sum(csat_score) AS total, count(csat_score) AS k
      FROM csat_responses x JOIN calendar_days d ON x.date_id = d.date_id GROUP BY 1, 2),
i AS (SELECT d.year, d.quarter, count(*) AS contacts, count(*) FILTER (WHERE resolved_first) AS resolved
      FROM contacts x JOIN calendar_days d ON x.date_id = d.date_id GROUP BY 1, 2)
SELECT q.year, q.quarter,
       {rnd("100 * n.net", "n.rows_n", 1)} AS nps,
       {rnd("20 * s.total", "s.k", 1)} AS csat_pct,
       {rnd("100 * i.resolved", "i.contacts", 1)} AS fcr_pct,
       coalesce(i.contacts, 0) AS contacts
FROM q LEFT JOIN n USING (year, quarter) LEFT JOIN s USING (year, quarter) LEFT JOIN i USING (year, quarter)
"""

_SNAPSHOTS = """
  (202501, DATE '2024-08-01', DATE '2025-01-31'), (202502, DATE '2024-08-29', DATE '2025-02-28'),
  (202503, DATE '2024-10-01', DATE '2025-03-31'), (202504, DATE '2024-10-31', DATE '2025-04-30'),
  (202505, DATE '2024-12-01', DATE '2025-05-31'), (202506, DATE '2024-12-31', DATE '2025-06-30')"""

CHURN_RISK_MONTHLY_SNAPSHOTS_SQL = f"""
WITH snaps(snapshot_month, lo, hi) AS (VALUES {_SNAPSHOTS}),
h AS (
  SELECT s.snapshot_month, n.customer_id, count(*) AS surveys,
         count(*) FILTER (WHERE n.nps_score < 7 OR n.nps_score IS NULL) AS detractors, avg(n.nps_score) AS avg_score
  FROM nps_responses n JOIN calendar_days d ON n.date_id = d.date_id
  JOIN snaps s ON d.date BETWEEN s.lo AND s.hi
  WHERE n.customer_id IN (SELECT customer_id FROM bank_customers)
  GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT snapshot_month, customer_id, surveys, detractors, avg_score, {_RISK} AS risk FROM h
"""

CHURN_RISK_BY_SEGMENT_SQL = f"""
WITH h AS (
  SELECT n.customer_id, count(*) AS surveys, count(*) FILTER (WHERE n.nps_score < 7 OR n.nps_score IS NULL) AS detractors,
         avg(n.nps_score) AS avg_score
  FROM nps_responses n JOIN calendar_days d ON n.date_id = d.date_id
  WHERE d.date >= DATE '2024-12-31' GROUP BY 1 HAVING count(*) >= 2)
SELECT b.segment, {_RISK} AS risk, count(*) AS customers
FROM h JOIN bank_customers b ON h.customer_id = b.customer_id GROUP BY 1, 2
"""

NPS_BY_PRODUCT_MONTH_SQL = f"""
SELECT d.year, d.month, x.product, count(*) AS surveys, count(*) FILTER (WHERE nps_score >= 9) AS promoters,
       count(*) FILTER (WHERE nps_score < 7 OR nps_score IS NULL) AS detractors, {_NPS} AS nps
FROM nps_responses x JOIN calendar_days d ON x.date_id = d.date_id GROUP BY 1, 2, 3
"""

NPS_CATEGORY_MIX_MONTHLY_SQL = """
WITH c AS (
  SELECT d.year, d.month,
         CASE WHEN nps_score >= 9 THEN 'promoter' WHEN nps_score >= 7 THEN 'passive' ELSE 'detractor' END AS category
  FROM nps_responses x JOIN calendar_days d ON x.date_id = d.date_id)
SELECT year, month, category, count(*) AS surveys,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY year, month) AS share
FROM c GROUP BY 1, 2, 3
"""

DETRACTOR_COMMENT_FEED_SQL = """
WITH f AS (
  SELECT survey_id, customer_id, channel_id, nps_score,
         regexp_replace(comment, '^\\s+|\\s+$', '', 'g') AS comment, sent_at
  FROM nps_responses
  WHERE date_id BETWEEN 20250601 AND 20250630 AND nps_score BETWEEN 0 AND 6)
SELECT f.survey_id, f.customer_id, b.segment, c.channel, f.nps_score, f.comment, f.sent_at
FROM f LEFT JOIN bank_customers b ON f.customer_id = b.customer_id LEFT JOIN channels c ON f.channel_id = c.channel_id
WHERE length(f.comment) > 0
"""

WEEKDAY_CONTACT_PROFILE_SQL = f"""
WITH days AS (SELECT weekday, count(*) AS days FROM calendar_days GROUP BY 1)
SELECT d.weekday, c.channel, count(*) AS contacts, max(w.days) AS days,
       CAST(count(*) AS DOUBLE) / max(w.days) AS avg_daily_contacts, {_FCR} AS fcr_pct
FROM contacts i JOIN calendar_days d ON i.date_id = d.date_id JOIN channels c ON i.channel_id = c.channel_id
JOIN days w ON w.weekday = d.weekday
GROUP BY 1, 2
"""

CSAT_RESOLUTION_BY_CHANNEL_SQL = f"""
SELECT c.channel, s.resolved, count(*) AS answers, {_CSAT} AS csat_pct,
       avg(CASE WHEN resolution_min >= 0 THEN resolution_min END) AS avg_resolution_min
FROM csat_responses s LEFT JOIN channels c ON s.channel_id = c.channel_id GROUP BY 1, 2
"""

DAILY_CHANNEL_KPIS_SQL = f"""
WITH n AS (SELECT date_id, channel_id, count(*) AS surveys, {_NPS} AS nps FROM nps_responses GROUP BY 1, 2),
s AS (SELECT date_id, channel_id, count(*) AS csat_answers, {_CSAT} AS csat_pct FROM csat_responses GROUP BY 1, 2),
i AS (SELECT date_id, channel_id, count(*) AS contacts, {_FCR} AS fcr_pct FROM contacts GROUP BY 1, 2)
SELECT d.date, c.channel, coalesce(n.surveys, 0) AS surveys, n.nps, coalesce(s.csat_answers, 0) AS csat_answers,
       s.csat_pct, coalesce(i.contacts, 0) AS contacts, i.fcr_pct
FROM calendar_days d CROSS JOIN channels c
LEFT JOIN n ON n.date_id = d.date_id AND n.channel_id = c.channel_id
LEFT JOIN s ON s.date_id = d.date_id AND s.channel_id = c.channel_id
LEFT JOIN i ON i.date_id = d.date_id AND i.channel_id = c.channel_id
"""

NPS_BY_TENURE_BAND_SQL = f"""
WITH t AS (SELECT customer_id, max(tenure_years) AS tenure FROM bank_customers
           WHERE customer_id IS NOT NULL GROUP BY 1),
s AS (SELECT d.year, d.month, n.nps_score,
             CASE WHEN t.tenure IS NULL THEN 'unknown' WHEN t.tenure < 1 THEN 'under 1 year'
                  WHEN t.tenure < 3 THEN '1-3 years' WHEN t.tenure < 5 THEN '3-5 years'
                  WHEN t.tenure < 10 THEN '5-10 years' ELSE '10+ years' END AS tenure_band
      FROM nps_responses n JOIN calendar_days d ON n.date_id = d.date_id
      LEFT JOIN t ON t.customer_id = n.customer_id)
SELECT year, month, tenure_band, count(*) AS surveys,
       count(*) FILTER (WHERE nps_score >= 9) AS promoters,
       count(*) FILTER (WHERE nps_score < 7 OR nps_score IS NULL) AS detractors, {_NPS} AS nps
FROM s GROUP BY 1, 2, 3
"""

NPS_CHANGE_DRIVERS_SQL = """
WITH rows AS (
  SELECT n.channel_id, b.segment, date_id // 100 = 202506 AS june, CASE WHEN nps_score >= 9 THEN 100 WHEN nps_score >= 7 THEN 0 ELSE -100 END AS worth
  FROM nps_responses n LEFT JOIN bank_customers b ON n.customer_id = b.customer_id WHERE date_id // 100 IN (202501, 202506)),
total AS (SELECT avg(worth) FILTER (WHERE NOT june) AS a, avg(worth) FILTER (WHERE june) AS b, count(*) FILTER (WHERE NOT june) AS na, count(*) FILTER (WHERE june) AS nb FROM rows),
g AS (
  SELECT channel_id, segment, count(*) FILTER (WHERE NOT june) AS na, count(*) FILTER (WHERE june) AS nb,
         avg(worth) FILTER (WHERE NOT june) AS a, avg(worth) FILTER (WHERE june) AS b
  FROM rows GROUP BY 1, 2)
SELECT g.channel_id, g.segment, g.na AS surveys_january, g.nb AS surveys_june,
       (g.na / t.na + g.nb / t.nb) / 2 * (coalesce(g.b, g.a) - coalesce(g.a, g.b)) AS score_effect,
       (g.nb / t.nb - g.na / t.na) * ((coalesce(g.a, g.b) + coalesce(g.b, g.a)) / 2 - (t.a + t.b) / 2) AS mix_effect
FROM g, total t
"""
