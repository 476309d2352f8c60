"""Reference SQL for the dated reports, for the clock 2025-06-30 12:00:00.

Each statement states what its report returns over the stored tables (registered as views
under their stored names); the tests run them on DuckDB and compare with the DataFrame jobs.
"""

from cxlens.functions.sqltext import pct, rnd, units

NPS_MONTHLY_BY_CHANNEL_SQL = f"""
SELECT d.year, d.month, c.channel,
       count(*) AS surveys,
       count(*) FILTER (WHERE n.nps_score >= 9) AS promoters,
       count(*) FILTER (WHERE n.nps_score < 7 OR n.nps_score IS NULL) AS detractors,
       {rnd("100 * (count(*) FILTER (WHERE n.nps_score >= 9) - count(*) FILTER (WHERE n.nps_score < 7 OR n.nps_score IS NULL))", "count(*)", 1)} AS nps
FROM nps_responses n
JOIN calendar_days d ON n.date_id = d.date_id
JOIN channels c ON n.channel_id = c.channel_id
WHERE d.year = 2025
GROUP BY d.year, d.month, c.channel
"""

CSAT_BY_SEGMENT_REASON_SQL = f"""
SELECT b.segment, s.reason, count(*) AS responses,
       {rnd("sum(s.csat_score)", "count(s.csat_score)", 2)} AS csat_avg,
       {rnd("20 * sum(s.csat_score)", "count(s.csat_score)", 1)} AS csat_pct,
       {rnd("sum(s.resolution_min)", "count(s.resolution_min)", 0)} AS avg_resolution_min
FROM csat_responses s
JOIN bank_customers b ON s.customer_id = b.customer_id
JOIN calendar_days d ON s.date_id = d.date_id
WHERE d.year = 2025
GROUP BY b.segment, s.reason
HAVING count(*) >= 30
"""

FCR_MONTHLY_BY_CHANNEL_SQL = f"""
SELECT d.year, d.month, c.channel,
       count(*) AS interactions,
       sum(CAST(i.resolved_first AS INT)) AS resolved_first,
       {rnd("100 * sum(CAST(i.resolved_first AS INT))", "count(*)", 1)} AS fcr_pct,
       {rnd("sum(i.duration_sec)", "60 * count(i.duration_sec)", 1)} AS avg_duration_min
FROM contacts i
JOIN calendar_days d ON i.date_id = d.date_id
JOIN channels c ON i.channel_id = c.channel_id
WHERE d.year = 2025
GROUP BY d.year, d.month, c.channel
"""

_EXEC_TAIL = """
SELECT year, month,
       nps_u / 10.0 AS nps, csat_u / 10.0 AS csat_pct, fcr_u / 10.0 AS fcr_pct,
       CAST(interactions AS BIGINT) AS interactions,
       (nps_u - lag(nps_u) OVER w) / 10.0 AS nps_delta,
       (csat_u - lag(csat_u) OVER w) / 10.0 AS csat_delta,
       (fcr_u - lag(fcr_u) OVER w) / 10.0 AS fcr_delta
FROM m
WINDOW w AS (PARTITION BY year ORDER BY month)
"""

EXECUTIVE_MONTHLY_SQL = f"""
WITH months AS (SELECT DISTINCT year, month FROM calendar_days WHERE year = 2025),
n AS (
  SELECT d.year, d.month, count(*) AS rows_n,
         count(*) FILTER (WHERE nps_score >= 9) - count(*) FILTER (WHERE nps_score < 7 OR nps_score IS NULL) AS net
  FROM nps_responses x JOIN calendar_days d USING (date_id) WHERE d.year = 2025 GROUP BY 1, 2),
s AS (
  SELECT d.year, d.month, sum(csat_score) AS total, count(csat_score) AS k
  FROM csat_responses x JOIN calendar_days d USING (date_id) WHERE d.year = 2025 GROUP BY 1, 2),
ic AS (SELECT DISTINCT interaction_id, date_id, resolved_first FROM contacts),
i AS (
  SELECT d.year, d.month, count(*) AS ids,
         sum(CAST(resolved_first AS INT)) AS resolved
  FROM ic JOIN calendar_days d USING (date_id) WHERE d.year = 2025 GROUP BY 1, 2),
m AS (
  SELECT months.year, months.month,
         {units("100 * n.net", "n.rows_n", 1)} AS nps_u,
         {units("20 * s.total", "s.k", 1)} AS csat_u,
         {units("100 * i.resolved", "i.ids", 1)} AS fcr_u,
         coalesce(i.ids, 0) AS interactions
  FROM months LEFT JOIN n USING (year, month) LEFT JOIN s USING (year, month) LEFT JOIN i USING (year, month))
{_EXEC_TAIL}
"""

EXECUTIVE_MONTHLY_DAY_WEIGHTED_SQL = f"""
WITH days AS (SELECT date_id, year, month FROM calendar_days WHERE year = 2025),
n AS (SELECT date_id, count(*) AS nn, count(*) FILTER (WHERE nps_score >= 9) - count(*) FILTER (WHERE nps_score < 7 OR nps_score IS NULL) AS net
      FROM nps_responses GROUP BY 1),
s AS (SELECT date_id, count(*) AS cc, sum(csat_score) AS total, count(csat_score) AS k FROM csat_responses GROUP BY 1),
i AS (SELECT date_id, count(*) AS ii, count(DISTINCT interaction_id) AS ids,
             count(*) FILTER (WHERE resolved_first) AS resolved, count(resolved_first) AS flags
      FROM contacts GROUP BY 1),
w AS (
  SELECT d.year, d.month,
         CAST(coalesce(n.net, 0) AS HUGEINT) * greatest(coalesce(s.cc, 0), 1) * greatest(coalesce(i.ii, 0), 1) AS nps_w,
         coalesce(n.nn, 0) AS nps_n,
         CAST(coalesce(s.total, 0) AS HUGEINT) * greatest(coalesce(n.nn, 0), 1) * greatest(coalesce(i.ii, 0), 1) AS csat_w,
         CAST(coalesce(s.k, 0) AS HUGEINT) * greatest(coalesce(n.nn, 0), 1) * greatest(coalesce(i.ii, 0), 1) AS csat_k,
         CAST(coalesce(i.resolved, 0) AS HUGEINT) * greatest(coalesce(n.nn, 0), 1) * greatest(coalesce(s.cc, 0), 1) AS fcr_w,
         coalesce(i.flags, 0) AS flags, coalesce(i.ids, 0) AS ids
  FROM days d LEFT JOIN n USING (date_id) LEFT JOIN s USING (date_id) LEFT JOIN i USING (date_id)),
m AS (
  SELECT year, month,
         {units("100 * sum(nps_w)", "sum(nps_n)", 1)} AS nps_u,
         {units("20 * sum(csat_w)", "sum(csat_k)", 1)} AS csat_u,
         CASE WHEN sum(flags) > 0 THEN {units("100 * sum(fcr_w)", "sum(ids)", 1)} END AS fcr_u,
         sum(ids) AS interactions
  FROM w GROUP BY year, month)
{_EXEC_TAIL}
"""

DISSATISFACTION_DRIVERS_SQL = f"""
WITH pairs AS (
  SELECT i.reason, n.survey_id, n.nps_score
  FROM contacts i
  JOIN bank_customers b ON i.customer_id = b.customer_id
  JOIN calendar_days d ON i.date_id = d.date_id
  JOIN nps_responses n ON n.customer_id = i.customer_id AND n.date_id = i.date_id
  WHERE d.year = 2025 AND d.month >= 3)
SELECT reason, count(DISTINCT survey_id) AS surveys,
       {rnd("sum(nps_score)", "count(nps_score)", 1)} AS avg_score,
       count(*) FILTER (WHERE nps_score < 7 OR nps_score IS NULL) AS detractors,
       {rnd("100 * count(*) FILTER (WHERE nps_score < 7 OR nps_score IS NULL)", "count(*)", 1)} AS detractor_pct,
       {rnd("count(*) * (10 * count(nps_score) - sum(nps_score))", "10 * count(nps_score)", 0)} AS priority
FROM pairs GROUP BY reason HAVING count(*) >= 50
"""

CHURN_RISK_SQL = """
WITH h AS (
  SELECT n.customer_id, avg(n.nps_score) AS avg_score,
         count(*) FILTER (WHERE n.nps_score < 7 OR n.nps_score IS NULL) AS detractors,
         count(*) AS surveys, max(d.date) AS last_survey_date
  FROM nps_responses n JOIN calendar_days d ON n.date_id = d.date_id
  WHERE d.date >= DATE '2024-12-31'
  GROUP BY n.customer_id HAVING count(*) >= 2)
SELECT h.customer_id, b.segment, b.main_channel, h.avg_score, h.detractors, h.surveys, h.last_survey_date,
       CASE WHEN h.avg_score < 4 AND h.detractors >= 2 THEN 'high'
            WHEN h.avg_score < 6 OR h.detractors >= 1 THEN 'medium'
            ELSE 'low' END AS risk
FROM h JOIN bank_customers b ON h.customer_id = b.customer_id
"""

DASHBOARD_DETAIL_SQL = """
SELECT d.year, d.month, d.quarter, c.channel, b.segment, n.category, n.nps_score, s.csat_score,
       CAST(s.csat_score AS DOUBLE) / 5 * 100 AS csat_pct,
       i.resolved_first, i.reason, i.duration_sec
FROM calendar_days d
LEFT JOIN nps_responses n ON n.date_id = d.date_id
LEFT JOIN csat_responses s ON s.date_id = d.date_id AND s.customer_id = n.customer_id
LEFT JOIN contacts i ON i.date_id = d.date_id AND i.customer_id = n.customer_id
LEFT JOIN channels c ON n.channel_id = c.channel_id
LEFT JOIN bank_customers b ON n.customer_id = b.customer_id
"""

CHANNEL_ALERTS_SQL = f"""
WITH t AS (
  SELECT c.channel, n.nps_score, s.csat_score, i.resolved_first
  FROM nps_responses n
  JOIN calendar_days d ON n.date_id = d.date_id
  JOIN csat_responses s ON s.customer_id = n.customer_id AND s.date_id = n.date_id
  JOIN contacts i ON i.customer_id = n.customer_id AND i.date_id = n.date_id
  JOIN channels c ON n.channel_id = c.channel_id
  WHERE d.year = 2025 AND d.month = 6),
g AS (
  SELECT channel,
         {rnd("100 * (count(*) FILTER (WHERE nps_score >= 9) - count(*) FILTER (WHERE nps_score < 7 OR nps_score IS NULL))", "count(*)", 1)} AS nps,
         {rnd("20 * sum(csat_score)", "count(csat_score)", 1)} AS csat_pct,
         {rnd("100 * sum(CAST(resolved_first AS INT))", "count(*)", 1)} AS fcr_pct
  FROM t GROUP BY channel)
SELECT channel, nps, csat_pct, fcr_pct,
       CASE WHEN nps < 30 OR csat_pct < 65 THEN 'critical'
            WHEN nps < 50 OR csat_pct < 75 THEN 'review'
            ELSE 'optimal' END AS status
FROM g
"""
