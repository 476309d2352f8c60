"""Reference SQL for the contact analyses, the NPS classification and the contacts layout."""

from cxlens.functions.sqltext import nps_sql, pct

_FCR = pct("count(*) FILTER (WHERE resolved_first)", "count(*)")
_REASON = "lower(regexp_replace(reason, '^\\s+|\\s+$', '', 'g'))"

CONTACTS_DEDUP_SQL = "SELECT DISTINCT * FROM contacts"

CLASSIFY_NPS_SQL = """
SELECT survey_id, nps_score,
       CASE WHEN nps_score >= 9 THEN 'promoter' WHEN nps_score >= 7 THEN 'passive' ELSE 'detractor' END AS category
FROM nps_responses
"""

FACT_MONTH_LAYOUT_SQL = "SELECT *, CAST(date_id // 100 AS INTEGER) AS year_month FROM contacts"

AGENT_SCORECARD_SQL = f"""
SELECT agent_id, count(*) AS contacts, {_FCR} AS fcr_pct, {pct("count(*) FILTER (WHERE escalated)", "count(*)")} AS escalation_pct,
       avg(duration_sec) AS avg_duration_sec, max(duration_sec) AS max_duration_sec
FROM contacts GROUP BY agent_id
"""

ESCALATION_BY_REASON_SQL = f"""
SELECT {_REASON} AS reason, c.channel, count(*) AS contacts, count(*) FILTER (WHERE escalated) AS escalated,
       {pct("count(*) FILTER (WHERE escalated)", "count(*)")} AS escalation_pct, {_FCR} AS fcr_pct
FROM contacts i LEFT JOIN channels c ON i.channel_id = c.channel_id GROUP BY 1, 2
"""

REPEAT_CONTACT_RATE_SQL = """
WITH base AS (
  SELECT DISTINCT i.interaction_id, i.customer_id, d.date, d.year, d.month, c.channel
  FROM (SELECT DISTINCT * FROM contacts) i
  JOIN calendar_days d ON i.date_id = d.date_id JOIN channels c ON i.channel_id = c.channel_id
  WHERE i.customer_id IS NOT NULL),
flag AS (
  SELECT a.interaction_id, a.year, a.month, a.channel,
         EXISTS (SELECT 1 FROM base b WHERE b.customer_id = a.customer_id AND b.interaction_id <> a.interaction_id
                 AND b.date BETWEEN a.date AND a.date + INTERVAL 7 DAY) AS repeated
  FROM base a)
SELECT year, month, channel, count(*) AS contacts, count(*) FILTER (WHERE repeated) AS repeated,
       CAST(count(*) FILTER (WHERE repeated) AS DOUBLE) * 100.0 / count(*) AS repeat_pct
FROM flag GROUP BY 1, 2, 3
"""

CUSTOMER_KPI_PROFILE_SQL = f"""
WITH n AS (SELECT customer_id, count(*) AS surveys, avg(nps_score) AS avg_nps_score, {nps_sql()} AS nps
           FROM nps_responses GROUP BY 1),
s AS (SELECT customer_id, count(*) AS csat_answers,
             CAST(sum(csat_score) AS DOUBLE) * 20.0 / CAST(NULLIF(count(csat_score), 0) AS DOUBLE) AS csat_pct
      FROM csat_responses GROUP BY 1),
i AS (SELECT customer_id, count(*) AS contacts, {_FCR} AS fcr_pct, count(*) FILTER (WHERE escalated) AS escalated FROM contacts GROUP BY 1)
SELECT b.customer_id, coalesce(n.surveys, 0) AS surveys, n.avg_nps_score, n.nps,
       coalesce(s.csat_answers, 0) AS csat_answers, s.csat_pct, coalesce(i.contacts, 0) AS contacts, i.fcr_pct,
       coalesce(i.escalated, 0) AS escalated
FROM bank_customers b
LEFT JOIN n ON n.customer_id = b.customer_id LEFT JOIN s ON s.customer_id = b.customer_id
LEFT JOIN i ON i.customer_id = b.customer_id
"""

CHANNEL_SWITCHING_SQL = """
WITH base AS (
  SELECT DISTINCT i.interaction_id, i.customer_id, d.year * 12 + d.month - 1 AS idx,
         coalesce(lower(c.channel_type) = 'digital', false) AS digital
  FROM contacts i
  JOIN calendar_days d ON i.date_id = d.date_id JOIN channels c ON i.channel_id = c.channel_id
  WHERE i.customer_id IS NOT NULL),
m AS (
  SELECT customer_id, idx,
         CASE WHEN count(*) FILTER (WHERE digital) > count(*) FILTER (WHERE NOT digital) THEN 'digital'
              WHEN count(*) FILTER (WHERE NOT digital) > count(*) FILTER (WHERE digital) THEN 'assisted'
              ELSE 'mixed' END AS mode
  FROM base GROUP BY 1, 2)
SELECT CAST(floor(cur.idx / 12) AS INTEGER) AS year, CAST(cur.idx % 12 + 1 AS INTEGER) AS month,
       count(*) AS customers,
       count(*) FILTER (WHERE prev.mode = 'assisted') AS assisted_before,
       count(*) FILTER (WHERE prev.mode = 'assisted' AND cur.mode = 'digital') AS moved_to_digital,
       count(*) FILTER (WHERE prev.mode = 'digital' AND cur.mode = 'assisted') AS moved_to_assisted,
       CAST(count(*) FILTER (WHERE prev.mode = 'assisted' AND cur.mode = 'digital') AS DOUBLE) * 100.0
         / NULLIF(count(*) FILTER (WHERE prev.mode = 'assisted'), 0) AS to_digital_pct
FROM m cur JOIN m prev ON prev.customer_id = cur.customer_id AND prev.idx + 1 = cur.idx
GROUP BY 1, 2
"""

_CASES = """
SELECT * EXCLUDE (reason), regexp_replace(lower(reason), '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') AS reason FROM (SELECT DISTINCT * FROM contacts)"""

AGENT_FCR_ADJUSTED_SQL = f"""
WITH cases AS ({_CASES} WHERE agent_id IS NOT NULL),
rated AS (SELECT *, avg(CAST(coalesce(resolved_first, false) AS INTEGER)) OVER (PARTITION BY channel_id, reason) AS usual FROM cases)
SELECT agent_id, count(*) AS contacts, 100.0 * avg(CAST(coalesce(resolved_first, false) AS INTEGER)) AS fcr_pct, 100.0 * avg(usual) AS expected_fcr_pct
FROM rated GROUP BY 1
"""

CONTACT_SURGES_SQL = f"""
WITH counts AS (SELECT date, channel_id, reason, count(*) AS n FROM ({_CASES}) JOIN calendar_days USING (date_id) GROUP BY 1, 2, 3),
compared AS (SELECT date, unnest(range(9)) AS ago FROM calendar_days WHERE date >= (SELECT min(date) + 56 FROM calendar_days)),
kinds AS (SELECT DISTINCT d.date, c.channel_id, c.reason FROM compared d JOIN counts c ON c.date = d.date - CAST(7 * ago AS INTEGER)),
filled AS (
  SELECT k.date, k.channel_id, k.reason, d.ago, coalesce(c.n, 0) AS n
  FROM kinds k JOIN compared d USING (date) LEFT JOIN counts c
    ON c.date = d.date - CAST(7 * ago AS INTEGER) AND c.channel_id IS NOT DISTINCT FROM k.channel_id AND c.reason IS NOT DISTINCT FROM k.reason)
SELECT date, channel_id, reason, sum(n) FILTER (WHERE ago = 0) AS contacts, median(n) FILTER (WHERE ago > 0) AS usual,
       sum(n) FILTER (WHERE ago = 0) - median(n) FILTER (WHERE ago > 0) AS excess
FROM filled GROUP BY 1, 2, 3
"""
