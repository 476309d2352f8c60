"""Reference SQL for surveys with their contacts, issues and the agents' CSAT."""

LINKED_SURVEYS_SQL = """
SELECT n.survey_id, n.customer_id, d.date, b.segment, b.region, c.channel, n.nps_score,
       CASE WHEN n.nps_score >= 9 THEN 'promoter' WHEN n.nps_score >= 7 THEN 'passive' ELSE 'detractor' END AS category,
       n.comment, n.product, n.sent_at
FROM nps_responses n
LEFT JOIN calendar_days d ON n.date_id = d.date_id
LEFT JOIN channels c ON n.channel_id = c.channel_id
LEFT JOIN bank_customers b ON n.customer_id = b.customer_id
"""

SURVEY_CONTACT_HISTORY_SQL = """
WITH seen AS (
  SELECT i.*, d.date FROM (SELECT DISTINCT * FROM contacts) i JOIN calendar_days d ON i.date_id = d.date_id)
SELECT n.survey_id, any_value(n.nps_score) AS nps_score, count(i.date) AS contacts,
       count(*) FILTER (WHERE NOT i.resolved_first) AS unresolved, count(*) FILTER (WHERE i.escalated) AS escalated,
       count(DISTINCT i.channel_id) AS channels, CAST(min(d.date - i.date) AS INTEGER) AS days_since_last,
       first(i.reason ORDER BY i.date DESC, i.interaction_id DESC) AS last_reason
FROM nps_responses n JOIN calendar_days d ON n.date_id = d.date_id
LEFT JOIN seen i ON i.customer_id = n.customer_id AND i.date BETWEEN d.date - 30 AND d.date
GROUP BY n.survey_id
"""

ISSUE_EPISODES_SQL = """
WITH seen AS (
  SELECT i.*, d.date, lower(regexp_replace(i.reason, '^\\s+|\\s+$', '', 'g')) AS matter
  FROM (SELECT DISTINCT * FROM contacts) i JOIN calendar_days d ON i.date_id = d.date_id
  WHERE i.customer_id IS NOT NULL),
gaps AS (
  SELECT *, date - lag(date) OVER (PARTITION BY customer_id, matter ORDER BY date, interaction_id) AS gap FROM seen),
numbered AS (
  SELECT *, count(*) FILTER (WHERE gap IS NULL OR gap > 7)
              OVER (PARTITION BY customer_id, matter ORDER BY date, interaction_id ROWS UNBOUNDED PRECEDING) AS issue
  FROM gaps)
SELECT customer_id, matter AS reason, min(date) AS first_day, max(date) AS last_day, count(*) AS contacts,
       count(DISTINCT channel_id) AS channels, count(*) FILTER (WHERE resolved_first) AS claimed_resolved,
       count(*) FILTER (WHERE escalated) AS escalated, sum(duration_sec) AS handling_sec
FROM numbered GROUP BY customer_id, matter, issue
"""

AGENT_CSAT_ATTRIBUTION_SQL = """
WITH pairs AS (
  SELECT DISTINCT s.csat_id, s.csat_score, i.agent_id
  FROM csat_responses s JOIN contacts i ON i.customer_id = s.customer_id AND i.date_id = s.date_id
  WHERE i.agent_id IS NOT NULL),
marked AS (SELECT *, count(*) OVER (PARTITION BY csat_id) > 1 AS shared FROM pairs)
SELECT agent_id, count(*) AS answers, count(*) FILTER (WHERE shared) AS shared_answers,
       avg(csat_score) * 20 AS csat_pct, avg(csat_score) FILTER (WHERE NOT shared) * 20 AS own_csat_pct
FROM marked GROUP BY agent_id
"""

CUSTOMER_TIMELINE_SQL = """
WITH events AS (
  SELECT customer_id, 1 AS kind, 'contact' AS event, interaction_id AS event_id, date_id, channel_id, reason, resolved_first AS resolved, NULL AS score
  FROM (SELECT DISTINCT * FROM contacts)
  UNION ALL SELECT customer_id, 2, 'csat', csat_id, date_id, channel_id, reason, resolved, csat_score FROM csat_responses
  UNION ALL SELECT customer_id, 3, 'nps', survey_id, date_id, channel_id, NULL, NULL, nps_score FROM nps_responses)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY date_id, kind, event_id) AS position, event, event_id, date_id, channel_id,
       reason, resolved, score
FROM events WHERE customer_id IS NOT NULL
"""

DETRACTOR_RECOVERY_SQL = """
WITH surveys AS (SELECT n.*, d.date FROM nps_responses n JOIN calendar_days d USING (date_id) WHERE customer_id IS NOT NULL),
served AS (SELECT i.customer_id, d.date FROM (SELECT DISTINCT * FROM contacts) i JOIN calendar_days d USING (date_id)),
followed AS (
  SELECT s.survey_id, s.customer_id, s.date, n.survey_id AS next_survey_id, n.date AS next_date, n.nps_score AS next_score,
         row_number() OVER (PARTITION BY s.survey_id ORDER BY n.date NULLS LAST, n.survey_id DESC) AS place
  FROM surveys s LEFT JOIN surveys n ON n.customer_id = s.customer_id AND n.date > s.date
  WHERE coalesce(s.nps_score < 7, true))
SELECT survey_id, customer_id, next_survey_id, CAST(next_date - date AS INTEGER) AS days_to_next,
       CASE WHEN next_survey_id IS NOT NULL THEN coalesce(next_score >= 7, false) END AS won_back,
       (SELECT count(*) FROM served i WHERE i.customer_id = f.customer_id AND i.date > f.date AND (f.next_date IS NULL OR i.date <= f.next_date)) AS contacts
FROM followed f WHERE place = 1
"""
