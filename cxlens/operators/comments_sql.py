"""Reference SQL for the terms in survey comments."""

from cxlens.functions.sqltext import nps_sql

COMMENT_TERM_DRIVERS_SQL = rf"""
WITH phrases AS (
  SELECT survey_id, nps_score,
         unnest(regexp_extract_all(comment, '\p{{L}}[\p{{L}}\p{{M}}]*([ \t\r\n]+\p{{L}}[\p{{L}}\p{{M}}]*)*')) AS phrase
  FROM nps_responses),
words AS (SELECT survey_id, nps_score, regexp_split_to_array(phrase, '[ \t\r\n]+') AS w FROM phrases),
terms AS (
  SELECT survey_id, nps_score, unnest(list_concat(w, list_transform(range(1, len(w)), lambda k: w[k] || ' ' || w[k + 1]))) AS term
  FROM words),
held AS (SELECT DISTINCT survey_id, nps_score, lower(term) AS term FROM terms)
SELECT term, count(*) AS surveys, count(*) FILTER (WHERE nps_score >= 9) AS promoters,
       count(*) FILTER (WHERE nps_score < 7 OR nps_score IS NULL) AS detractors, {nps_sql()} AS nps
FROM held GROUP BY term
"""
