"""Reference SQL for the NPS window load and its steps (window 2025-03-01 to 2025-03-31)."""

from cxlens.operators.measures_sql import KPI_SLICER_AGGREGATE_SQL

_COLS = "survey_id, customer_id, channel_id, date_id, nps_score, category, comment, product, sent_at"


def _bounds(start: str, end: str) -> str:
    return f"TIMESTAMP '{start} 00:00:00' AND TIMESTAMP '{end} 00:00:00'"


def dedup_sql(table: str, start: str, end: str) -> str:
    """Rows of ``table`` after keeping the latest in-window answer per customer, day, channel."""
    inside = f"coalesce(sent_at BETWEEN {_bounds(start, end)}, false)"
    return f"""
SELECT {_COLS} FROM {table} WHERE NOT {inside}
UNION ALL
SELECT {_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id, date_id, channel_id ORDER BY sent_at DESC, survey_id DESC) AS rn
  FROM {table} WHERE {inside}) WHERE rn = 1"""


def conform_sql(start: str, end: str) -> str:
    """Staged rows of the window that pass the score, customer and channel checks, fact-shaped."""
    return f"""
SELECT s.survey_id, s.customer_id, c.channel_id,
       CAST(strftime(s.responded_at, '%Y%m%d') AS BIGINT) AS date_id, s.nps_score,
       CASE WHEN s.nps_score >= 9 THEN 'promoter' WHEN s.nps_score >= 7 THEN 'passive' ELSE 'detractor' END AS category,
       trim(s.comment, ' ') AS comment, s.product, s.responded_at AS sent_at
FROM nps_staging s JOIN channels c ON lower(rtrim(s.channel, ' ')) = lower(rtrim(c.channel, ' '))
WHERE s.responded_at BETWEEN {_bounds(start, end)} AND s.nps_score BETWEEN 0 AND 10
  AND s.customer_id IN (SELECT customer_id FROM bank_customers WHERE customer_id IS NOT NULL)"""


def new_sql(conformed: str, loaded: str) -> str:
    return f"""
SELECT {_COLS} FROM ({conformed}) x
WHERE survey_id IS NOT NULL AND survey_id NOT IN (SELECT survey_id FROM ({loaded}) l WHERE survey_id IS NOT NULL)"""


def load_chain_sql(windows: list[tuple[str, str]], dedup_after: bool = False) -> str:
    """The table after running the window load once per window, in order."""
    ctes = ["t0 AS (SELECT * FROM nps_responses)"]
    for k, (start, end) in enumerate(windows, 1):
        ctes.append(f"d{k} AS ({dedup_sql(f't{k - 1}', start, end)})")
        union = f"SELECT {_COLS} FROM d{k} UNION ALL {new_sql(conform_sql(start, end), f'SELECT * FROM d{k}')}"
        if dedup_after:
            ctes.append(f"u{k} AS ({union})")
            ctes.append(f"t{k} AS ({dedup_sql(f'u{k}', start, end)})")
        else:
            ctes.append(f"t{k} AS ({union})")
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM t{len(windows)}"


WINDOW = ("2025-03-01", "2025-03-31")
MONTHS_2025_H1 = [
    ("2025-01-01", "2025-01-31"), ("2025-02-01", "2025-02-28"), ("2025-03-01", "2025-03-31"),
    ("2025-04-01", "2025-04-30"), ("2025-05-01", "2025-05-31"), ("2025-06-01", "2025-06-30"),
]

DEDUP_SURVEYS_SQL = dedup_sql("nps_responses", *WINDOW)
CONFORM_STAGING_SQL = conform_sql(*WINDOW)
NEW_SURVEYS_SQL = new_sql(CONFORM_STAGING_SQL, DEDUP_SURVEYS_SQL)
NPS_INCREMENTAL_LOAD_SQL = load_chain_sql([WINDOW])
NPS_LOAD_RESTART_SQL = load_chain_sql([WINDOW], dedup_after=True)
NPS_MONTHLY_BACKFILL_SQL = load_chain_sql(MONTHS_2025_H1)

# The KPI table over the loaded surveys, or over the stored ones where the load refuses because a new id repeats.
POST_LOAD_REFRESH_SQL = f"""
WITH loaded AS ({NPS_INCREMENTAL_LOAD_SQL}),
refused AS (SELECT count(*) > 0 AS it FROM (SELECT 1 FROM loaded GROUP BY survey_id HAVING count(*) > 1)),
surveys AS (
  SELECT {_COLS} FROM loaded WHERE NOT (SELECT it FROM refused)
  UNION ALL SELECT {_COLS} FROM nps_responses WHERE (SELECT it FROM refused))
SELECT * FROM ({KPI_SLICER_AGGREGATE_SQL.replace("nps_responses", "surveys")})
"""

STAGING_QUARANTINE_SQL = f"""
WITH loaded AS ({DEDUP_SURVEYS_SQL}),
inside AS (SELECT * FROM nps_staging WHERE responded_at BETWEEN {_bounds(*WINDOW)}),
r AS (
  SELECT i.*,
         CASE WHEN NOT coalesce(i.nps_score BETWEEN 0 AND 10, false) THEN 'bad_score'
              WHEN NOT EXISTS (SELECT 1 FROM bank_customers b WHERE b.customer_id = i.customer_id) THEN 'unknown_customer'
              WHEN NOT EXISTS (SELECT 1 FROM channels c WHERE lower(rtrim(c.channel, ' ')) = lower(rtrim(i.channel, ' '))) THEN 'unknown_channel'
              WHEN i.survey_id IS NULL THEN 'null_id'
              WHEN EXISTS (SELECT 1 FROM loaded l WHERE l.survey_id = i.survey_id) THEN 'already_loaded'
         END AS reject_reason
  FROM inside i)
SELECT * FROM r WHERE reject_reason IS NOT NULL
"""

STAGING_STREAM_LOAD_SQL = f"""
WITH days AS (SELECT date_id FROM calendar_days),
ok AS (
  SELECT s.*, c.channel_id AS matched_channel, CAST(strftime(s.responded_at, '%Y%m%d') AS BIGINT) AS day_key
  FROM nps_staging s JOIN channels c ON lower(rtrim(s.channel, ' ')) = lower(rtrim(c.channel, ' '))
  WHERE s.survey_id IS NOT NULL AND s.nps_score BETWEEN 0 AND 10
    AND s.customer_id IN (SELECT customer_id FROM bank_customers)
    AND CAST(strftime(s.responded_at, '%Y%m%d') AS BIGINT) IN (SELECT date_id FROM days)),
first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY survey_id ORDER BY received_at) AS rn FROM ok) WHERE rn = 1)
SELECT {_COLS} FROM nps_responses
UNION ALL
SELECT survey_id, customer_id, matched_channel AS channel_id, day_key AS date_id, nps_score,
       CASE WHEN nps_score >= 9 THEN 'promoter' WHEN nps_score >= 7 THEN 'passive' ELSE 'detractor' END AS category,
       trim(comment, ' ') AS comment, product, responded_at AS sent_at
FROM first WHERE survey_id NOT IN (SELECT survey_id FROM nps_responses)
"""

STREAMING_NPS_BY_CHANNEL_DAY_SQL = """
WITH ok AS (
  SELECT s.survey_id, CAST(s.responded_at AS DATE) AS day, c.channel, s.nps_score, s.received_at
  FROM nps_staging s JOIN channels c ON lower(rtrim(s.channel, ' ')) = lower(rtrim(c.channel, ' '))
  WHERE s.survey_id IS NOT NULL AND s.responded_at IS NOT NULL AND s.nps_score BETWEEN 0 AND 10),
first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY survey_id ORDER BY received_at) AS rn FROM ok) WHERE rn = 1)
SELECT day, channel, count(*) AS surveys, count(*) FILTER (WHERE nps_score >= 9) AS promoters, count(*) FILTER (WHERE nps_score <= 6) AS detractors,
       CAST(count(*) FILTER (WHERE nps_score >= 9) - count(*) FILTER (WHERE nps_score <= 6) AS DOUBLE) * 100.0 / count(*) AS nps
FROM first GROUP BY 1, 2
"""

STAGING_LANDING_MONITOR_SQL = """
SELECT CAST(received_at AS DATE) AS landing_day, count(*) AS landed,
       count(*) FILTER (WHERE survey_id IS NULL OR responded_at IS NULL OR NOT coalesce(nps_score BETWEEN 0 AND 10, false)
                OR customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM bank_customers)
                OR channel IS NULL
                OR NOT EXISTS (SELECT 1 FROM channels c WHERE lower(rtrim(c.channel, ' ')) = lower(rtrim(s.channel, ' ')))) AS rejected,
       count(*) FILTER (WHERE received_at > responded_at + INTERVAL 7 DAY) AS late
FROM nps_staging s GROUP BY 1
"""
