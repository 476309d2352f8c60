"""Reference SQL for erasing former customers and for corrected surveys."""

_FORMER = "(SELECT customer_id FROM bank_customers WHERE active = false)"


def _rows(table: str, row_id: str, comment: str) -> str:
    hidden = f"customer_id IS NOT NULL AND customer_id IN {_FORMER}"
    return (f"SELECT '{table}' AS table_name, {row_id} AS row_id, CASE WHEN {hidden} THEN NULL ELSE customer_id END AS customer_id, "
            f"CASE WHEN {hidden} THEN NULL ELSE {comment} END AS comment FROM {table}")


FORMER_CUSTOMER_ERASURE_SQL = " UNION ALL ".join([
    _rows("nps_responses", "survey_id", "comment"),
    _rows("csat_responses", "csat_id", "NULL"),
    _rows("contacts", "interaction_id", "NULL"),
    _rows("nps_staging", "survey_id", "comment"),
])

SURVEY_CORRECTIONS_SQL = """
WITH ranked AS (
    SELECT survey_id, nps_score, row_number() OVER (PARTITION BY survey_id ORDER BY received_at DESC, nps_score DESC) AS place
    FROM nps_staging WHERE nps_score BETWEEN 0 AND 10
)
SELECT n.survey_id, n.customer_id, n.channel_id, n.date_id, coalesce(r.nps_score, n.nps_score) AS nps_score,
       CASE WHEN r.nps_score IS NULL THEN n.category WHEN r.nps_score >= 9 THEN 'promoter'
            WHEN r.nps_score >= 7 THEN 'passive' ELSE 'detractor' END AS category,
       n.comment, n.product, n.sent_at
FROM nps_responses n LEFT JOIN ranked r ON r.survey_id = n.survey_id AND r.place = 1
"""
