"""Reference SQL for the star validation checks."""

from cxlens.sources.tables import PRIMARY_KEYS, TEXT_LIMITS

_FACTS = ["nps_responses", "csat_responses", "contacts"]
_LINKS = [("customer_id", "bank_customers"), ("channel_id", "channels"), ("date_id", "calendar_days")]
_SCORES = {"nps_responses": ("nps_score", 0, 10), "csat_responses": ("csat_score", 1, 5)}

PRIMARY_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS key_value, count(*) AS rows FROM {t} "
    f"GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1"
    for t, k in PRIMARY_KEYS.items()
)

FOREIGN_KEY_ORPHANS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS table_name, '{c}' AS column_name, {c} AS key_value, count(*) AS rows FROM {f} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {PRIMARY_KEYS[d]} FROM {d} WHERE {PRIMARY_KEYS[d]} IS NOT NULL) GROUP BY {c}"
    for f in _FACTS for c, d in _LINKS
)

_RULES = [(t, c, f"NOT ({c} BETWEEN {lo} AND {hi})") for t, (c, lo, hi) in _SCORES.items()] + [
    (t, c, f"length({c}) > {n}") for t in _FACTS for c, n in TEXT_LIMITS[t].items()
]

DOMAIN_VIOLATIONS_SQL = "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {PRIMARY_KEYS[t]} AS row_id, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value "
    f"FROM {t} WHERE {p}"
    for t, c, p in _RULES
) + "\n)"


def _integrity_rows() -> list[str]:
    rows = []
    for t, k in PRIMARY_KEYS.items():
        rows.append(
            f"SELECT '{t}' AS table_name, 'primary_key' AS check_name, "
            f"(SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {t} GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1)) AS violations")
    for f in _FACTS:
        for c, d in _LINKS:
            rows.append(
                f"SELECT '{f}', '{c}', (SELECT count(*) FROM {f} WHERE {c} IS NOT NULL AND {c} NOT IN "
                f"(SELECT {PRIMARY_KEYS[d]} FROM {d} WHERE {PRIMARY_KEYS[d]} IS NOT NULL))")
    for t in PRIMARY_KEYS:
        if t in _SCORES:
            c, lo, hi = _SCORES[t]
            rows.append(f"SELECT '{t}', 'score_range', (SELECT count(*) FILTER (WHERE NOT ({c} BETWEEN {lo} AND {hi})) FROM {t})")
        for c, n in TEXT_LIMITS[t].items():
            rows.append(f"SELECT '{t}', 'length:{c}', (SELECT count(*) FILTER (WHERE length({c}) > {n}) FROM {t})")
    return rows


STAR_INTEGRITY_REPORT_SQL = "SELECT table_name, check_name, CAST(violations AS BIGINT) AS violations FROM (\n" + \
    "\nUNION ALL\n".join(_integrity_rows()) + "\n)"

FACT_CALENDAR_SQL = """
WITH bounds AS (
    SELECT min(d) AS first, max(d) AS last FROM (
        SELECT strptime(CAST(date_id AS VARCHAR), '%Y%m%d')::DATE AS d FROM nps_responses
        UNION ALL SELECT strptime(CAST(date_id AS VARCHAR), '%Y%m%d')::DATE FROM csat_responses
        UNION ALL SELECT strptime(CAST(date_id AS VARCHAR), '%Y%m%d')::DATE FROM contacts
    )
), days AS (
    SELECT CAST(g AS DATE) AS d FROM bounds, generate_series(first, last, INTERVAL 1 DAY) AS t(g)
)
SELECT CAST(strftime(d, '%Y%m%d') AS BIGINT) AS date_id, d AS date, year(d) AS year, month(d) AS month,
       quarter(d) AS quarter, weekofyear(d) AS iso_week, dayname(d) AS weekday
FROM days
"""


def _outcome(table: str, key: str, bad_score: str, long_text: str) -> str:
    return f"""
SELECT '{table}' AS table_name, {key} AS row_id, CAST(date_id // 100 AS INTEGER) AS year_month,
       CASE WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM bank_customers) THEN 'unknown_customer'
            WHEN channel_id IS NOT NULL AND channel_id NOT IN (SELECT channel_id FROM channels) THEN 'unknown_channel'
            WHEN date_id IS NOT NULL AND date_id NOT IN (SELECT date_id FROM calendar_days) THEN 'unknown_date'
            WHEN {bad_score} THEN 'bad_score' WHEN {long_text} THEN 'long_text' END AS reject_reason
FROM (SELECT DISTINCT * FROM {table})"""


STAR_CLEAN_LOAD_SQL = " UNION ALL ".join([
    _outcome("nps_responses", "survey_id", "nps_score NOT BETWEEN 0 AND 10", "length(comment) > 500 OR length(product) > 50"),
    _outcome("csat_responses", "csat_id", "csat_score NOT BETWEEN 1 AND 5", "length(reason) > 60"),
    _outcome("contacts", "interaction_id", "false", "length(reason) > 80"),
])
