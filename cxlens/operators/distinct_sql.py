"""Reference SQL for the rolling numbers of different customers."""

ROLLING_DISTINCT_CUSTOMERS_SQL = """
WITH facts AS (
  SELECT date_id, channel_id, customer_id, true AS answer FROM nps_responses WHERE customer_id IS NOT NULL
  UNION SELECT date_id, channel_id, customer_id, false FROM contacts WHERE customer_id IS NOT NULL),
dated AS (SELECT d.date, f.*, b.segment FROM facts f JOIN calendar_days d USING (date_id) LEFT JOIN bank_customers b ON f.customer_id = b.customer_id),
shown AS (
  SELECT date, c.channel, segment, customer_id, answer FROM dated JOIN channels c USING (channel_id)
  UNION ALL SELECT date, 'All channels', segment, customer_id, answer FROM dated)
SELECT d.date, channel, segment, count(DISTINCT customer_id) FILTER (WHERE answer) AS respondents,
       count(DISTINCT customer_id) FILTER (WHERE NOT answer) AS contact_customers
FROM calendar_days d JOIN shown s ON s.date BETWEEN d.date - 29 AND d.date GROUP BY 1, 2, 3
"""
