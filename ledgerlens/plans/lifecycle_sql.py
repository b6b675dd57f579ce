"""The lifecycle reports restated as plain SQL over the raw sources, for the tests."""

USER_SURVIVAL_CURVES = """
WITH acts AS (
  SELECT user_id, event_timestamp AS ts FROM app_events UNION ALL SELECT user_id, signup_date FROM app_users),
ages AS (
  SELECT CAST(date_trunc('month', any_value(u.signup_date)) AS DATE) AS cohort_month, max(a.ts) AS last_ts,
         date_sub('day', date_trunc('day', any_value(u.signup_date)), max(a.ts)) AS lifetime_days
  FROM app_users u JOIN acts a USING (user_id) WHERE u.signup_date IS NOT NULL GROUP BY u.user_id),
counted AS (
  SELECT cohort_month, lifetime_days, count_if(last_ts <= TIMESTAMP '2024-12-01') AS lost_users,
         count_if(last_ts > TIMESTAMP '2024-12-01') AS still_active_users
  FROM ages GROUP BY ALL),
risk AS (
  SELECT c.*, (SELECT sum(lost_users + still_active_users) FROM counted d
               WHERE d.cohort_month = c.cohort_month AND d.lifetime_days >= c.lifetime_days) AS at_risk FROM counted c)
SELECT cohort_month, lifetime_days, CAST(at_risk AS BIGINT) AS at_risk, CAST(lost_users AS BIGINT) AS lost_users,
       CAST(still_active_users AS BIGINT) AS still_active_users,
       (SELECT product(1 - e.lost_users / e.at_risk) FROM risk e
        WHERE e.cohort_month = r.cohort_month AND e.lifetime_days <= r.lifetime_days) AS survival
FROM risk r
"""


def _chain(limit: str) -> str:
    """Times of the four steps, each the earliest at or after the one before."""
    out, before = "SELECT user_id, signup_date AS t0 FROM app_users", "t0"
    for k, step in enumerate(("kyc_start", "kyc_complete", "add_money_click", "activation"), 1):
        out = (f"SELECT c.*, (SELECT min(event_timestamp) FROM app_events e WHERE e.user_id = c.user_id AND event_name = '{step}' "
               f"AND event_timestamp >= c.{before} {limit}) AS t{k} FROM ({out}) c")
        before = f"t{k}"
    return out


ORDERED_FUNNEL = f"""
WITH timed AS ({_chain("AND event_timestamp <= c.t0 + INTERVAL 240 HOUR")}),
free AS ({_chain("")}),
seen AS (SELECT user_id, count(DISTINCT event_name) AS n FROM app_events
         WHERE event_name IN ('kyc_start', 'kyc_complete', 'add_money_click', 'activation') AND event_timestamp IS NOT NULL GROUP BY 1)
SELECT t.user_id, t.t1 AS kyc_start_ts, t.t2 AS kyc_complete_ts, t.t3 AS add_money_click_ts, t.t4 AS activation_ts,
       CAST((t.t1 IS NOT NULL)::INT + (t.t2 IS NOT NULL)::INT + (t.t3 IS NOT NULL)::INT + (t.t4 IS NOT NULL)::INT AS INTEGER) AS steps_in_order,
       CASE WHEN t.t0 IS NULL THEN NULL WHEN t.t4 IS NOT NULL THEN 'in_order' WHEN f.t4 IS NOT NULL THEN 'late'
            WHEN s.n = 4 THEN 'out_of_order' ELSE 'incomplete' END AS outcome
FROM timed t JOIN free f USING (user_id) LEFT JOIN seen s USING (user_id)
"""

USER_SESSIONS = """
WITH marked AS (
  SELECT *, coalesce(event_timestamp > lag(event_timestamp) OVER w + INTERVAL 30 MINUTE, true) AS starts
  FROM app_events WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY event_timestamp)),
numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY event_timestamp ROWS UNBOUNDED PRECEDING) AS k FROM marked)
SELECT user_id, CAST(max(k) AS BIGINT) AS session_number, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
       CAST(date_sub('second', min(event_timestamp), max(event_timestamp)) AS BIGINT) AS duration_secs,
       CAST(count(DISTINCT event_id) AS BIGINT) AS event_count, coalesce(bool_or(event_name = 'activation'), false) AS has_activation
FROM numbered GROUP BY user_id, k
"""

DASHBOARD_CUBE = """
WITH facts AS (
  SELECT user_id, event_timestamp AS ts, user_id AS active, NULL AS paying, 0 AS amount, 0 AS fee FROM app_events
  UNION ALL SELECT user_id, signup_date, user_id, NULL, 0, 0 FROM app_users
  UNION ALL SELECT user_id, "timestamp", NULL, user_id, CAST(amount AS DECIMAL(18,2)), CAST(fee AS DECIMAL(18,2)) FROM wallet_txns),
known AS (
  SELECT CAST(date_trunc('month', ts) AS DATE) AS month, country, acquisition_channel, active, paying, amount, fee
  FROM facts JOIN app_users USING (user_id) WHERE year(ts) = 2024)
SELECT month, grouping(month) = 1 AS all_months, country, grouping(country) = 1 AS all_countries,
       acquisition_channel, grouping(acquisition_channel) = 1 AS all_channels,
       CAST(count(DISTINCT active) AS BIGINT) AS active_users, CAST(count(DISTINCT paying) AS BIGINT) AS transacting_users,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS gmv, CAST(coalesce(sum(fee), 0) AS DECIMAL(18,2)) AS fees
FROM known GROUP BY CUBE (month, country, acquisition_channel)
"""
