"""The source checks and business reports restated as plain SQL for DuckDB.

Like the warehouse's SQL twins, each constant is one query over the raw sources registered
as views under their own names, written from the report's definition rather than from the
Spark code; the tests compare both.  Approximate reports have no twin: their tests bound the
error against exact counts instead.
"""

from __future__ import annotations

from ledgerlens.plans.warehouse_sql import (
    ATTRIBUTION,
    BASE,
    LTV,
    LTV_MONTH,
    REVENUE,
    _ratio,
    _with,
)

FIND_NULL_REQUIRED = """
SELECT 'app_users' AS table_name, 'user_id' AS column_name, user_id AS row_id FROM app_users WHERE user_id IS NULL
UNION ALL SELECT 'app_users', 'signup_date', user_id FROM app_users WHERE signup_date IS NULL
UNION ALL SELECT 'app_events', 'event_id', event_id FROM app_events WHERE event_id IS NULL
UNION ALL SELECT 'app_events', 'user_id', event_id FROM app_events WHERE user_id IS NULL
UNION ALL SELECT 'wallet_txns', 'transaction_id', transaction_id FROM wallet_txns WHERE transaction_id IS NULL
UNION ALL SELECT 'marketing_spend', 'date', spend_id FROM marketing_spend WHERE date IS NULL
"""


def _dups(table: str, key: str) -> str:
    return (f"SELECT '{table}' AS table_name, CAST({key} AS VARCHAR) AS key_value, "
            f"CAST(count(*) AS BIGINT) AS occurrences, "
            f"CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {table} d WHERE d.{key} = t.{key})) AS BIGINT) AS versions "
            f"FROM {table} t WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1")


FIND_DUPLICATE_KEYS = "\nUNION ALL\n".join([
    _dups("app_users", "user_id"), _dups("app_events", "event_id"),
    _dups("wallet_txns", "transaction_id"), _dups("marketing_spend", "spend_id")])

FIND_ORPHAN_REFERENCES = """
SELECT 'app_events' AS table_name, event_id AS row_id, user_id FROM app_events e
WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM app_users u WHERE u.user_id = e.user_id)
UNION ALL
SELECT 'wallet_txns', transaction_id, user_id FROM wallet_txns t
WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM app_users u WHERE u.user_id = t.user_id)
"""

FIND_UNACCEPTED_VALUES = """
SELECT 'app_users' AS table_name, 'acquisition_channel' AS column_name, acquisition_channel AS value,
       CAST(count(*) AS BIGINT) AS row_count
FROM app_users WHERE acquisition_channel NOT IN ('organic', 'referral', 'google_ads', 'instagram_ads', 'partnerships', 'tiktok_ads')
GROUP BY 3
UNION ALL
SELECT 'app_events', 'platform', platform, CAST(count(*) AS BIGINT) FROM app_events
WHERE platform NOT IN ('android', 'ios', 'web') GROUP BY 3
UNION ALL
SELECT 'wallet_txns', 'type', type, CAST(count(*) AS BIGINT) FROM wallet_txns
WHERE type NOT IN ('deposit', 'withdrawal', 'transfer', 'merchant_payment') GROUP BY 3
"""

QUARANTINE_TRANSACTIONS = """
WITH r AS (
  SELECT t.transaction_id, t.user_id,
         list_sort(list_filter([
           CASE WHEN t.user_id IS NULL THEN 'null_user' END,
           CASE WHEN t.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM app_users u WHERE u.user_id = t.user_id) THEN 'unknown_user' END,
           CASE WHEN t.amount IS NULL THEN 'null_amount' END,
           CASE WHEN t."timestamp" IS NULL THEN 'null_timestamp' END,
           CASE WHEN t.type IS NULL OR t.type NOT IN ('deposit', 'withdrawal', 'transfer', 'merchant_payment') THEN 'bad_type' END
         ], lambda x: x IS NOT NULL)) AS reasons
  FROM wallet_txns t)
SELECT transaction_id, user_id, len(reasons) = 0 AS is_valid, reasons FROM r
"""

DEDUPE_EVENTS = "SELECT DISTINCT event_id, user_id, event_name, event_timestamp, platform, device_type FROM app_events"

DEDUPE_TRANSACTIONS = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY "timestamp" DESC NULLS LAST,
             amount DESC NULLS LAST, fee DESC NULLS LAST, currency DESC NULLS LAST,
             type DESC NULLS LAST, user_id DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY transaction_id) AS copies
  FROM wallet_txns)
SELECT transaction_id, user_id, "timestamp", amount, currency, type, fee, CAST(copies AS BIGINT) AS copies
FROM ranked WHERE rn = 1
"""

SPEND_KEY_CONFLICTS = """
SELECT date, channel, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT amount_spent) AS BIGINT) AS distinct_amounts,
       CAST(sum(CAST(amount_spent AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_spend
FROM marketing_spend GROUP BY date, channel HAVING count(*) > 1
"""

SPEND_GAP_DAYS = """
WITH grid AS (
  SELECT CAST(d AS DATE) AS date, c AS channel
  FROM unnest(generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS g(d),
       unnest(['organic', 'referral', 'google_ads', 'instagram_ads', 'partnerships', 'tiktok_ads']) AS ch(c))
SELECT date, channel FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM marketing_spend m WHERE m.date = g.date AND m.channel = g.channel)
"""


def _cohort_retention(unit: str, offset: str, name: str) -> str:
    return _with(*BASE, f"""
c AS (SELECT user_id, CAST(date_trunc('{unit}', signup_date) AS DATE) AS cohort FROM stg_users
      WHERE signup_date IS NOT NULL),
sz AS (SELECT cohort, count(DISTINCT user_id) AS cohort_size FROM c GROUP BY 1),
a AS (SELECT c.cohort, CAST({offset} AS INTEGER) AS n, count(DISTINCT a.user_id) AS active_users
      FROM int_user_activity a JOIN c ON c.user_id = a.user_id
      WHERE a.event_date IS NOT NULL GROUP BY 1, 2)
""") + f"""
SELECT a.cohort AS cohort_{unit}, a.n AS {name}, CAST(a.active_users AS BIGINT) AS active_users,
       CAST(sz.cohort_size AS BIGINT) AS cohort_size,
       {_ratio('a.active_users', 'sz.cohort_size', 3, 0, 0, 'DECIMAL(10,3)')} AS retention_rate
FROM a JOIN sz ON sz.cohort = a.cohort
"""


MONTHLY_COHORT_RETENTION = _cohort_retention(
    "month",
    "(year(a.event_date) - year(c.cohort)) * 12 + month(a.event_date) - month(c.cohort)",
    "months_since_signup")
WEEKLY_COHORT_RETENTION = _cohort_retention(
    "week", "floor(date_diff('day', c.cohort, CAST(date_trunc('week', a.event_date) AS DATE)) / 7)",
    "weeks_since_signup")

SIGNUPS_BY_PERIOD = _with(*BASE, """
g AS (
  SELECT 'day' AS grain, CAST(signup_ts AS DATE) AS period_start, activated_flag FROM user_funnel WHERE signup_ts IS NOT NULL
  UNION ALL SELECT 'week', CAST(date_trunc('week', signup_ts) AS DATE), activated_flag FROM user_funnel WHERE signup_ts IS NOT NULL
  UNION ALL SELECT 'month', CAST(date_trunc('month', signup_ts) AS DATE), activated_flag FROM user_funnel WHERE signup_ts IS NOT NULL),
s AS (SELECT grain, period_start, count(*) AS signups, count(*) FILTER (WHERE activated_flag) AS activations
      FROM g GROUP BY 1, 2)
""") + f"""
SELECT grain, period_start, CAST(signups AS BIGINT) AS signups, CAST(activations AS BIGINT) AS activations,
       {_ratio('activations', 'signups', 3, 0, 0, 'DECIMAL(10,3)')} AS activation_rate
FROM s
"""

FUNNEL_CONVERSION_BY_CHANNEL = _with(*BASE, """
f AS (SELECT acquisition_channel, count(*) AS users,
             count(*) FILTER (WHERE kyc_started_flag) AS kyc_started,
             count(*) FILTER (WHERE kyc_completed_flag) AS kyc_completed,
             count(*) FILTER (WHERE add_money_clicked_flag) AS add_money_clicked,
             count(*) FILTER (WHERE activated_flag) AS activated
      FROM user_funnel GROUP BY 1)
""") + f"""
SELECT acquisition_channel, CAST(users AS BIGINT) AS users, CAST(kyc_started AS BIGINT) AS kyc_started,
       CAST(kyc_completed AS BIGINT) AS kyc_completed, CAST(add_money_clicked AS BIGINT) AS add_money_clicked,
       CAST(activated AS BIGINT) AS activated,
       {_ratio('kyc_started', 'users', 3, 0, 0, 'DECIMAL(10,3)')} AS kyc_start_rate,
       {_ratio('kyc_completed', 'users', 3, 0, 0, 'DECIMAL(10,3)')} AS kyc_complete_rate,
       {_ratio('add_money_clicked', 'users', 3, 0, 0, 'DECIMAL(10,3)')} AS add_money_rate,
       {_ratio('activated', 'users', 3, 0, 0, 'DECIMAL(10,3)')} AS activation_rate
FROM f
"""

FUNNEL_STEP_DURATIONS = _with(*BASE, """
d AS (
  SELECT acquisition_channel, 'kyc_start' AS step, (epoch_us(kyc_start_ts) - epoch_us(signup_ts)) / 3600000000.0 AS h FROM user_funnel
  UNION ALL SELECT acquisition_channel, 'kyc_complete', (epoch_us(kyc_complete_ts) - epoch_us(kyc_start_ts)) / 3600000000.0 FROM user_funnel
  UNION ALL SELECT acquisition_channel, 'add_money_click', (epoch_us(add_money_click_ts) - epoch_us(kyc_complete_ts)) / 3600000000.0 FROM user_funnel
  UNION ALL SELECT acquisition_channel, 'activation', (epoch_us(activation_ts) - epoch_us(add_money_click_ts)) / 3600000000.0 FROM user_funnel)
""") + """
SELECT acquisition_channel, step, CAST(count(*) AS BIGINT) AS users,
       CAST(quantile_cont(h, 0.5) AS DOUBLE) AS median_hours, CAST(avg(h) AS DOUBLE) AS mean_hours
FROM d WHERE h IS NOT NULL GROUP BY 1, 2
"""

KYC_DROPOFF_USERS = _with(*BASE) + """
SELECT f.user_id, f.country, f.acquisition_channel, f.signup_ts, f.kyc_start_ts,
       CAST((SELECT count(DISTINCT e.event_id) FROM app_events e
             WHERE e.user_id = f.user_id AND e.event_name = 'kyc_start') AS BIGINT) AS kyc_attempts
FROM user_funnel f WHERE kyc_started_flag AND NOT kyc_completed_flag
"""

LTV_CURVE_BY_CHANNEL = _with(*BASE, """
u AS (SELECT user_id, acquisition_channel, CAST(signup_date AS DATE) AS sd FROM stg_users WHERE signup_date IS NOT NULL),
sz AS (SELECT acquisition_channel, count(*) AS users FROM u GROUP BY 1),
fees AS (SELECT u.acquisition_channel, date_diff('day', u.sd, CAST(t.transaction_timestamp AS DATE)) AS off, t.fee
         FROM stg_txns t JOIN u ON u.user_id = t.user_id),
grid AS (SELECT sz.acquisition_channel, sz.users, CAST(d AS INTEGER) AS days_since_signup
         FROM sz, unnest(range(0, 91)) AS r(d)),
cum AS (SELECT g.acquisition_channel, g.days_since_signup, g.users,
               CAST(coalesce((SELECT sum(f.fee) FROM fees f
                      WHERE f.acquisition_channel IS NOT DISTINCT FROM g.acquisition_channel
                        AND f.off BETWEEN 0 AND g.days_since_signup), 0) AS DECIMAL(18,2)) AS cumulative_fees
        FROM grid g)
""") + f"""
SELECT acquisition_channel, days_since_signup, CAST(users AS BIGINT) AS users, cumulative_fees,
       {_ratio('cumulative_fees', 'users', 2, 2, 0)} AS avg_ltv
FROM cum
"""

CHANNEL_PAYBACK_DAY = _with(*BASE, ATTRIBUTION, REVENUE, LTV, LTV_MONTH, """
cu AS (SELECT user_id, acquisition_channel, signup_date, CAST(date_trunc('month', signup_date) AS DATE) AS signup_month
       FROM customer_ltv WHERE signup_date IS NOT NULL),
sp AS (SELECT channel, CAST(date_trunc('month', date) AS DATE) AS month, sum(mkt_spend) AS cohort_spend
       FROM marketing_attribution GROUP BY 1, 2),
pr AS (SELECT p.acquisition_channel, p.signup_month, p.users, s.cohort_spend FROM payback p
       JOIN sp s ON s.channel = p.acquisition_channel AND s.month = p.signup_month),
df AS (SELECT cu.acquisition_channel, cu.signup_month,
              date_diff('day', cu.signup_date, CAST(t.transaction_timestamp AS DATE)) AS off, t.fee
       FROM stg_txns t JOIN cu ON cu.user_id = t.user_id),
od AS (SELECT acquisition_channel, signup_month, off, sum(fee) AS fees FROM df WHERE off >= 0 GROUP BY 1, 2, 3),
cm AS (SELECT *, sum(fees) OVER (PARTITION BY acquisition_channel, signup_month ORDER BY off) AS cum FROM od)
""") + """
SELECT pr.acquisition_channel, pr.signup_month, CAST(pr.users AS BIGINT) AS cohort_users,
       CAST(pr.cohort_spend AS DECIMAL(18,2)) AS cohort_spend,
       CAST(coalesce((SELECT sum(fees) FROM od WHERE od.acquisition_channel = pr.acquisition_channel
                      AND od.signup_month = pr.signup_month), 0) AS DECIMAL(18,2)) AS fees_to_date,
       CAST(CASE WHEN pr.cohort_spend IS NULL OR pr.cohort_spend = 0 THEN 0
                 WHEN coalesce((SELECT fees FROM od WHERE od.acquisition_channel = pr.acquisition_channel
                      AND od.signup_month = pr.signup_month AND off = 0), 0) >= pr.cohort_spend THEN 0
                 ELSE (SELECT min(off) FROM cm WHERE cm.acquisition_channel = pr.acquisition_channel
                       AND cm.signup_month = pr.signup_month AND cm.cum >= pr.cohort_spend) END AS INTEGER) AS payback_day
FROM pr
"""

COHORT_REVENUE_MATRIX = _with(*BASE, """
u AS (SELECT user_id, CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month FROM stg_users WHERE signup_date IS NOT NULL),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM u GROUP BY 1)
""") + """
SELECT u.cohort_month, CAST(date_trunc('month', t.transaction_timestamp) AS DATE) AS txn_month,
       CAST(max(sz.cohort_size) AS BIGINT) AS cohort_size, CAST(count(DISTINCT t.user_id) AS BIGINT) AS payers,
       CAST(count(*) AS BIGINT) AS txn_count,
       CAST(coalesce(sum(t.amount), 0) AS DECIMAL(18,2)) AS gmv, CAST(coalesce(sum(t.fee), 0) AS DECIMAL(18,2)) AS fees
FROM stg_txns t JOIN u ON u.user_id = t.user_id JOIN sz ON sz.cohort_month = u.cohort_month
WHERE t.transaction_timestamp IS NOT NULL GROUP BY 1, 2
"""

TAKE_RATE_BY_FLOW = _with(*BASE, """
f AS (SELECT txn_type, currency, count(*) AS txn_count, coalesce(sum(amount), 0) AS gmv,
             coalesce(sum(fee), 0) AS fees FROM stg_txns GROUP BY 1, 2)
""") + """
SELECT txn_type AS type, currency, CAST(txn_count AS BIGINT) AS txn_count, CAST(gmv AS DECIMAL(18,2)) AS gmv,
       CAST(fees AS DECIMAL(18,2)) AS fees, CAST(fees AS DOUBLE) / nullif(CAST(gmv AS DOUBLE), 0) AS take_rate
FROM f
"""

MONTHLY_GMV_BY_CURRENCY = _with(*BASE) + """
SELECT CAST(date_trunc('month', transaction_timestamp) AS DATE) AS month, currency,
       CAST(count(*) AS BIGINT) AS txn_count, CAST(count(DISTINCT user_id) AS BIGINT) AS payers,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS gmv, CAST(coalesce(sum(fee), 0) AS DECIMAL(18,2)) AS fees
FROM stg_txns WHERE transaction_timestamp IS NOT NULL GROUP BY 1, 2
"""

MOM_REVENUE_GROWTH_BY_CHANNEL = _with(*BASE, """
m AS (SELECT u.acquisition_channel, CAST(date_trunc('month', t.transaction_timestamp) AS DATE) AS month,
             CAST(sum(t.fee) AS DECIMAL(18,2)) AS revenue
      FROM stg_txns t JOIN stg_users u ON u.user_id = t.user_id
      WHERE t.transaction_timestamp IS NOT NULL GROUP BY 1, 2),
p AS (SELECT a.*, b.revenue AS prev_revenue FROM m a LEFT JOIN m b
      ON a.acquisition_channel IS NOT DISTINCT FROM b.acquisition_channel AND b.month = a.month - INTERVAL 1 MONTH)
""") + f"""
SELECT acquisition_channel, month, revenue, prev_revenue,
       CASE WHEN prev_revenue <> 0 THEN {_ratio('revenue - prev_revenue', 'prev_revenue', 3)} END AS growth_rate
FROM p
"""

COUNTRY_MONTHLY_KPIS = _with(*BASE, """
ev AS (
  SELECT country, CAST(date_trunc('month', signup_ts) AS DATE) AS month, 1 AS s, 0 AS a, NULL::DECIMAL(18,2) AS g,
         NULL::DECIMAL(18,2) AS f, 0 AS t FROM user_funnel WHERE signup_ts IS NOT NULL
  UNION ALL
  SELECT country, CAST(date_trunc('month', activation_ts) AS DATE), 0, 1, NULL, NULL, 0 FROM user_funnel WHERE activation_ts IS NOT NULL
  UNION ALL
  SELECT u.country, CAST(date_trunc('month', t.transaction_timestamp) AS DATE), 0, 0, t.amount, t.fee, 1
  FROM stg_txns t JOIN stg_users u ON u.user_id = t.user_id WHERE t.transaction_timestamp IS NOT NULL),
agg AS (SELECT country, month, sum(s) AS signups, sum(a) AS activations, coalesce(sum(g), 0) AS gmv,
               coalesce(sum(f), 0) AS fees, sum(t) AS t FROM ev GROUP BY 1, 2)
""") + """
SELECT country, month, CAST(signups AS BIGINT) AS signups, CAST(activations AS BIGINT) AS activations,
       CAST(gmv AS DECIMAL(18,2)) AS gmv, CAST(fees AS DECIMAL(18,2)) AS fees
FROM agg WHERE signups > 0 OR activations > 0 OR t > 0 OR gmv <> 0 OR fees <> 0
"""

ROLLING_7DAY_KPIS_FROM = """
SELECT calendar_day,
       CAST(count(*) OVER w AS INTEGER) AS window_days,
       CAST(sum(new_signups) OVER w AS BIGINT) AS signups_7d,
       CAST(sum(new_activations) OVER w AS BIGINT) AS activations_7d,
       CAST(sum(gmv) OVER w AS DECIMAL(18,2)) AS gmv_7d,
       CAST(sum(fees) OVER w AS DECIMAL(18,2)) AS fees_7d,
       CAST(sum(marketing_spend) OVER w AS DECIMAL(18,2)) AS spend_7d,
       {avg} AS avg_dau_7d
FROM ({daily}) k
WINDOW w AS (ORDER BY calendar_day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

ACTIVE_USERS_WAU_MAU = _with(*BASE, """
cal AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS calendar_day),
act AS (SELECT DISTINCT user_id, event_date FROM int_user_activity WHERE user_id IS NOT NULL AND event_date IS NOT NULL),
c AS (SELECT cal.calendar_day,
             count(DISTINCT act.user_id) FILTER (WHERE act.event_date = cal.calendar_day) AS dau,
             count(DISTINCT act.user_id) FILTER (WHERE act.event_date > cal.calendar_day - 7) AS wau,
             count(DISTINCT act.user_id) AS mau
      FROM cal LEFT JOIN act ON act.event_date <= cal.calendar_day AND act.event_date > cal.calendar_day - 30
      GROUP BY 1)
""") + f"""
SELECT calendar_day, CAST(dau AS BIGINT) AS dau, CAST(wau AS BIGINT) AS wau, CAST(mau AS BIGINT) AS mau,
       CASE WHEN mau > 0 THEN {_ratio('dau', 'mau', 3, 0, 0, 'DECIMAL(10,3)')} END AS stickiness
FROM c
"""

SPEND_WEEKDAY_EFFICIENCY = _with(*BASE, """
sp AS (SELECT channel, is_weekend, sum(spend) AS spend FROM int_marketing_daily WHERE date IS NOT NULL GROUP BY 1, 2),
su AS (SELECT acquisition_channel AS channel, dayofweek(signup_date) IN (0, 6) AS is_weekend, count(*) AS signups
       FROM stg_users WHERE signup_date IS NOT NULL GROUP BY 1, 2),
j AS (SELECT coalesce(sp.channel, su.channel) AS channel, coalesce(sp.is_weekend, su.is_weekend) AS is_weekend,
             coalesce(sp.spend, 0) AS spend, coalesce(su.signups, 0) AS signups
      FROM sp FULL OUTER JOIN su ON sp.channel IS NOT DISTINCT FROM su.channel AND sp.is_weekend = su.is_weekend)
""") + f"""
SELECT channel, is_weekend, CAST(spend AS DECIMAL(18,2)) AS spend, CAST(signups AS BIGINT) AS signups,
       {_ratio('spend', 'signups', 2, 2, 0)} AS cost_per_signup
FROM j
"""

SPEND_RECOVERY_DAY = _with(*BASE, """
chs AS (SELECT DISTINCT channel FROM marketing_spend),
cal AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS day),
ds AS (SELECT channel, date AS day, sum(coalesce(CAST(amount_spent AS DECIMAL(18,2)), 0)) AS sp
       FROM marketing_spend WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY 1, 2),
dr AS (SELECT u.acquisition_channel AS channel, CAST(t.transaction_timestamp AS DATE) AS day, sum(t.fee) AS rv
       FROM stg_txns t JOIN stg_users u ON u.user_id = t.user_id
       WHERE CAST(t.transaction_timestamp AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY 1, 2),
g AS (SELECT chs.channel, cal.day, ds.sp, dr.rv FROM chs CROSS JOIN cal
      LEFT JOIN ds ON ds.channel = chs.channel AND ds.day = cal.day
      LEFT JOIN dr ON dr.channel = chs.channel AND dr.day = cal.day),
cu AS (SELECT *, coalesce(sum(sp) OVER w, 0) AS cs, coalesce(sum(rv) OVER w, 0) AS cr FROM g
       WINDOW w AS (PARTITION BY channel ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
""") + """
SELECT channel, CAST(coalesce(sum(sp), 0) AS DECIMAL(18,2)) AS total_spend,
       CAST(coalesce(sum(rv), 0) AS DECIMAL(18,2)) AS total_revenue,
       min(day) FILTER (WHERE cs > 0 AND cr >= cs) AS recovery_day
FROM cu GROUP BY channel
"""

RFM_SEGMENTS = _with(*BASE, """
p AS (SELECT user_id, date_diff('day', CAST(last_transaction_ts AS DATE), DATE '2024-12-31') AS recency_days,
             total_txn_count AS frequency, gmv AS monetary
      FROM int_user_txn_agg WHERE total_txn_count > 0 AND last_transaction_ts IS NOT NULL),
n AS (SELECT count(*) AS n FROM p),
r AS (SELECT p.*, rank() OVER (ORDER BY recency_days DESC) AS rr, rank() OVER (ORDER BY frequency) AS fr,
             rank() OVER (ORDER BY monetary) AS mr FROM p)
""") + """
SELECT user_id, CAST(recency_days AS INTEGER) AS recency_days, CAST(frequency AS BIGINT) AS frequency,
       CAST(monetary AS DECIMAL(18,2)) AS monetary,
       CAST(1 + (5 * (rr - 1)) // n AS INTEGER) AS r_score, CAST(1 + (5 * (fr - 1)) // n AS INTEGER) AS f_score,
       CAST(1 + (5 * (mr - 1)) // n AS INTEGER) AS m_score,
       CAST(1 + (5 * (rr - 1)) // n AS VARCHAR) || CAST(1 + (5 * (fr - 1)) // n AS VARCHAR)
         || CAST(1 + (5 * (mr - 1)) // n AS VARCHAR) AS rfm_code
FROM r, n
"""

TOP_USERS_BY_GMV = _with(*BASE) + """
SELECT CAST(row_number() OVER (ORDER BY t.gmv DESC, t.user_id) AS INTEGER) AS rank, t.user_id, t.gmv,
       t.total_txn_count, t.total_fees
FROM int_user_txn_agg t
ORDER BY t.gmv DESC, t.user_id LIMIT 100
"""


def _from_model(model_sql: str) -> str:
    return f"({model_sql.strip()})"


def _high_roi() -> str:
    from ledgerlens.plans.warehouse_sql import CHANNEL_PERFORMANCE
    return (f"SELECT channel, month, mkt_spend, total_revenue, roi FROM {_from_model(CHANNEL_PERFORMANCE)} cp "
            f"WHERE roi > 1.5")


def _rolling() -> str:
    from ledgerlens.plans.warehouse_sql import DAILY_KPIS
    avg = _ratio("sum(dau) OVER w", "count(*) OVER w", 3, 0, 0)
    return ROLLING_7DAY_KPIS_FROM.format(avg=avg, daily=DAILY_KPIS.strip())


def _period_kpis(unit: str, key: str, active: str) -> str:
    from ledgerlens.plans.warehouse_sql import DAILY_ACTIVITY, DAILY_KPIS
    return f"""
WITH s AS (
  SELECT CAST(date_trunc('{unit}', calendar_day) AS DATE) AS {key}, sum(new_signups) AS new_signups,
         sum(new_kyc_starts) AS new_kyc_starts, sum(new_activations) AS new_activations, sum(gmv) AS gmv,
         sum(fees) AS fees, sum(marketing_spend) AS marketing_spend
  FROM {_from_model(DAILY_KPIS)} k GROUP BY 1),
m AS (
  SELECT CAST(date_trunc('{unit}', event_date) AS DATE) AS {key}, count(DISTINCT user_id) AS n
  FROM {_from_model(DAILY_ACTIVITY)} a
  WHERE user_id IS NOT NULL AND event_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY 1)
SELECT s.{key}, CAST(new_signups AS BIGINT) AS new_signups, CAST(new_kyc_starts AS BIGINT) AS new_kyc_starts,
       CAST(new_activations AS BIGINT) AS new_activations, CAST(gmv AS DECIMAL(18,2)) AS gmv,
       CAST(fees AS DECIMAL(18,2)) AS fees, CAST(marketing_spend AS DECIMAL(18,2)) AS marketing_spend,
       CAST(coalesce(m.n, 0) AS BIGINT) AS {active},
       {_ratio('new_activations', 'new_signups', 3, 0, 0, 'DECIMAL(10,3)')} AS conversion_rate,
       CASE WHEN coalesce(m.n, 0) > 0 THEN {_ratio('gmv', 'm.n', 2, 2, 0)} END AS gmv_per_active_user
FROM s LEFT JOIN m ON m.{key} = s.{key}
"""


def _monthly_kpis() -> str:
    return _period_kpis("month", "month", "mau")


HIGH_ROI_CHANNEL_MONTHS = _high_roi()
ROLLING_7DAY_KPIS = _rolling()
MONTHLY_KPIS = _monthly_kpis()
WEEKLY_KPIS = _period_kpis("week", "week_start", "wau")

LOAD_RAW_SOURCES = """
SELECT 'app_users' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM app_users
UNION ALL SELECT 'app_events', CAST(count(*) AS BIGINT) FROM app_events
UNION ALL SELECT 'wallet_txns', CAST(count(*) AS BIGINT) FROM wallet_txns
UNION ALL SELECT 'marketing_spend', CAST(count(*) AS BIGINT) FROM marketing_spend
"""

MONTHLY_USER_MONETIZATION = _with(*BASE, """
m AS (SELECT CAST(date_trunc('month', transaction_timestamp) AS DATE) AS month,
             count(DISTINCT user_id) AS paying_users, count(*) AS txn_count,
             coalesce(sum(amount), 0) AS gmv, coalesce(sum(fee), 0) AS fees
      FROM stg_txns WHERE user_id IS NOT NULL AND transaction_timestamp IS NOT NULL GROUP BY 1)
""") + f"""
SELECT month, CAST(paying_users AS BIGINT) AS paying_users, CAST(txn_count AS BIGINT) AS txn_count,
       CAST(gmv AS DECIMAL(18,2)) AS gmv, CAST(fees AS DECIMAL(18,2)) AS fees,
       {_ratio('txn_count', 'paying_users', 3, 0, 0)} AS txns_per_payer,
       {_ratio('gmv', 'paying_users', 2, 2, 0)} AS gmv_per_payer,
       {_ratio('fees', 'paying_users', 2, 2, 0)} AS fees_per_payer
FROM m
"""

POWER_USER_SHARE = _with(*BASE, """
u AS (SELECT user_id, acquisition_channel, CAST(signup_date AS DATE) AS sd,
             CAST(date_trunc('month', signup_date) AS DATE) AS signup_month
      FROM stg_users WHERE signup_date IS NOT NULL),
early AS (SELECT t.user_id, count(*) AS n FROM stg_txns t JOIN u ON u.user_id = t.user_id
          WHERE t.transaction_timestamp IS NOT NULL
            AND date_diff('day', u.sd, CAST(t.transaction_timestamp AS DATE)) BETWEEN 0 AND 90
          GROUP BY 1),
g AS (SELECT u.acquisition_channel, u.signup_month, count(*) AS users,
             count(*) FILTER (WHERE coalesce(e.n, 0) >= 20) AS power_users
      FROM u LEFT JOIN early e ON e.user_id = u.user_id GROUP BY 1, 2)
""") + f"""
SELECT acquisition_channel, signup_month, CAST(users AS BIGINT) AS users, CAST(power_users AS BIGINT) AS power_users,
       {_ratio('power_users', 'users', 3, 0, 0, 'DECIMAL(10,3)')} AS power_user_share
FROM g
"""


def _lifetime_by_cohort() -> str:
    from ledgerlens.plans.warehouse_sql import USER_VALUE
    return f"""
WITH v AS (SELECT CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month, lifetime_days
           FROM ({USER_VALUE.strip()}) uv WHERE signup_date IS NOT NULL AND lifetime_days IS NOT NULL),
g AS (SELECT cohort_month, count(*) AS users, sum(lifetime_days) AS total_days,
             quantile_cont(lifetime_days, 0.5) AS median_lifetime_days,
             count(*) FILTER (WHERE lifetime_days >= 30) AS retained, max(lifetime_days) AS longest
      FROM v GROUP BY 1)
SELECT cohort_month, CAST(users AS BIGINT) AS users,
       {_ratio('total_days', 'users', 3, 0, 0)} AS avg_lifetime_days,
       CAST(median_lifetime_days AS DOUBLE) AS median_lifetime_days,
       CAST(retained AS BIGINT) AS retained_30d, CAST(longest AS BIGINT) AS max_lifetime_days
FROM g
"""


USER_LIFETIME_BY_COHORT = _lifetime_by_cohort()

SIGNUP_FORECAST = """
WITH d AS (SELECT coalesce(lower(trim(acquisition_channel)), 'unknown') AS channel, CAST(signup_date AS DATE) AS day
           FROM app_users WHERE signup_date IS NOT NULL),
lst AS (SELECT max(day) AS last_day FROM d),
ch AS (SELECT DISTINCT channel FROM d),
daily AS (SELECT channel, day, count(*) AS n FROM d GROUP BY 1, 2),
hist AS (SELECT ch.channel, CAST(g.x AS DATE) AS day
         FROM ch, lst, unnest(generate_series(lst.last_day - 55, lst.last_day, INTERVAL 1 DAY)) AS g(x)),
means AS (SELECT h.channel, dayofweek(h.day) AS dow, avg(coalesce(dl.n, 0)) AS m
          FROM hist h LEFT JOIN daily dl ON dl.channel = h.channel AND dl.day = h.day GROUP BY 1, 2),
fut AS (SELECT ch.channel, CAST(g.x AS DATE) AS forecast_date
        FROM ch, lst, unnest(generate_series(lst.last_day + 1, lst.last_day + 28, INTERVAL 1 DAY)) AS g(x))
SELECT f.channel AS acquisition_channel, f.forecast_date, CAST(coalesce(m.m, 0) AS DOUBLE) AS forecast_signups
FROM fut f LEFT JOIN means m ON m.channel = f.channel AND m.dow = dayofweek(f.forecast_date)
"""

DEVICE_MIX_BY_CHANNEL = f"""
WITH g AS (SELECT CAST(date_trunc('month', e.event_timestamp) AS DATE) AS month, u.acquisition_channel,
                  count(DISTINCT e.user_id) AS active_users,
                  count(DISTINCT e.user_id) FILTER (WHERE e.device_type = 'mobile') AS mobile_users,
                  count(DISTINCT e.user_id) FILTER (WHERE e.device_type = 'desktop') AS desktop_users
           FROM app_events e JOIN app_users u ON u.user_id = e.user_id
           WHERE e.event_timestamp IS NOT NULL GROUP BY 1, 2)
SELECT month, acquisition_channel, active_users, mobile_users, desktop_users,
       {_ratio('mobile_users', 'active_users', 3, 0, 0, 'DECIMAL(10,3)')} AS mobile_share,
       {_ratio('desktop_users', 'active_users', 3, 0, 0, 'DECIMAL(10,3)')} AS desktop_share
FROM g
"""

REVERSAL_RATE_BY_CURRENCY = """
WITH t AS (SELECT CAST(date_trunc('month', "timestamp") AS DATE) AS month, currency,
                  abs(CAST(amount AS DECIMAL(18,2))) AS value,
                  coalesce(CAST(amount AS DECIMAL(18,2)) < 0, false) OR coalesce(type = 'reversal', false) AS reversal
           FROM wallet_txns WHERE "timestamp" IS NOT NULL),
g AS (SELECT month, currency, count(*) AS txn_count, count(*) FILTER (WHERE reversal) AS reversal_count,
             CAST(coalesce(sum(value), 0) AS DECIMAL(18,2)) AS total_value,
             CAST(coalesce(sum(value) FILTER (WHERE reversal), 0) AS DECIMAL(18,2)) AS reversed_value
      FROM t GROUP BY 1, 2)
SELECT *, reversal_count / txn_count AS reversal_txn_share,
       CAST(reversed_value AS DOUBLE) / nullif(CAST(total_value AS DOUBLE), 0) AS reversal_value_share
FROM g
"""

MONTHLY_GROWTH_ACCOUNTING = """
WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('month', t) AS DATE) AS month
           FROM (SELECT user_id, event_timestamp AS t FROM app_events UNION ALL SELECT user_id, signup_date FROM app_users)
           WHERE user_id IS NOT NULL AND t IS NOT NULL),
f AS (SELECT user_id, min(month) AS first FROM a GROUP BY 1),
c AS (SELECT CAST(m AS DATE) AS month FROM generate_series(DATE '2024-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) g(m)),
here AS (SELECT a.month, count(*) AS n, count(*) FILTER (WHERE f.first = a.month) AS fresh, count(p.user_id) AS kept
         FROM a JOIN f USING (user_id) LEFT JOIN a p ON p.user_id = a.user_id AND p.month = a.month - INTERVAL 1 MONTH
         GROUP BY 1)
SELECT c.month, coalesce(h.n, 0) AS active_users, coalesce(h.fresh, 0) AS new_users, coalesce(h.kept, 0) AS retained_users,
       coalesce(h.n - h.fresh - h.kept, 0) AS resurrected_users, coalesce(b.n, 0) - coalesce(h.kept, 0) AS churned_users
FROM c LEFT JOIN here h ON h.month = c.month LEFT JOIN here b ON b.month = c.month - INTERVAL 1 MONTH
"""

CONFORM_SOURCES = """
WITH accepted(kind, value) AS (VALUES
  ('country', 'NG'), ('country', 'GH'), ('country', 'KE'), ('country', 'ZA'), ('country', 'UK'), ('country', 'PT'),
  ('country', 'PL'), ('channel', 'organic'), ('channel', 'referral'), ('channel', 'google_ads'),
  ('channel', 'instagram_ads'), ('channel', 'partnerships'), ('channel', 'tiktok_ads'), ('platform', 'android'),
  ('platform', 'ios'), ('platform', 'web'), ('device_type', 'mobile'), ('device_type', 'desktop'), ('type', 'deposit'),
  ('type', 'withdrawal'), ('type', 'transfer'), ('type', 'merchant_payment'), ('currency', 'NGN'), ('currency', 'USD'),
  ('currency', 'GBP'), ('currency', 'EUR')),
stored AS (
  SELECT 'app_users' AS table_name, 'country' AS column_name, 'country' AS kind, country AS old_value FROM app_users
  UNION ALL SELECT 'app_users', 'acquisition_channel', 'channel', acquisition_channel FROM app_users
  UNION ALL SELECT 'app_events', 'platform', 'platform', platform FROM app_events
  UNION ALL SELECT 'app_events', 'device_type', 'device_type', device_type FROM app_events
  UNION ALL SELECT 'wallet_txns', 'type', 'type', type FROM wallet_txns
  UNION ALL SELECT 'wallet_txns', 'currency', 'currency', currency FROM wallet_txns
  UNION ALL SELECT 'marketing_spend', 'channel', 'channel', channel FROM marketing_spend)
SELECT table_name, column_name, old_value, value AS new_value, CAST(count(*) AS BIGINT) AS row_count
FROM stored JOIN accepted ON stored.kind = accepted.kind AND lower(trim(old_value, ' ')) = lower(value)
WHERE old_value <> value GROUP BY ALL
"""

CONVERT_TRANSACTIONS = """
WITH issued AS (
  SELECT upper(trim(currency, ' ')) AS currency, rate_date, CAST(ngn_per_unit AS DECIMAL(18,4)) AS rate
  FROM fx_rates QUALIFY row_number() OVER (PARTITION BY upper(trim(currency, ' ')), rate_date ORDER BY rate_id DESC) = 1)
SELECT t.transaction_id, t.user_id, t."timestamp", t.type, t.currency, r.rate_date, r.rate,
       CAST(round(CAST(t.amount AS DECIMAL(18,2)) * r.rate, 2) AS DECIMAL(18,2)) AS amount_ngn,
       CAST(round(CAST(t.fee AS DECIMAL(18,2)) * r.rate, 2) AS DECIMAL(18,2)) AS fee_ngn
FROM wallet_txns t ASOF LEFT JOIN issued r
  ON upper(trim(t.currency, ' ')) = r.currency AND CAST(t."timestamp" AS DATE) >= r.rate_date
"""

FRAUD_MODELING_DATASET = f"""
WITH latest AS ({DEDUPE_TRANSACTIONS}),
t AS (SELECT transaction_id, user_id, "timestamp", CAST(amount AS DECIMAL(18,2)) AS amount, currency, type
      FROM latest WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL),
e AS (SELECT DISTINCT event_id, user_id, event_timestamp FROM app_events),
w AS (
  SELECT *, max("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp"
              RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS previous,
         count(*) OVER (PARTITION BY user_id ORDER BY "timestamp"
              RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS txn_count_24h,
         count(*) OVER same AS same_currency_count, sum(abs(amount)) OVER same AS total, count(amount) OVER same AS n
  FROM t WINDOW same AS (PARTITION BY user_id, currency ORDER BY "timestamp"
              RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)),
near AS (SELECT t.transaction_id, count(DISTINCT e.event_id) AS n FROM t JOIN e ON t.user_id = e.user_id
           AND e.event_timestamp < t."timestamp" AND e.event_timestamp >= t."timestamp" - INTERVAL 24 HOURS GROUP BY 1)
SELECT w.transaction_id, w.user_id, w."timestamp", w.amount, w.currency, w.type,
       CAST((epoch_us(w."timestamp") - epoch_us(u.signup_date)) // 1000000 AS BIGINT) AS secs_since_signup,
       CAST((epoch_us(w."timestamp") - epoch_us(previous)) // 1000000 AS BIGINT) AS secs_since_previous,
       CAST(txn_count_24h AS BIGINT) AS txn_count_24h, CAST(same_currency_count AS BIGINT) AS same_currency_count,
       CASE WHEN total > 0 THEN CAST(abs(w.amount) AS DOUBLE) / (CAST(total AS DOUBLE) / w.n) END AS amount_ratio,
       CAST(coalesce(near.n, 0) AS BIGINT) AS app_events_24h
FROM w LEFT JOIN app_users u ON w.user_id = u.user_id LEFT JOIN near ON w.transaction_id = near.transaction_id
"""
