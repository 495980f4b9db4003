"""Reference SQL (DuckDB dialect) stating what the jobs return, for tests.

Each constant computes one job's result over the stored tables registered as
views under their own names. The statements are written independently of the
Spark code: plain joins, DISTINCT, window functions and numerical integration
for the normal and Student-t tails (DuckDB has no distribution functions).
Rounding half to even at 2 decimals is ``round_even(x * 100, 0) / 100``.
"""

from __future__ import annotations

# ---- shared building blocks -------------------------------------------------------------------

_MEMBERS = """
members AS (
  SELECT DISTINCT a.experiment_name, a.user_id, a.group_id, g.group_name, u.country, u.device_type,
         u.user_uuid, u.registration_date
  FROM user_assignments a
  JOIN users u ON u.user_id = a.user_id
  JOIN experiment_groups g ON g.group_id = a.group_id
  WHERE a.experiment_name IS NOT NULL AND a.user_id IS NOT NULL AND a.group_id IS NOT NULL
),
tx AS (
  SELECT DISTINCT transaction_id, user_id, total_amount, transaction_date FROM shop_transactions
),
totals AS (
  SELECT user_id, count(*) AS transaction_count, sum(total_amount) AS total_revenue
  FROM tx WHERE user_id IS NOT NULL GROUP BY user_id
),
um AS (
  SELECT m.experiment_name, m.user_id, m.group_id, m.group_name, m.country, m.device_type,
         coalesce(t.transaction_count, 0)::BIGINT AS transaction_count,
         t.total_revenue::DECIMAL(20,2) AS total_revenue,
         (CASE WHEN t.transaction_count > 0 THEN 1 ELSE 0 END)::INTEGER AS converted
  FROM members m LEFT JOIN totals t USING (user_id)
)"""

_MOMENTS = """,
mom AS (
  SELECT experiment_name,
         count(*) AS n_all,
         count(*) FILTER (WHERE group_name = 'control') AS n_c,
         count(*) FILTER (WHERE group_name = 'treatment') AS n_t,
         coalesce(sum(converted) FILTER (WHERE group_name = 'control'), 0) AS x_c,
         coalesce(sum(converted) FILTER (WHERE group_name = 'treatment'), 0) AS x_t,
         (sum(coalesce(total_revenue, 0) * 100) FILTER (WHERE group_name = 'control'))::DOUBLE
           / count(*) FILTER (WHERE group_name = 'control') / 100 AS m_c,
         (sum(coalesce(total_revenue, 0) * 100) FILTER (WHERE group_name = 'treatment'))::DOUBLE
           / count(*) FILTER (WHERE group_name = 'treatment') / 100 AS m_t,
         var_samp(coalesce(total_revenue, 0)::DOUBLE) FILTER (WHERE group_name = 'control') AS v_c,
         var_samp(coalesce(total_revenue, 0)::DOUBLE) FILTER (WHERE group_name = 'treatment') AS v_t
  FROM um GROUP BY experiment_name
)"""


def _normal_p(z: str) -> str:
    """Two-sided normal p-value of expression ``z`` by Simpson's rule on [0, |z|], 2000 steps."""
    return f"""(SELECT 1 - 2 * (abs({z}) / 2000 / 3) * sum(
        (CASE WHEN i = 0 OR i = 2000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END)
        * exp(-power(i * abs({z}) / 2000, 2) / 2)) / sqrt(2 * pi()) FROM range(0, 2001) r(i))"""


def _student_p(t: str, df: str) -> str:
    """Two-sided Student-t p-value by Simpson's rule on [0, |t|], 2000 steps."""
    return f"""(SELECT 1 - 2 * (abs({t}) / 2000 / 3) * sum(
        (CASE WHEN i = 0 OR i = 2000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END)
        * exp(lgamma(({df} + 1) / 2) - lgamma({df} / 2)) / sqrt({df} * pi())
        * power(1 + power(i * abs({t}) / 2000, 2) / {df}, -({df} + 1) / 2)) FROM range(0, 2001) r(i))"""


def _ztest_select(n_c: str, n_t: str, x_c: str, x_t: str) -> str:
    return f"""
  p_c, p_t, se,
  CASE WHEN se = 0 THEN 0 ELSE (p_t - p_c) / se END AS z,
  CASE WHEN p_c = 0 THEN 0 ELSE 100 * (p_t - p_c) / p_c END AS lift
  FROM (
    SELECT *, CASE WHEN {n_c} = 0 OR {n_t} = 0 THEN 0
                   ELSE sqrt(pp * (1 - pp) * (1.0 / {n_c} + 1.0 / {n_t})) END AS se
    FROM (
      SELECT *, CASE WHEN {n_c} = 0 THEN 0 ELSE {x_c}::DOUBLE / {n_c} END AS p_c,
                CASE WHEN {n_t} = 0 THEN 0 ELSE {x_t}::DOUBLE / {n_t} END AS p_t,
                CASE WHEN {n_c} + {n_t} = 0 THEN 0 ELSE ({x_c} + {x_t})::DOUBLE / ({n_c} + {n_t}) END AS pp
      FROM src))"""


_ZTEST_BODY = f"""WITH {_MEMBERS}{_MOMENTS},
src AS (SELECT * FROM mom),
zt AS (SELECT experiment_name, n_c, n_t, {_ztest_select('n_c', 'n_t', 'x_c', 'x_t')}),
ztest AS (
  SELECT experiment_name, n_c AS control_users, n_t AS treatment_users,
         100 * p_c AS control_conversion_rate, 100 * p_t AS treatment_conversion_rate,
         lift AS lift_percentage, z AS z_statistic,
         CASE WHEN se = 0 THEN 1.0 ELSE {_normal_p('z')} END AS p_value,
         100 * ((p_t - p_c) - 1.96 * se) AS ci_lower, 100 * ((p_t - p_c) + 1.96 * se) AS ci_upper
  FROM zt
),
ztest_full AS (SELECT *, p_value < 0.05 AS statistically_significant FROM ztest)"""

_WELCH_BODY = f""",
wa AS (
  SELECT experiment_name, n_c, n_t, m_c, m_t, v_c, v_t,
         (n_c < 2 OR n_t < 2) AS small, v_c / n_c AS a, v_t / n_t AS b
  FROM mom
),
wb AS (
  SELECT *,
    CASE WHEN small THEN 0.0
         WHEN a + b = 0 AND m_t = m_c THEN 0.0
         WHEN a + b = 0 AND m_t > m_c THEN 'Infinity'::DOUBLE
         WHEN a + b = 0 THEN '-Infinity'::DOUBLE
         ELSE (m_t - m_c) / sqrt(a + b) END AS t,
    CASE WHEN small OR a + b = 0 THEN NULL
         ELSE (a + b) * (a + b) / (a * a / (n_c - 1) + b * b / (n_t - 1)) END AS df
  FROM wa
),
welch AS (
  SELECT experiment_name, m_c AS control_avg_revenue, m_t AS treatment_avg_revenue,
    CASE WHEN m_c IS NULL OR m_t IS NULL THEN NULL WHEN m_c = 0 THEN 0.0
         ELSE 100 * (m_t - m_c) / m_c END AS lift_percentage,
    t AS t_statistic, df,
    CASE WHEN small THEN 1.0 WHEN a + b = 0 AND m_t = m_c THEN 1.0 WHEN a + b = 0 THEN 0.0
         ELSE {_student_p('t', 'df')} END AS p_value,
    CASE WHEN small THEN NULL
         WHEN sqrt(((n_c - 1) * v_c + (n_t - 1) * v_t) / (n_c + n_t - 2)) = 0 THEN 0.0
         ELSE (m_t - m_c) / sqrt(((n_c - 1) * v_c + (n_t - 1) * v_t) / (n_c + n_t - 2)) END AS cohens_d
  FROM wb
),
welch_full AS (SELECT *, p_value < 0.05 AS statistically_significant FROM welch)"""


def _required(p: str, mde: str = "0.02") -> str:
    q = f"({p} + {mde})"
    return (f"CASE WHEN {p} IS NULL OR {q} > 1 THEN NULL ELSE ceil(power((1.959963984540054 * "
            f"sqrt(2 * {p} * (1 - {p})) + 0.8416212335729143 * sqrt({p} * (1 - {p}) + {q} * (1 - {q})))"
            f" / {mde}, 2))::BIGINT END")


_CELLS = """,
cm AS (
  SELECT DISTINCT experiment_name, user_id, group_name, date_trunc('month', registration_date)::DATE AS cohort_month
  FROM members WHERE registration_date IS NOT NULL
),
sizes AS (
  SELECT experiment_name, cohort_month, group_name, count(DISTINCT user_id) AS cohort_size
  FROM cm GROUP BY ALL
),
act AS (
  SELECT cm.experiment_name, cm.cohort_month, cm.group_name, cm.user_id, tx.total_amount,
         ((year(tx.transaction_date) - year(cm.cohort_month)) * 12
          + month(tx.transaction_date) - month(cm.cohort_month))::INTEGER AS period_number
  FROM cm JOIN tx ON tx.user_id = cm.user_id
),
cells0 AS (
  SELECT experiment_name, cohort_month, group_name, period_number,
         count(DISTINCT user_id) AS active_users,
         coalesce(sum(total_amount), 0)::DECIMAL(20,2) AS revenue
  FROM act WHERE period_number >= 0 GROUP BY ALL
),
cells AS (
  SELECT c.experiment_name, c.cohort_month, c.group_name, c.period_number, c.active_users, s.cohort_size,
         round_even(c.active_users::DOUBLE / s.cohort_size * 100 * 100, 0) / 100 AS retention_rate,
         c.revenue,
         round_even(c.revenue::DOUBLE / c.active_users * 100, 0) / 100 AS arpu,
         sum(c.revenue) OVER (PARTITION BY c.experiment_name, c.cohort_month, c.group_name
                              ORDER BY c.period_number)::DECIMAL(20,2) AS cumulative_revenue
  FROM cells0 c JOIN sizes s USING (experiment_name, cohort_month, group_name)
),
orl AS (
  SELECT experiment_name,
         avg(retention_rate) FILTER (WHERE group_name = 'control') AS control_avg_retention,
         avg(retention_rate) FILTER (WHERE group_name = 'treatment') AS treatment_avg_retention
  FROM cells GROUP BY experiment_name
),
orl2 AS (
  SELECT *, CASE WHEN control_avg_retention IS NULL OR treatment_avg_retention IS NULL
                      OR control_avg_retention = 0 THEN NULL
                 ELSE (treatment_avg_retention - control_avg_retention) / control_avg_retention * 100
            END AS retention_diff
  FROM orl
)"""

_FUNNEL = """,
nm AS (SELECT DISTINCT experiment_name, user_id, group_name FROM members),
flags AS (
  SELECT user_id, max((event_type = 'view')::INT) AS v, max((event_type = 'add_to_cart')::INT) AS a,
         max((event_type = 'checkout')::INT) AS c, max((event_type = 'purchase')::INT) AS p
  FROM site_events WHERE user_id IS NOT NULL GROUP BY user_id
),
funnel AS (
  SELECT experiment_name, group_name, sum(v)::BIGINT AS views, sum(a)::BIGINT AS add_to_cart,
         sum(c)::BIGINT AS checkout, sum(p)::BIGINT AS purchases
  FROM nm JOIN flags USING (user_id) GROUP BY ALL
)"""


def _r2(x: str) -> str:
    return f"round_even(({x}) * 100, 0) / 100"


# ---- experiment statistics --------------------------------------------------------------------

USER_METRICS_SQL = f"WITH {_MEMBERS} SELECT * FROM um"

CONVERSION_BY_GROUP_SQL = f"""WITH {_MEMBERS}
SELECT experiment_name, group_name, count(*) AS users, sum(converted)::BIGINT AS conversions,
       {_r2('sum(converted)::DOUBLE / count(*) * 100')} AS conversion_rate
FROM um GROUP BY ALL"""

REVENUE_BY_GROUP_SQL = f"""WITH {_MEMBERS}
SELECT experiment_name, group_name, count(*) AS users,
       {_r2('coalesce(sum(total_revenue), 0)::DOUBLE')} AS total_revenue,
       {_r2('avg(total_revenue::DOUBLE)')} AS avg_revenue_per_user,
       {_r2('stddev_samp(total_revenue::DOUBLE)')} AS std_revenue
FROM um GROUP BY ALL"""

CONVERSION_ZTEST_SQL = f"""{_ZTEST_BODY}
SELECT experiment_name, control_users, treatment_users, control_conversion_rate, treatment_conversion_rate,
       lift_percentage, z_statistic, p_value, statistically_significant, ci_lower, ci_upper
FROM ztest_full"""

REVENUE_WELCH_TEST_SQL = f"""WITH {_MEMBERS}{_MOMENTS}{_WELCH_BODY}
SELECT experiment_name, control_avg_revenue, treatment_avg_revenue, lift_percentage, t_statistic, df,
       p_value, statistically_significant, cohens_d
FROM welch_full"""

REQUIRED_SAMPLE_SIZE_SQL = f"""WITH {_MEMBERS}{_MOMENTS},
b AS (SELECT experiment_name, CASE WHEN n_c = 0 THEN NULL ELSE x_c::DOUBLE / n_c END AS baseline_rate FROM mom)
SELECT experiment_name, baseline_rate, 0.02::DOUBLE AS mde, {_required('baseline_rate')} AS required_sample_size
FROM b"""

SAMPLE_SUFFICIENCY_SQL = f"""WITH {_MEMBERS}{_MOMENTS},
b AS (SELECT *, {_required('CASE WHEN n_c = 0 THEN NULL ELSE x_c::DOUBLE / n_c END')} AS req FROM mom)
SELECT experiment_name, n_c AS control_users, n_t AS treatment_users, req AS required_sample_size,
       CASE WHEN req IS NULL THEN NULL ELSE n_c >= req AND n_t >= req END AS sufficient
FROM b"""

POWER_CURVE_SQL = f"""WITH {_MEMBERS}{_MOMENTS},
g AS (SELECT experiment_name, least(n_c, n_t) AS sample_size, e.effect_size,
             e.effect_size * sqrt(least(n_c, n_t) / 2.0) - 1.959963984540054 AS x
      FROM mom, (VALUES (0.01::DOUBLE), (0.02::DOUBLE), (0.05::DOUBLE)) e(effect_size)),
p AS (SELECT *, CASE WHEN x >= 0 THEN 1 - {_normal_p('x')} / 2 ELSE {_normal_p('x')} / 2 END AS power FROM g)
SELECT experiment_name, effect_size, sample_size, power, power >= 0.8 AS meets_target FROM p"""

SEGMENT_CONVERSION_ZTEST_SQL = f"""WITH {_MEMBERS},
src AS (
  SELECT experiment_name, device_type AS segment_value,
         count(*) FILTER (WHERE group_name = 'control') AS n_c,
         count(*) FILTER (WHERE group_name = 'treatment') AS n_t,
         coalesce(sum(converted) FILTER (WHERE group_name = 'control'), 0) AS x_c,
         coalesce(sum(converted) FILTER (WHERE group_name = 'treatment'), 0) AS x_t
  FROM um WHERE device_type IS NOT NULL GROUP BY ALL
  HAVING count(*) FILTER (WHERE group_name = 'control') > 0 AND count(*) FILTER (WHERE group_name = 'treatment') > 0
),
zt AS (SELECT experiment_name, segment_value, n_c, n_t, {_ztest_select('n_c', 'n_t', 'x_c', 'x_t')}),
res AS (SELECT *, CASE WHEN se = 0 THEN 1.0 ELSE {_normal_p('z')} END AS p_value FROM zt)
SELECT experiment_name, segment_value, n_c AS control_users, n_t AS treatment_users,
       100 * p_c AS control_conversion_rate, 100 * p_t AS treatment_conversion_rate,
       lift AS lift_percentage, z AS z_statistic, p_value, p_value < 0.05 AS statistically_significant
FROM res"""

SEQUENTIAL_TEST_SQL = f"""WITH {_MEMBERS},
ranked AS (
  SELECT experiment_name, group_name, converted,
         row_number() OVER (PARTITION BY experiment_name, group_name ORDER BY user_id, group_id) AS pos
  FROM um WHERE group_name IN ('control', 'treatment')
),
run AS (
  SELECT *, sum(converted) OVER (PARTITION BY experiment_name, group_name ORDER BY pos) AS conv FROM ranked
),
lim AS (
  SELECT experiment_name, least(count(*) FILTER (WHERE group_name = 'control'),
                                count(*) FILTER (WHERE group_name = 'treatment')) AS smaller
  FROM ranked GROUP BY experiment_name
),
src AS (
  SELECT r.experiment_name, r.pos AS n,
         max(conv) FILTER (WHERE group_name = 'control') AS x_c,
         max(conv) FILTER (WHERE group_name = 'treatment') AS x_t
  FROM run r JOIN lim USING (experiment_name)
  WHERE r.pos % 100 = 0 AND r.pos < lim.smaller GROUP BY ALL
),
zt AS (SELECT experiment_name, n, {_ztest_select('n', 'n', 'x_c', 'x_t')}),
res AS (SELECT *, CASE WHEN se = 0 THEN 1.0 ELSE {_normal_p('z')} END AS p_value FROM zt)
SELECT experiment_name, n::BIGINT AS sample_size, p_value, lift, p_value < 0.05 AS significant FROM res"""

EXPERIMENT_REPORT_SQL = f"""{_ZTEST_BODY}{_WELCH_BODY},
req AS (SELECT experiment_name, {_required('CASE WHEN n_c = 0 THEN NULL ELSE x_c::DOUBLE / n_c END')} AS r
        FROM mom)
SELECT m.experiment_name, m.n_c AS control_users, m.n_t AS treatment_users,
       CASE WHEN m.n_c = 0 THEN NULL ELSE {_r2('m.x_c::DOUBLE / m.n_c * 100')} END AS control_conversion_rate,
       CASE WHEN m.n_t = 0 THEN NULL ELSE {_r2('m.x_t::DOUBLE / m.n_t * 100')} END AS treatment_conversion_rate,
       z.lift_percentage AS conversion_lift, z.z_statistic, z.p_value AS conversion_p_value,
       z.statistically_significant AS conversion_significant,
       w.lift_percentage AS revenue_lift, w.t_statistic, w.p_value AS revenue_p_value,
       w.statistically_significant AS revenue_significant, q.r AS required_sample_size,
       CASE WHEN q.r IS NULL THEN NULL ELSE m.n_c < q.r OR m.n_t < q.r END AS sample_warning
FROM mom m JOIN ztest_full z USING (experiment_name) JOIN welch_full w USING (experiment_name)
JOIN req q USING (experiment_name)"""

SCAN_EXPERIMENT_SQL = "SELECT * FROM user_assignments WHERE experiment_name = 'checkout_redesign'"

# ---- quality and segments ---------------------------------------------------------------------

EXPERIMENT_SUMMARY_SQL = f"""WITH {_MEMBERS},
s AS (
  SELECT experiment_name, count(*) AS total_rows, count(DISTINCT user_id) AS total_users,
         count(*) FILTER (WHERE group_name = 'control') AS c, count(*) FILTER (WHERE group_name = 'treatment') AS t,
         sum(converted) AS conv
  FROM um GROUP BY experiment_name
)
SELECT experiment_name, total_rows, total_users, c AS control_users, t AS treatment_users,
       CASE WHEN c = 0 OR t = 0 THEN 0.0 ELSE abs(c - t)::DOUBLE / greatest(c, t) END AS balance_ratio,
       conv::DOUBLE / total_users AS overall_conversion_rate
FROM s"""

QUALITY_SCORE_SQL = f"""WITH {_MEMBERS},
s AS (
  SELECT experiment_name, count(*) AS n,
         count(*) FILTER (WHERE group_name = 'control') AS c, count(*) FILTER (WHERE group_name = 'treatment') AS t,
         count(*) FILTER (WHERE total_revenue IS NULL) AS nulls
  FROM um GROUP BY experiment_name
),
q AS (
  SELECT experiment_name,
         CASE WHEN c = 0 OR t = 0 THEN 0.0 ELSE abs(c - t)::DOUBLE / greatest(c, t) END AS balance_ratio,
         nulls::DOUBLE / n AS null_revenue_share,
         (CASE WHEN n < 1000 THEN 20 WHEN n < 10000 THEN 10 ELSE 0 END)::INTEGER AS size_penalty
  FROM s
)
SELECT *, greatest(0.0, 100 - least(100 * balance_ratio, 20) - 30 * null_revenue_share - size_penalty)
          AS quality_score
FROM q"""

MISSING_VALUES_SQL = f"""WITH {_MEMBERS},
long AS (
  SELECT experiment_name, col AS column_name, count(*) FILTER (WHERE is_null) AS null_count, count(*) AS n
  FROM (
    SELECT experiment_name, unnest(['user_id', 'group_id', 'group_name', 'country', 'device_type',
                                    'transaction_count', 'total_revenue', 'converted']) AS col,
           unnest([user_id IS NULL, group_id IS NULL, group_name IS NULL, country IS NULL, device_type IS NULL,
                   transaction_count IS NULL, total_revenue IS NULL, converted IS NULL]) AS is_null
    FROM um)
  GROUP BY ALL
)
SELECT experiment_name, column_name, null_count, {_r2('null_count::DOUBLE / n * 100')} AS null_pct
FROM long WHERE null_count > 0"""

REVENUE_OUTLIERS_SQL = f"""WITH {_MEMBERS},
v AS (SELECT experiment_name, total_revenue::DOUBLE AS r FROM um WHERE total_revenue IS NOT NULL),
q AS (
  SELECT experiment_name, count(*) AS n, quantile_cont(r, 0.25) AS q1, quantile_cont(r, 0.75) AS q3,
         quantile_cont(r, 0.99) AS p99, max(r) AS max_value
  FROM v GROUP BY experiment_name
)
SELECT q.experiment_name, q.q1, q.q3,
       count(*) FILTER (WHERE v.r < q.q1 - 1.5 * (q.q3 - q.q1) OR v.r > q.q3 + 1.5 * (q.q3 - q.q1)) AS outlier_count,
       {_r2('count(*) FILTER (WHERE v.r < q.q1 - 1.5 * (q.q3 - q.q1) OR v.r > q.q3 + 1.5 * (q.q3 - q.q1))::DOUBLE / q.n * 100')}
         AS outlier_pct,
       q.max_value, q.p99
FROM q JOIN v USING (experiment_name) GROUP BY q.experiment_name, q.q1, q.q3, q.n, q.max_value, q.p99"""

REVENUE_DISTRIBUTION_SQL = f"""WITH {_MEMBERS},
v AS (SELECT experiment_name, total_revenue::DOUBLE AS r FROM um WHERE total_revenue IS NOT NULL),
s AS (SELECT experiment_name, count(*) AS n, avg(r) AS mean, quantile_cont(r, 0.5) AS median,
             stddev_samp(r) AS std, min(r) AS lo, max(r) AS hi FROM v GROUP BY experiment_name),
mm AS (SELECT v.experiment_name, avg(power(v.r - s.mean, 2)) AS m2, avg(power(v.r - s.mean, 3)) AS m3
       FROM v JOIN s USING (experiment_name) GROUP BY v.experiment_name)
SELECT s.experiment_name, s.n, s.mean, s.median, CASE WHEN s.n < 2 THEN NULL ELSE s.std END AS std,
       CASE WHEN s.n < 3 THEN NULL WHEN s.lo = s.hi THEN 0.0
            ELSE sqrt(s.n * (s.n - 1.0)) / (s.n - 2) * mm.m3 / power(mm.m2, 1.5) END AS skewness
FROM s JOIN mm USING (experiment_name)"""

TOP_SEGMENTS_SQL = f"""WITH {_MEMBERS},
c AS (SELECT experiment_name, country, count(*) AS n FROM um WHERE country IS NOT NULL GROUP BY ALL),
k AS (SELECT experiment_name, country FROM (
        SELECT *, row_number() OVER (PARTITION BY experiment_name ORDER BY n DESC, country) AS rk
        FROM c) WHERE rk <= 10)
SELECT um.* FROM um JOIN k USING (experiment_name, country)"""

SEGMENT_METRICS_SQL = f"""WITH {_MEMBERS}
SELECT experiment_name, group_name, device_type AS segment_value, count(*) AS users,
       sum(converted)::BIGINT AS conversions, coalesce(sum(total_revenue), 0)::DECIMAL(30,2) AS total_revenue,
       sum(converted)::DOUBLE / count(*) AS conversion_rate,
       coalesce(sum(total_revenue), 0)::DOUBLE / count(*) AS avg_revenue
FROM um WHERE device_type IS NOT NULL GROUP BY ALL"""

SEGMENT_LIFT_SQL = f"""WITH {_MEMBERS},
sm AS (SELECT experiment_name, group_name, device_type AS segment_value,
              sum(converted)::DOUBLE / count(*) AS conversion_rate
       FROM um WHERE device_type IS NOT NULL GROUP BY ALL),
p AS (SELECT experiment_name, segment_value,
             max(conversion_rate) FILTER (WHERE group_name = 'control') AS control_conversion,
             max(conversion_rate) FILTER (WHERE group_name = 'treatment') AS treatment_conversion
      FROM sm GROUP BY ALL)
SELECT *, CASE WHEN control_conversion = 0 THEN 0.0
               ELSE (treatment_conversion - control_conversion) / control_conversion * 100 END AS lift_pct
FROM p WHERE control_conversion IS NOT NULL AND treatment_conversion IS NOT NULL"""

CONSTRAINT_AUDIT_SQL = """
SELECT 'users' AS table_name, 'primary_key' AS rule, 'user_id' AS column_name,
       (count(user_id) - count(DISTINCT user_id))::BIGINT AS violations FROM users
UNION ALL SELECT 'experiment_groups', 'primary_key', 'group_id', count(group_id) - count(DISTINCT group_id)
  FROM experiment_groups
UNION ALL SELECT 'user_assignments', 'primary_key', 'assignment_id',
  count(assignment_id) - count(DISTINCT assignment_id) FROM user_assignments
UNION ALL SELECT 'products', 'primary_key', 'product_id', count(product_id) - count(DISTINCT product_id) FROM products
UNION ALL SELECT 'shop_transactions', 'primary_key', 'transaction_id',
  count(transaction_id) - count(DISTINCT transaction_id) FROM shop_transactions
UNION ALL SELECT 'site_events', 'primary_key', 'event_id', count(event_id) - count(DISTINCT event_id) FROM site_events
UNION ALL SELECT 'users', 'unique', 'user_uuid', count(user_uuid) - count(DISTINCT user_uuid) FROM users
UNION ALL SELECT 'user_assignments', 'unique', 'user_id,experiment_name',
  count(*) FILTER (WHERE user_id IS NOT NULL AND experiment_name IS NOT NULL)
  - count(DISTINCT (user_id, experiment_name)) FILTER (WHERE user_id IS NOT NULL AND experiment_name IS NOT NULL)
  FROM user_assignments
UNION ALL SELECT 'users', 'not_null', 'user_uuid', count(*) FILTER (WHERE user_uuid IS NULL) FROM users
UNION ALL SELECT 'experiment_groups', 'not_null', 'group_name', count(*) FILTER (WHERE group_name IS NULL)
  FROM experiment_groups
UNION ALL SELECT 'shop_transactions', 'not_null', 'transaction_date',
  count(*) FILTER (WHERE transaction_date IS NULL) FROM shop_transactions
UNION ALL SELECT 'site_events', 'not_null', 'event_type', count(*) FILTER (WHERE event_type IS NULL) FROM site_events
UNION ALL SELECT 'site_events', 'not_null', 'event_timestamp', count(*) FILTER (WHERE event_timestamp IS NULL)
  FROM site_events
UNION ALL SELECT 'user_assignments', 'foreign_key', 'user_id', count(*) FROM user_assignments a
  WHERE a.user_id IS NOT NULL AND a.user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
UNION ALL SELECT 'user_assignments', 'foreign_key', 'group_id', count(*) FROM user_assignments a
  WHERE a.group_id IS NOT NULL AND a.group_id NOT IN (SELECT group_id FROM experiment_groups WHERE group_id IS NOT NULL)
UNION ALL SELECT 'shop_transactions', 'foreign_key', 'user_id', count(*) FROM shop_transactions t
  WHERE t.user_id IS NOT NULL AND t.user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
UNION ALL SELECT 'shop_transactions', 'foreign_key', 'product_id', count(*) FROM shop_transactions t
  WHERE t.product_id IS NOT NULL AND t.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
UNION ALL SELECT 'site_events', 'foreign_key', 'user_id', count(*) FROM site_events e
  WHERE e.user_id IS NOT NULL AND e.user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
UNION ALL SELECT 'site_events', 'foreign_key', 'product_id', count(*) FROM site_events e
  WHERE e.product_id IS NOT NULL AND e.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
"""

# ---- funnel -----------------------------------------------------------------------------------

CONVERSION_FUNNEL_SQL = f"WITH {_MEMBERS}{_FUNNEL} SELECT * FROM funnel"

FUNNEL_STAGES_SQL = f"""WITH {_MEMBERS}{_FUNNEL}
SELECT experiment_name, group_name, s.stage, s.stage_order::INTEGER AS stage_order, s.users::BIGINT AS users,
       CASE WHEN views = 0 THEN NULL ELSE s.users * 100.0 / views END AS pct_of_first
FROM funnel, LATERAL (VALUES ('view', 1, views), ('add_to_cart', 2, add_to_cart), ('checkout', 3, checkout),
                             ('purchase', 4, purchases)) s(stage, stage_order, users)"""

# ---- cohorts ----------------------------------------------------------------------------------

COHORT_ROWS_SQL = f"""WITH {_MEMBERS}
SELECT m.experiment_name, m.user_id, m.user_uuid, m.registration_date,
       date_trunc('month', m.registration_date)::DATE AS cohort_month, m.group_id, m.group_name,
       tx.transaction_id, tx.transaction_date, tx.total_amount,
       date_trunc('month', tx.transaction_date)::DATE AS transaction_month
FROM members m LEFT JOIN tx ON tx.user_id = m.user_id
WHERE m.registration_date IS NOT NULL"""

COHORT_USER_SUMMARY_SQL = f"""WITH {_MEMBERS},
ag AS (SELECT DISTINCT user_id, group_id FROM user_assignments WHERE user_id IS NOT NULL),
tt AS (SELECT user_id, count(*) AS n, sum(total_amount)::DECIMAL(20,2) AS rev, min(transaction_date) AS first_tx
       FROM tx WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT u.user_id, u.user_uuid, date_trunc('month', u.registration_date)::DATE AS cohort_month, ag.group_id,
       g.group_name, coalesce(tt.n, 0)::BIGINT AS transaction_count, tt.rev AS total_revenue,
       tt.first_tx AS first_purchase_date
FROM users u LEFT JOIN ag ON ag.user_id = u.user_id LEFT JOIN experiment_groups g ON g.group_id = ag.group_id
LEFT JOIN tt ON tt.user_id = u.user_id"""

COHORT_SIZES_SQL = f"WITH {_MEMBERS}{_CELLS} SELECT * FROM sizes"

COHORT_REPORT_SQL = f"WITH {_MEMBERS}{_CELLS} SELECT * FROM cells"

COHORT_RETENTION_SQL = f"""WITH {_MEMBERS}{_CELLS}
SELECT experiment_name, cohort_month, group_name, period_number, active_users, cohort_size, retention_rate
FROM cells"""

COHORT_REVENUE_SQL = f"""WITH {_MEMBERS}{_CELLS}
SELECT experiment_name, cohort_month, group_name, period_number, revenue, active_users, arpu, cumulative_revenue
FROM cells"""

COHORT_LTV_SQL = f"""WITH {_MEMBERS}{_CELLS}
SELECT experiment_name, cohort_month, group_name, max(cumulative_revenue) AS cumulative_revenue,
       max(cohort_size) AS cohort_size, {_r2('max(cumulative_revenue)::DOUBLE / max(cohort_size)')} AS ltv
FROM cells GROUP BY ALL"""

RETENTION_MATRIX_SQL = f"""WITH {_MEMBERS}{_CELLS},
p AS (SELECT experiment_name, max(period_number) AS pmax FROM cells GROUP BY ALL),
k AS (SELECT DISTINCT experiment_name, group_name, cohort_month FROM cells),
grid AS (SELECT k.*, i FROM k JOIN p USING (experiment_name), range(0, p.pmax + 1) r(i))
SELECT g.experiment_name, g.group_name, g.cohort_month,
       list(coalesce(c.retention_rate, 0.0) ORDER BY g.i) AS retention
FROM grid g LEFT JOIN cells c ON c.experiment_name = g.experiment_name AND c.group_name = g.group_name
  AND c.cohort_month = g.cohort_month AND c.period_number = g.i
GROUP BY ALL"""


def _lift_sql(metric: str, prefix: str) -> str:
    return f"""WITH {_MEMBERS}{_CELLS},
a AS (SELECT experiment_name, period_number,
             avg({metric}) FILTER (WHERE group_name = 'control') AS control_{prefix},
             avg({metric}) FILTER (WHERE group_name = 'treatment') AS treatment_{prefix}
      FROM cells GROUP BY ALL)
SELECT *, CASE WHEN control_{prefix} IS NULL OR treatment_{prefix} IS NULL OR control_{prefix} = 0 THEN NULL
               ELSE {_r2(f'(treatment_{prefix} - control_{prefix}) / control_{prefix} * 100')} END AS lift
FROM a"""


RETENTION_LIFT_BY_PERIOD_SQL = _lift_sql("retention_rate", "retention")
ARPU_LIFT_BY_PERIOD_SQL = _lift_sql("arpu", "arpu")

RETENTION_CURVE_SQL = f"""WITH {_MEMBERS}{_CELLS}
SELECT experiment_name, group_name, period_number, avg(retention_rate) AS avg_retention_rate, count(*) AS cohorts
FROM cells GROUP BY ALL"""

CUMULATIVE_REVENUE_CURVE_SQL = f"""WITH {_MEMBERS}{_CELLS}
SELECT experiment_name, group_name, period_number, avg(cumulative_revenue::DOUBLE) AS avg_cumulative_revenue,
       count(*) AS cohorts
FROM cells GROUP BY ALL"""


def _stats_sql(metric: str) -> str:
    return f"""WITH {_MEMBERS}{_CELLS}
SELECT experiment_name, group_name, {_r2(f'avg({metric})')} AS mean, {_r2(f'stddev_samp({metric})')} AS std,
       {_r2(f'min({metric})')} AS min, {_r2(f'max({metric})')} AS max
FROM cells GROUP BY ALL"""


RETENTION_STATS_SQL = _stats_sql("retention_rate")
ARPU_STATS_SQL = _stats_sql("arpu")

OVERALL_RETENTION_LIFT_SQL = f"""WITH {_MEMBERS}{_CELLS}
SELECT experiment_name, control_avg_retention, treatment_avg_retention, retention_diff,
       abs(retention_diff) > 5 AS noted, abs(retention_diff) > 10 AS escalated
FROM orl2"""

COHORT_COVERAGE_SQL = f"""WITH {_MEMBERS}{_CELLS},
rows_ AS (
  SELECT m.experiment_name, count(*) AS cohort_rows,
         min(date_trunc('month', m.registration_date)::DATE) AS first_cohort,
         max(date_trunc('month', m.registration_date)::DATE) AS last_cohort
  FROM members m LEFT JOIN tx ON tx.user_id = m.user_id
  WHERE m.registration_date IS NOT NULL GROUP BY ALL
),
c AS (SELECT experiment_name, count(*) AS cells, min(retention_rate) AS min_retention,
             max(retention_rate) AS max_retention FROM cells GROUP BY ALL)
SELECT r.experiment_name, r.cohort_rows, coalesce(c.cells, 0) AS cells, r.first_cohort, r.last_cohort,
       c.min_retention, c.max_retention
FROM rows_ r LEFT JOIN c USING (experiment_name)"""

# ---- decisions --------------------------------------------------------------------------------

TEST_RESULTS_SQL = f"""{_ZTEST_BODY}{_WELCH_BODY}
SELECT experiment_name, 'conversion' AS metric, control_conversion_rate AS control_value,
       treatment_conversion_rate AS treatment_value, lift_percentage,
       treatment_conversion_rate - control_conversion_rate AS absolute_difference,
       z_statistic AS test_statistic, p_value, statistically_significant AS is_significant, ci_lower, ci_upper,
       NULL::DOUBLE AS effect_size
FROM ztest_full
UNION ALL
SELECT experiment_name, 'revenue', control_avg_revenue, treatment_avg_revenue, lift_percentage,
       treatment_avg_revenue - control_avg_revenue, t_statistic, p_value, statistically_significant,
       NULL::DOUBLE, NULL::DOUBLE, cohens_d
FROM welch_full"""

REVENUE_IMPACT_SQL = f"""WITH {_MEMBERS},
rg AS (SELECT experiment_name, group_name, count(*) AS users, {_r2('avg(total_revenue::DOUBLE)')} AS avg_rev
       FROM um GROUP BY ALL),
p AS (SELECT experiment_name, max(avg_rev) FILTER (WHERE group_name = 'control') AS c,
             max(avg_rev) FILTER (WHERE group_name = 'treatment') AS t,
             max(users) FILTER (WHERE group_name = 'treatment') AS treatment_users
      FROM rg GROUP BY ALL),
tot AS (SELECT experiment_name, count(*) AS total_users FROM um GROUP BY ALL)
SELECT experiment_name, t - c AS gap, treatment_users, total_users,
       (t - c) * treatment_users AS impact_treatment_users, (t - c) * total_users AS impact_all_users
FROM p JOIN tot USING (experiment_name) WHERE c IS NOT NULL AND t IS NOT NULL"""

ROLLOUT_DECISION_SQL = f"""{_ZTEST_BODY}{_WELCH_BODY}
SELECT z.experiment_name,
       CASE WHEN z.statistically_significant AND z.lift_percentage > 0 THEN 'RECOMMEND ROLLOUT'
            ELSE 'DO NOT ROLLOUT' END AS report_decision,
       CASE WHEN z.statistically_significant AND z.lift_percentage > 2 THEN 'recommend'
            WHEN z.statistically_significant AND z.lift_percentage < -2 THEN 'reject'
            ELSE 'inconclusive' END AS notebook_decision,
       CASE WHEN z.statistically_significant AND z.lift_percentage > 0 THEN 'positive'
            WHEN z.statistically_significant THEN 'negative' ELSE 'inconclusive' END AS conversion_verdict,
       CASE WHEN w.statistically_significant AND w.lift_percentage > 0 THEN 'positive'
            WHEN w.statistically_significant THEN 'negative' ELSE 'inconclusive' END AS revenue_verdict
FROM ztest_full z JOIN welch_full w USING (experiment_name)"""

RECOMMENDATIONS_SQL = f"""{_ZTEST_BODY}{_WELCH_BODY}{_CELLS},
b AS (
  SELECT z.experiment_name, z.statistically_significant AS zs, z.lift_percentage AS zl,
         w.statistically_significant AS ws, w.lift_percentage AS wl, m.n_all AS n, m.n_c,
         {_required('CASE WHEN m.n_c = 0 THEN NULL ELSE m.x_c::DOUBLE / m.n_c END')} AS req, o.retention_diff AS diff
  FROM ztest_full z JOIN welch_full w USING (experiment_name) JOIN mom m USING (experiment_name)
  LEFT JOIN orl2 o USING (experiment_name)
),
fired AS (
  SELECT experiment_name, 'report' AS rule_set,
         list_filter([CASE WHEN n < 1000 THEN 'small_sample' END,
                      CASE WHEN zs AND zl > 0 THEN 'conversion_up' WHEN zs THEN 'conversion_down'
                           ELSE 'conversion_flat' END,
                      CASE WHEN ws THEN 'revenue_significant' ELSE 'revenue_flat' END,
                      CASE WHEN NOT zs AND NOT ws THEN 'next_steps' END], lambda x: x IS NOT NULL) AS rules
  FROM b
  UNION ALL
  SELECT experiment_name, 'notebook',
         list_filter([CASE WHEN NOT zs THEN 'extend_test' END, CASE WHEN NOT zs THEN 'analyse_segments' END,
                      CASE WHEN ws AND wl > 5 THEN 'prioritise_rollout' WHEN ws AND wl < 0 THEN 'investigate_revenue' END,
                      CASE WHEN req IS NOT NULL AND n_c < req THEN 'insufficient_sample' END,
                      CASE WHEN diff IS NOT NULL AND abs(diff) > 10 THEN 'investigate_retention' END],
                     lambda x: x IS NOT NULL)
  FROM b
)
SELECT experiment_name, rule_set, i::INTEGER AS position, rules[i] AS rule
FROM fired, range(1, len(rules) + 1) r(i)"""

SCORECARD_SQL = f"""{_ZTEST_BODY}{_WELCH_BODY}{_CELLS}
SELECT experiment_name, 'Conversion Rate' AS metric, control_conversion_rate AS control_value,
       treatment_conversion_rate AS treatment_value, lift_percentage AS lift, p_value,
       statistically_significant AS significant
FROM ztest_full
UNION ALL
SELECT experiment_name, 'Revenue per User', control_avg_revenue, treatment_avg_revenue, lift_percentage, p_value,
       statistically_significant
FROM welch_full WHERE experiment_name IN (SELECT experiment_name FROM ztest_full)
UNION ALL
SELECT z.experiment_name, 'Avg Retention', o.control_avg_retention, o.treatment_avg_retention, o.retention_diff,
       NULL::DOUBLE, NULL::BOOLEAN
FROM ztest_full z LEFT JOIN orl2 o USING (experiment_name)"""

# ---- loading ----------------------------------------------------------------------------------

_FEED = r"""
feed AS (
  SELECT DISTINCT transaction_id, user_name, age, country, category, total_amount, payment_method,
         CASE
           WHEN regexp_full_match(transaction_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
             THEN try_strptime(replace(transaction_date, 'T', ' '), '%Y-%m-%d %H:%M:%S')
           WHEN regexp_full_match(transaction_date, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}')
             THEN try_strptime(transaction_date, '%d/%m/%Y %H:%M')
         END AS ts,
         transaction_date AS raw_date
  FROM order_feed
),
loaded AS (
  SELECT transaction_id, user_name, age, country, category, total_amount, payment_method, ts AS transaction_date
  FROM feed WHERE transaction_id IS NOT NULL AND ts IS NOT NULL
)"""

READ_FEED_CSV_SQL = f"WITH {_FEED} SELECT * FROM loaded"

FIRST_SEEN_SQL = f"""WITH {_FEED},
f AS (SELECT user_name, min(transaction_date) AS first_purchase FROM loaded
      WHERE user_name IS NOT NULL GROUP BY user_name)
SELECT DISTINCT l.user_name, l.age, l.country, f.first_purchase,
       f.first_purchase - INTERVAL 30 DAY AS registration_date
FROM loaded l JOIN f USING (user_name)"""

PRODUCT_DIM_SQL = f"""WITH {_FEED}
SELECT DISTINCT 'Product ' || category || ' ' || transaction_id::VARCHAR AS product_name, category,
       round(total_amount::DECIMAL(18,6), 2)::DECIMAL(10,2) AS price
FROM loaded"""

PURCHASE_EVENTS_SQL = """
SELECT DISTINCT transaction_id, user_id, 'purchase' AS event_type, product_id, transaction_date AS event_timestamp,
       session_id
FROM shop_transactions"""

NON_BUYERS_SQL = """
SELECT * FROM users u
WHERE NOT EXISTS (SELECT 1 FROM shop_transactions t WHERE t.user_id = u.user_id)"""

ASSIGN_GROUPS_SQL = """
WITH ids AS (
  SELECT group_name, min(group_id) AS group_id FROM experiment_groups
  WHERE group_name IN ('control', 'treatment') GROUP BY group_name
),
b AS (
  SELECT user_id, CASE WHEN ('0x' || substr(md5('exp_a:' || user_id::VARCHAR), 1, 8))::BIGINT < 2147483648
                       THEN 'control' ELSE 'treatment' END AS group_name
  FROM users
)
SELECT b.user_id, ids.group_id, b.group_name, 'exp_a' AS experiment_name,
       TIMESTAMP '2026-01-01 00:00:00' AS assigned_at
FROM b LEFT JOIN ids USING (group_name)"""

SURROGATE_KEYS_SQL = """
SELECT user_id, row_number() OVER (ORDER BY created_at, user_uuid, user_id) AS surrogate_id
FROM users"""

ADJUST_GROUP_AMOUNTS_SQL = """
WITH m AS (
  SELECT DISTINCT a.user_id FROM user_assignments a JOIN experiment_groups g ON g.group_id = a.group_id
  WHERE a.experiment_name = 'rec_widget_v3' AND g.group_name = 'treatment' AND a.user_id IS NOT NULL
)
SELECT transaction_id, t.user_id, product_id, transaction_date, quantity,
       CASE WHEN m.user_id IS NOT NULL AND total_amount IS NOT NULL
            THEN round(total_amount * 1.1::DECIMAL(2,1), 2)::DECIMAL(10,2) ELSE total_amount END AS total_amount,
       session_id, created_at
FROM shop_transactions t LEFT JOIN m ON m.user_id = t.user_id"""

METRICS_SNAPSHOT_SQL = f"""WITH {_MEMBERS},
g AS (
  SELECT m.experiment_name, m.group_id, count(*) AS user_count,
         count(*) FILTER (WHERE t.transaction_count > 0) AS conv,
         coalesce(sum(t.transaction_count), 0) AS txs, coalesce(sum(t.total_revenue), 0) AS rev
  FROM members m LEFT JOIN totals t USING (user_id) GROUP BY ALL
)
SELECT experiment_name, group_id, metric_name, metric_value, user_count::INTEGER AS user_count,
       DATE '2026-01-01' AS calculation_date
FROM g, LATERAL (VALUES
  ('conversion_rate', round(conv::DECIMAL(38,10) * 100 / user_count, 4)::DECIMAL(12,4)),
  ('avg_order_value', CASE WHEN txs = 0 THEN NULL ELSE round(rev::DECIMAL(38,10) / txs, 4)::DECIMAL(12,4) END),
  ('revenue_per_user', round(rev::DECIMAL(38,10) / user_count, 4)::DECIMAL(12,4))) v(metric_name, metric_value)"""

# ---- streaming results ------------------------------------------------------------------------

STREAM_EVENTS_INGEST_SQL = "SELECT DISTINCT * FROM site_events"

STREAMING_DAILY_METRICS_SQL = f"""WITH {_MEMBERS},
nm AS (SELECT DISTINCT experiment_name, user_id, group_name FROM members),
t AS (SELECT DISTINCT transaction_id, user_id, total_amount, transaction_date FROM shop_transactions
      WHERE created_at <= transaction_date + INTERVAL 14 DAY)
SELECT experiment_name, group_name, transaction_date::DATE AS day, count(DISTINCT transaction_id) AS orders,
       count(DISTINCT user_id) AS buyers, coalesce(sum(total_amount), 0)::DECIMAL(20,2) AS revenue
FROM nm JOIN t USING (user_id) GROUP BY ALL"""


_STARTS = """
orders AS (
  SELECT DISTINCT transaction_id, user_id, product_id, total_amount, transaction_date FROM shop_transactions
),
starts AS (
  SELECT a.experiment_name, a.user_id, g.group_name, min(a.assigned_at) AS start
  FROM user_assignments a JOIN users u ON u.user_id = a.user_id JOIN experiment_groups g ON g.group_id = a.group_id
  WHERE a.experiment_name IS NOT NULL AND a.assigned_at IS NOT NULL GROUP BY ALL
),
firsts AS (
  SELECT s.*, (SELECT min(transaction_date) FROM orders o WHERE o.user_id = s.user_id AND o.transaction_date >= s.start) AS bought
  FROM starts s
)"""

EXPERIMENT_TIMELINE_SQL = f"""WITH {_STARTS},
arms AS (SELECT * FROM firsts WHERE group_name IN ('control', 'treatment')),
days AS (SELECT experiment_name, start::DATE AS day FROM arms UNION
         SELECT experiment_name, bought::DATE FROM arms WHERE bought IS NOT NULL),
src AS (
  SELECT d.experiment_name, d.day,
         count(*) FILTER (WHERE group_name = 'control' AND start::DATE <= day) AS n_c,
         count(*) FILTER (WHERE group_name = 'treatment' AND start::DATE <= day) AS n_t,
         count(*) FILTER (WHERE group_name = 'control' AND bought::DATE <= day) AS x_c,
         count(*) FILTER (WHERE group_name = 'treatment' AND bought::DATE <= day) AS x_t
  FROM days d JOIN arms USING (experiment_name) GROUP BY ALL
),
zt AS (SELECT experiment_name, day, n_c, n_t, x_c, x_t, {_ztest_select('n_c', 'n_t', 'x_c', 'x_t')})
SELECT *, p_value < 0.05 AS significant FROM (
  SELECT experiment_name, day, n_c AS control_users, n_t AS treatment_users, x_c AS control_buyers, x_t AS treatment_buyers,
         lift AS lift_percentage, z AS z_statistic, CASE WHEN se = 0 THEN 1.0 ELSE {_normal_p('z')} END AS p_value FROM zt)"""

PRIOR_ADJUSTED_REVENUE_TEST_SQL = f"""WITH {_STARTS},
spent AS (
  SELECT s.experiment_name, s.group_name,
         coalesce(sum(total_amount) FILTER (WHERE transaction_date < start), 0)::DOUBLE AS x,
         coalesce(sum(total_amount) FILTER (WHERE transaction_date >= start), 0)::DOUBLE AS y
  FROM starts s LEFT JOIN orders o ON o.user_id = s.user_id
  WHERE group_name IN ('control', 'treatment') GROUP BY s.experiment_name, s.group_name, s.user_id
),
slopes AS (
  SELECT experiment_name, avg(x) AS mx, CASE WHEN var_samp(x) = 0 THEN 0 ELSE covar_samp(x, y) / var_samp(x) END AS theta
  FROM spent GROUP BY ALL
),
adjusted AS (SELECT *, y - theta * (x - mx) AS r FROM spent JOIN slopes USING (experiment_name)),
mom AS (
  SELECT experiment_name, any_value(theta) AS theta,
         CASE WHEN var_samp(y) = 0 THEN 0 ELSE 1 - var_samp(r) / var_samp(y) END AS variance_reduction,
         count(*) FILTER (WHERE group_name = 'control') AS n_c, count(*) FILTER (WHERE group_name = 'treatment') AS n_t,
         avg(r) FILTER (WHERE group_name = 'control') AS m_c, avg(r) FILTER (WHERE group_name = 'treatment') AS m_t,
         var_samp(r) FILTER (WHERE group_name = 'control') AS v_c, var_samp(r) FILTER (WHERE group_name = 'treatment') AS v_t
  FROM adjusted GROUP BY ALL HAVING n_c > 1 AND n_t > 1
){_WELCH_BODY}
SELECT experiment_name, theta, variance_reduction, control_avg_revenue AS control_adjusted_revenue,
       treatment_avg_revenue AS treatment_adjusted_revenue, t_statistic, p_value, statistically_significant AS significant
FROM welch_full JOIN mom USING (experiment_name)"""

TIME_TO_FIRST_PURCHASE_SQL = f"""WITH {_STARTS},
waits AS (
  SELECT experiment_name, group_name, bought,
         floor(epoch(coalesce(bought, TIMESTAMP '2026-01-01') - start) / 86400)::INTEGER AS day
  FROM firsts WHERE start < TIMESTAMP '2026-01-01'
),
rows AS (
  SELECT w.experiment_name, w.group_name, w.day, count(DISTINCT w.rowid) FILTER (WHERE w.bought IS NOT NULL) AS buyers,
         (SELECT count(*) FROM waits v WHERE v.experiment_name = w.experiment_name AND v.group_name = w.group_name AND v.day >= w.day) AS at_risk
  FROM (SELECT *, row_number() OVER () AS rowid FROM waits) w GROUP BY ALL HAVING buyers > 0
)
SELECT experiment_name, group_name, day, at_risk, buyers,
       100 * (1 - (SELECT product(1 - r2.buyers / r2.at_risk) FROM rows r2
                   WHERE r2.experiment_name = r.experiment_name AND r2.group_name = r.group_name AND r2.day <= r.day)) AS bought_percentage
FROM rows r"""

CART_ABANDONMENT_SQL = """WITH cart AS (
  SELECT user_id, session_id, product_id, event_type,
         row_number() OVER (PARTITION BY user_id, session_id, product_id ORDER BY event_timestamp DESC, event_id DESC) AS place
  FROM site_events WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND product_id IS NOT NULL
    AND event_type IN ('add_to_cart', 'remove_from_cart')
),
sessions AS (
  SELECT user_id, session_id, count(*) FILTER (WHERE place = 1 AND event_type = 'add_to_cart') AS kept,
         coalesce(sum(price) FILTER (WHERE place = 1 AND event_type = 'add_to_cart'), 0) AS value,
         EXISTS (SELECT 1 FROM site_events e WHERE e.user_id = c.user_id AND e.session_id = c.session_id AND e.event_type = 'purchase') AS bought
  FROM cart c LEFT JOIN products USING (product_id) GROUP BY user_id, session_id HAVING count(*) FILTER (WHERE event_type = 'add_to_cart') > 0
),
m AS (
  SELECT DISTINCT a.experiment_name, a.user_id, g.group_name
  FROM user_assignments a JOIN users u ON u.user_id = a.user_id JOIN experiment_groups g ON g.group_id = a.group_id
  WHERE a.experiment_name IS NOT NULL
)
SELECT experiment_name, group_name, count(*) AS cart_sessions, count(*) FILTER (WHERE kept > 0 AND NOT bought) AS abandoned_sessions,
       100 * abandoned_sessions / cart_sessions AS abandonment_rate,
       coalesce(sum(value) FILTER (WHERE kept > 0 AND NOT bought), 0)::DECIMAL(20,2) AS abandoned_value
FROM m JOIN sessions USING (user_id) GROUP BY ALL"""

EXPERIMENT_HEALTH_CHECK_SQL = f"""WITH checked AS (
  SELECT a.*, g.group_name, (u.user_id IS NOT NULL AND g.group_id IS NOT NULL) AS usable
  FROM user_assignments a LEFT JOIN users u ON u.user_id = a.user_id LEFT JOIN experiment_groups g ON g.group_id = a.group_id
  WHERE a.experiment_name IS NOT NULL
),
mixed AS (SELECT experiment_name, user_id FROM checked WHERE usable GROUP BY ALL HAVING count(DISTINCT group_id) > 1),
counts AS (
  SELECT experiment_name, count(*) AS assignment_rows, count(*) FILTER (WHERE NOT usable) AS unusable_rows,
         (SELECT count(*) FROM mixed WHERE mixed.experiment_name = checked.experiment_name) AS mixed_users,
         count(DISTINCT (user_id, group_id)) FILTER (WHERE usable AND group_name = 'control') AS control_users,
         count(DISTINCT (user_id, group_id)) FILTER (WHERE usable AND group_name = 'treatment') AS treatment_users
  FROM checked GROUP BY experiment_name
),
chi AS (
  SELECT *, CASE WHEN control_users + treatment_users > 0 THEN
    power(treatment_users - control_users, 2) / (control_users + treatment_users) END AS chi_square FROM counts
)
SELECT *, p_value < 0.05 AS split_mismatch FROM (
  SELECT *, CASE WHEN chi_square IS NULL THEN NULL ELSE {_normal_p('sqrt(chi_square)')} END AS p_value FROM chi)"""

EXPERIMENT_INTERACTIONS_SQL = f"""WITH {_MEMBERS},
arms AS (SELECT DISTINCT experiment_name, user_id, group_name, converted FROM um WHERE group_name IN ('control', 'treatment')),
cells AS (
  SELECT a.experiment_name AS experiment_a, b.experiment_name AS experiment_b, a.group_name AS g_a, b.group_name AS g_b,
         count(*) AS n, avg(a.converted) AS p
  FROM arms a JOIN arms b ON a.user_id = b.user_id AND a.experiment_name < b.experiment_name GROUP BY ALL
),
shared AS (
  SELECT a.experiment_name AS experiment_a, b.experiment_name AS experiment_b, count(DISTINCT a.user_id) AS shared_users
  FROM arms a JOIN arms b ON a.user_id = b.user_id AND a.experiment_name < b.experiment_name GROUP BY ALL
),
effects AS (
  SELECT experiment_a, experiment_b,
         sum(p) FILTER (WHERE g_a = 'treatment' AND g_b = 'control') - sum(p) FILTER (WHERE g_a = 'control' AND g_b = 'control') AS effect_in_control,
         sum(p) FILTER (WHERE g_a = 'treatment' AND g_b = 'treatment') - sum(p) FILTER (WHERE g_a = 'control' AND g_b = 'treatment') AS effect_in_treatment,
         sqrt(sum(p * (1 - p) / n)) AS se
  FROM cells GROUP BY ALL HAVING count(*) = 4
),
z AS (
  SELECT *, effect_in_treatment - effect_in_control AS interaction, CASE WHEN se = 0 THEN 0 ELSE interaction / se END AS z_statistic
  FROM effects JOIN shared USING (experiment_a, experiment_b)
)
SELECT *, p_value < 0.05 AS significant FROM (
  SELECT experiment_a, experiment_b, shared_users, effect_in_control, effect_in_treatment, interaction, z_statistic,
         CASE WHEN se = 0 THEN 1.0 ELSE {_normal_p('z_statistic')} END AS p_value FROM z)"""

REVENUE_LIFT_BY_CATEGORY_SQL = f"""WITH {_MEMBERS},
arms AS (SELECT * FROM um WHERE group_name IN ('control', 'treatment')),
sizes AS (
  SELECT experiment_name, count(*) FILTER (WHERE group_name = 'control') AS n_c, count(*) FILTER (WHERE group_name = 'treatment') AS n_t
  FROM arms GROUP BY ALL HAVING n_c > 0 AND n_t > 0
),
orders AS (SELECT DISTINCT transaction_id, user_id, product_id, total_amount FROM shop_transactions)
SELECT experiment_name, category,
       coalesce(sum(total_amount) FILTER (WHERE group_name = 'control'), 0)::DOUBLE / any_value(n_c) AS control_revenue_per_user,
       coalesce(sum(total_amount) FILTER (WHERE group_name = 'treatment'), 0)::DOUBLE / any_value(n_t) AS treatment_revenue_per_user,
       treatment_revenue_per_user - control_revenue_per_user AS difference,
       CASE WHEN control_revenue_per_user = 0 THEN 0 ELSE 100 * difference / control_revenue_per_user END AS lift_percentage
FROM arms JOIN sizes USING (experiment_name) JOIN orders USING (user_id) LEFT JOIN products USING (product_id)
GROUP BY experiment_name, category"""

PURCHASE_RECONCILIATION_SQL = """
SELECT user_id, product_id, purchased_at, count(*) FILTER (WHERE kind = 'o') AS orders, count(*) FILTER (WHERE kind = 'e') AS purchase_events
FROM (SELECT DISTINCT 'o' AS kind, transaction_id AS id, user_id, product_id, transaction_date AS purchased_at FROM shop_transactions
      UNION ALL SELECT DISTINCT 'e', event_id, user_id, product_id, event_timestamp FROM site_events WHERE event_type = 'purchase')
GROUP BY user_id, product_id, purchased_at HAVING orders <> purchase_events"""


def reference_sql() -> dict[str, str]:
    """Reference SQL per job name."""
    streaming_funnel = CONVERSION_FUNNEL_SQL
    return {
        "user_metrics": USER_METRICS_SQL,
        "conversion_by_group": CONVERSION_BY_GROUP_SQL,
        "revenue_by_group": REVENUE_BY_GROUP_SQL,
        "conversion_ztest": CONVERSION_ZTEST_SQL,
        "revenue_welch_test": REVENUE_WELCH_TEST_SQL,
        "required_sample_size": REQUIRED_SAMPLE_SIZE_SQL,
        "sample_sufficiency": SAMPLE_SUFFICIENCY_SQL,
        "power_curve": POWER_CURVE_SQL,
        "segment_conversion_ztest": SEGMENT_CONVERSION_ZTEST_SQL,
        "sequential_test": SEQUENTIAL_TEST_SQL,
        "experiment_report": EXPERIMENT_REPORT_SQL,
        "scan_experiment": SCAN_EXPERIMENT_SQL,
        "experiment_summary": EXPERIMENT_SUMMARY_SQL,
        "quality_score": QUALITY_SCORE_SQL,
        "missing_values": MISSING_VALUES_SQL,
        "revenue_outliers": REVENUE_OUTLIERS_SQL,
        "revenue_distribution": REVENUE_DISTRIBUTION_SQL,
        "top_segments": TOP_SEGMENTS_SQL,
        "segment_metrics": SEGMENT_METRICS_SQL,
        "segment_lift": SEGMENT_LIFT_SQL,
        "constraint_audit": CONSTRAINT_AUDIT_SQL,
        "conversion_funnel": CONVERSION_FUNNEL_SQL,
        "funnel_stages": FUNNEL_STAGES_SQL,
        "register_views": CONVERSION_FUNNEL_SQL,
        "streaming_funnel": streaming_funnel,
        "streaming_conversion_ztest": CONVERSION_ZTEST_SQL,
        "streaming_daily_metrics": STREAMING_DAILY_METRICS_SQL,
        "stream_events_ingest": STREAM_EVENTS_INGEST_SQL,
        "cohort_rows": COHORT_ROWS_SQL,
        "cohort_user_summary": COHORT_USER_SUMMARY_SQL,
        "cohort_sizes": COHORT_SIZES_SQL,
        "cohort_report": COHORT_REPORT_SQL,
        "cohort_retention": COHORT_RETENTION_SQL,
        "cohort_revenue": COHORT_REVENUE_SQL,
        "cohort_ltv": COHORT_LTV_SQL,
        "retention_matrix": RETENTION_MATRIX_SQL,
        "retention_lift_by_period": RETENTION_LIFT_BY_PERIOD_SQL,
        "arpu_lift_by_period": ARPU_LIFT_BY_PERIOD_SQL,
        "retention_curve": RETENTION_CURVE_SQL,
        "cumulative_revenue_curve": CUMULATIVE_REVENUE_CURVE_SQL,
        "retention_stats": RETENTION_STATS_SQL,
        "arpu_stats": ARPU_STATS_SQL,
        "overall_retention_lift": OVERALL_RETENTION_LIFT_SQL,
        "cohort_coverage": COHORT_COVERAGE_SQL,
        "test_results": TEST_RESULTS_SQL,
        "revenue_impact": REVENUE_IMPACT_SQL,
        "rollout_decision": ROLLOUT_DECISION_SQL,
        "recommendations": RECOMMENDATIONS_SQL,
        "scorecard": SCORECARD_SQL,
        "read_feed_csv": READ_FEED_CSV_SQL,
        "first_seen": FIRST_SEEN_SQL,
        "product_dim": PRODUCT_DIM_SQL,
        "purchase_events": PURCHASE_EVENTS_SQL,
        "non_buyers": NON_BUYERS_SQL,
        "assign_groups": ASSIGN_GROUPS_SQL,
        "surrogate_keys": SURROGATE_KEYS_SQL,
        "adjust_group_amounts": ADJUST_GROUP_AMOUNTS_SQL,
        "experiment_timeline": EXPERIMENT_TIMELINE_SQL,
        "prior_adjusted_revenue_test": PRIOR_ADJUSTED_REVENUE_TEST_SQL,
        "time_to_first_purchase": TIME_TO_FIRST_PURCHASE_SQL,
        "cart_abandonment": CART_ABANDONMENT_SQL,
        "experiment_health_check": EXPERIMENT_HEALTH_CHECK_SQL,
        "experiment_interactions": EXPERIMENT_INTERACTIONS_SQL,
        "revenue_lift_by_category": REVENUE_LIFT_BY_CATEGORY_SQL,
        "purchase_reconciliation": PURCHASE_RECONCILIATION_SQL,
    }
