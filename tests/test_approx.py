"""Approximate jobs stay within their stated error of the exact answers."""

import math
import os

import duckdb

from splitscope.plans import cohorts, funnels, quality


def test_approx_funnel(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    exact = {(r.experiment_name, r.group_name): r for r in funnels.conversion_funnel(spark, base).collect()}
    approx = {(r.experiment_name, r.group_name): r for r in funnels.approx_funnel_distinct(spark, base).collect()}
    assert set(exact) == set(approx)
    for key, e in exact.items():
        for col in ["views", "add_to_cart", "checkout", "purchases"]:
            assert abs(approx[key][col] - e[col]) <= 0.05 * e[col] + 1


def test_approx_cohort_retention(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    keys = ["experiment_name", "cohort_month", "group_name", "period_number"]
    exact = {tuple(r[k] for k in keys): r for r in cohorts.cohort_report(spark, base).collect()}
    approx = {tuple(r[k] for k in keys): r for r in cohorts.approx_cohort_retention(spark, base).collect()}
    assert set(exact) == set(approx)
    for key, e in exact.items():
        a = approx[key]
        assert abs(a.active_users - e.active_users) <= 0.05 * e.active_users + 1
        assert abs(a.cohort_size - e.cohort_size) <= 0.05 * e.cohort_size + 1
        assert abs(a.retention_rate - e.retention_rate) <= 0.11 * e.retention_rate


def test_approx_revenue_quantiles_rank_error(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    got = {r.experiment_name: r for r in quality.approx_revenue_quantiles(spark, base).collect()}
    values = {}
    for exp, v in duckdb.sql(f"""
        WITH a AS (SELECT DISTINCT experiment_name, a.user_id, a.group_id FROM '{base}/user_assignments.parquet' a
                   JOIN '{base}/users.parquet' u USING (user_id) JOIN '{base}/experiment_groups.parquet' g USING (group_id)
                   WHERE experiment_name IS NOT NULL AND a.group_id IS NOT NULL),
             t AS (SELECT user_id, sum(total_amount)::DOUBLE AS r FROM
                   (SELECT DISTINCT transaction_id, user_id, total_amount FROM '{base}/shop_transactions.parquet')
                   WHERE user_id IS NOT NULL GROUP BY user_id HAVING r IS NOT NULL)
        SELECT experiment_name, r FROM a JOIN t USING (user_id)""").fetchall():
        values.setdefault(exp, []).append(v)
    for exp, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[exp]
        assert row.n == n
        for q, col in [(0.25, "q1"), (0.5, "median"), (0.75, "q3"), (0.99, "p99")]:
            lo = vals[max(1, math.floor((q - 0.01) * n)) - 1]
            hi = vals[min(n, math.ceil((q + 0.01) * n)) - 1]
            assert lo <= row[col] <= hi
