"""Properties that must hold on the stored tables whatever their values."""

import math
import os

import pytest
from pyspark.sql import functions as F

from splitscope.operators import experiment as ex
from splitscope.operators import loading as ld
from splitscope.plans import cohorts, experiments
from splitscope.sources.tables import ShopTables


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


def test_scaling_amounts_moves_revenue_not_conversion(spark, base):
    t = ShopTables(spark, base)
    scaled = ld.adjust_group_amounts(t.transactions, t.assignments, t.groups, "rec_widget_v3", "treatment", "1.1")
    before = ex.user_metrics(t.users, t.assignments, t.groups, t.transactions)
    after = ex.user_metrics(t.users, t.assignments, t.groups, scaled)
    z0 = {r.experiment_name: r for r in ex.conversion_ztest(before).collect()}
    z1 = {r.experiment_name: r for r in ex.conversion_ztest(after).collect()}
    assert z0 == z1
    treated = {r.user_id for r in after.where((F.col("experiment_name") == "rec_widget_v3")
                                              & (F.col("group_name") == "treatment")).collect()}
    old = {(r.experiment_name, r.user_id, r.group_id): r.total_revenue for r in before.collect()}
    changed = 0
    for r in after.collect():
        was = old[(r.experiment_name, r.user_id, r.group_id)]
        if r.user_id not in treated or was is None or was == 0:
            assert r.total_revenue == was
        elif r.total_revenue != was:
            changed += 1
    assert changed > 0
    w0 = {r.experiment_name: r for r in ex.revenue_welch_test(before).collect()}
    w1 = {r.experiment_name: r for r in ex.revenue_welch_test(after).collect()}
    assert w1["rec_widget_v3"].treatment_avg_revenue != w0["rec_widget_v3"].treatment_avg_revenue


def _ztest(n, x_c, x_t):
    p_c, p_t = x_c / n, x_t / n
    pooled = (x_c + x_t) / (2 * n)
    se = math.sqrt(pooled * (1 - pooled) * (2 / n))
    if se == 0:
        return 1.0, 0.0 if p_c == 0 else 100 * (p_t - p_c) / p_c
    z = (p_t - p_c) / se
    return math.erfc(abs(z) / math.sqrt(2)), (0.0 if p_c == 0 else 100 * (p_t - p_c) / p_c)


def test_checkpoint_equals_ztest_on_prefix(spark, base):
    metrics = experiments.user_metrics(spark, base)
    rows = metrics.where(F.col("group_name").isin("control", "treatment")).select(
        "experiment_name", "group_name", "user_id", "group_id", "converted").collect()
    arms = {}
    for r in sorted(rows, key=lambda r: (r.user_id, r.group_id)):
        arms.setdefault((r.experiment_name, r.group_name), []).append(r.converted)
    got = {(r.experiment_name, r.sample_size): r for r in ex.sequential_test(metrics, 50).collect()}
    expected = 0
    for exp in {e for e, _ in arms}:
        c, t = arms.get((exp, "control"), []), arms.get((exp, "treatment"), [])
        for n in range(50, min(len(c), len(t)), 50):
            p, lift = _ztest(n, sum(c[:n]), sum(t[:n]))
            row = got[(exp, n)]
            assert row.p_value == pytest.approx(p, abs=1e-9)
            assert row.lift == pytest.approx(lift, abs=1e-9)
            expected += 1
    assert expected == len(got) > 0


def test_retention_bounds_and_running_revenue(spark, base):
    cells = cohorts.cohort_report(spark, base).collect()
    assert all(0 < r.retention_rate <= 100 for r in cells)
    series = {}
    for r in sorted(cells, key=lambda r: r.period_number):
        series.setdefault((r.experiment_name, r.cohort_month, r.group_name), []).append(r)
    for rows in series.values():
        running = 0
        for r in rows:
            running += r.revenue
            assert r.cumulative_revenue == running
