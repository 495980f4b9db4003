"""Operators on the eleven-user fixture reproduce hand-checked values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from splitscope.operators import cohorts as co
from splitscope.operators import decisions as de
from splitscope.operators import experiment as ex
from splitscope.operators import funnel as fu
from splitscope.operators import loading as ld
from splitscope.operators import quality as qu
from splitscope.operators import segments as sg
from tests.fixtures import Shop

approx = pytest.approx


@pytest.fixture(scope="module")
def shop(spark):
    return Shop(spark)


@pytest.fixture(scope="module")
def metrics(shop):
    return ex.user_metrics(shop.users, shop.assignments, shop.groups, shop.transactions).cache()


@pytest.fixture(scope="module")
def cells(shop):
    return co.cohort_cells(co.cohort_members(shop.users, shop.assignments, shop.groups), shop.transactions).cache()


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def by(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in df.collect()}


def test_row_counts(shop, metrics):
    assert metrics.count() == 10
    assert co.cohort_rows(shop.users, shop.assignments, shop.groups, shop.transactions).count() == 12
    assert co.cohort_user_summary(shop.users, shop.assignments, shop.groups, shop.transactions).count() == 11


def test_non_buyers(shop):
    assert sorted(r.user_id for r in ld.non_buyers(shop.users, shop.transactions).collect()) == [2, 4, 5, 9]


def test_conversion_and_revenue_by_group(metrics):
    conv = by(ex.conversion_by_group(metrics), "group_name")
    assert (conv["control"].conversions, conv["control"].users, conv["control"].conversion_rate) == (2, 5, 40.0)
    assert (conv["treatment"].conversions, conv["treatment"].users, conv["treatment"].conversion_rate) == (4, 5, 80.0)
    rev = by(ex.revenue_by_group(metrics), "group_name")
    assert (rev["control"].total_revenue, rev["control"].avg_revenue_per_user, rev["control"].std_revenue) == \
        (180.0, 90.0, 84.85)
    assert (rev["treatment"].total_revenue, rev["treatment"].avg_revenue_per_user,
            rev["treatment"].std_revenue) == (1287.0, 321.75, 446.68)


def test_conversion_ztest(metrics):
    r = one(ex.conversion_ztest(metrics))
    assert r.z_statistic == approx(1.290994, abs=1e-6)
    assert r.p_value == approx(0.196706, abs=1e-6)
    assert r.lift_percentage == approx(100.0)
    assert (r.ci_lower, r.ci_upper) == (approx(-20.728379, abs=1e-6), approx(100.728379, abs=1e-6))
    assert r.statistically_significant is False


def test_welch(metrics):
    r = one(ex.revenue_welch_test(metrics))
    assert (r.control_avg_revenue, r.treatment_avg_revenue) == (approx(36.0), approx(257.4))
    assert r.t_statistic == approx(1.184876, abs=1e-6)
    assert r.df == approx(4.198535, abs=1e-6)
    assert r.p_value == approx(0.298770, abs=1e-6)
    assert r.lift_percentage == approx(615.0)
    assert r.cohens_d == approx(0.749382, abs=1e-6)


def test_sample_size_and_sufficiency(metrics):
    assert one(ex.required_sample_size_table(metrics, 0.02)).required_sample_size == 9440
    assert one(ex.sample_sufficiency(metrics)).sufficient is False


def test_sequential(metrics):
    rows = by(ex.sequential_test(metrics, 2), "sample_size")
    assert sorted(rows) == [2, 4]
    assert rows[2].p_value == approx(0.248213, abs=1e-6) and rows[2].lift == approx(100.0)
    assert rows[4].p_value == approx(0.465209, abs=1e-6) and rows[4].lift == approx(50.0)
    assert ex.sequential_test(metrics, 5).count() == 0


def test_cohort_cells(cells):
    got = {(r.cohort_month.month, r.group_name, r.period_number):
           (r.active_users, r.cohort_size, r.retention_rate, float(r.revenue), r.arpu, float(r.cumulative_revenue))
           for r in cells.collect()}
    assert got == {
        (1, "control", 0): (1, 3, 33.33, 100.0, 100.0, 100.0),
        (1, "control", 1): (1, 3, 33.33, 30.0, 30.0, 130.0),
        (1, "control", 2): (1, 3, 33.33, 50.0, 50.0, 180.0),
        (1, "treatment", 0): (1, 2, 50.0, 132.0, 132.0, 132.0),
        (1, "treatment", 1): (1, 2, 50.0, 55.0, 55.0, 187.0),
        (2, "treatment", 0): (1, 2, 50.0, 66.0, 66.0, 66.0),
    }


def test_ltv(cells):
    got = {(r.cohort_month.month, r.group_name): r.ltv for r in co.cohort_ltv(cells).collect()}
    assert got == {(1, "control"): 60.0, (1, "treatment"): 93.5, (2, "treatment"): 33.0}


def test_lift_by_period(cells):
    ret = by(co.retention_lift_by_period(cells), "period_number")
    assert (ret[0].control_retention, ret[0].treatment_retention, ret[0].lift) == (approx(33.33), approx(50.0), 50.02)
    assert (ret[1].control_retention, ret[1].treatment_retention, ret[1].lift) == (approx(33.33), approx(50.0), 50.02)
    assert (ret[2].control_retention, ret[2].treatment_retention, ret[2].lift) == (approx(33.33), None, None)
    arpu = by(co.arpu_lift_by_period(cells), "period_number")
    assert (arpu[0].control_arpu, arpu[0].treatment_arpu, arpu[0].lift) == (approx(100.0), approx(99.0), -1.0)
    assert (arpu[1].control_arpu, arpu[1].treatment_arpu, arpu[1].lift) == (approx(30.0), approx(55.0), 83.33)
    assert (arpu[2].control_arpu, arpu[2].treatment_arpu, arpu[2].lift) == (approx(50.0), None, None)


def test_retention_matrix_fills_gaps(cells):
    got = {(r.group_name, r.cohort_month.month): r.retention for r in co.retention_matrix(cells).collect()}
    assert got[("control", 1)] == [33.33, 33.33, 33.33]
    assert got[("treatment", 1)] == [50.0, 50.0, 0.0]
    assert got[("treatment", 2)] == [50.0, 0.0, 0.0]


def test_funnel(shop):
    f = by(fu.conversion_funnel(fu.funnel_members(shop.users, shop.assignments, shop.groups), shop.events),
           "group_name")
    assert tuple(f["control"][c] for c in fu.STAGES) == (4, 2, 1, 2)
    assert tuple(f["treatment"][c] for c in fu.STAGES) == (2, 1, 2, 2)


def test_summary_and_score(metrics):
    s = one(qu.experiment_summary(metrics))
    assert (s.total_users, s.balance_ratio, s.overall_conversion_rate) == (10, 0.0, approx(0.6))
    assert one(qu.quality_score(metrics)).quality_score == approx(68.0)


def test_missing_values(metrics):
    got = {r.column_name: (r.null_count, r.null_pct) for r in qu.missing_values(metrics).collect()}
    assert got == {"device_type": (1, 10.0), "total_revenue": (4, 40.0)}


def test_outliers_and_distribution(metrics):
    o = one(qu.revenue_outliers(metrics))
    assert (o.q1, o.q3, o.outlier_count, o.outlier_pct, o.max_value) == \
        (approx(68.75), approx(145.5), 1, 16.67, approx(990.0))
    assert o.p99 == approx(948.0)
    d = one(qu.revenue_distribution(metrics))
    assert (d.mean, d.median) == (approx(244.5), approx(121.0))
    assert d.std == approx(368.067249, abs=1e-6)
    assert d.skewness == approx(2.364171, abs=1e-6)


def test_segment_lift_by_device(metrics):
    got = {r.segment_value: (r.control_conversion, r.treatment_conversion, r.lift_pct)
           for r in sg.segment_lift(sg.segment_metrics(metrics, "device_type")).collect()}
    assert got == {"desktop": (0.0, 0.5, 0.0), "mobile": (1.0, 1.0, 0.0)}


def test_revenue_impact_and_decision(metrics):
    r = one(de.revenue_impact(ex.revenue_by_group(metrics), metrics))
    assert (r.impact_treatment_users, r.impact_all_users) == (approx(1158.75), approx(2317.5))
    d = one(de.rollout_decision(ex.conversion_ztest(metrics), ex.revenue_welch_test(metrics)))
    assert (d.report_decision, d.notebook_decision) == ("DO NOT ROLLOUT", "inconclusive")


def test_recommendations_order(metrics, cells):
    rec = de.recommendations(ex.conversion_ztest(metrics), ex.revenue_welch_test(metrics), ex.group_moments(metrics),
                             ex.required_sample_size_table(metrics), co.overall_retention_lift(cells))
    got = {}
    for r in rec.orderBy("rule_set", "position").collect():
        got.setdefault(r.rule_set, []).append(r.rule)
    assert got["report"] == ["small_sample", "conversion_flat", "revenue_flat", "next_steps"]
    assert got["notebook"] == ["extend_test", "analyse_segments", "insufficient_sample", "investigate_retention"]


def test_cohort_summary_does_not_double_revenue(spark, shop):
    extra = spark.createDataFrame([(99, 1, 1, "exp_other", dt.datetime(2024, 1, 2))], shop.assignments.schema)
    summary = co.cohort_user_summary(shop.users, shop.assignments.unionByName(extra), shop.groups, shop.transactions)
    row = one(summary.where(F.col("user_id") == 1))
    assert (row.transaction_count, float(row.total_revenue)) == (2, 150.0)
