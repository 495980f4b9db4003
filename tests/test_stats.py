"""Distribution helpers, single published values and degenerate groups."""

import math
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from splitscope.functions import stats
from splitscope.operators import experiment as ex

approx = pytest.approx


def _eval(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


def test_normal_tail_matches_python(spark):
    for z in [0.0, 0.5, 1.959963984540054, 3.2, 6.0]:
        want = math.erfc(z / math.sqrt(2))
        assert _eval(spark, stats.two_sided_normal_p(F.lit(z))) == approx(want, rel=1e-12, abs=1e-300)
    for x in [-2.0, 0.3, 1.7]:
        assert _eval(spark, stats.normal_cdf(F.lit(x))) == approx(NormalDist().cdf(x), abs=1e-12)


def test_student_t_tail(spark):
    assert _eval(spark, stats.two_sided_t_p(F.lit(2.0), F.lit(10.0))) == approx(0.073388, abs=1e-6)


def test_quantile_constants():
    assert stats.normal_quantile(0.975) == approx(stats.Z_ALPHA_HALF, abs=1e-12)
    assert stats.normal_quantile(0.8) == approx(stats.Z_POWER, abs=1e-12)


def test_ztest_single_value(spark):
    cols = ex.ztest_columns(F.lit(1000), F.lit(1000), F.lit(200), F.lit(250))
    row = spark.range(1).select(*[v.alias(k) for k, v in cols.items()]).first()
    assert row.z_statistic == approx(2.677398, abs=1e-6)
    assert row.p_value == approx(0.007420, abs=1e-6)
    assert row.lift_percentage == approx(25.0)


def test_swapping_arms_negates(spark):
    a = spark.range(1).select(*[v.alias(k) for k, v in
                                ex.ztest_columns(F.lit(800), F.lit(900), F.lit(120), F.lit(171)).items()]).first()
    b = spark.range(1).select(*[v.alias(k) for k, v in
                                ex.ztest_columns(F.lit(900), F.lit(800), F.lit(171), F.lit(120)).items()]).first()
    assert a.z_statistic == approx(-b.z_statistic)
    assert (a.ci_lower, a.ci_upper) == (approx(-b.ci_upper), approx(-b.ci_lower))
    assert a.p_value == approx(b.p_value)


def test_required_sample_size_examples(spark):
    assert _eval(spark, stats.required_sample_size(F.lit(0.10), 0.02)) == 3623
    assert _eval(spark, stats.required_sample_size(F.lit(0.20), 0.02)) == 6348
    assert _eval(spark, stats.required_sample_size(F.lit(0.99), 0.02)) is None


def test_power_examples(spark):
    assert _eval(spark, stats.power_at(F.lit(0.05), F.lit(5000))) == approx(0.705414, abs=1e-6)
    assert _eval(spark, stats.power_at(F.lit(0.02), F.lit(100))) == approx(0.034491, abs=1e-6)


def _required(p, m):
    q = p + m
    return math.ceil(((stats.Z_ALPHA_HALF * math.sqrt(2 * p * (1 - p))
                       + stats.Z_POWER * math.sqrt(p * (1 - p) + q * (1 - q))) / m) ** 2)


@pytest.mark.parametrize("p,n", [(0.2, 1000), (0.05, 20000), (0.5, 300), (0.0, 50), (0.9, 40), (0.3, 1)])
def test_detectable_effect_is_smallest(spark, p, n):
    got = _eval(spark, stats.detectable_effect(F.lit(p), F.lit(n)))
    # brute force over a fine grid of m in (0, 1 - p]
    grid = [k / 200000 * (1 - p) for k in range(1, 200001)]
    ok = [m for m in grid if _required(p, m) <= n]
    if not ok:
        assert got is None
        return
    smallest = ok[0]
    assert got is not None
    assert _required(p, got) <= n
    assert smallest - (1 - p) / 200000 <= got <= smallest + 1e-6


def test_welch_degenerate_cases(spark):
    df = spark.createDataFrame(
        [("one_user", "control", 10.0), ("one_user", "treatment", 5.0), ("one_user", "treatment", 7.0),
         ("constant", "control", 3.0), ("constant", "control", 3.0), ("constant", "treatment", 5.0),
         ("constant", "treatment", 5.0), ("equal", "control", 2.0), ("equal", "control", 2.0),
         ("equal", "treatment", 2.0), ("equal", "treatment", 2.0)],
        "experiment_name string, group_name string, total_revenue double").withColumn("converted", F.lit(1))
    rows = {r.experiment_name: r for r in ex.revenue_welch_test(df).collect()}
    one = rows["one_user"]
    assert (one.t_statistic, one.df, one.p_value, one.cohens_d) == (0.0, None, 1.0, None)
    const = rows["constant"]
    assert const.t_statistic == math.inf and const.p_value == 0.0 and const.statistically_significant
    eq = rows["equal"]
    assert (eq.t_statistic, eq.p_value, eq.cohens_d) == (0.0, 1.0, 0.0)


def test_ztest_empty_arm(spark):
    df = spark.createDataFrame([("x", "control", 1), ("x", "control", 0)],
                               "experiment_name string, group_name string, converted int") \
        .withColumn("total_revenue", F.lit(None).cast("decimal(20,2)"))
    r = ex.conversion_ztest(df).first()
    assert (r.treatment_users, r.z_statistic, r.p_value, r.statistically_significant) == (0, 0.0, 1.0, False)


def _metrics(spark, labels=("control", "treatment")):
    rows = [("e", labels[0], 1 if i < 30 else 0, 10.0 * (i % 7)) for i in range(100)] + \
           [("e", labels[1], 1 if i < 42 else 0, 11.0 * (i % 5)) for i in range(100)]
    return spark.createDataFrame(rows, "experiment_name string, group_name string, converted int, "
                                       "total_revenue double")


def test_alpha_and_power_are_honoured(spark):
    m = _metrics(spark)
    base = ex.conversion_ztest(m).first()
    se = math.sqrt(0.36 * 0.64 * (2 / 100))
    assert base.p_value == approx(math.erfc(0.12 / se / math.sqrt(2)), abs=1e-12)
    assert base.statistically_significant is False
    assert ex.conversion_ztest(m, alpha=0.1).first().statistically_significant is True
    p, mde = 0.3, 0.05
    z_a, z_b = NormalDist().inv_cdf(0.95), NormalDist().inv_cdf(0.9)
    q = p + mde
    want = math.ceil(((z_a * math.sqrt(2 * p * (1 - p)) + z_b * math.sqrt(p * (1 - p) + q * (1 - q))) / mde) ** 2)
    got = ex.required_sample_size_table(m, mde, alpha=0.1, power=0.9).first().required_sample_size
    assert got == want
    pw = {r.effect_size: r.power for r in ex.power_curve(m, alpha=0.1).collect()}
    assert pw[0.05] == approx(NormalDist().cdf(0.05 * math.sqrt(50) - z_a), abs=1e-9)


def test_arm_labels_are_parameters(spark):
    default = ex.conversion_ztest(_metrics(spark)).first()
    renamed = ex.conversion_ztest(_metrics(spark, ("A", "B")), control="A", treatment="B").first()
    assert tuple(default) == tuple(renamed)
    welch = ex.revenue_welch_test(_metrics(spark, ("A", "B")), control="A", treatment="B").first()
    assert tuple(welch) == tuple(ex.revenue_welch_test(_metrics(spark)).first())


def test_segment_keys_give_per_segment_tests(spark, data_root):
    from splitscope.plans import experiments as plans

    metrics = plans.user_metrics(spark, f"{data_root}/sf0.01").where(F.col("device_type").isNotNull())
    by = ("experiment_name", "device_type")
    seg = {(r.experiment_name, r.segment_value): r for r in ex.segment_conversion_ztest(metrics).collect()}
    per = {(r.experiment_name, r.device_type): r for r in ex.conversion_ztest(metrics, by=by).collect()}
    assert set(seg) <= set(per)
    for key, r in seg.items():
        assert (per[key].z_statistic, per[key].p_value) == (approx(r.z_statistic), approx(r.p_value))
    report = {(r.experiment_name, r.device_type): r for r in ex.experiment_report(metrics, by=by).collect()}
    assert set(report) == set(per)
    assert all(report[k].z_statistic == approx(per[k].z_statistic) for k in seg)
