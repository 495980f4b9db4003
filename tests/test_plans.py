"""Plan properties: no Python UDFs, pruned scans, pushed filters, declared reads."""

import os
import tempfile

import pytest

from splitscope.plans import cohorts, decisions, experiments, funnels, loading, quality
from splitscope.sources.feed import read_order_feed

JOBS = [experiments.user_metrics, experiments.conversion_ztest, experiments.revenue_welch_test,
        experiments.experiment_report, experiments.sequential_test, experiments.power_curve,
        experiments.segment_conversion_ztest, experiments.mde_for_sample_size,
        cohorts.cohort_report, cohorts.cohort_rows, cohorts.cohort_user_summary, cohorts.retention_matrix,
        cohorts.cohort_ltv, cohorts.retention_lift_by_period, cohorts.cohort_coverage,
        cohorts.approx_cohort_retention, funnels.conversion_funnel, funnels.funnel_stages,
        funnels.approx_funnel_distinct, quality.segment_metrics, quality.segment_lift, quality.top_segments,
        quality.constraint_audit, quality.revenue_outliers, quality.revenue_distribution,
        quality.missing_values, decisions.test_results, decisions.recommendations, decisions.scorecard,
        decisions.revenue_impact, loading.read_feed_csv, loading.first_seen, loading.distinct_buyers,
        loading.surrogate_keys, loading.assign_groups, loading.non_buyers]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_stays_on_the_jvm_without_pair_joins(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scans_are_pruned(spark, data_root):
    plan = _plan(experiments.user_metrics(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<transaction_id:bigint,user_id:bigint,total_amount:decimal(10,2)>" in plan
    assert "description" not in plan and "session_id" not in plan
    assert "isnotnull(experiment_name)" in plan.replace("#", " ").lower() or "IsNotNull(experiment_name)" in plan


def test_experiment_filter_reaches_scan(spark, data_root):
    df = experiments.experiment_report(spark, os.path.join(data_root, "sf0.001"), "checkout_redesign")
    assert "EqualTo(experiment_name,checkout_redesign)" in _plan(df)


def test_feed_reads_csv_like_parquet(spark, data_root):
    base = os.path.join(data_root, "odd")
    folder = tempfile.mkdtemp(prefix="feed-csv-")
    raw = spark.read.parquet(os.path.join(base, "order_feed.parquet"))
    (raw.write.mode("overwrite").option("header", "true").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(os.path.join(folder, "feed")))
    from_csv, _ = read_order_feed(spark, os.path.join(folder, "feed"), fmt="csv")
    from_parquet, _ = read_order_feed(spark, os.path.join(base, "order_feed.parquet"))
    assert from_csv.exceptAll(from_parquet).count() == 0
    assert from_parquet.exceptAll(from_csv).count() == 0
