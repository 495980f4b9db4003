"""Jobs give the same results on the partitioned layout, and prune by experiment there."""

import os
import tempfile

import pytest

from splitscope.plans import cohorts, experiments, funnels, loading
from tests.compare import same_rows


@pytest.fixture(scope="module")
def copies(spark, data_root):
    base = os.path.join(data_root, "odd")
    target = os.path.join(tempfile.mkdtemp(prefix="layout-"), "tables")
    counts = {r.table_name: r.rows for r in loading.store_partitioned(spark, base, target).collect()}
    return base, target, counts


def test_copy_keeps_every_row(spark, copies):
    base, target, counts = copies
    for name, rows in counts.items():
        assert rows == spark.read.parquet(os.path.join(base, f"{name}.parquet")).count()
    assert os.path.isdir(os.path.join(target, "user_assignments.parquet", "experiment_name=checkout_redesign"))


@pytest.mark.parametrize("job", [experiments.user_metrics, experiments.experiment_report,
                                 experiments.scan_experiment, cohorts.cohort_report,
                                 funnels.conversion_funnel], ids=lambda j: j.__name__)
def test_same_results_on_both_layouts(spark, copies, job):
    base, target, _ = copies
    flat, parted = job(spark, base), job(spark, target)
    assert flat.columns == parted.columns
    ok, why = same_rows(parted.collect(), flat.collect())
    assert ok, why


def test_one_experiment_prunes_partitions(spark, copies):
    _, target, _ = copies
    df = experiments.scan_experiment(spark, target, "checkout_redesign")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(experiment_name" in plan and "checkout_redesign" in plan
