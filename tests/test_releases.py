"""Readers see one complete release, whatever happens to the next one."""

import pytest

from splitscope.operators import cohorts as co
from splitscope.plans import cohorts, decisions, quality
from splitscope.session import discard, work_path
from splitscope.sources import releases
from splitscope.sources.tables import ShopTables


def test_a_failed_release_leaves_the_earlier_one(spark, tmp_path):
    root = str(tmp_path / "out")
    assert not releases.has_release(spark, root)
    with pytest.raises(FileNotFoundError):
        releases.current_folder(spark, root)
    first = releases.publish({"a": spark.range(3), "b": spark.range(4)}, root)
    reader = releases.read_current(spark, root, "a")
    broken = spark.range(5).selectExpr("CASE WHEN id = 4 THEN raise_error('made up for the test') ELSE id END AS id")
    with pytest.raises(Exception, match="made up"):
        releases.publish({"a": spark.range(9), "b": broken}, root)
    assert releases.current_folder(spark, root) == first
    releases.publish({"a": spark.range(7), "b": spark.range(8)}, root)
    assert [releases.read_current(spark, root, n).count() for n in "ab"] == [7, 8]
    assert reader.count() == 3  # an open reader keeps its files


def test_the_audit_reads_each_table_once(spark, data_root):
    plan = quality.constraint_audit(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 6


def test_both_tests_share_one_aggregate(spark, data_root):
    plan = decisions.test_results(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" not in plan and "Exchange" not in plan  # only the stored moments are left to read


def test_coverage_counts_the_cohort_rows(spark, data_root):
    base = f"{data_root}/odd"
    t = ShopTables(spark, base)
    rows = co.cohort_rows(t.users, t.assignments, t.groups, t.transactions).groupBy("experiment_name").count()
    got = {r.experiment_name: r.cohort_rows for r in cohorts.cohort_coverage(spark, base).collect()}
    assert got == dict(map(tuple, rows.collect()))


def test_only_own_work_folders_are_deleted(spark, tmp_path):
    path = work_path(spark, "spare")
    spark.range(3).write.parquet(path)
    discard(spark, path)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(path)
    for other in (path, str(tmp_path)):
        with pytest.raises(ValueError):
            discard(spark, other)
    assert tmp_path.exists()
