"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

import os

import pytest

from splitscope.plans import cohorts, decisions, experiments, funnels, insights, loading, outputs, quality
from splitscope.plans.reference_sql import reference_sql
from splitscope.streaming import jobs as streaming
from tests.compare import duck, same_rows

MODULES = [experiments, cohorts, funnels, insights, quality, decisions, loading, outputs, streaming]


def job(name):
    for mod in MODULES:
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_matches_reference(spark, data_root, scale, name):
    base = os.path.join(data_root, scale)
    df = job(name)(spark, base)
    got = df.collect()
    con = duck(base)
    res = con.execute(reference_sql()[name])
    cols = [d[0] for d in res.description]
    want = res.fetchall()
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    ok, why = same_rows(got, want)
    assert ok, why


@pytest.mark.parametrize("name", ["cohort_report", "cohort_rows", "read_feed_csv", "first_seen", "assign_groups",
                                  "streaming_daily_metrics", "cohort_sizes"])
def test_results_do_not_depend_on_session_time_zone(spark, data_root, name):
    base = os.path.join(data_root, "odd")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = job(name)(spark, base).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    ok, why = same_rows(got, duck(base).execute(reference_sql()[name]).fetchall())
    assert ok, why
