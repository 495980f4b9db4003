"""Empty inputs, extra arms, users in several experiments, refunds and constraint breaks.

All rows here are made up for the tests.
"""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from splitscope.operators import cohorts as co
from splitscope.operators import experiment as ex
from splitscope.operators import funnel as fu
from splitscope.operators import quality as qu
from splitscope.plans import loading
from splitscope.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 1, 1)


def _df(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


@pytest.fixture(scope="module")
def shop(spark):
    users = _df(spark, "users", [(1, "a", T0, "X", "mobile", T0), (2, "b", T0, "X", "desktop", T0),
                                 (3, "c", T0, "Y", "mobile", T0), (4, "d", T0, "Y", "tablet", T0)])
    groups = _df(spark, "experiment_groups", [(1, "control", None, T0), (2, "treatment", None, T0),
                                              (3, "treatment_b", None, T0), (4, "control", "legacy", T0)])
    assignments = _df(spark, "user_assignments", [
        (1, 1, 1, "e1", T0), (2, 2, 2, "e1", T0), (3, 3, 3, "e1", T0), (4, 1, 2, "e2", T0),
        (5, 2, 1, "e2", T0), (6, 3, 4, "e2", T0), (7, 4, 1, "e2", T0), (8, 4, 9, "e2", T0),
        (9, None, 1, "e2", T0), (10, 2, None, "e1", T0), (11, 1, 1, None, T0)])
    tx = _df(spark, "shop_transactions", [
        (1, 1, 1, T0, 1, Decimal("10.00"), "s", T0), (1, 1, 1, T0, 1, Decimal("10.00"), "s", T0),
        (2, 2, 1, T0, 1, Decimal("-4.00"), "s", T0), (3, 3, 1, T0, 1, None, "s", T0),
        (4, None, 1, T0, 1, Decimal("99.00"), "s", T0)])
    return users, groups, assignments, tx


def test_user_in_two_experiments_and_extra_arms(shop):
    users, groups, assignments, tx = shop
    m = {(r.experiment_name, r.user_id): r for r in ex.user_metrics(users, assignments, groups, tx).collect()}
    assert set(m) == {("e1", 1), ("e1", 2), ("e1", 3), ("e2", 1), ("e2", 2), ("e2", 3), ("e2", 4)}
    assert m[("e1", 1)].transaction_count == 1 and m[("e2", 1)].total_revenue == Decimal("10.00")
    assert m[("e1", 2)].total_revenue == Decimal("-4.00") and m[("e1", 2)].converted == 1
    assert m[("e1", 3)].total_revenue is None and m[("e1", 3)].converted == 1
    assert m[("e2", 3)].group_name == "control"  # legacy arm 4 shares the name
    z = {r.experiment_name: r for r in ex.conversion_ztest(ex.user_metrics(users, assignments, groups, tx)).collect()}
    assert (z["e1"].control_users, z["e1"].treatment_users) == (1, 1)  # treatment_b is ignored
    assert (z["e2"].control_users, z["e2"].treatment_users) == (3, 1)


def test_empty_inputs_give_empty_results(spark, shop):
    users, groups, assignments, tx = shop
    empty_a = assignments.limit(0)
    metrics = ex.user_metrics(users, empty_a, groups, tx)
    assert metrics.count() == 0
    for df in [ex.conversion_ztest(metrics), ex.revenue_welch_test(metrics), ex.sequential_test(metrics),
               ex.power_curve(metrics), qu.experiment_summary(metrics), qu.revenue_outliers(metrics),
               co.cohort_cells(co.cohort_members(users, empty_a, groups), tx),
               fu.conversion_funnel(fu.funnel_members(users, empty_a, groups), spark.createDataFrame(
                   [], SCHEMAS["site_events"]))]:
        assert df.count() == 0


def test_constraint_audit_counts_breaks(spark, shop):
    users, groups, assignments, tx = shop
    users = users.unionByName(_df(spark, "users", [(4, "a", T0, "X", None, T0), (5, None, None, None, None, T0)]))
    events = _df(spark, "site_events", [(1, 1, "view", 1, T0, "s", T0), (1, 1, "view", 1, T0, "s", T0),
                                        (2, 77, None, 5, None, "s", T0), (3, None, "view", None, T0, "s", T0)])
    products = _df(spark, "products", [(1, "p", "c", Decimal("1.00"), T0)])
    audit = {(r.table_name, r.rule, r.column_name): r.violations for r in qu.constraint_audit({
        "users": users, "experiment_groups": groups, "user_assignments": assignments, "products": products,
        "shop_transactions": tx, "site_events": events}).collect()}
    assert len(audit) == 19
    assert audit[("users", "primary_key", "user_id")] == 1
    assert audit[("users", "unique", "user_uuid")] == 1
    assert audit[("users", "not_null", "user_uuid")] == 1
    assert audit[("user_assignments", "unique", "user_id,experiment_name")] == 2
    assert audit[("user_assignments", "foreign_key", "group_id")] == 1
    assert audit[("user_assignments", "foreign_key", "user_id")] == 0
    assert audit[("shop_transactions", "primary_key", "transaction_id")] == 1
    assert audit[("site_events", "primary_key", "event_id")] == 1
    assert audit[("site_events", "not_null", "event_type")] == 1
    assert audit[("site_events", "not_null", "event_timestamp")] == 1
    assert audit[("site_events", "foreign_key", "user_id")] == 1
    assert audit[("site_events", "foreign_key", "product_id")] == 1
    assert audit[("experiment_groups", "primary_key", "group_id")] == 0


def test_full_load_audits_clean(spark, data_root):
    out = loading.feed_full_load(spark, os.path.join(data_root, "sf0.001"))
    rows = out.collect()
    assert all(r.violations == 0 for r in rows if r.rule != "row_count")
    counts = {r.table_name: r.violations for r in rows if r.rule == "row_count"}
    assert counts["users"] > 0 and counts["shop_transactions"] > 0
    assert counts["site_events"] == counts["shop_transactions"]
    assert counts["user_assignments"] == counts["users"]


def test_mde_must_be_positive(shop):
    users, groups, assignments, tx = shop
    with pytest.raises(ValueError):
        ex.required_sample_size_table(ex.user_metrics(users, assignments, groups, tx), 0.0)


def test_repartitioning_changes_nothing(spark, shop):
    users, groups, assignments, tx = shop
    a = ex.conversion_ztest(ex.user_metrics(users, assignments, groups, tx)).collect()
    b = ex.conversion_ztest(ex.user_metrics(users.repartition(3), assignments.repartition(5, "user_id"),
                                            groups, tx.repartition(2))).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_full_load_from_a_csv_feed(spark, data_root):
    base = os.path.join(data_root, "odd")
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-feed-"), "feed")
    (spark.read.parquet(os.path.join(base, "order_feed.parquet")).write.option("header", "true")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(folder))
    rows = loading.feed_full_load(spark, base, feed_path=folder, feed_format="csv").collect()
    assert all(r.violations == 0 for r in rows if r.rule != "row_count")
    from_csv = loading.read_feed_csv(spark, base, feed_path=folder, feed_format="csv")
    assert from_csv.exceptAll(loading.read_feed_csv(spark, base)).count() == 0
