"""Resampled intervals, tests on random halves, the spending forecast and deliveries, on small tables made up here."""

import datetime as dt
import os
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from splitscope.operators import forecast, resampling
from splitscope.plans import deliveries, insights
from splitscope.session import work_path
from splitscope.sources import releases
from splitscope.sources.tables import SCHEMAS, ShopTables

METRICS = "experiment_name string, user_id long, group_name string, total_revenue decimal(20,2), converted int"


def members(spark, *groups):
    rows = [(name, u, group, None if r is None else Decimal(str(r)), int(r is not None)) for name, group, revenues in groups for u, r in enumerate(revenues)]
    return spark.createDataFrame(rows, METRICS)


@pytest.fixture(scope="module")
def skewed():
    numbers = np.random.default_rng(5)
    return [[None if numbers.random() < 0.6 else round(float(numbers.lognormal(3, 1.5)), 2) for _ in range(size)] for size in (300, 200)]


@pytest.mark.parametrize("block_amounts", [4096, 8])
def test_interval_matches_a_plain_bootstrap(spark, monkeypatch, skewed, block_amounts):
    monkeypatch.setattr(resampling, "BLOCK_AMOUNTS", block_amounts)
    control, treatment = skewed
    metrics = members(spark, ("a", "control", control), ("a", "treatment", treatment), ("a", "fixed", [2.5] * 7), ("b", "treatment", [1]),
                      ("c", "control", [0.1] * 3), ("c", "treatment", [0.1] * 7), ("c", "other", [0.3]))
    got = {(r.experiment_name, r.group_name): r for r in resampling.revenue_lift_interval(metrics).collect()}
    assert set(got) == {("a", "treatment"), ("a", "fixed"), ("c", "treatment"), ("c", "other")}
    numbers = np.random.default_rng(1)
    c, t = (np.array([r or 0 for r in group], float) for group in (control, treatment))
    drawn = [numbers.choice(x, (20000, len(x))).mean(1) for x in (c, t)]
    low, high = np.quantile(drawn[1] - drawn[0], [[0.01, 0.04], [0.96, 0.99]])
    row = got["a", "treatment"]
    assert row.difference == pytest.approx(t.mean() - c.mean())
    assert low[0] < row.ci_lower < low[1] and high[0] < row.ci_upper < high[1]
    for name in ("treatment", "other"):
        row = got["c", name]
        assert row.ci_lower == row.difference == row.ci_upper
    assert got["c", "treatment"].difference == 0


def test_halves_of_control_rarely_differ(spark, monkeypatch, skewed):
    monkeypatch.setattr(resampling, "BLOCK_AMOUNTS", 32)
    metrics = members(spark, ("a", "control", skewed[0]), ("a", "treatment", [9] * 50), ("constant", "control", [0.1] * 9), ("one", "control", [None]),
                      ("none", "treatment", [1]), ("two values", "control", [1, 7]))
    got = {(r.experiment_name, r.test_name): (r.control_users, r.false_positive_rate) for r in resampling.aa_validation(metrics, 1000).collect()}
    assert {name for name, _ in got} == {"a", "constant", "one", "two values"} and len(got) == 8
    assert got["a", "conversion"][0] == 300
    assert 0.02 < got["a", "conversion"][1] < 0.09 and 0.01 < got["a", "revenue"][1] < 0.09
    assert all(got[name, test][1] == 0 for name in ("constant", "one", "two values") for test in ("conversion", "revenue"))


def test_blocks_share_out_every_redraw(spark):
    sizes = np.array([5, 0, 40, 3])
    taken = sum(resampling.drawn_in_block(sizes, block, 50, "key") for block in range(4))
    assert (taken == 48).all()


CUTOFF = dt.datetime(2025, 10, 1)


def test_forecast_ignores_later_orders(spark):
    def table(orders):
        fields = ["transaction_id", "user_id", "transaction_date", "total_amount"]
        rows = [tuple(dict(zip(fields, row)).get(f.name) for f in SCHEMAS["shop_transactions"].fields) for row in orders]
        return spark.createDataFrame(rows, SCHEMAS["shop_transactions"])

    def day(n):
        return CUTOFF + dt.timedelta(days=n)

    users = spark.range(1, 5).withColumnRenamed("id", "user_id")
    before = [(i, 1, day(-10 * i), Decimal("10.00")) for i in range(1, 31)] + [(50, 2, day(-200), Decimal("10.00")), (51, 3, day(-1), None),
              (52, 99, day(-5), Decimal("1.00")), (53, None, day(-5), Decimal("1.00"))]
    after = [(60, 1, day(0), Decimal("7.00")), (61, 1, day(90), Decimal("100.00")), (62, 4, day(1), Decimal("5.00")), (63, 2, day(3), Decimal("-2.00"))]
    got = {r.user_id: r for r in forecast.customer_value_forecast(users, table(before + after + after[:1]), CUTOFF).collect()}
    assert {u: (r.past_revenue, r.next_revenue) for u, r in got.items()} == {1: (300, 7), 2: (10, -2), 3: (0, 0)}
    assert got[1].forecast_revenue > 5 * got[2].forecast_revenue > 0
    alone = {r.user_id: r.forecast_revenue for r in forecast.customer_value_forecast(users, table(before), CUTOFF).collect()}
    assert alone == {u: r.forecast_revenue for u, r in got.items()}
    fresh = forecast.customer_value_forecast(users, table(before[:2]), CUTOFF).first()  # nobody to learn from
    assert fresh.forecast_revenue == pytest.approx(20)


def test_forecast_finds_the_good_customers(spark, data_root):
    rows = insights.customer_value_forecast(spark, os.path.join(data_root, "sf0.1")).toPandas()
    spent = rows["next_revenue"].astype(float)
    best = spent[rows["forecast_revenue"].sort_values(ascending=False).index[:len(rows) // 5]]
    assert len(rows) > 3000 and best.mean() > 1.5 * spent.mean()
    assert rows["forecast_revenue"].sum() == pytest.approx(spent.sum(), rel=0.4)


def test_deliveries_add_up_to_one_load(spark, data_root):
    lines = ShopTables(spark, os.path.join(data_root, "odd")).read("order_feed")
    part = F.pmod(F.hash("transaction_id"), F.lit(3))

    def load(*batches):
        root = work_path(spark, "deliveries")
        for batch in batches:
            deliveries.load_delivery(batch, root)
        return root, {r.user_name: tuple(r)[2:] for r in deliveries.buyer_totals(spark, root).collect()}

    _, whole = load(lines)
    root, parts = load(lines.where(part == 2), lines.where(part != 0))
    ids = {r.user_name: r.user_id for r in deliveries.buyer_totals(spark, root).collect()}
    stored = releases.read_all(spark, root, "shop_transactions").count()
    deliveries.load_delivery(lines, root)
    deliveries.load_delivery(lines, root)
    last = deliveries.buyer_totals(spark, root).collect()
    assert len(parts) < len(whole) and {r.user_name: tuple(r)[2:] for r in last} == whole
    assert ids.items() <= {r.user_name: r.user_id for r in last}.items() and len({r.user_id for r in last}) == len(last)
    orders = releases.read_all(spark, root, "shop_transactions")
    assert stored < orders.count() == orders.select("transaction_id").distinct().count() == releases.read_all(spark, root, "site_events").count()
    assert releases.read_all(spark, root, "feed_quarantine").where("reason IS NOT NULL").count() > 0
