"""Streaming jobs give the batch answer after stops, restarts and redelivered copies."""

import os
import tempfile
from datetime import datetime
from decimal import Decimal

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from splitscope.operators import funnel as fu
from splitscope.operators.members import members, named_members
from splitscope.plans import experiments, funnels
from splitscope.plans.reference_sql import STREAMING_DAILY_METRICS_SQL
from splitscope.sources.releases import read_current
from splitscope.sources.tables import SCHEMAS, ShopTables
from splitscope.streaming import jobs
from tests.compare import duck, same_rows


def _split(base: str, name: str, folder: str, parts: int = 3) -> list[str]:
    """Write the table as ``parts`` files in created_at order, plus one file of redelivered rows."""
    table = pq.read_table(os.path.join(base, f"{name}.parquet"))
    table = table.sort_by("created_at")
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"{name}-{i}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    # Rows of the first part delivered again at the end (made-up redelivery for the test).
    again = table.slice(0, size).filter(pc.equal(pc.bit_wise_and(table.slice(0, size)[0], 7), 0))
    pq.write_table(again, os.path.join(folder, f"{name}-{parts}.parquet"))
    return paths


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="stream-test-")


def _stage(base, name, scratch, upto):
    src = os.path.join(scratch, "all")
    os.makedirs(src, exist_ok=True)
    if not os.listdir(src):
        _split(base, name, src)
    live = os.path.join(scratch, "live")
    os.makedirs(live, exist_ok=True)
    for f in sorted(os.listdir(src))[:upto]:
        dst = os.path.join(live, f)
        if not os.path.exists(dst):
            os.link(os.path.join(src, f), dst)
    return live


def test_ingest_survives_restarts(spark, data_root, scratch):
    base = os.path.join(data_root, "odd")
    target, ckpt = os.path.join(scratch, "events"), os.path.join(scratch, "ckpt")
    for upto in (1, 2, 4, 4):
        live = _stage(base, "site_events", scratch, upto)
        jobs.ingest_events(jobs.stream_table(spark, live, "site_events", files_per_batch=1), target, ckpt)
    got = spark.read.schema(SCHEMAS["site_events"]).parquet(target)
    want = ShopTables(spark, base).events.distinct()
    assert got.count() == want.count() == got.select("event_id").distinct().count()
    assert got.exceptAll(want).count() == 0


def test_live_funnel_equals_batch(spark, data_root, scratch):
    base = os.path.join(data_root, "odd")
    t = ShopTables(spark, base)
    target, ckpt = os.path.join(scratch, "funnel"), os.path.join(scratch, "ckpt")
    fmembers = fu.funnel_members(t.users, t.assignments, t.groups)
    for upto in (2, 4):
        live = _stage(base, "site_events", scratch, upto)
        jobs.live_funnel(jobs.stream_table(spark, live, "site_events", files_per_batch=1), fmembers, target, ckpt)
    got = read_current(spark, target, "funnel").select("experiment_name", "group_name", *fu.STAGES)
    ok, why = same_rows(got.collect(), funnels.conversion_funnel(spark, base).collect())
    assert ok, why


def test_live_ztest_equals_batch(spark, data_root, scratch):
    base = os.path.join(data_root, "odd")
    t = ShopTables(spark, base)
    target, ckpt = os.path.join(scratch, "z"), os.path.join(scratch, "ckpt")
    mm = members(t.assignments, t.users, t.groups).select("experiment_name", "user_id", "group_name")
    for upto in (1, 4):
        live = _stage(base, "shop_transactions", scratch, upto)
        jobs.live_conversion_ztest(jobs.stream_table(spark, live, "shop_transactions", files_per_batch=1),
                                   mm, target, ckpt)
    ok, why = same_rows(read_current(spark, target, "ztest").collect(), experiments.conversion_ztest(spark, base).collect())
    assert ok, why


def test_live_daily_metrics_equal_batch(spark, data_root, scratch):
    base = os.path.join(data_root, "odd")
    t = ShopTables(spark, base)
    target, ckpt = os.path.join(scratch, "daily"), os.path.join(scratch, "ckpt")
    nm = named_members(t.assignments, t.users, t.groups).select("experiment_name", "user_id", "group_name")
    for upto in (1, 3, 4):
        live = _stage(base, "shop_transactions", scratch, upto)
        jobs.live_daily_metrics(jobs.stream_table(spark, live, "shop_transactions", files_per_batch=1),
                                nm, target, ckpt)
    got = spark.read.parquet(os.path.join(target, "daily")).select(
        "experiment_name", "group_name", "day", "orders", "buyers", "revenue")
    want = duck(base).execute(STREAMING_DAILY_METRICS_SQL).fetchall()
    ok, why = same_rows(got.collect(), want)
    assert ok, why


def test_an_order_dated_ahead_hides_no_later_ones(spark, scratch):
    # Orders made up for the test: one dated a year ahead, then ordinary ones and a copy, with a restart between.
    def order(number, day):
        return (number, 1, 5, day, 1, Decimal("2.50"), None, datetime(2024, 3, 1))

    live = os.path.join(scratch, "shop_transactions.parquet")
    nm = spark.createDataFrame([("e", 1, "control")], "experiment_name string, user_id bigint, group_name string")
    early, ahead = datetime(2024, 2, 28), datetime(2025, 3, 1)
    for rows in ([order(1, ahead)], [order(2, early)], [order(2, early), order(3, early)]):
        spark.createDataFrame(rows, SCHEMAS["shop_transactions"]).coalesce(1).write.mode("append").parquet(live)
        jobs.live_daily_metrics(jobs.stream_table(spark, scratch, "shop_transactions"), nm,
                                os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    got = spark.read.parquet(os.path.join(scratch, "out", "daily")).select("day", "orders", "buyers", "revenue").collect()
    assert sorted(map(tuple, got)) == [(early.date(), 2, 1, Decimal("5.00")), (ahead.date(), 1, 1, Decimal("2.50"))]
