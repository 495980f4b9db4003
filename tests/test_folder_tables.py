"""Tables stored as folders of files stream like one-file tables; the feed load keeps every buyer and product."""

import os

from pyspark.sql import functions as F

from splitscope.operators import loading as ld
from splitscope.plans import funnels
from splitscope.plans.loading import build_feed_tables, read_feed_csv
from splitscope.sources.feed import parse_feed_timestamp, read_order_feed
from splitscope.streaming import jobs
from tests.compare import same_rows


def test_funnel_streams_from_folder_tables(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.001")
    for name in ("site_events", "user_assignments", "experiment_groups", "users", "shop_transactions"):
        spark.read.parquet(f"{base}/{name}.parquet").repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = jobs.streaming_funnel(spark, str(tmp_path)).select("experiment_name", "group_name", "views", "purchases")
    want = funnels.conversion_funnel(spark, base).select(*got.columns)
    ok, why = same_rows(got.collect(), want.collect())
    assert ok and got.count(), why


def test_dates_with_a_trailing_newline_do_not_load(spark):
    rows = spark.createDataFrame([("2024-03-05 10:11:12\n",), ("05/03/2024 10:11\n",), ("2024-03-05 10:11:12",)], "d string")
    assert [r[0] is None for r in rows.select(parse_feed_timestamp(F.col("d"))).collect()] == [True, True, False]


def test_full_load_keeps_every_buyer_and_product(spark, data_root):
    feed, _ = read_order_feed(spark, os.path.join(data_root, "sf0.01", "order_feed.parquet"))
    tables = build_feed_tables(feed)
    assert tables["users"].count() == ld.distinct_buyers(feed).count()
    assert tables["products"].count() == ld.product_dim(feed).count()
    orders = tables["shop_transactions"]
    assert orders.count() == feed.count() and orders.where("product_id IS NULL").count() == 0
    assert orders.where("user_id IS NULL").count() == feed.where("user_name IS NULL").count()


def test_malformed_csv_fields_are_quarantined(spark, tmp_path):
    # Feed lines made up for the test: a bad age, a bad amount and a good line.
    (tmp_path / "feed.csv").write_text(
        "transaction_id,user_name,age,country,category,total_amount,payment_method,transaction_date\n"
        "1,shopper_01,abc,France,Books,5.0,card,2024-03-05 10:11:12\n"
        "2,shopper_01,30,France,Books,12x,card,2024-03-05 10:11:12\n"
        "3,shopper_01,30,France,Books,12.5,,2024-03-05 10:11:12\n")
    loaded = read_feed_csv(spark, str(tmp_path), str(tmp_path / "feed.csv"), "csv", str(tmp_path / "bad"))
    assert [(r.transaction_id, r.age, r.total_amount) for r in loaded.collect()] == [(3, 30, 12.5)]
    bad = {r.transaction_id: r for r in spark.read.parquet(str(tmp_path / "bad")).collect()}
    assert {k: r.reason for k, r in bad.items()} == {1: "malformed age", 2: "malformed total_amount"}
    assert '"12x"' in bad[2].fields
