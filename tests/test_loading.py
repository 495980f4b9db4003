"""Feed reading and loading operators on small made-up rows and on the stored tables."""

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from splitscope.operators import loading as ld
from splitscope.plans import loading
from splitscope.sources.feed import split_feed
from splitscope.sources.tables import SCHEMAS, ShopTables

# Feed lines made up for the test: good and bad date texts, NULL keys and an exact repeat.
FEED_ROWS = [
    (1, "shopper_01_000001", 30, "France", "Books", 10.005, "card", "2024-03-05 10:11:12"),
    (2, "SHOPPER_01_000001", 30, "France", "Books", 20.0, "card", "2024-03-05T10:11:12"),
    (3, "shopper_01_000001 ", 30, "France", None, 30.0, "card", "05/03/2024 10:11"),
    (4, "shopper_02_000002", None, None, "Toys", -5.0, None, ""),
    (5, "shopper_02_000002", 41, "Spain", "Toys", 7.0, "wallet", "n/a"),
    (6, "shopper_02_000002", 41, "Spain", "Toys", 7.0, "wallet", "2025-02-30 10:00:00"),
    (7, "shopper_02_000002", 41, "Spain", "Toys", 7.0, "wallet", " 2024-01-01 00:00:00"),
    (8, "shopper_02_000002", 41, "Spain", "Toys", 7.0, "wallet", "2024-01-01 00:00:60"),
    (9, "shopper_02_000002", 41, "Spain", "Toys", 7.0, "wallet", None),
    (None, "shopper_03", 50, "Italy", "Toys", 1.0, "debit", "2024-01-01 00:00:00"),
    (10, None, 22, "Italy", "Home", None, "debit", "31/12/2024 23:59"),
    (10, None, 22, "Italy", "Home", None, "debit", "31/12/2024 23:59"),
]


def _feed(spark):
    return spark.createDataFrame(FEED_ROWS, SCHEMAS["order_feed"])


def test_feed_split(spark):
    loaded, quarantine = split_feed(_feed(spark))
    got = {r.transaction_id: r.transaction_date for r in loaded.collect()}
    assert loaded.count() == 4
    assert got == {1: dt.datetime(2024, 3, 5, 10, 11, 12), 2: dt.datetime(2024, 3, 5, 10, 11, 12),
                   3: dt.datetime(2024, 3, 5, 10, 11), 10: dt.datetime(2024, 12, 31, 23, 59)}
    reasons = Counter(r.reason for r in quarantine.collect())
    assert reasons == {"unparseable transaction_date": 5, "missing transaction_date": 1,
                       "missing transaction_id": 1}


def test_distinct_buyers_keys_and_ids(spark):
    loaded, _ = split_feed(_feed(spark))
    buyers = ld.distinct_buyers(loaded).collect()
    assert len(buyers) == 3  # case and trailing space make different buyers
    assert len({b.user_uuid for b in buyers}) == 3 and all(b.user_uuid for b in buyers)
    again = {(b.user_name, b.age, b.country): b.user_uuid for b in ld.distinct_buyers(loaded.repartition(5)).collect()}
    assert again == {(b.user_name, b.age, b.country): b.user_uuid for b in buyers}


def test_transaction_fact_and_products(spark):
    loaded, _ = split_feed(_feed(spark))
    facts = {r.transaction_id: r for r in ld.transaction_fact(loaded).collect()}
    assert str(facts[1].total_amount) == "10.01"
    assert facts[3].product_name is None and facts[1].product_name == "Product Books 1"
    assert facts[10].total_amount is None and facts[10].quantity == 1
    assert len({f.session_id for f in facts.values()}) == len(facts)
    products = ld.product_dim(loaded).collect()
    assert len(products) == len({tuple(p) for p in products})


def test_first_seen_uses_earliest_under_name(spark):
    loaded, _ = split_feed(_feed(spark))
    rows = {r.user_name: r for r in ld.first_seen(loaded, 30).collect()}
    r = rows["shopper_01_000001"]
    assert r.registration_date == r.first_purchase - dt.timedelta(days=30)


def test_surrogate_keys_dense_in_order(spark, data_root):
    base = os.path.join(data_root, "odd")
    got = {r.user_id: r.surrogate_id for r in loading.surrogate_keys(spark, base, start_id=5).collect()}
    users = ShopTables(spark, base).users.select("user_id", "created_at", "user_uuid").collect()
    order = sorted(users, key=lambda u: (u.created_at, u.user_uuid, u.user_id))
    assert [got[u.user_id] for u in order] == list(range(5, 5 + len(order)))


def test_assign_groups_ignores_partitioning(spark, data_root):
    t = ShopTables(spark, os.path.join(data_root, "odd"))
    a = {r.user_id: (r.group_id, r.group_name) for r in ld.assign_groups(t.users, t.groups).collect()}
    b = {r.user_id: (r.group_id, r.group_name) for r in
         ld.assign_groups(t.users.repartition(7, "country"), t.groups).collect()}
    assert a == b
    share = sum(1 for g in a.values() if g[1] == "control") / len(a)
    assert 0.4 < share < 0.6
    assert {g for g in a.values()} == {(1, "control"), (2, "treatment")}


def test_adjust_group_amounts_leaves_input(spark, data_root):
    base = os.path.join(data_root, "odd")
    before = ShopTables(spark, base).transactions.agg(F.sum("total_amount")).first()[0]
    out = loading.adjust_group_amounts(spark, base)
    assert out.count() == ShopTables(spark, base).transactions.count()
    assert ShopTables(spark, base).transactions.agg(F.sum("total_amount")).first()[0] == before
