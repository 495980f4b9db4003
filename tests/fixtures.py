"""A small hand-checked shop: eleven users in one two-arm experiment (made up for the tests).

User  registered  country device  arm        orders (2024)        events
1     01-05       USA     mobile  control    01-10 100, 03-02 50  view x2, add_to_cart, checkout, purchase
2     01-20       UK      desktop control    -                    view
3     01-31       USA     mobile  control    02-01 30             view, purchase
4     02-10       UK      tablet  control    -                    view, add_to_cart
5     03-01       USA     NULL    control    -                    -
6     01-07       USA     mobile  treatment  01-08 110, 01-25 22  view, add_to_cart, checkout, purchase
7     01-15       UK      desktop treatment  02-14 55             view, purchase
8     02-02       USA     mobile  treatment  01-15 44, 02-03 66   -
9     02-20       UK      desktop treatment  -                    checkout
10    NULL        USA     mobile  treatment  02-05 990            -
11    01-09       UK      mobile  (none)     01-12 70             view
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from splitscope.sources.tables import SCHEMAS

EXPERIMENT = "exp_fix"


def _ts(month: int, day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2024, month, day, hour, 0, 0)


USERS = [
    (1, "u-1", _ts(1, 5), "USA", "mobile"),
    (2, "u-2", _ts(1, 20), "UK", "desktop"),
    (3, "u-3", _ts(1, 31), "USA", "mobile"),
    (4, "u-4", _ts(2, 10), "UK", "tablet"),
    (5, "u-5", _ts(3, 1), "USA", None),
    (6, "u-6", _ts(1, 7), "USA", "mobile"),
    (7, "u-7", _ts(1, 15), "UK", "desktop"),
    (8, "u-8", _ts(2, 2), "USA", "mobile"),
    (9, "u-9", _ts(2, 20), "UK", "desktop"),
    (10, "u-10", None, "USA", "mobile"),
    (11, "u-11", _ts(1, 9), "UK", "mobile"),
]
ARMS = {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 2, 7: 2, 8: 2, 9: 2, 10: 2}
ORDERS = [
    (1, 1, _ts(1, 10), "100.00"), (2, 1, _ts(3, 2), "50.00"), (3, 3, _ts(2, 1), "30.00"),
    (4, 6, _ts(1, 8), "110.00"), (5, 6, _ts(1, 25), "22.00"), (6, 7, _ts(2, 14), "55.00"),
    (7, 8, _ts(1, 15), "44.00"), (8, 8, _ts(2, 3), "66.00"), (9, 10, _ts(2, 5), "990.00"),
    (10, 11, _ts(1, 12), "70.00"),
]
EVENTS = [
    (1, "view"), (1, "view"), (1, "add_to_cart"), (1, "checkout"), (1, "purchase"),
    (2, "view"), (3, "view"), (3, "purchase"), (4, "view"), (4, "add_to_cart"),
    (6, "view"), (6, "add_to_cart"), (6, "checkout"), (6, "purchase"),
    (7, "view"), (7, "purchase"), (9, "checkout"), (11, "view"),
]


class Shop:
    """The fixture as DataFrames with the stored tables' schemas."""

    def __init__(self, spark: SparkSession):
        loaded = dt.datetime(2024, 4, 1)
        self.users = spark.createDataFrame(
            [(u, uuid, reg, c, d, loaded) for u, uuid, reg, c, d in USERS], SCHEMAS["users"])
        self.groups = spark.createDataFrame(
            [(1, "control", "current", loaded), (2, "treatment", "new", loaded)], SCHEMAS["experiment_groups"])
        self.assignments = spark.createDataFrame(
            [(i + 1, u, g, EXPERIMENT, _ts(1, 1)) for i, (u, g) in enumerate(sorted(ARMS.items()))],
            SCHEMAS["user_assignments"])
        self.transactions = spark.createDataFrame(
            [(t, u, 1, d, 1, Decimal(a), f"s-{t}", d) for t, u, d, a in ORDERS], SCHEMAS["shop_transactions"])
        self.events = spark.createDataFrame(
            [(i + 1, u, e, 1, _ts(1, 1), f"e-{u}", _ts(1, 1)) for i, (u, e) in enumerate(EVENTS)],
            SCHEMAS["site_events"])
