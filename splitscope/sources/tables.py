"""Declared schemas of the stored tables and readers that apply them.

Reading with a declared schema (never an inferred one) keeps column types
stable across files and lets Catalyst prune columns and push filters into the
Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(10, 2)

SCHEMAS: dict[str, T.StructType] = {
    "experiment_groups": T.StructType([
        T.StructField("group_id", T.LongType()),
        T.StructField("group_name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("created_at", _TS),
    ]),
    "users": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("user_uuid", T.StringType()),
        T.StructField("registration_date", _TS),
        T.StructField("country", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("created_at", _TS),
    ]),
    "user_assignments": T.StructType([
        T.StructField("assignment_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("group_id", T.LongType()),
        T.StructField("experiment_name", T.StringType()),
        T.StructField("assigned_at", _TS),
    ]),
    "products": T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", _MONEY),
        T.StructField("created_at", _TS),
    ]),
    "shop_transactions": T.StructType([
        T.StructField("transaction_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("transaction_date", _TS),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("total_amount", _MONEY),
        T.StructField("session_id", T.StringType()),
        T.StructField("created_at", _TS),
    ]),
    "site_events": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("event_timestamp", _TS),
        T.StructField("session_id", T.StringType()),
        T.StructField("created_at", _TS),
    ]),
    "order_feed": T.StructType([
        T.StructField("transaction_id", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("transaction_date", T.StringType()),
    ]),
}


def table_path(base: str, name: str) -> str:
    """Location of a stored table: ``<base>/<name>.parquet``."""
    return os.path.join(base, f"{name}.parquet")


# Columns a table may be partitioned by on disk (see ``write_partitioned``): analyses of one
# experiment then read only that experiment's files.
PARTITION_COLUMNS: dict[str, tuple[str, ...]] = {"user_assignments": ("experiment_name",)}


def _read_schema(name: str) -> T.StructType:
    """The declared schema with partition columns last, as Spark expects them.

    Columns are matched by name, so the same schema reads a flat table too.
    """
    schema = SCHEMAS[name]
    parts = PARTITION_COLUMNS.get(name, ())
    return T.StructType([f for f in schema.fields if f.name not in parts] + [schema[p] for p in parts])


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table, flat or partitioned, with its declared schema and column order."""
    df = spark.read.schema(_read_schema(name)).parquet(table_path(base, name))
    return df.select(*SCHEMAS[name].fieldNames())


def write_partitioned(df: DataFrame, base: str, name: str) -> None:
    """Store a table under ``base`` in its partitioned layout (flat when it has none).

    ``maxRecordsPerFile`` keeps a dominant partition value (one large
    experiment) from producing one oversized file per task.
    """
    writer = df.select(*SCHEMAS[name].fieldNames()).write.mode("overwrite").option("maxRecordsPerFile", 5_000_000)
    parts = PARTITION_COLUMNS.get(name, ())
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(table_path(base, name))


class ShopTables:
    """Lazy accessors for the stored tables under one folder.

    Each property builds a fresh scan; nothing is read until an action runs.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @property
    def users(self) -> DataFrame:
        return self.read("users")

    @property
    def groups(self) -> DataFrame:
        return self.read("experiment_groups")

    @property
    def assignments(self) -> DataFrame:
        return self.read("user_assignments")

    @property
    def products(self) -> DataFrame:
        return self.read("products")

    @property
    def transactions(self) -> DataFrame:
        return self.read("shop_transactions")

    @property
    def events(self) -> DataFrame:
        return self.read("site_events")

    @property
    def feed(self) -> DataFrame:
        return self.read("order_feed")
