"""Reading and appending the stored tables through JDBC (for example PostgreSQL).

Reads are split into parallel range queries on a numeric key, so a large
table is fetched by many executors instead of one connection. Connection
details come from the caller and are passed to Spark as options; they are
never logged. The JDBC driver jar must be on the cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitscope.sources.tables import SCHEMAS


def jdbc_options(url: str, table: str, user: str | None = None, password: str | None = None,
                 fetch_size: int = 10_000, extra: dict | None = None) -> dict[str, str]:
    """Options of one JDBC table; ``extra`` adds driver or session settings."""
    opts = {"url": url, "dbtable": table, "fetchsize": str(fetch_size)}
    if user is not None:
        opts["user"] = user
    if password is not None:
        opts["password"] = password
    opts.update({k: str(v) for k, v in (extra or {}).items()})
    return opts


def read_jdbc_table(spark: SparkSession, name: str, options: dict[str, str],
                    partition_column: str | None = None, bounds: tuple[int, int] | None = None,
                    num_partitions: int = 64) -> DataFrame:
    """Read one stored table over JDBC with its declared column types.

    With ``partition_column`` and ``bounds`` the read is split into
    ``num_partitions`` range queries (bounds only spread the ranges; no row is
    filtered out). Columns are cast to the declared schema, so the result can
    feed every job like the Parquet tables.
    """
    reader = spark.read.format("jdbc").options(**options)
    if partition_column and bounds:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(bounds[0])).option("upperBound", str(bounds[1]))
                  .option("numPartitions", str(num_partitions)))
    df = reader.load()
    schema = SCHEMAS[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def append_jdbc_table(df: DataFrame, options: dict[str, str], batch_size: int = 10_000) -> None:
    """Append rows to a JDBC table in batches from every partition."""
    df.write.format("jdbc").options(**options).option("batchsize", str(batch_size)).mode("append").save()
