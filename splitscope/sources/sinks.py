"""Writers for stored tables and result files.

All writers take an explicit target path; the data is written by the
executors through Spark's file commit protocol, never through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_rows(batch: DataFrame, path: str) -> None:
    """Append ``batch`` to the Parquet table at ``path``; existing files are untouched."""
    batch.write.mode("append").parquet(path)


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace the Parquet table at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def write_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Write ``df`` partitioned by ``partition_col``, replacing only the partitions it holds.

    Dynamic partition overwrite: a rerun for the same partition value replaces
    that partition's rows and leaves every other partition as it was.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def to_json_lines(df: DataFrame) -> DataFrame:
    """One JSON object per row in column ``json``; NULL fields are written as null."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("json"))


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON lines (one object per row) into the folder ``path``."""
    to_json_lines(df).write.mode("overwrite").text(path)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON-lines text files back as a ``json`` string column."""
    return spark.read.text(path).withColumnRenamed("value", "json")
