"""Reader for the raw storefront order feed.

The feed is read with a declared schema. Its ``transaction_date`` text comes
in three layouts; a line loads only when the whole text matches one of them
and names a real calendar date and time. Exact repeated lines are dropped;
lines that cannot load go to a quarantine output with the reason. A CSV line
with a number that doesn't parse counts as malformed and can't load either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from splitscope.sources.tables import SCHEMAS

FEED_COLUMNS = ["transaction_id", "user_name", "age", "country", "category", "total_amount",
                "payment_method", "transaction_date"]

# Accepted date layouts, whole string: yyyy-MM-dd HH:mm:ss, yyyy-MM-ddTHH:mm:ss, dd/MM/yyyy HH:mm.
_ISO = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})\z"
_DMY = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})\z"


def _part(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx).cast("int")


def parse_feed_timestamp(text: Column) -> Column:
    """Strictly parse a feed date text to TIMESTAMP_NTZ; NULL when it does not load."""
    iso = text.rlike(_ISO)
    dmy = text.rlike(_DMY)
    year = F.when(iso, _part(text, _ISO, 1)).when(dmy, _part(text, _DMY, 3))
    month = F.when(iso, _part(text, _ISO, 2)).when(dmy, _part(text, _DMY, 2))
    day = F.when(iso, _part(text, _ISO, 3)).when(dmy, _part(text, _DMY, 1))
    hour = F.when(iso, _part(text, _ISO, 4)).when(dmy, _part(text, _DMY, 4))
    minute = F.when(iso, _part(text, _ISO, 5)).when(dmy, _part(text, _DMY, 5))
    second = F.when(iso, _part(text, _ISO, 6)).when(dmy, F.lit(0))
    stamp = F.try_make_timestamp_ntz(year, month, day, hour, minute, second.cast("decimal(8,6)"))
    return F.when((iso | dmy) & (second < 60), stamp)


def split_feed(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loaded, quarantine) from raw feed rows.

    loaded: one row per distinct loadable line, transaction_date parsed.
    quarantine: the raw lines that failed, with ``reason`` and, for malformed ones, the
    fields as sent in ``fields`` (JSON text).
    """
    if "_malformed" not in raw.columns:
        raw = raw.withColumns({"_malformed": F.lit(""), "fields": F.lit(None).cast("string")})
    parsed = raw.select(*FEED_COLUMNS, "_malformed", "fields", parse_feed_timestamp(F.col("transaction_date")).alias("_ts"))
    reason = (F.when(F.col("_malformed") != "", F.concat(F.lit("malformed "), "_malformed"))
              .when(F.col("transaction_id").isNull(), "missing transaction_id")
              .when(F.col("transaction_date").isNull(), "missing transaction_date")
              .when(F.col("_ts").isNull(), "unparseable transaction_date"))
    tagged = parsed.withColumn("reason", reason)
    loaded = (tagged.where(F.col("reason").isNull())
              .select(*FEED_COLUMNS, "_ts").distinct()
              .select(*FEED_COLUMNS[:-1], F.col("_ts").alias("transaction_date")))
    quarantine = tagged.where(F.col("reason").isNotNull()).select(*FEED_COLUMNS, "reason", "fields")
    return loaded, quarantine


def typed_fields(texts: DataFrame) -> DataFrame:
    """Feed lines with all fields as text, cast to the feed's types.

    Adds ``_malformed``, the names of fields that hold something else, and for such
    lines ``fields``, the texts as JSON.
    """
    kinds = {f.name: f.dataType for f in SCHEMAS["order_feed"]}
    bad = F.concat_ws(", ", *[F.when(F.col(c).isNotNull() & F.col(c).try_cast(kinds[c]).isNull(), c) for c in FEED_COLUMNS])
    return texts.select(*[F.col(c).try_cast(kinds[c]).alias(c) for c in FEED_COLUMNS], bad.alias("_malformed"),
                        F.when(bad != "", F.to_json(F.struct(*FEED_COLUMNS))).alias("fields"))


def read_order_feed(spark: SparkSession, path: str, fmt: str = "parquet",
                    options: dict | None = None) -> tuple[DataFrame, DataFrame]:
    """Read the feed at ``path`` (Parquet or CSV with a header) and split it.

    Returns (loaded, quarantine) as in ``split_feed``.
    """
    reader = spark.read.schema(SCHEMAS["order_feed"])
    if fmt == "csv":
        reader = (reader.schema(", ".join(f"{f.name} string" for f in SCHEMAS["order_feed"])).option("header", "true").option("mode", "PERMISSIVE")
                  .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    lines = reader.format(fmt).load(path)
    return split_feed(typed_fields(lines) if fmt == "csv" else lines)
