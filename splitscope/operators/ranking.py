"""Ordered positions and exact quantiles without a whole group in one task.

A ``Window.partitionBy(group).orderBy(key)`` puts every row of a group in one
task; for an experiment arm or a whole table that is unbounded. Instead:

1. range-partition the rows on (group keys, order keys) into a fixed number of
   slices, so each slice holds a contiguous, balanced piece of the order;
2. count rows (and sum any running columns) per slice and group - a table of
   at most ``slices + groups`` rows - and turn it into offsets with a window
   over that small table;
3. number rows inside each slice with a window partitioned by the slice, and
   add the offsets.

An explicit slice count stops adaptive execution from coalescing the range
partitions, and the sliced rows are checkpointed once, so slice numbers are
the same in both passes even after a lost executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from splitscope.session import reliable_checkpoint


def _slices(df: DataFrame, slices: int | None) -> int:
    if slices:
        return int(slices)
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, cond).drop(*[f"_r_{k}" for k in keys])


def ordered_positions(df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str],
                      position_col: str = "position", start: int = 1,
                      sums: dict[str, str] | None = None, slices: int | None = None) -> DataFrame:
    """Add a dense 1-based (or ``start``-based) position within ``partition_cols``.

    Rows are ordered by ``order_cols`` ascending (NULLs first); ties keep an
    arbitrary but consistent order. ``sums`` maps an input column to an output
    column holding its running total up to and including the row. The offsets
    table has at most ``slices + number of partition keys`` rows, so
    ``partition_cols`` should have few distinct values (experiments, arms).
    """
    sums = dict(sums or {})
    pcols = list(partition_cols)
    keys = pcols + list(order_cols)
    n = _slices(df, slices)
    # Both passes below must see the same slice for every row; range bounds come
    # from sampling, so the slice assignment is checkpointed once.
    staged = reliable_checkpoint(
        df.repartitionByRange(n, *keys).withColumn("_slice", F.spark_partition_id()))

    seg_aggs = [F.count("*").alias("_cnt")] + [F.sum(F.col(c)).alias(f"_tot_{i}")
                                                 for i, c in enumerate(sums)]
    seg = staged.groupBy("_slice", *pcols).agg(*seg_aggs)
    before = Window.partitionBy(*pcols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    seg = seg.select(
        "_slice", *pcols,
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_cnt_before"),
        *[F.coalesce(F.sum(f"_tot_{i}").over(before), F.lit(0)).alias(f"_tot_before_{i}")
          for i, _ in enumerate(sums)])

    local = Window.partitionBy("_slice", *pcols).orderBy(*keys)
    running = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = staged.withColumn("_local", F.row_number().over(local))
    for i, c in enumerate(sums):
        numbered = numbered.withColumn(f"_run_{i}", F.sum(F.col(c)).over(running))

    joined = _null_safe_join(numbered, seg, ["_slice", *pcols])
    out = joined.withColumn(position_col,
                            (F.col("_cnt_before") + F.col("_local") + F.lit(start - 1)).cast("long"))
    for i, (c, target) in enumerate(sums.items()):
        out = out.withColumn(target, F.col(f"_tot_before_{i}") + F.col(f"_run_{i}"))
    drop = ["_slice", "_local", "_cnt_before"] + [f"_run_{i}" for i in range(len(sums))] \
        + [f"_tot_before_{i}" for i in range(len(sums))]
    return out.drop(*drop)


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                    levels: dict[str, float], tiebreak_cols: Sequence[str] | None = None,
                    slices: int | None = None) -> DataFrame:
    """Exact linear-interpolation quantiles of ``value_col`` per group.

    For n non-NULL values and level q, take position h = (n - 1) q from 0 and
    interpolate between the values at floor(h) and ceil(h). Values are ranked
    with ``ordered_positions``; only the two needed positions per level are
    joined back, so no group's values are held in memory at once. Output: one
    row per group with a column per entry of ``levels`` and ``n``.

    Equal values are ordered by ``tiebreak_cols`` (a unique key of the rows,
    or a generated row id when omitted), so a value shared by a large share of
    the rows is spread over several range slices instead of filling one.
    """
    gcols = list(group_cols)
    ties = [F.col(c) for c in tiebreak_cols] if tiebreak_cols else [F.monotonically_increasing_id()]
    vals = df.where(F.col(value_col).isNotNull()).select(
        *gcols, F.col(value_col).cast("double").alias("_v"),
        *[t.alias(f"_tie_{i}") for i, t in enumerate(ties)])
    counts = vals.groupBy(*gcols).agg(F.count("*").alias("n"))
    level_rows = F.explode(F.array(*[F.struct(F.lit(name).alias("_level"), F.lit(float(q)).alias("_q"))
                                     for name, q in levels.items()]))
    wanted = counts.select(*gcols, "n", level_rows.alias("_lv")).select(
        *gcols, "n", "_lv._level", "_lv._q")
    h = (F.col("n") - 1).cast("double") * F.col("_q")
    wanted = wanted.select(*gcols, "n", "_level", (F.floor(h) + 1).cast("long").alias("_lo"),
                           (F.ceil(h) + 1).cast("long").alias("_hi"),
                           (h - F.floor(h)).alias("_frac"))
    needed = wanted.select(*gcols, F.explode(F.array_distinct(F.array("_lo", "_hi"))).alias("position"))
    needed = needed.distinct()
    ranked = ordered_positions(vals, gcols, ["_v", *[f"_tie_{i}" for i in range(len(ties))]], slices=slices)
    # needed has at most 2 rows per group and level.
    picked = _null_safe_join(ranked, needed, [*gcols, "position"])
    # One pass over the ranked rows: the picked values of a group form a map of at
    # most two entries per level, from which both neighbours are read.
    by_position = picked.groupBy(*gcols).agg(
        F.map_from_entries(F.collect_list(F.struct("position", "_v"))).alias("_at"))
    result = _null_safe_join(wanted, by_position, gcols).select(
        *gcols, "n", "_level", "_frac", F.element_at("_at", F.col("_lo")).alias("_v_lo"),
        F.element_at("_at", F.col("_hi")).alias("_v_hi"))
    value = F.col("_v_lo") + (F.col("_v_hi") - F.col("_v_lo")) * F.col("_frac")
    pivot = result.groupBy(*gcols, "n").agg(
        *[F.max(F.when(F.col("_level") == F.lit(name), value)).alias(name) for name in levels])
    return pivot
