"""Judge the experiment tests by redrawing the members that the shop really has.

Members with equal revenue are interchangeable, so they are counted first: redrawing
needs only how many members bring each amount. The amounts are dealt to blocks of
limited size, and every task redraws one block. How many of a redraw's members fall
into a block follows from halving the blocks again and again, with the same random
numbers in every task. Results therefore equal those of one large draw.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitscope.operators.experiment import CONTROL, welch_columns, ztest_columns
from splitscope.session import reliable_checkpoint

#: Different amounts in a block, on average.
BLOCK_AMOUNTS = 4096
#: Redraws made at once within a task; bounds its memory.
AT_ONCE = 128
_ARM = ("experiment_name", "group_name")
_HALF = ("users", "buyers", "total", "squares")


def random_numbers(*key: object) -> np.random.Generator:
    """The same generator for the same key in every task and every attempt."""
    return np.random.Generator(np.random.PCG64([zlib.crc32(repr(part).encode()) for part in key]))


def revenue_blocks(metrics: DataFrame) -> DataFrame:
    """``experiment_name, group_name, block, amounts``: members counted by revenue in cents (NULL as 0) and conversion.

    ``amounts`` holds (cents, converted, n); ``sizes`` the members of all the group's blocks.
    """
    cents = F.coalesce(F.col("total_revenue") * 100, F.lit(0)).cast("double")
    counted = reliable_checkpoint(metrics.groupBy(*_ARM, cents.alias("cents"), F.col("converted").cast("double").alias("converted")).agg(
        F.count(F.lit(1)).alias("n")))
    largest = counted.groupBy(*_ARM).count().agg(F.max("count")).first()[0] or 1
    blocks = 1 << max(0, int(np.ceil(np.log2(largest / BLOCK_AMOUNTS))))
    dealt = counted.groupBy(*_ARM, F.pmod(F.xxhash64("cents", "converted"), F.lit(blocks)).cast("int").alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("cents", "converted", "n"))).alias("amounts"), F.sum("n").alias("size"))
    sizes = dealt.groupBy(*_ARM).agg(F.map_from_entries(F.collect_list(F.struct("block", "size"))).alias("found"))
    filled = F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda b: F.coalesce(F.try_element_at("found", b), F.lit(0)))
    return dealt.drop("size").join(sizes.select(*_ARM, filled.alias("sizes")), list(_ARM))


def drawn_in_block(sizes: np.ndarray, block: int, draws: int, *key: object) -> np.ndarray:
    """How many members each of ``draws`` redraws takes from ``block``, if it takes as many as all blocks hold."""
    low, high = 0, len(sizes)
    taken = np.full(draws, int(sizes.sum()), np.int64)
    while high - low > 1:
        middle, whole = (low + high) // 2, sizes[low:high].sum()
        share = sizes[low:middle].sum() / whole if whole else 0.0
        left = random_numbers(*key, low, high).binomial(taken, share)
        if block < middle:
            taken, high = left, middle
        else:
            taken, low = taken - left, middle
    return taken


def redrawn_totals(blocks: DataFrame, draws: int) -> DataFrame:
    """``experiment_name, group_name, draw, total``: revenue in cents of each group redrawn with replacement."""
    def redraw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                cents = np.array([a["cents"] for a in row.amounts])
                n = np.array([a["n"] for a in row.amounts], float)
                key = (row.experiment_name, row.group_name)
                taken = drawn_in_block(np.asarray(row.sizes), row.block, draws, *key)
                numbers = random_numbers(*key, "block", row.block)
                totals = [numbers.multinomial(taken[at:at + AT_ONCE], n / n.sum()) @ cents for at in range(0, draws, AT_ONCE)]
                yield pd.DataFrame({"experiment_name": key[0], "group_name": key[1], "totals": [np.concatenate(totals)]})

    found = blocks.mapInPandas(redraw, "experiment_name string, group_name string, totals array<double>")
    return found.select(*_ARM, F.posexplode("totals").alias("draw", "total")).groupBy(*_ARM, "draw").agg(F.sum("total").alias("total"))


def revenue_lift_interval(metrics: DataFrame, control: str = CONTROL, draws: int = 2000, level: float = 0.95) -> DataFrame:
    """Every group's mean revenue against control's, with a bootstrap interval of the difference.

    Members who bought nothing count as 0. The interval needs no normal distribution,
    so it holds for skewed revenue. Groups are told apart by name; experiments without
    ``control`` have no rows.
    """
    blocks = reliable_checkpoint(revenue_blocks(metrics))
    amounts = blocks.select(*_ARM, F.inline("amounts"))
    whole = amounts.groupBy(*_ARM).agg(F.sum("n").alias("n"), F.sum(F.col("cents") * F.col("n")).alias("total"))
    redrawn = redrawn_totals(blocks, draws).join(whole.select(*_ARM, "n"), list(_ARM))

    def against_control(means: DataFrame, *by: str) -> DataFrame:
        means = means.select(*_ARM, *by, (F.col("total") / F.col("n") / 100).alias("mean"))
        base = means.where(F.col("group_name") == control).select("experiment_name", *by, F.col("mean").alias("base"))
        return means.where(F.col("group_name") != control).join(base, ["experiment_name", *by]).withColumn(
            "difference", F.col("mean") - F.col("base"))

    tails = [(1 - level) / 2, (1 + level) / 2]
    bounds = against_control(redrawn, "draw").groupBy(*_ARM).agg(F.percentile("difference", F.array(*map(F.lit, tails))).alias("bounds"))
    return against_control(whole).join(bounds, list(_ARM)).select(
        *_ARM, F.col("base").alias("control_avg_revenue"), F.col("mean").alias("group_avg_revenue"), "difference",
        F.col("bounds")[0].alias("ci_lower"), F.col("bounds")[1].alias("ci_upper"))


def random_halves(blocks: DataFrame, splits: int) -> DataFrame:
    """Counts and revenue sums of both halves (``a_``, ``b_``) of each random split of an experiment's members.

    Revenue is in cents less ``middle``, the experiment's rounded mean, which keeps sums of squares exact.
    """
    names = [f"{half}_{what}" for half in "ab" for what in _HALF]

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                n = np.array([a["n"] for a in row.amounts], np.int64)
                cents = np.array([a["cents"] for a in row.amounts]) - row.middle
                each = np.stack([np.ones(len(n)), [a["converted"] for a in row.amounts], cents, cents**2], 1)
                numbers, sums = random_numbers(row.experiment_name, "halves", row.block), []
                for at in range(0, splits, AT_ONCE):
                    heads = numbers.binomial(n, 0.5, (min(AT_ONCE, splits - at), len(n)))
                    sums.append(np.hstack([heads @ each, (n - heads) @ each]))
                out = pd.DataFrame(np.concatenate(sums), columns=names)
                yield out.assign(experiment_name=row.experiment_name, middle=row.middle, split=range(splits))

    schema = "experiment_name string, middle double, split int, " + ", ".join(f"{name} double" for name in names)
    amounts = blocks.select("experiment_name", F.inline("amounts"))
    middle = amounts.groupBy("experiment_name").agg(F.rint(F.sum(F.col("cents") * F.col("n")) / F.sum("n")).alias("middle"))
    return blocks.join(middle, "experiment_name").mapInPandas(split, schema).groupBy("experiment_name", "middle", "split").agg(
        *[F.sum(name).alias(name) for name in names])


def aa_validation(metrics: DataFrame, splits: int = 1000, control: str = CONTROL, alpha: float = 0.05) -> DataFrame:
    """How often each test sees a difference between random halves of an experiment's control members.

    There is none to see, so a trustworthy test does so in a share of about ``alpha`` of the splits.
    """
    blocks = reliable_checkpoint(revenue_blocks(metrics.where(F.col("group_name") == control)))
    halves = random_halves(blocks, splits)
    n = {half: F.col(f"{half}_users") for half in "ab"}

    def mean(half: str) -> Column:
        return F.when(n[half] > 0, (F.col(f"{half}_total") / n[half] + F.col("middle")) / 100)

    def variance(half: str) -> Column:
        squares = F.col(f"{half}_squares")
        left = squares - F.col(f"{half}_total") ** 2 / n[half]
        return F.when(n[half] > 1, F.when(left <= 1e-13 * squares, 0.0).otherwise(left / (n[half] - 1) / 10000))  # what rounding leaves

    moments = halves.select("experiment_name", *n.values(), "a_buyers", "b_buyers", *[f(h).alias(f"{h}_{f.__name__}") for h in "ab" for f in (mean, variance)])
    conversion = ztest_columns(*n.values(), F.col("a_buyers"), F.col("b_buyers"), alpha)["p_value"]
    revenue = welch_columns(*n.values(), *[F.col(f"{h}_{what}") for what in ("mean", "variance") for h in "ab"], alpha)["p_value"]
    tests = moments.select("experiment_name", (n["a"] + n["b"]).cast("long").alias("control_users"), F.explode(
        F.create_map(F.lit("conversion"), conversion, F.lit("revenue"), revenue)).alias("test_name", "p_value"))
    return tests.groupBy("experiment_name", "test_name", "control_users").agg(
        F.avg((F.col("p_value") < alpha).cast("double")).alias("false_positive_rate")).select(
        "experiment_name", "test_name", "control_users", "false_positive_rate")
