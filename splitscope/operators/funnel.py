"""Conversion funnel: distinct members reaching each stage.

Events are the largest input and one visitor (a crawler) can own a large
share of them. They are reduced to one row of 0/1 stage flags per user with
map-side partial aggregation before the join to members, so the join and the
final count see at most one row per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitscope.operators.members import named_members, stage_flags

# Funnel stages in order: output column and the exact event_type it counts.
STAGES = {"views": "view", "add_to_cart": "add_to_cart", "checkout": "checkout", "purchases": "purchase"}
# Stage labels of the long form, in order, with the funnel column they read.
STAGE_ROWS = [("view", 1, "views"), ("add_to_cart", 2, "add_to_cart"),
              ("checkout", 3, "checkout"), ("purchase", 4, "purchases")]


def funnel_members(users: DataFrame, assignments: DataFrame, groups: DataFrame) -> DataFrame:
    """Distinct (experiment, user, group name) members."""
    return named_members(assignments, users, groups).select("experiment_name", "user_id", "group_name")


def conversion_funnel(fmembers: DataFrame, events: DataFrame, stages: dict[str, str] | None = None) -> DataFrame:
    """Distinct members with an event of each stage, per experiment and group name.

    ``stages`` maps output column -> exact event_type (default: the four shop
    stages). A group appears when at least one member has any event. Stage
    order and sessions are ignored, so a later stage can exceed an earlier one.
    """
    stages = stages or STAGES
    flags = stage_flags(events, stages)
    joined = fmembers.join(flags, "user_id")
    return joined.groupBy("experiment_name", "group_name").agg(
        *[F.sum(c).cast("long").alias(c) for c in stages])


def approx_conversion_funnel(fmembers: DataFrame, events: DataFrame, rsd: float = 0.01,
                             stages: dict[str, str] | None = None) -> DataFrame:
    """The funnel with HyperLogLog distinct counts per stage (relative deviation ``rsd``).

    Events are cut to distinct (user, event_type) pairs map-side before the
    join; the stage counts are sketch estimates, the set of rows is exact.
    """
    pairs = (events.where(F.col("user_id").isNotNull())
             .select("user_id", "event_type").distinct())
    joined = fmembers.join(pairs, "user_id")
    return joined.groupBy("experiment_name", "group_name").agg(
        *[F.approx_count_distinct(F.when(F.col("event_type") == t, F.col("user_id")), rsd).alias(c)
          for c, t in (stages or STAGES).items()])


def funnel_stages(funnel: DataFrame) -> DataFrame:
    """One row per stage with its share of the first stage (percent, unrounded)."""
    stage = F.explode(F.array(*[
        F.struct(F.lit(name).alias("stage"), F.lit(order).alias("stage_order"), F.col(col).alias("users"))
        for name, order, col in STAGE_ROWS]))
    rows = funnel.select("experiment_name", "group_name", "views", stage.alias("_s"))
    pct = F.when(F.col("views") == 0, F.lit(None).cast("double")) \
        .otherwise(F.col("_s.users") * 100.0 / F.col("views"))
    return rows.select("experiment_name", "group_name", F.col("_s.stage").alias("stage"),
                       F.col("_s.stage_order").cast("int").alias("stage_order"),
                       F.col("_s.users").cast("long").alias("users"), pct.alias("pct_of_first"))
