"""Whether experiments' results can be trusted: their split, their assignment rows, and each other's influence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitscope.functions.stats import two_sided_normal_p
from splitscope.operators.experiment import CONTROL, TREATMENT


def checked_assignments(assignments: DataFrame, users: DataFrame, groups: DataFrame) -> DataFrame:
    """Assignment rows of named experiments with ``group_name`` and ``reason``, which says why a row can't be used."""
    known = users.select("user_id").where("user_id IS NOT NULL").withColumn("_user", F.lit(True))
    named = groups.select("group_id", "group_name").withColumn("_group", F.lit(True))
    reason = (F.when(F.col("user_id").isNull(), "no user").when(F.col("_user").isNull(), "unknown user")
              .when(F.col("group_id").isNull(), "no group").when(F.col("_group").isNull(), "unknown group"))
    return (assignments.where("experiment_name IS NOT NULL").join(named, "group_id", "left").join(known, "user_id", "left")
            .select(*assignments.columns, "group_name", reason.alias("reason")))


def experiment_health_check(checked: DataFrame, treatment_share: float = 0.5, control: str = CONTROL,
                            treatment: str = TREATMENT) -> DataFrame:
    """Unusable rows, users in several groups and a chi-square test of the split, from ``checked_assignments``.

    ``treatment_share`` is the planned share of treatment among both arms.
    """
    if not 0 < treatment_share < 1:
        raise ValueError("treatment_share must lie strictly between 0 and 1")
    usable = F.col("reason").isNull()
    places = checked.groupBy("experiment_name", "user_id", F.when(usable, F.col("group_id")).alias("group_id"), usable.alias("usable")).agg(
        F.count(F.lit(1)).alias("rows"), F.first("group_name").alias("group_name"))
    users = places.groupBy("experiment_name", "user_id").agg(
        F.sum("rows").alias("rows"), F.sum(F.when(~F.col("usable"), F.col("rows"))).alias("unusable"), F.count_if("usable").alias("groups"),
        *[F.count_if(F.col("usable") & (F.col("group_name") == name)).alias(arm) for arm, name in (("c", control), ("t", treatment))])
    found = users.groupBy("experiment_name").agg(
        F.sum("rows").alias("assignment_rows"), F.coalesce(F.sum("unusable"), F.lit(0)).alias("unusable_rows"),
        F.count_if(F.col("groups") > 1).alias("mixed_users"), F.sum("c").alias("control_users"), F.sum("t").alias("treatment_users"))
    n = (F.col("control_users") + F.col("treatment_users")).cast("double")
    s = F.lit(float(treatment_share))
    found = found.withColumn("chi_square", F.when(n > 0, (F.col("treatment_users") - n * s) ** 2 / (n * s * (1 - s))))
    found = found.withColumn("p_value", two_sided_normal_p(F.sqrt("chi_square")))
    return found.withColumn("split_mismatch", F.col("p_value") < 0.05)


def experiment_interactions(metrics: DataFrame, control: str = CONTROL, treatment: str = TREATMENT) -> DataFrame:
    """For pairs of experiments that share users: does one's conversion effect depend on the other's arm?

    Each user's experiments are gathered in one short list, from which the pairs are
    made, so members are never joined with themselves. ``metrics`` are rows of
    ``user_metrics``. Pairs need users in all four cells; several pairs aren't
    corrected for.
    """
    arms = metrics.where(F.col("group_name").isin(control, treatment)).groupBy("user_id", "experiment_name").agg(
        F.bool_or(F.col("group_name") == control).alias("c"), F.bool_or(F.col("group_name") == treatment).alias("t"),
        F.max("converted").alias("converted"))
    users = arms.groupBy("user_id").agg(F.max("converted").alias("x"), F.sort_array(F.collect_list(
        F.struct("experiment_name", "c", "t"))).alias("all"))  # one entry per experiment
    pairs = (users.where(F.size("all") > 1).select("x", "all", F.posexplode("all").alias("at", "a"))
             .select("x", "a", F.explode(F.slice("all", F.col("at") + 2, F.size("all"))).alias("b")))
    cells = [(i, j) for i in "ct" for j in "ct"]
    counts = [F.count(F.lit(1)).alias("shared_users")]
    for i, j in cells:
        inside = F.col(f"a.{i}") & F.col(f"b.{j}")
        counts += [F.count_if(inside).alias(f"n_{i}{j}"), F.count_if(inside & (F.col("x") == 1)).alias(f"x_{i}{j}")]
    found = pairs.groupBy(F.col("a.experiment_name").alias("experiment_a"), F.col("b.experiment_name").alias("experiment_b")).agg(*counts)
    found = found.where(" AND ".join(f"n_{i}{j} > 0" for i, j in cells))
    p = {i + j: F.col(f"x_{i}{j}") / F.col(f"n_{i}{j}") for i, j in cells}
    se = F.sqrt(sum(((p[k] * (1 - p[k])) / F.col(f"n_{k}") for k in p), F.lit(0.0)))
    found = found.select("experiment_a", "experiment_b", "shared_users", (p["tc"] - p["cc"]).alias("effect_in_control"),
                         (p["tt"] - p["ct"]).alias("effect_in_treatment"), se.alias("se"))
    found = found.withColumn("interaction", F.col("effect_in_treatment") - F.col("effect_in_control"))
    found = found.withColumn("z_statistic", F.when(F.col("se") == 0, 0.0).otherwise(F.col("interaction") / F.col("se")))
    found = found.withColumn("p_value", F.when(F.col("se") == 0, 1.0).otherwise(two_sided_normal_p(F.col("z_statistic"))))
    return found.withColumn("significant", F.col("p_value") < 0.05).drop("se")
