"""Result shapes and decisions: test summaries, revenue impact, rollout verdicts, advice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitscope.functions.stats import null_double
from splitscope.operators.experiment import CONTROL, TREATMENT


def test_results(ztest: DataFrame, welch: DataFrame) -> DataFrame:
    """Both tests per experiment in one shape: one 'conversion' and one 'revenue' row."""
    conv = ztest.select(
        "experiment_name", F.lit("conversion").alias("metric"),
        F.col("control_conversion_rate").alias("control_value"),
        F.col("treatment_conversion_rate").alias("treatment_value"), "lift_percentage",
        F.col("z_statistic").alias("test_statistic"), "p_value",
        F.col("statistically_significant").alias("is_significant"), "ci_lower", "ci_upper",
        null_double().alias("effect_size"))
    rev = welch.select(
        "experiment_name", F.lit("revenue").alias("metric"),
        F.col("control_avg_revenue").alias("control_value"),
        F.col("treatment_avg_revenue").alias("treatment_value"), "lift_percentage",
        F.col("t_statistic").alias("test_statistic"), "p_value",
        F.col("statistically_significant").alias("is_significant"),
        null_double().alias("ci_lower"), null_double().alias("ci_upper"), F.col("cohens_d").alias("effect_size"))
    both = conv.unionByName(rev)
    return both.select("experiment_name", "metric", "control_value", "treatment_value", "lift_percentage",
                       (F.col("treatment_value") - F.col("control_value")).alias("absolute_difference"),
                       "test_statistic", "p_value", "is_significant", "ci_lower", "ci_upper", "effect_size")


def revenue_impact(revenue_groups: DataFrame, metrics: DataFrame) -> DataFrame:
    """Gap in rounded revenue per buyer, times treatment users and times all users."""
    arms = revenue_groups.groupBy("experiment_name").agg(
        F.max(F.when(F.col("group_name") == CONTROL, F.col("avg_revenue_per_user"))).alias("_c"),
        F.max(F.when(F.col("group_name") == TREATMENT, F.col("avg_revenue_per_user"))).alias("_t"),
        F.max(F.when(F.col("group_name") == TREATMENT, F.col("users"))).alias("treatment_users"))
    totals = metrics.groupBy("experiment_name").agg(F.count("*").alias("total_users"))
    gap = F.col("_t") - F.col("_c")
    return (arms.where(F.col("_c").isNotNull() & F.col("_t").isNotNull())
            .join(totals, "experiment_name")
            .select("experiment_name", gap.alias("gap"), "treatment_users", "total_users",
                    (gap * F.col("treatment_users")).alias("impact_treatment_users"),
                    (gap * F.col("total_users")).alias("impact_all_users")))


def _verdict(sig, lift):
    return F.when(sig & (lift > 0), "positive").when(sig, "negative").otherwise("inconclusive")


def rollout_decision(ztest: DataFrame, welch: DataFrame) -> DataFrame:
    """Report rule, notebook rule and per-metric verdicts per experiment."""
    z = ztest.select("experiment_name", F.col("statistically_significant").alias("_zs"),
                     F.col("lift_percentage").alias("_zl"))
    w = welch.select("experiment_name", F.col("statistically_significant").alias("_ws"),
                     F.col("lift_percentage").alias("_wl"))
    j = z.join(w, "experiment_name")
    zs, zl = F.col("_zs"), F.col("_zl")
    return j.select(
        "experiment_name",
        F.when(zs & (zl > 0), "RECOMMEND ROLLOUT").otherwise("DO NOT ROLLOUT").alias("report_decision"),
        F.when(zs & (zl > 2), "recommend").when(zs & (zl < -2), "reject").otherwise("inconclusive")
         .alias("notebook_decision"),
        _verdict(zs, zl).alias("conversion_verdict"),
        _verdict(F.col("_ws"), F.col("_wl")).alias("revenue_verdict"))


def recommendations(ztest: DataFrame, welch: DataFrame, moments: DataFrame, sample_size: DataFrame,
                    retention_lift: DataFrame, small_sample_rows: int = 1000) -> DataFrame:
    """One row per advice rule that fires, per experiment and rule set, in rule order.

    ``moments`` has the sizes n_all and n_c per experiment, ``sample_size`` has
    required_sample_size; ``retention_lift``
    has retention_diff per experiment (missing means the rule cannot fire).
    """
    sizes = moments.select("experiment_name", F.col("n_all").alias("_n"), F.col("n_c").alias("_n_c"))
    base = (ztest.select("experiment_name", F.col("statistically_significant").alias("_zs"),
                         F.col("lift_percentage").alias("_zl"))
            .join(welch.select("experiment_name", F.col("statistically_significant").alias("_ws"),
                               F.col("lift_percentage").alias("_wl")), "experiment_name")
            .join(sizes, "experiment_name")
            .join(sample_size.select("experiment_name", F.col("required_sample_size").alias("_req")),
                  "experiment_name", "left")
            .join(retention_lift.select("experiment_name", F.col("retention_diff").alias("_diff")),
                  "experiment_name", "left"))
    zs, zl, ws, wl = F.col("_zs"), F.col("_zl"), F.col("_ws"), F.col("_wl")
    report = F.array(
        F.when(F.col("_n") < small_sample_rows, "small_sample"),
        F.when(zs & (zl > 0), "conversion_up").when(zs, "conversion_down").otherwise("conversion_flat"),
        F.when(ws, "revenue_significant").otherwise("revenue_flat"),
        F.when(~zs & ~ws, "next_steps"))
    notebook = F.array(
        F.when(~zs, "extend_test"), F.when(~zs, "analyse_segments"),
        F.when(ws & (wl > 5), "prioritise_rollout").when(ws & (wl < 0), "investigate_revenue"),
        F.when(F.col("_req").isNotNull() & (F.col("_n_c") < F.col("_req")), "insufficient_sample"),
        F.when(F.col("_diff").isNotNull() & (F.abs(F.col("_diff")) > 10), "investigate_retention"))
    sets = F.explode(F.array(
        F.struct(F.lit("report").alias("rule_set"), F.array_compact(report).alias("rules")),
        F.struct(F.lit("notebook").alias("rule_set"), F.array_compact(notebook).alias("rules"))))
    per_set = base.select("experiment_name", sets.alias("_s"))
    return per_set.select("experiment_name", F.col("_s.rule_set").alias("rule_set"),
                          F.posexplode(F.col("_s.rules")).alias("_pos", "rule")) \
        .select("experiment_name", "rule_set", (F.col("_pos") + 1).cast("int").alias("position"), "rule")


def scorecard(ztest: DataFrame, welch: DataFrame, retention_lift: DataFrame) -> DataFrame:
    """Conversion, revenue-per-user and retention rows per experiment present in the z-test."""
    conv = ztest.select("experiment_name", F.lit("Conversion Rate").alias("metric"),
                        F.col("control_conversion_rate").alias("control_value"),
                        F.col("treatment_conversion_rate").alias("treatment_value"),
                        F.col("lift_percentage").alias("lift"), "p_value",
                        F.col("statistically_significant").alias("significant"))
    rev = ztest.select("experiment_name").join(welch, "experiment_name").select(
        "experiment_name", F.lit("Revenue per User").alias("metric"),
        F.col("control_avg_revenue").alias("control_value"),
        F.col("treatment_avg_revenue").alias("treatment_value"),
        F.col("lift_percentage").alias("lift"), "p_value",
        F.col("statistically_significant").alias("significant"))
    ret = ztest.select("experiment_name").join(retention_lift, "experiment_name", "left").select(
        "experiment_name", F.lit("Avg Retention").alias("metric"),
        F.col("control_avg_retention").alias("control_value"),
        F.col("treatment_avg_retention").alias("treatment_value"),
        F.col("retention_diff").alias("lift"), null_double().alias("p_value"),
        F.lit(None).cast("boolean").alias("significant"))
    return conv.unionByName(rev).unionByName(ret)
