"""Experiment metrics and significance tests.

``user_metrics`` is the base table: one row per experiment member with its
transaction count, revenue and a converted flag. Everything else reduces it
with one conditional aggregate per experiment (group sizes, conversions,
revenue moments) and evaluates the test formulas on those few rows, so the
statistics never move user rows to the driver or to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitscope.functions.stats import (
    CI_Z, Z_ALPHA_HALF, Z_POWER, detectable_effect, normal_quantile, power_at, r2, required_sample_size,
    null_double, safe_ratio, two_sided_normal_p, two_sided_t_p)
from splitscope.operators.members import members, user_transaction_totals
from splitscope.operators.ranking import ordered_positions

CONTROL = "control"
TREATMENT = "treatment"


def user_metrics(users: DataFrame, assignments: DataFrame, groups: DataFrame,
                 transactions: DataFrame) -> DataFrame:
    """One row per member: group, country, device, transaction_count, total_revenue, converted.

    Transactions of any date count, each transaction_id once. total_revenue is
    NULL for a member without transactions (or with only NULL amounts).
    """
    m = members(assignments, users, groups, user_columns=("country", "device_type"))
    totals = user_transaction_totals(transactions).drop("first_purchase_date")
    joined = m.join(totals, "user_id", "left")
    return joined.select(
        "experiment_name", "user_id", "group_id", "group_name", "country", "device_type",
        F.coalesce(F.col("transaction_count"), F.lit(0)).cast("long").alias("transaction_count"),
        F.col("total_revenue").cast("decimal(20,2)").alias("total_revenue"),
        F.when(F.col("transaction_count") > 0, 1).otherwise(0).cast("int").alias("converted"))


def conversion_by_group(metrics: DataFrame) -> DataFrame:
    """Users, conversions and conversion rate (percent, 2 decimals) per experiment and group name."""
    agg = (metrics.groupBy("experiment_name", "group_name")
           .agg(F.count("*").alias("users"), F.sum("converted").cast("long").alias("conversions")))
    return agg.withColumn("conversion_rate", r2(F.col("conversions") / F.col("users") * 100.0))


def revenue_by_group(metrics: DataFrame) -> DataFrame:
    """Users, total revenue, and mean and deviation of revenue per buyer (2 decimals)."""
    rev = F.col("total_revenue").cast("double")
    return (metrics.groupBy("experiment_name", "group_name")
            .agg(F.count("*").alias("users"),
                 F.coalesce(F.sum("total_revenue"), F.lit(0)).alias("_total"),
                 F.avg(rev).alias("_avg"),
                 F.stddev_samp(rev).alias("_std"))
            .select("experiment_name", "group_name", "users",
                    r2(F.col("_total")).alias("total_revenue"),
                    r2(F.col("_avg")).alias("avg_revenue_per_user"),
                    r2(F.col("_std")).alias("std_revenue")))


def _arm(name: str) -> Column:
    return F.col("group_name") == F.lit(name)


def _mean_revenue(arm: Column) -> Column:
    """Zero-filled mean revenue of an arm, NULL if it is empty.

    Cents are summed exactly and divided once, so that arms of equal revenues have equal means.
    """
    cents = F.coalesce(F.sum(F.when(arm, F.col("total_revenue"))) * 100, F.lit(0)).cast("double")
    return F.when(F.count_if(arm) > 0, cents / F.count_if(arm) / 100.0)


def group_moments(metrics: DataFrame, by: Sequence[str] = ("experiment_name",),
                  control: str = CONTROL, treatment: str = TREATMENT) -> DataFrame:
    """Per ``by`` key: sizes, conversions and zero-filled revenue moments of both arms.

    One aggregate feeds every test: n_c, n_t, x_c, x_t, mean and sample variance of
    revenue (NULL taken as 0), and the total row count.
    """
    rev0 = F.coalesce(F.col("total_revenue").cast("double"), F.lit(0.0))
    c, t = _arm(control), _arm(treatment)
    return (metrics.groupBy(*by).agg(
        F.count("*").alias("n_all"),
        F.count_if(c).alias("n_c"),
        F.count_if(t).alias("n_t"),
        F.coalesce(F.sum(F.when(c, F.col("converted"))), F.lit(0)).cast("long").alias("x_c"),
        F.coalesce(F.sum(F.when(t, F.col("converted"))), F.lit(0)).cast("long").alias("x_t"),
        _mean_revenue(c).alias("m_c"),
        _mean_revenue(t).alias("m_t"),
        F.var_samp(F.when(c, rev0)).alias("v_c"),
        F.var_samp(F.when(t, rev0)).alias("v_t"),
    ))


def quantiles_for(alpha: float = 0.05, power: float = 0.8) -> tuple[float, float]:
    """Normal quantiles at 1 - alpha/2 and at ``power``, folded into plans as literals."""
    if not 0 < alpha < 1 or not 0 < power < 1:
        raise ValueError("alpha and power must lie strictly between 0 and 1")
    z_alpha = Z_ALPHA_HALF if alpha == 0.05 else normal_quantile(1 - alpha / 2)
    z_power = Z_POWER if power == 0.8 else normal_quantile(power)
    return z_alpha, z_power


def ztest_columns(n_c: Column, n_t: Column, x_c: Column, x_t: Column, alpha: float = 0.05) -> dict[str, Column]:
    """Pooled two-proportion z-test of treatment against control, as named columns.

    Significance is p < ``alpha``; the interval keeps the 1.96 multiplier of a 95% interval.
    """
    p_c = safe_ratio(x_c, n_c, 0.0)
    p_t = safe_ratio(x_t, n_t, 0.0)
    pooled = safe_ratio(x_c + x_t, n_c + n_t, 0.0)
    empty = (n_c == 0) | (n_t == 0)
    se = F.when(empty, F.lit(0.0)).otherwise(
        F.sqrt(pooled * (F.lit(1.0) - pooled)
               * (F.lit(1.0) / n_c.cast("double") + F.lit(1.0) / n_t.cast("double"))))
    diff = p_t - p_c
    z = F.when(se == 0, F.lit(0.0)).otherwise(diff / se)
    p_value = F.when(se == 0, F.lit(1.0)).otherwise(two_sided_normal_p(z))
    lift = F.when(p_c == 0, F.lit(0.0)).otherwise(F.lit(100.0) * diff / p_c)
    return {
        "control_conversion_rate": p_c * 100.0,
        "treatment_conversion_rate": p_t * 100.0,
        "lift_percentage": lift,
        "z_statistic": z,
        "p_value": p_value,
        "statistically_significant": p_value < F.lit(float(alpha)),
        "ci_lower": F.lit(100.0) * (diff - F.lit(CI_Z) * se),
        "ci_upper": F.lit(100.0) * (diff + F.lit(CI_Z) * se),
    }


def conversion_ztest(metrics: DataFrame, control: str = CONTROL, treatment: str = TREATMENT,
                     alpha: float = 0.05, by: Sequence[str] = ("experiment_name",)) -> DataFrame:
    """Pooled two-proportion z-test of conversion per experiment (or per ``by`` key), unrounded."""
    return ztest_of(group_moments(metrics, by, control, treatment), alpha, by)


def ztest_of(mom: DataFrame, alpha: float = 0.05, by: Sequence[str] = ("experiment_name",)) -> DataFrame:
    """``conversion_ztest`` from the result of ``group_moments``, which several tests can share."""
    cols = ztest_columns(F.col("n_c"), F.col("n_t"), F.col("x_c"), F.col("x_t"), alpha)
    return mom.select(*by, F.col("n_c").alias("control_users"),
                      F.col("n_t").alias("treatment_users"),
                      *[v.alias(k) for k, v in cols.items()])


def welch_columns(n_c: Column, n_t: Column, m_c: Column, m_t: Column,
                  v_c: Column, v_t: Column, alpha: float = 0.05) -> dict[str, Column]:
    """Welch t-test, lift and Cohen's d on zero-filled revenue, as named columns."""
    small = (n_c < 2) | (n_t < 2)
    a = v_c / n_c.cast("double")
    b = v_t / n_t.cast("double")
    s2 = a + b
    diff = m_t - m_c
    zero_var = s2 == 0
    t = (F.when(small, F.lit(0.0))
         .when(zero_var & (diff == 0), F.lit(0.0))
         .when(zero_var & (diff > 0), F.lit(float("inf")))
         .when(zero_var, F.lit(float("-inf")))
         .otherwise(diff / F.sqrt(s2)))
    df = (F.when(small | zero_var, null_double())
          .otherwise(s2 * s2 / (a * a / (n_c - 1).cast("double") + b * b / (n_t - 1).cast("double"))))
    p_value = (F.when(small, F.lit(1.0))
               .when(zero_var & (diff == 0), F.lit(1.0))
               .when(zero_var, F.lit(0.0))
               .otherwise(two_sided_t_p(t, df)))
    pooled = F.sqrt(((n_c - 1) * v_c + (n_t - 1) * v_t) / (n_c + n_t - 2).cast("double"))
    d = F.when(small, null_double()).when(pooled == 0, F.lit(0.0)).otherwise(diff / pooled)
    lift = F.when(m_c.isNull() | m_t.isNull(), null_double()).when(m_c == 0, F.lit(0.0)) \
        .otherwise(F.lit(100.0) * diff / m_c)
    return {
        "control_avg_revenue": m_c,
        "treatment_avg_revenue": m_t,
        "lift_percentage": lift,
        "t_statistic": t,
        "df": df,
        "p_value": p_value,
        "statistically_significant": p_value < F.lit(float(alpha)),
        "cohens_d": d,
    }


def revenue_welch_test(metrics: DataFrame, control: str = CONTROL, treatment: str = TREATMENT,
                       alpha: float = 0.05, by: Sequence[str] = ("experiment_name",)) -> DataFrame:
    """Welch t-test of revenue per user (non-buyers as 0) per experiment (or per ``by`` key)."""
    return welch_of(group_moments(metrics, by, control, treatment), alpha, by)


def welch_of(mom: DataFrame, alpha: float = 0.05, by: Sequence[str] = ("experiment_name",)) -> DataFrame:
    """``revenue_welch_test`` from the result of ``group_moments``."""
    cols = welch_columns(F.col("n_c"), F.col("n_t"), F.col("m_c"), F.col("m_t"),
                         F.col("v_c"), F.col("v_t"), alpha)
    return mom.select(*by, *[v.alias(k) for k, v in cols.items()])


def _baseline(mom: DataFrame) -> Column:
    return F.when(F.col("n_c") == 0, null_double()).otherwise(F.col("x_c") / F.col("n_c"))


def required_sample_size_table(metrics: DataFrame, mde: float = 0.02,
                               by: Sequence[str] = ("experiment_name",), alpha: float = 0.05,
                               power: float = 0.8, control: str = CONTROL,
                               treatment: str = TREATMENT) -> DataFrame:
    """Users needed per group to detect an absolute change ``mde`` from the control baseline.

    ``by`` may add a segment column to size each segment from its own baseline.
    """
    return required_sizes_of(group_moments(metrics, by, control, treatment), mde, by, alpha, power)


def required_sizes_of(mom: DataFrame, mde: float = 0.02, by: Sequence[str] = ("experiment_name",),
                      alpha: float = 0.05, power: float = 0.8) -> DataFrame:
    """``required_sample_size_table`` from the result of ``group_moments``."""
    if not mde > 0:
        raise ValueError("mde must be above 0")
    z_alpha, z_power = quantiles_for(alpha, power)
    return mom.select(*by, _baseline(mom).alias("baseline_rate"),
                      F.lit(float(mde)).alias("mde"),
                      required_sample_size(_baseline(mom), float(mde), z_alpha, z_power)
                      .alias("required_sample_size"))


def sample_sufficiency(metrics: DataFrame, mde: float = 0.02, alpha: float = 0.05, power: float = 0.8,
                       control: str = CONTROL, treatment: str = TREATMENT,
                       by: Sequence[str] = ("experiment_name",)) -> DataFrame:
    """Whether both arms reach the required size for a ``mde`` absolute change."""
    z_alpha, z_power = quantiles_for(alpha, power)
    mom = group_moments(metrics, by, control, treatment)
    req = required_sample_size(_baseline(mom), float(mde), z_alpha, z_power)
    return mom.select(
        *by, F.col("n_c").alias("control_users"), F.col("n_t").alias("treatment_users"),
        req.alias("required_sample_size"),
        F.when(req.isNull(), F.lit(None).cast("boolean"))
         .otherwise((F.col("n_c") >= req) & (F.col("n_t") >= req)).alias("sufficient"))


def mde_for_sample_size(metrics: DataFrame, alpha: float = 0.05, power: float = 0.8,
                        control: str = CONTROL, treatment: str = TREATMENT,
                        by: Sequence[str] = ("experiment_name",)) -> DataFrame:
    """Smallest absolute conversion change detectable at the current smaller arm size."""
    z_alpha, z_power = quantiles_for(alpha, power)
    mom = group_moments(metrics, by, control, treatment)
    n = F.least(F.col("n_c"), F.col("n_t"))
    return mom.select(*by, n.alias("sample_size"), _baseline(mom).alias("baseline_rate"),
                      detectable_effect(_baseline(mom), n, z_alpha, z_power).alias("mde"))


def power_curve(metrics: DataFrame, effect_sizes: Sequence[float] = (0.01, 0.02, 0.05),
                target: float = 0.8, by: Sequence[str] = ("experiment_name",), alpha: float = 0.05,
                control: str = CONTROL, treatment: str = TREATMENT) -> DataFrame:
    """Power at each effect size for each experiment's (or segment's) smaller arm size."""
    z_alpha, _ = quantiles_for(alpha)
    mom = group_moments(metrics, by, control, treatment)
    effects = F.explode(F.array(*[F.lit(float(e)) for e in effect_sizes]))
    rows = mom.select(*by, F.least("n_c", "n_t").alias("sample_size"), effects.alias("effect_size"))
    power = power_at(F.col("effect_size"), F.col("sample_size"), z_alpha)
    return rows.select(*by, "effect_size", "sample_size", power.alias("power"),
                       (power >= F.lit(target)).alias("meets_target"))


def segment_conversion_ztest(metrics: DataFrame, segment: str = "device_type", control: str = CONTROL,
                             treatment: str = TREATMENT, alpha: float = 0.05) -> DataFrame:
    """The pooled conversion z-test inside each segment that has both arms."""
    seg = metrics.where(F.col(segment).isNotNull()).withColumn("segment_value", F.col(segment).cast("string"))
    mom = group_moments(seg, ("experiment_name", "segment_value"), control, treatment).where(
        (F.col("n_c") > 0) & (F.col("n_t") > 0))
    cols = ztest_columns(F.col("n_c"), F.col("n_t"), F.col("x_c"), F.col("x_t"), alpha)
    keep = ["control_conversion_rate", "treatment_conversion_rate", "lift_percentage",
            "z_statistic", "p_value", "statistically_significant"]
    return mom.select("experiment_name", "segment_value", F.col("n_c").alias("control_users"),
                      F.col("n_t").alias("treatment_users"), *[cols[k].alias(k) for k in keep])


def sequential_test(metrics: DataFrame, check_interval: int = 100, control: str = CONTROL,
                    treatment: str = TREATMENT, alpha: float = 0.05) -> DataFrame:
    """The conversion z-test on the first n users of each arm at n = k, 2k, ...

    Each arm is ordered by (user_id, group_id). Positions and running conversion
    counts come from ``ordered_positions``, which ranks across range partitions
    instead of one window over a whole arm. Checkpoints stop strictly below the
    smaller arm's size; there is no correction for repeated looks.
    """
    if check_interval <= 0:
        raise ValueError("check_interval must be above 0")
    k = int(check_interval)
    arms = metrics.where(F.col("group_name").isin(control, treatment)).select(
        "experiment_name", "group_name", "user_id", "group_id", "converted")
    ranked = ordered_positions(arms, ["experiment_name", "group_name"], ["user_id", "group_id"],
                               sums={"converted": "converted_so_far"})
    sizes = ranked.groupBy("experiment_name").agg(
        F.least(F.count_if(_arm(control)), F.count_if(_arm(treatment))).alias("smaller_arm"))
    points = (ranked.where((F.col("position") % k) == 0)
              .join(sizes, "experiment_name")
              .where(F.col("position") < F.col("smaller_arm")))
    paired = points.groupBy("experiment_name", "position").agg(
        F.max(F.when(_arm(control), F.col("converted_so_far"))).alias("x_c"),
        F.max(F.when(_arm(treatment), F.col("converted_so_far"))).alias("x_t"))
    n = F.col("position")
    cols = ztest_columns(n, n, F.col("x_c"), F.col("x_t"), alpha)
    return paired.select("experiment_name", F.col("position").cast("long").alias("sample_size"),
                         cols["p_value"].alias("p_value"), cols["lift_percentage"].alias("lift"),
                         cols["statistically_significant"].alias("significant"))


def experiment_report(metrics: DataFrame, mde: float = 0.02, control: str = CONTROL,
                      treatment: str = TREATMENT, alpha: float = 0.05, power: float = 0.8,
                      by: Sequence[str] = ("experiment_name",)) -> DataFrame:
    """Group sizes, rounded conversion rates, both tests and the sample-size warning per experiment.

    ``by`` may add a segment column for a per-segment report from each segment's own baseline.
    """
    z_alpha, z_power = quantiles_for(alpha, power)
    mom = group_moments(metrics, by, control, treatment)
    z = ztest_columns(F.col("n_c"), F.col("n_t"), F.col("x_c"), F.col("x_t"), alpha)
    w = welch_columns(F.col("n_c"), F.col("n_t"), F.col("m_c"), F.col("m_t"), F.col("v_c"), F.col("v_t"), alpha)
    req = required_sample_size(_baseline(mom), float(mde), z_alpha, z_power)

    def rate(n: str, x: str) -> Column:
        return F.when(F.col(n) == 0, null_double()).otherwise(r2(F.col(x) / F.col(n) * 100.0))

    return mom.select(
        *by, F.col("n_c").alias("control_users"), F.col("n_t").alias("treatment_users"),
        rate("n_c", "x_c").alias("control_conversion_rate"),
        rate("n_t", "x_t").alias("treatment_conversion_rate"),
        z["lift_percentage"].alias("conversion_lift"), z["z_statistic"].alias("z_statistic"),
        z["p_value"].alias("conversion_p_value"),
        z["statistically_significant"].alias("conversion_significant"),
        w["lift_percentage"].alias("revenue_lift"), w["t_statistic"].alias("t_statistic"),
        w["p_value"].alias("revenue_p_value"), w["statistically_significant"].alias("revenue_significant"),
        req.alias("required_sample_size"),
        F.when(req.isNull(), F.lit(None).cast("boolean"))
         .otherwise((F.col("n_c") < req) | (F.col("n_t") < req)).alias("sample_warning"))


__all__ = [
    "CONTROL", "TREATMENT", "Z_ALPHA_HALF", "Z_POWER", "user_metrics", "conversion_by_group",
    "revenue_by_group", "group_moments", "quantiles_for", "ztest_columns", "conversion_ztest", "ztest_of",
    "welch_columns", "revenue_welch_test", "welch_of", "required_sample_size_table", "required_sizes_of", "sample_sufficiency", "mde_for_sample_size",
    "power_curve", "segment_conversion_ztest", "sequential_test", "experiment_report",
]
