"""End-to-end report jobs that share one user table and one cohort cell table.

``full_report`` writes every result table of an experiment analysis together;
``notebook_analysis_run`` returns the analyst's run as one long table of
cards. Both persist the shared intermediate tables (user metrics, cohort
cells, funnel) while their results are computed, so that the many results
built from them scan the stored tables once, and release them afterwards.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from splitscope.operators import cohorts as co
from splitscope.operators import decisions as de
from splitscope.operators import experiment as ex
from splitscope.operators import funnel as fu
from splitscope.operators import quality as qu
from splitscope.operators import segments as sg
from splitscope.session import reliable_checkpoint, work_path
from splitscope.sources import sinks
from splitscope.sources.tables import ShopTables


def _shared(t: ShopTables) -> tuple[DataFrame, DataFrame, DataFrame]:
    metrics = ex.user_metrics(t.users, t.assignments, t.groups, t.transactions) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    cells = co.cohort_cells(co.cohort_members(t.users, t.assignments, t.groups), t.transactions) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    funnel = fu.conversion_funnel(fu.funnel_members(t.users, t.assignments, t.groups), t.events) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    return metrics, cells, funnel


def report_tables(metrics: DataFrame, cells: DataFrame, funnel: DataFrame,
                  segment: str = "device_type") -> dict[str, DataFrame]:
    """Every result table of the full report, keyed by table name."""
    moments = reliable_checkpoint(ex.group_moments(metrics))
    z, w = ex.ztest_of(moments), ex.welch_of(moments)
    retention = co.overall_retention_lift(cells)
    seg = sg.segment_metrics(metrics, segment)
    return {
        "summary": qu.experiment_summary(metrics),
        "quality_score": qu.quality_score(metrics),
        "missing_values": qu.missing_values(metrics),
        "revenue_outliers": qu.revenue_outliers(metrics),
        "revenue_distribution": qu.revenue_distribution(metrics),
        "conversion_by_group": ex.conversion_by_group(metrics),
        "revenue_by_group": ex.revenue_by_group(metrics),
        "test_results": de.test_results(z, w),
        "rollout_decision": de.rollout_decision(z, w),
        "recommendations": de.recommendations(z, w, moments, ex.required_sizes_of(moments), retention),
        "segment_metrics": seg,
        "segment_lift": sg.segment_lift(seg),
        "cohort_report": cells,
        "retention_curve": co.retention_curve(cells),
        "cumulative_revenue_curve": co.cumulative_revenue_curve(cells),
        "retention_matrix": co.retention_matrix(cells),
        "cohort_ltv": co.cohort_ltv(cells),
        "overall_retention_lift": retention,
        "conversion_funnel": funnel,
        "funnel_stages": fu.funnel_stages(funnel),
    }


def full_report(spark: SparkSession, base: str, target: str | None = None,
                segment: str = "device_type", parallel_writes: int = 4) -> DataFrame:
    """Write all report tables as Parquet under ``target`` and return a manifest.

    Manifest columns: table_name, rows, path - one row per written table, counted
    from the files read back.
    """
    t = ShopTables(spark, base)
    metrics, cells, funnel = _shared(t)
    target = target or work_path(spark, "full_report")
    tables = report_tables(metrics, cells, funnel, segment)
    paths = {name: os.path.join(target, name) for name in tables}
    try:
        # The tables are independent Spark jobs over the persisted inputs; a few
        # run at once so small result jobs do not wait on each other.
        with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
            for done in [pool.submit(sinks.overwrite_table, df, paths[name]) for name, df in tables.items()]:
                done.result()
    finally:
        for df in (metrics, cells, funnel):
            df.unpersist()
    manifest = None
    for name, path in paths.items():
        part = spark.read.parquet(path).agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(path).alias("path"))
        manifest = part if manifest is None else manifest.unionByName(part)
    return manifest


def _cards(df: DataFrame, section: str, items: list[tuple[str, Column]]) -> DataFrame:
    """Melt named per-experiment values into (experiment, section, position, item, value, text) rows."""
    entries = F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("item"),
                 expr.try_cast("double").alias("value"),
                 expr.cast("string").alias("text"))
        for i, (name, expr) in enumerate(items)]))
    return df.select("experiment_name", F.lit(section).alias("section"), entries.alias("_c")).select(
        "experiment_name", "section", "_c.position", "_c.item", "_c.value", "_c.text")


def notebook_analysis_run(spark: SparkSession, base: str) -> DataFrame:
    """The analyst's end-to-end run per experiment as one long table of cards.

    Sections, in order: summary, conversion, revenue, retention, arpu, decision,
    recommendation. Numeric cards fill ``value``; every card has ``text``.
    """
    t = ShopTables(spark, base)
    metrics = ex.user_metrics(t.users, t.assignments, t.groups, t.transactions) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    cells = co.cohort_cells(co.cohort_members(t.users, t.assignments, t.groups), t.transactions) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    report = ex.experiment_report(metrics)
    moments = reliable_checkpoint(ex.group_moments(metrics))
    z, w = ex.ztest_of(moments), ex.welch_of(moments)
    retention = co.overall_retention_lift(cells)
    impact = de.revenue_impact(ex.revenue_by_group(metrics), metrics)
    decision = de.rollout_decision(z, w)
    c = F.col
    summary = _cards(report, "summary", [
        ("control_users", c("control_users")), ("treatment_users", c("treatment_users")),
        ("control_conversion_rate", c("control_conversion_rate")),
        ("treatment_conversion_rate", c("treatment_conversion_rate")),
        ("required_sample_size", c("required_sample_size")), ("sample_warning", c("sample_warning"))])
    conversion = _cards(z, "conversion", [
        ("lift_percentage", c("lift_percentage")), ("z_statistic", c("z_statistic")),
        ("p_value", c("p_value")), ("statistically_significant", c("statistically_significant")),
        ("ci_lower", c("ci_lower")), ("ci_upper", c("ci_upper"))])
    revenue = _cards(w.join(impact, "experiment_name", "left"), "revenue", [
        ("control_avg_revenue", c("control_avg_revenue")), ("treatment_avg_revenue", c("treatment_avg_revenue")),
        ("lift_percentage", c("lift_percentage")), ("t_statistic", c("t_statistic")),
        ("p_value", c("p_value")), ("cohens_d", c("cohens_d")),
        ("impact_treatment_users", c("impact_treatment_users")), ("impact_all_users", c("impact_all_users"))])
    ret_stats = co.cell_stats(cells, "retention_rate")
    arpu_stats = co.cell_stats(cells, "arpu")

    def per_arm(stats: DataFrame, section: str) -> DataFrame:
        wide = stats.groupBy("experiment_name").agg(
            *[F.max(F.when(c("group_name") == arm, c(s))).alias(f"{arm}_{s}")
              for arm in (ex.CONTROL, ex.TREATMENT) for s in ("mean", "std", "min", "max")])
        return _cards(wide, section, [(f"{arm}_{s}", c(f"{arm}_{s}"))
                                      for arm in (ex.CONTROL, ex.TREATMENT) for s in ("mean", "std", "min", "max")])

    retention_cards = _cards(retention, "retention", [
        ("control_avg_retention", c("control_avg_retention")),
        ("treatment_avg_retention", c("treatment_avg_retention")),
        ("retention_diff", c("retention_diff")), ("noted", c("noted")), ("escalated", c("escalated"))])
    decision_cards = _cards(decision, "decision", [
        ("notebook_decision", c("notebook_decision")), ("report_decision", c("report_decision")),
        ("conversion_verdict", c("conversion_verdict")), ("revenue_verdict", c("revenue_verdict"))])
    advice = de.recommendations(z, w, moments, ex.required_sizes_of(moments), retention) \
        .where(c("rule_set") == "notebook").select(
            "experiment_name", F.lit("recommendation").alias("section"), "position",
            c("rule").alias("item"), F.lit(None).cast("double").alias("value"), c("rule").alias("text"))
    parts = [summary, conversion, revenue, retention_cards, per_arm(ret_stats, "retention_stats"),
             per_arm(arpu_stats, "arpu"), decision_cards, advice]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # The cards are a few dozen rows per experiment: materialise them once, then
    # release the shared inputs.
    out = reliable_checkpoint(out)
    metrics.unpersist()
    cells.unpersist()
    return out
