"""Published outputs: bound parameters, dated snapshots, JSON export and SQL views."""

import json
import math
import os
import tempfile


from splitscope.operators import segments as sg
from splitscope.plans import cohorts, decisions, experiments, outputs
from tests.compare import duck, same_rows


def test_scan_binds_the_name(spark, data_root):
    base = os.path.join(data_root, "odd")
    assert experiments.scan_experiment(spark, base, "checkout_redesign").count() > 0
    # Text made up for the test: it must be matched as a plain value, never run.
    assert experiments.scan_experiment(spark, base, "x' OR '1'='1").count() == 0
    assert experiments.scan_experiment(spark, base, "Checkout_Redesign").count() == 0


def test_report_for_one_experiment(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    one = experiments.experiment_report(spark, base, "rec_widget_v3").collect()
    full = [r for r in experiments.experiment_report(spark, base).collect() if r.experiment_name == "rec_widget_v3"]
    ok, why = same_rows(one, full)
    assert ok, why
    assert experiments.experiment_report(spark, base, "no_such_experiment").count() == 0


def test_snapshot_rerun_replaces_only_its_date(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    target = os.path.join(tempfile.mkdtemp(prefix="snapshot-"), "ab_test_metrics")
    first = outputs.metrics_snapshot(spark, base, "2026-01-01", target).count()
    outputs.metrics_snapshot(spark, base, "2026-02-01", target)
    again = outputs.metrics_snapshot(spark, base, "2026-01-01", target)
    per_day = {r.calculation_date.isoformat(): r["count"] for r in again.groupBy("calculation_date").count().collect()}
    assert per_day == {"2026-01-01": first, "2026-02-01": first}
    assert again.select("metric_id").distinct().count() == again.count()


def test_json_export_round_trip(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    lines = outputs.export_results_json(spark, base, os.path.join(tempfile.mkdtemp(prefix="json-"), "out"))
    rows = {(r.experiment_name, r.metric): r for r in decisions.test_results(spark, base).collect()}
    got = lines.collect()
    assert len(got) == len(rows)
    for line in got:
        obj = json.loads(line.json)
        row = rows[(line.experiment_name, line.metric)]
        assert list(obj) == list(row.asDict())
        for key, value in row.asDict().items():
            if isinstance(value, float):
                assert obj[key] == value or (math.isnan(value) and math.isnan(obj[key]))
            else:
                assert obj[key] == value


def test_views_are_registered(spark, data_root):
    base = os.path.join(data_root, "odd")
    funnel = outputs.register_views(spark, base)
    summary = spark.sql("SELECT * FROM cohort_analysis")
    ok, why = same_rows(summary.collect(), cohorts.cohort_user_summary(spark, base).collect())
    assert ok, why
    assert funnel.count() == spark.table("conversion_funnel").count()


def test_country_segments_use_top_countries(spark, data_root):
    base = os.path.join(data_root, "odd")
    metrics = experiments.user_metrics(spark, base)
    got = sg.segment_metrics(metrics, "country")
    want = duck(base).execute(f"""
      WITH m AS (SELECT DISTINCT a.experiment_name, a.user_id, a.group_id, g.group_name, u.country
                 FROM user_assignments a JOIN users u USING (user_id) JOIN experiment_groups g USING (group_id)
                 WHERE a.experiment_name IS NOT NULL AND a.group_id IS NOT NULL),
           t AS (SELECT user_id, count(*) AS n, sum(total_amount) AS rev FROM
                   (SELECT DISTINCT transaction_id, user_id, total_amount FROM shop_transactions)
                 WHERE user_id IS NOT NULL GROUP BY user_id),
           um AS (SELECT m.*, (t.n > 0)::INT AS conv, t.rev FROM m LEFT JOIN t USING (user_id)),
           c AS (SELECT experiment_name, country, count(*) AS k FROM um WHERE country IS NOT NULL GROUP BY ALL),
           top AS (SELECT experiment_name, country FROM (SELECT *, row_number() OVER (
                     PARTITION BY experiment_name ORDER BY k DESC, country) AS rk FROM c) WHERE rk <= 10)
      SELECT experiment_name, group_name, country, count(*), coalesce(sum(conv), 0),
             coalesce(sum(rev), 0)::DECIMAL(30,2), coalesce(sum(conv), 0)::DOUBLE / count(*),
             coalesce(sum(rev), 0)::DOUBLE / count(*)
      FROM um JOIN top USING (experiment_name, country) GROUP BY ALL""").fetchall()
    ok, why = same_rows(got.collect(), want)
    assert ok, why
