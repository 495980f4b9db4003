"""The command-line runner lists jobs and writes a job's result."""

import os
import tempfile

from splitscope.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    jobs = available_jobs()
    assert {"user_metrics", "experiment_report", "cohort_report", "conversion_funnel",
            "streaming_funnel", "full_report"} <= set(jobs)
    assert main(["--list"]) == 0
    assert "experiment_report" in capsys.readouterr().out


def test_writes_a_result(spark, data_root):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "report")
    assert main(["conversion_by_group", os.path.join(data_root, "sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
