"""Segment jobs agree with the same statistics computed from the user table's rows in plain Python."""

from collections import Counter, defaultdict

import pytest

from splitscope.plans import experiments, quality


def test_report_by_segment_counts_each_segments_own_rows(spark, data_root):
    base = f"{data_root}/sf0.001"
    sizes = defaultdict(Counter)
    for row in experiments.user_metrics(spark, base).collect():
        if row.device_type is not None:
            sizes[row.experiment_name, row.device_type][row.group_name] += 1
    report = experiments.experiment_report_by_segment(spark, base).collect()
    assert {(r.experiment_name, r.segment_value): (r.control_users, r.treatment_users) for r in report} == {
        key: (groups["control"], groups["treatment"]) for key, groups in sizes.items()}
    assert len(report) == len(sizes)
    assert experiments.experiment_report_by_segment(spark, base, experiment_name="no such").count() == 0


def test_country_lift_covers_the_most_frequent_countries(spark, data_root):
    base = f"{data_root}/sf0.001"
    counts, converted = defaultdict(Counter), defaultdict(list)
    for row in experiments.user_metrics(spark, base).collect():
        if row.country is not None:
            counts[row.experiment_name][row.country] += 1
            converted[row.experiment_name, row.country, row.group_name].append(int(row.converted))
    expected = {}
    for name, countries in counts.items():
        for country, _ in sorted(countries.items(), key=lambda item: (-item[1], item[0]))[:10]:
            arms = [converted.get((name, country, arm)) for arm in ("control", "treatment")]
            if all(arms):
                c, t = (sum(arm) / len(arm) for arm in arms)
                expected[name, country] = (c, t, (t - c) / c * 100 if c else 0.0)
    found = {(r.experiment_name, r.segment_value): (r.control_conversion, r.treatment_conversion, r.lift_pct)
             for r in quality.segment_lift_by_country(spark, base).collect()}
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        assert found[key] == pytest.approx(values)
