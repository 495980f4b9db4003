"""Ordered positions and exact quantiles against brute force."""

import random

import pytest

from splitscope.operators.ranking import exact_quantiles, ordered_positions


def _rows(n=600, seed=7):
    rnd = random.Random(seed)
    # Made-up rows for the test: a NULL group, a dominant group and many tied values.
    groups = [None, "a", "a", "a", "b"]
    return [(rnd.choice(groups), rnd.choice([None, 1, 2, 3, 3, 3]), i, rnd.randint(0, 1)) for i in range(n)]


@pytest.mark.parametrize("slices", [1, 3, 16])
def test_positions_match_sorting(spark, slices):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v int, id long, w int")
    got = {r.id: (r.position, r.w_so_far) for r in
           ordered_positions(df, ["g"], ["v", "id"], sums={"w": "w_so_far"}, slices=slices).collect()}
    by_group = {}
    for g, v, i, w in rows:
        by_group.setdefault(g, []).append((v is not None, v or 0, i, w))
    for members in by_group.values():
        running = 0
        for pos, (_, _, i, w) in enumerate(sorted(members), start=1):
            running += w
            assert got[i] == (pos, running)


def test_positions_without_groups_start_anywhere(spark):
    df = spark.createDataFrame([(i,) for i in range(50)], "id long").repartition(7)
    got = sorted((r.id, r.k) for r in ordered_positions(df, [], ["id"], position_col="k", start=10).collect())
    assert got == [(i, i + 10) for i in range(50)]


def test_exact_quantiles_with_ties(spark):
    rows = [("x", float(v)) for v in [5, 5, 5, 5, 1, 9, 5, 5, 2, 5]] + [("y", 3.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", {"q1": 0.25, "med": 0.5, "p90": 0.9}).collect()}
    xs = sorted(v for g, v in rows if g == "x")

    def q(p):
        h = (len(xs) - 1) * p
        lo = int(h)
        return xs[lo] + (xs[min(lo + 1, len(xs) - 1)] - xs[lo]) * (h - lo)

    assert (got["x"].q1, got["x"].med, got["x"].p90) == (pytest.approx(q(0.25)), pytest.approx(q(0.5)),
                                                         pytest.approx(q(0.9)))
    assert (got["y"].n, got["y"].q1, got["y"].p90) == (1, 3.0, 3.0)
