"""Distribution operators against brute-force computations on small generated samples."""

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from unitwise.operators.distribution import box_hinges, box_quantiles, column_percent, edge_bins, equal_bins

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
values = st.lists(st.one_of(st.none(), st.integers(0, 30).map(float), st.sampled_from([1.5, 12.5, 67.5])),
                  min_size=1, max_size=40)


def _hinges(xs):
    xs = sorted(xs)
    n = len(xs)
    d = math.floor((n + 3) / 2) / 2
    def at(r):
        return xs[int(r) - 1]

    lo = (at(math.floor(d)) + at(math.ceil(d))) / 2
    hi = (at(n + 1 - math.floor(d)) + at(n + 1 - math.ceil(d))) / 2
    med = (at(math.floor((n + 1) / 2)) + at(math.ceil((n + 1) / 2))) / 2
    return lo, med, hi


def _frame(spark, groups):
    rows = [(g, x) for g, xs in groups.items() for x in xs]
    return spark.createDataFrame(rows, "g string, x double")


@SETTINGS
@given(a=values, b=values)
def test_hinges_match_definition(spark, a, b):
    groups = {"a": a, "b": b}
    got = {r["g"]: r for r in box_hinges(_frame(spark, groups), ["g"], "x").collect()}
    for g, xs in groups.items():
        xs = [x for x in xs if x is not None]
        if not xs:
            assert g not in got
            continue
        lo, med, hi = _hinges(xs)
        r = got[g]
        assert (r["n"], r["lower_hinge"], r["median"], r["upper_hinge"]) == (len(xs), lo, med, hi)
        iqr = hi - lo
        inside = [x for x in xs if lo - 1.5 * iqr <= x <= hi + 1.5 * iqr]
        assert (r["lower_whisker"], r["upper_whisker"]) == (min(inside), max(inside))
        assert r["outliers"] == len(xs) - len(inside)


@SETTINGS
@given(a=values)
def test_quantile_box_matches_numpy(spark, a):
    xs = [x for x in a if x is not None]
    got = box_quantiles(_frame(spark, {"a": a}), ["g"], "x").collect()
    if not xs:
        assert got == []
        return
    q1, med, q3 = np.percentile(xs, [25, 50, 75])
    r = got[0]
    assert math.isclose(r["q1"], q1) and math.isclose(r["median"], med) and math.isclose(r["q3"], q3)
    assert math.isclose(r["mean"], float(np.mean(xs)))


@SETTINGS
@given(a=values)
def test_edge_bins_are_right_closed_and_add_up(spark, a):
    edges = [0.0, 10.0, 20.0, 30.0]
    rows = edge_bins(_frame(spark, {"a": a}), ["g"], "x", edges).orderBy("bin").collect()
    xs = [x for x in a if x is not None]
    want = [sum(1 for x in xs if (edges[i] < x or (i == 0 and x == edges[0])) and x <= edges[i + 1]) for i in range(3)]
    assert [r["n"] for r in rows] == want
    assert sum(want) == sum(1 for x in xs if 0 <= x <= 30)


def test_equal_bins_cover_min_to_max(spark):
    df = _frame(spark, {"a": [0.0, 1.0, 5.0, 10.0, None]})
    rows = equal_bins(df, ["g"], "x", 2).orderBy("bin").collect()
    assert [(r["lower"], r["upper"], r["n"]) for r in rows] == [(0.0, 5.0, 3), (5.0, 10.0, 1)]


def test_column_percent_sums_to_100(spark):
    counts = spark.createDataFrame([("2", True, 1), ("3", True, 2), ("2", False, 3)], "pascd string, home boolean, n long")
    got = {(r["pascd"], r["home"]): r["pct"] for r in column_percent(counts, "pascd", "home").collect()}
    assert got == {("2", True): 33.33, ("3", True): 66.67, ("2", False): 100.0}


def test_approximate_quartiles_stay_close(spark):
    from pyspark.sql import functions as F

    # 20,000 generated continuous values in one group.
    df = spark.range(20000).select(F.lit("g").alias("g"), (F.pmod(F.col("id") * 7919, F.lit(20000)) / 7.0).alias("x"))
    exact = box_quantiles(df, ["g"], "x").first()
    approx = box_quantiles(df, ["g"], "x", approx=True).first()
    spread = exact["q3"] - exact["q1"]
    for k in ("q1", "median", "q3"):
        assert abs(exact[k] - approx[k]) <= 0.01 * spread
    assert exact["n"] == approx["n"] == 20000
