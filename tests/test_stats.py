"""Rates, limits and models against values computed from their formulas."""

import pytest
from pyspark.sql import functions as F

from vitalstats.operators.anova import two_way_anova
from vitalstats.operators.changepoint import candidates, changepoint_fit, segment_table
from vitalstats.operators.rates import standardized_rate, with_crude_rate
from vitalstats.plans.diabetes import trend_frame


@pytest.mark.parametrize("x,n,value,lower,upper,method", [
    (0, 50000, 0.0, 0.0, 7.377759, "Exact"),
    (1, 50000, 2.0, 0.050636, 11.143287, "Exact"),
    (9, 50000, 18.0, 8.230746, 34.169607, "Exact"),
    (10, 50000, 20.0, 9.574900, 36.782917, "Byars"),
    (100, 250000, 40.0, 32.544842, 48.651175, "Byars"),
])
def test_crude_rate_limits(spark, x, n, value, lower, upper, method):
    df = spark.createDataFrame([(x, n)], "x long, n long")
    r = with_crude_rate(df, "x", "n", metadata=True).first()
    assert r.value == pytest.approx(value, abs=1e-6)
    assert r.lowercl == pytest.approx(lower, abs=1e-6)
    assert r.uppercl == pytest.approx(upper, abs=1e-6)
    assert r.method == method and r.confidence == "95%"


def test_crude_rate_null_and_zero_population(spark):
    df = spark.createDataFrame([(5, None), (5, 0), (None, 100)], "x long, n long")
    rows = with_crude_rate(df, "x", "n").collect()
    assert all(r.value is None and r.lowercl is None and r.uppercl is None for r in rows)


STRATA = [(0, 450000, 470000), (12, 380000, 370000), (85, 290000, 270000), (240, 150000, 130000)]


def test_standardized_rate_known_values(spark):
    df = spark.createDataFrame([("all",) + s for s in STRATA] + [("k1",) + s for s in STRATA[1:]]
                               + [("third", *STRATA[2]), ("first", *STRATA[0])], "g string, x long, n long, w long")
    got = {r.g: r for r in standardized_rate(df, ["g"], "x", "n", "w").collect()}
    assert (got["all"].value, got["all"].lowercl, got["all"].uppercl) == pytest.approx((24.098560, 21.592296, 26.815704), abs=1e-6)
    assert (got["k1"].value, got["k1"].lowercl, got["k1"].uppercl) == pytest.approx((38.808070, 34.772010, 43.183731), abs=1e-6)
    assert (got["third"].value, got["third"].lowercl, got["third"].uppercl) == pytest.approx((29.310345, 23.411346, 36.243111), abs=1e-6)
    assert got["first"].value is None and got["first"].lowercl is None


def test_standardized_rate_properties(spark):
    df = spark.createDataFrame([("a",) + s for s in STRATA], "g string, x long, n long, w long")
    base = standardized_rate(df, ["g"], "x", "n", "w").first()
    scaled = standardized_rate(df.withColumn("w", F.col("w") * 3), ["g"], "x", "n", "w").first()
    assert scaled.value == pytest.approx(base.value)
    own = standardized_rate(df.withColumn("w", F.col("n")), ["g"], "x", "n", "w").first()
    assert own.value == pytest.approx(337 / 1270000 * 1e5)
    assert base.lowercl <= base.value <= base.uppercl


def test_standardized_rate_missing_population_is_null(spark):
    df = spark.createDataFrame([("a", 50, 1000, 900), ("a", 50, None, 900)], "g string, x long, n long, w long")
    assert standardized_rate(df, ["g"], "x", "n", "w").first().value is None


def test_trend_frame_crude_and_dsr(spark):
    df = spark.createDataFrame([(2020, "f") + s for s in STRATA], "y int, s string, x long, n long, w long")
    r = trend_frame(df, ["y", "s"]).first()
    assert r.deaths == 337 and r.pop == 1270000
    assert r.crude == pytest.approx(26.535433, abs=1e-6)
    assert (r.dsr, r.dsr_lower, r.dsr_upper) == pytest.approx((24.098560, 21.592296, 26.815704), abs=1e-6)


def test_two_way_anova_unbalanced(spark):
    rows = [("a", "F", 4), ("a", "F", 6), ("a", "M", 9), ("b", "F", 10), ("b", "M", 14), ("b", "M", 12),
            ("c", "F", 20), ("c", "M", 21), ("c", "M", 27)]
    df = spark.createDataFrame(rows, "level string, sex string, y long")
    r = two_way_anova(df, "y", ["level"], "sex").first()
    assert (r.df1, r.df2) == (3, 5)
    assert r.f_statistic == pytest.approx(32.640264, abs=1e-6)
    assert r.p_value == pytest.approx(0.001041171, abs=1e-9)
    # A missing category is one more level, not a missing row.
    more = two_way_anova(df.union(spark.createDataFrame([(None, "F", 99), ("a", None, 5)], df.schema)), "y", ["level"], "sex").first()
    assert (more.df1, more.df2) == (5, 5)


def _broken_line(x):
    if x <= 2008:
        return 10 + 2 * (x - 2005)
    if x <= 2012:
        return 40 - (x - 2009)
    return 20 + 3 * (x - 2013)


def test_changepoint_exhaustive_fit(spark):
    rows = [(x, float(_broken_line(x) + d)) for x in range(2005, 2017) for d in (-1, 1)]
    df = spark.createDataFrame(rows, "x int, y double")
    fit = {r.segment: r for r in changepoint_fit(df, "x", "y").collect()}
    assert [fit[k].x_start for k in (1, 2, 3)] == [2005, 2009, 2013]
    assert [round(fit[k].slope, 9) for k in (1, 2, 3)] == [2, -1, 3]
    assert sum(fit[k].sse for k in fit) == pytest.approx(24)
    totals = sorted(r.total_sse for r in candidates(segment_table(df, "x", "y")).collect())
    assert len(totals) == 28 and totals[1] == pytest.approx(228.8)


def test_changepoint_matches_brute_force(spark):
    import itertools
    import numpy as np
    rng = np.random.default_rng(7)
    xs = list(range(2005, 2015))
    rows = [(s, x, float(rng.normal(x % 5, 1))) for s in (1, 2) for x in xs for _ in range(2)]
    df = spark.createDataFrame(rows, "s int, x int, y double")
    got = {(r.s, r.segment): r for r in changepoint_fit(df, "x", "y", ["s"]).collect()}
    for s in (1, 2):
        pts = [(x, y) for ss, x, y in rows if ss == s]

        def sse(lo, hi):
            seg = [(x, y) for x, y in pts if lo <= x < hi]
            a = np.array(seg)
            coef = np.polyfit(a[:, 0] - 2000, a[:, 1], 1)
            return float(((np.polyval(coef, a[:, 0] - 2000) - a[:, 1]) ** 2).sum())

        best = min((sse(xs[0], b1) + sse(b1, b2) + sse(b2, 10**9), b1, b2)
                   for b1, b2 in itertools.combinations(xs, 2) if b1 - xs[0] >= 2 and b2 - b1 >= 2 and xs[-1] - b2 >= 1)
        assert (got[(s, 2)].x_start, got[(s, 3)].x_start) == (best[1], best[2])
        assert sum(got[(s, k)].sse for k in (1, 2, 3)) == pytest.approx(best[0])
