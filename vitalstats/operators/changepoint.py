"""Three discontinuous line segments with two unknown change points.

The fit is an exhaustive least-squares search (Bai and Perron 2003) written
as DataFrame operations:

1. rows reduce to moments per series and distinct ``x`` (count, mean,
   within-``x`` sum of squares), centred per series for numerical stability;
2. running sums over ``x`` give every contiguous range's moments, hence its
   own regression line and residual sum of squares;
3. adjacent ranges are joined into three-segment candidates and the
   smallest total residual wins, ties going to the earliest breaks.

The candidate count grows with the square of the number of distinct ``x``
per series (years, bounded by the calendar), never with the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalstats.functions.stats import z_value
from vitalstats.sources.sinks import materialize

_SUMS = ["a_n", "a_u", "a_uu", "a_v", "a_uv", "a_vv", "a_w"]


def _keys(series: Sequence[str]) -> list[str]:
    return list(series) if series else ["__series"]


def _prepare(df: DataFrame, x: str, y: str, series: Sequence[str]) -> tuple[DataFrame, list[str]]:
    keys = _keys(series)
    if not series:
        df = df.withColumn("__series", F.lit(0))
    return df.select(*keys, F.col(x).alias("x"), F.col(y).cast("double").alias("y")).filter(
        F.col("x").isNotNull() & F.col("y").isNotNull()), keys


def segment_table(df: DataFrame, x: str, y: str, series: Sequence[str] = ()) -> DataFrame:
    """Every contiguous range of at least two distinct ``x`` per series with its
    line (intercept, slope) and residual sum of squares."""
    pts, keys = _prepare(df, x, y, series)
    m = materialize(pts.groupBy(*keys, "x").agg(F.count("*").alias("n"), F.avg("y").alias("ybar"),
                                                (F.var_pop("y") * F.count("*")).alias("ssw")))
    per = Window.partitionBy(*keys)
    m = m.withColumns({
        "xc": F.sum(F.col("n") * F.col("x")).over(per) / F.sum("n").over(per),
        "yc": F.sum(F.col("n") * F.col("ybar")).over(per) / F.sum("n").over(per),
    })
    u, v, n = F.col("x") - F.col("xc"), F.col("ybar") - F.col("yc"), F.col("n").cast("double")
    m = m.withColumns({"a_n": n, "a_u": n * u, "a_uu": n * u * u, "a_v": n * v, "a_uv": n * u * v,
                       "a_vv": n * v * v, "a_w": F.col("ssw")})
    ordered = per.orderBy("x")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    p = m.withColumn("idx", F.row_number().over(ordered) - 1)
    p = p.withColumns({f"c_{s}": F.sum(s).over(running) for s in _SUMS})
    p = p.withColumn("last_idx", F.max("idx").over(per))
    start = p.select(*keys, F.col("idx").alias("i"), F.col("x").alias("x_start"), "xc", "yc", "last_idx",
                     *[(F.col(f"c_{s}") - F.col(s)).alias(f"p_{s}") for s in _SUMS])
    end = p.select(*keys, F.col("idx").alias("j"), F.col("x").alias("x_end"), "last_idx",
                   *[F.col(f"c_{s}").alias(f"e_{s}") for s in _SUMS])
    # Each start point names the ends it can reach; an equi-join on
    # (series, end index) then fetches their prefix sums.
    reach = F.explode(F.sequence(F.col("i") + 1, F.col("last_idx")))
    ends = start.filter(F.col("i") < F.col("last_idx")).withColumn("j", reach).drop("last_idx")
    seg = ends.join(end, keys + ["j"])
    s = {k: F.col(f"e_{k}") - F.col(f"p_{k}") for k in _SUMS}
    sxx = s["a_uu"] - s["a_u"] * s["a_u"] / s["a_n"]
    sxy = s["a_uv"] - s["a_u"] * s["a_v"] / s["a_n"]
    syy = s["a_vv"] - s["a_v"] * s["a_v"] / s["a_n"]
    slope = sxy / sxx
    mean_u, mean_v = s["a_u"] / s["a_n"], s["a_v"] / s["a_n"]
    return seg.select(
        *keys, "i", "j", "last_idx", "x_start", "x_end", s["a_n"].cast("long").alias("n"),
        (F.col("yc") + mean_v - slope * mean_u - slope * F.col("xc")).alias("intercept"),
        slope.alias("slope"),
        F.greatest(s["a_w"] + syy - sxy * slope, F.lit(0.0)).alias("sse"),
        sxx.alias("sxx"), (F.col("xc") + mean_u).alias("xbar"),
    )


def candidates(segments: DataFrame, series: Sequence[str] = ()) -> DataFrame:
    """Every split into three adjacent segments covering the series, with its
    total residual sum of squares."""
    keys = _keys(series)
    cols = ["i", "j", "x_start", "x_end", "n", "intercept", "slope", "sse", "sxx", "xbar"]

    def side(k):
        return segments.select(*keys, "last_idx", F.struct(*cols).alias(f"s{k}"))

    # Adjacent segments meet where one's end index plus one is the next one's
    # start index, so both joins are equi-joins on (series, index).
    s1 = side(1).filter(F.col("s1.i") == 0).withColumn("__k1", F.col("s1.j") + 1)
    s2 = (side(2).drop("last_idx")
          .withColumns({"__k1": F.col("s2.i"), "__k2": F.col("s2.j") + 1}))
    s3 = (side(3).filter(F.col("s3.j") == F.col("last_idx")).drop("last_idx")
          .withColumn("__k2", F.col("s3.i")))
    c = s1.join(s2, keys + ["__k1"]).join(s3, keys + ["__k2"]).drop("__k1", "__k2")
    return c.withColumns({"total_sse": F.col("s1.sse") + F.col("s2.sse") + F.col("s3.sse"),
                          "b1": F.col("s2.x_start"), "b2": F.col("s3.x_start")})


def best_fit(cands: DataFrame, series: Sequence[str] = ()) -> DataFrame:
    keys = _keys(series)
    w = Window.partitionBy(*keys).orderBy("total_sse", "b1", "b2")
    return cands.withColumn("__rank", F.row_number().over(w)).filter(F.col("__rank") == 1).drop("__rank")


def changepoint_fit(df: DataFrame, x: str, y: str, series: Sequence[str] = ()) -> DataFrame:
    """One row per series and segment of the best three-segment fit:
    ``segment, x_start, x_end, n, intercept, slope, sse``."""
    keys = _keys(series)
    best = materialize(best_fit(candidates(segment_table(df, x, y, series), series), series))
    seg = best.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(k).alias("segment"), F.col(f"s{k}").alias("s")) for k in (1, 2, 3)])).alias("e"))
    out = seg.select(*keys, F.col("e.segment").cast("int").alias("segment"),
                     F.col("e.s.x_start").cast("int").alias("x_start"), F.col("e.s.x_end").cast("int").alias("x_end"),
                     F.col("e.s.n").alias("n"), F.col("e.s.intercept").alias("intercept"),
                     F.col("e.s.slope").alias("slope"), F.col("e.s.sse").alias("sse"))
    return out.drop("__series") if not series else out


def changepoint_fitted(df: DataFrame, fit: DataFrame, x: str, y: str, series: Sequence[str] = ()) -> DataFrame:
    """Each row with its segment, fitted value and residual under ``fit``.

    The fit has three rows per series; they are folded into one row of
    breaks per series and joined on the series key."""
    keys = _keys(series)
    if not series:
        df = df.withColumn("__series", F.lit(0))
        fit = fit.withColumn("__series", F.lit(0))
    lines = fit.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(
        "segment", "x_start", "x_end", "intercept", "slope"))).alias("__segs"))
    joined = df.join(lines, keys, "inner")
    hit = F.filter("__segs", lambda s: (F.col(x) >= s["x_start"]) & (F.col(x) <= s["x_end"]))
    joined = joined.withColumn("__seg", F.get(hit, 0)).drop("__segs")
    fitted = F.col("__seg.intercept") + F.col("__seg.slope") * F.col(x)
    out = joined.withColumns({"segment": F.col("__seg.segment"), "fitted": fitted,
                              "residual": F.col(y) - fitted}).drop("__seg")
    return out.drop("__series") if not series else out


def averaged_lines(cands: DataFrame, keys: Sequence[str], dof: Column, z: float) -> DataFrame:
    """Intercepts and slopes of the three segments, averaged over all candidates by weight ``__w``.

    Where several breaks fit nearly as well as the best ones, the data do not say
    which line is right.  An estimate's variance is therefore the weighted mean of
    the variances within the candidates, plus the variance of their values."""
    variance = F.col("total_sse") / dof
    parameters = []
    for k in (1, 2, 3):
        s = F.col(f"s{k}")
        parameters += [
            F.struct(F.lit(f"int_{k}").alias("parameter"), s["intercept"].alias("value"), (variance * (1 / s["n"] + s["xbar"] ** 2 / s["sxx"])).alias("within")),
            F.struct(F.lit(f"slope_{k}").alias("parameter"), s["slope"].alias("value"), (variance / s["sxx"]).alias("within"))]
    values = cands.select(*keys, "__w", F.explode(F.array(*parameters)).alias("p")).select(*keys, "__w", "p.*")
    mean = F.sum(F.col("__w") * F.col("value")).over(Window.partitionBy(*keys, "parameter"))
    spread = F.sqrt(F.sum(F.col("__w") * (F.col("within") + (F.col("value") - F.col("mean")) ** 2)))
    return (values.withColumn("mean", mean).groupBy(*keys, "parameter").agg(F.first("mean").alias("estimate"), spread.alias("spread"))
            .select(*keys, "parameter", "estimate", (F.col("estimate") - z * F.col("spread")).alias("lower"),
                    (F.col("estimate") + z * F.col("spread")).alias("upper")))


def changepoint_summary(df: DataFrame, x: str, y: str, series: Sequence[str] = (), confidence: float = 0.95) -> DataFrame:
    """Estimates with intervals for the change points, intercepts, slopes and
    the residual standard deviation of the three-segment fit.

    Change points: the least-squares estimate, with an interval from the
    profile likelihood of all candidates, each weighted by
    ``(SSE / SSE_min) ** (-N / 2)``.  Intercepts and slopes: averages over all
    candidates by the same weights, with normal intervals that also hold how much
    the candidates differ (``averaged_lines``).  ``sigma``: the square root of the best fit's
    residual variance ``SSE_min / (N - 6)``, with a chi-squared
    interval (Wilson-Hilferty quantiles).
    """
    keys = _keys(series)
    if not series:
        df = df.withColumn("__series", F.lit(0))
    cands = candidates(segment_table(df, x, y, keys), keys)
    cands = cands.withColumn("N", F.col("s1.n") + F.col("s2.n") + F.col("s3.n"))
    per = Window.partitionBy(*keys)
    cands = cands.withColumn("__min", F.min("total_sse").over(per))
    logw = F.when(F.col("__min") <= 0, F.when(F.col("total_sse") <= 0, F.lit(0.0)).otherwise(F.lit(-1e300))) \
        .otherwise(-F.col("N") / 2 * F.log(F.col("total_sse") / F.col("__min")))
    cands = cands.withColumn("__w", F.exp(logw))
    cands = materialize(cands.withColumn("__w", F.col("__w") / F.sum("__w").over(per)))
    lo_q, hi_q = (1 - confidence) / 2, 1 - (1 - confidence) / 2

    def cp_interval(b: str, name: str) -> DataFrame:
        marg = cands.groupBy(*keys, F.col(b).alias("b")).agg(F.sum("__w").alias("w"))
        cum = marg.withColumn("cw", F.sum("w").over(Window.partitionBy(*keys).orderBy("b")
                                                    .rowsBetween(Window.unboundedPreceding, 0)))
        return cum.groupBy(*keys).agg(F.min(F.when(F.col("cw") >= lo_q - 1e-12, F.col("b"))).alias("lower"),
                                      F.min(F.when(F.col("cw") >= hi_q - 1e-12, F.col("b"))).alias("upper")) \
            .withColumn("parameter", F.lit(name))

    best = best_fit(cands, keys)
    z = z_value(confidence)
    # Six points leave nothing to judge the fit by: no deviation, no intervals.
    dof = F.when(F.col("N") > 6, F.col("N") - 6)
    sigma = F.sqrt(F.col("total_sse") / dof)
    rows = [F.struct(F.lit("cp_1").alias("parameter"), F.col("b1").cast("double").alias("estimate"),
                     F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper")),
            F.struct(F.lit("cp_2").alias("parameter"), F.col("b2").cast("double").alias("estimate"),
                     F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"))]
    def chi2_quantile(p: float, k):
        zp = -z if p < 0.5 else z
        return k * (1 - 2 / (9 * k) + zp * F.sqrt(2 / (9 * k))) ** 3

    rows.append(F.struct(F.lit("sigma").alias("parameter"), sigma.alias("estimate"),
                         F.sqrt(F.col("total_sse") / chi2_quantile(hi_q, dof)).alias("lower"),
                         F.sqrt(F.col("total_sse") / chi2_quantile(lo_q, dof)).alias("upper")))
    est = (best.select(*keys, F.explode(F.array(*rows)).alias("r")).select(*keys, "r.*")
           .unionByName(averaged_lines(cands, keys, dof, z)))
    cps = cp_interval("b1", "cp_1").unionByName(cp_interval("b2", "cp_2"))
    out = (est.join(cps.withColumnsRenamed({"lower": "__lo", "upper": "__hi"}), keys + ["parameter"], "left")
           .withColumns({"lower": F.coalesce("lower", F.col("__lo").cast("double")),
                         "upper": F.coalesce("upper", F.col("__hi").cast("double"))})
           .drop("__lo", "__hi"))
    return out.drop("__series") if not series else out
