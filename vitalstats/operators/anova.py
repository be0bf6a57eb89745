"""F test of an additive two-way model on unbalanced cells.

Spark reduces the rows to cell moments (count, sum, sum of squares per
level of the variable and level of the factor) in one aggregate.  The least
squares fit then needs only those cells, whose number is bounded by the two
factors' levels, so each variable's fit is one small pandas task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalstats.functions.stats import f_upper_tail

ANOVA_SCHEMA = T.StructType([
    T.StructField("variable", T.StringType()),
    T.StructField("f_statistic", T.DoubleType()),
    T.StructField("df1", T.IntegerType()),
    T.StructField("df2", T.IntegerType()),
    T.StructField("p_value", T.DoubleType()),
])


def additive_fit(cells: pd.DataFrame) -> tuple[float, int, int, float]:
    """(F, df1, df2, p) of ``y ~ level + factor`` from cell moments with
    columns level, factor, n, s (sum of y) and ss (sum of y squared)."""
    n = cells["n"].to_numpy(float)
    s = cells["s"].to_numpy(float)
    ss = cells["ss"].to_numpy(float)
    total_n = n.sum()
    mean = s.sum() / total_n
    sst = ss.sum() - total_n * mean * mean
    within = (ss - s * s / n).sum()
    levels = sorted(cells["level"].unique())
    factors = sorted(cells["factor"].unique())
    x = np.ones((len(cells), 1 + max(len(levels) - 1, 0) + max(len(factors) - 1, 0)))
    for j, lv in enumerate(levels[1:], start=1):
        x[:, j] = (cells["level"] == lv).to_numpy(float)
    off = len(levels)
    for j, fv in enumerate(factors[1:], start=off):
        x[:, j] = (cells["factor"] == fv).to_numpy(float)
    root = np.sqrt(n)
    xw, yw = x * root[:, None], (s / n) * root
    beta, *_ = np.linalg.lstsq(xw, yw, rcond=None)
    between = float(((yw - xw @ beta) ** 2).sum())
    sse = within + between
    p = int(np.linalg.matrix_rank(xw))
    df1, df2 = p - 1, int(total_n) - p
    if df1 <= 0 or df2 <= 0 or sse <= 0:
        return float("nan"), df1, df2, float("nan")
    f = ((sst - sse) / df1) / (sse / df2)
    return float(f), df1, df2, float(f_upper_tail(f, df1, df2))


def _fit_group(key, pdf):
    f, d1, d2, p = additive_fit(pdf)
    return pd.DataFrame([{"variable": key[0], "f_statistic": f, "df1": d1, "df2": d2, "p_value": p}])


def two_way_anova(df: DataFrame, y: str, variables: Sequence[str], factor: str) -> DataFrame:
    """One F test per variable of ``y ~ variable + factor``.  Rows with a null
    response are left out; a null level or factor is a category of its own."""
    long = df.select(F.col(y).cast("double").alias("y"), F.coalesce(F.col(factor).cast("string"), F.lit("")).alias("factor"),
                     F.explode(F.array(*[F.struct(F.lit(v).alias("variable"), F.coalesce(F.col(v).cast("string"), F.lit("")).alias("level"))
                                         for v in variables])).alias("v"))
    cells = (long.filter(F.col("y").isNotNull())
             .groupBy(F.col("v.variable").alias("variable"), F.col("v.level").alias("level"), "factor")
             .agg(F.count("*").alias("n"), F.sum("y").alias("s"), F.sum(F.col("y") * F.col("y")).alias("ss")))
    return cells.groupBy("variable").applyInPandas(_fit_group, ANOVA_SCHEMA)
