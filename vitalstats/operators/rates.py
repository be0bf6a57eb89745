"""Rate operators: crude rates per row and directly standardised rates per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalstats.functions.stats import PER_100K, count_limits, crude_rate, rate_method


def with_crude_rate(df: DataFrame, x: str, n: str, names=("value", "lowercl", "uppercl"),
                    confidence: float = 0.95, metadata: bool = False) -> DataFrame:
    """Add the rate of count ``x`` over population ``n`` per 100,000 with its
    95% limits (exact Poisson below 10, Byar's from 10).  With ``metadata``
    also add ``confidence``, ``statistic`` and ``method`` columns."""
    value, lower, upper = crude_rate(F.col(x), F.col(n), confidence)
    out = df.withColumns({names[0]: value, names[1]: lower, names[2]: upper})
    if metadata:
        out = out.withColumns({
            "confidence": F.lit(f"{round(confidence * 100)}%"),
            "statistic": F.lit("rate per 100000"),
            "method": rate_method(F.col(x)),
        })
    return out


def strict_sum(c: str | Column) -> Column:
    """Sum that is null when any input is null (a rate over a group with a
    missing population is unknown, not smaller)."""
    v = F.col(c) if isinstance(c, str) else c
    return F.when(F.count_if(v.isNull()) == 0, F.sum(v))


def dsr_aggregates(x: str, n: str, w: str) -> list[Column]:
    """Per-group sums that the directly standardised rate needs."""
    xd, nd, wd = F.col(x).cast("double"), F.col(n).cast("double"), F.col(w).cast("double")
    usable = nd.isNotNull() & (nd > 0)
    return [
        F.sum(F.coalesce(F.col(x), F.lit(0))).alias("__o"),
        F.sum(F.when(usable, wd * xd / nd)).alias("__s1"),
        F.sum(F.when(usable, wd * wd * xd / (nd * nd))).alias("__s2"),
        F.sum(wd).alias("__w"),
        F.count_if(~usable | wd.isNull()).alias("__bad"),
    ]


def dsr_columns(names=("value", "lowercl", "uppercl"), confidence: float = 0.95,
                multiplier: float = PER_100K, min_count: int = 10) -> dict[str, Column]:
    """Dobson's limits around the standardised rate from the sums of
    ``dsr_aggregates``.  Null when there are fewer than ``min_count`` events,
    a stratum lacks a usable population or standard, or the standard is 0."""
    o = F.col("__o")
    lower_o, upper_o = count_limits(o, confidence, exact=False)
    ok = (o >= min_count) & (F.col("__bad") == 0) & (F.col("__w") > 0)
    dsr = F.col("__s1") / F.col("__w")
    spread = F.sqrt(F.col("__s2") / (F.col("__w") * F.col("__w")) / o.cast("double"))
    return {
        names[0]: F.when(ok, dsr * multiplier),
        names[1]: F.when(ok, (dsr + spread * (lower_o - o)) * multiplier),
        names[2]: F.when(ok, (dsr + spread * (upper_o - o)) * multiplier),
    }


def standardized_rate(df: DataFrame, by: Sequence[str], x: str, n: str, w: str,
                      names=("value", "lowercl", "uppercl"), extra: Sequence[Column] = (),
                      confidence: float = 0.95) -> DataFrame:
    """Directly standardised rate per group of ``by`` over the group's strata
    (rows): count ``x``, population ``n`` and standard population ``w``.
    ``extra`` aggregates are computed in the same pass."""
    agg = df.groupBy(*by).agg(*dsr_aggregates(x, n, w), *extra)
    return agg.withColumns(dsr_columns(names, confidence)).drop("__o", "__s1", "__s2", "__w", "__bad")
