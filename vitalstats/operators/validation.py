"""Rule-based validation that splits rows into clean and quarantined."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_failed_checks(df: DataFrame, checks: dict[str, Column], name: str = "failed_checks") -> DataFrame:
    """Add an array of the names of the checks each row fails (a check's
    column is true when the row fails it; null counts as passing)."""
    names = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(n)) for n, cond in checks.items()])
    return df.withColumn(name, F.array_compact(names))


def check_counts(df: DataFrame, checks: dict[str, Column], weight: Column | None = None) -> DataFrame:
    """Rows failing each check (and their summed weight) in one aggregate,
    one output row per check, zero rows included."""
    aggs = []
    for i, cond in enumerate(checks.values()):
        fails = F.coalesce(cond, F.lit(False))
        aggs.append(F.count_if(fails).alias(f"r{i}"))
        if weight is not None:
            aggs.append(F.coalesce(F.sum(F.when(fails, F.coalesce(weight, F.lit(0)))), F.lit(0)).alias(f"w{i}"))
    wide = df.agg(*aggs)
    fields = lambda i, n: [F.lit(n).alias("check"), F.col(f"r{i}").cast("long").alias("rows")] + (
        [F.col(f"w{i}").cast("long").alias("deaths")] if weight is not None else [])
    return wide.select(F.inline(F.array(*[F.struct(*fields(i, n)) for i, n in enumerate(checks)])))
