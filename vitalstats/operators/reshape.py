"""Reshaping operators: fill-down, grids, null-safe joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_down(df: DataFrame, value: str | Column, name: str, partition_by: Sequence[str], order_by: str) -> DataFrame:
    """Carry the last non-null ``value`` forward in ``order_by`` order within
    each partition; leading nulls stay null.  Needs an explicit order column,
    never the order rows happen to arrive in."""
    v = F.col(value) if isinstance(value, str) else value
    w = (Window.partitionBy(*partition_by).orderBy(order_by)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(name, F.last(v, ignorenulls=True).over(w))


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Equi-join on ``keys`` where null keys match each other; the result
    keeps the left key columns once."""
    r = right
    renamed = {k: f"__r_{k}" for k in keys}
    for k, tmp in renamed.items():
        r = r.withColumnRenamed(k, tmp)
    cond = None
    for k, tmp in renamed.items():
        c = left[k].eqNullSafe(r[tmp])
        cond = c if cond is None else cond & c
    out = left.join(r, cond, how)
    if how in ("full", "outer", "full_outer", "right", "right_outer"):
        for k, tmp in renamed.items():
            out = out.withColumn(k, F.coalesce(left[k], F.col(tmp)))
    return out.drop(*renamed.values())


def explode_domains(df: DataFrame, domains: dict[str, Sequence]) -> DataFrame:
    """Repeat each row once per combination of the literal ``domains``
    (for example every month 1-12), using generators instead of a join."""
    out = df
    for name, values in domains.items():
        out = out.withColumn(name, F.explode(F.array(*[F.lit(v) for v in values])))
    return out


def observed_domains(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row holding, per column, the set of values observed in ``df``
    (null included, wrapped in a struct so it survives the set).

    Used as a scalar subquery: partial sets per task, merged once, then
    attached to every row as a literal.  Its size is the number of distinct
    values, not the number of rows.
    """
    return df.select([F.collect_set(F.struct(F.col(c).alias("v"))).alias(c) for c in columns])


def complete_grid(counts: DataFrame, nested: Sequence[str], crossed: Sequence[str], value: str, fill=0) -> DataFrame:
    """Add the missing key combinations of a count table with ``fill``.

    Combinations of ``nested`` keep their observed tuples; each of the
    ``crossed`` keys takes every value observed anywhere in ``counts``; the
    two are crossed.  Null is a value like any other.
    """
    sets = observed_domains(counts, crossed)
    grid = counts.select(*nested).distinct()
    for c in crossed:
        grid = grid.withColumn(c, F.explode(sets.select(c).scalar()))
        grid = grid.withColumn(c, F.col(c).getField("v"))
    filled = null_safe_join(grid, counts, list(nested) + list(crossed), "left")
    return filled.withColumn(value, F.coalesce(F.col(value), F.lit(fill)))
