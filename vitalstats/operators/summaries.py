"""Descriptive summaries: frequency tables, numeric summaries, table profiles."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def frequency_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column and value: ``n``, ``percent`` of all rows and ``valid_percent``
    of non-null rows (null on the null row).  All columns are counted in one
    pass: rows are unpivoted to (column, value) and aggregated once."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("kv")).select("kv.*")
    counts = long.groupBy("column_name", "value").agg(F.count("*").alias("n"))
    per_col = Window.partitionBy("column_name")
    total = F.sum("n").over(per_col)
    valid = F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).over(per_col)
    return counts.select("column_name", "value", "n", (F.col("n") / total).alias("percent"),
                         F.when(F.col("value").isNotNull(), F.col("n") / valid).alias("valid_percent"))


def numeric_summary(df: DataFrame, column: str) -> DataFrame:
    """Count, nulls, extremes, quartiles (linear interpolation between order
    statistics) and mean of one numeric column."""
    c = F.col(column)
    q = F.percentile(c, [0.25, 0.5, 0.75])
    out = df.agg(F.count(c).alias("n"), F.count_if(c.isNull()).alias("nulls"),
                 F.min(c).alias("min_age"), q.alias("q"), F.avg(c).alias("mean"), F.max(c).alias("max_age"))
    return out.select("n", "nulls", "min_age", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                      "mean", F.col("q")[2].alias("q3"), "max_age")


def table_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: type, rows, nulls, exact distinct count and the
    extremes in the column's own order written as text.

    Rows, nulls and extremes come from one aggregate over the table.  Only the distinct
    counts need a shuffle.  Each of them reads its own column alone and drops repeats before
    that shuffle, so no row is ever copied once per column."""
    fields = df.schema.fields

    def text(value: Column, kind: T.DataType) -> Column:
        # Fractions of a second are left out of a time's text.
        return F.substring(value.cast("string"), 1, 19) if isinstance(kind, (T.TimestampType, T.TimestampNTZType)) else value.cast("string")

    of = {f.name: F.col(f"`{f.name}`") for f in fields}
    known = df.agg(F.count("*").alias("rows"), *[
        F.struct(F.count_if(of[f.name].isNull()).alias("nulls"), text(F.min(of[f.name]), f.dataType).alias("min_value"),
                 text(F.max(of[f.name]), f.dataType).alias("max_value")).alias(f"c{i}") for i, f in enumerate(fields)])
    long = known.select("rows", F.explode(F.array(*[
        F.struct(F.lit(i).alias("place"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"), *[F.col(f"c{i}.{c}").alias(c) for c in ("nulls", "min_value", "max_value")])
        for i, f in enumerate(fields)])).alias("column")).select("rows", "column.*")
    distinct = reduce(DataFrame.union, [
        df.select(of[f.name].alias("value")).filter("value is not null").distinct().agg(F.count("*").alias("distinct_values")).select(F.lit(i).alias("place"), "distinct_values")
        for i, f in enumerate(fields)])
    return (long.join(distinct, "place")
            .select(F.lit(table_name).alias("table_name"), "column_name", "data_type", "rows", "nulls", "distinct_values", "min_value", "max_value"))
