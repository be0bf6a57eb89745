"""Running totals over a whole table without gathering any group in one task."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOTS = 4096


def scattered(*keys: Column | str) -> tuple[Column, Column]:
    """A slot and an order within it that spread rows by the hash of ``keys``."""
    hashed = F.xxhash64(*keys)
    return F.pmod(F.shiftright(hashed, 20), F.lit(SLOTS)), hashed


def as_stored(table: DataFrame, chunk: int = 1 << 17) -> tuple[Column, Column] | None:
    """A slot and an order within it that keep the rows of ``table`` as its
    Parquet files hold them, or None if it does not come straight from files."""
    row = F.col("_metadata.row_index")
    try:
        table.select(row)
    except AnalysisException:
        return None
    return F.struct(F.col("_metadata.file_name"), F.floor(row / chunk)), row


def with_preceding(rows: DataFrame, group: list[str], slot: str, order: list[Column], amount: Column,
                   name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows of the same ``group``
    that come earlier, ordered by ``slot`` and then by ``order``.

    Only the rows of one (group, slot) pair are sorted together; everything
    before them comes from a table with one total per pair.  So a group that
    holds most of the table is spread over as many tasks as it has slots.
    Nulls in ``group`` form a group of their own.  Rows that tie on ``order``
    follow each other in any order.  ``rows`` is read twice and should be a
    stored table, or cheap to compute."""
    keys = [*group, slot]
    totals = rows.groupBy(*keys).agg(F.sum(amount).alias("_total"))
    earlier = Window.partitionBy(*group).orderBy(slot).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*[F.col(k).alias(f"_{k}") for k in keys],
                            F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return (rows.withColumn("_within", F.coalesce(F.sum(amount).over(within), F.lit(0)))
            .join(offsets, same)
            .select(*rows.columns, (F.col("_offset") + F.col("_within")).alias(name)))
