"""Keeping the latest version of each record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_versions(current: DataFrame, updates: DataFrame, key: str, stamp: str,
                    columns: Sequence[str] | None = None) -> DataFrame:
    """Merge ``updates`` into ``current``: per ``key`` keep the version with the
    latest ``stamp``, an update winning a tie; exact repeats collapse.

    Rows are dealt out by ``key`` before the window sorts them.  Spark would otherwise sort
    each part of the input as well, to keep one row per key before the shuffle; as most keys
    have one version, that saves nothing and spills whole rows.  A key with very many versions
    is sorted by one task, on disk if need be.  Applying the same updates twice gives the same table.
    """
    cols = list(columns or current.columns)
    versions = (current.select(*cols).withColumn("__src", F.lit(0))
                .unionByName(updates.select(*cols).withColumn("__src", F.lit(1))))
    newest = Window.partitionBy(key).orderBy(F.col(stamp).desc_nulls_last(), F.col("__src").desc())
    return (versions.repartition(key).withColumn("__rank", F.row_number().over(newest))
            .filter(F.col("__rank") == 1)
            .select(*cols))
