"""Joins that stay balanced when one key belongs to a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FREQUENT = 1000


def join_frequent_apart(rows: DataFrame, looked_up: DataFrame, key: str, copies: str, total: int) -> DataFrame:
    """Join ``rows`` with a table that has one row per ``key``.

    ``copies`` says how many of the ``total`` rows a key meets.  Fewer than FREQUENT keys can
    each meet more than that part of all rows, so these may be broadcast, and no task gets all
    rows of one of them.  Both tables are read twice and should be stored ones."""
    frequent = F.col(copies) * FREQUENT > total
    most = F.broadcast(looked_up.filter(frequent))
    return rows.join(most, key).unionByName(rows.join(most, key, "left_anti").join(looked_up.filter(~frequent), key))
