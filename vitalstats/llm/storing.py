"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from vitalstats.sources.sinks import shared_root


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` once and return it as read back.

    What follows no longer depends on executors that held parts of it, and
    Spark knows its size, so it can choose a broadcast where that is safe."""
    path = f"{shared_root(table.sparkSession)}/vitalstats/corpus/{name}-{uuid.uuid4().hex}"
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
