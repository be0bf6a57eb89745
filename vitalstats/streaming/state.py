"""Epoch-stamped state for ``foreachBatch`` sinks.

A table of the state is a list of folders.  A committed micro-batch writes new
folders and then appends one record with the lists to ``<state>/_log``, so its
changes become visible at once.  A batch that Spark replays after a failure finds
its epoch already committed and is skipped; a batch that died before its record was
written left nothing visible behind.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalstats.sources.sinks import read_log

_SCHEMA = T.StructType([
    T.StructField("epoch", T.LongType()),
    T.StructField("written_at", T.LongType()),
    T.StructField("tables", T.StringType()),
])


class EpochState:
    """The last committed state under ``folder``.  The log is read once; after that,
    this object is the only writer and knows what it committed.

    ``split`` has the schema of a table and the column by which it is split into folders, so
    that readers of a few of its values open no other files."""

    def __init__(self, spark: SparkSession, folder: str, split: Mapping[str, tuple[T.StructType, str]] | None = None):
        self.spark = spark
        self.split = split or {}
        self.folder = folder.rstrip("/")
        self.last_epoch: int | None = None
        self.tables: dict[str, list[str]] = {}
        log = read_log(spark, f"{self.folder}/_log", _SCHEMA)
        last = None if log is None else log.orderBy(F.desc("epoch"), F.desc("written_at")).first()
        if last is not None:
            self.last_epoch, self.tables = last["epoch"], json.loads(last["tables"])

    def parts(self, name: str) -> list[DataFrame]:
        """The parts of a table, oldest first."""
        return [self.part(name, path) for path in self.tables[name]]

    def part(self, name: str, path: str) -> DataFrame:
        # A part without rows has no file to take the schema from.
        reader = self.spark.read.schema(self.split[name][0]) if name in self.split else self.spark.read
        return reader.parquet(path)

    def read(self, name: str) -> DataFrame:
        """All parts of a table together."""
        return self.spark.read.parquet(*self.tables[name])

    def store(self, epoch: int, name: str, rows: DataFrame) -> str:
        """Write a part of a table, which nobody sees until its path is committed."""
        path = f"{self.folder}/{name}/epoch={epoch:012d}-{uuid.uuid4().hex[:8]}"
        rows.write.partitionBy(*([self.split[name][1]] if name in self.split else [])).parquet(path)
        return path

    def commit(self, epoch: int, replace: Mapping[str, DataFrame | str], append: Mapping[str, DataFrame] | None = None) -> None:
        """Write new tables and new parts of tables, then make them current at once.
        A table that is already stored is given by its path."""
        tables = {name: list(paths) for name, paths in self.tables.items()} | {name: [] for name in replace}
        for name, rows in [*replace.items(), *(append or {}).items()]:
            tables.setdefault(name, []).append(rows if isinstance(rows, str) else self.store(epoch, name, rows))
        record = [(int(epoch), time.time_ns(), json.dumps(tables))]
        self.spark.createDataFrame(record, _SCHEMA).coalesce(1).write.mode("append").json(f"{self.folder}/_log")
        self.last_epoch, self.tables = epoch, tables
