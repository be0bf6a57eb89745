"""Versioned outputs that replace earlier results without deleting anything.

A job publishes each result into a new folder ``<base>/run=<id>`` and only
then appends a one-line record to ``<base>/_log``.  Readers follow the latest
record, so a result becomes visible all at once, a job that dies half-way
leaves the previous result in place, and no earlier output is ever removed
by the library.  Everything goes through Spark's own readers and writers,
so the base folder may be on any file system the cluster can reach.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Mapping, Sequence
from hashlib import sha256

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("written_at", T.LongType()),
    T.StructField("tag", T.StringType()),
])

_local_roots: dict[int, str] = {}


def shared_root(spark: SparkSession) -> str:
    """Folder for job outputs and stream state: the cluster's
    ``spark.checkpoint.dir``.

    In local mode without that setting, a fresh folder is created for the
    session; on a cluster the setting is required, because a machine-local
    folder is not visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    key = id(spark.sparkContext)
    if key not in _local_roots:
        _local_roots[key] = tempfile.mkdtemp(prefix="vitalstats-")
        spark.sparkContext.setCheckpointDir(_local_roots[key])
    return _local_roots[key]


def _named(spark: SparkSession, job: str, key: str) -> str:
    return f"{shared_root(spark)}/vitalstats/{job}/{sha256(key.encode()).hexdigest()[:16]}"


def output_folder(spark: SparkSession, job: str, folder: str) -> str:
    """Where ``job`` publishes its results for the tables in ``folder``.  It is the
    same for every run, so a new result replaces the one before it."""
    return _named(spark, job, folder.rstrip("/"))


def file_version(spark: SparkSession, path: str) -> int | None:
    """A number that changes with the names, sizes and times of the files at ``path``,
    or None if there are none."""
    try:
        files = spark.read.format("binaryFile").load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return files.agg(F.sum(F.xxhash64("path", "length", "modificationTime") % (1 << 40))).first()[0]


def state_folder(spark: SparkSession, job: str, folder: str, tables: Sequence[str]) -> str:
    """Where ``job`` keeps what it has made of ``folder``, starting from ``tables``.

    A later run finds it and goes on from there.  The versions of ``tables`` are part of the
    key, so a job starts anew when one of them changes.  Feeds that grow by new files
    do not belong there: a stream's checkpoint tells which files it has read."""
    versions = [file_version(spark, f"{folder.rstrip('/')}/{t}.parquet") for t in tables]
    return _named(spark, job, f"{folder.rstrip('/')} {versions}")


def new_run_id() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The records of a log, or None if nothing has been logged yet."""
    try:
        return spark.read.schema(schema).json(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def log_records(spark: SparkSession, base: str) -> DataFrame | None:
    return read_log(spark, f"{base}/_log", _LOG_SCHEMA)


def append_log(spark: SparkSession, base: str, run_id: str, path: str, fmt: str, tag: str = "") -> None:
    row = [(run_id, path, fmt, time.time_ns(), tag)]
    spark.createDataFrame(row, _LOG_SCHEMA).coalesce(1).write.mode("append").json(f"{base}/_log")


def latest_record(spark: SparkSession, base: str, tag: str | None = None):
    logs = log_records(spark, base)
    if logs is None:
        return None
    if tag is not None:
        logs = logs.filter(F.col("tag") == tag)
    rows = logs.orderBy(F.col("written_at").desc(), F.col("run_id").desc()).limit(1).collect()
    return rows[0] if rows else None


def latest_records(spark: SparkSession, base: str) -> list[Row]:
    """The newest record of each file in a log whose tags are ``<file> <version>``."""
    logs = log_records(spark, base)
    if logs is None:
        return []
    newest = logs.groupBy(F.regexp_extract("tag", "^(.*) [^ ]*$", 1).alias("file")).agg(F.max_by(F.struct("tag", "path"), F.struct("written_at", "run_id")).alias("r"))
    return newest.select("r.*").collect()


def publish(df: DataFrame, base: str, fmt: str = "parquet", tag: str = "", partition_by: Sequence[str] = (),
            **options) -> str:
    """Write ``df`` as a new version under ``base`` and make it the current one."""
    spark = df.sparkSession
    run_id = new_run_id()
    path = f"{base}/run={run_id}"
    df.write.format(fmt).options(**options).partitionBy(*partition_by).mode("errorifexists").save(path)
    append_log(spark, base, run_id, path, fmt, tag)
    return path


def publish_parts(parts: Mapping[str, DataFrame], base: str) -> str:
    """Publish several tables as Parquet in one version, each in the folder that names it.

    Use this rather than ``partition_by`` to set a few rows apart from a large table: Spark sorts
    by the partition column first, and so would hold or spill whole parts of the input."""
    spark = next(iter(parts.values())).sparkSession
    run_id = new_run_id()
    path = f"{base}/run={run_id}"
    for folder, df in parts.items():
        df.write.parquet(f"{path}/{folder}")
    append_log(spark, base, run_id, path, "parquet")
    return path


def read_current(spark: SparkSession, base: str, schema: T.StructType | None = None, tag: str | None = None, **options) -> DataFrame | None:
    """The latest published version under ``base``, or None if there is none."""
    rec = latest_record(spark, base, tag)
    if rec is None:
        return None
    reader = spark.read.format(rec["format"]).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(rec["path"])


CSV_OPTIONS = {
    "header": "true",
    # A quote inside a value is doubled, as other programs write and read it.
    "escape": '"',
    # Spark's CSV writer trims values by default; text is kept as written.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# The writer marks null as an unquoted empty field and empty text as "".
# Reading with a null marker that never occurs in text (NUL) keeps the two
# apart: the unquoted empty field reads as null, the quoted one as "".
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000", "multiLine": "true"}


def publish_csv(df: DataFrame, base: str) -> DataFrame:
    """Publish ``df`` as CSV with a header and return the published table,
    read back with ``df``'s schema.  Values keep their spaces, quotes and line
    breaks, and empty text stays distinct from null."""
    spark = df.sparkSession
    path = publish(df, base, "csv", **CSV_OPTIONS)
    return spark.read.schema(df.schema).options(**CSV_READ_OPTIONS).csv(path)


def publish_table(df: DataFrame, base: str) -> DataFrame:
    """Publish ``df`` as Parquet and return the published table."""
    path = publish(df, base, "parquet")
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in
    the shared folder, for small intermediate tables that a plan reads
    several times."""
    shared_root(df.sparkSession)
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_root(df.sparkSession)}/vitalstats/_checkpoints")
    return df.checkpoint(eager=True)
