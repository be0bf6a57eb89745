"""Streaming maintenance of the current case table and counts over it.

The update feed is read as a stream.  Each micro-batch is merged into the
current case table (latest ``ultima_actualizacion`` wins, an update wins a
tie), and count tables over the current versions are corrected by deltas:
the affected cases' old versions are retracted from their groups and their
new versions added.  Results do not depend on how the feed is split into
batches, and late rows older than the kept version change nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalstats.functions.columns import parse_ymd
from vitalstats.operators.versions import latest_versions
from vitalstats.plans.covid import resident_adult
from vitalstats.sources import tables
from vitalstats.sources.sinks import materialize, state_folder
from vitalstats.streaming.state import EpochState

KEY, STAMP = "id_evento_caso", "ultima_actualizacion"
COMPACT_AFTER = 50
BUCKET, BUCKETS = "bucket", 64


@dataclass(frozen=True)
class CountView:
    """Number of current cases per group among those meeting ``where``.  Both read ``columns`` only."""
    name: str
    columns: tuple[str, ...]
    where: Callable[[], Column]
    groups: Callable[[], dict[str, Column]]

    def rows(self, cases: DataFrame, sign: int) -> DataFrame:
        g = self.groups()
        return cases.filter(self.where()).select(*[e.alias(k) for k, e in g.items()]).withColumn("n", F.lit(sign))

    def full(self, cases: DataFrame) -> DataFrame:
        return self.rows(cases, 1).groupBy(*self.groups()).agg(F.sum("n").cast("long").alias("n"))

    def apply(self, counts: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
        keys = list(self.groups())
        delta = self.rows(new, 1).unionByName(self.rows(old, -1))
        merged = counts.unionByName(delta.select(*keys, F.col("n").cast("long")))
        return merged.groupBy(*keys).agg(F.sum("n").cast("long").alias("n")).filter(F.col("n") != 0)


def _death_month() -> dict[str, Column]:
    d = parse_ymd("fecha_fallecimiento")
    return {"prov_id": F.col("residencia_provincia_id"), "anio_def": F.year(d), "mes_def": F.month(d)}


COVID_DEATHS_BY_MONTH = CountView(
    "covid_deaths_by_month",
    ("clasificacion_resumen", "residencia_pais_nombre", "residencia_provincia_id", "sexo", "edad_anios_meses", "edad", "fallecido",
     "fecha_fallecimiento"),
    lambda: resident_adult() & (F.col("fallecido") == "SI"),
    _death_month,
)
CONFIRMED_DAILY = CountView(
    "confirmed_daily",
    ("clasificacion_resumen", "residencia_provincia_id", "fecha_apertura"),
    lambda: F.col("clasificacion_resumen") == "Confirmado",
    lambda: {"prov_id": F.col("residencia_provincia_id"), "fecha": parse_ymd("fecha_apertura")},
)


def in_buckets(cases: DataFrame, columns: Sequence[str] = tables.LINE_LIST_COLUMNS) -> DataFrame:
    """``columns`` of the line list with the bucket of each case, by which the state is split."""
    return cases.select(*columns, F.pmod(F.xxhash64(KEY), F.lit(BUCKETS)).cast("int").alias(BUCKET))


def by_bucket(cases: DataFrame) -> DataFrame:
    """Deal out rows so that each task has few buckets, and large buckets have several tasks."""
    return cases.repartitionByRange(BUCKET, KEY)


def first_snapshot(base: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` of the line list's distinct rows, dealt out by bucket.

    Rows that differ in other columns only are not repeats.  A hash stands for those columns, so that
    their text is not shuffled; as it passes over nulls, it also takes in where they are."""
    others = [x for c in tables.LINE_LIST_COLUMNS if c not in columns for x in (F.col(c), F.isnull(c))]
    rows = in_buckets(base.withColumn("others", F.xxhash64(F.lit(0), *others)), [*columns, "others"])
    # Repeats are dropped where the rows are written, so they are shuffled once.
    return by_bucket(rows).distinct().drop("others")


def current_cases(state: EpochState, ids: DataFrame | None = None) -> DataFrame:
    """The current version of every case, or of those in ``ids`` (case id, bucket).

    The state holds a snapshot and, in parts of their own, the versions that
    later batches brought.  For ``ids``, only the files of their buckets are read."""
    snapshot, *changes = state.parts("cases")
    if ids is not None:
        # At most BUCKETS numbers reach the driver.
        touched = F.col(BUCKET).isin([r[BUCKET] for r in ids.select(BUCKET).distinct().collect()])
        snapshot, changes, ids = snapshot.filter(touched), [c.filter(touched) for c in changes], ids.select(KEY)
        snapshot, changes = snapshot.join(ids, KEY, "left_semi"), [c.join(ids, KEY, "left_semi") for c in changes]
    if not changes:
        return snapshot
    newer = latest_versions(snapshot.limit(0), reduce(DataFrame.unionByName, changes), KEY, STAMP)
    return snapshot.join(newer, KEY, "left_anti").unionByName(newer)


def _apply_batch(state: EpochState, views: tuple[CountView, ...], compact_after: int, columns: Sequence[str]):
    def apply(batch: DataFrame, epoch: int) -> None:
        if state.last_epoch is not None and epoch <= state.last_epoch:
            return
        if len(state.tables["cases"]) > compact_after:
            # No new batch is part of the snapshot, so the epoch stays.
            state.commit(state.last_epoch, {"cases": by_bucket(current_cases(state))})
        incoming = materialize(in_buckets(latest_versions(batch.limit(0), batch, KEY, STAMP, columns), columns))
        old = current_cases(state, incoming.select(KEY, BUCKET))
        known = old.select(KEY, F.col(STAMP).alias("known_at"))
        new = materialize(incoming.join(known, KEY, "left")
                          .filter(F.col("known_at").isNull() | (F.col(STAMP) >= F.col("known_at")))
                          .select(*columns, BUCKET))
        # Not stored: each view reads only the rows and columns that it counts.
        replaced = old.join(new, KEY, "left_semi")
        state.commit(epoch, {v.name: v.apply(state.read(v.name), replaced, new) for v in views}, {"cases": by_bucket(new)})
    return apply


def run_case_stream(spark: SparkSession, base: DataFrame, updates: str, state_dir: str,
                    views: tuple[CountView, ...] = (), max_files_per_trigger: int | None = None,
                    compact_after: int = COMPACT_AFTER, columns: Sequence[str] = tables.LINE_LIST_COLUMNS) -> EpochState:
    """Merge the update files at ``updates``, read as a stream, into ``base`` and
    keep ``views`` current; returns the committed state.

    ``state_dir`` holds the stream checkpoint and the state, so calling this again
    with the same folder resumes where it stopped.  A batch writes the versions
    that it changes and no others, and reads no more of the state than the buckets of its
    cases.  When more than ``compact_after`` parts have
    gathered, they are merged into a new snapshot.

    The state keeps ``columns`` of each case: its id, the time of its last update and what ``views``
    read, at least.  Leave out the others if only the counts are wanted."""
    schema = T.StructType([*[tables.LINE_LIST_SCHEMA[c] for c in columns], T.StructField(BUCKET, T.IntegerType())])
    state = EpochState(spark, f"{state_dir}/state", {"cases": (schema, BUCKET)})
    if state.last_epoch is None:
        path = state.store(-1, "cases", first_snapshot(base, columns))
        start = state.part("cases", path)
        state.commit(-1, {"cases": path, **{v.name: v.full(start) for v in views}})
    reader = spark.readStream.schema(tables.LINE_LIST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(updates).writeStream
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .foreachBatch(_apply_batch(state, views, compact_after, columns))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return state


def _streamed(spark: SparkSession, folder: str, job: str, views: tuple[CountView, ...] = ()) -> EpochState:
    counted = {KEY, STAMP}.union(*[v.columns for v in views])
    columns = [c for c in tables.LINE_LIST_COLUMNS if c in counted or not views]
    return run_case_stream(spark, tables.covid_cases(spark, folder), tables.stream_path(folder, "case_updates"),
                           state_folder(spark, job, folder, ["covid_cases"]), views, columns=columns)


def case_updates_stream_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Current case table after streaming the update feed into the line list."""
    return current_cases(_streamed(spark, folder, "case_updates_stream_merge")).select(*tables.LINE_LIST_COLUMNS)


def stream_covid_deaths_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly COVID-19 deaths per province over the current case versions,
    corrected as updates stream in."""
    state = _streamed(spark, folder, "stream_covid_deaths_by_month", (COVID_DEATHS_BY_MONTH,))
    return state.read(COVID_DEATHS_BY_MONTH.name).select("prov_id", "anio_def", "mes_def", F.col("n").alias("n_def_covid"))


def stream_confirmed_cases_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily confirmed cases per province over the current case versions."""
    state = _streamed(spark, folder, "stream_confirmed_cases_daily", (CONFIRMED_DAILY,))
    return state.read(CONFIRMED_DAILY.name).select("prov_id", "fecha", F.col("n").alias("confirmed"))
