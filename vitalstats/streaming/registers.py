"""Death registers loaded incrementally: a streaming cause table and an
append-only annual register with a load manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstats.plans.causes import CAUSE_KEYS, classify_causes, eligible_register, garbage_codes_frame
from vitalstats.sources import tables
from vitalstats.sources.sinks import file_version, latest_records, output_folder, publish, state_folder
from vitalstats.streaming.state import EpochState


def run_cause_stream(spark: SparkSession, deaths: str, cells: DataFrame, state_dir: str,
                     max_files_per_trigger: int | None = None) -> EpochState:
    """Stream the monthly register from ``deaths`` into the deaths-by-cause table.  The running sums live in Spark's state store (checkpointed in
    ``state_dir``); after each batch the updated table is committed."""
    state = EpochState(spark, f"{state_dir}/state")
    garbage = garbage_codes_frame(cells)
    reader = spark.readStream.schema(tables.MONTHLY_DEATHS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = classify_causes(eligible_register(reader.parquet(deaths)), garbage)
    sums = rows.groupBy(*CAUSE_KEYS).agg(F.sum("cantidad").alias("n"))

    def commit(batch: DataFrame, epoch: int) -> None:
        if state.last_epoch is not None and epoch <= state.last_epoch:
            return
        table = batch.select(*CAUSE_KEYS, F.coalesce("n", F.lit(0)).cast("long").alias("n"))
        state.commit(epoch, {"cause_deaths": table})

    query = (sums.writeStream.outputMode("complete")
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .foreachBatch(commit).trigger(availableNow=True).start())
    query.awaitTermination()
    return state


def cause_deaths_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly deaths by cause maintained while the register streams in."""
    state = run_cause_stream(spark, tables.stream_path(folder, "monthly_deaths"), tables.workbook_cells(spark, folder),
                             state_folder(spark, "cause_deaths_stream", folder, ["workbook_cells"]))
    return state.read("cause_deaths")


class RejectedFile(ValueError):
    pass


def load_register_files(spark: SparkSession, files: list[tuple[str, str]], register_dir: str,
                        schema=tables.ANNUAL_REGISTER_SCHEMA) -> DataFrame:
    """Bring the register in ``register_dir`` up to date with the ``(name, path)`` files, and return it.

    Files that have not arrived yet are passed over, and those already loaded are skipped.  A
    file that has changed since replaces its own rows and no others.
    Headers are normalised and matched by name; a file whose columns differ
    from ``schema`` is rejected.  Each file is written to its own new folder
    and only then recorded in the manifest, so a stopped load can simply be
    run again: a half-written file is invisible and written anew."""
    loaded = {tuple(r["tag"].rsplit(" ", 1)) for r in latest_records(spark, register_dir)}
    rejected = []
    for name, path in files:
        version = file_version(spark, path)
        if version is None or (name, str(version)) in loaded:
            continue
        df = tables.with_normalized_names(spark.read.parquet(path))
        if sorted(df.columns) != sorted(schema.names):
            rejected.append(name)
            continue
        publish(tables.conform(df, schema), register_dir, tag=f"{name} {version}")
    if rejected:
        raise RejectedFile(f"columns do not match the register: {', '.join(rejected)}")
    return read_register(spark, register_dir, schema)


def read_register(spark: SparkSession, register_dir: str, schema=tables.ANNUAL_REGISTER_SCHEMA) -> DataFrame:
    paths = [r["path"] for r in latest_records(spark, register_dir)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def annual_deaths_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the annual death files that have arrived since the last run: those for 2005-2022,
    and later the one for 2023."""
    names = ["annual_deaths", "annual_deaths_2023"]
    return load_register_files(spark, [(n, tables.table_path(folder, n)) for n in names],
                               output_folder(spark, "annual_deaths_incremental_load", folder))
