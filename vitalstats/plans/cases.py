"""Line-list maintenance and data quality: repeats, versions, validation,
profiles and frequency tables of the raw case list and death register."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstats.functions import schemes
from vitalstats.functions.columns import first_int, is_in, leading_int, parse_ymd
from vitalstats.operators.summaries import frequency_table, numeric_summary, table_profile
from vitalstats.operators.validation import check_counts, with_failed_checks
from vitalstats.operators.versions import latest_versions
from vitalstats.sources import tables
from vitalstats.sources.sinks import output_folder, publish, publish_parts, publish_table

KEY, STAMP = "id_evento_caso", "ultima_actualizacion"


def distinct_case_rows(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The line list without exact repeated rows, published as Parquet.

    Equal rows have equal case ids.  Rows are dealt out by them first, as looking for repeats
    within each part of the input would hold nearly all of its rows in memory."""
    out = tables.covid_cases(spark, folder).repartition(KEY).distinct()
    return publish_table(out, output or output_folder(spark, "distinct_case_rows", folder))


REJECTED_LINE = "linea_rechazada"


def load_case_csv(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Load the line list from its CSV file and publish it under ``output``, with rejected lines
    in a table of their own.

    Returns both together: good rows with null in ``linea_rechazada``, and rejected lines with
    their text there and nothing else.  So a count of one file's records always adds up."""
    records = publish_table(tables.read_csv_records(spark, path, tables.LINE_LIST_SCHEMA, REJECTED_LINE), f"{output}/records")
    good = publish_table(records.filter(F.col(REJECTED_LINE).isNull()).drop(REJECTED_LINE), f"{output}/cases")
    rejected = publish_table(records.filter(F.col(REJECTED_LINE).isNotNull()).select(REJECTED_LINE), f"{output}/rejected")
    return good.unionByName(rejected, allowMissingColumns=True)


def merged_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Current case table: every case's latest version over the line list and
    its update feed (an update wins a tie)."""
    return latest_versions(tables.covid_cases(spark, folder), tables.case_updates(spark, folder), KEY, STAMP,
                           tables.LINE_LIST_COLUMNS)


def case_snapshot_upsert(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Upsert the update feed into the case table and publish the merged table."""
    return publish_table(merged_cases(spark, folder), output or output_folder(spark, "case_snapshot_upsert", folder))


def case_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How classification and death status moved between each line-list case
    and its merged current version.

    Before and after come out of the same grouped pass over all versions, so
    no join of the case table with itself is needed."""
    cols = [KEY, STAMP, "clasificacion_resumen", "fallecido"]
    versions = (tables.covid_cases(spark, folder).select(*cols).withColumn("__src", F.lit(0))
                .unionByName(tables.case_updates(spark, folder).select(*cols).withColumn("__src", F.lit(1))))
    status = F.struct("clasificacion_resumen", "fallecido")
    per_case = versions.groupBy(KEY).agg(
        F.max_by(status, F.when(F.col("__src") == 0, F.col(STAMP))).alias("before"),
        F.max_by(status, F.struct(STAMP, "__src")).alias("after"),
        F.count_if(F.col("__src") == 0).alias("__in_list"))
    return (per_case.filter(F.col("__in_list") > 0)
            .groupBy(F.col("before.clasificacion_resumen").alias("clasificacion_before"),
                     F.col("after.clasificacion_resumen").alias("clasificacion_after"),
                     F.col("before.fallecido").alias("fallecido_before"),
                     F.col("after.fallecido").alias("fallecido_after"))
            .agg(F.count("*").alias("cases")))


def late_case_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Update rows older than the version the merge keeps for their case."""
    updates = tables.case_updates(spark, folder).select(KEY, STAMP).distinct()
    cases = tables.covid_cases(spark, folder).select(KEY, STAMP).join(updates, KEY, "left_semi")
    kept = cases.unionByName(updates).groupBy(KEY).agg(F.max(STAMP).alias("kept_at"))
    late = updates.join(kept, KEY, "inner").filter(F.col(STAMP) < F.col("kept_at"))
    return late.select(KEY, F.col(STAMP).alias("updated_at"), "kept_at",
                       F.timestamp_diff("SECOND", F.col(STAMP), F.col("kept_at")).cast("long").alias("lag_seconds"))


DATE_COLUMNS = ["fecha_inicio_sintomas", "fecha_apertura", "fecha_internacion", "fecha_cui_intensivo",
                "fecha_fallecimiento", "fecha_diagnostico"]


def case_checks(known_province) -> dict:
    """Validation rules of the line list; each column is true on failure."""
    bad_date = None
    for c in DATE_COLUMNS:
        cond = F.col(c).isNotNull() & (F.col(c) != "") & parse_ymd(c).isNull()
        bad_date = cond if bad_date is None else bad_date | cond
    unit = F.col("edad_anios_meses")
    return {
        "bad_date": bad_date,
        "bad_age": (F.col("edad").isNull() | (F.col("edad") < 0) | ~is_in(unit, ["Años", "Meses"])
                    | ((unit == "Años") & (F.col("edad") > 120))),
        "bad_sex": ~is_in("sexo", ["F", "M", "NR"]),
        "bad_province": ~((F.col("residencia_provincia_id") == 99) | known_province),
        "death_without_date": (F.col("fallecido") == "SI") & (F.col("fecha_fallecimiento").isNull()
                                                               | (F.col("fecha_fallecimiento") == "")),
    }


def case_validation_quarantine(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Validate line-list rows: publish them, clean and quarantined ones apart,
    with their reasons, and return one row per distinct failing case version
    and reason."""
    base = output or output_folder(spark, "case_validation_quarantine", folder)
    cases = tables.covid_cases(spark, folder)
    known = tables.provinces(spark, folder).select(F.col("prov_id").alias("__known"))
    marked = cases.join(known, cases["residencia_provincia_id"] == known["__known"], "left")
    checked = with_failed_checks(marked, case_checks(F.col("__known").isNotNull())).drop("__known")
    failed = F.size("failed_checks") > 0
    # Clean rows have no failed checks, so the list need not be made again for them.
    clean = checked.filter(~failed).withColumn("failed_checks", F.array().cast("array<string>"))
    path = publish_parts({"quarantined=true": checked.filter(failed), "quarantined=false": clean}, base)
    quarantined = spark.read.parquet(f"{path}/quarantined=true")
    return (quarantined.select(KEY, STAMP, F.explode("failed_checks").alias("reason")).distinct())


def register_checks(known_province) -> dict:
    """Validation rules of the monthly death register; true on failure."""
    age = leading_int("grupo_etario")
    return {
        "bad_weight": F.col("cantidad").isNull() | (F.col("cantidad") < 1),
        "bad_code": ~F.coalesce(F.col("cod_causa_muerte_CIE10").rlike(r"^[A-Z][0-9]{2}$"), F.lit(False)),
        "unknown_region": ~is_in("region", schemes.MONTHLY_REGION_CODES),
        "unknown_sex": ~is_in("sexo_nombre", schemes.SEXES),
        "unknown_age": ~F.coalesce(age.between(1, 7), F.lit(False)),
        "bad_month": ~F.coalesce(F.col("mes_def").between(1, 12), F.lit(False)),
        "bad_jurisdiction": ~known_province,
    }


def death_register_validation(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Rows and deaths failing each register check; failing rows are
    published to a quarantine table with the checks they fail."""
    deaths = tables.monthly_deaths(spark, folder)
    known = tables.provinces(spark, folder).select(F.col("prov_id").alias("__known"))
    marked = deaths.join(known, first_int("jurisdiccion") == known["__known"], "left")
    checks = register_checks(F.col("__known").isNotNull())
    checked = with_failed_checks(marked, checks).drop("__known")
    path = publish(checked.filter(F.size("failed_checks") > 0), output or output_folder(spark, "death_register_validation", folder))
    return check_counts(spark.read.parquet(path), {c: F.array_contains("failed_checks", c) for c in checks}, F.col("cantidad"))


def raw_tables_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Type, rows, nulls, distinct values and extremes of every column of the
    case line list and the monthly death register."""
    cases = spark.read.parquet(tables.table_path(folder, "covid_cases"))
    deaths = spark.read.parquet(tables.table_path(folder, "monthly_deaths"))
    return table_profile(cases, "covid_cases").unionByName(table_profile(deaths, "monthly_deaths"))


def case_age_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summary of the recorded age of confirmed cases, as the raw file holds it."""
    cases = tables.covid_cases(spark, folder).filter(F.col("clasificacion_resumen") == "Confirmado")
    return numeric_summary(cases, "edad")


def case_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency tables of the main categorical fields of confirmed cases."""
    cases = tables.covid_cases(spark, folder).filter(F.col("clasificacion_resumen") == "Confirmado")
    return frequency_table(cases, ["sexo", "edad_anios_meses", "residencia_pais_nombre",
                                   "residencia_provincia_nombre", "fallecido"])


def death_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency tables of the categorical fields of the raw death register."""
    return frequency_table(tables.monthly_deaths(spark, folder),
                           ["region", "jurisdiccion", "sexo_nombre", "grupo_etario", "grupo_causa_defuncion_CIE10"])


def category_label_check(spark: SparkSession, folder: str) -> DataFrame:
    """The categories found in the raw tables beside the labels that they receive
    by position, and whether there are as many of one as of the other."""
    cases, monthly = tables.covid_cases(spark, folder), tables.monthly_deaths(spark, folder)
    sex, region = F.col("sexo"), F.col("region")
    checks = [
        ("sexo", cases, sex, (F.col("clasificacion_resumen") == "Confirmado") & (sex != "NR"), schemes.SEX_LABELS.values()),
        ("region", monthly, region, region != schemes.MONTHLY_REGION_UNKNOWN, schemes.MONTHLY_REGIONS.values()),
        ("grupo_etario", monthly, F.col("grupo_etario"), F.col("grupo_etario").between(*schemes.MONTHLY_AGE_RANGE), schemes.AGE6_LABELS),
        ("grupo_edad", tables.annual_register(spark, folder), F.col("grupo_edad"), F.col("grupo_edad").between(*schemes.ANNUAL_AGE_RANGE),
         schemes.AGE4_LABELS),
    ]
    found = [rows.agg(F.sort_array(F.collect_set(F.when(wanted, level))).alias("levels"))
             .select(F.lit(name).alias("columna"), "levels", F.array(*map(F.lit, labels)).alias("labels"))
             for name, rows, level, wanted, labels in checks]
    sizes = F.size("levels"), F.size("labels")
    return (reduce(DataFrame.union, found)
            .select("*", F.explode(F.sequence(F.lit(1), F.greatest(*sizes))).alias("position"))
            .select("columna", "position", F.get("levels", F.col("position") - 1).alias("level"),
                    F.get("labels", F.col("position") - 1).alias("label"), (sizes[0] == sizes[1]).alias("counts_match")))
