"""COVID-19 deaths and case indicators from the notified-case line list.

The line list has one row per notified case, with exact repeats.  Every job
prunes to the columns it needs, filters, removes repeats on that narrow
projection (copies of a case are identical rows, so a case is one distinct
row) and aggregates; map-side partial aggregation keeps the shuffle small
even when one province holds a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalstats.functions import schemes
from vitalstats.functions.classify import age_band, region_by_name, sex_label
from vitalstats.functions.columns import parse_ymd
from vitalstats.operators.rates import standardized_rate, strict_sum, with_crude_rate
from vitalstats.operators.reshape import complete_grid, explode_domains
from vitalstats.plans.population import census_population, projected_population_from_cells, projected_totals
from vitalstats.sources import tables
from vitalstats.sources.sinks import materialize, output_folder, publish_csv


def confirmed() -> Column:
    return F.col("clasificacion_resumen") == "Confirmado"


def resident_adult() -> Column:
    """Confirmed resident of a known province, of known sex, aged 20+ in years."""
    return (confirmed()
            & (F.col("residencia_pais_nombre") == "Argentina")
            & F.col("residencia_provincia_id").between(2, 94)
            & F.col("sexo").isin("F", "M")
            & (F.col("edad_anios_meses") == "Años")
            & (F.col("edad") >= 20))


def distinct_cases(cases: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """Cases meeting ``condition``, one row per case, narrowed to ``columns``."""
    return cases.filter(condition).select("id_evento_caso", *columns).distinct()


def covid_deaths(cases: DataFrame) -> DataFrame:
    """Eligible COVID-19 deaths, one row per case, labelled by band, sex and
    the year and month of death (null for a missing or invalid date)."""
    rows = distinct_cases(with_parsed_dates(cases), resident_adult() & (F.col("fallecido") == "SI"),
                          ["residencia_provincia_id", "residencia_provincia_nombre", "residencia_departamento_id",
                           "residencia_departamento_nombre", "sexo", "edad", "fecha_fallecimiento"])
    return rows.select(
        "id_evento_caso",
        F.col("residencia_provincia_id").alias("prov_id"),
        F.col("residencia_provincia_nombre").alias("prov_nombre"),
        F.col("residencia_departamento_id").alias("departamento_id"),
        F.col("residencia_departamento_nombre").alias("departamento_nombre"),
        sex_label("sexo").alias("sexo"),
        F.col("edad"),
        age_band("edad").alias("grupo_edad"),
        F.year("fecha_fallecimiento").alias("anio_def"),
        F.month("fecha_fallecimiento").alias("mes_def"),
    )


def with_parsed_dates(cases: DataFrame) -> DataFrame:
    """The cases with every ``fecha`` column as a date, null where it is not one."""
    return cases.withColumns({c: parse_ymd(c) for c in cases.columns if c.startswith("fecha")})


def covid_deaths_monthly(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Monthly COVID-19 deaths of adult confirmed residents by region,
    province, band and sex, on the grid of observed values with zero where
    none; published as CSV with a header."""
    cases = tables.covid_cases(spark, folder)
    deaths = covid_deaths(cases).withColumn("region", region_by_name("prov_nombre"))
    keys = ["region", "prov_id", "prov_nombre", "anio_def", "mes_def", "grupo_edad", "sexo"]
    # The grid takes its values from the counts, so they are made once.
    counts = materialize(deaths.groupBy(*keys).agg(F.count("*").alias("n_def_covid")))
    full = complete_grid(counts, ["region", "prov_id", "prov_nombre"],
                         ["anio_def", "mes_def", "grupo_edad", "sexo"], "n_def_covid")
    out = full.select(*keys, F.col("n_def_covid").cast("long"))
    return publish_csv(out, output or output_folder(spark, "covid_deaths_monthly", folder))


def covid_deaths_monthly_full_grid(spark: SparkSession, folder: str, years=(2020, 2021, 2022)) -> DataFrame:
    """Monthly COVID-19 deaths on the complete grid of provinces, months of
    ``years``, bands and sexes."""
    deaths = covid_deaths(tables.covid_cases(spark, folder)).filter(F.col("anio_def").isin(*years))
    keys = ["prov_id", "anio_def", "mes_def", "grupo_edad", "sexo"]
    counts = deaths.groupBy(*keys).agg(F.count("*").alias("n"))
    grid = explode_domains(tables.provinces(spark, folder),
                           {"anio_def": list(years), "mes_def": list(range(1, 13)),
                            "grupo_edad": schemes.AGE6_LABELS, "sexo": schemes.SEXES})
    out = grid.join(counts, keys, "left")
    return out.select(region_by_name("prov_nombre").alias("region"), "prov_id", "prov_nombre",
                      F.col("anio_def").cast("int").alias("anio_def"), F.col("mes_def").cast("int").alias("mes_def"),
                      "grupo_edad", "sexo", F.coalesce("n", F.lit(0)).cast("long").alias("n_def_covid"))


def _province_year_strata(spark: SparkSession, folder: str, years=(2020, 2021)) -> DataFrame:
    deaths = covid_deaths(tables.covid_cases(spark, folder))
    counts = (deaths.groupBy(F.col("anio_def").alias("anio"), "prov_id", "grupo_edad", "sexo")
              .agg(F.count("*").alias("deaths")))
    proj = projected_population_from_cells(tables.workbook_cells(spark, folder)).filter(F.col("anio").isin(*years))
    out = proj.join(counts, ["anio", "prov_id", "grupo_edad", "sexo"], "left")
    return out.select("anio", "prov_id", "grupo_edad", "sexo",
                      F.coalesce("deaths", F.lit(0)).cast("long").alias("deaths"), "proy_pob")


def covid_crude_rate_by_province_year(spark: SparkSession, folder: str) -> DataFrame:
    """Crude COVID-19 death rate per year, province, band and sex for 2020-2021
    over the projected population."""
    out = with_crude_rate(_province_year_strata(spark, folder), "deaths", "proy_pob",
                          ("rate", "rate_lower", "rate_upper"))
    return out


def covid_standardized_rate_by_province_year(spark: SparkSession, folder: str) -> DataFrame:
    """Standardised COVID-19 death rate per province and year against the
    national 2010 census population."""
    strata = _province_year_strata(spark, folder)
    census = census_population(tables.workbook_cells(spark, folder))
    w = census.filter(F.col("anio_censo") == 2010).groupBy("grupo_edad", "sexo").agg(F.sum("poblacion").alias("w"))
    strata = strata.join(w, ["grupo_edad", "sexo"], "left")
    out = standardized_rate(strata, ["anio", "prov_id"], "deaths", "proy_pob", "w",
                            names=("dsr", "dsr_lower", "dsr_upper"),
                            extra=[F.sum("deaths").cast("long").alias("__d"),
                                   strict_sum("proy_pob").cast("long").alias("pop")])
    return out.select("anio", "prov_id", F.col("__d").alias("deaths"), "pop", "dsr", "dsr_lower", "dsr_upper")


def covid_rate_by_region_year(spark: SparkSession, folder: str) -> DataFrame:
    """Crude COVID-19 death rate per nine-region group, year, band and sex."""
    strata = _province_year_strata(spark, folder)
    prov = tables.provinces(spark, folder)
    strata = strata.join(prov, "prov_id", "left").withColumn("region", region_by_name("prov_nombre"))
    sums = (strata.groupBy("anio", "region", "grupo_edad", "sexo")
            .agg(F.sum("deaths").cast("long").alias("deaths"), F.sum("proy_pob").cast("long").alias("pop")))
    return with_crude_rate(sums, "deaths", "pop", ("rate", "rate_lower", "rate_upper"))


def _opening_month(c: str = "fecha_apertura") -> list[Column]:
    d = parse_ymd(c)
    return [F.year(d).alias("anio"), F.month(d).alias("mes")]


def covid_case_fatality_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Confirmed resident cases, deaths among them and their ratio per province
    and month of case opening."""
    cases = tables.covid_cases(spark, folder)
    cond = (confirmed() & (F.col("residencia_pais_nombre") == "Argentina")
            & F.col("residencia_provincia_id").between(2, 94))
    rows = distinct_cases(cases, cond, ["residencia_provincia_id", "fecha_apertura", "fallecido"])
    g = (rows.groupBy(F.col("residencia_provincia_id").alias("prov_id"), *_opening_month())
         .agg(F.count("*").alias("cases"), F.count_if(F.col("fallecido") == "SI").alias("deaths")))
    return g.withColumn("cfr", F.col("deaths") / F.col("cases"))


def severity_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    """Intensive care, ventilation and death among adult confirmed residents
    by band and sex."""
    cases = tables.covid_cases(spark, folder)
    rows = distinct_cases(cases, resident_adult(),
                          ["sexo", "edad", "cuidado_intensivo", "asistencia_respiratoria_mecanica", "fallecido"])
    g = (rows.groupBy(age_band("edad").alias("grupo_edad"), sex_label("sexo").alias("sexo"))
         .agg(F.count("*").alias("cases"),
              F.count_if(F.col("cuidado_intensivo") == "SI").alias("icu"),
              F.count_if(F.col("asistencia_respiratoria_mecanica") == "SI").alias("ventilated"),
              F.count_if(F.col("fallecido") == "SI").alias("deaths")))
    return g.withColumns({"icu_share": F.col("icu") / F.col("cases"),
                          "death_share": F.col("deaths") / F.col("cases")})


def case_reporting_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Days from symptom onset to diagnosis of confirmed cases per province
    and diagnosis month: count, mean, median and 90th percentile (exact,
    linear interpolation; the per-group state is a map of distinct delays)."""
    cases = tables.covid_cases(spark, folder)
    rows = distinct_cases(cases, confirmed(),
                          ["residencia_provincia_id", "fecha_inicio_sintomas", "fecha_diagnostico"])
    onset, diag = parse_ymd("fecha_inicio_sintomas"), parse_ymd("fecha_diagnostico")
    rows = (rows.select(F.col("residencia_provincia_id").alias("prov_id"), F.year(diag).alias("anio"),
                        F.month(diag).alias("mes"), F.datediff(diag, onset).alias("delay"))
            .filter(F.col("delay") >= 0))
    return (rows.groupBy("prov_id", "anio", "mes")
            .agg(F.count("*").alias("cases"), F.avg("delay").alias("mean_delay"),
                 F.percentile("delay", 0.5).alias("median_delay"), F.percentile("delay", 0.9).alias("p90_delay")))


def confirmed_cases_by_epi_week(spark: SparkSession, folder: str) -> DataFrame:
    """Confirmed cases per province, opening year and epidemiological week."""
    cases = tables.covid_cases(spark, folder)
    rows = distinct_cases(cases, confirmed(), ["residencia_provincia_id", "fecha_apertura", "sepi_apertura"])
    return (rows.groupBy(F.col("residencia_provincia_id").alias("prov_id"),
                         F.year(parse_ymd("fecha_apertura")).alias("anio"), F.col("sepi_apertura").alias("semana"))
            .agg(F.count("*").alias("confirmed")))


def top_departments_by_covid_deaths(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` departments with most COVID-19 deaths in each province."""
    deaths = covid_deaths(tables.covid_cases(spark, folder))
    g = (deaths.groupBy("prov_id", "departamento_id")
         .agg(F.count("*").alias("deaths"), F.min("departamento_nombre").alias("departamento_nombre")))
    w = Window.partitionBy("prov_id").orderBy(F.col("deaths").desc(), F.col("departamento_id").asc_nulls_last())
    ranked = g.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("prov_id", F.col("rank").cast("int").alias("rank"), "departamento_id",
                         "departamento_nombre", F.col("deaths").cast("long").alias("deaths"))


def case_age_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of age at COVID-19 death
    per province, from a mergeable quantile sketch (relative rank error 1e-4)."""
    deaths = covid_deaths(tables.covid_cases(spark, folder))
    return (deaths.groupBy("prov_id")
            .agg(F.count("*").alias("n"),
                 F.percentile_approx("edad", [0.1, 0.5, 0.9], 10000).alias("q"))
            .select("prov_id", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90")))


def distinct_cases_approx(spark: SparkSession, folder: str, lg_buckets: int = 14) -> DataFrame:
    """Approximate distinct cases per province and opening month over the line
    list and its update feed, from mergeable sketches of 2 ** ``lg_buckets``
    buckets.  Small groups are counted exactly, larger ones within about 1 %."""
    cols = ["id_evento_caso", "residencia_provincia_id", "fecha_apertura"]
    rows = (tables.covid_cases(spark, folder).select(*cols)
            .unionByName(tables.case_updates(spark, folder).select(*cols)))
    return (rows.groupBy(F.col("residencia_provincia_id").alias("prov_id"), *_opening_month())
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("id_evento_caso", F.lit(lg_buckets))).alias("estimate")))


def covid_share_of_deaths(spark: SparkSession, folder: str, years=(2020, 2021, 2022)) -> DataFrame:
    """COVID-19 deaths beside all registered deaths at 20+ per province and month."""
    from vitalstats.plans.causes import cause_deaths_frame, garbage_codes_frame
    deaths = covid_deaths(tables.covid_cases(spark, folder))
    keys = ["prov_id", "anio_def", "mes_def"]
    covid = (deaths.filter(F.col("anio_def").isin(*years) & F.col("prov_id").isNotNull() & F.col("mes_def").isNotNull())
             .groupBy(*keys).agg(F.count("*").alias("covid")))
    cells = tables.workbook_cells(spark, folder)
    reg = cause_deaths_frame(tables.monthly_deaths(spark, folder), garbage_codes_frame(cells))
    reg = (reg.filter(F.col("anio_def").isin(*years) & F.col("prov_id").isNotNull() & F.col("mes_def").isNotNull())
           .groupBy(*keys).agg(F.sum("n").alias("register")))
    out = covid.join(reg, keys, "full")
    c = F.coalesce("covid", F.lit(0)).cast("long")
    r = F.coalesce("register", F.lit(0)).cast("long")
    return out.select(*keys, c.alias("covid"), r.alias("register"), F.when(r != 0, c / r).alias("share"))


def icu_admissions_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Intensive care admissions of confirmed cases per province and month of
    admission, with deaths and ventilation among them."""
    cases = tables.covid_cases(spark, folder)
    rows = distinct_cases(cases, confirmed() & (F.col("cuidado_intensivo") == "SI"),
                          ["residencia_provincia_id", "fecha_cui_intensivo", "fallecido",
                           "asistencia_respiratoria_mecanica"])
    return (rows.groupBy(F.col("residencia_provincia_id").alias("prov_id"), *_opening_month("fecha_cui_intensivo"))
            .agg(F.count("*").alias("admissions"), F.count_if(F.col("fallecido") == "SI").alias("deaths"),
                 F.count_if(F.col("asistencia_respiratoria_mecanica") == "SI").alias("ventilated")))


def reporting_province_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Confirmed cases reported by a province other than the province of residence."""
    cases = tables.covid_cases(spark, folder)
    cond = confirmed() & (F.col("residencia_provincia_id") != F.col("carga_provincia_id"))
    rows = distinct_cases(cases, cond, ["residencia_provincia_id", "carga_provincia_id"])
    return rows.groupBy("residencia_provincia_id", "carga_provincia_id").agg(F.count("*").alias("cases"))


def clean_covid_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Adult confirmed residents, dead or alive, one row per case, with real
    dates and with sex, age band and region labelled."""
    kept = tables.covid_cases(spark, folder).filter(resident_adult()).distinct()
    return with_parsed_dates(kept).select(
        "id_evento_caso", sex_label("sexo").alias("sexo"), "edad", age_band("edad").alias("grupo_edad"),
        "edad_anios_meses", "residencia_pais_nombre", F.col("residencia_provincia_id").alias("prov_id"),
        F.col("residencia_provincia_nombre").alias("prov_nombre"),
        region_by_name("residencia_provincia_nombre").alias("region"), "residencia_departamento_id",
        "residencia_departamento_nombre", "carga_provincia_id", "carga_provincia_nombre", "fecha_inicio_sintomas",
        "fecha_apertura", "sepi_apertura", "fecha_internacion", "cuidado_intensivo", "fecha_cui_intensivo", "fallecido",
        "fecha_fallecimiento", "asistencia_respiratoria_mecanica", "origen_financiamiento", "clasificacion",
        "clasificacion_resumen", "fecha_diagnostico", "ultima_actualizacion")


def case_fatality_by_age_week(spark: SparkSession, folder: str) -> DataFrame:
    """Deaths among confirmed adult residents by age band and week of case opening."""
    rows = distinct_cases(tables.covid_cases(spark, folder), resident_adult(), ["edad", "fecha_apertura", "sepi_apertura", "fallecido"])
    return (rows.groupBy(F.year(parse_ymd("fecha_apertura")).alias("anio"), F.col("sepi_apertura").alias("semana"),
                         age_band("edad").alias("grupo_edad"))
            .agg(F.count("*").alias("cases"), F.count_if(F.col("fallecido") == "SI").alias("deaths"))
            .withColumn("cfr", F.col("deaths") / F.col("cases")))


def case_incidence_14_days(spark: SparkSession, folder: str, first: str = "2020-03-01", last: str = "2022-12-31") -> DataFrame:
    """Confirmed cases of the last 14 days per province and day, per 100,000
    inhabitants and against the 14 days before."""
    rows = distinct_cases(tables.covid_cases(spark, folder), confirmed() & (F.col("residencia_pais_nombre") == "Argentina"),
                          ["residencia_provincia_id", "fecha_apertura"])
    daily = (rows.groupBy(F.col("residencia_provincia_id").alias("prov_id"), parse_ymd("fecha_apertura").alias("fecha"))
             .agg(F.count("*").alias("cases")))
    start, end = F.to_date(F.lit(first)), F.to_date(F.lit(last))
    # The days before the first one only feed its windows.
    days = tables.provinces(spark, folder).select("prov_id", F.explode(F.sequence(F.date_sub(start, 27), end)).alias("fecha"))

    def cases_in(from_day: int, to_day: int) -> Column:
        return F.sum("new_cases").over(Window.partitionBy("prov_id").orderBy("fecha").rowsBetween(from_day, to_day))

    waves = (days.join(daily, ["prov_id", "fecha"], "left").withColumn("new_cases", F.coalesce("cases", F.lit(0)).cast("long"))
             .withColumns({"cases_14d": cases_in(-13, 0), "previous_14d": F.coalesce(cases_in(-27, -14), F.lit(0))})
             .filter(F.col("fecha") >= start).withColumn("anio", F.year("fecha")))
    out = waves.join(projected_totals(tables.report_cells(spark, folder)), ["prov_id", "anio"], "left")
    return out.select("prov_id", "fecha", "new_cases", "cases_14d", "previous_14d", "poblacion",
                      F.when(F.col("poblacion") > 0, F.col("cases_14d") / F.col("poblacion") * 100_000).alias("incidence_14d"),
                      F.when(F.col("previous_14d") > 0, F.col("cases_14d") / F.col("previous_14d")).alias("ratio"))
