"""The study's joined table of deaths and population, and what deaths to expect."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalstats.functions import schemes
from vitalstats.operators.rates import strict_sum
from vitalstats.operators.reshape import explode_domains
from vitalstats.plans.causes import cause_deaths_frame, garbage_codes_frame
from vitalstats.plans.covid import covid_deaths
from vitalstats.plans.population import projected_population_from_cells
from vitalstats.sources import tables
from vitalstats.sources.sinks import materialize

# Cause groups of the death register and their columns in the study table.
CAUSE_COLUMNS = dict(zip(schemes.CAUSE_LABELS, ["diabetes", "respiratoria", "cardiovascular", "neoplasias", "otra", "codigo_basura"]))
BASE_YEARS = (2015, 2019)


def excess_study_table(spark: SparkSession, folder: str, years=(2015, 2022)) -> DataFrame:
    """Monthly deaths by cause group, COVID-19 deaths and projected population on
    the full grid of provinces, months, age bands and sexes.

    Each register is read once and reduced to the grid's keys before it is joined."""
    keys = ["anio_def", "mes_def", "prov_id", "grupo_edad", "sexo"]
    cells = tables.report_cells(spark, folder)
    grid = explode_domains(tables.provinces(spark, folder), {
        "anio_def": list(range(years[0], years[1] + 1)), "mes_def": list(range(1, 13)),
        "grupo_edad": schemes.AGE6_LABELS, "sexo": schemes.SEXES})
    causes = (cause_deaths_frame(tables.monthly_deaths(spark, folder), garbage_codes_frame(cells))
              .withColumnRenamed("grupo_etario", "grupo_edad").groupBy(*keys)
              .agg(*[F.sum(F.when(F.col("causa_def_c") == label, F.col("n"))).alias(c) for label, c in CAUSE_COLUMNS.items()],
                   F.sum("n").alias("n_def")))
    covid = covid_deaths(tables.covid_cases(spark, folder)).filter("anio_def >= 2020").groupBy(*keys).agg(F.count("*").alias("n_def_covid"))
    people = projected_population_from_cells(cells).withColumnRenamed("anio", "anio_def")
    joined = grid.join(causes, keys, "left").join(covid, keys, "left").join(people, ["anio_def", "prov_id", "grupo_edad", "sexo"], "left")
    counts = [*CAUSE_COLUMNS.values(), "n_def", "n_def_covid"]
    return joined.select("anio_def", "mes_def", "prov_id", "prov_nombre", "grupo_edad", "sexo",
                         *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts], "proy_pob")


def fit_season_and_trend(deaths: np.ndarray, people: np.ndarray) -> np.ndarray | None:
    """Deaths expected in each year and calendar month by a Poisson model.

    Both arrays have a row for each year and a column for each month; ``deaths``
    has the first years only, to which the model is fitted.  Its mean is people *
    exp(a[month] + b * year).  For a given b, every a follows from its month's
    deaths.  The likelihood is highest where the expected deaths' mean year
    equals the observed one, and that grows with b.  Returns None if no b is
    best, because all deaths fall in the first or in the last year, or none occur."""
    base, total = len(deaths), deaths.sum(axis=0)
    years = np.arange(len(people), dtype=float) - (base - 1) / 2
    by_year = deaths.sum(axis=1)
    if by_year.sum() in (0, by_year[0], by_year[-1]):
        return None

    def expected(b: float) -> np.ndarray:
        weight = people * np.exp(b * years)[:, None]
        return weight * total / weight[:base].sum(axis=0)

    low, high = -50.0, 50.0
    for _ in range(200):
        b = (low + high) / 2
        if years[:base] @ expected(b)[:base].sum(axis=1) < years[:base] @ by_year:
            low = b
        else:
            high = b
    return expected(b)


def expected_deaths_model(spark: SparkSession, folder: str) -> DataFrame:
    """Deaths per cause group and sex in 2020-2022 beside what season, trend and
    population of 2015-2019 let expect.

    The table has at most one series per sex and cause, each of 96 months."""
    table = materialize(excess_study_table(spark, folder).groupBy("sexo", "anio_def", "mes_def")
                        .agg(F.sum("proy_pob").alias("people")))
    cells = tables.workbook_cells(spark, folder)
    totals = materialize(cause_deaths_frame(tables.monthly_deaths(spark, folder), garbage_codes_frame(cells))
                         .groupBy("sexo", "causa_def_c", "anio_def", "mes_def").agg(F.sum("n").alias("n")))
    months = totals.select("sexo", "causa_def_c").distinct().join(table, "sexo")
    series = months.join(totals, ["sexo", "causa_def_c", "anio_def", "mes_def"], "left").na.fill(0, ["n"])

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["anio_def", "mes_def"])
        first = rows["anio_def"] <= BASE_YEARS[1]
        expected = fit_season_and_trend(rows["n"][first].to_numpy(float).reshape(-1, 12), rows["people"].to_numpy(float).reshape(-1, 12))
        rows["expected"] = None if expected is None else expected.ravel()
        return rows[~first].rename(columns={"n": "observed"})[["sexo", "causa_def_c", "anio_def", "mes_def", "observed", "expected"]]

    out = series.groupBy("sexo", "causa_def_c").applyInPandas(
        compare, "sexo string, causa_def_c string, anio_def int, mes_def int, observed long, expected double")
    return out.withColumn("excess", F.col("observed") - F.col("expected"))


def covid_excess_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Each province's deaths per month of 2020-2022 beyond what season, trend and
    population of 2015-2019 let expect, and how much of them COVID-19 deaths explain.

    A province is fitted alone, on its 96 months.  Where no trend can be fitted or
    its population is not known for all years, only the counts are given."""
    months = excess_study_table(spark, folder).groupBy("prov_id", "anio_def", "mes_def").agg(
        F.sum("n_def").alias("observed"), F.sum("n_def_covid").alias("covid"), strict_sum("proy_pob").cast("double").alias("people"))

    def expect(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["anio_def", "mes_def"])
        first = rows["anio_def"] <= BASE_YEARS[1]
        people = rows["people"].to_numpy(float)
        expected = None
        if (people > 0).all():
            expected = fit_season_and_trend(rows["observed"][first].to_numpy(float).reshape(-1, 12), people.reshape(-1, 12))
        rows["expected"] = None if expected is None else expected.ravel()
        return rows[~first][["prov_id", "anio_def", "mes_def", "observed", "expected", "covid"]]

    excess = F.col("observed") - F.col("expected")
    return (months.groupBy("prov_id")
            .applyInPandas(expect, "prov_id int, anio_def int, mes_def int, observed long, expected double, covid long")
            .select("prov_id", "anio_def", "mes_def", "observed", "expected", excess.alias("excess"), "covid",
                    (excess - F.col("covid")).alias("gap"), F.when(excess >= 1e-6, F.col("covid") / excess).alias("explained")))


# Years that each age band of the life table spans; the last has no end.
BAND_YEARS = dict(zip(schemes.AGE6_LABELS, (20, 10, 10, 10, 10, None)))


def life_expectancy(strata: DataFrame, by: list[str]) -> DataFrame:
    """Years that people aged 20 can expect to live at the death rates of ``strata``.

    ``strata`` has ``deaths`` and ``people`` for each ``grupo_edad`` of a group.  In a
    closed band, those who die live half of it on average.  ``e20`` is null if a
    population is missing or zero, or if nobody died in the open band."""
    rate = F.try_divide(F.col("deaths").cast("double"), F.col("people"))
    rates = strata.groupBy(*by).agg(F.sum("deaths").alias("deaths"), *[
        F.max(F.when(F.col("grupo_edad") == band, rate)).alias(f"_m{i}") for i, band in enumerate(BAND_YEARS)])
    lived, alive = F.lit(0.0), F.lit(1.0)
    for i, width in enumerate(BAND_YEARS.values()):
        m = F.col(f"_m{i}")
        if width is None:
            lived = lived + F.try_divide(alive, m)
        else:
            dying = width * m / (1 + width * m / 2)
            dying = F.when(dying > 1, 1.0).otherwise(dying)
            lived, alive = lived + width * alive * (1 - dying / 2), alive * (1 - dying)
    return rates.select(*by, "deaths", lived.alias("e20"))


def life_expectancy_annual(spark: SparkSession, folder: str, years=(2015, 2022), base: int = 2019) -> DataFrame:
    """Life expectancy at age 20 per province, year and sex, for the nation (id 0)
    too, and the years won or lost since ``base``."""
    keys = ["prov_id", "anio_def", "sexo", "grupo_edad"]
    cells = tables.report_cells(spark, folder)
    grid = explode_domains(tables.provinces(spark, folder).select("prov_id"), {
        "anio_def": list(range(years[0], years[1] + 1)), "sexo": schemes.SEXES, "grupo_edad": schemes.AGE6_LABELS})
    deaths = (cause_deaths_frame(tables.monthly_deaths(spark, folder), garbage_codes_frame(cells)).filter("mes_def between 1 and 12")
              .withColumnRenamed("grupo_etario", "grupo_edad").groupBy(*keys).agg(F.sum("n").alias("deaths")))
    people = projected_population_from_cells(cells).select("prov_id", F.col("anio").alias("anio_def"), "sexo", "grupo_edad",
                                                           F.col("proy_pob").cast("double").alias("people"))
    strata = materialize(grid.join(deaths, keys, "left").join(people, keys, "left").na.fill(0, ["deaths"]))
    nation = strata.groupBy(F.lit(0).alias("prov_id"), *keys[1:]).agg(F.sum("deaths").alias("deaths"), strict_sum("people").alias("people"))
    found = life_expectancy(strata.unionByName(nation), keys[:3])
    at_base = F.max(F.when(F.col("anio_def") == base, F.col("e20"))).over(Window.partitionBy("prov_id", "sexo"))
    return found.withColumn("change_2019", F.col("e20") - at_base)
