"""Diabetes mortality 2005-2023: deaths, denominators, crude and standardised
rates, regional pooling and national trends.

Deaths come from the annual register (two files with differently ordered
headers); denominators from the census reports, chosen by census epoch; the
2010 census is the standard population.  The fact table is scanned once and
reduced by one partial-then-final aggregate to at most
years x provinces x bands x sexes rows, so everything after that first
shuffle works on a table whose size does not grow with the register.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalstats.functions import schemes
from vitalstats.functions.classify import cause_group, census_epoch, region_by_id
from vitalstats.functions.columns import concat_label, leading_int, not_in, relabel
from vitalstats.functions.stats import PER_100K, z_value
from vitalstats.operators.rates import dsr_aggregates, dsr_columns, standardized_rate, strict_sum, with_crude_rate
from vitalstats.operators.reshape import explode_domains
from vitalstats.plans.population import census_population, projected_population_from_cells
from vitalstats.sources import tables
from vitalstats.sources.sinks import materialize, output_folder, publish_table

STRATUM = ["anio_defun", "prov_id", "prov_nombre", "grupo_edad", "sexo"]


def annual_register_union(spark: SparkSession, folder: str) -> DataFrame:
    """Both annual death files, headers normalised and matched by name."""
    return tables.annual_register(spark, folder)


def annual_deaths_union(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Append the annual death files into one register and publish it."""
    out = annual_register_union(spark, folder)
    return publish_table(out, output or output_folder(spark, "annual_deaths_union", folder))


def adult_register(register: DataFrame) -> DataFrame:
    """Register rows at ages 15+ with known sex and a province that is not
    abroad or unknown (a null province stays), relabelled to four bands."""
    lo, hi = schemes.ANNUAL_AGE_RANGE
    return (register
            .filter(not_in("jurisdiccion_de_residencia_id", schemes.ANNUAL_PROVINCE_MISSING))
            .filter(F.col("sexo_id").between(1, 2))
            .filter(F.col("grupo_edad").between(lo, hi))
            .select(F.col("anio").alias("anio_defun"),
                    F.col("jurisdiccion_de_residencia_id").alias("prov_id"),
                    relabel("grupo_edad", schemes.ANNUAL_AGE_GROUPS, leading_int("grupo_edad")).alias("grupo_edad"),
                    "sexo", "cie10_causa_id", "cantidad"))


def with_province_names(df: DataFrame, provinces: DataFrame) -> DataFrame:
    """Province name by id; the dimension is small, so Spark broadcasts it."""
    return df.join(provinces, "prov_id", "left")


def diabetes_deaths_frame(register: DataFrame, provinces: DataFrame) -> DataFrame:
    lo, hi = schemes.DIABETES_RANGE
    dm = adult_register(register).filter(F.col("cie10_causa_id").between(lo, hi))
    counts = (dm.groupBy("anio_defun", "prov_id", "grupo_edad", "sexo")
              .agg(F.coalesce(F.sum("cantidad"), F.lit(0)).cast("long").alias("defun_dm")))
    named = with_province_names(counts, provinces)
    return named.select(census_epoch("anio_defun").cast("int").alias("anio_censo"),
                        "anio_defun", "prov_id", "prov_nombre", "grupo_edad", "sexo", "defun_dm")


def diabetes_deaths_annual(spark: SparkSession, folder: str) -> DataFrame:
    """Diabetes deaths (E10-E14) at 15+ per census epoch, year, province,
    four bands and sex."""
    return diabetes_deaths_frame(tables.annual_register(spark, folder), tables.provinces(spark, folder))


def annual_cause_deaths(spark: SparkSession, folder: str) -> DataFrame:
    """Deaths at 15+ per year, province, band, sex and cause group."""
    adult = adult_register(tables.annual_register(spark, folder))
    counts = (adult.groupBy("anio_defun", "prov_id", "grupo_edad", "sexo",
                            cause_group("cie10_causa_id").alias("causa_def"))
              .agg(F.coalesce(F.sum("cantidad"), F.lit(0)).cast("long").alias("deaths")))
    named = with_province_names(counts, tables.provinces(spark, folder))
    return named.select("anio_defun", "prov_id", "prov_nombre", "grupo_edad", "sexo", "causa_def", "deaths")


def mortality_frame(deaths: DataFrame, census4: DataFrame) -> DataFrame:
    keys = ["prov_id", "grupo_edad", "sexo"]
    pop = census4.select("anio_censo", *keys, "poblacion")
    std = census4.filter(F.col("anio_censo") == 2010).select(*keys, F.col("poblacion").alias("pob_est_2010"))
    joined = (deaths.join(pop, ["anio_censo"] + keys, "left")
              .join(std, keys, "left")
              .withColumn("region", region_by_id("prov_id")))
    out = with_crude_rate(joined, "defun_dm", "poblacion", ("tasa_br", "tasa_br_lower", "tasa_br_upper"))
    return out.select("anio_censo", "anio_defun", "prov_id", "prov_nombre", "grupo_edad", "sexo",
                      "defun_dm", "region", F.col("poblacion").cast("long").alias("poblacion"),
                      F.col("pob_est_2010").cast("long").alias("pob_est_2010"),
                      "tasa_br", "tasa_br_lower", "tasa_br_upper")


def mortality_table(spark: SparkSession, folder: str) -> DataFrame:
    """Diabetes deaths per stratum with census denominator, 2010 standard,
    six-region label and crude rate with 95% limits."""
    cells = tables.workbook_cells(spark, folder)
    census4 = census_population(cells, schemes.AGE4, schemes.AGE4_TOP)
    return mortality_frame(diabetes_deaths_annual(spark, folder), census4)


def crude_rate_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Crude rate per stratum with confidence, statistic and method columns."""
    m = mortality_table(spark, folder)
    out = with_crude_rate(m, "defun_dm", "poblacion", metadata=True)
    return out.select(*STRATUM, "defun_dm", "poblacion", "value", "lowercl", "uppercl",
                      "confidence", "statistic", "method")


def standardized_rate_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Standardised rate per stratum against its own 2010 population; with one
    stratum per group the rate equals the crude rate."""
    m = mortality_table(spark, folder)
    out = standardized_rate(m, STRATUM, "defun_dm", "poblacion", "pob_est_2010",
                            extra=[F.sum("defun_dm").cast("long").alias("total_count"),
                                   F.sum("poblacion").cast("long").alias("total_pop")])
    return out.select(*STRATUM, "total_count", "total_pop", "value", "lowercl", "uppercl")


def _region_sums(m: DataFrame, cols) -> DataFrame:
    keys = ["anio_defun", "region", "grupo_edad", "sexo"]
    return m.groupBy(*keys).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in cols])


def crude_rate_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Crude rate per year, six-region group, band and sex over provincial sums."""
    sums = _region_sums(mortality_table(spark, folder), ["poblacion", "defun_dm"])
    out = with_crude_rate(sums, "defun_dm", "poblacion")
    return out.select("anio_defun", "region", "grupo_edad", "sexo", "poblacion", "defun_dm",
                      "value", "lowercl", "uppercl")


def standardized_rate_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Standardised rate per year, region, band and sex against summed 2010
    populations."""
    sums = _region_sums(mortality_table(spark, folder), ["poblacion", "pob_est_2010", "defun_dm"])
    keys = ["anio_defun", "region", "grupo_edad", "sexo"]
    out = standardized_rate(sums, keys, "defun_dm", "poblacion", "pob_est_2010",
                            extra=[F.sum("defun_dm").cast("long").alias("total_count"),
                                   F.sum("poblacion").cast("long").alias("total_pop")])
    return out.select(*keys, "total_count", "total_pop", "value", "lowercl", "uppercl")


def trend_frame(strata: DataFrame, by, x="x", n="n", w="w") -> DataFrame:
    """Deaths, crude rate and standardised rate per group of ``by``."""
    rates = standardized_rate(strata, by, x, n, w, names=("dsr", "dsr_lower", "dsr_upper"),
                              extra=[F.sum(x).cast("long").alias("deaths"),
                                     strict_sum(n).cast("long").alias("pop")])
    rates = with_crude_rate(rates, "deaths", "pop", ("crude", "crude_lower", "crude_upper"))
    return rates.select(*by, "deaths", "pop", "crude", "crude_lower", "crude_upper",
                        "dsr", "dsr_lower", "dsr_upper")


def trend_by_sex(spark: SparkSession, folder: str) -> DataFrame:
    """National deaths, crude and standardised rate per year and sex, over
    the strata that have deaths."""
    m = mortality_table(spark, folder)
    return trend_frame(m, ["anio_defun", "sexo"], "defun_dm", "poblacion", "pob_est_2010")


def trend_by_age_and_sex(spark: SparkSession, folder: str) -> DataFrame:
    """Deaths and crude rate per year, band and sex with a ``sex:band`` label."""
    m = mortality_table(spark, folder)
    g = (m.groupBy("anio_defun", "grupo_edad", "sexo")
         .agg(F.sum("defun_dm").cast("long").alias("deaths"), strict_sum("poblacion").cast("long").alias("pop")))
    g = with_crude_rate(g, "deaths", "pop", ("crude", "crude_lower", "crude_upper"))
    return g.select("anio_defun", "grupo_edad", "sexo", concat_label("sexo", "grupo_edad").alias("series"),
                    "deaths", "pop", "crude", "crude_lower", "crude_upper")


def complete_strata(spark: SparkSession, folder: str) -> DataFrame:
    """Every year with diabetes deaths x 24 provinces x four bands x two sexes,
    with deaths (0 where none), the epoch's census population ``n`` and the
    province's own 2010 population ``w_own``.

    Years come from the data through a scalar subquery (one small set), the
    other domains from the province table and the band scheme, so the grid
    is built with generators, not joins.
    """
    deaths = materialize(diabetes_deaths_annual(spark, folder))
    provinces = tables.provinces(spark, folder)
    census4 = census_population(tables.workbook_cells(spark, folder), schemes.AGE4, schemes.AGE4_TOP)
    years = deaths.select(F.collect_set("anio_defun").alias("y"))
    grid = explode_domains(provinces.select("prov_id"), {"grupo_edad": schemes.AGE4_LABELS,
                                                         "sexo": schemes.SEXES})
    grid = grid.withColumn("anio_defun", F.explode(years.scalar()))
    keys = ["prov_id", "grupo_edad", "sexo"]
    x = deaths.groupBy("anio_defun", *keys).agg(F.sum("defun_dm").alias("x"))
    pop = census4.select(F.col("anio_censo"), *keys, F.col("poblacion").alias("n"))
    own = census4.filter(F.col("anio_censo") == 2010).select(*keys, F.col("poblacion").alias("w_own"))
    return (grid.withColumn("anio_censo", census_epoch("anio_defun"))
            .join(x, ["anio_defun"] + keys, "left")
            .join(pop, ["anio_censo"] + keys, "left")
            .join(own, keys, "left")
            .withColumn("x", F.coalesce("x", F.lit(0)).cast("long")))


def national_standard(census4: DataFrame, year: int = 2010) -> DataFrame:
    """National population of each band and sex in the standard census year."""
    return (census4.filter(F.col("anio_censo") == year).groupBy("grupo_edad", "sexo")
            .agg(F.sum("poblacion").alias("w")))


def trend_by_sex_complete(spark: SparkSession, folder: str) -> DataFrame:
    """National trend by year and sex counting every stratum's population,
    including strata without deaths."""
    strata = complete_strata(spark, folder).withColumnRenamed("w_own", "w")
    return trend_frame(strata, ["anio_defun", "sexo"])


def _national_strata(spark: SparkSession, folder: str) -> DataFrame:
    census4 = census_population(tables.workbook_cells(spark, folder), schemes.AGE4, schemes.AGE4_TOP)
    return complete_strata(spark, folder).join(national_standard(census4), ["grupo_edad", "sexo"], "left")


def province_standardized_rate_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Standardised rate per year and province against the national 2010
    population, comparable across provinces."""
    strata = _national_strata(spark, folder)
    out = standardized_rate(strata, ["anio_defun", "prov_id"], "x", "n", "w",
                            names=("dsr", "dsr_lower", "dsr_upper"),
                            extra=[F.sum("x").cast("long").alias("deaths"),
                                   strict_sum("n").cast("long").alias("pop")])
    return out.select("anio_defun", "prov_id", "deaths", "pop", "dsr", "dsr_lower", "dsr_upper")


def region_standardized_rate_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Standardised rate per year and six-region group against the national
    2010 population."""
    strata = _national_strata(spark, folder).withColumn("region", region_by_id("prov_id"))
    pooled = (strata.groupBy("anio_defun", "region", "grupo_edad", "sexo")
              .agg(F.sum("x").alias("x"), strict_sum("n").alias("n"), F.first("w").alias("w")))
    out = standardized_rate(pooled, ["anio_defun", "region"], "x", "n", "w",
                            names=("dsr", "dsr_lower", "dsr_upper"),
                            extra=[F.sum("x").cast("long").alias("deaths"),
                                   strict_sum("n").cast("long").alias("pop")])
    return out.select("anio_defun", "region", "deaths", "pop", "dsr", "dsr_lower", "dsr_upper")


def deaths_summary_by_sex(spark: SparkSession, folder: str) -> DataFrame:
    """Diabetes deaths per level of year, region and age band, split by sex,
    with an overall column: one unpivot and one aggregate."""
    m = mortality_table(spark, folder)
    variables = ["anio_defun", "region", "grupo_edad"]
    long = m.select("sexo", "defun_dm", F.explode(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col(v).cast("string").alias("level")) for v in variables
    ])).alias("v"))
    return (long.groupBy(F.col("v.variable").alias("variable"), F.col("v.level").alias("level"))
            .agg(F.coalesce(F.sum("defun_dm"), F.lit(0)).cast("long").alias("overall"),
                 *[F.coalesce(F.sum(F.when(F.col("sexo") == s, F.col("defun_dm"))), F.lit(0)).cast("long").alias(s)
                   for s in schemes.SEXES]))


def top_causes_by_province(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` ICD-10 codes (as stored) with most deaths in each province.

    The rank filter lets Spark keep only the top rows per province inside
    each task before the shuffle (window group limit)."""
    reg = tables.annual_register(spark, folder)
    prov = tables.provinces(spark, folder).select("prov_id")
    deaths = (reg.join(prov, reg["jurisdiccion_de_residencia_id"] == prov["prov_id"], "left_semi")
              .groupBy(F.col("jurisdiccion_de_residencia_id").alias("prov_id"),
                       F.col("cie10_causa_id").alias("code"))
              .agg(F.coalesce(F.sum("cantidad"), F.lit(0)).cast("long").alias("deaths")))
    w = Window.partitionBy("prov_id").orderBy(F.col("deaths").desc(), F.col("code").asc_nulls_last())
    ranked = deaths.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("prov_id", F.col("rank").cast("int").alias("rank"), "code", "deaths")


def standardized_rate_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Each province's standardised rate over that of every other province and of
    the nation (id 0), per year, with 95% limits on the logarithmic scale."""
    strata = materialize(_national_strata(spark, folder).select("anio_defun", "prov_id", "grupo_edad", "sexo", "x", "n", "w"))
    nation = (strata.groupBy("anio_defun", F.lit(0).alias("prov_id"), "grupo_edad", "sexo")
              .agg(F.sum("x").alias("x"), strict_sum("n").alias("n"), F.first("w").alias("w")))
    sums = strata.unionByName(nation).groupBy("anio_defun", "prov_id").agg(*dsr_aggregates("x", "n", "w"))
    rate = F.col("__s1") / F.col("__w")
    areas = materialize(sums.withColumns(dsr_columns(("dsr", "lower", "upper"))).select(
        "anio_defun", "prov_id", "dsr", F.when(F.col("dsr").isNotNull(), F.col("__s2") / F.pow("__w", F.lit(2)) / rate / rate).alias("spread")))
    others = areas.select("anio_defun", F.col("prov_id").alias("ref_id"), F.col("dsr").alias("ref_dsr"), F.col("spread").alias("ref_spread"))
    ratio, width = F.col("dsr") / F.col("ref_dsr"), z_value() * F.sqrt(F.col("spread") + F.col("ref_spread"))
    return (areas.filter("prov_id <> 0").join(others, "anio_defun").filter("prov_id <> ref_id")
            .select("anio_defun", "prov_id", "ref_id", "dsr", "ref_dsr", ratio.alias("ratio"),
                    (ratio * F.exp(-width)).alias("ratio_lower"), (ratio * F.exp(width)).alias("ratio_upper")))


def diabetes_rate_projected_population(spark: SparkSession, folder: str, years=(2010, 2023)) -> DataFrame:
    """Crude diabetes death rate per year, province, band and sex over each
    year's own projected population, with zero where nobody died."""
    keys = ["anio_defun", "prov_id", "grupo_edad", "sexo"]
    grid = explode_domains(tables.provinces(spark, folder).select("prov_id"), {
        "anio_defun": list(range(years[0], years[1] + 1)), "grupo_edad": schemes.AGE4_LABELS, "sexo": schemes.SEXES})
    deaths = diabetes_deaths_annual(spark, folder).groupBy(*keys).agg(F.sum("defun_dm").alias("deaths"))
    people = (projected_population_from_cells(tables.report_cells(spark, folder), bands=schemes.AGE4, top=schemes.AGE4_TOP)
              .withColumnRenamed("anio", "anio_defun"))
    out = (grid.join(deaths, keys, "left").join(people, keys, "left")
           .withColumn("deaths", F.coalesce("deaths", F.lit(0)).cast("long")))
    return with_crude_rate(out, "deaths", "proy_pob", ("tasa_br", "tasa_br_lower", "tasa_br_upper")).select(
        *keys, "deaths", "proy_pob", "tasa_br", "tasa_br_lower", "tasa_br_upper")


def mortality_table_encoded(spark: SparkSession, folder: str, codebook: str | None = None) -> DataFrame:
    """The mortality table with category codes for its text columns.

    A code is the place, from 1, of a text among the column's texts in byte order.
    The codebook (column, code, text) is published under ``codebook``."""
    table = materialize(mortality_table(spark, folder))
    coded = ["prov_nombre", "grupo_edad", "sexo", "region"]
    texts = table.agg(*[F.sort_array(F.collect_set(c)).alias(c) for c in coded])
    book = texts.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("texts")) for c in coded])).alias("c"))
    publish_table(book.select("c.column", F.posexplode("c.texts").alias("code", "text")).withColumn("code", F.col("code") + 1),
                  codebook or output_folder(spark, "mortality_codebook", folder))
    return table.withColumns({c: F.array_position(texts.select(c).scalar(), F.col(c)).cast("int") for c in coded})


def diabetes_rate_decomposition(spark: SparkSession, folder: str, base: int = 2019, last: int = 2023) -> DataFrame:
    """The change in each province's and the nation's (id 0) diabetes death rate since
    ``base``, split into what a different age and sex structure of the population
    and what a different risk within its strata explain.

    Each part weighs the change in one by the mean of the other, so both add up to the whole change."""
    stratum = ["grupo_edad", "sexo"]
    rows = (diabetes_rate_projected_population(spark, folder, (base, last))
            .select("prov_id", "anio_defun", *stratum, "deaths", F.col("proy_pob").cast("double").alias("people")))
    # A small table from here on: provinces x years x strata.
    strata = materialize(rows)
    nation = (strata.groupBy(F.lit(0).alias("prov_id"), "anio_defun", *stratum)
              .agg(F.sum("deaths").alias("deaths"), strict_sum("people").alias("people")))
    area = Window.partitionBy("prov_id", "anio_defun")
    measures = strata.unionByName(nation).select(
        "prov_id", "anio_defun", *stratum, F.try_divide(F.col("deaths") * PER_100K, "people").alias("r"),
        F.try_divide("people", F.sum("people").over(area)).alias("c"))
    before = measures.filter(F.col("anio_defun") == base).select("prov_id", *stratum, F.col("r").alias("r0"), F.col("c").alias("c0"))
    r, c, r0, c0 = map(F.col, ("r", "c", "r0", "c0"))
    sums = (measures.filter(F.col("anio_defun") > base).join(before, ["prov_id", *stratum])
            .groupBy("prov_id", "anio_defun")
            .agg(strict_sum(c0 * r0).alias("rate_2019"), strict_sum(c * r).alias("rate"),
                 strict_sum((c - c0) * (r + r0) / 2).alias("structure"), strict_sum((r - r0) * (c + c0) / 2).alias("risk")))
    return sums.select("prov_id", "anio_defun", "rate_2019", "rate", (F.col("rate") - F.col("rate_2019")).alias("change"), "structure", "risk")
