"""Deaths by non-communicable cause group from the monthly death register.

A garbage code is an ICD-10 code that cannot serve as an underlying cause of
death; the cause-to-code map spreadsheet lists them under causes named
``Garbage ...``.  Deaths certified with such a code are kept apart from the
cause groups.  The code set is tiny next to the register, so the membership
test is a left join that Spark turns into a broadcast at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalstats.functions import schemes
from vitalstats.functions.classify import (cause_group, jurisdiction_id, jurisdiction_name,
                                           monthly_region, normalized_code)
from vitalstats.functions.columns import leading_int, relabel, trim_ws
from vitalstats.operators.rates import standardized_rate, strict_sum, with_crude_rate
from vitalstats.operators.reshape import explode_domains, null_safe_join
from vitalstats.plans.population import census_population, projected_population_from_cells
from vitalstats.sources import tables
from vitalstats.sources.sinks import materialize, output_folder, publish_csv, publish_table
from vitalstats.sources.workbook import workbook_name

CODE_MAP = "cause_icd_code_map_2024.xlsx"
CAUSE_KEYS = ["prov_id", "prov_nombre", "region", "anio_def", "mes_def", "sexo", "grupo_etario", "causa_def_c"]


def code_map_rows(cells: DataFrame, workbook: str = CODE_MAP, sheet_index: int = 1, skip: int = 2) -> DataFrame:
    """Cause and ICD10 text of each row of the code map, below the title and
    header rows."""
    rows = cells.filter((workbook_name("path") == workbook) & (F.col("sheet_index") == sheet_index) & (F.col("row") > skip))
    return (rows.filter(F.col("col").isin(1, 2)).groupBy("row")
            .agg(F.max(F.when(F.col("col") == 1, F.col("value"))).alias("cause"),
                 F.max(F.when(F.col("col") == 2, F.col("value"))).alias("icd10")))


def _pieces(icd10: Column, split_hyphen: bool) -> Column:
    text = F.regexp_replace(icd10, r"\.[0-9]", "")
    if split_hyphen:
        text = F.regexp_replace(text, "-", ",")
    return F.explode(F.split(text, ","))


def garbage_codes_frame(cells: DataFrame, workbook: str = CODE_MAP) -> DataFrame:
    """One row per (cause, code) of the garbage causes.  A range keeps only its
    two ends and a sub-code keeps its category plus the following digit."""
    rows = code_map_rows(cells, workbook).filter(F.col("cause").contains("Garbage"))
    codes = rows.select("cause", _pieces(F.col("icd10"), True).alias("piece"))
    return (codes.select("cause", trim_ws("piece").alias("code"))
            .filter(F.col("code") != "").distinct())


def _code_number(code: Column) -> Column:
    """Position of a letter-and-two-digit code in letter-then-number order."""
    return (F.ascii(F.substring(code, 1, 1)) - 65) * 100 + F.substring(code, 2, 2).cast("int")


def garbage_codes_expanded_frame(cells: DataFrame, workbook: str = CODE_MAP) -> DataFrame:
    """Garbage codes with each range ``X-Y`` listed in full, letter by letter."""
    rows = code_map_rows(cells, workbook).filter(F.col("cause").contains("Garbage"))
    pieces = (rows.select("cause", _pieces(F.col("icd10"), False).alias("piece"))
              .select("cause", trim_ws("piece").alias("piece"))
              .filter(F.col("piece") != ""))
    ends = F.split(F.col("piece"), "-")
    lo = trim_ws(F.get(ends, 0))
    hi = trim_ws(F.get(ends, 1))
    simple = r"^[A-Z][0-9]{2}$"
    is_range = (F.size(ends) == 2) & lo.rlike(simple) & hi.rlike(simple) & (_code_number(lo) <= _code_number(hi))
    expanded = F.transform(F.sequence(_code_number(lo), _code_number(hi)),
                           lambda k: F.concat(F.char(F.floor(k / 100) + 65), F.lpad((k % 100).cast("string"), 2, "0")))
    fallback = F.filter(F.transform(ends, lambda e: trim_ws(e)), lambda e: e != "")
    codes = F.when(is_range, expanded).otherwise(fallback)
    return pieces.select("cause", F.explode(codes).alias("code")).distinct()


def garbage_code_set(spark: SparkSession, folder: str) -> DataFrame:
    """ICD-10 garbage codes from the code-map sheet, one row per cause and code."""
    return garbage_codes_frame(tables.workbook_cells(spark, folder))


def garbage_code_set_expanded(spark: SparkSession, folder: str) -> DataFrame:
    """Garbage codes with ranges expanded to every three-character code."""
    return garbage_codes_expanded_frame(tables.workbook_cells(spark, folder))


def eligible_register(deaths: DataFrame) -> DataFrame:
    """Register rows at ages 20+ with a known region and sex, labelled."""
    lo, hi = schemes.MONTHLY_AGE_RANGE
    kept = (deaths.filter(F.col("region") != schemes.MONTHLY_REGION_UNKNOWN)
            .filter(F.col("sexo_nombre").isin(*schemes.SEXES))
            .filter(F.col("grupo_etario").between(lo, hi)))
    return kept.select(
        jurisdiction_id("jurisdiccion").alias("prov_id"),
        jurisdiction_name("jurisdiccion").alias("prov_nombre"),
        monthly_region("region").alias("region"),
        "anio_def", "mes_def",
        F.col("sexo_nombre").alias("sexo"),
        relabel("grupo_etario", schemes.MONTHLY_AGE_GROUPS, leading_int("grupo_etario")).alias("grupo_etario"),
        F.col("cod_causa_muerte_CIE10").alias("code"),
        "cantidad",
    )


def classify_causes(rows: DataFrame, garbage: DataFrame, normalize: bool = False) -> DataFrame:
    """Add ``causa_def`` (range groups) and ``causa_def_c`` (garbage codes
    overriding the group).  With ``normalize`` the code is trimmed,
    upper-cased and cut to three characters first."""
    code = normalized_code("code") if normalize else F.col("code")
    rows = rows.withColumn("code", code)
    marks = garbage.select(F.col("code").alias("__g")).distinct().withColumn("__hit", F.lit(True))
    flagged = rows.join(marks, rows["code"] == marks["__g"], "left").drop("__g")
    group = cause_group("code")
    return (flagged.withColumn("causa_def", group)
            .withColumn("causa_def_c", F.when(F.col("__hit"), F.lit(schemes.GARBAGE_LABEL)).otherwise(group))
            .drop("__hit"))


def cause_deaths_frame(deaths: DataFrame, garbage: DataFrame, normalize: bool = False) -> DataFrame:
    classified = classify_causes(eligible_register(deaths), garbage, normalize)
    return (classified.groupBy(*CAUSE_KEYS)
            .agg(F.coalesce(F.sum("cantidad"), F.lit(0)).cast("long").alias("n")))


def _cause_deaths(spark: SparkSession, folder: str, normalize: bool = False) -> DataFrame:
    cells = tables.workbook_cells(spark, folder)
    return cause_deaths_frame(tables.monthly_deaths(spark, folder), garbage_codes_frame(cells), normalize)


def cause_deaths_monthly(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Monthly deaths at 20+ by province, region, sex, band and cause group,
    garbage codes apart; published as CSV with a header."""
    out = _cause_deaths(spark, folder)
    return publish_csv(out, output or output_folder(spark, "cause_deaths_monthly", folder))


def cause_deaths_monthly_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """As ``cause_deaths_monthly`` but classifying normalised codes, so that
    ``E149`` or ``e11`` land in their group."""
    return _cause_deaths(spark, folder, normalize=True)


def cause_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Register records by cause group before and after the garbage override,
    zero for pairs of occurring values that never meet.

    One conditional count per label of the fixed scheme gives a wide row per
    group before the override; unpivoting it yields the full table without a
    cross join, and labels that never occur after the override are dropped.
    """
    cells = tables.workbook_cells(spark, folder)
    rows = classify_causes(eligible_register(tables.monthly_deaths(spark, folder)), garbage_codes_frame(cells))
    labels = schemes.CAUSE_LABELS
    wide = rows.groupBy("causa_def").agg(*[
        F.count_if(F.col("causa_def_c") == label).alias(f"c{i}") for i, label in enumerate(labels)
    ])
    long = wide.select("causa_def", F.explode(F.array(*[
        F.struct(F.lit(label).alias("causa_def_c"), F.col(f"c{i}").alias("n")) for i, label in enumerate(labels)
    ])).alias("cell")).select("causa_def", "cell.causa_def_c", "cell.n")
    long = long.withColumn("__total", F.sum("n").over(Window.partitionBy("causa_def_c")))
    return long.filter(F.col("__total") > 0).select("causa_def", "causa_def_c", F.col("n").cast("long").alias("n"))


def garbage_code_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of deaths at 20+ certified with a garbage code per province and year."""
    c = _cause_deaths(spark, folder)
    g = (c.groupBy("prov_id", "anio_def")
         .agg(F.sum("n").cast("long").alias("deaths"),
              F.coalesce(F.sum(F.when(F.col("causa_def_c") == schemes.GARBAGE_LABEL, F.col("n"))), F.lit(0))
              .cast("long").alias("garbage")))
    return g.withColumn("share", F.when(F.col("deaths") != 0, F.col("garbage") / F.col("deaths")))


def excess_deaths_monthly(spark: SparkSession, folder: str, years=(2020, 2021, 2022),
                          baseline_years=(2015, 2019)) -> DataFrame:
    """Observed deaths per region, cause and month against the mean of the same
    month in the baseline years (a year without deaths counts as 0)."""
    c = _cause_deaths(spark, folder)
    totals = materialize(c.groupBy("region", "causa_def_c", "anio_def", "mes_def").agg(F.sum("n").alias("total")))
    pairs = totals.select("region", "causa_def_c").distinct()
    grid = explode_domains(pairs, {"anio_def": list(years), "mes_def": list(range(1, 13))})
    b0, b1 = baseline_years
    base = (totals.filter(F.col("anio_def").between(b0, b1))
            .groupBy("region", "causa_def_c", "mes_def")
            .agg((F.sum("total") / F.lit(float(b1 - b0 + 1))).alias("baseline")))
    obs = totals.filter(F.col("anio_def").isin(*years)).withColumnRenamed("total", "observed")
    out = null_safe_join(grid, obs, ["region", "causa_def_c", "anio_def", "mes_def"])
    out = null_safe_join(out, base, ["region", "causa_def_c", "mes_def"])
    observed = F.coalesce(F.col("observed"), F.lit(0)).cast("long")
    baseline = F.coalesce(F.col("baseline"), F.lit(0.0))
    return out.select("region", "causa_def_c", F.col("anio_def").cast("int").alias("anio_def"),
                      F.col("mes_def").cast("int").alias("mes_def"), observed.alias("observed"),
                      baseline.alias("baseline"), (observed - baseline).alias("excess"),
                      F.when(baseline != 0, observed / baseline).alias("ratio"))


def _annual_cause_strata(spark: SparkSession, folder: str, years=(2015, 2021)):
    cells = tables.workbook_cells(spark, folder)
    c = cause_deaths_frame(tables.monthly_deaths(spark, folder), garbage_codes_frame(cells))
    proj = projected_population_from_cells(cells)
    census = census_population(cells)
    return c, proj, census


def cause_crude_rate_annual(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly death rate by cause per province, band and sex, 2015-2021, over
    the projected population."""
    c, proj, _ = _annual_cause_strata(spark, folder)
    keys = ["anio_def", "prov_id", "grupo_etario", "sexo", "causa_def_c"]
    d = (c.filter(F.col("anio_def").between(2015, 2021) & F.col("prov_id").isNotNull())
         .groupBy(*keys).agg(F.sum("n").cast("long").alias("deaths")))
    p = proj.select(F.col("anio").alias("anio_def"), "prov_id", F.col("grupo_edad").alias("grupo_etario"),
                    "sexo", "proy_pob")
    out = d.join(p, ["anio_def", "prov_id", "grupo_etario", "sexo"], "left")
    out = with_crude_rate(out, "deaths", "proy_pob", ("rate", "rate_lower", "rate_upper"))
    return out.select(*keys, "deaths", "proy_pob", "rate", "rate_lower", "rate_upper")


def _found_causes(totals: DataFrame) -> Column:
    """The causes in a small table of totals, as one array."""
    return totals.select(F.collect_set("causa_def_c").alias("s")).scalar()


def cause_standardized_rate_annual(spark: SparkSession, folder: str) -> DataFrame:
    """Age-and-sex standardised rate by cause per province and year 2015-2021
    against the national 2010 census population."""
    c, proj, census = _annual_cause_strata(spark, folder)
    provs = proj.select("prov_id").distinct()
    grid = explode_domains(provs, {"anio_def": list(range(2015, 2022)), "grupo_edad": schemes.AGE6_LABELS,
                                   "sexo": schemes.SEXES})
    x = materialize(c.groupBy("anio_def", "prov_id", F.col("grupo_etario").alias("grupo_edad"), "sexo", "causa_def_c")
                    .agg(F.sum("n").alias("x")))
    grid = grid.withColumn("causa_def_c", F.explode(_found_causes(x)))
    n = proj.select(F.col("anio").alias("anio_def"), "prov_id", "grupo_edad", "sexo", F.col("proy_pob").alias("n"))
    w = (census.filter(F.col("anio_censo") == 2010).groupBy("grupo_edad", "sexo")
         .agg(F.sum("poblacion").alias("w")))
    strata = (grid.join(x, ["anio_def", "prov_id", "grupo_edad", "sexo", "causa_def_c"], "left")
              .join(n, ["anio_def", "prov_id", "grupo_edad", "sexo"], "left")
              .join(w, ["grupo_edad", "sexo"], "left")
              .withColumn("x", F.coalesce("x", F.lit(0))))
    out = standardized_rate(strata, ["anio_def", "prov_id", "causa_def_c"], "x", "n", "w",
                            names=("dsr", "dsr_lower", "dsr_upper"),
                            extra=[F.sum("x").cast("long").alias("deaths"), strict_sum("n").cast("long").alias("pop")])
    return out.select(F.col("anio_def").cast("int").alias("anio_def"), "prov_id", "causa_def_c",
                      "deaths", "pop", "dsr", "dsr_lower", "dsr_upper")


def cause_national_trend(spark: SparkSession, folder: str) -> DataFrame:
    """National crude and standardised rates by cause, year and sex, 2015-2021."""
    c, proj, census = _annual_cause_strata(spark, folder)
    x = materialize(c.groupBy("anio_def", "sexo", F.col("grupo_etario").alias("grupo_edad"), "causa_def_c")
                    .agg(F.sum("n").alias("x")))
    grid = explode_domains(spark.range(2015, 2022).select(F.col("id").cast("int").alias("anio_def")),
                           {"sexo": schemes.SEXES, "grupo_edad": schemes.AGE6_LABELS})
    grid = grid.withColumn("causa_def_c", F.explode(_found_causes(x)))
    n = (proj.groupBy(F.col("anio").alias("anio_def"), "grupo_edad", "sexo")
         .agg(F.sum("proy_pob").alias("n")))
    w = (census.filter(F.col("anio_censo") == 2010).groupBy("grupo_edad", "sexo")
         .agg(F.sum("poblacion").alias("w")))
    strata = (grid.join(x, ["anio_def", "sexo", "grupo_edad", "causa_def_c"], "left")
              .join(n, ["anio_def", "grupo_edad", "sexo"], "left")
              .join(w, ["grupo_edad", "sexo"], "left")
              .withColumn("x", F.coalesce("x", F.lit(0))))
    by = ["anio_def", "sexo", "causa_def_c"]
    rates = standardized_rate(strata, by, "x", "n", "w", names=("dsr", "dsr_lower", "dsr_upper"),
                              extra=[F.sum("x").cast("long").alias("deaths"),
                                     strict_sum("n").cast("long").alias("pop")])
    rates = with_crude_rate(rates, "deaths", "pop", ("crude", "crude_lower", "crude_upper"))
    return rates.select(F.col("anio_def").cast("int").alias("anio_def"), "sexo", "causa_def_c", "deaths", "pop",
                        "crude", "crude_lower", "crude_upper", "dsr", "dsr_lower", "dsr_upper")


def monthly_register_compaction(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """One row per stratum and cause of the monthly register with its deaths
    summed (null only if every weight is null); published as Parquet."""
    d = tables.monthly_deaths(spark, folder)
    keys = [c for c in d.columns if c != "cantidad"]
    out = d.groupBy(*keys).agg(F.sum("cantidad").cast("long").alias("cantidad"))
    return publish_table(out, output or output_folder(spark, "monthly_register_compaction", folder))


def register_reconciliation(spark: SparkSession, folder: str, years=(2015, 2022)) -> DataFrame:
    """Yearly deaths per province in the monthly register against the annual one."""
    monthly = (tables.monthly_deaths(spark, folder)
               .groupBy(F.col("anio_def").alias("anio"), jurisdiction_id("jurisdiccion").alias("prov_id"))
               .agg(F.coalesce(F.sum("cantidad"), F.lit(0)).alias("monthly_total")))
    annual = (tables.read_table(spark, folder, "annual_deaths")
              .groupBy("anio", F.col("jurisdiccion_de_residencia_id").alias("prov_id"))
              .agg(F.coalesce(F.sum("cantidad"), F.lit(0)).alias("annual_total")))
    grid = explode_domains(tables.provinces(spark, folder).select("prov_id"),
                           {"anio": list(range(years[0], years[1] + 1))})
    out = grid.join(monthly, ["anio", "prov_id"], "left").join(annual, ["anio", "prov_id"], "left")
    m = F.coalesce("monthly_total", F.lit(0)).cast("long")
    a = F.coalesce("annual_total", F.lit(0)).cast("long")
    return out.select(F.col("anio").cast("int").alias("anio"), "prov_id", m.alias("monthly_total"),
                      a.alias("annual_total"), (m - a).alias("difference"),
                      F.when(a != 0, (m - a) / a).alias("rel_difference"))


def excess_deaths_by_cause_annual(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly deaths by cause and province in 2020-2022 against the linear trend
    of 2015-2019, beside the plain average of those years.

    The five base years lie around 2017, so the trend is (2 * sum + (year - 2017)
    * moment) / 10 in whole numbers, and its sign is exact."""
    year = F.col("anio_def")
    base = year.between(2015, 2019)

    def total(condition: Column, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))

    per_cause = _cause_deaths(spark, folder).groupBy("prov_id", "causa_def_c").agg(
        total(base, F.col("n")).alias("deaths"), total(base, F.col("n") * (year - 2017)).alias("moment"),
        F.array(*[F.struct(F.lit(y).alias("anio_def"), total(year == y, F.col("n")).alias("observed")) for y in (2020, 2021, 2022)])
        .alias("years"))
    expected = (2 * F.col("deaths") + (F.col("anio_def") - 2017) * F.col("moment")) / 10
    return (per_cause.select("*", F.inline("years"))
            .withColumns({"expected": expected, "average": F.col("deaths") / 5})
            .select("prov_id", "causa_def_c", "anio_def", "observed", "expected", "average",
                    (F.col("observed") - F.col("expected")).alias("excess"),
                    (F.col("observed") - F.col("average")).alias("excess_average"),
                    F.when(F.col("expected") > 0, F.col("observed") / F.col("expected")).alias("ratio")))


def cause_deaths_sorted_export(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Publish the monthly deaths by cause as CSV sorted by its keys, and read it
    back with ``linea``, each row's place in the published order.

    Regions keep the order of the register's codes; nulls come last."""
    region_place = F.array_position(F.array(*map(F.lit, schemes.MONTHLY_REGIONS.values())), F.col("region"))
    keys = [region_place if k == "region" else F.col(k) for k in CAUSE_KEYS]
    published = publish_csv(_cause_deaths(spark, folder).orderBy(*[k.asc_nulls_last() for k in keys]),
                            output or output_folder(spark, "cause_deaths_sorted_export", folder))
    # Files are named in the order of their contents, and each is read by one task.
    lines = materialize(published.select("*", F.col("_metadata.file_name").alias("file"), F.monotonically_increasing_id().alias("at")))
    before = lines.groupBy("file").count().select(
        "file", (F.sum("count").over(Window.orderBy("file")) - F.col("count")).alias("before"))
    place = F.row_number().over(Window.partitionBy("file").orderBy("at"))
    return lines.join(before, "file").select((F.col("before") + place).alias("linea"), *CAUSE_KEYS, "n")


def garbage_code_redistribution(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly deaths by cause with those under garbage codes shared out among the
    stratum's other causes, in proportion to their deaths.

    Garbage deaths of a stratum without any other deaths stay where they are."""
    stratum = ["prov_id", "anio_def", "sexo", "grupo_etario"]
    certified = _cause_deaths(spark, folder).groupBy(*stratum, "causa_def_c").agg(F.sum("n").alias("certified"))
    garbage = F.col("causa_def_c") == schemes.GARBAGE_LABEL

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("certified"))).over(Window.partitionBy(*stratum)), F.lit(0))

    totals = certified.withColumns({"_garbage": total(garbage), "_others": total(~garbage)})
    received = F.when(F.col("_others") > 0, F.col("_garbage") * F.col("certified") / F.col("_others")).otherwise(0.0)
    return (totals.filter(~garbage | (F.col("_others") == 0))
            .select(*stratum, "causa_def_c", "certified", received.alias("received"), (F.col("certified") + received).alias("corrected")))


def register_delay_revision(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly deaths by province and cause in two deliveries of the register, with
    each month's distance from the last month of the first delivery.

    Each delivery is reduced to its totals before the two meet."""
    keys = ["prov_id", "causa_def_c", "anio_def", "mes_def"]
    garbage = garbage_codes_frame(tables.workbook_cells(spark, folder))
    later = tables.read_table(spark, folder, "monthly_deaths_later", tables.MONTHLY_DEATHS_SCHEMA)

    def totals(register: DataFrame, name: str) -> DataFrame:
        return cause_deaths_frame(register, garbage).groupBy(*keys).agg(F.sum("n").alias(name))

    month = F.col("anio_def") * 12 + F.col("mes_def")
    both = materialize(totals(tables.monthly_deaths(spark, folder), "first_n")
                       .unionByName(totals(later, "later_n"), allowMissingColumns=True)
                       .groupBy(*keys).agg(F.max("first_n").alias("first_n"), F.max("later_n").alias("later_n")))
    latest = both.filter("first_n is not null").select(F.max(month)).scalar()
    first, second = (F.coalesce(c, F.lit(0)).cast("long") for c in ("first_n", "later_n"))
    return both.select(*keys, (latest - month).cast("int").alias("delay"), first.alias("first_n"), second.alias("later_n"),
                       (second - first).alias("revision"), F.when(first != 0, second / first).alias("ratio"))
