"""Whole jobs on small tables made up here, against values from the formulas."""

import datetime
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.test_versions_and_streams import case
from vitalstats.plans import cases, causes, covid, diabetes, population, study, trends
from vitalstats.sources import tables

PROVINCES = {2: "CABA", 6: "Buenos Aires"}
SEXES = ("femenino", "masculino")
AGES = (15, 20, 40, 60, 80)
BANDS4 = {15: "15 a 34 años", 20: "15 a 34 años", 40: "35 a 54 años", 60: "55 a 74 años", 80: "75+ años"}
BANDS6 = {20: "20-39 años", 40: "40-49 años", 60: "60-69 años", 80: "80+ años"}
ANNUAL_BANDS = {"15 a 34 años": "02.De 15 a 34 anios", "35 a 54 años": "03.De 35 a 54 anios",
                "55 a 74 años": "04.De 55 a 74 anios", "75+ años": "05.De 75 anios y mas"}

# Year, province, band, sex, code, deaths.
ANNUAL = [(2008, 2, "75+ años", "femenino", "E11", 20), (2010, 2, "75+ años", "femenino", "E11", 12),
          (2010, 2, "75+ años", "femenino", "E10", 3), (2010, 6, "75+ años", "masculino", "E14", 4),
          (2010, 6, "35 a 54 años", "femenino", "E12", 11), (2010, 6, "35 a 54 años", "femenino", "I50", 900),
          (2010, 6, "55 a 74 años", "masculino", "E149", 50)]
ANNUAL_2023 = [(2023, 6, "75+ años", "masculino", "E11", 30), (2023, 2, "55 a 74 años", "masculino", "E13", 10)]
DEATHS = defaultdict(int)
for _year, _prov, _band, _sex, _code, _n in ANNUAL + ANNUAL_2023:
    if "E10" <= _code <= "E14":
        DEATHS[_year, _prov, _band, _sex] += _n

# Year, month, province label, region, sex, band label, code, deaths.
MONTHLY = [(year, 1, "02. CABA", "1.Centro", "femenino", "07. de 80 anios y mas", "I50", n)
           for year, n in zip(range(2015, 2021), (10, 12, 14, 16, 19, 40))]
MONTHLY += [(2016, 7, "06. Buenos Aires", "1.Centro", "masculino", "03.de 40 a 49 anios", "C50", 7),
            (2020, 7, "99.sin dato", "1.Centro", "masculino", "03.de 40 a 49 anios", "A41", 5)]


def people(year, prov, age, sex):
    return 1000 * (year - 2000) + 100 * prov + 10 * age + (5 if sex == "femenino" else 0)


def sheet_cells():
    cells = []
    for year, columns in ((2001, (3, 4)), (2010, (3, 4)), (2022, (4, 3))):
        path, row = f"raw/census_{year}_population_age_sex.xlsx", 13
        for prov in PROVINCES:
            cells += [(path, 1, "Cuadro", row, 2, f"AREA # {prov:02}"), (path, 1, "Cuadro", row, 3, PROVINCES[prov])]
            for i, age in enumerate(AGES, start=row + 3):
                cells.append((path, 1, "Cuadro", i, 2, f"{age}-{age + 4}"))
                cells += [(path, 1, "Cuadro", i, c, f"{people(year, prov, age, s):,}") for c, s in zip(columns, ("masculino", "femenino"))]
            row += 10
    path = f"raw/{population.PROJECTION.workbook}"
    for sheet, prov in enumerate(PROVINCES, start=3):
        for first, start in ((3, 2010), (31, 2016), (59, 2022)):
            for k, col in enumerate(population.PROJECTION.year_cols):
                year = start + k
                cells.append((path, sheet, f"{prov:02}-x", first, col, str(year)))
                for i, age in enumerate(AGES, start=first + 3):
                    cells += [(path, sheet, f"{prov:02}-x", i, col + o, str(people(year, prov, age, s))) for o, s in ((1, "masculino"), (2, "femenino"))]
                total = sum(people(year, prov, a, s) for a in AGES for s in SEXES)
                cells.append((path, sheet, f"{prov:02}-x", first + 2, col, str(total)))
            cells.append((path, sheet, f"{prov:02}-x", first + 2, 1, "Total"))
            cells += [(path, sheet, f"{prov:02}-x", i, 1, f"{age}-{age + 4}") for i, age in enumerate(AGES, start=first + 3)]
    path = "raw/cause_icd_code_map_2024.xlsx"
    return cells + [(path, 1, "map", 3, 1, "Garbage made up"), (path, 1, "map", 3, 2, "A40-A41.9")]


CASES = [case(1, 0, died="SI", death_date="2021-03-05"), case(1, 0, died="SI", death_date="2021-03-05"),
         case(2, 0, died="SI", death_date="2021/03/09", prov=2), case(3, 0), case(4, 0, status="Descartado"),
         case(5, 0, died="SI", death_date="2021-02-30")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("tables"))

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{out}/{name}.parquet")

    def annual(rows):
        return [(y, p, PROVINCES[p], code, "x", 1 + (s == "femenino"), s, ANNUAL_BANDS[b], n) for y, p, b, s, code, n in rows]

    write("provinces", list(PROVINCES.items()), tables.PROVINCES_SCHEMA)
    write("annual_deaths", annual(ANNUAL), tables.ANNUAL_REGISTER_SCHEMA)
    write("annual_deaths_2023", annual(ANNUAL_2023), tables.ANNUAL_REGISTER_SCHEMA)
    write("monthly_deaths", [(region, prov, y, m, sex, band, "x", code, n) for y, m, prov, region, sex, band, code, n in MONTHLY], tables.MONTHLY_DEATHS_SCHEMA)
    later = [c for c in sheet_cells() if "projections" in c[0] and c[3] >= 59]
    write("workbook_cells", [c for c in sheet_cells() if c not in later], tables.CELLS_SCHEMA)
    write("projection_cells", later, tables.CELLS_SCHEMA)
    write("covid_cases", CASES, tables.LINE_LIST_SCHEMA)
    write("case_updates", [case(1, 9), case(7, 0)], tables.LINE_LIST_SCHEMA)
    return out


def by(df, *keys):
    rows = {tuple(r[k] for k in keys): r for r in df.collect()}
    assert len(rows) == df.count()
    return rows


def census(year, prov, band, sex):
    return sum(people(year, prov, a, sex) for a in AGES if BANDS4[a] == band)


def epoch(year):
    return 2001 if year < 2010 else 2010 if year < 2020 else 2022


def byar(x):
    z = 1.959963984540054
    return x * (1 - 1 / (9 * x) - z / (3 * math.sqrt(x))) ** 3, (x + 1) * (1 - 1 / (9 * (x + 1)) + z / (3 * math.sqrt(x + 1))) ** 3


def test_mortality_table_and_crude_rates(spark, folder):
    rows = by(diabetes.mortality_table(spark, folder), "anio_defun", "prov_id", "grupo_edad", "sexo")
    assert set(rows) == set(DEATHS)
    for (year, prov, band, sex), r in rows.items():
        x, n = DEATHS[year, prov, band, sex], census(epoch(year), prov, band, sex)
        assert (r.defun_dm, r.poblacion, r.pob_est_2010, r.prov_nombre) == (x, n, census(2010, prov, band, sex), PROVINCES[prov])
        # Exact Poisson limits of 4 deaths, from a published table.
        low, high = byar(x) if x >= 10 else (1.089865, 10.241589)
        assert (r.tasa_br, r.tasa_br_lower, r.tasa_br_upper) == pytest.approx((x / n * 1e5, low / n * 1e5, high / n * 1e5), rel=1e-6)
    crude = by(diabetes.crude_rate_by_province(spark, folder), "anio_defun", "prov_id", "grupo_edad", "sexo")
    assert {k: (r.value, r.lowercl, r.uppercl) for k, r in crude.items()} == {k: (r.tasa_br, r.tasa_br_lower, r.tasa_br_upper) for k, r in rows.items()}
    assert {r.method for r in crude.values()} == {"Exact", "Byars"}
    single = by(diabetes.standardized_rate_by_province(spark, folder), "anio_defun", "prov_id", "grupo_edad", "sexo")
    assert all(r.value == (pytest.approx(rows[k].tasa_br) if DEATHS[k] >= 10 else None) for k, r in single.items())


def test_encoded_table_and_its_codebook_give_the_table_back(spark, folder, scratch):
    from vitalstats.sources.sinks import read_current
    coded = diabetes.mortality_table_encoded(spark, folder, scratch).collect()
    book = {(r.column, r.code): r.text for r in read_current(spark, scratch).collect()}
    assert [book["sexo", i] for i in (1, 2)] == list(SEXES)
    columns = ("prov_nombre", "grupo_edad", "sexo", "region")
    back = [r.asDict() | {c: book[c, r[c]] for c in columns} for r in coded]
    assert sorted(map(str, back)) == sorted(str(r.asDict()) for r in diabetes.mortality_table(spark, folder).collect())


def test_regional_rates_pool_provinces(spark, folder):
    rows = by(diabetes.crude_rate_by_region(spark, folder), "anio_defun", "region", "grupo_edad", "sexo")
    assert rows[2023, "Pampeana", "75+ años", "masculino"].value == pytest.approx(30 / census(2022, 6, "75+ años", "masculino") * 1e5)
    pooled = by(diabetes.standardized_rate_by_region(spark, folder), "anio_defun", "region", "grupo_edad", "sexo")
    assert pooled[2023, "Pampeana", "75+ años", "masculino"].value == pytest.approx(rows[2023, "Pampeana", "75+ años", "masculino"].value)


def standardized(strata):
    """Rate per 100,000 of (deaths, population, standard) triples."""
    return sum(w * x / n for x, n, w in strata) / sum(w for _, _, w in strata) * 1e5


def test_trends(spark, folder):
    found = [(DEATHS[k], census(2010, *k[1:]), census(2010, *k[1:])) for k in DEATHS if k[0] == 2010 and k[3] == "femenino"]
    r = by(diabetes.trend_by_sex(spark, folder), "anio_defun", "sexo")[2010, "femenino"]
    assert (r.deaths, r.pop, r.dsr) == (26, sum(n for _, n, _ in found), pytest.approx(standardized(found)))
    everyone = [(DEATHS.get((2010, p, b, "femenino"), 0), census(2010, p, b, "femenino"), census(2010, p, b, "femenino"))
                for p in PROVINCES for b in ANNUAL_BANDS]
    r = by(diabetes.trend_by_sex_complete(spark, folder), "anio_defun", "sexo")[2010, "femenino"]
    assert (r.deaths, r.pop, r.dsr) == (26, sum(n for _, n, _ in everyone), pytest.approx(standardized(everyone)))
    r = by(diabetes.trend_by_age_and_sex(spark, folder), "anio_defun", "grupo_edad", "sexo")[2010, "75+ años", "femenino"]
    assert (r.deaths, r.series, r.crude) == (15, "femenino:75+ años", pytest.approx(15 / census(2010, 2, "75+ años", "femenino") * 1e5))
    overall = by(diabetes.deaths_summary_by_sex(spark, folder), "variable", "level")["anio_defun", "2010"]
    assert (overall.overall, overall.femenino, overall.masculino) == (30, 26, 4)


def province_strata(year, prov):
    return [(DEATHS.get((year, prov, b, s), 0), census(epoch(year), prov, b, s), sum(census(2010, p, b, s) for p in PROVINCES))
            for b in ANNUAL_BANDS for s in SEXES]


def test_rates_comparable_across_provinces(spark, folder):
    rows = by(diabetes.province_standardized_rate_by_year(spark, folder), "anio_defun", "prov_id")
    assert rows[2010, 2].dsr == pytest.approx(standardized(province_strata(2010, 2)))
    assert rows[2008, 6].deaths == 0 and rows[2008, 6].dsr is None
    regions = by(diabetes.region_standardized_rate_by_year(spark, folder), "anio_defun", "region")
    assert regions[2010, "CABA"].dsr == pytest.approx(rows[2010, 2].dsr)
    ratios = by(diabetes.standardized_rate_ratio(spark, folder), "anio_defun", "prov_id", "ref_id")
    r, back = ratios[2010, 2, 6], ratios[2010, 6, 2]

    def relative_variance(strata):
        return sum(w * w * x / n ** 2 for x, n, w in strata) / sum(w * x / n for x, n, w in strata) ** 2

    width = math.exp(1.959964 * math.sqrt(relative_variance(province_strata(2010, 2)) + relative_variance(province_strata(2010, 6))))
    ratio = standardized(province_strata(2010, 2)) / standardized(province_strata(2010, 6))
    assert (r.ratio, r.ratio_lower, r.ratio_upper) == pytest.approx((ratio, ratio / width, ratio * width), rel=1e-6)
    assert (back.ratio, back.ratio_lower, back.ratio_upper) == pytest.approx((1 / r.ratio, 1 / r.ratio_upper, 1 / r.ratio_lower))
    nation = [(a[0] + b[0], a[1] + b[1], a[2]) for a, b in zip(province_strata(2010, 2), province_strata(2010, 6))]
    assert ratios[2010, 2, 0].ref_dsr == pytest.approx(standardized(nation))
    assert ratios[2008, 6, 2].ratio is None and len(ratios) == 3 * 2 * 2


def test_population_tables(spark, folder):
    rows = by(population.population_table(spark, folder), "anio", "prov_id", "grupo_edad", "sexo")
    assert len(rows) == 12 * 2 * 4 * 2
    r = rows[2013, 6, "60-69 años", "masculino"]
    assert (r.proy_pob, r.pob_est_2010, r.pob_est_2022) == tuple(people(y, 6, 60, "masculino") for y in (2013, 2010, 2022))
    same = by(population.denominator_consistency(spark, folder), "prov_id", "grupo_edad", "sexo")
    assert {r.ratio for r in same.values()} == {1.0}
    later = by(diabetes.diabetes_rate_projected_population(spark, folder), "anio_defun", "prov_id", "grupo_edad", "sexo")
    r = later[2023, 6, "75+ años", "masculino"]
    assert (r.deaths, r.proy_pob, r.tasa_br) == (30, people(2023, 6, 80, "masculino"), pytest.approx(30 / r.proy_pob * 1e5))
    assert len(later) == 14 * 2 * 4 * 2 and later[2011, 2, "75+ años", "femenino"].tasa_br_lower == 0


def test_cause_rates(spark, folder):
    n = people(2016, 6, 40, "masculino")
    r = by(causes.cause_crude_rate_annual(spark, folder), "anio_def", "prov_id", "sexo", "causa_def_c")[2016, 6, "masculino", "Neoplasias"]
    assert (r.deaths, r.proy_pob, r.rate) == (7, n, pytest.approx(7 / n * 1e5))
    strata = [(19 if (a, s) == (80, "femenino") else 0, people(2019, 2, a, s), sum(people(2010, p, a, s) for p in PROVINCES)) for a in BANDS6 for s in SEXES]
    r = by(causes.cause_standardized_rate_annual(spark, folder).filter("dsr is not null"), "anio_def", "prov_id", "causa_def_c")
    # Bands without any population here leave their strata, and so the rate, unknown.
    assert not r and len(strata) == 8
    r = by(causes.cause_national_trend(spark, folder), "anio_def", "sexo", "causa_def_c")[2019, "femenino", "Enf. cardiovascular"]
    assert r.deaths == 19


def test_excess_by_cause_against_trend(spark, folder):
    rows = by(causes.excess_deaths_by_cause_annual(spark, folder), "prov_id", "causa_def_c", "anio_def")
    got = [rows[2, "Enf. cardiovascular", y] for y in (2020, 2021, 2022)]
    assert [r.expected for r in got] == [20.8, 23.0, 25.2] and [r.observed for r in got] == [40, 0, 0]
    assert got[0].average == 14.2 and got[0].ratio == pytest.approx(40 / 20.8)
    assert rows[99, "Código basura", 2020].expected == 0 and rows[99, "Código basura", 2020].ratio is None


def test_sorted_export(spark, folder, scratch):
    rows = causes.cause_deaths_sorted_export(spark, folder, scratch).orderBy("linea").collect()
    assert [r.linea for r in rows] == list(range(1, len(MONTHLY) + 1))
    assert [(r.prov_id, r.anio_def) for r in rows] == [*((2, y) for y in range(2015, 2021)), (6, 2016), (99, 2020)]


def test_study_table_and_expected_deaths(spark, folder):
    rows = by(study.excess_study_table(spark, folder), "anio_def", "mes_def", "prov_id", "grupo_edad", "sexo")
    assert len(rows) == 8 * 12 * 2 * 6 * 2
    r = rows[2021, 3, 6, "70-79 años", "femenino"]
    assert (r.n_def, r.n_def_covid, r.proy_pob) == (0, 1, None)
    r = rows[2020, 1, 2, "80+ años", "femenino"]
    assert (r.cardiovascular, r.n_def, r.proy_pob) == (40, 40, people(2020, 2, 80, "femenino"))
    model = by(study.expected_deaths_model(spark, folder), "sexo", "causa_def_c", "anio_def", "mes_def")
    assert model["femenino", "Enf. cardiovascular", 2020, 1].expected > 19 and model["femenino", "Enf. cardiovascular", 2020, 2].expected == 0
    assert model["masculino", "Código basura", 2020, 7].expected is None


def test_season_and_trend_keep_the_observed_totals():
    rng = np.random.default_rng(1)
    deaths, size = rng.poisson(40, (5, 12)).astype(float), rng.uniform(900, 1100, (8, 12))
    expected = study.fit_season_and_trend(deaths, size)
    assert expected[:5].sum(axis=0) == pytest.approx(deaths.sum(axis=0))
    assert np.arange(5) @ expected[:5].sum(axis=1) == pytest.approx(np.arange(5) @ deaths.sum(axis=1))
    deaths[1:] = 0
    assert study.fit_season_and_trend(deaths, size) is None


def test_garbage_deaths_go_to_the_other_causes(spark, folder):
    rows = by(causes.garbage_code_redistribution(spark, folder), "prov_id", "anio_def", "causa_def_c")
    alone = rows[99, 2020, "Código basura"]
    assert (alone.certified, alone.received, alone.corrected) == (5, 0, 5)
    assert sum(r.corrected for r in rows.values()) == sum(m[-1] for m in MONTHLY)


def test_life_expectancy_follows_the_life_table(spark):
    rates, widths = (0.002, 0.004, 0.009, 0.02, 0.05, 0.125), (20, 10, 10, 10, 10)
    cases = {"usual": rates, "deadly": (0.3, *rates[1:]), "nobody dies at the end": (*rates[:5], 0), "unknown": (None, *rates[1:])}
    rows = [(name, band, None if m is None else round(m * 10000), None if m is None else 10000.0)
            for name, ms in cases.items() for band, m in zip(study.schemes.AGE6_LABELS, ms)]
    strata = spark.createDataFrame(rows, "area string, grupo_edad string, deaths long, people double")
    found = {r.area: r.e20 for r in study.life_expectancy(strata, ["area"]).collect()}

    def expected(ms):
        alive, lived = 1.0, 0.0
        for m, width in zip(ms, widths):
            dead = alive * min(1, width * m / (1 + width * m / 2))
            lived += width * (alive - dead / 2)
            alive -= dead
        return lived + alive / ms[-1]

    assert found["usual"] == pytest.approx(expected(rates)) and found["deadly"] == pytest.approx(expected(cases["deadly"])) == 10
    assert found["nobody dies at the end"] is None and found["unknown"] is None


def test_rate_change_splits_into_structure_and_risk(spark, folder):
    rows = by(diabetes.diabetes_rate_decomposition(spark, folder), "prov_id", "anio_defun")
    assert set(rows) == {(p, y) for p in (0, *PROVINCES) for y in range(2020, 2024)}
    total = sum(people(2023, 6, a, s) for a in AGES for s in SEXES)
    assert (rows[6, 2023].rate_2019, rows[6, 2023].rate) == (0, pytest.approx(30 / total * 1e5))
    assert all(r.structure + r.risk == pytest.approx(r.change) for r in rows.values())
    assert rows[2, 2020].structure == 0


def test_gap_between_excess_and_covid_deaths(spark):
    from tests.conftest import data_dir
    where = data_dir("sf0.01")
    rows = by(study.covid_excess_gap(spark, where), "prov_id", "anio_def", "mes_def")
    months = defaultdict(lambda: [0, 0, 0])
    for r in study.excess_study_table(spark, where).filter("prov_id = 6").collect():
        for i, v in enumerate((r.n_def, r.n_def_covid, r.proy_pob)):
            months[r.anio_def, r.mes_def][i] += v
    deaths, _, size = (np.array([months[y, m][i] for y in range(2015, 2023) for m in range(1, 13)], float).reshape(8, 12) for i in range(3))
    expected = study.fit_season_and_trend(deaths[:5], size)
    for m in range(1, 13):
        r = rows[6, 2021, m]
        assert (r.observed, r.covid) == tuple(months[2021, m][:2]) and r.expected == pytest.approx(expected[6, m - 1])
        assert r.gap == pytest.approx(r.observed - r.expected - r.covid)
        assert r.explained == (pytest.approx(r.covid / r.excess) if r.excess > 0 else None)


def test_gap_without_known_population_keeps_the_counts(spark, folder):
    rows = study.covid_excess_gap(spark, folder).collect()
    assert len(rows) == 2 * 36 and {r.expected for r in rows} == {None}
    # Cases 1 and 2; the death date of case 5 does not exist.
    assert {(r.prov_id, r.anio_def, r.mes_def): r.covid for r in rows if r.covid} == {(6, 2021, 3): 1, (2, 2021, 3): 1}


def test_covid_jobs(spark, folder):
    monthly = by(covid.covid_deaths_monthly(spark, folder), "prov_id", "prov_nombre", "anio_def", "mes_def", "grupo_edad", "sexo")
    assert sum(r.n_def_covid for r in monthly.values()) == 3
    clean = by(covid.clean_covid_cases(spark, folder), "id_evento_caso")
    assert set(clean) == {(1,), (2,), (3,), (5,)}
    assert (clean[2,].fecha_fallecimiento, clean[5,].fecha_fallecimiento, clean[2,].sexo) == (datetime.date(2021, 3, 9), None, "femenino")
    crude = by(covid.covid_crude_rate_by_province_year(spark, folder), "anio", "prov_id", "grupo_edad", "sexo")
    assert crude[2021, 2, "60-69 años", "femenino"].deaths == 0
    assert [(r.cases, r.deaths, r.cfr) for r in covid.case_fatality_by_age_week(spark, folder).collect()] == [(4, 3, 0.75)]
    days = by(covid.case_incidence_14_days(spark, folder), "prov_id", "fecha")
    r = days[6, datetime.date(2021, 1, 15)]
    total = sum(people(2021, 6, a, s) for a in AGES for s in SEXES)
    assert (r.new_cases, r.cases_14d, r.previous_14d, r.poblacion) == (0, 3, 0, total)
    assert days[6, datetime.date(2021, 1, 16)].ratio == 0 and r.incidence_14d == pytest.approx(3 / total * 1e5)
    assert len(days) == 2 * 1036
    top = covid.top_departments_by_covid_deaths(spark, folder).collect()
    assert sorted((r.prov_id, r.rank, r.deaths) for r in top) == [(2, 1, 1), (6, 1, 2)]
    ages = by(covid.case_age_quantiles_approx(spark, folder), "prov_id")
    assert (ages[6,].n, ages[6,].p10, ages[6,].p90) == (2, 70, 70)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_estimated_cases_stay_within_their_bound(spark, scale):
    from tests.conftest import data_dir
    where = data_dir(scale)
    columns = ["id_evento_caso", "residencia_provincia_id", "fecha_apertura"]
    rows = tables.covid_cases(spark, where).select(*columns).union(tables.case_updates(spark, where).select(*columns))
    exact = rows.groupBy(F.col("residencia_provincia_id").alias("prov_id"), *covid._opening_month()).agg(F.count_distinct("id_evento_caso").alias("exact"))
    exact = by(exact, "prov_id", "anio", "mes")
    found = by(covid.distinct_cases_approx(spark, where), "prov_id", "anio", "mes")
    assert set(found) == set(exact)
    assert all(abs(r.estimate - exact[k].exact) <= 0.02 * exact[k].exact for k, r in found.items())


def test_profile_and_labels(spark, folder):
    rows = by(cases.raw_tables_profile(spark, folder), "table_name", "column_name")
    r = rows["covid_cases", "id_evento_caso"]
    assert (r.data_type, r.rows, r.nulls, r.distinct_values, r.min_value, r.max_value) == ("bigint", 6, 0, 5, "1", "5")
    r = rows["covid_cases", "carga_provincia_nombre"]
    assert (r.nulls, r.distinct_values, r.min_value) == (6, 0, None)
    assert rows["covid_cases", "ultima_actualizacion"].min_value == "2021-01-01 00:00:00"
    assert rows["monthly_deaths", "cantidad"].max_value == "40"
    labels = by(cases.category_label_check(spark, folder), "columna", "position")
    assert (labels["sexo", 1].level, labels["sexo", 2].level, labels["sexo", 2].counts_match) == ("F", None, False)
    assert labels["grupo_edad", 4].label == "75+ años" and len(labels) == 2 + 9 + 6 + 4


def test_profile_copies_no_rows(spark, folder):
    plan = cases.raw_tables_profile(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    # All rows are aggregated once, and each distinct count reads its column alone.
    assert "Expand" not in plan and plan.count("explode") == 2
    schemas = [line for line in cases.raw_tables_profile(spark, folder)._jdf.queryExecution().toString().split("ReadSchema: ")[1:]]
    assert sum(s.split(">")[0].count(":") > 1 for s in schemas) == 2


def test_trend_intervals_hold_the_spread_between_fits(spark):
    from vitalstats.operators.changepoint import candidates, changepoint_summary, segment_table
    # Steps near 4 and at 9; the point at 4 lies half-way, so a break before or after it fits equally well.
    points = [(x, (0 if x < 4 else 5 if x == 4 else 10 if x < 9 else 30) + e) for x in range(13) for e in (-1.0, 1.0)]
    table = spark.createDataFrame(points, "x int, y double")
    found = by(changepoint_summary(table, "x", "y"), "parameter")
    fits = [r.asDict(recursive=True) for r in candidates(segment_table(table, "x", "y")).collect()]
    best = min(f["total_sse"] for f in fits)
    weights = [(f["total_sse"] / best) ** (-len(points) / 2) for f in fits]
    assert sum(w > 0.5 for w in weights) >= 2
    for k in (1, 2, 3):
        slopes = [f[f"s{k}"]["slope"] for f in fits]
        mean = sum(w * s for w, s in zip(weights, slopes)) / sum(weights)
        within = sum(w * f["total_sse"] / (len(points) - 6) / f[f"s{k}"]["sxx"] for w, f in zip(weights, fits)) / sum(weights)
        between = sum(w * (s - mean) ** 2 for w, s in zip(weights, slopes)) / sum(weights)
        r = found[f"slope_{k}",]
        assert r.estimate == pytest.approx(mean, abs=1e-9)
        assert (r.upper - r.lower) / 2 == pytest.approx(1.959964 * (within + between) ** 0.5, rel=1e-5)


def test_change_points_of_six_points_have_no_intervals(spark):
    from vitalstats.operators.changepoint import changepoint_summary
    line = spark.createDataFrame([(x, float(x % 2)) for x in range(6)], "x int, y double")
    rows = by(changepoint_summary(line, "x", "y"), "parameter")
    assert rows["slope_1",].estimate == pytest.approx(1) and rows["slope_1",].lower is None and rows["sigma",].estimate is None


def test_fitted_points_add_up(spark):
    from tests.conftest import data_dir
    rows = trends.changepoint_fitted(spark, data_dir("sf0.001")).collect()
    assert rows and all(r.fitted + r.residual == pytest.approx(r.value) for r in rows)
    assert sum(r.residual for r in rows) == pytest.approx(0, abs=1e-6)


def reads(df, table):
    return df._jdf.queryExecution().executedPlan().toString().count(f"/{table}.parquet")


def test_each_register_is_read_once(spark, folder):
    for job, table in ((causes.excess_deaths_by_cause_annual, "monthly_deaths"), (study.excess_study_table, "monthly_deaths"),
                       (study.excess_study_table, "covid_cases")):
        assert reads(job(spark, folder), table) == 1
    # These make their small table of counts first and read the register no more.
    for job, table in ((causes.excess_deaths_monthly, "monthly_deaths"), (causes.cause_national_trend, "monthly_deaths"),
                       (causes.cause_standardized_rate_annual, "monthly_deaths"), (diabetes.trend_by_sex_complete, "annual_deaths"),
                       (diabetes.province_standardized_rate_by_year, "annual_deaths")):
        assert reads(job(spark, folder), table) == 0
