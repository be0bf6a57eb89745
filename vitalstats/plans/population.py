"""Population denominators from census report sheets and projection sheets.

Both inputs arrive as spreadsheet cells (``path, sheet_index, sheet, row,
col, value``).  A census sheet stacks one block per province under an
``AREA # <id>`` row; a projection workbook has one sheet per province with
blocks of six years side by side.  The jobs below rebuild tidy tables
from those layouts with a fill-down window, joins against the header cells
and one aggregate.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalstats.functions import schemes
from vitalstats.functions.classify import age_band_from_lower
from vitalstats.functions.columns import first_int, leading_int, parse_number
from vitalstats.operators.reshape import fill_down
from vitalstats.sources import tables
from vitalstats.sources.sinks import materialize, output_folder, publish_csv
from vitalstats.sources.workbook import parse_range, read_range, read_workbooks, workbook_name


@dataclass(frozen=True)
class CensusSheet:
    """Where one census report lives and which column holds each sex."""
    year: int
    workbook: str
    sheet_index: int = 1
    label_col: int = 2
    male_col: int = 3
    female_col: int = 4


# Census reports: 2001 and 2010 list men first, 2022 lists women first.
CENSUS_SHEETS = (
    CensusSheet(2001, "census_2001_population_age_sex.xlsx"),
    CensusSheet(2010, "census_2010_population_age_sex.xlsx"),
    CensusSheet(2022, "census_2022_population_age_sex.xlsx", male_col=4, female_col=3),
)
CENSUS_AREA = "B:D"


@dataclass(frozen=True)
class ProjectionLayout:
    """Layout of the provincial projection workbook."""
    workbook: str = "population_projections_by_province_2010_2040.xlsx"
    first_sheet: int = 3
    area: str = "A:X"
    blocks: tuple = ((3, 28), (31, 56), (59, 84))
    year_cols: tuple = (2, 6, 10, 14, 18, 22)
    label_col: int = 1
    male_offset: int = 1
    female_offset: int = 2


PROJECTION = ProjectionLayout()


def _pick(path_col, sheets: tuple[CensusSheet, ...], attr: str):
    expr = None
    for s in sheets:
        cond = workbook_name(path_col) == s.workbook
        expr = F.when(cond, getattr(s, attr)) if expr is None else expr.when(cond, getattr(s, attr))
    return expr


def census_rows(cells: DataFrame, sheets: tuple[CensusSheet, ...] = CENSUS_SHEETS, area: str = CENSUS_AREA) -> DataFrame:
    """The rows of the census sheets with their ``anio_censo``, ``prov_id``, ``label`` and
    the count of each sex as text.

    Every row belongs to the province of the nearest ``AREA`` row at or above it."""
    wanted = None
    for s in sheets:
        c = (workbook_name("path") == s.workbook) & (F.col("sheet_index") == s.sheet_index)
        wanted = c if wanted is None else wanted | c
    bounds = parse_range(area)
    grid = read_range(cells.filter(wanted), area, [f"c{c}" for c in range(bounds.first_col, bounds.last_col + 1)])

    def by_col(attr: str) -> Column:
        return F.coalesce(*[F.when(workbook_name("path") == s.workbook, F.col(f"c{getattr(s, attr)}")) for s in sheets])

    grid = grid.select("path", "sheet_index", "row", _pick(F.col("path"), sheets, "year").cast("int").alias("anio_censo"),
                       by_col("label_col").alias("label"), by_col("male_col").alias("masculino"), by_col("female_col").alias("femenino"))
    return fill_down(grid, F.when(F.col("label").startswith("AREA"), first_int("label")), "prov_id", ["path", "sheet_index"], "row")


def by_sex(rows: DataFrame) -> DataFrame:
    """One row per sex, with the number in its column as ``count``; text without one counts 0."""
    sexes = F.explode(F.array(*[F.struct(F.lit(s).alias("sexo"), F.col(s).alias("raw")) for s in ("masculino", "femenino")]))
    return (rows.withColumn("of", sexes)
            .withColumns({"sexo": F.col("of.sexo"), "count": F.coalesce(parse_number("of.raw"), F.lit(0.0)).cast("long")})
            .drop("of", "masculino", "femenino"))


def census_population(cells: DataFrame, bands=schemes.AGE6, top=schemes.AGE6_TOP,
                      sheets: tuple[CensusSheet, ...] = CENSUS_SHEETS) -> DataFrame:
    """Population by census year, province, age band and sex.

    Age rows are those whose label starts with the band's lower bound;
    header, total and younger rows are ignored.  A count is the first number
    of the cell (``,`` groups thousands); ``-`` and blank cells add 0.
    """
    lower = leading_int("label")
    ages = census_rows(cells, sheets).filter(lower >= bands[0][0]).withColumn("grupo_edad", age_band_from_lower(lower, bands, top))
    return by_sex(ages).groupBy("anio_censo", "prov_id", "grupo_edad", "sexo").agg(F.sum("count").alias("poblacion"))


def projection_rows(cells: DataFrame, layout: ProjectionLayout = PROJECTION, area: str | None = None) -> DataFrame:
    """The rows of the projection sheets, once for each year of their block: ``prov_id``,
    ``anio``, ``label``, the count of each sex as text, and whether the row has all counts.

    A block's first row holds the years; under each year the men and women
    are ``male_offset`` and ``female_offset`` columns to the right.  The cells are
    read once, and everything else follows from a sheet's own rows."""
    sheets = cells.filter((workbook_name("path") == layout.workbook) & (F.col("sheet_index") >= layout.first_sheet))
    area = area or layout.area
    bounds = parse_range(area)
    grid = read_range(sheets, area, [f"c{c}" for c in range(bounds.first_col, bounds.last_col + 1)])
    blocks = F.array(*[F.struct(F.lit(first).alias("first"), F.lit(last).alias("last")) for first, last in layout.blocks])
    block = F.get(F.filter(blocks, lambda b: F.col("row").between(b["first"], b["last"])), 0)
    placed = grid.withColumn("first", block["first"]).filter("first is not null")
    in_block = Window.partitionBy("path", "sheet_index", "first")
    header = F.array(*[first_int(f"c{c}") for c in layout.year_cols])
    years = F.max(F.when(F.col("row") == F.col("first"), header)).over(in_block)
    counts = F.filter(F.array(*[F.struct(F.get("years", F.lit(i)).alias("anio"), F.col(f"c{c + layout.male_offset}").alias("masculino"),
                                         F.col(f"c{c + layout.female_offset}").alias("femenino")) for i, c in enumerate(layout.year_cols)]),
                      lambda y: y["anio"].isNotNull())
    return (placed.withColumn("years", years).filter(F.col("row") > F.col("first")).withColumn("counts", counts)
            .withColumn("whole", F.forall("counts", lambda y: y["masculino"].isNotNull() & y["femenino"].isNotNull()))
            .select(first_int(F.substring("sheet", 1, 2)).alias("prov_id"), "row", F.col(f"c{layout.label_col}").alias("label"), "whole", F.explode("counts").alias("of"))
            .select("prov_id", "row", "label", "whole", "of.*"))


def projected_population_from_cells(cells: DataFrame, layout: ProjectionLayout = PROJECTION,
                                    bands=schemes.AGE6, top=schemes.AGE6_TOP) -> DataFrame:
    """Projected population by year, province, band and sex from one sheet
    per province.

    A row is kept when its label starts with an age of at least the first band's
    lower bound and every men and women cell of the block is present.
    """
    lower = leading_int("label")
    ages = projection_rows(cells, layout).filter(F.col("whole") & (lower >= bands[0][0])).withColumn("grupo_edad", age_band_from_lower(lower, bands, top))
    return by_sex(ages).groupBy("anio", "prov_id", "grupo_edad", "sexo").agg(F.sum("count").alias("proy_pob"))


# The cell ranges that the study has read from each report.
STUDY_RANGES = {2001: ["B12:D563"], 2010: ["B12:D562", "B12:D563"], 2022: ["B12:D609", "B12:D610"]}
STUDY_PROJECTION_RANGES = ["A3:X28", "A31:X56"]


def population_range_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the ranges that the study reads hold each province's whole population.

    A report that grows by a few rows pushes its last provinces out of a fixed range without
    any error.  So the ages inside each range are added up and compared with the total
    that the report prints for the province, wherever that stands."""
    cells = tables.workbook_cells(spark, folder)
    census = materialize(by_sex(census_rows(cells).filter("prov_id is not null").withColumnRenamed("anio_censo", "anio")))
    projected = materialize(by_sex(projection_rows(cells)))
    keys = ["anio", "prov_id", "sexo"]
    is_age = leading_int("label").isNotNull()
    found = []
    for sheet in CENSUS_SHEETS:
        known = census.filter(F.col("anio") == sheet.year)
        for area in STUDY_RANGES[sheet.year]:
            own = cells.filter((workbook_name("path") == sheet.workbook) & (F.col("sheet_index") == sheet.sheet_index))
            # The range says which rows are read, and the whole sheet to which province they belong.
            read = read_range(own, area, ["label", "first", "second"]).select("row").join(known, "row")
            found.append((area, known, read.filter(is_age)))
    for area in STUDY_PROJECTION_RANGES:
        read = materialize(by_sex(projection_rows(cells, area=area)))
        found.append((area, projected.join(read.select("anio").distinct(), "anio", "left_semi"), read.filter(is_age & F.col("whole"))))
    checks = [known.groupBy(*keys).agg(F.max(F.when(F.col("label") == "Total", F.col("count"))).alias("printed"))
              .join(read.groupBy(*keys).agg(F.sum("count").alias("in_range")), keys, "left")
              .select(F.lit(area).alias("rango"), *keys, "printed", F.coalesce("in_range", F.lit(0)).cast("long").alias("in_range"))
              for area, known, read in found]
    missing = F.col("printed") - F.col("in_range")
    return reduce(DataFrame.unionByName, checks).withColumns({"missing": missing, "complete": missing == 0})


def census_population_age6(spark: SparkSession, folder: str) -> DataFrame:
    """Census population 2001, 2010 and 2022 in six adult bands from 20."""
    return census_population(tables.workbook_cells(spark, folder))


def census_population_age4(spark: SparkSession, folder: str) -> DataFrame:
    """Census population in four bands from 15: the diabetes rate denominators."""
    return census_population(tables.workbook_cells(spark, folder), schemes.AGE4, schemes.AGE4_TOP)


def projected_population(spark: SparkSession, folder: str) -> DataFrame:
    """Projected population 2010-2021 by province, six adult bands and sex."""
    return projected_population_from_cells(tables.workbook_cells(spark, folder))


def projected_totals(cells: DataFrame, layout: ProjectionLayout = PROJECTION) -> DataFrame:
    """Projected population of all ages and both sexes by year and province,
    from the row labelled ``Total`` of each block."""
    sheets = cells.filter((workbook_name("path") == layout.workbook) & (F.col("sheet_index") >= layout.first_sheet))
    blocks = F.array(*[F.struct(F.lit(first).alias("first"), F.lit(last).alias("last")) for first, last in layout.blocks])
    block = F.get(F.filter(blocks, lambda b: F.col("row").between(b["first"], b["last"])), 0)
    placed = sheets.withColumn("first", block["first"]).filter("first is not null")
    rows = placed.groupBy("sheet", "first", "row").agg(
        F.max(F.when(F.col("col") == layout.label_col, F.col("value"))).alias("label"),
        *[F.max(F.when(F.col("col") == c, F.col("value"))).alias(f"c{c}") for c in layout.year_cols])
    per_block = rows.groupBy("sheet", "first").agg(*[
        F.struct(F.max(F.when(F.col("row") == F.col("first"), first_int(f"c{c}"))).alias("anio"),
                 F.max(F.when((F.col("row") > F.col("first")) & (F.col("label") == "Total"), parse_number(f"c{c}"))).alias("total"))
        .alias(f"y{c}") for c in layout.year_cols])
    return (per_block.select(first_int(F.substring("sheet", 1, 2)).alias("prov_id"),
                             F.explode(F.array(*[f"y{c}" for c in layout.year_cols])).alias("y"))
            .filter("y.anio is not null")
            .select("prov_id", "y.anio", F.col("y.total").cast("long").alias("poblacion")))


def population_table_frame(cells: DataFrame) -> DataFrame:
    proj = projected_population_from_cells(cells)
    census = census_population(cells)
    keys = ["prov_id", "grupo_edad", "sexo"]
    c10 = census.filter(F.col("anio_censo") == 2010).select(*keys, F.col("poblacion").alias("pob_est_2010"))
    c22 = census.filter(F.col("anio_censo") == 2022).select(*keys, F.col("poblacion").alias("pob_est_2022"))
    return (proj.join(c10, keys, "left").join(c22, keys, "left")
            .select("anio", "prov_id", "grupo_edad", "sexo", "proy_pob", "pob_est_2010", "pob_est_2022"))


def population_table(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Yearly projections beside the 2010 and 2022 census populations,
    published as CSV with a header."""
    out = population_table_frame(tables.workbook_cells(spark, folder))
    return publish_csv(out, output or output_folder(spark, "population_table", folder))


def population_from_workbooks(spark: SparkSession, workbooks: str, output: str) -> DataFrame:
    """The population table of the .xlsx reports in a folder, for all years that
    they project, published as CSV with a header under ``output``."""
    return publish_csv(population_table_frame(materialize(read_workbooks(spark, workbooks))), output)


def denominator_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """2010 projection against the 2010 census per province, band and sex."""
    cells = tables.workbook_cells(spark, folder)
    keys = ["prov_id", "grupo_edad", "sexo"]
    proj = projected_population_from_cells(cells).filter(F.col("anio") == 2010)
    census = (census_population(cells).filter(F.col("anio_censo") == 2010)
              .select(*keys, F.col("poblacion").alias("census")))
    out = proj.join(census, keys, "left")
    return out.select(*keys, "census", F.col("proy_pob").alias("projection"),
                      F.when(F.col("census") > 0, F.col("proy_pob") / F.col("census")).alias("ratio"))
