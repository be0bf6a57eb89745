"""Spreadsheet layouts, garbage codes and the register's cause table on
small cell tables built here (all values made up for the tests)."""

import io
import zipfile

import pytest

from vitalstats.plans.causes import (cause_deaths_frame, garbage_codes_expanded_frame, garbage_codes_frame)
from vitalstats.plans.population import PROJECTION, census_population, population_range_check, projected_population_from_cells
from vitalstats.sources.number_formats import shown
from vitalstats.sources.tables import CELLS_SCHEMA, MONTHLY_DEATHS_SCHEMA
from vitalstats.sources.workbook import CellRange, decode_xlsx, parse_range, read_range, read_workbooks

CENSUS = "raw/census_2010_population_age_sex.xlsx"
CENSUS_2022 = "raw/census_2022_population_age_sex.xlsx"


def census_cells(path, top=13):
    block = [("AREA # 02", "CABA", None), None, ("Edad", "Varón", "Mujer"), ("15-19", "90", "95"),
             ("20-24", "100", "110"), ("35-39", "1,200", "1,300"), ("95 y más", "-", "7"), ("Total", "1,390", "1,512")]
    cells = []
    for i, r in enumerate(block):
        if r is None:
            continue
        for j, v in enumerate(r):
            if v is not None:
                cells.append((path, 1, "Cuadro 1", top + i, 2 + j, v))
    return cells


def test_census_block(spark):
    df = spark.createDataFrame(census_cells(CENSUS) + census_cells(CENSUS) , CELLS_SCHEMA)
    got = {(r.grupo_edad, r.sexo): r.poblacion for r in census_population(df).collect()}
    assert got[("20-39 años", "masculino")] == 1300 and got[("20-39 años", "femenino")] == 1410
    assert got[("80+ años", "masculino")] == 0 and got[("80+ años", "femenino")] == 7
    assert len(got) == 4


def test_census_2022_lists_women_first(spark):
    df = spark.createDataFrame(census_cells(CENSUS_2022), CELLS_SCHEMA)
    got = {(r.anio_censo, r.grupo_edad, r.sexo): r.poblacion for r in census_population(df).collect()}
    assert got[(2022, "20-39 años", "femenino")] == 1300
    assert got[(2022, "20-39 años", "masculino")] == 1410


def test_rows_above_first_area_have_no_province(spark):
    cells = census_cells(CENSUS, top=13) + [(CENSUS, 1, "Cuadro 1", 5, 2, "40-44"), (CENSUS, 1, "Cuadro 1", 5, 3, "5")]
    got = {(r.prov_id, r.grupo_edad, r.sexo): r.poblacion for r in census_population(
        spark.createDataFrame(cells, CELLS_SCHEMA)).collect()}
    assert got[(None, "40-49 años", "masculino")] == 5


def projection_cells(sheet="02-CABA"):
    cells = []
    path = f"any/folder/{PROJECTION.workbook}"
    for block, (r0, _) in enumerate(PROJECTION.blocks):
        for k, c in enumerate(PROJECTION.year_cols):
            cells.append((path, 3, sheet, r0, c, str(2010 + 6 * block + k)))
        rows = [("Total", 10), ("15-19", 20), ("20-24", 30), ("100 y más", 40), ("45-49", None)]
        for i, (label, base) in enumerate(rows, start=2):
            cells.append((path, 3, sheet, r0 + i, 1, label))
            for k, c in enumerate(PROJECTION.year_cols):
                if base is None and k == 3:
                    continue
                v = (base or 50) + k
                cells += [(path, 3, sheet, r0 + i, c + 1, str(v)), (path, 3, sheet, r0 + i, c + 2, str(v + 1))]
        cells.append((path, 3, sheet, r0 + 20, 1, "Nota: made up for the test"))
    cells.append((path, 1, "Indice", 1, 1, "skipped"))
    return cells


def test_projection_layout(spark):
    got = {(r.anio, r.prov_id, r.grupo_edad, r.sexo): r.proy_pob
           for r in projected_population_from_cells(spark.createDataFrame(projection_cells(), CELLS_SCHEMA)).collect()}
    assert got[(2010, 2, "20-39 años", "masculino")] == 30 and got[(2010, 2, "20-39 años", "femenino")] == 31
    assert got[(2021, 2, "80+ años", "femenino")] == 46
    assert not any(k[2] == "40-49 años" for k in got)
    assert {k[0] for k in got} == set(range(2010, 2028)) and len(got) == 18 * 2 * 2


def code_map(spark, icd10="A40-A41.9, I10-I15.9, E14.2, I50.21, R00-R99"):
    path = "raw/cause_icd_code_map_2024.xlsx"
    rows = [(path, 1, "ICD map", 1, 1, "Title"), (path, 1, "ICD map", 2, 1, "Cause"), (path, 1, "ICD map", 2, 2, "ICD10"),
            (path, 1, "ICD map", 3, 1, "Garbage Code (made up)"), (path, 1, "ICD map", 3, 2, icd10),
            (path, 1, "ICD map", 4, 1, "Condition group"), (path, 1, "ICD map", 4, 2, "C00-C10"),
            (path, 1, "ICD map", 5, 1, "garbage lower case"), (path, 1, "ICD map", 5, 2, "B99")]
    return spark.createDataFrame(rows, CELLS_SCHEMA)


def test_garbage_codes_keep_range_ends(spark):
    codes = sorted(r.code for r in garbage_codes_frame(code_map(spark)).collect())
    assert codes == ["A40", "A41", "E14", "I10", "I15", "I501", "R00", "R99"]


def test_garbage_codes_expanded(spark):
    codes = {r.code for r in garbage_codes_expanded_frame(code_map(spark, "A40-A41.9, I50.21, R00-R99, Y98-Z01")).collect()}
    assert {"A40", "A41", "I501", "Y98", "Y99", "Z00", "Z01"} <= codes
    assert len([c for c in codes if c.startswith("R")]) == 100
    assert len(codes) == 2 + 1 + 100 + 4


def test_cause_deaths_filters_and_override(spark):
    rows = [("1.Centro", "14.Cordoba", 2020, 1, "femenino", "02.de 20 a 39 anios", "x", "E11", 2),
            ("1.Centro", "14.Cordoba", 2020, 1, "femenino", "02.de 20 a 39 anios", "x", "E14", 3),
            ("1.Centro", "14.Cordoba", 2020, 1, "femenino", "02.de 20 a 39 anios", "x", "E149", None),
            ("1.Centro", "14.Cordoba", 2020, 1, "femenino", "01.de 0 a 19 anios", "x", "E11", 9),
            ("10.sin especificar.", "14.Cordoba", 2020, 1, "femenino", "02.de 20 a 39 anios", "x", "E11", 9),
            ("9.Patagonia Sur", "99.sin dato", 2020, 1, "masculino", "07. de 80 anios y mas", "x", None, 4),
            ("9.Patagonia Sur", "99.sin dato", 2020, 1, "desconocido", "07. de 80 anios y mas", "x", None, 4)]
    deaths = spark.createDataFrame(rows, MONTHLY_DEATHS_SCHEMA)
    out = {(r.prov_id, r.prov_nombre, r.region, r.grupo_etario, r.causa_def_c): r.n
           for r in cause_deaths_frame(deaths, garbage_codes_frame(code_map(spark))).collect()}
    assert out == {(14, "Córdoba", "Centro", "20-39 años", "Diabetes mellitus"): 2,
                   (14, "Córdoba", "Centro", "20-39 años", "Código basura"): 3,
                   (14, "Córdoba", "Centro", "20-39 años", "Otra"): 0,
                   (99, None, "Patagonia Sur", "80+ años", "Otra"): 4}


def make_xlsx() -> bytes:
    buf = io.BytesIO()
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel}><sheets><sheet name="Notas" sheetId="1" r:id="rId1"/>'
                                      f'<sheet name="02-CABA" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst {ns}><si><t>Edad</t></si><si><t>Mujer</t></si></sst>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData><row r="1">'
                                               f'<c r="A1" t="inlineStr"><is><t>made up note</t></is></c></row></sheetData></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet {ns}><sheetData><row r="3"><c r="B3" t="s"><v>0</v></c>'
                                               f'<c r="C3" t="s"><v>1</v></c><c r="D3"><v>1200</v></c><c r="E3"/></row>'
                                               f'<row r="30"><c r="AA30"><v>7</v></c></row></sheetData></worksheet>')
    return buf.getvalue()


def test_decode_xlsx():
    cells = decode_xlsx("w.xlsx", make_xlsx())
    assert set(cells) == {("w.xlsx", 1, "Notas", 1, 1, "made up note"), ("w.xlsx", 2, "02-CABA", 3, 2, "Edad"),
                          ("w.xlsx", 2, "02-CABA", 3, 3, "Mujer"), ("w.xlsx", 2, "02-CABA", 3, 4, "1200"),
                          ("w.xlsx", 2, "02-CABA", 30, 27, "7")}


def test_read_workbooks_from_folder(spark, scratch):
    import os
    for name in ("a.xlsx", "B.XLSX", "skip.csv"):
        with open(os.path.join(scratch, name), "wb") as f:
            f.write(make_xlsx())
    cells = read_workbooks(spark, scratch).collect()
    assert len(cells) == 10
    assert {os.path.basename(r.path) for r in cells} == {"a.xlsx", "B.XLSX"}


@pytest.mark.parametrize("value, code, text", [
    (44197, "dd/mm/yyyy", "01/01/2021"), (44197.75, "d-mmm-yy h:mm AM/PM", "1-Jan-21 6:00 PM"), (0.125, "0.0%", "12.5%"), (0.125, "0%", "13%"),
    (1234567.891, "#,##0", "1,234,568"), (1234.5, "#,##0.00", "1,234.50"), (-3.25, '0.0;"("0.0")"', "(3.3)"), (0, '0;-0;"none"', "none"),
    (1.5, "[h]:mm:ss", "36:00:00"), (12345, "0.00E+00", "1.23E+04"), (1 / 3, "General", "0.333333333"), (1200, "General", "1200"),
    (0.1 + 0.2, "General", "0.3"), (2.5, "0.0##", "2.5"), (7, '0" años"', "7 años"), (0.5, "hh:mm", "12:00"), (44197, "[$-409]mmmm yyyy", "January 2021")])
def test_numbers_as_shown(value, code, text):
    assert shown(value, code) == text


def test_dates_percentages_and_truth_values_of_a_workbook():
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(make_xlsx())) as old, zipfile.ZipFile(out, "w") as new:
        for name in old.namelist():
            if name != "xl/worksheets/sheet1.xml":
                new.writestr(name, old.read(name))
        new.writestr("xl/styles.xml", f'<styleSheet {main}><numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/></numFmts>'
                                      '<cellXfs><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="10"/></cellXfs></styleSheet>')
        new.writestr("xl/worksheets/sheet1.xml", f'<worksheet {main}><sheetData><row r="1"><c r="A1" s="1"><v>44197</v></c><c r="B1" s="2"><v>0.5</v></c>'
                                                 '<c r="C1" t="b"><v>1</v></c><c r="D1" t="str"><v>made up</v></c><c r="E1" t="e"><v>#N/A</v></c></row></sheetData></worksheet>')
    assert [c[5] for c in decode_xlsx("w.xlsx", out.getvalue()) if c[1] == 1] == ["2021-01-01", "50.00%", "TRUE", "made up", "#N/A"]


def test_ranges(spark):
    assert parse_range("B12:D562") == CellRange(12, 562, 2, 4) and parse_range("$B:AA") == CellRange(1, None, 2, 27)
    for wrong in ("B12", "D1:B2", "B9:D3", "12:14"):
        with pytest.raises(ValueError):
            parse_range(wrong)
    rows = [("p", 1, "s", 2, 1, "left"), ("p", 1, "s", 3, 2, "Edad"), ("p", 1, "s", 3, 3, "Mujer"), ("p", 1, "s", 5, 2, "0-4"), ("p", 1, "s", 5, 9, "right"),
            ("p", 1, "s", 7, 3, "8"), ("p", 1, "s", 9, 2, "below")]
    cells = spark.createDataFrame(rows, CELLS_SCHEMA)
    table = read_range(cells, "B3:D8")
    assert table.columns[4:] == ["edad", "mujer", "x3"]
    assert sorted(tuple(r)[3:] for r in table.collect()) == [(4, None, None, None), (5, "0-4", None, None), (6, None, None, None), (7, None, "8", None), (8, None, None, None)]
    assert [r["row"] for r in read_range(cells, "B6:C", ["a", "b"]).orderBy("row").collect()] == [6, 7, 8, 9]


def test_rows_outside_a_fixed_range_are_reported(spark, scratch):
    sheet = "raw/census_{}_population_age_sex.xlsx"
    cells = []
    for year, start in ((2001, 13), (2010, 559), (2022, 13)):
        block = [("AREA # 02", "CABA"), None, ("Edad", "Varón", "Mujer"), ("0-4", "1,000", "2"), ("95 y más", "-", "3"), ("Total", "1,000", "5")]
        cells += [(sheet.format(year), 1, "Cuadro 1", start + i, 2 + j, v) for i, row in enumerate(block) if row for j, v in enumerate(row)]
    spark.createDataFrame(cells + projection_cells(), CELLS_SCHEMA).write.parquet(f"{scratch}/workbook_cells.parquet")
    found = {(r.rango, r.anio, r.sexo): (r.printed, r.in_range, r.missing, r.complete) for r in population_range_check(spark, scratch).collect()}
    assert found["B12:D563", 2001, "masculino"] == (1000, 1000, 0, True) and found["B12:D609", 2022, "masculino"] == (5, 5, 0, True)
    assert found["B12:D562", 2010, "femenino"] == (5, 2, 3, False) and found["B12:D563", 2010, "femenino"] == (5, 5, 0, True)
    assert found["A3:X28", 2010, "masculino"] == (10, 90, -80, False) and ("A3:X28", 2016, "masculino") not in found
    assert len(found) == 2 * 5 + 2 * 12
