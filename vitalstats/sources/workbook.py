"""Spreadsheet workbooks as a distributed cell table.

A workbook becomes one row per non-blank cell:
``(path, sheet_index, sheet, row, col, value)`` with 1-based positions and
the displayed text as value.  Reports whose layout carries meaning (a
province header above its rows, years over column blocks) are then reshaped
with ordinary joins, windows and aggregates on that table.

``read_workbooks`` builds the cell table from ``.xlsx`` files: Spark lists
and reads the files (``binaryFile``) and each task decodes its workbooks with
the standard library's ``zipfile`` and XML parser, so decoding scales with
the number of files and never passes through the driver.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalstats.functions.columns import normalize_names
from vitalstats.sources.number_formats import BUILT_IN, GENERAL, shown
from vitalstats.sources.tables import CELLS_SCHEMA

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_NS = {"m": _MAIN.strip("{}")}
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
_CELLS_AT_ONCE = 50_000
_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def column_number(letters: str) -> int:
    """1-based column number of spreadsheet letters (A = 1, AA = 27)."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _elements(zf: zipfile.ZipFile, part: str, tag: str) -> Iterator[ET.Element]:
    """The elements ``tag`` of a part, each dropped from memory after its use."""
    with zf.open(part) as stream:
        events = ET.iterparse(stream, ("start", "end"))
        _, root = next(events)
        for event, element in events:
            if event == "end" and element.tag == _MAIN + tag:
                yield element
                root.clear()


def _text(element: ET.Element) -> str:
    return "".join(t.text or "" for t in element.iter(f"{_MAIN}t"))


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    return [_text(si) for si in _elements(zf, "xl/sharedStrings.xml", "si")]


def _format_codes(zf: zipfile.ZipFile) -> list[str]:
    """The number format of each cell style."""
    if "xl/styles.xml" not in zf.namelist():
        return []
    styles = ET.fromstring(zf.read("xl/styles.xml"))
    own = {int(f.get("numFmtId")): f.get("formatCode") for f in styles.iterfind("m:numFmts/m:numFmt", _NS)}
    ids = [int(x.get("numFmtId", 0)) for x in styles.iterfind("m:cellXfs/m:xf", _NS)]
    return [own.get(i) or BUILT_IN.get(i, GENERAL) for i in ids]


def _sheets(zf: zipfile.ZipFile) -> list[tuple[int, str, str]]:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall(f"{{{_PKG_REL_NS}}}Relationship")}
    out = []
    for i, sh in enumerate(book.find("m:sheets", _NS).findall("m:sheet", _NS), start=1):
        target = targets[sh.get(f"{{{_REL_NS}}}id")].lstrip("/")
        if not target.startswith("xl/"):
            target = "xl/" + target
        out.append((i, sh.get("name"), target))
    return out


def decode_xlsx(path: str, content: bytes) -> Iterator[tuple]:
    """All non-blank cells of one workbook as cell-table tuples, row by row.

    Numbers are written as their format shows them, truth values as TRUE and FALSE."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        strings, codes = _shared_strings(zf), _format_codes(zf)
        properties = ET.fromstring(zf.read("xl/workbook.xml")).find("m:workbookPr", _NS)
        since_1904 = properties is not None and properties.get("date1904") in ("1", "true")

        def value_of(cell: ET.Element) -> str:
            kind, raw = cell.get("t", "n"), cell.findtext("m:v", None, _NS)
            if kind == "inlineStr":
                return _text(cell)
            if not raw:
                return ""
            if kind == "s":
                return strings[int(raw)]
            if kind == "b":
                return "TRUE" if raw == "1" else "FALSE"
            style = int(cell.get("s", 0))
            return shown(float(raw), codes[style] if style < len(codes) else GENERAL, since_1904) if kind == "n" else raw

        for index, name, target in _sheets(zf):
            for row in _elements(zf, target, "row"):
                for cell in row.iterfind("m:c", _NS):
                    at, value = _CELL_REF.match(cell.get("r", "")), value_of(cell)
                    if at and value:
                        yield path, index, name, int(at.group(2)), column_number(at.group(1)), value


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cells = (cell for batch in batches for path, content in zip(batch["path"], batch["content"]) for cell in decode_xlsx(path, bytes(content)))
    while part := list(islice(cells, _CELLS_AT_ONCE)):
        yield pd.DataFrame(part, columns=CELLS_SCHEMA.names)


def decoded(files: DataFrame) -> DataFrame:
    """The cell table of workbooks given as rows of ``path`` and ``content``."""
    return files.select("path", "content").mapInPandas(_decode_batches, CELLS_SCHEMA)


def read_workbooks(spark: SparkSession, folder: str, glob: str = "*.[xX][lL][sS][xX]") -> DataFrame:
    """Cell table of every ``.xlsx`` workbook in ``folder`` (any letter case)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
    return decoded(files)


def workbook_name(path: str | Column) -> Column:
    """The file name of a workbook, wherever it lies."""
    return F.substring_index(path, "/", -1)


def rows_of(cells: DataFrame, columns: dict[int, str], keys=("path", "sheet_index", "sheet", "row")) -> DataFrame:
    """One row per spreadsheet row, with the chosen columns as named fields.

    Repeated copies of a cell collapse; a blank cell gives null.
    """
    aggs: list[Column] = [
        F.max(F.when(F.col("col") == c, F.col("value"))).alias(name) for c, name in columns.items()
    ]
    return cells.filter(F.col("col").isin(list(columns))).groupBy(*keys).agg(*aggs)


@dataclass(frozen=True)
class CellRange:
    """A rectangle of cells; without a last row, it ends where the sheet does."""
    first_row: int
    last_row: int | None
    first_col: int
    last_col: int


def parse_range(address: str) -> CellRange:
    """The rectangle of an address such as ``B12:D562``, ``B12:D`` or ``B:D``."""
    found = re.fullmatch(r"([A-Z]+)([0-9]*):([A-Z]+)([0-9]*)", address.replace("$", "").upper())
    if not found:
        raise ValueError(f"not a cell range: {address}")
    left, top, right, bottom = found.groups()
    area = CellRange(int(top or 1), int(bottom) if bottom else None, column_number(left), column_number(right))
    if area.first_col > area.last_col or area.first_row < 1 or (area.last_row or area.first_row) < area.first_row:
        raise ValueError(f"not a cell range: {address}")
    return area


def read_range(cells: DataFrame, address: str, names: Sequence[str] | None = None) -> DataFrame:
    """The rows of a range on each sheet of ``cells``: path, sheet_index, sheet, row and
    one text column per column of the range.

    Without ``names``, the first row of the range names the columns, in snake case, and is not
    returned; all sheets must then agree on it.  Blank rows are kept as far as the range goes, or
    to the last row with content if it has no last row.  A sheet with nothing in
    the range gives no rows."""
    area = parse_range(address)
    wanted = range(area.first_col, area.last_col + 1)
    last = F.lit(area.last_row).cast("int")
    inside = cells.filter((F.col("row") >= area.first_row) & (last.isNull() | (F.col("row") <= last)))
    rows = rows_of(inside, {c: f"c{c}" for c in wanted})
    first = area.first_row
    if names is None:
        headers = rows.filter(F.col("row") == first).select(*[f"c{c}" for c in wanted]).distinct().limit(2).collect()
        if len(headers) > 1:
            raise ValueError(f"the first row of {address} differs between sheets")
        names, first = normalize_names(list(headers[0]) if headers else [""] * len(wanted)), first + 1
        rows = rows.filter(F.col("row") >= first)
    if len(names) != len(wanted):
        raise ValueError(f"{address} has {len(wanted)} columns, not {len(names)}")
    # Each row with content also returns the blank ones before it, and the last one those after it.
    down = Window.partitionBy("path", "sheet_index").orderBy("row")
    blanks = F.sequence(F.lag("row", 1, first - 1).over(down) + 1, F.when(F.lead("row").over(down).isNull(), F.greatest("row", last)).otherwise(F.col("row")))
    spread = rows.withColumn("at", blanks).withColumn("at", F.explode("at"))
    return spread.select("path", "sheet_index", "sheet", F.col("at").alias("row"),
                         *[F.when(F.col("at") == F.col("row"), F.col(f"c{c}")).alias(n) for c, n in zip(wanted, names)])
