"""Column expressions for cleaning raw text fields.

All helpers return ``Column`` objects built from Spark built-ins, so they stay
inside whole-stage code generation and are visible to the optimizer.
"""

from __future__ import annotations

import re
import unicodedata
from itertools import count

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ymd(c: str | Column) -> Column:
    """Parse year-month-day text with '-', '/' or no separator.

    Empty, malformed and impossible dates (``2021-02-30``, ``0000-00-00``)
    give null instead of failing the job.
    """
    s = col(c)
    compact = s.rlike(r"^[0-9]{8}$")
    dashed = F.when(
        compact,
        F.concat_ws("-", F.substring(s, 1, 4), F.substring(s, 5, 2), F.substring(s, 7, 2)),
    ).otherwise(F.translate(s, "/", "-"))
    well_formed = compact | s.rlike(r"^[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}$")
    return F.when(well_formed, F.try_to_date(dashed, "yyyy-M-d"))


def leading_int(c: str | Column) -> Column:
    """Integer at the very start of the text, or null."""
    return F.regexp_substr(col(c), F.lit(r"^[0-9]+")).try_cast("int")


def first_int(c: str | Column) -> Column:
    """Integer value of the first run of digits anywhere in the text, or null."""
    return F.regexp_substr(col(c), F.lit(r"[0-9]+")).try_cast("int")


def parse_number(c: str | Column) -> Column:
    """First number in the text, with ',' grouping digits and '.' the decimal mark.

    Text without digits (for example ``-`` for zero in census tables) gives null.
    """
    token = F.regexp_substr(col(c), F.lit(r"-?[0-9][0-9,]*(\.[0-9]+)?"))
    return F.replace(token, F.lit(","), F.lit("")).try_cast("double")


def trim_ws(c: str | Column) -> Column:
    """Strip every kind of white space, no-break spaces too, from both ends."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def not_in(c: str | Column, values) -> Column:
    """Membership negation that keeps null rows, as a set test on values does."""
    return ~F.coalesce(col(c).isin(list(values)), F.lit(False))


def is_in(c: str | Column, values) -> Column:
    """Membership test that is false, never null, for a null value."""
    return F.coalesce(col(c).isin(list(values)), F.lit(False))


def lookup(c: str | Column, mapping: dict, default=None) -> Column:
    """Map values through a literal dictionary; unmatched and null give ``default``."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    found = F.try_element_at(F.create_map(*pairs), col(c))
    return found if default is None else F.coalesce(found, F.lit(default))


def relabel(c: str | Column, labels: dict, code: Column | None = None) -> Column:
    """The label of each value, found by the value or by its ``code``.

    A value without a label fails the job and is named in the error, as a new category
    would otherwise disappear from every table by label.  Null stays null."""
    found = lookup(col(c) if code is None else code, labels)
    unknown = F.raise_error(F.concat(F.lit("no label for category: "), col(c).cast("string")))
    return F.when(found.isNotNull() | col(c).isNull(), found).otherwise(unknown)


def concat_label(*cols: str | Column, sep: str = ":") -> Column:
    """Join parts into a series label, writing a null part as ``NA``."""
    return F.concat_ws(sep, *[F.coalesce(col(c).cast("string"), F.lit("NA")) for c in cols])


def normalize_name(name: str) -> str:
    """Unique-friendly snake case: lower case, accents removed, runs of other
    characters replaced by one underscore, ends trimmed."""
    text = unicodedata.normalize("NFKD", name)
    text = "".join(ch for ch in text if not unicodedata.combining(ch))
    text = re.sub(r"[^0-9a-zA-Z]+", "_", text.lower()).strip("_")
    return text


def normalize_names(names: list[str]) -> list[str]:
    """Normalise a header; blank names become ``x1``, ``x2`` … by position and
    repeats get the first numeric suffix that no other name has."""
    out: list[str] = []
    for i, name in enumerate(names, start=1):
        base = normalize_name(name or "") or f"x{i}"
        suffixed = (f"{base}_{n}" for n in count(2))
        out.append(base if base not in out else next(n for n in suffixed if n not in out))
    return out
