"""Domain classifiers: age bands, regions, causes of death and census epochs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitalstats.functions import schemes
from vitalstats.functions.columns import col, first_int, leading_int, lookup, relabel, trim_ws


def age_band(age: str | Column, bands=schemes.AGE6, top=schemes.AGE6_TOP) -> Column:
    """Band label of an integer age; ages at or above the top band's lower
    bound, and anything no band covers, fall in the top band."""
    a = col(age)
    expr = None
    for lo, hi, label in bands:
        cond = a.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(top[1])


def age_band_from_lower(lower: str | Column, bands=schemes.AGE6, top=schemes.AGE6_TOP) -> Column:
    """Band label of a five-year group given its lower bound; null below the
    first band."""
    lo_col = col(lower)
    first = bands[0][0]
    return F.when(lo_col >= first, age_band(lo_col, bands, top))


def region_by_name(name: str | Column) -> Column:
    """Nine-region group of a province name as typed; unknown names are Centro."""
    return lookup(name, schemes.REGION9_BY_NAME, schemes.REGION9_DEFAULT)


def region_by_id(prov_id: str | Column) -> Column:
    """Six-region group of a province id; unknown and null ids are Patagónica."""
    return lookup(prov_id, schemes.REGION6_BY_ID, schemes.REGION6_DEFAULT)


def monthly_region(region: str | Column) -> Column:
    """Region name from the register's coded label such as ``1.Centro``; an unknown one fails."""
    return relabel(region, schemes.MONTHLY_REGIONS, leading_int(region))


def cause_group(code: str | Column, ranges=schemes.CAUSE_RANGES, default=schemes.CAUSE_DEFAULT) -> Column:
    """Cause group of an ICD-10 code by inclusive byte-order ranges."""
    c = col(code)
    expr = None
    for lo, hi, label in ranges:
        cond = c.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


def normalized_code(code: str | Column) -> Column:
    """ICD-10 code trimmed, upper-cased and cut to its three-character category."""
    return F.substring(F.upper(trim_ws(code)), 1, 3)


def census_epoch(year: str | Column) -> Column:
    """Census year whose population is the denominator for a death year."""
    y = col(year)
    expr = None
    for lo, hi, census in schemes.CENSUS_EPOCHS:
        cond = y.between(lo, hi)
        expr = F.when(cond, census) if expr is None else expr.when(cond, census)
    return expr.otherwise(schemes.CENSUS_EPOCH_DEFAULT)


def jurisdiction_id(jurisdiccion: str | Column) -> Column:
    """Province id from a coded jurisdiction label such as ``14.Cordoba``."""
    return first_int(jurisdiccion)


def jurisdiction_name(jurisdiccion: str | Column) -> Column:
    """Province name for a coded jurisdiction label: official spellings for a
    few ids, null for the unknown code, otherwise the label without digits
    and dots."""
    pid = jurisdiction_id(jurisdiccion)
    stripped = F.regexp_replace(col(jurisdiccion), r"[0-9]|\.", "")
    expr = None
    for k, v in schemes.JURISDICTION_NAMES.items():
        expr = F.when(pid == k, v) if expr is None else expr.when(pid == k, v)
    expr = expr.when(pid == schemes.JURISDICTION_UNKNOWN, F.lit(None).cast("string"))
    return expr.otherwise(stripped)


def sex_label(code: str | Column) -> Column:
    """``femenino``/``masculino`` from the line list's ``F``/``M``."""
    return lookup(code, schemes.SEX_LABELS)
