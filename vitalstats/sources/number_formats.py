"""Spreadsheet numbers as the text that their cell shows.

A workbook stores dates, percentages and rounded figures as plain numbers and says
in a format code how to show them, such as ``0.0%`` or ``dd/mm/yyyy``.
"""

from __future__ import annotations

import re
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

GENERAL = "General"

# The format codes that workbooks name by number only.
BUILT_IN = {
    0: GENERAL, 1: "0", 2: "0.00", 3: "#,##0", 4: "#,##0.00", 9: "0%", 10: "0.00%", 11: "0.00E+00", 14: "m/d/yyyy", 15: "d-mmm-yy",
    16: "d-mmm", 17: "mmm-yy", 18: "h:mm AM/PM", 19: "h:mm:ss AM/PM", 20: "h:mm", 21: "h:mm:ss", 22: "m/d/yyyy h:mm",
    37: "#,##0;(#,##0)", 38: "#,##0;(#,##0)", 39: "#,##0.00;(#,##0.00)", 40: "#,##0.00;(#,##0.00)", 45: "mm:ss", 46: "[h]:mm:ss",
    47: "mm:ss.0", 48: "##0.0E+0", 49: "@",
}

_QUOTED = r'"[^"]*"|\\.'
_SECTION = re.compile(rf"(?:{_QUOTED}|[^;])+")
_COLOUR_OR_LOCALE = re.compile(r"\[(?!h+\]|m+\]|s+\])[^\]]*\]", re.IGNORECASE)
_DATE_PART = re.compile(rf"{_QUOTED}|\[[hms]+\]|AM/PM|A/P|y+|m+|d+|h+|s+|\.0+|.", re.IGNORECASE)
_DIGITS = re.compile(r"[#0?][#0?,]*(?:\.[#0?]*)?(?:E[+-]0+)?", re.IGNORECASE)


def shown(value: float, code: str = GENERAL, since_1904: bool = False) -> str:
    """``value`` as a cell with format ``code`` shows it, in English.

    A code may have sections for positive, negative and zero values.  Fractions as in ``# ?/?``
    and fill characters are not known; such numbers are shown without a format."""
    sections = [_COLOUR_OR_LOCALE.sub("", s) for s in _SECTION.findall(code)] or [GENERAL]
    if value < 0 and len(sections) > 1:
        section, value = sections[1], -value
    else:
        section = sections[2] if value == 0 and len(sections) > 2 else sections[0]
    bare = re.sub(_QUOTED, "", section)
    if bare in (GENERAL, "@") or "/?" in bare or "*" in bare:
        return _general(value)
    if re.search("[ymdhs]", bare, re.IGNORECASE):
        return _date(value, section, since_1904)
    return _number(value, section)


def _general(value: float) -> str:
    return str(int(value)) if value == int(value) else f"{round(value, 9):.10g}"


def _literal(text: str) -> str:
    """Fixed text around a number, without its quotes and the width marks."""
    return re.sub(rf"({_QUOTED})|_.", lambda m: (m[1] or "").strip('"').removeprefix("\\"), text)


def _number(value: float, section: str) -> str:
    digits = _DIGITS.search(section)
    if not digits:
        return _literal(section)
    pattern, _, exponent = digits[0].upper().partition("E")
    whole, _, decimals = pattern.partition(".")
    number = Decimal(repr(value)) * 100 ** re.sub(_QUOTED, "", section).count("%")
    if exponent:
        mantissa, _, power = f"{number:.{len(decimals)}E}".partition("E")
        text = f"{mantissa}E{'-' if int(power) < 0 else '+' * exponent.startswith('+')}{abs(int(power)):0{len(exponent) - 1}}"
    else:
        rounded = number.quantize(Decimal(1).scaleb(-len(decimals)), ROUND_HALF_UP)
        text = f"{rounded:,f}" if "," in whole.rstrip(",") else f"{rounded:f}"
        optional = len(decimals) - len(decimals.rstrip("#"))
        while optional and text.endswith("0"):
            text, optional = text[:-1], optional - 1
        text = text.rstrip(".")
    return _literal(section[:digits.start()]) + text + _literal(section[digits.end():])


def _date(value: float, section: str, since_1904: bool) -> str:
    parts = _DATE_PART.findall(section)
    kinds = [p[0].lower() if re.fullmatch(r"[ymdhs]+", p, re.IGNORECASE) else "" for p in parts]
    fraction = next((len(p) - 1 for p in parts if re.fullmatch(r"\.0+", p)), 0)
    seconds = round(value * 86400, fraction)
    moment = datetime(1904, 1, 1) if since_1904 else datetime(1899, 12, 30)
    moment += timedelta(seconds=seconds)
    half_day = any(p.upper() in ("AM/PM", "A/P") for p in parts)
    out = []
    for i, (part, kind) in enumerate(zip(parts, kinds)):
        size = len(part)
        if kind == "m" and ("h" in _last(kinds[:i]) or "[h" in "".join(parts[:i]).lower() or _last(kinds[:i:-1]) == "s"):
            out.append(f"{moment.minute:0{min(size, 2)}}")
        elif kind == "m":
            out.append(moment.strftime("%b" if size == 3 else "%B") if size > 2 else f"{moment.month:0{size}}")
        elif kind == "y":
            out.append(f"{moment.year:04}"[-2 if size < 3 else 0:])
        elif kind == "d":
            out.append(moment.strftime("%a" if size == 3 else "%A") if size > 2 else f"{moment.day:0{size}}")
        elif kind == "h":
            out.append(f"{(moment.hour - 1) % 12 + 1 if half_day else moment.hour:0{min(size, 2)}}")
        elif kind == "s":
            out.append(f"{moment.second:0{min(size, 2)}}")
        elif part.startswith("["):
            out.append(f"{int(seconds // {'h': 3600, 'm': 60, 's': 1}[part[1].lower()]):0{size - 2}}")
        elif part.upper() in ("AM/PM", "A/P"):
            out.append(("AM" if moment.hour < 12 else "PM")[:1 if size == 3 else 2])
        elif re.fullmatch(r"\.0+", part):
            out.append(f"{seconds % 1:.{fraction}f}"[1:])
        else:
            out.append(_literal(part))
    return "".join(out)


def _last(kinds: list[str]) -> str:
    """The nearest part that shows something of the date or time."""
    return next((k for k in reversed(kinds) if k), "")
