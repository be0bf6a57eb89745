"""Find credentials in texts, and the parts that only together make one.

Named secrets, access key ids and long hexadecimal strings are reported
wherever they occur.  A random-looking string or a service address is weak
evidence alone.  It is reported only if the parts that it needs are within reach
in the same text: a string next to an access key id, an address next to an
access key id or a named secret.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REACH = 300

NAMED = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS_ID = re.compile(r"AKIA[A-Z0-9]{16,}")
HEXADECIMAL = re.compile(r"[0-9a-f]{24,}")
RANDOM_STRING = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{32,}={0,2}(?![A-Za-z0-9+/_=-])")
ADDRESS = re.compile(r"""[A-Za-z][A-Za-z0-9+.-]{1,20}://[^\s"'<>]+""")

KINDS = ("assign", "access", "hex", "paired", "endpoint")


class Span(NamedTuple):
    """A finding: code points from ``start`` up to, but not including, ``end``."""
    start: int
    order: int
    end: int

    def __str__(self) -> str:
        return f"{KINDS[self.order]}:{self.start}:{self.end}"


def _random_looking(text: str) -> bool:
    return all(re.search(kind, text) for kind in ("[a-z]", "[A-Z]", "[0-9]")) and len(set(text)) >= 16


def _near(candidates: list[Span], parts: list[Span], reach: int) -> list[Span]:
    """The candidates with one of ``parts`` within ``reach`` characters.  Both
    lists are sorted, and no two of the parts overlap."""
    ends = [p.end for p in parts]
    found = []
    for c in candidates:
        i = bisect_left(ends, c.start - reach)
        if i < len(parts) and parts[i].start <= c.end + reach:
            found.append(c)
    return found


def _apart(spans: list[Span], others: list[Span]) -> list[Span]:
    return [s for s in spans if not _near([s], others, -1)]


def find_credentials(text: str | None, reach: int = REACH) -> list[Span]:
    """All findings in a text by start, then kind; none in a missing text."""
    if not text:
        return []
    named = [Span(m.start(), 0, m.end()) for m in NAMED.finditer(text) if m.end(2) - m.start(2) >= 6] if re.search("[:=]", text) else []
    access = [Span(m.start(), 1, m.end()) for m in ACCESS_ID.finditer(text)]
    found = named + access + [Span(m.start(), 2, m.end()) for m in HEXADECIMAL.finditer(text)]
    if access:
        strings = [Span(m.start(), 3, m.end()) for m in RANDOM_STRING.finditer(text) if _random_looking(m[0])]
        strings = _apart(_apart(strings, named), access)
        found += _near(strings, access, reach)
    if named or access:
        addresses = [Span(m.start(), 4, m.end()) for m in ADDRESS.finditer(text)]
        near_named, near_access = _near(addresses, named, reach), _near(addresses, access, reach)
        found += {*near_named, *near_access}
    return sorted(found)


def redact(text: str | None, spans: list[Span]) -> str | None:
    """The text with every finding replaced; overlapping ones are one."""
    if not spans:
        return text
    parts, done = [], 0
    for span in spans:
        if span.start >= done:
            parts += [text[done:span.start], "[REDACTED]"]
        done = max(done, span.end)
    return "".join(parts) + text[done:]


def scan(texts: DataFrame, key: str, text: str, reach: int = REACH) -> DataFrame:
    """The findings of each text as ``spans``, an array of structs with kind,
    start and end.  Every row gives a row, also if its key or text is missing."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = [[{"kind": KINDS[s.order], "start": s.start, "end": s.end} for s in find_credentials(t, reach)]
                     for t in batch["text"]]
            yield pd.DataFrame({"key": batch["key"], "spans": spans})

    kind = texts.schema[key].dataType.simpleString()
    return (texts.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInPandas(run, f"key {kind}, spans array<struct<kind:string,start:int,end:int>>")
            .select(F.col("key").alias(key), "spans"))


def without_credentials(documents: DataFrame) -> DataFrame:
    """The documents with findings in their texts replaced, and n_chars, where
    there is such a column, brought up to date.  Other columns stay as they are."""
    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: redact(t, find_credentials(t)))

    cleaned = documents.withColumn("text", clean("text"))
    if "n_chars" not in documents.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.char_length("text").cast(documents.schema["n_chars"].dataType))


def document_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in the documents: counts by kind, and all spans as text."""
    found = scan(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id", "text")
    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *[count(kind) for kind in KINDS[:3]],
        F.sha2(joined(base), 256).alias("base_sha256"), joined("spans").alias("spans"))
