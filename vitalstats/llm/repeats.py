"""Cut passages out of a corpus that occur more than once, whatever surrounds them.

Sorting all suffixes of a corpus would take many times its own size.  Most of
them are unique, and a cheap test leaves those out first:

1. Every string of ``length`` bytes has a core, the half-length string in it
   whose hash is smallest.  Equal strings have equal cores.  Neighbouring strings
   mostly share theirs, so a text needs only one row per core: where the strings
   around it start, and hashes of the core and of all that those strings span.
2. Cores that occur once cannot be part of a repeat.  If all spans of a core are
   equal, they are repeats as they are.
3. The distinct spans of the other cores are gathered in bins.  Each bin gets a
   suffix array with common-prefix lengths.  A scan with a stack finds its
   intervals, and those whose occurrences continue differently to the left are the
   maximal repeats.  Every occurrence is returned, not just neighbouring ones.

A core may have more different surroundings than one task should hold, as a common
notice does.  The strings around it are then counted by their hashes instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from vitalstats.llm.joining import join_frequent_apart
from vitalstats.llm.storing import stored

LENGTH = 400
SEGMENT = 1 << 18
BIN_SPANS = 512
MOST_SPANS = 1024
SALTS = 16
FACTOR = 0x9E3779B97F4A7C15
MIX = 0xFF51AFD7ED558CCD

TEXT = ["text_hash", "n_bytes"]
SPAN = ["core", "span"]


def signed(hashed: int) -> int:
    """A 64-bit hash as the long that Spark can hold."""
    return hashed - (1 << 64) if hashed >> 63 else hashed


@cache
def powers(factor: int, count: int) -> np.ndarray:
    """factor ** 0, factor ** 1, ..., modulo 2 ** 64."""
    out = np.full(count, factor, np.uint64)
    out[0] = 1
    return np.cumprod(out)


def substring_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of each string of ``width`` bytes, from running sums."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * powers(FACTOR, 2 * SEGMENT)[:len(data)], out=sums[1:])
    hashes = (sums[width:] - sums[:-width]) * powers(pow(FACTOR, -1, 1 << 64), 2 * SEGMENT)[:len(data) - width + 1]
    return (hashes ^ hashes >> np.uint64(32)) * np.uint64(MIX)


def cores(data: bytes, length: int) -> Iterator[tuple[int, int, int]]:
    """For each core of ``data``: its position, and the first and the last start of
    the strings of ``length`` bytes that it stands for."""
    half, place = length // 2, np.uint64(2 * SEGMENT - 1)
    for base in range(0, len(data) - length + 1, SEGMENT):
        part = np.frombuffer(data, np.uint8, min(SEGMENT + length - 1, len(data) - base), base)
        hashes = substring_hashes(part, half)
        # The position makes the first of equal hashes the smallest.
        least, seen = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64), 1
        while seen < length - half + 1:
            step = min(seen, length - half + 1 - seen)
            least, seen = np.minimum(least[:-step], least[step:]), seen + step
        at = (least & place).astype(np.int64)
        first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        last = np.append(first[1:], len(at)) - 1
        yield from zip((at[first] + base).tolist(), (first + base).tolist(), (last + base).tolist())


def in_frames(rows: Iterator[tuple], columns: list[str], most: int) -> Iterator[pd.DataFrame]:
    """The rows as tables of at most ``most`` rows, so that few of them are held at a time."""
    while part := list(islice(rows, most)):
        yield pd.DataFrame(part, columns=columns)


def text_key(text: Column) -> list[Column]:
    """Hash and size, by which equal texts are known."""
    return [F.xxhash64(text).alias(TEXT[0]), F.octet_length(text).alias(TEXT[1])]


def maximal_repeats(passages: list[bytes], starts: list[int], length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The repeats of at least ``length`` bytes among ``passages``, taking the suffixes
    that begin at the first ``starts`` positions of each.

    Yields a repeat's size, and the passage and offset of all its occurrences.  Repeats
    that every occurrence would extend to the left are left out, as a longer
    one holds them.  What lies before a passage is not known, and counts as different."""
    joined = b"".join(passages)
    begins = np.cumsum([0, *map(len, passages)])
    owner = np.repeat(np.arange(len(passages)), starts)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum([0, *starts])[:-1], starts)
    suffixes = [joined[a:b] for a, b in zip((begins[owner] + offset).tolist(), begins[owner + 1].tolist())]
    order = np.array(sorted(range(len(suffixes)), key=suffixes.__getitem__), np.int64)
    owner, offset = owner[order], offset[order]

    # common[i]: how many bytes suffixes i - 1 and i share, or 0 if fewer than ``length``.
    common = np.zeros(len(order) + 1, np.int64)
    ranked = order.tolist()
    alike = np.flatnonzero([suffixes[a][:length] == suffixes[b][:length] for a, b in zip(ranked, ranked[1:])]) + 1
    if not len(alike):
        return
    reach = max(starts)
    data = np.frombuffer(joined + bytes(reach + length), np.uint8)
    ahead = np.lib.stride_tricks.sliding_window_view(data, reach)
    position, size = begins[owner] + offset + length, begins[owner + 1] - begins[owner] - offset - length
    differs = ahead[position[alike - 1]] != ahead[position[alike]]
    shared = np.where(differs.any(axis=1), differs.argmax(axis=1), reach)
    common[alike] = length + np.minimum(shared, np.minimum(size[alike - 1], size[alike]))

    before = np.where(offset > 0, data[begins[owner] + offset - 1].astype(int), -1)
    changes = np.cumsum(np.append(0, before[1:] != before[:-1]))
    open_intervals = [(0, 0)]
    for i, shares in enumerate(common.tolist()):
        first = i - 1
        while open_intervals[-1][0] > shares:
            size_of, first = open_intervals.pop()
            if changes[i - 1] > changes[first] or before[first] < 0:
                yield size_of, owner[first:i], offset[first:i]
        if open_intervals[-1][0] < shares:
            open_intervals.append((shares, first))


def merged(owner: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of the same owner that touch or overlap, as one."""
    order = np.lexsort((start, owner))
    owner, start = owner[order].astype(np.int64), start[order]
    # With its owner in front, no range reaches one of the next owner.
    reached = np.maximum.accumulate((owner << 32) + end[order])
    first = np.flatnonzero(np.append(True, (owner << 32)[1:] + start[1:] > reached[:-1]))
    last = np.append(first[1:], len(order)) - 1
    return owner[first], start[first], reached[last] & 0xFFFFFFFF


def repeated_spans(documents: DataFrame, text: str, length: int, every: bool) -> tuple[DataFrame, DataFrame]:
    """Where spans of repeated cores start, and what repeats in them.

    The first table has the text, ``start``, ``size``, core and span, and whether all spans of
    the core are ``alike``.  For those that are not, the second has ``offset`` and
    ``size`` of each occurrence of a repeat in the span, or unless ``every`` one is asked for,
    of the stretches that they cover together."""
    whole = F.coalesce(F.col(text), F.lit(""))
    texts = documents.select(*text_key(whole), whole.alias("text")).filter(F.col("n_bytes") >= length)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = ((key, len(data), first, last - first + 1, signed(xxh3_64_intdigest(data[at:at + length // 2])), signed(xxh3_64_intdigest(data[first:last + length])))
                for batch in batches for key, data in zip(batch["text_hash"], map(str.encode, batch["text"])) for at, first, last in cores(data, length))
        return in_frames(rows, [*TEXT, "start", "starts", *SPAN], 1 << 15)

    rows = stored(texts.mapInPandas(scan, "text_hash long, n_bytes int, start int, starts int, core long, span long"), "cores")
    often = stored(rows.groupBy("core").agg(F.count("*").alias("n"), (F.min("span") == F.max("span")).alias("alike")).filter("n > 1"), "repeated")
    size = F.col("starts") + (length - 1)
    repeated = stored(join_frequent_apart(rows, often, "core", "n", rows.count()).drop("n").withColumn("size", size), "repeated-cores")

    # One text is asked for each distinct span.
    spans = stored(repeated.filter("not alike").groupBy(*SPAN)
                   .agg(F.count("*").alias("copies"), F.min(F.struct(*TEXT, "start")).alias("at"), F.first("starts").alias("starts")), "spans")
    wanted = stored(spans.groupBy("at.text_hash", "at.n_bytes").agg(F.collect_list(F.struct(*SPAN, "at.start", "starts")).alias("spans")), "wanted-spans")
    cut = (texts.join(wanted, TEXT).withColumn("data", F.encode("text", "utf-8")).select("data", F.explode("spans").alias("s"))
           .select("s.core", "s.span", "s.starts", F.substring("data", F.col("s.start") + 1, F.col("s.starts") + (length - 1)).alias("passage"))
           .groupBy(*SPAN).agg(*[F.first(c).alias(c) for c in ("starts", "passage")]))
    passages = stored(cut.join(spans.groupBy("core").agg((F.count("*") > MOST_SPANS).alias("many")), "core"), "passages")
    found = _in_bins(passages.filter("not many"), length, every).unionByName(_by_counting(passages.filter("many"), length))
    copied = spans.filter("copies > 1").select(*SPAN, F.lit(0).alias("offset"), size.alias("size"), F.col("span").alias("repeat"))
    return repeated, stored(found.unionByName(copied), "found-repeats")


def find_repeats(documents: DataFrame, text: str = "text", length: int = LENGTH) -> DataFrame:
    """All occurrences of repeats of at least ``length`` bytes in the UTF-8 texts.

    Returns ``repeat`` (a hash of the repeated string), its ``size``, the text by
    ``text_hash`` and ``n_bytes``, and the byte at which it ``start``s.  A text that occurs
    several times returns its rows as often.  Strings are compared as far as the strings around
    one core reach, so a longer repeat is returned as several that
    overlap.  Missing texts and those shorter than ``length`` have none."""
    spans, parts = repeated_spans(documents, text, length, True)
    return (spans.filter("alike").select(F.col("span").alias("repeat"), "size", *TEXT, "start")
            .unionByName(spans.filter("not alike").drop("size").join(parts, SPAN)
                         .select("repeat", "size", *TEXT, (F.col("start") + F.col("offset")).alias("start"))))


def _in_bins(passages: DataFrame, length: int, every: bool) -> DataFrame:
    """The maximal repeats among passages of the same core, from one suffix array per bin."""
    def scan(rows: pd.DataFrame) -> pd.DataFrame:
        texts = list(rows["passage"])
        found = list(maximal_repeats(texts, rows["starts"].tolist(), length))
        if not found:
            return pd.DataFrame(columns=[*SPAN, "offset", "size", "repeat"])
        sizes = np.repeat([size for size, _, _ in found], [len(owner) for _, owner, _ in found])
        owner, offset = (np.concatenate([f[i] for f in found]) for i in (1, 2))
        if every:
            repeat = np.repeat([signed(xxh3_64_intdigest(texts[o[0]][at[0]:at[0] + size])) for size, o, at in found], [len(o) for _, o, _ in found])
        else:
            owner, offset, end = merged(owner, offset, offset + sizes)
            sizes, repeat = end - offset, None
        return pd.DataFrame({"core": rows["core"].to_numpy()[owner], "span": rows["span"].to_numpy()[owner], "offset": offset, "size": sizes, "repeat": repeat})

    bins = passages.count() // BIN_SPANS + 1
    return (passages.withColumn("bin", F.pmod(F.xxhash64("core"), F.lit(bins))).repartition(bins // 4 + 1, "bin").groupBy("bin")
            .applyInPandas(scan, "core long, span long, offset int, size int, repeat long"))


def _by_counting(passages: DataFrame, length: int) -> DataFrame:
    """The repeated strings of exactly ``length`` bytes, found by counting their hashes.

    No task needs to see all passages of a core.  The few repeated hashes are copied under
    several salts, so rows with one very common string are joined in several tasks."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = ((core, span, i, length, signed(xxh3_64_intdigest(data[i:i + length]))) for batch in batches
                for core, span, starts, data in zip(batch["core"], batch["span"], batch["starts"], batch["passage"]) for i in range(starts))
        return in_frames(rows, [*SPAN, "offset", "size", "repeat"], 1 << 15)

    rows = stored(passages.mapInPandas(scan, "core long, span long, offset int, size int, repeat long"), "strings")
    twice = (rows.groupBy("core", "repeat").agg(F.count("*").alias("n")).filter("n > 1")
             .select("core", "repeat", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    return (rows.withColumn("salt", F.pmod("span", F.lit(SALTS)).cast("int")).join(twice, ["core", "repeat", "salt"])
            .select(*SPAN, "offset", "size", "repeat"))


def cut_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """The texts as UTF-8 without any byte that is part of a string of ``length`` bytes
    which also starts elsewhere in the corpus, or in the same text.

    Returns ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept``.
    A cut may part the bytes of a character.  All copies of a text lose what they share, and no
    copy is spared.  Missing texts are empty ones; repeated and missing keys are kept."""
    spans, parts = repeated_spans(documents, text, length, False)
    longest = parts.groupBy(*SPAN, "offset").agg(F.max("size").alias("size"))
    covered = longest.groupBy(*SPAN).agg(F.collect_list(F.struct("offset", "size")).alias("parts"))
    places = stored(
        spans.filter("alike").select(*TEXT, "start", F.array(F.struct(F.lit(0).alias("offset"), "size")).alias("parts"))
        .unionByName(spans.filter("not alike").join(covered, SPAN).select(*TEXT, "start", "parts"))
        .groupBy(*TEXT).agg(F.collect_set(F.struct("start", "parts")).alias("places")), "repeat-places")
    whole = F.coalesce(F.col(text), F.lit(""))

    def without(data: bytes, places: list[tuple[int, int]]) -> tuple[int, int, int, bytes]:
        kept, end, spans, removed = [], 0, 0, 0
        for start, stop in sorted(places):
            if start > end or not spans:
                kept.append(data[end:start])
                spans, end = spans + 1, start
            if stop > end:
                removed, end = removed + stop - end, stop
        return len(data), removed, spans, b"".join([*kept, data[end:]])

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        rows = (without(value.encode(), [(at["start"] + p["offset"], at["start"] + p["offset"] + p["size"])
                                         for at in (places if places is not None else ()) for p in at["parts"]])
                for texts, found in batches for value, places in zip(texts, found))
        return in_frames(rows, ["n_bytes", "n_removed", "n_spans", "kept"], 256)

    rows = documents.select(F.col(key).alias("key"), *text_key(whole), whole.alias("text"))
    return rows.join(places, TEXT, "left").select(F.col("key").alias(key), cut("text", "places").alias("cut")).select(key, "cut.*")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a digest of what is left."""
    cut = cut_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
