"""Find documents that share most of their word shingles.

1. Each text becomes its set of hashed word shingles.  Under each of a number
   of hash functions the smallest and the largest value are kept (min-max
   hashing), which gives two samples of the set for one evaluation.  Runs of
   four values form bands.
2. Documents with equal sets are one class, and only one of them goes on.
3. Classes that agree in a band are compared by their kept values.  Those that
   may be similar, with a wide margin, form families.
4. Within a family, the full sets are compared, and pairs that reach the
   threshold are linked.

Groups of any size are cut into blocks, and each task compares two of them.  It
returns no more links than keep together what it found to be connected.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from vitalstats.llm.components import connected_components
from vitalstats.llm.storing import stored

BAND_VALUES = 4
FILTER_WORDS = 1 << 18
MISSED = 1e-6
BLOCK_ROWS = 1024
BLOCK_SHINGLES = 1 << 21
MARGIN = 5.0


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the differences between 64-bit values over all their bits."""
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(33))


def shingles(text: str | None, words: int) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles of ``words`` words.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  A
    shorter text is one shingle; one without words has none."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(words, len(found))
    count = len(found) - width + 1
    joined = hashes[:count].copy()
    for i in range(1, width):
        joined = _mixed(joined) + hashes[i:i + count]
    return np.unique(_mixed(joined))


def band_count(similarity: float) -> int:
    """Bands that let a pair at the threshold slip with a chance below ``MISSED``."""
    return math.ceil(math.log(MISSED) / math.log(1 - similarity ** BAND_VALUES))


def min_max_values(found: np.ndarray, bands: int) -> np.ndarray:
    """The smallest and largest hash of a set under each of ``bands`` * 2 functions."""
    rng = np.random.default_rng(7)
    factors, terms = rng.integers(0, 1 << 64, (2, bands * BAND_VALUES // 2, 1), np.uint64)
    factors |= np.uint64(1)
    low, high = [], []
    for start in range(0, len(found), 4096):
        hashed = found[start:start + 4096] * factors + terms
        low.append(hashed.min(axis=1))
        high.append(hashed.max(axis=1))
    return np.stack([np.min(low, axis=0), np.max(high, axis=0)], axis=1).ravel()


def sketches(documents: DataFrame, key: str, text: str, words: int, similarity: float) -> DataFrame:
    """For each document: key, n_shingles, ``same`` (a digest of the set), its
    ``bands``, and ``values``, one byte of each kept hash."""
    bands = band_count(similarity)
    places = np.arange(bands, dtype=np.uint64)

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, content in zip(batch["key"], batch["text"]):
                found = shingles(content, words)
                if not len(found):
                    rows.append((doc, 0, None, None, None))
                    continue
                values = min_max_values(found, bands)
                joined = places
                for column in values.reshape(bands, BAND_VALUES).T:
                    joined = _mixed(joined + column)
                rows.append((doc, len(found), xxh3_128_digest(found.tobytes()), joined.view(np.int64),
                             values.astype(np.uint8).tobytes()))
            yield pd.DataFrame(rows, columns=["key", "n_shingles", "same", "bands", "values"]).astype({"key": "Int64"})

    return documents.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(
        sketch, "key long, n_shingles long, same binary, bands array<long>, values binary")


def likely_in(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The ``rows`` whose ``key`` is in ``keys``, and a few others.

    ``keys`` is reduced to a bitmap of ``FILTER_WORDS`` words at most, so it can be
    broadcast whatever its size, and long rows that are not needed are left out
    before a join has to move them."""
    bit = F.xxhash64("key")
    word, mask = F.pmod(F.shiftright(bit, 6), F.lit(FILTER_WORDS)), F.expr("shiftleft(1L, cast(xxhash64(key) & 63 as int))")
    bitmap = keys.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    return (rows.withColumn("_at", word).join(F.broadcast(bitmap), F.col("_at") == F.col("_word"))
            .filter(F.col("_bits").bitwiseAND(mask) != 0).select(*rows.columns))


def in_block_pairs(rows: DataFrame, group: str, size: Column, limit: int) -> DataFrame:
    """Deal out groups of rows so that every two rows of a group meet in a task.

    Groups above ``limit``, by the sum of ``size``, are cut into blocks by hash, and
    each pair of blocks is dealt out on its own.  Adds ``pair`` and sorts each
    partition by group and pair.  Groups of a single row are left out."""
    # Comparing takes longer than the few bytes suggest, so small tasks stay apart.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    totals = (rows.groupBy(group).agg(F.count("*").alias("_rows"), F.sum(size).alias("_total")).filter("_rows > 1")
              .select(group, F.ceil(F.col("_total") / limit).cast("int").alias("_blocks")))
    block = F.pmod(F.xxhash64("key", F.lit(1)), F.col("_blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("_blocks") - 1), lambda other: other != block)
    pairs = F.when(F.col("_blocks") <= 2, F.array(F.lit(0))).otherwise(F.transform(
        others, lambda other: F.least(block, other) * F.col("_blocks") + F.greatest(block, other)))
    return (rows.join(totals, group).select(*rows.columns, F.explode(pairs).alias("pair"))
            .repartition(tasks, group, "pair").sortWithinPartitions(group, "pair"))


def spanning_links(similar: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix, the first row that it is connected with."""
    first = np.arange(len(similar), dtype=np.int32)
    while True:
        new = np.where(similar, first, len(first)).min(axis=1)
        new = np.minimum(new, first)
        new = new[new]
        if (new == first).all():
            return first
        first = new.astype(np.int32)


def links_in_groups(group: str, compare: Callable[[pd.DataFrame], np.ndarray]):
    """A function for ``mapInPandas`` that links the rows of each group by
    ``compare``, which returns what rows are similar."""
    def link(part: pd.DataFrame) -> pd.DataFrame:
        first = spanning_links(compare(part))
        linked = first != np.arange(len(first))
        keys = part["key"].to_numpy()
        return pd.DataFrame({"a": keys[linked], "b": keys[first[linked]]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            if batch.empty:
                continue
            rows = pd.concat([*held, batch], ignore_index=True) if held else batch
            ids = rows[[group, "pair"]].to_numpy()
            starts = [0, *(np.flatnonzero((ids[1:] != ids[:-1]).any(axis=1)) + 1)]
            found = [link(rows.iloc[i:j]) for i, j in zip(starts, starts[1:]) if j - i > 1]
            if found:
                yield pd.concat(found)
            held = [rows.iloc[starts[-1]:]]
        if held and len(held[0]) > 1:
            yield link(held[0])

    return run


def alike_by_values(least_equal: float) -> Callable[[pd.DataFrame], np.ndarray]:
    """Compare rows by the share of kept hashes that are equal."""
    def compare(part: pd.DataFrame) -> np.ndarray:
        values = np.frombuffer(b"".join(part["values"]), np.uint8).reshape(len(part), -1)
        equal = np.zeros((len(part), len(part)), np.int16)
        for column in values.T:
            equal += column[:, None] == column
        return equal >= least_equal * values.shape[1]

    return compare


def alike_by_sets(words: int, percent: int) -> Callable[[pd.DataFrame], np.ndarray]:
    """Compare rows by the exact similarity of their full shingle sets."""
    def compare(part: pd.DataFrame) -> np.ndarray:
        sets = [shingles(text, words) for text in part["text"]]
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, codes = np.unique(np.concatenate(sets), return_inverse=True)
        holders = owner[np.argsort(codes, kind="stable")]
        counts = np.bincount(codes)
        ends = np.cumsum(counts)
        similar = np.zeros((len(sets), len(sets)), bool)
        for i, mine in enumerate(np.split(codes, np.cumsum(sizes)[:-1])):
            length = counts[mine]
            at = np.repeat(ends[mine] - np.cumsum(length), length) + np.arange(length.sum())
            shared = np.bincount(holders[at], minlength=len(sets))
            similar[i] = 100 * shared >= percent * (sizes + sizes[i] - shared)
        return similar

    return compare


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least
    ``percent`` hundredths, directly or through others.

    Returns the key, n_shingles, component_id (the smallest key in the group)
    and ``kept``, which is true for that document alone.  Documents without words
    are linked with nothing and kept.  Rows that share a key count as one
    document; rows without one are kept, without a component."""
    all_sketches = stored(sketches(documents, key, text, words, percent / 100), "sketches")
    named = all_sketches.filter("key is not null")
    classes = stored(named.filter("n_shingles > 0").groupBy("same", "bands", "values", "n_shingles")
                     .agg(F.min("key").alias("key")), "classes")

    bands = classes.select("key", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").count().filter("count > 1").select("band")
    members = bands.join(shared, "band").join(classes.select("key", "values"), "key")
    share = percent / 100
    least_equal = share - MARGIN * math.sqrt(share * (1 - share) / (band_count(share) * BAND_VALUES))
    maybe = (in_block_pairs(members, "band", F.lit(1), BLOCK_ROWS)
             .mapInPandas(links_in_groups("band", alike_by_values(least_equal)), "a long, b long"))
    family = connected_components(maybe)
    family = stored(family.union(family.select("component", "component").distinct()).toDF("key", "family"), "families")

    texts = (likely_in(documents.select(F.col(key).alias("key"), F.col(text).alias("text")), family).join(family, "key")
             .withColumn("length", F.length("text")))
    links = (in_block_pairs(texts, "family", F.greatest(F.col("length") / 4, F.lit(BLOCK_SHINGLES // BLOCK_ROWS)), BLOCK_SHINGLES)
             .mapInPandas(links_in_groups("family", alike_by_sets(words, percent)), "a long, b long"))
    component = connected_components(links)

    leader = (classes.select("same", "key").join(component.withColumnRenamed("node", "key"), "key", "left")
              .select("same", F.coalesce("component", "key").alias("component")))
    return (all_sketches.select("key", "n_shingles", "same").join(leader, "same", "left")
            .select(F.col("key").alias(key), "n_shingles", F.when(F.col("key").isNotNull(), F.coalesce("component", "key")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True))))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    Rows are told apart by themselves and not by doc_id, which may be missing or
    shared by different texts.  The one with the smallest doc_id stays.  Texts
    without words only count as copies of the same text with the same doc_id."""
    rows = stored(documents.withColumn("_row", F.monotonically_increasing_id()).withColumn("_text", F.xxhash64("text")), "rows")
    groups = near_duplicates(rows, "_row", "text").select(F.col("_row").alias("_member"), "n_shingles", "component_id")
    wordless = F.col("n_shingles") == 0
    group = [F.when(~wordless, F.col("component_id")), F.when(wordless, F.col("doc_id")), F.when(wordless, F.col("_text"))]
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_text", "_row"))
    stays = (rows.select("_row", "doc_id", "_text").join(groups, F.col("_row") == F.col("_member"))
             .groupBy(*[g.alias(f"_group_{i}") for i, g in enumerate(group)]).agg(first["_row"].alias("_stays")))
    return rows.join(stays, F.col("_row") == F.col("_stays"), "left_semi").select(*documents.columns)


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), words=3, percent=85)
