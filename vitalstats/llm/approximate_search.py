"""Approximate nearest neighbours by an adaptive scan over dimensions.

Vectors are put into lists around centres that were fitted on a sample, and a
query looks only into the lists closest to it.  There, vectors lie rotated and in
blocks of columns.  After each block, the distance so far is a random sample of
the whole one, and a test on it abandons those that are very unlikely to be near
enough, mostly before all columns are read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstats.llm.storing import stored
from vitalstats.llm.vectors import QUERY_STEP, as_matrix, best_per_query, finite_vectors, top_positions

NEIGHBOURS = 20
SAMPLE = 20_000
LIST_ROWS = 4096
MOST_LISTS = 4096
SHELF_ROWS = 1 << 14
BLOCK_QUERIES = 1 << 10
PROBED = 0.9
COLUMNS = 16
DEVIATIONS = 3.0


def fit_centres(sample: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """The centres of ``count`` clusters of the sample, by Lloyd's algorithm; the
    origin for an empty sample."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    rng = np.random.default_rng(11)
    centres = sample[rng.choice(len(sample), min(count, len(sample)), replace=False)]
    for _ in range(rounds):
        nearest = distances(sample, centres).argmin(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        sizes = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
    return centres


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances less the squared lengths of ``a``."""
    return (b * b).sum(axis=1) - 2 * a @ b.T


def on_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Vectors with one more component that gives all of them length ``radius``.

    For a query with 0 there, the nearest is then the one with the largest
    inner product, whatever lengths the vectors had."""
    rest = np.maximum(radius ** 2 - (vectors * vectors).sum(axis=1), 0)
    return np.column_stack([vectors, np.sqrt(rest)])


def rotation(width: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(13).standard_normal((width, width)))[0]


class ColumnBlocks:
    """One list's vectors, rotated and cut into blocks of columns."""

    def __init__(self, vectors: np.ndarray):
        self.cuts = [slice(i, i + COLUMNS) for i in range(0, vectors.shape[1], COLUMNS)]
        self.blocks = [np.ascontiguousarray(vectors[:, cut]) for cut in self.cuts]
        self.squares = [(b * b).sum(axis=1) for b in self.blocks]
        self.rows, self.width = vectors.shape

    def near(self, query: np.ndarray, best: np.ndarray, neighbours: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the vectors that no test abandoned, and the ``neighbours``
        smallest squared distances so far, of which ``best`` has those of earlier lists.

        If they are too few to tell what is near, some vectors are measured in full
        first.  A rotated difference has a share d/D of its square in d of D columns
        on average, with the variance of a beta distribution; one that is too large
        for the distance to be within reach ends the comparison."""
        if len(best) < neighbours:
            first = min(self.rows, 8 * neighbours)
            known = np.append(best, sum(s[:first] - 2 * b[:first] @ query[cut] for b, s, cut in zip(self.blocks, self.squares, self.cuts))
                              + query @ query)
        else:
            known = best
        reach = np.partition(known, neighbours - 1)[neighbours - 1] if len(known) >= neighbours else np.inf
        alive, so_far = np.arange(self.rows), np.zeros(self.rows)
        for block, squares, cut in zip(self.blocks, self.squares, self.cuts):
            part = query[cut]
            everything = len(alive) == self.rows
            values, lengths = (block, squares) if everything else (block[alive], squares[alive])
            so_far = so_far + lengths - 2 * values @ part + part @ part
            share = min(cut.stop, self.width) / self.width
            spread = math.sqrt(2 * share * (1 - share) / (self.width + 2))
            stays = so_far <= reach * (share + DEVIATIONS * spread) + 1e-9
            alive, so_far = alive[stays], so_far[stays]
        best = np.append(best, so_far)
        return alive, np.partition(best, neighbours - 1)[:neighbours] if len(best) > neighbours else best


def shelve(sizes: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Put lists on shelves of about ``rows`` rows each: every list's first shelf,
    and how many it takes.  Small lists share a shelf, large ones fill several."""
    parts = np.maximum(-(-sizes // rows), 1)
    first, shelf, filled = np.zeros(len(sizes), int), 0, 0
    for i, (size, count) in enumerate(zip(sizes, parts)):
        if filled and filled + size > rows:
            shelf, filled = shelf + 1, 0
        first[i] = shelf
        shelf, filled = (shelf + count, 0) if count > 1 else (shelf, filled + size)
    return first, parts


def nearest(rows: DataFrame, key: str, vector: str, is_query, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Most of the ``neighbours`` rows with the largest inner product for each query.

    ``is_query`` is a condition on ``key``.  Returns query, rank, key and score, the
    inner product in double precision.  Vectors that are missing, empty, all zero
    or have missing or non-finite components take no part, shorter ones count as
    ending in zeros, and ties go to the smaller key.  Rows with the query's own
    key are not compared with it.  The centres come from ``SAMPLE`` rows chosen by
    hash, and every row is in a list.  A task searches one shelf of lists for one block
    of queries, so neither a common vector nor many queries fill it."""
    usable = stored(finite_vectors(rows, key, vector).filter(F.exists("vector", lambda x: x != 0)), "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    n, asked, longest, width = usable.agg(F.count("*"), F.count_if(is_query("key")), F.coalesce(F.max(square), F.lit(1.0)),
                                   F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    radius = math.sqrt(longest)
    sample = usable.orderBy(F.xxhash64("key"), "key").limit(SAMPLE).toPandas()
    centres = fit_centres(on_sphere(as_matrix(sample["vector"], width), radius), min(MOST_LISTS, -(-n // LIST_ROWS)))

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = on_sphere(as_matrix(batch["vector"], width), radius)
            yield batch.assign(list=distances(vectors, centres).argmin(axis=1))

    listed = stored(usable.mapInPandas(assign, "key long, vector array<double>, list int"), "lists")
    sizes = np.zeros(max(len(centres), 1), int)
    for row in listed.groupBy("list").count().collect():
        sizes[row["list"]] = row["count"]
    first, parts = shelve(sizes, SHELF_ROWS)
    query_blocks = -(-asked // BLOCK_QUERIES) or 1

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        enough = max(PROBED * sizes.sum(), neighbours + 1)
        for batch in batches:
            queries = np.column_stack([as_matrix(batch["vector"], width), np.zeros(len(batch))])
            order = distances(queries, centres).argsort(axis=1)
            before = np.cumsum(sizes[order], axis=1) - sizes[order]
            lists = [o[b < enough] for o, b in zip(order, before)]
            shelves = [sorted({s for i in chosen for s in range(first[i], first[i] + parts[i])}) for chosen in lists]
            yield batch.assign(lists=lists, shelf=shelves)

    questions = (usable.filter(is_query("key")).mapInPandas(choose, "key long, vector array<double>, lists array<int>, shelf array<int>")
                 .withColumns({"shelf": F.explode("shelf"), "query_block": F.pmod(F.xxhash64("key"), F.lit(query_blocks)).cast("int")}))
    places = F.array(*[F.struct(F.lit(int(f)).alias("first"), F.lit(int(p)).alias("parts")) for f, p in zip(first, parts)])
    place = F.get(places, F.col("list"))
    answers = (listed.withColumn("shelf", (place["first"] + F.pmod(F.xxhash64("key", "vector"), place["parts"])).cast("int"))
               .withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))))

    def search(asked: pd.DataFrame, searched: pd.DataFrame) -> pd.DataFrame:
        turn, shelf = rotation(width + 1), {}
        for i, rows in searched.groupby("list"):
            vectors = as_matrix(rows["vector"], width)
            shelf[i] = rows["key"].to_numpy(), vectors, ColumnBlocks(on_sphere(vectors, radius) @ turn)
        found: list[pd.DataFrame] = []
        for query, vector, lists in zip(asked["key"], as_matrix(asked["vector"], width), asked["lists"]):
            turned, best, keys, scores = np.append(vector, 0) @ turn, np.empty(0), [], []
            for names, vectors, blocks in (shelf[i] for i in lists if i in shelf):
                at, best = blocks.near(turned, best, neighbours + 1)
                keys.append(names[at])
                scores.append(vectors[at] @ vector)
            if keys:
                names, values = np.concatenate(keys), np.concatenate(scores)
                names, values = names[names != query], values[names != query]
                top = top_positions(values, names, neighbours)
                found.append(pd.DataFrame({"query": query, "key": names[top], "score": values[top]}))
        return pd.concat(found) if found else pd.DataFrame({"query": [], "key": [], "score": []})

    met = (questions.groupBy("shelf", "query_block").cogroup(answers.groupBy("shelf", "query_block"))
           .applyInPandas(search, "query long, key long, score double"))
    return best_per_query(met, neighbours)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every 20th embedding, 20 others with the largest inner product."""
    found = nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id", "embedding",
                    lambda key: F.col(key) % QUERY_STEP == 0)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("key").alias("vec_id"), "score")
