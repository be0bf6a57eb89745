"""Exact top-k search by bounds from sorted lists.

Each component of the vectors gives one list of values, sorted.  The values at up
to three depths of the lists bound every row's score from below and above, as if
the lists had been read that far.  The bounds of a whole block are computed at once
as matrix products over all components, which is more work than the plain inner
products.  Rows that cannot be among the best are left out, and the scores of the
others are resolved.

The table is compared in blocks: each task searches one block of rows for one
block of queries, and the best of all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstats.llm.storing import stored
from vitalstats.llm.vectors import QUERY_STEP, as_matrix, best_per_query, finite_vectors, top_positions

NEIGHBOURS = 20
BLOCK_ROWS = 1 << 14
BLOCK_QUERIES = 1 << 10
QUERIES_AT_ONCE = 128
DEPTHS = (0.25, 0.5, 0.75)
FEW = 0.05


def _exact_type(queries: np.ndarray, rows: np.ndarray) -> type:
    """The fastest number type that holds every sum of products exactly."""
    most = rows.shape[1] * np.abs(queries).max(initial=1) * np.abs(rows).max(initial=1)
    return np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64


def search_lists(queries: np.ndarray, rows: np.ndarray, own: np.ndarray, neighbours: int) -> Iterator[np.ndarray]:
    """For each query, the positions of the rows that can be among its best.

    ``own`` marks the pairs that are not to be compared.  Both matrices hold
    whole numbers."""
    kind = _exact_type(queries, rows)
    queries, rows = queries.astype(kind), rows.astype(kind)
    sorted_lists = np.sort(rows, axis=0)
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    possible = ~own
    for depth in DEPTHS:
        read = int(depth * len(rows))
        if read == 0 or len(rows) <= neighbours:
            break
        # A row not yet met in a list is no better there than the last one read.
        from_top, from_bottom = sorted_lists[-read], sorted_lists[read - 1]
        upper = up @ np.maximum(rows, from_top).T + down @ np.minimum(rows, from_bottom).T
        lower = (up @ np.where(rows >= from_top, rows, sorted_lists[0]).T
                 + down @ np.where(rows <= from_bottom, rows, sorted_lists[-1]).T)
        lower[own] = np.iinfo(np.int64).min if kind is np.int64 else -np.inf
        sure = np.partition(lower, len(rows) - neighbours, axis=1)[:, len(rows) - neighbours]
        possible &= upper >= sure[:, None]
        if possible.mean() <= FEW:
            break
    for row in possible:
        yield np.flatnonzero(row)


def top_inner_products(rows: DataFrame, key: str, vector: str, is_query, neighbours: int = NEIGHBOURS) -> DataFrame:
    """The highest inner products of each query with all other rows.

    ``vector`` holds whole numbers, and ``is_query`` is a condition on ``key``.
    Returns query, rank, key and score.  Vectors that are missing, empty or have
    missing or non-finite components take no part, shorter ones count as ending
    in zeros, and ties go to the smaller key.  Rows with the query's own key are
    not compared with it.  Fewer rows than ``neighbours`` are all returned."""
    usable = stored(finite_vectors(rows, key, vector), "vectors")
    n, asked, width = usable.agg(F.count("*"), F.count_if(is_query("key")), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    row_blocks, query_blocks = -(-n // BLOCK_ROWS) or 1, -(-asked // BLOCK_QUERIES) or 1

    def block(count: int):
        return F.pmod(F.xxhash64("key", "vector"), F.lit(count)).cast("int")

    def every(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    questions = usable.filter(is_query("key")).withColumn("query_block", block(query_blocks)).withColumn("row_block", every(row_blocks))
    answers = usable.withColumn("row_block", block(row_blocks)).withColumn("query_block", every(query_blocks))

    def search(asked: pd.DataFrame, searched: pd.DataFrame) -> pd.DataFrame:
        keys, matrix = searched["key"].to_numpy(), as_matrix(searched["vector"], width).astype(np.int64)
        found = [np.empty((0, 3), np.int64)]
        for start in range(0, len(asked), QUERIES_AT_ONCE):
            part = asked.iloc[start:start + QUERIES_AT_ONCE]
            ids, wanted = part["key"].to_numpy(), as_matrix(part["vector"], width).astype(np.int64)
            for i, at in enumerate(search_lists(wanted, matrix, ids[:, None] == keys, neighbours) if len(keys) else ()):
                scores = matrix[at] @ wanted[i]
                best = top_positions(scores, keys[at], neighbours)
                found.append(np.column_stack([np.full(len(best), ids[i]), keys[at][best], scores[best]]))
        return pd.DataFrame(np.concatenate(found), columns=["query", "key", "score"])

    met = (questions.groupBy("query_block", "row_block").cogroup(answers.groupBy("query_block", "row_block"))
           .applyInPandas(search, "query long, key long, score long"))
    return best_per_query(met, neighbours)


def top_quantized_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every 20th embedding, the 20 others with the highest inner product,
    after all components are scaled by 64 and rounded down."""
    embeddings = (spark.read.parquet(f"{folder}/embeddings.parquet")
                  .filter(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
                  .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("embedding")))
    found = top_inner_products(embeddings, "vec_id", "embedding", lambda key: F.col(key) % QUERY_STEP == 0)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("key").alias("vec_id"), "score")
