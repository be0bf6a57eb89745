"""Shared steps of searches over a table of vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_STEP = 20


def finite_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """``key`` and ``vector``, in double precision, of the distinct rows that have both,
    without those with a missing or non-finite component or none at all."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (rows.select(F.col(key).cast("long").alias("key"), F.col(vector).cast("array<double>").alias("vector"))
            .filter(F.col("key").isNotNull() & (F.size("vector") > 0) & finite).distinct())


def as_matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """The vectors as rows; shorter ones count as ending in zeros."""
    matrix = np.zeros((len(vectors), width))
    for row, values in zip(matrix, vectors):
        row[:len(values)] = values
    return matrix


def best_per_query(found: DataFrame, neighbours: int) -> DataFrame:
    """The keys with the highest scores for each query, ranked from 1; ties go to the
    smaller key, and a key that was found several times counts once."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    return found.groupBy("query", "key").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= neighbours)


def top_positions(scores: np.ndarray, keys: np.ndarray, neighbours: int) -> np.ndarray:
    """Where the highest scores are, best first; ties go to the smaller key."""
    if len(scores) > neighbours:
        least = np.partition(scores, len(scores) - neighbours)[len(scores) - neighbours]
        within = np.flatnonzero(scores >= least)
    else:
        within = np.arange(len(scores))
    return within[np.lexsort((keys[within], -scores[within]))][:neighbours]
