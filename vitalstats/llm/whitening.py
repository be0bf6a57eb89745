"""Whiten embeddings: project them on the main axes of their spread, each scaled to unit variance.

Real corpora hold many equal vectors, and fitting on all copies would bend the
axes towards them.  Vectors are therefore put on a grid of whole numbers, where
equal ones are equal exactly, and grouped.  The fit weighs each distinct vector
once, or by its copies.  Each distinct vector is whitened once, and the results
are joined back to all rows.

The covariance is a sum of small matrices that the tasks compute from centred
vectors.  Only that matrix, whose size depends on the vectors' length alone,
reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstats.llm.joining import join_frequent_apart
from vitalstats.llm.storing import stored
from vitalstats.llm.vectors import as_matrix

GRID = 256
COMPONENTS = 4
NEGLIGIBLE = 1e-12


def on_grid(rows: DataFrame, key: str, vector: str, grid: int = GRID) -> DataFrame:
    """``key`` and ``x``, the entries of ``vector`` in steps of 1/``grid``, rounded
    down.  Rows whose vector is missing or has a missing or non-finite entry are left out."""
    finite = F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return (rows.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
            .filter(F.col("vector").isNotNull() & finite)
            .select("key", F.transform("vector", lambda c: F.floor(c * grid).cast("long")).alias("x")))


def weighted_sums(distinct: DataFrame, width: int) -> list[int]:
    """The exact sum of each dimension over the weighted vectors (x, weight)."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            matrix = as_matrix(batch["x"], width).astype(np.int64)
            yield pd.DataFrame({"place": range(width), "total": batch["weight"].to_numpy(np.int64) @ matrix})

    totals = distinct.mapInPandas(add, "place int, total long").groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    found = {r["place"]: int(r["total"]) for r in totals.collect()}
    return [found.get(i, 0) for i in range(width)]


def weighted_covariance(distinct: DataFrame, mean: np.ndarray, total: int) -> np.ndarray:
    """The covariance of the weighted vectors, with ``total`` as divisor.  Vectors are
    centred before they are multiplied, so nothing large cancels out."""
    width = len(mean)

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        products = np.zeros((width, width))
        for batch in batches:
            centred = as_matrix(batch["x"], width) - mean
            products += (centred * batch["weight"].to_numpy(float)[:, None]).T @ centred
        yield pd.DataFrame({"place": range(width), "products": list(products)})

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"place": parts["place"].iloc[:1], "products": [np.sum(np.stack(parts["products"]), axis=0)]})

    schema = "place int, products array<double>"
    rows = distinct.mapInPandas(multiply, schema).groupBy("place").applyInPandas(add, schema).collect()
    covariance = np.zeros((width, width))
    for place, products in rows:
        covariance[place] = products
    return covariance / total


def principal_axes(covariance: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """Variances and unit axes (as columns), largest first.  Directions without
    any spread cannot be scaled to unit variance and are left out."""
    variances, axes = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > NEGLIGIBLE * max(np.trace(covariance), 0)]
    return variances[order], axes[:, order]


def identity_error(white: DataFrame, components: int, total: int) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most."""
    parts = [F.col("whitened")[i] for i in range(components)]
    means = white.agg(*[F.sum(F.col("weight") * p) / total for p in parts]).first()
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    found = white.agg(*[F.sum(F.col("weight") * (parts[i] - means[i]) * (parts[j] - means[j])) / total for i, j in pairs]).first()
    return max(abs(c - (i == j)) for c, (i, j) in zip(found, pairs))


def whiten(rows: DataFrame, key: str, vector: str, components: int = COMPONENTS, grid: int = GRID,
           by_copies: bool = False) -> DataFrame:
    """Whitened coordinates of every row that has a whole vector.

    Returns, per row and component from 1: ``key``, ``component``, ``n`` (weight of
    the fitted vectors), ``deviation`` (squared distance of the vector from the mean
    in grid steps, times n squared; null beyond the range of a long), ``whitened``,
    ``explained`` (the component's part of all variance) and ``identity_error``.

    The fit weighs each distinct vector once, or with ``by_copies`` by its rows.
    Short vectors count as ending in zeros.  Repeated and missing keys are kept.
    There are fewer components if the vectors spread in fewer directions, and no rows
    at all if all vectors are equal or there are none."""
    schema = f"key {rows.schema[key].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    gridded = stored(on_grid(rows, key, vector, grid), "grid-vectors")
    distinct = stored(gridded.groupBy("x").agg(F.count("*").alias("copies"))
                      .withColumn("weight", F.col("copies") if by_copies else F.lit(1).cast("long")), "distinct-vectors")
    total, count, width = distinct.agg(F.sum("weight"), F.sum("copies"), F.max(F.size("x"))).first()
    sums = weighted_sums(distinct, width) if width else []
    mean = np.array([s / total for s in sums])
    covariance = weighted_covariance(distinct, mean, total) if width else np.zeros((0, 0))
    variances, axes = principal_axes(covariance, components)
    if not len(variances):
        return rows.sparkSession.createDataFrame([], schema)
    scaled, offsets = axes / np.sqrt(variances), np.array(sums, object)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            matrix = as_matrix(batch["x"], width)
            # Python's whole numbers have no largest one.
            far = [int(d @ d) for d in matrix.astype(np.int64).astype(object) * total - offsets]
            yield batch.assign(deviation=pd.array([d if d < 1 << 63 else None for d in far], "Int64"),
                               whitened=list((matrix - mean) @ scaled))

    white = stored(distinct.mapInPandas(project, "x array<long>, copies long, weight long, deviation long, whitened array<double>"), "white-vectors")
    error = identity_error(white, len(variances), total)
    joined = join_frequent_apart(gridded, white, "x", "copies", count)
    explained = F.array(*[F.lit(float(v)) for v in variances / np.trace(covariance)])
    return (joined.select("key", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("key", (F.col("place") + 1).alias("component"), F.lit(total).cast("long").alias("n"), "deviation", "whitened",
                    explained[F.col("place")].alias("explained"), F.lit(error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The four main whitened coordinates of every embedding, fitted on distinct vectors."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id", "embedding").withColumnRenamed("key", "vec_id")
