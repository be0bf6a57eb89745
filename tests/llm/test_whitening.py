"""Whitened embeddings against the same steps in exact and plain arithmetic."""

import numpy as np
import pytest

from vitalstats.llm.whitening import GRID, whiten


def expected(vectors, weights):
    """n, deviation, absolute whitened coordinates and explained parts, per distinct vector."""
    x = np.array(vectors, float)
    n, mean = sum(weights), np.average(x, axis=0, weights=weights)
    covariance = np.cov(x.T, fweights=weights, bias=True)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    sums = np.array(weights) @ np.array(vectors, object)
    return n, {tuple(v): (sum((n * a - s) ** 2 for a, s in zip(v, sums)), np.abs((np.array(v) - mean) @ axes / np.sqrt(values)))
               for v in vectors}, values / np.trace(covariance)


@pytest.mark.parametrize("by_copies", [False, True])
def test_fit_weighs_distinct_vectors(spark, by_copies):
    rng = np.random.default_rng(7)
    distinct = np.unique(rng.integers(-300, 300, (80, 6)) * [9, 5, 3, 2, 1, 1], axis=0)
    copies = rng.integers(1, 9, len(distinct))
    copies[0] = 4000
    rows = [(i, (v / GRID).tolist(), "noise") for i, v in enumerate(np.repeat(distinct, copies, axis=0))]
    odd = [(-1, None, "x"), (-2, [1.0, None, 0.0, 0.0, 0.0, 0.0], "x"), (-3, [float("nan")] * 6, "x"), (-4, [float("inf")] * 6, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, x string")
    found = whiten(table, "vec_id", "embedding", by_copies=by_copies).toPandas()
    n, want, explained = expected(distinct.tolist(), copies.tolist() if by_copies else [1] * len(distinct))
    assert len(found) == 4 * len(rows) and set(found["n"]) == {n}
    assert found["identity_error"].nunique() == 1 and found["identity_error"].iloc[0] < 1e-9
    vector = {i: tuple(np.round(np.array(v) * GRID).astype(int)) for i, v, _ in rows}
    for r in found.itertuples():
        deviation, white = want[vector[r.key]]
        assert r.deviation == deviation
        assert abs(r.whitened) == pytest.approx(white[r.component - 1], abs=1e-8)
        assert r.explained == pytest.approx(explained[r.component - 1])
    # The same axis has the same direction for all rows.
    first = found[found["component"] == 1].set_index("key")["whitened"]
    line = np.array([vector[i] for i in first.index], float)
    assert np.linalg.lstsq(np.c_[line, np.ones(len(line))], first, rcond=None)[1].sum() < 1e-9


def test_few_directions_repeated_rows_and_no_rows(spark):
    table = spark.createDataFrame([(1, [0.5, 0.0]), (1, [0.5, 0.0]), (None, [0.25]), (3, [])], "vec_id long, embedding array<float>")
    found = whiten(table, "vec_id", "embedding").collect()
    assert sorted((r["key"] or 0, r["component"]) for r in found) == [(0, 1), (1, 1), (1, 1), (3, 1)]
    assert {r["explained"] for r in found} == {1.0}
    assert whiten(table.filter("vec_id = 1"), "vec_id", "embedding").collect() == []
    assert whiten(table.limit(0), "vec_id", "embedding").collect() == []
    huge = spark.createDataFrame([(1, [1e9]), (2, [0.0])], "vec_id long, embedding array<double>")
    assert [r["deviation"] for r in whiten(huge, "vec_id", "embedding").collect()] == [None, None]
