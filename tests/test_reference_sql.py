"""Every job that has reference SQL gives the same rows as DuckDB on it."""

import pytest

from tests.compare import assert_same_rows, duckdb_rows, reference_sql
from tests.conftest import data_dir
from vitalstats.plans import cases, causes, covid, diabetes, population, trends
from vitalstats.streaming import cases as case_streams
from vitalstats.streaming import registers as register_streams

MODULES = [diabetes, causes, covid, cases, population, trends, case_streams, register_streams]


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    got = job(name)(spark, folder).collect()
    want = duckdb_rows(folder, reference_sql()[name])
    assert_same_rows([tuple(r) for r in got], want)
