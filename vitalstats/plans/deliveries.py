"""New deliveries of the monthly death register, checked before they replace the last one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalstats.functions import schemes
from vitalstats.functions.columns import is_in, leading_int
from vitalstats.sources.sinks import publish, read_current
from vitalstats.sources.tables import MONTHLY_DEATHS_SCHEMA


def unlabelled_categories(deaths: DataFrame) -> DataFrame:
    """The distinct regions and age groups of the register that have no label, as ``category``.

    A missing age group is allowed; a missing region is written as ``null``."""
    region = is_in("region", [*schemes.MONTHLY_REGION_CODES, schemes.MONTHLY_REGION_UNKNOWN])
    age = F.col("grupo_etario").isNull() | F.coalesce(leading_int("grupo_etario").between(1, 8), F.lit(False))

    def failing(known: Column, column: str) -> Column:
        return F.when(~known, F.coalesce(F.col(column), F.lit("null")))

    return (deaths.filter(~(region & age))
            .select(F.explode(F.array_compact(F.array(failing(region, "region"), failing(age, "grupo_etario")))).alias("category")).distinct())


def accept_delivery(deaths: DataFrame, register: str) -> list[str]:
    """Publish a delivery under ``register`` in place of the one before, unless it has
    categories without a label.

    Returns those, in order; then the published register stays as it was.  A
    delivery is written in full before readers see any of it."""
    unknown = [r["category"] for r in unlabelled_categories(deaths).orderBy("category").collect()]
    if not unknown:
        publish(deaths, register)
    return unknown


def published_register(deaths: DataFrame, register: str) -> DataFrame:
    """The register as last published, or no rows in the form of ``deaths``."""
    current = read_current(deaths.sparkSession, register, MONTHLY_DEATHS_SCHEMA)
    return deaths.limit(0) if current is None else current
