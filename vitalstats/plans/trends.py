"""Trend models over the diabetes rates: change points and two-way ANOVA."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstats.operators import changepoint as cp
from vitalstats.operators.anova import two_way_anova
from vitalstats.sources.sinks import materialize
from vitalstats.plans.diabetes import mortality_table, province_standardized_rate_by_year, standardized_rate_by_province

POINT_KEYS = ["anio_defun", "prov_id", "prov_nombre", "grupo_edad", "sexo"]


def _pooled_points(spark: SparkSession, folder: str) -> DataFrame:
    return standardized_rate_by_province(spark, folder).filter(F.col("value").isNotNull())


def changepoint_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Three-segment fit of the pooled provincial standardised rates over years."""
    return cp.changepoint_fit(_pooled_points(spark, folder), "anio_defun", "value")


def changepoint_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Change points, intercepts and slopes with 95% intervals, and the
    residual standard deviation, of the pooled three-segment fit."""
    return cp.changepoint_summary(_pooled_points(spark, folder), "anio_defun", "value")


def changepoint_fitted(spark: SparkSession, folder: str) -> DataFrame:
    """Segment, fitted value and residual of every point of the pooled fit."""
    points = materialize(_pooled_points(spark, folder).select(*POINT_KEYS, "value"))
    fit = cp.changepoint_fit(points, "anio_defun", "value")
    out = cp.changepoint_fitted(points, fit, "anio_defun", "value")
    return out.select(*POINT_KEYS, "value", "segment", "fitted", "residual")


def changepoint_fit_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Three-segment fit of each province's own standardised rate series."""
    points = province_standardized_rate_by_year(spark, folder).filter(F.col("dsr").isNotNull())
    return cp.changepoint_fit(points, "anio_defun", "dsr", ["prov_id"])


def deaths_summary_anova(spark: SparkSession, folder: str) -> DataFrame:
    """F test of stratum deaths on each summary variable plus sex."""
    return two_way_anova(mortality_table(spark, folder), "defun_dm", ["anio_defun", "region", "grupo_edad"], "sexo")
