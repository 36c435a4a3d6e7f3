"""Jobs over the unit inspection extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from presswork.operators import profiling
from presswork.operators import units as ops
from presswork.sources.extracts import read_declared


def _inspections(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_declared(spark, source_dir, "unit_inspections")


def good_units(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.good_units(_inspections(spark, source_dir))


def graded_units(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.graded_units(_inspections(spark, source_dir))


def run_yield(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.run_yield(_inspections(spark, source_dir))


def run_yield_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.run_yield_variants(_inspections(spark, source_dir))


def yield_with_units(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.yield_with_units(_inspections(spark, source_dir))


def units_with_yield(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.units_with_yield(_inspections(spark, source_dir))


def product_family_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.product_family_dim(_inspections(spark, source_dir))


def units_with_family(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.units_with_family(_inspections(spark, source_dir))


def units_per_run_top(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    return profiling.units_per_run_top(_inspections(spark, source_dir), k)
