"""Validation and exploration jobs over the raw manufacturing extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.operators import profiling as ops
from presswork.sources import schemas
from presswork.sources.extracts import read_declared

MANUFACTURING_EXTRACTS = ("sensor_samples", "unit_inspections", "field_replacements")


def table_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.table_counts({t: read_declared(spark, source_dir, t) for t in MANUFACTURING_EXTRACTS})


def distinct_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.distinct_counts(
        read_declared(spark, source_dir, "sensor_samples"), read_declared(spark, source_dir, "field_replacements")
    )


def group_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.group_counts(read_declared(spark, source_dir, "sensor_samples"))


def load_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.load_freshness(read_declared(spark, source_dir, "sensor_samples"))


def sample_rows(spark: SparkSession, source_dir: str, fraction: float = 0.001, seed: int = 42) -> DataFrame:
    """Seeded sample of sensor samples; each row's draw hashes its content and copy number."""
    return ops.sample_rows(read_declared(spark, source_dir, "sensor_samples"), fraction, seed)


def period_and_duration(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.period_and_duration(read_declared(spark, source_dir, "sensor_samples"))


def monthly_temperature_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.monthly_temperature_pivot(read_declared(spark, source_dir, "sensor_samples"))
