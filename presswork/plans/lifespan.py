"""Jobs over the field replacement extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.functions.time import parse_timestamp_ntz
from presswork.operators import lifespan as ops
from presswork.operators import scalars
from presswork.plans.zones import publish
from presswork.session import cut_lineage
from presswork.sources.extracts import read_declared


def _replacements(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_declared(spark, source_dir, "field_replacements")


def project_replacements(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.project_replacements(_replacements(spark, source_dir))


def valid_replacements(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.valid_replacements(_replacements(spark, source_dir))


def exclude_early_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.exclude_early_failures(_replacements(spark, source_dir))


def trace_replacements(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.trace_replacements(
        _replacements(spark, source_dir), read_declared(spark, source_dir, "unit_inspections")
    )


def run_lifespan_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.run_lifespan_stats(_replacements(spark, source_dir))


def run_lifespan_median_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.run_lifespan_median_approx(_replacements(spark, source_dir))


def attach_run_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.attach_run_stats(_replacements(spark, source_dir))


def segment_lifespan_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.segment_lifespan_stats(_replacements(spark, source_dir))


def run_stdev_window(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.run_stdev_window(_replacements(spark, source_dir))


def install_lifespan(spark: SparkSession, source_dir: str, cap: int = 1_000_000) -> DataFrame:
    return ops.install_lifespan(_replacements(spark, source_dir), cap)


def serial_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.serial_usage(_replacements(spark, source_dir))


def repeated_serials(spark: SparkSession, source_dir: str, n: int = 2) -> DataFrame:
    return ops.repeated_serials(_replacements(spark, source_dir), n)


def reuse_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.reuse_histogram(_replacements(spark, source_dir))


def serial_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.serial_history(_replacements(spark, source_dir))


def parse_change_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change and load dates of each replacement parsed from their several text layouts."""
    r = _replacements(spark, source_dir)
    return r.select(
        "Impact_RowID",
        "Changed_Date_Time",
        parse_timestamp_ntz("Changed_Date_Time").alias("changed_ts"),
        parse_timestamp_ntz("ETL_Date").alias("etl_ts"),
    )


def scalar_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    return scalars.replacement_text_keys(_replacements(spark, source_dir))


def scalar_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return scalars.replacement_calendar(_replacements(spark, source_dir))


def scalar_math(spark: SparkSession, source_dir: str) -> DataFrame:
    return scalars.replacement_arithmetic(_replacements(spark, source_dir))


def trace_normalized_serials(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trace replacements to units whatever the case and padding of their ids.

    Those without a unit are also published, as ``loading.untraced_replacements``.
    """
    inspections = read_declared(spark, source_dir, "unit_inspections")
    traced = cut_lineage(ops.trace_normalized_serials(_replacements(spark, source_dir), inspections), "traced")
    publish(traced.where(F.col("match") == "none"), "loading", "untraced_replacements")
    return traced


def wear_out_curve(spark: SparkSession, source_dir: str, worn: str = "WEAR") -> DataFrame:
    """Share of each product group's units that outlast each number of impressions before wearing out."""
    return ops.wear_out_curve(_replacements(spark, source_dir), worn)
