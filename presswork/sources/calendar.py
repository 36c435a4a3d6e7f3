"""Parquet written with the old hybrid Julian/Gregorian calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from presswork.session import scoped_conf


def read_legacy_calendar(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet whose dates and timestamps were written in the hybrid calendar.

    The per-read rebase option converts them to the proleptic Gregorian calendar, so
    dates before 1582 keep their day.
    """
    return (
        spark.read.option("datetimeRebaseMode", "LEGACY")
        .option("int96RebaseMode", "LEGACY")
        .parquet(path)
    )


def rewrite_corrected(df: DataFrame, path: str) -> None:
    """Write Parquet in the proleptic Gregorian calendar (no rebase), restoring the session after."""
    with scoped_conf(df.sparkSession, {
        "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
        "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
    }):
        df.write.mode("overwrite").parquet(path)


def write_legacy_calendar(df: DataFrame, path: str) -> None:
    """Write Parquet in the hybrid calendar, as older writers did."""
    with scoped_conf(df.sparkSession, {
        "spark.sql.parquet.datetimeRebaseModeInWrite": "LEGACY",
        "spark.sql.parquet.int96RebaseModeInWrite": "LEGACY",
    }):
        df.write.mode("overwrite").parquet(path)


def migrate_legacy_calendar(spark: SparkSession, src: str, dest: str) -> DataFrame:
    """Read hybrid-calendar Parquet at ``src``, rewrite it at ``dest`` and return the rewrite."""
    rewrite_corrected(read_legacy_calendar(spark, src), dest)
    return spark.read.parquet(dest)
