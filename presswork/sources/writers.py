"""Writers for zone folders and catalog tables."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.sources.catalog import register_table

# Parquet size relative to the same data as delimited text, used to size output files.
PARQUET_TO_TEXT_RATIO = 0.19


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = True, mode: str = "overwrite") -> None:
    """Export as CSV or TSV text."""
    df.write.mode(mode).option("sep", sep).option("header", header).csv(path)


def text_bytes(spark: SparkSession, path: str) -> int:
    """Total size in bytes of the files under ``path`` (file metadata only, contents unread)."""
    row = spark.read.format("binaryFile").load(path).agg(F.sum("length").alias("b")).first()
    return int(row["b"] or 0)


def sized_file_count(text_size: int, target_mb: int = 128, ratio: float = PARQUET_TO_TEXT_RATIO) -> int:
    """``max(1, floor(text_size * ratio / (target_mb * 2^20)))``."""
    return max(1, math.floor(text_size * ratio / (target_mb * 2**20)))


def write_sized(df: DataFrame, path: str, n_files: int, mode: str = "overwrite") -> int:
    """Write exactly ``n_files`` Parquet files (round-robin, so none is empty when rows allow)."""
    df.repartition(n_files).write.mode(mode).parquet(path)
    return n_files


def count_data_files(spark: SparkSession, path: str) -> int:
    """Number of Parquet data files under ``path``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
    return files.where(F.col("length") > 0).select("path").distinct().count()


def save_table(
    df: DataFrame,
    name: str,
    path: str | None = None,
    fmt: str = "parquet",
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    before_switch: Callable[[], None] | None = None,
    gathered: bool = False,
) -> None:
    """Write and register a catalog table; external when ``path`` is given.

    An external table is written first, to a folder that its readers do not use yet, and
    re-pointed afterwards, so a failed write leaves the old rows in place.
    ``before_switch`` runs between the two steps and may raise to keep the old rows.
    Rows are brought together by partition first, unless they are ``gathered`` already.
    """
    w = df.write.format(fmt).mode(mode)
    if partition_by:
        df = df if gathered else df.hint("rebalance", *partition_by)
        w = df.write.format(fmt).mode(mode).partitionBy(*partition_by)
    if path:
        w.save(path)
        if before_switch:
            before_switch()
        register_table(df.sparkSession, name, path, fmt)
    else:
        w.saveAsTable(name)


def append_table(df: DataFrame, name: str) -> None:
    """Append rows to an existing table by column name, in the table's column order."""
    spark = df.sparkSession
    target = spark.table(name).columns
    df.select(*target).write.insertInto(name, overwrite=False)
