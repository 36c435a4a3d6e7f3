"""Repeatable loads of raw extracts into typed, versioned and registered tables.

Every load reads under a declared schema and writes a new version folder; the
catalog table is pointed at it only after the read and write succeeded and the row
counts agree, so a failed load never loses the previous data.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from presswork.sources.catalog import analyze_table, ensure_database, register_table
from presswork.sources.extracts import read_delimited
from presswork.sources.writers import append_table

COUNT_SCHEMA = "table_name string, rows_read bigint, rows_written bigint"


@dataclass(frozen=True)
class TextExtract:
    """One delimited text extract and how to read it."""

    name: str
    path: str
    schema: str
    sep: str = "\t"
    timestamp_format: str | None = None
    date_format: str | None = None


def land(df: DataFrame, table: str, dest: str, comments: dict[str, str] | None = None,
         analyze: bool = False) -> tuple[int, int]:
    """Write ``df`` to a new version folder under ``dest`` and point ``table`` at it.

    Rows read are counted while writing (an observation, no extra pass); rows written
    come from the new files. Raises if they differ, leaving the table on its old data.
    """
    spark = df.sparkSession
    obs = Observation(f"load_{uuid.uuid4().hex[:8]}")
    path = f"{dest.rstrip('/')}/load={uuid.uuid4().hex[:12]}"
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    rows_read = int(obs.get["rows"])
    rows_written = spark.read.parquet(path).count()
    if rows_read != rows_written:
        raise RuntimeError(f"{table}: read {rows_read} rows but wrote {rows_written}")
    if "." in table:
        ensure_database(spark, table.split(".")[0])
    register_table(spark, table, path, column_comments=comments)
    if analyze:
        analyze_table(spark, table)
    return rows_read, rows_written


def ingest_text(spark: SparkSession, extract: TextExtract, dest: str, table: str | None = None) -> DataFrame:
    """Load one text extract under its declared schema (fields bound by position).

    Unparsable fields become NULL. Returns one row: table name, rows read, rows written.
    """
    df = read_delimited(spark, extract.path, extract.schema, extract.sep,
                        timestamp_format=extract.timestamp_format, date_format=extract.date_format)
    read, written = land(df, table or f"landing.{extract.name}", dest)
    return spark.createDataFrame([(extract.name, read, written)], COUNT_SCHEMA)


def ingest_manifest(spark: SparkSession, extracts: Sequence[TextExtract], dest_root: str, db: str = "landing") -> DataFrame:
    """Load several extracts, each with its own schema and separator; one count row each."""
    rows = []
    for e in extracts:
        read = read_delimited(spark, e.path, e.schema, e.sep,
                              timestamp_format=e.timestamp_format, date_format=e.date_format)
        rows.append((e.name, *land(read, f"{db}.{e.name}", f"{dest_root.rstrip('/')}/{e.name}")))
    return spark.createDataFrame(rows, COUNT_SCHEMA)


def ingest_increment(extract: DataFrame, dest: str, load_col: str = "ETL_DATE") -> DataFrame:
    """Land an extract beside the history, partitioned by the date of ``load_col``.

    Dynamic partition overwrite replaces only the load dates the extract carries; other
    dates stay. Rows without a load date are refused before anything is written. Returns
    rows per load date of the extract, and raises if the landed partitions hold others.
    """
    spark = extract.sparkSession
    staged = extract.withColumn("load_date", F.to_date(F.col(load_col)))
    per_date = {r["load_date"]: r["rows"] for r in staged.groupBy("load_date").agg(F.count("*").alias("rows")).collect()}
    if None in per_date:
        raise ValueError(f"{per_date[None]} rows without a load date")
    schema = "load_date date, rows bigint"
    if not per_date:
        return spark.createDataFrame([], schema)
    staged.hint("rebalance", "load_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("load_date").parquet(dest)
    landed = (
        spark.read.parquet(dest).where(F.col("load_date").isin(list(per_date)))
        .groupBy("load_date").agg(F.count("*").alias("rows"))
    )
    found = {r["load_date"]: r["rows"] for r in landed.collect()}
    if found != per_date:
        raise RuntimeError(f"the extract has {per_date}, but {found} landed")
    return spark.createDataFrame(sorted(found.items()), schema)


def append_increment(increment: DataFrame, table: str, load_col: str = "ETL_DATE") -> int:
    """Append a later load to a landing table; returns the rows added.

    An increment whose first load time is not later than the last one in the table counts as
    loaded before: it is refused as a whole, adds 0 rows and leaves the table as it was.
    """
    spark = increment.sparkSession
    first = increment.agg(F.min(load_col)).first()[0]
    last = spark.table(table).agg(F.max(load_col)).first()[0]
    if first is None or (last is not None and first <= last):
        return 0
    before = spark.table(table).count()
    append_table(increment, table)
    return spark.table(table).count() - before


def promote(spark: SparkSession, df: DataFrame, name: str, dest_root: str, db: str = "landing",
            comments: dict[str, str] | None = None) -> tuple[str, int, int]:
    """Land one conformed extract as ``<db>.<name>`` with comments and statistics."""
    read, written = land(df, f"{db}.{name}", f"{dest_root.rstrip('/')}/{name}", comments, analyze=True)
    return name, read, written
