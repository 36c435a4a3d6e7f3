"""Session catalog: databases, external tables, comments, statistics and inventories."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from presswork.session import scoped_conf


def ensure_database(spark: SparkSession, db: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")


def _layout(schema: StructType) -> list[tuple[str, str]]:
    """Names and types of the columns, without comments."""
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def _create(spark: SparkSession, name: str, path: str, fmt: str, comment: str | None) -> None:
    # Partitions are found in the folder, not listed in the catalog, so that a new location is complete at once.
    with scoped_conf(spark, {"spark.sql.hive.manageFilesourcePartitions": "false"}):
        spark.catalog.createTable(name, path=path, source=fmt, description=comment)


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    fmt: str = "parquet",
    comment: str | None = None,
    column_comments: dict[str, str] | None = None,
) -> None:
    """Point an external table at existing files, with comments; partition folders become partitions.

    A table of the same layout is switched in place, so its readers find the old files or the
    new ones. For another layout the new table is complete before it takes the old one's name.
    """
    if "." in name:
        ensure_database(spark, name.split(".")[0])
    if not spark.catalog.tableExists(name):
        _create(spark, name, path, fmt, comment)
    elif _layout(spark.table(name).schema) == _layout(spark.read.format(fmt).load(path).schema):
        safe = path.replace("'", "\\'")
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{safe}'")
    else:
        coming = f"{name}_{uuid.uuid4().hex[:12]}"
        _create(spark, coming, path, fmt, comment)
        spark.sql(f"DROP TABLE {name}")
        spark.sql(f"ALTER TABLE {coming} RENAME TO {name}")
    spark.catalog.refreshTable(name)
    set_column_comments(spark, name, column_comments or {})


def table_location(spark: SparkSession, name: str) -> str:
    """Folder of an external table's files."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"]


def set_column_comments(spark: SparkSession, name: str, comments: dict[str, str]) -> None:
    present = {c.name for c in spark.catalog.listColumns(name)}
    for col, text in comments.items():
        if col in present:
            safe = text.replace("'", "\\'")
            spark.sql(f"ALTER TABLE {name} ALTER COLUMN `{col}` COMMENT '{safe}'")


def read_table(spark: SparkSession, name: str, where: str | None = None) -> DataFrame:
    """Scan a catalog table, optionally restricted (partition filters prune directories)."""
    df = spark.table(name)
    return df.where(where) if where else df


def reload_table(df: DataFrame, name: str) -> None:
    """Replace the rows of an existing table, keeping its definition (by column position)."""
    target = df.sparkSession.table(name).columns
    df.select(*target).write.insertInto(name, overwrite=True)


def analyze_table(spark: SparkSession, name: str) -> None:
    """Refresh the file listing and compute row and size statistics for the optimizer."""
    spark.catalog.refreshTable(name)
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS")


def table_inventory(spark: SparkSession, tables: Sequence[str]) -> DataFrame:
    """One row per (table, column): position, Spark type name, comment and the table's row count.

    Column metadata comes from the catalog; row counts are one aggregate per table.
    """
    meta = []
    for t in tables:
        for i, c in enumerate(spark.catalog.listColumns(t)):
            meta.append((t, c.name, i + 1, c.dataType, c.description))
    cols = spark.createDataFrame(
        meta, "table_name string, column_name string, position int, data_type string, comment string"
    )
    counts = None
    for t in tables:
        part = spark.table(t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
        counts = part if counts is None else counts.unionByName(part)
    return cols.join(counts, "table_name", "left").orderBy("table_name", "position")
