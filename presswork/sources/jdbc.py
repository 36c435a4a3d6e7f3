"""Relational database access through Spark's JDBC source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_query(
    spark: SparkSession,
    url: str,
    query: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Run ``query`` in the database as a derived table and read its rows.

    Filters and projections applied afterwards are pushed into the database; with a
    numeric ``partition_column`` and bounds the read is split over ``num_partitions``
    connections.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"({query}) q")
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions or 1)
        )
    return reader.load()


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "overwrite",
    properties: dict[str, str] | None = None,
    num_partitions: int = 4,
) -> None:
    """Overwrite or append a database table; ``num_partitions`` caps concurrent connections.

    Overwrite truncates and reloads, keeping the table definition.
    """
    w = df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
    w = w.option("numPartitions", num_partitions).option("truncate", "true")
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    w.save()
