"""Reading raw extracts: Parquet folders, conformed schemas and delimited text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from presswork.sources import schemas


def extract_path(source_dir: str, name: str) -> str:
    """Location of extract ``name`` in a raw zone: ``<source_dir>/<name>.parquet``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan one Parquet extract with its own footer types (vectorised, pushdown-capable)."""
    return spark.read.parquet(extract_path(source_dir, name))


def conform(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Project ``df`` onto a declared schema.

    Columns are matched by name (case-insensitively), values that do not fit the
    declared type become NULL, and declared columns the input lacks become typed
    NULL columns. Extra input columns are dropped.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    have = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = have.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(f"`{src}`").try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_conformed(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read Parquet as written, then cast it onto the declared schema (see ``conform``)."""
    return conform(spark.read.parquet(path), schema)


def read_declared(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a known extract conformed to its declared schema."""
    return read_conformed(spark, extract_path(source_dir, name), schemas.schema(name))


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    sep: str = "\t",
    header: bool = True,
    timestamp_format: str | None = None,
    date_format: str | None = None,
    null_value: str | None = None,
) -> DataFrame:
    """Read delimited text with a header; fields bind to ``schema`` by position.

    Fields that do not parse become NULL (permissive mode). Without a schema the
    types are inferred, which costs an extra pass over the text.
    """
    reader = spark.read.option("header", header).option("sep", sep).option("mode", "PERMISSIVE")
    if timestamp_format:
        reader = reader.option("timestampNTZFormat", timestamp_format).option("timestampFormat", timestamp_format)
    if date_format:
        reader = reader.option("dateFormat", date_format)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    # Bind by position: read with the declared schema but tolerate a differently named header.
    return reader.option("enforceSchema", True).schema(schema).csv(path)
