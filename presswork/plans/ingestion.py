"""Landing jobs: raw extracts to typed, registered landing tables."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from presswork.operators.frames import publish_view
from presswork.plans import features
from presswork.plans.zones import publish, zone_path
from presswork.session import fresh_dir
from presswork.sources import inference, ingest, schemas
from presswork.sources.catalog import reload_table
from presswork.sources.catalog import table_inventory as catalog_inventory
from presswork.sources.extracts import read_declared
from presswork.sources.writers import count_data_files, sized_file_count, text_bytes, write_sized

MANUFACTURING = ("sensor_samples", "unit_inspections", "field_replacements")


def land_manufacturing(spark: SparkSession, source_dir: str, db: str = "landing") -> DataFrame:
    """Promote the three manufacturing extracts to typed landing tables; one count row each."""
    rows = [
        ingest.promote(spark, read_declared(spark, source_dir, name), name, zone_path(spark, db, ""), db,
                       schemas.COLUMN_COMMENTS.get(name))
        for name in MANUFACTURING
    ]
    return spark.createDataFrame(rows, ingest.COUNT_SCHEMA)


def table_inventory(spark: SparkSession, source_dir: str, db: str = "landing") -> DataFrame:
    """Land the manufacturing extracts, then list every column of the landing tables."""
    land_manufacturing(spark, source_dir, db)
    return catalog_inventory(spark, [f"{db}.{t}" for t in MANUFACTURING])


def ingest_increment(spark: SparkSession, source_dir: str, dest: str | None = None) -> DataFrame:
    """Land the sensor extract partitioned by load date (into ``dest`` or a new folder)."""
    return ingest.ingest_increment(read_declared(spark, source_dir, "sensor_samples"),
                                   dest or fresh_dir(spark, "sensor_landing"))


def write_sized_features(spark: SparkSession, source_dir: str, text_path: str, target_mb: int = 128,
                         n_files: int | None = None, dest: str | None = None) -> DataFrame:
    """Write the wide feature table with a file count sized from the text source at ``text_path``.

    Returns one row: rows and files written.
    """
    files = n_files or sized_file_count(text_bytes(spark, text_path), target_mb)
    out = dest or fresh_dir(spark, "wide_features")
    write_sized(features.pivot_features(spark, source_dir), out, files)
    rows = spark.read.parquet(out).count()
    return spark.createDataFrame([(rows, count_data_files(spark, out))], "rows bigint, files int")


def append_load_increment(spark: SparkSession, source_dir: str, cutoff: datetime.date = datetime.date(2021, 1, 1),
                          name: str = "sensor_loads") -> DataFrame:
    """Reload a landing table with the samples loaded before ``cutoff``, then append all others once.

    The increment is also the view ``<name>_increment`` for SQL users. Returns one row per stage.
    """
    samples, table = read_declared(spark, source_dir, "sensor_samples"), f"landing.{name}"
    early = F.coalesce(F.col("ETL_DATE") < F.lit(cutoff).cast("timestamp_ntz"), F.lit(False))
    history, increment = samples.where(early), publish_view(samples.where(~early), f"{name}_increment")
    if not spark.catalog.tableExists(table):
        publish(samples.limit(0), "landing", name)
    reload_table(history, table)
    added = [spark.table(table).count()]
    added.append(ingest.append_increment(increment, table))
    rows = []
    for stage, part, new, after in zip(("history", "increment"), (history, increment), added, (added[0], sum(added))):
        rows.append((stage, *part.agg(F.min("ETL_DATE"), F.max("ETL_DATE")).first(), new, after))
    return spark.createDataFrame(rows, "stage string, first_load timestamp_ntz, last_load timestamp_ntz, rows_added bigint, rows_after bigint")


def check_text_types(spark: SparkSession, extracts: Sequence[ingest.TextExtract], multi_line: bool = False) -> DataFrame:
    """Land text extracts under the types that their content suggests, and compare these with the declared ones.

    Each extract becomes the table ``landing.<name>_inferred``. Returns one row per column.
    """
    rows = []
    for extract in extracts:
        text = inference.read_text_columns(spark, extract.path, extract.sep, multi_line)
        types = inference.infer_types(text)
        publish(inference.with_types(text, types), "landing", f"{extract.name}_inferred")
        declared = {f.name: f.dataType.simpleString() for f in StructType.fromDDL(extract.schema).fields}
        rows += [(extract.name, c, declared.get(c), kind, declared.get(c) != kind) for c, kind in types.items()]
    return spark.createDataFrame(rows, "table_name string, column_name string, declared_type string, inferred_type string, differs boolean")
