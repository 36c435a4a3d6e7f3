"""Zone folders and table names for published outputs."""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from presswork.session import new_dir, remove_dir, work_root
from presswork.sources.catalog import ensure_database
from presswork.sources.writers import save_table

ZONE_CONF = "presswork.zone.root"


def zone_root(spark: SparkSession) -> str:
    """Root of the landing, loading, certified and report zones.

    ``presswork.zone.root`` when set, else ``<work root>/zones``.
    """
    root = spark.conf.get(ZONE_CONF, None)
    return (root or f"{work_root(spark)}/zones").rstrip("/")


def zone_path(spark: SparkSession, zone: str, name: str) -> str:
    return f"{zone_root(spark)}/{zone}/{name}"


#: Earlier versions of a published table that stay for readers which have begun on them.
EARLIER_VERSIONS = 2
# Version folders this process published, oldest first, by table.
_published: dict[str, list[str]] = defaultdict(list)


def publish(df: DataFrame, zone: str, name: str, partition_by: tuple[str, ...] = (),
            before_switch: Callable[[], None] | None = None, gathered: bool = False) -> DataFrame:
    """Write ``df`` as external table ``<zone>.<name>`` (replacing it) and return it read back.

    Each publication goes to a new version folder and the table is re-pointed at it,
    so readers of the previous version are never cut off mid-read and a failed write
    leaves the previous table intact. Of the versions that this process published, the last
    ``EARLIER_VERSIONS`` stay besides the current one. Reading the written table back cuts the lineage:
    later steps and retries start from the files, not from the raw extracts.
    ``before_switch`` runs before the table is re-pointed and may raise to keep the old one.
    ``gathered`` rows lie together by partition already, so they are written as they lie.
    """
    spark = df.sparkSession
    ensure_database(spark, zone)
    table = f"{zone}.{name}"
    path = new_dir(f"{zone_path(spark, zone, name)}/version={uuid.uuid4().hex[:12]}")
    save_table(df, table, path, partition_by=partition_by, before_switch=before_switch, gathered=gathered)
    versions = _published[zone_path(spark, zone, name)]
    versions.append(path)
    while len(versions) > EARLIER_VERSIONS + 1:
        remove_dir(spark, versions.pop(0))
    return spark.table(table)
